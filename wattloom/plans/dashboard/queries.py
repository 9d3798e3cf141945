"""Supply and demand queries for the dashboard's overview, pattern and trend pages."""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession

from wattloom.analytics import balance, overview, sensitivity, trends
from wattloom.concurrency import run_concurrently
from wattloom.conventions import SPILL_OVER_MONTHS
from wattloom.jobs.publishing import publish_dashboard
from wattloom.operators.cleaning import STANDARD_RULES, clean_slots
from wattloom.plans.shared import inputs
from wattloom.sources.tables import read_area_zones
from wattloom.storage.workspace import resolve_output_folder, store_table

# Default dashboard filter selections.
COMPARED_YEARS = (2024, 2025, 2026)
SELECTED_YEARS = (2025, 2026)
SELECTED_MONTHS = ("10-2024", "01-2025", "10-2025", "03-2026")


def publish_dashboard_tables(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    years: Sequence[int] = COMPARED_YEARS,
    excluded_months: Collection[int] = SPILL_OVER_MONTHS,
) -> DataFrame:
    """Rebuild the ten dashboard datasets from raw data and return their row counts.

    The data is cleaned once, so the overview, pattern, trend, price and forecast pages are
    consistent. Each dataset is overwritten with the result of the query of the same name.
    """
    paired, zones, prices = run_concurrently(
        spark,
        lambda: inputs.paired_slots(spark, data_dir),
        lambda: read_area_zones(spark, data_dir),
        lambda: inputs.monthly_prices(spark, data_dir, excluded_months),
    )
    return publish_dashboard(
        paired, zones, prices, years, resolve_output_folder(spark, output_dir)
    )


def supply_demand_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return consumption, production and surplus for each 15-minute slot present in both series."""
    return balance.interval_balance(
        inputs.paired_slots(spark, data_dir, rules=STANDARD_RULES)
    )


def balance_kpis(
    spark: SparkSession,
    data_dir: str,
    years: Collection[int] | None = None,
    month_years: Collection[str] | None = None,
) -> DataFrame:
    """Compute self-sufficiency and mean consumption, production and surplus per area.

    ``years`` and ``month_years`` (e.g. ``01-2025``) filter the dates; all are included by default.
    """
    daily = inputs.daily_totals(spark, data_dir)
    return overview.compute_kpis(daily.filter(overview.in_periods(years, month_years)))


def kpis_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the KPIs per month, per year and over the full history."""
    return overview.compute_kpis_by_period(inputs.daily_totals(spark, data_dir))


def filtered_overview(
    spark: SparkSession,
    data_dir: str,
    years: Collection[int] | None = SELECTED_YEARS,
    month_years: Collection[str] | None = SELECTED_MONTHS,
) -> DataFrame:
    """Filter the overview by year and month without truncating its rolling windows."""
    return overview.selected_overview(
        inputs.daily_totals(spark, data_dir), years, month_years
    )


def weekday_weekend(
    spark: SparkSession,
    data_dir: str,
    years: Collection[int] | None = None,
    month_years: Collection[str] | None = None,
) -> DataFrame:
    """Compute mean consumption and production for weekdays and weekends."""
    daily = inputs.daily_totals(spark, data_dir)
    return overview.day_type_profile(
        daily.filter(overview.in_periods(years, month_years))
    )


def weekday_weekend_by_period(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write weekday and weekend aggregates per month, per year and over the full history.

    ``overview.filtered_day_type_profile`` can serve any page filter selection from this table alone.
    """
    by_period = overview.day_types_by_period(inputs.daily_totals(spark, data_dir))
    return store_table(
        by_period, resolve_output_folder(spark, output_dir), "weekday_weekend_by_period"
    )


def hourly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean consumption and production by local hour of day."""
    return overview.hour_of_day_profile(
        balance.hourly_totals(inputs.paired_slots(spark, data_dir))
    )


def seasonal_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate demand and self-sufficiency by calendar month across all years."""
    return overview.calendar_month_profile(inputs.daily_totals(spark, data_dir))


def rolling_supply_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily consumption and production with their 7-day rolling means."""
    return overview.rolling_means(inputs.daily_totals(spark, data_dir))


def rolling_surplus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the surplus and the share of demand covered over a 7-day rolling window."""
    return overview.rolling_balance(inputs.daily_totals(spark, data_dir))


def supply_tracks_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation between daily production and daily demand."""
    return overview.supply_demand_correlation(inputs.daily_totals(spark, data_dir))


def deficit_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive deficit slots, with each run's imported energy and peak deficit."""
    return balance.find_deficit_runs(inputs.paired_slots(spark, data_dir))


def peak_demand_cover(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """Return the share of demand covered in the ``top`` highest-demand slots per area and year."""
    return balance.find_demand_peaks(
        inputs.paired_slots(spark, data_dir, rules=STANDARD_RULES), top
    )


def zone_balance_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the daily balance by price zone, including how much of its areas' deficits net out."""
    return balance.zone_balance(
        inputs.paired_slots(spark, data_dir), read_area_zones(spark, data_dir)
    )


def year_month_profile(
    spark: SparkSession, data_dir: str, years: Sequence[int] = COMPARED_YEARS
) -> DataFrame:
    """Pivot monthly self-sufficiency by year.

    Averaging across years would hide whether the seasonal pattern repeats.
    """
    return trends.pivot_by_year(inputs.monthly_totals(spark, data_dir), years)


def mom_self_sufficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the month-over-month change in self-sufficiency, including across year boundaries."""
    return trends.monthly_changes(inputs.monthly_totals(spark, data_dir))


def largest_swings(spark: SparkSession, data_dir: str, top: int = 3) -> DataFrame:
    """Return each area's largest month-over-month changes in self-sufficiency.

    These are the first months to investigate for anomalies.
    """
    return trends.top_swings(inputs.monthly_totals(spark, data_dir), top)


def swing_against_other_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each month-over-month change with the same month's baseline from other years."""
    return trends.compare_swings_to_baseline(inputs.monthly_totals(spark, data_dir))


def sufficiency_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how sensitive monthly self-sufficiency is to excluding imputed and outlier slots."""
    slots = clean_slots(
        inputs.read_series_lines(spark, data_dir, balance.SUPPLY_AND_DEMAND)
    )
    return sensitivity.sufficiency_without_imputation(slots)


def recurring_surplus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the calendar months with a surplus in every complete year.

    A recurring surplus requires at least two complete years, since a single year could be chance.
    """
    return trends.count_surplus_months(inputs.monthly_totals(spark, data_dir))


def seasonal_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank calendar months to identify recurring annual peaks and troughs."""
    return trends.rank_calendar_months(inputs.monthly_totals(spark, data_dir))


def seasonal_median_polish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose monthly self-sufficiency into year level, month effect and residual."""
    return trends.median_polish(inputs.monthly_totals(spark, data_dir))


def year_to_date_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute year-to-date figures with a common cutoff day, so a partial year is comparable."""
    return trends.year_to_date(inputs.daily_totals(spark, data_dir))


def wind_swing_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare monthly changes in self-sufficiency with changes in wind output."""
    return trends.wind_comovement(
        inputs.monthly_totals(spark, data_dir, inputs.WITH_WIND)
    )
