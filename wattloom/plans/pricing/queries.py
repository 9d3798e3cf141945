"""Price and import cost queries.

Months in ``excluded_months`` (YYYYMM, e.g. 202608) are left unpriced. The default is the month that
the current downloads spill over into; pass an empty list once that month has its own price data.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wattloom.analytics import balance, market
from wattloom.conventions import CONSUMPTION, SPILL_OVER_MONTHS
from wattloom.operators.cleaning import WITHOUT_FLAGS, clean_slots
from wattloom.operators.prices import prices_without_spill_over
from wattloom.operators.readings import latest_of_either, union_lines_and_messages
from wattloom.plans.shared import inputs
from wattloom.sources.tables import read_area_zones, read_raw_meter_lines, read_table


def import_dependency_study(
    spark: SparkSession,
    data_dir: str,
    excluded_months: Collection[int] = SPILL_OVER_MONTHS,
) -> DataFrame:
    """Return monthly self-sufficiency and price with their changes, co-movement and swing rank.

    Shows whether months of high import dependency also have high prices. ``direction`` is
    ``inverse`` when price and self-sufficiency moved in opposite directions, as expected under
    scarcity.
    """
    return market.analyze_price_dependency(
        inputs.monthly_overlay(spark, data_dir, excluded_months)
    )


def extended_history_study(
    spark: SparkSession, data_dir: str, excluded_months: Collection[int] = ()
) -> DataFrame:
    """Compare each area's correlation between self-sufficiency and price across years.

    Downloads are unioned with the feed, and spill-over months are detected rather than hard-coded,
    so the query keeps working as history grows.
    """
    updates = read_table(spark, data_dir, "meter_updates")
    history = union_lines_and_messages(read_raw_meter_lines(spark, data_dir), updates)
    monthly = balance.monthly_totals(
        balance.daily_totals(history, prepare=latest_of_either)
    )
    latest = inputs.latest_prices(spark, data_dir)
    prices = prices_without_spill_over(latest, unpriced_months=excluded_months)
    return market.yearly_price_correlations(
        monthly, read_area_zones(spark, data_dir), prices
    )


def price_overlay(
    spark: SparkSession,
    data_dir: str,
    years: Collection[int] | None = None,
    excluded_months: Collection[int] = SPILL_OVER_MONTHS,
) -> DataFrame:
    """Join each area's monthly self-sufficiency to its zone's mean price.

    ``years`` filters the result; all years are included by default.
    """
    overlay = inputs.monthly_overlay(spark, data_dir, excluded_months)
    return overlay if years is None else overlay.filter(col("year").isin(list(years)))


def price_comovement(
    spark: SparkSession,
    data_dir: str,
    excluded_months: Collection[int] = SPILL_OVER_MONTHS,
) -> DataFrame:
    """Report per year how often self-sufficiency and price moved in opposite directions."""
    return market.summarize_comovement(
        import_dependency_study(spark, data_dir, excluded_months)
    )


def period_extremes(
    spark: SparkSession,
    data_dir: str,
    excluded_months: Collection[int] = SPILL_OVER_MONTHS,
) -> DataFrame:
    """Check whether the month with the lowest self-sufficiency also had the highest price."""
    return market.find_extreme_months(
        inputs.monthly_overlay(spark, data_dir, excluded_months)
    )


def mom_price(
    spark: SparkSession,
    data_dir: str,
    excluded_months: Collection[int] = SPILL_OVER_MONTHS,
) -> DataFrame:
    """Compute the month-over-month change in each zone's mean price."""
    return market.price_changes(inputs.monthly_prices(spark, data_dir, excluded_months))


def approx_price_quantiles(
    spark: SparkSession,
    data_dir: str,
    excluded_months: Collection[int] = SPILL_OVER_MONTHS,
) -> DataFrame:
    """Compute approximate quantiles of hourly prices per month, per year and overall."""
    return market.price_quantiles(
        inputs.latest_prices(spark, data_dir), excluded_months
    )


def negative_price_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive zero or negative prices in each zone."""
    return market.find_oversupply_runs(inputs.latest_prices(spark, data_dir))


def demand_weighted_price(
    spark: SparkSession,
    data_dir: str,
    excluded_months: Collection[int] = SPILL_OVER_MONTHS,
) -> DataFrame:
    """Compute the consumption-weighted and simple mean price per month.

    High demand coincides with high prices, so the simple mean understates what was paid.
    """
    demand = clean_slots(
        inputs.read_series_lines(spark, data_dir, [CONSUMPTION]), rules=WITHOUT_FLAGS
    )
    return market.weighted_prices(
        demand,
        read_area_zones(spark, data_dir),
        inputs.latest_prices(spark, data_dir),
        excluded_months,
    )


def winter_import_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cost of imported energy at hourly prices, for winter and the rest of the year.

    Winter is January and February, when demand peaks. Unpriced slots are excluded from the cost.
    """
    return market.import_costs(
        inputs.paired_slots(spark, data_dir),
        read_area_zones(spark, data_dir),
        inputs.latest_prices(spark, data_dir),
    )


def lagged_price_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate daily self-sufficiency with the price up to 14 days later."""
    return market.lead_correlations(
        inputs.daily_totals(spark, data_dir),
        read_area_zones(spark, data_dir),
        inputs.daily_prices(spark, data_dir),
    )


def price_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress the daily price on self-sufficiency and wind for each area."""
    return market.price_regression(
        inputs.daily_totals(spark, data_dir, inputs.WITH_WIND),
        read_area_zones(spark, data_dir),
        inputs.daily_prices(spark, data_dir),
    )
