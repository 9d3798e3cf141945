"""KPIs, profiles and rolling means, mostly computed from the output of ``daily_totals``."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    lit,
    month,
    monthname,
    unix_date,
    weekday,
    when,
    year,
)

from wattloom.analytics.balance import mean_rate, self_sufficiency, rollup_aggs
from wattloom.conventions import CONSUMPTION, PRODUCTION
from wattloom.functions.clock import (
    month_year,
    period_grain,
    period_label,
    year_and_month,
)
from wattloom.functions.measures import correlation, alias_columns, percent

WEEK_DAYS = 7


def mean_rates() -> list[Column]:
    """Return the ``avg_consumption`` and ``avg_production`` columns, computed from totals."""
    return alias_columns(
        avg_consumption=mean_rate(CONSUMPTION), avg_production=mean_rate(PRODUCTION)
    )


def _kpi_columns() -> list[Column]:
    return [
        col("slots"),
        *mean_rates(),
        (mean_rate(PRODUCTION) - mean_rate(CONSUMPTION)).alias("avg_surplus"),
        self_sufficiency().alias("self_sufficiency_pct"),
    ]


def trailing_week_window(*keys: str) -> WindowSpec:
    """Return a range window over ``local_date`` and any rows from the six calendar days before."""
    date_window = Window.partitionBy(*keys).orderBy(unix_date("local_date"))
    return date_window.rangeBetween(1 - WEEK_DAYS, 0)


def is_weekend(date: Column | str) -> Column:
    """Return whether the date is a Saturday or Sunday. Holidays get no special treatment."""
    return weekday(date) >= 5


def in_periods(
    years: Collection[int] | None, month_years: Collection[str] | None
) -> Column:
    """Build a ``local_date`` predicate for years and months (``01-2025``). None matches all."""
    condition = lit(True)
    if years is not None:
        condition &= year("local_date").isin(list(years))
    if month_years is not None:
        condition &= month_year("local_date").isin(list(month_years))
    return condition


def compute_kpis(daily: DataFrame) -> DataFrame:
    """Compute each area's mean rates, mean surplus and self-sufficiency."""
    totals = daily.groupBy("area_id").agg(*rollup_aggs(daily))
    return totals.select("area_id", *_kpi_columns())


def compute_kpis_by_period(daily: DataFrame) -> DataFrame:
    """Compute each area's KPIs per month, per year and overall."""
    grains = [["area_id", "year", "month"], ["area_id", "year"], ["area_id"]]
    grouped_by_period = daily.select("*", *year_and_month("local_date")).groupingSets(
        grains, *grains[0]
    )
    return grouped_by_period.agg(*rollup_aggs(daily)).select(
        "area_id",
        *alias_columns(
            period=period_label("year", "month"), grain=period_grain("year", "month")
        ),
        *_kpi_columns(),
    )


def _day_type() -> Column:
    return (
        when(is_weekend("local_date"), "weekend").otherwise("weekday").alias("day_type")
    )


def day_type_profile(daily: DataFrame) -> DataFrame:
    """Return each area's mean rates for weekdays and weekends."""
    totals = daily.groupBy("area_id", _day_type()).agg(*rollup_aggs(daily))
    return totals.select("area_id", "day_type", "slots", *mean_rates())


def day_types_by_period(daily: DataFrame) -> DataFrame:
    """Compute ``day_type_profile`` per month, per year and overall."""
    keys = ["area_id", "day_type"]
    grains = [[*keys, "year", "month"], [*keys, "year"], keys]
    labeled_days = daily.select("*", _day_type(), *year_and_month("local_date"))
    period_totals = labeled_days.groupingSets(grains, *grains[0]).agg(
        *rollup_aggs(daily)
    )
    return period_totals.select(
        "area_id",
        period_label("year", "month").alias("period"),
        "day_type",
        period_grain("year", "month").alias("grain"),
        "slots",
        *mean_rates(),
    )


def filtered_day_type_profile(
    period_profiles: DataFrame,
    years: Collection[int] | None = None,
    month_years: Collection[str] | None = None,
) -> DataFrame:
    """Derive ``day_type_profile`` from ``day_types_by_period`` for months matching both filters."""
    monthly = period_profiles.filter(col("grain") == "month")
    monthly_with_date = monthly.withColumn("local_date", col("period").try_cast("date"))
    slots = col("slots")
    totals = (
        monthly_with_date.filter(in_periods(years, month_years))
        .groupBy("area_id", "day_type")
        .agg(
            *alias_columns(
                slots=F.sum(slots),
                total_consumption=F.sum(slots * col("avg_consumption")),
                total_production=F.sum(slots * col("avg_production")),
            )
        )
    )
    return totals.select("area_id", "day_type", "slots", *mean_rates())


def hour_of_day_profile(hourly: DataFrame) -> DataFrame:
    """Return mean rates by local hour across all dates, computed from ``hourly_totals``."""
    totals = hourly.groupBy("area_id", "hour").agg(*rollup_aggs(hourly))
    return totals.select("area_id", "hour", "slots", *mean_rates())


def calendar_month_profile(daily: DataFrame) -> DataFrame:
    """Return mean demand and self-sufficiency by calendar month, pooling slots across years."""
    totals = daily.groupBy(
        "area_id",
        *alias_columns(month=month("local_date"), month_name=monthname("local_date")),
    ).agg(count_distinct(year("local_date")).alias("years"), *rollup_aggs(daily))
    return totals.select(
        "area_id",
        "month",
        "month_name",
        "years",
        "slots",
        *alias_columns(
            avg_consumption=mean_rate(CONSUMPTION),
            self_sufficiency_pct=self_sufficiency(),
        ),
    )


def _rolling_columns() -> dict[str, Column]:
    week_window = trailing_week_window("area_id")
    return {
        "daily_consumption": mean_rate(CONSUMPTION),
        "daily_production": mean_rate(PRODUCTION),
        "consumption_7d": avg(mean_rate(CONSUMPTION)).over(week_window),
        "production_7d": avg(mean_rate(PRODUCTION)).over(week_window),
        "days_in_window": count("*").over(week_window).cast("int"),
    }


def rolling_means(daily: DataFrame) -> DataFrame:
    """Return daily means and their 7-day rolling means, weighting partial and full days equally."""
    return daily.select("area_id", "local_date", *alias_columns(**_rolling_columns()))


def rolling_balance(daily: DataFrame) -> DataFrame:
    """Return the daily surplus and the 7-day rolling surplus and self-sufficiency."""
    consumption = col("consumption_7d")
    production = col("production_7d")
    return rolling_means(daily).select(
        "area_id",
        "local_date",
        *alias_columns(
            daily_surplus=col("daily_production") - col("daily_consumption"),
            surplus_7d=production - consumption,
            sufficiency_7d_pct=percent(production, consumption),
        ),
        "days_in_window",
    )


def selected_overview(
    daily: DataFrame, years: Collection[int] | None, month_years: Collection[str] | None
) -> DataFrame:
    """Return rolling means for the selected dates and self-sufficiency over the whole selection.

    Filters are applied after the rolling windows, so early January means still include December.
    """
    selected_days = daily.withColumns(_rolling_columns()).filter(
        in_periods(years, month_years)
    )
    area_window = Window.partitionBy("area_id")
    sufficiency = percent(
        F.sum("total_production").over(area_window),
        F.sum("total_consumption").over(area_window),
    )
    return selected_days.select(
        "area_id",
        "local_date",
        "days_in_window",
        "consumption_7d",
        "production_7d",
        sufficiency.alias("selection_sufficiency_pct"),
    )


def supply_demand_correlation(daily: DataFrame) -> DataFrame:
    """Return the correlation between daily production and daily demand for each area."""
    return daily.groupBy("area_id").agg(
        count("*").alias("days"),
        correlation(mean_rate(CONSUMPTION), mean_rate(PRODUCTION)).alias("correlation"),
    )
