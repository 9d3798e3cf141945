"""Seasonality analysis: month-over-month and year-over-year changes in self-sufficiency.

Unless stated otherwise, the functions take the output of ``monthly_totals``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    count_if,
    create_map,
    dayofmonth,
    explode,
    isnotnull,
    lit,
    make_date,
    median,
    month,
    row_number,
    try_divide,
    when,
)

from wattloom.analytics.balance import (
    mean_rate,
    self_sufficiency,
    share_of_demand,
    rollup_aggs,
)
from wattloom.conventions import CONSUMPTION, WIND
from wattloom.functions.clock import slots_between
from wattloom.functions.measures import (
    comovement_direction,
    previous_period_value,
    rounded_sort_key,
    alias_columns,
    relative_change,
)

AREA_MONTH = ("area_id", "year", "month")
SUFFICIENCY = "self_sufficiency_pct"

# A single year is not enough to establish a recurring pattern.
_MIN_RECURRENCE_YEARS = 2


def previous_month_value(measure: Column | str, owner: str = "area_id") -> Column:
    """Return the previous calendar month's value per ``owner``, across year boundaries."""
    return previous_period_value(
        measure, col("year") * 12 + col("month"), Window.partitionBy(owner)
    )


def swing_rank(change_col: str) -> Column:
    """Rank each area's changes by descending magnitude; ties go to the earlier month."""
    rank_window = Window.partitionBy("area_id").orderBy(
        rounded_sort_key(F.abs(change_col)).desc_nulls_last(), "year", "month"
    )
    return when(isnotnull(change_col), row_number().over(rank_window))


def pivot_by_year(monthly_df: DataFrame, years: Sequence[int]) -> DataFrame:
    """Pivot monthly self-sufficiency into one ``pct_<year>`` column per year."""
    year = col("year")
    year_aggs = [
        F.max(when(year == y, col(SUFFICIENCY))).alias(f"pct_{y}") for y in years
    ]
    return (
        monthly_df.filter(year.isin(list(years)))
        .groupBy("area_id", "month")
        .agg(*year_aggs)
    )


def monthly_changes(monthly_df: DataFrame) -> DataFrame:
    """Compute the month-over-month percentage change in self-sufficiency."""
    lagged_df = monthly_df.select(
        *AREA_MONTH,
        SUFFICIENCY,
        previous_month_value(SUFFICIENCY).alias("previous_pct"),
    )
    change = relative_change(col(SUFFICIENCY), col("previous_pct"))
    return lagged_df.withColumn("change_pct", change)


def top_swings(monthly_df: DataFrame, top: int = 3) -> DataFrame:
    """Return each area's largest month-over-month changes by absolute value."""
    ranked_df = monthly_changes(monthly_df).withColumn(
        "swing_rank", swing_rank("change_pct")
    )
    return ranked_df.filter(col("swing_rank") <= top).select(
        "area_id",
        "swing_rank",
        "year",
        "month",
        "previous_pct",
        SUFFICIENCY,
        "change_pct",
    )


def compare_swings_to_baseline(monthly_df: DataFrame) -> DataFrame:
    """Compare each monthly change with the mean change for that calendar month in other years."""
    change = col("change_pct")
    month_window = Window.partitionBy("area_id", "month")
    other_years = count("*").over(month_window) - 1
    baseline = try_divide(F.sum(change).over(month_window) - change, other_years)
    changes_df = monthly_changes(monthly_df).filter(change.isNotNull())
    return changes_df.select(
        *AREA_MONTH,
        change,
        *alias_columns(
            other_years=other_years,
            usual_change_pct=baseline,
            excess_points=change - baseline,
        ),
    )


def filter_complete_years(monthly_df: DataFrame) -> DataFrame:
    """Keep only the years in which an area has data for every 15-minute slot."""
    year_start = make_date("year", lit(1), lit(1))
    slot_count = F.sum("slots").over(Window.partitionBy("area_id", "year"))
    is_complete = slot_count == slots_between(year_start, add_months(year_start, 12))
    return (
        monthly_df.withColumn("is_complete", is_complete)
        .filter("is_complete")
        .drop("is_complete")
    )


def count_surplus_months(monthly_df: DataFrame) -> DataFrame:
    """Count the complete years with a production surplus, per area and calendar month."""
    year_count = count("*")
    surplus_years = count_if(
        rounded_sort_key(SUFFICIENCY) > rounded_sort_key(lit(100.0))
    )
    by_month = filter_complete_years(monthly_df).groupBy("area_id", "month")
    return by_month.agg(
        *alias_columns(
            complete_years=year_count,
            surplus_years=surplus_years,
            min_pct=F.min(SUFFICIENCY),
            max_pct=F.max(SUFFICIENCY),
            is_recurring=(year_count >= _MIN_RECURRENCE_YEARS)
            & (surplus_years == year_count),
        )
    )


def rank_calendar_months(monthly_df: DataFrame) -> DataFrame:
    """Summarize each calendar month's self-sufficiency and demand ranks within complete years."""
    measures = create_map(
        lit("self_sufficiency"), SUFFICIENCY, lit("demand"), mean_rate(CONSUMPTION)
    )
    rank_window = Window.partitionBy("area_id", "measure", "year").orderBy(
        rounded_sort_key("figure").desc(), "month"
    )
    ranked_df = (
        filter_complete_years(monthly_df)
        .select(*AREA_MONTH, explode(measures).alias("measure", "figure"))
        .withColumn("rank", row_number().over(rank_window))
    )
    year_count = count("*")
    peak_years = count_if(col("rank") == 1)
    trough_years = count_if(col("rank") == 12)
    pattern = (
        when(year_count < _MIN_RECURRENCE_YEARS, "none")
        .when(peak_years == year_count, "peak")
        .when(trough_years == year_count, "trough")
        .otherwise("none")
    )
    return ranked_df.groupBy("area_id", "measure", "month").agg(
        *alias_columns(
            complete_years=year_count,
            best_rank=F.min("rank"),
            worst_rank=F.max("rank"),
            peak_years=peak_years,
            trough_years=trough_years,
            pattern=pattern,
        )
    )


def median_polish(monthly_df: DataFrame, iterations: int = 10) -> DataFrame:
    """Decompose self-sufficiency into a year level, a month effect and a residual.

    Uses Tukey's median polish. Medians isolate an outlier month in its residual, whereas means
    would bias the whole year. The data is repartitioned by area once, so no iteration shuffles.
    """
    pct = col(SUFFICIENCY)
    level = col("year_level")
    effect = col("month_effect")
    new_level = median(pct - effect).over(Window.partitionBy("area_id", "year"))
    new_effect = median(pct - level).over(Window.partitionBy("area_id", "month"))
    initial_effects = alias_columns(year_level=lit(0.0), month_effect=lit(0.0))
    fit_df = monthly_df.select(*AREA_MONTH, pct, *initial_effects).repartition(
        "area_id"
    )
    for _ in range(iterations):
        fit_df = fit_df.withColumn("year_level", new_level).withColumn(
            "month_effect", new_effect
        )
    return fit_df.withColumn("residual", pct - level - effect)


def wind_comovement(monthly_df: DataFrame) -> DataFrame:
    """Classify the co-movement of self-sufficiency and wind output. Requires wind totals."""
    diffs_df = monthly_df.select(
        *AREA_MONTH,
        *alias_columns(
            avg_wind=mean_rate(WIND),
            self_sufficiency_pct=col(SUFFICIENCY),
            wind_cover_pct=share_of_demand(WIND),
            sufficiency_diff=col(SUFFICIENCY) - previous_month_value(SUFFICIENCY),
            wind_diff=mean_rate(WIND) - previous_month_value(mean_rate(WIND)),
        ),
    )
    return diffs_df.withColumn(
        "direction", comovement_direction(col("sufficiency_diff"), col("wind_diff"))
    )


def year_to_date(daily_df: DataFrame) -> DataFrame:
    """Aggregate ``daily_totals`` per year, up to the calendar day on which the area's data ends."""

    def month_day_key(date: Column | str) -> Column:
        return month(date) * 100 + dayofmonth(date)

    area_window = Window.partitionBy("area_id")
    ytd_df = (
        daily_df.withColumn(
            "cutoff", month_day_key(F.max("local_date").over(area_window))
        )
        .filter(month_day_key("local_date") <= col("cutoff"))
        .groupBy("area_id", F.year("local_date").alias("year"), "cutoff")
        .agg(F.min("local_date").alias("first_date"), *rollup_aggs(daily_df))
    )
    pct = self_sufficiency()
    return ytd_df.select(
        "area_id",
        "year",
        "cutoff",
        "first_date",
        "slots",
        *alias_columns(
            avg_consumption=mean_rate(CONSUMPTION),
            self_sufficiency_pct=pct,
            change_points=pct - previous_period_value(pct, col("year"), area_window),
        ),
    )
