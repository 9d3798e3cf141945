"""Compute IQR fences per series and group flagged readings into outlier episodes."""

import functools
import itertools
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, max_by, percentile_approx

from wattloom.conventions import AREA_SERIES, IQR_MULTIPLIER, METER_STEP
from wattloom.functions.measures import alias_columns
from wattloom.operators.distribution import Lookup
from wattloom.operators.layout import SeriesLayout
from wattloom.operators.quartiles import (
    QUARTILES,
    exact_quartiles,
    is_high_outlier,
    is_low_outlier,
    is_outlier,
    ranked_quartiles,
    with_fences,
)
from wattloom.operators.readings import drop_incomplete, latest_readings
from wattloom.operators.runs import find_consecutive_runs
from wattloom.operators.series import max_series_rows, apply_per_series
from wattloom.storage.workspace import materialize


def compute_series_fences(
    raw_df: DataFrame,
    keys: Sequence[str] = AREA_SERIES,
    fence_width: float = IQR_MULTIPLIER,
    rank_error: float | None = None,
) -> DataFrame:
    """Compute the quartiles, IQR fences and low and high outlier counts of each series.

    Quartiles are exact by default, or approximate if ``rank_error`` is set. The counts are always
    exact for the returned fences.
    """
    value = col("value")

    def transform(readings: DataFrame, layout: SeriesLayout) -> DataFrame:
        df = drop_incomplete(readings)
        if rank_error is None:
            df = layout.with_quartiles(df)
        else:
            approx_quartiles = percentile_approx(
                value, QUARTILES, round(1 / rank_error)
            )
            df = layout.with_totals(df, quartiles=approx_quartiles)
        return (
            with_fences(df, fence_width)
            .groupBy(*keys)
            .agg(
                count("*").alias("n"),
                *[
                    F.min(name).alias(name)
                    for name in ("q1", "q3", "lower_fence", "upper_fence")
                ],
                count_if(is_low_outlier(value)).alias("low_outliers"),
                count_if(is_high_outlier(value)).alias("high_outliers"),
            )
        )

    return apply_per_series(raw_df, keys, transform, latest_readings)


def _check_fences(
    df: DataFrame, keys: list[str], fence_width: float, exceeds_row_limit: bool
) -> DataFrame:
    """Return each series' row count, its fences and whether all its values lie within them."""
    stats = alias_columns(n=count("*"), lowest=F.min("value"), highest=F.max("value"))
    if exceeds_row_limit:
        summary = df.groupBy(keys).agg(*stats).join(ranked_quartiles(df, keys), keys)
    else:
        summary = df.groupBy(keys).agg(*stats, exact_quartiles().alias("quartiles"))
    has_converged = ~is_outlier(col("lowest")) & ~is_outlier(col("highest"))
    return with_fences(summary, fence_width).select(
        *keys, "n", "lower_fence", "upper_fence", has_converged.alias("settled")
    )


def compute_converged_fences(
    readings: DataFrame,
    keys: Sequence[str] = AREA_SERIES,
    fence_width: float = IQR_MULTIPLIER,
) -> DataFrame:
    """Iteratively remove each series' outliers and recompute its fences until no outliers remain.

    Large outliers widen the fences and mask smaller ones. Each iteration reads only the positive
    values of the series that have not yet converged.
    """
    keys = list(keys)
    remaining_df = materialize(drop_incomplete(readings).filter(col("value") > 0))
    max_length = remaining_df.groupBy(keys).count().agg(F.max("count")).first()[0] or 0
    exceeds_row_limit = max_length > max_series_rows(readings.sparkSession)

    results = []
    for iteration in itertools.count(1):
        fences = materialize(
            _check_fences(remaining_df, keys, fence_width, exceeds_row_limit)
        )
        results.append(fences.withColumn("number", lit(iteration)))
        unconverged = Lookup(fences.filter(~col("settled")), keys)
        if not unconverged.size:
            break
        joined_df = unconverged.join(remaining_df, spread_by=["ts_utc"], how="inner")
        remaining_df = materialize(
            joined_df.filter(~is_outlier(col("value"))).select(remaining_df.columns)
        )

    return (
        functools.reduce(DataFrame.unionByName, results)
        .groupBy(keys)
        .agg(
            *alias_columns(
                start_count=F.max("n"),
                rounds=F.max("number"),
                removed_count=F.max("n") - F.min("n"),
                lower_fence=max_by("lower_fence", "number"),
                upper_fence=max_by("upper_fence", "number"),
            )
        )
    )


def find_outlier_episodes(spans: DataFrame) -> DataFrame:
    """Find runs of outlier slots, counting those also flagged in another series of the area."""
    flagged_series_count = count("*").over(Window.partitionBy("area_id", "ts_utc"))
    outliers = spans.filter("is_outlier").select(
        *AREA_SERIES,
        "ts_utc",
        "value",
        (flagged_series_count > 1).cast("long").alias("shared"),
    )
    runs = find_consecutive_runs(
        outliers,
        AREA_SERIES,
        METER_STEP,
        ["value", "shared"],
        minima=["value"],
        maxima=["value"],
    )
    return runs.select(
        *AREA_SERIES,
        "first_slot",
        "last_slot",
        "slots",
        "min_value",
        "max_value",
        *alias_columns(
            mean_value=col("sum_value") / col("slots"), shared_slots=col("sum_shared")
        ),
    )
