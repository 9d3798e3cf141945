"""Find runs of consecutive time slots (gaps and islands)."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lag, unix_micros, when

from wattloom.functions.clock import add_steps, to_micros, time_block


def find_consecutive_runs(
    df: DataFrame,
    keys: Sequence[str],
    step: timedelta,
    sums: Sequence[str] = (),
    minima: Sequence[str] = (),
    maxima: Sequence[str] = (),
) -> DataFrame:
    """Return one row per maximal run of timestamps exactly one step apart.

    Assumes each series is aligned to a single time grid. The output has ``first_slot``,
    ``last_slot`` and ``slots``, plus ``sum_<column>``, ``min_<column>`` and ``max_<column>`` for
    the listed columns. Runs are first found within each time block. Only partial runs that touch a
    block boundary, at most two per block, are merged in a window over the whole series.
    """
    aggregations = [
        (f"{prefix}_{column}", agg_func, column)
        for prefix, agg_func, columns in (
            ("sum", F.sum, sums),
            ("min", F.min, minima),
            ("max", F.max, maxima),
        )
        for column in columns
    ]
    if "time_block" not in df.columns:
        df = df.withColumn("time_block", time_block("ts_utc"))

    row_number = F.row_number().over(
        Window.partitionBy(*keys, "time_block").orderBy("ts_utc")
    )
    partial_runs = (
        df.withColumn(
            "fragment",
            unix_micros("ts_utc") - row_number.cast("long") * to_micros(step),
        )
        .groupBy(*keys, "time_block", "fragment")
        .agg(
            F.min("ts_utc").alias("first_slot"),
            F.max("ts_utc").alias("last_slot"),
            count("*").alias("slots"),
            *[agg_func(column).alias(name) for name, agg_func, column in aggregations],
        )
    )

    previous_slot = add_steps("first_slot", -1, step)
    next_slot = add_steps("last_slot", 1, step)
    enclosing_block = when(
        time_block(previous_slot) == time_block(next_slot), col("time_block")
    )
    window = Window.partitionBy(*keys, "enclosing_block").orderBy("first_slot")
    is_run_start = ~lag("last_slot").over(window).eqNullSafe(previous_slot)
    return (
        partial_runs.withColumn("enclosing_block", enclosing_block)
        .withColumn("run", count_if(is_run_start).over(window))
        .groupBy(*keys, "enclosing_block", "run")
        .agg(
            F.min("first_slot").alias("first_slot"),
            F.max("last_slot").alias("last_slot"),
            F.sum("slots").alias("slots"),
            *[agg_func(name).alias(name) for name, agg_func, _ in aggregations],
        )
        .drop("enclosing_block", "run")
    )
