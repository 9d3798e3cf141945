"""Exact quartiles and IQR-based outlier fences."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    floor,
    get,
    percentile,
    spark_partition_id,
    when,
)

from wattloom.conventions import IQR_MULTIPLIER
from wattloom.operators.distribution import fixed_task_count, join_lookup
from wattloom.storage.workspace import materialize

QUARTILES = [0.25, 0.75]

# Values within this tolerance of a fence count as on it, so floating-point error cannot flag them.
_FENCE_TOLERANCE = 1e-9


def exact_quartiles(value: Column | str = "value") -> Column:
    """Return an aggregate for linearly interpolated Q1 and Q3. Holds all distinct values in memory."""
    return percentile(value, QUARTILES)


def ranked_quartiles(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute exact ``quartiles`` of ``value`` per series, for series too large to fit in memory.

    Distinct values are counted and range-partitioned. The partition sizes identify which partitions
    contain the four ranks adjacent to the quartiles, and only those are sorted.
    """
    counts = df.dropna(subset=["value"]).groupBy(*keys, "value").count()
    partitioned = counts.repartitionByRange(
        fixed_task_count(df.sparkSession), *keys, "value"
    )
    value_counts = materialize(partitioned.withColumn("range", spark_partition_id()))

    series_window = Window.partitionBy(*keys)
    range_keys = [*keys, "range"]
    size, offset = col("size"), col("before")
    range_sizes = value_counts.groupBy(range_keys).agg(F.sum("count").alias("size"))
    range_offsets = range_sizes.withColumns(
        {
            "n": F.sum(size).over(series_window),
            "before": F.sum(size).over(series_window.orderBy("range")) - size,
        }
    )
    positions = [quartile * (col("n") - 1) for quartile in QUARTILES]
    contains_q1, contains_q3 = (
        (ceil(p) >= offset) & (floor(p) < offset + size) for p in positions
    )
    quartile_ranges = materialize(range_offsets.filter(contains_q1 | contains_q3))

    def get_value_at_rank(rank: Column) -> Column:
        return F.min(when(col("values_so_far") > rank, col("value")))

    def interpolate_quartile(position: Column) -> Column:
        lower = get_value_at_rank(floor(position))
        upper = get_value_at_rank(ceil(position))
        return lower + (upper - lower) * (position - floor(position))

    running_count = F.sum("count").over(Window.partitionBy(range_keys).orderBy("value"))
    return (
        join_lookup(
            value_counts, quartile_ranges, range_keys, spread_by=["value"], how="inner"
        )
        .withColumn("values_so_far", offset + running_count)
        .groupBy(*keys, "n")
        .agg(array(*map(interpolate_quartile, positions)).alias("quartiles"))
        .drop("n")
    )


def with_fences(df: DataFrame, iqr_multiplier: float = IQR_MULTIPLIER) -> DataFrame:
    """Replace the ``quartiles`` array with ``q1``, ``q3``, ``lower_fence`` and ``upper_fence``."""
    q1 = get("quartiles", 0)
    q3 = get("quartiles", 1)
    margin = iqr_multiplier * (q3 - q1)
    fences = {
        "q1": q1,
        "q3": q3,
        "lower_fence": q1 - margin,
        "upper_fence": q3 + margin,
    }
    return df.withColumns(fences).drop("quartiles")


def is_low_outlier(value: Column) -> Column:
    """Check whether a positive value is below the row's ``lower_fence``.

    Zero and negative readings are errors to repair, so they are never outliers.
    """
    return (value > 0) & (value < col("lower_fence") - _FENCE_TOLERANCE)


def is_high_outlier(value: Column) -> Column:
    """Check whether a positive value is above the row's ``upper_fence``."""
    return (value > 0) & (value > col("upper_fence") + _FENCE_TOLERANCE)


def is_outlier(value: Column) -> Column:
    """Check whether a positive value is outside the row's fences."""
    return is_low_outlier(value) | is_high_outlier(value)
