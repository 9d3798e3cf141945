"""Global running totals without a single-partition window over the whole table."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    spark_partition_id,
    struct,
)

from wattloom.storage.workspace import materialize


def with_running_totals(
    df: DataFrame, order: Sequence[Column | str], measures: Mapping[str, Column]
) -> DataFrame:
    """Add a running total for each named measure, up to and including the current row.

    Rows are range-partitioned and materialized so that task retries cannot change the sampled
    boundaries. Each partition is then summed independently and offset by the totals of the preceding
    partitions. The offsets have one row per shuffle partition, so they can be broadcast.
    """
    partitioned = df.repartitionByRange(*order)
    materialized = materialize(partitioned.withColumn("_range", spark_partition_id()))
    totals = materialized.groupBy("_range").agg(
        *[F.sum(expr).alias(name) for name, expr in measures.items()]
    )
    preceding_window = Window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offset_cols = [
        coalesce(F.sum(name).over(preceding_window), lit(0)).alias(name)
        for name in measures
    ]
    offsets = totals.select("_range", struct(*offset_cols).alias("_before"))

    running_window = (
        Window.partitionBy("_range")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        materialized.withColumns(
            {name: F.sum(expr).over(running_window) for name, expr in measures.items()}
        )
        .join(broadcast(offsets), "_range")
        .withColumns({name: col(name) + col("_before")[name] for name in measures})
        .drop("_range", "_before")
    )
