"""Find typical daily load shapes by k-means clustering across all areas and days."""

from typing import NamedTuple

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    broadcast,
    col,
    collect_list,
    count,
    get,
    lit,
    size,
    sort_array,
    struct,
    transform,
    zip_with,
)

from wattloom.functions.clock import local_date, local_hour
from wattloom.functions.measures import alias_columns
from wattloom.storage.workspace import materialize

_HOURS = 24
_DAY_KEYS = ["area_id", "local_date"]
_SHAPES_PER_TASK = 200_000


class ShapeClusters(NamedTuple):
    """Each day's cluster assignment, and each cluster's centroid of 24 hourly values."""

    days: DataFrame
    centres: DataFrame


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def daily_shapes(spans: DataFrame) -> DataFrame:
    """Compute hourly means, normalized by their daily mean, from one series' ``clean_spans``.

    Repaired readings and outliers are excluded, as are days without data in all 24 local hours.
    """
    hourly_means = (
        spans.filter(~col("is_repaired") & ~col("is_outlier"))
        .groupBy(
            "area_id",
            *alias_columns(local_date=local_date("ts_utc"), hour=local_hour("ts_utc")),
        )
        .agg(avg("value").alias("mean"))
    )
    means = sort_array(collect_list(struct("hour", "mean")))["mean"]
    shape = transform("means", lambda mean: mean / col("day_level"))
    return (
        hourly_means.groupBy(_DAY_KEYS)
        .agg(means.alias("means"))
        .filter(size("means") == _HOURS)
        .withColumn("day_level", _array_sum(col("means")) / _HOURS)
        .select(*_DAY_KEYS, "day_level", shape.alias("shape"))
    )


def cluster_shapes(shapes: DataFrame, k: int = 4, seed: int = 1) -> ShapeClusters:
    """Cluster the shapes. ``distance`` is the squared distance from a day to its centroid."""
    shapes = materialize(shapes)
    num_days = shapes.count()
    if num_days:
        points = shapes.withColumn("features", array_to_vector("shape"))
        # Seeded initialization samples by position, so partitions and order must be deterministic.
        num_partitions = num_days // _SHAPES_PER_TASK + 1
        training = points.repartition(num_partitions, *_DAY_KEYS).sortWithinPartitions(
            _DAY_KEYS
        )
        model = KMeans(k=k, seed=seed, maxIter=100, predictionCol="cluster_id").fit(
            training
        )
        assignments = model.transform(points)
    else:
        assignments = shapes.withColumn("cluster_id", lit(0))

    centroid = array([avg(get("shape", hour)) for hour in range(_HOURS)])
    by_cluster = assignments.groupBy("cluster_id")
    centroids = materialize(
        by_cluster.agg(*alias_columns(days=count("*"), centre=centroid))
    )
    distance = _array_sum(zip_with("shape", "centre", lambda x, y: (x - y) * (x - y)))
    joined = assignments.join(broadcast(centroids), "cluster_id")
    return ShapeClusters(
        joined.select(
            *_DAY_KEYS, "day_level", "cluster_id", distance.alias("distance")
        ),
        centroids,
    )
