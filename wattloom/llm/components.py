"""Connected components over an edge table, plus a union-find for pruning edges within a task."""

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, least, lit, stack, when

from wattloom.functions.measures import alias_columns
from wattloom.operators.distribution import Lookup
from wattloom.storage.workspace import materialize

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup at the end of each step.

    Steps that materialize their results never reread their shuffle files, so peak disk usage is
    that of the largest step rather than the sum of all steps.
    """
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_setting)


def union_components(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge the components of each pair in place, labelling each component by its lowest index."""
    while (unmerged := labels[left] != labels[right]).any():
        left = labels[left[unmerged]]
        right = labels[right[unmerged]]
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := labels[labels], labels):
            labels[:] = grandparents


def _find_parents(edges: DataFrame) -> DataFrame:
    """Return the minimum of each node and its neighbours, and whether it is a star centre or leaf."""
    adjacency = edges.select(
        stack(lit(2), "left", "right", "right", "left").alias("node", "neighbour")
    )
    min_neighbour = F.min("neighbour")
    max_neighbour = F.max("neighbour")
    in_star = (min_neighbour > col("node")) | (min_neighbour == max_neighbour)
    return adjacency.groupBy("node").agg(
        *alias_columns(root=least(min_neighbour, col("node")), in_star=in_star)
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in a materialized edge table to ``root``, the lowest node in its component.

    ``edges`` has the integer columns ``left`` and ``right``, in any order and possibly with
    duplicates. Each iteration reconnects every node's lower neighbours to its grandparent, which
    halves all paths without adding edges, until only stars remain. Minima are pre-aggregated and
    high-degree nodes are salted, so components can be of any size. Each iteration is materialized.
    """
    edges = edges.filter(col("left") != col("right"))
    while (
        not (parents := materialize(_find_parents(edges)))
        .filter(~col("in_star"))
        .isEmpty()
    ):
        parent_lookup = Lookup(parents.select("node", "root"), ["node"])
        directed_edges = edges.selectExpr(
            "greatest(left, right) AS node", "least(left, right) AS low"
        )
        node_to_relink = when(col("low") == col("root"), col("node")).otherwise(
            col("low")
        )
        parent_edges = parent_lookup.join(directed_edges, ["low"]).select(
            alias_columns(left=node_to_relink, node=col("root"))
        )
        edges = materialize(
            parent_lookup.join(parent_edges, ["left"]).selectExpr(
                "left", "root AS right"
            )
        )
    return parents.select("node", "root")


def min_per_component(nodes: DataFrame, edges: DataFrame, column: str) -> DataFrame:
    """Return the connected rows of ``nodes``, with ``column`` set to its per-component minimum."""
    members = materialize(nodes.join(connected_components(edges), "node"))
    minima = members.groupBy("root").agg(
        F.min(column).alias(column), count("*").alias("members")
    )
    min_lookup = Lookup(materialize(minima), ["root"], demand="members")
    return min_lookup.join(members.drop(column), ["node"]).select(nodes.columns)
