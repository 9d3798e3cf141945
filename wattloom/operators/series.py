"""Apply an operator to every series with skew-aware partitioning.

A series is identified by its keys. The first key is its owner: its area, folder or zone.
Rows are counted per owner before they are shuffled, and the count selects one of four strategies:

- Ordinary owners are hash-partitioned into shared tasks, whose number scales with the row count.
- Large owners each get a dedicated task.
- Hot owners, which exceed one core's share of rows, are deduplicated before partitioning by series.
- Only series that are still too large for one task after that are split into slices.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count,
    desc,
    grouping,
    isnotnull,
    isnull,
    lit,
    pmod,
    when,
)

from wattloom.operators.distribution import (
    Lookup,
    has_split_per_core,
    fixed_task_count,
    repartition_by_row_count,
    task_count_for_rows,
)
from wattloom.operators.layout import SLICE, SeriesLayout, SlicedSeries, WholeSeries
from wattloom.operators.readings import parse_readings
from wattloom.storage.workspace import materialize

# Maximum number of rows from one series that a single task may process.
MAX_SERIES_ROWS_SETTING = "spark.wattloom.maxSeriesRows"
_MAX_SERIES_ROWS = 2_000_000

# Below this row count, an owner does not justify the overhead of a dedicated task.
_MIN_LARGE_ROWS = 20_000

# Below this row count, processing an owner in one task is faster than an extra pass over its rows.
_MIN_HOT_ROWS = 250_000

# Up to this many hot owners are selected with a pushed-down filter. Above that, a join is used.
_MAX_LISTED_OWNERS = 1_000

_TASK, _SIZE = "_task", "_size"

# Takes rows and their series keys; returns typed rows that retain those keys.
Prepare = Callable[[DataFrame, Sequence[str]], DataFrame]


def max_series_rows(spark: SparkSession) -> int:
    """Return the session's limit on the number of rows from one series in a single task."""
    return int(spark.conf.get(MAX_SERIES_ROWS_SETTING, str(_MAX_SERIES_ROWS)))


class _OwnerSplit(NamedTuple):
    """Input rows split by their owner's row count."""

    ordinary: DataFrame
    # Rows of owners that exceed one core's share, or None if there are none.
    hot: DataFrame | None
    # Ordinary owners that exceed a quarter of one core's share, largest first.
    large: list
    total_rows: int
    # Number of hot rows, or the total row count if there are too many hot owners to list.
    hot_rows: int


def _split_oversized(
    rows: DataFrame, group_keys: Sequence[str], oversized: DataFrame
) -> tuple[DataFrame, ...]:
    """Split rows into groups absent from ``oversized`` and groups that have a ``count`` in it."""
    size_lookup = Lookup(
        oversized.withColumnRenamed("count", _SIZE), group_keys, demand=_SIZE
    )
    joined = size_lookup.join(rows, spread_by=rows.columns)
    return tuple(
        joined.filter(predicate(_SIZE)).drop(_SIZE) for predicate in (isnull, isnotnull)
    )


def _find_oversized_units(
    rows: DataFrame, group_keys: Sequence[str], limit: int
) -> DataFrame:
    return materialize(rows.groupBy(*group_keys).count().filter(col("count") > limit))


def _split_by_owner_size(rows: DataFrame, owner: str) -> _OwnerSplit:
    spark = rows.sparkSession
    counts = rows.rollup(owner).agg(
        count("*").alias("n"), grouping(owner).alias("is_total")
    )
    top_counts = counts.orderBy(desc("is_total"), desc("n")).take(
        _MAX_LISTED_OWNERS + 2
    )
    total_rows = top_counts.pop(0).n if top_counts else 0
    rows_per_core = total_rows // spark.sparkContext.defaultParallelism
    limit = min(max(rows_per_core, _MIN_HOT_ROWS), max_series_rows(spark))
    hot_owners = [row[owner] for row in top_counts if row.n > limit]
    large_owners = [
        row[owner]
        for row in top_counts
        if max(rows_per_core // 4, _MIN_LARGE_ROWS) < row.n <= limit
    ]
    if not hot_owners:
        return _OwnerSplit(rows, None, large_owners, total_rows, 0)
    if len(hot_owners) > _MAX_LISTED_OWNERS or None in hot_owners:
        split_dfs = _split_oversized(
            rows, [owner], _find_oversized_units(rows, [owner], limit)
        )
        return _OwnerSplit(*split_dfs, large_owners, total_rows, total_rows)
    is_hot = isnotnull(owner) & col(owner).isin(hot_owners)
    hot_row_count = sum(row.n for row in top_counts if row.n > limit)
    return _OwnerSplit(
        rows.filter(~is_hot),
        rows.filter(is_hot),
        large_owners,
        total_rows,
        hot_row_count,
    )


def _repartition_by_unit(
    rows: DataFrame, group_keys: Sequence[str], large_owners: list, row_count: int
) -> DataFrame:
    """Repartition so that rows with the same ``group_keys`` are processed by one task.

    Hash partitioning could put several large owners in one task, so each gets a dedicated task
    that is scheduled first. In that case, the output includes a task ID column.
    """
    hash_keys = [key for key in group_keys if key in rows.columns]
    if not large_owners:
        return repartition_by_row_count(rows, hash_keys, row_count)
    shared_tasks = fixed_task_count(rows.sparkSession, row_count)
    rank = array_position(lit(large_owners), col(group_keys[0]))
    task_id = when(rank > 0, rank - 1).otherwise(
        len(large_owners) + pmod(F.hash(*hash_keys), lit(shared_tasks))
    )
    return rows.withColumn(_TASK, task_id.cast("int")).repartitionById(
        len(large_owners) + shared_tasks, _TASK
    )


def as_they_are(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows unchanged, as a no-op ``prepare`` step."""
    return rows


def apply_per_series(
    rows: DataFrame,
    keys: Sequence[str],
    transform: Callable[[DataFrame, SeriesLayout], DataFrame],
    prepare: Prepare = as_they_are,
    order: Sequence[str] = ("ts_utc",),
    together: bool = False,
) -> DataFrame:
    """Apply ``prepare`` and then ``transform`` to every series, using a layout suited to its size.

    Rows are counted eagerly, so they should be cheap to scan. Non-hot owners are shuffled once and
    then processed within their partitions. Hot owners are prepared across many tasks, which lets
    an aggregating ``prepare`` deduplicate them. Raw cells are parsed before the shuffle to avoid
    shuffling text, unless the scan is too small to parse on all cores.

    ``order`` must be unique within a prepared series. ``together`` co-locates all series of an
    owner and sizes them as one group, for transforms that compare them.
    """
    return apply_per_series_with_count(rows, keys, transform, prepare, order, together)[
        0
    ]


def apply_per_series_with_count(
    rows: DataFrame,
    keys: Sequence[str],
    transform: Callable[[DataFrame, SeriesLayout], DataFrame],
    prepare: Prepare = as_they_are,
    order: Sequence[str] = ("ts_utc",),
    together: bool = False,
) -> tuple[DataFrame, int]:
    """Return the ``apply_per_series`` result and the input row count, for sizing later steps."""
    spark = rows.sparkSession
    owner, *member_keys = keys
    group_keys = [owner] if together else keys
    ordinary_df, hot_df, large_owners, total_rows, hot_row_count = _split_by_owner_size(
        rows, owner
    )
    if "time_text" in rows.columns and has_split_per_core(spark, total_rows):
        ordinary_df = parse_readings(ordinary_df)

    # Include the task ID in the keys so that Spark knows no further shuffle is needed.
    layout = WholeSeries(
        [owner, _TASK] if large_owners else [owner], member_keys, order
    )
    partitioned = _repartition_by_unit(
        ordinary_df, group_keys, large_owners, total_rows
    )
    result = transform(prepare(partitioned, layout.keys), layout).drop(_TASK)
    if hot_df is None:
        return result, total_rows

    # Duplicate downloads compress so well that one file split can hold enough rows for many tasks.
    if "time_text" in rows.columns and task_count_for_rows(spark, hot_row_count) > 1:
        hot_df = repartition_by_row_count(hot_df, hot_df.columns, hot_row_count)
    hot_df = materialize(prepare(hot_df, keys))
    limit = max_series_rows(spark)
    oversized_groups = _find_oversized_units(hot_df, group_keys, limit)
    if oversized_row_count := oversized_groups.agg(F.sum("count")).first()[0]:
        hot_df, oversized_df = _split_oversized(hot_df, group_keys, oversized_groups)
        sliced_layout = SlicedSeries([owner], member_keys, order)
        num_slices = max(
            spark.sparkContext.defaultParallelism, 2 * oversized_row_count // limit
        )
        result = result.unionByName(
            transform(sliced_layout.cut(oversized_df, num_slices), sliced_layout).drop(
                SLICE
            )
        )
    hot_result = transform(
        repartition_by_row_count(hot_df, group_keys, hot_row_count),
        WholeSeries([owner], member_keys, order),
    )
    return result.unionByName(hot_result), total_rows


def prepare_series(rows: DataFrame, keys: Sequence[str], prepare: Prepare) -> DataFrame:
    """Run only the ``prepare`` step of ``apply_per_series``: one shuffle, leaving each series sorted."""
    return apply_per_series(rows, keys, lambda series, layout: series, prepare)
