"""Inserts, updates and deletes on plain Parquet, using merge-on-read.

Revisions arrive months late, so overwriting the affected partitions would rewrite most of a table
for every batch. Instead, the changed rows are written to a delta folder and merged with the base
data on read. A folder is only visible once it is committed to the journal, so a failure at any
point leaves either the old or the new version intact. A table with a time column is also
partitioned by time block, so that an update can read just the affected partitions.
"""

import uuid
from collections.abc import Callable, Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    equal_null,
    isnull,
    lit,
    struct,
)
from pyspark.sql.types import DoubleType, StructType, TimestampType

from wattloom.functions.clock import time_block
from wattloom.functions.frames import keep_last_per_key
from wattloom.operators.distribution import (
    repartition_by_row_count,
    task_count_for_rows,
)
from wattloom.storage.folders import Folder, Journal

# Filters the rows of a table. It must depend only on the key columns.
RowFilter = Callable[[DataFrame], DataFrame]

_JOURNAL_FOLDER = "_versions"
_VERSION = "_version"
_DELETED = "_deleted"
_SETTLED = "_settled"
_BLOCK = "time_block"

# Merge this many delta folders with equal commit counts, to keep the folder count logarithmic.
_FOLDERS_PER_MERGE = 8


def everything(rows: DataFrame) -> DataFrame:
    """Return all rows unchanged. This is the default ``RowFilter``."""
    return rows


def build_key_filter(keys_df: DataFrame, **derived_columns: Column) -> RowFilter:
    """Build a semi-join filter on all columns of ``keys_df``: keys or their ``derived_columns``."""
    return lambda rows: (
        rows.withColumns(derived_columns)
        .join(keys_df, keys_df.columns, "left_semi")
        .select(rows.columns)
    )


class KeyedTable:
    """A Parquet table with one row per non-null key. Concurrent writers are not supported.

    The current row for a key is the one that sorts last by ``order``, or the last one written if
    there is no ``order``. Superseded files are retained, so a DataFrame returned by ``read`` stays
    valid. ``time`` names a timestamp column that must be non-null and determined by the key.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        order: Sequence[str] = (),
        time: str | None = None,
    ):
        self._spark = spark
        self._path = path
        self._schema = StructType.fromDDL(
            f"{schema}, {_DELETED} boolean, {_VERSION} bigint"
        )
        self._columns = self._schema.names[:-2]
        self._keys = list(keys)
        self._order = list(order)
        self._time = time
        self._stored_blocks: dict[str, list[int]] = {}
        self._journal = Journal(spark, f"{path}/{_JOURNAL_FOLDER}")

    @property
    def version(self) -> int:
        """The number of commits made so far."""
        return self._journal.latest()[0]

    def read(
        self,
        row_filter: RowFilter = everything,
        blocks: Collection[int] | None = None,
        row_count: int = 0,
    ) -> DataFrame:
        """Return the current rows matching ``row_filter`` in time ``blocks``. A new table is empty.

        ``row_count`` estimates the size of a filtered read and sets the parallelism of the merge.
        """
        _, base, deltas = self._state()
        base = self._paths(base, blocks)
        deltas = self._paths(deltas, blocks)
        if not deltas:
            return row_filter(self._scan(base)).select(self._columns)
        changes_df = row_filter(self._scan(deltas))
        if row_filter is everything:
            row_count = changes_df.count()
        if not base:
            return self._surviving(changes_df, row_count).select(self._columns)
        base_df = row_filter(self._scan(base))
        unchanged_df = base_df.join(changes_df, self._keys, "left_anti")
        if self._order:
            changes_df = changes_df.unionByName(
                base_df.join(changes_df, self._keys, "left_semi")
            )
        return unchanged_df.unionByName(self._surviving(changes_df, row_count)).select(
            self._columns
        )

    def history(self, row_filter: RowFilter = everything) -> DataFrame:
        """Scan the rows matching ``row_filter`` without merging, so superseded rows are included.

        Intended for callers that sort by key anyway and can call ``current`` afterwards.
        """
        _, base, deltas = self._state()
        base_df = self._scan(self._paths(base)).withColumn(_SETTLED, lit(True))
        changes_df = self._scan(self._paths(deltas)).withColumn(_SETTLED, lit(False))
        return row_filter(base_df.unionByName(changes_df))

    def current(
        self, history_df: DataFrame, partition_by: Sequence[str], columns: Sequence[str]
    ) -> DataFrame:
        """Return the current keys and ``columns`` of a history partitioned by ``partition_by``."""
        # Match join semantics: a change with a null in its key never replaces a base row.
        has_null_key = array_contains(array(*map(isnull, self._keys)), True)
        flagged_df = history_df.withColumn(_SETTLED, col(_SETTLED) & has_null_key)
        keys = list(dict.fromkeys([*partition_by, *self._keys]))
        order = [*self._order, _VERSION]
        latest_df = keep_last_per_key(
            flagged_df, [*keys, _SETTLED], order, [*columns, _DELETED]
        )
        return latest_df.filter(~col(_DELETED)).select(*keys, *columns)

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table with ``rows``."""
        version = self.version + 1
        base = self._write(self._stamped(rows, version, delete_where=None), version)
        self._journal.record(version, {"base": [base], "changes": {}})

    def compact(self) -> None:
        """Merge all deltas into a new base, so that reads are plain scans again."""
        self.replace(self.read())

    def compact_if_due(self) -> None:
        """Compact whenever the number of commits has doubled, to keep the amortized cost low."""
        version, _, deltas = self._state()
        pending_commits = sum(deltas.values())
        if pending_commits >= max(2 * _FOLDERS_PER_MERGE, version - pending_commits):
            self.compact()

    def upsert(
        self, rows: DataFrame, delete_where: Column | None = None, row_count: int = 0
    ) -> DataFrame:
        """Insert or replace rows by key, or delete their keys where ``delete_where`` is true.

        Without an ``order``, keys must be unique. Returns the affected keys, read from storage.
        ``row_count`` estimates the input size and sets the parallelism of time-partitioned writes.
        """
        previous_version, base, deltas = self._state()
        version = previous_version + 1
        versioned_df = self._stamped(rows, version, delete_where)
        folder = self._write(
            self._latest(versioned_df) if self._order else versioned_df,
            version,
            row_count,
        )
        deltas = self._consolidated(deltas | {folder: 1}, version)
        self._journal.record(version, {"base": base, "changes": deltas})
        return self._scan(self._paths([folder])).select(self._keys)

    def rewrite(
        self,
        rows: DataFrame,
        row_filter: RowFilter,
        blocks: Collection[int] | None = None,
        row_count: int = 0,
    ) -> None:
        """Replace the result of ``read(row_filter, blocks)`` with ``rows``, writing only the diff.

        ``row_count`` estimates the rows per side and sets the parallelism of the diff and write.
        """
        payload = struct(
            [column for column in self._columns if column not in self._keys]
        )
        old_df = self.read(row_filter, blocks, row_count).select(
            *self._keys, payload.alias("old")
        )
        new_df = rows.select(*self._keys, payload.alias("new"))
        old_df, new_df = (
            repartition_by_row_count(df, self._keys, row_count)
            for df in (old_df, new_df)
        )
        diff_df = old_df.join(new_df, self._keys, "full").filter(
            ~equal_null("old", "new")
        )
        self.upsert(
            diff_df.select(*self._keys, "new", "new.*"), isnull("new"), row_count
        )

    def unused_folders(self) -> list[str]:
        """Return superseded and orphaned folder paths, which are safe to delete if no job runs."""
        _, base, deltas = self._state()
        names = Folder(self._spark, self._path).names()
        return [
            f"{self._path}/{name}"
            for name in names
            if name not in (_JOURNAL_FOLDER, *base, *deltas)
        ]

    def _state(self) -> tuple[int, list[str], dict[str, int]]:
        """Return the version, the base folder if any, and the commit count of each delta folder."""
        version, state = self._journal.latest()
        return version, state.get("base", []), state.get("changes", {})

    def _paths(
        self, folders: Collection[str], blocks: Collection[int] | None = None
    ) -> list[str]:
        """Return the paths to scan, pruned to ``blocks`` to avoid listing other partitions."""
        if blocks is None:
            return [f"{self._path}/{folder}" for folder in folders]
        requested_blocks = set(blocks)
        return [
            f"{self._path}/{folder}/{_BLOCK}={block}"
            for folder in folders
            for block in self._blocks_in(folder)
            if block in requested_blocks
        ]

    def _blocks_in(self, folder: str) -> list[int]:
        if folder not in self._stored_blocks:
            names = Folder(self._spark, f"{self._path}/{folder}").names()
            if any(name.endswith(".parquet") for name in names):
                raise ValueError(
                    f"{self._path} is not stored by time block; build it again"
                )
            blocks = [
                name.partition("=")[2]
                for name in names
                if name.startswith(f"{_BLOCK}=")
            ]
            self._stored_blocks[folder] = list(map(int, blocks))
        return self._stored_blocks[folder]

    def _scan(self, paths: Sequence[str]) -> DataFrame:
        if not paths:
            null_exprs = [
                f"CAST(NULL AS {f.dataType.simpleString()}) `{f.name}`"
                for f in self._schema
            ]
            return self._spark.range(0).selectExpr(null_exprs).limit(0)
        return self._spark.read.schema(self._schema).parquet(
            *paths, recursiveFileLookup=True
        )

    def _stamped(
        self, rows: DataFrame, version: int, delete_where: Column | None
    ) -> DataFrame:
        is_deleted = (
            lit(False) if delete_where is None else delete_where.eqNullSafe(True)
        )
        return rows.withColumns({_DELETED: is_deleted, _VERSION: lit(version)}).to(
            self._schema
        )

    def _latest(self, rows: DataFrame) -> DataFrame:
        value_columns = [
            column for column in self._schema.names if column not in self._keys
        ]
        return keep_last_per_key(
            rows, self._keys, [*self._order, _VERSION], value_columns
        )

    def _merged(self, stored_df: DataFrame, row_count: int) -> DataFrame:
        """Shuffle, then deduplicate. Keys are unique per folder, so a map-side sort gains little."""
        return self._latest(repartition_by_row_count(stored_df, self._keys, row_count))

    def _surviving(self, stored_df: DataFrame, row_count: int) -> DataFrame:
        return self._merged(stored_df, row_count).filter(~col(_DELETED))

    def _by_block(self, rows: DataFrame, row_count: int) -> DataFrame:
        """Repartition each time block into few tasks, each of which sorts its rows on write."""
        rows = rows.withColumn(_BLOCK, time_block(self._time))
        num_partitions = task_count_for_rows(self._spark, row_count)
        if num_partitions <= self._spark.sparkContext.defaultParallelism:
            return rows.hint("rebalance", _BLOCK)
        return rows.repartitionByRange(num_partitions, _BLOCK, *self._keys)

    def _write(self, rows: DataFrame, version: int, row_count: int = 0) -> str:
        folder = f"v{version}-{uuid.uuid4().hex[:8]}"
        if self._time:
            partitioned_df = self._by_block(rows, row_count)
            partitioned_df.write.partitionBy(_BLOCK).parquet(f"{self._path}/{folder}")
        else:
            # Timestamps and measurements have high cardinality, so dictionary encoding wastes time.
            encoding_options = {
                f"parquet.enable.dictionary#{field.name}": False
                for field in self._schema
                if isinstance(field.dataType, TimestampType | DoubleType)
            }
            rows.write.options(**encoding_options).parquet(f"{self._path}/{folder}")
        return folder

    def _consolidated(self, deltas: dict[str, int], version: int) -> dict[str, int]:
        min_commits = min(deltas.values())
        folders_to_merge = [
            folder for folder, commits in deltas.items() if commits == min_commits
        ]
        if len(folders_to_merge) < _FOLDERS_PER_MERGE:
            return deltas
        stored_df = self._scan(self._paths(folders_to_merge))
        row_count = stored_df.count()
        merged_folder = self._write(
            self._merged(stored_df, row_count), version, row_count
        )
        self._stored_blocks.clear()
        larger_deltas = {
            folder: commits
            for folder, commits in deltas.items()
            if commits > min_commits
        }
        return self._consolidated(
            larger_deltas | {merged_folder: min_commits * len(folders_to_merge)},
            version,
        )
