"""Joins and scans that adapt to the size of their input."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    equal_null,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    shiftright,
    struct,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from wattloom.storage.workspace import materialize

# Maximum row count and size in bytes for broadcasting a lookup table.
MAX_BROADCAST_ROWS_SETTING = "spark.wattloom.maxBroadcastRows"
MAX_BROADCAST_BYTES_SETTING = "spark.wattloom.maxBroadcastBytes"
# Maximum rows per task for a single join key.
MAX_KEY_ROWS_SETTING = "spark.wattloom.maxKeyRows"
# Target rows per task for sorts, aggregations and joins.
TASK_ROWS_SETTING = "spark.wattloom.taskRows"
_LIMITS = {
    MAX_BROADCAST_ROWS_SETTING: 500_000,
    MAX_BROADCAST_BYTES_SETTING: 32 << 20,
    MAX_KEY_ROWS_SETTING: 100_000,
    TASK_ROWS_SETTING: 750_000,
}

# Only the N most frequent keys are salted; any other key has less than 1/N of the rows.
_MAX_SALTED_KEYS = 50_000

_SALT, _SALTS = "_salt", "_salts"

# Approximate rows per Parquet row group, which cannot be split across tasks.
_ROWS_PER_SPLIT = 500_000


def _get_limit(spark: SparkSession, setting: str) -> int:
    return int(spark.conf.get(setting, str(_LIMITS[setting])))


def _estimate_bytes(value: Column, data_type: DataType) -> Column:
    """Estimate the in-memory size of a value within a row, in bytes."""
    base_bytes = lit(8).cast("long")
    if isinstance(data_type, StructType):
        return sum(
            (_estimate_bytes(value[field.name], field.dataType) for field in data_type),
            base_bytes,
        )
    if isinstance(data_type, ArrayType):
        array_bytes = aggregate(
            value,
            base_bytes,
            lambda acc, x: acc + _estimate_bytes(x, data_type.elementType),
        )
        return coalesce(array_bytes, base_bytes)
    if isinstance(data_type, StringType | BinaryType | MapType):
        return base_bytes + coalesce(octet_length(value.cast("string")), lit(0))
    return base_bytes


def _join_on_keys(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    conditions = [equal_null(key, alias) for key, alias in key_aliases.items()]
    return rows.join(table.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )


class Lookup:
    """A lookup table with few rows per key, for joining to data whose keys may be skewed.

    The table's size is computed eagerly, so it should be materialized. It is broadcast if it is
    within both the row and byte limits. Otherwise the join shuffles, and only hot keys are salted,
    each in proportion to its row count. Finding them takes a pass over the rows, unless ``demand``
    supplies the expected row count per key: either as a column of the table, or as a separate
    DataFrame with a ``count`` grouped by a subset of the keys.
    """

    def __init__(
        self,
        table: DataFrame,
        keys: Sequence[str],
        demand: str | DataFrame | None = None,
    ):
        spark = table.sparkSession
        row_bytes = _estimate_bytes(struct("*"), table.schema)
        self.size, total_bytes = table.agg(count("*"), F.sum(row_bytes)).first()
        within_row_limit = self.size <= _get_limit(spark, MAX_BROADCAST_ROWS_SETTING)
        within_byte_limit = (total_bytes or 0) <= _get_limit(
            spark, MAX_BROADCAST_BYTES_SETTING
        )
        self.is_small = within_row_limit and within_byte_limit
        self._table = table
        self._keys = list(keys)
        if isinstance(demand, str):
            demand = table.select(*keys, col(demand).alias("count"))
        self._demand = demand

    def join(
        self, rows: DataFrame, spread_by: Sequence[str], how: str = "left"
    ) -> DataFrame:
        """Join the table to ``rows`` on null-safe keys. Any salt is hashed from ``spread_by``."""
        if self.is_small:
            return _join_on_keys(rows, broadcast(self._table), self._keys, how)
        rows, table = self.salted(rows, spread_by)
        return _join_on_keys(rows, table.hint("merge"), [*self._keys, _SALT], how).drop(
            _SALT
        )

    def salted(
        self, rows: DataFrame, spread_by: Sequence[str]
    ) -> tuple[DataFrame, DataFrame]:
        """Return the salted rows, and the table with each key replicated once per salt value."""
        max_key_rows = _get_limit(rows.sparkSession, MAX_KEY_ROWS_SETTING)
        key_counts = (
            rows.groupBy(self._keys).count() if self._demand is None else self._demand
        )
        row_count = col("count")
        group_keys = key_counts.drop("count").columns
        hot_keys = (
            key_counts.filter(row_count > max_key_rows)
            .orderBy(row_count.desc())
            .limit(_MAX_SALTED_KEYS)
        )
        salt_counts = materialize(
            hot_keys.select(*group_keys, ceil(row_count / max_key_rows).alias(_SALTS))
        )
        num_salts = coalesce(_SALTS, lit(1))

        def with_salt(df: DataFrame, salt: Column) -> DataFrame:
            joined_df = _join_on_keys(df, broadcast(salt_counts), group_keys, "left")
            return joined_df.withColumn(_SALT, salt).drop(_SALTS)

        return (
            with_salt(rows, pmod(xxhash64(*spread_by), num_salts)),
            with_salt(self._table, explode(sequence(lit(0), num_salts - 1))),
        )


def join_lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Join ``table`` to ``rows`` through a single-use ``Lookup``."""
    return Lookup(table, keys).join(rows, spread_by, how)


def task_count_for_rows(spark: SparkSession, row_count: int) -> int:
    """Return the number of tasks needed for ``row_count`` rows at the target task size."""
    return -(-row_count // _get_limit(spark, TASK_ROWS_SETTING))


def repartition_by_row_count(
    rows: DataFrame, keys: Sequence[str], row_count: int
) -> DataFrame:
    """Repartition by ``keys``, deriving the number of partitions from ``row_count``.

    Adaptive query execution (AQE) sizes partitions by compressed bytes, which are very few per
    reading, and never exceeds the session's shuffle partition count. The choice is left to AQE
    only when one task per core is enough.
    """
    num_partitions = task_count_for_rows(rows.sparkSession, row_count)
    if num_partitions <= rows.sparkSession.sparkContext.defaultParallelism:
        return rows.repartition(*keys)
    return rows.repartition(num_partitions, *keys)


def fixed_task_count(spark: SparkSession, row_count: int = 0) -> int:
    """Return a partition count for rows that expand after a shuffle, to ``row_count`` if known.

    Without an explicit count, AQE would coalesce partitions based on their size before expansion.
    """
    shuffle_partitions = spark.conf.get("spark.sql.shuffle.partitions", None)
    cores = spark.sparkContext.defaultParallelism
    return max(
        cores, int(shuffle_partitions or 0), task_count_for_rows(spark, row_count)
    )


def has_split_per_core(spark: SparkSession, rows: int) -> bool:
    """Return whether a table with this row count has at least one file split per core."""
    return rows >= spark.sparkContext.defaultParallelism * _ROWS_PER_SPLIT


def repartition_small_scan(raw_df: DataFrame) -> DataFrame:
    """Repartition a raw table that is too small to give every core a file split.

    Parsing a line costs several times more than shuffling it. Larger tables are returned unchanged.
    """
    if has_split_per_core(raw_df.sparkSession, raw_df.count()):
        return raw_df
    cores = raw_df.sparkSession.sparkContext.defaultParallelism
    return raw_df.repartition(
        cores, raw_df.columns[0], "file_name", shiftright("line_no", 10)
    )
