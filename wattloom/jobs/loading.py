"""Exactly-once loading of newly downloaded meter files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from wattloom.functions.measures import alias_columns
from wattloom.operators.distribution import join_lookup, repartition_small_scan
from wattloom.operators.readings import parse_readings
from wattloom.storage.keyed import KeyedTable
from wattloom.storage.workspace import materialize, store_table

_FILE_KEYS = ["area_id", "file_name"]
_LINE_COLUMNS = ["area_id", "series", "file_name", "line_no", "ts_utc", "value"]
_LEDGER_SCHEMA = (
    "area_id bigint, file_name string, load_run int, rows_loaded bigint, first_ts timestamp, "
    "last_ts timestamp"
)


class IncrementalFileLoader:
    """Incrementally load parsed lines into a table, tracking source files in a ledger.

    Each run writes its lines and then its ledger entries under one run ID. If it fails in between,
    the next run reuses the ID and overwrites those lines instead of duplicating them.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        self._spark = spark
        self._lines_dir = f"{base_dir}/loaded_lines"
        self._ledger = KeyedTable(
            spark, f"{base_dir}/load_ledger", _LEDGER_SCHEMA, _FILE_KEYS
        )

    def ledger(self) -> DataFrame:
        """Return one row per loaded file, with its run ID, row count and timestamp range."""
        return self._ledger.read()

    def lines(self) -> DataFrame:
        """Return the lines from all committed runs."""
        stored_df = self._spark.read.parquet(self._lines_dir)
        return stored_df.filter(col("load_run") <= self._ledger.version)

    def load(self, files_df: DataFrame, raw_df: DataFrame) -> None:
        """Load the raw lines of the files in ``files_df`` that are not yet in the ledger."""
        run_id = self._ledger.version + 1
        pending_df = (
            files_df.select(_FILE_KEYS)
            .distinct()
            .join(self.ledger(), _FILE_KEYS, "left_anti")
        )
        new_files_df = materialize(pending_df)

        new_lines_df = join_lookup(
            repartition_small_scan(raw_df),
            new_files_df,
            _FILE_KEYS,
            ["line_no"],
            how="inner",
        )
        parsed_df = parse_readings(new_lines_df).select(_LINE_COLUMNS)
        stored_df = store_table(parsed_df, self._lines_dir, f"load_run={run_id}")

        file_stats_df = stored_df.groupBy(_FILE_KEYS).agg(
            *alias_columns(
                rows_loaded=count("*"),
                first_ts=F.min("ts_utc"),
                last_ts=F.max("ts_utc"),
            )
        )
        entries_df = new_files_df.join(file_stats_df, _FILE_KEYS, "left").fillna(
            {"rows_loaded": 0}
        )
        self._ledger.upsert(entries_df.withColumn("load_run", lit(run_id)))
