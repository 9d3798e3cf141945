"""Backfill a live table by replaying historical data through its streaming query.

The data is moved to a watched folder in several batches. For each batch, the query resumes from
its checkpoint and stops once it has caught up, as a scheduled job would. Later replays into the
same table are incremental and deliver only new data.
"""

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    count,
    floor,
    lit,
    pmod,
    spark_partition_id,
    xxhash64,
)

from wattloom.operators.distribution import join_lookup
from wattloom.sources.raw_files import UNLIMITED_FILE_AGE, scan_lines, write_raw_files
from wattloom.storage.folders import Folder
from wattloom.storage.workspace import materialize
from wattloom.streaming.live_table import LiveTable

DEFAULT_NUM_BATCHES = 3


class _LandingZone:
    """Stages batches in ``staged/<run_id>/`` and moves them to ``landed/`` one at a time."""

    def __init__(
        self, spark: SparkSession, table: LiveTable, watch: Callable[[str], DataFrame]
    ):
        self._spark, self._table = spark, table
        self._folder = Folder(spark, f"{table.folder}/replay")
        self.staged, self.landed = (
            f"{self._folder.path}/{name}" for name in ("staged", "landed")
        )
        self._folder.create("staged")
        self._folder.create("landed")
        self._stream = watch(self.landed)

    def has_history(self) -> bool:
        """Complete any interrupted replay, then return whether any batches have been delivered."""
        if Folder(self._spark, self.landed).names():
            self._table.start(self._stream).awaitTermination()
        self._land_all()
        return bool(Folder(self._spark, self.landed).names())

    def deliver(self, write_batches: Callable[[str], None]) -> DataFrame:
        """Stage a run's batches atomically, process each one, and return the table's result."""
        run_id = uuid.uuid4().hex
        write_batches(f"{self._folder.path}/draft-{run_id}")
        self._folder.rename(f"draft-{run_id}", f"staged/{run_id}")
        self._land_all()
        return self._table.read()

    def _land_all(self) -> None:
        for run_id in Folder(self._spark, self.staged).names():
            for name in Folder(self._spark, f"{self.staged}/{run_id}").names():
                if name.startswith("delivery="):
                    batch_id = name.removeprefix("delivery=")
                    self._folder.rename(
                        f"staged/{run_id}/{name}", f"landed/{run_id}-{batch_id}"
                    )
                    self._table.start(self._stream).awaitTermination()


def replay_rows(
    df: DataFrame,
    order_by: Sequence[str],
    table: LiveTable,
    deliveries: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Replay new rows in roughly equal batches by ``order_by`` and return the table's result.

    Duplicates are preserved: any copies of a row beyond those already delivered count as new.
    """
    spark = df.sparkSession
    files_per_batch = spark.sparkContext.defaultParallelism
    options = {"recursiveFileLookup": True, "maxFileAge": UNLIMITED_FILE_AGE}
    landing_zone = _LandingZone(
        spark, table, spark.readStream.schema(df.schema).options(**options).parquet
    )
    if landing_zone.has_history():
        delivered_df = spark.read.schema(df.schema).parquet(
            landing_zone.landed, recursiveFileLookup=True
        )
        df = df.exceptAll(delivered_df)

    def write_batches(path: str) -> None:
        partitioned_df = df.repartitionByRange(deliveries * files_per_batch, *order_by)
        batch_id = floor(spark_partition_id() / files_per_batch)
        partitioned_df.withColumn("delivery", batch_id).write.partitionBy(
            "delivery"
        ).parquet(path)

    return landing_zone.deliver(write_batches)


def replay_files(
    lines_df: DataFrame, table: LiveTable, deliveries: int = DEFAULT_NUM_BATCHES
) -> DataFrame:
    """Replay archived lines as whole files, in arbitrary order, and return the table's result.

    Each run records a digest per file. A file with new lines is redelivered in full.
    """
    spark = lines_df.sparkSession
    file_keys = ["folder_id", "file_name"]
    landing_zone = _LandingZone(
        spark, table, lambda path: scan_lines(spark, path, as_stream=True)
    )
    digest = xxhash64(count("*"), bit_xor(xxhash64("line_no", "line_text")))
    digests_df = lines_df.groupBy(file_keys).agg(digest.alias("digest"))
    if landing_zone.has_history():
        digests_df = materialize(
            digests_df.subtract(spark.read.parquet(f"{landing_zone.staged}/*/digests"))
        )
        lines_df = join_lookup(
            lines_df, digests_df.select(file_keys), file_keys, ["line_no"], how="inner"
        )

    def write_batches(path: str) -> None:
        batch_id = pmod(F.hash(*file_keys), lit(deliveries))
        write_raw_files(lines_df.withColumn("delivery", batch_id), path, ["delivery"])
        digests_df.write.parquet(f"{path}/digests")

    return landing_zone.deliver(write_batches)
