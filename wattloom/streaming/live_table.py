"""Base classes for the streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import explode, sequence
from pyspark.sql.streaming import StreamingQuery

from wattloom.functions.clock import add_steps, time_block
from wattloom.storage.keyed import KeyedTable, RowFilter
from wattloom.storage.workspace import scratch_scope


def get_spanned_blocks(
    df: DataFrame, start: Column | str, end: Column | str
) -> list[int]:
    """Collect the distinct time blocks the rows span. The date range bounds the result size."""
    blocks_df = df.select(explode(sequence(time_block(start), time_block(end))))
    return [block for (block,) in blocks_df.distinct().collect()]


class LiveTable(ABC):
    """A table maintained by a streaming query, with its data and checkpoint in ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self.folder = folder
        self._tables: list[KeyedTable] = []

    def _prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply streaming transformations. For aggregations, ``merge`` gets only updated rows."""
        return stream_df

    @abstractmethod
    def _apply(self, batch_df: DataFrame) -> None:
        """Update the tables. Must be idempotent, as a batch may be replayed after a restart."""

    def merge(self, batch_df: DataFrame) -> None:
        """Process a micro-batch, clean up its scratch tables, and compact tables that are due."""
        with scratch_scope(self._spark):
            self._apply(batch_df)
        for table in self._tables:
            table.compact_if_due()

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the result as of the last committed batch."""

    def start(self, stream_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the streaming query, resuming from its checkpoint if there is one.

        With a trigger interval ``every``, such as ``"1 minute"``, the query keeps running. Without
        it, the query stops after processing all available data.
        """
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self._prepare(stream_df)
            .writeStream.outputMode("update")
            .foreachBatch(lambda batch_df, _: self.merge(batch_df))
            .option("checkpointLocation", f"{self.folder}/_progress")
            .trigger(**trigger)
            .start()
        )

    def _table(
        self, name: str, schema: str, keys: Sequence[str], **options
    ) -> KeyedTable:
        """Create a ``KeyedTable`` with the given options and register it with this job."""
        table = KeyedTable(
            self._spark, f"{self.folder}/{name}", schema, keys, **options
        )
        self._tables.append(table)
        return table


class DeduplicatedTable(LiveTable):
    """A live table that maintains the latest record per timestamp and any derived results.

    Revisions can arrive months late, so no watermark could safely evict their state. State is kept
    in stored tables instead of on the executors. The latest record is selected as a maximum, so
    out-of-order and replayed batches do not affect the result.
    """

    _winners: KeyedTable

    @abstractmethod
    def _candidates(self, batch_df: DataFrame) -> DataFrame:
        """Convert the batch to rows to upsert into the table of latest records."""

    def _refresh(self, updated_keys_df: DataFrame) -> None:
        """Recompute the results that depend on the updated keys."""

    def _apply(self, batch_df: DataFrame) -> None:
        self._refresh(self._winners.upsert(self._candidates(batch_df)))

    def _winners_near(
        self, updated_keys_df: DataFrame, margin: timedelta, row_filter: RowFilter
    ) -> DataFrame:
        """Read the latest records matching ``row_filter`` around the updated timestamps.

        The filter must only select rows within ``margin`` of those timestamps. Only the time
        blocks around them are read, however far apart they are.
        """
        bounds = add_steps("ts_utc", -1, margin), add_steps("ts_utc", 1, margin)
        return self._winners.read(
            row_filter, get_spanned_blocks(updated_keys_df, *bounds)
        )
