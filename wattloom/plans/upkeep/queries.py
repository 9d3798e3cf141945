"""Queries that incrementally update stored tables as new files and revised readings arrive."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wattloom.jobs.loading import IncrementalFileLoader
from wattloom.jobs.warehouse import Warehouse
from wattloom.operators.revisions import build_version_history
from wattloom.sources.tables import read_raw_meter_lines, read_table
from wattloom.storage.workspace import resolve_output_folder, store_table

BACKLOG_END = datetime(2025, 7, 1, tzinfo=timezone.utc)


def _build_warehouse_from_downloads(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> Warehouse:
    warehouse = Warehouse(spark, resolve_output_folder(spark, output_dir))
    warehouse.build_readings(read_raw_meter_lines(spark, data_dir))
    return warehouse


def resumable_extract_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    backlog_end: datetime = BACKLOG_END,
) -> DataFrame:
    """Backfill the files pulled before ``backlog_end``, then load the rest and return the ledger.

    The second run receives all files and uses only the persisted ledger to skip those already
    loaded. Every line is stored exactly once, even if a run is interrupted.
    """
    output_path = resolve_output_folder(spark, output_dir)
    downloads_df = read_table(spark, data_dir, "meter_files")
    raw_df = read_raw_meter_lines(spark, data_dir)
    for batch_df in (downloads_df.filter(col("pulled_at") < backlog_end), downloads_df):
        IncrementalFileLoader(spark, output_path).load(batch_df, raw_df)
    return IncrementalFileLoader(spark, output_path).ledger()


def upsert_meter_updates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the update feed and return the latest readings, each with its merge outcome.

    The table is initialised from the downloads. The merge is a single commit and is idempotent.
    """
    warehouse = _build_warehouse_from_downloads(spark, data_dir, output_dir)
    warehouse.merge_updates(read_table(spark, data_dir, "meter_updates"))
    return warehouse.readings.read().drop("published_at")


def incremental_clean_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally refresh the clean table from the update feed and return the changed slots.

    The clean table is first built from the downloads. Only the series that received updates are
    then reprocessed, and their inserts, updates and deletes are applied in a single commit.
    """
    updates_df = read_table(spark, data_dir, "meter_updates")
    warehouse = _build_warehouse_from_downloads(spark, data_dir, output_dir)
    warehouse.build_clean()
    warehouse.merge_updates(updates_df)
    return warehouse.refresh_clean(updates_df)


def restate_monthly_balance(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Restate monthly self-sufficiency after merging updates and return the old and new values.

    Published figures must not change silently. Each month is marked ``added``, ``removed``,
    ``restated`` or ``same``, and the stored table is updated to match.
    """
    updates_df = read_table(spark, data_dir, "meter_updates")
    warehouse = _build_warehouse_from_downloads(spark, data_dir, output_dir)
    warehouse.build_monthly()
    warehouse.merge_updates(updates_df)
    return warehouse.restate_monthly(updates_df)


def reading_revision_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store and return every version of each reading in the update feed, with its validity period.

    Use ``revisions.as_of`` for point-in-time queries on the result.
    """
    history_df = build_version_history(read_table(spark, data_dir, "meter_updates"))
    return store_table(
        history_df, resolve_output_folder(spark, output_dir), "reading_history"
    )
