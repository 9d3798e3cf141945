"""Streaming jobs, each backfilled from the stored history of its input.

The history is replayed in several batches, and the stream is stopped and restarted from its
checkpoint between them. Each job returns its output table as of the last batch. Late rows are never
dropped, and out-of-order or duplicate messages do not affect the result. Rerunning a job with the
same ``output_dir`` processes only new input rows.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wattloom.conventions import (
    AREA_SERIES,
    FILE_ORDER,
    MESSAGE_ORDER,
    SPILL_OVER_MONTHS,
)
from wattloom.functions.frames import content_digest
from wattloom.operators.outliers import compute_series_fences
from wattloom.sources.specs import specs_from_table
from wattloom.sources.tables import (
    read_raw_meter_lines,
    read_raw_price_lines,
    read_table,
)
from wattloom.storage.workspace import materialize, resolve_output_folder
from wattloom.streaming import downloads, feed, monitors
from wattloom.streaming.live_table import LiveTable
from wattloom.streaming.replay import replay_files, replay_rows


def _replay_feed(spark: SparkSession, data_dir: str, table: LiveTable) -> DataFrame:
    return replay_rows(
        read_table(spark, data_dir, "meter_updates"), MESSAGE_ORDER, table
    )


def stream_latest_readings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain the latest value for each interval in the feed."""
    latest = feed.LatestReadings(spark, resolve_output_folder(spark, output_dir))
    return _replay_feed(spark, data_dir, latest)


def stream_balance_pairs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Pair streaming consumption and production readings, updating them as revisions arrive."""
    return _replay_feed(
        spark,
        data_dir,
        feed.BalancePairs(spark, resolve_output_folder(spark, output_dir)),
    )


def stream_rolling_week(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain daily and 7-day rolling means for each series in the feed."""
    return _replay_feed(
        spark,
        data_dir,
        feed.RollingWeek(spark, resolve_output_folder(spark, output_dir)),
    )


def stream_gap_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track the gaps in each series that late-arriving messages have not yet filled."""
    return _replay_feed(
        spark, data_dir, feed.OpenGaps(spark, resolve_output_folder(spark, output_dir))
    )


def stream_gap_fill(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fill the gaps in each series in the feed, replacing imputed values as real readings arrive."""
    return _replay_feed(
        spark,
        data_dir,
        feed.FilledGrid(spark, resolve_output_folder(spark, output_dir)),
    )


def stream_outlier_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Emit an alert for each feed reading that is implausible or outside its historical IQR fences.

    If new downloads have changed the fences, the entire feed is reprocessed into a new subfolder.
    """
    fences = compute_series_fences(read_raw_meter_lines(spark, data_dir))
    fences = materialize(fences.select(*AREA_SERIES, "lower_fence", "upper_fence"))
    folder = (
        f"{resolve_output_folder(spark, output_dir)}/fences-{content_digest(fences)}"
    )
    alerts = monitors.OutlierAlerts(spark, folder, fences)
    return _replay_feed(spark, data_dir, alerts)


def stream_quality_counters(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain a running data quality profile of the raw meter lines."""
    counters = monitors.QualityCounters(spark, resolve_output_folder(spark, output_dir))
    return replay_rows(
        read_raw_meter_lines(spark, data_dir), ["area_id", *FILE_ORDER], counters
    )


def stream_monthly_prices(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    excluded_months: Collection[int] = SPILL_OVER_MONTHS,
) -> DataFrame:
    """Update the monthly price table as price lines and their revisions arrive."""
    table = downloads.MonthlyPrices(
        spark, resolve_output_folder(spark, output_dir), excluded_months
    )
    return replay_rows(
        read_raw_price_lines(spark, data_dir), [*FILE_ORDER, "zone_id"], table
    )


def stream_extract_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest raw CSV files as they arrive, keeping the latest value for each timestamp."""
    specs = specs_from_table(read_table(spark, data_dir, "dataset_specs"))
    table = downloads.IngestedFiles(
        spark, resolve_output_folder(spark, output_dir), specs
    )
    latest = replay_files(read_table(spark, data_dir, "extract_lines"), table)
    return latest.withColumn("folder_id", col("folder_id").cast("long"))
