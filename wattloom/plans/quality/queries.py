"""Data quality checks that run on the raw tables before cleaning."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wattloom.conventions import (
    AREA_SERIES,
    FILE_ORDER,
    METER_STEP,
    PRICE_STEP,
    PRICE_ZONE,
)
from wattloom.functions.clock import to_micros
from wattloom.jobs.reports import write_reports
from wattloom.operators import audit, presence, profile
from wattloom.operators.distribution import repartition_small_scan
from wattloom.operators.readings import parse_readings, with_cell_states
from wattloom.sources.tables import (
    read_raw_meter_lines,
    read_raw_price_lines,
    read_table,
)
from wattloom.storage.workspace import resolve_output_folder

_LINE_KEYS = ("area_id", *FILE_ORDER, "series")

_PRICE_REPORT_NAMES = {
    "null_time": "null_hour",
    "null_value": "null_price",
    "duplicate_time": "duplicate_hour",
    "value_type": "price_type",
    "value_min": "price_min",
    "value_max": "price_max",
    "value_mean": "price_mean",
    "value_std": "price_std",
    "negative_count": "negative_price_count",
    "zero_count": "zero_price_count",
}


def parse_meter_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each raw meter line into a timestamp and a numeric value, with a parse status for both."""
    lines = with_cell_states(
        parse_readings(repartition_small_scan(read_raw_meter_lines(spark, data_dir)))
    )
    return lines.select(*_LINE_KEYS, "ts_utc", "value", "time_state", "value_state")


def strict_time_check(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Locate unparseable timestamps in the meter files. If ``strict``, raise when any are found."""
    report = profile.strict_time_report(read_raw_meter_lines(spark, data_dir))
    failure = (
        strict and report.filter(~col("passed")).orderBy("area_id", "file_name").first()
    )
    if failure:
        raise ValueError(
            f"Unreadable time {failure.first_junk_text!r} in {failure.file_name} of area "
            f"{failure.area_id}, line {failure.first_junk_line}"
        )
    return report


def load_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count files and raw rows per series, including empty and unlogged downloads."""
    downloads = read_table(spark, data_dir, "meter_files")
    return profile.download_summary(read_raw_meter_lines(spark, data_dir), downloads)


def meter_quality_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Profile each raw meter series, and write the rounded profile and a per-file gap report.

    Run this before cleaning to check whether a download is usable. It reports line counts,
    unparseable and duplicate timestamps, value type and statistics, and missing 15-minute slots.
    The input is not modified.
    """
    raw = read_raw_meter_lines(spark, data_dir)
    report, gaps = profile.quality_report(raw, AREA_SERIES, to_micros(METER_STEP))
    report = report.drop("negative_count", "zero_count")
    write_reports(
        {"meter_quality": report, "meter_file_gaps": gaps},
        resolve_output_folder(spark, output_dir),
    )
    return report


def price_quality_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Profile each zone's raw prices, and write the rounded profile and a per-file gap report.

    Same as the meter profile, at hourly granularity. Also counts negative and zero prices, which
    indicate oversupply rather than data errors.
    """
    raw = read_raw_price_lines(spark, data_dir)
    report, gaps = profile.quality_report(raw, PRICE_ZONE, to_micros(PRICE_STEP))
    report = report.withColumnsRenamed(_PRICE_REPORT_NAMES)
    write_reports(
        {"price_quality": report, "price_file_gaps": gaps},
        resolve_output_folder(spark, output_dir),
    )
    return report


def meter_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing 15-minute slots within each meter file's time range."""
    raw = read_raw_meter_lines(spark, data_dir)
    step = to_micros(METER_STEP)
    return presence.file_gaps(
        presence.build_file_bitmaps(raw, AREA_SERIES, step), AREA_SERIES, step
    )


def price_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing hours within each price file's time range."""
    raw = read_raw_price_lines(spark, data_dir)
    step = to_micros(PRICE_STEP)
    return presence.file_gaps(
        presence.build_file_bitmaps(raw, PRICE_ZONE, step), PRICE_ZONE, step
    )


def missing_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the 15-minute slots missing from each meter file and whether another download has them.

    Slots missing from every download need to be fetched again.
    """
    return presence.find_missing_slots(read_raw_meter_lines(spark, data_dir))


def duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw lines sharing a timestamp within a series, flagging the one deduplication keeps."""
    duplicates = audit.find_duplicate_lines(read_raw_meter_lines(spark, data_dir))
    return duplicates.select(
        *_LINE_KEYS, "ts_utc", "value", "copies", "is_kept", "is_mismatch"
    )


def latest_pull_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find timestamps where the value kept by file name order differs from the latest download.

    Deduplication prefers the file that sorts last. Suffixes such as ``_r10`` and ``_r2`` do not
    sort in download order, so a stale value can be kept.
    """
    downloads = read_table(spark, data_dir, "meter_files")
    return profile.find_download_conflicts(
        read_raw_meter_lines(spark, data_dir), downloads
    )


def clock_change_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report raw data coverage on DST transition dates, which have 92 or 100 15-minute slots."""
    return profile.clock_change_days(read_raw_meter_lines(spark, data_dir))


def approx_distinct_instants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of duplicate raw lines, per year and overall."""
    return profile.estimate_duplicates(read_raw_meter_lines(spark, data_dir))
