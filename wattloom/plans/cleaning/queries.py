"""Meter and price cleaning queries, and the audit reports for each cleaning step."""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wattloom.analytics.sensitivity import TRIAL_GAP_LENGTHS, gap_fill_errors
from wattloom.conventions import AREA_SERIES, FILE_ORDER, SPILL_OVER_MONTHS
from wattloom.jobs.reports import write_reports
from wattloom.operators import audit, outliers, prices, recovery, reviews, triage
from wattloom.operators.cleaning import (
    STANDARD_RULES,
    WITHOUT_FLAGS,
    CleaningRules,
    clean_days,
    clean_slots,
    clean_spans,
    with_calendar,
)
from wattloom.operators.distribution import repartition_small_scan
from wattloom.operators.readings import (
    drop_null_timestamps,
    latest_readings,
    parse_readings,
)
from wattloom.operators.series import prepare_series
from wattloom.operators.time_zones import with_area_calendar
from wattloom.plans.shared import inputs
from wattloom.sources.tables import read_raw_meter_lines, read_table
from wattloom.storage.workspace import materialize, resolve_output_folder, store_table


def clean_meter_series(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: CleaningRules = STANDARD_RULES,
) -> DataFrame:
    """Clean the meter series, add local calendar columns and write a table partitioned by year.

    This is the base table for all analysis: one row per area, series and 15-minute slot, with
    revisions deduplicated, outliers flagged, errors repaired and gaps filled. Fails if an input
    column is missing. Rerunning with the same output folder overwrites the table.
    """
    slots = clean_slots(read_raw_meter_lines(spark, data_dir), rules=rules)
    cleaned = with_calendar(slots, zone=rules.zone)
    folder = resolve_output_folder(spark, output_dir)
    return store_table(cleaned, folder, "clean_meter_series", partition_by=["year"])


def clean_monthly_prices(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    excluded_months: Collection[int] = SPILL_OVER_MONTHS,
) -> DataFrame:
    """Compute the mean price per zone and local month and write it as a table.

    Cleaning only deduplicates revisions; zero and negative prices are valid and are included.
    ``excluded_months`` (YYYYMM, e.g. 202608) drops months that only hold spill-over rows from a
    download. Rerunning with the same output folder overwrites the table.
    """
    latest = inputs.latest_prices(spark, data_dir)
    monthly = prices.monthly_prices(latest, excluded_months=excluded_months).drop(
        "priced_hours"
    )
    return store_table(
        monthly, resolve_output_folder(spark, output_dir), "clean_monthly_prices"
    )


def cleaning_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: CleaningRules = STANDARD_RULES,
) -> DataFrame:
    """Return the counters for each cleaning stage and write them as a rounded report.

    The row counts reconcile per series, so no rows can be lost silently:
    raw rows - duplicates - dropped rows + filled slots = clean rows.
    """
    report = materialize(
        audit.cleaning_counters(read_raw_meter_lines(spark, data_dir), rules=rules)
    )
    write_reports({"cleaning_report": report}, resolve_output_folder(spark, output_dir))
    return report


def quarantine_rejected_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write rejected raw lines, unchanged, to a quarantine table with their rejection reason.

    A line with a malformed timestamp may still hold a valid reading, so it is kept for review.
    The reasons are ``bad_time``, ``superseded``, ``missing_value`` and ``off_grid``. Rerunning with
    the same output folder overwrites the table.
    """
    rejected = audit.find_rejected_lines(read_raw_meter_lines(spark, data_dir)).select(
        "area_id",
        *FILE_ORDER,
        "series",
        col("time_text").alias("start_time"),
        col("value_text").alias("reading"),
        "reason",
    )
    return store_table(rejected, resolve_output_folder(spark, output_dir), "quarantine")


def repaired_values_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each zero or negative reading with its replacement value and that value's source."""
    return audit.build_repair_log(read_raw_meter_lines(spark, data_dir))


def outage_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive gap-filled slots, including gaps between files."""
    return audit.find_outages(
        clean_spans(read_raw_meter_lines(spark, data_dir), rules=WITHOUT_FLAGS)
    )


def estimated_share_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how much of each month's clean data is measured and how much is imputed."""
    return audit.estimated_share(clean_days(read_raw_meter_lines(spark, data_dir)))


def gap_fill_accuracy(
    spark: SparkSession, data_dir: str, gap_slots: Sequence[int] = TRIAL_GAP_LENGTHS
) -> DataFrame:
    """Measure the gap-fill error for each gap length by masking known readings."""
    spans = clean_spans(read_raw_meter_lines(spark, data_dir), rules=WITHOUT_FLAGS)
    return gap_fill_errors(spans, gap_slots)


def period_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the completeness of each clean series by month and year.

    Partial years must not be compared with full ones. Expected slot counts account for DST.
    """
    return audit.coverage_by_period(clean_days(read_raw_meter_lines(spark, data_dir)))


def local_calendar_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each area's distinct reading timestamps with calendar columns in its time zone."""
    lines = parse_readings(
        repartition_small_scan(read_raw_meter_lines(spark, data_dir))
    )
    timestamps = drop_null_timestamps(lines).select("area_id", "ts_utc").distinct()
    return with_area_calendar(timestamps, read_table(spark, data_dir, "grid_areas"))


def iqr_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact quartiles and IQR outlier fences for each series."""
    return outliers.compute_series_fences(read_raw_meter_lines(spark, data_dir))


def approx_iqr_fences(
    spark: SparkSession, data_dir: str, rank_error: float = 0.001
) -> DataFrame:
    """Compute approximate quartiles and IQR fences, with an exact count of readings outside them."""
    fences = outliers.compute_series_fences(
        read_raw_meter_lines(spark, data_dir), rank_error=rank_error
    )
    outlier_count = col("low_outliers") + col("high_outliers")
    return fences.withColumn("outliers", outlier_count).drop(
        "low_outliers", "high_outliers"
    )


def iterative_outlier_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeat outlier detection until it converges and return the final fences.

    Large outliers widen the fences and mask smaller ones, which later iterations detect.
    """
    readings = prepare_series(
        read_raw_meter_lines(spark, data_dir), AREA_SERIES, latest_readings
    )
    return outliers.compute_converged_fences(readings)


def outlier_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of outliers and their overlap with outliers in the area's other series.

    An outlier recorded by two meters at once is more likely a real event than a sensor fault.
    """
    return outliers.find_outlier_episodes(
        clean_spans(read_raw_meter_lines(spark, data_dir))
    )


def outlier_cause_triage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each outlier as a likely real event or sensor error, with the reason."""
    return triage.triage_outliers(read_raw_meter_lines(spark, data_dir))


def apply_outlier_reviews(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Repair outliers that reviews mark as sensor errors and return the corrected slots.

    The latest conclusive review of a reading applies. Real events and unreviewed outliers keep their
    values. All series are written to ``reviewed_meter_series``, alongside the standard clean table.
    """
    outlier_reviews = read_table(spark, data_dir, "outlier_reviews")
    spans = materialize(
        reviews.reviewed_spans(read_raw_meter_lines(spark, data_dir), outlier_reviews)
    )
    reviewed = with_calendar(reviews.reviewed_slots(spans))
    store_table(
        reviewed,
        resolve_output_folder(spark, output_dir),
        "reviewed_meter_series",
        ["year"],
    )
    return reviews.find_corrections(spans)


def recover_untimed_readings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Infer missing or unparseable timestamps of valid readings from nearby lines in their file.

    Readings that would replace an imputed value are written to ``recovered_readings``, with their
    source file and line number.
    """
    lines = recovery.recover_missing_timestamps(read_raw_meter_lines(spark, data_dir))
    recovered = lines.filter(col("status") == "recovered").drop("status")
    store_table(
        recovered, resolve_output_folder(spark, output_dir), "recovered_readings"
    )
    return lines
