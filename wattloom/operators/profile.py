"""Read-only data quality checks on raw rows, intended to run before cleaning."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_and,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    equal_null,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnull,
    least,
    lit,
    min_by,
    stddev_samp,
    struct,
    unix_micros,
    when,
    year,
)

from wattloom.conventions import AREA_SERIES, FILE_ORDER, METER_STEP
from wattloom.functions.cells import classify_cell, is_integer, parse_number
from wattloom.functions.clock import (
    is_step_aligned,
    local_date,
    period_label,
    slots_between,
    wall_clock,
)
from wattloom.functions.frames import keep_last_per_key
from wattloom.functions.measures import alias_columns
from wattloom.operators.distribution import (
    join_lookup,
    repartition_by_row_count,
    repartition_small_scan,
)
from wattloom.operators.presence import file_gaps, build_file_bitmaps, time_profile
from wattloom.operators.readings import (
    drop_null_timestamps,
    parse_readings,
    with_cell_states,
)
from wattloom.operators.series import prepare_series
from wattloom.storage.workspace import materialize, materialize_all

_SLOTS_IN_ORDINARY_DAY = 96

# 2^14 HyperLogLog registers give a standard error of 0.8%.
_SKETCH_BITS = 14


class QualityReport(NamedTuple):
    """Per-series quality metrics and per-file gap statistics."""

    series: DataFrame
    files: DataFrame


def value_statistics() -> list[Column]:
    """Return aggregates for the min, max, mean and sample standard deviation of ``value``."""
    return alias_columns(
        value_min=F.min("value"),
        value_max=F.max("value"),
        value_mean=avg("value"),
        value_std=stddev_samp("value"),
    )


def value_profile(raw: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute value statistics per series and infer the narrowest type that fits all values."""
    value_text = col("value_text")
    value = col("value")
    value_type = (
        when(bool_or(classify_cell(value_text, value) == "junk"), "text")
        .when(bool_and(is_integer(value_text)), "integer")
        .otherwise("float")
    )
    return (
        raw.withColumn("value", parse_number(value_text))
        .groupBy(*keys)
        .agg(
            *alias_columns(null_value=count_if(value.isNull()), value_type=value_type),
            *value_statistics(),
            *alias_columns(
                negative_count=count_if(value < 0), zero_count=count_if(value == 0)
            ),
        )
    )


def quality_report(
    raw: DataFrame, keys: Sequence[str], step_micros: Column | int
) -> QualityReport:
    """Profile each series over all its raw rows, including duplicates. Each cell is parsed once."""
    keys = list(keys)
    bitmaps, value_stats = materialize_all(
        build_file_bitmaps(raw, keys, step_micros), value_profile(raw, keys)
    )
    gaps = file_gaps(bitmaps, keys, step_micros)
    gap_totals = gaps.groupBy(keys).agg(
        *alias_columns(
            files=count("*"),
            expected_rows=F.sum("expected_rows"),
            missing_intervals=F.sum("missing_intervals"),
        )
    )
    count_cols = ["files", "row_count", "null_time", "null_value", "duplicate_time"]
    stat_cols = [
        column for column in value_stats.columns if column not in keys + count_cols
    ]
    report = (
        time_profile(bitmaps, keys)
        .join(value_stats, keys)
        .join(gap_totals, keys)
        .select(*keys, *count_cols, *stat_cols, "expected_rows", "missing_intervals")
    )
    return QualityReport(materialize(report), gaps)


def strict_time_report(raw: DataFrame, owner: str = "area_id") -> DataFrame:
    """Report whether each file passes strict timestamp parsing, and its first malformed line if not."""
    state = col("time_state")
    malformed_line_no = when(state == "junk", col("line_no"))
    parsed = with_cell_states(parse_readings(repartition_small_scan(raw)))
    # Group by the text instead of aggregating it, so the full scan stays a hash aggregate.
    counts_by_text = parsed.groupBy(
        owner, "file_name", when(state == "junk", col("time_text")).alias("junk_text")
    ).agg(
        *alias_columns(
            lines=count("*"),
            missing=count_if(state == "missing"),
            junk=count(malformed_line_no),
            first_line=F.min(malformed_line_no),
        )
    )
    return counts_by_text.groupBy(owner, "file_name").agg(
        *alias_columns(
            row_count=F.sum("lines"),
            missing_times=F.sum("missing"),
            junk_times=F.sum("junk"),
            passed=F.sum("junk") == 0,
            first_junk_line=F.min("first_line"),
            first_junk_text=min_by("junk_text", "first_line"),
        )
    )


def download_summary(raw: DataFrame, downloads: DataFrame) -> DataFrame:
    """Reconcile the download log with the raw rows received for each series."""
    file_keys = [*AREA_SERIES, "file_name"]
    row_counts = raw.groupBy(file_keys).agg(count("*").alias("lines"))
    files = downloads.withColumn("listed", lit(True)).join(
        row_counts, file_keys, "full"
    )
    return files.groupBy(*AREA_SERIES).agg(
        *alias_columns(
            listed_files=count("listed"),
            empty_files=count_if(isnull("lines")),
            unlisted_files=count_if(isnull("listed")),
            raw_rows=coalesce(F.sum("lines"), lit(0)),
            last_pulled_at=F.max("pulled_at"),
        )
    )


def _find_conflicting_lines(raw: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each file's last line for timestamps whose value differs between files."""
    reading_keys = [*keys, "ts_utc"]
    timestamped = drop_null_timestamps(parse_readings(raw))
    last_lines = keep_last_per_key(
        timestamped, [*reading_keys, "file_name"], ["line_no"], ["line_no", "value"]
    )
    # Wrap the value in a struct so that min and max compare nulls instead of skipping them.
    value = struct("value")
    window = Window.partitionBy(reading_keys)
    has_conflict = F.min(value).over(window) != F.max(value).over(window)
    return (
        last_lines.withColumn("disputed", has_conflict)
        .filter("disputed")
        .drop("disputed")
    )


def find_download_conflicts(raw: DataFrame, downloads: DataFrame) -> DataFrame:
    """Find timestamps where the last file by name and the last by pull time have different values.

    File order is irrelevant where all files agree, so only conflicting rows need a pull time.
    """
    file_keys = ["area_id", "file_name"]
    reading_keys = ["ts_utc", *AREA_SERIES]
    conflicts = materialize(prepare_series(raw, AREA_SERIES, _find_conflicting_lines))
    enriched = join_lookup(
        conflicts, downloads.select(*file_keys, "pulled_at"), file_keys, ["line_no"]
    )
    partitioned = repartition_by_row_count(enriched, reading_keys, conflicts.count())
    latest = partitioned.groupBy(reading_keys).agg(
        F.max(struct(*FILE_ORDER, "value")).alias("by_name"),
        F.max(struct("pulled_at", *FILE_ORDER, "value")).alias("by_pull"),
    )
    return latest.filter(~equal_null("by_name.value", "by_pull.value")).select(
        *AREA_SERIES,
        "ts_utc",
        *alias_columns(
            name_file=col("by_name.file_name"),
            name_value=col("by_name.value"),
            pull_file=col("by_pull.file_name"),
            pull_value=col("by_pull.value"),
            pulled_at=col("by_pull.pulled_at"),
        ),
    )


def clock_change_days(raw: DataFrame, keys: Sequence[str] = AREA_SERIES) -> DataFrame:
    """Report each series' completeness on DST transition days (local dates not 24 hours long)."""
    date = col("local_date")
    slot = when(is_step_aligned("ts_utc", METER_STEP), col("ts_utc"))
    slot_counts = (
        parse_readings(repartition_small_scan(raw))
        .withColumn("local_date", local_date("ts_utc"))
        .withColumn("expected_slots", slots_between(date, date_add(date, 1)))
        .filter(col("expected_slots") != _SLOTS_IN_ORDINARY_DAY)
        .groupBy(*keys, "local_date", "expected_slots", slot.alias("slot"))
        .count()
    )
    return slot_counts.groupBy(*keys, "local_date", "expected_slots").agg(
        *alias_columns(
            raw_rows=F.sum("count"),
            observed_slots=count("slot"),
            distinct_labels=count_distinct(wall_clock("slot")),
            is_complete=count("slot") == col("expected_slots"),
        )
    )


def estimate_duplicates(raw: DataFrame, keys: Sequence[str] = AREA_SERIES) -> DataFrame:
    """Estimate distinct timestamps per local year and overall. Only HLL sketches are shuffled."""
    yearly = (
        drop_null_timestamps(parse_readings(repartition_small_scan(raw)))
        .groupBy(*keys, year(local_date("ts_utc")).alias("year"))
        .agg(
            count("*").alias("lines"),
            hll_sketch_agg(unix_micros("ts_utc"), _SKETCH_BITS).alias("sketch"),
        )
    )
    periods = yearly.groupingSets([[*keys, "year"], [*keys]], *keys, "year").agg(
        F.sum("lines").alias("timed_rows"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("estimate"),
    )
    distinct_count = least("estimate", "timed_rows")
    return periods.select(
        *keys,
        period_label("year", lit(None)).alias("period"),
        "timed_rows",
        *alias_columns(
            distinct_instants=distinct_count,
            duplicate_estimate=col("timed_rows") - distinct_count,
        ),
    )
