"""Audit reports for data cleaning: counters, rejected lines, repairs and filled gaps."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    equal_null,
    isnotnull,
    isnull,
    lit,
    make_date,
    max_by,
    struct,
    try_divide,
    when,
)

from wattloom.conventions import AREA_SERIES, FILE_ORDER, METER_STEP
from wattloom.functions.clock import (
    add_steps,
    to_micros,
    period_grain,
    period_label,
    slots_between,
    year_and_month,
)
from wattloom.functions.measures import alias_columns, percent
from wattloom.operators.cleaning import (
    STANDARD_RULES,
    CleaningRules,
    flag_outliers,
    repair_non_positive,
)
from wattloom.operators.grid import grid_length, is_on_grid, with_extent
from wattloom.operators.layout import SeriesLayout
from wattloom.operators.readings import drop_incomplete, latest_readings, parse_readings
from wattloom.operators.series import apply_per_series


def _parse_lines(raw: DataFrame, keys: Sequence[str]) -> DataFrame:
    return parse_readings(raw)


def _deduplicate_with_counts(raw: DataFrame, keys: Sequence[str]) -> DataFrame:
    value = when(isnotnull("ts_utc"), col("value"))
    return (
        parse_readings(raw)
        .groupBy(*keys, "ts_utc")
        .agg(
            *alias_columns(
                copies=count("*"),
                is_mismatch=F.min(value) < F.max(value),
                value=max_by(value, struct(*FILE_ORDER)),
            )
        )
    )


def _flag_instants(
    readings: DataFrame, layout: SeriesLayout, rules: CleaningRules
) -> DataFrame:
    readings_with_extent = with_extent(readings, layout, usable=isnotnull("value"))
    return flag_outliers(readings_with_extent, layout, rules.fence_width)


def flag_latest_readings(
    raw: DataFrame,
    keys: Sequence[str] = AREA_SERIES,
    rules: CleaningRules = STANDARD_RULES,
) -> DataFrame:
    """Return the latest reading per timestamp, with the flags needed for auditing and cleaning."""
    reading_cols = ["ts_utc", "value", "copies", "is_mismatch", "is_outlier"]
    series_cols = ["first_ts", "last_ts", "lower_fence", "upper_fence"]

    def flag_series(readings: DataFrame, layout: SeriesLayout) -> DataFrame:
        return _flag_instants(readings, layout, rules).select(
            *keys, *reading_cols, *series_cols
        )

    return apply_per_series(raw, keys, flag_series, _deduplicate_with_counts)


def count_stages(
    flagged: DataFrame, keys: Sequence[str], step: timedelta = METER_STEP
) -> DataFrame:
    """Compute each cleaning stage's counters from ``flag_latest_readings`` without building a grid.

    ``missing_intervals_filled`` is the net change in row count, so dropped ``off_grid_rows`` reduce
    it. This ensures that raw - duplicates - dropped + filled equals the clean row count.
    """
    value = col("value")
    clean_rows = grid_length(F.min("first_ts"), F.max("last_ts"), to_micros(step))
    counters = alias_columns(
        raw_rows=F.sum("copies"),
        duplicate_timestamps_removed=F.sum("copies") - count("*"),
        duplicates_with_mismatched_values=count_if("is_mismatch"),
        dropped_bad_timestamp=count_if(isnull("ts_utc")),
        dropped_missing_value=count("ts_utc") - count(value),
        rows_dropped_total=count_if(value.isNull()),
        iqr_lower_bound=F.min("lower_fence"),
        iqr_upper_bound=F.max("upper_fence"),
        values_non_positive=count_if(value <= 0),
        values_flagged_outlier=count_if("is_outlier"),
        off_grid_rows=count_if(value.isNotNull() & ~is_on_grid(step)),
        missing_intervals_filled=clean_rows - count(value),
        clean_rows=clean_rows,
    )
    return flagged.groupBy(*keys).agg(*counters)


def with_file_counts(
    counters: DataFrame, file_counts: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Join each series' ``files`` count to its counters, placing it after ``raw_rows``."""
    other_cols = [
        column for column in counters.columns if column not in (*keys, "raw_rows")
    ]
    return counters.join(file_counts, list(keys)).select(
        *keys, "raw_rows", "files", *other_cols
    )


def cleaning_counters(
    raw: DataFrame,
    keys: Sequence[str] = AREA_SERIES,
    rules: CleaningRules = STANDARD_RULES,
) -> DataFrame:
    """Return the file count and the counters of every cleaning stage for each series."""

    def summarize(readings: DataFrame, layout: SeriesLayout) -> DataFrame:
        return count_stages(_flag_instants(readings, layout, rules), keys, rules.step)

    files = raw.groupBy(*keys).agg(count_distinct("file_name").alias("files"))
    return with_file_counts(
        apply_per_series(raw, keys, summarize, _deduplicate_with_counts), files, keys
    )


def find_rejected_lines(
    raw: DataFrame, keys: Sequence[str] = AREA_SERIES, step: timedelta = METER_STEP
) -> DataFrame:
    """Return the raw lines that cleaning rejects, each with the first applicable ``reason``."""
    initial_reason = (
        when(isnull("ts_utc"), "bad_time")
        .when(col("next_ts_utc") == col("ts_utc"), "superseded")
        .when(isnull("value"), "missing_value")
    )

    def select_rejected(lines: DataFrame, layout: SeriesLayout) -> DataFrame:
        flagged = layout.with_neighbours(lines, after=["ts_utc"]).withColumn(
            "reason", initial_reason
        )
        reason = coalesce("reason", when(~is_on_grid(step), "off_grid"))
        return (
            with_extent(flagged, layout, usable=isnull("reason"))
            .select(*raw.columns, reason.alias("reason"))
            .filter(isnotnull("reason"))
        )

    return apply_per_series(
        raw, keys, select_rejected, _parse_lines, order=["ts_utc", *FILE_ORDER]
    )


def find_duplicate_lines(
    raw: DataFrame, keys: Sequence[str] = AREA_SERIES
) -> DataFrame:
    """Return the raw lines with duplicate timestamps, flagging those that deduplication keeps."""
    arrival_order = struct(*FILE_ORDER)

    def select_duplicates(
        lines: DataFrame, timestamp_layout: SeriesLayout
    ) -> DataFrame:
        lines_with_stats = timestamp_layout.with_totals(
            lines,
            copies=count("*"),
            last_arrival=F.max(arrival_order),
            lowest=F.min("value"),
            highest=F.max("value"),
        )
        return lines_with_stats.filter(col("copies") > 1).select(
            *keys,
            *FILE_ORDER,
            "ts_utc",
            "value",
            "copies",
            (arrival_order == col("last_arrival")).alias("is_kept"),
            (isnotnull("ts_utc") & ~equal_null("lowest", "highest")).alias(
                "is_mismatch"
            ),
        )

    return apply_per_series(
        raw, [*keys, "ts_utc"], select_duplicates, _parse_lines, order=FILE_ORDER
    )


def build_repair_log(raw: DataFrame, keys: Sequence[str] = AREA_SERIES) -> DataFrame:
    """Return each reading <= 0 with its repaired value and the source readings' timestamps."""

    def select_repairs(readings: DataFrame, layout: SeriesLayout) -> DataFrame:
        repairs = repair_non_positive(drop_incomplete(readings), layout).filter(
            "is_repaired"
        )
        return repairs.select(
            *keys,
            "ts_utc",
            "raw_value",
            col("value").alias("repaired_value"),
            col("previous_good_ts").alias("previous_ts"),
            col("next_good_ts").alias("next_ts"),
        )

    return apply_per_series(raw, keys, select_repairs, latest_readings)


def find_outages(
    spans: DataFrame, keys: Sequence[str] = AREA_SERIES, step: timedelta = METER_STEP
) -> DataFrame:
    """Return the ranges of gap-filled slots from ``clean_spans`` without building a grid."""
    filled_slots = col("slots") - 1
    return spans.filter(filled_slots > 0).select(
        *keys,
        *alias_columns(
            first_slot=add_steps("ts_utc", 1, step),
            last_slot=add_steps("ts_utc", filled_slots, step),
            slots=filled_slots,
            value_before=col("value"),
            value_after=col("next_value"),
        ),
    )


def estimated_share(days: DataFrame, keys: Sequence[str] = AREA_SERIES) -> DataFrame:
    """Count the measured, repaired and filled slots per month from ``clean_days``."""
    slots = F.sum("slots")
    measured = F.sum("measured_slots")
    repaired = F.sum("repaired_slots")
    return days.groupBy(*keys, *year_and_month("local_date")).agg(
        *alias_columns(
            measured_slots=measured,
            repaired_slots=repaired,
            filled_slots=slots - measured - repaired,
            estimated_pct=percent(slots - measured, slots),
            measured_mean=try_divide(F.sum("measured_total"), measured),
            clean_mean=try_divide(F.sum("total"), slots),
        )
    )


def coverage_by_period(days: DataFrame, keys: Sequence[str] = AREA_SERIES) -> DataFrame:
    """Compare populated and expected slot counts per month and year from ``clean_days``."""
    valid_days = days.dropna(subset=["total"]).select(
        *keys, "slots", *year_and_month("local_date")
    )
    month_keys = [*keys, "year", "month"]
    periods = valid_days.groupingSets([month_keys, [*keys, "year"]], *month_keys)

    start = make_date("year", coalesce("month", lit(1)), lit(1))
    expected = slots_between(
        start, add_months(start, when(isnull("month"), 12).otherwise(1))
    )
    return periods.agg(F.sum("slots").alias("slots")).select(
        *keys,
        *alias_columns(
            period=period_label("year", "month"), grain=period_grain("year", "month")
        ),
        "slots",
        *alias_columns(
            expected_slots=expected,
            coverage_pct=percent(col("slots"), expected),
            is_complete=col("slots") == expected,
        ),
    )
