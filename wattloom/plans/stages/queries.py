"""Queries that expose the output of each cleaning stage, for tracing how a value was derived."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import add_months, col, isnull, lit, make_date, when

from wattloom.conventions import AREA_SERIES, FILE_ORDER, PRICE_STEP
from wattloom.functions.clock import slots_between
from wattloom.functions.frames import keep_last_per_key
from wattloom.operators import prices, profile
from wattloom.operators.cleaning import WITHOUT_FLAGS, clean_slots, repaired_readings
from wattloom.operators.distribution import Lookup, repartition_small_scan
from wattloom.operators.readings import (
    drop_incomplete,
    parse_readings,
    parse_readings_strictly,
)
from wattloom.plans.shared import inputs
from wattloom.sources.tables import read_raw_meter_lines
from wattloom.storage.workspace import materialize

_READING_KEYS = (*AREA_SERIES, "ts_utc")


def parse_utc_strict(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Parse every meter line and flag whether its file passes strict timestamp validation.

    With ``strict``, the first malformed timestamp fails the job with an error identifying the line.
    """
    raw_df = read_raw_meter_lines(spark, data_dir)
    file_keys = ["area_id", "file_name"]
    if strict:
        lines_df = parse_readings_strictly(repartition_small_scan(raw_df), ["area_id"])
        return lines_df.select(
            *_READING_KEYS, "value", *FILE_ORDER, lit(True).alias("file_passed")
        )
    failed_files_df = (
        profile.strict_time_report(raw_df)
        .filter("NOT passed")
        .select(*file_keys, "row_count")
    )
    lines_df = Lookup(materialize(failed_files_df), file_keys).join(
        repartition_small_scan(raw_df), spread_by=["line_no"]
    )
    file_passed = isnull("row_count").alias("file_passed")
    return parse_readings(lines_df).select(
        *_READING_KEYS, "value", *FILE_ORDER, file_passed
    )


def dedup_keep_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the last reading per area, series and timestamp, with its source file and line number."""
    parsed_df = parse_readings(
        repartition_small_scan(read_raw_meter_lines(spark, data_dir))
    )
    return keep_last_per_key(
        parsed_df, _READING_KEYS, FILE_ORDER, ["value", *FILE_ORDER]
    )


def drop_invalid_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated readings that have both a timestamp and a value."""
    return drop_incomplete(dedup_keep_last(spark, data_dir))


def flag_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid reading's raw value, outlier flag and series-level outlier bounds."""
    return repaired_readings(read_raw_meter_lines(spark, data_dir)).select(
        *_READING_KEYS,
        col("raw_value").alias("value"),
        "lower_fence",
        "upper_fence",
        "is_outlier"
    )


def repair_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid reading before and after zero and negative values are replaced."""
    return repaired_readings(read_raw_meter_lines(spark, data_dir)).drop(
        "lower_fence", "upper_fence"
    )


def align_to_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align repaired readings to their series' time grid, leaving missing slots null."""
    unfilled_value = when(col("origin") != "filled", col("value"))
    return fill_gaps(spark, data_dir).select(
        *_READING_KEYS, unfilled_value.alias("value")
    )


def fill_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gap-filled time grid with each slot's origin: measured, repaired or filled."""
    slots_df = clean_slots(read_raw_meter_lines(spark, data_dir), rules=WITHOUT_FLAGS)
    return slots_df.select(*_READING_KEYS, "value", "origin")


def monthly_mean_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean prices for all months, with hour counts for deciding which months to exclude."""
    monthly_df = prices.monthly_prices(
        inputs.latest_prices(spark, data_dir), excluded_months=()
    )
    month_start = make_date("year", "month", lit(1))
    hours_in_month = slots_between(
        month_start, add_months(month_start, 1), step=PRICE_STEP
    )
    return monthly_df.withColumn("hours_in_month", hours_in_month)
