"""Accuracy of the values imputed during cleaning, and the sensitivity of results to them."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_and,
    col,
    collect_list,
    count,
    count_if,
    explode,
    get,
    inline,
    isnotnull,
    lit,
    map_from_entries,
    pmod,
    sequence,
    struct,
    transform,
    try_element_at,
    unix_micros,
    when,
)

from wattloom.analytics.balance import SUPPLY_AND_DEMAND, value_of
from wattloom.conventions import AREA_SERIES, CONSUMPTION, METER_STEP, PRODUCTION
from wattloom.functions.clock import floor_div, local_date, to_micros, year_and_month
from wattloom.functions.measures import interpolate, alias_columns, percent
from wattloom.operators.distribution import fixed_task_count

# Number of missing 15-minute slots between readings one hour, six hours and one day apart.
TRIAL_GAP_LENGTHS = (3, 23, 95)


def gap_fill_errors(
    spans: DataFrame,
    gap_slots: Sequence[int] = TRIAL_GAP_LENGTHS,
    step: timedelta = METER_STEP,
) -> DataFrame:
    """Measure linear interpolation error per series and gap length, using ``clean_spans`` output.

    Each pair of measured readings separated by one of the gap lengths forms a trial: the measured
    readings between them are masked and interpolated from the two endpoints. Trials therefore start
    at all times of day, and ``hidden_slots`` counts a reading once for each trial that masks it.

    Readings are grouped into time buckets as long as the longest trial. Each bucket is shuffled
    together with the next as one array, so its trials run locally within the partition.
    """
    bucket_size = max(gap_slots) + 1
    slot_index = floor_div(unix_micros("ts_utc"), to_micros(step))
    bucket = floor_div(slot_index, bucket_size)
    position = pmod(slot_index, lit(bucket_size)).cast("int")
    bucket_assignments = [
        struct(
            alias_columns(stretch=bucket - shift, place=position + shift * bucket_size)
        )
        for shift in (0, 1)
    ]
    values_by_position = map_from_entries(collect_list(struct("place", "value")))
    positions = sequence(lit(0), lit(2 * bucket_size - 1))
    buckets = (
        spans.filter(~col("is_repaired"))
        .select(*AREA_SERIES, "value", inline(array(bucket_assignments)))
        .repartition(fixed_task_count(spans.sparkSession), *AREA_SERIES, "stretch")
        .groupBy(*AREA_SERIES, "stretch")
        .agg(values_by_position.alias("by_place"))
        .withColumn(
            "values",
            transform(positions, lambda index: try_element_at("by_place", index)),
        )
    )

    start = col("start")
    offset = col("offset")
    trial_length = col("gap_slots") + 1
    masked_readings = (
        buckets.select(
            *AREA_SERIES, "values", explode("by_place").alias("start", "first")
        )
        .filter(start < bucket_size)
        .withColumn("gap_slots", explode(lit(list(gap_slots))))
        .withColumn("last", get("values", start + trial_length))
        .filter(isnotnull("last"))
        .withColumn("offset", explode(sequence(lit(1), "gap_slots")))
        .withColumn("value", get("values", start + offset))
        .filter(isnotnull("value"))
    )
    error = interpolate(col("first"), col("last"), offset, trial_length) - col("value")
    return masked_readings.groupBy(*AREA_SERIES, "gap_slots").agg(
        *alias_columns(
            hidden_slots=count("*"),
            mae=avg(F.abs(error)),
            bias=avg(error),
            error_pct=percent(F.sum(F.abs(error)), F.sum("value")),
        )
    )


def sufficiency_without_imputation(slots: DataFrame) -> DataFrame:
    """Compare monthly self-sufficiency with and without imputed values and outliers.

    Takes the output of ``clean_slots``. ``plain_pct`` uses only pairs in which neither value is
    repaired, filled or flagged as an outlier. A swing that disappears in ``plain_pct`` is an
    artifact of an outage or a spike rather than a real change in the grid.
    """
    is_valid_measurement = (col("origin") == "measured") & ~col("is_outlier")
    paired = (
        slots.filter(col("series").isin(*SUPPLY_AND_DEMAND))
        .groupBy("area_id", "time_block", "ts_utc")
        .agg(
            *map(value_of, SUPPLY_AND_DEMAND),
            bool_and(is_valid_measurement).alias("is_plain")
        )
        .dropna()
    )

    def compute_sufficiency(condition: Column) -> Column:
        production, consumption = (
            F.sum(when(condition, col(name))) for name in (PRODUCTION, CONSUMPTION)
        )
        return percent(production, consumption)

    overall_pct = compute_sufficiency(lit(True))
    measured_pct = compute_sufficiency(col("is_plain"))
    return paired.groupBy("area_id", *year_and_month(local_date("ts_utc"))).agg(
        *alias_columns(
            slots=count("*"),
            plain_slots=count_if("is_plain"),
            self_sufficiency_pct=overall_pct,
            plain_pct=measured_pct,
            difference_points=overall_pct - measured_pct,
        )
    )
