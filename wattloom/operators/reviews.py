"""Apply operator reviews: repair confirmed sensor errors and preserve real events."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, equal_null, isnotnull, lit, when

from wattloom.conventions import AREA_SERIES, IQR_MULTIPLIER, METER_STEP
from wattloom.functions.frames import keep_last_per_key
from wattloom.functions.measures import EPSILON, interpolate, alias_columns
from wattloom.operators.cleaning import flag_outliers, repair_non_positive
from wattloom.operators.distribution import Lookup
from wattloom.operators.grid import (
    expand_spans,
    grid_spans,
    value_along_span,
    with_extent,
)
from wattloom.operators.layout import SeriesLayout
from wattloom.operators.readings import drop_incomplete, latest_readings
from wattloom.operators.series import apply_per_series
from wattloom.storage.workspace import materialize

SENSOR_ERROR = "sensor_error"
REAL_EVENT = "real_event"

_READING_KEYS = [*AREA_SERIES, "ts_utc"]


def get_latest_verdicts(reviews: DataFrame) -> DataFrame:
    """Return the ``verdict`` of the latest conclusive review for each reading."""
    conclusive = reviews.filter(col("verdict").isin(SENSOR_ERROR, REAL_EVENT))
    timestamped = conclusive.withColumnRenamed("start_utc", "ts_utc").dropna(
        subset=["ts_utc"]
    )
    return keep_last_per_key(
        timestamped, _READING_KEYS, ["reviewed_at", "review_id"], ["verdict"]
    )


def reviewed_spans(raw: DataFrame, reviews: DataFrame) -> DataFrame:
    """Build cleaned spans, repairing outliers confirmed as sensor errors the same way as zeros.

    Fences, other flags and the grid are the same as in standard cleaning, whose values are
    included as ``old_value`` and ``next_old_value``.
    """
    errors = get_latest_verdicts(reviews).filter(col("verdict") == SENSOR_ERROR)
    confirmed_errors = materialize(
        errors.select(*_READING_KEYS, lit(1).alias("confirmed"))
    )
    error_lookup = Lookup(confirmed_errors, _READING_KEYS, demand="confirmed")
    is_error = col("is_outlier") & isnotnull("confirmed")

    def build_repaired_spans(readings: DataFrame, layout: SeriesLayout) -> DataFrame:
        usable = with_extent(
            error_lookup.join(drop_incomplete(readings), ["ts_utc"]), layout
        )
        cleaned = repair_non_positive(
            flag_outliers(usable, layout, IQR_MULTIPLIER), layout
        )
        masked = cleaned.select(
            *usable.drop("value").columns,
            *alias_columns(
                old_value=col("value"),
                value=when(is_error, 0.0).otherwise(col("raw_value")),
                is_error=is_error,
                is_outlier=col("is_outlier") & ~is_error,
            ),
        )
        repaired = repair_non_positive(masked, layout)
        spans = grid_spans(
            repaired, layout, METER_STEP, look_ahead=["value", "old_value"]
        )
        value_cols = ["value", "next_value", "old_value", "next_old_value"]
        return spans.select(
            *_READING_KEYS, "slots", *value_cols, "is_error", "is_outlier"
        )

    return apply_per_series(raw, AREA_SERIES, build_repaired_spans, latest_readings)


def _is_span_start() -> Column:
    return col("offset") == 0


def reviewed_slots(spans: DataFrame) -> DataFrame:
    """Expand ``reviewed_spans`` output to one row per grid slot, with its value and outlier flag."""
    slots = expand_spans(spans, ["area_id"], METER_STEP)
    is_outlier = col("is_outlier") & _is_span_start()
    return slots.select(
        *_READING_KEYS, *alias_columns(value=value_along_span(), is_outlier=is_outlier)
    )


def find_corrections(spans: DataFrame) -> DataFrame:
    """Return the confirmed errors in ``reviewed_spans`` output and the estimates they affected."""
    is_unchanged = equal_null("value", "old_value") & equal_null(
        "next_value", "next_old_value"
    )
    old_value = interpolate(
        *map(col, ["old_value", "next_old_value", "offset", "slots"])
    )
    new_value = value_along_span()
    value_changed = (F.abs(new_value - old_value) > EPSILON) | (
        new_value.isNull() & old_value.isNotNull()
    )
    reason = when(col("is_error") & _is_span_start(), SENSOR_ERROR).when(
        value_changed, "estimate"
    )
    slots = expand_spans(
        spans.filter(col("is_error") | ~is_unchanged), ["area_id"], METER_STEP
    )
    changes = slots.select(
        *_READING_KEYS,
        *alias_columns(reason=reason, old_value=old_value, new_value=new_value),
    )
    return changes.dropna(subset=["reason"])
