"""Meter cleaning: resolve revisions, drop bad rows, flag outliers, repair values, fill gaps.

The order matters. IQR fences are computed before repair, so the quartiles include the zeros.
Repair interpolates by row position and runs before resampling to the grid, so off-grid rows serve
as interpolation endpoints and repaired values are used to fill the gaps.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, isnull, lit, when

from wattloom.conventions import AREA_SERIES, IQR_MULTIPLIER, LOCAL_ZONE, METER_STEP
from wattloom.functions.clock import calendar_fields, wall_clock
from wattloom.functions.frames import built_once, require_columns
from wattloom.functions.measures import interpolate, alias_columns
from wattloom.operators.grid import (
    expand_spans,
    grid_spans,
    is_on_grid,
    split_spans_by_day,
    value_along_span,
    with_extent,
)
from wattloom.operators.layout import SeriesLayout
from wattloom.operators.quartiles import is_outlier, with_fences
from wattloom.operators.readings import drop_incomplete, latest_readings
from wattloom.operators.series import (
    Prepare,
    apply_per_series_with_count,
    apply_per_series,
)


@dataclass(frozen=True)
class CleaningRules:
    """Cleaning settings. A ``fence_width`` of None skips the quartiles and outlier flagging."""

    step: timedelta = METER_STEP
    fence_width: float | None = IQR_MULTIPLIER
    zone: str = LOCAL_ZONE

    def __post_init__(self) -> None:
        if self.step <= timedelta(0):
            raise ValueError(f"The grid step must be positive, not {self.step}")


STANDARD_RULES = CleaningRules()
WITHOUT_FLAGS = CleaningRules(fence_width=None)

_SPAN_COLUMNS = ("ts_utc", "slots", "value", "next_value", "is_repaired", "is_outlier")


def flag_outliers(
    df: DataFrame, layout: SeriesLayout, fence_width: float | None
) -> DataFrame:
    """Add the series' IQR fences and ``is_outlier``. Outliers are kept as they may be real."""
    if fence_width is None:
        null_fence = lit(None).cast("double")
        return df.withColumns(
            {
                "lower_fence": null_fence,
                "upper_fence": null_fence,
                "is_outlier": lit(False),
            }
        )
    df_with_fences = with_fences(layout.with_quartiles(df), fence_width)
    return df_with_fences.withColumn("is_outlier", is_outlier(col("value")))


@built_once
def _valid_reading_columns() -> dict[str, Column]:
    is_valid = col("value") > 0
    sources = {"good_value": "value", "good_position": "position", "good_ts": "ts_utc"}
    return {name: when(is_valid, col(source)) for name, source in sources.items()}


@built_once
def _repaired_columns() -> dict[str, Column]:
    start = col("previous_good_position")
    interpolated_value = interpolate(
        col("previous_good_value"),
        col("next_good_value"),
        col("position") - start,
        col("next_good_position") - start,
    )
    return {
        "raw_value": col("value"),
        "is_repaired": isnull("good_value"),
        "value": coalesce("good_value", interpolated_value),
    }


def repair_non_positive(df: DataFrame, layout: SeriesLayout) -> DataFrame:
    """Linearly interpolate values <= 0 by row position between the nearest positive values.

    The original is kept in ``raw_value``, and ``previous_good_ts`` and ``next_good_ts`` identify
    the interpolation endpoints. A series with no positive value becomes all null.
    """
    valid_cols = _valid_reading_columns()
    masked_df = layout.with_position(df).withColumns(valid_cols)
    neighbours_df = layout.with_neighbours(
        masked_df, before=list(valid_cols), after=list(valid_cols)
    )
    return neighbours_df.withColumns(_repaired_columns())


def repaired_readings(
    raw_df: DataFrame,
    keys: Sequence[str] = AREA_SERIES,
    rules: CleaningRules = STANDARD_RULES,
) -> DataFrame:
    """Return flagged and repaired readings at their original timestamps, without filling gaps."""

    def transform(readings: DataFrame, layout: SeriesLayout) -> DataFrame:
        flagged_df = flag_outliers(drop_incomplete(readings), layout, rules.fence_width)
        value_cols = ["raw_value", "value", "is_repaired"]
        outlier_cols = ["is_outlier", "lower_fence", "upper_fence"]
        return repair_non_positive(flagged_df, layout).select(
            *keys, "ts_utc", *value_cols, *outlier_cols
        )

    return apply_per_series(raw_df, keys, transform, latest_readings)


def _build_repaired_spans(
    flagged_df: DataFrame, layout: SeriesLayout, step: timedelta
) -> DataFrame:
    return grid_spans(
        repair_non_positive(flagged_df, layout), layout, step, look_ahead=["value"]
    )


def _clean_readings(
    readings: DataFrame, layout: SeriesLayout, rules: CleaningRules
) -> DataFrame:
    usable_df = with_extent(drop_incomplete(readings), layout)
    return _build_repaired_spans(
        flag_outliers(usable_df, layout, rules.fence_width), layout, rules.step
    )


def _clean_spans_with_count(
    df: DataFrame, keys: Sequence[str], rules: CleaningRules, prepare: Prepare
) -> tuple[DataFrame, int]:
    require_columns(df, keys, "the readings")

    def transform(readings: DataFrame, layout: SeriesLayout) -> DataFrame:
        return _clean_readings(readings, layout, rules).select(*keys, *_SPAN_COLUMNS)

    return apply_per_series_with_count(df, keys, transform, prepare)


def clean_spans(
    df: DataFrame,
    keys: Sequence[str] = AREA_SERIES,
    rules: CleaningRules = STANDARD_RULES,
    prepare: Prepare = latest_readings,
) -> DataFrame:
    """Return the cleaned series as spans: each retained reading with its slot count to the next.

    By default, ``df`` holds raw lines. For typed rows with one reading per timestamp, pass
    ``prepare=as_they_are``.
    """
    return _clean_spans_with_count(df, keys, rules, prepare)[0]


def clean_spans_from_flagged(
    flagged_df: DataFrame, keys: Sequence[str], step: timedelta = METER_STEP
) -> DataFrame:
    """Build ``clean_spans`` from stored ``flag_latest_readings``, skipping parsing and flagging."""

    def transform(readings: DataFrame, layout: SeriesLayout) -> DataFrame:
        return _build_repaired_spans(readings, layout, step).select(
            *keys, *_SPAN_COLUMNS
        )

    return apply_per_series(drop_incomplete(flagged_df), keys, transform)


def clean_days(
    raw_df: DataFrame,
    keys: Sequence[str] = AREA_SERIES,
    rules: CleaningRules = WITHOUT_FLAGS,
) -> DataFrame:
    """Aggregate the cleaned series by local date, without expanding them to the full grid.

    ``slots`` and ``total`` cover all slots of the date, while ``measured_slots`` and
    ``measured_total`` cover only unmodified readings. ``repaired_slots`` counts repaired readings.
    """
    has_reading = col("offset") == 0
    is_repaired = col("is_repaired")
    measured_value = when(has_reading & ~is_repaired, col("value"))

    def transform(readings: DataFrame, layout: SeriesLayout) -> DataFrame:
        segments = split_spans_by_day(
            _clean_readings(readings, layout, rules), rules.step, rules.zone
        )
        return segments.groupBy(*keys, "local_date").agg(
            *alias_columns(
                slots=F.sum("slots"),
                total=F.sum("total"),
                measured_slots=count(measured_value),
                measured_total=F.sum(measured_value),
                repaired_slots=count_if(has_reading & is_repaired),
            )
        )

    return apply_per_series(raw_df, keys, transform, latest_readings)


def overlapping_span_days(
    df: DataFrame,
    keys: Sequence[str] = AREA_SERIES,
    rules: CleaningRules = WITHOUT_FLAGS,
    prepare: Prepare = latest_readings,
) -> DataFrame:
    """Split cleaned spans by day, clipped to the time range common to all of the owner's series.

    A series is dropped if its grid is not aligned with that of the latest-starting series. So
    wherever all of an owner's series have segments, those segments cover exactly the same slots.
    """

    def transform(readings: DataFrame, layout: SeriesLayout) -> DataFrame:
        spans = layout.with_owner_totals(
            _clean_readings(readings, layout, rules),
            since=F.max("first_ts"),
            until=F.min("last_ts"),
        )
        overlap_df = spans.withColumns(
            {"first_ts": col("since"), "last_ts": col("until")}
        )
        segments = split_spans_by_day(
            overlap_df.filter(is_on_grid(rules.step)), rules.step, rules.zone
        )
        return segments.select(*keys, "local_date", "slots", "total")

    return apply_per_series(df, keys, transform, prepare, together=True)


def _expand_to_slots(
    spans: DataFrame, keys: Sequence[str], step: timedelta, row_count: int
) -> DataFrame:
    is_filled = col("offset") > 0
    origin = when(is_filled, "filled").when(col("is_repaired"), "repaired")
    return expand_spans(spans, keys[:1], step, row_count).select(
        *keys,
        "time_block",
        "ts_utc",
        value_along_span().alias("value"),
        (col("is_outlier") & ~is_filled).alias("is_outlier"),
        origin.otherwise("measured").alias("origin"),
    )


def clean_slots(
    df: DataFrame,
    keys: Sequence[str] = AREA_SERIES,
    rules: CleaningRules = STANDARD_RULES,
    prepare: Prepare = latest_readings,
) -> DataFrame:
    """Return one row per grid slot, with its ``origin``: ``measured``, ``repaired`` or ``filled``.

    The output is partitioned by owner (the first key) and ``time_block``, co-locating its series.
    """
    spans, row_count = _clean_spans_with_count(df, keys, rules, prepare)
    return _expand_to_slots(spans, keys, rules.step, row_count)


def overlapping_slots(
    raw_df: DataFrame, series_count: int, rules: CleaningRules = WITHOUT_FLAGS
) -> DataFrame:
    """Return ``clean_slots`` for areas with ``series_count`` series, over their common time range.

    Clipping keeps an erroneous date in one series from generating slots that pairing would discard.
    """

    def transform(readings: DataFrame, layout: SeriesLayout) -> DataFrame:
        spans = layout.with_owner_totals(
            _clean_readings(readings, layout, rules),
            since=F.max("first_ts"),
            until=F.min("last_ts"),
            series_count=count_if(col("ts_utc") == col("first_ts")),
        )
        complete_df = spans.filter(col("series_count") == series_count)
        return complete_df.select(*AREA_SERIES, *_SPAN_COLUMNS, "since", "until")

    spans, row_count = apply_per_series_with_count(
        raw_df, AREA_SERIES, transform, latest_readings, together=True
    )
    return _expand_to_slots(spans, AREA_SERIES, rules.step, row_count)


def with_calendar(
    slots: DataFrame, keys: Sequence[str] = AREA_SERIES, zone: str = LOCAL_ZONE
) -> DataFrame:
    """Project slots to the stored clean table's schema, adding local time and calendar fields."""
    local_time_df = slots.select(
        *keys,
        "ts_utc",
        wall_clock("ts_utc", zone).alias("ts_local"),
        "value",
        "is_outlier",
    )
    return local_time_df.withColumns(calendar_fields("ts_local"))
