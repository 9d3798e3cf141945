"""Preliminary classification of outliers as real events or sensor errors.

Manual reviews arrive later and cover only some readings, so this module applies a few heuristics.
Each result includes the matching rule and its supporting metrics for manual verification.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, struct, when

from wattloom.conventions import AREA_SERIES, IQR_MULTIPLIER, METER_STEP
from wattloom.functions.clock import to_micros, micros_between
from wattloom.functions.measures import alias_columns
from wattloom.operators.cleaning import flag_outliers
from wattloom.operators.layout import SeriesLayout
from wattloom.operators.readings import drop_incomplete, latest_readings
from wattloom.operators.series import apply_per_series

_SENSOR_FAULTS = ("stuck_value", "isolated_jump")

# Normal readings farther than this from an outlier are not a meaningful baseline for it.
_BASELINE_RADIUS = timedelta(hours=6)


def _is_within(other_ts_col: str, max_gap: timedelta) -> Column:
    return (
        F.abs(micros_between("ts_utc", other_ts_col)) <= to_micros(max_gap)
    ).eqNullSafe(True)


def _outliers_with_context(readings: DataFrame, layout: SeriesLayout) -> DataFrame:
    """Return outliers with their run length and a ``baseline`` from the nearest normal readings.

    A run ends at a normal reading, or at a gap of more than one step between positive readings.
    """
    value = col("value")
    is_outlier = col("is_outlier")
    position = col("position")
    positive_readings = flag_outliers(
        drop_incomplete(readings), layout, IQR_MULTIPLIER
    ).filter(value > 0)
    reading = struct("ts_utc", "value", "is_outlier")
    context_cols = {"reading": reading, "normal": when(~is_outlier, reading)}
    numbered = layout.with_position(positive_readings).withColumns(context_cols)
    outliers = layout.with_neighbours(
        numbered, before=[*context_cols], after=[*context_cols]
    ).filter(is_outlier)

    def is_same_run(side: str) -> Column:
        is_adjacent = _is_within(f"{side}_reading.ts_utc", METER_STEP)
        return is_adjacent & col(f"{side}_reading.is_outlier")

    def get_baseline_value(side: str) -> Column:
        is_within_radius = _is_within(f"{side}_normal.ts_utc", _BASELINE_RADIUS)
        return when(is_within_radius, col(f"{side}_normal.value"))

    def is_repeated_value(side: str) -> Column:
        return is_same_run(side) & (value == col(f"{side}_reading.value"))

    run_bounds = {
        "start": when(~is_same_run("previous"), position),
        "end": when(~is_same_run("next"), position),
    }
    runs = layout.with_neighbours(
        outliers.withColumns(run_bounds), before=["start"], after=["end"]
    )
    previous_baseline = get_baseline_value("previous")
    next_baseline = get_baseline_value("next")
    return runs.select(
        *AREA_SERIES,
        "ts_utc",
        value,
        *alias_columns(
            is_high=value > col("upper_fence"),
            baseline=coalesce(
                (previous_baseline + next_baseline) / 2,
                previous_baseline,
                next_baseline,
            ),
            run_length=coalesce("end", "next_end")
            - coalesce("start", "previous_start")
            + 1,
            is_repeated=is_repeated_value("previous") | is_repeated_value("next"),
        ),
    )


def triage_outliers(
    raw: DataFrame, max_smooth_ratio: float = 1.5, min_sustained_readings: int = 4
) -> DataFrame:
    """Assign each outlier a ``cause`` using the first matching rule, recorded in ``evidence``.

    - ``other_series`` (real event): another meter in the area has an outlier in the same direction
      at the same time.
    - ``smooth_crossing`` (real event): the series crossed its fence without a jump.
    - ``stuck_value`` (sensor error): after a jump, exactly the same value repeats.
    - ``sustained`` (real event): after a jump, the series stays outside its fences and keeps varying.
    - ``isolated_jump`` (sensor error): only this series jumps, and it soon returns to normal.
    """
    value = col("value")
    baseline = col("baseline")
    concurrent_count = count("*").over(
        Window.partitionBy("area_id", "ts_utc", "is_high")
    )
    is_smooth = greatest(value / baseline, baseline / value) <= max_smooth_ratio
    evidence = (
        when(concurrent_count > 1, "other_series")
        .when(is_smooth, "smooth_crossing")
        .when(col("is_repeated"), "stuck_value")
        .when(col("run_length") >= min_sustained_readings, "sustained")
        .otherwise("isolated_jump")
    )
    cause = when(col("evidence").isin(*_SENSOR_FAULTS), "sensor_error").otherwise(
        "real_event"
    )
    return (
        apply_per_series(raw, AREA_SERIES, _outliers_with_context, latest_readings)
        .select(
            *AREA_SERIES,
            "ts_utc",
            value,
            baseline,
            "run_length",
            evidence.alias("evidence"),
        )
        .withColumn("cause", cause)
    )
