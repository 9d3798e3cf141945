"""Regular time grids.

A grid is first represented as spans: each on-grid row together with the number of slots from it up
to the next. Spans take no more space than the readings, and are expanded into slots only when a
job needs every slot. Daily counts and sums are computed directly from the spans.
"""

from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    datediff,
    explode,
    greatest,
    least,
    lit,
    sequence,
    unix_micros,
    when,
)

from wattloom.functions.clock import (
    TIME_BLOCK,
    add_steps,
    floor_div,
    local_date,
    local_midnight,
    to_micros,
    micros_between,
    steps_between,
)
from wattloom.functions.frames import built_once
from wattloom.functions.measures import interpolate
from wattloom.operators.distribution import fixed_task_count
from wattloom.operators.layout import SeriesLayout


def with_extent(
    df: DataFrame, layout: SeriesLayout, usable: Column | None = None
) -> DataFrame:
    """Add the grid bounds ``first_ts`` and ``last_ts``, taken from each series' usable rows."""
    timestamp = col("ts_utc") if usable is None else when(usable, col("ts_utc"))
    return layout.with_totals(df, first_ts=F.min(timestamp), last_ts=F.max(timestamp))


@built_once
def is_on_grid(step: timedelta) -> Column:
    """Check alignment with the grid starting at ``first_ts``, which need not be a quarter-hour."""
    return micros_between("first_ts", "ts_utc") % to_micros(step) == 0


def grid_length(
    start: Column | str, end: Column | str, step_micros: Column | int
) -> Column:
    """Count the slots from ``start`` to ``end`` inclusive, or return 0 if either is null."""
    return coalesce(floor_div(micros_between(start, end), step_micros) + 1, lit(0))


@built_once
def _span_length(step: timedelta) -> Column:
    end = coalesce(add_steps("next_ts_utc", -1, step), "last_ts")
    return grid_length("ts_utc", end, to_micros(step))


@built_once
def _last_slot_time(step: timedelta) -> Column:
    return add_steps("ts_utc", col("slots") - 1, step)


def _interpolate_at_offset(offset: Column) -> Column:
    return interpolate(col("value"), col("next_value"), offset, col("slots"))


@built_once
def value_along_span() -> Column:
    """Linearly interpolate between the span's ``value`` and ``next_value`` at ``offset``."""
    return _interpolate_at_offset(col("offset"))


def grid_spans(
    df: DataFrame, layout: SeriesLayout, step: timedelta, look_ahead: Sequence[str] = ()
) -> DataFrame:
    """Filter ``with_extent`` output to on-grid rows and add ``slots``, each row's span length.

    ``look_ahead`` names columns to fetch from the next on-grid row, as ``next_<column>``.
    """
    spans = layout.with_neighbours(
        df.filter(is_on_grid(step)), after=["ts_utc", *look_ahead]
    )
    return spans.withColumn("slots", _span_length(step))


def _first_and_last_slot(step: timedelta, clipped: bool) -> tuple[Column, Column]:
    if clipped:
        return greatest("ts_utc", "since"), least(_last_slot_time(step), "until")
    return col("ts_utc"), _last_slot_time(step)


@built_once
def _explode_span_blocks(step: timedelta, block: timedelta, clipped: bool) -> Column:
    start, end = _first_and_last_slot(step, clipped)
    blocks = sequence(
        *[floor_div(unix_micros(ts), to_micros(block)) for ts in (start, end)]
    )
    return explode(when(start <= end, blocks))


@built_once
def _explode_block_offsets(step: timedelta, block: timedelta, clipped: bool) -> Column:
    start, end = map(unix_micros, _first_and_last_slot(step, clipped))
    block_start = col("time_block") * to_micros(block)
    span_start = unix_micros("ts_utc")
    first_offset = -floor_div(
        span_start - greatest(start, block_start), to_micros(step)
    )
    last_offset = floor_div(
        least(end, block_start + (to_micros(block) - 1)) - span_start, to_micros(step)
    )
    return explode(
        when(first_offset <= last_offset, sequence(first_offset, last_offset))
    )


def expand_in_blocks(
    spans: DataFrame,
    step: timedelta,
    block: timedelta,
    repartition: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Explode spans into one row per slot, with its ``ts_utc`` and its ``offset`` in the span.

    Spans are first split into one segment per ``time_block``, which ``repartition`` shuffles. This
    avoids skew when an erroneous date creates a centuries-long gap, and no slots are shuffled.
    If the ``since`` and ``until`` columns are present, only slots within that range are returned.
    """
    clipped = "since" in spans.columns
    return (
        repartition(
            spans.withColumn("time_block", _explode_span_blocks(step, block, clipped))
        )
        .withColumn("offset", _explode_block_offsets(step, block, clipped))
        .withColumn("ts_utc", add_steps("ts_utc", col("offset"), step))
    )


def expand_spans(
    spans: DataFrame, cluster_by: Sequence[str], step: timedelta, row_count: int = 0
) -> DataFrame:
    """Run ``expand_in_blocks``, partitioning by ``cluster_by`` and ``time_block``.

    Grouping the slots by a superset of those columns needs no shuffle. The partition count scales
    with ``row_count``, the estimated number of slots.
    """
    num_partitions = fixed_task_count(spans.sparkSession, row_count)
    return expand_in_blocks(
        spans,
        step,
        TIME_BLOCK,
        lambda df: df.repartition(num_partitions, *cluster_by, "time_block"),
    )


@built_once
def _span_bounds(step: timedelta, zone: str) -> dict[str, Column]:
    start = greatest("ts_utc", "first_ts")
    end = least(_last_slot_time(step), "last_ts")
    return {
        "start": start,
        "end": end,
        "start_date": local_date(start, zone),
        "end_date": local_date(end, zone),
    }


@built_once
def _explode_span_days() -> Column:
    days = sequence(lit(0), datediff("end_date", "start_date"))
    return explode(when(col("start") <= col("end"), days))


@built_once
def _day_segment_columns(step: timedelta, zone: str) -> dict[str, Column]:
    date = date_add("start_date", "day")
    day_end = add_steps(
        local_midnight(date_add(date, 1), zone), -1, timedelta.resolution
    )
    start = when(col("day") == 0, col("start")).otherwise(local_midnight(date, zone))
    end = when(date == col("end_date"), col("end")).otherwise(day_end)
    first_offset = -steps_between(start, "ts_utc", step)
    last_offset = steps_between("ts_utc", end, step)
    slot_count = last_offset - first_offset + 1
    total = slot_count * _interpolate_at_offset((first_offset + last_offset) / 2)
    return {
        "local_date": date,
        "offset": first_offset,
        "slots": slot_count,
        "total": total,
    }


def split_spans_by_day(spans: DataFrame, step: timedelta, zone: str) -> DataFrame:
    """Split spans at local midnight, keeping their slots from ``first_ts`` to ``last_ts``.

    Each segment has its ``local_date``, the ``offset`` of its first slot, its number of ``slots``
    and the ``total`` of their values (slot count times midpoint value, as interpolation is linear).
    A step longer than a day can produce a segment with no slots.
    """
    return (
        spans.withColumns(_span_bounds(step, zone))
        .withColumn("day", _explode_span_days())
        .withColumns(_day_segment_columns(step, zone))
    )
