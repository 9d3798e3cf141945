"""Time grid arithmetic and local calendar helpers, independent of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    concat_ws,
    date_from_unix_date,
    dayofmonth,
    element_at,
    expr,
    from_utc_timestamp,
    hour,
    isnull,
    lit,
    lpad,
    pmod,
    split,
    timestamp_micros,
    timestamp_seconds,
    to_utc_timestamp,
    unix_date,
    unix_micros,
    when,
)

from wattloom.conventions import LOCAL_ZONE, METER_STEP

ColumnOrName = Column | str

# Grid slots are generated and processed in blocks of this length: 2,688 15-minute slots.
TIME_BLOCK = timedelta(days=28)

_MONTH_NAMES = "Jan Feb Mar Apr May Jun Jul Aug Sep Oct Nov Dec"


def to_micros(duration: timedelta) -> int:
    """Convert a duration to whole microseconds, the unit of all grid arithmetic."""
    return duration // timedelta(microseconds=1)


def floor_div(dividend: Column, divisor: Column | int) -> Column:
    """Floor-divide integers exactly, including negative values such as pre-1970 epoch times."""
    return call_function("div", dividend - pmod(dividend, lit(divisor)), lit(divisor))


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the elapsed microseconds, unaffected by DST transitions."""
    return unix_micros(end) - unix_micros(start)


def add_steps(
    instant: ColumnOrName, num_steps: Column | int, step: timedelta
) -> Column:
    """Shift a timestamp forward by ``num_steps`` steps, or backward if negative."""
    return timestamp_micros(
        unix_micros(instant) + lit(num_steps).cast("long") * to_micros(step)
    )


def floor_to(instant: ColumnOrName, step: timedelta) -> Column:
    """Round a timestamp down to a UTC ``step`` boundary, such as the hour or quarter-hour."""
    epoch_micros = unix_micros(instant)
    return timestamp_micros(epoch_micros - pmod(epoch_micros, lit(to_micros(step))))


def is_step_aligned(instant: ColumnOrName, step: timedelta) -> Column:
    """Check whether a timestamp falls exactly on a UTC ``step`` boundary."""
    return unix_micros(instant) % to_micros(step) == 0


def time_block(instant: ColumnOrName) -> Column:
    """Return the index of the ``TIME_BLOCK`` containing the timestamp."""
    return floor_div(unix_micros(instant), to_micros(TIME_BLOCK))


def _local_micros(instant: ColumnOrName, zone: Column | str) -> Column:
    return unix_micros(from_utc_timestamp(instant, zone))


def wall_clock(instant: ColumnOrName, zone: Column | str = LOCAL_ZONE) -> Column:
    """Convert to a local ``TIMESTAMP_NTZ``. It is ambiguous in the repeated hour when DST ends."""
    epoch = expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return epoch + expr("INTERVAL '0.000001' SECOND") * _local_micros(instant, zone)


def local_date(instant: ColumnOrName, zone: Column | str = LOCAL_ZONE) -> Column:
    """Return the date in the given time zone."""
    epoch_days = floor_div(_local_micros(instant, zone), to_micros(timedelta(days=1)))
    return date_from_unix_date(epoch_days.cast("int"))


def local_hour(instant: ColumnOrName, zone: Column | str = LOCAL_ZONE) -> Column:
    """Return the hour of day (0 to 23) in the given time zone."""
    time_of_day = pmod(_local_micros(instant, zone), lit(to_micros(timedelta(days=1))))
    return (time_of_day / to_micros(timedelta(hours=1))).cast("int")


def local_midnight(date: ColumnOrName, zone: str = LOCAL_ZONE) -> Column:
    """Return the UTC timestamp at which a local date begins."""
    return to_utc_timestamp(
        timestamp_seconds(unix_date(date).cast("long") * 86_400), zone
    )


def steps_between(start: ColumnOrName, end: ColumnOrName, step: timedelta) -> Column:
    """Count the steps between two timestamps, rounded down; negative if ``end`` is earlier."""
    return floor_div(micros_between(start, end), to_micros(step))


def slots_between(
    start_date: Column,
    end_date: Column,
    zone: str = LOCAL_ZONE,
    step: timedelta = METER_STEP,
) -> Column:
    """Count the slots between two local midnights, accounting for DST transitions."""
    return steps_between(
        local_midnight(start_date, zone), local_midnight(end_date, zone), step
    )


def month_key(date: ColumnOrName) -> Column:
    """Return a sortable YYYYMM key such as 202401."""
    return F.year(date) * 100 + F.month(date)


def month_name(date: ColumnOrName) -> Column:
    """Return the English abbreviation. Avoids ``monthname``, which builds a formatter per row."""
    return element_at(split(lit(_MONTH_NAMES), " "), F.month(date))


def month_year(date: ColumnOrName) -> Column:
    """Return a month label such as ``01-2024``."""
    return concat_ws("-", lpad(F.month(date), 2, "0"), lpad(F.year(date), 4, "0"))


def year_and_month(date: ColumnOrName) -> list[Column]:
    """Return the ``year`` and ``month`` columns for ``select`` and ``groupBy``."""
    return [F.year(date).alias("year"), F.month(date).alias("month")]


def period_label(year: ColumnOrName, month: ColumnOrName) -> Column:
    """Format a period as ``2025-03``, ``2025`` (null month) or ``all`` (null year)."""
    label = concat_ws("-", lpad(year, 4, "0"), lpad(month, 2, "0"))
    return when(isnull(year), "all").otherwise(label)


def period_grain(year: ColumnOrName, month: ColumnOrName) -> Column:
    """Return the grain of the matching ``period_label``: ``month``, ``year`` or ``all``."""
    return when(isnull(year), "all").when(isnull(month), "year").otherwise("month")


def calendar_fields(ts_local: ColumnOrName) -> dict[str, Column]:
    """Return the seven calendar columns of a clean series, in output schema order."""
    return {
        "year": F.year(ts_local),
        "month": F.month(ts_local),
        "month_name": month_name(ts_local),
        "month_year": month_year(ts_local),
        "month_year_sort": month_key(ts_local),
        "day": dayofmonth(ts_local),
        "hour": hour(ts_local),
    }
