"""Ratios, changes and comparisons that handle nulls, zero divisors and floating-point noise."""

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    covar_pop,
    lag,
    lit,
    rint,
    signum,
    stddev_pop,
    try_divide,
    try_multiply,
    when,
)

# Differences below this tolerance are treated as floating-point noise.
EPSILON = 1e-6


def alias_columns(**columns: Column) -> list[Column]:
    """Alias each column with its keyword, for ``select`` and ``agg``."""
    return [column.alias(name) for name, column in columns.items()]


def percent(numerator: Column, denominator: Column) -> Column:
    """Return the ratio as a percentage, or null if the denominator is zero."""
    return try_divide(100 * numerator, denominator)


def relative_change(current: Column, previous: Column) -> Column:
    """Return the change as a percentage of ``abs(previous)``, or null if ``previous`` is zero."""
    return percent(current - previous, F.abs(previous))


def rounded_sort_key(value: Column | str) -> Column:
    """Return a sort key that compares values rounded to six decimal places."""
    return rint(try_multiply(value, lit(1e6)))


def comovement_direction(x_diff: Column, y_diff: Column) -> Column:
    """Classify two differences as ``same``, ``inverse`` or ``flat``; null if either is null."""
    sign_product = signum(rounded_sort_key(x_diff)) * signum(rounded_sort_key(y_diff))
    return (
        when(sign_product > 0, "same")
        .when(sign_product < 0, "inverse")
        .when(sign_product == 0, "flat")
    )


def previous_period_value(
    measure: Column | str, period: Column, window: WindowSpec
) -> Column:
    """Lag the measure by exactly one period, returning null if that period is missing."""
    lag_window = window.orderBy(period)
    return when(
        lag(period).over(lag_window) == period - 1, lag(measure).over(lag_window)
    )


def interpolate(
    start: Column, end: Column, step_index: Column, total_steps: Column
) -> Column:
    """Interpolate linearly between two values. If one is null, return the other."""
    return coalesce(start + (end - start) * step_index / total_steps, start, end)


def clamp(value: Column, limit: float) -> Column:
    """Clamp a value to ``[-limit, limit]``, preserving nulls."""
    return when(value > limit, limit).when(value < -limit, -limit).otherwise(value)


def has_variance(measure: Column | str) -> Column:
    """Return an aggregate that checks whether the measure's range is at least ``EPSILON``."""
    return F.max(measure) - F.min(measure) >= EPSILON


def correlation(x: Column | str, y: Column | str) -> Column:
    """Return a Pearson correlation aggregate that is null if either input is constant."""
    stddev_product = stddev_pop(x) * stddev_pop(y)
    return when(
        has_variance(x) & has_variance(y), try_divide(covar_pop(x, y), stddev_product)
    )
