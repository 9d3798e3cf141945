"""Rule-based forecasts computed from the output of ``rolling_means``."""

import math
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    date_add,
    date_from_unix_date,
    explode,
    first,
    get,
    inline,
    least,
    lit,
    map_from_entries,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    try_element_at,
    unix_date,
    when,
)

from wattloom.analytics.balance import SUPPLY_AND_DEMAND
from wattloom.analytics.overview import WEEK_DAYS
from wattloom.conventions import AREA_SERIES
from wattloom.functions.measures import EPSILON, alias_columns

HORIZON_DAYS = 14

# A 52-week seasonal period aligns both the time of year and the weekday.
SEASON_DAYS = 364

# The chart forecasts daily values as a weighted average of the trailing 1-, 7- and 28-day means.
_LEVEL_BLEND_WEIGHTS = {1: 0.2, WEEK_DAYS: 0.3, 4 * WEEK_DAYS: 0.5}
# Prediction intervals use errors from this many prior origins, or the default if there are none.
_LOOKBACK_ORIGINS = 26
_DEFAULT_RELATIVE_ERROR = 0.1


def build_level_history(
    rolling: DataFrame, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Return the ``daily`` mean and rolling ``level`` per area, series and epoch ``day``.

    ``ahead`` maps each later epoch day within the horizon to its level.
    """
    series_structs = [
        struct(
            alias_columns(
                series=lit(name), daily=col(f"daily_{name}"), level=col(f"{name}_7d")
            )
        )
        for name in SUPPLY_AND_DEMAND
    ]
    unpivoted = rolling.select(
        "area_id",
        "local_date",
        unix_date("local_date").alias("day"),
        inline(array(series_structs)),
    )
    horizon_window = (
        Window.partitionBy(*AREA_SERIES).orderBy("day").rangeBetween(1, horizon_days)
    )
    future_levels = map_from_entries(
        collect_list(struct("day", "level")).over(horizon_window)
    )
    return unpivoted.withColumn("ahead", future_levels)


def explode_horizons(origins: DataFrame, horizon_days: int = HORIZON_DAYS) -> DataFrame:
    """Explode ``build_level_history`` rows into one per ``horizon``, with its ``actual`` level."""
    horizons = explode(sequence(lit(1), lit(horizon_days)))
    actual = try_element_at("ahead", col("day") + col("horizon"))
    return (
        origins.withColumn("horizon", horizons)
        .withColumn("actual", actual)
        .drop("ahead")
    )


def _build_forecast_origins(rolling: DataFrame, horizon_days: int) -> DataFrame:
    series_window = Window.partitionBy(*AREA_SERIES)
    expanding_window = series_window.orderBy("day")
    day, level = col("day"), col("level")
    drift = try_divide(
        level - first(level).over(expanding_window),
        day - first(day).over(expanding_window),
    )
    return build_level_history(rolling, horizon_days).withColumns(
        {
            "drift": coalesce(drift, lit(0.0)),
            "days_left": F.max(day).over(series_window) - day,
        }
    )


def _forecast_from_origins(origins: DataFrame, horizon_days: int) -> DataFrame:
    """Add the mean seasonal change of prior years to each origin's level, falling back to drift.

    Origins a whole number of seasonal periods apart share a window, which avoids a self-join.
    """
    prior_years_window = (
        Window.partitionBy(*AREA_SERIES, "horizon", pmod("day", lit(SEASON_DAYS)))
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    level_change = col("actual") - col("level")
    expected_change = coalesce(
        avg(level_change).over(prior_years_window), col("horizon") * col("drift")
    )
    return explode_horizons(origins, horizon_days).withColumns(
        {
            "forecast_date": date_add("local_date", "horizon"),
            "years_used": count(level_change).over(prior_years_window).cast("int"),
            "forecast": col("level") + expected_change,
        }
    )


def seasonal_forecast(
    rolling: DataFrame, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Forecast the rolling means of consumption and production from each area's last date."""
    days_left = col("days_left")
    seasonal_origins = _build_forecast_origins(rolling, horizon_days).filter(
        days_left % SEASON_DAYS == 0
    )
    method = when(col("years_used") > 0, "seasonal").otherwise("drift")
    latest_forecasts = _forecast_from_origins(seasonal_origins, horizon_days).filter(
        days_left == 0
    )
    return latest_forecasts.select(
        *AREA_SERIES,
        "horizon",
        "forecast_date",
        method.alias("method"),
        "years_used",
        "forecast",
    )


def backtest(rolling: DataFrame, horizon_days: int = HORIZON_DAYS) -> DataFrame:
    """Backtest ``seasonal_forecast`` from every past date against a naive no-change baseline."""
    actual = col("actual")
    forecasts = _forecast_from_origins(
        _build_forecast_origins(rolling, horizon_days), horizon_days
    ).filter(actual.isNotNull())
    error = col("forecast") - actual
    return forecasts.groupBy(*AREA_SERIES, "horizon").agg(
        *alias_columns(
            origins=count("*"),
            mae=avg(F.abs(error)),
            bias=avg(error),
            flat_mae=avg(F.abs(col("level") - actual)),
        )
    )


def build_forecast_chart(
    rolling: DataFrame, horizon_days: int = HORIZON_DAYS, coverage: float = 0.8
) -> DataFrame:
    """Return actual and forecast rolling means with prediction intervals for past and future dates.

    Origins are spaced one horizon apart, counting back from the area's last date. Each date is
    forecast using only data up to the preceding origin, so past errors indicate how reliable the
    latest forecast is. Days of a rolling window already observed at the origin use their actual
    values. The interval targets ``coverage``, assuming normally distributed errors whose scale is
    estimated from prior origins at the same horizon.
    """
    series_window = Window.partitionBy(*AREA_SERIES)
    day = col("day")
    horizon = col("horizon")
    forecast = col("forecast")

    def trailing_window(days: int) -> WindowSpec:
        return series_window.orderBy("day").rangeBetween(1 - days, 0)

    history = build_level_history(rolling, horizon_days).withColumns(
        {
            "expected": sum(
                w * avg("daily").over(trailing_window(n))
                for n, w in _LEVEL_BLEND_WEIGHTS.items()
            ),
            "recent": collect_list(struct("day", "daily")).over(
                trailing_window(WEEK_DAYS)
            ),
            "days_left": F.max(day).over(series_window) - day,
            "days_before": day - F.min(day).over(series_window),
        }
    )
    # Horizon 0 marks the earliest dates, which have no preceding origin.
    days_since_origin = horizon_days - col("days_left") % horizon_days
    min_horizon = when(col("days_before") < days_since_origin, 0).otherwise(1)
    max_horizon = when(days_since_origin == horizon_days, horizon_days).otherwise(0)
    observed_values = F.filter(
        "recent", lambda entry: entry.day > day + horizon - WEEK_DAYS
    ).daily
    forecast_days = least(horizon, lit(WEEK_DAYS))
    window_sum = aggregate(
        observed_values, forecast_days * col("expected"), lambda acc, x: acc + x
    )
    actual = when(horizon > 0, try_element_at("ahead", day + horizon)).otherwise(
        col("level")
    )
    points = history.withColumn(
        "horizon",
        explode(when(min_horizon <= max_horizon, sequence(min_horizon, max_horizon))),
    )
    points = points.withColumns(
        {
            "actual": actual,
            "forecast": when(
                horizon > 0, window_sum / (size(observed_values) + forecast_days)
            ),
        }
    )

    horizon_window = Window.partitionBy(*AREA_SERIES, "horizon").orderBy("day")
    mean_relative_error = avg(F.abs(try_divide("actual", forecast) - 1))
    trailing_error = mean_relative_error.over(
        horizon_window.rowsBetween(-_LOOKBACK_ORIGINS, -1)
    )
    error_multiplier = NormalDist().inv_cdf((1 + coverage) / 2) * math.sqrt(math.pi / 2)
    half_width = forecast * (
        error_multiplier * coalesce(trailing_error, lit(_DEFAULT_RELATIVE_ERROR))
        + EPSILON
    )
    return points.select(
        *AREA_SERIES,
        date_add("local_date", horizon).alias("local_date"),
        "actual",
        when(horizon > 0, date_from_unix_date(day)).alias("origin_date"),
        forecast,
        *alias_columns(
            lower_bound=forecast - half_width, upper_bound=forecast + half_width
        ),
    )


def exponential_smoothing_forecast(
    rolling: DataFrame,
    horizon_days: int = HORIZON_DAYS,
    smoothing_level: float = 0.3,
    smoothing_seasonal: float = 0.1,
) -> DataFrame:
    """Forecast daily demand using exponential smoothing with additive weekly seasonality.

    The recurrence is sequential, so it runs as a fold over each area's array of daily values. The
    array has one entry per calendar date, regardless of the number of readings.
    """

    def update_state(state: Column, observation: Column) -> Column:
        weekday = F.weekday(observation["local_date"])
        error = (
            observation["daily_consumption"]
            - state["level"]
            - get(state["terms"], weekday)
        )
        seasonal_terms = transform(
            state["terms"],
            lambda term, index: term
            + when(index == weekday, smoothing_seasonal * error).otherwise(0),
        )
        return struct(
            *alias_columns(
                level=state["level"] + smoothing_level * error, terms=seasonal_terms
            )
        )

    observations = sort_array(collect_list(struct("local_date", "daily_consumption")))
    # Initializing the level to the first value makes its error zero, so the fold need not skip it.
    initial_state = struct(
        *alias_columns(level=observations[0]["daily_consumption"], terms=lit([0.0] * 7))
    )
    fitted = rolling.groupBy("area_id").agg(
        *alias_columns(
            last_date=F.max("local_date"),
            history_days=count("*"),
            state=aggregate(observations, initial_state, update_state),
        )
    )
    forecast_date = date_add("last_date", "horizon")
    horizons = explode(sequence(lit(1), lit(horizon_days)))
    return fitted.withColumn("horizon", horizons).select(
        "area_id",
        "horizon",
        forecast_date.alias("forecast_date"),
        "history_days",
        (col("state.level") + get("state.terms", F.weekday(forecast_date))).alias(
            "forecast"
        ),
    )
