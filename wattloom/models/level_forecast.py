"""Forecast the 7-day rolling means, with prediction intervals.

For each series and horizon, one ridge regression pooled across all areas predicts the log change
of the rolling mean. The features are ratios, so areas of any size can share a model, and
regularization shrinks predictions towards "no change". Errors are scaled by each area's recent
volatility, so the interval width varies by area.
"""

import math
from statistics import NormalDist

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    avg,
    broadcast,
    coalesce,
    col,
    cos,
    count,
    count_if,
    dayofyear,
    exp,
    expr,
    isnotnull,
    lag,
    lit,
    log,
    nvl,
    row_number,
    sin,
    transform,
    when,
    zip_with,
)

from wattloom.analytics.forecast import build_level_history, explode_horizons
from wattloom.conventions import AREA_SERIES
from wattloom.functions.measures import clamp, alias_columns, percent
from wattloom.storage.workspace import materialize

MIN_HISTORY_DAYS = 56
TRAINING_SHARE = 0.75

_WARM_UP_DAYS = 14
_RIDGE_PENALTY = 30.0
_MIN_VOLATILITY = 0.005
# Clamp features (log ratios) and targets (in units of volatility) so a spike cannot dominate.
_FEATURE_LIMIT = 0.5
_TARGET_LIMIT = 4.0
# Round the weights so that Spark's summation order cannot change a forecast.
_WEIGHT_DECIMALS = 6


def _feature_columns() -> list[Column]:
    """Return the features available on the origin date: lags, rolling means and seasonality."""
    window = Window.partitionBy(*AREA_SERIES).orderBy("day")
    daily, level = col("daily"), col("level")
    history_cols = [
        daily,
        *[lag(daily, days).over(window) for days in range(1, 6)],
        lag(daily, 7).over(window),
        lag(level, 7).over(window),
        *[avg(daily).over(window.rangeBetween(1 - days, 0)) for days in (28, 91)],
    ]
    ratios = [
        nvl(clamp(log(x / level), _FEATURE_LIMIT), lit(0.0)) for x in history_cols
    ]
    angle = dayofyear("local_date") * (2 * math.pi / 365.25)
    # Scale the seasonal terms to match the ratios, so that one penalty suits all weights.
    return [*ratios, 0.1 * sin(angle), 0.1 * cos(angle)]


def _build_examples(rolling: DataFrame, features: list[Column]) -> DataFrame:
    by_series = Window.partitionBy(*AREA_SERIES)
    window = by_series.orderBy("day")
    weekly_change = F.abs(log(col("daily") / lag("daily", 7).over(window)))
    mean_change = avg(clamp(weekly_change, _FEATURE_LIMIT)).over(
        window.rangeBetween(-55, 0)
    )
    is_training = col("date_no") <= TRAINING_SHARE * col("dates")
    return (
        build_level_history(rolling)
        .withColumn("dates", count("*").over(by_series))
        .filter(col("dates") >= MIN_HISTORY_DAYS)
        .withColumns(
            {
                "features": array(features),
                "volatility": coalesce(mean_change, lit(0.0)) + _MIN_VOLATILITY,
                "date_no": row_number().over(window),
            }
        )
        .withColumn(
            "last_training_day", F.max(when(is_training, col("day"))).over(by_series)
        )
    )


def _fit_ridge(examples: DataFrame, dim: int) -> DataFrame:
    """Fit the ridge ``weights`` and residual RMS (``spread``) for each series and horizon.

    A single aggregation computes the Gram matrix of the features and target; the small linear
    systems are then solved on the driver.
    """
    training = explode_horizons(
        examples.filter(col("date_no") >= _WARM_UP_DAYS)
    ).filter(
        isnotnull("actual") & (col("day") + col("horizon") <= col("last_training_day"))
    )
    volatility = col("volatility")
    target = clamp(log(col("actual") / col("level")) / volatility, _TARGET_LIMIT)
    terms = array_append(transform("features", lambda x: x / volatility), target)
    upper_indices = np.triu_indices(dim + 1)
    products = ", ".join(
        f"sum(terms[{i}] * terms[{j}])" for i, j in zip(*upper_indices)
    )
    sums = (
        training.withColumn("terms", terms)
        .groupBy("series", "horizon")
        .agg(count("*").alias("n"), expr(f"array({products})").alias("products"))
    )

    models = []
    for row in sums.collect():
        gram = np.zeros((dim + 1, dim + 1))
        gram[upper_indices] = gram.T[upper_indices] = row.products
        weights = np.linalg.solve(
            gram[:-1, :-1] + _RIDGE_PENALTY * np.eye(dim), gram[:-1, -1]
        )
        coeffs = np.append(weights, -1.0)
        rmse = round(
            math.sqrt(max(coeffs @ gram @ coeffs, 0.0) / row.n), _WEIGHT_DECIMALS
        )
        models.append(
            (row.series, row.horizon, weights.round(_WEIGHT_DECIMALS).tolist(), rmse)
        )
    schema = "series string, horizon int, weights array<double>, spread double"
    return examples.sparkSession.createDataFrame(models, schema)


def held_out_forecasts(rolling: DataFrame, coverage: float = 0.8) -> DataFrame:
    """Train on the first three quarters of each area's dates, and forecast from all later ones."""
    features = _feature_columns()
    examples = materialize(_build_examples(rolling, features))
    models = broadcast(_fit_ridge(examples, len(features)))

    terms = zip_with("features", "weights", lambda feature, weight: feature * weight)
    log_change = coalesce(aggregate(terms, lit(0.0), lambda acc, x: acc + x), lit(0.0))
    z_score = NormalDist().inv_cdf((1 + coverage) / 2)
    margin = z_score * coalesce("spread", lit(1.0)) * col("volatility")
    origins = explode_horizons(examples.filter(col("day") >= col("last_training_day")))
    forecast = col("forecast")
    return (
        origins.join(models, ["series", "horizon"], "left")
        .withColumn("forecast", col("level") * exp(log_change))
        .select(
            *AREA_SERIES,
            col("local_date").alias("origin_date"),
            "horizon",
            "actual",
            forecast,
            *alias_columns(
                lower_bound=forecast / exp(margin), upper_bound=forecast * exp(margin)
            ),
            col("level").alias("origin_level"),
        )
    )


def forecast_accuracy(forecasts: DataFrame) -> DataFrame:
    """Compute MAPE, naive baseline MAPE and interval coverage. Null keys mark subtotal rows."""
    actual = col("actual")

    def mape(prediction_col: str) -> Column:
        return avg(percent(F.abs(col(prediction_col) - actual), actual))

    in_interval = actual.between(col("lower_bound"), col("upper_bound"))
    return (
        forecasts.filter(actual.isNotNull())
        .rollup("series", "horizon")
        .agg(
            *alias_columns(
                forecasts=count("*"),
                error_pct=mape("forecast"),
                no_change_error_pct=mape("origin_level"),
                band_coverage_pct=percent(count_if(in_interval), count("*")),
            )
        )
    )
