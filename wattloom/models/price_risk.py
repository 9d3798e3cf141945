"""Predict the risk of high prices tomorrow by logistic regression on features available today."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    concat,
    date_add,
    date_sub,
    get,
    greatest,
    lag,
    lit,
    log,
    percentile,
    unix_date,
    when,
)

from wattloom.analytics.market import join_zone_metrics
from wattloom.analytics.overview import is_weekend
from wattloom.functions.measures import EPSILON, clamp, alias_columns
from wattloom.storage.workspace import materialize

TRAINING_END = date(2026, 1, 1)

# A daily price is high if it exceeds this quantile of its zone's prices in the training period.
HIGH_QUANTILE = 0.75

_MIN_PRICE_SPREAD = 1.0
_PRICE_FEATURE_LIMIT = 3.0
_RISK_DECIMALS = 6


def _build_price_features(daily_prices: DataFrame, training_end: date) -> DataFrame:
    """Build the next-day high-price label and lagged price features for each zone and date."""
    by_zone = Window.partitionBy("zone_id")
    window = by_zone.orderBy(unix_date("local_date"))
    training_price = when(col("local_date") < training_end, col("price"))
    quantiles = percentile(training_price, [1 - HIGH_QUANTILE, HIGH_QUANTILE]).over(
        by_zone
    )
    threshold = get("quantiles", 1)
    spread = greatest(threshold - get("quantiles", 0), lit(_MIN_PRICE_SPREAD))

    def normalize_price(price: Column) -> Column:
        return coalesce(
            clamp((price - threshold) / spread, _PRICE_FEATURE_LIMIT), lit(0.0)
        )

    lagged_prices = [
        lag("price").over(window),
        *[avg("price").over(window.rangeBetween(-days, -1)) for days in (7, 28)],
    ]
    return (
        daily_prices.withColumn("quantiles", quantiles)
        .filter(threshold.isNotNull())
        .select(
            "zone_id",
            *alias_columns(
                local_date=date_sub("local_date", 1),
                high_next_day=col("price") > threshold + EPSILON,
                price_features=array(*map(normalize_price, lagged_prices)),
            ),
        )
    )


def _build_examples(
    rolling: DataFrame, zones: DataFrame, price_features: DataFrame
) -> DataFrame:
    def log_sufficiency(production_col: str, consumption_col: str) -> Column:
        return clamp(log(col(production_col) / col(consumption_col)), 1.0)

    area_features = array(
        log_sufficiency("daily_production", "daily_consumption"),
        log_sufficiency("production_7d", "consumption_7d"),
        is_weekend("local_date").cast("double"),
        is_weekend(date_add("local_date", 1)).cast("double"),
    )
    return join_zone_metrics(
        rolling, zones, price_features, ["local_date"], how="inner"
    ).select(
        "area_id",
        "local_date",
        "high_next_day",
        concat("price_features", area_features).alias("features"),
    )


def predict_high_price_risk(
    rolling: DataFrame,
    zones: DataFrame,
    daily_prices: DataFrame,
    training_end: date = TRAINING_END,
) -> DataFrame:
    """Train on the days before ``training_end`` and predict ``risk`` from that date onwards."""
    price_features = _build_price_features(daily_prices, training_end)
    examples = materialize(_build_examples(rolling, zones, price_features)).withColumns(
        {
            "features": array_to_vector("features"),
            "label": col("high_next_day").cast("double"),
        }
    )
    is_training = date_add("local_date", 1) < training_end
    training = examples.filter(is_training)
    held_out = examples.filter(~is_training)
    if training.isEmpty():
        scored = held_out.withColumn("risk", lit(1 - HIGH_QUANTILE))
    else:
        model = LogisticRegression(regParam=0.01, maxIter=25, tol=1e-4).fit(training)
        # Round so that Spark's gradient summation order does not affect the result.
        risk = F.round(vector_to_array("probability")[1], _RISK_DECIMALS)
        scored = model.transform(held_out).withColumn("risk", risk)
    return scored.select("area_id", "local_date", "high_next_day", "risk")
