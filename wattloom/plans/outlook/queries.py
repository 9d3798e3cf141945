"""Forecasting and machine learning queries."""

from pyspark.sql import DataFrame, SparkSession

from wattloom.analytics import forecast
from wattloom.conventions import AREA_SERIES, CONSUMPTION
from wattloom.jobs.reports import write_reports
from wattloom.models import expected_demand, level_forecast, load_shapes, price_risk
from wattloom.operators.cleaning import clean_spans
from wattloom.operators.distribution import repartition_small_scan
from wattloom.operators.readings import latest_readings
from wattloom.plans.shared import inputs
from wattloom.sources.tables import read_area_zones
from wattloom.storage.workspace import resolve_output_folder, store_table


def forecast_14d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast rolling mean consumption and production 14 days ahead.

    Uses either the same weeks of earlier years or the drift method.
    """
    return forecast.seasonal_forecast(inputs.rolling_means(spark, data_dir))


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the 14-day forecast from every past date against a naive no-change baseline.

    A forecast is only worth showing where its ``mae`` is below the baseline's ``flat_mae``.
    """
    return forecast.backtest(inputs.rolling_means(spark, data_dir))


def forecast_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build chart data with both rolling means, a 14-day forecast and an 80% prediction interval.

    Each past 14-day period includes its backtested forecast and interval for validation.
    """
    return forecast.build_forecast_chart(inputs.rolling_means(spark, data_dir))


def smoothed_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast daily demand 14 days ahead using exponential smoothing with weekly seasonality."""
    return forecast.exponential_smoothing_forecast(
        inputs.rolling_means(spark, data_dir)
    )


def learned_forecast_14d(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return model forecasts with 80% prediction intervals for held-out dates.

    Also writes a report of forecast error and interval coverage.
    """
    forecasts = level_forecast.held_out_forecasts(inputs.rolling_means(spark, data_dir))
    accuracy = level_forecast.forecast_accuracy(forecasts)
    write_reports(
        {"forecast_accuracy": accuracy}, resolve_output_folder(spark, output_dir)
    )
    return forecasts.drop("origin_level")


def price_risk_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability of a high next-day price for held-out dates."""
    return price_risk.predict_high_price_risk(
        inputs.rolling_means(spark, data_dir),
        read_area_zones(spark, data_dir),
        inputs.daily_prices(spark, data_dir),
    )


def load_shape_clusters(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assign each fully measured day to a load shape cluster and write the cluster centres."""
    spans = clean_spans(inputs.read_series_lines(spark, data_dir, [CONSUMPTION]))
    clusters = load_shapes.cluster_shapes(load_shapes.daily_shapes(spans))
    store_table(
        clusters.centres, resolve_output_folder(spark, output_dir), "load_shape_centres"
    )
    return clusters.days


def expected_demand_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each demand reading with the expected value for its area and time.

    This detects contextual anomalies that series-wide IQR fences miss, such as a winter midday
    load on a summer night.
    """
    lines = repartition_small_scan(
        inputs.read_series_lines(spark, data_dir, [CONSUMPTION])
    )
    return expected_demand.detect_demand_anomalies(latest_readings(lines, AREA_SERIES))
