"""Test the models for holdout accuracy, data leakage and reproducibility."""

from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import when

from tests.builders import DAILY_TOTALS_SCHEMA, NEW_YEAR, make_df, collect_records
from tests.comparison import assert_same_rows, get_sql_result, to_pandas
from wattloom.analytics.forecast import build_forecast_chart
from wattloom.analytics.overview import rolling_means
from wattloom.functions.clock import local_date
from wattloom.models.expected_demand import detect_demand_anomalies
from wattloom.models.level_forecast import held_out_forecasts
from wattloom.models.price_risk import predict_high_price_risk
from wattloom.plans.outlook import queries as outlook


def generate_mean_reverting_series(
    rng: np.random.Generator, num_days: int
) -> np.ndarray:
    """Generate autocorrelated, zero-mean noise that mimics weather variation."""
    return (
        pd.Series(rng.normal(size=num_days))
        .ewm(alpha=0.2, adjust=False)
        .mean()
        .to_numpy()
    )


def test_learned_forecast_beats_naive_baseline_on_holdout(spark, sample_dir, tmp_path):
    result = to_pandas(outlook.learned_forecast_14d(spark, sample_dir, str(tmp_path)))
    levels = get_sql_result("rolling_levels", sample_dir).sort_values("local_date")
    by_series = levels.groupby(["area_id", "series"])
    num_dates = by_series.r.transform("size")
    origins = levels[
        (num_dates >= 56) & (by_series.cumcount() + 1 >= np.floor(0.75 * num_dates))
    ]
    joined = result.merge(origins.rename(columns={"local_date": "origin_date"}))
    assert len(joined) == len(result) == 14 * len(origins)
    assert joined.forecast.between(joined.lower_bound, joined.upper_bound).all()

    labeled = joined.dropna()
    mape = (labeled.forecast / labeled.actual - 1).abs().mean()
    coverage = labeled.actual.between(labeled.lower_bound, labeled.upper_bound).mean()
    assert mape < (labeled.r / labeled.actual - 1).abs().mean()
    assert 0.6 <= coverage <= 0.95

    accuracy_df = spark.read.parquet(str(tmp_path / "forecast_accuracy"))
    [report] = collect_records(accuracy_df.where("series IS NULL"))
    assert report["error_pct"] == pytest.approx(100 * mape, abs=0.005)
    assert report["band_coverage_pct"] == pytest.approx(100 * coverage, abs=0.005)


def test_held_out_forecasts_do_not_leak_future_data(spark):
    demand = 100 + 10 * generate_mean_reverting_series(np.random.default_rng(1), 80)
    rows = [
        (1, date(2025, 1, 1) + timedelta(n), 1, x, 50.0) for n, x in enumerate(demand)
    ]
    totals_df = make_df(spark, DAILY_TOTALS_SCHEMA, rows)
    cutoff = date(2025, 3, 10)
    factor = when(F.col("local_date") > cutoff, 3).otherwise(1)
    perturbed_df = totals_df.withColumn(
        "total_consumption", factor * F.col("total_consumption")
    )
    expected_df, actual_df = [
        held_out_forecasts(rolling_means(df))
        .where(F.col("origin_date") <= cutoff)
        .drop("actual")
        for df in (totals_df, perturbed_df)
    ]
    assert expected_df.count() == 2 * 10 * 14
    assert_same_rows(actual_df, expected_df)


def test_forecast_page_beats_naive_baseline_with_coverage_near_80_percent(
    spark, sample_dir
):
    result = to_pandas(outlook.forecast_page(spark, sample_dir))
    levels = get_sql_result("rolling_levels", sample_dir).sort_values("local_date")
    origins = levels[levels.groupby(["area_id", "series"]).cumcount() >= 27]
    labeled = result.merge(
        origins.rename(columns={"local_date": "origin_date"})
    ).dropna()
    assert len(labeled) > 1_000
    mape, naive_mape = [
        (labeled[col] / labeled.actual - 1).abs().mean() for col in ("forecast", "r")
    ]
    assert mape < naive_mape
    assert (
        0.7
        <= labeled.actual.between(labeled.lower_bound, labeled.upper_bound).mean()
        <= 0.9
    )


def test_forecast_page_does_not_leak_future_data(spark):
    demand = 100 + 10 * generate_mean_reverting_series(np.random.default_rng(1), 80)
    rows = [
        (1, date(2025, 1, 1) + timedelta(n), 1, x, 50.0) for n, x in enumerate(demand)
    ]
    totals_df = make_df(spark, DAILY_TOTALS_SCHEMA, rows)
    origin = rows[-15][1]
    factor = when(F.col("local_date") > origin, 3).otherwise(1)
    perturbed_df = totals_df.withColumn(
        "total_consumption", factor * F.col("total_consumption")
    )
    expected_df, actual_df = [
        build_forecast_chart(rolling_means(df))
        .where(F.col("origin_date") <= origin)
        .drop("actual")
        for df in (totals_df, perturbed_df)
    ]
    assert expected_df.count() == 2 * 5 * 14
    assert_same_rows(actual_df, expected_df)


def test_price_risk_classifier_meets_minimum_auc(spark, sample_root):
    result = to_pandas(
        outlook.price_risk_classifier(spark, str(sample_root / "sf0.01"))
    )
    pos_scores = result.risk[result.high_next_day]
    neg_scores = result.risk[~result.high_next_day]
    assert (pos_scores.to_numpy()[:, None] > neg_scores.to_numpy()).mean() >= 0.7


def test_price_risk_learns_from_self_sufficiency_without_leaking_future_data(spark):
    rng = np.random.default_rng(2)
    dates = [date(2025, 1, 1) + timedelta(n) for n in range(600)]
    supply = rng.uniform(70, 130, 600)
    prices = (
        50
        + 10 * generate_mean_reverting_series(rng, 600)
        - 0.5 * np.roll(supply - 100, 1)
    )
    totals = [(1, day, 1, 100.0, production) for day, production in zip(dates, supply)]
    rolling_df = rolling_means(make_df(spark, DAILY_TOTALS_SCHEMA, totals))
    zones_df = make_df(spark, "area_id bigint, zone_id bigint", [(1, 9)])
    price_rows = zip([9] * 600, dates, prices)
    prices_df = make_df(
        spark, "zone_id bigint, local_date date, price double", price_rows
    )

    risk_df = predict_high_price_risk(rolling_df, zones_df, prices_df)
    result = to_pandas(risk_df)
    assert list(result.local_date) == dates[364:-1]
    assert list(result.high_next_day) == list(
        prices[365:] > np.quantile(prices[:365], 0.75)
    )
    pos_scores = result.risk[result.high_next_day].to_numpy()
    neg_scores = result.risk[~result.high_next_day].to_numpy()
    assert (pos_scores[:, None] > neg_scores).mean() > 0.9

    up_to_cutoff = F.col("local_date") <= date(2026, 3, 1)
    perturbed_df = prices_df.withColumn(
        "price", when(up_to_cutoff, F.col("price")).otherwise(999)
    )
    perturbed_risk_df = predict_high_price_risk(rolling_df, zones_df, perturbed_df)
    assert_same_rows(
        *[
            df.where(up_to_cutoff).drop("high_next_day")
            for df in (perturbed_risk_df, risk_df)
        ]
    )


def test_load_shapes_are_assigned_to_nearest_centroid(spark, sample_dir, tmp_path):
    result = to_pandas(outlook.load_shape_clusters(spark, sample_dir, str(tmp_path)))
    slots = get_sql_result("meter_slots", sample_dir)
    slots = slots.query(
        "series == 'consumption' and origin == 'measured' and not is_outlier"
    )
    local_dt = slots.ts_local.dt
    by_hour = slots.groupby(["area_id", local_dt.date, local_dt.hour.rename("hour")])
    hourly_means = by_hour.value.mean().unstack().dropna()
    assert list(zip(result.area_id, result.local_date)) == list(hourly_means.index)
    np.testing.assert_allclose(result.day_level, hourly_means.mean(axis=1))

    shapes = hourly_means.to_numpy() / result.day_level.to_numpy()[:, None]
    centroids = pd.DataFrame(shapes).groupby(result.cluster_id).mean().to_numpy()
    min_sq_distances = ((shapes[:, None] - centroids) ** 2).sum(axis=2).min(axis=1)
    np.testing.assert_allclose(result.distance, min_sq_distances, atol=1e-12)
    assert min_sq_distances.sum() < 0.5 * ((shapes - shapes.mean(axis=0)) ** 2).sum()
    centroid_rows = collect_records(
        spark.read.parquet(str(tmp_path / "load_shape_centres")), "cluster_id"
    )
    np.testing.assert_allclose([row["centre"] for row in centroid_rows], centroids)
    rerun = to_pandas(outlook.load_shape_clusters(spark, sample_dir))
    assert rerun.cluster_id.equals(result.cluster_id)


def test_expected_demand_beats_median_baseline(spark, sample_dir):
    result = to_pandas(outlook.expected_demand_anomalies(spark, sample_dir))
    readings = get_sql_result("drop_invalid_rows", sample_dir)
    readings = readings.query("series == 'consumption' and value > 0")
    dates = (
        readings.ts_utc.dt.tz_localize("UTC").dt.tz_convert("Europe/Helsinki").dt.date
    )
    assert (
        len(result)
        == (dates.groupby(readings.area_id).transform("nunique") >= 14).sum()
    )

    def median_relative_error(prediction: pd.Series) -> float:
        return (prediction / result.value - 1).abs().median()

    medians = result.groupby("area_id").value.transform("median")
    assert median_relative_error(result.expected_value) <= 0.6 * median_relative_error(
        medians
    )


def test_expected_demand_does_not_leak_same_day_readings(spark):
    rng = np.random.default_rng(4)
    demand = (
        100 + 40 * np.sin(np.arange(20 * 24) * np.pi / 12) + rng.normal(size=20 * 24)
    )
    rows = [(1, NEW_YEAR + timedelta(hours=n), value) for n, value in enumerate(demand)]
    readings_df = make_df(spark, "area_id bigint, ts_utc timestamp, value double", rows)
    is_target_date = local_date("ts_utc") == date(2024, 1, 10)
    doubled_df = readings_df.withColumn(
        "value", when(is_target_date, 2).otherwise(1) * F.col("value")
    )
    baseline = to_pandas(detect_demand_anomalies(readings_df).where(is_target_date))
    perturbed = to_pandas(detect_demand_anomalies(doubled_df).where(is_target_date))
    np.testing.assert_allclose(
        perturbed.expected_value, baseline.expected_value, rtol=1e-12
    )
    assert (perturbed.is_anomaly.sum(), baseline.is_anomaly.sum()) == (24, 0)


@pytest.mark.parametrize(
    ("query", "predictions"),
    [
        (outlook.learned_forecast_14d, ["forecast", "lower_bound", "upper_bound"]),
        (outlook.expected_demand_anomalies, ["expected_value"]),
        (outlook.price_risk_classifier, ["risk"]),
    ],
)
def test_predictions_are_finite_on_edge_case_data(
    spark, awkward_dir, query, predictions
):
    values = to_pandas(query(spark, awkward_dir))[predictions].to_numpy()
    assert values.size
    assert (np.isfinite(values) & (values >= 0)).all()
