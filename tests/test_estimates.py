"""Test that sketch-based estimates stay within their stated error bounds."""

import math

import numpy as np
import pandas as pd
import pytest

from tests.builders import lines, slot, write_table
from tests.comparison import get_sql_result, to_pandas
from wattloom.plans.cleaning import queries as cleaning
from wattloom.plans.pricing import queries as pricing
from wattloom.plans.quality import queries as quality


@pytest.fixture(scope="module")
def long_dir(tmp_path_factory) -> str:
    """Write series that exceed the sketches' capacity and contain duplicate timestamps."""
    tables_dir = tmp_path_factory.mktemp("long")
    rng = np.random.default_rng(11)
    timestamps = map(slot, rng.integers(0, 92_000, 60_000).tolist())
    readings = list(zip(timestamps, rng.lognormal(size=60_000)))
    rows = lines(readings)
    write_table(tables_dir, "meter_readings", rows)
    write_table(
        tables_dir, "price_readings", [(area_id, *rest) for area_id, _, *rest in rows]
    )
    return str(tables_dir)


@pytest.fixture(params=["awkward_dir", "long_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def is_within_rank_error(
    estimate: float, values: pd.Series, quantile: float, error: float
) -> bool:
    sorted_values = np.sort(values)
    last_idx = len(values) - 1
    low = math.floor((quantile - error) * last_idx)
    high = math.ceil((quantile + error) * last_idx)
    return sorted_values[low] <= estimate <= sorted_values[high]


def expand_by_period(pdf: pd.DataFrame, *formats: str) -> pd.DataFrame:
    return pd.concat(
        pdf.assign(period=pdf.ts_local.dt.strftime(fmt)) for fmt in formats
    )


def test_approx_iqr_fences_are_within_rank_error(spark, data_dir):
    result = to_pandas(cleaning.approx_iqr_fences(spark, data_dir))
    by_series = (
        get_sql_result("drop_invalid_rows", data_dir)
        .groupby(["area_id", "series"])
        .value
    )
    assert len(result) == by_series.ngroups
    for row in result.itertuples():
        values = by_series.get_group((row.area_id, row.series))
        assert row.n == len(values)
        assert is_within_rank_error(row.q1, values, 0.25, 0.005)
        assert is_within_rank_error(row.q3, values, 0.75, 0.005)
        assert row.upper_fence == pytest.approx(row.q3 + 3 * (row.q3 - row.q1))
        within_fences = values.between(row.lower_fence - 1e-9, row.upper_fence + 1e-9)
        assert row.outliers == ((values > 0) & ~within_fences).sum()


def test_approx_price_quantiles_are_within_rank_error(spark, data_dir):
    result = to_pandas(pricing.approx_price_quantiles(spark, data_dir))
    prices = get_sql_result("last_price_lines", data_dir).dropna()
    prices = prices[prices.ts_local.dt.strftime("%Y-%m") != "2026-08"]
    by_period = (
        expand_by_period(prices, "%Y-%m", "%Y", "all")
        .groupby(["zone_id", "period"])
        .price
    )
    assert len(result) == by_period.ngroups
    for row in result.itertuples():
        values = by_period.get_group((row.zone_id, row.period))
        assert (row.n, row.price_min, row.price_max) == (
            len(values),
            values.min(),
            values.max(),
        )
        for estimate, quantile in ((row.p05, 0.05), (row.p50, 0.5), (row.p95, 0.95)):
            assert is_within_rank_error(estimate, values, quantile, 0.01)


def test_approx_distinct_timestamp_counts_are_within_tolerance(spark, data_dir):
    keys = ["area_id", "series", "period"]
    result = to_pandas(quality.approx_distinct_instants(spark, data_dir)).set_index(
        keys
    )
    timestamped = get_sql_result("typed_meter_lines", data_dir).dropna(subset="ts_utc")
    exact = (
        expand_by_period(timestamped, "%Y", "all")
        .groupby(keys)
        .ts_utc.agg(["size", "nunique"])
    )
    assert result.timed_rows.equals(exact["size"])
    tolerance = np.maximum(0.05 * exact["nunique"], 3)
    assert ((result.distinct_instants - exact["nunique"]).abs() <= tolerance).all()
    assert result.distinct_instants.between(1, result.timed_rows).all()
    assert (result.distinct_instants + result.duplicate_estimate).equals(
        result.timed_rows
    )
