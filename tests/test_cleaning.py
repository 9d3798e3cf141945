"""Test cleaning and profiling against hand-computed cases and a reference implementation.

The corrupted values are synthetic test data.
"""

from datetime import timedelta

import numpy as np
import pytest
from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id

from tests.builders import (
    NEW_YEAR,
    collect_column,
    make_consecutive_rows,
    lines,
    make_raw_df,
    collect_records,
    slot,
    utc,
)
from wattloom.conventions import AREA_SERIES, METER_STEP
from wattloom.functions.clock import to_micros
from wattloom.operators import audit, outliers, prices, profile
from wattloom.operators.cleaning import CleaningRules, clean_slots
from wattloom.operators.readings import latest_readings
from wattloom.operators.triage import triage_outliers

FIRST_FILE = [(0, 0), (1, 100), (2, 90), (3, -5), (6, 114), (7, 107), (8, 104)]
SECOND_FILE = [(2, 102), (7, ""), (8, 104), (9, 1000), (11, 106), (12, 108)]


@pytest.fixture(scope="module")
def dirty(spark):
    first = lines([(slot(n), value) for n, value in FIRST_FILE] + [("not-a-time", 101)])
    second = [(slot(n), value) for n, value in SECOND_FILE] + [("also-bad", 103)]
    return make_raw_df(spark, lines(second, file="b.csv") + first)


def test_cleaning_stages_run_in_order(dirty):
    clean_rows = collect_records(clean_slots(dirty), "ts_utc")
    assert [row["ts_utc"] for row in clean_rows] == [slot(index) for index in range(13)]
    assert [(row["value"], row["origin"]) for row in clean_rows] == [
        (100, "repaired"),
        (100, "measured"),
        (102, "measured"),
        (108, "repaired"),
        (110, "filled"),
        (112, "filled"),
        (114, "measured"),
        (109, "filled"),
        (104, "measured"),
        (1000, "measured"),
        (553, "filled"),
        (106, "measured"),
        (108, "measured"),
    ]
    assert [row["ts_utc"] for row in clean_rows if row["is_outlier"]] == [slot(9)]


def test_cleaning_counters_account_for_all_raw_rows(dirty):
    [counters] = collect_records(audit.cleaning_counters(dirty).drop(*AREA_SERIES))
    assert counters == {
        "raw_rows": 15,
        "files": 2,
        "duplicate_timestamps_removed": 4,
        "duplicates_with_mismatched_values": 1,
        "dropped_bad_timestamp": 1,
        "dropped_missing_value": 1,
        "rows_dropped_total": 2,
        "iqr_lower_bound": 76,
        "iqr_upper_bound": 132,
        "values_non_positive": 2,
        "values_flagged_outlier": 1,
        "off_grid_rows": 0,
        "missing_intervals_filled": 4,
        "clean_rows": 13,
    }


def test_quality_report_profiles_raw_rows_and_gaps_per_file(dirty):
    report = profile.quality_report(dirty, AREA_SERIES, to_micros(METER_STEP))
    expected = {
        "row_count": 15,
        "null_time": 2,
        "null_value": 1,
        "duplicate_time": 4,
        "value_type": "float",
        "value_min": -5,
        "value_max": 1000,
        "value_mean": pytest.approx(152.43, abs=0.005),
        "value_std": pytest.approx(246.99, abs=0.005),
    }
    assert collect_records(report.series.select(*expected)) == [expected]
    metric_cols = ["row_count", "expected_rows", "missing_intervals"]
    gaps_df = report.files.orderBy("file_name").select(metric_cols)
    assert gaps_df.collect() == [(8, 9, 2), (7, 11, 5)]


def test_off_grid_rows_extend_grid_but_are_excluded_from_gap_interpolation(spark):
    values = {0: 10, 20: 99, 30: 30, 50: 77}
    raw_df = make_raw_df(
        spark, lines((NEW_YEAR + timedelta(minutes=m), v) for m, v in values.items())
    )
    assert collect_column(clean_slots(raw_df), "value", "ts_utc") == [10, 20, 30, 30]
    [counters] = collect_records(audit.cleaning_counters(raw_df))
    assert (counters["missing_intervals_filled"], counters["off_grid_rows"]) == (0, 2)


@pytest.mark.parametrize(
    ("values", "cleaned", "flagged"),
    [
        ([7], [7], []),
        ([0, -1, 0], [None, None, None], []),
        ([5, 5, 5, 5, 6], [5, 5, 5, 5, 6], [6]),
        ([10, 0, 0, 40, -1], [10, 20, 30, 40, 40], []),
        (["NA", "NaN"], [], []),
    ],
)
def test_degenerate_series(spark, values, cleaned, flagged):
    clean_rows = collect_records(
        clean_slots(make_raw_df(spark, make_consecutive_rows(values))), "ts_utc"
    )
    assert [row["value"] for row in clean_rows] == cleaned
    assert [row["value"] for row in clean_rows if row["is_outlier"]] == flagged


def test_supports_step_longer_than_time_block(spark):
    step = timedelta(days=100)
    raw_df = make_raw_df(spark, lines([(NEW_YEAR, 1), (NEW_YEAR + 3 * step, 4)]))
    assert collect_column(
        clean_slots(raw_df, rules=CleaningRules(step)), "value", "ts_utc"
    ) == [1, 2, 3, 4]


def test_gap_fill_after_outlier_timestamp_is_spread_across_partitions(spark):
    outlier_ts = utc("1969-12-31T00:00")
    slots_df = clean_slots(make_raw_df(spark, lines([(outlier_ts, 1), (NEW_YEAR, 3)])))
    stats_df = slots_df.groupBy(spark_partition_id()).agg(
        count("*").alias("n"), F.sum("value")
    )
    partition_sizes = collect_column(stats_df, "n")
    assert sum(partition_sizes) == (NEW_YEAR - outlier_ts) // METER_STEP + 1
    assert max(partition_sizes) < sum(partition_sizes) / 2


def test_missing_column_error_includes_column_name(dirty):
    with pytest.raises(ValueError, match="line_no"):
        clean_slots(dirty.drop("line_no"))


def test_prices_are_only_deduplicated_and_averaged(spark):
    readings = [
        ("2023-12-31T22:00:00.000Z", 4.0),
        ("2024-01-15T10:00:00.000Z", 9.0),
        ("2024-01-15T12:00:00+02:00", -1.0),
        ("2024-01-31T21:00:00.000Z", 0),
        ("2024-01-31T22:00:00.000Z", 6.0),
        ("2024-02-01T00:00:00.000Z", ""),
        ("", 50.0),
        ("2026-07-31T21:00:00.000Z", 7.0),
    ]
    latest_df = prices.latest_prices(
        make_raw_df(spark, lines(readings)).withColumnRenamed("area_id", "zone_id")
    )
    monthly_rows = sorted(prices.monthly_prices(latest_df).collect())
    assert monthly_rows == [(1, 2024, 1, 3, 1), (1, 2024, 2, 1, 6)]
    without_january_df = prices.monthly_prices(latest_df, excluded_months=[202401])
    assert collect_column(without_january_df, "avg_price_eur_mwh", "year") == [6, 7]


def test_iterative_fences_detect_masked_outliers(spark):
    values = [10, 10, 10, 11, 11, 11, 12, 12, 40, 100, 9000, 9000]
    readings_df = latest_readings(
        make_raw_df(spark, make_consecutive_rows(values)), AREA_SERIES
    )
    [converged] = collect_records(outliers.compute_converged_fences(readings_df))
    assert (converged["rounds"], converged["removed_count"]) == (3, 4)


def test_triage_distinguishes_sensor_errors_from_real_events(spark):
    baseline = [100 + index % 3 for index in range(200)]
    anomalies = {
        "isolated_jump": {10: 500, 20: 5},
        "smooth_crossing": {30: 112},
        "stuck_value": dict.fromkeys(range(40, 45), 400),
        "sustained": {60: 250, 61: 260, 62: 255, 63: 251},
        "other_series": {80: 300},
    }
    readings = dict(enumerate(baseline))
    for overrides in anomalies.values():
        readings |= overrides
    production_rows = make_consecutive_rows(
        [*baseline[:80], 290, *baseline[81:]], series="production"
    )
    triaged_df = triage_outliers(
        make_raw_df(spark, make_consecutive_rows(readings.values()) + production_rows)
    )
    actual = collect_records(triaged_df.filter("series = 'consumption'"))
    assert {row["ts_utc"]: row["evidence"] for row in actual} == {
        slot(index): evidence
        for evidence, overrides in anomalies.items()
        for index in overrides
    }
    error_evidence = {
        row["evidence"] for row in actual if row["cause"] == "sensor_error"
    }
    assert error_evidence == {"isolated_jump", "stuck_value"}


def reference_clean_series(readings: list[tuple]) -> dict[int, tuple]:
    """Clean one series of (minute, value) pairs and return (value, is_outlier) per grid minute."""
    valid = sorted(
        (m, v) for m, v in dict(readings).items() if m is not None and v is not None
    )
    if not valid:
        return {}
    minutes, values = map(np.array, zip(*valid))
    grid = range(minutes[0], minutes[-1] + 1, 15)
    positive_indices = np.flatnonzero(values > 0)
    if not positive_indices.size:
        return dict.fromkeys(grid, (None, False))
    q1, q3 = np.quantile(values, [0.25, 0.75])
    outlier_minutes = minutes[
        (values > 0) & (abs(values - (q1 + q3) / 2) > 3.5 * (q3 - q1))
    ]
    repaired = np.interp(range(len(values)), positive_indices, values[positive_indices])
    on_grid = np.isin(minutes, grid)
    filled = np.interp(grid, minutes[on_grid], repaired[on_grid])
    return {
        m: (pytest.approx(value), m in outlier_minutes)
        for m, value in zip(grid, filled)
    }


MINUTE = st.none() | st.integers(0, 90).map(lambda n: 5 * n)
VALUE = st.none() | st.integers(-2, 12) | st.just(500)
SERIES = st.lists(st.tuples(MINUTE, VALUE), min_size=1, max_size=40)


@settings(
    max_examples=5,
    deadline=None,
    derandomize=True,
    phases=[Phase.generate],
    suppress_health_check=list(HealthCheck),
)
@given(st.lists(SERIES, min_size=30, max_size=30))
def test_random_series_match_reference_implementation(spark, all_series):
    def to_timestamp(minute):
        return None if minute is None else NEW_YEAR + timedelta(minutes=minute)

    rows, expected = [], {}
    for area_id, readings in enumerate(all_series):
        rows += lines(
            [(to_timestamp(minute), value) for minute, value in readings], area_id
        )
        expected |= {
            (area_id, to_timestamp(minute)): result
            for minute, result in reference_clean_series(readings).items()
        }
    actual = collect_records(clean_slots(make_raw_df(spark, rows)))
    assert len(actual) == len(expected)
    assert {
        (r["area_id"], r["ts_utc"]): (r["value"], r["is_outlier"]) for r in actual
    } == expected
