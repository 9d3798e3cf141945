"""Tests for the named queries on small synthetic tables with hand-calculated results."""

import math
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.errors import PySparkException

from tests.builders import (
    QUARTER,
    collect_column,
    make_consecutive_rows,
    lines,
    collect_records,
    slot,
    utc,
    write_table,
)
from tests.comparison import assert_same_rows
from wattloom.analytics.overview import filtered_day_type_profile
from wattloom.plans.catalog import QUERIES

HOUR, DAY = timedelta(hours=1), timedelta(days=1)

# Midnight in Helsinki between Friday 31 January and Saturday 1 February 2025.
MIDNIGHT = utc("2025-01-31T22:00")


def make_area_rows(
    timestamps, consumption, production, wind=(), area_id=1
) -> list[tuple]:
    series = {"consumption": consumption, "production": production, "wind": wind}
    return [
        row
        for name, values in series.items()
        for row in lines(zip(timestamps, values), area_id, name, f"{name}.csv")
    ]


def make_constant_period_rows(boundaries, *series_values) -> list[tuple]:
    """Build piecewise-constant series for area 1, emitting only each period's first and last slot."""
    endpoints = [
        ts
        for start, end in zip(boundaries, boundaries[1:])
        for ts in (start, end - QUARTER)
    ]
    return make_area_rows(
        endpoints, *[np.repeat(values, 2) for values in series_values]
    )


@pytest.fixture
def given(spark, tmp_path):
    """Provide a factory that writes the input tables and returns a query runner.

    The runner executes a named query and returns the selected columns as sorted tuples.
    """

    def write_inputs(meter_rows=(), prices=(), **extra_tables):
        price_rows = [(zone_id, *rest) for zone_id, _, *rest in lines(prices, area=7)]
        tables = {
            "meter_readings": meter_rows,
            "price_readings": price_rows,
            "meter_updates": [],
        }
        for name, rows in (
            tables | {"grid_areas": [(1, 7, None), (2, 7, None)]} | extra_tables
        ).items():
            write_table(tmp_path, name, rows)

        def run_query(query_name: str, columns: str, **options) -> list[tuple]:
            result_df = QUERIES[query_name](spark, str(tmp_path), **options).select(
                columns.split()
            )
            return [
                tuple(
                    round(value, 6) if isinstance(value, float) else value
                    for value in row.values()
                )
                for row in collect_records(result_df, *columns.split())
            ]

        return run_query

    return write_inputs


@pytest.fixture
def around_midnight(given):
    """Return a query runner over one Friday and three Saturday slots, with two areas in one zone."""
    timestamps = [MIDNIGHT + n * QUARTER for n in range(-1, 3)]
    meter_rows = make_area_rows(timestamps, [100, 200, 200, 500], [50, 100, 300, 500])
    meter_rows += make_area_rows(timestamps[:1], [10], [40], area_id=2)
    return given(
        meter_rows, [(MIDNIGHT - HOUR, 40), (MIDNIGHT, 10), (MIDNIGHT + HOUR, 30)]
    )


def test_day_types_hours_and_months_use_local_time(around_midnight):
    metric_cols = "slots avg_consumption avg_production"
    assert around_midnight("weekday_weekend", f"area_id day_type {metric_cols}")[
        :2
    ] == [
        (1, "weekday", 1, 100, 50),
        (1, "weekend", 3, 300, 300),
    ]
    assert around_midnight("hourly_profile", f"area_id hour {metric_cols}")[:2] == [
        (1, 0, 3, 300, 300),
        (1, 23, 1, 100, 50),
    ]
    months = around_midnight(
        "seasonal_profile", "area_id month month_name self_sufficiency_pct"
    )
    assert months == [(1, 1, "Jan", 50), (1, 2, "Feb", 100), (2, 1, "Jan", 400)]
    years = around_midnight("year_month_profile", "area_id month pct_2024 pct_2025")
    assert years[:2] == [(1, 1, None, 50), (1, 2, None, 100)]


def test_rolling_surplus_weights_partial_days_equally(around_midnight):
    rolling = around_midnight(
        "rolling_surplus", "area_id local_date surplus_7d sufficiency_7d_pct"
    )
    assert rolling[:2] == [
        (1, date(2025, 1, 31), -50, 50),
        (1, date(2025, 2, 1), -25, 87.5),
    ]
    correlations = around_midnight("supply_tracks_demand", "area_id days correlation")
    assert correlations == [(1, 2, 1), (2, 1, None)]


def test_energy_cost_uses_hourly_price(around_midnight):
    costs = around_midnight(
        "demand_weighted_price", "area_id month cost_eur weighted_price"
    )
    assert costs == [(1, 1, 1_000, 40), (1, 2, 2_250, 10), (2, 1, 100, 40)]
    import_costs = around_midnight(
        "winter_import_cost", "area_id season import_mwh import_cost_eur"
    )
    assert import_costs == [
        (1, "winter", 37.5, 12.5 * 40 + 25 * 10),
        (2, "winter", 0, 0),
    ]


def test_zone_surplus_offsets_deficit_only_within_same_slot(around_midnight):
    daily_balances = around_midnight(
        "zone_balance_rollup", "areas gross_deficit_mwh net_deficit_mwh"
    )
    assert daily_balances == [(1, 25, 25), (2, 12.5, 5)]


SUFFICIENCY_2024 = [80, 60, 90, 100, 110, 120, 110, 105, 100, 95, 90, 85]
SUFFICIENCY_2025 = [68, 51, 102, 100, 110, 125, 99, 105, 100, 95, 90, 85]


@pytest.fixture
def two_years(given):
    """Return a query runner over two full years of data.

    Values are constant within each month, and the price is 200 minus the self-sufficiency.
    """
    utc_month_starts = [
        utc(f"{2024 + n // 12}-{n % 12 + 1:02}-01T00:00") for n in range(25)
    ]
    local_month_starts = [
        ts - (3 if 4 <= ts.month <= 10 else 2) * HOUR for ts in utc_month_starts
    ]
    sufficiency = SUFFICIENCY_2024 + SUFFICIENCY_2025
    prices = [(ts + DAY, 200 - pct) for ts, pct in zip(utc_month_starts, sufficiency)]
    return given(
        make_constant_period_rows(local_month_starts, [100] * 24, sufficiency), prices
    )


def test_monthly_changes_span_year_boundary_and_rank_by_magnitude(two_years):
    changes = two_years("mom_self_sufficiency", "year month change_pct")
    assert (changes[0], changes[12]) == ((2024, 1, None), (2025, 1, -20))
    assert two_years("mom_price", "year month previous_price change_pct")[4] == (
        2024,
        5,
        100,
        -10,
    )
    swings = two_years("largest_swings", "swing_rank year month change_pct")
    assert swings == [(1, 2025, 3, 100), (2, 2024, 3, 50), (3, 2024, 2, -25)]


def test_lowest_self_sufficiency_month_has_highest_price(two_years):
    assert two_years(
        "period_extremes", "period lowest_month highest_price same_month"
    ) == [
        ("2024", 202402, 140, True),
        ("2025", 202502, 149, True),
        ("all", 202502, 149, True),
    ]
    comovement = two_years(
        "price_comovement", "year inverse_months same_months unknown_months"
    )
    assert comovement == [(2024, 11, 0, 1), (2025, 12, 0, 0)]
    correlations = two_years(
        "extended_history_study", "year months correlation other_years_correlation"
    )
    assert correlations == [(2024, 12, -1, -1), (2025, 12, -1, -1)]


def test_recurring_pattern_must_appear_in_every_complete_year(two_years):
    coverage = two_years("period_coverage", "series period expected_slots is_complete")
    assert coverage[0] == ("consumption", "2024", 366 * 96, True)
    assert coverage[3] == ("consumption", "2024-03", 31 * 96 - 4, True)
    recurring = two_years("recurring_surplus", "month is_recurring")
    assert [month for month, is_recurring in recurring if is_recurring] == [5, 6, 8]
    ranks = two_years("seasonal_ranks", "measure month peak_years trough_years")
    assert [row[1:] for row in ranks[12:] if any(row[2:])] == [(2, 0, 2), (6, 2, 0)]


def test_price_regression_recovers_exact_linear_coefficients(given):
    day_starts = [MIDNIGHT + n * DAY for n in range(13)]
    production = [80 + 3 * n for n in range(12)]
    wind = [10 + n * n % 7 for n in range(12)]
    prices = [
        (start, 300 - 2 * p - 5 * w)
        for start, p, w in zip(day_starts, production, wind)
    ]
    run_query = given(
        make_constant_period_rows(day_starts, [100] * 12, production, wind), prices
    )
    fit = run_query(
        "price_regression", "days intercept sufficiency_coef wind_coef r_squared"
    )
    assert fit == [(12, 300, -2, -5, 1)]


def test_forecasts_from_three_days_of_history(given):
    day_starts = [MIDNIGHT + n * DAY for n in range(4)]
    run_query = given(
        make_constant_period_rows(day_starts, [100, 120, 140], [50, 50, 50])
    )
    # The rolling means are 100, 110 and 120. The first forecast origin has no drift estimate;
    # the forecast from the second is exact.
    errors = run_query("forecast_backtest", "series horizon origins mae bias flat_mae")
    assert errors[:2] == [
        ("consumption", 1, 2, 5, -5, 10),
        ("consumption", 2, 1, 20, -20, 20),
    ]
    # The smoothed levels are 100, 106 and 116.2. The Sunday and Monday seasonal components are
    # 10% of their forecast errors, 20 and 34.
    forecasts = dict(run_query("smoothed_demand_forecast", "horizon forecast"))
    assert (forecasts[1], forecasts[6], forecasts[7]) == (116.2, 118.2, 119.6)


def test_quality_checks_profile_raw_lines_before_cleaning(given):
    file_a_rows = lines([(slot(0), 1), (slot(0), 2), (slot(3), 5), ("junk", 1)])
    file_b_rows = lines([(slot(1), 4), (slot(3), 5)], file="b.csv")
    manifest = [
        (1, "consumption", name, None) for name in ("a.csv", "b.csv", "empty.csv")
    ]
    prices = [(slot(0), -2), (slot(0), 0), (slot(8), 8), (slot(12), "NA")]
    run_query = given(file_a_rows + file_b_rows, prices, meter_files=manifest)
    assert run_query(
        "duplicate_rows", "file_name line_no copies is_kept is_mismatch"
    ) == [
        ("a.csv", 2, 2, False, True),
        ("a.csv", 3, 2, True, True),
        ("a.csv", 4, 2, False, False),
        ("b.csv", 3, 2, True, False),
    ]
    assert run_query("missing_intervals", "file_name ts_utc in_other_file") == [
        ("a.csv", slot(1), True),
        ("a.csv", slot(2), False),
        ("b.csv", slot(2), False),
    ]
    assert run_query("load_summary", "listed_files empty_files raw_rows") == [(3, 1, 6)]
    count_cols = (
        "row_count null_price duplicate_hour negative_price_count zero_price_count"
    )
    profile = run_query(
        "price_quality_report", f"{count_cols} missing_intervals price_mean"
    )
    assert profile == [(4, 1, 1, 1, 1, 1, 2)]
    file_results = run_query("parse_utc_strict", "file_name file_passed")
    assert file_results == [("a.csv", False)] * 4 + [("b.csv", True)] * 2
    with pytest.raises(PySparkException, match="'junk' in 1/a.csv, line 5"):
        run_query("parse_utc_strict", "ts_utc", strict=True)


def test_excluded_months_can_be_overridden_and_spillover_is_detected(given):
    august = utc("2026-08-10T00:00")
    september = utc("2026-08-31T22:00")
    updates = [
        (update_id, 1, series, september, 100.0, september)
        for update_id, series in enumerate(["consumption", "production"])
    ]
    run_query = given(
        make_area_rows([august], [100], [90]),
        [(august, 30), (september, 9)],
        meter_updates=updates,
    )
    assert run_query("price_overlay", "month avg_price_eur_mwh") == [(8, None)]
    for query_name in (
        "price_overlay",
        "import_dependency_study",
        "mom_price",
        "stream_monthly_prices",
    ):
        assert run_query(query_name, "month avg_price_eur_mwh", excluded_months=[])[
            0
        ] == (8, 30)
    assert run_query("demand_weighted_price", "weighted_price", excluded_months=[]) == [
        (30,)
    ]
    assert run_query("approx_price_quantiles", "period", excluded_months=[])[1] == (
        "2026-08",
    )
    month_count_cols = "months priced_months spill_over_months"
    assert run_query("extended_history_study", month_count_cols) == [(2, 1, 1)]
    assert run_query(
        "extended_history_study", month_count_cols, excluded_months=[202608]
    ) == [(2, 0, 1)]


def test_gap_fill_accuracy_is_independent_of_daily_peak_time(given):
    meter_rows = []
    for peak_hour in (0, 6, 12):
        values = [
            100 + 30 * math.cos(2 * math.pi * (n - 4 * peak_hour) / 96)
            for n in range(96 * 30)
        ]
        meter_rows += make_consecutive_rows(values, area=peak_hour)
    results = given(meter_rows)("gap_fill_accuracy", "gap_slots mae bias")
    errors = np.array([mae for _, mae, _ in results]).reshape(3, 3)
    assert (errors.max(axis=1) < 1.01 * errors.min(axis=1)).all()
    assert all(abs(bias) < 0.02 * mae for _, mae, bias in results)
    assert errors[0, 0] < 0.2 and errors[2, 0] > 20


def test_triage_classifies_every_outlier_and_splits_runs_at_gaps(given):
    normal_readings = [(slot(n), 100 + n % 3) for n in range(100)]
    spikes = [(slot(50.5), 700), *[(slot(200 + 100 * n), 500 + n) for n in range(4)]]
    run_query = given(lines(normal_readings + spikes))
    classifications = run_query("outlier_cause_triage", "ts_utc run_length evidence")
    assert classifications == [(ts, 1, "isolated_jump") for ts, _ in spikes]


def test_only_confirmed_errors_are_repaired(spark, given, tmp_path):
    values = [10, 11] * 6 + [10, 900, None, 16, 800, 700, 12]
    verdicts = [
        (13, "real_event"),
        (13, "sensor_error"),
        (13, "unclear"),
        (16, "real_event"),
    ]
    reviews = [
        (review_id, 1, "consumption", slot(slot_index), verdict, MIDNIGHT)
        for review_id, (slot_index, verdict) in enumerate(
            [*verdicts, (0, "sensor_error")]
        )
    ]
    run_query = given(
        make_consecutive_rows([*values, *[13, 14] * 4]), outlier_reviews=reviews
    )
    columns = "ts_utc reason old_value new_value"
    changes = run_query("apply_outlier_reviews", columns, output_dir=tmp_path)
    assert changes == [
        (slot(13), "sensor_error", 900, 13),
        (slot(14), "estimate", 458, 14.5),
    ]
    stored_df = spark.read.parquet(str(tmp_path / "reviewed_meter_series"))
    assert collect_column(stored_df.filter("is_outlier"), "value", "ts_utc") == [
        800,
        700,
    ]
    assert stored_df.count() == 27


def test_missing_timestamps_are_inferred_from_evenly_spaced_neighbours(
    spark, given, tmp_path
):
    file_a_readings = [
        (slot(0), 10),
        ("?", 11),
        ("?", 12),
        (slot(3), 40),
        ("?", 13),
        (slot(9), 40),
    ]
    file_b_readings = [(slot(3), 40), ("", 14), (slot(1), 20), ("?", 0)]
    run_query = given(lines(file_a_readings) + lines(file_b_readings, file="b.csv"))
    assert run_query(
        "recover_untimed_readings", "value status clean_value", output_dir=tmp_path
    ) == [
        (11, "covered", 20),
        (12, "superseded", 30),
        (13, "unplaced", None),
        (14, "recovered", 30),
    ]
    [record] = collect_records(spark.read.parquet(str(tmp_path / "recovered_readings")))
    assert (record["file_name"], record["line_no"], record["ts_utc"]) == (
        "b.csv",
        3,
        slot(2),
    )


def test_day_type_aggregates_match_filtered_query_and_period_totals(spark, awkward_dir):
    aggregated_df = QUERIES["weekday_weekend_by_period"](spark, awkward_dir)
    for filters in [(None, None), ([2024, 2025], ["12-2024", "03-2025", "01-2026"])]:
        expected_df = QUERIES["weekday_weekend"](spark, awkward_dir, *filters)
        assert_same_rows(
            filtered_day_type_profile(aggregated_df, *filters), expected_df
        )
    totals_df = (
        aggregated_df.groupBy("area_id", "period")
        .sum("slots")
        .toDF("area_id", "period", "slots")
    )
    assert_same_rows(
        totals_df,
        QUERIES["kpis_by_period"](spark, awkward_dir).select(totals_df.columns),
    )
