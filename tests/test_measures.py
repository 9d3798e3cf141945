"""Test the dashboard measure definitions against hand-computed cases."""

import random
from datetime import date, timedelta

from tests.builders import (
    DAILY_TOTALS_SCHEMA,
    QUARTER,
    collect_column,
    make_df,
    lines,
    make_raw_df,
    collect_records,
    utc,
)
from tests.comparison import assert_same_rows
from wattloom.analytics import balance, forecast, market, overview, trends
from wattloom.functions.clock import local_date
from wattloom.operators.cleaning import clean_slots


def daily(spark, rates: dict[date, tuple[float, float]]):
    return make_df(
        spark, DAILY_TOTALS_SCHEMA, [(1, day, 1, *pair) for day, pair in rates.items()]
    )


def test_self_sufficiency_is_a_ratio_of_sums(spark):
    daily_df = daily(
        spark, {date(2024, 1, 1): (100, 150), date(2024, 1, 2): (300, 210)}
    )
    [kpis] = collect_records(overview.compute_kpis(daily_df))
    assert (kpis["avg_surplus"], kpis["self_sufficiency_pct"]) == (-20, 90)


def test_autumn_dst_day_has_100_paired_slots(spark):
    start = utc("2025-10-25T21:00")
    endpoints = [(start, 1), (start + 99 * QUARTER, 1)]
    raw_df = make_raw_df(
        spark, lines(endpoints) + lines(endpoints, series="production", file="b.csv")
    )
    assert balance.pivot_series(clean_slots(raw_df)).count() == 100
    totals_df = balance.daily_totals(raw_df)
    assert totals_df.select("local_date", "slots").collect() == [
        (date(2025, 10, 26), 100)
    ]


def test_daily_totals_match_aggregated_paired_slots(spark):
    """Cover differing time ranges and misaligned grids around DST and historical offset changes."""
    rng, rows = random.Random(4), []
    dates = [
        "2025-10-25",
        "2025-03-29",
        "1921-04-30",
        "1942-04-02",
        "1942-10-03",
        "1969-12-31",
    ]
    for area_id, base_date in enumerate(dates * 10):
        for series in rng.sample(
            balance.SUPPLY_AND_DEMAND, rng.choice([1, 2, 2, 2, 2])
        ):
            start = utc(base_date) + rng.choice([0, 0, 0, 0, 5]) * timedelta(minutes=1)
            slot_offsets = rng.sample(range(-100, 300), rng.randint(1, 9))
            readings = [
                (start + n * QUARTER, rng.randint(-10, 99)) for n in slot_offsets
            ]
            rows += lines(readings, area_id, series, f"{series}.csv")
    pivoted_df = balance.pivot_series(clean_slots(make_raw_df(spark, rows)))
    by_day = pivoted_df.groupBy("area_id", local_date("ts_utc").alias("local_date"))
    assert_same_rows(
        balance.daily_totals(make_raw_df(spark, rows)),
        by_day.agg(*balance.slot_total_aggs()),
    )


def test_rolling_window_spans_seven_dates_not_rows(spark):
    daily_df = daily(
        spark, {date(2024, 1, day): (mean, 1) for day, mean in [(1, 1), (7, 3), (8, 5)]}
    )
    assert collect_column(
        overview.rolling_means(daily_df), "consumption_7d", "local_date"
    ) == [1, 2, 4]


def test_filters_apply_after_rolling_window(spark):
    daily_df = daily(spark, {date(2024, 12, 31): (10, 10), date(2025, 1, 1): (20, 10)})
    [january] = collect_records(
        overview.selected_overview(daily_df, years=[2025], month_years=None)
    )
    assert (january["consumption_7d"], january["selection_sufficiency_pct"]) == (15, 50)
    assert overview.selected_overview(
        daily_df, years=[2025], month_years=["12-2024"]
    ).isEmpty()


def test_monthly_changes_span_year_boundaries_but_not_missing_months(spark):
    pcts = {date(2024, 12, 1): 80, date(2025, 1, 1): 100, date(2025, 3, 1): 90}
    monthly_df = balance.monthly_totals(
        daily(spark, {day: (100, pct) for day, pct in pcts.items()})
    )
    changes_df = trends.monthly_changes(monthly_df)
    assert collect_column(changes_df, "change_pct", "year", "month") == [None, 25, None]


def test_price_dependency_labels_direction_and_ranks_swings(spark):
    schema = "area_id bigint, year int, month int, self_sufficiency_pct double, avg_price_eur_mwh double"
    metrics = [(80, 10), (90, -5), (95, 0), (95, 7), (47.5, None)]
    overlay_df = make_df(
        spark, schema, [(1, 2025, n, *pair) for n, pair in enumerate(metrics, 1)]
    )
    result_df = market.analyze_price_dependency(overlay_df).orderBy("month")
    assert result_df.select(
        "price_change_pct", "direction", "swing_rank"
    ).collect() == [
        (None, None, None),
        (-150, "inverse", 2),
        (100, "same", 3),
        (None, "flat", 4),
        (None, None, 1),
    ]


def make_rolling_df(spark, levels: list[float]):
    schema = (
        "area_id bigint, local_date date, daily_consumption double, daily_production double, "
        "consumption_7d double, production_7d double"
    )
    rows = [
        (1, date(2024, 1, 1) + timedelta(n), *[level] * 4)
        for n, level in enumerate(levels)
    ]
    return make_df(spark, schema, rows)


def test_forecast_uses_drift_for_short_history(spark):
    forecast_df = forecast.seasonal_forecast(
        make_rolling_df(spark, [10, 12, 14])
    ).filter("series = 'production'")
    assert collect_column(forecast_df, "forecast", "horizon") == list(range(16, 43, 2))


def test_forecast_uses_prior_year_change_for_long_history(spark):
    levels = [100 + 3 * n for n in range(15)] + [50] * 350
    forecast_df = forecast.seasonal_forecast(make_rolling_df(spark, levels)).filter(
        "series = 'consumption'"
    )
    assert forecast_df.orderBy("horizon").select(
        "method", "years_used", "forecast"
    ).collect() == [("seasonal", 1, 50 + 3 * horizon) for horizon in range(1, 15)]
