"""Scalability tests: skew handling, shuffle counts and broadcast size limits."""

import random
import re
from datetime import timedelta
from itertools import groupby
from unittest import mock

import numpy as np
import pytest
from pyspark import SparkContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    lit,
    nullif,
    repeat,
    spark_partition_id,
    struct,
    timestamp_seconds,
    when,
)

from tests.builders import (
    NEW_YEAR,
    collect_column,
    make_consecutive_rows,
    make_df,
    max_partition_rows,
    lines,
    make_raw_df,
    collect_records,
    slot,
    utc,
)
from tests.comparison import assert_matches_sql
from wattloom.analytics.balance import pivot_series, zone_balance
from wattloom.analytics.market import join_zone_metrics
from wattloom.conventions import AREA_SERIES
from wattloom.operators.audit import find_duplicate_lines
from wattloom.operators.cleaning import overlapping_slots
from wattloom.operators.distribution import (
    MAX_BROADCAST_BYTES_SETTING,
    MAX_KEY_ROWS_SETTING,
    TASK_ROWS_SETTING,
    Lookup,
    join_lookup,
)
from wattloom.operators.layout import SlicedSeries, WholeSeries
from wattloom.operators.quartiles import ranked_quartiles
from wattloom.operators.readings import latest_readings
from wattloom.operators.runs import find_consecutive_runs
from wattloom.operators.series import (
    MAX_SERIES_ROWS_SETTING,
    apply_per_series,
    prepare_series,
)
from wattloom.plans.catalog import QUERIES


def get_physical_plan(df: DataFrame, capsys) -> str:
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out


def test_series_within_one_second_is_sliced_evenly(cramped_spark):
    dense_rows = [(1, NEW_YEAR + timedelta(microseconds=n)) for n in range(600)]
    df = make_df(
        cramped_spark, "area_id bigint, ts_utc timestamp", [*dense_rows, (2, NEW_YEAR)]
    )
    slice_sizes = []

    def transform(series_df, layout):
        if isinstance(layout, SlicedSeries):
            slice_sizes.extend(
                collect_column(series_df.groupBy("_slice").count(), "count")
            )
        return layout.with_position(series_df)

    numbered_df = apply_per_series(df, ["area_id"], transform)
    assert collect_column(numbered_df, "position", "area_id", "ts_utc") == [
        *range(1, 601),
        1,
    ]
    assert sum(slice_sizes) == 600
    assert max(slice_sizes) <= 60


def test_deduplicates_before_checking_series_size(cramped_spark):
    layouts = []

    def transform(readings_df, layout):
        layouts.append(type(layout))
        return readings_df

    duplicates_df = make_raw_df(
        cramped_spark, lines((NEW_YEAR, value) for value in range(500))
    )
    assert collect_column(
        apply_per_series(duplicates_df, AREA_SERIES, transform, latest_readings),
        "value",
    ) == [499]
    assert set(layouts) == {WholeSeries}


def test_each_large_area_gets_its_own_partition(spark):
    area_id = when(col("id") < 120_000, col("id") % 4).otherwise(col("id"))
    df = spark.range(120_100).select(
        area_id.alias("area_id"), timestamp_seconds("id").alias("t")
    )

    def transform(series_df, layout):
        return layout.with_position(series_df).withColumn("task", spark_partition_id())

    with mock.patch.object(SparkContext, "defaultParallelism", 4):
        partitioned_df = apply_per_series(df, ["area_id"], transform, order=["t"])
    task_stats_df = (
        partitioned_df.groupBy("task")
        .agg(count("*"), F.max("position"))
        .filter("task < 4")
    )
    assert sorted(task_stats_df.collect()) == [
        (task, 30_000, 30_000) for task in range(4)
    ]


@pytest.mark.parametrize(
    "name",
    [
        "rolling_surplus",
        "cleaning_report",
        "duplicate_rows",
        "reading_revision_history",
    ],
)
def test_large_area_partitioning_preserves_results(
    spark, awkward_dir, monkeypatch, name
):
    monkeypatch.setattr("wattloom.operators.series._MIN_LARGE_ROWS", 0)
    assert_matches_sql(QUERIES[name](spark, awkward_dir), name, awkward_dir)


@pytest.mark.parametrize(
    "name", ["import_dependency_study", "cleaning_report", "duplicate_rows"]
)
def test_pre_aggregating_hot_areas_preserves_results(
    spark, awkward_dir, monkeypatch, name
):
    monkeypatch.setattr("wattloom.operators.series._MIN_HOT_ROWS", 0)
    monkeypatch.setattr(SparkContext, "defaultParallelism", 8)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    assert_matches_sql(QUERIES[name](session, awkward_dir), name, awkward_dir)


def test_ranked_quartiles_are_exact(spark):
    rng = np.random.default_rng(3)
    samples = [
        rng.lognormal(size=20_001),
        rng.integers(0, 4, 5_000).astype(float),
        np.arange(10_002, dtype=float),
        np.repeat([1.0, 2.0, 3.0], [2_500, 5_000, 2_500]),
        rng.normal(size=51),
        *[rng.normal(size=n) for n in range(1, 6)],
    ]
    rows = [
        (area_id, NEW_YEAR, value)
        for area_id, values in enumerate(samples)
        for value in values
    ]
    values_df = make_df(
        spark, "area_id bigint, ts_utc timestamp, value double", rows
    ).repartition(7)
    actual = collect_column(
        ranked_quartiles(values_df, ["area_id"]), "quartiles", "area_id"
    )
    np.testing.assert_allclose(
        actual, [np.quantile(s, [0.25, 0.75]) for s in samples], rtol=1e-12
    )


def test_quartiles_interpolate_across_value_ranges(spark):
    values_df = make_df(
        spark, "area_id bigint, value double", [(1, n * n) for n in range(8)]
    )
    assert collect_column(ranked_quartiles(values_df, ["area_id"]), "quartiles") == [
        [3.25, 27.75]
    ]


def test_consecutive_runs_are_merged_across_time_blocks(spark):
    rng, day = random.Random(5), timedelta(days=1)
    days = [n for n in range(400) if 100 < n < 200 or rng.random() < 0.8]
    rows = [(1, NEW_YEAR + n * day, n) for n in days]
    df = make_df(spark, "k int, ts_utc timestamp, n int", rows)
    runs_df = find_consecutive_runs(
        df, ["k"], day, sums=["n"], minima=["n"], maxima=["n"]
    )
    expected_runs = [
        [n for _, n in run]
        for _, run in groupby(enumerate(days), lambda p: p[1] - p[0])
    ]
    assert runs_df.orderBy("first_slot").select(
        "min_n", "max_n", "sum_n", "slots"
    ).collect() == [(run[0], run[-1], sum(run), len(run)) for run in expected_runs]


def test_lookup_is_broadcast_only_within_threshold(spark, cramped_spark, capsys):
    for session, is_broadcast in ((spark, True), (cramped_spark, False)):
        df = session.range(90).withColumn("key", nullif(col("id") % 3, lit(2)))
        lookup_df = make_df(
            session, "key bigint, label string", [(0, "zero"), (None, "none")]
        )
        joined_df = join_lookup(df, lookup_df, ["key"], spread_by=["id"])
        assert ("SortMergeJoin" in get_physical_plan(joined_df, capsys)) != is_broadcast
        assert collect_column(joined_df, "label", "id") == ["zero", None, "none"] * 30


@pytest.mark.parametrize(
    "name",
    [
        "rolling_surplus",
        "largest_swings",
        "forecast_backtest",
        "seasonal_median_polish",
    ],
)
def test_metrics_share_one_scan_and_one_shuffle(spark, sample_dir, capsys, name):
    plan = get_physical_plan(QUERIES[name](spark, sample_dir), capsys)
    assert plan.count("FileScan") == 1
    assert plan.count("Exchange hashpartitioning") == 1
    assert "In(series, [consumption,production])" in plan
    assert not re.search("Python|Cartesian|NestedLoop|SinglePartition", plan)


def test_iqr_fences_use_one_shuffle_and_one_sort(spark, sample_dir, capsys):
    plan = get_physical_plan(QUERIES["iqr_fences"](spark, sample_dir), capsys)
    assert (plan.count("Exchange "), plan.count("- Sort ")) == (1, 1)


def test_gap_report_prunes_reading_column(spark, sample_dir, capsys):
    assert "reading#" not in get_physical_plan(
        QUERIES["meter_gap_report"](spark, sample_dir), capsys
    )


def test_lookup_with_few_wide_rows_is_not_broadcast(spark):
    session = spark.newSession()
    session.conf.set(MAX_BROADCAST_BYTES_SETTING, "10000")
    for length, is_small in ((10, True), (2_000, False)):
        wide_col = struct(array(repeat(lit("x"), length)).alias("texts"))
        assert (
            Lookup(session.range(10).withColumn("wide", wide_col), ["id"]).is_small
            == is_small
        )


def test_salting_replicates_only_hot_lookup_keys(cramped_spark):
    join_key = when(col("id") < 500, 0).otherwise(col("id") - 500)
    lookup = Lookup(cramped_spark.range(1_000).toDF("key"), ["key"])
    salted_df, lookup_df = lookup.salted(
        cramped_spark.range(1_500).withColumn("key", join_key), ["id"]
    )
    assert lookup_df.count() == 1_000 + 20
    assert max(collect_column(salted_df.groupBy("key", "_salt").count(), "count")) < 50


def test_skewed_zone_is_spread_across_partitions(spark):
    session = spark.newSession()
    session.conf.set(MAX_BROADCAST_BYTES_SETTING, "0")
    session.conf.set(MAX_KEY_ROWS_SETTING, "20")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    zone_id = when(col("id") < 300, 1).otherwise(col("id"))
    zones_df = session.range(1_000).select(
        col("id").alias("area_id"), zone_id.alias("zone_id")
    )
    months_df = session.range(1_000).selectExpr("id AS area_id", "id DIV 1000 AS month")
    prices_df = session.range(1_000).selectExpr(
        "id AS zone_id", "id DIV 1000 AS month", "id AS price"
    )
    joined_df = join_zone_metrics(months_df, zones_df, prices_df, ["month"])
    rows = collect_records(joined_df.withColumn("task", spark_partition_id()))
    assert len(rows) == 1_000 and all(row["price"] == row["zone_id"] for row in rows)
    assert len({row["task"] for row in rows if row["zone_id"] == 1}) >= 4


def test_only_oversized_timestamp_group_is_sliced(cramped_spark):
    readings = [(NEW_YEAR, 1)] * 100 + [(slot(n), 1) for n in range(1, 200)] * 2
    with mock.patch.object(
        SlicedSeries, "cut", autospec=True, side_effect=SlicedSeries.cut
    ) as cut_spy:
        assert find_duplicate_lines(
            make_raw_df(cramped_spark, lines(readings))
        ).count() == len(readings)
    assert cut_spy.call_args.args[1].count() == 100


def test_hot_area_filter_falls_back_to_join_above_list_limit(
    cramped_spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr("wattloom.operators.series._MAX_LISTED_OWNERS", 2)
    name = "repaired_values_log"
    assert_matches_sql(QUERIES[name](cramped_spark, awkward_dir), name, awkward_dir)


def test_large_scan_is_parsed_before_shuffle(spark, awkward_dir, monkeypatch, capsys):
    monkeypatch.setattr("wattloom.operators.distribution._ROWS_PER_SPLIT", 1)
    for name in ("quarantine_rejected_rows", "extended_history_study", "balance_kpis"):
        assert_matches_sql(QUERIES[name](spark, awkward_dir), name, awkward_dir)
    plan = get_physical_plan(QUERIES["balance_kpis"](spark, awkward_dir), capsys)
    assert "_text" not in plan.partition("Exchange")[0]


def test_outlier_timestamp_in_one_series_adds_no_overlapping_slots(spark):
    rows = make_consecutive_rows([5, 6, 7]) + make_consecutive_rows(
        [1, 2], series="production"
    )
    for area_id in (1, 2):
        rows += lines(
            [(utc("1970-01-01T00:00"), 3), (slot(3), 3)], area_id, file="stray.csv"
        )
    assert collect_column(
        overlapping_slots(make_raw_df(spark, rows), 2), "value", "value"
    ) == [1, 2, 5, 6]


@pytest.mark.parametrize("areas", [100, 300])
def test_partition_size_stays_bounded_as_series_count_grows(small_task_spark, areas):
    rows = [
        row
        for area_id in range(areas)
        for row in make_consecutive_rows([1, 2, 3, 4, 5], area=area_id)
    ]
    with mock.patch.object(SparkContext, "defaultParallelism", 4):
        readings_df = prepare_series(
            make_raw_df(small_task_spark, rows), AREA_SERIES, latest_readings
        )
    assert readings_df.count() == len(rows)
    assert max_partition_rows(readings_df) <= 80


def test_hot_area_in_one_input_split_is_deduplicated_in_parallel(spark):
    session = spark.newSession()
    session.conf.set(TASK_ROWS_SETTING, "50")
    session.conf.set(MAX_SERIES_ROWS_SETTING, "500")
    duplicates_df = make_raw_df(
        session, lines((slot(n % 2), n) for n in range(1_000))
    ).coalesce(1)
    partition_sizes = []

    def deduplicate(df, keys):
        partition_sizes.append(max_partition_rows(df))
        return latest_readings(df, keys)

    with mock.patch.object(SparkContext, "defaultParallelism", 4):
        assert collect_column(
            prepare_series(duplicates_df, AREA_SERIES, deduplicate), "value", "ts_utc"
        ) == [998, 999]
    assert max(partition_sizes) <= 100


def test_pivot_and_zone_aggregation_scale_with_slot_count(small_task_spark):
    rows = []
    for area_id in range(400):
        rows += make_consecutive_rows([4, 4], area=area_id)
        rows += make_consecutive_rows(
            [6 if area_id % 2 else 1] * 2, area=area_id, series="production"
        )
    pivoted_df = pivot_series(overlapping_slots(make_raw_df(small_task_spark, rows), 2))
    assert pivoted_df.rdd.getNumPartitions() == len(rows) // 20
    assert max_partition_rows(pivoted_df) <= 30

    zones_df = make_df(
        small_task_spark, "area_id bigint, zone_id bigint", [(n, 1) for n in range(400)]
    )
    balance_df = zone_balance(pivoted_df, zones_df).select(
        "areas", "gross_deficit_mwh", "net_deficit_mwh"
    )
    assert balance_df.collect() == [(400, 300, 100)]
