"""Tests for jobs that write tables: idempotency, failure recovery and incremental updates."""

from unittest import mock

import pytest
from pyspark.sql.functions import col

from tests.builders import (
    collect_column,
    make_consecutive_rows,
    make_raw_df,
    slot,
    make_input_df,
    write_table,
)
from tests.comparison import assert_matches_sql, assert_same_rows, run_sql
from tests.faults import stopped_at
from wattloom.jobs.loading import IncrementalFileLoader
from wattloom.jobs.reports import round_statistics
from wattloom.jobs.warehouse import Warehouse
from wattloom.operators.revisions import as_of, build_version_history
from wattloom.plans.cleaning import queries as cleaning
from wattloom.plans.dashboard import queries as dashboard
from wattloom.plans.quality import queries as quality
from wattloom.plans.statements import read_sql
from wattloom.sources.tables import read_raw_meter_lines, read_table
from wattloom.storage.keyed import KeyedTable
from wattloom.storage.workspace import materialize


def test_failure_before_ledger_update_does_not_lose_or_duplicate_rows(spark, tmp_path):
    raw_df = make_raw_df(
        spark,
        [row for name in "abc" for row in make_consecutive_rows([1, 2], file=name)],
    )

    def make_manifest_df(file_names: str):
        return make_input_df(
            spark,
            "meter_files",
            [(1, "consumption", name, None) for name in file_names],
        )

    loader = IncrementalFileLoader(spark, str(tmp_path))
    loader.load(make_manifest_df("a"), raw_df)
    with stopped_at(KeyedTable, "upsert"):
        loader.load(make_manifest_df("ab"), raw_df)
    assert collect_column(loader.lines(), "file_name") == ["a", "a"]

    restarted_loader = IncrementalFileLoader(spark, str(tmp_path))
    restarted_loader.load(make_manifest_df("abz"), raw_df)
    assert collect_column(restarted_loader.lines(), "file_name", "file_name") == [
        "a",
        "a",
        "b",
        "b",
    ]
    ledger_df = restarted_loader.ledger().select("file_name", "load_run", "rows_loaded")
    assert sorted(ledger_df.collect()) == [("a", 1, 2), ("b", 2, 2), ("z", 2, 0)]


def test_duplicate_and_stale_updates_are_ignored(spark, tmp_path):
    def make_update_df(update_id: int, reading: float | None):
        row = (update_id, 1, "consumption", slot(0), reading, slot(update_id))
        return make_input_df(spark, "meter_updates", [row])

    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.build_readings(make_raw_df(spark, make_consecutive_rows([10, 20])))
    for updates_df in (
        make_update_df(5, None),
        make_update_df(5, None),
        make_update_df(4, 11.0),
    ):
        warehouse.merge_updates(updates_df)
        stored_df = (
            warehouse.readings.read()
            .orderBy("ts_utc")
            .select("value", "update_id", "action")
        )
        assert stored_df.collect() == [(None, 5, "changed"), (20, None, "untouched")]


def test_version_history_supports_point_in_time_lookup(spark):
    updates = [
        (1, 10.0, slot(4)),
        (2, 11.0, slot(8)),
        (3, 12.0, slot(8)),
        (4, None, slot(9)),
    ]
    rows = [
        (update_id, 1, "wind", slot(0), reading, published_at)
        for update_id, reading, published_at in updates
    ]
    versions_df = build_version_history(make_input_df(spark, "meter_updates", rows))
    values_as_of = {
        n: collect_column(as_of(versions_df, slot(n)), "value") for n in (3, 4, 8, 99)
    }
    assert values_as_of == {3: [], 4: [10], 8: [12], 99: [None]}


def test_incremental_refresh_matches_full_rebuild(spark, awkward_dir, tmp_path):
    updates_df = read_table(spark, awkward_dir, "meter_updates")
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.build_readings(read_raw_meter_lines(spark, awkward_dir))
    warehouse.build_clean()
    warehouse.build_monthly()
    warehouse.merge_updates(updates_df)
    with stopped_at(warehouse.clean, "upsert"):
        warehouse.refresh_clean(updates_df)

    changes_df = warehouse.refresh_clean(updates_df).select("change_type").distinct()
    assert set(collect_column(changes_df, "change_type")) == {
        "inserted",
        "updated",
        "deleted",
    }
    expected = run_sql(read_sql("merged_slots"), awkward_dir).drop_columns("origin")
    assert_same_rows(warehouse.clean_series().select(expected.column_names), expected)
    assert warehouse.refresh_clean(updates_df).isEmpty()

    restated_df = warehouse.restate_monthly(updates_df)
    assert set(collect_column(restated_df, "status")) == {
        "added",
        "removed",
        "restated",
        "same",
    }
    current_df = restated_df.filter(col("new_slots") > 0).selectExpr(
        "area_id",
        "year",
        "month",
        "new_slots AS slots",
        "new_pct AS self_sufficiency_pct",
    )
    assert set(collect_column(warehouse.restate_monthly(updates_df), "status")) == {
        "same"
    }
    warehouse.compact()
    assert_same_rows(warehouse.monthly.read(), current_df)


def test_refresh_does_not_materialize_full_readings_table(small_task_spark, tmp_path):
    warehouse = Warehouse(small_task_spark, str(tmp_path))
    warehouse.build_readings(
        make_raw_df(small_task_spark, make_consecutive_rows(range(1, 201)))
    )
    warehouse.build_clean()
    messages = [(n, 1, "consumption", slot(n), n + 1.5, slot(300)) for n in range(30)]
    updates_df = make_input_df(small_task_spark, "meter_updates", messages)
    warehouse.merge_updates(updates_df)
    with mock.patch(
        "wattloom.jobs.warehouse.materialize", side_effect=materialize
    ) as materialize_spy:
        changes_df = warehouse.refresh_clean(updates_df).orderBy("ts_utc")
    actual = changes_df.select("change_type", "old_value", "new_value").collect()
    assert actual == [("updated", n + 1, n + 1.5) for n in range(30)]
    assert max(call.args[0].count() for call in materialize_spy.call_args_list) == 30


def test_quarantine_write_is_idempotent(spark, awkward_dir, tmp_path):
    for _ in range(2):
        cleaning.quarantine_rejected_rows(spark, awkward_dir, str(tmp_path))
    stored_df = spark.read.parquet(str(tmp_path / "quarantine"))
    assert_matches_sql(stored_df, "quarantine_rejected_rows", awkward_dir)


def test_quality_report_writes_rounded_statistics_and_gaps(
    spark, awkward_dir, tmp_path
):
    report_df = quality.meter_quality_report(spark, awkward_dir, str(tmp_path))
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "meter_quality")), round_statistics(report_df)
    )
    gaps_df = spark.read.parquet(str(tmp_path / "meter_file_gaps"))
    assert_matches_sql(gaps_df, "meter_gap_report", awkward_dir)


def test_published_datasets_match_their_named_queries(spark, sample_dir, tmp_path):
    names = collect_column(
        dashboard.publish_dashboard_tables(spark, sample_dir, str(tmp_path)), "dataset"
    )
    assert len(names) == 10
    for name in names:
        assert_matches_sql(spark.read.parquet(str(tmp_path / name)), name, sample_dir)


def test_strict_mode_raises_on_malformed_timestamp(spark, tmp_path):
    # The malformed timestamp is synthetic test data.
    write_table(tmp_path, "meter_readings", [(3, "wind", "w.csv", 9, "soon", "1")])
    with pytest.raises(ValueError, match="'soon' in w.csv of area 3, line 9"):
        quality.strict_time_check(spark, str(tmp_path), strict=True)


def test_rejects_table_missing_required_columns(spark, tmp_path):
    spark.range(1).toDF("area_id").write.parquet(
        str(tmp_path / "meter_readings.parquet")
    )
    with pytest.raises(ValueError, match="meter_readings: series, file_name"):
        cleaning.clean_meter_series(spark, str(tmp_path))
