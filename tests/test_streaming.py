"""Tests for streaming tables: late messages, revisions, failures and restarts."""

import re
import shutil
from datetime import date, timedelta
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from tests.builders import QUARTER, collect_column, collect_records, make_input_df, utc
from tests.comparison import assert_matches_sql
from tests.faults import stopped_at
from wattloom.concurrency import run_concurrently
from wattloom.functions.clock import TIME_BLOCK
from wattloom.plans.catalog import QUERIES
from wattloom.sources.tables import read_raw_meter_lines, read_table
from wattloom.storage.keyed import KeyedTable
from wattloom.storage.workspace import get_shared_folder
from wattloom.streaming import feed, monitors
from wattloom.streaming.replay import replay_rows

JANUARY = utc("2025-01-31T12:00")
MARCH = utc("2025-03-15T12:00")
MAY = utc("2025-05-01T12:00")


def make_messages_df(spark, *messages: tuple):
    """Build updates from (id, timestamp, reading[, series]); higher ids are published later."""
    rows = [
        (
            update_id,
            1,
            *(series or ["consumption"]),
            ts,
            reading,
            MAY + update_id * QUARTER,
        )
        for update_id, ts, reading, *series in messages
    ]
    return make_input_df(spark, "meter_updates", rows)


def test_late_message_splits_multi_month_gap(spark, tmp_path):
    gaps = feed.OpenGaps(spark, str(tmp_path))
    gaps.merge(make_messages_df(spark, (1, JANUARY, 1.0), (2, MAY, 1.0)))
    gaps.merge(make_messages_df(spark, (3, MARCH, None)))
    actual = [
        (gap["last_seen"], gap["next_seen"])
        for gap in collect_records(gaps.read(), "last_seen")
    ]
    assert actual == [(JANUARY, MARCH), (MARCH, MAY)]


def test_retracting_endpoint_deletes_interpolated_values_on_retry(spark, tmp_path):
    grid = feed.FilledGrid(spark, str(tmp_path))
    grid.merge(
        make_messages_df(
            spark, (1, JANUARY, 10.0), (2, JANUARY + 2 * QUARTER, 20.0), (3, MAY, 5.0)
        )
    )
    assert grid.read().count() == (MAY - JANUARY) // QUARTER + 1

    retraction_df = make_messages_df(spark, (4, MAY, 0.0))
    with stopped_at(grid, "_store"):
        grid.merge(retraction_df)
    grid.merge(retraction_df)
    slots_df = grid.read().orderBy("ts_utc").select("value", "is_estimated")
    assert slots_df.collect() == [(10, False), (15, True), (20, False)]


def test_revision_updates_rolling_mean_across_month_boundary(spark, tmp_path):
    rolling_week = feed.RollingWeek(spark, str(tmp_path))
    rolling_week.merge(
        make_messages_df(spark, (1, JANUARY, 10.0), (2, utc("2025-02-02T12:00"), 30.0))
    )
    rolling_week.merge(make_messages_df(spark, (3, JANUARY, 50.0)))
    means_df = rolling_week.read().orderBy("local_date").select("local_date", "mean_7d")
    assert means_df.collect() == [(date(2025, 1, 31), 50), (date(2025, 2, 2), 40)]


def test_balance_pair_joins_across_batches_and_can_be_retracted(spark, tmp_path):
    pairs = feed.BalancePairs(spark, str(tmp_path))
    pairs.merge(make_messages_df(spark, (2, MARCH, 10.0)))
    pairs.merge(
        make_messages_df(spark, (3, MARCH, 14.0, "production"), (1, MARCH, 99.0))
    )
    assert collect_column(pairs.read(), "surplus") == [4]
    pairs.merge(make_messages_df(spark, (4, MARCH, float("nan"))))
    assert pairs.read().isEmpty()


def test_retracting_only_reading_removes_day_from_rolling_window(spark, tmp_path):
    rolling_week = feed.RollingWeek(spark, str(tmp_path))
    rolling_week.merge(
        make_messages_df(spark, (1, JANUARY, 10.0), (2, utc("2025-02-06T12:00"), 30.0))
    )
    rolling_week.merge(make_messages_df(spark, (3, JANUARY, 0.0)))
    means_df = rolling_week.read().select("local_date", "mean_7d", "days_in_window")
    assert means_df.collect() == [(date(2025, 2, 6), 30, 1)]


@pytest.mark.parametrize(
    ("live_table", "name"),
    [
        (feed.RollingWeek, "stream_rolling_week"),
        (feed.OpenGaps, "stream_gap_alerts"),
        (feed.FilledGrid, "stream_gap_fill"),
    ],
)
def test_out_of_order_batches_of_disjoint_periods_match_sql(
    spark, awkward_dir, tmp_path, live_table, name
):
    updates_df = read_table(spark, awkward_dir, "meter_updates")
    table = live_table(spark, str(tmp_path))
    start = col("start_utc")
    is_early = start < utc("2024-09-01T05:00")
    is_late = start >= utc("2025-10-26T05:00")
    for period_filter in (is_late, is_early, lit(False), ~is_early & ~is_late):
        table.merge(updates_df.filter(period_filter))
    assert_matches_sql(table.read(), name, awkward_dir)


def test_running_stream_applies_revisions_on_arrival(spark, tmp_path):
    source_dir = str(tmp_path / "inbox")
    initial_df = make_messages_df(spark, (1, MARCH, 10.0))
    initial_df.write.parquet(source_dir)
    latest = feed.LatestReadings(spark, str(tmp_path / "latest"))
    query = latest.start(
        spark.readStream.schema(initial_df.schema).parquet(source_dir), every="1 second"
    )
    try:
        query.processAllAvailable()
        assert collect_column(latest.read(), "value") == [10]
        make_messages_df(spark, (2, MARCH, 11.0)).write.mode("append").parquet(
            source_dir
        )
        # The first call may return based on a directory listing started before the file arrived.
        query.processAllAvailable()
        query.processAllAvailable()
        assert collect_column(latest.read(), "value") == [11]
    finally:
        query.stop()


def test_stream_resumes_after_mid_batch_failure(spark, awkward_dir, tmp_path):
    updates_df = read_table(spark, awkward_dir, "meter_updates")
    order_cols = ["reading"]
    with stopped_at(feed.BalancePairs, "_refresh"):
        replay_rows(
            updates_df,
            order_cols,
            feed.BalancePairs(spark, str(tmp_path)),
            deliveries=2,
        )
    resumed_df = replay_rows(
        updates_df, order_cols, feed.BalancePairs(spark, str(tmp_path)), deliveries=2
    )
    assert_matches_sql(resumed_df, "stream_balance_pairs", awkward_dir)


def test_restart_after_counter_upsert_does_not_double_count(
    spark, awkward_dir, tmp_path, monkeypatch
):
    raw_df = read_raw_meter_lines(spark, awkward_dir)
    original_upsert = KeyedTable.upsert

    def upsert_then_fail(*args):
        original_upsert(*args)
        raise RuntimeError("simulated stop")

    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="simulated stop"
    ):
        patch.setattr(KeyedTable, "upsert", upsert_then_fail)
        replay_rows(raw_df, ["line_no"], monitors.QualityCounters(spark, str(tmp_path)))
    resumed_df = replay_rows(
        raw_df, ["line_no"], monitors.QualityCounters(spark, str(tmp_path))
    )
    assert_matches_sql(resumed_df, "stream_quality_counters", awkward_dir)
    assert len(list((tmp_path / "_progress/commits").glob("[0-9]*"))) == 3


def test_all_streams_pick_up_appended_source_rows(spark, awkward_dir, tmp_path):
    snapshot_dir = shutil.copytree(awkward_dir, tmp_path / "earlier")
    for name in ("meter_updates", "meter_readings", "price_readings", "extract_lines"):
        table = pq.read_table(snapshot_dir / f"{name}.parquet")
        table = table.sort_by("line_no") if name == "extract_lines" else table
        pq.write_table(table[: len(table) * 2 // 3], snapshot_dir / f"{name}.parquet")

    def assert_catches_up(name: str) -> None:
        QUERIES[name](spark, str(snapshot_dir), str(tmp_path / name))
        result_df = QUERIES[name](spark, awkward_dir, str(tmp_path / name))
        assert_matches_sql(result_df, name, awkward_dir)

    stream_names = [name for name in QUERIES if name.startswith("stream_")]
    run_concurrently(
        spark, *[partial(assert_catches_up, name) for name in stream_names]
    )


@pytest.mark.parametrize("live_table", [feed.FilledGrid, feed.RollingWeek])
def test_batch_scans_only_affected_and_adjacent_time_blocks(
    spark, tmp_path, monkeypatch, live_table
):
    table = live_table(spark, str(tmp_path))
    timestamps = [MAY - timedelta(n) for n in range(400)]
    table.merge(
        make_messages_df(spark, *[(n, ts, 10.0) for n, ts in enumerate(timestamps)])
    )
    scanned_paths = []
    original_scan = KeyedTable._scan
    monkeypatch.setattr(
        KeyedTable,
        "_scan",
        lambda *args: scanned_paths.extend(args[1]) or original_scan(*args),
    )
    table.merge(
        make_messages_df(
            spark, (500, timestamps[0], 20.0), (501, timestamps[180], 20.0)
        )
    )

    history_paths = [
        path for path in scanned_paths if "/v1-" in path and "block_edges" not in path
    ]
    scanned_blocks = {
        int(re.search(r"time_block=(\d+)$", path)[1]) for path in history_paths
    }
    affected_blocks = {
        int(timestamps[n].timestamp() // TIME_BLOCK.total_seconds()) for n in (0, 180)
    }
    assert (
        affected_blocks
        <= scanned_blocks
        <= {block + offset for block in affected_blocks for offset in (-1, 0, 1)}
    )


def test_long_running_stream_cleans_up_scratch_tables_and_auto_compacts(
    spark, tmp_path
):
    def list_scratch_tables() -> set[Path]:
        return set(
            Path(get_shared_folder(spark).removeprefix("file:")).glob("scratch-*/*")
        )

    gaps = feed.OpenGaps(spark, str(tmp_path))
    initial_tables = list_scratch_tables()
    for update_id in range(20):
        gaps.merge(
            make_messages_df(spark, (update_id, MAY + 2 * update_id * QUARTER, 1.0))
        )
        assert list_scratch_tables() == initial_tables
    assert collect_column(gaps.read(), "missing_slots") == [1] * 19
    assert len({Path(file).parents[1] for file in gaps.read().inputFiles()}) == 1 + 4
