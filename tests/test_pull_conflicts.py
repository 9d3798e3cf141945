"""Test conflict detection when file name order differs from download order."""

from unittest import mock

from pyspark import SparkContext

from tests.builders import (
    make_consecutive_rows,
    max_partition_rows,
    lines,
    make_raw_df,
    slot,
    make_input_df,
)
from wattloom.operators import profile

DOWNLOADS = [(1, "consumption", "r10", slot(9)), (1, "consumption", "r2", slot(8))]


def test_only_conflicting_rows_are_joined_to_download_times(spark):
    newer_rows = lines(
        [(slot(0), 9), (slot(0), 1), (slot(1), None), (slot(2), 4)], file="r10"
    )
    raw_df = make_raw_df(
        spark, newer_rows + make_consecutive_rows([1, 2, 3, 5], file="r2")
    )
    with mock.patch.object(
        profile, "join_lookup", side_effect=profile.join_lookup
    ) as join_spy:
        conflicts_df = profile.find_download_conflicts(
            raw_df, make_input_df(spark, "meter_files", DOWNLOADS)
        )
    actual_df = conflicts_df.orderBy("ts_utc").select(
        "name_file", "name_value", "pull_file", "pull_value"
    )
    assert actual_df.collect() == [("r2", 2, "r10", None), ("r2", 3, "r10", 4)]
    assert join_spy.call_args.args[0].count() == 4


def test_conflicts_from_fully_revised_file_are_spread_across_partitions(
    small_task_spark,
):
    rows = make_consecutive_rows([1] * 500, file="r10") + make_consecutive_rows(
        [2] * 500, file="r2"
    )
    downloads_df = make_input_df(small_task_spark, "meter_files", DOWNLOADS)
    with mock.patch.object(SparkContext, "defaultParallelism", 4):
        conflicts_df = profile.find_download_conflicts(
            make_raw_df(small_task_spark, rows), downloads_df
        )
    assert conflicts_df.count() == 500
    assert max_partition_rows(conflicts_df) <= 30
