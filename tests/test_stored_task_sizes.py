"""Tests that task counts for stored tables scale with row count, regardless of compression."""

from unittest import mock

import pytest
from pyspark import SparkContext

from tests.builders import collect_column, max_partition_rows, slot, make_input_df
from wattloom.storage.keyed import KeyedTable
from wattloom.streaming.feed import FilledGrid


def test_long_gap_is_filled_updated_and_read_in_bounded_partitions(
    small_task_spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(SparkContext, "defaultParallelism", 4)
    grid = FilledGrid(small_task_spark, str(tmp_path))
    original_upsert = KeyedTable.upsert
    partition_sizes = []

    def upsert_spy(table, df, *args, **kwargs):
        partition_sizes.append(max_partition_rows(df))
        return original_upsert(table, df, *args, **kwargs)

    with mock.patch.object(KeyedTable, "upsert", upsert_spy):
        for batch in ([(0, 1.0), (400, 1.0)], [(200, 201.0)]):
            messages = [(n, 1, "wind", slot(n), value, slot(n)) for n, value in batch]
            grid.merge(make_input_df(small_task_spark, "meter_updates", messages))
    expected = [201 - abs(200 - n) for n in range(401)]
    assert collect_column(grid.read(), "value", "ts_utc") == pytest.approx(expected)
    assert max(partition_sizes) <= 50
    assert max_partition_rows(grid.read()) <= 50
