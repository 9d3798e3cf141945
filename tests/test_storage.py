"""Tests for table storage and the shared folder."""

import random
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, isnull, raise_error, when

from tests.builders import make_df
from wattloom.jobs.reports import round_statistics
from wattloom.storage.folders import Journal
from wattloom.storage.keyed import KeyedTable, build_key_filter
from wattloom.storage.workspace import (
    SHARED_FOLDER_SETTING,
    get_shared_folder,
    store_table,
)

SCHEMA = "id int, label string"


@pytest.fixture
def stored(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["id"])
    table.replace(make_df(spark, SCHEMA, [(0, "a"), (1, "b"), (2, "c")]))
    return table


def test_upsert_writes_only_changed_rows(spark, stored):
    before_df = stored.read()
    changes_df = make_df(spark, SCHEMA, [(1, None), (4, "new"), (2, None)])
    stored.upsert(changes_df, delete_where=col("id") == 2)
    assert sorted(stored.read().collect()) == [(0, "a"), (1, None), (4, "new")]
    assert sorted(before_df.collect()) == [(0, "a"), (1, "b"), (2, "c")]
    new_files = set(stored.read().inputFiles()) - set(before_df.inputFiles())
    assert spark.read.parquet(*new_files).count() == 3


def test_rewrite_affects_only_rows_in_scope(spark, stored):
    scope = build_key_filter(
        make_df(spark, "is_even boolean", [(True,)]), is_even=col("id") % 2 == 0
    )
    stored.rewrite(make_df(spark, SCHEMA, [(0, "a"), (6, None)]), scope)
    assert sorted(stored.read().collect()) == [(0, "a"), (1, "b"), (6, None)]


def test_merging_and_compacting_upserts_preserves_table_contents(spark, stored):
    rng, expected = random.Random(2), {0: "a", 1: "b", 2: "c"}
    for batch_id in range(17):
        changes = {
            key: rng.choice([None, str(batch_id)]) for key in rng.sample(range(30), 4)
        }
        stored.upsert(
            make_df(spark, SCHEMA, changes.items()), delete_where=isnull("label")
        )
        expected = {key: label for key, label in (expected | changes).items() if label}

    def get_active_folders() -> set[str]:
        return {path.rpartition("/")[0] for path in stored.read().inputFiles()}

    assert (dict(stored.read().collect()), len(get_active_folders())) == (expected, 4)
    stored.compact()
    assert (dict(stored.read().collect()), len(get_active_folders())) == (expected, 1)
    unused_folders = {f"file://{path}" for path in stored.unused_folders()}
    assert (len(unused_folders), unused_folders & get_active_folders()) == (20, set())


def test_ordered_upsert_ignores_late_stale_row(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["id"], order=["label"])
    assert table.read().isEmpty()
    table.upsert(make_df(spark, SCHEMA, [(1, "m"), (1, "k"), (2, "m")]))
    table.compact()
    table.upsert(make_df(spark, SCHEMA, [(1, "a"), (2, "z")]))
    assert sorted(table.read().collect()) == [(1, "m"), (2, "z")]


@pytest.mark.parametrize("write", [KeyedTable.replace, KeyedTable.upsert])
def test_failed_write_leaves_table_unchanged(stored, write):
    failing_label = when(col("id") == 2, raise_error("lost")).otherwise("changed")
    with pytest.raises(PySparkException):
        write(stored, stored.read().withColumn("label", failing_label))
    assert stored.version == 1
    assert sorted(stored.read().collect()) == [(0, "a"), (1, "b"), (2, "c")]


def test_journal_rejects_duplicate_sequence_number(spark, tmp_path):
    journal = Journal(spark, str(tmp_path))
    journal.record(1, {"by": "first"})
    with pytest.raises(FileExistsError):
        journal.record(1, {"by": "second"})
    assert journal.latest() == (1, {"by": "first"})


def test_overwriting_table_preserves_sibling_files(spark, tmp_path):
    sibling_file = tmp_path / "notes.txt"
    sibling_file.write_text("keep")
    store_table(spark.range(5), str(tmp_path), "numbers")
    assert store_table(spark.range(2), str(tmp_path), "numbers").count() == 2
    assert sibling_file.read_text() == "keep"


def test_reports_round_half_to_even(spark):
    report_df = make_df(
        spark, "n bigint, mean double", [(1, 0.125), (2, 0.375), (3, None)]
    )
    assert sorted(round_statistics(report_df).collect()) == [
        (1, 0.12),
        (2, 0.38),
        (3, None),
    ]


def make_fake_session(conf: dict) -> SimpleNamespace:
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_cluster_requires_configured_shared_folder():
    assert (
        get_shared_folder(make_fake_session({SHARED_FOLDER_SETTING: "/shared/"}))
        == "/shared"
    )
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        get_shared_folder(make_fake_session({"spark.sql.warehouse.dir": "file:/local"}))
    assert (
        get_shared_folder(make_fake_session({"spark.sql.warehouse.dir": "hdfs://a/b"}))
        == "hdfs://a/b"
    )
