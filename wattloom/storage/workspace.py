"""Scratch and output tables on the cluster's shared storage, which survive executor loss."""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from wattloom.concurrency import run_concurrently
from wattloom.storage.folders import Folder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_scratch_roots: dict[str, str] = {}
_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return a folder all executors can access: the checkpoint directory, or else the warehouse."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    warehouse_dir = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    is_local_mode = sc.master.partition("[")[0] == "local"
    if warehouse_dir.startswith("file:") and not is_local_mode:
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    return warehouse_dir


def _get_scratch_root(spark: SparkSession) -> str:
    shared_folder = get_shared_folder(spark)
    if shared_folder not in _scratch_roots:
        _scratch_roots[shared_folder] = Folder(
            spark, shared_folder
        ).new_temporary_folder("scratch")
    return _scratch_roots[shared_folder]


def new_scratch_folder(spark: SparkSession) -> str:
    """Return a unique path for intermediate data, valid until its scope or the application ends."""
    return f"{_scope_folder.get() or _get_scratch_root(spark)}/{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Clean up the scratch tables created in this context on exit. Do not read them afterwards."""
    with Folder(spark, _get_scratch_root(spark)).passing_folder("scope") as path:
        token = _scope_folder.set(path)
        try:
            yield
        finally:
            _scope_folder.reset(token)


def resolve_output_folder(spark: SparkSession, output_folder: str | None) -> str:
    """Return ``output_folder`` if set, otherwise a new scratch folder."""
    return output_folder or new_scratch_folder(spark)


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch table and return a DataFrame that reads it back.

    This truncates the lineage and gives downstream plans column pruning and accurate size
    statistics for choosing a join strategy.
    """
    path = new_scratch_folder(rows.sparkSession)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_all(*dfs: DataFrame) -> list[DataFrame]:
    """Materialize several independent DataFrames concurrently."""
    return run_concurrently(
        dfs[0].sparkSession, *[partial(materialize, df) for df in dfs]
    )


def store_table(
    rows: DataFrame, folder: str, name: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the Parquet table ``name`` in ``folder`` with ``rows`` and read it back."""
    path = f"{folder}/{name}"
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.partitionBy(*partition_by).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path).select(rows.columns)
