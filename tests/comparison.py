"""Helpers for comparing Spark results with reference SQL queries run in DuckDB."""

from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from wattloom.plans.statements import read_sql
from wattloom.sources.tables import TABLE_COLUMNS


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in TABLE_COLUMNS:
            path = Path(data_dir) / f"{table}.parquet"
            if path.exists():
                connection.read_parquet(str(path)).create_view(table)
        return pa.table(connection.sql(sql))


def _normalize_table(data: DataFrame | pa.Table) -> pa.Table:
    """Cast timestamps to naive UTC, make columns nullable, and sort by non-float columns first."""
    table = data.toArrow() if isinstance(data, DataFrame) else data
    fields = [
        pa.field(
            f.name, pa.timestamp("us") if pa.types.is_timestamp(f.type) else f.type
        )
        for f in table.schema
    ]
    sort_fields = sorted(fields, key=lambda field: pa.types.is_floating(field.type))
    return table.cast(pa.schema(fields)).sort_by(
        [(f.name, "ascending") for f in sort_fields]
    )


def to_pandas(data: DataFrame | pa.Table) -> pd.DataFrame:
    return _normalize_table(data).to_pandas()


def get_sql_result(query_name: str, data_dir: str) -> pd.DataFrame:
    return run_sql(read_sql(query_name), data_dir).to_pandas()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that schemas and rows match, ignoring row order and floating-point rounding error."""
    left = _normalize_table(actual)
    right = _normalize_table(expected)
    assert left.schema == right.schema, f"{left.schema}\ndiffers from\n{right.schema}"
    assert (
        left.num_rows == right.num_rows
    ), f"{left.num_rows} rows instead of {right.num_rows}"
    for name, left_col, right_col in zip(
        left.column_names, left.columns, right.columns, strict=True
    ):
        assert left_col.is_null().equals(
            right_col.is_null()
        ), f"{name} is null in other rows"
        if pa.types.is_floating(left_col.type):
            np.testing.assert_allclose(
                left_col, right_col, rtol=1e-9, atol=1e-7, err_msg=name
            )
        elif not left_col.equals(right_col):
            np.testing.assert_array_equal(
                left_col.drop_null(), right_col.drop_null(), err_msg=name
            )


def assert_matches_sql(actual: DataFrame, query_name: str, data_dir: str) -> None:
    expected = run_sql(read_sql(query_name), data_dir)
    assert expected.num_rows, f"The input gives {query_name} nothing to do"
    assert_same_rows(actual, expected)
