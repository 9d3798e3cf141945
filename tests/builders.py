"""Helpers for building small test inputs and collecting results."""

from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id

from wattloom.sources.tables import TABLE_COLUMNS

QUARTER = timedelta(minutes=15)
NEW_YEAR = datetime(2024, 1, 1, tzinfo=UTC)

DAILY_TOTALS_SCHEMA = (
    "area_id bigint, local_date date, slots bigint, total_consumption double, "
    "total_production double"
)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def slot(number: float) -> datetime:
    """Return the timestamp ``number`` 15-minute intervals after the start of 2024 (UTC)."""
    return NEW_YEAR + number * QUARTER


def _to_arrow_table(columns: Mapping[str, str], rows: Iterable[Sequence]) -> pa.Table:
    schema = pa.schema({name: _ARROW_TYPES[dtype] for name, dtype in columns.items()})
    return pa.Table.from_pylist(
        [dict(zip(columns, row, strict=True)) for row in rows], schema
    )


def make_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    return spark.createDataFrame(
        _to_arrow_table(dict(map(str.split, schema.split(","))), rows)
    )


def make_input_df(
    spark: SparkSession, name: str, rows: Iterable[Sequence]
) -> DataFrame:
    """Create a DataFrame with the schema of the named input table."""
    return spark.createDataFrame(_to_arrow_table(TABLE_COLUMNS[name], rows))


def write_table(folder: Path, name: str, rows: Iterable[Sequence]) -> None:
    pq.write_table(
        _to_arrow_table(TABLE_COLUMNS[name], rows), folder / f"{name}.parquet"
    )


def lines(
    cells: Iterable[tuple],
    area: int = 1,
    series: str = "consumption",
    file: str = "a.csv",
) -> list[tuple]:
    """Build raw meter rows for one file from (time, value) pairs."""

    def to_text(cell) -> str | None:
        if cell is None:
            return None
        return cell.isoformat() if isinstance(cell, datetime) else str(cell)

    return [
        (area, series, file, n, to_text(t), to_text(v))
        for n, (t, v) in enumerate(cells, start=2)
    ]


def make_consecutive_rows(values: Iterable, **kwargs) -> list[tuple]:
    """Build raw meter rows with the given values in consecutive slots."""
    return lines([(slot(i), value) for i, value in enumerate(values)], **kwargs)


def make_raw_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    column_mapping = {"start_time": "time_text", "reading": "value_text"}
    return make_input_df(spark, "meter_readings", rows).withColumnsRenamed(
        column_mapping
    )


def collect_records(df: DataFrame, *order_by: str) -> list[dict]:
    """Collect rows as dictionaries, with timestamps as timezone-aware datetimes."""
    table = df.toArrow()
    return (
        table.sort_by([(name, "ascending") for name in order_by]) if order_by else table
    ).to_pylist()


def collect_column(df: DataFrame, column: str, *order_by: str) -> list:
    return [row[column] for row in collect_records(df, *order_by)]


def max_partition_rows(df: DataFrame) -> int:
    """Return the row count of the largest partition."""
    partition_ids = collect_column(df.withColumn("task", spark_partition_id()), "task")
    return max(Counter(partition_ids).values(), default=0)
