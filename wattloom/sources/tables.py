"""Read and write the Parquet input tables, each stored as ``<data_dir>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from wattloom.functions.frames import require_columns
from wattloom.storage.folders import Folder
from wattloom.storage.workspace import store_table

TABLE_COLUMNS = {
    "meter_readings": {
        "area_id": "bigint",
        "series": "string",
        "file_name": "string",
        "line_no": "bigint",
        "start_time": "string",
        "reading": "string",
    },
    "meter_files": {
        "area_id": "bigint",
        "series": "string",
        "file_name": "string",
        "pulled_at": "timestamp",
    },
    "meter_updates": {
        "update_id": "bigint",
        "area_id": "bigint",
        "series": "string",
        "start_utc": "timestamp",
        "reading": "double",
        "published_at": "timestamp",
    },
    "outlier_reviews": {
        "review_id": "bigint",
        "area_id": "bigint",
        "series": "string",
        "start_utc": "timestamp",
        "verdict": "string",
        "reviewed_at": "timestamp",
    },
    "price_readings": {
        "zone_id": "bigint",
        "file_name": "string",
        "line_no": "bigint",
        "start_hour": "string",
        "price": "string",
    },
    "grid_areas": {"area_id": "bigint", "zone_id": "bigint", "time_zone": "string"},
    "extract_lines": {
        "folder_id": "bigint",
        "file_name": "string",
        "line_no": "bigint",
        "line_text": "string",
    },
    "dataset_specs": {
        "series": "string",
        "file_pattern": "string",
        "field_sep": "string",
        "time_column": "string",
        "value_column": "string",
        "output_column": "string",
    },
}

_RAW_COLUMN_MAPPING = {
    "meter_readings": {"start_time": "time_text", "reading": "value_text"},
    "price_readings": {"start_hour": "time_text", "price": "value_text"},
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table and cast it to its declared schema. Raise if a column is missing."""
    if not Folder(spark, data_dir).exists(f"{name}.parquet"):
        raise FileNotFoundError(f"There is no table {name} in {data_dir}")
    column_types = TABLE_COLUMNS[name]
    df = spark.read.parquet(f"{data_dir}/{name}.parquet")
    require_columns(df, list(column_types), f"table {name}")
    return df.selectExpr(
        *[f"CAST({c} AS {dtype}) AS {c}" for c, dtype in column_types.items()]
    )


def read_raw_meter_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``meter_readings`` as raw rows, keyed by area and series."""
    lines_df = read_table(spark, data_dir, "meter_readings")
    return lines_df.withColumnsRenamed(_RAW_COLUMN_MAPPING["meter_readings"])


def read_raw_price_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``price_readings`` as raw rows, keyed by zone."""
    lines_df = read_table(spark, data_dir, "price_readings")
    return lines_df.withColumnsRenamed(_RAW_COLUMN_MAPPING["price_readings"])


def write_table(data_dir: str, name: str, rows: DataFrame) -> None:
    """Write rows as an input table, renaming raw columns to match the table's schema."""
    renames = {
        raw_column: column
        for column, raw_column in _RAW_COLUMN_MAPPING.get(name, {}).items()
    }
    output_df = rows.withColumnsRenamed(renames).select(*TABLE_COLUMNS[name])
    store_table(output_df, data_dir, f"{name}.parquet")


def read_area_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price zone of every registered area."""
    return read_table(spark, data_dir, "grid_areas").select("area_id", "zone_id")
