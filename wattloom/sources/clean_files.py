"""Read and write the clean CSV datasets consumed by dashboard tools."""

import functools
from collections.abc import Sequence
from datetime import timedelta
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, monotonically_increasing_id, struct
from pyspark.sql.types import StructType

from wattloom.conventions import METER_STEP, PRICE
from wattloom.functions.clock import calendar_fields, wall_clock
from wattloom.functions.measures import alias_columns
from wattloom.operators.grid import expand_in_blocks, value_along_span
from wattloom.sources.specs import DatasetSpec

# The timestamp column of a clean meter file, and the columns that follow its value column.
_LOCAL_TIME_HEADER = "startTime_local"
_TRAILING_COLUMNS_SCHEMA = (
    "is_outlier boolean, year int, month int, month_name string, month_year string, "
    "month_year_sort int, day int, hour int"
)
_MONTHLY_PRICES_SCHEMA = "year int, month int, avg_price_eur_mwh double"

# Datasets split into part files only between time blocks of 32 years (1.1 million 15-minute slots).
_MAX_FILE_TIME_SPAN = timedelta(days=32 * 365.25)


class CleanFiles:
    """Reader and writer for CSV datasets at ``<root>/series=<series>/folder_id=<folder>/``.

    Each series and folder has one dataset, typically a single file. If there are several part
    files, each has a header, and reading them in name order yields the rows in time order.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._root = root

    def path(self, series: str) -> str:
        return f"{self._root}/series={quote(series, safe='')}"

    def _write(
        self,
        df: DataFrame,
        series: str,
        sort_columns: Sequence[str],
        columns: Sequence[Column | str],
    ) -> None:
        sorted_df = df.sortWithinPartitions("folder_id", *sort_columns).select(
            "folder_id", *columns
        )
        writer = sorted_df.write.mode("overwrite").option(
            "partitionOverwriteMode", "static"
        )
        writer.partitionBy("folder_id").csv(self.path(series), header=True)

    def _read(self, series: str, columns: str) -> DataFrame:
        schema = StructType.fromDDL(f"{columns}, folder_id string")
        return self._spark.read.csv(
            self.path(series), schema, header=True, enforceSchema=False
        )

    def write_meter_series(self, spans_df: DataFrame, spec: DatasetSpec) -> None:
        """Write one series' ``clean_spans``, using naive local timestamps so no tool converts them.

        Spans are expanded into slots within the write tasks.
        """
        local_ts = wall_clock("ts_utc")
        columns = [
            local_ts.cast("string").alias(_LOCAL_TIME_HEADER),
            value_along_span().alias(spec.output_column),
            (col("is_outlier") & (col("offset") == 0)).alias("is_outlier"),
            *alias_columns(**calendar_fields(local_ts)),
        ]
        slots_df = expand_in_blocks(
            spans_df,
            METER_STEP,
            _MAX_FILE_TIME_SPAN,
            lambda df: df.repartitionByRange("folder_id", "time_block"),
        )
        self._write(slots_df, spec.series, ["ts_utc"], columns)

    def read_meter_series(self, specs: Sequence[DatasetSpec]) -> DataFrame:
        """Read the given series. ``written_order`` disambiguates times that repeat when DST ends."""
        if not specs:
            raise ValueError("The dataset specs name no meter series to read")
        return functools.reduce(
            DataFrame.unionByName, map(self._read_meter_series, specs)
        )

    def _read_meter_series(self, spec: DatasetSpec) -> DataFrame:
        escaped_column = spec.output_column.replace("`", "``")
        schema_ddl = f"{_LOCAL_TIME_HEADER} timestamp_ntz, `{escaped_column}` double, {_TRAILING_COLUMNS_SCHEMA}"
        file_name = col("_metadata.file_name")
        written_order = alias_columns(
            name_length=length(file_name),
            part=file_name,
            split_start=col("_metadata.file_block_start"),
            row=monotonically_increasing_id(),
        )
        return self._read(spec.series, schema_ddl).select(
            "folder_id",
            lit(spec.series).alias("series"),
            col(_LOCAL_TIME_HEADER).alias("ts_local"),
            col(f"`{escaped_column}`").alias("value"),
            *StructType.fromDDL(_TRAILING_COLUMNS_SCHEMA).names,
            struct(written_order).alias("written_order"),
        )

    def write_monthly_prices(self, monthly_df: DataFrame) -> None:
        """Write one file per folder, with one row per month."""
        columns = StructType.fromDDL(_MONTHLY_PRICES_SCHEMA).names
        self._write(
            monthly_df.repartition("folder_id"), PRICE, ["year", "month"], columns
        )

    def read_monthly_prices(self) -> DataFrame:
        df = self._read(PRICE, _MONTHLY_PRICES_SCHEMA)
        return df.select("folder_id", *StructType.fromDDL(_MONTHLY_PRICES_SCHEMA).names)
