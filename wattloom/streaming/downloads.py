"""Live tables over raw lines and raw files, deduplicated to the last line in file order."""

from collections.abc import Collection, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from wattloom.conventions import (
    FILE_ORDER,
    FOLDER_SERIES,
    PRICE_ZONE,
    SPILL_OVER_MONTHS,
)
from wattloom.functions.clock import local_date, month_key
from wattloom.operators.prices import exclude_months, monthly_prices
from wattloom.operators.readings import drop_null_timestamps, parse_readings
from wattloom.sources.raw_files import RawFiles
from wattloom.sources.specs import DatasetSpec
from wattloom.storage.keyed import build_key_filter
from wattloom.streaming.live_table import DeduplicatedTable

_LINE_SCHEMA = "ts_utc timestamp, value double, file_name string, line_no bigint"
_MONTH_LENGTH_UPPER_BOUND = timedelta(days=32)


class IngestedFiles(DeduplicatedTable):
    """The latest value per timestamp from a ``scan_lines`` stream. Files must land atomically."""

    def __init__(self, spark: SparkSession, folder: str, specs: Sequence[DatasetSpec]):
        super().__init__(spark, folder)
        self._specs = specs
        schema = f"folder_id string, series string, {_LINE_SCHEMA}"
        self._winners = self._table(
            "latest_lines", schema, [*FOLDER_SERIES, "ts_utc"], order=FILE_ORDER
        )

    def _candidates(self, batch_df: DataFrame) -> DataFrame:
        return drop_null_timestamps(
            parse_readings(RawFiles(batch_df, self._specs).readings())
        )

    def read(self) -> DataFrame:
        return self._winners.read().withColumnRenamed("line_no", "row_no")


class MonthlyPrices(DeduplicatedTable):
    """The mean price per zone and local month, from a stream of raw price lines."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        excluded_months: Collection[int] = SPILL_OVER_MONTHS,
    ):
        super().__init__(spark, folder)
        self._excluded_months = excluded_months
        schema = f"zone_id bigint, {_LINE_SCHEMA}"
        self._winners = self._table(
            "latest_prices",
            schema,
            [*PRICE_ZONE, "ts_utc"],
            order=FILE_ORDER,
            time="ts_utc",
        )
        self._months = self._table(
            "monthly_prices",
            "zone_id bigint, year int, month int, priced_hours bigint, avg_price_eur_mwh double",
            [*PRICE_ZONE, "year", "month"],
        )

    def _candidates(self, batch_df: DataFrame) -> DataFrame:
        return drop_null_timestamps(parse_readings(batch_df))

    def _refresh(self, updated_keys_df: DataFrame) -> None:
        month = month_key(local_date("ts_utc"))
        months_df = updated_keys_df.select(*PRICE_ZONE, month.alias("month")).distinct()
        prices_df = self._winners_near(
            updated_keys_df,
            _MONTH_LENGTH_UPPER_BOUND,
            build_key_filter(months_df, month=month),
        )
        self._months.upsert(monthly_prices(prices_df, PRICE_ZONE, excluded_months=()))

    def read(self) -> DataFrame:
        return exclude_months(self._months.read(), self._excluded_months)
