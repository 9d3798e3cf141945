"""Shared query inputs, each derived from the raw tables."""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wattloom.analytics import balance, market, overview
from wattloom.analytics.balance import SUPPLY_AND_DEMAND
from wattloom.concurrency import run_concurrently
from wattloom.conventions import SPILL_OVER_MONTHS, WIND
from wattloom.operators import prices
from wattloom.operators.cleaning import WITHOUT_FLAGS, CleaningRules, overlapping_slots
from wattloom.operators.distribution import repartition_small_scan
from wattloom.sources.tables import (
    read_area_zones,
    read_raw_meter_lines,
    read_raw_price_lines,
)

WITH_WIND = (*SUPPLY_AND_DEMAND, WIND)


def read_series_lines(
    spark: SparkSession, data_dir: str, series: Sequence[str]
) -> DataFrame:
    """Read the raw meter lines for the given series."""
    return read_raw_meter_lines(spark, data_dir).filter(col("series").isin(*series))


def paired_slots(
    spark: SparkSession,
    data_dir: str,
    series: Sequence[str] = SUPPLY_AND_DEMAND,
    rules: CleaningRules = WITHOUT_FLAGS,
) -> DataFrame:
    """Pivot the series into columns, keeping slots where an area has a clean value for all of them."""
    slots = overlapping_slots(
        read_series_lines(spark, data_dir, series), len(series), rules
    )
    return balance.pivot_series(slots, series)


def daily_totals(
    spark: SparkSession, data_dir: str, series: Sequence[str] = SUPPLY_AND_DEMAND
) -> DataFrame:
    """Count and sum the paired slots per area and local date."""
    return balance.daily_totals(read_raw_meter_lines(spark, data_dir), series)


def monthly_totals(
    spark: SparkSession, data_dir: str, series: Sequence[str] = SUPPLY_AND_DEMAND
) -> DataFrame:
    """Count and sum the paired slots per area and local month, and add self-sufficiency."""
    return balance.monthly_totals(daily_totals(spark, data_dir, series))


def rolling_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily and 7-day rolling means of consumption and production per area."""
    return overview.rolling_means(daily_totals(spark, data_dir))


def latest_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest price for each zone and timestamp."""
    return prices.latest_prices(
        repartition_small_scan(read_raw_price_lines(spark, data_dir))
    )


def daily_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean price per zone and local date."""
    return prices.daily_prices(latest_prices(spark, data_dir))


def monthly_prices(
    spark: SparkSession,
    data_dir: str,
    excluded_months: Collection[int] = SPILL_OVER_MONTHS,
) -> DataFrame:
    """Compute the mean price per zone and local month, omitting ``excluded_months``."""
    return prices.monthly_prices(
        latest_prices(spark, data_dir), excluded_months=excluded_months
    )


def monthly_overlay(
    spark: SparkSession,
    data_dir: str,
    excluded_months: Collection[int] = SPILL_OVER_MONTHS,
) -> DataFrame:
    """Join each area's monthly self-sufficiency to its zone's mean price."""
    monthly, with_prices = run_concurrently(
        spark,
        lambda: monthly_totals(spark, data_dir),
        lambda: market.make_price_overlay_transform(
            read_area_zones(spark, data_dir),
            monthly_prices(spark, data_dir, excluded_months),
        ),
    )
    return monthly.transform(with_prices)
