"""Price cleaning. Revisions are resolved and nothing else is changed.

Zero and negative prices are valid signals of oversupply, and missing hours are not imputed.
"""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, make_date, when

from wattloom.conventions import PRICE_ZONE, SPILL_OVER_MONTHS
from wattloom.functions.clock import local_date, local_midnight, year_and_month
from wattloom.operators.readings import drop_null_timestamps, latest_readings


def latest_prices(raw_df: DataFrame, keys: Sequence[str] = PRICE_ZONE) -> DataFrame:
    """Return the latest price per timestamp as ``value``, or null if that record has no price."""
    return drop_null_timestamps(latest_readings(raw_df, keys))


def _is_among(months: Collection[int]) -> Column:
    return (col("year") * 100 + col("month")).isin(list(months))


def exclude_months(df: DataFrame, months: Collection[int]) -> DataFrame:
    """Drop rows whose ``year`` and ``month`` are in ``months``, given as YYYYMM (e.g. 202608)."""
    return df.filter(~_is_among(months))


def monthly_prices(
    prices: DataFrame,
    keys: Sequence[str] = PRICE_ZONE,
    excluded_months: Collection[int] = SPILL_OVER_MONTHS,
) -> DataFrame:
    """Compute the count and unweighted mean of the latest prices per local month."""
    monthly_df = prices.groupBy(*keys, *year_and_month(local_date("ts_utc"))).agg(
        count("value").alias("priced_hours"), avg("value").alias("avg_price_eur_mwh")
    )
    return exclude_months(monthly_df, excluded_months)


def prices_without_spill_over(
    prices: DataFrame,
    keys: Sequence[str] = PRICE_ZONE,
    unpriced_months: Collection[int] = (),
) -> DataFrame:
    """Compute monthly mean prices, set to null for ``unpriced_months`` and spill-over months.

    A download that ends at midnight UTC extends a few hours into the next local month. Any month
    containing only those hours is flagged as ``is_spill_over``.
    """
    monthly_df = prices.groupBy(*keys, *year_and_month(local_date("ts_utc"))).agg(
        F.max("ts_utc").alias("last_ts"), avg("value").alias("mean")
    )
    is_spill_over = col("last_ts") < local_midnight(
        make_date("year", "month", lit(1)), "UTC"
    )
    price = when(~is_spill_over & ~_is_among(unpriced_months), col("mean"))
    return monthly_df.select(
        *keys,
        "year",
        "month",
        is_spill_over.alias("is_spill_over"),
        price.alias("avg_price_eur_mwh")
    )


def daily_prices(prices: DataFrame, keys: Sequence[str] = PRICE_ZONE) -> DataFrame:
    """Compute the mean ``price`` for each local date with at least one non-null price."""
    non_null_prices = prices.dropna(subset=["value"])
    return non_null_prices.groupBy(*keys, local_date("ts_utc").alias("local_date")).agg(
        avg("value").alias("price")
    )
