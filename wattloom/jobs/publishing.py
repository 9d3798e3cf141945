"""Publish the tables that back the five dashboard pages."""

import functools
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_distinct, lit

from wattloom.analytics import balance, forecast, market, overview, trends
from wattloom.concurrency import run_concurrently
from wattloom.functions.measures import alias_columns
from wattloom.storage.workspace import materialize, materialize_all, store_table


def publish_dashboard(
    paired_df: DataFrame,
    zones_df: DataFrame,
    monthly_prices_df: DataFrame,
    years: Sequence[int],
    output_dir: str,
) -> DataFrame:
    """Overwrite the ten datasets and return the row and area counts of each written table.

    The paired slots are computed once, so all pages show the same cleaned data.
    """
    hourly_df, monthly_prices_df = materialize_all(
        balance.hourly_totals(paired_df, by_date=True), monthly_prices_df
    )
    daily_df = materialize(
        hourly_df.groupBy("area_id", "local_date").agg(*balance.rollup_aggs(hourly_df))
    )
    daily_df = daily_df.repartition("area_id")
    monthly_df = balance.monthly_totals(daily_df)
    rolling_df = overview.rolling_means(daily_df)
    # Each query plan is built in the thread that writes it. The longest plans start first.
    datasets = [
        ("forecast", "forecast_14d", lambda: forecast.seasonal_forecast(rolling_df)),
        (
            "price",
            "price_overlay",
            lambda: market.make_price_overlay_transform(zones_df, monthly_prices_df)(
                monthly_df
            ),
        ),
        ("overview", "balance_kpis", lambda: overview.compute_kpis(daily_df)),
        ("overview", "weekday_weekend", lambda: overview.day_type_profile(daily_df)),
        ("overview", "rolling_supply_demand", lambda: rolling_df),
        ("patterns", "hourly_profile", lambda: overview.hour_of_day_profile(hourly_df)),
        (
            "patterns",
            "seasonal_profile",
            lambda: overview.calendar_month_profile(daily_df),
        ),
        ("patterns", "rolling_surplus", lambda: overview.rolling_balance(daily_df)),
        (
            "trends",
            "year_month_profile",
            lambda: trends.pivot_by_year(monthly_df, years),
        ),
        ("trends", "mom_self_sufficiency", lambda: trends.monthly_changes(monthly_df)),
    ]

    spark = paired_df.sparkSession
    # A placeholder row with a null area_id keeps empty datasets in the summary.
    placeholder_df = spark.range(1, numPartitions=1).select(
        lit(None).cast("long").alias("area_id")
    )

    def publish_dataset(
        page: str, name: str, build_df: Callable[[], DataFrame]
    ) -> DataFrame:
        stored_df = (
            store_table(build_df(), output_dir, name)
            .select("area_id")
            .union(placeholder_df)
        )
        return stored_df.withColumns({"dataset": lit(name), "page": lit(page)})

    published_dfs = run_concurrently(
        spark, *[functools.partial(publish_dataset, *d) for d in datasets]
    )
    return (
        functools.reduce(DataFrame.union, published_dfs)
        .groupBy("dataset", "page")
        .agg(
            *alias_columns(row_count=count("area_id"), areas=count_distinct("area_id"))
        )
    )
