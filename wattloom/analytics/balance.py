"""Paired consumption and production, and the totals that all dashboard metrics are derived from.

Totals contain ``slots`` and one ``total_<series>`` sum per series. Unlike means and ratios, they
are additive, so they roll up exactly from days to any longer period.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    greatest,
    isnotnull,
    lit,
    row_number,
    when,
    year,
)

from wattloom.conventions import CONSUMPTION, METER_STEP, PRODUCTION, SLOT_HOURS
from wattloom.functions.clock import local_date, local_hour, wall_clock, year_and_month
from wattloom.functions.measures import (
    EPSILON,
    rounded_sort_key,
    alias_columns,
    percent,
)
from wattloom.operators.cleaning import overlapping_span_days
from wattloom.operators.distribution import join_lookup
from wattloom.operators.readings import latest_readings
from wattloom.operators.runs import find_consecutive_runs
from wattloom.operators.series import Prepare

SUPPLY_AND_DEMAND = (CONSUMPTION, PRODUCTION)


def value_of(series: str) -> Column:
    """Return an aggregate for the series' value at one timestamp, aliased to the series name."""
    return F.max(when(col("series") == series, col("value"))).alias(series)


def pivot_series(
    slots: DataFrame, series: Sequence[str] = SUPPLY_AND_DEMAND
) -> DataFrame:
    """Pivot series into columns, with one row per area and timestamp at which all have a value.

    Series are matched on UTC time, since local timestamps repeat when DST ends. If the input has
    an ``is_outlier`` column, each series' flag is included as ``<series>_is_outlier``.
    """
    agg_exprs = [value_of(name) for name in series]
    if "is_outlier" in slots.columns:
        agg_exprs += [
            bool_or((col("series") == name) & col("is_outlier")).alias(
                f"{name}_is_outlier"
            )
            for name in series
        ]
    group_keys = [
        column
        for column in ("area_id", "time_block", "ts_utc")
        if column in slots.columns
    ]
    return slots.groupBy(group_keys).agg(*agg_exprs).dropna(subset=list(series))


def pair_by_local_time(df: DataFrame, owner: str) -> DataFrame:
    """Pair consumption and production in exported rows, which have no UTC timestamp.

    Local timestamps that repeat when DST ends are paired by ``written_order``.
    """
    timestamp_window = Window.partitionBy(owner, "ts_local", "series").orderBy(
        "written_order"
    )
    return (
        df.repartition(owner, "ts_local")
        .withColumn("occurrence", row_number().over(timestamp_window))
        .groupBy(owner, "ts_local", "occurrence")
        .agg(*map(value_of, SUPPLY_AND_DEMAND))
        .dropna(subset=list(SUPPLY_AND_DEMAND))
    )


def surplus() -> Column:
    """Return production minus consumption for a paired slot."""
    return col(PRODUCTION) - col(CONSUMPTION)


def interval_balance(paired: DataFrame) -> DataFrame:
    """Return each paired slot with its local time and surplus (negative for a deficit)."""
    return paired.select(
        "area_id",
        "ts_utc",
        wall_clock("ts_utc").alias("ts_local"),
        *SUPPLY_AND_DEMAND,
        surplus().alias("surplus"),
        (col("consumption_is_outlier") | col("production_is_outlier")).alias(
            "has_outlier"
        ),
    )


def slot_total_aggs(series: Sequence[str] = SUPPLY_AND_DEMAND) -> list[Column]:
    """Return the aggregate expressions that compute totals from paired slots."""
    return [
        count("*").alias("slots"),
        *[F.sum(name).alias(f"total_{name}") for name in series],
    ]


def rollup_aggs(totals: DataFrame) -> list[Column]:
    """Return the aggregate expressions that roll totals up to a coarser grain."""
    additive_columns = [
        name for name in totals.columns if name == "slots" or name.startswith("total_")
    ]
    return [F.sum(name).alias(name) for name in additive_columns]


def mean_rate(series: str) -> Column:
    """Return the series' mean rate in MWh/h, computed from totals."""
    return col(f"total_{series}") / col("slots")


def share_of_demand(series: str) -> Column:
    """Return the series' total as a percentage of total consumption."""
    return percent(col(f"total_{series}"), col(f"total_{CONSUMPTION}"))


def self_sufficiency() -> Column:
    """Return total production as a percentage of total consumption, not capped at 100."""
    return share_of_demand(PRODUCTION)


def daily_totals(
    df: DataFrame,
    series: Sequence[str] = SUPPLY_AND_DEMAND,
    prepare: Prepare = latest_readings,
) -> DataFrame:
    """Clean the series and sum their paired slots per area and local date.

    Equivalent to summing the output of ``pivot_series``, without generating or matching slots. An
    area of typical size is shuffled once, and downstream metrics reuse that partitioning.
    """

    def sum_for_series(name: str, column: str) -> Column:
        return F.sum(when(col("series") == name, col(column)))

    span_days = overlapping_span_days(
        df.filter(col("series").isin(*series)), prepare=prepare
    )
    totals = {f"total_{name}": sum_for_series(name, "total") for name in series}
    grouped_by_day = span_days.groupBy("area_id", "local_date")
    return grouped_by_day.agg(
        *alias_columns(slots=sum_for_series(series[0], "slots"), **totals)
    ).dropna()


def monthly_totals(daily: DataFrame) -> DataFrame:
    """Totals and ``self_sufficiency_pct`` per area and local month."""
    monthly = daily.groupBy("area_id", *year_and_month("local_date")).agg(
        *rollup_aggs(daily)
    )
    return monthly.withColumn("self_sufficiency_pct", self_sufficiency())


def hourly_totals(paired: DataFrame, by_date: bool = False) -> DataFrame:
    """Return totals per area and local hour of day, either per date or across all dates."""
    date_keys = alias_columns(local_date=local_date("ts_utc")) if by_date else []
    return paired.groupBy(
        "area_id", *date_keys, local_hour("ts_utc").alias("hour")
    ).agg(*slot_total_aggs())


def find_deficit_runs(paired: DataFrame) -> DataFrame:
    """Find runs of consecutive slots in which an area's consumption exceeded its production."""
    deficits = paired.withColumn("shortfall", -surplus()).filter(
        col("shortfall") > EPSILON
    )
    runs = find_consecutive_runs(
        deficits, ["area_id"], METER_STEP, ["shortfall"], maxima=["shortfall"]
    )
    return runs.select(
        "area_id",
        "first_slot",
        "last_slot",
        "slots",
        (SLOT_HOURS * col("sum_shortfall")).alias("deficit_mwh"),
        col("max_shortfall").alias("peak_deficit"),
    )


def find_demand_peaks(paired: DataFrame, top_n: int = 10) -> DataFrame:
    """Find the ``top_n`` slots by demand per area and year, with the share covered by production.

    Spark applies the top-N limit within each task before the shuffle.
    """
    demand_window = Window.partitionBy("area_id", "year").orderBy(
        rounded_sort_key(CONSUMPTION).desc(), "ts_utc"
    )
    return (
        paired.withColumn("year", year(local_date("ts_utc")))
        .withColumn("peak_rank", row_number().over(demand_window))
        .filter(col("peak_rank") <= top_n)
        .select(
            "area_id",
            "year",
            "peak_rank",
            "ts_utc",
            *SUPPLY_AND_DEMAND,
            percent(col(PRODUCTION), col(CONSUMPTION)).alias("cover_pct"),
            col("consumption_is_outlier").alias("is_outlier"),
        )
    )


def zone_balance(paired: DataFrame, zones: DataFrame) -> DataFrame:
    """Return the daily deficit of each price zone, before and after netting across its areas."""
    slots_with_zone = join_lookup(
        paired, zones.dropna(), ["area_id"], spread_by=["ts_utc"], how="inner"
    )
    day_keys = ["zone_id", "local_date"]
    # Grouping sets yield per-timestamp rows for netting and per-area rows for counting in one pass.
    subtotals = (
        slots_with_zone.withColumn("local_date", local_date("ts_utc"))
        .groupingSets(
            [[*day_keys, "ts_utc"], [*day_keys, "area_id"]],
            *day_keys,
            "ts_utc",
            "area_id",
        )
        .agg(
            *[F.sum(name).alias(name) for name in SUPPLY_AND_DEMAND],
            F.sum(greatest(-surplus(), lit(0))).alias("gross_deficit"),
        )
    )

    def sum_energy(rate: Column) -> Column:
        return SLOT_HOURS * F.sum(when(isnotnull("ts_utc"), rate))

    return subtotals.groupBy(day_keys).agg(
        *alias_columns(
            areas=count("area_id"),
            consumption_mwh=sum_energy(col(CONSUMPTION)),
            production_mwh=sum_energy(col(PRODUCTION)),
            self_sufficiency_pct=percent(
                sum_energy(col(PRODUCTION)), sum_energy(col(CONSUMPTION))
            ),
            gross_deficit_mwh=sum_energy(col("gross_deficit")),
            net_deficit_mwh=sum_energy(greatest(-surplus(), lit(0))),
        )
    )
