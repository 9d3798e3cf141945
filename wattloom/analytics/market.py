"""Import costs and the relationship between self-sufficiency and market prices.

``zones`` maps ``area_id`` to ``zone_id``. Zone joins are skewed, since one zone may contain a third
of all areas. Slots are therefore aggregated first, and the join either broadcasts the zone metrics
or salts the large zones.
"""

from collections.abc import Callable, Collection, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    covar_pop,
    date_sub,
    explode,
    flatten,
    greatest,
    inline,
    inline_outer,
    isnotnull,
    isnull,
    lit,
    min_by,
    percentile_approx,
    sequence,
    struct,
    try_divide,
    var_pop,
    when,
)

from wattloom.analytics.balance import self_sufficiency, share_of_demand, surplus
from wattloom.analytics.trends import (
    AREA_MONTH,
    SUFFICIENCY,
    previous_month_value,
    swing_rank,
)
from wattloom.conventions import (
    CONSUMPTION,
    PRICE_STEP,
    SLOT_HOURS,
    SPILL_OVER_MONTHS,
    WIND,
)
from wattloom.functions.clock import (
    floor_to,
    is_step_aligned,
    local_date,
    period_label,
    year_and_month,
)
from wattloom.functions.measures import (
    correlation,
    comovement_direction,
    rounded_sort_key,
    alias_columns,
    percent,
    relative_change,
    has_variance,
)
from wattloom.operators.distribution import Lookup
from wattloom.operators.prices import exclude_months
from wattloom.operators.runs import find_consecutive_runs
from wattloom.storage.workspace import materialize

MEAN_PRICE = "avg_price_eur_mwh"
WINTER_MONTHS = (1, 2)

_MIN_PAIRS_TO_CORRELATE = 3
_MIN_DAYS_TO_FIT = 10
# Predictors whose squared correlation exceeds this threshold are treated as collinear.
_COLLINEARITY_THRESHOLD = 0.9999


class _ZoneMetricsLookup:
    """Materialized metrics per zone and period, for joining to area-level rows.

    Each (zone, period) key matches at most one row per area, so area counts identify the hot keys.
    """

    def __init__(self, zones: DataFrame, metrics: DataFrame, period: Sequence[str]):
        self._zones = zones
        area_counts = zones.groupBy("zone_id").count()
        self._lookup = Lookup(
            materialize(metrics), ["zone_id", *period], demand=area_counts
        )

    def join(self, df: DataFrame, how: str = "left") -> DataFrame:
        return self._lookup.join(df.join(self._zones, "area_id", how), ["area_id"], how)


def join_zone_metrics(
    df: DataFrame,
    zones: DataFrame,
    metrics: DataFrame,
    period: Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Add each area's ``zone_id`` and that zone's ``metrics`` for the same period."""
    return _ZoneMetricsLookup(zones, metrics, period).join(df, how)


def price_changes(monthly_prices: DataFrame) -> DataFrame:
    """Return the month-over-month percentage change in each zone's mean price."""
    previous_price = previous_month_value(MEAN_PRICE, owner="zone_id")
    return monthly_prices.select(
        "zone_id",
        "year",
        "month",
        MEAN_PRICE,
        *alias_columns(
            previous_price=previous_price,
            change_pct=relative_change(col(MEAN_PRICE), previous_price),
        ),
    )


def price_quantiles(
    prices: DataFrame,
    excluded_months: Collection[int] = SPILL_OVER_MONTHS,
    accuracy: int = 1000,
) -> DataFrame:
    """Return monthly, yearly and overall quantiles of hourly prices, within 1/accuracy in rank."""
    valid_prices = prices.dropna().select(
        "zone_id", "value", *year_and_month(local_date("ts_utc"))
    )
    grains = [["zone_id", "year", "month"], ["zone_id", "year"], ["zone_id"]]
    grouped_by_period = exclude_months(valid_prices, excluded_months).groupingSets(
        grains, *grains[0]
    )
    quantiles = percentile_approx("value", [0.05, 0.5, 0.95], accuracy)
    metrics = {
        "n": count("*"),
        "price_min": F.min("value"),
        "p05": quantiles[0],
        "p50": quantiles[1],
        "p95": quantiles[2],
        "price_max": F.max("value"),
    }
    period = period_label("year", "month").alias("period")
    return grouped_by_period.agg(*alias_columns(**metrics)).select(
        "zone_id", period, *metrics
    )


def find_oversupply_runs(prices: DataFrame) -> DataFrame:
    """Find runs of consecutive whole hours in which a zone's price was zero or negative."""
    price = col("value")
    oversupply_hours = prices.filter(
        is_step_aligned("ts_utc", PRICE_STEP) & (price <= 0)
    ).withColumn("negative", (price < 0).cast("long"))
    runs = find_consecutive_runs(
        oversupply_hours,
        ["zone_id"],
        PRICE_STEP,
        ["value", "negative"],
        minima=["value"],
    )
    return runs.select(
        "zone_id",
        *alias_columns(
            first_hour=col("first_slot"),
            last_hour=col("last_slot"),
            spell_hours=col("slots"),
            negative_hours=col("sum_negative"),
            min_price=col("min_value"),
            avg_price=col("sum_value") / col("slots"),
        ),
    )


def make_price_overlay_transform(
    zones: DataFrame, monthly_prices: DataFrame
) -> Callable[[DataFrame], DataFrame]:
    """Return a transform that joins each area's monthly self-sufficiency to its zone's mean price.

    Prices are materialized eagerly, so computing them does not have to wait for the meter data.
    """
    price_lookup = _ZoneMetricsLookup(zones, monthly_prices, ["year", "month"])
    columns = [*AREA_MONTH, "zone_id", SUFFICIENCY, MEAN_PRICE]
    return lambda monthly: price_lookup.join(monthly).select(columns)


def analyze_price_dependency(overlay: DataFrame) -> DataFrame:
    """Compute monthly self-sufficiency and price changes, their comovement and the swing rank."""
    sufficiency = col(SUFFICIENCY)
    price = col(MEAN_PRICE)
    previous_sufficiency = previous_month_value(sufficiency)
    previous_price = previous_month_value(price)
    changes = overlay.select(
        *AREA_MONTH,
        sufficiency,
        price,
        *alias_columns(
            sufficiency_change_pct=relative_change(sufficiency, previous_sufficiency),
            price_change_pct=relative_change(price, previous_price),
            direction=comovement_direction(
                sufficiency - previous_sufficiency, price - previous_price
            ),
        ),
    )
    return changes.withColumn("swing_rank", swing_rank("sufficiency_change_pct"))


def yearly_price_correlations(
    monthly: DataFrame, zones: DataFrame, prices: DataFrame
) -> DataFrame:
    """Correlate self-sufficiency with price for each year, and for all other years combined.

    ``prices`` comes from ``prices_without_spill_over``. The collected arrays hold one entry per
    priced month.
    """

    def correlate_with_price(sufficiency: Column) -> Column:
        has_enough_pairs = count(MEAN_PRICE) >= _MIN_PAIRS_TO_CORRELATE
        return when(has_enough_pairs, correlation(sufficiency, MEAN_PRICE))

    has_price = isnotnull(MEAN_PRICE)
    observation = struct(col("year").alias("of_year"), SUFFICIENCY, MEAN_PRICE)
    yearly_metrics = {
        "months": count("*"),
        "priced_months": count(MEAN_PRICE),
        "spill_over_months": count_if("is_spill_over"),
        "correlation": correlate_with_price(when(has_price, col(SUFFICIENCY))),
    }
    yearly = (
        join_zone_metrics(
            monthly.dropna(subset=[SUFFICIENCY]), zones, prices, ["year", "month"]
        )
        .groupBy("area_id", "year")
        .agg(
            *alias_columns(
                **yearly_metrics, points=collect_list(when(has_price, observation))
            )
        )
        .withColumn(
            "points", collect_list("points").over(Window.partitionBy("area_id"))
        )
    )
    other_year_points = F.filter(
        flatten("points"), lambda entry: entry.of_year != col("year")
    )
    return (
        yearly.select(
            "area_id", "year", *yearly_metrics, inline_outer(other_year_points)
        )
        .groupBy("area_id", "year", *yearly_metrics)
        .agg(correlate_with_price(col(SUFFICIENCY)).alias("other_years_correlation"))
    )


def summarize_comovement(changes: DataFrame) -> DataFrame:
    """Summarize how often self-sufficiency and price moved inversely, per area and year."""
    month_counts = {
        f"{direction}_months": count_if(col("direction") == direction)
        for direction in ("inverse", "same", "flat")
    }
    return changes.groupBy("area_id", "year").agg(
        *alias_columns(
            **month_counts,
            unknown_months=count_if(isnull("direction")),
            inverse_pct=percent(month_counts["inverse_months"], count("direction")),
        )
    )


def find_extreme_months(overlay: DataFrame) -> DataFrame:
    """Find the months with the lowest self-sufficiency and highest price, per year and overall."""
    sufficiency_sort_key = struct(rounded_sort_key(SUFFICIENCY), "label")
    price_sort_key = when(
        isnotnull(MEAN_PRICE), struct(-rounded_sort_key(MEAN_PRICE), "label")
    )
    extremes = {
        "lowest_month": min_by("label", sufficiency_sort_key),
        "lowest_pct": min_by(SUFFICIENCY, sufficiency_sort_key),
        "dearest_month": min_by("label", price_sort_key),
        "highest_price": min_by(MEAN_PRICE, price_sort_key),
    }
    return (
        overlay.withColumn("label", col("year") * 100 + col("month"))
        .groupingSets([["area_id", "year"], ["area_id"]], "area_id", "year")
        .agg(*alias_columns(**extremes))
        .select(
            "area_id",
            period_label("year", lit(None)).alias("period"),
            *extremes,
            (col("lowest_month") == col("dearest_month")).alias("same_month"),
        )
    )


def _join_hourly_prices(
    slots: DataFrame, zones: DataFrame, prices: DataFrame, **rates: Column
) -> DataFrame:
    """Aggregate rates to energy per area, local month and UTC hour, then join the ``price``."""
    hour = floor_to("ts_utc", PRICE_STEP).alias("hour")
    hourly = slots.groupBy("area_id", *year_and_month(local_date("ts_utc")), hour).agg(
        count("*").alias("slots"),
        *[(SLOT_HOURS * F.sum(rate)).alias(name) for name, rate in rates.items()],
    )
    hourly_prices = prices.withColumnsRenamed({"ts_utc": "hour", "value": "price"})
    return join_zone_metrics(hourly, zones, hourly_prices, ["hour"])


def weighted_prices(
    demand_slots: DataFrame,
    zones: DataFrame,
    prices: DataFrame,
    excluded_months: Collection[int] = SPILL_OVER_MONTHS,
) -> DataFrame:
    """Return monthly cost with demand-weighted and simple mean prices, excluding unpriced slots."""
    value = col("value")
    price = col("price")
    slots = col("slots")
    hourly = _join_hourly_prices(
        demand_slots.filter(value.isNotNull()), zones, prices, demand=value
    )
    cost = F.sum(price * col("demand"))
    priced_slots = F.sum(when(price.isNotNull(), slots).otherwise(0))
    grouped_by_month = exclude_months(hourly, excluded_months).groupBy(*AREA_MONTH)
    return grouped_by_month.agg(
        *alias_columns(
            slots=F.sum(slots),
            priced_slots=priced_slots,
            cost_eur=cost,
            weighted_price=try_divide(
                cost, F.sum(when(price.isNotNull(), col("demand")))
            ),
            simple_price=try_divide(F.sum(price * slots), priced_slots),
        )
    )


def import_costs(
    paired: DataFrame,
    zones: DataFrame,
    prices: DataFrame,
    winter_months: Collection[int] = WINTER_MONTHS,
) -> DataFrame:
    """Return imported energy and its cost for winter and for the rest of each year.

    A surplus in one slot does not offset a deficit in another.
    """
    shortfall = greatest(-surplus(), lit(0))
    hourly = _join_hourly_prices(
        paired, zones, prices, demand=col(CONSUMPTION), imported=shortfall
    )
    price = col("price")
    imported = col("imported")
    season = when(col("month").isin(list(winter_months)), "winter").otherwise("rest")
    return hourly.groupBy("area_id", "year", season.alias("season")).agg(
        *alias_columns(
            demand_mwh=F.sum("demand"),
            import_mwh=F.sum(imported),
            priced_import_mwh=F.sum(when(price.isNotNull(), imported).otherwise(0)),
            import_cost_eur=F.sum(coalesce(imported * price, lit(0))),
        )
    )


def lead_correlations(
    daily: DataFrame, zones: DataFrame, daily_prices: DataFrame, max_lead_days: int = 14
) -> DataFrame:
    """Correlate daily self-sufficiency with the price 0 to ``max_lead_days`` days later."""
    leads = explode(sequence(lit(0), lit(max_lead_days)))
    # Collect each date's lead prices into a small array so area rows are joined once, not per lead.
    lead_prices = (
        daily_prices.withColumn("lead_days", leads)
        .groupBy("zone_id", date_sub("local_date", "lead_days").alias("local_date"))
        .agg(collect_list(struct("lead_days", "price")).alias("later_prices"))
    )
    observations = join_zone_metrics(
        daily, zones, lead_prices, ["local_date"], how="inner"
    ).select("area_id", self_sufficiency().alias("sufficiency"), inline("later_prices"))
    return (
        observations.groupBy("area_id", "lead_days")
        .agg(
            *alias_columns(
                days=count("*"), correlation=correlation("sufficiency", "price")
            )
        )
        .filter(col("days") >= _MIN_PAIRS_TO_CORRELATE)
    )


def price_regression(
    daily: DataFrame, zones: DataFrame, daily_prices: DataFrame
) -> DataFrame:
    """Fit a per-area OLS regression of daily price on self-sufficiency and wind share of demand.

    With two predictors the normal equations have a closed-form solution, so one aggregation fits
    all areas. The totals must include wind. The fit is null if the predictors are collinear or any
    variable has no variance.
    """
    observations = join_zone_metrics(
        daily, zones, daily_prices, ["local_date"], how="inner"
    ).select(
        "area_id",
        "price",
        *alias_columns(own=self_sufficiency(), wind=share_of_demand(WIND)),
    )
    var_sufficiency = var_pop("own")
    var_wind = var_pop("wind")
    cov_predictors = covar_pop("own", "wind")
    cov_sufficiency_price = covar_pop("own", "price")
    cov_wind_price = covar_pop("wind", "price")
    can_fit = (
        has_variance("own")
        & has_variance("wind")
        & has_variance("price")
        & (
            cov_predictors * cov_predictors
            <= _COLLINEARITY_THRESHOLD * var_sufficiency * var_wind
        )
    )
    determinant = when(
        can_fit, var_sufficiency * var_wind - cov_predictors * cov_predictors
    )
    sufficiency_coef = try_divide(
        cov_sufficiency_price * var_wind - cov_wind_price * cov_predictors, determinant
    )
    wind_coef = try_divide(
        cov_wind_price * var_sufficiency - cov_sufficiency_price * cov_predictors,
        determinant,
    )
    explained_variance = (
        sufficiency_coef * cov_sufficiency_price + wind_coef * cov_wind_price
    )
    fits = observations.groupBy("area_id").agg(
        *alias_columns(
            days=count("*"),
            intercept=avg("price")
            - sufficiency_coef * avg("own")
            - wind_coef * avg("wind"),
            sufficiency_coef=sufficiency_coef,
            wind_coef=wind_coef,
            r_squared=try_divide(explained_variance, var_pop("price")),
        )
    )
    return fits.filter(col("days") >= _MIN_DAYS_TO_FIT)
