"""Estimate expected demand to detect anomalous readings that fall within the IQR bounds.

Log demand is modelled as a daily level, plus an hour effect, plus an hourly weekday/weekend
correction. Each area's dates alternate between two folds. The folds are fitted separately and each
date is predicted out of fold, so a reading cannot leak into its own prediction.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    coalesce,
    col,
    dense_rank,
    exp,
    get,
    lit,
    log,
    median,
    shiftright,
    size,
    sort_array,
    when,
)

from wattloom.analytics.overview import is_weekend
from wattloom.functions.clock import local_date, local_hour
from wattloom.functions.measures import alias_columns
from wattloom.operators.readings import drop_incomplete
from wattloom.storage.workspace import materialize

MIN_DATES = 14

_CELL_KEYS = ["area_id", "local_date", "hour"]
_TREND_RADIUS_DATES = 6
# Odd offsets always fall in the other fold.
_NEIGHBOUR_DATES = (-3, -1, 1, 3)


def _hourly_cells(readings: DataFrame) -> DataFrame:
    """Aggregate log demand by area, date and hour. The date range bounds each area partition."""
    y, n = log("value"), F.count("*")
    trimmed_mean = when(n > 2, (F.sum(y) - F.min(y) - F.max(y)) / (n - 2)).otherwise(
        avg(y)
    )
    area_window = Window.partitionBy("area_id")
    return (
        readings.groupBy(_CELL_KEYS)
        .agg(trimmed_mean.alias("log_demand"))
        .withColumn("date_no", dense_rank().over(area_window.orderBy("local_date")))
        .withColumns(
            {"fold": col("date_no") % 2, "dates": F.max("date_no").over(area_window)}
        )
        .filter(col("dates") >= MIN_DATES)
    )


def _fit_effect(cells: DataFrame, *grouping: Column | str) -> DataFrame:
    """Subtract each fold's group median from ``residual`` and add it to the other fold's ``shape``.

    Medians of small groups are shrunk towards zero.
    """
    group_window = Window.partitionBy("area_id", *grouping)

    def fold_effect(fold: int) -> Column:
        residual = when(col("fold") == fold, col("residual"))
        n = F.count(residual).over(group_window)
        return coalesce(median(residual).over(group_window) * n / (n + 0.5), lit(0.0))

    return cells.withColumn(
        "effects", array(fold_effect(0), fold_effect(1))
    ).withColumns(
        {
            "residual": col("residual") - get("effects", "fold"),
            "shape": col("shape") + get("effects", 1 - col("fold")),
        }
    )


def _estimate_demand_by_cell(readings: DataFrame) -> DataFrame:
    area_window = Window.partitionBy("area_id").orderBy("date_no")
    date_window = Window.partitionBy("area_id", "date_no")
    trend_window = (
        Window.partitionBy("area_id", "fold")
        .orderBy("date_no")
        .rangeBetween(-_TREND_RADIUS_DATES, _TREND_RADIUS_DATES)
    )
    cells = (
        _hourly_cells(readings)
        .withColumn("trend", avg("log_demand").over(trend_window))
        .withColumns({"residual": col("log_demand") - col("trend"), "shape": lit(0.0)})
        .transform(_fit_effect, "hour")
        .transform(_fit_effect, "hour", is_weekend("local_date"))
        .withColumn("level", col("trend") + median("residual").over(date_window))
    )
    neighbours = [
        F.max("level").over(area_window.rangeBetween(n, n)) for n in _NEIGHBOUR_DATES
    ]
    count = size("levels")
    lower, upper = (get("levels", shiftright(n, 1)) for n in (count - 1, count))
    median_level = (lower + upper) / 2
    return cells.withColumn(
        "levels", sort_array(array_compact(array(neighbours)))
    ).select(*_CELL_KEYS, exp(median_level + col("shape")).alias("expected_value"))


def detect_demand_anomalies(readings: DataFrame, tolerance: float = 0.5) -> DataFrame:
    """Flag anomalies among one series' positive readings, in areas that have them on enough dates.

    ``is_anomaly`` is true when the relative deviation from ``expected_value`` exceeds
    ``tolerance``.
    """
    value = col("value")
    expected = col("expected_value")
    time_cols = alias_columns(
        local_date=local_date("ts_utc"), hour=local_hour("ts_utc")
    )
    positive_readings = materialize(
        drop_incomplete(readings)
        .filter(value > 0)
        .select("area_id", "ts_utc", value, *time_cols)
    )
    is_anomaly = F.abs(value - expected) > tolerance * expected
    return positive_readings.join(
        _estimate_demand_by_cell(positive_readings), _CELL_KEYS
    ).select("area_id", "ts_utc", value, expected, is_anomaly.alias("is_anomaly"))
