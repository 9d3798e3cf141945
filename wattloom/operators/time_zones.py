"""Calendar columns in each area's local time zone."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_contains, col, lit, split

from wattloom.conventions import LOCAL_ZONE
from wattloom.functions.clock import calendar_fields, wall_clock
from wattloom.operators.distribution import join_lookup


def _regional_zone_names(spark: SparkSession) -> list[str]:
    """Return the IANA time zone names of the form Region/City that Spark can resolve."""
    java = spark._jvm.java
    names = java.lang.String.join(" ", java.time.ZoneId.getAvailableZoneIds()).split()
    return sorted(
        name for name in names if "/" in name and not name.startswith("SystemV/")
    )


def with_area_calendar(
    df: DataFrame, areas: DataFrame, default_zone: str = LOCAL_ZONE
) -> DataFrame:
    """Add the local timestamp and calendar fields for ``ts_utc`` in the area's ``time_zone``.

    Areas that are unregistered or have an unrecognized time zone fall back to ``default_zone``.
    """
    valid_zones = split(lit(" ".join(_regional_zone_names(df.sparkSession))), " ")
    area_zones = areas.filter(array_contains(valid_zones, col("time_zone"))).select(
        "area_id", "time_zone"
    )
    return (
        join_lookup(df, area_zones, ["area_id"], spread_by=["ts_utc"])
        .fillna({"time_zone": default_zone})
        .withColumn("ts_local", wall_clock("ts_utc", col("time_zone")))
        .withColumns(
            {"local_date": col("ts_local").cast("date"), **calendar_fields("ts_local")}
        )
    )
