"""Streaming data quality monitors."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, isnull, when

from wattloom.conventions import AREA_SERIES
from wattloom.functions.cells import finite_or_null
from wattloom.functions.measures import alias_columns
from wattloom.operators.distribution import join_lookup
from wattloom.operators.profile import value_statistics
from wattloom.operators.quartiles import is_high_outlier, is_low_outlier
from wattloom.operators.readings import parse_readings
from wattloom.storage.keyed import build_key_filter
from wattloom.storage.workspace import materialize
from wattloom.streaming.live_table import LiveTable, get_spanned_blocks

_COUNTERS_SCHEMA = (
    "area_id bigint, series string, row_count bigint, null_time bigint, null_value bigint, "
    "non_positive bigint, value_min double, value_max double, value_mean double, "
    "value_std double, last_ts timestamp"
)
_ALERTS_SCHEMA = (
    "update_id bigint, area_id bigint, series string, start_utc timestamp, reading double, "
    "lower_fence double, upper_fence double, alert string, published_at timestamp"
)


class QualityCounters(LiveTable):
    """Running data quality metrics for a stream of raw meter lines. State is one row per series."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._counters = self._table("quality_counters", _COUNTERS_SCHEMA, AREA_SERIES)

    def _prepare(self, stream_df: DataFrame) -> DataFrame:
        by_series = parse_readings(stream_df).groupBy(*AREA_SERIES)
        return by_series.agg(
            *alias_columns(
                row_count=count("*"),
                null_time=count_if(isnull("ts_utc")),
                null_value=count_if(isnull("value")),
                non_positive=count_if(col("value") <= 0),
                last_ts=F.max("ts_utc"),
            ),
            *value_statistics(),
        )

    def _apply(self, batch_df: DataFrame) -> None:
        self._counters.upsert(batch_df)

    def read(self) -> DataFrame:
        return self._counters.read()


class OutlierAlerts(LiveTable):
    """One alert per feed message whose reading is non-positive or outside its series' fences.

    ``fences_df`` should be materialized; each batch uses only the fences for its own series.
    Redelivered messages are deduplicated against the stored alerts, however late they arrive.
    Spark's streaming deduplication would shuffle all copies of a message to one task.
    """

    def __init__(self, spark: SparkSession, folder: str, fences_df: DataFrame):
        super().__init__(spark, folder)
        self._fences = fences_df.select(*AREA_SERIES, "lower_fence", "upper_fence")
        self._alerts = self._table(
            "alerts", _ALERTS_SCHEMA, ["update_id"], time="published_at"
        )

    def _apply(self, batch_df: DataFrame) -> None:
        reading = finite_or_null(col("reading"))
        alert_type = (
            when(reading <= 0, "non_positive")
            .when(is_low_outlier(reading), "low")
            .when(is_high_outlier(reading), "high")
        )
        messages_df = materialize(batch_df.distinct())
        series_filter = build_key_filter(messages_df.select(*AREA_SERIES).distinct())
        fences_df = materialize(self._fences.transform(series_filter))
        joined_df = join_lookup(
            messages_df, fences_df, AREA_SERIES, spread_by=["update_id"]
        )
        alerts_df = joined_df.withColumn("alert", alert_type).filter(isnotnull("alert"))
        blocks = get_spanned_blocks(messages_df, "published_at", "published_at")
        existing_df = self._alerts.read(
            build_key_filter(alerts_df.select("update_id")), blocks
        )
        self._alerts.upsert(alerts_df.join(existing_df, "update_id", "left_anti"))

    def read(self) -> DataFrame:
        return self._alerts.read().drop("published_at")
