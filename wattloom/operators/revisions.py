"""Version history (SCD Type 2) of revised readings."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, equal_null, isnotnull, isnull, struct

from wattloom.conventions import AREA_SERIES, MESSAGE_ORDER
from wattloom.functions.measures import alias_columns
from wattloom.operators.layout import SeriesLayout
from wattloom.operators.readings import messages_to_readings
from wattloom.operators.series import apply_per_series


def build_version_history(updates: DataFrame) -> DataFrame:
    """Return one row per version of each interval's value, with its validity period.

    A message that repeats the previous value does not create a new version.
    """

    def build_versions(messages: DataFrame, layout: SeriesLayout) -> DataFrame:
        # Wrap the value in a struct so that the previous-row lookup does not skip nulls.
        wrapped = messages.withColumn("state", struct("value"))
        lagged = layout.with_neighbours(wrapped, before=["state"])
        changes = lagged.filter(~equal_null("state", "previous_state"))
        versions = layout.with_neighbours(
            layout.with_position(changes), after=["published_at"]
        )
        return versions.select(
            *AREA_SERIES,
            *alias_columns(
                start_utc=col("ts_utc"), version_no=col("position").cast("int")
            ),
            "value",
            "update_id",
            *alias_columns(
                valid_from=col("published_at"),
                valid_to=col("next_published_at"),
                is_current=isnull("next_published_at"),
            ),
        )

    return apply_per_series(
        messages_to_readings(updates),
        [*AREA_SERIES, "ts_utc"],
        build_versions,
        prepare=lambda messages, keys: messages.distinct(),
        order=MESSAGE_ORDER,
    )


def as_of(versions: DataFrame, timestamp: datetime) -> DataFrame:
    """Filter ``build_version_history`` output to the versions that were current at ``timestamp``."""
    is_expired = isnotnull("valid_to") & (col("valid_to") <= timestamp)
    return versions.filter((col("valid_from") <= timestamp) & ~is_expired)
