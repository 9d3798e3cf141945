"""Meter tables that are updated incrementally as late and revised readings arrive."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, equal_null, isnull, lit, struct, when

from wattloom.analytics.balance import daily_totals, monthly_totals
from wattloom.analytics.trends import AREA_MONTH, SUFFICIENCY
from wattloom.conventions import AREA_SERIES, MESSAGE_ORDER
from wattloom.functions.measures import EPSILON
from wattloom.operators.cleaning import clean_slots, with_calendar
from wattloom.operators.distribution import (
    Lookup,
    fixed_task_count,
    task_count_for_rows,
)
from wattloom.operators.readings import (
    drop_null_timestamps,
    get_latest_messages,
    latest_readings,
    messages_to_readings,
)
from wattloom.operators.series import as_they_are, prepare_series
from wattloom.storage.keyed import KeyedTable, RowFilter, build_key_filter
from wattloom.storage.workspace import materialize

_SLOT_KEYS = [*AREA_SERIES, "ts_utc"]
_READINGS_SCHEMA = (
    "area_id bigint, series string, ts_utc timestamp, value double, update_id bigint, "
    "published_at timestamp, action string"
)
_CLEAN_SCHEMA = (
    "area_id bigint, series string, ts_utc timestamp, value double, is_outlier boolean"
)
_MONTHLY_SCHEMA = (
    f"area_id bigint, year int, month int, slots bigint, {SUFFICIENCY} double"
)


def _monthly_balance(readings: DataFrame) -> DataFrame:
    return monthly_totals(daily_totals(readings, prepare=as_they_are))


def _scope_for_keys(keys_df: DataFrame) -> RowFilter:
    """Build a skew-tolerant filter that selects all rows of the given areas or series."""
    lookup = Lookup(keys_df, keys_df.columns)
    return lambda df: lookup.join(df, spread_by=["ts_utc"], how="inner")


def _with_hash_join_hint(slots: DataFrame, row_count: int) -> DataFrame:
    """Mark ``slots`` as the build side of a shuffle hash join, to avoid sorting the other side.

    A hash table cannot spill, so partitions are sized from ``row_count``, an upper bound on the
    number of slots. For small inputs, Spark chooses the join strategy.
    """
    if task_count_for_rows(slots.sparkSession, row_count) <= 1:
        return slots
    num_partitions = fixed_task_count(slots.sparkSession, row_count)
    return slots.repartition(num_partitions, *_SLOT_KEYS).hint("shuffle_hash")


def _select_with_prefix(
    df: DataFrame, keys: Sequence[str], prefix: str, **columns: str
) -> DataFrame:
    """Select the join keys and the given columns, aliasing each column to ``<prefix>_<keyword>``."""
    return df.select(
        *keys, *[col(c).alias(f"{prefix}_{name}") for name, c in columns.items()]
    )


class Warehouse:
    """Three tables in one folder: the latest readings, the clean series and the monthly balance.

    Build each table once. Then pass every batch of feed messages to ``merge_updates``, and the
    same batch to ``refresh_clean`` and ``restate_monthly``. Each of these steps is a single,
    idempotent commit, so an interrupted run can safely be retried.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.readings = KeyedTable(
            spark, f"{folder}/latest_readings", _READINGS_SCHEMA, _SLOT_KEYS
        )
        self.clean = KeyedTable(
            spark, f"{folder}/clean_slots", _CLEAN_SCHEMA, _SLOT_KEYS
        )
        self.monthly = KeyedTable(
            spark, f"{folder}/monthly_balance", _MONTHLY_SCHEMA, AREA_MONTH
        )

    def build_readings(self, raw: DataFrame) -> None:
        """Store the latest downloaded reading for each slot, dropping unparseable timestamps."""
        latest = drop_null_timestamps(prepare_series(raw, AREA_SERIES, latest_readings))
        null_metadata = {"update_id": lit(None), "published_at": lit(None)}
        self.readings.replace(
            latest.withColumns(null_metadata | {"action": lit("untouched")})
        )

    def build_clean(self) -> None:
        self.clean.replace(clean_slots(self.readings.read(), prepare=as_they_are))

    def build_monthly(self) -> None:
        self.monthly.replace(_monthly_balance(self.readings.read()))

    def clean_series(self) -> DataFrame:
        """Return the stored clean series with local calendar columns."""
        return with_calendar(self.clean.read())

    def merge_updates(self, updates: DataFrame) -> None:
        """Upsert feed messages into the latest readings, writing only the affected rows.

        A message supersedes any downloaded reading and any older message. ``action`` records the
        effect of the last applied message: ``inserted``, ``confirmed`` or ``changed``.
        """
        messages = materialize(get_latest_messages(updates))
        message_keys = _with_hash_join_hint(
            messages.select(_SLOT_KEYS), messages.count()
        )
        existing = self.readings.read(build_key_filter(message_keys)).select(
            *_SLOT_KEYS,
            struct(*MESSAGE_ORDER).alias("held_rank"),
            col("value").alias("held_value"),
        )
        is_new = isnull("held_rank")
        action = (
            when(is_new, "inserted")
            .when(equal_null("value", "held_value"), "confirmed")
            .otherwise("changed")
        )
        should_upsert = is_new | (struct(*MESSAGE_ORDER) > col("held_rank"))
        upserts = messages.join(existing, _SLOT_KEYS, "left").filter(should_upsert)
        self.readings.upsert(upserts.withColumn("action", action))

    def compact(self) -> None:
        """Rewrite the three tables with their accumulated changes applied. Run periodically."""
        for table in (self.readings, self.clean, self.monthly):
            table.compact()

    def refresh_clean(self, updates: DataFrame) -> DataFrame:
        """Recompute the clean series affected by the merged ``updates``; return the changed slots.

        A single message can change a series' outlier bounds or shift its whole time grid, so a
        series is the smallest unit that can be recomputed.
        """
        affected_series = materialize(
            messages_to_readings(updates).select(*AREA_SERIES).distinct()
        )
        series_filter = _scope_for_keys(affected_series)
        get_current_values = partial(self.readings.current, columns=["value"])
        cleaned = clean_slots(
            self.readings.history(series_filter), prepare=get_current_values
        )
        old = _select_with_prefix(
            self.clean.read(series_filter),
            _SLOT_KEYS,
            "old",
            value="value",
            is_outlier="is_outlier",
        )
        old = _with_hash_join_hint(old, self.clean.history(series_filter).count())
        new = _select_with_prefix(
            cleaned, _SLOT_KEYS, "new", value="value", is_outlier="is_outlier"
        )
        same_flag = equal_null("old_is_outlier", "new_is_outlier")
        differences = materialize(
            old.join(new, _SLOT_KEYS, "full").filter(
                ~same_flag | ~equal_null("old_value", "new_value")
            )
        )

        is_deleted = isnull("new_is_outlier")
        new_columns = {"value": col("new_value"), "is_outlier": col("new_is_outlier")}
        self.clean.upsert(differences.withColumns(new_columns), delete_where=is_deleted)

        # Every difference is stored, but those within floating-point tolerance are not reported.
        within_tolerance = same_flag & (
            F.abs(col("new_value") - col("old_value")) <= EPSILON
        )
        change_type = when(isnull("old_is_outlier"), "inserted").when(
            is_deleted, "deleted"
        )
        return differences.filter(~within_tolerance.eqNullSafe(True)).select(
            *_SLOT_KEYS,
            change_type.otherwise("updated").alias("change_type"),
            "old_value",
            "new_value",
            "old_is_outlier",
            "new_is_outlier",
        )

    def restate_monthly(self, updates: DataFrame) -> DataFrame:
        """Restate the monthly balance for the areas affected by the merged ``updates``.

        Returns every month of every area with its old and new values and its ``status``.
        """
        month_keys = list(AREA_MONTH)
        affected_areas = materialize(
            messages_to_readings(updates).select("area_id").distinct()
        )
        readings = materialize(self.readings.read(_scope_for_keys(affected_areas)))
        existing = self.monthly.read()
        unaffected = existing.join(affected_areas, "area_id", "left_anti")
        current = (
            _monthly_balance(readings).select(existing.columns).unionByName(unaffected)
        )

        old = _select_with_prefix(
            existing, month_keys, "old", slots="slots", pct=SUFFICIENCY
        )
        new = _select_with_prefix(
            current, month_keys, "new", slots="slots", pct=SUFFICIENCY
        )
        status = (
            when(isnull("old_slots"), "added")
            .when(isnull("new_slots"), "removed")
            .when(col("old_slots") != col("new_slots"), "restated")
            .when(F.abs(col("new_pct") - col("old_pct")) > EPSILON, "restated")
            .otherwise("same")
        )
        comparison = materialize(
            old.join(new, month_keys, "full")
            .select(
                *month_keys,
                "old_slots",
                "new_slots",
                "old_pct",
                "new_pct",
                status.alias("status"),
            )
            .fillna({"old_slots": 0, "new_slots": 0})
        )

        changed = comparison.filter(col("status") != "same")
        self.monthly.upsert(
            changed.withColumnsRenamed({"new_slots": "slots", "new_pct": SUFFICIENCY}),
            delete_where=col("status") == "removed",
        )
        return comparison
