"""Live tables over the feed of new and revised meter readings.

Each table keeps the latest message per interval and recomputes only the result rows that a
micro-batch could have affected.
"""

from abc import abstractmethod
from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    avg,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    date_add,
    date_sub,
    exists,
    explode,
    isnull,
    lit,
    sequence,
    struct,
    when,
)

from wattloom.analytics.balance import SUPPLY_AND_DEMAND, surplus, value_of
from wattloom.analytics.overview import WEEK_DAYS, trailing_week_window
from wattloom.concurrency import run_concurrently
from wattloom.conventions import AREA_SERIES, MESSAGE_ORDER, METER_STEP
from wattloom.functions.clock import (
    add_steps,
    floor_to,
    is_step_aligned,
    local_date,
    steps_between,
    time_block,
)
from wattloom.functions.measures import alias_columns
from wattloom.operators.grid import expand_spans, value_along_span
from wattloom.operators.layout import SeriesLayout, WholeSeries
from wattloom.operators.readings import messages_to_readings
from wattloom.operators.series import apply_per_series
from wattloom.storage.keyed import RowFilter, build_key_filter
from wattloom.storage.workspace import materialize
from wattloom.streaming.live_table import DeduplicatedTable, get_spanned_blocks

_SERIES_SCHEMA = "area_id bigint, series string"
_POINT_SCHEMA = f"{_SERIES_SCHEMA}, ts_utc timestamp, value double"
_INTERVAL_KEYS = (*AREA_SERIES, "ts_utc")
_SERIES_DAY_KEYS = (*AREA_SERIES, "local_date")
_SERIES_BLOCK_KEYS = [*AREA_SERIES, "block"]
_DAY = timedelta(days=1)


def _positive_or_null(value: Column) -> Column:
    return when(value > 0, value)


class LatestReadings(DeduplicatedTable):
    """The latest reading for each series and interval."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = f"{_POINT_SCHEMA}, update_id bigint, published_at timestamp"
        self._winners = self._table(
            "latest_messages",
            schema,
            _INTERVAL_KEYS,
            order=MESSAGE_ORDER,
            time="ts_utc",
        )

    def _candidates(self, batch_df: DataFrame) -> DataFrame:
        return messages_to_readings(batch_df)

    def read(self) -> DataFrame:
        return self._winners.read().withColumnRenamed("ts_utc", "start_utc")


class BalancePairs(LatestReadings):
    """The surplus for each interval whose latest production and consumption are both positive."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = (
            "area_id bigint, start_utc timestamp, consumption double, production double, "
            "surplus double, settled_at timestamp"
        )
        self._pairs = self._table("balance_pairs", schema, ["area_id", "start_utc"])

    def _candidates(self, batch_df: DataFrame) -> DataFrame:
        return messages_to_readings(batch_df).filter(
            col("series").isin(*SUPPLY_AND_DEMAND)
        )

    def _refresh(self, updated_keys_df: DataFrame) -> None:
        pairs_df = (
            self._winners_near(
                updated_keys_df,
                timedelta(0),
                build_key_filter(updated_keys_df.drop("series")),
            )
            .withColumn("value", _positive_or_null(col("value")))
            .groupBy("area_id", col("ts_utc").alias("start_utc"))
            .agg(
                *map(value_of, SUPPLY_AND_DEMAND),
                F.max("published_at").alias("settled_at"),
            )
        )
        self._pairs.upsert(
            pairs_df.withColumn("surplus", surplus()), delete_where=isnull("surplus")
        )

    def read(self) -> DataFrame:
        return self._pairs.read()


class RollingWeek(LatestReadings):
    """Daily and 7-day rolling means of every series' positive readings."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = (
            f"{_SERIES_SCHEMA}, local_date date, readings bigint, daily_mean double, mean_7d double, "
            "days_in_window int"
        )
        self._means = self._table("rolling_week", schema, _SERIES_DAY_KEYS)

    def _refresh(self, updated_keys_df: DataFrame) -> None:
        date = local_date("ts_utc")
        margin_days = WEEK_DAYS - 1
        updated_days_df = updated_keys_df.select(
            *AREA_SERIES, date.alias("local_date")
        ).distinct()

        def expand_dates(lookback_days: int) -> DataFrame:
            dates = sequence(
                date_sub("local_date", lookback_days),
                date_add("local_date", margin_days),
            )
            return updated_days_df.withColumn("local_date", explode(dates))

        week_window = trailing_week_window(*AREA_SERIES)
        input_filter = build_key_filter(expand_dates(margin_days), local_date=date)
        means_df = (
            self._winners_near(
                updated_keys_df, timedelta(days=WEEK_DAYS + 1), input_filter
            )
            .withColumns({"local_date": date, "value": _positive_or_null(col("value"))})
            .groupBy(*_SERIES_DAY_KEYS)
            .agg(*alias_columns(readings=count("value"), daily_mean=avg("value")))
            .withColumn("mean_7d", avg("daily_mean").over(week_window))
            .withColumn("days_in_window", count("daily_mean").over(week_window))
        )
        affected_df = means_df.transform(build_key_filter(expand_dates(0)))
        self._means.upsert(affected_df, delete_where=col("readings") == 0)

    def read(self) -> DataFrame:
        return self._means.read()


def _build_spans(points: DataFrame, layout: SeriesLayout) -> DataFrame:
    """Pair each point with the next one and count the ``slots`` that start before the next one."""
    slots = coalesce(-steps_between("next_ts_utc", "ts_utc", METER_STEP), lit(1))
    return layout.with_neighbours(points, after=["ts_utc", "value"]).withColumn(
        "slots", slots
    )


def _within(ranges_df: DataFrame, instant: str) -> RowFilter:
    """Build a filter for rows in their series' time ranges. Each time block has only a few ranges."""
    block = explode(sequence(time_block("since"), time_block("until"))).alias("block")
    bounds = collect_list(struct("since", "until")).alias("bounds")
    block_ranges_df = (
        ranges_df.select("*", block).groupBy(_SERIES_BLOCK_KEYS).agg(bounds)
    )
    ts = col(instant)
    return lambda df: (
        df.withColumn("block", time_block(ts))
        .join(block_ranges_df, _SERIES_BLOCK_KEYS)
        .filter(
            exists(
                "bounds",
                lambda time_range: (time_range.since <= ts) & (ts < time_range.until),
            )
        )
        .select(df.columns)
    )


class _NeighbourTable(LatestReadings):
    """Base class for results derived from adjacent points, which can be arbitrarily far apart.

    The recomputed range extends from an updated UTC day to the series' nearest points on unchanged
    days. Within the updated time blocks, those points come from the latest messages. Outside them,
    they come from a table of each block's first and last point, so no other block is read.
    """

    def __init__(
        self, spark: SparkSession, folder: str, name: str, schema: str, instant: str
    ):
        super().__init__(spark, folder)
        self._instant = instant
        self._result = self._table(name, schema, [*AREA_SERIES, instant], time=instant)
        point_type = "struct<ts_utc timestamp, value double>"
        edges_schema = (
            f"{_SERIES_SCHEMA}, block bigint, first {point_type}, last {point_type}"
        )
        self._edges = self._table("block_edges", edges_schema, _SERIES_BLOCK_KEYS)

    @abstractmethod
    def _is_point(self) -> Column:
        """Return the predicate that selects data points from the latest messages."""

    @abstractmethod
    def _row_count(self, readings_df: DataFrame, ranges_df: DataFrame) -> int:
        """Estimate the maximum number of result rows in the given time ranges."""

    @abstractmethod
    def _rows_of(self, spans_df: DataFrame, row_count: int) -> DataFrame:
        """Build the result rows from the given spans."""

    def _nearby(self, updated_keys_df: DataFrame) -> DataFrame:
        """Read the latest messages in each series' updated blocks, with ``point`` set if valid."""
        time_buckets = {"block": time_block("ts_utc"), "day": floor_to("ts_utc", _DAY)}
        by_block = updated_keys_df.withColumns(time_buckets).groupBy(_SERIES_BLOCK_KEYS)
        updated_days_df = by_block.agg(collect_set("day").alias("days"))
        row_filter = build_key_filter(
            updated_days_df.select(_SERIES_BLOCK_KEYS), block=time_buckets["block"]
        )
        latest_df = self._winners_near(
            updated_keys_df, timedelta(0), row_filter
        ).withColumns(time_buckets)
        return latest_df.join(updated_days_df, _SERIES_BLOCK_KEYS).select(
            *_SERIES_BLOCK_KEYS,
            "day",
            array_contains("days", col("day")).alias("is_touched"),
            when(self._is_point(), struct("ts_utc", "value")).alias("point"),
        )

    def _stretches(self, readings_df: DataFrame) -> DataFrame:
        """Return a time range per run of updated days, with its unchanged boundary points if any."""
        unchanged_point = when(~col("is_touched"), col("point"))
        days_df = readings_df.groupBy(*_SERIES_BLOCK_KEYS, "day", "is_touched").agg(
            *alias_columns(first=F.min(unchanged_point), last=F.max(unchanged_point))
        )
        other_blocks_df = (
            self._edges.read(build_key_filter(days_df.select(*AREA_SERIES)))
            .join(days_df, _SERIES_BLOCK_KEYS, "left_anti")
            .withColumns({"day": col("first.ts_utc"), "is_touched": lit(False)})
        )
        daily_layout = WholeSeries(AREA_SERIES, [], ["day"])
        neighbours_df = daily_layout.with_neighbours(
            days_df.unionByName(other_blocks_df), ["last"], ["first"]
        )
        runs = neighbours_df.filter("is_touched").groupBy(
            *AREA_SERIES, "previous_last", "next_first"
        )
        return runs.agg(
            coalesce("previous_last.ts_utc", F.min("day")).alias("since"),
            coalesce("next_first.ts_utc", add_steps(F.max("day"), 1, _DAY)).alias(
                "until"
            ),
        )

    def _store_edges(self, readings_df: DataFrame) -> None:
        edges_df = readings_df.groupBy(_SERIES_BLOCK_KEYS).agg(
            *alias_columns(first=F.min("point"), last=F.max("point"))
        )
        self._edges.upsert(edges_df, delete_where=isnull("first"))

    def _store(self, readings_df: DataFrame) -> None:
        ranges_df = materialize(self._stretches(readings_df))
        boundary_points = explode(array("previous_last", "next_first"))
        points_df = (
            readings_df.filter("is_touched")
            .select(*AREA_SERIES, "point")
            .union(ranges_df.select(*AREA_SERIES, boundary_points).distinct())
            .filter("point IS NOT NULL")
            .select(*AREA_SERIES, "point.*")
        )
        spans_df = apply_per_series(points_df, AREA_SERIES, _build_spans).transform(
            _within(ranges_df, "ts_utc")
        )
        blocks = get_spanned_blocks(ranges_df, "since", "until")
        row_count = self._row_count(readings_df, ranges_df)
        row_filter = _within(ranges_df, self._instant)
        self._result.rewrite(
            self._rows_of(spans_df, row_count), row_filter, blocks, row_count
        )

    def _refresh(self, updated_keys_df: DataFrame) -> None:
        readings_df = materialize(self._nearby(updated_keys_df))
        write_tasks = partial(self._store, readings_df), partial(
            self._store_edges, readings_df
        )
        run_concurrently(self._spark, *write_tasks)

    def read(self) -> DataFrame:
        return self._result.read()


class OpenGaps(_NeighbourTable):
    """The gaps in each series for which no message has arrived yet, regardless of value."""

    def __init__(self, spark: SparkSession, folder: str):
        schema = f"{_SERIES_SCHEMA}, last_seen timestamp, next_seen timestamp, missing_slots bigint"
        super().__init__(spark, folder, "open_gaps", schema, instant="last_seen")

    def _is_point(self) -> Column:
        return lit(True)

    def _row_count(self, readings_df: DataFrame, ranges_df: DataFrame) -> int:
        return readings_df.count()

    def _rows_of(self, spans_df: DataFrame, row_count: int) -> DataFrame:
        return spans_df.filter(col("slots") > 1).select(
            *AREA_SERIES,
            *alias_columns(
                last_seen=col("ts_utc"),
                next_seen=col("next_ts_utc"),
                missing_slots=col("slots") - 1,
            ),
        )


class FilledGrid(_NeighbourTable):
    """Each series on a dense 15-minute grid, with missing readings interpolated."""

    def __init__(self, spark: SparkSession, folder: str):
        schema = f"{_POINT_SCHEMA}, is_estimated boolean"
        super().__init__(spark, folder, "filled_grid", schema, instant="ts_utc")

    def _is_point(self) -> Column:
        return (col("value") > 0) & is_step_aligned("ts_utc", METER_STEP)

    def _row_count(self, readings_df: DataFrame, ranges_df: DataFrame) -> int:
        return (
            ranges_df.agg(F.sum(steps_between("since", "until", METER_STEP))).first()[0]
            or 0
        )

    def _rows_of(self, spans_df: DataFrame, row_count: int) -> DataFrame:
        return expand_spans(spans_df, AREA_SERIES, METER_STEP, row_count).withColumns(
            {"value": value_along_span(), "is_estimated": col("offset") > 0}
        )
