"""Two partitioning strategies for window operations over a series.

Cleaning needs a row's position, its nearest usable neighbours and aggregates such as quartiles.
One window per series computes these in a single pass, but puts the whole series in one task. A
series too long for that is split into slices, which are processed in parallel and combined using
one summary row each. Operators are written once, against ``SeriesLayout``, and return the same
rows with either strategy; ``apply_per_series`` selects which one to use.
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    isnotnull,
    max_by,
    min_by,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from wattloom.functions.measures import alias_columns
from wattloom.operators.distribution import join_lookup
from wattloom.operators.quartiles import exact_quartiles, ranked_quartiles
from wattloom.storage.workspace import materialize

SLICE = "_slice"


class SeriesLayout(ABC):
    """Interface for per-series window and aggregate operations.

    The ``owner`` columns followed by ``member_keys`` form the series key; ``order`` sorts its rows.
    """

    def __init__(
        self, owner: Sequence[str], member_keys: Sequence[str], order: Sequence[str]
    ):
        self.owner = list(owner)
        self.keys = [*owner, *member_keys]
        self.order = list(order)

    @abstractmethod
    def with_totals(self, df: DataFrame, **aggregates: Column) -> DataFrame:
        """Add aggregates over the row's whole series."""

    @abstractmethod
    def with_owner_totals(self, df: DataFrame, **aggregates: Column) -> DataFrame:
        """Add aggregates over all series of the row's owner. Requires ``together=True``."""

    @abstractmethod
    def with_quartiles(self, df: DataFrame) -> DataFrame:
        """Add ``quartiles``, the exact first and third quartile of the series' ``value``."""

    @abstractmethod
    def with_position(self, df: DataFrame) -> DataFrame:
        """Add ``position``, the 1-based row number within the series."""

    @abstractmethod
    def with_neighbours(
        self, df: DataFrame, before: Sequence[str] = (), after: Sequence[str] = ()
    ) -> DataFrame:
        """Add the nearest non-null values as ``previous_<column>`` and ``next_<column>``."""


def _nearest_non_null(
    window_func: str, column: str, partition_by: Sequence[str], order: Sequence[str]
) -> Column:
    """Return the nearest non-null value using ``lag`` or ``lead`` with ``IGNORE NULLS``.

    Unlike ``first`` over an unbounded following frame, this is linear in the partition size.
    It is only available through SQL.
    """

    def quote_columns(columns: Sequence[str]) -> str:
        return ", ".join(f"`{name}`" for name in columns)

    window = (
        f"PARTITION BY {quote_columns(partition_by)} ORDER BY {quote_columns(order)}"
    )
    return expr(f"{window_func}(`{column}`) IGNORE NULLS OVER ({window})")


def _neighbour_columns(
    before: Sequence[str],
    after: Sequence[str],
    partition_by: Sequence[str],
    order: Sequence[str],
) -> dict[str, Column]:
    lag_cols = {
        f"previous_{name}": _nearest_non_null("lag", name, partition_by, order)
        for name in before
    }
    return lag_cols | {
        f"next_{name}": _nearest_non_null("lead", name, partition_by, order)
        for name in after
    }


class WholeSeries(SeriesLayout):
    """One window per series, for series known to fit in a task. All steps share one sort."""

    def __init__(
        self, owner: Sequence[str], member_keys: Sequence[str], order: Sequence[str]
    ):
        super().__init__(owner, member_keys, order)
        self._along = Window.partitionBy(self.keys).orderBy(*order)

    def with_totals(self, df: DataFrame, **aggregates: Column) -> DataFrame:
        series_window = self._along.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return df.withColumns(
            {name: agg.over(series_window) for name, agg in aggregates.items()}
        )

    def with_owner_totals(self, df: DataFrame, **aggregates: Column) -> DataFrame:
        owner_window = Window.partitionBy(self.owner)
        return df.withColumns(
            {name: agg.over(owner_window) for name, agg in aggregates.items()}
        )

    def with_quartiles(self, df: DataFrame) -> DataFrame:
        return self.with_totals(df, quartiles=exact_quartiles())

    def with_position(self, df: DataFrame) -> DataFrame:
        return df.withColumn("position", row_number().over(self._along).cast("long"))

    def with_neighbours(
        self, df: DataFrame, before: Sequence[str] = (), after: Sequence[str] = ()
    ) -> DataFrame:
        return df.withColumns(_neighbour_columns(before, after, self.keys, self.order))


class SlicedSeries(SeriesLayout):
    """One window per slice, plus a window across the per-slice summaries."""

    def __init__(
        self, owner: Sequence[str], member_keys: Sequence[str], order: Sequence[str]
    ):
        super().__init__(owner, member_keys, order)
        self._slice_keys = [*self.keys, SLICE]
        self._inside = Window.partitionBy(*self._slice_keys).orderBy(*order)
        self._across = Window.partitionBy(self.keys).orderBy(SLICE)

    def cut(self, df: DataFrame, num_slices: int) -> DataFrame:
        """Range-partition rows into ordered slices of similar size, even if timestamps are skewed.

        The result is materialized so that a retried task cannot see different boundaries.
        """
        partitioned_df = df.repartitionByRange(
            num_slices, *dict.fromkeys(self.keys + self.order)
        )
        return materialize(partitioned_df.withColumn(SLICE, spark_partition_id()))

    def _attach(
        self, df: DataFrame, summary: DataFrame, keys: Sequence[str]
    ) -> DataFrame:
        return join_lookup(df, materialize(summary), keys, spread_by=[SLICE])

    def with_totals(self, df: DataFrame, **aggregates: Column) -> DataFrame:
        return self._attach(
            df, df.groupBy(self.keys).agg(*alias_columns(**aggregates)), self.keys
        )

    def with_owner_totals(self, df: DataFrame, **aggregates: Column) -> DataFrame:
        return self._attach(
            df, df.groupBy(self.owner).agg(*alias_columns(**aggregates)), self.owner
        )

    def with_quartiles(self, df: DataFrame) -> DataFrame:
        return self._attach(df, ranked_quartiles(df, self.keys), self.keys)

    def with_position(self, df: DataFrame) -> DataFrame:
        slice_counts = df.groupBy(self._slice_keys).count()
        rows_before = F.sum("count").over(self._across) - col("count")
        offsets = slice_counts.select(*self._slice_keys, rows_before.alias("position"))
        position = col("position") + row_number().over(self._inside)
        return self._attach(df, offsets, self._slice_keys).withColumn(
            "position", position
        )

    def with_neighbours(
        self, df: DataFrame, before: Sequence[str] = (), after: Sequence[str] = ()
    ) -> DataFrame:
        # Ordering by a plain column allows a hash aggregate; a struct forces a sort aggregate.
        sort_key = struct(*self.order) if len(self.order) > 1 else col(self.order[0])

        def sort_key_if_not_null(column: str) -> Column:
            return when(isnotnull(column), sort_key)

        last_values = {
            f"previous_{column}": max_by(column, sort_key_if_not_null(column))
            for column in before
        }
        first_values = {
            f"next_{column}": min_by(column, sort_key_if_not_null(column))
            for column in after
        }
        boundary_df = df.groupBy(self._slice_keys).agg(
            *alias_columns(**last_values, **first_values)
        )
        cross_slice_df = boundary_df.withColumns(
            {
                name: _nearest_non_null("lag", name, self.keys, [SLICE])
                for name in last_values
            }
            | {
                name: _nearest_non_null("lead", name, self.keys, [SLICE])
                for name in first_values
            }
        )
        in_slice_cols = _neighbour_columns(before, after, self._slice_keys, self.order)
        return self._attach(df, cross_slice_df, self._slice_keys).withColumns(
            {
                name: coalesce(neighbour, name)
                for name, neighbour in in_slice_cols.items()
            }
        )
