"""DataFrame helpers that know nothing about electricity."""

import functools
from collections.abc import Callable, Hashable, Sequence
from typing import TypeVar

from pyspark import SparkContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, count, lower, struct, xxhash64

Expressions = TypeVar("Expressions")


def built_once(build: Callable[..., Expressions]) -> Callable[..., Expressions]:
    """Keep the column expressions that a function builds, for as long as the application runs.

    Every operation on a ``Column`` is a call into the JVM, which for the expressions that most jobs
    share would add up to about a second per job. No data is kept.
    """

    @functools.cache
    def build_in(context: SparkContext, *arguments: Hashable) -> Expressions:
        return build(*arguments)

    @functools.wraps(build)
    def kept(*arguments: Hashable) -> Expressions:
        return build_in(SparkContext.getOrCreate(), *arguments)

    return kept


def require_columns(rows: DataFrame, required: Sequence[str], what: str) -> None:
    """Fail with a message that names the absent columns and ``what`` lacks them."""
    absent = [column for column in required if column not in rows.columns]
    if absent:
        raise ValueError(
            f"Required columns are absent from {what}: {', '.join(absent)}"
        )


def keep_last_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Per key, the ``columns`` of the row that sorts last by ``order``, nulls and all.

    As an aggregate this collapses copies before the shuffle, however many there are.
    """
    last = F.max(struct(*dict.fromkeys([*order, *columns])))
    return rows.groupBy(*keys).agg(*[last[column].alias(column) for column in columns])


def content_digest(rows: DataFrame) -> str:
    """A short name for a table's distinct rows, whatever their order."""
    digest = xxhash64(count("*"), bit_xor(xxhash64(*rows.columns)))
    return rows.agg(lower(F.hex(digest))).first()[0]
