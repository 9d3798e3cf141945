"""Column expressions shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    isnull,
    lit,
    regexp_extract_all,
    size,
    struct,
    transform,
    xxhash64,
)

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def null_to_empty(text: Column | str) -> Column:
    """Replace null text with an empty string."""
    return coalesce(text, lit(""))


def words(text: Column) -> Column:
    """Split text into words, preserving order. Null text gives an empty array."""
    return regexp_extract_all(null_to_empty(text), lit(WORD_PATTERN), 0)


def word_count(text: Column) -> Column:
    """Return the number of words in the text, or 0 if it is null."""
    return size(words(text)).cast("long")


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often ``func`` references it.

    Spark does not eliminate common subexpressions inside array lambdas, so an array referenced by
    a lambda would otherwise be recomputed for every element.
    """
    return transform(array(value), lambda x: func(x))[0]


def fingerprint(*columns: str) -> Column:
    """Return a null-safe 128-bit hash key of the given columns.

    The cast matches the type the key has once materialized. Otherwise, joining a newly computed
    key to a stored one would cast the new key and shuffle its rows a second time.
    """
    hash_inputs = [*columns, *[isnull(column) for column in columns]]
    hashes = struct(xxhash64(*hash_inputs), xxhash64(lit(1), *hash_inputs))
    return hashes.cast("struct<high long, low long>")
