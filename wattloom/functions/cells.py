"""Lenient parsing of raw text cells into timestamps and numbers."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    left,
    lit,
    octet_length,
    rpad,
    substr,
    substring,
    substring_index,
    timestamp_micros,
    trim,
    unix_micros,
    when,
)

# Values that indicate missing data, as opposed to malformed data.
MISSING_MARKERS = ("", "NA", "N/A", "NaN", "null")

_HOUR_MINUTE = r"(?:[01]\d|2[0-3]):[0-5]\d"
_ISO_TIMESTAMP_PATTERN = (
    r"\A(?!0000)\d{4}-\d\d-\d\d"
    rf"(?:[T ]{_HOUR_MINUTE}(?::[0-5]\d(?:\.\d{{1,6}})?)?(?:Z|[+-]{_HOUR_MINUTE})?)?\z"
)
_DECIMAL_PATTERN = r"\A[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"
_INTEGER_PATTERN = r"\A[+-]?\d++\z"


def parse_instant(cell: Column) -> Column:
    """Parse an ISO 8601 timestamp, or return null. Values without an offset are treated as UTC."""
    text = trim(cell)
    return coalesce(_parse_utc_timestamp_fast(text), _parse_iso_timestamp(text))


def _parse_utc_timestamp_fast(text: Column) -> Column:
    """Parse the common UTC formats without a regex, which would cost more than the cast.

    After a four-digit year, the cast accepts 19 characters and a fraction only if every field has
    exactly two digits.
    """
    is_candidate = (
        substr(text, lit(20)).isin(".000Z", "Z", "")
        & (octet_length(text) >= 19)
        & (substring(text, 5, 1) == "-")
        & ~text.startswith("0000")
    )
    utc_text = concat(substring(text, 1, 19), lit(".0Z"))
    return when(is_candidate, utc_text.try_cast("timestamp"))


def _parse_iso_timestamp(text: Column) -> Column:
    """Parse any supported ISO 8601 format.

    A plain cast would accept time-only values, reject an offset on a time without seconds and use
    the session time zone for values without an offset. The format is therefore validated first, and
    values that cannot be cast safely are padded, parsed as UTC and then shifted by their offset.
    """
    length = octet_length(text)
    has_offset = (length > 16) & substring(text, -6, 1).isin("+", "-")
    direct_ts = when(text.endswith("Z") | has_offset, text.try_cast("timestamp"))

    naive_text = when(has_offset, left(text, length - 6)).otherwise(
        substring_index(text, "Z", 1)
    )
    padded_text = rpad(rpad(naive_text, 16, "T00:00"), 19, ":00")
    normalized_text = when(substring(text, 17, 1) == ":", naive_text).otherwise(
        padded_text
    )
    naive_micros = unix_micros(concat(normalized_text, lit("Z")).try_cast("timestamp"))
    offset = (
        substring(text, -6, 6).try_cast("interval hour to minute").cast("long")
        * 60_000_000
    )
    adjusted_ts = timestamp_micros(naive_micros - when(has_offset, offset).otherwise(0))
    return when(text.rlike(_ISO_TIMESTAMP_PATTERN), coalesce(direct_ts, adjusted_ts))


def parse_number(cell: Column) -> Column:
    """Parse a finite decimal number as a double, or return null."""
    text = trim(cell)
    return when(text.rlike(_DECIMAL_PATTERN), finite_or_null(text.try_cast("double")))


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinities with null, since Spark would sort them beyond every reading."""
    return when(F.abs(value) < float("inf"), value)


def is_missing(cell: Column) -> Column:
    """Check whether a cell is null or contains a missing-value marker."""
    return cell.isNull() | trim(cell).isin(*MISSING_MARKERS)


def is_integer(cell: Column) -> Column:
    """Check whether a cell contains only digits, with an optional sign."""
    return cell.isNotNull() & trim(cell).rlike(_INTEGER_PATTERN)


def classify_cell(cell: Column, parsed: Column) -> Column:
    """Classify a cell as ``ok``, ``missing`` or ``junk`` from its raw and parsed values."""
    return (
        when(parsed.isNotNull(), "ok")
        .when(is_missing(cell), "missing")
        .otherwise("junk")
    )
