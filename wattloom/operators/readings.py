"""Parse and deduplicate raw rows and feed messages into one typed reading per timestamp."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    assert_true,
    coalesce,
    col,
    concat_ws,
    explode,
    format_string,
    isnotnull,
    isnull,
)

from wattloom.conventions import AREA_SERIES, FILE_ORDER, MESSAGE_ORDER
from wattloom.functions.cells import (
    classify_cell,
    finite_or_null,
    is_missing,
    parse_instant,
    parse_number,
)
from wattloom.functions.frames import built_once, keep_last_per_key, require_columns


@built_once
def _typed_columns() -> tuple[Column, Column]:
    # The single-element explode blocks predicate pushdown of later timestamp filters, which
    # would otherwise parse every cell a second time.
    timestamp = explode(array(parse_instant(col("time_text"))))
    return timestamp.alias("ts_utc"), parse_number(col("value_text")).alias("value")


def parse_readings(raw: DataFrame) -> DataFrame:
    """Add ``ts_utc`` and ``value`` unless already parsed. Unparseable cells become null."""
    require_columns(raw, ["time_text", "value_text"], "the raw readings")
    return raw if "ts_utc" in raw.columns else raw.select("*", *_typed_columns())


def parse_readings_strictly(raw: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Like ``parse_readings``, but fail on a malformed timestamp, reporting its file and line."""
    error_message = format_string(
        "Unreadable time '%s' in %s, line %d",
        "time_text",
        concat_ws("/", *keys, "file_name"),
        "line_no",
    )
    is_malformed = isnull("ts_utc") & ~is_missing(col("time_text"))
    return parse_readings(raw).filter(
        assert_true(~is_malformed, error_message).isNull()
    )


def with_cell_states(parsed: DataFrame) -> DataFrame:
    """Add ``time_state`` and ``value_state`` to distinguish missing cells from malformed ones."""
    return parsed.withColumns(
        {
            "time_state": classify_cell(col("time_text"), col("ts_utc")),
            "value_state": classify_cell(col("value_text"), col("value")),
        }
    )


def latest_readings(raw: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate raw rows, keeping the last per series and timestamp.

    Unparseable timestamps collapse into one null-timestamp row. A later row with a null value
    overrides an earlier reading, so no rows may be filtered out beforehand.
    """
    require_columns(raw, [*keys, *FILE_ORDER], "the raw readings")
    return keep_last_per_key(
        parse_readings(raw), [*keys, "ts_utc"], FILE_ORDER, ["value"]
    )


def drop_null_timestamps(readings: DataFrame) -> DataFrame:
    """Drop readings with a null timestamp. Null values are kept."""
    return readings.filter(isnotnull("ts_utc"))


def drop_incomplete(readings: DataFrame) -> DataFrame:
    """Drop readings with a null timestamp or a null value."""
    return readings.dropna(subset=["ts_utc", "value"])


def messages_to_readings(updates: DataFrame) -> DataFrame:
    """Convert feed messages to typed readings, dropping those with a null ``start_utc``."""
    return updates.filter(isnotnull("start_utc")).select(
        *AREA_SERIES,
        col("start_utc").alias("ts_utc"),
        finite_or_null(col("reading")).alias("value"),
        *MESSAGE_ORDER,
    )


def get_latest_messages(updates: DataFrame) -> DataFrame:
    """Return the most recently published message per series and timestamp."""
    keys = [*AREA_SERIES, "ts_utc"]
    return keep_last_per_key(
        messages_to_readings(updates), keys, MESSAGE_ORDER, ["value", *MESSAGE_ORDER]
    )


def union_lines_and_messages(raw: DataFrame, updates: DataFrame) -> DataFrame:
    """Union raw rows and feed messages as input for ``latest_of_either``."""
    feed_readings = messages_to_readings(updates).withColumnsRenamed(
        {"ts_utc": "fed_ts", "value": "fed_value"}
    )
    return raw.unionByName(feed_readings, allowMissingColumns=True)


def latest_of_either(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the latest message per series and timestamp, falling back to the last raw row."""
    parsed = parse_readings(rows).withColumns(
        {
            "ts_utc": coalesce("fed_ts", "ts_utc"),
            "value": coalesce("fed_value", "value"),
        }
    )
    return keep_last_per_key(
        parsed, [*keys, "ts_utc"], [*MESSAGE_ORDER, *FILE_ORDER], ["value"]
    )
