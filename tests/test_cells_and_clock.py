"""Test cell parsing and local calendar functions. The corrupted cells are synthetic."""

import itertools
import re
from datetime import UTC, date, datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, date_add, transform

from tests.awkward_tables import INVALID_TIMESTAMPS, INVALID_VALUES
from tests.builders import make_df, lines, make_raw_df, collect_records, utc
from wattloom.functions import cells, clock
from wattloom.functions.delimited import split_cells, unquote
from wattloom.operators.readings import parse_readings_strictly


def evaluate(spark, data_type: str, inputs, expression) -> dict:
    df = make_df(spark, f"x {data_type}", [(x,) for x in inputs]).withColumn(
        "y", expression(col("x"))
    )
    return {row["x"]: row["y"] for row in collect_records(df)}


def test_parses_iso_timestamp_formats(spark):
    expected = {
        "2024-02-29": utc("2024-02-29T00:00"),
        "2024-03-10 02:30": utc("2024-03-10T02:30"),
        "2024-01-01T00:15Z": utc("2024-01-01T00:15"),
        "2024-01-01T00:15+02:00": utc("2023-12-31T22:15"),
        "2024-01-01T00:15:07-03:30": utc("2024-01-01T03:45:07"),
        "  2024-01-01T00:15:59.999999Z ": utc("2024-01-01T00:15:59.999999"),
        "1969-12-31T23:59:59.5-00:00": utc("1969-12-31T23:59:59.5"),
    } | dict.fromkeys(INVALID_TIMESTAMPS)
    assert evaluate(spark, "string", expected, cells.parse_instant) == expected


def reference_parse_timestamp(cell: str) -> datetime | None:
    text = cell.strip(" ")
    pattern = (
        r"\d{4}-\d\d-\d\d([T ]\d\d:\d\d(:\d\d(\.\d{1,6})?)?(Z|[+-]\d\d:[0-5]\d)?)?"
    )
    try:
        parsed = (
            datetime.fromisoformat(text)
            if re.fullmatch(pattern, text, re.ASCII)
            else None
        )
    except ValueError:
        return None
    return parsed and parsed.replace(tzinfo=parsed.tzinfo or UTC)


def test_timestamp_parser_matches_reference_on_two_character_mutations(spark):
    mutations = set()
    for original in (
        "2000-02-28T19:59:59Z",
        "2024-12-30 10:10:10",
        "2024-01-01T00:15+02:00",
    ):
        for i, j in itertools.combinations(range(len(original)), 2):
            for char_i, char_j in itertools.product(["", *"03 \tT:-+.NZ"], repeat=2):
                parts = (
                    original[:i],
                    char_i,
                    original[i + 1 : j],
                    char_j,
                    original[j + 1 :],
                )
                mutations.add("".join(parts))
    actual = evaluate(spark, "string", mutations, cells.parse_instant)
    assert {
        cell for cell in mutations if actual[cell] != reference_parse_timestamp(cell)
    } == set()


def test_parse_number_accepts_only_finite_decimals(spark):
    expected = {
        "12": 12,
        " -1.5 ": -1.5,
        "+.5": 0.5,
        "7.": 7,
        "8.5E+02": 850,
        "1e-2": 0.01,
    }
    expected |= dict.fromkeys([*INVALID_VALUES, "1\n", "١٢"])
    assert evaluate(spark, "string", expected, cells.parse_number) == expected


def test_distinguishes_missing_markers_from_invalid_values(spark):
    expected = {
        "1": "ok",
        None: "missing",
        " N/A ": "missing",
        "nan": "junk",
        "\t": "junk",
    }
    states = evaluate(
        spark,
        "string",
        expected,
        lambda cell: cells.classify_cell(cell, cells.parse_number(cell)),
    )
    assert states == expected


def test_strict_parsing_error_reports_file_and_line(spark):
    valid_lines = lines([("2024-01-01", 1), ("", 2)])
    assert (
        parse_readings_strictly(make_raw_df(spark, valid_lines), ["area_id"]).count()
        == 2
    )
    invalid_df = make_raw_df(
        spark, valid_lines + lines([("2024-01-01", 1), ("soon", 2)], file="b.csv")
    )
    with pytest.raises(PySparkException, match="'soon' in 1/b.csv, line 3"):
        parse_readings_strictly(invalid_df, ["area_id"]).count()


def test_split_cells_ignores_quoted_delimiters(spark):
    expected = {
        "a;;b;": ["a", "", "b", ""],
        '"a;b";c;': ["a;b", "c", ""],
        '"say ""hi""";""': ['say "hi"', ""],
        '5";x': ['5"', "x"],
    }
    actual = evaluate(
        spark, "string", expected, lambda x: transform(split_cells(x, ";"), unquote)
    )
    assert actual == expected


def test_wall_clock_handles_dst_transitions(spark):
    expected = {
        utc("2023-12-31T22:00"): datetime(2024, 1, 1, 0, 0),
        utc("2025-03-30T00:45"): datetime(2025, 3, 30, 2, 45),
        utc("2025-03-30T01:00"): datetime(2025, 3, 30, 4, 0),
        utc("2025-10-26T00:30"): datetime(2025, 10, 26, 3, 30),
        utc("2025-10-26T01:30"): datetime(2025, 10, 26, 3, 30),
        # Falls in the ambiguous DST hour of the Spark session time zone.
        utc("2025-11-02T04:45"): datetime(2025, 11, 2, 6, 45),
    }
    assert evaluate(spark, "timestamp", expected, clock.wall_clock) == expected


def test_calendar_fields_use_local_time(spark):
    df = make_df(spark, "ts_utc timestamp", [(utc("2023-12-31T22:00"),)])
    [fields] = collect_records(
        df.withColumns(clock.calendar_fields(clock.wall_clock("ts_utc")))
    )
    assert list(fields.values())[1:] == [2024, 1, "Jan", "01-2024", 202401, 1, 0]


def test_dst_transition_days_have_92_and_100_slots(spark):
    expected = {date(2025, 3, 30): 92, date(2025, 6, 1): 96, date(2025, 10, 26): 100}
    actual = evaluate(
        spark, "date", expected, lambda x: clock.slots_between(x, date_add(x, 1))
    )
    assert actual == expected
