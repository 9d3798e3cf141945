"""Bitmap-based timestamp coverage and gap detection for raw files.

A timestamp is encoded as a phase (its offset within the step) and a slot number. Each row holds a
bitmap word for 64 consecutive slots of one phase. Bits are combined before the shuffle, so only
about one row in 64 is shuffled, duplicates add no cost, and distinct counts remain exact.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    call_function,
    coalesce,
    col,
    count,
    count_if,
    explode,
    getbit,
    isnull,
    lit,
    min_by,
    pmod,
    sequence,
    timestamp_micros,
    unix_micros,
    when,
)

from wattloom.conventions import AREA_SERIES, METER_STEP
from wattloom.functions.clock import floor_div, to_micros
from wattloom.functions.measures import alias_columns, percent
from wattloom.operators.distribution import fixed_task_count, repartition_small_scan
from wattloom.operators.grid import grid_length
from wattloom.operators.readings import parse_readings
from wattloom.operators.running import with_running_totals
from wattloom.storage.workspace import materialize

_WORD_BITS = 64


def _phase(ts_col: str, step_micros: Column | int) -> Column:
    return pmod(unix_micros(ts_col), lit(step_micros)).alias("phase")


def _word_index(ts_col: str, step_micros: Column | int) -> Column:
    return floor_div(unix_micros(ts_col), lit(step_micros).cast("long") * _WORD_BITS)


def build_file_bitmaps(
    raw_df: DataFrame, keys: Sequence[str], step_micros: Column | int
) -> DataFrame:
    """Build the ``present`` bitmap, time range and line count per file, ``phase`` and ``word``.

    Lines with an unparseable timestamp are grouped into a separate row with a null phase.
    """
    bit_index = pmod(floor_div(unix_micros("ts_utc"), step_micros), lit(_WORD_BITS))
    bit_mask = call_function("shiftleft", lit(1).cast("long"), bit_index.cast("int"))
    word_keys = [
        _phase("ts_utc", step_micros),
        _word_index("ts_utc", step_micros).alias("word"),
    ]
    grouped = parse_readings(repartition_small_scan(raw_df)).groupBy(
        *keys, "file_name", *word_keys
    )
    return grouped.agg(
        *alias_columns(
            lines=count("*"),
            present=bit_or(bit_mask),
            first_ts=F.min("ts_utc"),
            last_ts=F.max("ts_utc"),
        )
    )


def _merge_series_bitmaps(bitmaps: DataFrame, keys: Sequence[str]) -> DataFrame:
    grouped = bitmaps.groupBy(*keys, "phase", "word")
    return grouped.agg(*alias_columns(lines=F.sum("lines"), present=bit_or("present")))


def _count_distinct_instants() -> Column:
    """Return an aggregate expression that counts distinct non-null timestamps."""
    return coalesce(F.sum(bit_count("present")), lit(0))


def time_profile(bitmaps: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count rows, null timestamps and duplicate timestamps, treating all nulls as one value."""
    is_null_ts = isnull("phase")
    return (
        _merge_series_bitmaps(bitmaps, keys)
        .groupBy(*keys)
        .agg(
            *alias_columns(
                row_count=F.sum("lines"),
                null_time=F.sum(when(is_null_ts, col("lines")).otherwise(0)),
                duplicate_time=F.sum("lines")
                - _count_distinct_instants()
                - count_if(is_null_ts),
            )
        )
    )


def file_gaps(
    bitmaps: DataFrame, keys: Sequence[str], step_micros: Column | int
) -> DataFrame:
    """Count the expected and missing slots within each file's own time range.

    A file's grid is aligned to the phase of its earliest timestamp.
    """
    bounds = alias_columns(first_ts=F.min("first_ts"), last_ts=F.max("last_ts"))
    phase_stats = bitmaps.groupBy(*keys, "file_name", "phase").agg(
        *alias_columns(lines=F.sum("lines"), instants=_count_distinct_instants()),
        *bounds,
    )
    expected = grid_length(F.min("first_ts"), F.max("last_ts"), step_micros)
    covered = coalesce(min_by("instants", "first_ts"), lit(0))
    return phase_stats.groupBy(*keys, "file_name").agg(
        F.sum("lines").alias("row_count"),
        *bounds,
        *alias_columns(expected_rows=expected, missing_intervals=expected - covered),
    )


def rank_by_gaps(gaps: DataFrame, owner_col: str = "folder_id") -> DataFrame:
    """Rank the files in ``file_gaps`` output by missing interval count, descending.

    Ties are broken by owner, with numeric names sorted numerically, and then by file name.
    """
    missing = col("missing_intervals")
    expected = col("expected_rows")
    order = [missing.desc(), col(owner_col).try_cast("long"), owner_col, "file_name"]
    missing_pct = percent(missing, expected).alias("missing_pct")
    files = gaps.select(
        owner_col, "file_name", "series", "row_count", expected, missing, missing_pct
    )
    return with_running_totals(files, order, {"gap_rank": lit(1)})


def find_missing_slots(
    raw_df: DataFrame, keys: Sequence[str] = AREA_SERIES, step: timedelta = METER_STEP
) -> DataFrame:
    """Find the slots missing from each file's time range and flag those present in another file."""
    file_keys = [*keys, "file_name"]
    step_micros = to_micros(step)
    bitmaps = materialize(
        build_file_bitmaps(raw_df, keys, step_micros).dropna(subset=["phase"])
    )
    file_bounds = bitmaps.groupBy(file_keys).agg(
        *alias_columns(first_ts=F.min("first_ts"), last_ts=F.max("last_ts"))
    )
    word_indices = sequence(
        _word_index("first_ts", step_micros), _word_index("last_ts", step_micros)
    )
    grid = file_bounds.select(
        "*", _phase("first_ts", step_micros), explode(word_indices).alias("word")
    )

    file_bitmaps = bitmaps.select(*file_keys, "phase", "word", "present")
    series_bitmaps = _merge_series_bitmaps(bitmaps, keys).withColumnRenamed(
        "present", "present_anywhere"
    )
    incomplete_words = (
        grid.join(file_bitmaps, [*file_keys, "phase", "word"], "left")
        .join(series_bitmaps, [*keys, "phase", "word"], "left")
        .fillna({"present": 0, "present_anywhere": 0})
        .filter(bit_count("present") < _WORD_BITS)
        .repartition(fixed_task_count(raw_df.sparkSession), *file_keys, "word")
    )
    slot = col("word") * _WORD_BITS + col("bit")
    timestamp = timestamp_micros(slot * step_micros + col("phase"))
    return (
        incomplete_words.withColumn(
            "bit", explode(sequence(lit(0), lit(_WORD_BITS - 1)))
        )
        .filter(getbit("present", "bit") == 0)
        .filter(timestamp.between(col("first_ts"), col("last_ts")))
        .select(
            *file_keys,
            *alias_columns(
                ts_utc=timestamp, in_other_file=getbit("present_anywhere", "bit") == 1
            ),
        )
    )
