"""Recover valid readings with missing or unparseable timestamps from their position in the file."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, isnull, lit, struct, when

from wattloom.conventions import AREA_SERIES, FILE_ORDER, METER_STEP
from wattloom.functions.clock import add_steps, to_micros, micros_between
from wattloom.functions.measures import alias_columns
from wattloom.operators.cleaning import WITHOUT_FLAGS, clean_slots
from wattloom.operators.distribution import Lookup, join_lookup
from wattloom.operators.layout import SeriesLayout
from wattloom.operators.readings import drop_incomplete, latest_readings, parse_readings
from wattloom.operators.series import as_they_are, apply_per_series, prepare_series
from wattloom.storage.workspace import materialize

_READING_KEYS = [*AREA_SERIES, "ts_utc"]


def _infer_timestamps(lines: DataFrame, file: SeriesLayout) -> DataFrame:
    """Return positive readings that lack a timestamp, inferring one where possible.

    Inference requires the surrounding timestamps to differ by exactly one step per line.
    A file may be in ascending or descending time order.
    """
    anchor_position = when(isnotnull("ts_utc"), col("position"))
    numbered = file.with_position(lines).withColumn("place", anchor_position)
    windowed = file.with_neighbours(
        numbered, before=["ts_utc", "place"], after=["ts_utc", "place"]
    )
    elapsed = micros_between("previous_ts_utc", "next_ts_utc")
    previous_anchor = col("previous_place")
    is_evenly_spaced = F.abs(elapsed) == (
        col("next_place") - previous_anchor
    ) * to_micros(METER_STEP)
    steps = (col("position") - previous_anchor) * when(elapsed > 0, 1).otherwise(-1)
    inferred_ts = when(
        is_evenly_spaced, add_steps("previous_ts_utc", steps, METER_STEP)
    )
    candidates = windowed.filter(isnull("ts_utc") & (col("value") > 0))
    return candidates.select(
        "area_id", *FILE_ORDER, "series", "value", inferred_ts.alias("ts_utc")
    )


def recover_missing_timestamps(raw: DataFrame) -> DataFrame:
    """Return each row that has a positive value but no timestamp, with its inferred timestamp.

    ``status`` is ``unplaced`` if no timestamp can be inferred, ``covered`` if the series already has
    a usable reading at that timestamp, ``superseded`` if a later row is inferred to have the same
    one, and otherwise ``recovered``. ``clean_value`` is the slot's cleaned value without the row.
    """
    file_keys = [*AREA_SERIES, "file_name"]
    sort_key = struct(*FILE_ORDER)
    candidates = materialize(
        apply_per_series(
            raw,
            file_keys,
            _infer_timestamps,
            lambda df, keys: parse_readings(df),
            order=["line_no"],
        )
    )
    inferred = candidates.dropna(subset=["ts_utc"])
    key_stats = inferred.groupBy(_READING_KEYS).agg(
        *alias_columns(lines=count("*"), last_arrival=F.max(sort_key))
    )

    affected_series = materialize(inferred.select(*AREA_SERIES).distinct())
    affected_rows = join_lookup(
        raw, affected_series, AREA_SERIES, FILE_ORDER, how="inner"
    )
    usable = materialize(
        drop_incomplete(prepare_series(affected_rows, AREA_SERIES, latest_readings))
    )
    cleaned = clean_slots(usable, rules=WITHOUT_FLAGS, prepare=as_they_are)
    covered = usable.select(*_READING_KEYS, lit(True).alias("is_covered"))
    clean_values = cleaned.select(*_READING_KEYS, col("value").alias("clean_value"))
    slot_lookup = key_stats.join(covered, _READING_KEYS, "left").join(
        clean_values, _READING_KEYS, "left"
    )

    is_superseded = sort_key < col("last_arrival")
    status = when(col("is_covered"), "covered").when(is_superseded, "superseded")
    classified = (
        Lookup(materialize(slot_lookup), _READING_KEYS, demand="lines")
        .join(inferred, FILE_ORDER)
        .select(
            *candidates.columns,
            status.otherwise("recovered").alias("status"),
            "clean_value"
        )
    )
    unresolved = candidates.filter(isnull("ts_utc")).withColumn(
        "status", lit("unplaced")
    )
    return classified.unionByName(unresolved, allowMissingColumns=True)
