"""Format conversations as training text with a loss mask, validated by round-trip parsing.

Turns are rendered, reparsed and escaped map-side, so the work is balanced regardless of
conversation length. A single shuffle then groups them into parts with a bounded number of turns.
A conversation too long for one task is numbered in slices, and its parts are built in parallel.
"""

import hashlib
from collections.abc import Iterator, Sequence
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    floor,
    isnull,
    make_valid_utf8,
    sha2,
    sort_array,
    struct,
    substring,
    when,
)

from wattloom.functions.measures import alias_columns
from wattloom.llm.batches import batched_udf
from wattloom.llm.chat_grammar import ChatTemplate
from wattloom.llm.expressions import null_to_empty
from wattloom.operators.layout import SeriesLayout
from wattloom.operators.series import apply_per_series

TRAINED_ROLE = "assistant"

_TURN_ORDER = ("lacks_number", "turn", "role", "source_text")


def _render_turns(turns: DataFrame, template: ChatTemplate) -> DataFrame:
    """Render each turn, adding its text span and, if escaping was needed, its original text."""

    def render(texts: pa.Array, roles: pa.Array) -> list[tuple]:
        renderings = map(template.render, roles.to_pylist(), texts.to_pylist())
        return [
            (text, turn.start, turn.end, turn.text if escape_count else None)
            for text, turn, escape_count in renderings
        ]

    role, text = (make_valid_utf8(null_to_empty(name)) for name in ("role", "text"))
    return_type = "rendered string, start int, end int, unescaped string"
    rendering = batched_udf(render, return_type)(text, role)
    rendered = turns.select(
        "conv_id", "turn", *alias_columns(role=role, rendering=rendering)
    )
    return rendered.select("conv_id", "turn", "role", "rendering.*")


def _with_sort_keys(turns: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add the sort keys. This runs after the shuffle, so only escaped text is shuffled twice."""
    rendered_text = substring("rendered", col("start") + 1, col("end") - col("start"))
    return turns.withColumns(
        {
            "lacks_number": isnull("turn"),
            "source_text": coalesce("unescaped", rendered_text),
        }
    )


def format_conversations(
    turns: DataFrame, template: ChatTemplate = ChatTemplate(), part_turns: int = 256
) -> DataFrame:
    """Build training ``text`` per conversation from ``conv_id``, ``turn``, ``role`` and ``text``.

    ``loss_spans`` holds the code point offsets of the assistant's text. A conversation produces
    one row with ``part`` 0, unless it has more than ``part_turns`` turns, in which case it is
    split into ``n_parts`` rows. Conversations are never truncated.

    A null role or text is treated as empty. Turns are sorted by number, nulls last, with ties
    broken by role and text. Duplicate rows are preserved. Rows with a null id form one
    conversation. Other columns are ignored, and empty input produces an empty result.
    """
    position = col("position")
    length = F.length("piece")
    prefix = when(position == 1, template.begin).otherwise("")

    def assemble_parts(rendered: DataFrame, layout: SeriesLayout) -> DataFrame:
        numbered = layout.with_position(
            layout.with_totals(rendered, n_turns=count("*"))
        )
        pieces = numbered.withColumns(
            {
                "part": floor((position - 1) / part_turns),
                "n_parts": ceil(col("n_turns") / part_turns),
                "piece": concat(prefix, "rendered"),
            }
        )
        part_window = Window.partitionBy(*layout.keys, "part").orderBy(position)
        offset = F.sum(length).over(part_window) - F.length("rendered")
        span = struct(
            alias_columns(start=offset + col("start"), end=offset + col("end"))
        )
        sorted_pieces = sort_array(collect_list(struct(position, "piece")))
        return (
            pieces.withColumn("span", when(col("role") == TRAINED_ROLE, span))
            .groupBy(*layout.keys, "part", "n_parts")
            .agg(
                concat_ws("", sorted_pieces.piece).alias("text"),
                sort_array(collect_list("span")).alias("loss_spans"),
                count("unescaped").alias("escaped_turns"),
            )
        )

    rendered = _render_turns(turns, template)
    return apply_per_series(
        rendered, ["conv_id"], assemble_parts, _with_sort_keys, _TURN_ORDER
    )


def _hash_ordered_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute totals and checksums per conversation. Its parts must be contiguous and sorted."""
    parts = ((part, batch.schema) for batch in batches for part in batch.to_pylist())
    for conv_id, conv_parts in groupby(parts, lambda pair: pair[0]["conv_id"]):
        totals = dict.fromkeys(
            ("n_turns", "loss_chars", "formatted_chars", "escaped_turns"), 0
        )
        hashers = {"turns": hashlib.sha256(), "loss": hashlib.sha256()}
        for part, schema in conv_parts:
            totals = {name: total + part[name] for name, total in totals.items()}
            for name, hasher in hashers.items():
                hasher.update(part[name].encode())
        checksums = {name: hasher.hexdigest() for name, hasher in hashers.items()}
        yield pa.RecordBatch.from_pylist(
            [{"conv_id": conv_id} | totals | checksums], schema
        )


def compute_round_trip_checksums(
    formatted: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse the formatted text and return one row of checksums per conversation.

    ``turns_sha256`` hashes the role and text of every turn, each followed by a newline.
    ``loss_chars`` and ``loss_sha256`` cover the unescaped text in the loss spans. Parts are parsed
    map-side. Hashing is sequential, so the parts of a long conversation are then streamed through
    a single task in order.
    """

    def parse_batch(texts: pa.Array, loss_spans: pa.Array) -> list[tuple]:
        rows = []
        for turns, spans in zip(
            map(template.parse, texts.to_pylist()), loss_spans.to_pylist()
        ):
            text_by_span = {(turn.start, turn.end): turn.text for turn in turns}
            loss_text = "".join(
                text_by_span[span["start"], span["end"]] for span in spans
            )
            serialized_turns = "".join(f"{turn.role}\n{turn.text}\n" for turn in turns)
            rows.append((len(turns), serialized_turns, len(loss_text), loss_text))
        return rows

    parse_udf = batched_udf(
        parse_batch, "n_turns long, turns string, loss_chars long, loss string"
    )
    length = F.length("text").cast("long").alias("formatted_chars")

    def parse_parts(parts: DataFrame) -> DataFrame:
        parsed = parts.withColumn("parsed", parse_udf(col("text"), col("loss_spans")))
        return parsed.select("conv_id", "part", "parsed.*", length, "escaped_turns")

    single_part, multi_part = (
        parse_parts(formatted.filter(condition))
        for condition in ("n_parts = 1", "n_parts > 1")
    )
    sorted_parts = (
        multi_part.repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
        .drop("part")
    )
    return (
        single_part.drop("part")
        .withColumns({name: sha2(name, 256) for name in ("turns", "loss")})
        .union(sorted_parts.mapInArrow(_hash_ordered_parts, sorted_parts.schema))
        .withColumnsRenamed({"turns": "turns_sha256", "loss": "loss_sha256"})
    )
