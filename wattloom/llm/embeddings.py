"""Near-duplicate embedding detection using one small-world graph index per shard.

Identical vectors are deduplicated before being hash-partitioned into shards of bounded size, so
large duplicate clusters cannot skew a shard. Each shard's graph is built once and materialized.
Every vector then queries every shard: a task takes a pair of shards and searches each with the
other's vectors, after increasing the beam width until a recall audit against brute force passes.
Cosine similarities are verified in double precision.

A task emits at most one row per vector, with a link count and one spanning link, so a cluster of
near-duplicates is never written out pair by pair. The trade-off is that the number of tasks is
quadratic in the number of shards: keep shards as large as memory allows. Disk usage is not
quadratic. Shard pairs run in waves, each of which writes its output and releases its shuffle, so
only a few copies of a vector are in flight at a time and a lost executor costs at most one wave.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    exists,
    explode,
    forall,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    shiftright,
    size,
)

from wattloom.functions.measures import alias_columns
from wattloom.llm.batches import lengths_to_offsets, sorted_distinct
from wattloom.llm.components import (
    min_per_component,
    releasing_shuffles,
    union_components,
)
from wattloom.llm.expressions import fingerprint
from wattloom.llm.small_world import SmallWorld, normalize_rows
from wattloom.operators.distribution import Lookup, fixed_task_count
from wattloom.storage.workspace import materialize, new_scratch_folder

_MAX_BEAM_WIDTH = 1_024
_PROBE_BATCH_SIZE = 32
_MIN_ROUNDS_PER_WAVE = 3
_LINKS_SCHEMA = "left long, right long, n_links long, recall double"


@dataclass(frozen=True)
class VectorSearchConfig:
    """Settings for linking vectors with a cosine similarity of at least ``threshold``.

    A shard holds about ``shard_values`` values, by default 65,536 vectors of 64 dimensions. Each
    search direction must reach ``recall`` on ``audit_probes`` probe vectors. A link is missed only
    if both directions miss it.
    """

    threshold: float = 0.95
    recall: float = 0.97
    first_beam: int = 32
    audit_probes: int = 512
    shard_values: int = 1 << 22


def _is_valid_vector(vector: Column) -> Column:
    is_finite = forall(vector, lambda value: (F.abs(value) < math.inf).eqNullSafe(True))
    return (is_finite & exists(vector, lambda value: value != 0)).eqNullSafe(True)


def _unit_vectors(shard: pa.Table) -> np.ndarray:
    values = shard["embedding"].combine_chunks().flatten().to_numpy()
    return normalize_rows(values.reshape(len(shard), -1))


def _slot_dtype(shard: pa.Table) -> np.dtype:
    """Return the smallest dtype for a shard's neighbor indices, to minimize shuffle size."""
    return np.min_scalar_type(len(shard))


def _make_graph_builder(threshold: float) -> Callable[[pa.Table], pa.Table]:
    def build_graph(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("draw")
        graph = SmallWorld.build(_unit_vectors(shard), threshold)
        layers = [layer.astype(_slot_dtype(shard)) for layer in graph.layers]
        links = [
            b"".join(layer[slot].tobytes() for layer in layers if slot < len(layer))
            for slot in range(len(shard))
        ]
        graph_columns = {
            "slot": np.arange(len(shard)),
            "hub": graph.hubs,
            "links": pa.array(links),
        }
        return pa.table(dict(zip(shard.column_names, shard.columns)) | graph_columns)

    return build_graph


def _load_graph(shard: pa.Table) -> SmallWorld:
    """Deserialize a graph from rows sorted by slot. The last row has only the bottom layer."""
    packed = np.frombuffer(b"".join(shard["links"].to_pylist()), _slot_dtype(shard))
    neighbors = packed.astype(np.int32)
    lengths = pc.binary_length(shard["links"]).to_numpy() // packed.itemsize
    starts = lengths_to_offsets(lengths)[:-1]
    width = lengths[-1]
    layers = [
        neighbors[
            (starts[lengths > layer_offset] + layer_offset)[:, None] + np.arange(width)
        ]
        for layer_offset in range(0, lengths[0], width)
    ]
    return SmallWorld(_unit_vectors(shard), layers, shard["hub"].to_numpy())


def tune_beam_width(
    graph: SmallWorld, queries: np.ndarray, config: VectorSearchConfig
) -> tuple[int | None, float]:
    """Return the first beam width that meets the recall target, and its recall against brute force.

    Few real queries have a match, so half the probes are indexed vectors rotated to just within
    the threshold, which is the hardest case. If no width meets the target, the returned width is
    None, meaning exhaustive search.
    """
    rng = np.random.default_rng(len(queries))
    sample_size = max(config.audit_probes // 2, 1)
    origins = rng.choice(graph.vectors, sample_size)
    orthogonal = rng.standard_normal(origins.shape)
    orthogonal -= origins * (orthogonal * origins).sum(axis=1, keepdims=True)
    orthogonal /= np.linalg.norm(orthogonal, axis=1, keepdims=True).clip(min=1e-12)
    angle = 0.99 * math.acos(config.threshold)
    rotated = normalize_rows(math.cos(angle) * origins + math.sin(angle) * orthogonal)
    probes = np.vstack(
        [rotated, rng.choice(queries, min(sample_size, len(queries)), replace=False)]
    )

    batches = np.array_split(probes, math.ceil(len(probes) / _PROBE_BATCH_SIZE))
    true_counts = np.hstack(
        [(batch @ graph.vectors.T >= config.threshold).sum(axis=1) for batch in batches]
    )
    probes = probes[true_counts > 0]
    true_counts = true_counts[true_counts > 0]
    beam_width = config.first_beam
    while len(probes) and beam_width <= _MAX_BEAM_WIDTH:
        found_counts = np.zeros(len(probes))
        for probe_indices, _ in graph.within(probes, config.threshold, beam_width):
            found_counts += np.bincount(probe_indices, minlength=len(probes))
        if (recall := float(np.mean(found_counts / true_counts))) >= config.recall:
            return beam_width, recall
        beam_width = math.ceil(1.5 * beam_width)
    return None, 1.0


def _find_bidirectional_links(
    left: SmallWorld,
    right: SmallWorld,
    threshold: float,
    beam_widths: tuple[int | None, int | None],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of distinct (``left``, ``right``) slot pairs found in either search direction.

    A query that reaches a hub is verified against all its members. The (query, hub) keys therefore
    identify exactly which pairs the forward search found, so the reverse results can be
    deduplicated without holding every pair of a large cluster in memory.
    """

    def encode_hub_keys(left_slots: np.ndarray, right_slots: np.ndarray) -> np.ndarray:
        return right.hubs[right_slots] * len(left.vectors) + left_slots

    # A sentinel greater than any key keeps every binary search result in bounds.
    key_batches = [np.array([len(left.vectors) * len(right.vectors)])]
    for left_slots, right_slots in right.within(
        left.vectors, threshold, beam_widths[0]
    ):
        key_batches.append(sorted_distinct(encode_hub_keys(left_slots, right_slots)))
        yield left_slots, right_slots
    seen_keys = np.concatenate(key_batches)
    key_batches.clear()
    seen_keys.sort()
    for right_slots, left_slots in left.within(
        right.vectors, threshold, beam_widths[1]
    ):
        keys = encode_hub_keys(left_slots, right_slots)
        is_new = seen_keys[np.searchsorted(seen_keys, keys)] != keys
        yield left_slots[is_new], right_slots[is_new]


def _make_shard_pair_search(
    config: VectorSearchConfig,
) -> Callable[[pa.Table], pa.Table]:
    """Return an Arrow function that finds links between two shards, or within a single shard."""

    def search_shard_pair(table: pa.Table) -> pa.Table:
        table = table.sort_by([("shard", "ascending"), ("slot", "ascending")])
        shard_ids, nodes, copies = (
            table[name].to_numpy() for name in ("shard", "node", "copies")
        )
        shard_pair = sorted([table["shard"][0].as_py(), table["partner"][0].as_py()])
        shard_rows = [np.flatnonzero(shard_ids == shard_id) for shard_id in shard_pair]
        labels = np.arange(len(table))
        link_counts = np.zeros(len(table), np.int64)
        recall = 1.0
        graphs = [_load_graph(table.take(rows)) for rows in shard_rows if len(rows)]

        if len(graphs) == 2:
            left, right = graphs
            forward_tuning = tune_beam_width(right, left.vectors, config)
            reverse_tuning = tune_beam_width(left, right.vectors, config)
            beam_widths, recalls = zip(forward_tuning, reverse_tuning)
            recall = min(recalls)
            for left_slots, right_slots in _find_bidirectional_links(
                left, right, config.threshold, beam_widths
            ):
                left_rows = shard_rows[0][left_slots]
                right_rows = shard_rows[1][right_slots]
                # Searching a shard against itself finds each pair in both orders; keep only one.
                is_ordered = left_rows < right_rows
                left_rows = left_rows[is_ordered]
                right_rows = right_rows[is_ordered]
                np.add.at(link_counts, left_rows, copies[right_rows])
                np.add.at(link_counts, right_rows, copies[left_rows])
                union_components(labels, left_rows, right_rows)

        # Always emit the first row, so that recall is recorded even when no links are found.
        output_mask = (link_counts > 0) | (np.arange(len(table)) == 0)
        columns = {"left": nodes, "right": nodes[labels], "n_links": link_counts}
        return pa.table(columns | {"recall": np.full(len(table), recall)}).filter(
            output_mask
        )

    return search_shard_pair


def schedule_waves(num_shards: int, num_cores: int) -> list[range]:
    """Group round-robin rounds into waves just large enough to give every core a shard pair.

    In round ``r``, shard ``s`` is paired with shard ``(r - s) % num_shards``. Each shard is thus
    shuffled once per round, and paired exactly once with every shard, including itself.
    """
    wave_size = max(math.ceil(2 * num_cores / num_shards), _MIN_ROUNDS_PER_WAVE)
    return [
        range(start, min(start + wave_size, num_shards))
        for start in range(0, num_shards, wave_size)
    ]


def _search_all_shards(
    distinct_vectors: DataFrame, config: VectorSearchConfig
) -> DataFrame:
    """Return each linked node as ``left``, with ``n_links`` and a spanning link, per shard pair."""
    spark = distinct_vectors.sparkSession
    total_values = distinct_vectors.agg(F.sum("dimensions")).first()[0] or 0
    num_cores = spark.sparkContext.defaultParallelism
    num_shards = max(
        math.ceil(total_values / config.shard_values), math.isqrt(2 * num_cores)
    )
    max_tasks = 16 * fixed_task_count(spark)

    def group_by_task(df: DataFrame, group_id: Column, num_groups: int, *keys: str):
        """Group rows with round-robin task assignment, since hashing large groups risks skew."""
        num_tasks = min(num_groups, max_tasks)
        partitioned = df.withColumn(
            "task", (group_id % num_tasks).cast("int")
        ).repartitionById(num_tasks, "task")
        return partitioned.groupBy("task", "dimensions", *keys)

    shard, partner = col("shard"), col("partner")
    shard_columns = alias_columns(
        shard=pmod("digest.high", lit(num_shards)), draw=col("digest.low")
    )
    sharded = distinct_vectors.select(
        "node", "copies", "embedding", "dimensions", *shard_columns
    )
    extra_fields = "task int, slot long, hub long, links binary"
    graph_schema = f"{sharded.schema.toNullable().toDDL()}, {extra_fields}"
    graphs = materialize(
        group_by_task(sharded, shard, num_shards, "shard")
        .applyInArrow(_make_graph_builder(config.threshold), graph_schema)
        .drop("task", "draw")
    )

    # Paired shards are symmetric about round_id / 2, so the distance from it identifies the pair.
    round_id = col("turn")
    pairs_per_round = num_shards // 2 + 1
    distances = [
        pmod(shiftright(round_id, 1) - side, lit(num_shards))
        for side in (shard, partner)
    ]
    output_dir = new_scratch_folder(spark)
    for rounds in schedule_waves(num_shards, num_cores):
        paired = (
            graphs.withColumn(
                "turn", explode(sequence(lit(rounds[0]), lit(rounds[-1])))
            )
            .withColumn("partner", pmod(round_id - shard, lit(num_shards)))
            .withColumn("pair", round_id * pairs_per_round + least(*distances))
        )
        pairs = group_by_task(
            paired, col("pair"), len(rounds) * pairs_per_round, "pair"
        )
        pairs.applyInArrow(
            _make_shard_pair_search(config), _LINKS_SCHEMA
        ).write.parquet(f"{output_dir}/{rounds[0]}")
    return spark.read.schema(_LINKS_SCHEMA).parquet(
        output_dir, recursiveFileLookup=True
    )


def find_near_duplicate_vectors(
    vectors: DataFrame, config: VectorSearchConfig = VectorSearchConfig()
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each input row.

    ``n_links`` counts the other rows directly linked to the row, including exact duplicates.
    ``component_id`` is the smallest id in its connected component, and the row with that id is
    marked as kept. ``audited_recall`` is the lowest recall measured by any search.

    Vectors that are null, empty or zero, or contain a null or non-finite value, are never linked.
    Vectors of different dimensions are never linked to each other. Rows with duplicate ids are
    processed normally, and a row with a null id is never marked as kept. Other columns are ignored,
    and empty input produces an empty result.
    """
    fingerprinted = vectors.select(
        "vec_id",
        "embedding",
        *alias_columns(
            digest=fingerprint("embedding"),
            is_usable=_is_valid_vector(col("embedding")),
        ),
    )
    valid_vectors = fingerprinted.filter("is_usable")
    with releasing_shuffles(vectors.sparkSession):
        distinct_vectors = materialize(
            valid_vectors.groupBy("digest", "embedding")
            .agg(*alias_columns(copies=count("*"), first_id=F.min("vec_id")))
            .withColumn("dimensions", size("embedding"))
            .withColumn("node", monotonically_increasing_id())
        )
        links = _search_all_shards(distinct_vectors, config)
        nodes = distinct_vectors.select("node", "digest", "copies", "first_id")
        node_ids = nodes.selectExpr("node", "first_id AS least_id")
        component_ids = min_per_component(node_ids, links, "least_id")
        link_counts = links.groupBy(col("left").alias("node")).agg(
            F.sum("n_links").alias("n_links")
        )
        n_links = coalesce("n_links", lit(0)) + col("copies") - 1
        duplicates = materialize(
            nodes.join(component_ids, "node", "left")
            .join(link_counts, "node", "left")
            .withColumns(
                {"n_links": n_links, "first_id": least("first_id", "least_id")}
            )
            .filter("n_links > 0")
        )
    min_recall = links.agg(F.min("recall")).first()[0]

    annotated = Lookup(duplicates, ["digest"], demand="copies").join(
        valid_vectors, ["vec_id"]
    )
    component_id = coalesce("first_id", "vec_id")
    return annotated.unionByName(
        fingerprinted.filter("NOT is_usable"), allowMissingColumns=True
    ).select(
        "vec_id",
        *alias_columns(
            n_links=coalesce("n_links", lit(0)),
            component_id=component_id,
            kept=(col("vec_id") == component_id).eqNullSafe(True),
            audited_recall=lit(min_recall).cast("double"),
        ),
    )
