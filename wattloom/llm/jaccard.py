"""Exact Jaccard similarity self-join on word shingles, using count-vector R-trees.

A corpus does not fit in one tree, so shingle sets are partitioned into overlapping cells such that
every similar pair shares at least one cell. No step introduces false negatives:

1. Identical sets are deduplicated. Sets with too many shingles unique to them cannot match and are
   pruned; for most, checking part of the hash range is enough. Only the rest are stored in full.
2. The remaining shingles are counted exactly and sorted by ascending frequency. The first shingle
   that a similar pair shares is in the prefix of both sets, so a set is assigned only to the cells
   of its prefix shingles (prefix filtering). Boilerplate sorts last, so it does not cause skew.
3. Each cell is indexed with an R-tree, and pairs that pass its bound are verified on the shingles.

A cell too large for one task is split into blocks. Each block is first searched on its own, which
is enough to connect a cluster of near-duplicates. Only sets that are still disconnected are then
compared with every block, so the cost of a cluster is linear in its size rather than quadratic.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_or,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    explode_outer,
    greatest,
    inline,
    isnull,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from wattloom.functions.measures import alias_columns
from wattloom.llm.batches import batched_udf
from wattloom.llm.components import (
    min_per_component,
    connected_components,
    releasing_shuffles,
    union_components,
)
from wattloom.llm.expressions import fingerprint, null_to_empty
from wattloom.llm.rtree import CountTree, count_vectors
from wattloom.llm.shingles import intersection_sizes, set_digest, shingle_sets
from wattloom.operators.distribution import Lookup, join_lookup
from wattloom.storage.workspace import materialize

# For block sizing, a set's weight is 1 + size / _SHINGLES_PER_WEIGHT.
_SHINGLES_PER_WEIGHT = 4_096
# The first pass uses this many times more blocks, as a few dozen neighbors can connect a cluster.
_FIRST_PASS_SPLIT = 16
# Extra percentage of the hash range to screen, beyond the percentage a similar set may be missing.
_SCREENING_MARGIN_PERCENT = 10


@dataclass(frozen=True)
class SimilarityConfig:
    """Join settings. ``percent`` is the Jaccard threshold; ``block_sets`` never affects results."""

    shingle_words: int = 5
    percent: int = 80
    block_sets: int = 256

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "Shingles need a word, and the threshold must be from 1 to 100"
            )


def _row_key() -> Column:
    return fingerprint("doc_id", "text").alias("row_key")


def _shingle_set(config: SimilarityConfig, percent_kept: int) -> Column:
    """Return the text's shingle set as a struct of ``digest``, ``size`` and ``shingles``.

    ``shingles`` includes only hashes in the lowest ``percent_kept`` percent of the hash range.
    """
    max_hash = min(percent_kept, 100) * ((1 << 64) - 1) // 100 - (1 << 63)

    def shingle_batch(texts: pa.Array) -> list[tuple]:
        sets = shingle_sets(texts, config.shingle_words)
        return [
            (set_digest(s), len(s), s[: s.searchsorted(max_hash, "right")])
            for s in sets
        ]

    return_type = "digest struct<high long, low long>, size long, shingles array<long>"
    return batched_udf(shingle_batch, return_type)(null_to_empty("text")).alias("set")


def _classes(df: DataFrame) -> DataFrame:
    """Return one row per distinct non-empty set, with its ``copies`` count and ``first`` row."""
    first_row = F.min(struct(isnull("doc_id").alias("lacks_id"), "doc_id", "row_key"))
    grouped = df.filter(col("size") > 0).groupBy("digest", "size")
    return grouped.agg(*alias_columns(copies=count("*"), first=first_row))


def _suspects(
    docs: DataFrame, distinct_sets: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return one ``row_key`` per set, pruning sets known to have too many unshared shingles.

    Shingles are recomputed here because storing the hashes would take nearly as much space as the
    texts. With a plain ``explode``, Spark would compute them yet again to filter out empty sets.
    """
    unshared_counts = (
        docs.select(
            _shingle_set(config, 100 - config.percent + _SCREENING_MARGIN_PERCENT)
        )
        .select(
            alias_columns(
                owner=col("set.digest.high"), shingle=explode_outer("set.shingles")
            )
        )
        .filter("shingle IS NOT NULL")
        .groupBy("shingle")
        .agg(*alias_columns(owner=F.min("owner"), last_owner=F.max("owner")))
        .filter(col("owner") == col("last_owner"))
        .groupBy("owner")
        .count()
    )
    max_overlap = col("size") - coalesce("count", lit(0))
    return (
        distinct_sets.select(col("digest.high").alias("owner"), "size", "first.row_key")
        .join(unshared_counts, "owner", "left")
        .filter(100 * max_overlap >= config.percent * col("size"))
        .select("row_key")
    )


def _assign_cells(sets: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Assign sets to cells by prefix filtering. A shingle's cell is the lowest node containing it.

    Similar sets overlap in at least ``percent`` of each set, so at least that share of a set's
    shingles sorts at or after the first shared one. The bound is tighter for the smaller set of a
    pair. A set that also meets the tighter bound is an anchor of the cell, and every pair that must
    be found in that cell includes an anchor.
    """
    postings = sets.select("node", "size", explode("shingles").alias("shingle"))
    frequencies = postings.groupBy("shingle").agg(
        *alias_columns(holders=count("*"), cell=F.min("node"))
    )
    shared_shingles = Lookup(
        materialize(frequencies.filter("holders > 1")), ["shingle"], demand="holders"
    )
    frequency_window = Window.partitionBy("node").orderBy(desc("holders"), desc("cell"))
    remaining = col("remaining")
    size = col("size")
    percent = config.percent
    return (
        shared_shingles.join(postings, ["node"], "inner")
        .groupBy("node", "size", "holders", "cell")
        .count()
        .withColumn("remaining", F.sum("count").over(frequency_window))
        .filter(100 * remaining >= percent * size)
        .groupBy("node", "cell")
        .agg(
            bool_or((100 + percent) * remaining >= 2 * percent * size).alias(
                "is_anchor"
            ),
            F.max(1 + size / _SHINGLES_PER_WEIGHT).alias("weight"),
        )
    )


def _make_block_pair_search(
    percent: int, every_link: bool
) -> Callable[[pa.Table], pa.Table]:
    """Return an Arrow function that finds links between two blocks, or within a single block.

    Unless ``every_link`` is set, pairs that are already connected are skipped, and each set emits
    at most one link, to the lowest node known to be in its component.
    """

    def search_block_pair(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("root").combine_chunks()
        roots = tile["root"].to_numpy()
        blocks = tile["block"].to_numpy()
        query_block = tile["asking"][0].as_py()
        index_block = tile["indexed"][0].as_py()
        sets = [row.values.to_numpy() for row in tile["shingles"]]
        sizes = np.array([len(shingles) for shingles in sets])
        labels = np.searchsorted(roots, roots)
        links = [np.empty((2, 0), np.int64)]

        def filter_candidates(row: int, candidates: np.ndarray) -> np.ndarray:
            return candidates[
                (labels[candidates] != labels[row])
                & ((candidates < row) | (query_block != index_block))
            ]

        if query_block in blocks and index_block in blocks:
            tree = CountTree(count_vectors(sets), np.flatnonzero(blocks == index_block))
            for row, candidates in tree.search(
                np.flatnonzero(blocks == query_block), percent, filter_candidates
            ):
                overlap = intersection_sizes(
                    sets[row], [sets[candidate] for candidate in candidates]
                )
                matches = candidates[
                    100 * overlap
                    >= percent * (sizes[row] + sizes[candidates] - overlap)
                ]
                pairs = np.stack([matches, np.full_like(matches, row)])
                if every_link:
                    links.append(roots[pairs])
                else:
                    union_components(labels, *pairs)
        left, right = np.hstack([*links, np.stack([roots[labels], roots])])
        return pa.table({"left": left[left != right], "right": right[left != right]})

    return search_block_pair


class JaccardSelfJoin:
    """Jaccard similarity self-join of a DataFrame with ``doc_id`` and ``text`` columns.

    Each text is represented by its distinct shingles after lowercasing A to Z; a text with too few
    words forms a single shingle. Null or blank text has an empty set and is never linked. Texts are
    never truncated, and the threshold is inclusive. Rows with null or duplicate ids are processed
    normally. Other columns are ignored, and empty input produces empty results. Shingles are
    compared by their 64-bit hashes.
    """

    def __init__(self, docs: DataFrame, config: SimilarityConfig = SimilarityConfig()):
        self._spark = docs.sparkSession
        self._docs = docs
        self._similarity = config
        keyed_docs = docs.select("doc_id", "text", _row_key())
        with releasing_shuffles(self._spark):
            shingled = keyed_docs.select(
                "doc_id", "row_key", _shingle_set(config, percent_kept=0)
            )
            rows = shingled.select("doc_id", "row_key", "set.digest", "set.size")
            self._rows = materialize(rows)
            self._classes = materialize(_classes(self._rows))
            candidates = materialize(_suspects(keyed_docs, self._classes, config))
            self._sets = materialize(
                join_lookup(keyed_docs, candidates, ["row_key"], ["doc_id"], "inner")
                .select(_shingle_set(config, percent_kept=100))
                .select("set.*")
                .dropDuplicates(["digest"])
                .withColumn("node", monotonically_increasing_id())
            )
            self._members = self._in_live_cells(
                materialize(_assign_cells(self._sets, config))
            )

    def _blocks_for(self, total_weight: Column, num_sets: Column) -> Column:
        """Return the number of blocks needed for the given total weight and number of sets."""
        return ceil(least(total_weight / self._similarity.block_sets, num_sets / 2))

    def _in_live_cells(self, members: DataFrame) -> DataFrame:
        """Keep members of cells that can contain a link, and add each cell's ``blocks`` count."""
        num_sets = count("*")
        cell_stats = members.groupBy("cell").agg(
            *alias_columns(
                sets=num_sets,
                blocks=self._blocks_for(F.sum("weight"), num_sets),
                is_live=(num_sets > 1) & bool_or("is_anchor"),
            )
        )
        active_cells = Lookup(
            materialize(cell_stats.filter("is_live").drop("is_live")),
            ["cell"],
            demand="sets",
        )
        return active_cells.join(members, ["node"], "inner").drop("sets")

    def _search(
        self, members: DataFrame, tiles: Column, every_link: bool = False
    ) -> DataFrame:
        """Replicate each set to its ``tiles`` (block pairs), search them and materialize links."""
        search_fn = _make_block_pair_search(self._similarity.percent, every_link)
        return materialize(
            members.join(self._sets.select("node", "shingles"), "node")
            .select("cell", "root", "shingles", inline(tiles))
            .groupBy("cell", "asking", "indexed")
            .applyInArrow(search_fn, "left long, right long")
        )

    def _search_within_blocks(self) -> DataFrame:
        """Search each block independently.

        In a split cell, each set is hashed to two small blocks, so the overlap connects the blocks.
        """
        num_blocks = when(
            col("blocks") > 1, col("blocks") * _FIRST_PASS_SPLIT
        ).otherwise(1)
        block_ids = [pmod(xxhash64("node", lit(salt)), num_blocks) for salt in range(2)]
        tiles = transform(
            array_distinct(array(block_ids)),
            lambda block: struct(
                alias_columns(block=block, asking=block, indexed=block)
            ),
        )
        return self._search(self._members.withColumn("root", col("node")), tiles)

    def _search_across_blocks(
        self, members: DataFrame, every_link: bool = False
    ) -> DataFrame:
        """Compare each cell's query sets with all sets in that cell.

        Any missing link has an endpoint that is an anchor, and an endpoint outside the cell's
        largest known component. The query sets are therefore either the anchors or the sets outside
        that component, whichever are fewer.
        """
        component_stats = members.groupBy("cell", "root").agg(
            *alias_columns(
                sets=count("*"), anchors=count_if("is_anchor"), weight=F.sum("weight")
            )
        )
        num_sets = F.sum("sets")
        num_anchors = F.sum("anchors")
        num_outside_largest = num_sets - F.max("sets")
        num_queries = least(num_anchors, num_outside_largest)
        mean_weight = F.sum("weight") / num_sets
        cell_stats = component_stats.groupBy("cell").agg(
            *alias_columns(
                sets=num_sets,
                settled_root=when(
                    num_outside_largest <= num_anchors, max_by("root", "sets")
                ),
                open_blocks=self._blocks_for(num_queries * mean_weight, num_queries),
                other_blocks=self._blocks_for(
                    (num_sets - num_queries) * mean_weight, num_sets - num_queries
                ),
            )
        )
        pending_cells = Lookup(
            materialize(cell_stats.filter("open_blocks > 0")), ["cell"], demand="sets"
        )
        if not pending_cells.size:
            return members.selectExpr("node AS left", "root AS right").limit(0)

        query_blocks = col("open_blocks")
        other_blocks = col("other_blocks")
        node_hash = xxhash64("node")
        is_query = coalesce(col("root") != col("settled_root"), col("is_anchor"))
        block = when(is_query, pmod(node_hash, query_blocks)).otherwise(
            query_blocks + pmod(node_hash, other_blocks)
        )
        tiles = transform(
            sequence(
                lit(0),
                when(is_query, query_blocks + other_blocks).otherwise(query_blocks) - 1,
            ),
            lambda partner: struct(
                alias_columns(
                    block=block,
                    asking=least(block, partner),
                    indexed=greatest(block, partner),
                )
            ),
        )
        return self._search(
            pending_cells.join(members, ["node"], "inner"), tiles, every_link
        )

    def _spanning_links(self) -> DataFrame:
        """Return enough links to produce the same connected components as the full link set."""
        roots = connected_components(self._search_within_blocks())
        split_cell_members = (
            self._members.filter("blocks > 1")
            .join(roots, "node", "left")
            .withColumn("root", coalesce("root", "node"))
        )
        return self._search_across_blocks(split_cell_members).union(
            roots.select("node", "root")
        )

    def _nodes(self) -> DataFrame:
        return self._sets.select("node", "digest").join(self._classes, "digest")

    def _with_first(self, distinct_sets: DataFrame) -> DataFrame:
        """Join every row to its set's ``first`` row, or null if it is not in ``distinct_sets``."""
        lookup = Lookup(
            distinct_sets.select("digest", "copies", "first"),
            ["digest"],
            demand="copies",
        )
        rows, is_empty = self._rows, col("size") == 0
        joined = lookup.join(rows.filter(~is_empty), ["row_key"])
        return joined.unionByName(rows.filter(is_empty), allowMissingColumns=True)

    def _grouped_rows(self) -> DataFrame:
        with releasing_shuffles(self._spark):
            linked_sets = min_per_component(
                self._nodes(), self._spanning_links(), "first"
            ).drop("node")
            duplicates = linked_sets.unionByName(self._classes.filter("copies > 1"))
            first_rows = duplicates.groupBy("digest", "copies").agg(
                F.min("first").alias("first")
            )
            return self._with_first(materialize(first_rows))

    def components(self) -> DataFrame:
        """Return ``doc_id``, ``n_shingles`` and ``component_id`` for each input row.

        ``component_id`` is the smallest id in the row's connected component, including its own. It
        is null only if every id in the component is null.
        """
        component_id = coalesce("first.doc_id", "doc_id")
        return self._grouped_rows().select(
            "doc_id", *alias_columns(n_shingles=col("size"), component_id=component_id)
        )

    def survivors(self) -> DataFrame:
        """Deduplicate to one unchanged copy of the row with the smallest id in each component."""
        rows = self._grouped_rows()
        duplicate_keys = (
            rows.filter(col("row_key") != col("first.row_key"))
            .select("row_key")
            .distinct()
        )
        keyed_docs = self._docs.select(_row_key(), struct("*").alias("row"))
        return (
            keyed_docs.dropDuplicates(["row_key"])
            .join(duplicate_keys, "row_key", "anti")
            .select("row.*")
        )

    def representatives(self) -> DataFrame:
        """Return each input row's ``doc_id`` and the smallest id with the same non-empty set."""
        rows = self._with_first(self._classes.filter("copies > 1"))
        return rows.select(
            "doc_id",
            *alias_columns(representative_id=coalesce("first.doc_id", "doc_id")),
        )

    def links(self) -> DataFrame:
        """Return each similar pair of representatives once, ordered as ``left_id``, ``right_id``.

        Unlike ``components``, this is quadratic in the number of distinct sets in a cluster of
        near-duplicates.
        """
        singletons = self._members.withColumn("root", col("node"))
        edges = self._search_across_blocks(singletons, every_link=True)
        endpoints = alias_columns(
            node=least("left", "right"), other=greatest("left", "right")
        )
        id_lookup = Lookup(
            materialize(self._nodes().select("node", "first.doc_id")), ["node"]
        )
        with_one_id = id_lookup.join(edges.select(endpoints).distinct(), ["other"])
        id_pairs = id_lookup.join(
            with_one_id.selectExpr("other AS node", "doc_id AS other_id"), ["other_id"]
        )
        id_columns = "doc_id", "other_id"
        return id_pairs.select(
            alias_columns(left_id=least(*id_columns), right_id=greatest(*id_columns))
        )
