"""Mix data sources to target weights using weighted fair queueing.

Each source is a queue of shuffled documents, repeated up to ``max_epochs`` times. An entry's
virtual finish time is its source's cumulative token count divided by the source's target. Sorting
all entries by finish time interleaves the sources so that every prefix has the target proportions.
The mix is the prefix that fits the token budget.

Only IDs and sizes are sorted. All running totals are range-partitioned, so neither a heavily skewed
source nor millions of distinct sources end up in a single task.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    explode,
    get,
    greatest,
    least,
    lit,
    sequence,
    struct,
    when,
    xxhash64,
)

from wattloom.llm.expressions import fingerprint, word_count
from wattloom.operators.distribution import join_lookup
from wattloom.operators.running import with_running_totals
from wattloom.storage.workspace import materialize

# Maps a source's name and zero-based position (code point order, nulls last) to its weight.
Weighting = Callable[[Column, Column], Column]


def named_weights(
    weights: Mapping[str | None, float], default: float = 0.0
) -> Weighting:
    """Assign weights by source name, using ``default`` for unlisted sources."""

    def get_weight(source: Column, position: Column) -> Column:
        cases = [when(source.eqNullSafe(name), float(w)) for name, w in weights.items()]
        return coalesce(*cases, lit(float(default)))

    return get_weight


def cyclic_weights(*weights: float) -> Weighting:
    """Assign weights round-robin to sources sorted by name."""
    return lambda source, position: get(
        lit([float(weight) for weight in weights]),
        (position % len(weights)).cast("int"),
    )


@dataclass(frozen=True)
class MixConfig:
    """Mix settings. ``budget`` is in tokens counted by ``size`` and defaults to the corpus size."""

    weighting: Weighting
    budget: int | None = None
    max_epochs: int = 3
    seed: int = 0
    size: Callable[[Column], Column] = word_count

    def __post_init__(self):
        if self.max_epochs < 1:
            raise ValueError("max_epochs must be at least 1")


def _compute_source_targets(
    doc_sizes_df: DataFrame, config: MixConfig
) -> tuple[DataFrame, int]:
    """Return each source's size, target and total size of preceding sources, plus the budget.

    Targets are allocated by water-filling. A source saturates when the level (tokens per unit of
    weight) reaches its capacity divided by its weight. With sources sorted by that ratio, each
    gives a candidate level that would use the whole budget if only the preceding sources were
    saturated. Repeatedly redistributing the excess converges to the maximum candidate level.
    """
    size = col("source_size")
    weight = col("weight")
    ranked_df = with_running_totals(
        doc_sizes_df.groupBy("source").agg(F.sum("size").alias("source_size")),
        [asc_nulls_last("source")],
        {"rank": lit(1), "size_through": size},
    )
    raw_weight = config.weighting(col("source"), col("rank") - 1)
    sources_df = materialize(
        ranked_df.withColumn("weight", greatest(raw_weight, lit(0.0)))
    )
    total_size, total_weight = sources_df.agg(F.sum(size), F.sum(weight)).first()
    budget = (total_size or 0) if config.budget is None else config.budget

    capacity = size * config.max_epochs
    cumulative_df = with_running_totals(
        sources_df.filter(weight > 0),
        [capacity / weight, "rank"],
        {"capacity_through": capacity, "weight_through": weight},
    )
    remaining_budget = budget - (col("capacity_through") - capacity)
    remaining_weight = greatest(
        lit(total_weight) - (col("weight_through") - weight), weight
    )
    level = (
        cumulative_df.agg(F.max(remaining_budget / remaining_weight)).first()[0] or 0.0
    )
    targets_df = sources_df.select(
        "source",
        size,
        least(capacity.cast("double"), weight * level).alias("target"),
        (col("size_through") - size).alias("size_before"),
    )
    return targets_df, budget


def _row_key() -> Column:
    return fingerprint("doc_id", "source", "text").alias("row_key")


def _build_mix_schedule(
    docs: DataFrame, config: MixConfig
) -> tuple[DataFrame, DataFrame]:
    """Return all rows with a unique ``ticket``, and the mix entries with their ``position``."""
    size = col("size")
    doc_size = greatest(config.size(col("text")).cast("long"), lit(0)).alias("size")
    doc_sizes_df = materialize(docs.select("doc_id", "source", doc_size, _row_key()))
    targets_df, budget = _compute_source_targets(doc_sizes_df, config)

    shuffled_df = with_running_totals(
        doc_sizes_df,
        [asc_nulls_last("source"), xxhash64(lit(config.seed), "row_key"), "row_key"],
        {"ticket": lit(1), "size_through": size},
    )
    queued_df = materialize(
        join_lookup(shuffled_df, targets_df, ["source"], ["ticket"])
    )

    cum_size = (
        col("epoch") * col("source_size") + col("size_through") - col("size_before")
    )
    entries_df = (
        queued_df.filter((size > 0) & (col("target") > 0))
        .withColumn("epoch", explode(sequence(lit(0), lit(config.max_epochs - 1))))
        .select(
            "ticket", "row_key", size, (cum_size / col("target")).alias("finish_time")
        )
    )
    schedule_df = with_running_totals(
        entries_df, ["finish_time", "ticket"], {"position": lit(1), "spent": size}
    )
    return queued_df, schedule_df.filter(col("spent") <= budget)


def plan_mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return the sampled token count (``taken``) and number of ``copies`` for each input row.

    The other columns are ``doc_id``, ``size``, ``source`` and the source's ``source_size`` and
    ``target``. The budget is allocated by weight, with each target capped at ``max_epochs`` times
    the source's size and the excess redistributed to other sources. Documents are never truncated,
    and the mix never exceeds the budget. Ties in finish time are broken by source name. Results are
    deterministic regardless of partitioning.

    A null source is treated as its own source. Null and empty texts have size 0 and are never
    sampled. Rows with null or duplicate IDs are treated as ordinary documents. Other columns are
    ignored, and empty input produces an empty result.
    """
    queued_df, schedule_df = _build_mix_schedule(docs, config)
    copies = coalesce("count", lit(0))
    return queued_df.join(
        schedule_df.groupBy("ticket").count(), "ticket", "left"
    ).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (copies * col("size")).alias("taken"),
        copies.alias("copies"),
        "source",
    )


def mix_documents(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return the rows sampled by ``plan_mix``, unchanged, once per copy and in mix order."""
    _, schedule_df = _build_mix_schedule(docs, config)
    deduped_df = docs.select(_row_key(), struct("*").alias("row")).dropDuplicates(
        ["row_key"]
    )
    mixed_df = deduped_df.join(schedule_df.select("row_key", "position"), "row_key")
    return mixed_df.orderBy("position").select("row.*")
