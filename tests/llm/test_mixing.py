import random
from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql.functions import col, lit

from tests.llm.samples import make_df, sort_rows
from wattloom.llm.mixing import (
    MixConfig,
    cyclic_weights,
    mix_documents,
    named_weights,
    plan_mix,
)
from wattloom.operators.running import with_running_totals

SCHEMA = "doc_id long, text string, source string"
RECIPE = MixConfig(cyclic_weights(1, 2, 3))


@pytest.fixture(scope="module")
def scattered(cramped_spark):
    """Return a session with broadcast joins and AQE partition coalescing disabled."""
    session = cramped_spark.newSession()
    for key, value in cramped_spark.conf.getAll.items():
        if key.startswith("spark.wattloom"):
            session.conf.set(key, value)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


def make_skewed_rows():
    rng = random.Random(0)
    sources = ["B"] * 300 + ["a"] * 3 + ["b"] * 25 + ["é"] * 60 + [None] * 40
    rows = [(n, "w " * rng.randint(1, 30), source) for n, source in enumerate(sources)]
    return [*rows, rows[0], (None, "x y", "b"), (900, None, "b"), (901, "", "void")]


def redistribute_budget(sizes, weights, budget):
    capped = set()
    while True:
        remaining = budget - sum(3 * sizes[source] for source in capped)
        scale = remaining / sum(
            weight for source, weight in weights.items() if source not in capped
        )
        over_capacity = {
            source for source in sizes if scale * weights[source] > 3 * sizes[source]
        }
        if over_capacity <= capped:
            return {
                source: min(3 * sizes[source], scale * weights[source])
                for source in sizes
            }
        capped |= over_capacity


def test_running_totals_span_partitions(scattered):
    df = scattered.range(500).select((499 - col("id")).alias("n"))
    totals_df = with_running_totals(df, ["n"], {"total": col("n"), "place": lit(1)})
    assert sorted(totals_df.collect()) == list(
        zip(range(500), accumulate(range(500)), range(1, 501))
    )


def test_sources_reach_redistributed_targets_regardless_of_partitioning(
    spark, scattered
):
    rows = make_skewed_rows()
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len((text or "").split())
    weights = {"B": 1, "a": 2, "b": 3, "void": 1, "é": 2, None: 3}
    targets = redistribute_budget(sizes, weights, sizes.total())

    plan = plan_mix(make_df(spark, rows, SCHEMA), RECIPE).collect()
    assert Counter(row.doc_id for row in plan) == Counter(row[0] for row in rows)
    assert {row.source: row.source_size for row in plan} == sizes
    assert {row.source: row.target for row in plan} == pytest.approx(targets)
    assert targets["a"] == 3 * sizes["a"] and targets["b"] == 3 * sizes["b"]
    assert all(row.taken == row.copies * row.size <= 3 * row.size for row in plan)
    assert 0 <= sizes.total() - sum(row.taken for row in plan) < 30
    for source, target in targets.items():
        source_rows = [row for row in plan if row.source == source and row.size]
        assert abs(sum(row.taken for row in source_rows) - target) <= 60
        assert len({row.copies for row in source_rows}) <= 2

    repartitioned_plan = (
        plan_mix(make_df(scattered, rows[::-1], SCHEMA), RECIPE)
        .drop("target")
        .collect()
    )
    assert sort_rows(repartitioned_plan) == sort_rows(row[:3] + row[4:] for row in plan)


def test_every_prefix_of_the_mix_has_the_target_proportions(spark):
    rows = [(n, "one two", "abc"[n % 3]) for n in range(90)] + [(0, "one two", "a")]
    docs_df = make_df(spark, rows, SCHEMA)
    config = MixConfig(named_weights({"a": 3, "b": 1}), budget=200)
    mixed_df = mix_documents(docs_df, config)
    mixed_rows = mixed_df.collect()
    assert mixed_df.columns == docs_df.columns
    assert Counter(row.source for row in mixed_rows) == {"a": 75, "b": 25}
    running_b_counts = accumulate(row.source == "b" for row in mixed_rows)
    assert all(
        abs(count - position / 4) <= 1
        for position, count in enumerate(running_b_counts, 1)
    )
    planned_copies = plan_mix(docs_df, config).groupBy("doc_id").sum("copies").collect()
    assert Counter(row.doc_id for row in mixed_rows) == +Counter(dict(planned_copies))


def test_budget_above_total_capacity_uses_max_epochs(spark):
    docs_df = make_df(spark, [(1, "w " * 200_000, "a"), (2, "w", None)], SCHEMA)
    plan_df = plan_mix(
        docs_df, MixConfig(named_weights({None: 5}, default=1), budget=10**12)
    )
    assert sort_rows(plan_df.select("doc_id", "taken").collect()) == [
        (1, 600_000),
        (2, 3),
    ]


def test_input_without_words_produces_empty_mix(spark):
    assert plan_mix(make_df(spark, [], SCHEMA), RECIPE).collect() == []
    plan_df = plan_mix(make_df(spark, [(None, None, None)], SCHEMA), RECIPE)
    assert sort_rows(plan_df.collect()) == [(None, 0, 0, 0.0, 0, 0, None)]
