import math

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.brute_force import component_labels
from tests.llm.samples import make_df, sort_rows
from wattloom.llm import embeddings
from wattloom.llm.embeddings import (
    VectorSearchConfig,
    tune_beam_width,
    find_near_duplicate_vectors,
    schedule_waves,
)
from wattloom.llm.small_world import SmallWorld, normalize_rows

SCHEMA = "vec_id long, embedding array<float>"


def make_test_vectors(count: int) -> np.ndarray:
    """Generate random vectors with duplicates, near-threshold pairs, a chain and a dense cluster.

    The cluster holds about a third of the vectors.
    """
    rng = np.random.default_rng(0)
    base = rng.standard_normal((count, 32))
    noisy = base[:150] + rng.uniform(0.05, 0.45, (150, 1)) * rng.standard_normal(
        (150, 32)
    )
    cluster = base[-1] + 0.22 * rng.standard_normal((count // 2, 32))
    angles = np.arange(12)[:, None] * 0.2
    chain = np.cos(angles) * base[-2] + np.sin(angles) * base[-3]
    vectors = np.vstack(
        [base, noisy, cluster, chain, base[:20], base[:5], 2 * base[200:210]]
    )
    return rng.permutation(vectors).astype(np.float32)


def search_pairs(graph, queries, beam_width):
    batches = graph.within(queries, 0.95, beam_width)
    return [
        pair
        for rows, matches in batches
        for pair in zip(rows.tolist(), matches.tolist())
    ]


def test_tuning_increases_beam_width_until_target_recall():
    vectors = normalize_rows(make_test_vectors(3_000))
    graph = SmallWorld.build(vectors[::2], 0.95)
    beam_width, recall = tune_beam_width(
        graph, vectors[1::2], VectorSearchConfig(first_beam=1, recall=0.99)
    )
    expected = set(
        map(tuple, np.argwhere(vectors[1::2] @ vectors[::2].T >= 0.95).tolist())
    )
    actual = search_pairs(graph, vectors[1::2], beam_width)
    assert len(graph.layers) > 1 and beam_width > 1 and recall >= 0.99
    assert len(set(actual)) == len(actual) and set(actual) <= expected
    assert len({row for row, _ in actual}) >= 0.97 * len({row for row, _ in expected})
    assert set(search_pairs(graph, vectors[1::2], None)) == expected


@pytest.mark.parametrize("shards", [1, 2])
@pytest.mark.parametrize("step", [0.3, 0.04], ids=["chain", "crowd"])
def test_edge_missed_in_one_direction_counts_once_and_connects_nodes(
    monkeypatch, shards, step
):
    nodes = np.arange(16)
    vectors = np.stack([np.cos(step * nodes), np.sin(step * nodes)], axis=1)
    columns = {
        "node": nodes,
        "draw": nodes,
        "copies": 1 + nodes % 3,
        "embedding": vectors.tolist(),
    }
    table = pa.table(
        columns | {"shard": nodes % shards, "partner": (nodes + 1) % shards}
    )
    build_graph = embeddings._make_graph_builder(0.95)
    graphs = pa.concat_tables(
        build_graph(table.filter(nodes % shards == n)) for n in range(shards)
    )
    original_hubs_in_reach = SmallWorld._hubs_in_reach

    def search_with_missed_edge(graph, queries, reach, beam):
        hits = original_hubs_in_reach(graph, queries, reach, None)
        is_target_query = np.isclose(queries[hits[:, 0]], vectors[6]).all(axis=1)
        missed_hub = graph.hubs[np.isclose(graph.vectors, vectors[7]).all(axis=1)]
        return hits[~(is_target_query & np.isin(hits[:, 1], missed_hub))]

    adjacency = vectors @ vectors.T >= 0.95
    adjacency &= (nodes[:, None] != nodes) & (
        (nodes[:, None] + 1) % shards == nodes % shards
    )
    monkeypatch.setattr(SmallWorld, "_hubs_in_reach", search_with_missed_edge)
    actual = embeddings._make_shard_pair_search(VectorSearchConfig())(graphs).sort_by(
        "left"
    )
    assert set(actual["right"].to_pylist()) == {0}
    assert actual["n_links"].to_pylist() == (adjacency @ columns["copies"]).tolist()


@pytest.mark.parametrize(
    "shards, cores", [(1, 1), (46, 6), (1_800, 4_000), (100_000, 4_000)]
)
def test_replication_per_wave_is_bounded_for_any_shard_count(shards, cores):
    waves = schedule_waves(shards, cores)
    assert [offset for wave in waves for offset in wave] == list(range(shards))
    assert max(map(len, waves)) <= 5


@pytest.mark.parametrize(
    "session, search",
    [
        ("spark", VectorSearchConfig()),
        ("cramped_spark", VectorSearchConfig()),
        ("spark", VectorSearchConfig(shard_values=4_500)),
    ],
)
def test_edges_and_components_match_brute_force(request, session, search):
    vectors = make_test_vectors(700)
    adjacency = normalize_rows(vectors) @ normalize_rows(vectors).T >= 0.95
    labels = component_labels(len(vectors), np.argwhere(np.triu(adjacency, 1)).tolist())
    vectors_df = make_df(
        request.getfixturevalue(session), enumerate(vectors.tolist()), SCHEMA
    )
    actual = find_near_duplicate_vectors(vectors_df, search).orderBy("vec_id").collect()
    assert [row.component_id for row in actual] == labels
    assert [row.kept for row in actual] == [
        label == i for i, label in enumerate(labels)
    ]
    counts = np.array([row.n_links for row in actual])
    expected = adjacency.sum(axis=1) - 1
    assert (
        (counts <= expected).all()
        and counts.sum() >= 0.99 * expected.sum()
        and counts.sum() % 2 == 0
    )
    assert actual[0].audited_recall >= 0.97


def test_invalid_vectors_have_no_matches(spark):
    invalid = [None, [], [0.0, 0.0], [1.0, None], [1.0, math.nan], [1.0, -math.inf]] * 2
    rows = [*enumerate(invalid), (20, [1.0, 0.0]), (20, [1.0, 0.0]), (21, [3e38, 1e37])]
    rows += [
        (None, [1e-40, 0.0]),
        (22, [1.0, 0.0, 0.0]),
        (23, [1.0]),
        (24, [-1.0, 0.0]),
    ]
    result_df = find_near_duplicate_vectors(make_df(spark, rows, SCHEMA)).drop(
        "audited_recall"
    )
    singletons = [(n, 0, n, True) for n in [*range(12), 22, 23, 24]]
    duplicates = [(20, 3, 20, True)] * 2 + [(21, 3, 20, False), (None, 3, 20, False)]
    assert sort_rows(result_df.collect()) == sort_rows(singletons + duplicates)


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_vectors(make_df(spark, [], SCHEMA)).collect() == []
