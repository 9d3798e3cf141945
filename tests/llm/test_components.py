import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.brute_force import component_labels
from wattloom.llm.components import connected_components, union_components


@given(
    st.lists(st.tuples(st.integers(0, 29), st.integers(0, 29)), min_size=2, max_size=40)
)
@settings(deadline=None)
def test_batched_union_labels_components_with_min_node(edges):
    labels = np.arange(30)
    for batch in np.array_split(np.array(edges), 2):
        union_components(labels, *batch.T)
    assert labels.tolist() == component_labels(30, edges)


def test_long_paths_hubs_and_duplicate_edges_resolve_to_min_node(cramped_spark):
    rng = random.Random(1)
    path = rng.sample(range(60), 60)
    edges = [
        *zip(path, path[1:]),
        *[(199, leaf) for leaf in range(100, 199)],
        (250, 250),
    ]
    edges += [tuple(rng.sample(range(200, 250), 2)) for _ in range(30)] * 2
    result_df = connected_components(
        cramped_spark.createDataFrame(edges, "left long, right long")
    )
    labels = component_labels(251, edges)
    linked_nodes = {node for edge in edges for node in edge} - {250}
    assert sorted(result_df.collect()) == [
        (node, labels[node]) for node in sorted(linked_nodes)
    ]
