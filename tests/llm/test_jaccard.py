import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.brute_force import component_labels, shingles, similar_pairs
from tests.llm.samples import (
    make_documents_df,
    replace_random_words,
    generate_text,
    sort_rows,
)
from wattloom.llm.jaccard import JaccardSelfJoin, SimilarityConfig
from wattloom.llm.rtree import CountTree, count_vectors
from wattloom.llm.shingles import shingle_sets


def make_edge_case_texts() -> list[str | None]:
    """Generate clusters on both sides of the threshold, a chain, boilerplate and boundary pairs."""
    base_text = generate_text(1, 200)
    template = generate_text(2, 100)
    chain = generate_text(3, 400).split()
    texts = [replace_random_words(base_text, 1 + n % 6, n) for n in range(70)] + [
        base_text
    ] * 30
    texts += [f"{template} {generate_text(100 + n, 4 + n)}" for n in range(40)]
    texts += [" ".join(chain[i : i + 100]) for i in range(0, 300, 9)]
    texts += [f"{generate_text(200 + n, 30)} {generate_text(4, 25)}" for n in range(40)]
    boundary_words = generate_text(5, 104).split()
    texts += [
        " ".join(boundary_words),
        " ".join(boundary_words[:84]),
        " ".join(boundary_words[21:]),
    ]
    texts += [
        None,
        "",
        " \n",
        "One two",
        "one\tTWO ",
        "two one",
        "É b",
        "é b",
        "a " * 50,
        "a " * 5,
    ]
    random.Random(0).shuffle(texts)
    return texts


@given(st.lists(st.text("aAbÉé \n\x0b\x1c\u00a0", max_size=25), min_size=1, max_size=6))
@settings(deadline=None, max_examples=200)
def test_hashing_preserves_shingle_overlap(texts):
    hashed = [
        set(tokens.tolist()) for tokens in shingle_sets(pa.array(["x", *texts])[1:], 3)
    ]
    unhashed = [shingles(text, 3) for text in texts]
    actual, expected = (
        [len(a & b) for a in sets for b in sets] for sets in (hashed, unhashed)
    )
    assert actual == expected


def test_count_tree_keeps_all_similar_pairs_and_prunes_most_others():
    texts = [text for text in make_edge_case_texts() if shingles(text)]
    row_ids = np.arange(len(texts))
    tree = CountTree(count_vectors(shingle_sets(pa.array(texts), 5)), row_ids)
    matches = tree.search(row_ids, 80, lambda row, others: others[others < row])
    candidates = {(other, row) for row, others in matches for other in others.tolist()}
    expected = set(similar_pairs([shingles(text) for text in texts]))
    assert expected <= candidates
    assert len(candidates - expected) < 0.1 * len(texts) ** 2


@pytest.mark.parametrize(
    "session, similarity",
    [
        ("spark", SimilarityConfig()),
        ("cramped_spark", SimilarityConfig(block_sets=6)),
        ("spark", SimilarityConfig(shingle_words=2, percent=55, block_sets=10)),
    ],
)
def test_components_and_edges_match_brute_force(request, session, similarity):
    texts = make_edge_case_texts()
    sets = [shingles(text, similarity.shingle_words) for text in texts]
    pairs = similar_pairs(sets, similarity.percent)
    join = JaccardSelfJoin(
        make_documents_df(request.getfixturevalue(session), enumerate(texts)),
        similarity,
    )

    expected = zip(range(len(sets)), map(len, sets), component_labels(len(sets), pairs))
    assert sorted(join.components().collect()) == list(expected)
    canonical_ids = [
        sets.index(shingle_set) if shingle_set else i
        for i, shingle_set in enumerate(sets)
    ]
    assert sorted(join.representatives().collect()) == list(enumerate(canonical_ids))
    expected_edges = [
        (a, b) for a, b in pairs if canonical_ids[a] == a and canonical_ids[b] == b
    ]
    assert sorted(join.links().collect()) == expected_edges


def test_handles_null_ids_duplicate_ids_and_long_texts(spark):
    long_text = generate_text(1, 120_000)
    short_text = generate_text(2, 60)
    other_ending = long_text[:600_000] + generate_text(7, 40_000)
    rows = [
        (1, long_text),
        (2, replace_random_words(long_text, 500, 0)),
        (3, other_ending),
    ]
    rows += [
        (None, short_text),
        (8, short_text),
        (8, short_text),
        (9, replace_random_words(short_text, 1, 0)),
        (None, "alone"),
    ]
    docs = make_documents_df(spark, [*rows, (10, None), (11, None)])
    join = JaccardSelfJoin(docs)
    duplicates = [(1, 1), (2, 1), (None, 8), (8, 8), (8, 8), (9, 8)]
    singletons = [(doc_id, doc_id) for doc_id in (3, None, 10, 11)]
    assert sort_rows(join.components().drop("n_shingles").collect()) == sort_rows(
        duplicates + singletons
    )
    deduped_df = join.survivors()
    assert deduped_df.columns == docs.columns
    assert sorted((row.doc_id for row in deduped_df.collect()), key=str) == [
        1,
        10,
        11,
        3,
        8,
        None,
    ]


def test_empty_input_returns_no_components(spark):
    assert JaccardSelfJoin(make_documents_df(spark, [])).components().collect() == []
