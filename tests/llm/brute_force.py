"""Brute-force, quadratic reference implementations of the similarity operators."""

import re
from collections.abc import Iterable
from itertools import combinations


def component_labels(num_nodes: int, edges: Iterable[tuple[int, int]]) -> list[int]:
    """Label each node in ``range(num_nodes)`` with the smallest id in its connected component."""
    parents = list(range(num_nodes))

    def find_root(node: int) -> int:
        while parents[node] != node:
            node = parents[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parents[high] = low
    return [find_root(node) for node in range(num_nodes)]


def shingles(text: str | None, width: int = 5) -> set[tuple[bytes, ...]]:
    words = re.findall(rb"[^ \t-\r]+", (text or "").encode().lower())
    starts = range(max(len(words) - width + 1, 1)) if words else []
    return {tuple(words[start : start + width]) for start in starts}


def similar_pairs(sets: list[set], threshold_pct: int = 80) -> list[tuple[int, int]]:
    def are_similar(left: set, right: set) -> bool:
        overlap = len(left & right)
        return overlap > 0 and 100 * overlap >= threshold_pct * (
            len(left) + len(right) - overlap
        )

    return [
        (a, b)
        for a, b in combinations(range(len(sets)), 2)
        if are_similar(sets[a], sets[b])
    ]
