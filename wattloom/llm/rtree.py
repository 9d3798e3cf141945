"""An R-tree over count vectors, for set similarity search within a single task.

Tokens are hashed into buckets, and each set is represented by its token count per bucket. The
intersection size of two sets is at most the sum of their element-wise minima. The same sum against
a bounding box's upper corner bounds the overlap with every set inside, which prunes whole subtrees.
"""

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np

_FANOUT = 8
_FEWEST_GROUPS, _MOST_GROUPS = 32, 4_096


def count_vectors(sets: Sequence[np.ndarray]) -> np.ndarray:
    """Build a count vector per set, using about one bucket per token to keep the bound tight."""
    mean_size = sum(map(len, sets)) // len(sets)
    n_buckets = min(max(1 << mean_size.bit_length(), _FEWEST_GROUPS), _MOST_GROUPS)
    counts = np.stack(
        [np.bincount(tokens & (n_buckets - 1), minlength=n_buckets) for tokens in sets]
    )
    return counts.astype(np.min_scalar_type(counts.max()))


class _Box(NamedTuple):
    """A tree node with its upper corner and range of set sizes. A leaf holds a single point."""

    upper: np.ndarray
    smallest: int
    largest: int
    children: list["_Box"]
    point: int = -1


class CountTree:
    """An R-tree over the ``indexed`` rows of ``points``, bulk-loaded top-down."""

    def __init__(self, points: np.ndarray, indexed: np.ndarray):
        self._points = points
        self._sizes = points.sum(axis=1, dtype=np.int64)
        self._root = self._pack(indexed)

    def _pack(self, rows: np.ndarray) -> _Box:
        sizes = self._sizes[rows]
        if len(rows) == 1:
            return _Box(self._points[rows[0]], sizes[0], sizes[0], [], rows[0])
        points = self._points[rows]
        if len(rows) > _FANOUT:
            # Set size is the best split key until sizes are similar; then use the max-variance axis.
            has_similar_sizes = 4 * sizes.max() <= 5 * sizes.min()
            split_key = (
                points[:, points.var(axis=0, dtype=np.float32).argmax()]
                if has_similar_sizes
                else sizes
            )
            rows = rows[np.argsort(split_key, kind="stable")]
        children = [
            self._pack(part) for part in np.array_split(rows, min(_FANOUT, len(rows)))
        ]
        return _Box(points.max(axis=0), sizes.min(), sizes.max(), children)

    def search(
        self,
        queries: np.ndarray,
        min_percent: int,
        query_filter: Callable[[int, np.ndarray], np.ndarray],
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each indexed row with the query rows whose Jaccard upper bound is >= ``min_percent``.

        All queries traverse the tree as one batch. At a leaf, ``query_filter`` may narrow them further.
        """
        stack = [(self._root, queries)]
        while stack:
            box, rows = stack.pop()
            if not box.children and not len(rows := query_filter(box.point, rows)):
                continue
            minima_sum = np.minimum(self._points[rows], box.upper).sum(
                axis=1, dtype=np.int64
            )
            max_overlap = np.minimum(minima_sum, box.largest)
            union_size = (
                self._sizes[rows] + np.maximum(box.smallest, max_overlap) - max_overlap
            )
            if len(rows := rows[100 * max_overlap >= min_percent * union_size]):
                stack += [(child, rows) for child in box.children]
                if not box.children:
                    yield box.point, rows
