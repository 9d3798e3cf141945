"""A hierarchical navigable small-world (HNSW) index for one shard (Malkov and Yashunin, 2018).

Queries and insertions traverse the graph in batches, so each step is a few vectorized operations.
A dense cluster of near-duplicates would saturate the beam and trap any nearby search. To avoid
this, a vector within the threshold of a node is assigned to it (its hub) and gets no node itself.
"""

from collections.abc import Iterator

import numpy as np

# Maximum number of links from a node to earlier nodes, and of reverse links to later ones.
_DEGREE = 16
_INSERTION_BEAM = 48
_DESCENT_BEAM = 2
_BATCH = 512
_MAX_PAIRS_PER_BATCH = 1 << 19
# Gather vectors in blocks small enough to stay in the CPU cache until they are multiplied.
_CACHE_BLOCK_VALUES = 1 << 16
# Graph distances are float32; this tolerance prevents missed matches due to rounding.
_TOLERANCE = 1e-4


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize each row in float64, avoiding overflow. All rows must be nonzero."""
    scaled = vectors.astype(np.float64) / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


class SmallWorld:
    """An HNSW index of unit vectors, inserted highest level first so that each layer is a prefix.

    ``layers`` holds each layer's adjacency lists, padded with the sentinel ``len(vectors)``.
    ``hubs`` maps each vector to its representative node; a node maps to itself.
    """

    def __init__(self, vectors: np.ndarray, layers: list[np.ndarray], hubs: np.ndarray):
        self.vectors = vectors
        self.layers = layers
        self.hubs = hubs
        self._none = len(vectors)
        self._coarse = np.vstack(
            [vectors, np.zeros(vectors.shape[1])], dtype=np.float32
        )

    @classmethod
    def build(cls, vectors: np.ndarray, threshold: float) -> "SmallWorld":
        """Index randomly ordered unit vectors. Each layer shrinks by a factor of ``_DEGREE``."""
        layer_sizes = [len(vectors)]
        while layer_sizes[-1] >= 2 * _DEGREE:
            layer_sizes.append(layer_sizes[-1] // _DEGREE)
        layers = [
            np.full((size, 2 * _DEGREE), len(vectors), np.int32) for size in layer_sizes
        ]
        graph = cls(vectors, layers, np.arange(len(vectors)))
        n_inserted = 1
        for level, size in reversed(list(enumerate(layer_sizes))):
            while n_inserted < size:
                end = min(size, n_inserted + _BATCH)
                graph._insert(np.arange(n_inserted, end), level, threshold)
                n_inserted = end
        return graph

    def _cosines(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        """Compute each query's cosine similarity to its row of nodes. Padding scores lowest."""
        cosines = np.empty((*nodes.shape, 1), np.float32)
        block_size = max(_CACHE_BLOCK_VALUES // (nodes.shape[1] * queries.shape[1]), 1)
        for start in range(0, len(nodes), block_size):
            rows = slice(start, start + block_size)
            np.matmul(
                self._coarse.take(nodes[rows], axis=0),
                queries[rows, :, None],
                cosines[rows],
            )
        return np.where(nodes == self._none, np.float32(-2), cosines[:, :, 0])

    def _walk(
        self, queries: np.ndarray, entry_points: np.ndarray, level: int, beam_width: int
    ) -> np.ndarray:
        """Run a beam search in one layer and return each query's closest nodes, nearest first.

        Each beam entry packs the distance, node ID and an "expanded" bit, so one sort orders the
        beam. A previously visited node is either still in the beam or too distant to re-enter it,
        so no visited set is needed and memory use is independent of shard size.
        """
        empty_entry = (2**31 - 1) << 32 | self._none << 1 | 1
        beams = np.full((len(queries), beam_width), empty_entry)
        active = np.arange(len(queries))
        frontier = entry_points
        while len(active):
            distance = (
                (2 - self._cosines(queries[active], frontier)) * 2**28
            ).astype(np.int64)
            entries = distance << 32 | frontier << 1
            active_beams = beams[active]
            closer_idx = np.flatnonzero(
                (frontier != self._none) & (entries < active_beams[:, -1:])
            )
            beam_nodes = (active_beams.astype(np.int32) >> 1).take(
                closer_idx // frontier.shape[1], axis=0
            )
            new_idx = closer_idx[
                (beam_nodes != frontier.take(closer_idx)[:, None]).all(axis=1)
            ]
            new_entries = np.full(entries.shape, empty_entry)
            new_entries.put(new_idx, entries.take(new_idx))
            merged = np.sort(
                np.hstack([active_beams, new_entries]), axis=1, kind="stable"
            )[:, :beam_width]
            nearest_unexpanded = np.arange(len(active)), (merged & 1).argmin(axis=1)
            selected = merged[nearest_unexpanded]
            merged[nearest_unexpanded] |= 1
            beams[active] = merged
            has_unexpanded = selected & 1 == 0
            active = active[has_unexpanded]
            frontier = self.layers[level][(selected[has_unexpanded] & 0xFFFFFFFF) >> 1]
        return (beams & 0xFFFFFFFF) >> 1

    def _descend(
        self, queries: np.ndarray, beam_width: int, from_level: int = 0
    ) -> list[np.ndarray]:
        """Return the nearest nodes per layer, bottom first, with a narrow beam above ``from_level``."""
        layer_results = [np.zeros((len(queries), 1), np.int64)]
        for level in reversed(range(len(self.layers))):
            width = beam_width if level <= from_level else _DESCENT_BEAM
            layer_results.append(self._walk(queries, layer_results[-1], level, width))
        return layer_results[:0:-1]

    def _insert(self, new_ids: np.ndarray, level: int, threshold: float) -> None:
        queries = self._coarse[new_ids]
        layer_results = self._descend(queries, _INSERTION_BEAM, level)
        is_node = self._cosines(queries, layer_results[0][:, :1])[:, 0] < threshold
        self.hubs[new_ids[~is_node]] = layer_results[0][~is_node, 0]
        # The batch is not in the graph yet, so also consider its earlier vectors as candidates.
        cosines = np.where(
            np.tri(len(new_ids), k=-1, dtype=bool), queries @ queries.T, -2
        )
        for row in np.flatnonzero(is_node & (cosines.max(axis=1) >= threshold)):
            if len(neighbors := np.flatnonzero((cosines[row] >= threshold) & is_node)):
                self.hubs[new_ids[row]], is_node[row] = new_ids[neighbors[0]], False
        if not is_node.any():
            return
        nodes = new_ids[is_node]
        cosines = cosines[np.ix_(is_node, is_node)]
        closest = np.argsort(-cosines, axis=1)[:, :_DEGREE]
        neighbors = np.where(
            np.take_along_axis(cosines, closest, 1) > -2, nodes[closest], self._none
        )
        for links, nearest in zip(self.layers[: level + 1], layer_results):
            links[nodes, :_DEGREE] = self._diverse(
                nodes, np.hstack([nearest[is_node], neighbors])
            )
            self._link_back(links, nodes)

    def _diverse(self, nodes: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        """Select nearest neighbors, preferring those closer to the node than to any already selected."""
        cosines = self._cosines(self._coarse[nodes], candidates)
        order = np.argsort(-cosines, axis=1)
        candidates, cosines = (
            np.take_along_axis(a, order, 1) for a in (candidates, cosines)
        )
        vectors = self._coarse[candidates]
        dominates = vectors @ vectors.transpose(0, 2, 1) > cosines[:, None, :]
        is_pruned = candidates == self._none
        for rank in range(candidates.shape[1]):
            is_pruned[:, rank + 1 :] |= (
                dominates[:, rank, rank + 1 :] & ~is_pruned[:, rank, None]
            )
        preferred = np.argsort(is_pruned, axis=1, kind="stable")[:, :_DEGREE]
        return np.take_along_axis(candidates, preferred, 1)

    def _link_back(self, links: np.ndarray, nodes: np.ndarray) -> None:
        """Merge each selected neighbor's existing and new reverse links, keeping the nearest."""
        neighbors = links[nodes, :_DEGREE]
        affected_nodes = np.unique(neighbors[neighbors != self._none])
        existing_links = links[affected_nodes, _DEGREE:]
        sources = np.append(neighbors, affected_nodes.repeat(_DEGREE))
        targets = np.append(nodes.repeat(_DEGREE), existing_links)
        node_vectors = self._coarse[np.append(nodes, affected_nodes)]
        cosines = self._cosines(
            node_vectors, np.vstack([neighbors, existing_links])
        ).ravel()
        valid_idx = np.flatnonzero((sources != self._none) & (targets != self._none))
        order = valid_idx[np.lexsort((-cosines[valid_idx], sources[valid_idx]))]
        sources, targets = sources[order], targets[order]
        rank = np.arange(len(sources)) - np.searchsorted(sources, sources)
        is_top_k = rank < _DEGREE
        links[sources[is_top_k], _DEGREE + rank[is_top_k]] = targets[is_top_k]

    def _hubs_in_reach(
        self, queries: np.ndarray, min_cosines: np.ndarray, beam_width: int | None
    ) -> np.ndarray:
        """Return (query, hub) pairs within range, expanding breadth-first from the beam results."""
        if beam_width is None:
            return np.argwhere(queries @ self._coarse.T >= min_cosines)
        query_idx = np.arange(len(queries))
        frontier = self._descend(queries, beam_width)[0]
        seen_pairs = np.empty(0, np.int64)
        stride = self._none + 1
        while len(query_idx):
            hits = []
            for offset in range(0, len(query_idx), _BATCH):
                rows = query_idx[offset : offset + _BATCH]
                nodes = frontier[offset : offset + _BATCH]
                is_hit = self._cosines(queries[rows], nodes) >= min_cosines[nodes]
                hits.append((rows[:, None] * stride + nodes)[is_hit])
            new_pairs = np.setdiff1d(np.concatenate(hits), seen_pairs)
            seen_pairs = np.concatenate([seen_pairs, new_pairs])
            query_idx = new_pairs // stride
            frontier = self.layers[0][new_pairs % stride]
        return np.stack(np.divmod(seen_pairs, stride), axis=1)

    def within(
        self, queries: np.ndarray, threshold: float, beam_width: int | None
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield bounded batches of query and vector indices with a verified cosine >= ``threshold``.

        Queries must be unit vectors. ``beam_width`` limits the search effort, not the number of
        matches. If it is None, every hub is checked.
        """
        hub_cosines = np.einsum("ij,ij->i", self.vectors, self.vectors[self.hubs])
        max_angle = np.minimum(
            np.arccos(threshold) + np.arccos(hub_cosines.clip(-1, 1)), np.pi
        )
        min_cosines = np.full(self._none + 1, np.inf)
        np.minimum.at(min_cosines, self.hubs, np.cos(max_angle) - _TOLERANCE)
        ids_by_hub = np.argsort(self.hubs, kind="stable")
        bounds = np.searchsorted(self.hubs[ids_by_hub], np.arange(self._none + 1))

        for start in range(0, len(queries), _BATCH):
            batch = queries[start : start + _BATCH]
            hits = self._hubs_in_reach(
                batch.astype(np.float32), min_cosines, beam_width
            )
            hits = hits[np.argsort(hits[:, 1], kind="stable")]
            hubs, hub_starts = np.unique(hits[:, 1], return_index=True)
            buffer, n_pairs = [], 0
            for hub, rows in zip(hubs, np.split(hits[:, 0], hub_starts[1:])):
                for offset in range(bounds[hub], bounds[hub + 1], _BATCH):
                    members = ids_by_hub[offset : min(offset + _BATCH, bounds[hub + 1])]
                    query_idx, member_idx = np.nonzero(
                        batch[rows] @ self.vectors[members].T >= threshold
                    )
                    buffer.append(
                        np.stack([start + rows[query_idx], members[member_idx]])
                    )
                    if (n_pairs := n_pairs + len(member_idx)) >= _MAX_PAIRS_PER_BATCH:
                        yield tuple(np.hstack(buffer))
                        buffer, n_pairs = [], 0
            if buffer:
                yield tuple(np.hstack(buffer))
