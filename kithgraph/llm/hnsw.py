"""A hierarchical navigable small-world (HNSW) index for one shard (Malkov and Yashunin, 2020).

Queries and insertions are batched so that all inner loops run in NumPy. Nodes arrive in random
order, and each layer holds a prefix of the layer below, which is equivalent to assigning their
levels at random. Lists of nodes are padded with -1.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

Pairs = tuple[np.ndarray, np.ndarray]

NO_NEIGHBOUR = -1

# The size ratio between adjacent layers, and the narrow beam used to search the upper layers.
LAYER_GROWTH = 16
UPPER_LAYER_BEAM_WIDTH = 4

# The total number of nodes across all beams in a query batch, which bounds search memory.
BEAM_CELLS = 8192
INSERT_BATCH_SIZE = 256
RELINK_BATCH_SIZE = 512


def _take(values: np.ndarray, columns: np.ndarray) -> np.ndarray:
    return np.take_along_axis(values, columns, axis=1)


@dataclass
class HnswIndex:
    """Unit vectors and their adjacency lists in each layer, top layer first."""

    vectors: np.ndarray
    layers: list[np.ndarray]

    @classmethod
    def build(cls, vectors: np.ndarray, degree: int, beam: int) -> HnswIndex:
        """Build an index with beam width ``beam`` and up to ``degree`` links per node and layer."""
        layer_sizes = [len(vectors)]
        while layer_sizes[0] > LAYER_GROWTH:
            layer_sizes.insert(0, math.ceil(layer_sizes[0] / LAYER_GROWTH))
        graph = cls(vectors, [])
        layer = np.full((1, degree), NO_NEIGHBOUR, np.int32)
        for size in layer_sizes:
            num_inserted = len(layer)
            layer = np.pad(
                layer, [(0, size - num_inserted), (0, 0)], constant_values=NO_NEIGHBOUR
            )
            graph.layers.append(layer)
            while num_inserted < size:
                batch_size = min(
                    max(num_inserted // 2, LAYER_GROWTH),
                    INSERT_BATCH_SIZE,
                    size - num_inserted,
                )
                graph._insert(np.arange(num_inserted, num_inserted + batch_size), beam)
                num_inserted += batch_size
        return graph

    def search(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's ``beam`` approximate nearest neighbours and cosine similarities."""
        entry_points = np.zeros((len(queries), 1), np.int32)
        for links in self.layers[:-1]:
            entry_points, _ = self._walk(
                links, queries, entry_points, min(beam, UPPER_LAYER_BEAM_WIDTH)
            )
        return self._walk(self.layers[-1], queries, entry_points, beam)

    def within(
        self, queries: np.ndarray, beam: int, min_cosine: float
    ) -> Iterator[Pairs]:
        """Yield batches of (query, node) pairs found with similarity of at least ``min_cosine``."""
        batch_size = max(1, BEAM_CELLS // beam)
        for start in range(0, len(queries), batch_size):
            neighbours, cosines = self.search(queries[start : start + batch_size], beam)
            yield start + np.nonzero(cosines >= min_cosine)[0], neighbours[
                cosines >= min_cosine
            ]

    def close_links(self, min_cosine: float) -> Pairs:
        """Return the endpoints of bottom-layer links with similarity of at least ``min_cosine``."""
        links = self.layers[-1]
        cosines = np.hstack(
            [self._cosines(self.vectors, column[:, None]) for column in links.T]
        )
        return np.nonzero(cosines >= min_cosine)[0], links[cosines >= min_cosine]

    def _cosines(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        cosines = np.matmul(self.vectors.take(nodes, axis=0), queries[:, :, None])[
            :, :, 0
        ]
        return np.where(nodes == NO_NEIGHBOUR, -np.inf, cosines)

    def _walk(
        self,
        links: np.ndarray,
        queries: np.ndarray,
        entry_points: np.ndarray,
        beam: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run beam search on one layer, expanding the best unexplored nodes until none remain."""
        nearest = np.pad(
            entry_points,
            [(0, 0), (0, beam - entry_points.shape[1])],
            constant_values=NO_NEIGHBOUR,
        )
        cosines = self._cosines(queries, nearest)
        unexplored = nearest != NO_NEIGHBOUR
        visited = np.zeros((len(queries), len(links) + 1), bool)
        visited[np.arange(len(queries))[:, None], nearest] = visited[
            :, NO_NEIGHBOUR
        ] = True
        while len(active := np.flatnonzero(unexplored.any(axis=1))):
            rows = active[:, None]
            best = np.argsort(~unexplored[active], axis=1, kind="stable")[
                :, : beam // 8 + 1
            ]
            neighbours = np.where(
                unexplored[rows, best, None], links[nearest[rows, best]], NO_NEIGHBOUR
            )
            unexplored[rows, best] = False
            neighbours = np.sort(neighbours.reshape(len(active), -1), axis=1)
            is_new = ~visited[rows, neighbours]
            is_new[:, 1:] &= neighbours[:, 1:] != neighbours[:, :-1]
            visited[rows, neighbours] = True
            neighbours = np.sort(np.where(is_new, neighbours, NO_NEIGHBOUR), axis=1)[
                :, ::-1
            ][:, : is_new.sum(1).max()]
            merged_cosines = np.hstack(
                [cosines[active], self._cosines(queries[active], neighbours)]
            )
            order = np.argsort(-merged_cosines, axis=1)[:, :beam]
            cosines[active] = _take(merged_cosines, order)
            nearest[active] = _take(np.hstack([nearest[active], neighbours]), order)
            unexplored[active] = _take(
                np.hstack([unexplored[active], neighbours != NO_NEIGHBOUR]), order
            )
        return nearest, cosines

    def _insert(self, nodes: np.ndarray, beam: int) -> None:
        """Insert nodes into the current bottom layer, also considering links within the batch."""
        links = self.layers[-1]
        new_vectors = self.vectors[nodes]
        degree = links.shape[1]
        batch_neighbours = nodes[
            np.argsort(-new_vectors @ new_vectors.T, axis=1)[:, : degree // 2]
        ]
        selected = self._diverse(
            nodes,
            np.hstack([self.search(new_vectors, beam)[0], batch_neighbours]),
            degree // 2,
        )
        links[nodes, : selected.shape[1]] = selected

        # Add reverse links, prioritising the source nodes that ranked each target highest.
        rank, source = np.nonzero(selected.T != NO_NEIGHBOUR)
        order = np.argsort(selected[source, rank], kind="stable")
        target = selected[source, rank][order]
        source = nodes[source[order]]
        targets, first_index, row = np.unique(
            target, return_index=True, return_inverse=True
        )
        column = np.arange(len(target)) - first_index[row]
        incoming = np.full((len(targets), column.max() + 1), NO_NEIGHBOUR, np.int32)
        incoming[row, column] = source
        for start in range(0, len(targets), RELINK_BATCH_SIZE):
            batch = slice(start, start + RELINK_BATCH_SIZE)
            candidates = np.hstack([links[targets[batch]], incoming[batch, :degree]])
            links[targets[batch]] = self._diverse(targets[batch], candidates, degree)

    def _diverse(
        self, nodes: np.ndarray, candidates: np.ndarray, count: int
    ) -> np.ndarray:
        """Select ``count`` neighbours, preferring those nearer the node than any already selected."""
        candidates = np.sort(candidates, axis=1)
        candidates[:, 1:][candidates[:, 1:] == candidates[:, :-1]] = NO_NEIGHBOUR
        candidates[candidates == nodes[:, None]] = NO_NEIGHBOUR
        cosines = self._cosines(self.vectors[nodes], candidates)
        order = np.argsort(-cosines, axis=1)
        candidates = _take(candidates, order)
        cosines = _take(cosines, order)
        overfull_rows = np.flatnonzero((candidates != NO_NEIGHBOUR).sum(axis=1) > count)
        overfull_candidates = candidates[overfull_rows]
        cosines = cosines[overfull_rows]
        vectors = self.vectors.take(overfull_candidates, axis=0)
        dominates = vectors @ vectors.transpose(0, 2, 1) > cosines[:, None, :]
        is_dominated = overfull_candidates == NO_NEIGHBOUR
        for rank in range(overfull_candidates.shape[1] - 1):
            is_dominated[:, rank + 1 :] |= (
                ~is_dominated[:, rank, None] & dominates[:, rank, rank + 1 :]
            )
        candidates[overfull_rows] = _take(
            overfull_candidates, np.argsort(is_dominated, axis=1, kind="stable")
        )
        return candidates[:, :count]
