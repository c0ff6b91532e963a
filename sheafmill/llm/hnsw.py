"""Hierarchical navigable small world (HNSW) index for one shard (Malkov and Yashunin, TPAMI 2020).

Inserts and searches are batched so that each hop is a single vectorised operation.
"""

from collections.abc import Sequence

import numpy as np

NO_NODE = -1

_HOPS_PER_STEP = 4
_VALUES_PER_BATCH = 2**14


class Graph:
    """An HNSW graph over unit vectors, stored as adjacency lists per layer, bottom layer first.

    The points must be shuffled, as each layer holds the first 1/degree of the layer below it.
    """

    def __init__(self, points: np.ndarray, layers: Sequence[np.ndarray]):
        self.points = points.astype(np.float32)
        self.layers = layers
        self.batch_size = int(np.clip(_VALUES_PER_BATCH // points.shape[1], 16, 256))

    @classmethod
    def build(cls, points: np.ndarray, degree: int, beam: int) -> "Graph":
        """Build a graph with `degree` links per new point and at most twice that per node."""
        sizes = [len(points)]
        while sizes[-1] >= 2 * degree:
            sizes.append(sizes[-1] // degree)
        graph = cls(
            points, [np.full((size, 2 * degree), NO_NODE, np.int32) for size in sizes]
        )
        inserted = 1
        while inserted < len(points):
            batch = np.arange(
                inserted, min(len(points), inserted + min(inserted, graph.batch_size))
            )
            graph._insert(batch, degree, beam)
            inserted += len(batch)
        return graph

    def search(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's `beam` approximate nearest nodes and their cosine similarities."""
        queries, nodes = queries.astype(np.float32), np.zeros(
            (len(queries), 1), np.int32
        )
        for links in self.layers[:0:-1]:
            nodes, _ = self._search_layer(links, queries, nodes, 1)
        return self._search_layer(self.layers[0], queries, nodes, beam)

    def _insert(self, batch: np.ndarray, degree: int, beam: int) -> None:
        points = self.points[batch]
        nodes = np.zeros((len(batch), 1), np.int32)
        for links in reversed(self.layers):
            new_ids = batch[batch < len(links)]
            nodes, cosines = self._search_layer(
                links, points, nodes, beam if len(new_ids) else 1
            )
            if count := len(new_ids):
                # The batch is not in the graph yet, so add its points as candidates for each other.
                pairwise = points[:count] @ points[:count].T
                np.fill_diagonal(pairwise, -np.inf)
                candidates = np.hstack(
                    [nodes[:count], np.where(pairwise > -np.inf, new_ids, NO_NODE)]
                )
                nearest = np.argsort(-np.hstack([cosines[:count], pairwise]), axis=1)[
                    :, :beam
                ]
                selected = self._diverse(
                    new_ids, np.take_along_axis(candidates, nearest, 1), degree
                )
                links[new_ids, : selected.shape[1]] = selected
                self._link_back(
                    links, new_ids.repeat(selected.shape[1]), selected.ravel(), degree
                )

    def _link_back(
        self, links: np.ndarray, sources: np.ndarray, targets: np.ndarray, degree: int
    ) -> None:
        """Add up to `degree` reverse edges per target and prune adjacency lists that overflow."""
        is_new = (targets != NO_NODE) & (links[targets] != sources[:, None]).all(axis=1)
        order = np.flatnonzero(is_new)[np.argsort(targets[is_new], kind="stable")]
        nodes, first, row = np.unique(
            targets[order], return_index=True, return_inverse=True
        )
        rank = np.arange(len(order)) - first[row]
        candidates = np.full((len(nodes), degree), NO_NODE, np.int32)
        candidates[row[rank < degree], rank[rank < degree]] = sources[order][
            rank < degree
        ]

        max_degree = links.shape[1]
        merged = -np.sort(-np.hstack([links[nodes], candidates]), axis=1)
        links[nodes] = merged[:, :max_degree]
        overflow_rows = np.flatnonzero(merged[:, max_degree] != NO_NODE)
        for start in range(0, len(overflow_rows), self.batch_size):
            rows = overflow_rows[start : start + self.batch_size]
            links[nodes[rows]] = self._diverse(nodes[rows], merged[rows], max_degree)

    def _diverse(
        self, nodes: np.ndarray, candidates: np.ndarray, count: int
    ) -> np.ndarray:
        """Select neighbours, preferring those closer to the node than to any already selected."""
        cosines = self._cosines(self.points[nodes], candidates)
        order = np.argsort(-cosines, axis=1)
        candidates, cosines = (
            np.take_along_axis(a, order, 1) for a in (candidates, cosines)
        )
        points = self.points[candidates]
        occludes = points @ points.transpose(0, 2, 1) > cosines[:, None, :]
        pruned = candidates == NO_NODE
        for i in range(1, candidates.shape[1]):
            pruned[:, i:] |= occludes[:, i - 1, i:] & ~pruned[:, i - 1, None]
        preferred = np.argsort(pruned, axis=1, kind="stable")[:, :count]
        return np.take_along_axis(candidates, preferred, 1)

    def _search_layer(
        self,
        links: np.ndarray,
        queries: np.ndarray,
        entry_points: np.ndarray,
        beam: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run beam search on one layer, expanding the best unexpanded nodes until none remain."""
        nodes = np.full((len(queries), beam), NO_NODE, np.int32)
        nodes[:, : entry_points.shape[1]] = entry_points[:, :beam]
        cosines = self._cosines(queries, nodes)
        pending = nodes != NO_NODE
        active = np.arange(len(queries))
        visited = np.zeros((len(queries), len(links) + 1), bool)
        visited[active[:, None], nodes] = True
        while len(active):
            rows = active[:, None]
            cols = np.argsort(~pending[active], axis=1, kind="stable")[
                :, :_HOPS_PER_STEP
            ]
            neighbours = np.where(
                pending[rows, cols, None], links[nodes[rows, cols]], NO_NODE
            )
            pending[rows, cols] = False
            neighbours = np.sort(neighbours.reshape(len(active), -1), axis=1)
            is_duplicate = np.diff(neighbours, axis=1, prepend=NO_NODE) == 0
            neighbours[is_duplicate | visited[rows, neighbours]] = NO_NODE
            visited[rows, neighbours] = True

            scores = np.hstack(
                [cosines[active], self._cosines(queries[active], neighbours)]
            )
            best = (
                np.arange(len(active))[:, None],
                np.argsort(-scores, axis=1)[:, :beam],
            )
            cosines[active] = scores[best]
            nodes[active] = np.hstack([nodes[active], neighbours])[best]
            pending[active] = np.hstack([pending[active], neighbours != NO_NODE])[best]
            active = active[pending[active].any(axis=1)]
        return nodes, cosines

    def _cosines(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        cosines = (self.points.take(nodes, axis=0) @ queries[:, :, None])[:, :, 0]
        cosines[nodes == NO_NODE] = -np.inf
        return cosines
