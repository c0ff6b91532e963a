"""Codebooks for an inverted multi-index (Babenko and Lempitsky, CVPR 2012).

Each half of a vector is quantised independently, and the two codes identify its cell. With k
centroids per half there are k * k cells, which a query can still traverse in order of distance.
"""

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_LLOYD_STEPS = 12
_ROWS_PER_BATCH = 2048


@dataclass(frozen=True)
class Codebooks:
    """Centroids for the two subvectors; cell i * len(second) + j pairs first[i] with second[j]."""

    first: np.ndarray
    second: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, centroids: int) -> "Codebooks":
        return cls(
            *(
                _k_means(subvectors, centroids)
                for subvectors in _split_subvectors(sample)
            )
        )

    @property
    def cell_count(self) -> int:
        return len(self.first) * len(self.second)

    def cells_of(self, vectors: np.ndarray) -> np.ndarray:
        left, right = _split_subvectors(vectors)
        return _nearest_centroids(left, self.first) * len(
            self.second
        ) + _nearest_centroids(right, self.second)

    def distances(self, query: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the distances (negative inner products) from each subvector to its centroids."""
        left, right = _split_subvectors(query)
        return -(self.first @ left), -(self.second @ right)

    def traverse(self, query: np.ndarray) -> Iterator[int]:
        """Yield cells by increasing total distance, keeping only the frontier in a heap."""
        first_dists, second_dists = self.distances(query)
        rows = np.argsort(first_dists).tolist()
        columns = np.argsort(second_dists).tolist()
        row_dists = first_dists[rows].tolist()
        column_dists = second_dists[columns].tolist()
        frontier = [(row_dists[0] + column_dists[0], 0, 0)]
        while frontier:
            _, i, j = heapq.heappop(frontier)
            yield rows[i] * len(columns) + columns[j]
            if j + 1 < len(columns):
                heapq.heappush(frontier, (row_dists[i] + column_dists[j + 1], i, j + 1))
            if j == 0 and i + 1 < len(rows):
                heapq.heappush(frontier, (row_dists[i + 1] + column_dists[0], i + 1, 0))


def _split_subvectors(vectors: np.ndarray) -> list[np.ndarray]:
    return np.array_split(vectors, 2, axis=-1)


def _nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    half_norms = (centroids**2).sum(axis=1) / 2
    chunks = np.array_split(points, 1 + len(points) // _ROWS_PER_BATCH)
    return np.concatenate(
        [(chunk @ centroids.T - half_norms).argmax(axis=1) for chunk in chunks]
    )


def _k_means(points: np.ndarray, num_clusters: int) -> np.ndarray:
    unique_points = np.unique(points, axis=0)
    centroids = np.random.default_rng(0).permutation(unique_points)[:num_clusters]
    for _ in range(_LLOYD_STEPS):
        codes = _nearest_centroids(points, centroids)
        sums = np.zeros_like(centroids)
        np.add.at(sums, codes, points)
        sizes = np.bincount(codes, minlength=len(centroids))[:, None]
        centroids = np.where(sizes > 0, sums / np.maximum(sizes, 1), centroids)
    return centroids
