"""Inverted multi-index (Babenko and Lempitsky, CVPR 2012) for unit vectors.

Each vector is split into two subvectors with separate codebooks, and a cell is a pair of codewords.
The multi-sequence algorithm enumerates cells by increasing distance from a vector. Similar
codewords get adjacent indices, so a square of the grid forms a *region* of nearby cells.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np

_KMEANS_PASSES = 12
_BLOCK_ROWS = 256


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize non-zero vectors in double precision, avoiding overflow."""
    vectors = vectors.astype(np.float64)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


@dataclass(frozen=True)
class MultiIndex:
    """Inverted multi-index with two codebooks of equal size, one per subvector."""

    codebooks: tuple[np.ndarray, np.ndarray]

    @classmethod
    def fit(cls, sample: np.ndarray, n_codewords: int, seed: int = 0) -> Self:
        """Train each codebook with k-means."""
        rng = np.random.default_rng(seed)
        n_codewords = min(n_codewords, len(sample))
        return cls(
            tuple(
                _order_centroids(_k_means(x, n_codewords, rng))
                for x in _split_subvectors(sample)
            )
        )

    @property
    def codewords(self) -> int:
        """The size of each codebook."""
        return len(self.codebooks[0])

    def nearest_cells(self, vectors: np.ndarray, n_cells: int) -> np.ndarray:
        """Return each vector's ``n_cells`` nearest cells by distance, starting with its own cell.

        Each subvector's codewords are sorted by distance. For every codeword of the first codebook,
        the frontier tracks its best unvisited pairing. Each step is vectorized across all inputs.
        """
        distances = [
            _squared_distances(*x)
            for x in zip(_split_subvectors(vectors), self.codebooks, strict=True)
        ]
        orders = [
            np.argsort(dist, axis=1, kind="stable")[:, :n_cells] for dist in distances
        ]
        first_dist, second_dist = (
            np.take_along_axis(*x, 1) for x in zip(distances, orders, strict=True)
        )
        second_dist = np.pad(second_dist, ((0, 0), (0, 1)), constant_values=np.inf)
        frontier = first_dist + second_dist[:, :1]
        visit_counts = np.zeros(first_dist.shape, np.int64)
        cells = np.empty((len(vectors), n_cells), np.int64)
        rows = np.arange(len(vectors))
        for step in range(n_cells):
            i = frontier.argmin(axis=1)
            j = visit_counts[rows, i]
            cells[:, step] = orders[0][rows, i] * self.codewords + orders[1][rows, j]
            visit_counts[rows, i] = j + 1
            frontier[rows, i] = first_dist[rows, i] + second_dist[rows, j + 1]
        return cells

    def regions_of(self, cells: np.ndarray, max_side: int) -> np.ndarray:
        """Map cells to regions by splitting the grid into equal squares up to ``max_side`` wide."""
        regions_per_axis = -(-self.codewords // max_side)
        row, col = (
            x * regions_per_axis // self.codewords
            for x in np.divmod(cells, self.codewords)
        )
        return row * regions_per_axis + col

    def visits_for(self, left: np.ndarray, right: np.ndarray, recall: float) -> int:
        """Return the number of cells to probe to reach the target ``recall`` on these pairs.

        A pair is found when the vector with the lower cell id probes the other vector's cell.
        """
        left_cells, right_cells = (
            self.nearest_cells(side, 1) for side in (left, right)
        )
        queries = np.where(left_cells <= right_cells, left, right)
        target_cells = np.maximum(left_cells, right_cells)
        n_probes = 1
        while len(left):
            hits = np.cumsum(
                (self.nearest_cells(queries, n_probes) == target_cells).sum(axis=0)
            )
            if hits[-1] >= recall * len(left):
                return int(np.argmax(hits >= recall * len(left))) + 1
            n_probes = min(2 * n_probes, self.codewords**2)
        return n_probes


def find_farthest_neighbours(
    queries: np.ndarray, sample: np.ndarray, min_cosine: float
) -> tuple[np.ndarray, np.ndarray]:
    """Pair each query with the farthest other vector that meets ``min_cosine``, by brute force."""
    neighbour_idx = np.full(len(queries), -1)
    for start in range(0, len(queries), _BLOCK_ROWS):
        cosines = queries[start : start + _BLOCK_ROWS] @ sample.T
        cosines[cosines < min_cosine] = np.inf
        has_neighbour = cosines.min(axis=1) < 1 - 1e-12
        neighbour_idx[start : start + _BLOCK_ROWS] = np.where(
            has_neighbour, cosines.argmin(axis=1), -1
        )
    return queries[neighbour_idx >= 0], sample[neighbour_idx[neighbour_idx >= 0]]


def find_dense_centres(
    queries: np.ndarray, sample: np.ndarray, min_cosine: float, count_threshold: float
) -> np.ndarray:
    """Return the centroids of query neighbourhoods with over ``count_threshold`` sample vectors."""
    blocks = np.array_split(queries, len(queries) // _BLOCK_ROWS + 1)
    counts = np.concatenate(
        [(block @ sample.T >= min_cosine).sum(axis=1) for block in blocks]
    )
    centroids = [np.empty((0, sample.shape[1]))]
    while counts.max() > count_threshold:
        densest = counts.argmax()
        neighbours = sample[sample @ queries[densest] >= min_cosine]
        centroids.append(normalize_rows(neighbours.mean(axis=0, keepdims=True)))
        counts[densest] = counts[queries @ centroids[-1][0] >= min_cosine] = 0
    return np.concatenate(centroids)


def perturb_to_cosine(vectors: np.ndarray, cosine: float, seed: int = 0) -> np.ndarray:
    """Randomly rotate each vector so its cosine similarity to the original equals ``cosine``."""
    if vectors.shape[1] == 1:
        return vectors
    orthogonal = np.random.default_rng(seed).standard_normal(vectors.shape)
    orthogonal -= vectors * (orthogonal * vectors).sum(axis=1, keepdims=True)
    return cosine * vectors + np.sqrt(1 - cosine**2) * normalize_rows(orthogonal)


def _split_subvectors(vectors: np.ndarray) -> list[np.ndarray]:
    return np.array_split(vectors, 2, axis=1)


def _squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return squared distances minus each point's squared norm, which does not affect ranking."""
    return (centroids**2).sum(axis=1) - 2 * points @ centroids.T


def _order_centroids(centroids: np.ndarray) -> np.ndarray:
    """Order centroids by recursively bisecting them along their principal axis."""
    if len(centroids) <= 2 or not centroids.size:
        return centroids
    centred = centroids - centroids.mean(axis=0)
    principal_axis = np.linalg.svd(centred, full_matrices=False).Vh[0]
    halves = np.array_split(
        centroids[np.argsort(centred @ principal_axis, kind="stable")], 2
    )
    return np.concatenate([_order_centroids(half) for half in halves])


def _k_means(
    points: np.ndarray, n_clusters: int, rng: np.random.Generator
) -> np.ndarray:
    centroids = points[rng.choice(len(points), n_clusters, replace=False)]
    blocks = np.array_split(points, len(points) // (8 * _BLOCK_ROWS) + 1)
    for _ in range(_KMEANS_PASSES):
        labels = np.concatenate(
            [_squared_distances(block, centroids).argmin(axis=1) for block in blocks]
        )
        sums = np.zeros_like(centroids)
        sizes = np.bincount(labels, minlength=n_clusters)[:, None]
        np.add.at(sums, labels, points)
        centroids = np.where(sizes > 0, sums / np.maximum(sizes, 1), centroids)
    return centroids
