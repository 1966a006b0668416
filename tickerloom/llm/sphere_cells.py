"""Partition unit vectors into Voronoi cells and find the cells that may contain a match for a query vector."""

import math

import numpy as np

from tickerloom.llm.batches import lengths_to_offsets, concat_ranges

SAMPLES_PER_CENTROID = 8
# Well above the double-precision rounding error of an angle or dot product.
COSINE_TOLERANCE = 1e-6


def find_nearest_centroids(
    vectors: np.ndarray, centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each vector's nearest centroid and its cosine similarity to that centroid."""
    cosines = vectors @ centroids.T
    return cosines.argmax(axis=1), cosines.max(axis=1)


def init_centroids(sample: np.ndarray) -> np.ndarray:
    """Seed centroids by farthest-point sampling to cover every cluster, then move each to the mean of its cell."""
    seeds, max_cosines = [0], sample @ sample[0]
    for _ in range(len(sample) // SAMPLES_PER_CENTROID - 1):
        seeds.append(max_cosines.argmin())
        np.maximum(max_cosines, sample @ sample[seeds[-1]], out=max_cosines)
    sums = sample[seeds]
    np.add.at(sums, find_nearest_centroids(sample, sample[seeds])[0], sample)
    norms = np.linalg.norm(sums, axis=1, keepdims=True)
    return _order_by_nearest_neighbour(
        np.divide(sums, norms, out=sample[seeds], where=norms > COSINE_TOLERANCE)
    )


def _order_by_nearest_neighbour(centroids: np.ndarray) -> np.ndarray:
    """Order centroids by greedy nearest-neighbour traversal, so that cells of the same cluster share blocks."""
    cosines, order = centroids @ centroids.T, [0]
    for _ in range(len(centroids) - 1):
        cosines[:, order[-1]] = -np.inf
        order.append(cosines[order[-1]].argmax())
    return centroids[order]


class CellBounds:
    """Geometric bounds for pruning cells during a similarity search.

    ``min_cosines`` holds each cell's lowest member-to-centroid cosine, which defines its radius, and ``offsets`` locates
    the cells in a sequence of blocks. A cell can contain a match with a cosine of at least ``threshold`` only if the
    query is within the corresponding distance of both the cell's bounding cap and the hyperplane bisecting the cell's
    centroid and the query's nearest centroid. An empty cell has a minimum cosine of NaN and is always pruned.
    """

    def __init__(
        self,
        centroids: np.ndarray,
        min_cosines: np.ndarray,
        offsets: np.ndarray,
        block_size: int,
        threshold: float,
    ):
        self._centres = centroids
        self._chord = math.sqrt(2 - 2 * threshold) + COSINE_TOLERANCE
        self._least = (
            np.cos(
                np.minimum(
                    np.arccos(min_cosines.clip(-1, 1)) + math.acos(threshold), math.pi
                )
            )
            - COSINE_TOLERANCE
        )
        self._first_blocks = offsets[:-1] // block_size
        self._last_blocks = (offsets[1:] - 1) // block_size

    def blocks(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's distinct candidate blocks as a flat array, with per-vector offsets into it."""
        cosines = vectors @ self._centres.T
        centroid_distances = np.sqrt(
            (2 - 2 * self._centres[cosines.argmax(axis=1)] @ self._centres.T).clip(0)
        )
        near_plane = (
            cosines.max(axis=1, keepdims=True) - cosines
            <= self._chord * centroid_distances + COSINE_TOLERANCE
        )
        row_ids, cells = np.nonzero(near_plane & (cosines >= self._least))

        first = self._first_blocks[cells]
        last = self._last_blocks[cells]
        first[1:] += (row_ids[1:] == row_ids[:-1]) & (first[1:] == last[:-1])
        counts = last - first + 1
        return (
            concat_ranges(first, counts),
            lengths_to_offsets(counts)[
                np.searchsorted(row_ids, np.arange(len(vectors) + 1))
            ],
        )
