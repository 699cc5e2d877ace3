"""Executor-side routines for nearest neighbour search: adaptive scans over vectors stored in column blocks.

After a random rotation, the first ``d`` of ``D`` dimensions account for about ``d / D`` of any squared distance. A
candidate whose rescaled partial distance exceeds the current bound by a factor of more than
``1 + confidence / sqrt(d)`` is therefore very likely out of range, and is pruned early (Gao and Long, 2023).
"""

from typing import NamedTuple

import numpy as np

BLOCK_DIMENSIONS = 16

# Above this fraction of active pairs, a dense matrix product is faster than gathering only the active ones.
_DENSE_THRESHOLD = 0.05
# Float32 rounding may overestimate a squared distance by this fraction of the sum of the two squared norms.
_ROUNDING_TOLERANCE = 1e-5


class Quantizer(NamedTuple):
    """Fitted index parameters: the inverted list ``centroids`` and a random ``rotation`` about ``origin``."""

    centroids: np.ndarray
    origin: np.ndarray
    rotation: np.ndarray

    def column_blocks(self, vectors: np.ndarray) -> np.ndarray:
        """Return the rotated vectors as a zero-padded float32 array indexed by (block, vector, dimension)."""
        rotated = np.pad(
            (vectors - self.origin) @ self.rotation,
            [(0, 0), (0, -len(self.origin) % BLOCK_DIMENSIONS)],
        )
        with np.errstate(over="ignore"):
            return np.ascontiguousarray(
                rotated.reshape(len(vectors), -1, BLOCK_DIMENSIONS).swapaxes(0, 1),
                np.float32,
            )


def fit_quantizer(
    sample: np.ndarray, num_lists: int, iterations: int = 10
) -> Quantizer:
    """Run Lloyd's k-means, initialized from the first rows of a shuffled sample, and draw a fixed-seed rotation."""
    centroids = np.unique(sample[:num_lists], axis=0)
    for _ in range(iterations):
        assignments = nearest_centroid(sample, centroids)
        sums = np.column_stack(
            [np.bincount(assignments, values, len(centroids)) for values in sample.T]
        )
        sizes = np.bincount(assignments, minlength=len(centroids))
        centroids = sums[sizes > 0] / sizes[sizes > 0, None]
    rotation, _ = np.linalg.qr(
        np.random.default_rng(0).standard_normal((sample.shape[1],) * 2)
    )
    return Quantizer(centroids, np.median(sample, axis=0), rotation)


def nearest_centroid(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return the index of the nearest centroid for each vector."""
    chunks = np.array_split(vectors, 1 + len(vectors) * len(centroids) // 500_000)
    return np.concatenate(
        [squared_distances(chunk, centroids).argmin(axis=1) for chunk in chunks]
    )


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return pairwise squared distances between ``left`` (rows) and ``right`` (columns).

    Uses a matrix product, so results are subject to floating-point cancellation.
    """
    return np.einsum("ij,ij->i", left, left)[:, None] + (
        np.einsum("ij,ij->i", right, right) - 2 * left @ right.T
    )


def compute_candidate_mask(
    queries: np.ndarray,
    candidates: np.ndarray,
    num_dims: int,
    bounds: np.ndarray,
    confidence: float,
) -> np.ndarray:
    """Return a mask of the candidates (columns) that may be within the distance bound of each query (row).

    ``queries`` and ``candidates`` must both be in column-block layout.
    """
    # Values that overflow are not pruned here and are left to the exact distance check.
    with np.errstate(over="ignore", invalid="ignore"):
        partial_dists = -_ROUNDING_TOLERANCE * np.add.outer(
            *(np.einsum("bij,bij->i", x, x) for x in (queries, candidates))
        )
        is_active = np.ones(partial_dists.shape, bool)
        for blocks_scanned, (query_block, candidate_block) in enumerate(
            zip(queries, candidates, strict=True), 1
        ):
            dims_scanned = blocks_scanned * BLOCK_DIMENSIONS
            thresholds = bounds**2 * min(
                1.0, dims_scanned / num_dims * (1 + confidence / dims_scanned**0.5) ** 2
            )
            if np.count_nonzero(is_active) > _DENSE_THRESHOLD * is_active.size:
                partial_dists += squared_distances(query_block, candidate_block)
                is_active &= ~(partial_dists > thresholds[:, None])
            else:
                rows, columns = np.nonzero(is_active)
                differences = query_block[rows] - candidate_block[columns]
                partial_dists[rows, columns] += np.einsum(
                    "ij,ij->i", differences, differences
                )
                is_active[rows, columns] = ~(
                    partial_dists[rows, columns] > thresholds[rows]
                )
    return is_active
