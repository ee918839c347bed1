"""K-means clustering on a small sample, used to partition a high-dimensional feature space into cells."""

from __future__ import annotations

import numpy as np

KMEANS_ITERATIONS = 10
MAX_DISTANCES_PER_CHUNK = 1 << 22


def find_nearest_centres(points: np.ndarray, centres: np.ndarray, k: int) -> np.ndarray:
    """Return one row per point with the indices of its ``k`` nearest centres, or all centres if there are fewer."""
    k = min(k, len(centres))
    if not k or not len(points):
        return np.zeros((len(points), k), np.int64)
    half_sq_norms = (centres**2).sum(axis=1) / 2
    chunks = np.array_split(
        points, len(points) * len(centres) // MAX_DISTANCES_PER_CHUNK + 1
    )
    return np.vstack(
        [
            np.argpartition(half_sq_norms - chunk @ centres.T, k - 1)[:, :k].copy()
            for chunk in chunks
        ]
    )


def fit_k_means(sample: np.ndarray, k: int) -> np.ndarray:
    """Fit up to ``k`` centres, initialised from the first rows of a shuffled sample. Empty clusters are dropped."""
    centres = sample[:k]
    for _ in range(KMEANS_ITERATIONS if len(sample) else 0):
        _, cluster_ids, sizes = np.unique(
            find_nearest_centres(sample, centres, 1)[:, 0],
            return_inverse=True,
            return_counts=True,
        )
        centres = (
            np.column_stack([np.bincount(cluster_ids, values) for values in sample.T])
            / sizes[:, None]
        )
    return centres
