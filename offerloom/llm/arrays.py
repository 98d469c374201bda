"""NumPy helpers that several operators use inside their tasks."""

from __future__ import annotations

import numpy as np


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function in a form that cannot overflow."""
    return np.tanh(values * 0.5) * 0.5 + 0.5


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix the bits of 64-bit values with the SplitMix64 finaliser."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def expand_group_indices(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's group index and offset within the group, for contiguous groups of the given sizes."""
    group_indices = np.repeat(np.arange(len(counts)), counts)
    return (
        group_indices,
        np.arange(len(group_indices)) - (np.cumsum(counts) - counts)[group_indices],
    )


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. Sorting is several times faster here than the hash table of ``np.unique``."""
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])


def find_sorted_indices(sorted_array: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the index of each value in ``sorted_array``, or the array's length if the value is missing."""
    indices = np.searchsorted(sorted_array, values)
    padded = np.concatenate([sorted_array, np.zeros(1, sorted_array.dtype)])
    return np.where(padded[indices] == values, indices, len(sorted_array))


def fit_logistic(
    features: np.ndarray, labels: np.ndarray, prior: np.ndarray, pull: float
) -> np.ndarray:
    """Fit logistic regression by damped Newton steps, with an L2 penalty of strength ``pull`` centred on ``prior``."""
    weights = prior.astype(float)
    for _ in range(100):
        probabilities = sigmoid(features @ weights)
        gradient = features.T @ (probabilities - labels) + pull * (weights - prior)
        hessian = (
            features.T * (probabilities * (1 - probabilities))
        ) @ features + pull * np.eye(len(prior))
        step = np.linalg.solve(hessian, gradient)
        weights -= step / max(1.0, np.abs(step).max())
        if np.abs(step).max() < 1e-8:
            break
    return weights


def k_means(points: np.ndarray, k: int, rounds: int = 8) -> np.ndarray:
    """Fit at most ``k`` centroids, initialised from the first points. ``points`` should be in random order."""
    centroids = points[:k].copy()
    for _ in range(rounds):
        batches = np.array_split(points, len(points) // 2048 + 1)
        assignments = np.concatenate(
            [squared_distances(centroids, batch).argmin(axis=1) for batch in batches]
        )
        sums = np.zeros_like(centroids)
        sizes = np.bincount(assignments, minlength=len(centroids))
        np.add.at(sums, assignments, points)
        centroids[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return centroids


def squared_distances(centroids: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Return squared Euclidean distances, with one row per point and one column per centroid."""
    return (
        (points**2).sum(axis=1, keepdims=True)
        - 2 * points @ centroids.T
        + (centroids**2).sum(axis=1)
    )
