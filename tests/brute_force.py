"""In-memory NumPy reference implementation of the model's feature scaling and k-means calculations."""

import math
from collections import Counter

import numpy as np

from logsieve.model import NUMERIC_FEATURES
from tests.support import Rows


class FittedScaling:
    """Index log levels by descending frequency and scale by the sample standard deviations of scorable windows."""

    def __init__(self, windows: Rows) -> None:
        counts = Counter(row["level"] for row in windows if row["level"] is not None)
        self.levels = sorted(counts, key=lambda level: (-counts[level], level))
        features = self._raw(self.scorable(windows))
        self.deviations = np.where(
            np.ptp(features, axis=0) > 0, features.std(axis=0, ddof=1), np.inf
        )

    def scorable(self, windows: Rows) -> Rows:
        return [
            row
            for row in windows
            if row["level"] in self.levels
            and None not in (row[name] for name in NUMERIC_FEATURES)
        ]

    def with_vectors(self, windows: Rows) -> Rows:
        scorable_rows = self.scorable(windows)
        vectors = self._raw(scorable_rows) / self.deviations
        return [
            row | {"vector": vector}
            for row, vector in zip(scorable_rows, vectors.tolist(), strict=True)
        ]

    def _raw(self, windows: Rows) -> np.ndarray:
        rows = [
            [self.levels.index(row["level"]), *(row[name] for name in NUMERIC_FEATURES)]
            for row in windows
        ]
        return np.array(rows, dtype=float).reshape(-1, 4)


def extract_vectors(rows: Rows) -> np.ndarray:
    return np.array([row["vector"] for row in rows]).reshape(-1, 4)


def find_nearest_centres(
    vectors: np.ndarray, centres: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each vector's nearest centre index and its Euclidean distance to that centre (the anomaly score)."""
    distances = np.sqrt(
        ((vectors[:, None, :] - np.asarray(centres)[None, :, :]) ** 2).sum(axis=2)
    )
    return distances.argmin(axis=1), distances.min(axis=1)


def means(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return the updated centres after one k-means iteration."""
    clusters, _ = find_nearest_centres(vectors, centres)
    members = [vectors[clusters == cluster_id] for cluster_id in range(len(centres))]
    return np.array(
        [
            group.mean(axis=0) if len(group) else centre
            for group, centre in zip(members, centres, strict=True)
        ]
    )


def percentile(values: np.ndarray, percent: int) -> float:
    return float(np.sort(values)[math.ceil(len(values) * percent / 100) - 1])


def assert_converged(vectors: np.ndarray, centres: np.ndarray, size: int) -> None:
    """Assert that there are ``size`` non-empty clusters and another iteration would reduce the cost by at most 2%.

    The expected cluster count is capped at the number of distinct vectors.
    """
    clusters, scores = find_nearest_centres(vectors, centres)
    assert (
        len(set(clusters)) == len(centres) == min(size, len(np.unique(vectors, axis=0)))
    )
    assert ((vectors - means(vectors, centres)[clusters]) ** 2).sum() >= 0.98 * (
        scores**2
    ).sum()
