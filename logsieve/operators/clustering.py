"""Deterministic k-means over weighted points: distinct ``vector`` values weighted by their ``windows`` count.

MLlib's k-means gives different centroids for the same rows and seed when they are partitioned differently, does not
accept initial centroids, and fits one model per scan. Here every step is an aggregation whose result does not depend on
the partitioning, and any number of fits share each scan. An iteration returns one row per cluster.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import desc, expr, posexplode

from logsieve.functions.basics import constant
from logsieve.functions.vectors import centroid_coordinates_sql, squared_distances
from logsieve.model import FEATURES, Centroids, FeatureScaler, Vector
from logsieve.operators.features import count_by_features, is_scorable, with_vectors
from logsieve.operators.scoring import assign_clusters, with_nearest_cluster
from logsieve.operators.seeding import sample_initial_centres
from logsieve.operators.selection import QuantileSearch, WeightedValues
from logsieve.scratch import cached, workspace

# The detector's k-means defaults: number of clusters, random seed and convergence criteria.
DEFAULT_NUM_CLUSTERS = 4
SEED = 42
MAX_ITERATIONS = 20
TOLERANCE = 1e-4
MIN_GAIN = 1e-4


@dataclass(frozen=True)
class Cluster:
    """A centroid with its window count, sum of squared errors, and ``pull``: the sum of its members' residuals."""

    centre: Vector
    windows: int = 0
    squared_error: float = 0.0
    pull: Vector = (0.0,) * len(FEATURES)

    @property
    def gain(self) -> float:
        """The reduction in squared error from moving the centroid to the cluster mean."""
        return math.hypot(*self.pull) ** 2 / self.windows if self.windows else 0.0

    def moved(self, prior_weight: float = 0.0) -> Vector:
        """Return the mean of the members and the centroid, weighted by ``prior_weight``; unchanged if empty."""
        if not self.windows:
            return self.centre
        return tuple(
            coord + residual / (self.windows + prior_weight)
            for coord, residual in zip(self.centre, self.pull, strict=True)
        )


@dataclass(frozen=True)
class ClusteringResult:
    """The fitted clusters, with statistics computed at their final centroids, and the number of iterations run."""

    clusters: tuple[Cluster, ...]
    iterations: int

    @property
    def centres(self) -> Centroids:
        return tuple(cluster.centre for cluster in self.clusters)

    @property
    def windows(self) -> int:
        return sum(cluster.windows for cluster in self.clusters)

    @property
    def squared_error(self) -> float:
        return math.fsum(cluster.squared_error for cluster in self.clusters)


def as_points(
    feature_counts: DataFrame, scaler: FeatureScaler, keys: Sequence[str] = ()
) -> DataFrame:
    """Convert the scorable rows of a ``count_by_features`` result to weighted points."""
    return (
        with_vectors(feature_counts, scaler)
        .where(is_scorable())
        .select(*keys, "vector", "windows")
    )


def count_points(
    windows: DataFrame, scaler: FeatureScaler, keys: Sequence[str] = ()
) -> DataFrame:
    """Aggregate the scorable windows into weighted points, grouped by ``keys``."""
    return as_points(count_by_features(windows, keys), scaler, keys)


@contextmanager
def stored_points(windows: DataFrame, scaler: FeatureScaler) -> Iterator[DataFrame]:
    """Materialize and cache the ``count_points`` result for repeated scans within the ``with`` block."""
    with workspace(windows.sparkSession) as scratch, cached(
        scratch.save(count_points(windows, scaler))
    ) as points:
        yield points


class ClusterAssigner:
    """Assigns points to their nearest centroid in each of several sets of up to ``size`` centroids, in one scan.

    The centroids are passed as a single literal, so the generated code is compiled once and reused by every iteration.
    """

    def __init__(self, size: int) -> None:
        self._distances = squared_distances(
            [centroid_coordinates_sql(cluster_idx) for cluster_idx in range(size)]
        )
        residual_sums = (
            f"sum(windows * (get(vector, {index}) - {coord}))"
            for index, coord in enumerate(centroid_coordinates_sql("cluster"))
        )
        self._sums = [
            expr("sum(windows) AS members"),
            expr("sum(windows * score * score) AS error"),
            expr(f"array({', '.join(residual_sums)}) AS pull"),
        ]

    def assign(
        self, points: DataFrame, centroid_sets: Sequence[Centroids]
    ) -> DataFrame:
        """Return one row per point and ``fit`` (an index into ``centroid_sets``), with ``cluster`` and ``score``."""
        flattened = [
            [coord for centroid in centroids for coord in centroid]
            for centroids in centroid_sets
        ]
        exploded_fits = posexplode(constant(flattened, "array<array<double>>")).alias(
            "fit", "coordinates"
        )
        return with_nearest_cluster(points.select("*", exploded_fits), self._distances)

    def scores(
        self, points: DataFrame, centroid_sets: Sequence[Centroids]
    ) -> WeightedValues:
        """Return the scores weighted by window count, with one series per set of centroids."""
        return WeightedValues(
            self.assign(points, centroid_sets), "score", weight="windows", series="fit"
        )

    def measure(
        self, points: DataFrame, centroid_sets: Sequence[Centroids]
    ) -> list[list[Cluster]]:
        """Compute the cluster statistics for each set of centroids."""
        stats = (
            self.assign(points, centroid_sets)
            .groupBy("fit", "cluster")
            .agg(*self._sums)
            .collect()
        )
        return [
            _aggregate_clusters(centroids, (row for row in stats if row.fit == fit_idx))
            for fit_idx, centroids in enumerate(centroid_sets)
        ]

    def trim(
        self, points: DataFrame, centroids: Centroids, search: QuantileSearch
    ) -> tuple[list[Cluster], list[Cluster]]:
        """Find a score quantile and return cluster statistics for the points at or below it and for those above it.

        The statistics are aggregated per histogram bin during the search, so they need no extra scan.
        """
        scores, bins = self.scores(points, [centroids]), []
        while search.found is None:
            bins = scores.histogram([search], ["cluster"], self._sums)
            search.narrow(bins)
        inliers = _aggregate_clusters(
            centroids, (row for row in bins if row.high <= search.found)
        )
        return inliers, _aggregate_clusters(
            centroids, (row for row in bins if row.high > search.found)
        )


def _aggregate_clusters(
    centroids: Centroids, partial_sums: Iterable[Row]
) -> list[Cluster]:
    clusters = [Cluster(centroid) for centroid in centroids]
    for row in partial_sums:
        current = clusters[row.cluster]
        residual_sum = tuple(
            acc + delta for acc, delta in zip(current.pull, row.pull, strict=True)
        )
        clusters[row.cluster] = Cluster(
            current.centre,
            current.windows + row.members,
            current.squared_error + row.error,
            residual_sum,
        )
    return clusters


def run_kmeans(
    points: DataFrame,
    initial_centroids: Sequence[Centroids],
    max_iterations: int = MAX_ITERATIONS,
    tolerance: float = TOLERANCE,
    least_gain: float = 0.0,
    fill_empty: bool = False,
) -> list[ClusteringResult]:
    """Run Lloyd's algorithm from each set of initial centroids until no centroid moves further than ``tolerance``.

    A fit also stops once an update would reduce its squared error by less than the fraction ``least_gain``.
    An empty cluster keeps its centroid. With ``fill_empty`` it is reseeded at the point farthest from any centroid.
    """
    assigner = ClusterAssigner(max(map(len, initial_centroids)))
    active_fits = dict(enumerate(initial_centroids))
    iterations = dict.fromkeys(active_fits, 0)
    converged: set[int] = set()
    results: dict[int, ClusteringResult] = {}
    while active_fits:
        for fit_idx, clusters in zip(
            list(active_fits),
            assigner.measure(points, list(active_fits.values())),
            strict=True,
        ):
            if fill_empty and (reseeded := _reseed_empty_cluster(points, clusters)):
                active_fits[fit_idx] = reseeded
                converged.discard(fit_idx)
            elif (
                fit_idx in converged
                or iterations[fit_idx] == max_iterations
                or _is_gain_below_threshold(clusters, least_gain)
            ):
                results[fit_idx] = ClusteringResult(
                    tuple(clusters), iterations[fit_idx]
                )
                del active_fits[fit_idx]
            else:
                new_centroids = tuple(cluster.moved() for cluster in clusters)
                if (
                    max(map(math.dist, active_fits[fit_idx], new_centroids))
                    <= tolerance
                ):
                    converged.add(fit_idx)
                active_fits[fit_idx] = new_centroids
                iterations[fit_idx] += 1
    return [results[fit_idx] for fit_idx in range(len(initial_centroids))]


def _is_gain_below_threshold(
    clusters: Sequence[Cluster], min_relative_gain: float
) -> bool:
    return sum(cluster.gain for cluster in clusters) < min_relative_gain * sum(
        cluster.squared_error for cluster in clusters
    )


def _reseed_empty_cluster(
    points: DataFrame, clusters: Sequence[Cluster]
) -> Centroids | None:
    """Return the centroids with the first empty cluster reseeded at the farthest point, or None if none can be."""
    empty_idx = next(
        (index for index, cluster in enumerate(clusters) if not cluster.windows), None
    )
    if empty_idx is None:
        return None
    centroids = tuple(cluster.centre for cluster in clusters)
    farthest = (
        assign_clusters(points, centroids)
        .where("score > 0")
        .orderBy(desc("score"), "vector")
        .first()
    )
    return farthest and (
        *centroids[:empty_idx],
        tuple(farthest.vector),
        *centroids[empty_idx + 1 :],
    )


def fit_clusters(
    points: DataFrame,
    k_values: Sequence[int] = (DEFAULT_NUM_CLUSTERS,),
    seeds: Sequence[int] = (SEED,),
    max_iterations: int = MAX_ITERATIONS,
) -> dict[tuple[int, int], ClusteringResult]:
    """Fit k-means for each ``(k, seed)``, with fewer than ``k`` clusters only if there are fewer distinct points.

    The returned clusters are non-empty and sorted by centroid in ascending order.
    """
    sampled_centroids = sample_initial_centres(points, max(k_values), seeds)
    initial_centroids = {
        (k, seed): sampled_centroids[seed][:k] for k in k_values for seed in seeds
    }
    results = run_kmeans(
        points,
        list(initial_centroids.values()),
        max_iterations,
        least_gain=MIN_GAIN,
        fill_empty=True,
    )
    return {
        params: _drop_empty_and_sort(result)
        for params, result in zip(initial_centroids, results, strict=True)
    }


def _drop_empty_and_sort(result: ClusteringResult) -> ClusteringResult:
    non_empty = (cluster for cluster in result.clusters if cluster.windows)
    return ClusteringResult(
        tuple(sorted(non_empty, key=lambda cluster: cluster.centre)), result.iterations
    )
