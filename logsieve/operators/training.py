"""Fitting a detector to behaviour windows: feature scaling, clustering and threshold calibration."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from logsieve.errors import InvalidOptionError
from logsieve.model import Detector
from logsieve.operators.clustering import (
    DEFAULT_NUM_CLUSTERS,
    MAX_ITERATIONS,
    SEED,
    as_points,
    fit_clusters,
)
from logsieve.operators.features import count_by_features, fit_scaling
from logsieve.operators.labels import is_benign
from logsieve.operators.scoring import assign_clusters
from logsieve.operators.selection import WeightedValues
from logsieve.operators.thresholds import PERCENTILE, RANK_ERROR
from logsieve.scratch import cached, workspace


@dataclass(frozen=True)
class TrainingOptions:
    """Hyperparameters for fitting a detector.

    Labels are ignored by default. With ``benign_only`` the detector is trained only on windows labelled 0, so
    that a frequent attack cannot form its own cluster and receive a low anomaly score.
    """

    clusters: int = DEFAULT_NUM_CLUSTERS
    seed: int = SEED
    max_iterations: int = MAX_ITERATIONS
    percentile: float = PERCENTILE
    rank_error: float = RANK_ERROR
    benign_only: bool = False

    def __post_init__(self) -> None:
        if self.clusters < 1 or self.max_iterations < 0:
            raise InvalidOptionError(
                "Training needs at least one cluster and no fewer than zero iterations"
            )
        if not 0 < self.percentile <= 100:
            raise InvalidOptionError("The percentile must be above 0 and at most 100")


def fit_detector(
    windows: DataFrame, name: str, options: TrainingOptions = TrainingOptions()
) -> Detector:
    """Fit an anomaly detector. ``windows`` is scanned once; later steps use the counts per distinct feature vector.

    Raises ``MissingInputError`` if no window is scorable.
    """
    with workspace(windows.sparkSession) as scratch:
        feature_counts = scratch.save(
            count_by_features(
                windows.where(is_benign()) if options.benign_only else windows
            )
        )
        scaler = fit_scaling(feature_counts)
        with cached(as_points(feature_counts, scaler)) as points:
            (clustering,) = fit_clusters(
                points, [options.clusters], [options.seed], options.max_iterations
            ).values()
            scores = WeightedValues(
                assign_clusters(points, clustering.centres), "score", weight="windows"
            )
            (threshold,) = scores.quantiles(options.percentile, options.rank_error)
    return Detector(name, scaler, clustering.centres, threshold)
