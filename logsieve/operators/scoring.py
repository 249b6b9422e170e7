"""Score windows with a detector. Model parameters are inlined as literals; only rare levels require a join."""

from enum import StrEnum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    col,
    get,
    isnotnull,
    sqrt,
    try_divide,
)

from logsieve.functions.basics import constant
from logsieve.functions.vectors import (
    get_centroid,
    index_of,
    positions,
    squared_distances,
)
from logsieve.model import FEATURES, Centroids, Detector
from logsieve.operators.features import with_vectors
from logsieve.operators.frames import with_column_evaluated_once


class ForwardMode(StrEnum):
    """Selects which scored windows are forwarded downstream."""

    ALL = "all"
    ANOMALIES = "anomalies"

    def passes(self) -> Column:
        return isnotnull("score") if self is ForwardMode.ALL else col("flagged")


def with_nearest_cluster(vectors: DataFrame, distances: Column) -> DataFrame:
    """Add the index of the minimum squared distance as ``cluster`` and that minimum's square root as ``score``."""
    min_squared_distance = array_min("_distances")
    nearest = {
        "cluster": index_of(min_squared_distance, "_distances"),
        "score": sqrt(min_squared_distance),
    }
    return (
        with_column_evaluated_once(vectors, "_distances", distances)
        .withColumns(nearest)
        .drop("_distances")
    )


def assign_clusters(vectors: DataFrame, centres: Centroids) -> DataFrame:
    """Add the nearest ``cluster``, its ``centre`` and the distance as ``score``. Ties go to the lowest index."""
    return with_nearest_cluster(vectors, squared_distances(centres)).withColumn(
        "centre", get_centroid("cluster", centres)
    )


def flag_windows(windows: DataFrame, model: Detector) -> DataFrame:
    """Add ``level_idx``, ``vector``, ``cluster``, ``centre``, ``score`` and ``flagged`` to every window.

    A window is flagged if its score is strictly above the threshold. The last four columns are null for an
    unscorable window: one with a missing feature or a level that the model skips.
    """
    assigned = assign_clusters(with_vectors(windows, model.scaling), model.centres)
    return assigned.withColumn("flagged", col("score") > model.threshold)


def score_windows(
    windows: DataFrame, model: Detector, forward_mode: ForwardMode = ForwardMode.ALL
) -> DataFrame:
    """Apply ``flag_windows`` and keep all scorable windows or only the flagged ones, depending on ``forward_mode``.

    The filter depends only on the score, so Spark never pushes it below a stateful streaming operator, whose state
    outlives the model.
    """
    return flag_windows(windows, model).where(ForwardMode(forward_mode).passes())


def explain_scores(scored: DataFrame) -> DataFrame:
    """Decompose each window's squared score into per-feature contributions.

    Adds the relative contributions as ``shares``, the top contributor as ``main_feature``, and whether that feature
    exceeds its centroid value as ``above_centre``.
    """
    residuals = [
        value - centre
        for value, centre in zip(positions("vector"), positions("centre"), strict=True)
    ]
    contributions = array(
        *(try_divide(F.pow(residual, 2), F.pow("score", 2)) for residual in residuals)
    )
    top_index = index_of(array_max("shares"), "shares")
    return scored.withColumn("shares", contributions).withColumns(
        {
            "main_feature": get(constant(FEATURES, "array<string>"), top_index),
            "above_centre": get("vector", top_index) > get("centre", top_index),
        }
    )
