"""Updating the clusters as traffic drifts, and evaluating clustering hyperparameters."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    date_from_unix_date,
    get,
    lit,
    try_divide,
)

from logsieve.functions.basics import constant, total
from logsieve.functions.times import epoch_day
from logsieve.model import Detector, FeatureScaler
from logsieve.operators.clustering import (
    DEFAULT_NUM_CLUSTERS,
    ClusterAssigner,
    Cluster,
    count_points,
    fit_clusters,
    run_kmeans,
    stored_points,
)
from logsieve.operators.frames import create_summary_df
from logsieve.operators.selection import QuantileSearch
from logsieve.operators.thresholds import PERCENTILE
from logsieve.scratch import materialize

_CLUSTER_SCHEMA = (
    "cluster int, centre array<double>, windows bigint, squared_error double"
)


def _cluster_rows(clusters: Sequence[Cluster], **common_fields: int) -> list[dict]:
    return [
        dict(
            cluster=cluster_id,
            centre=cluster.centre,
            windows=cluster.windows,
            squared_error=cluster.squared_error,
            **common_fields,
        )
        for cluster_id, cluster in enumerate(clusters)
    ]


def refine_model_centres(windows: DataFrame, model: Detector) -> DataFrame:
    """Warm-start k-means from the model's centres, so that every cluster keeps its ID and its meaning."""
    with stored_points(windows, model.scaling) as points:
        (fit,) = run_kmeans(points, [model.centres])
    rows = _cluster_rows(fit.clusters, rounds=fit.iterations)
    return create_summary_df(
        windows.sparkSession, rows, f"{_CLUSTER_SCHEMA}, rounds int"
    )


def refit_trimmed(
    windows: DataFrame,
    model: Detector,
    iterations: int = 10,
    percentile: int = PERCENTILE,
) -> DataFrame:
    """Run trimmed k-means from the model's centres, excluding windows above the ``percentile`` distance from updates.

    This learns a baseline of normal traffic without labels. Returns one row per centre, with its counts of
    ``inliers`` (at or below the final ``threshold``) and ``outliers``.
    """
    assigner, centres, search = (
        ClusterAssigner(len(model.centres)),
        model.centres,
        QuantileSearch(percentile),
    )
    with stored_points(windows, model.scaling) as points:
        inliers, outliers = assigner.trim(points, centres, search)
        for _ in range(iterations):
            new_centres = tuple(cluster.moved() for cluster in inliers)
            # The largest centre shift bounds the change in any score, and therefore in the threshold.
            max_shift = max(map(math.dist, centres, new_centres))
            centres, search = new_centres, QuantileSearch(
                percentile, bounds=(search.found - max_shift, search.found + max_shift)
            )
            inliers, outliers = assigner.trim(points, centres, search)
    rows = [
        dict(
            cluster=cluster_id,
            centre=inlier_stats.centre,
            threshold=search.found,
            inliers=inlier_stats.windows,
            outliers=outlier_stats.windows,
        )
        for cluster_id, (inlier_stats, outlier_stats) in enumerate(
            zip(inliers, outliers, strict=True)
        )
    ]
    schema = "cluster int, centre array<double>, threshold double, inliers bigint, outliers bigint"
    return create_summary_df(windows.sparkSession, rows, schema)


def follow_traffic(
    windows: DataFrame, model: Detector, decay: float = 0.5
) -> DataFrame:
    """Update the centres incrementally once per day, multiplying the weight of all earlier days by ``decay``.

    Returns one row per day and cluster, with the centre and weight after that day. The points are partitioned by
    day, so the updates together scan them only once.
    """
    dated_windows = windows.withColumn("day", epoch_day("window_start"))
    points = materialize(
        count_points(dated_windows, model.scaling, ["day"]), partition_by=["day"]
    )
    days = sorted(row.day for row in points.select("day").distinct().collect())
    assigner = ClusterAssigner(len(model.centres))
    centres = list(model.centres)
    weights = [1.0] * len(model.centres)
    rows = []
    for day in days:
        (clusters,) = assigner.measure(
            points.where(col("day") == day), [tuple(centres)]
        )
        for cluster_id, cluster in enumerate(clusters):
            decayed_weight = weights[cluster_id] * decay
            centre = cluster.moved(decayed_weight)
            weight = decayed_weight + cluster.windows
            centres[cluster_id], weights[cluster_id] = centre, weight
            rows.append(
                dict(
                    window_date=day,
                    cluster=cluster_id,
                    windows=cluster.windows,
                    centre=centre,
                    weight=weight,
                )
            )
    schema = "window_date int, cluster int, windows bigint, centre array<double>, weight double"
    updates = create_summary_df(windows.sparkSession, rows, schema)
    return updates.withColumn("window_date", date_from_unix_date("window_date"))


def compare_cluster_counts(
    windows: DataFrame, scaler: FeatureScaler, k_values: Sequence[int] = range(2, 9)
) -> DataFrame:
    """Fit k-means for each of ``k_values`` and return one row per ``k`` and cluster, for elbow analysis."""
    with stored_points(windows, scaler) as points:
        fits = fit_clusters(points, k_values)
    rows = [
        row
        for (k, _), fit in fits.items()
        for row in _cluster_rows(fit.clusters, k=k, total_windows=fit.windows)
    ]
    return create_summary_df(
        windows.sparkSession, rows, f"k int, {_CLUSTER_SCHEMA}, total_windows bigint"
    )


def compare_seeds(
    windows: DataFrame, scaler: FeatureScaler, seeds: Sequence[int] = range(42, 47)
) -> DataFrame:
    """Fit a detector per seed and compare its flagged windows with those of the first seed.

    ``overlap`` is the Jaccard similarity of the two sets of flagged windows, or 1 if both are empty.
    """
    with stored_points(windows, scaler) as points:
        fits = list(fit_clusters(points, seeds=seeds).values())
        centres = [fit.centres for fit in fits]
        assigner = ClusterAssigner(DEFAULT_NUM_CLUSTERS)
        thresholds = assigner.scores(points, centres).quantiles(
            PERCENTILE, count=len(fits)
        )
        is_flagged = col("score") > get(constant(thresholds, "array<double>"), "fit")
        baseline_df = assigner.assign(points, centres[:1]).select(
            *points.columns, is_flagged.alias("under_first")
        )
        intersection_size = total("windows", where=is_flagged & col("under_first"))
        union_size = total("windows", where=is_flagged | col("under_first"))
        overlap_rows = (
            assigner.assign(baseline_df, centres)
            .groupBy("fit")
            .agg(
                total("windows", where=is_flagged).alias("flagged_windows"),
                coalesce(try_divide(intersection_size, union_size), lit(1.0)).alias(
                    "overlap"
                ),
            )
            .collect()
        )
    rows = [
        {
            "seed": seeds[row.fit],
            "windows": fits[row.fit].windows,
            "centres": fits[row.fit].centres,
            "squared_error": fits[row.fit].squared_error,
            "threshold": thresholds[row.fit],
            "flagged_windows": row.flagged_windows,
            "overlap": row.overlap,
        }
        for row in sorted(overlap_rows)
    ]
    schema = (
        "seed int, windows bigint, centres array<array<double>>, squared_error double, threshold double, "
        "flagged_windows bigint, overlap double"
    )
    return create_summary_df(windows.sparkSession, rows, schema)
