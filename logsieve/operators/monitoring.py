"""Monitoring for a serving model: unscorable windows, cluster profiles and score drift."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    inline,
    lit,
    percentile_approx,
    struct,
    to_date,
    try_divide,
    when,
)

from logsieve.functions.basics import total
from logsieve.functions.vectors import positions
from logsieve.model import NUMERIC_FEATURES, Detector
from logsieve.operators.features import encode_level
from logsieve.operators.frames import create_summary_df
from logsieve.operators.labels import is_attack
from logsieve.operators.ranks import quantile, with_running_totals
from logsieve.operators.scoring import score_windows
from logsieve.operators.thresholds import rank_against_previous_day
from logsieve.scratch import materialize


def audit_unscorable(windows: DataFrame, model: Detector) -> DataFrame:
    """Count labelled windows, events and attack windows by level and by the first reason, if any, scoring fails."""
    outcome = (
        when(col("level").isNull(), "null_level")
        .when(encode_level(model.scaling.levels).isNull(), "unseen_level")
        .when(col("max_length").isNull(), "no_message")
        .when(col("avg_bytes").isNull(), "no_bytes")
        .otherwise("scorable")
    )
    return windows.groupBy(outcome.alias("outcome"), "level").agg(
        count("*").alias("windows"),
        F.sum("event_count").alias("event_count"),
        count_if(is_attack()).alias("attack_windows"),
    )


def profile_clusters(windows: DataFrame, model: Detector) -> DataFrame:
    """Summarise labelled windows per cluster in unscaled units, including empty clusters.

    ``hidden_attacks`` counts false negatives: attack windows too close to the centroid to be flagged.
    """
    scores = (
        score_windows(windows, model)
        .groupBy("cluster", "score", "flagged")
        .agg(
            count("*").alias("windows"),
            count_if(is_attack()).alias("attacks"),
            *(F.sum(name).alias(name) for name in NUMERIC_FEATURES),
        )
    )
    profiles = (
        with_running_totals(scores, ["cluster"], ["score"], ["windows"])
        .groupBy("cluster")
        .agg(
            F.sum("windows").alias("windows"),
            total("windows", where=col("flagged")).alias("flagged_windows"),
            F.sum("attacks").alias("attack_windows"),
            total("attacks", where=~col("flagged")).alias("hidden_attacks"),
            *(
                (F.sum(name) / F.sum("windows")).alias(f"mean_{name}")
                for name in NUMERIC_FEATURES
            ),
            F.sum(col("score") * col("score") * col("windows")).alias("squared_error"),
            quantile("score", "windows", 90).alias("p90_score"),
        )
    )
    clusters = [{"cluster": cluster_id} for cluster_id in range(len(model.centres))]
    sum_cols = [
        "windows",
        "flagged_windows",
        "attack_windows",
        "hidden_attacks",
        "squared_error",
    ]
    return (
        create_summary_df(windows.sparkSession, clusters, "cluster int")
        .join(profiles, "cluster", "left")
        .fillna(0, sum_cols)
    )


def compute_daily_drift(scored: DataFrame) -> DataFrame:
    """Compute each day's flagged rate, mean feature vector and score drift from the previous day.

    ``score_shift`` is the exact two-sample Kolmogorov-Smirnov statistic, or null if the previous day has no scores.
    """
    scored = materialize(scored.select("window_start", "vector", "score", "flagged"))
    daily_stats = scored.groupBy(to_date("window_start").alias("window_date")).agg(
        count("*").alias("windows"),
        avg(col("flagged").cast("double")).alias("flagged_share"),
        array(*(avg(value) for value in positions("vector"))).alias("mean_vector"),
    )
    cdf_diff = F.abs(
        try_divide("today_so_far", "today_total")
        - try_divide("yesterday_so_far", "yesterday_total")
    )
    ks_stats = (
        rank_against_previous_day(scored)
        .groupBy("window_date")
        .agg(F.max(cdf_diff).alias("score_shift"))
    )
    return daily_stats.join(ks_stats, "window_date")


def compute_feature_ranges(windows: DataFrame, accuracy: int = 2000) -> DataFrame:
    """Compute the exact min and max and the approximate p50, p90 and p99 per day, level and feature.

    The percentiles have a rank error of about ``1 / accuracy``.
    """
    profiles = [
        struct(
            lit(name).alias("feature"),
            count(name).alias("windows"),
            F.min(name).cast("double").alias("lowest"),
            F.max(name).cast("double").alias("highest"),
            percentile_approx(
                col(name).cast("double"), [0.5, 0.9, 0.99], accuracy
            ).alias("quantiles"),
        )
        for name in NUMERIC_FEATURES
    ]
    return (
        windows.groupBy(to_date("window_start").alias("window_date"), "level")
        .agg(array(*profiles).alias("profiles"))
        .select("window_date", "level", inline("profiles"))
        .where(col("windows") > 0)
        .withColumns(
            {
                name: col("quantiles")[index]
                for index, name in enumerate(("p50", "p90", "p99"))
            }
        )
        .drop("quantiles")
    )
