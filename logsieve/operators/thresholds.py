"""Calibrating the anomaly threshold from the distribution of scores."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_add,
    explode,
    lit,
    to_date,
    when,
)

from logsieve.functions.basics import constant, safe_divide, total
from logsieve.operators.labels import is_attack, is_benign
from logsieve.operators.ranks import is_quantile_row, quantile, with_running_totals
from logsieve.operators.selection import WeightedValues
from logsieve.scratch import materialize

# The percentage of training windows the detector treats as normal, and the allowed rank error as a fraction of all.
PERCENTILE = 90
RANK_ERROR = 0.01


def calibrate_threshold(
    scored_df: DataFrame, percentile: float = PERCENTILE, rank_error: float = RANK_ERROR
) -> DataFrame:
    """Return one row: the ``windows`` count, the ``threshold`` at ``percentile`` and the ``flagged_windows`` above it.

    The threshold is an observed score, exact if ``rank_error`` is 0. Raises ``MissingInputError`` without scores.
    """
    scores = materialize(scored_df.select("score"))
    (threshold,) = WeightedValues(scores, "score").quantiles(percentile, rank_error)
    return scores.agg(
        count("score").alias("windows"),
        lit(threshold).alias("threshold"),
        count_if(col("score") > threshold).alias("flagged_windows"),
    )


def sweep_thresholds(
    scored_df: DataFrame, percentiles: Iterable[int] = range(50, 100)
) -> DataFrame:
    """Compute alert volume, precision and recall over labelled windows for the exact threshold at each percentile."""
    score_counts = scored_df.groupBy("score").agg(
        count("*").alias("windows"),
        count_if(is_attack()).alias("attacks"),
        count_if(is_benign()).alias("benign"),
    )
    ranked_df = with_running_totals(
        score_counts, [], ["score"], ["windows", "attacks", "benign"]
    )
    flagged, tp, fp = (
        col(f"{name}_total") - col(f"{name}_so_far")
        for name in ("windows", "attacks", "benign")
    )
    # At most 100 scores reach a new integer percentile, so only those are checked against the requested list.
    is_percentile_boundary = (
        col("windows_so_far") * 100 % col("windows_total") < col("windows") * 100
    )
    matched_percentiles = F.filter(
        constant(list(percentiles), "array<int>"),
        lambda p: is_quantile_row("windows", p),
    )
    return ranked_df.where(is_percentile_boundary).select(
        explode(matched_percentiles).alias("percentile"),
        col("score").alias("threshold"),
        flagged.alias("flagged_windows"),
        tp.alias("tp"),
        fp.alias("fp"),
        safe_divide(tp, tp + fp).alias("attack_precision"),
        safe_divide(tp, col("attacks_total")).alias("attack_recall"),
    )


def rank_against_previous_day(scored_df: DataFrame) -> DataFrame:
    """Compute cumulative window counts for ``today`` and ``yesterday`` per ``window_date`` and ``score``.

    Each score is exploded into its own day and the next, which aligns the two distributions without a self-join.
    """
    exploded_df = scored_df.select(
        "score", "window_start", explode(lit([0, 1])).alias("days_later")
    )
    score_counts = exploded_df.groupBy(
        date_add(to_date("window_start"), "days_later").alias("window_date"), "score"
    ).agg(
        count_if(col("days_later") == 0).alias("today"),
        count_if(col("days_later") == 1).alias("yesterday"),
    )
    ranked_df = with_running_totals(
        score_counts, ["window_date"], ["score"], ["today", "yesterday"]
    )
    return ranked_df.where(col("today_total") > 0)


def evaluate_rolling_threshold(
    scored_df: DataFrame, saved_threshold: float, percentile: int = PERCENTILE
) -> DataFrame:
    """Compare daily alert volume under a threshold calibrated on the previous day and under the saved threshold.

    If the previous day has no scores, the day falls back to the saved threshold and ``recalibrated`` is false.
    """
    count_above = col("today_total") - col("today_so_far")
    daily_stats = (
        rank_against_previous_day(scored_df)
        .groupBy("window_date")
        .agg(
            F.sum("today").alias("windows"),
            quantile("score", "yesterday", percentile).alias("rolling"),
            F.min(when(is_quantile_row("yesterday", percentile), count_above)).alias(
                "above_rolling"
            ),
            total("today", where=col("score") > saved_threshold).alias("flagged_saved"),
        )
    )
    return daily_stats.select(
        "window_date",
        "windows",
        coalesce("rolling", lit(saved_threshold)).alias("threshold"),
        col("rolling").isNotNull().alias("recalibrated"),
        coalesce("above_rolling", "flagged_saved").alias("flagged_rolling"),
        "flagged_saved",
    )
