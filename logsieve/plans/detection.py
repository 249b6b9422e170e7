"""Batch anomaly detection on archived logs using saved models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from logsieve.functions.json_objects import field_names
from logsieve.jobs.merges import FlaggedWindowTable
from logsieve.jobs.recovery import RecoverableWindows
from logsieve.jobs.scoring import (
    ScoreTable,
    backfill,
    write_evidence,
    read_evidence,
    score_history,
)
from logsieve.model import NUMERIC_FEATURES
from logsieve.operators.findings import (
    build_episodes,
    find_near_misses,
    build_risk_profiles,
)
from logsieve.operators.monitoring import compute_daily_drift
from logsieve.operators.scoring import ForwardMode, explain_scores, score_windows
from logsieve.operators.thresholds import (
    calibrate_threshold,
    evaluate_rolling_threshold,
)
from logsieve.operators.windows import WINDOW_KEY, window_features
from logsieve.plans.rehearsal import ReplayHarness
from logsieve.scratch import materialize
from logsieve.sources.archive import Archive
from logsieve.sources.stores import AlertStore


def _score_stored_windows(
    spark: SparkSession, data_dir: str, forward: ForwardMode = ForwardMode.ALL
) -> DataFrame:
    """Score the archived logs' tumbling windows with the live model."""
    archive = Archive(spark, data_dir)
    return score_windows(window_features(archive.events()), archive.model(), forward)


def score_log_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score historical logs to find anomalous clients, and write the scores to a table.

    Returns one row per tumbling window whose log level is known to the live model, with its features, nearest
    ``cluster``, centroid distance as ``score``, and ``flagged``. The last three are null if a feature is missing.
    """
    harness = ReplayHarness(spark, data_dir, "app_logs")
    table = ScoreTable(spark, harness.path("scores"))
    score_history(harness.archive.events(), harness.archive.model(), table)
    return table.read().drop("window_date")


def score_unseen_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all log levels, so that a level unseen in training, such as ``FATAL``, cannot be used to evade detection.

    Returns one row per tumbling window with no missing features. Levels where ``known_level`` is false share the next
    unused ``level_idx``.
    """
    archive = Archive(spark, data_dir)
    model = archive.model()
    is_known_level = (col("level_idx") < model.scaling.level_count).alias("known_level")
    scored_df = score_windows(
        window_features(archive.events()), model.keeping_unseen_levels()
    )
    return scored_df.select(
        *WINDOW_KEY, is_known_level, "level_idx", "cluster", "score", "flagged"
    )


def score_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each flagged window's anomaly score by feature.

    Returns one row per flagged tumbling window, with each feature's contribution to the squared score as ``shares``,
    the ``main_feature``, and whether its value exceeds the centroid's (``above_centre``).
    """
    explained_df = explain_scores(
        _score_stored_windows(spark, data_dir, ForwardMode.ANOMALIES)
    )
    return explained_df.select(
        *WINDOW_KEY, "cluster", "score", "shares", "main_feature", "above_centre"
    )


def backfill_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the daily alert store for a period when the streaming job was not running.

    Returns one row per flagged sliding window, read back from the store, with the details of its latest event.
    """
    harness = ReplayHarness(spark, data_dir, "app_logs")
    store = AlertStore(spark, harness.path("store"))
    backfill(harness.archive.events(), harness.archive.model(), store)
    detail_columns = ("seq", "event_time", "logger", "message", "bytes_sent")
    return store.read().select(*WINDOW_KEY, "score", *detail_columns, "alert_date")


def forward_anomalous_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all logs in flagged windows as evidence, since each alert includes only one log.

    Returns one row per log topic record in a flagged sliding window. ``alert_json`` is the record enriched with the
    maximum score of its flagged windows.
    """
    harness = ReplayHarness(spark, data_dir, "log_topic")
    write_evidence(harness.records(), harness.archive.model(), harness.folder)
    evidence_df = read_evidence(spark, harness.folder)
    field_names_col = field_names(col("alert_json")).alias("field_names")
    return evidence_df.select(
        *evidence_df.drop("alert_json").columns, field_names_col, "alert_json"
    )


def recover_quarantined_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score events quarantined for timestamp errors, using their arrival time as the event time.

    Returns one row per sliding window that gained ``recovered_events``, with its scores before and after recovery.
    ``change`` indicates whether its flag was ``raised`` or ``cleared``.
    """
    harness = ReplayHarness(spark, data_dir, "log_topic")
    store = RecoverableWindows(spark, harness.path("scored"), harness.archive.model())
    store.add(harness.records(), "topic")
    previous_version = store.windows.version
    store.recover()
    return store.recovered_since(previous_version)


def rescore_alert_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescore a table of flagged windows with a retrained model.

    Populates the table using the live model, then merges in the candidate model's predictions. Returns one row per
    window present before or after the merge, with its ``change`` and both scores.
    """
    harness = ReplayHarness(spark, data_dir, "app_logs")
    windows_df = materialize(
        window_features(harness.archive.events()).select(*WINDOW_KEY, *NUMERIC_FEATURES)
    )
    table = FlaggedWindowTable(spark, harness.path("flagged"))
    table.rescore(windows_df, harness.archive.model("live"))
    previous_version = table.version
    table.rescore(windows_df, harness.archive.model("candidate"))
    return table.changes_since(previous_version)


def threshold_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact 90th percentile threshold, which leaves 90% of archived windows unflagged, barring ties.

    Returns one row with the ``threshold`` (an observed score) and counts of scored ``windows`` and ``flagged_windows``.
    """
    return calibrate_threshold(_score_stored_windows(spark, data_dir), rank_error=0)


def threshold_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate 90th percentile threshold with at most 1% rank error, as in training.

    Returns one row with the ``threshold`` (an observed score) and counts of scored ``windows`` and ``flagged_windows``.
    """
    return calibrate_threshold(_score_stored_windows(spark, data_dir))


def rolling_daily_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate a rolling threshold recalibrated daily from the previous day's scores.

    Returns one row per day, comparing the windows flagged by the rolling threshold and by the saved threshold.
    """
    archive = Archive(spark, data_dir)
    model = archive.model()
    return evaluate_rolling_threshold(
        score_windows(window_features(archive.events()), model), model.threshold
    )


def daily_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily data drift for the live model.

    Returns one row per day. ``score_shift`` (0 to 1) is the distance from the previous day's score distribution.
    """
    return compute_daily_drift(_score_stored_windows(spark, data_dir))


def near_miss_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the unflagged windows closest to the alert threshold for analyst review.

    Returns the top 20 unflagged tumbling windows by score per day and cluster, with their rank as ``place``.
    """
    return find_near_misses(_score_stored_windows(spark, data_dir)).select(
        "window_date", "cluster", "place", *WINDOW_KEY, "score"
    )


def anomaly_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize flagged windows so that each burst produces a single finding.

    Returns one row per episode of a client's overlapping or adjacent flagged sliding windows, with its window count,
    peak score and events.
    """
    archive = Archive(spark, data_dir)
    return build_episodes(archive.events(), archive.model())


def client_risk_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build client risk profiles to distinguish recurring anomalies from isolated ones.

    Returns one row per client, with its scored and flagged window counts, the days and time span over which it was
    flagged, and its peak and median scores.
    """
    return build_risk_profiles(_score_stored_windows(spark, data_dir))
