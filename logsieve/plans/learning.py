"""Model training, tuning and persistence."""

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from logsieve.jobs.chain import run_pipeline
from logsieve.jobs.retraining import DECISION_SCHEMA, retrain_on_schedule
from logsieve.jobs.training import (
    train_event_forest,
    train_from_events,
    train_from_files,
    train_window_forest,
)
from logsieve.model import NUMERIC_FEATURES
from logsieve.operators import tuning
from logsieve.operators.alerts import get_latest_versions
from logsieve.operators.evaluation import evaluate_splits
from logsieve.operators.frames import create_summary_df
from logsieve.operators.labels import LABEL
from logsieve.operators.records import MALFORMED, is_malformed
from logsieve.operators.scoring import ForwardMode
from logsieve.operators.training import TrainingOptions, fit_detector
from logsieve.operators.triage import RECORD_KEY
from logsieve.operators.windows import WINDOW_KEY, labelled_windows, window_features
from logsieve.plans.rehearsal import ReplayHarness
from logsieve.scratch import materialize
from logsieve.sources.archive import Archive
from logsieve.sources.models import ForestStore, ModelStore, validate_models
from logsieve.sources.registry import ModelRegistry
from logsieve.streaming.classification import route_critical_lines

_VERDICT_COLUMNS = ("vector", "cluster", "centre", "score", "threshold", "flagged")


def train_detector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a detector from plain-text log files, evaluating it against their label sidecars.

    Returns one row per scorable training window, scored by the reloaded model, with its ``vector``, nearest ``centre``,
    ``score`` and the ``threshold``.
    """
    harness = ReplayHarness(spark, data_dir, "log_file_lines")
    result = train_from_files(
        harness.log_files(),
        ModelStore(spark, harness.path("models")),
        harness.table("quarantine"),
    )
    scored_df = result.windows.withColumn("threshold", lit(result.model.threshold))
    return scored_df.select(*WINDOW_KEY, *NUMERIC_FEATURES, LABEL, *_VERDICT_COLUMNS)


def train_benign_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a detector using only windows labelled benign, so that frequent attacks are not learned as normal.

    Returns one row per scorable window, regardless of label, scored by the reloaded model.
    """
    harness = ReplayHarness(spark, data_dir, "app_logs")
    store = ModelStore(spark, harness.path("models"))
    result = train_from_events(
        harness.archive.labelled_events(),
        store,
        options=TrainingOptions(benign_only=True),
    )
    return result.windows.withColumn("threshold", lit(result.model.threshold)).select(
        *WINDOW_KEY, LABEL, *_VERDICT_COLUMNS
    )


def holdout_detector(
    spark: SparkSession, data_dir: str, test_from: str = "2025-01-01"
) -> DataFrame:
    """Evaluate a detector using a time-based train/test split.

    Windows starting before ``test_from`` (UTC) form the ``train`` split and the rest form ``test``. Returns one row per
    split, with the model parameters and true and false positive counts.
    """
    split_col = when(
        col("window_start") < lit(test_from).cast("timestamp"), "train"
    ).otherwise("test")
    windows_df = materialize(
        labelled_windows(Archive(spark, data_dir).labelled_events()).withColumn(
            "split", split_col
        )
    )
    model = fit_detector(windows_df.where(col("split") == "train"), "holdout")
    metrics_df = evaluate_splits(windows_df, model)
    return metrics_df.select(
        "split",
        "windows",
        "attacks",
        "benign",
        "centres",
        "threshold",
        "tp",
        "fp",
        "mean_score",
    )


def train_replay_score_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end pipeline from log files to the daily alert store: train, replay, score and index.

    All windows are forwarded. Returns the latest stored alert for each scorable sliding window.
    """
    harness = ReplayHarness(spark, data_dir, "log_file_lines")
    alerts_df = run_pipeline(
        harness.log_files(), harness.folder, harness.options(), ForwardMode.ALL
    ).read()
    return get_latest_versions(alerts_df).select(
        *WINDOW_KEY, "vector", "centre", "score", "source_payload", "bucket_name"
    )


def save_and_load_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the archived models to a new store, rejecting those that fail validation.

    Returns one row per model with its ``status``, whether it used a fallback threshold (``used_fallback``) and, for
    valid models, the parameters read back from the store.
    """
    harness = ReplayHarness(spark, data_dir, "detector_models")
    store = ModelStore(spark, harness.path("models"))
    store.save_usable(harness.records())
    loaded_df = store.read().select(
        "model_name", "threshold", "levels", "deviations", "centres"
    )
    validation_df = validate_models(harness.records()).select(
        "model_name", "status", "used_fallback"
    )
    return validation_df.join(loaded_df, "model_name", "left")


def retrain_and_promote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest a retraining schedule on the archived logs, starting from the live model.

    Returns one row per run, scheduled every other day, with the attack F1 of the serving, challenger and previous
    models on a holdout day, and the decision: ``promoted``, ``kept`` or ``rolled_back``.
    """
    harness = ReplayHarness(spark, data_dir, "app_logs")
    registry = ModelRegistry(spark, harness.path("registry"))
    registry.promote(registry.register(harness.archive.model()).name)
    decisions = retrain_on_schedule(
        labelled_windows(harness.archive.labelled_events()), registry
    )
    return create_summary_df(
        spark, [asdict(decision) for decision in decisions], DECISION_SCHEMA
    )


def refine_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refine the live model's clusters deterministically by warm-starting k-means from its centroids.

    Returns one row per cluster, with its original ID, updated centroid, size and squared error.
    """
    archive = Archive(spark, data_dir)
    return tuning.refine_model_centres(
        window_features(archive.events()), archive.model()
    )


def refit_without_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate centroids of normal traffic without labels using trimmed k-means, excluding the farthest 10% of windows.

    Runs ten iterations from the live centroids. Returns one row per cluster, with its member counts on either side of
    the final ``threshold``.
    """
    archive = Archive(spark, data_dir)
    return tuning.refit_trimmed(window_features(archive.events()), archive.model())


def update_centres_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the live centroids incrementally with a daily decay factor of 0.5.

    Returns one row per day and cluster, with that day's member count and the updated ``centre`` and ``weight``.
    """
    archive = Archive(spark, data_dir)
    return tuning.follow_traffic(window_features(archive.events()), archive.model())


def choose_cluster_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare cluster compactness for ``k`` from 2 to 8.

    Returns one row per ``k`` and cluster, using the live model's feature scaling.
    """
    archive = Archive(spark, data_dir)
    return tuning.compare_cluster_counts(
        window_features(archive.events()), archive.model().scaling
    )


def cluster_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how sensitive a detector's predictions are to the random seed.

    Returns one row per seed from 42 to 46, with the fitted centroids and threshold, and the ``overlap`` of its flagged
    windows with those of the first seed.
    """
    archive = Archive(spark, data_dir)
    return tuning.compare_seeds(
        window_features(archive.events()), archive.model().scaling
    )


def train_forest_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a random forest that classifies windows as attack or benign.

    Returns one row per complete, labelled window with the reloaded model's prediction. 20% of the windows are held out
    of training, with ``split`` set to ``test``.
    """
    harness = ReplayHarness(spark, data_dir, "app_logs")
    result = train_window_forest(
        harness.archive.labelled_events(), ForestStore(spark, harness.path("models"))
    )
    return result.windows.select(
        *WINDOW_KEY,
        *NUMERIC_FEATURES,
        LABEL,
        "split",
        "attack_probability",
        "predicted",
    )


def classify_log_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify and route individual log lines with a random forest, avoiding windowing latency.

    The model is trained on the archived events and applied to a stream of the log files. Returns one row per accepted
    line; ``critical`` lines are also published as alerts.
    """
    harness = ReplayHarness(spark, data_dir, "log_file_lines")
    store = ForestStore(spark, harness.path("models"))
    predictions_table = harness.table("verdicts")
    train_event_forest(harness.archive.labelled_events("inner"), store)
    alert_topic = harness.topic("alerts")
    quarantine_table = harness.table("quarantine")
    route_critical_lines(
        harness.stream(),
        store.load(),
        alert_topic,
        predictions_table,
        quarantine_table,
        harness.options(),
    ).wait()
    return predictions_table.read()


def route_critical_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the log topic with a random forest, forwarding only predicted attacks, unchanged, to the alert topic.

    The job restarts after every delivery. Returns one row per record with its ``outcome``. Accepted records include
    the attack probability, and ``critical`` records also include the published ``record_key`` and ``payload``.
    """
    harness = ReplayHarness(spark, data_dir, "log_topic")
    store = ForestStore(spark, harness.path("models"))
    predictions_table = harness.table("verdicts")
    train_event_forest(harness.archive.labelled_events("inner"), store)
    alert_topic = harness.topic("alerts")
    quarantine_table = harness.table("quarantine")
    for records_df in harness.deliveries().arrivals():
        route_critical_lines(
            records_df,
            store.load(),
            alert_topic,
            predictions_table,
            quarantine_table,
            harness.options(),
            "payload",
        ).wait()
    published_df = alert_topic.read().select(
        *(f"source.{name}" for name in RECORD_KEY), "record_key", "payload"
    )
    accepted_df = predictions_table.read().select(
        *RECORD_KEY, lit("accepted").alias("outcome"), "attack_probability", "critical"
    )
    outcome_col = when(is_malformed(), MALFORMED).otherwise("timeless").alias("outcome")
    quarantined_df = quarantine_table.read().select(
        *RECORD_KEY, outcome_col, lit(False).alias("critical")
    )
    return accepted_df.join(published_df, list(RECORD_KEY), "left").unionByName(
        quarantined_df, allowMissingColumns=True
    )
