"""Evaluation of the archived models, the noise filter and the threat rules."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from logsieve.functions.text import message_template
from logsieve.operators import evaluation, savings
from logsieve.operators.labels import attach_labels
from logsieve.operators.monitoring import audit_unscorable, profile_clusters
from logsieve.operators.records import parse_alerts
from logsieve.operators.scoring import score_windows
from logsieve.operators.thresholds import sweep_thresholds
from logsieve.operators.windows import labelled_windows, window_features
from logsieve.sources.archive import Archive


def _windows(archive: Archive) -> DataFrame:
    return labelled_windows(archive.labelled_events())


def evaluate_detector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the live model's predictions against the labels.

    Returns one row of metrics over the labelled tumbling windows: confusion matrix counts, accuracy, weighted F1, and
    precision, recall and F1 for the attack class.
    """
    archive = Archive(spark, data_dir)
    return evaluation.evaluate(score_windows(_windows(archive), archive.model()))


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the trade-off between alert volume and missed attacks across thresholds.

    Returns one row per percentile from 50 to 99, with its exact threshold, flagged windows, precision and recall.
    """
    archive = Archive(spark, data_dir)
    return sweep_thresholds(score_windows(_windows(archive), archive.model()))


def score_ranking_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the live and candidate models using threshold-independent ranking metrics.

    Returns one row per model, with its exact ROC AUC and average precision over the labelled windows it can score.
    """
    archive = Archive(spark, data_dir)
    return evaluation.compute_ranking_metrics(
        _windows(archive), [archive.model("live"), archive.model("candidate")]
    )


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how predictions would change if the candidate model replaced the live model.

    Returns one row per pair of their predictions on tumbling windows, each ``flagged``, ``quiet`` or ``unscorable``.
    """
    archive = Archive(spark, data_dir)
    return evaluation.compare_verdicts(
        _windows(archive), archive.model("live"), archive.model("candidate")
    )


def alert_coverage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile published alerts with the live model's predictions on the archived logs' tumbling windows.

    Returns one row per day and ``verdict``. Flagged windows missing from ``alerted_windows`` suggest an outage or a
    different serving model. Alerts marked ``no_logs`` suggest lost logs.
    """
    archive = Archive(spark, data_dir)
    alerts_df = parse_alerts(archive.table("alert_topic"))
    return evaluation.compute_alert_coverage(
        window_features(archive.events()), alerts_df, archive.model()
    )


def cluster_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the traffic assigned to each of the live model's clusters.

    Returns one row per centroid with its members' mean features and scores. A high ``hidden_attacks`` count means that
    the model has learned an attack pattern as normal.
    """
    archive = Archive(spark, data_dir)
    return profile_clusters(_windows(archive), archive.model())


def audit_unscorable_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much traffic the live model cannot score.

    Returns one row per log level and ``outcome``, with window, event and attack counts. ``outcome`` is ``scorable`` or
    the reason the windows cannot be scored.
    """
    archive = Archive(spark, data_dir)
    return audit_unscorable(_windows(archive), archive.model())


def attack_detection_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the live model's detection latency for each labelled attack.

    Returns one row per attack, defined as a session of a client's attack events with gaps of at most one minute.
    ``detected_at`` and ``delay_us`` are null for missed attacks.
    """
    archive = Archive(spark, data_dir)
    return evaluation.compute_detection_delays(
        archive.labelled_events(), archive.model()
    )


def volume_reduction_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the reduction in data volume from the log topic to the security event store.

    Returns one row per forwarding mode (``all`` or ``anomalies``), with input and output record and byte counts.
    """
    archive = Archive(spark, data_dir)
    return savings.compute_volume_reduction(archive.table("log_topic"), archive.model())


def suppression_by_logger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which loggers' events the noise filter suppresses, and whether they include attacks.

    Returns one row per logger and outcome (``fate``): ``forwarded``, ``suppressed``, ``unscorable`` or ``timeless``.
    """
    archive = Archive(spark, data_dir)
    return savings.count_gate_outcomes(
        archive.labelled_events(), archive.model(), ["logger"]
    )


def suppression_by_template(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify noisy log statements whose volume could be reduced at the source.

    Returns one row per logger, message ``template`` and outcome (``fate``). A template is a message with its numbers,
    paths and parameters masked.
    """
    archive = Archive(spark, data_dir)
    events_df = archive.events().withColumn(
        "template", message_template(col("message"))
    )
    labelled_df = attach_labels(events_df, archive.table("app_log_labels"))
    return savings.count_gate_outcomes(
        labelled_df, archive.model(), ["logger", "template"]
    )


def threat_rule_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the keyword rules used to explain alerts.

    Returns one row per threat category, with counts of matching archived events by label, its precision and its share
    of all attacks.
    """
    archive = Archive(spark, data_dir)
    return evaluation.evaluate_threat_rules(
        archive.events(), archive.table("app_log_labels")
    )
