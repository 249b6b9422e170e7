"""Streaming jobs run against a replay of the archived log topic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from logsieve.model import NUMERIC_FEATURES
from logsieve.operators.alerts import get_latest_versions, add_version_numbers
from logsieve.operators.lateness import WatermarkPolicy
from logsieve.operators.scoring import ForwardMode
from logsieve.operators.windows import WINDOW_KEY
from logsieve.plans.rehearsal import ReplayHarness

_MESSAGE_COLUMNS = ("record_key", "source_payload", "alert_json")


def _drain_backlog(
    spark: SparkSession, data_dir: str, forward: ForwardMode
) -> DataFrame:
    """Score the entire topic in one run. No record can be late, so records with clock skew are also kept."""
    harness = ReplayHarness(spark, data_dir, "log_topic")
    alert_topic = harness.topic("alerts")
    harness.live(harness.stream(), WatermarkPolicy(max_lead=None)).publish_alerts(
        harness.archive.model(), alert_topic, forward
    ).wait()
    return get_latest_versions(alert_topic.read()).withColumnRenamed(
        "payload", "alert_json"
    )


def score_log_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming job on the log topic, publishing every scored window.

    Returns the latest alert for each scorable sliding window. ``alert_json`` is the message keyed by ``record_key``:
    the window's ``source_payload`` enriched with its score.
    """
    alerts_df = _drain_backlog(spark, data_dir, ForwardMode.ALL)
    return alerts_df.select(
        *WINDOW_KEY, *NUMERIC_FEATURES, "cluster", "score", "flagged", *_MESSAGE_COLUMNS
    )


def gate_log_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming job as a noise filter, publishing only flagged windows to the alert topic.

    Returns one row per flagged sliding window, with its score and published message.
    """
    return _drain_backlog(spark, data_dir, ForwardMode.ANOMALIES).select(
        *WINDOW_KEY, "score", *_MESSAGE_COLUMNS
    )


def gate_closed_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish one alert per flagged window once it is finalized, for sinks that charge per message.

    The job restarts after every delivery. Returns one row per alert, including the latest log in its window.
    """
    harness = ReplayHarness(spark, data_dir, "log_topic")
    model = harness.archive.model()
    alert_topic = harness.topic("alerts")
    for records_df in harness.deliveries().arrivals():
        harness.live(records_df).publish_alerts(
            model, alert_topic, latest_event=True, closed_only=True
        ).wait()
    return alert_topic.read().select(
        *WINDOW_KEY, "log_count", "score", "record_key", "source_payload"
    )


def resume_log_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming job once per delivery, restoring open window state from the checkpoint on each restart.

    Returns the latest alert for each published window, with its number of ``versions``.
    """
    harness = ReplayHarness(spark, data_dir, "log_topic")
    alert_topic = harness.topic("alerts")
    for records_df in harness.deliveries().arrivals():
        harness.live(records_df).publish_alerts(
            harness.archive.model(), alert_topic, ForwardMode.ALL
        ).wait()
    return get_latest_versions(alert_topic.read()).select(
        *WINDOW_KEY, *NUMERIC_FEATURES, "score", "flagged", "record_key", "versions"
    )


def stream_model_swap(
    spark: SparkSession, data_dir: str, swap_after: int = 2
) -> DataFrame:
    """Deploy a retrained model without losing records or open window state.

    The job restarts with the candidate model after ``swap_after`` deliveries. Returns the latest alert for each
    published window, with the ``model_name`` that scored it.
    """
    harness = ReplayHarness(spark, data_dir, "log_topic")
    alert_topic = harness.topic("alerts")
    for delivery_index, records_df in enumerate(harness.deliveries().arrivals()):
        if delivery_index in (0, swap_after):
            model = harness.archive.model(
                "live" if delivery_index < swap_after else "candidate"
            )
        harness.live(records_df).publish_alerts(
            model, alert_topic, ForwardMode.ALL
        ).wait()
    return get_latest_versions(alert_topic.read()).select(
        *WINDOW_KEY, "model_name", "log_count", "score", "flagged"
    )


def serve_broker_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming job as a long-running service, republishing windows as deliveries update them.

    Returns one row per published ``version`` of a window. Both topics are simulated with folders here; the ``score``
    command runs the same job on Kafka.
    """
    harness = ReplayHarness(spark, data_dir, "log_topic")
    deliveries = harness.deliveries()
    alert_topic = harness.topic("alerts")
    with harness.live(deliveries.stream(), once=False).publish_alerts(
        harness.archive.model(), alert_topic, ForwardMode.ALL
    ) as job:
        for _ in deliveries.arrivals():
            job.catch_up()
    published_df = add_version_numbers(alert_topic.read())
    return published_df.select(
        *WINDOW_KEY,
        "version",
        "log_count",
        "score",
        "flagged",
        "record_key",
        col("payload").alias("alert_json")
    )


def stream_window_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a changelog of window features for consumers that do their own scoring.

    The job restarts after every delivery. Returns one row per sliding window and delivery that updated it, with
    cumulative features over the window's events.
    """
    harness = ReplayHarness(spark, data_dir, "log_topic")
    versions_table = harness.table("versions")
    for records_df in harness.deliveries().arrivals():
        harness.follower(records_df).log_updates(versions_table).wait()
    return versions_table.read()


def stream_closed_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit only finalized window scores, for consumers that cannot handle updates or retractions.

    The job restarts after every delivery. Returns one row per scorable sliding window closed by the watermark.
    """
    harness = ReplayHarness(spark, data_dir, "log_topic")
    model = harness.archive.model()
    closed_windows_table = harness.table("closed")
    for records_df in harness.deliveries().arrivals():
        harness.follower(records_df).append_closed(model, closed_windows_table).wait()
    return closed_windows_table.read()


def stream_flag_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit a record only when a streaming window's anomaly flag changes.

    The job restarts after every delivery. Returns one row per window and delivery after which its flag was ``raised``
    or ``cleared``.
    """
    harness = ReplayHarness(spark, data_dir, "log_topic")
    model = harness.archive.model()
    changes_table = harness.table("changes")
    for records_df in harness.deliveries().arrivals():
        harness.follower(records_df).log_flag_changes(model, changes_table).wait()
    return changes_table.read()
