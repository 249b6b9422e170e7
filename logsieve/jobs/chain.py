"""End-to-end pipeline from log files to a searchable alert store."""

from dataclasses import replace

from logsieve.jobs.exports import replay_files
from logsieve.jobs.training import train_from_files
from logsieve.operators.lateness import WatermarkPolicy
from logsieve.operators.scoring import ForwardMode
from logsieve.sources.line_files import LogFiles
from logsieve.sources.models import ModelStore
from logsieve.sources.stores import AlertStore
from logsieve.sources.tables import AppendTable
from logsieve.sources.topics import FolderTopic
from logsieve.streaming.consumers import AlertConsumer
from logsieve.streaming.live import LiveWindows
from logsieve.streaming.runtime import StreamOptions


def run_pipeline(
    files: LogFiles,
    folder: str,
    options: StreamOptions,
    forward_mode: ForwardMode = ForwardMode.ANOMALIES,
) -> AlertStore:
    """Train on the files, replay them as a stream, score it with the saved model and store the alerts by day.

    The model, both topics, the quarantine tables and the returned store are written under ``folder``.
    """
    spark = files.spark
    run_once_options = replace(options, once=True)
    model_store = ModelStore(spark, f"{folder}/models")
    alert_store = AlertStore(spark, f"{folder}/store")
    log_topic = FolderTopic(spark, f"{folder}/topics/logs")
    alert_topic = FolderTopic(spark, f"{folder}/topics/alerts")

    def open_quarantine(stage: str) -> AppendTable:
        return AppendTable(spark, f"{folder}/quarantine/{stage}")

    model = train_from_files(files, model_store, open_quarantine("training")).model
    replay_files(files, log_topic)
    # Disable the clock skew check: broker timestamps reflect the replay time, so they cannot validate event times.
    live_windows = LiveWindows(
        log_topic.stream(),
        open_quarantine("scoring"),
        run_once_options,
        WatermarkPolicy(max_lead=None),
    )
    live_windows.publish_alerts(model, alert_topic, forward_mode).wait()
    AlertConsumer(
        alert_topic.stream(), open_quarantine("indexing"), run_once_options
    ).index(alert_store).wait()
    return alert_store
