"""Queries that consume and report on the archived alert topic."""

from collections.abc import Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from logsieve.functions.json_objects import field_names
from logsieve.functions.times import DAY
from logsieve.jobs.merges import LatestAlertTable
from logsieve.operators import triage
from logsieve.operators.alerts import (
    prepare_for_storage,
    summarise_alerts,
    summarise_alerts,
)
from logsieve.operators.records import parse_alerts, filter_well_formed
from logsieve.operators.triage import RECORD_KEY
from logsieve.plans.rehearsal import ReplayHarness
from logsieve.sources.archive import Archive
from logsieve.sources.deliveries import EMPTY_DELIVERY
from logsieve.sources.stores import AlertStore
from logsieve.sources.tables import Batch
from logsieve.streaming.consumers import IncidentTable


def _load_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_alerts(Archive(spark, data_dir).table("alert_topic"))


def explain_alert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each alert with its likely threat, for analyst review.

    Returns one row per alert, with placeholders for missing fields, its ``threat`` category and a ``summary`` line.
    """
    harness = ReplayHarness(spark, data_dir, "alert_topic")
    sink = harness.table("explained")
    harness.consumer(harness.stream()).explain(sink).wait()
    return sink.read()


def notify_alert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each alert as a one-line notification for a chat channel or a ticket.

    Returns one row per alert, with placeholders for missing fields. ``notice`` contains no control characters.
    """
    harness = ReplayHarness(spark, data_dir, "alert_topic")
    sink = harness.table("notices")
    harness.consumer(harness.stream()).notify(sink).wait()
    return sink.read()


def index_alerts_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index alerts by event date for search, dropping internal model fields.

    Returns one row per alert as read back from the store, with its ``bucket_name`` and cleaned ``alert_json``.
    """
    harness = ReplayHarness(spark, data_dir, "alert_topic")
    store = AlertStore(spark, harness.path("store"))
    harness.consumer(harness.stream()).index(store).wait()
    json_fields = field_names(col("alert_json")).alias("field_names")
    return store.read().select(
        *RECORD_KEY, "alert_date", "bucket_name", json_fields, "score", "alert_json"
    )


def compact_alert_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact a store that several runs have appended to, to speed up lookups by day and client.

    Returns one row per alert as read back after compaction.
    """
    harness = ReplayHarness(spark, data_dir, "alert_topic")
    store = AlertStore(spark, harness.path("store"))
    for records in harness.deliveries(DAY).arrivals(instalments=2):
        harness.consumer(records).index(store).wait()
    store.compact()
    return store.read().select(
        *RECORD_KEY, "alert_date", "client_ip", "event_time", "score"
    )


def expire_alert_store(
    spark: SparkSession, data_dir: str, keep_days: int = 3
) -> DataFrame:
    """Apply a retention period to the alert store, rolling expired days up into per-client summaries.

    The topic is loaded one day at a time, and after each load all but the last ``keep_days`` expire. Returns one row
    per day and client, with ``held_in`` set to either ``store`` or ``summary``.
    """
    harness = ReplayHarness(spark, data_dir, "alert_topic")
    store = AlertStore(spark, harness.path("store"))
    for batch_id, (delivery_name, records) in enumerate(
        harness.deliveries(DAY).tables()
    ):
        store.append(
            prepare_for_storage(filter_well_formed(parse_alerts(records))).drop(
                "payload"
            ),
            Batch("load", batch_id),
        )
        if delivery_name != EMPTY_DELIVERY:
            store.expire(datetime.fromisoformat(delivery_name).date(), keep_days)
    summaries = {"store": summarise_alerts(store.read()), "summary": store.summary()}
    combined_df = reduce(
        DataFrame.union,
        (df.withColumn("held_in", lit(source)) for source, df in summaries.items()),
    )
    return combined_df.select(
        "alert_date", "client_ip", "held_in", "alerts", "peak_score", "last_published"
    )


def follow_new_alerts(
    spark: SparkSession,
    data_dir: str,
    start_times: Sequence[str] = ("2024-12-30", "2025-01-01"),
) -> DataFrame:
    """Attach a new consumer to an existing topic, skipping the backlog and enriching only the alerts that follow.

    The consumer is started at each of the UTC ``start_times``, which are not passed to it, and once more after all
    records have arrived. Returns one row per processed alert, with the ``resume_no`` of the run that processed it.
    """
    harness = ReplayHarness(spark, data_dir, "alert_topic")
    topic, outputs = harness.topic("alerts"), []
    period = sum(
        (col("broker_time") >= lit(start).cast("timestamp")).cast("int")
        for start in start_times
    )
    for run_index in range(len(start_times) + 1):
        harness.table("alerts").append(
            harness.records().where(period == run_index), Batch("archive", run_index)
        )
        sink = harness.table(f"explained-{run_index}")
        harness.consumer(topic.stream_new(harness.options().checkpoint)).explain(
            sink
        ).wait()
        outputs.append(sink.read().withColumn("resume_no", lit(run_index)))
    return reduce(DataFrame.union, outputs).select(
        *RECORD_KEY, "resume_no", "client_ip", "message", "score", "threat"
    )


def stream_throttle_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Throttle paging per client: after a page, the client's alerts are muted for five minutes.

    The job restarts halfway through the topic. Returns one row per alert that triggers a page, with the client's
    ``page_no`` and the number of alerts ``muted_before`` it.
    """
    harness = ReplayHarness(spark, data_dir, "alert_topic")
    sink = harness.table("pages")
    for records in harness.deliveries(DAY).arrivals(instalments=2):
        harness.consumer(records).page(sink).wait()
    return sink.read()


def stream_alert_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each client's alerts into incidents, using a five-minute inactivity gap in event time.

    The job restarts halfway through the topic. Returns one row per incident in the final table. A late alert may
    merge two incidents.
    """
    harness = ReplayHarness(spark, data_dir, "alert_topic")
    incidents = IncidentTable(spark, harness.path("incidents"))
    for records in harness.deliveries(DAY).arrivals(instalments=2):
        harness.consumer(records).group_incidents(incidents).wait()
    return incidents.read()


def upsert_latest_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert alerts into a table, deduplicating those that were sent more than once.

    The alert topic is merged one day at a time. Returns the latest row per event time, client and level, with its
    number of ``versions``.
    """
    harness = ReplayHarness(spark, data_dir, "alert_topic")
    table = LatestAlertTable(spark, harness.path("latest"), harness.table("quarantine"))
    for delivery_name, records in harness.deliveries(DAY).tables():
        table.add(records, delivery_name)
    return table.read().drop("broker_time")


def first_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the start of the alert topic to check that it receives records.

    Returns the first ten records, unparsed, with their row number in ``place``.
    """
    preview_df = triage.first_records(Archive(spark, data_dir).table("alert_topic"))
    return preview_df.select(
        "place", *RECORD_KEY, "broker_time", "record_key", "payload"
    )


def top_alerting_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the ten clients with the most alerts on each day, to prioritise triage.

    Returns one row per event day and rank (``place``), with the client's alerts, distinct event times and peak score.
    """
    ranked_df = triage.top_clients(_load_alerts(spark, data_dir))
    return ranked_df.select(
        "alert_date", "place", "client_ip", "alerts", "distinct_times", "peak_score"
    )


def alert_dashboard_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the metrics for an alert dashboard.

    Returns one row per event hour and threat with its alerts, clients and scores, plus subtotal rows in which either
    or both keys are null.
    """
    return triage.dashboard_rollup(_load_alerts(spark, data_dir))


def alert_latency_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether alerts are published within half a second of their event.

    Returns one row per publish date, with the alerts ``within_target`` and exact latency quantiles in microseconds.
    """
    return triage.latency_report(_load_alerts(spark, data_dir))


def alert_context_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the client's activity around each alert from the stored logs.

    Returns one row per alert with a time and a client, aggregating that client's events within 30 seconds of it.
    """
    return triage.summarize_alert_context(
        _load_alerts(spark, data_dir), Archive(spark, data_dir).events()
    )


def find_unbacked_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find alerts with no matching stored log, which indicates a forged alert or a lost log.

    Returns one row per such alert. ``reason`` is ``altered`` if a log has its time and client, else ``no_such_event``.
    """
    return triage.find_unmatched_alerts(
        _load_alerts(spark, data_dir), Archive(spark, data_dir).events()
    )
