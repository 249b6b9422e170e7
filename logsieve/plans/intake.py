"""Log ingestion, export and data quality audits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    lit,
    octet_length,
    xxhash64,
)

from logsieve.jobs.exports import export_labelled, read_export, replay_files
from logsieve.operators import intake
from logsieve.operators.label_audits import (
    audit_labels,
    audit_sidecars,
    evaluate_sidecar_shifts,
)
from logsieve.operators.labels import LABEL, join_labels_by_position
from logsieve.operators.records import EVENT_COLUMNS, LOG_FIELDS, outcome, parse_logs
from logsieve.operators.triage import RECORD_KEY
from logsieve.plans.rehearsal import ReplayHarness
from logsieve.sources.archive import Archive
from logsieve.sources.line_files import LogFiles
from logsieve.sources.stores import LogStore
from logsieve.sources.tables import Batch
from logsieve.streaming.ingest import (
    deduplicate_payloads,
    ingest_lines,
    write_dropped_events,
)


def parse_log_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the log topic into an events table, quarantining invalid records so that none are lost.

    Returns one row per record, read back from both tables. ``reject_reason`` is null for accepted events, and otherwise
    ``malformed``, ``missing_timestamp`` or ``bad_timestamp``.
    """
    harness = ReplayHarness(spark, data_dir, "log_topic")
    store = LogStore(spark, harness.path("logs"))
    store.append(parse_logs(harness.records()), Batch("topic"))
    return store.read().select(*RECORD_KEY, *EVENT_COLUMNS, "reject_reason")


def ingest_log_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest log files from a watched folder with exactly-once semantics across job restarts.

    Returns one row per ``outcome`` and ``event_date``, with counts of stored lines, bytes and distinct clients.
    """
    harness = ReplayHarness(spark, data_dir, "log_file_lines")
    files = LogFiles(spark, harness.path("files"))
    store = LogStore(spark, harness.path("logs"))
    lines_df = harness.records()
    in_first_batch = xxhash64("file_id") < 0
    for batch_df in (lines_df.where(in_first_batch), lines_df.where(~in_first_batch)):
        files.write(batch_df)
        ingest_lines(files.stream(), store, harness.options()).wait()
    return (
        store.read()
        .groupBy(outcome().alias("outcome"), "event_date")
        .agg(
            count("*").alias("line_count"),
            F.sum(octet_length("line_text")).alias("text_bytes"),
            count_distinct("client_ip").alias("clients"),
        )
    )


def replay_log_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish archived log files to a topic, for example to backfill the streaming job.

    Returns one row per topic message, with a null ``record_key`` and the original line as ``payload``.
    """
    harness = ReplayHarness(spark, data_dir, "log_file_lines")
    topic = harness.topic("logs")
    replay_files(harness.log_files(with_sidecars=False), topic)
    return topic.read().select("record_key", "payload")


def pair_labels_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join plain-text log lines to their sidecar labels by line number, as there is no other join key.

    Returns one row per line number in both a file and its sidecar. ``is_anomaly`` is null if the label is unparseable.
    """
    files = ReplayHarness(spark, data_dir, "log_file_lines").log_files()
    labelled_df = join_labels_by_position(
        files.numbered_logs(), files.numbered_labels()
    )
    return labelled_df.select(
        col("file_id").cast("bigint"), "line_no", "line_text", LABEL
    )


def export_labelled_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export labelled logs as JSON Lines for other tools, with the labels in a separate folder.

    Returns one row per exported ``seq``, with the written line, the fields parsed back from it, and its label.
    """
    harness = ReplayHarness(spark, data_dir, "app_logs")
    export_labelled(harness.archive.labelled_events("inner"), harness.path("export"))
    parsed_df = parse_logs(read_export(spark, harness.path("export")), "line_text")
    return parsed_df.select("seq", "line_text", *LOG_FIELDS, LABEL)


def audit_label_sidecars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check training files for missing sidecars, line count mismatches and unparseable labels.

    Returns one row per file with its line counts. ``status`` is the first failed check, or ``ok``.
    """
    archive = Archive(spark, data_dir)
    return audit_sidecars(
        archive.table("log_file_lines"), archive.table("label_file_lines")
    )


def find_sidecar_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect sidecars misaligned by a few lines, which line counts alone cannot reveal.

    Returns one row per file and ``shift`` from -3 to 3, with the number of obvious attacks that match an attack label
    at that offset. The ``best`` shift of a correctly aligned file is 0.
    """
    archive = Archive(spark, data_dir)
    return evaluate_sidecar_shifts(
        archive.table("log_file_lines"), archive.table("label_file_lines")
    )


def audit_event_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report label coverage and consistency for the archived logs.

    Returns one row per line ``status``: ``ok``, ``repeated``, ``conflicting``, ``unreadable``, ``unlabelled``, or
    ``orphaned`` for labels with no matching log.
    """
    archive = Archive(spark, data_dir)
    return audit_labels(archive.table("app_logs"), archive.table("app_log_labels"))


def find_planted_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find training lines with embedded label or score fields, which could leak labels or spoof a prediction.

    Returns one row per line and offending key, identified by ``field_path``.
    """
    leakage_df = intake.find_leakage_fields(
        Archive(spark, data_dir).table("log_file_lines")
    )
    return leakage_df.select("file_id", "line_no", "field_path", "client_ip")


def census_json_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the JSON keys in the log topic to detect schema drift or field explosion from producers.

    Returns one row per ``holder`` (``top`` or ``context``), key and JSON type, with its record count, first arrival
    time, and whether it is ``declared`` in the log schema.
    """
    return intake.profile_fields(Archive(spark, data_dir).table("log_topic"))


def find_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect broker data loss in the log and alert topics, since the streaming jobs continue past offset gaps.

    Returns one row per range of missing offsets in a shard, with the broker timestamps before and after the gap.
    """
    archive = Archive(spark, data_dir)
    logs_df, alerts_df = (
        archive.table(name).withColumn("topic", lit(name))
        for name in ("log_topic", "alert_topic")
    )
    return intake.offset_gaps(
        logs_df.unionByName(alerts_df, allowMissingColumns=True),
        shard=("topic", "shard_id"),
    )


def ingest_health_by_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the log topic's volume, rejected records and ingestion lag over time.

    Returns one row per minute of broker time. Event-to-broker lags are exact quantiles in microseconds.
    """
    return intake.health_by_minute(Archive(spark, data_dir).table("log_topic"))


def lateness_allowance_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare allowed lateness values to help tune the streaming job's watermark delay.

    Returns one row per value from 0 to 30 minutes, with the events it would have dropped and the clients affected.
    """
    return intake.sweep_allowed_lateness(
        parse_logs(Archive(spark, data_dir).table("log_topic"))
    )


def stream_drop_resent_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the log stream by payload so that resent logs are not double-counted in a window.

    The job restarts after every delivery. Returns the first accepted record for each distinct payload.
    """
    harness = ReplayHarness(spark, data_dir, "log_topic")
    deduplicated_table = harness.table("cleaned")
    for records_df in harness.deliveries().arrivals():
        deduplicate_payloads(
            records_df,
            deduplicated_table,
            harness.table("quarantine"),
            harness.options(),
        ).wait()
    return deduplicated_table.read().select(
        *RECORD_KEY, "broker_time", "event_time", "payload"
    )


def stream_late_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write events dropped from the streaming windows to a separate table for inspection.

    The job restarts after every delivery. Returns one row per dropped record, with the watermark as ``cutoff`` and a
    ``reason``: ``ahead`` of the broker's clock, ``late`` for both its windows, or ``half_late`` for one.
    """
    harness = ReplayHarness(spark, data_dir, "log_topic")
    dropped_table = harness.table("lost")
    for records_df in harness.deliveries().arrivals():
        write_dropped_events(records_df, dropped_table, harness.options()).wait()
    return dropped_table.read().select(*RECORD_KEY, "event_time", "cutoff", "reason")
