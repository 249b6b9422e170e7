"""Tests for streaming jobs across restarts and crashes between a batch write and its commit.

The malformed records in this module are synthetic test data.
"""

import json
import random
from collections import defaultdict
from dataclasses import replace
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import udf

from logsieve.functions.times import DAY
from logsieve.model import Detector, RareLevels, FeatureScaler
from logsieve.operators.forest import EVENT_INPUTS, fit_forest
from logsieve.operators.scoring import ForwardMode
from logsieve.plans.live import resume_log_stream, stream_model_swap
from logsieve.sources.line_files import LogFiles
from logsieve.sources.models import MODEL_SCHEMA, ModelStore
from logsieve.sources.stores import AlertStore, LogStore
from logsieve.sources.tables import AppendTable, Batch
from logsieve.sources.topics import RECORD_SCHEMA, FolderTopic
from logsieve.streaming.classification import route_critical_lines
from logsieve.streaming.consumers import AlertConsumer, IncidentTable
from logsieve.streaming.ingest import (
    deduplicate_payloads,
    ingest_lines,
    write_dropped_events,
)
from logsieve.streaming.live import LiveWindows
from logsieve.streaming.runtime import StreamOptions
from tests.support import (
    COUNTING_MODEL,
    at,
    events,
    payload,
    records,
    seconds_since_start,
    stopping_at_call,
    table,
    collect_sorted_values,
)


class StreamHarness:
    """Provides an input topic for test records and a checkpoint for the job under test."""

    def __init__(self, spark, folder: Path, **options) -> None:
        self.spark = spark
        self.folder = folder
        self.sent = 0
        self.options = StreamOptions(
            str(folder / "checkpoint"),
            **{"once": True, "state_partitions": 2} | options,
        )
        self.output, self.quarantine = self.table("output"), self.table("quarantine")
        (folder / "topic").mkdir()

    def table(self, name: str) -> AppendTable:
        return AppendTable(self.spark, str(self.folder / name))

    def send(self, *arrivals: tuple[float, str | None]) -> None:
        records(self.spark, arrivals, self.sent).write.mode("append").parquet(
            str(self.folder / "topic")
        )
        self.sent += len(arrivals)

    def send_events(self, *event_times: float, **fields) -> None:
        self.send(
            *(
                (max(event_times), payload(event_time, **fields))
                for event_time in event_times
            )
        )

    def stream(self):
        return self.spark.readStream.schema(RECORD_SCHEMA).parquet(
            str(self.folder / "topic")
        )

    def live(self) -> LiveWindows:
        return LiveWindows(self.stream(), self.quarantine, self.options)

    def consumer(self) -> AlertConsumer:
        return AlertConsumer(self.stream(), self.quarantine, self.options)

    def run_with_crash(self, start_job) -> None:
        """Run a job, delete its new checkpoint commits to simulate a crash, and restart it."""
        existing_offset_files = set(self.folder.glob("checkpoint/*/offsets/[0-9]*"))
        start_job().wait()
        new_batches = defaultdict(list)
        for offset_file in (
            set(self.folder.glob("checkpoint/*/offsets/[0-9]*")) - existing_offset_files
        ):
            new_batches[offset_file.parent.parent].append(int(offset_file.name))
        for query_dir, batch_ids in new_batches.items():
            to_delete = [("commits", batch_id) for batch_id in batch_ids] + [
                ("offsets", n) for n in sorted(batch_ids)[1:]
            ]
            for log_name, batch_id in to_delete:
                (query_dir / log_name / str(batch_id)).unlink()
                (query_dir / log_name / f".{batch_id}.crc").unlink(missing_ok=True)
        start_job().wait()


@pytest.fixture
def feed(spark, tmp_path) -> StreamHarness:
    return StreamHarness(spark, tmp_path)


def collect_window_counts(df) -> list[tuple[float, int]]:
    return [
        (seconds_since_start(start), count)
        for start, count in collect_sorted_values(df, "window_start", "log_count")
    ]


@pytest.mark.parametrize("rocksdb", [False, True])
def test_emits_updated_windows_and_counts_late_updates(spark, tmp_path, rocksdb):
    feed = StreamHarness(spark, tmp_path, rocksdb=rocksdb)
    expected = []
    steps = [
        ([1, 7], [(-5, 1), (0, 2), (5, 1)], 0),
        ([3, 200], [(-5, 2), (0, 3), (195, 1), (200, 1)], 0),
        ([2, 137], [(135, 1)], 3),
    ]
    for event_times, window_updates, late_count in steps:
        feed.send_events(*event_times)
        report = feed.live().log_updates(feed.output).wait()
        expected += window_updates
        assert collect_window_counts(feed.output.read()) == sorted(expected)
        assert (report.records, report.late_updates) == (len(event_times), late_count)


def test_drained_job_keeps_state_for_open_windows_only(feed):
    feed.send_events(1, 7, 200)
    job = feed.live().log_updates(feed.output)
    job.wait()
    assert job.query.lastProgress.stateOperators[0].numRowsTotal == 2


def test_records_are_read_and_parsed_once_for_windows_and_quarantine(feed):
    read_count = feed.spark.sparkContext.accumulator(0)
    counting_udf = udf(lambda text: read_count.add(1) or text)
    feed.send((9, payload(1)), (9, "{cut"), (9, payload(9e6)))
    instrumented_df = feed.stream().withColumn("payload", counting_udf("payload"))
    LiveWindows(instrumented_df, feed.quarantine, feed.options).log_updates(
        feed.output
    ).wait()
    assert (
        read_count.value,
        feed.output.read().count(),
        feed.quarantine.read().count(),
    ) == (3, 2, 2)


def test_live_model_uses_rare_levels_lookup_table(feed):
    rare_levels = RareLevels(
        1, table(feed.spark, "level string, level_idx int", [("ODD", 2)])
    )
    model = replace(
        COUNTING_MODEL, scaling=replace(COUNTING_MODEL.scaling, rare_levels=rare_levels)
    )
    alerts = FolderTopic(feed.spark, str(feed.folder / "alerts"))
    feed.send(*((1, payload(1, level=level)) for level in ("INFO", "ODD", "NEW")))
    feed.live().publish_alerts(model, alerts, ForwardMode.ALL).wait()
    assert collect_sorted_values(alerts.read(), "level") == [
        "INFO",
        "INFO",
        "ODD",
        "ODD",
    ]


def test_model_accepting_more_levels_reuses_their_window_state(feed):
    alerts = FolderTopic(feed.spark, str(feed.folder / "alerts"))
    for model in (COUNTING_MODEL, COUNTING_MODEL.keeping_unseen_levels()):
        feed.send_events(1, level="FATAL")
        feed.live().publish_alerts(model, alerts, ForwardMode.ALL).wait()
    assert collect_window_counts(alerts.read()) == [(-5, 2), (0, 2)]


def write_archive(spark, folder: Path, arrivals) -> str:
    models = [
        (name, ["INFO"], [0.0, 1.0, 0.0, 0.0], [[0.0] * 4], "1")
        for name in ("live", "candidate")
    ]
    table(spark, MODEL_SCHEMA, models).write.parquet(
        str(folder / "detector_models.parquet")
    )
    records(spark, arrivals).write.parquet(str(folder / "log_topic.parquet"))
    return str(folder)


def test_model_swap_loads_each_model_once_and_preserves_window_state(spark, tmp_path):
    batches = [
        [payload(1), payload(1), payload(1, None), None],
        [payload(1, None), "{cut"],
        [payload(1), payload(200)],
        [payload(1), payload(1, None), payload(200)],
    ]
    arrivals = [
        (900 * batch_idx + 200, text)
        for batch_idx, payloads in enumerate(batches)
        for text in payloads
    ]
    with patch.object(
        ModelStore, "load", autospec=True, side_effect=ModelStore.load
    ) as mock_load:
        windows_df = stream_model_swap(spark, write_archive(spark, tmp_path, arrivals))
    assert collect_sorted_values(
        windows_df, "client_ip", "window_start", "model_name", "log_count"
    ) == [
        *((None, at(seconds), "live", 2) for seconds in (-5, 0)),
        *(("a", at(seconds), "candidate", 3) for seconds in (-5, 0)),
        *(("a", at(seconds), "candidate", 2) for seconds in (195, 200)),
    ]
    assert [call.args[1] for call in mock_load.call_args_list] == ["live", "candidate"]


def test_model_swap_on_empty_topic_publishes_nothing(spark, tmp_path):
    assert stream_model_swap(spark, write_archive(spark, tmp_path, [])).isEmpty()


def test_resumed_run_uses_one_spark_job_per_output_and_one_for_state_eviction(feed):
    alerts = FolderTopic(feed.spark, str(feed.folder / "alerts"))
    for event_time in (1, 200):
        feed.send_events(event_time)
        job = feed.live().publish_alerts(COUNTING_MODEL, alerts, ForwardMode.ALL)
        job.wait()
    assert collect_window_counts(alerts.read()) == [(-5, 1), (0, 1), (195, 1), (200, 1)]
    assert job.query.lastProgress.stateOperators[0].numRowsTotal == 2
    assert (
        0
        < len(
            feed.spark.sparkContext.statusTracker().getJobIdsForGroup(job.query.runId)
        )
        <= 3
    )


def test_batch_that_crashed_before_write_is_not_treated_as_eviction_only(feed):
    feed.send_events(1)
    feed.live().log_updates(feed.output).wait()
    feed.send((9, payload(2)), (9, "{cut"))
    with stopping_at_call(AppendTable, "append", 1):
        feed.live().log_updates(feed.output).wait()
    feed.live().log_updates(feed.output).wait()
    assert collect_window_counts(feed.output.read()) == [
        (-5, 1),
        (-5, 2),
        (0, 1),
        (0, 2),
    ]
    assert collect_sorted_values(feed.quarantine.read(), "payload") == ["{cut"]


def test_fully_filtered_batch_creates_no_output_directory(feed):
    alerts = FolderTopic(feed.spark, str(feed.folder / "alerts"))
    for event_time in (1, 200):
        feed.send_events(event_time)
        feed.live().publish_alerts(COUNTING_MODEL, alerts).wait()
    assert [
        len(list(feed.folder.glob(f"{name}/batch=*")))
        for name in ("alerts", "quarantine")
    ] == [1, 1]


def test_batch_of_only_late_events_adds_no_window_version(spark, tmp_path):
    first_batch = [payload(1), payload(200, None), payload(200, None), None]
    arrivals = [
        *((200, text) for text in first_batch),
        (900, payload(1)),
        (1800, payload(200, None)),
    ]
    windows_df = resume_log_stream(spark, write_archive(spark, tmp_path, arrivals))
    assert collect_sorted_values(
        windows_df, "client_ip", "window_start", "log_count", "versions"
    ) == [
        *((None, at(seconds), 3, 2) for seconds in (195, 200)),
        *(("a", at(seconds), 1, 1) for seconds in (-5, 0)),
    ]


def test_closed_windows_are_appended_once_and_evicted_from_state(feed):
    def start_job():
        return feed.live().append_closed(COUNTING_MODEL, feed.output)

    feed.send_events(1, 7, 69.999)
    start_job().wait()
    assert collect_window_counts(feed.output.read()) == [(-5, 1)]
    feed.send_events(3, 70)
    feed.run_with_crash(start_job)
    assert collect_window_counts(feed.output.read()) == [(-5, 1), (0, 3)]
    feed.send_events(400)
    job = start_job()
    job.wait()
    assert job.query.lastProgress.stateOperators[0].numRowsTotal == 2


def test_publish_alerts_emits_each_version_once_and_quarantines_invalid_records(feed):
    alerts = FolderTopic(feed.spark, str(feed.folder / "alerts"))

    def start_job():
        return feed.live().publish_alerts(COUNTING_MODEL, alerts, latest_event=True)

    feed.send(
        (9, payload(1)), (9, payload(6)), (9, "{cut"), (9, "{}"), (9, payload(9e6))
    )
    start_job().wait()
    feed.send_events(7)
    feed.run_with_crash(start_job)
    assert start_job().wait().records == 0
    (alert,) = alerts.read().collect()
    assert (alert.window_start, alert.record_key) == (at(0), at(7).isoformat())
    assert json.loads(alert.payload) == json.loads(payload(7, anomaly_score=2.0))
    assert collect_sorted_values(
        feed.quarantine.read(), "reject_reason", "payload"
    ) == [
        ("ahead", payload(9e6)),
        ("malformed", "{cut"),
        ("missing_timestamp", "{}"),
    ]


def test_flag_is_raised_and_cleared_exactly_once(feed):
    size_model = Detector(
        "size", FeatureScaler(("INFO",), (0, 0, 1.0, 0)), ((0.0,) * 4,), 100.0
    )
    for size in (300, 100, -400):
        feed.send_events(1, size=size)
        feed.run_with_crash(
            lambda: feed.live().log_flag_changes(size_model, feed.output)
        )
    changes = collect_sorted_values(
        feed.output.read(), "window_start", "change", "score"
    )
    assert changes == [
        (at(start), *change)
        for start in (-5, 0)
        for change in [("cleared", 0.0), ("raised", 300.0)]
    ]


def test_query_failure_stops_the_job(spark, tmp_path):
    class FailingTopic:
        def publish(self, messages, batch):
            raise ConnectionError("the broker is gone")

    feed = StreamHarness(spark, tmp_path, once=False, interval="100 milliseconds")
    feed.send_events(1)
    job = feed.live().publish_alerts(COUNTING_MODEL, FailingTopic(), ForwardMode.ALL)
    with pytest.raises(StreamingQueryException, match="the broker is gone"):
        job.wait()
    assert not job.query.isActive


def test_dropped_events_are_classified_using_watermark_from_previous_runs(feed):
    for arrivals in (
        [(200, payload(200)), (200, payload(0)), (200, payload(261))],
        [(0, payload(n)) for n in (0, 60)],
    ):
        feed.send(*arrivals)
        write_dropped_events(feed.stream(), feed.output, feed.options).wait()
    feed.send_events(134, 135, 140, 900)
    feed.run_with_crash(
        lambda: write_dropped_events(feed.stream(), feed.output, feed.options)
    )
    assert collect_sorted_values(
        feed.output.read(), "event_time", "cutoff", "reason"
    ) == [
        *((at(seconds), at(140), "late") for seconds in (0, 60, 134)),
        (at(135), at(140), "half_late"),
        (at(261), None, "ahead"),
    ]


def test_deduplication_is_idempotent_on_full_topic_replay(feed):
    arrivals = [
        (5, payload(1)),
        (4, payload(1)),
        (5, payload(1) + " "),
        (6, payload(-9e7)),
        (6, "junk"),
    ]
    feed.send(*arrivals)
    feed.run_with_crash(
        lambda: deduplicate_payloads(
            feed.stream(), feed.output, feed.quarantine, feed.options
        )
    )
    digest_count = feed.spark.read.parquet(f"{feed.options.checkpoint}/seen").count()
    feed.send(*((arrival_time + 400 * DAY, text) for arrival_time, text in arrivals))
    deduplicate_payloads(
        feed.stream(), feed.output, feed.quarantine, feed.options
    ).wait()
    assert collect_sorted_values(feed.output.read(), "offset_no") == [1, 2, 3]
    assert (
        feed.spark.read.parquet(f"{feed.options.checkpoint}/seen").count()
        == digest_count
    )


def test_file_stream_ingests_each_line_exactly_once(feed):
    input_dir = feed.folder / "incoming"
    input_dir.mkdir()
    files = LogFiles(feed.spark, str(input_dir))
    store = LogStore(feed.spark, str(feed.folder / "logs"))
    ingest_lines(files.stream(), store, feed.options).wait()
    assert store.read().count() == 0
    for name, lines in {
        "one": [payload(-1), "", payload(0)],
        "two": [payload(0), "{}"],
    }.items():
        (input_dir / f"{name}.json").write_text("\n".join(lines))
        (input_dir / f"{name}_labels.txt").write_text("0\n")
        feed.run_with_crash(lambda: ingest_lines(files.stream(), store, feed.options))
    assert collect_sorted_values(store.events(), "event_date", "line_text") == [
        (at(n).date(), payload(n)) for n in (-1, 0, 0)
    ]
    assert collect_sorted_values(store.quarantine(), "reject_reason") == [
        "malformed",
        "missing_timestamp",
    ]


def test_alerts_are_indexed_exactly_once(feed):
    store = AlertStore(feed.spark, str(feed.folder / "store"))
    feed.send((0, payload(-1)), (0, "{cut"), (0, None))
    feed.consumer().index(store).wait()
    feed.send((DAY, "{}"))
    feed.run_with_crash(lambda: feed.consumer().index(store))
    assert collect_sorted_values(store.read(), "bucket_name") == [
        "alerts-2023.12.31",
        "alerts-2024.01.02",
    ]
    assert collect_sorted_values(feed.quarantine.read(), "payload") == [None, "{cut"]


def test_paging_is_independent_of_batch_boundaries(feed):
    rng = random.Random(5)
    times = [
        rng.choice([rng.randrange(400) * 50, rng.uniform(0, 20_000) // 0.25 * 0.25])
        for _ in range(1_500)
    ]
    alerts = [
        (time, rng.choice(["hot"] * 30 + ["warm"] * 3 + [None]))
        for time in sorted(times)
    ]
    expected, paging_state = [], {}
    for offset, (time, client) in enumerate(alerts):
        paged_at, page_no, muted_count = paging_state.get(client, (-300, 0, 0))
        if time - paged_at >= 300:
            expected.append((offset, client or "UNKNOWN", page_no + 1, muted_count))
        paging_state[client] = (
            (time, page_no + 1, 0)
            if time - paged_at >= 300
            else (paged_at, page_no, muted_count + 1)
        )
    for batch in (alerts[:700], alerts[700:703], alerts[703:]):
        feed.send(*((time, payload(0, client)) for time, client in batch))
        feed.run_with_crash(lambda: feed.consumer().page(feed.output))
    assert (
        collect_sorted_values(
            feed.output.read(), "offset_no", "client_ip", "page_no", "muted_before"
        )
        == expected
    )


def test_paging_writes_state_only_for_clients_in_the_batch(feed):
    for arrivals in (
        [(0, payload(0, f"client {n}")) for n in range(50)],
        [(9, payload(0, "client 1"))],
    ):
        feed.send(*arrivals)
        feed.consumer().page(feed.output).wait()
    latest_state_dir = max((feed.folder / "checkpoint" / "pagers").iterdir())
    assert collect_sorted_values(
        feed.spark.read.parquet(str(latest_state_dir)), "client_ip"
    ) == ["client 1"]
    feed.send((299, payload(0, "client 2")), (300, payload(0, "client 1")))
    feed.consumer().page(feed.output).wait()
    assert collect_sorted_values(
        feed.output.read().where("offset_no >= 50"), "client_ip", "muted_before"
    ) == [("client 1", 1)]


@pytest.mark.parametrize(
    ("job", "history"), [(AlertConsumer.explain, 2), (AlertConsumer.notify, 0)]
)
def test_new_consumer_starts_at_latest_and_resumes_from_checkpoint(feed, job, history):
    topic = FolderTopic(feed.spark, str(feed.folder / "alerts"))

    def publish(message, batch):
        topic.publish(
            records(feed.spark, [(0, payload(0, message=message))]).select(
                "record_key", "payload"
            ),
            batch,
        )

    def start_job():
        return job(
            AlertConsumer(
                topic.stream_new(feed.options.checkpoint), feed.quarantine, feed.options
            ),
            feed.output,
        )

    for batch_id in range(history):
        publish("old", Batch("scorer", batch_id))
    start_job().wait()
    publish("new", Batch("scorer", history))
    publish("also new", Batch("second scorer"))
    feed.run_with_crash(start_job)
    assert collect_sorted_values(feed.output.read(), "message") == ["also new", "new"]


def test_new_consumer_starts_at_latest_in_unpartitioned_directory(feed):
    topic = FolderTopic(feed.spark, str(feed.folder / "topic"))
    for message in ("old", "new"):
        feed.send_events(0, message=message)
        new_records_df = topic.stream_new(feed.options.checkpoint)
        AlertConsumer(new_records_df, feed.quarantine, feed.options).notify(
            feed.output
        ).wait()
    assert collect_sorted_values(feed.output.read(), "message") == ["new"]


def test_critical_lines_are_published_once_and_unchanged_across_restarts(feed):
    training_rows = [
        {"level": level, "is_anomaly": int(level == "ERROR")}
        for level in ["INFO", "ERROR"] * 20
    ]
    forest = fit_forest(events(feed.spark, *training_rows), EVENT_INPUTS)
    alerts = FolderTopic(feed.spark, str(feed.folder / "alerts"))

    def start_job():
        sinks = alerts, feed.output, feed.quarantine
        return route_critical_lines(
            feed.stream(), forest, *sinks, feed.options, "payload"
        )

    attacks = [
        f" {payload(seconds, level='ERROR', unknown=1.50)}\t" for seconds in (1, 2)
    ]
    for attack in attacks:
        feed.send((0, payload(0)), (0, attack), (0, "{cut"))
        feed.run_with_crash(start_job)
    assert collect_sorted_values(alerts.read(), "record_key", "payload") == [
        (at(n).isoformat(), attacks[n - 1]) for n in (1, 2)
    ]
    assert (feed.output.read().count(), feed.quarantine.read().count()) == (4, 2)


def test_late_alert_merges_two_incidents_across_day_boundary(feed):
    incidents = IncidentTable(feed.spark, str(feed.folder / "incidents"))
    feed.send_events(-5 * DAY, -290, 310, 610.000001)
    feed.consumer().group_incidents(incidents).wait()
    assert incidents.read().count() == 4
    feed.send_events(10, anomaly_score=3.0)
    feed.run_with_crash(lambda: feed.consumer().group_incidents(incidents))
    assert collect_sorted_values(
        incidents.read(), "first_time", "last_time", "alerts", "peak_score"
    ) == [
        (at(-5 * DAY), at(-5 * DAY), 1, None),
        (at(-290), at(310), 3, 3.0),
        (at(610.000001), at(610.000001), 1, None),
    ]
