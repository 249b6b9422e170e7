"""Tests for batch jobs, including idempotency on reruns.

The attack messages and malformed lines are synthetic test data.
"""

import json
from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql.functions import col, udf

from logsieve.functions.times import DAY
from logsieve.jobs.exports import export_labelled, read_export
from logsieve.jobs.merges import FlaggedWindowTable, LatestAlertTable, WindowTable
from logsieve.jobs.recovery import RecoverableWindows
from logsieve.jobs.scoring import ScoreTable, backfill, score_history
from logsieve.jobs.training import train_from_files
from logsieve.operators.alerts import ThreatRule, classify_threats
from logsieve.operators.records import LOG_FIELDS, parse_logs
from logsieve.operators.training import TrainingOptions
from logsieve.operators.windows import window_features
from logsieve.sources.line_files import LogFiles
from logsieve.sources.models import ModelStore
from logsieve.sources.stores import AlertStore
from logsieve.sources.tables import AppendTable, Batch, MergeTable
from tests.support import (
    COUNTING_MODEL,
    at,
    events,
    payload,
    records,
    stopping_at_call,
    table,
    collect_sorted_values,
)


def test_backfill_overwrites_only_its_own_alerts(spark, tmp_path):
    store = AlertStore(spark, str(tmp_path))
    logs = events(spark, *[{"at": 1}] * 4, *[{"at": DAY}] * 3)
    store.append(
        table(spark, "alert_date date, score double", [("2024-01-01", 9.0)]),
        Batch("live"),
    )
    for _ in range(2):
        backfill(logs, COUNTING_MODEL, store)
    assert collect_sorted_values(store.read(), "score", "seq") == [
        (2.0, 6),
        (2.0, 6),
        (3.0, 3),
        (3.0, 3),
        (9.0, None),
    ]
    backfill(logs, replace(COUNTING_MODEL, threshold=2.0), store)
    assert collect_sorted_values(store.read(), "score") == [3.0, 3.0, 9.0]


def test_backfill_selects_one_event_per_window_with_ties_duplicates_and_null_keys(
    spark, tmp_path
):
    tied = [{"at": 2, "client_ip": None, "message": f"number {i}"} for i in range(100)]
    earlier = [{"at": 1, "client_ip": None}, {"ts_text": "soon", "client_ip": None}]
    duplicate_seq = [
        {"at": 2, "seq": 7, "message": text} for text in ("x", "z", "z", None)
    ]
    null_seq = [
        {"at": 2, "seq": None, "level": "WARN", "message": text} for text in "pqr"
    ]
    store = AlertStore(spark, str(tmp_path))
    backfill(
        events(spark, *tied, *earlier, *duplicate_seq, *null_seq), COUNTING_MODEL, store
    )
    expected = [
        (None, "INFO", 99, "number 99"),
        ("a", "INFO", 7, "z"),
        ("a", "WARN", None, "r"),
    ]
    assert Counter(
        collect_sorted_values(store.read(), "client_ip", "level", "seq", "message")
    ) == dict.fromkeys(expected, 2)


@pytest.mark.parametrize(
    ("job", "kind", "per_burst"),
    [(backfill, AlertStore, 2), (score_history, ScoreTable, 1)],
)
def test_runs_preserve_other_periods_even_within_the_same_day(
    spark, tmp_path, job, kind, per_burst
):
    earlier = events(spark, *[{"at": 1}] * 3, *[{"at": DAY}] * 4)
    later = events(spark, *[{"at": DAY + 600}] * 5)
    for period in (earlier, later, later, earlier):
        job(period, COUNTING_MODEL, kind(spark, str(tmp_path)))
    assert collect_sorted_values(kind(spark, str(tmp_path)).read(), "score") == sorted(
        [2.0, 3.0, 4.0] * per_burst
    )


def test_retrying_interrupted_recovery_does_not_double_count_events(spark, tmp_path):
    store = RecoverableWindows(spark, str(tmp_path), COUNTING_MODEL)
    bad_ts_payload = payload(0, None, **{"@timestamp": "?"})
    store.add(
        records(
            spark,
            [
                (1, payload(1, None)),
                (2, bad_ts_payload),
                (3, payload(9e6, None)),
                (3, "{cut"),
            ],
        ),
        "first",
    )
    with stopping_at_call(MergeTable, "commit", 2):
        store.recover()
    store.add(records(spark, [(4, bad_ts_payload)]), "second")
    for _ in range(2):
        store.recover()
        assert (
            collect_sorted_values(
                store.windows.read(), "event_count", "recovered_events", "score"
            )
            == [(4, 3, 3.0)] * 2
        )
    assert collect_sorted_values(
        store.quarantine.read(), "payload", "reject_reason"
    ) == [("{cut", "malformed")]


def test_window_loads_are_idempotent(spark, tmp_path):
    loads = {
        "first": [(1, payload(1, None, size=10))],
        "second": [(5_000, payload(2, None, size=40))] * 2,
    }
    for name in ("first", "second", "second", "first"):
        WindowTable(spark, str(tmp_path)).add(records(spark, loads[name]), name)
    merged = WindowTable(spark, str(tmp_path)).read()
    assert collect_sorted_values(
        merged, "client_ip", "event_count", "avg_bytes", "last_arrival"
    ) == [(None, 3, 30.0, at(5_000))]


def test_upsert_keeps_latest_alert_version_even_with_null_score(spark, tmp_path):
    quarantine = AppendTable(spark, str(tmp_path / "quarantine"))
    latest = LatestAlertTable(spark, str(tmp_path / "latest"), quarantine)
    loads = {
        "mon": [(1, payload(0, anomaly_score=5)), (1, "{}")],
        "tue": [(DAY, payload(0, message=None))],
    }
    for name in ("mon", "mon", "tue", "mon"):
        latest.add(records(spark, loads[name]), name)
    actual = collect_sorted_values(
        latest.read(), "message", "score", "peak_score", "versions", "first_published"
    )
    assert actual == [(None, None, 5.0, 2, at(1))]
    assert collect_sorted_values(quarantine.read(), "payload", "reject_reason") == [
        ("{}", "missing_timestamp")
    ]


def test_rescoring_updates_only_the_given_windows(spark, tmp_path):
    windows = window_features(
        events(spark, *[{"at": 0}] * 3, *[{"at": 10}] * 3, *[{"at": DAY}] * 3)
    )
    flagged = FlaggedWindowTable(spark, str(tmp_path))
    flagged.rescore(windows, COUNTING_MODEL)
    for _ in range(2):
        flagged.rescore(
            windows.where(col("window_start") > at(0)),
            replace(COUNTING_MODEL, threshold=5.0),
        )
        assert collect_sorted_values(flagged.read(), "window_start") == [at(0)]


def test_export_overwrites_previous_output_with_plain_json_lines(spark, tmp_path):
    export_labelled(events(spark, *[{"is_anomaly": 0}] * 3), str(tmp_path))
    export_labelled(events(spark, {"is_anomaly": 1}), str(tmp_path))
    assert collect_sorted_values(
        read_export(spark, str(tmp_path)), "seq", "is_anomaly"
    ) == [(0, 1)]
    text = "".join(part.read_text() for part in tmp_path.glob("logs/part-*"))
    assert json.loads(text)["log"]["message"] == "hello"
    assert "is_anomaly" not in text


def test_export_evaluates_events_once_for_logs_and_labels(spark, tmp_path):
    read_count = spark.sparkContext.accumulator(0)
    counting_udf = udf(lambda seq: read_count.add(1) or seq, "bigint")
    export_labelled(
        events(spark, *[{"is_anomaly": 0}] * 3).withColumn("seq", counting_udf("seq")),
        str(tmp_path),
    )
    assert (read_count.value, read_export(spark, str(tmp_path)).count()) == (3, 3)


def test_export_preserves_nulls_and_duplicates_and_accepts_empty_input(spark, tmp_path):
    edge_case = {"seq": 1, "message": 'a "b"\n\u00e9', "thread": "", "is_anomaly": 1}
    logs = events(
        spark,
        dict.fromkeys(LOG_FIELDS),
        edge_case,
        edge_case,
        {"seq": None, "is_anomaly": 0},
    )
    export_labelled(logs, str(tmp_path))
    assert [
        spark.read.text(str(tmp_path / name)).count() for name in ("logs", "labels")
    ] == [4, 4]
    columns = ("seq", *LOG_FIELDS, "is_anomaly")
    decoded = parse_logs(read_export(spark, str(tmp_path)), "line_text")
    assert set(collect_sorted_values(decoded, *columns)) == set(
        collect_sorted_values(logs.where("seq IS NOT NULL"), *columns)
    )
    export_labelled(logs.limit(0), str(tmp_path))
    assert [
        spark.read.text(str(tmp_path / name)).count() for name in ("logs", "labels")
    ] == [0, 0]


def test_training_quarantines_rejected_lines_and_evaluates_saved_model(spark, tmp_path):
    (tmp_path / "day.json").write_text(
        "\n".join([payload(0), "junk", payload(10, size=5), "{}", payload(20, size=9)])
    )
    (tmp_path / "day_labels.txt").write_text("0\n0\n1\n0\n")
    store = ModelStore(spark, str(tmp_path / "models"))
    quarantine = AppendTable(spark, str(tmp_path / "quarantine"))
    result = train_from_files(
        LogFiles(spark, str(tmp_path)),
        store,
        quarantine,
        "m",
        TrainingOptions(clusters=2),
    )
    assert result.model == store.load("m")
    assert collect_sorted_values(
        result.windows, "window_start", "is_anomaly", "score"
    ) == [(at(0), 0, 0.0), (at(10), 1, 0.0)]
    assert result.quality.accuracy == 0.5
    quarantined = collect_sorted_values(
        quarantine.read(), "line_no", "line_text", "reject_reason"
    )
    assert quarantined == [(2, "junk", "malformed"), (4, "{}", "missing_timestamp")]


def test_threat_rules_apply_in_order_and_can_be_overridden(spark):
    cases = [
        ({"message": "Login attempt SELECT"}, "brute_force"),
        ({"message": "SQL", "bytes_sent": 2_000_000}, "sql_injection"),
        ({"message": None, "bytes_sent": 1_000_001}, "data_exfiltration"),
        ({"message": "BLOCKED", "bytes_sent": None}, "reconnaissance"),
        ({"message": "select", "bytes_sent": 1_000_000}, "anomalous_pattern"),
    ]
    logs = events(spark, *(overrides for overrides, _ in cases))
    assert [row.threat for row in classify_threats(logs).collect()] == [
        threat for _, threat in cases
    ]
    custom_threats = classify_threats(
        logs, [ThreatRule("silence", lambda: col("message").isNull())]
    )
    assert Counter(collect_sorted_values(custom_threats, "threat")) == {
        "silence": 1,
        "anomalous_pattern": 4,
    }
