"""Tests for windowed behaviour features, window labels and sessionization.

The attack messages in this module are synthetic test data.
"""

import json
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import window

from logsieve.operators.label_audits import evaluate_sidecar_shifts
from logsieve.operators.labels import attach_labels
from logsieve.operators.records import parse_logs
from logsieve.operators.spans import merge_spans_by_day
from logsieve.operators.windows import (
    SLIDING,
    Windowing,
    compare_representatives,
    labelled_windows,
    window_features,
)
from logsieve.sources.line_files import LINE_SCHEMA
from tests.support import at, events, payload, records, table, collect_sorted_values


def test_window_start_is_inclusive_and_end_is_exclusive(spark):
    windows_df = window_features(events(spark, {"at": 10}), SLIDING)
    assert collect_sorted_values(windows_df, "window_start", "window_end") == [
        (at(5), at(15)),
        (at(10), at(20)),
    ]


@pytest.mark.parametrize(
    "windowing", [Windowing(10, 10), Windowing(10, 5), Windowing(21, 7)]
)
def test_windows_match_spark_builtin_window_function(spark, windowing):
    logs_df = events(
        spark,
        *({"at": seconds} for seconds in [-2e9, -0.000001, 0, 3, 5, 9.999999, 10, 61]),
    )
    expected_df = logs_df.groupBy(
        window(
            "event_time", f"{windowing.length} seconds", f"{windowing.slide} seconds"
        )
    ).count()
    actual_df = window_features(logs_df, windowing)
    assert collect_sorted_values(
        actual_df, "window_start", "window_end", "event_count"
    ) == collect_sorted_values(expected_df, "window.*", "count")


def test_window_length_must_be_a_multiple_of_slide():
    with pytest.raises(ValueError, match="whole number of slides"):
        Windowing(10, 4)


def test_nulls_are_excluded_only_from_aggregates_of_their_column(spark):
    logs_df = events(
        spark,
        {"message": "four", "bytes_sent": None},
        {"message": None, "bytes_sent": 10},
        {"message": None, "bytes_sent": -1},
        {"client_ip": None, "level": None, "message": None, "bytes_sent": None},
        {"ts_text": "soon"},
    )
    features = collect_sorted_values(
        window_features(logs_df),
        "client_ip",
        "event_count",
        "log_count",
        "avg_bytes",
        "max_length",
    )
    assert features == [(None, 1, 0, None, None), ("a", 3, 1, 4.5, 4)]


def test_avg_bytes_does_not_overflow_on_large_values(spark):
    assert collect_sorted_values(
        window_features(events(spark, *[{"bytes_sent": 2**63 - 1}] * 3)), "avg_bytes"
    ) == [2.0**63]


def test_duplicate_and_invalid_labels_do_not_affect_counts(spark):
    logs_df = events(spark, {}, {}, {"at": 10}, {"at": 20}).drop("is_anomaly")
    labels_df = table(
        spark,
        "seq bigint, is_anomaly int",
        [(0, 0), (0, 1), (0, 1), (2, 0), (2, 7), (3, None), (9, 1)],
    )
    windows = collect_sorted_values(
        labelled_windows(attach_labels(logs_df, labels_df)),
        "window_start",
        "log_count",
        "is_anomaly",
    )
    assert windows == [(at(0), 2, 1), (at(10), 1, 0), (at(20), 1, None)]


def test_lexical_max_can_mismatch_key_and_payload_but_latest_event_does_not(spark):
    earlier = json.dumps(dict(reversed(json.loads(payload(1)).items())))
    later = payload(2)
    comparison = compare_representatives(
        parse_logs(records(spark, [(0, earlier), (0, later)]))
    ).first()
    assert (comparison.lexical_key, comparison.lexical_payload) == (
        at(2).isoformat(),
        earlier,
    )
    assert (comparison.latest_key, comparison.latest_payload) == (
        at(2).isoformat(),
        later,
    )


def test_spans_merge_across_multiple_day_boundaries(spark):
    rng = random.Random(3)
    max_gap = 7_200
    max_duration = 3_600
    starts = [("steady", hour * 3_600) for hour in range(0, 120, 2)]
    starts += [
        (client, rng.randrange(120) * 3_600)
        for client in ["a", "b", None]
        for _ in range(40)
    ]
    spans = [
        (client, start, start + rng.choice([0, max_duration]))
        for client, start in starts
    ]
    expected = []
    for client, first_time, last_time in sorted(
        spans, key=lambda span: (span[0] or "", span[1])
    ):
        if (
            expected
            and expected[-1][0] == client
            and first_time <= expected[-1][2] + max_gap
        ):
            expected[-1][2:] = max(expected[-1][2], last_time), expected[-1][3] + 1
        else:
            expected.append([client, first_time, last_time, 1])
    schema = "client_ip string, first_time timestamp, last_time timestamp, spans bigint"
    spans_df = table(
        spark,
        schema,
        [
            (client, at(first_time), at(last_time), 1)
            for client, first_time, last_time in spans
        ],
    )
    merged_spans = collect_sorted_values(
        merge_spans_by_day(spans_df, max_gap, {"spans": F.sum}, max_duration),
        *spans_df.columns,
    )
    assert merged_spans == [
        (client, at(first_time), at(last_time), n)
        for client, first_time, last_time, n in expected
    ]


def test_detects_label_shift_caused_by_sidecar_header(spark):
    attack_flags = [line_no % 11 == 4 for line_no in range(100)]
    lines = [
        payload(0, message="a UNION b" if is_attack else "fine")
        for is_attack in attack_flags
    ]
    sidecar_headers = {"sound": [], "shifted": ["label"]}
    logs = [
        (file_id, line_no, line)
        for file_id in sidecar_headers
        for line_no, line in enumerate(lines, 1)
    ]
    labels = [
        (file_id, line_no, str(text))
        for file_id, header in sidecar_headers.items()
        for line_no, text in enumerate([*header, *map(int, attack_flags)], 1)
    ]
    shifts_df = evaluate_sidecar_shifts(
        table(spark, LINE_SCHEMA, logs), table(spark, LINE_SCHEMA, labels)
    )
    assert collect_sorted_values(
        shifts_df.where("best"), "file_id", "shift", "agreeing"
    ) == [("shifted", 1, 9), ("sound", 0, 9)]
