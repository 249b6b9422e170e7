"""Generate a small synthetic archive with many ties, boundary values and malformed records.

Timestamps are sampled from a coarse grid around midnight, so the data includes gaps of exactly one or five minutes,
tied scores and events on window boundaries. The data is skewed: one client accounts for about a third of the rows.
"""

import json
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

MIDNIGHT = datetime(2025, 1, 1)

CLIENTS = [
    *["gateway"] * 5,
    "10.0.0.1",
    "10.0.0.2",
    "10.0.0.2 ",
    "",
    None,
    "UNKNOWN",
    "😀",
    "ﬁ",
    "a" * 20,
]
LEVELS = [*["INFO"] * 9, "WARN", "WARN", "ERROR", "ERROR", "DEBUG", "info", "", None]
MESSAGES = [
    *["served"] * 4,
    "Login attempt SELECT",
    "ended in status 401",
    "a UNION b",
    "select nothing",
    "Access DENIED",
    'say "hi", {is_anomaly}: \\ ,"log":',
    "line one\r\nline two three\x00",
    "😀" * 9,
    "",
    None,
]
SIZES = [100, 100, 100, 200, 0, -1, 1_000_000, 1_000_001, 3_000_000, None]
EDGE_CASE_TIMESTAMPS = [
    None,
    "",
    "12:30:00",
    "2025-02-30T10:00:00",
    "2025-01-01T00:00:00+18:01",
    "1969-12-31T23:59:53",
    "1969-12-31T23:59:57.5",
    "1970-01-01T00:00:00Z",
    "1900-01-01 00:00:00",
    "2099-06-01T00:00:00",
    "0001-01-03T00:00:00Z",
    "1582-10-10T12:00:00",
    "9999-12-30T23:59:59",
]
EXTRA_JSON_FIELDS = [
    '"anomaly_score": 9.5',
    '"anomaly_score": null, "anomaly_score": 1',
    '"is_anomaly": null',
    '"is_\\u0061nomaly": 1',
    '"Level": "on", "level": 30',
    '"features": {"values": [1.0, 2], "note": "},"}, "http": {"features": ["zip"], "level_idx": 1.0}',
    '"context": "{\\"client_ip\\": \\"forged\\"}"',
    '"context": {"client_ip": "10.0.0.1", "bytes_sent": 5, "bytes_sent": "6", "is_anomaly": 0}',
    '"context": {"client_ip": 7, "bytes_sent": 30.0}',
    '"": [], "seal": {"a": 1}, "damage": true',
    '"anomaly_score": {"a": 1, "\\ud800": 2}',
    '"tag\\ud83d": 1, "tags": [{"a": 1, "\\udfff": 2}]',
    '"context": {"client_ip": 10.0, "bytes_sent": {"a": 1, "\\ud800": 2}, "\\ud800": 3}',
    '"context": {"client_ip": {"b": 1.5, "a": 2}, "bytes_sent": "x"}',
]
MALFORMED = [
    "",
    " ",
    "null",
    "[{}]",
    "417",
    '""',
    "plain text",
    '{"level": "INF',
    "{} {}",
    "{'a': 1}",
    "﻿{}",
]

MODELS = [
    (
        "live",
        ["INFO", "WARN", "ERROR"],
        [0.5, 2.0, 1048576.0, 16.0],
        [
            [0.0, 0.5, 0.0, 0.5],
            [2.0, 0.5, 0.0, 1.0],
            [0.0, 0.5, 0.0, 0.5],
            [90.0, 90.0, 90.0, 90.0],
        ],
        "1.0",
    ),
    (
        "candidate",
        ["WARN", "INFO", "DEBUG", ""],
        [0.0, 1.0, 524288.0, 32.0],
        [[0.0, 1.0, 0.0, 0.25]],
        " 15e-1\n",
    ),
    ("", ["INFO"], [1.0] * 4, [[0.0] * 4], None),
    ("comma", ["INFO"], [1.0] * 4, [[0.0] * 4], "1,5"),
    ("overflow", ["INFO"], [1.0] * 4, [[0.0] * 4], "1e999"),
    ("not a number", ["INFO"], [1.0] * 4, [[0.0] * 4], "-NaN"),
    ("null level", ["INFO", None], [1.0] * 4, [[0.0] * 4], "1"),
    ("level twice", ["INFO", "INFO"], [1.0] * 4, [[0.0] * 4], ""),
    ("null deviation", ["INFO"], [1.0, None, 1.0, 1.0], [[0.0] * 4], "1"),
    ("negative deviation", ["INFO"], [1.0, -1.0, 1.0, 1.0], [[0.0] * 4], "1"),
    ("null centre", ["INFO"], [1.0] * 4, [[0.0] * 4, None], "1"),
    ("undefined centre", ["INFO"], [1.0] * 4, [[0.0, 0.0, 0.0, float("nan")]], "inf"),
]


def write_edge_case_archive(folder: Path, seed: int = 1) -> Path:
    rng = random.Random(seed)
    logs = [_make_log(rng, _random_time_near_midnight(rng)) for _ in range(700)]
    log_rows = [
        {"seq": 3 * index, **log} for index, log in enumerate([*logs, *logs[:40]])
    ]
    labels = [
        {
            "seq": row["seq"] + rng.choice([0] * 9 + [1]),
            "is_anomaly": rng.choice([0, 0, 0, 1, 1, 2, None]),
        }
        for row in rng.choices(log_rows, k=900)
    ]
    lines = [
        _make_log_line(rng, _make_log(rng, _random_time_near_midnight(rng))).replace(
            "\n", " "
        )
        for _ in range(500)
    ]
    sidecar_values = ["0", "0", "0", "1", " 1.0 ", "0.0", "2", "", "\t1"]
    sidecar_lengths = {-1: 250, 2: 90, 30: 120, 5: 2}
    tables = {
        "app_logs": log_rows,
        "app_log_labels": labels,
        "log_file_lines": _files(
            {-1: lines[:250], 2: ["﻿{}", *lines[250:400]], 30: lines[400:], 4: [""]}
        ),
        "label_file_lines": _files(
            {
                file_id: rng.choices(sidecar_values, k=length)
                for file_id, length in sidecar_lengths.items()
            }
        ),
        "log_topic": _make_log_topic(rng),
        "alert_topic": _make_alert_topic(rng, logs),
        "detector_models": [
            dict(
                zip(
                    ("model_name", "levels", "deviations", "centres", "threshold_text"),
                    row,
                    strict=True,
                )
            )
            for row in MODELS
        ],
    }
    for name, rows in tables.items():
        pq.write_table(
            pa.Table.from_pylist(rng.sample(rows, len(rows))),
            folder / f"{name}.parquet",
        )
    return folder


def _random_time_near_midnight(rng: random.Random) -> datetime:
    day_offset = rng.choice([-3, -1, 0, 0, 0, 1])
    seconds = rng.randint(-12, 12) * rng.choice([1, 5, 30, 150])
    return MIDNIGHT + timedelta(
        days=day_offset, seconds=seconds, microseconds=rng.choice([0, 0, 0, 1, -1])
    )


def _make_log(rng: random.Random, event_time: datetime) -> dict:
    timestamp_variants = [
        event_time.isoformat(),
        event_time.isoformat(" ", "microseconds"),
        event_time.isoformat(timespec="microseconds") + "999Z",
        (event_time + timedelta(hours=5, minutes=30)).isoformat() + "+05:30",
    ]
    context = {"client_ip": rng.choice(CLIENTS), "bytes_sent": rng.choice(SIZES)}
    return {
        "ts_text": rng.choice(
            EDGE_CASE_TIMESTAMPS if rng.random() < 0.1 else timestamp_variants
        ),
        "level": rng.choice(LEVELS),
        "thread": rng.choice(["worker-1", None]),
        "logger": rng.choice(["app.web.Router", "Listener", "ends.with.", "", None]),
        "message": rng.choice(MESSAGES),
        "context": None if rng.random() < 0.03 else context,
    }


def _make_log_line(rng: random.Random, log: dict, **extra_fields: object) -> str:
    if rng.random() < 0.05:
        return rng.choice([*MALFORMED, "{}"])
    fields = [
        ("@timestamp" if key == "ts_text" else key, value)
        for key, value in (log | extra_fields).items()
    ]
    if rng.random() < 0.2:
        rng.shuffle(fields)
    text = json.dumps(dict(fields), ensure_ascii=rng.random() < 0.5)
    if rng.random() < 0.25:
        text = f"{text[:-1]},\n{rng.choice(EXTRA_JSON_FIELDS)} }}"
    return (
        rng.choice(["", "", "", " \t"])
        + text
        + rng.choice([*[""] * 12, " \r", " ", " , 1}"])
    )


def _files(lines_by_file: dict[int, list[str]]) -> list[dict]:
    return [
        {"file_id": file_id, "line_no": line_no, "line_text": text}
        for file_id, lines in lines_by_file.items()
        for line_no, text in enumerate(lines, 1)
    ]


def _make_log_topic(rng: random.Random) -> list[dict]:
    messages = []
    for _ in range(700):
        broker_time = MIDNIGHT + timedelta(
            minutes=rng.choice([0, 0, 0, 45]), seconds=rng.randint(-4, 3) * 5
        )
        lag = rng.choice([0, 0, 1, 5, 10, 20, 60, 65, 70, 75, 80, 300, -5, -61])
        messages.append(
            (
                broker_time,
                _make_log_line(
                    rng, _make_log(rng, broker_time - timedelta(seconds=lag))
                ),
            )
        )
    duplicates = [(rng.choice(messages)[0], payload) for _, payload in messages[:80]]
    return _make_topic_records(rng, [*messages, *duplicates, (MIDNIGHT, None)])


def _make_alert_topic(rng: random.Random, logs: list[dict]) -> list[dict]:
    messages = [(MIDNIGHT - timedelta(days=3, hours=1), None)]
    for log in rng.choices(logs[:300], k=500):
        overrides = rng.choice(
            [*[{}] * 10, {"message": "tampered"}, {"ts_text": "2025-01-01T03:00:00"}]
        )
        score = rng.choice(
            [0.125, 0.375, 2.675, 1.5, 1.5, 7, -0.001, 1e-7, "3.0", None]
        )
        messages.append(
            (
                _random_time_near_midnight(rng),
                _make_log_line(rng, log | overrides, anomaly_score=score),
            )
        )
    return [
        row | {"record_key": rng.choice(["key", None])}
        for row in _make_topic_records(rng, messages)
    ]


def _make_topic_records(
    rng: random.Random, messages: list[tuple[datetime, str | None]]
) -> list[dict]:
    offsets = {0: -5, 1: 2**18 - 40, 7: 2**40}
    rows = []
    for broker_time, payload in messages:
        shard = rng.choice(list(offsets))
        offsets[shard] += rng.choice([*[1] * 40, 2, 9, 2**19])
        rows.append(
            {
                "shard_id": shard,
                "offset_no": offsets[shard],
                "broker_time": broker_time,
                "payload": payload,
            }
        )
    return rows
