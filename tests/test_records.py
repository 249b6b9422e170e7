"""Test log line parsing. The malformed and adversarial inputs are synthetic."""

import json
import random
from datetime import datetime

from hypothesis import given, settings
from hypothesis import strategies as st

from logsieve.operators.records import LOG_FIELDS, log_line, parse_alerts, parse_logs
from tests.support import payload, records, collect_rows, table, collect_sorted_values

TIMESTAMP_FIELD = '"@timestamp": "2024-01-01T00:00:00"'


def parse_lines(spark, lines, parser=parse_logs):
    return collect_rows(
        parser(records(spark, [(0, line) for line in lines])).orderBy("offset_no")
    )


def test_payload_other_than_single_json_object_is_malformed(spark):
    lines = [
        None,
        "",
        " ",
        "nope",
        "null",
        "417",
        '""',
        '"{}"',
        "[]",
        "[{}]",
        "{",
        "{}}",
        "{} {}",
        "{},{}",
        "{},",
    ]
    lines += [
        "{}] junk",
        '{},{"seal":"0"}]} junk',
        '{"a": 1,}',
        "{'a': 1}",
        "{a: 1}",
        '{"a": NaN}',
        '{"a": 01}',
    ]
    lines += [
        '{"a": "tab\there"}',
        '{"message": "bad \\q, "level": "INFO"}',
        '{"x": "\\u12"}',
        "{} // note",
        "\f{}",
    ]
    lines += [
        payload(0) + ' , "anomaly_score": 2}',
        payload(0)[:-1],
        '{"context": {"a": [1,]}}',
    ]
    lines += [
        '{"context": 1}}',
        '{"context": {}} {',
        '[{"context": {}}',
        "\N{BYTE ORDER MARK}" + payload(0),
    ]
    lines += ['{}],"entries":[{}', '{}],"entries":[{"seal":"0"},{},{"seal":"0"}]}']
    for row in parse_lines(spark, lines):
        assert row["reject_reason"] == "malformed", row["payload"]
        assert all(row[name] is None for name in LOG_FIELDS)


def decode(line):
    """Parse a line with Python's json module, returning None unless it is a valid JSON object."""

    def reject_constant(name):
        raise ValueError(name)

    try:
        value = json.loads(line, parse_constant=reject_constant)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def test_parser_matches_python_json_on_fuzzed_lines(spark):
    rng, lines = random.Random(0), []
    fragments = [
        *"{}[]\",:\\ \t\n.-+e01/'é\x00",
        "",
        "",
        "null",
        "true",
        "{}",
        '"x":1,',
        "\\u00",
        '"bytes_sent":',
    ]
    fragments += ["\\ud800", "\\udc00", '"\\ud83d":0,'] * 2
    for _ in range(8_000):
        size, score = (
            rng.choice([number, number, {"a": 1, "b\ud800": [2], "bc": 3}])
            for number in (12, 2.5)
        )
        line = payload(0, size=size, anomaly_score=score, tags=[1, {"a": None}])
        for _ in range(rng.randint(1, 3)):
            position = rng.randrange(len(line) + 1)
            line = (
                line[:position]
                + rng.choice(fragments)
                + line[position + rng.choice([0, 0, 1, 2]) :]
            )
        lines.append(line)
    for row in parse_lines(spark, lines, parse_alerts):
        log = decode(row["payload"])
        assert (row["reject_reason"] == "malformed") == (log is None), row["payload"]
        if log is not None:
            context = log["context"] if isinstance(log.get("context"), dict) else {}
            size = context.get("bytes_sent")
            score = log.get("anomaly_score")
            assert row["bytes_sent"] == (size if type(size) is int else None), row[
                "payload"
            ]
            assert row["score"] == (
                score if type(score) in (int, float) else None
            ), row["payload"]
            for name, value in {
                "message": log.get("message"),
                "client_ip": context.get("client_ip"),
            }.items():
                value = (
                    value.encode(errors="replace").decode()
                    if isinstance(value, str)
                    else value
                )
                assert row[name] == value or json.loads(row[name]) == value, row[
                    "payload"
                ]


def test_missing_or_invalid_timestamp_preserves_other_fields(spark):
    lines = [
        "{}",
        ' \t{"@timestamp": null, "level": "A"}\r\n',
        '{"@timestamp": "", "level": "B"}',
        '{"@timestamp": 5}',
    ]
    assert [
        (row["reject_reason"], row["ts_text"], row["level"])
        for row in parse_lines(spark, lines)
    ] == [
        ("missing_timestamp", None, None),
        ("missing_timestamp", None, "A"),
        ("bad_timestamp", "", "B"),
        ("bad_timestamp", "5", None),
    ]


def test_event_time_requires_complete_valid_timestamp(spark):
    valid = {
        "2024-01-01T00:00:01.5+02:00": datetime(2023, 12, 31, 22, 0, 1, 500_000),
        "2024-02-29 23:59:59.999999999Z": datetime(2024, 2, 29, 23, 59, 59, 999_999),
        "2024-01-01T00:00:00-18:00": datetime(2024, 1, 1, 18),
        "1969-12-31T23:59:59.0000019": datetime(1969, 12, 31, 23, 59, 59, 1),
    }
    invalid = [
        "12:30:00",
        "2024",
        "2024-01-01",
        "2024-01-01T00:00",
        "2024-1-1T00:00:00",
        "2023-02-29T00:00:00",
    ]
    invalid += [
        "2024-01-01T24:00:00",
        "2024-01-01T23:59:60",
        "2024-01-01t00:00:00",
        "0000-01-01T00:00:00",
        "now",
    ]
    suffixes = [" ", "\n", ".", ".1234567890", "z", "+18:01", "+05:60", "+0200", " UTC"]
    invalid += [
        " 2024-01-01T00:00:00",
        "２０２４-01-01T00:00:00",
        *(f"2024-01-01T00:00:00{suffix}" for suffix in suffixes),
    ]
    rows = parse_lines(
        spark, [json.dumps({"@timestamp": text}) for text in [*valid, *invalid]]
    )
    assert {row["ts_text"]: row["event_time"] for row in rows} == valid | dict.fromkeys(
        invalid
    )


def test_bytes_sent_requires_64_bit_integer_literal(spark):
    sizes = {
        "3000000000": 3_000_000_000,
        "-1": -1,
        str(2**63 - 1): 2**63 - 1,
        str(-(2**63)): -(2**63),
    }
    sizes |= dict.fromkeys(
        [str(2**63), '"7"', "7.0", "7e0", "true", "[7]", '{"a": 1, "a": 2}', "null"]
    )
    rows = parse_lines(
        spark,
        [
            f'{{"context": {{"bytes_sent": {size}, "client_ip": "c"}}, {TIMESTAMP_FIELD}}}'
            for size in sizes
        ],
    )
    assert [row["bytes_sent"] for row in rows] == list(sizes.values())
    assert {(row["client_ip"], row["reject_reason"]) for row in rows} == {("c", None)}


def test_non_string_values_in_string_fields_are_read_as_json_text(spark):
    (row,) = parse_lines(
        spark,
        [
            '{"level": 30, "thread": 1.0, "logger": true, "message": {"b": [1], "a": null}}'
        ],
    )
    texts = [row[name] for name in ("level", "thread", "logger", "message")]
    assert texts == ["30", "1.0", "true", '{"b":[1],"a":null}']


def test_unpaired_surrogate_in_key_does_not_break_parsing(spark):
    surrogate_json = '{"a": 1, "\\ud800": 2}'
    line = f'{{{TIMESTAMP_FIELD}, "anomaly_score": {surrogate_json}, "context": {{"client_ip": "c", "bytes_sent": [{surrogate_json}]}}}}'
    for parser in (parse_logs, parse_alerts):
        (row,) = parse_lines(spark, [line], parser)
        assert (
            row["reject_reason"],
            row["client_ip"],
            row["bytes_sent"],
            row.get("score"),
        ) == (None, "c", None, None)


def test_bytes_sent_type_mismatch_does_not_affect_client_ip(spark):
    client_ips = [
        "10.0",
        "1e2",
        "1.50",
        str(10**30),
        '{"b": 1, "a": [2.0], "b": 3}',
        "true",
        '"\\u0041"',
    ]
    lines = [
        f'{{"context": {{"client_ip": {ip}, "bytes_sent": {size}}}}}'
        for size in (1, '"x"')
        for ip in client_ips
    ]
    parsed_ips = [row["client_ip"] for row in parse_lines(spark, lines)]
    assert parsed_ips[: len(client_ips)] == parsed_ips[len(client_ips) :]
    assert parsed_ips[0] == "10.0"


def test_non_object_context_is_parsed_as_null(spark):
    contexts = [
        '"none"',
        "7",
        '[{"client_ip": "x"}]',
        json.dumps('{"client_ip": "x", "bytes_sent": 1}'),
    ]
    rows = parse_lines(
        spark, [f'{{"context": {context}, {TIMESTAMP_FIELD}}}' for context in contexts]
    )
    assert {
        (row["client_ip"], row["bytes_sent"], row["reject_reason"]) for row in rows
    } == {(None, None, None)}


def test_keys_are_case_sensitive_and_duplicates_use_last_value(spark):
    line = (
        '{"level": "A", "level": "B", "Level": "C", "logger": "x", "logger": null, "context": {"client_ip": "old"}, '
        '"context": {"bytes_sent": 1, "bytes_sent": 2, "Client_IP": "y"}}'
    )
    (row,) = parse_lines(spark, [line])
    assert (row["level"], row["logger"], row["client_ip"], row["bytes_sent"]) == (
        "B",
        None,
        None,
        2,
    )


def test_alert_score_must_be_numeric(spark):
    scores = {
        "7": 7.0,
        "1.2538800435956863": 1.2538800435956863,
        "-1e-3": -0.001,
        '1, "anomaly_score": 2': 2.0,
    }
    scores |= dict.fromkeys(
        ['"3.5"', '"NaN"', "true", "null", "[1]", '1, "anomaly_score": "x"']
    )
    rows = parse_lines(
        spark, [f'{{"anomaly_score": {score}}}' for score in scores], parse_alerts
    )
    assert [row["score"] for row in rows] == list(scores.values())


def test_message_length_counts_code_points_without_truncation(spark):
    rows = parse_lines(
        spark,
        [payload(0, message=text) for text in ["a😀", "", None, '"\\😀' * 100_000]],
    )
    assert [row["message_length"] for row in rows] == [2, 0, None, 300_000]


def test_binary_payloads_are_decoded(spark):
    binary_df = spark.createDataFrame(
        [(payload(0, client="é").encode(),)], "value binary"
    )
    assert collect_sorted_values(parse_logs(binary_df, "value"), "client_ip") == ["é"]


@settings(max_examples=5, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.tuples(
            *[st.none() | st.text()] * 6, st.none() | st.integers(-(2**63), 2**63 - 1)
        ),
        min_size=20,
    )
)
def test_encode_parse_round_trip_preserves_fields(spark, logs):
    schema = (
        ", ".join(f"{name} string" for name in LOG_FIELDS[:-1]) + ", bytes_sent bigint"
    )
    parsed_df = parse_logs(
        table(spark, schema, logs).select(log_line().alias("payload"))
    )
    assert [tuple(row) for row in parsed_df.select(*LOG_FIELDS).collect()] == logs
