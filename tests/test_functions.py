"""Tests that compare column expressions with their Python equivalents.

The edge-case and adversarial strings are synthetic test data.
"""

import json
import random
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, struct

from logsieve.functions.json_objects import field_names, with_score, drop_json_fields
from logsieve.functions.text import (
    pad_left,
    pad_right,
    short_logger,
    single_line,
    two_decimals,
)
from logsieve.functions.times import daily_bucket, floor_time
from tests.support import at, table

JSON_KEYS = st.sampled_from(
    ["features", "anomaly_score", "a", "", '"', "\\", "},", "é"]
)
JSON_SCALARS = (
    st.none()
    | st.booleans()
    | st.integers()
    | st.floats(allow_nan=False, allow_infinity=False)
    | JSON_KEYS
)
JSON_VALUES = st.recursive(
    JSON_SCALARS,
    lambda inner: st.lists(inner) | st.dictionaries(JSON_KEYS, inner),
    max_leaves=6,
)


def evaluate_expression(spark, expression, values, data_type="string"):
    df = table(spark, f"value {data_type}", [(value,) for value in values])
    return [row[0] for row in df.select(expression(col("value"))).collect()]


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.dictionaries(JSON_KEYS, JSON_VALUES), min_size=20),
    st.sampled_from([None, 1]),
)
def test_json_edits_match_python_dict_operations(spark, objects, indent):
    def apply_edits(text):
        return struct(
            drop_json_fields(text, ["features", "é"]),
            with_score(text, lit(1e-5)),
            field_names(text),
        )

    results = evaluate_expression(
        spark, apply_edits, [f" {json.dumps(obj, indent=indent)}\n" for obj in objects]
    )
    for source, (stripped, scored, names) in zip(objects, results, strict=True):
        assert json.loads(stripped) == {
            key: value for key, value in source.items() if key not in ("features", "é")
        }
        assert json.loads(scored) == source | {"anomaly_score": 1e-5}
        assert [key for key, _ in json.loads(scored, object_pairs_hook=list)].count(
            "anomaly_score"
        ) == 1
        assert "\n" not in scored
        assert names == sorted(source)


def test_json_edits_preserve_other_values_verbatim(spark):
    other_fields = '"a": 1.50, "b": 1e400, "c": "\\ud83d", "d": {"x": 1, "x": 2, "anomaly_score": 0}'
    line = f'{{"anomaly_score": [1, {{"b": 2}}], {other_fields}, "anomaly\\u005fscore": 3}}'
    assert evaluate_expression(
        spark, lambda text: with_score(text, lit(2.0)), [line]
    ) == [f'{{{other_fields}, "anomaly_score": 2.0}}']


def test_json_edits_handle_long_strings_and_many_fields(spark):
    source = {"message": '"\\😀,' * 50_000, "features": 1} | {
        f"x{i}": [i, {}] for i in range(2_000)
    }
    line = json.dumps(source, ensure_ascii=False)
    (stripped,) = evaluate_expression(
        spark, lambda text: drop_json_fields(text, ["features"]), [line]
    )
    assert json.loads(stripped) | {"features": 1} == source


@pytest.mark.parametrize(
    "members",
    [
        f'"a": {list(range(10**4, 160_000))}',
        ", ".join(['"anomaly_score": 0, "b": 1'] * 75_000),
    ],
    ids=len,
)
def test_payload_with_150_000_commas_is_edited_within_time_limit(spark, members):
    line = f'{{"anomaly_score": 1, {members}, "z": [{{}}]}}'
    start_time = time.perf_counter()
    (scored,) = evaluate_expression(
        spark, lambda text: with_score(text, lit(2.0)), [line]
    )
    assert time.perf_counter() - start_time < 10
    assert json.loads(scored) == json.loads(line) | {"anomaly_score": 2.0}
    assert scored.count("anomaly_score") == 1


def test_two_decimals_matches_c_rounding(spark):
    rng = random.Random(0)
    numbers = [0.0, 0.125, 0.375, 2.675, -0.001, 1e-9, 1234567.891, 1e15]
    numbers += [step / 1000 for step in range(3_000)] + [
        rng.uniform(-50, 50) for _ in range(1_000)
    ]
    assert evaluate_expression(spark, two_decimals, numbers, "double") == [
        f"{number:.2f}" for number in numbers
    ]


def test_padding_counts_code_points_and_never_truncates(spark):
    texts = ["", "😀", "abc", "abcdef"]
    assert evaluate_expression(spark, lambda text: pad_right(text, 3), texts) == [
        text.ljust(3) for text in texts
    ]
    assert evaluate_expression(spark, lambda text: pad_left(text, 3), texts) == [
        text.rjust(3) for text in texts
    ]


def test_short_logger_returns_segment_after_last_dot(spark):
    assert evaluate_expression(
        spark, short_logger, ["a.b.C", "Listener", "a.", ""]
    ) == ["C", "Listener", "", ""]


def test_single_line_replaces_line_breaks_and_control_characters(spark):
    assert evaluate_expression(spark, single_line, ["a\r\nb\x1b[0m "]) == ["a  b [0m "]


def test_floor_time_rounds_down_before_and_after_epoch(spark):
    timestamps = ["1969-12-31 23:59:59", at(10)]
    floored = evaluate_expression(
        spark, lambda ts: floor_time(ts, 10).cast("string"), timestamps, "timestamp"
    )
    assert floored == ["1969-12-31 23:59:50", "2024-01-01 00:00:10"]


def test_buckets_are_named_by_calendar_year_not_week_year(spark):
    assert evaluate_expression(spark, daily_bucket, ["2024-12-31"], "date") == [
        "alerts-2024.12.31"
    ]
