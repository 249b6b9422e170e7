"""Tests that compare the named queries with independent reference SQL run in DuckDB."""

import json

import pytest

from logsieve.operators.alerts import MODEL_FIELDS
from logsieve.plans import alerting, behaviour, detection, intake, live, sql
from tests.support import (
    ArchiveUnderTest,
    assert_quantile,
    assert_same_rows,
    drop_columns,
)


def assert_scored_copy(alert_json: str, source_json: str, score: float) -> None:
    assert json.loads(alert_json) == json.loads(source_json) | {"anomaly_score": score}
    assert [key for key, _ in json.loads(alert_json, object_pairs_hook=list)].count(
        "anomaly_score"
    ) == 1


def get_payloads_by_offset(
    archive: ArchiveUnderTest, topic: str
) -> dict[tuple[int, int], str]:
    return {
        (row["shard_id"], row["offset_no"]): row["payload"]
        for row in archive.select(f"FROM {topic}")
    }


def test_alert_indexing_drops_only_model_fields(archive):
    indexed = archive.run(alerting.index_alerts_daily)
    payloads = get_payloads_by_offset(archive, "alert_topic")
    assert_same_rows(
        drop_columns(indexed, "alert_json"), archive.expected("alerts_by_bucket")
    )
    for row in indexed:
        source = json.loads(payloads[row["shard_id"], row["offset_no"]])
        assert json.loads(row["alert_json"]) == {
            key: source[key] for key in source if key not in MODEL_FIELDS
        }


def test_exported_logs_round_trip_and_exclude_labels(archive):
    exported = archive.run(intake.export_labelled_logs)
    assert_same_rows(
        drop_columns(exported, "line_text"), archive.expected("labelled_logs")
    )
    for row in exported:
        assert len(row["line_text"].splitlines()) == 1
        assert json.loads(row["line_text"], object_pairs_hook=list) == [
            ("@timestamp", row["ts_text"]),
            *((key, row[key]) for key in ("level", "thread", "logger", "message")),
            (
                "context",
                [("client_ip", row["client_ip"]), ("bytes_sent", row["bytes_sent"])],
            ),
        ]


def test_approx_distinct_clients_is_within_tolerance(archive):
    estimated = archive.run(behaviour.approx_distinct_clients)
    exact = archive.expected("exact_distinct_clients")
    assert_same_rows(drop_columns(estimated, "clients"), drop_columns(exact, "clients"))
    exact_counts = {
        (row["grain"], row["period_start"]): row["clients"] for row in exact
    }
    for row in estimated:
        assert row["clients"] == pytest.approx(
            exact_counts[row["grain"], row["period_start"]], rel=0.05, abs=2
        )


def test_feature_quantiles_are_within_rank_error(archive):
    groups = archive.select(
        """
        SELECT window_start::DATE AS window_date, level, feature, list(value) AS sample
        FROM (
            SELECT *, unnest(['log_count', 'avg_bytes', 'max_length']) AS feature,
                unnest([log_count, avg_bytes, max_length]) AS value
            FROM stored_windows
        )
        WHERE tumbling AND value IS NOT NULL
        GROUP BY ALL
        """,
        uses="stored_windows",
    )
    samples = {
        (row["window_date"], row["level"], row["feature"]): row["sample"]
        for row in groups
    }
    profiles = archive.run(behaviour.approx_feature_quantiles)
    assert len(profiles) == len(samples)
    for row in profiles:
        sample = samples[row["window_date"], row["level"], row["feature"]]
        assert (row["windows"], row["lowest"], row["highest"]) == (
            len(sample),
            min(sample),
            max(sample),
        )
        for name, quantile in {"p50": 0.5, "p90": 0.9, "p99": 0.99}.items():
            assert_quantile(row[name], sample, quantile, rank_error=0.005)


def test_approximate_threshold_is_within_rank_error(archive):
    (row,) = archive.run(detection.threshold_approx)
    scores = [
        window["score"]
        for window in archive.run(detection.score_log_history)
        if window["score"] is not None
    ]
    assert_quantile(row["threshold"], scores, 0.9, rank_error=0.01)
    assert (row["windows"], row["flagged_windows"]) == (
        len(scores),
        sum(score > row["threshold"] for score in scores),
    )
