"""Test model training queries against NumPy reference implementations and held-out labels."""

from datetime import datetime

import numpy as np
import pytest

from logsieve.model import NUMERIC_FEATURES
from logsieve.operators.windows import WINDOW_KEY
from logsieve.plans import learning
from tests.brute_force import (
    FittedScaling,
    assert_converged,
    means,
    find_nearest_centres,
    percentile,
    extract_vectors,
)
from tests.support import (
    ArchiveUnderTest,
    Rows,
    assert_quantile,
    assert_same_rows,
    select_columns,
    drop_columns,
)


def stored_windows(archive: ArchiveUnderTest) -> Rows:
    query = (
        "SELECT * EXCLUDE (tumbling, event_count) FROM stored_windows WHERE tumbling"
    )
    return archive.select(query, "stored_windows")


def get_live_vectors(archive: ArchiveUnderTest) -> np.ndarray:
    return extract_vectors(
        archive.select("SELECT vector FROM live_scores", "live_scores")
    )


def get_live_centroids(archive: ArchiveUnderTest) -> np.ndarray:
    return np.array(
        archive.select("SELECT centres FROM detector_models WHERE model_name = 'live'")[
            0
        ]["centres"]
    )


def get_distinct_centroids(scored_rows: Rows) -> np.ndarray:
    return np.unique([row["centre"] for row in scored_rows], axis=0)


def assert_nearest_centroids(scored_rows: Rows) -> None:
    clusters, scores = find_nearest_centres(
        extract_vectors(scored_rows), get_distinct_centroids(scored_rows)
    )
    assert [row["centre"] for row in scored_rows] == get_distinct_centroids(
        scored_rows
    )[clusters].tolist()
    assert np.allclose([row["score"] for row in scored_rows], scores, rtol=1e-9)


def assert_trained_on(training_rows: Rows, scored_rows: Rows) -> None:
    assert_converged(
        extract_vectors(training_rows), get_distinct_centroids(scored_rows), size=4
    )
    assert_nearest_centroids(scored_rows)
    assert [row["cluster"] for row in scored_rows] == find_nearest_centres(
        extract_vectors(scored_rows), get_distinct_centroids(scored_rows)
    )[0].tolist()
    (threshold,) = {row["threshold"] for row in scored_rows}
    assert_quantile(
        threshold, [row["score"] for row in training_rows], 0.9, rank_error=0.01
    )
    assert all(row["flagged"] == (row["score"] > threshold) for row in scored_rows)


def attack_f1(predictions_and_labels: list[tuple[int, int]]) -> float:
    true_positives = sum(
        prediction * label for prediction, label in predictions_and_labels
    )
    return (
        2
        * true_positives
        / sum(prediction + label for prediction, label in predictions_and_labels)
    )


def test_detector_is_trained_on_labelled_lines(archive):
    scored_rows = archive.run(learning.train_detector)
    windows = archive.expected("labelled_file_windows")
    columns = (*WINDOW_KEY, *NUMERIC_FEATURES, "is_anomaly", "vector")
    assert_same_rows(
        select_columns(scored_rows, *columns),
        FittedScaling(windows).with_vectors(windows),
    )
    assert_trained_on(scored_rows, scored_rows)


def test_benign_baseline_is_trained_on_benign_windows_only(archive):
    scored_rows = archive.run(learning.train_benign_baseline)
    windows = stored_windows(archive)
    scaling = FittedScaling([row for row in windows if row["is_anomaly"] == 0])
    expected = drop_columns(scaling.with_vectors(windows), *NUMERIC_FEATURES)
    assert_same_rows(
        select_columns(scored_rows, *WINDOW_KEY, "is_anomaly", "vector"), expected
    )
    assert_trained_on(
        [row for row in scored_rows if row["is_anomaly"] == 0], scored_rows
    )


def test_holdout_model_is_fitted_on_training_split_only(archive):
    windows = stored_windows(archive)
    splits = {
        "train": [row for row in windows if row["window_start"] < datetime(2025, 1, 1)],
        "test": [row for row in windows if row["window_start"] >= datetime(2025, 1, 1)],
    }
    scaling = FittedScaling(splits["train"])
    reports = archive.run(learning.holdout_detector)
    centroids = reports[0]["centres"]
    threshold = reports[0]["threshold"]
    assert_converged(
        extract_vectors(scaling.with_vectors(splits["train"])),
        np.array(centroids),
        size=4,
    )
    expected = []
    for split, split_rows in splits.items():
        scorable = scaling.with_vectors(split_rows)
        labels = np.array([row["is_anomaly"] for row in scorable])
        _, scores = find_nearest_centres(extract_vectors(scorable), centroids)
        flagged = scores > threshold * (1 + 1e-12)
        if split == "train":
            assert (
                flagged.mean() <= 0.11
                and (scores < threshold * (1 - 1e-12)).mean() <= 0.91
            )
        expected.append(
            {
                "split": split,
                "windows": len(scorable),
                "attacks": sum(labels == 1),
                "benign": sum(labels == 0),
                "centres": centroids,
                "threshold": threshold,
                "tp": sum(flagged & (labels == 1)),
                "fp": sum(flagged & (labels == 0)),
                "mean_score": scores.mean(),
            }
        )
    assert_same_rows(reports, expected)


def test_pipeline_stores_latest_alert_per_scorable_window(archive):
    alerts = archive.run(learning.train_replay_score_index)
    training_rows = archive.expected("labelled_file_windows")
    scaling = FittedScaling(training_rows)
    columns = (*WINDOW_KEY, "vector", "source_payload", "bucket_name")
    assert_same_rows(
        select_columns(alerts, *columns),
        select_columns(
            scaling.with_vectors(archive.expected("sliding_file_windows")), *columns
        ),
    )
    assert_converged(
        extract_vectors(scaling.with_vectors(training_rows)),
        get_distinct_centroids(alerts),
        size=4,
    )
    assert_nearest_centroids(alerts)


def test_refined_centroids_match_lloyds_algorithm(archive):
    vectors, centroids = get_live_vectors(archive), get_live_centroids(archive)
    iterations, shift = 0, np.inf
    while iterations < 20 and shift > 1e-4:
        updated = means(vectors, centroids)
        iterations, shift, centroids = (
            iterations + 1,
            np.linalg.norm(updated - centroids, axis=1).max(),
            updated,
        )
    clusters, scores = find_nearest_centres(vectors, centroids)
    expected = [
        {
            "cluster": cluster_id,
            "centre": centroid,
            "windows": sum(clusters == cluster_id),
            "squared_error": sum(scores[clusters == cluster_id] ** 2),
            "rounds": iterations,
        }
        for cluster_id, centroid in enumerate(centroids.tolist())
    ]
    assert_same_rows(archive.run(learning.refine_centres), expected)


def test_trimmed_refit_excludes_scores_above_90th_percentile(archive):
    vectors, centroids = get_live_vectors(archive), get_live_centroids(archive)
    for _ in range(10):
        _, scores = find_nearest_centres(vectors, centroids)
        centroids = means(vectors[scores <= percentile(scores, 90)], centroids)
    clusters, scores = find_nearest_centres(vectors, centroids)
    threshold = percentile(scores, 90)
    expected = [
        {
            "cluster": cluster_id,
            "centre": centroid,
            "threshold": threshold,
            "inliers": sum((clusters == cluster_id) & (scores <= threshold)),
            "outliers": sum((clusters == cluster_id) & (scores > threshold)),
        }
        for cluster_id, centroid in enumerate(centroids.tolist())
    ]
    assert_same_rows(archive.run(learning.refit_without_outliers), expected)


def test_daily_updates_halve_the_weight_of_earlier_days(archive):
    days = archive.select(
        "SELECT window_date, list(vector) AS vectors FROM live_scores GROUP BY ALL",
        "live_scores",
    )
    centroids = get_live_centroids(archive)
    expected = []
    weights = np.ones(len(centroids))
    for day in sorted(days, key=lambda row: row["window_date"]):
        vectors = np.array(day["vectors"])
        clusters, _ = find_nearest_centres(vectors, centroids)
        for cluster_id in range(len(centroids)):
            members = vectors[clusters == cluster_id]
            decayed_weight = weights[cluster_id] / 2
            weights[cluster_id] = decayed_weight + len(members)
            centroids[cluster_id] = (
                decayed_weight * centroids[cluster_id] + members.sum(axis=0)
            ) / weights[cluster_id]
            expected.append(
                {
                    "window_date": day["window_date"],
                    "cluster": cluster_id,
                    "windows": len(members),
                    "centre": centroids[cluster_id].tolist(),
                    "weight": weights[cluster_id],
                }
            )
    assert_same_rows(archive.run(learning.update_centres_daily), expected)


def test_kmeans_converges_for_every_cluster_count(archive):
    vectors = get_live_vectors(archive)
    rows = archive.run(learning.choose_cluster_count)
    assert {row["total_windows"] for row in rows} == {len(vectors)}
    for k in range(2, 9):
        cluster_rows = sorted(
            (row for row in rows if row["k"] == k), key=lambda row: row["cluster"]
        )
        centroids = [row["centre"] for row in cluster_rows]
        assert centroids == sorted(centroids)
        assert_converged(vectors, np.array(centroids), k)
        clusters, scores = find_nearest_centres(vectors, centroids)
        assert [row["windows"] for row in cluster_rows] == np.bincount(
            clusters
        ).tolist()
        assert [row["squared_error"] for row in cluster_rows] == pytest.approx(
            np.bincount(clusters, scores**2)
        )


def test_cluster_stability_reports_flagged_window_overlap_across_seeds(archive):
    vectors = get_live_vectors(archive)
    rows = {row["seed"]: row for row in archive.run(learning.cluster_stability)}
    flags = {}
    for seed in range(42, 47):
        centroids = rows[seed]["centres"]
        assert_converged(vectors, np.array(centroids), size=4)
        _, scores = find_nearest_centres(vectors, centroids)
        flags[seed] = scores > percentile(scores, 90)
        expected = {
            "seed": seed,
            "windows": len(vectors),
            "centres": centroids,
            "squared_error": sum(scores**2),
            "threshold": percentile(scores, 90),
            "flagged_windows": sum(flags[seed]),
            "overlap": sum(flags[seed] & flags[42]) / sum(flags[seed] | flags[42]),
        }
        assert_same_rows([rows.pop(seed)], [expected])
    assert not rows


def test_random_forest_detects_attacks_in_held_out_windows(archive):
    rows = archive.run(learning.train_forest_classifier)
    required_columns = ("level", *NUMERIC_FEATURES, "is_anomaly")
    complete_rows = [
        row
        for row in stored_windows(archive)
        if None not in (row[name] for name in required_columns)
    ]
    assert_same_rows(
        drop_columns(rows, "split", "attack_probability", "predicted"), complete_rows
    )
    assert all(0 <= row["attack_probability"] <= 1 for row in rows)
    assert all(row["predicted"] == (row["attack_probability"] > 0.5) for row in rows)
    held_out = [
        (row["predicted"], row["is_anomaly"]) for row in rows if row["split"] == "test"
    ]
    assert len(rows) < 500 or 0.15 <= len(held_out) / len(rows) <= 0.25
    assert len(held_out) < 1000 or attack_f1(held_out) >= 0.75


def test_random_forest_detects_attacks_in_log_stream(archive):
    predictions = archive.run(learning.classify_log_stream)
    lines = archive.select(
        """
        SELECT file_id, line_no, level, logger, length(message) AS message_length, bytes_sent, is_anomaly
        FROM file_lines LEFT JOIN sidecar_labels USING (file_id, line_no)
        WHERE event_time IS NOT NULL
        """,
        uses="file_lines, sidecar_labels",
    )
    assert_same_rows(
        drop_columns(predictions, "attack_probability", "critical"),
        drop_columns(lines, "is_anomaly"),
    )
    assert all(
        row["critical"] == (row["attack_probability"] > 0.5) for row in predictions
    )
    critical_by_line = {
        (row["file_id"], row["line_no"]): row["critical"] for row in predictions
    }
    predictions_and_labels = [
        (critical_by_line[row["file_id"], row["line_no"]], row["is_anomaly"])
        for row in lines
    ]
    labelled = [
        (prediction, label)
        for prediction, label in predictions_and_labels
        if label is not None
    ]
    assert len(labelled) < 2000 or attack_f1(labelled) >= 0.75


def test_random_forest_routes_unambiguous_attack_records(archive):
    records = archive.select(
        """
        SELECT shard_id, offset_no, ts_text, payload, level, logger, length(message) AS length,
            CASE WHEN NOT is_object THEN 'malformed' WHEN event_time IS NULL THEN 'timeless' ELSE 'accepted' END
                AS outcome
        FROM topic_records
        """,
        uses="topic_records",
    )
    unambiguous_groups = archive.select(
        """
        SELECT level, logger, length(message) AS length, round(avg(is_anomaly)) AS label
        FROM stored_events
        WHERE event_time IS NOT NULL
        GROUP BY ALL
        HAVING count(is_anomaly) >= 20 AND abs(avg(is_anomaly) - label) <= 0.05
        """,
        uses="stored_events",
    )
    labels = {
        (row["level"], row["logger"], row["length"]): row["label"]
        for row in unambiguous_groups
    }
    routed = archive.run(learning.route_critical_logs)
    by_key = {(row["shard_id"], row["offset_no"]): row for row in routed}
    label_matches = {0: [], 1: [], None: []}
    assert len(routed) == len(records)
    for record in records:
        row = by_key[record["shard_id"], record["offset_no"]]
        assert row["outcome"] == record["outcome"]
        assert (row["attack_probability"] is not None) == (row["outcome"] == "accepted")
        assert row["critical"] == ((row["attack_probability"] or 0) > 0.5)
        expected_message = (
            (record["ts_text"], record["payload"]) if row["critical"] else (None, None)
        )
        assert (row["record_key"], row["payload"]) == expected_message
        if row["outcome"] == "accepted":
            label = labels.get((record["level"], record["logger"], record["length"]))
            label_matches[label].append(row["critical"] == label)
    assert all(
        len(label_matches[label]) < 100 or np.mean(label_matches[label]) >= 0.9
        for label in (0, 1)
    )


def test_retraining_serves_model_within_tolerance_of_best_f1(archive):
    runs = sorted(
        archive.run(learning.retrain_and_promote), key=lambda row: row["run_date"]
    )
    assert runs
    assert [row["incumbent"] for row in runs] == [
        "v1",
        *(row["serving"] for row in runs[:-1]),
    ]
    for row in runs:
        f1_scores = {
            row[role]: row[f"{role}_f1"]
            for role in ("incumbent", "challenger", "predecessor")
            if row[role]
        }
        assert f1_scores[row["serving"]] >= max(f1_scores.values()) - 0.01
        assert (row["action"] == "kept") == (row["serving"] == row["incumbent"])
