"""Tests for detector training and scoring, compared with MLlib wherever it has an equivalent stage."""

import random
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.feature import StandardScaler, StringIndexer, VectorAssembler

from logsieve.errors import MissingInputError
from logsieve.model import MAX_COMMON_LEVELS, NUMERIC_FEATURES
from logsieve.operators.clustering import fit_clusters, run_kmeans
from logsieve.operators.evaluation import evaluate
from logsieve.operators.features import count_by_features, fit_scaling, with_vectors
from logsieve.operators.forest import (
    EVENT_INPUTS,
    WINDOW_INPUTS,
    fit_forest,
    predict_attacks,
)
from logsieve.operators.scoring import (
    ForwardMode,
    assign_clusters,
    flag_windows,
    score_windows,
)
from logsieve.operators.seeding import sample_initial_centres
from logsieve.operators.training import TrainingOptions, fit_detector
from logsieve.sources.models import ForestStore, ModelStore
from tests.support import COUNTING_MODEL, table, collect_sorted_values

WINDOW_SCHEMA = (
    "level string, log_count bigint, avg_bytes double, max_length int, is_anomaly int"
)


def generate_random_windows(count, seed=0):
    rng = random.Random(seed)
    levels = ["INFO"] * 6 + ["WARN", "WARN", "ERROR"]
    feature_rows = [
        (
            rng.choice(levels),
            rng.randint(1, 9),
            rng.expovariate(1e-3),
            rng.randint(20, 60),
        )
        for _ in range(count)
    ]
    return [(*window, int(window[1] > 7)) for window in feature_rows]


def create_weighted_points(spark, weights_by_position):
    rows = [
        ([position, 0.0, 0.0, 0.0], weight)
        for position, weight in weights_by_position.items()
    ]
    return table(spark, "vector array<double>, windows bigint", rows)


def test_scaling_and_cluster_assignment_match_mllib(spark):
    windows = table(spark, WINDOW_SCHEMA, generate_random_windows(200))
    stages = [
        StringIndexer(inputCol="level", outputCol="code"),
        VectorAssembler(inputCols=["code", *NUMERIC_FEATURES], outputCol="assembled"),
        StandardScaler(inputCol="assembled", outputCol="features"),
        KMeans(k=4, seed=1, maxIter=3),
    ]
    pipeline_model = Pipeline(stages=stages).fit(windows)
    centres = tuple(
        tuple(centre.tolist()) for centre in pipeline_model.stages[-1].clusterCenters()
    )
    scaling = fit_scaling(count_by_features(windows))
    for row in assign_clusters(
        with_vectors(pipeline_model.transform(windows), scaling), centres
    ).collect():
        assert row.vector == pytest.approx(row.features.toArray())
        assert row.cluster == row.prediction
        assert row.score == pytest.approx(
            np.linalg.norm(row.features.toArray() - centres[row.cluster])
        )


def test_evaluation_metrics_match_mllib(spark):
    pairs = [(0, 0)] * 6 + [(1, 0)] + [(0, 1)] * 2 + [(1, 1)]
    predictions = table(spark, "prediction double, is_anomaly int", [*pairs, (1, None)])
    metrics = evaluate(predictions, "prediction").first()
    evaluator = MulticlassClassificationEvaluator(labelCol="is_anomaly")
    assert metrics.weighted_f1 == pytest.approx(
        evaluator.setMetricName("f1").evaluate(predictions.dropna())
    )
    assert (metrics.accuracy, metrics.weighted_f1, metrics.attack_f1) == pytest.approx(
        (0.70, 0.68, 0.40)
    )
    assert set(evaluate(predictions.limit(0), "prediction").first()) == {0}


def test_levels_are_ordered_by_frequency_then_name_and_constant_features_scale_to_zero(
    spark,
):
    rows = [
        ("b", 1, 0.1, 5, 0),
        ("a", 2, 0.1, 5, 0),
        ("c", 3, 0.1, 5, 0),
        ("c", 3, 0.1, 5, 0),
        (None, 9, 9.0, 9, 0),
    ]
    scaling = fit_scaling(
        count_by_features(table(spark, WINDOW_SCHEMA, rows)).repartition(3)
    )
    assert scaling.levels == ("c", "a", "b")
    assert scaling.deviations[1:] == (pytest.approx(0.957427), 0.0, 0.0)


def test_unscorable_windows_get_null_predictions_and_threshold_is_exclusive(spark):
    rows = [
        ("INFO", 2, 1.0, 1, 0),
        ("INFO", 3, 1.0, 1, 0),
        ("FATAL", 4, 1.0, 1, 0),
        (None, 5, 1.0, 1, 0),
    ]
    windows = table(
        spark,
        WINDOW_SCHEMA,
        [*rows, ("INFO", 6, None, 1, 0), ("INFO", 7, 1.0, None, 0)],
    )
    actual = collect_sorted_values(
        flag_windows(windows, COUNTING_MODEL),
        "log_count",
        "cluster",
        "score",
        "flagged",
    )
    assert actual == [
        (2, 0, 1.0, False),
        (3, 0, 2.0, True),
        *((count, None, None, None) for count in range(4, 8)),
    ]
    anomalies = score_windows(
        windows, COUNTING_MODEL.keeping_unseen_levels(), ForwardMode.ANOMALIES
    )
    assert collect_sorted_values(anomalies, "log_count", "level_idx") == [
        (3, 0),
        (4, 2),
        (5, 2),
    ]


def test_distance_ties_resolve_to_lowest_cluster_id(spark):
    model = replace(
        COUNTING_MODEL,
        centres=((0.0, 9.0, 0.0, 0.0), (0.0, 3.0, 0.0, 0.0), (0.0, 1.0, 0.0, 0.0)),
    )
    assert collect_sorted_values(
        flag_windows(table(spark, WINDOW_SCHEMA, [("INFO", 2, 1.0, 1, 0)]), model),
        "cluster",
    ) == [1]


def test_fit_is_independent_of_partitioning_labels_and_non_baseline_windows(spark):
    rows = generate_random_windows(150)
    benign = table(spark, WINDOW_SCHEMA, [(*row[:4], 0) for row in rows])
    outliers = table(
        spark,
        WINDOW_SCHEMA,
        [("FATAL", 99, 1e9, 9_000, label) for label in [1, None] * 100],
    )
    expected = fit_detector(table(spark, WINDOW_SCHEMA, rows[::-1]), "m")
    actual = fit_detector(
        benign.union(outliers).repartition(5), "m", TrainingOptions(benign_only=True)
    )
    assert actual.scaling.levels == expected.scaling.levels
    assert np.allclose(actual.centres, expected.centres, rtol=1e-12)
    assert actual.threshold == pytest.approx(expected.threshold, rel=1e-12)


def test_fewer_distinct_points_than_clusters_give_fewer_centres(spark):
    (fit,) = fit_clusters(
        create_weighted_points(spark, {0.1: 7, 0.7: 3, 1e9: 1})
    ).values()
    assert [
        (cluster.centre[0], cluster.windows, cluster.squared_error)
        for cluster in fit.clusters
    ] == [
        (0.1, 7, 0),
        (0.7, 3, 0),
        (1e9, 1, 0),
    ]


def test_initial_centres_are_sampled_by_weight_and_squared_distance(spark):
    samples = sample_initial_centres(
        create_weighted_points(spark, {0.0: 996, 1.0: 3, 3.0: 1}), 2, range(2_000)
    ).values()
    counts = Counter(tuple(centre[0] for centre in centres) for centres in samples)
    assert (counts[0, 1] / 2_000, counts[0, 3] / 2_000) == pytest.approx(
        (3 / 12, 9 / 12), abs=0.04
    )


def test_rare_outlier_in_large_dataset_can_be_an_initial_centre(spark):
    grid = spark.range(30**3).selectExpr(
        "array(id % 30, id div 30 % 30, id div 900, 0D) AS vector", "9L AS windows"
    )
    assert (1e6, 0.0, 0.0, 0.0) in sample_initial_centres(
        grid.union(create_weighted_points(spark, {1e6: 1})), 2, [42]
    )[42]


def test_detector_fits_saves_and_scores_high_cardinality_levels(spark, tmp_path):
    level = "if(id < 120000, format_string('text %06d', id), 'INFO') AS level"
    windows = spark.range(150_000).selectExpr(
        level, "id % 7 AS log_count", "1D AS avg_bytes", "9 AS max_length", "id"
    )
    store = ModelStore(spark, str(tmp_path))
    model = fit_detector(windows, "m", TrainingOptions(max_iterations=1))
    store.save(model)
    assert store.load("m") == model
    assert (len(model.scaling.levels), model.scaling.level_count) == (
        MAX_COMMON_LEVELS,
        120_001,
    )
    level_indices = np.append(np.arange(1, 120_001), np.zeros(30_000))
    assert model.scaling.deviations[0] == pytest.approx(level_indices.std(ddof=1))
    test_windows = windows.union(spark.sql("SELECT 'NEW', 1, 1D, 9, 150000"))
    scored = flag_windows(
        test_windows, store.load("m").keeping_unseen_levels()
    ).orderBy("id")
    assert scored.toArrow()["level_idx"].to_pylist() == [*level_indices, 120_001]


def test_empty_cluster_is_reseeded_only_with_fill_empty(spark):
    points = create_weighted_points(spark, {0.0: 1, 1.0: 1, 8.0: 2})
    centres = ((1.0, 0.0, 0.0, 0.0), (99.0, 0.0, 0.0, 0.0))
    (unfilled,), (filled,) = run_kmeans(points, [centres]), run_kmeans(
        points, [centres], fill_empty=True
    )
    assert [(cluster.centre[0], cluster.windows) for cluster in unfilled.clusters] == [
        (4.25, 4),
        (99.0, 0),
    ]
    assert [(cluster.centre[0], cluster.windows) for cluster in filled.clusters] == [
        (0.5, 2),
        (8.0, 2),
    ]


def test_training_without_scorable_windows_raises(spark):
    with pytest.raises(MissingInputError, match="no scorable windows"):
        fit_detector(
            table(
                spark, WINDOW_SCHEMA, [(None, 1, 1.0, 1, 0), ("INFO", 1, None, 1, 0)]
            ),
            "m",
        )


def test_forest_ignores_row_order_and_classifies_nulls_and_unseen_levels(spark):
    rows = generate_random_windows(300) + [
        (f"rare {i}", 1, 1.0, 30, 0) for i in range(100)
    ]
    rows += [("INFO", 1, 5.0, 30, 0)] * 2_500
    forests = [
        fit_forest(table(spark, WINDOW_SCHEMA, rows), WINDOW_INPUTS, max_depth=4),
        fit_forest(
            table(spark, WINDOW_SCHEMA, rows[::-1]).repartition(5),
            WINDOW_INPUTS,
            max_depth=4,
        ),
    ]
    test_windows = table(
        spark,
        WINDOW_SCHEMA,
        [
            *generate_random_windows(50, seed=1),
            ("NEW", 1, 1.0, 30, 0),
            (None, 1, None, None, 0),
        ],
    )
    first, second = (
        predict_attacks(test_windows, forest).collect() for forest in forests
    )
    assert first == second
    assert len(first) == 52
    assert sum(row.predicted == row.is_anomaly for row in first) >= 50


def test_saved_forest_detects_attacks_identified_only_by_rare_loggers(spark, tmp_path):
    logger_expr = (
        "if(id < 500, concat('rare.', id % 10), concat('app.', id % 800)) AS logger"
    )
    other_exprs = (
        "'INFO' AS level",
        "int(id % 13) AS message_length",
        "id % 101 AS bytes_sent",
    )
    events = spark.range(80_500).selectExpr(
        logger_expr, *other_exprs, "int(id < 500) AS is_anomaly"
    )
    store = ForestStore(spark, str(tmp_path))
    store.save(fit_forest(events, EVENT_INPUTS))
    confusion_matrix = (
        predict_attacks(events, store.load()).groupBy("is_anomaly", "predicted").count()
    )
    assert collect_sorted_values(
        confusion_matrix, "is_anomaly", "predicted", "count"
    ) == [(0, 0, 80_000), (1, 1, 500)]


def test_forest_fits_benign_only_training_data(spark):
    windows = table(spark, WINDOW_SCHEMA, [(None, 1, 1.0, 1, 0)] * 3)
    assert (
        collect_sorted_values(
            predict_attacks(windows, fit_forest(windows, WINDOW_INPUTS)),
            "attack_probability",
        )
        == [0.0] * 3
    )


def test_forest_requires_two_labelled_rows_and_accepts_one_per_level(spark):
    windows = table(
        spark, WINDOW_SCHEMA, [("INFO", 1, 1.0, 1, 0), ("WARN", 9, 1.0, 1, 1)]
    )
    assert (
        predict_attacks(windows, fit_forest(windows, WINDOW_INPUTS)).dropna().count()
        == 2
    )
    with pytest.raises(MissingInputError, match="two labelled rows"):
        fit_forest(windows.limit(1), WINDOW_INPUTS)
