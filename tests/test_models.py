"""Tests for saving, loading, promoting and rolling back detectors."""

from dataclasses import replace
from datetime import timedelta

import pytest

from logsieve.errors import UnusableModelError
from logsieve.functions.times import DAY
from logsieve.jobs.retraining import RetrainingPolicy, write_windows_by_day, retrain
from logsieve.operators.forest import EVENT_INPUTS, fit_forest
from logsieve.operators.training import TrainingOptions
from logsieve.sources.models import MODEL_SCHEMA, ForestStore, ModelStore
from logsieve.sources.registry import ModelRegistry
from tests.support import (
    COUNTING_MODEL,
    START_TIME,
    at,
    events,
    table,
    collect_sorted_values,
)

HIGH_THRESHOLD_MODEL = replace(COUNTING_MODEL, threshold=1e9)


def test_save_overwrites_only_the_named_model_and_preserves_precision(spark, tmp_path):
    store = ModelStore(spark, str(tmp_path))
    other = replace(COUNTING_MODEL, name="../007")
    retrained = replace(
        COUNTING_MODEL, centres=((0.1 + 0.2, 1e-300, -2e23, 1 / 3),), threshold=2 / 3
    )
    for model in (COUNTING_MODEL, other, retrained):
        store.save(model)
    assert (store.load("counting"), store.load("../007"), store.read().count()) == (
        retrained,
        other,
        2,
    )


def test_high_cardinality_levels_are_loaded_as_a_lookup_table(spark, tmp_path):
    levels = [f"level {i}" for i in range(500)]
    store = ModelStore(spark, str(tmp_path))
    store.save_usable(
        table(spark, MODEL_SCHEMA, [("wide", levels, [1.0] * 4, [[0.0] * 4], "1")])
    )
    scaling = store.load("wide").scaling
    rare_levels = collect_sorted_values(scaling.rare_levels.table, "level_idx", "level")
    assert [*enumerate(scaling.levels), *rare_levels] == [*enumerate(levels)]


def test_loading_missing_or_corrupt_forest_raises(spark, tmp_path):
    store = ForestStore(spark, str(tmp_path))
    with pytest.raises(UnusableModelError, match="train one first"):
        store.load()
    store.save(
        fit_forest(
            events(spark, {"is_anomaly": 0}, {"is_anomaly": 1}), EVENT_INPUTS, trees=1
        )
    )
    for file in tmp_path.glob("*/trees/data/*.parquet"):
        file.write_text("made-up damage")
    with pytest.raises(UnusableModelError, match="damaged"):
        store.load()


def test_loading_missing_model_or_saving_invalid_model_raises(spark, tmp_path):
    store = ModelStore(spark, str(tmp_path / "models"))
    with pytest.raises(UnusableModelError, match="train one first"):
        store.load("counting")
    store.save(COUNTING_MODEL)
    with pytest.raises(UnusableModelError, match="no model 'other'"):
        store.load("other")
    for invalid_fields in ({"threshold": float("nan")}, {"centres": ()}):
        with pytest.raises(UnusableModelError, match="not saved"):
            store.save(replace(COUNTING_MODEL, **invalid_fields))
    assert store.load("counting") == COUNTING_MODEL


def test_fallback_threshold_is_opt_in_and_logged(spark, tmp_path, caplog):
    rows = [(text, ["INFO"], [1.0] * 4, [[0.0] * 4], text) for text in ("", "inf")]
    table(spark, MODEL_SCHEMA, rows).write.parquet(str(tmp_path / "models"))
    store = ModelStore(spark, str(tmp_path / "models"))
    with pytest.raises(UnusableModelError, match="no readable threshold"):
        store.load("")
    with pytest.raises(UnusableModelError, match="bad_threshold"):
        store.load("inf", allow_fallback=True)
    assert store.load("", allow_fallback=True).threshold == 3.5
    assert "fallback of 3.5" in caplog.text


def test_registry_persists_promotion_history_for_rollback(spark, tmp_path):
    registry = ModelRegistry(spark, str(tmp_path))
    with pytest.raises(UnusableModelError, match="promoted yet"):
        registry.serving()
    for model in (COUNTING_MODEL, HIGH_THRESHOLD_MODEL):
        registry.promote(registry.register(model).name)
    with pytest.raises(UnusableModelError, match="no model 'v9'"):
        registry.promote("v9")

    reopened = ModelRegistry(spark, str(tmp_path))
    assert reopened.serving() == replace(HIGH_THRESHOLD_MODEL, name="v2")
    reopened.roll_back()
    assert reopened.serving() == replace(COUNTING_MODEL, name="v1")
    assert reopened.history()[-2:] == ["promoted v2", "rolled back v2"]
    with pytest.raises(UnusableModelError, match="no earlier"):
        reopened.roll_back()


@pytest.mark.parametrize(
    ("served", "usual_count", "action", "serving"),
    [
        ([HIGH_THRESHOLD_MODEL], 1, "promoted", "v2"),
        ([COUNTING_MODEL], 1, "kept", "v1"),
        ([COUNTING_MODEL, HIGH_THRESHOLD_MODEL], 50, "rolled_back", "v1"),
    ],
)
def test_retraining_selects_best_model_on_holdout_data(
    spark, tmp_path, served, usual_count, action, serving
):
    history = [(0, usual_count, 0), (0, usual_count + 1, 0)]
    holdout = [(DAY, 1, 0), (DAY, 2, 0), (DAY, 50, 1)]
    schema = "window_start timestamp, level string, log_count bigint, avg_bytes double, max_length int, is_anomaly int"
    windows = table(
        spark,
        schema,
        [
            (at(time), "INFO", count, 1.0, 1, label)
            for time, count, label in history + holdout
        ],
    )
    registry = ModelRegistry(spark, str(tmp_path))
    for model in served:
        registry.promote(registry.register(model).name)
    policy = RetrainingPolicy(training=TrainingOptions(clusters=1))
    decision = retrain(
        write_windows_by_day(windows),
        registry,
        START_TIME.date() + timedelta(1),
        policy,
    )
    assert (decision.action, decision.serving, registry.serving().name) == (
        action,
        serving,
        serving,
    )
