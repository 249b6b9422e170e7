"""Training jobs: fit a model, save it, reload it and report evaluation metrics for the saved copy."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, when

from logsieve.model import Detector
from logsieve.operators.evaluation import evaluate
from logsieve.operators.features import has_measures
from logsieve.operators.forest import (
    EVENT_INPUTS,
    WINDOW_INPUTS,
    Forest,
    fit_forest,
    holdout_split,
    predict_attacks,
)
from logsieve.operators.labels import LABEL, LINE_KEY, join_labels_by_position
from logsieve.operators.records import filter_accepted, parse_logs, filter_rejected
from logsieve.operators.scoring import score_windows
from logsieve.operators.training import TrainingOptions, fit_detector
from logsieve.operators.windows import ACTOR_KEY, labelled_windows
from logsieve.scratch import materialize
from logsieve.sources.line_files import LogFiles
from logsieve.sources.models import ForestStore, ModelStore
from logsieve.sources.tables import AppendTable, Batch

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class TrainingResult:
    """The reloaded model, the ``windows`` it scored, and its ``quality`` metrics from ``evaluate``."""

    model: Detector | Forest
    windows: DataFrame
    quality: Row


def train_from_files(
    files: LogFiles,
    store: ModelStore,
    quarantine: AppendTable,
    name: str = "live",
    options: TrainingOptions = TrainingOptions(),
) -> TrainingResult:
    """Train a detector on log lines with a matching line in their label sidecar. Rejected lines go to ``quarantine``.

    Raises ``MissingInputError`` if there are no logs, no labels, or no scorable windows.
    """
    files.require_labelled()
    # Parse each line once. Keep the raw text only for rejected lines, so the join below shuffles narrow rows.
    rejected_text = when(col("reject_reason").isNotNull(), col("line_text")).alias(
        "line_text"
    )
    parsed = materialize(
        parse_logs(files.numbered_logs(), "line_text").select(
            *LINE_KEY,
            rejected_text,
            "reject_reason",
            "event_time",
            *ACTOR_KEY,
            "bytes_sent",
            "message_length"
        )
    )
    quarantine.replace(filter_rejected(parsed), Batch("training"))
    return train_from_events(
        join_labels_by_position(filter_accepted(parsed), files.numbered_labels()),
        store,
        name,
        options,
    )


def train_from_events(
    events: DataFrame,
    store: ModelStore,
    name: str = "live",
    options: TrainingOptions = TrainingOptions(),
) -> TrainingResult:
    """Train a detector on the tumbling windows of labelled events, replacing the saved model called ``name``."""
    windows = materialize(labelled_windows(events))
    store.save(fit_detector(windows, name, options))
    model = store.load(name)
    scored = score_windows(windows, model)
    log.info(
        "Saved model %r with threshold %.4f to %s", name, model.threshold, store.path
    )
    return TrainingResult(
        model, scored, _log_metrics(evaluate(scored), "labelled windows")
    )


def train_window_forest(
    events: DataFrame, store: ForestStore, test_fraction: float = 0.2
) -> TrainingResult:
    """Train a random forest on labelled windows with no missing features, and evaluate it on a held-out split."""
    is_valid = col(LABEL).isNotNull() & col("level").isNotNull() & has_measures()
    windows = materialize(
        labelled_windows(events)
        .where(is_valid)
        .withColumn("split", holdout_split(test_fraction))
    )
    store.save(fit_forest(windows.where(col("split") == "train"), WINDOW_INPUTS))
    forest = store.load()
    predictions = predict_attacks(windows, forest)
    metrics = evaluate(predictions.where(col("split") == "test"), "predicted")
    return TrainingResult(
        forest, predictions, _log_metrics(metrics, "held-out windows")
    )


def train_event_forest(events: DataFrame, store: ForestStore) -> None:
    """Train a random forest on individual accepted, labelled events, and save it for ``route_critical_lines``."""
    store.save(fit_forest(filter_accepted(events), EVENT_INPUTS))


def _log_metrics(metrics: DataFrame, dataset_name: str) -> Row:
    row = metrics.first()
    log.info(
        "On the %s: accuracy %.4f, weighted F1 %.4f, attack precision %.4f, attack recall %.4f",
        dataset_name,
        row.accuracy,
        row.weighted_f1,
        row.attack_precision,
        row.attack_recall,
    )
    return row
