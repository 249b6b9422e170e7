"""Scheduled retraining, in which a challenger must outperform the serving model on held-out traffic."""

import logging
from dataclasses import dataclass
from datetime import date, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, to_date

from logsieve.errors import MissingInputError
from logsieve.functions.times import epoch_day
from logsieve.model import Detector
from logsieve.operators.evaluation import evaluate
from logsieve.operators.labels import LABEL, is_attack
from logsieve.operators.scoring import flag_windows
from logsieve.operators.training import TrainingOptions, fit_detector
from logsieve.operators.windows import labelled_windows
from logsieve.scratch import materialize
from logsieve.sources.registry import ModelRegistry

log = logging.getLogger(__name__)

_EPOCH = date(1970, 1, 1)

DECISION_SCHEMA = (
    "run_date date, incumbent string, incumbent_f1 double, challenger string, challenger_f1 double, "
    "predecessor string, predecessor_f1 double, action string, serving string"
)


@dataclass(frozen=True)
class RetrainingPolicy:
    """The retraining schedule, lookback period and criteria for replacing the serving model.

    A run is due ``every_days`` after the previous one, on a day with at least ``min_attacks`` labelled attack windows
    for evaluation. It trains on the ``history_days`` before that day. The serving model is replaced only by one whose
    attack F1 is higher by more than ``margin``, so that noise does not cause flapping between models.
    """

    every_days: int = 2
    history_days: int = 3
    min_attacks: int = 5
    margin: float = 0.01
    training: TrainingOptions = TrainingOptions(benign_only=True)


@dataclass(frozen=True)
class Decision:
    """The outcome of a run: each candidate model's attack F1, the action taken and the resulting serving model."""

    run_date: date
    incumbent: str
    incumbent_f1: float
    challenger: str
    challenger_f1: float
    predecessor: str | None
    predecessor_f1: float | None
    action: str
    serving: str


def _days_before(day: date, time_col: str) -> Column:
    return (day - _EPOCH).days - epoch_day(time_col)


def write_windows_by_day(windows: DataFrame) -> DataFrame:
    """Materialize windows partitioned by ``window_date``, so that each run reads only the partitions it needs."""
    return materialize(
        windows.withColumn("window_date", to_date("window_start")),
        partition_by=["window_date"],
    )


def retrain(
    windows: DataFrame,
    registry: ModelRegistry,
    run_date: date,
    policy: RetrainingPolicy = RetrainingPolicy(),
) -> Decision:
    """Register a model trained on the days before ``run_date``, then select the serving model on that day's windows.

    The action is ``promoted`` if the new model is selected, ``rolled_back`` if the previous serving model is, and
    ``kept`` otherwise. ``windows`` must be labelled and come from ``write_windows_by_day``.
    """
    age_days = _days_before(run_date, "window_date")
    history = windows.where(age_days.between(1, policy.history_days))
    challenger = registry.register(
        fit_detector(history, f"trained for {run_date}", policy.training)
    )
    incumbent = registry.serving()
    predecessor = registry.predecessor()

    holdout = windows.where((age_days == 0) & col(LABEL).isNotNull())
    f1_by_model = _attack_f1(
        holdout, [model for model in (incumbent, challenger, predecessor) if model]
    )
    incumbent_f1 = f1_by_model[incumbent.name]
    challenger_f1 = f1_by_model[challenger.name]
    predecessor_f1 = f1_by_model[predecessor.name] if predecessor else None
    if predecessor and predecessor_f1 > max(
        incumbent_f1 + policy.margin, challenger_f1
    ):
        registry.roll_back()
        action, serving = "rolled_back", predecessor
    elif challenger_f1 > incumbent_f1 + policy.margin:
        registry.promote(challenger.name)
        action, serving = "promoted", challenger
    else:
        action, serving = "kept", incumbent
    log.info("Retraining for %s: %s, %s is serving", run_date, action, serving.name)
    return Decision(
        run_date=run_date,
        incumbent=incumbent.name,
        incumbent_f1=incumbent_f1,
        challenger=challenger.name,
        challenger_f1=challenger_f1,
        predecessor=predecessor.name if predecessor else None,
        predecessor_f1=predecessor_f1,
        action=action,
        serving=serving.name,
    )


def retrain_on_events(
    events: DataFrame,
    registry: ModelRegistry,
    run_date: date,
    policy: RetrainingPolicy = RetrainingPolicy(),
) -> Decision:
    """Run ``retrain`` once, on windows built from the labelled events in its training and evaluation date range."""
    in_date_range = _days_before(run_date, "event_time").between(0, policy.history_days)
    return retrain(
        write_windows_by_day(labelled_windows(events.where(in_date_range))),
        registry,
        run_date,
        policy,
    )


def _attack_f1(windows: DataFrame, models: list[Detector]) -> dict[str, float]:
    """Return attack F1 by model. Unscorable windows count as unflagged, so all are evaluated on the same attacks."""
    results = (
        evaluate(flag_windows(windows, model).fillna({"flagged": False})).select(
            lit(model.name), "attack_f1"
        )
        for model in models
    )
    return dict(reduce(DataFrame.union, results).collect())


def retrain_on_schedule(
    windows: DataFrame,
    registry: ModelRegistry,
    policy: RetrainingPolicy = RetrainingPolicy(),
) -> list[Decision]:
    """Execute every retraining run that is due over a history of labelled windows, in chronological order."""
    partitioned = write_windows_by_day(windows)
    attack_counts = (
        partitioned.where(is_attack())
        .groupBy(epoch_day("window_date").alias("day"))
        .count()
    )
    decisions: list[Decision] = []
    for epoch_days in sorted(
        row.day
        for row in attack_counts.where(col("count") >= policy.min_attacks).collect()
    ):
        run_date = _EPOCH + timedelta(epoch_days)
        if not decisions or run_date - decisions[-1].run_date >= timedelta(
            policy.every_days
        ):
            try:
                decisions.append(retrain(partitioned, registry, run_date, policy))
            except MissingInputError as error:
                log.warning("Retraining for %s is put off: %s", run_date, error)
    return decisions
