"""Evaluate detectors and threat rules against labels and against each other."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    struct,
    to_date,
    try_divide,
    when,
)

from logsieve.functions.basics import constant, safe_divide, total
from logsieve.functions.times import MINUTE, add_seconds, micros_between
from logsieve.model import Detector
from logsieve.operators.alerts import classify_threats
from logsieve.operators.frames import create_summary_df
from logsieve.operators.labels import LABEL, attach_labels, is_attack, is_benign
from logsieve.operators.ranks import with_running_totals
from logsieve.operators.scoring import flag_windows, score_windows
from logsieve.operators.spans import merge_spans_by_day
from logsieve.operators.windows import (
    SLIDING,
    TUMBLING,
    WINDOW_KEY,
    assign_windows,
    window_features,
)


def evaluate(predictions: DataFrame, prediction_col: str = "flagged") -> DataFrame:
    """Return one row with the confusion matrix and classification metrics for the labelled rows.

    ``prediction_col`` is boolean or 0/1. ``weighted_f1`` weights each class by its support, so it looks good whenever
    attacks are rare. Precision, recall and F1 for the attack class are therefore reported as well.
    """
    predicted_attack = col(prediction_col).cast("boolean")
    confusion_matrix = predictions.agg(
        count_if(predicted_attack & is_attack()).alias("tp"),
        count_if(predicted_attack & is_benign()).alias("fp"),
        count_if(~predicted_attack & is_attack()).alias("fn"),
        count_if(~predicted_attack & is_benign()).alias("tn"),
    )
    tp, fp, fn, tn = (col(name) for name in confusion_matrix.columns)
    total_count = tp + fp + fn + tn
    attack_f1 = safe_divide(2 * tp, 2 * tp + fp + fn)
    benign_f1 = safe_divide(2 * tn, 2 * tn + fp + fn)
    return confusion_matrix.withColumns(
        {
            "accuracy": safe_divide(tp + tn, total_count),
            "weighted_f1": safe_divide(
                attack_f1 * (tp + fn) + benign_f1 * (tn + fp), total_count
            ),
            "attack_precision": safe_divide(tp, tp + fp),
            "attack_recall": safe_divide(tp, tp + fn),
            "attack_f1": attack_f1,
        }
    )


def evaluate_splits(
    windows: DataFrame, model: Detector, splits: Sequence[str] = ("train", "test")
) -> DataFrame:
    """Count the model's true and false positives in each ``split`` of labelled windows, including empty splits."""
    flagged = col("flagged")
    conditions = {
        "windows": lit(True),
        "attacks": is_attack(),
        "benign": is_benign(),
        "tp": flagged & is_attack(),
        "fp": flagged & is_benign(),
    }
    metrics = (
        score_windows(windows, model)
        .groupBy("split")
        .agg(
            *(
                count_if(condition).alias(name)
                for name, condition in conditions.items()
            ),
            avg("score").alias("mean_score"),
        )
    )
    splits_df = create_summary_df(
        windows.sparkSession, [{"split": split} for split in splits], "split string"
    )
    model_columns = {
        "centres": constant(model.centres, "array<array<double>>"),
        "threshold": lit(model.threshold),
    }
    return (
        splits_df.join(metrics, "split", "left")
        .fillna(0, list(conditions))
        .withColumns(model_columns)
    )


def _with_model_result(
    windows: DataFrame, model: Detector, name: str, result: Column
) -> DataFrame:
    """Add only one column derived from the model's output, so that several models can be applied in one pass."""
    return flag_windows(windows, model).select(*windows.columns, result.alias(name))


def compute_ranking_metrics(
    windows: DataFrame, models: Sequence[Detector]
) -> DataFrame:
    """Compute each model's exact ROC AUC and average precision over the labelled windows that it can score."""
    labelled = windows.where(col(LABEL).isNotNull())
    score_structs = []
    for index, model in enumerate(models):
        labelled = _with_model_result(labelled, model, f"_score_{index}", col("score"))
        score_structs.append(
            struct(
                lit(model.name).alias("model_name"),
                col(f"_score_{index}").alias("score"),
            )
        )
    score_counts = (
        labelled.select(LABEL, inline(array(*score_structs)))
        .where(col("score").isNotNull())
        .groupBy("model_name", "score")
        .agg(
            count_if(is_attack()).alias("attacks"),
            count_if(is_benign()).alias("benign"),
        )
    )
    attacks = col("attacks")
    benign = col("benign")
    tp_at_threshold = col("attacks_total") - col("attacks_so_far") + attacks
    fp_at_threshold = col("benign_total") - col("benign_so_far") + benign
    benign_fraction_below = try_divide(
        col("benign_so_far") - benign / 2, col("benign_total")
    )
    precision = tp_at_threshold / (tp_at_threshold + fp_at_threshold)
    metrics = (
        with_running_totals(
            score_counts, ["model_name"], ["score"], ["attacks", "benign"]
        )
        .groupBy("model_name")
        .agg(
            F.sum(attacks).alias("attacks"),
            F.sum(benign).alias("benign"),
            try_divide(F.sum(attacks * benign_fraction_below), F.sum(attacks)).alias(
                "roc_auc"
            ),
            try_divide(F.sum(attacks * precision), F.sum(attacks)).alias(
                "average_precision"
            ),
        )
    )
    models_df = create_summary_df(
        windows.sparkSession,
        [{"model_name": model.name} for model in models],
        "model_name string",
    )
    return models_df.join(metrics, "model_name", "left").fillna(
        0, ["attacks", "benign"]
    )


def _verdict() -> Column:
    return (
        when(col("flagged"), "flagged")
        .when(~col("flagged"), "quiet")
        .otherwise("unscorable")
    )


def compare_verdicts(
    windows: DataFrame, live: Detector, candidate: Detector
) -> DataFrame:
    """Cross-tabulate labelled windows by the verdicts of two models: ``flagged``, ``quiet`` or ``unscorable``."""
    verdicts = _with_model_result(
        _with_model_result(windows, live, "live_verdict", _verdict()),
        candidate,
        "candidate_verdict",
        _verdict(),
    )
    return verdicts.groupBy("live_verdict", "candidate_verdict").agg(
        count("*").alias("windows"),
        count_if(is_attack()).alias("attack_windows"),
        count_if(is_benign()).alias("benign_windows"),
        count_distinct("client_ip").alias("clients"),
    )


def compute_alert_coverage(
    windows: DataFrame, alerts: DataFrame, model: Detector
) -> DataFrame:
    """Count tumbling windows and the published alerts within them, per day and model ``verdict``.

    A window that has alerts but no stored event has the verdict ``no_logs``.
    """
    alert_counts = (
        assign_windows(alerts, TUMBLING)
        .groupBy(*WINDOW_KEY)
        .agg(count("*").alias("alerts"))
    )
    return (
        _with_model_result(windows, model, "verdict", _verdict())
        .unionByName(alert_counts, allowMissingColumns=True)
        .groupBy(*WINDOW_KEY)
        .agg(
            coalesce(F.max("verdict"), lit("no_logs")).alias("verdict"),
            F.max("alerts").alias("alerts"),
        )
        .groupBy(to_date("window_start").alias("window_date"), "verdict")
        .agg(
            count("*").alias("windows"),
            count("alerts").alias("alerted_windows"),
            total("alerts").alias("alerts"),
        )
    )


def evaluate_threat_rules(events: DataFrame, labels: DataFrame) -> DataFrame:
    """Compute each threat category's event counts by label, its precision and its share of all attacks."""
    # Classify events before joining the labels to keep messages out of the join.
    threat_counts = (
        attach_labels(classify_threats(events), labels)
        .groupBy("threat")
        .agg(
            count_if(is_attack()).alias("attack_events"),
            count_if(is_benign()).alias("benign_events"),
            count_if(col(LABEL).isNull()).alias("unlabelled_events"),
        )
    )
    attacks = col("attack_events")
    total_attacks = F.sum(attacks).over(Window.partitionBy())
    return threat_counts.withColumns(
        {
            "attack_precision": safe_divide(attacks, attacks + col("benign_events")),
            "attack_coverage": safe_divide(attacks, total_attacks),
        }
    )


def compute_detection_delays(
    events: DataFrame, model: Detector, gap_seconds: int = MINUTE
) -> DataFrame:
    """Return the detection delay of each attack: a session of a client's attack events at most ``gap_seconds`` apart.

    ``detected_at`` is the earliest end of a flagged sliding window that contains one of the attack's events.
    """
    attack_time = when(is_attack(), col("event_time"))
    # Each event is in the first slide of exactly one of its windows. Count it only there to avoid double counting.
    in_first_slide = col("event_time") < add_seconds("window_start", SLIDING.slide)
    windows = window_features(
        events.where(col("client_ip").isNotNull()),
        SLIDING,
        first_time=F.min(attack_time),
        last_time=F.max(attack_time),
        attack_events=count_if(is_attack() & in_first_slide),
    )
    spans = flag_windows(
        windows.where(col("first_time").isNotNull()), model
    ).withColumn("detected_at", when(col("flagged"), col("window_end")))
    return merge_spans_by_day(
        spans,
        gap_seconds,
        {"attack_events": F.sum, "detected_at": F.min},
        SLIDING.length,
    ).select(
        "client_ip",
        col("first_time").alias("attack_start"),
        col("last_time").alias("attack_end"),
        col("attack_events").alias("event_count"),
        "detected_at",
        micros_between("first_time", "detected_at").alias("delay_us"),
    )
