"""Data quality checks for the labels that all evaluation metrics and supervised models depend on."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    explode,
    greatest,
    isnull,
    least,
    lit,
    row_number,
    sequence,
    when,
)

from logsieve.operators.alerts import classify_threats
from logsieve.operators.labels import (
    LABEL,
    LINE_KEY,
    is_attack,
    is_benign,
    join_labels_by_position,
    parse_sidecar_labels,
)
from logsieve.operators.records import parse_logs

# Threat types whose rules rarely produce false positives.
_HIGH_CONFIDENCE_THREATS = ("sql_injection", "data_exfiltration")


def audit_sidecars(log_lines: DataFrame, label_lines: DataFrame) -> DataFrame:
    """Reconcile each log file with its sidecar, reporting line counts and the first failed check as ``status``."""
    logs = log_lines.select(*LINE_KEY, lit(True).alias("in_logs"))
    labels = parse_sidecar_labels(label_lines).withColumn("in_sidecar", lit(True))
    file_counts = (
        logs.join(labels, list(LINE_KEY), "full")
        .groupBy("file_id")
        .agg(
            count("in_logs").alias("log_lines"),
            count("in_sidecar").alias("label_lines"),
            count_if(col("in_logs") & col("in_sidecar")).alias("paired"),
            count_if(is_attack()).alias("attack_labels"),
            count_if(col("in_sidecar") & col(LABEL).isNull()).alias("bad_labels"),
        )
    )
    status = (
        when(col("label_lines") == 0, "no_sidecar")
        .when(col("log_lines") == 0, "no_logs")
        .when(col("paired") < greatest("log_lines", "label_lines"), "length_mismatch")
        .when(col("bad_labels") > 0, "bad_labels")
        .otherwise("ok")
    )
    return file_counts.withColumn("status", status)


def evaluate_sidecar_shifts(
    log_lines: DataFrame, label_lines: DataFrame, max_shift: int = 3
) -> DataFrame:
    """Measure each file's agreement with the labels at ``line_no + shift``, up to ``max_shift`` lines either way.

    A single missing or extra line misaligns a sidecar, even if the line counts match. High-confidence attack lines
    reveal this: they match the most attack labels at the ``best`` shift, which is 0 for an aligned file. If nothing
    matches, for example because there is no sidecar or no such line, no shift is marked as best.
    """
    attacks = classify_threats(parse_logs(log_lines, "line_text")).where(
        col("threat").isin(*_HIGH_CONFIDENCE_THREATS)
    )
    shift = explode(sequence(lit(-max_shift), lit(max_shift))).alias("shift")
    candidates = attacks.select(*LINE_KEY, shift)
    match_counts = (
        join_labels_by_position(
            candidates.withColumn("line_no", col("line_no") + col("shift")), label_lines
        )
        .unionByName(
            log_lines.select("file_id").distinct().select("file_id", shift),
            allowMissingColumns=True,
        )
        .groupBy("file_id", "shift")
        .agg(count(LABEL).alias("compared"), count_if(is_attack()).alias("agreeing"))
    )
    rank_window = Window.partitionBy("file_id").orderBy(
        desc("agreeing"), F.abs("shift"), "shift"
    )
    return match_counts.withColumn(
        "best", (row_number().over(rank_window) == 1) & (col("agreeing") > 0)
    )


def audit_labels(logs: DataFrame, labels: DataFrame) -> DataFrame:
    """Count the ``seq`` values across both tables, and their label rows, by the first ``status`` that applies.

    In order, the statuses are ``orphaned`` (no log), ``unlabelled`` (no label row), ``unreadable`` (neither 0 nor 1),
    ``conflicting`` (both 0 and 1), ``repeated`` (multiple label rows) and ``ok``.
    """
    seq_counts = (
        logs.select("seq", lit(True).alias("is_log"))
        .unionByName(labels.select("seq", LABEL), allowMissingColumns=True)
        .groupBy("seq")
        .agg(
            count("is_log").alias("logs"),
            count_if(isnull("is_log")).alias("label_rows"),
            count_if(is_attack()).alias("attacks"),
            count_if(is_benign()).alias("benign"),
        )
    )
    status = (
        when(col("logs") == 0, "orphaned")
        .when(col("label_rows") == 0, "unlabelled")
        .when(greatest("attacks", "benign") == 0, "unreadable")
        .when(least("attacks", "benign") > 0, "conflicting")
        .when(col("label_rows") > 1, "repeated")
        .otherwise("ok")
    )
    return seq_counts.groupBy(status.alias("status")).agg(
        count("*").alias("line_count"), F.sum("label_rows").alias("label_rows")
    )
