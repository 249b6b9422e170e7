"""Parse and join labels, which are stored separately from logs: 1 for an attack, 0 for benign traffic, otherwise null.

There are as many labels as logs, but each compresses to about a byte. Spark would broadcast millions of them based on
their file size, so the joins here use a sort-merge join hint.
"""

from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, trim, when

LABEL = "is_anomaly"
LINE_KEY = ("file_id", "line_no")

# Counts events and labels combined. A task sorts both, then holds up to one partial window per event and slide.
_ROWS_PER_TASK = 2**19


def is_attack() -> Column:
    return col(LABEL) == 1


def is_benign() -> Column:
    return col(LABEL) == 0


def attach_labels(
    events: DataFrame,
    labels: DataFrame,
    how: str = "left",
    event_count: int | None = None,
) -> DataFrame:
    """Join each event to the maximum valid label (0 or 1) for its ``seq``. Duplicate labels never duplicate events.

    ``how="inner"`` drops unlabelled events. Join partitions are sized by row count, because Spark sizes them by
    compressed bytes and would put millions of rows in each. This requires counting both sides; pass ``event_count``
    to skip counting the events.
    """
    row_count = (
        events.count() if event_count is None else event_count
    ) + labels.count()
    num_partitions = max(
        ceil(row_count / _ROWS_PER_TASK),
        events.sparkSession.sparkContext.defaultParallelism,
    )
    # Duplicates are rare, so aggregating before the shuffle would only hold a whole file of labels in memory.
    partitioned_labels = labels.where(col(LABEL).isin(0, 1)).repartition(
        num_partitions, "seq"
    )
    deduplicated_labels = partitioned_labels.groupBy("seq").agg(
        F.max(LABEL).cast("int").alias(LABEL)
    )
    return events.repartition(num_partitions, "seq").join(
        deduplicated_labels.hint("merge"), "seq", how
    )


def parse_sidecar_labels(label_lines: DataFrame) -> DataFrame:
    """Return the position and parsed label of each sidecar line."""
    text = trim("line_text")
    return label_lines.select(
        *LINE_KEY,
        when(text.isin("0", "0.0"), 0).when(text.isin("1", "1.0"), 1).alias(LABEL)
    )


def join_labels_by_position(log_lines: DataFrame, label_lines: DataFrame) -> DataFrame:
    """Label line *i* of each log file with line *i* of its sidecar. Unmatched lines are dropped."""
    return log_lines.join(
        parse_sidecar_labels(label_lines).hint("merge"), list(LINE_KEY)
    )
