"""Sessionization: merging time spans into sessions such as episodes, attacks and incidents.

A span has the columns ``client_ip``, ``first_time`` and ``last_time``, plus measures that can be re-aggregated.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from logsieve.functions.times import DAY, add_seconds, floor_time

MeasureAggregators = Mapping[str, Callable[[str], Column]]


def merge_spans(
    spans: DataFrame,
    gap: int,
    measures: MeasureAggregators,
    keys: Sequence[str] = ("client_ip",),
) -> DataFrame:
    """Merge each group's spans that are at most ``gap`` seconds apart into sessions of unbounded length.

    ``measures`` maps each column to its aggregate function. Each group is sorted in a single task, so pass spans that
    are pre-aggregated to one per time bucket and cover a limited period.
    """
    time_window = Window.partitionBy(*keys).orderBy("first_time", "last_time")
    cutoff = add_seconds(
        F.max("last_time").over(time_window.rowsBetween(Window.unboundedPreceding, -1)),
        gap,
    )
    return (
        spans.withColumn(
            "_opens",
            when(cutoff.isNull() | (col("first_time") > cutoff), col("first_time")),
        )
        .withColumn("first_time", F.max("_opens").over(time_window))
        .groupBy(*keys, "first_time")
        .agg(
            F.max("last_time").alias("last_time"),
            *(agg_fn(name).alias(name) for name, agg_fn in measures.items())
        )
    )


def merge_spans_by_day(
    spans: DataFrame, gap: int, measures: MeasureAggregators, longest: int
) -> DataFrame:
    """Apply ``merge_spans`` to a history of any length. Input spans must last at most ``longest`` seconds.

    Spans are first merged per client and day. Only sessions close to midnight are then merged across days, so even
    a client that is always active is spread over as many tasks as there are days.
    """
    dated_spans = spans.withColumn("_day", floor_time("first_time", DAY))
    daily_sessions = merge_spans(dated_spans, gap, measures, ("client_ip", "_day"))
    after_start_margin = col("first_time") > add_seconds("_day", longest + gap)
    before_end_margin = col("last_time") < add_seconds("_day", DAY - gap)
    regrouped = daily_sessions.withColumn(
        "_day", when(after_start_margin & before_end_margin, col("_day"))
    )
    return merge_spans(regrouped, gap, measures, ("client_ip", "_day")).drop("_day")
