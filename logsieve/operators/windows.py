"""Behaviour windows: events aggregated per client and log level over a few seconds.

Every measure is a count, sum or maximum. This allows partial aggregation before the shuffle, even for a very active
client, and lets windows be merged with later events or rolled up into longer windows without the raw logs.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from math import gcd, lcm

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    inline,
    lit,
    max_by,
    struct,
    try_divide,
)

from logsieve.errors import InvalidOptionError
from logsieve.functions.times import add_seconds, floor_time
from logsieve.operators.frames import alias_columns
from logsieve.operators.labels import LABEL
from logsieve.operators.records import filter_accepted

ACTOR_KEY = ("client_ip", "level")
WINDOW_KEY = ("window_start", *ACTOR_KEY)


@dataclass(frozen=True)
class Windowing:
    """Windows of ``length`` seconds that start every ``slide`` seconds, aligned to the Unix epoch."""

    length: int
    slide: int

    def __post_init__(self) -> None:
        if self.slide < 1 or self.length < self.slide or self.length % self.slide:
            raise InvalidOptionError(
                "A window must last a whole number of slides, and a slide at least a second"
            )


# The detector's windows, for training and for live scoring.
TUMBLING = Windowing(length=10, slide=10)
SLIDING = Windowing(length=10, slide=5)


def assign_windows(events: DataFrame, windowing: Windowing) -> DataFrame:
    """Return one row per accepted event and window containing it, with that window's ``window_start``."""
    latest_start = floor_time("event_time", windowing.slide)
    starts = [
        add_seconds(latest_start, -offset)
        for offset in range(0, windowing.length, windowing.slide)
    ]
    return filter_accepted(events).withColumn(
        "window_start", explode(array(*starts)) if len(starts) > 1 else latest_start
    )


def aggregate_windows(
    windowed_events: DataFrame, keys: Sequence[str] = ACTOR_KEY, **extra_aggs: Column
) -> DataFrame:
    """Aggregate the batch or streaming output of ``assign_windows`` by window and ``keys``. Null keys form groups.

    ``event_count`` counts all events and ``log_count`` those with a message. ``avg_bytes`` and ``max_length`` are null
    if all their inputs are null. ``extra_aggs`` adds further named aggregates.
    """
    aggregated_df = windowed_events.groupBy("window_start", *keys).agg(
        count("*").alias("event_count"),
        count("message_length").alias("log_count"),
        F.sum(col("bytes_sent").cast("double")).alias("bytes_total"),
        count("bytes_sent").alias("bytes_count"),
        F.max("message_length").alias("max_length"),
        *alias_columns(extra_aggs),
    )
    return _with_avg_bytes(aggregated_df)


def window_features(
    events: DataFrame,
    windowing: Windowing = TUMBLING,
    keys: Sequence[str] = ACTOR_KEY,
    **extra_aggs: Column
) -> DataFrame:
    """Compute window features from the accepted events. ``window_start`` is inclusive and ``window_end`` exclusive."""
    windows = aggregate_windows(assign_windows(events, windowing), keys, **extra_aggs)
    return windows.withColumn(
        "window_end", add_seconds("window_start", windowing.length)
    )


def pane_features(
    events: DataFrame, windowing: Windowing, **extra_aggs: Column
) -> DataFrame:
    """Pre-aggregate events into panes and return one row per pane and window, as input for ``merge_windows``.

    A pane covers one slide interval starting at its ``event_time``. Spark uses sort-based aggregation for strings, so
    panes let a task sort its events once instead of once per window.
    """
    panes = aggregate_windows(
        assign_windows(events, Windowing(windowing.slide, windowing.slide)),
        **extra_aggs,
    )
    return assign_windows(
        panes.withColumnRenamed("window_start", "event_time"), windowing
    )


def merge_windows(
    windows: DataFrame, keys: Sequence[str] = WINDOW_KEY, **extra_aggs: Column
) -> DataFrame:
    """Merge windows with the same ``keys``, giving the features of their combined events."""
    sum_exprs = [
        F.sum(name).alias(name)
        for name in ("event_count", "log_count", "bytes_total", "bytes_count")
    ]
    return _with_avg_bytes(
        windows.groupBy(*keys).agg(
            *sum_exprs,
            F.max("max_length").alias("max_length"),
            *alias_columns(extra_aggs),
        )
    )


def _with_avg_bytes(df: DataFrame) -> DataFrame:
    return df.withColumn("avg_bytes", try_divide("bytes_total", "bytes_count"))


def labelled_windows(events: DataFrame, windowing: Windowing = TUMBLING) -> DataFrame:
    """Compute window features from labelled events. A window is labelled as an attack if any of its events is."""
    return window_features(events, windowing, **{LABEL: F.max(LABEL)})


def build_multi_length_windows(
    events: DataFrame, lengths: Sequence[int] = (10, 60, 600, 3600)
) -> DataFrame:
    """Build tumbling windows for several ``length_seconds`` in a single pass over the events.

    Every length is rolled up from the same base windows. These are repartitioned to co-locate rows that may merge
    before being exploded by length, which keeps the second shuffle as small as the first.
    """
    base_length = gcd(*lengths)
    base_windows = (
        window_features(events, Windowing(base_length, base_length))
        .withColumn("period", floor_time("window_start", lcm(*lengths)))
        .repartition("period", *ACTOR_KEY)
    )
    parent_windows = [
        struct(
            lit(length).alias("length_seconds"),
            floor_time("window_start", length).alias("start"),
        )
        for length in lengths
    ]
    exploded_df = base_windows.select("*", inline(array(*parent_windows))).withColumn(
        "window_start", col("start")
    )
    return merge_windows(exploded_df, ("period", "length_seconds", *WINDOW_KEY)).drop(
        "period"
    )


def lexical_representative() -> dict[str, Column]:
    """Return aggregates for the lexicographic max of timestamp text and of payload, possibly from different events."""
    return {"record_key": F.max("ts_text"), "source_payload": F.max("payload")}


def latest_representative() -> dict[str, Column]:
    """Return aggregates for the timestamp text and payload of a window's latest event, breaking ties by max payload."""
    latest = F.max(struct("event_time", "payload", "ts_text"))
    return {"record_key": latest["ts_text"], "source_payload": latest["payload"]}


def compare_representatives(
    events: DataFrame, windowing: Windowing = SLIDING
) -> DataFrame:
    """Return the raw logs that the lexical and latest-event rules select for each window, and whether they match."""
    lexical = lexical_representative()
    latest = latest_representative()
    pane_aggs = {
        "lexical_key": lexical["record_key"],
        "lexical_payload": lexical["source_payload"],
        "latest_key": latest["record_key"],
        "latest_payload": latest["source_payload"],
    }
    lexical_aggs = {name: F.max(name) for name in ("lexical_key", "lexical_payload")}
    latest_aggs = {
        name: max_by(name, "event_time") for name in ("latest_key", "latest_payload")
    }
    windows = merge_windows(
        pane_features(events, windowing, **pane_aggs), **lexical_aggs, **latest_aggs
    )
    payloads_match = col("lexical_payload") == col("latest_payload")
    return windows.select(*WINDOW_KEY, *pane_aggs, payloads_match.alias("same_payload"))
