"""Measure how much the noise gate reduces log volume and which logs it suppresses."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    isnull,
    lit,
    octet_length,
    struct,
    timestamp_micros,
    try_divide,
    when,
)

from logsieve.functions.basics import total
from logsieve.model import Detector
from logsieve.operators.frames import null_safe_join
from logsieve.operators.hot_keys import explode_salts, salt_bitmask, with_salt
from logsieve.operators.labels import is_attack, is_benign
from logsieve.operators.records import parse_logs
from logsieve.operators.scoring import ForwardMode, flag_windows, score_windows
from logsieve.operators.windows import (
    ACTOR_KEY,
    SLIDING,
    WINDOW_KEY,
    merge_windows,
    pane_features,
    window_features,
)
from logsieve.scratch import materialize


def compute_volume_reduction(records: DataFrame, model: Detector) -> DataFrame:
    """Compare the records and bytes received from a log topic with those forwarded in each ``ForwardMode``."""
    received = records.agg(
        count("*").alias("records_in"), total(octet_length("payload")).alias("bytes_in")
    )
    panes = pane_features(parse_logs(records), SLIDING, payload=F.max("payload"))
    windows = merge_windows(panes, payload_bytes=octet_length(F.max("payload")))
    mode_metrics = [
        struct(
            lit(mode.value).alias("forward_mode"),
            count_if(mode.passes()).alias("alerts_out"),
            total("payload_bytes", where=mode.passes()).alias("bytes_out"),
        )
        for mode in ForwardMode
    ]
    forwarded = (
        flag_windows(windows, model)
        .agg(array(*mode_metrics).alias("modes"))
        .select(inline("modes"))
    )
    volumes = forwarded.withColumn(
        "received", received.select(struct("*")).scalar()
    ).select("*", "received.*")
    return volumes.select(
        "forward_mode",
        "records_in",
        "bytes_in",
        "alerts_out",
        "bytes_out",
        (1 - try_divide("alerts_out", "records_in")).alias("record_reduction"),
        (1 - try_divide("bytes_out", "bytes_in")).alias("byte_reduction"),
    )


def count_gate_outcomes(
    events: DataFrame, model: Detector, keys: Sequence[str]
) -> DataFrame:
    """Count labelled events by ``keys`` and outcome: ``forwarded``, ``suppressed``, ``unscorable`` or ``timeless``.

    Events are pre-aggregated by window and ``keys``, and the windows are merged from those partial aggregates, so raw
    events are never joined to their windows.
    """
    # Assign events without an event time to a placeholder window so that they are counted in the same pass.
    time_cols = {
        "timeless": isnull("event_time"),
        "event_time": coalesce("event_time", timestamp_micros(lit(0))),
    }
    counts = {
        "attack_events": count_if(is_attack()),
        "benign_events": count_if(is_benign()),
    }
    partial_aggs = window_features(
        events.withColumns(time_cols), keys=(*ACTOR_KEY, *keys, "timeless"), **counts
    )
    salted_aggs = materialize(with_salt(partial_aggs, keys))
    windows = merge_windows(salted_aggs.where(~col("timeless")), salts=salt_bitmask())
    predictions = explode_salts(
        score_windows(windows, model).select(*WINDOW_KEY, "salts", "flagged")
    )
    outcome = (
        when(col("timeless"), "timeless")
        .when(col("flagged"), "forwarded")
        .when(~col("flagged"), "suppressed")
        .otherwise("unscorable")
    )
    return (
        null_safe_join(
            salted_aggs, predictions.hint("merge"), (*WINDOW_KEY, "salt"), "left"
        )
        .groupBy(*keys, outcome.alias("fate"))
        .agg(*(F.sum(name).alias(name) for name in ("event_count", *counts)))
    )
