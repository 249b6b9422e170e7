"""Derive findings for analysts from scored windows: episodes, client risk profiles, near misses and anomalous logs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    lit,
    stack,
    to_date,
    when,
)

from logsieve.functions.basics import total
from logsieve.functions.json_objects import with_score
from logsieve.functions.times import add_seconds, epoch_day, floor_time
from logsieve.model import Detector
from logsieve.operators.bloom import bloom_prefilter
from logsieve.operators.frames import null_safe_join, top_per_group
from logsieve.operators.hot_keys import explode_salts, salt_bitmask, with_salt
from logsieve.operators.ranks import quantile, with_running_totals
from logsieve.operators.records import filter_accepted, parse_logs
from logsieve.operators.scoring import ForwardMode, score_windows
from logsieve.operators.spans import merge_spans_by_day
from logsieve.operators.triage import RECORD_KEY
from logsieve.operators.windows import ACTOR_KEY, SLIDING, WINDOW_KEY, window_features
from logsieve.scratch import materialize


def _midpoint(start_col: str) -> Column:
    """Return the midpoint of a sliding window. Each half, or *pane*, is shared with one adjacent window."""
    return add_seconds(start_col, SLIDING.slide)


def build_episodes(events: DataFrame, model: Detector) -> DataFrame:
    """Merge each client's overlapping or adjacent flagged sliding windows into episodes, across all levels.

    ``event_count`` counts each event once, even if it falls in two of the windows.
    """
    windows = window_features(
        events, SLIDING, early=count_if(col("event_time") < _midpoint("window_start"))
    )
    stacked_panes = stack(
        lit(2),
        *(col("window_start"), col("early"), lit(1)),
        *(_midpoint("window_start"), col("event_count") - col("early"), lit(0)),
    )
    panes = (
        score_windows(windows, model, ForwardMode.ANOMALIES)
        .select(
            *ACTOR_KEY, "score", stacked_panes.alias("first_time", "events", "opens")
        )
        .groupBy(*ACTOR_KEY, "first_time")
        .agg(
            F.max("events").alias("event_count"),
            F.sum("opens").alias("windows"),
            F.max("score").alias("peak_score"),
        )
        .withColumn("last_time", _midpoint("first_time"))
    )
    aggregations = {"windows": F.sum, "peak_score": F.max, "event_count": F.sum}
    episodes = merge_spans_by_day(panes, 0, aggregations, longest=SLIDING.slide)
    return episodes.withColumnsRenamed(
        {"first_time": "episode_start", "last_time": "episode_end"}
    )


def find_anomalous_events(records: DataFrame, model: Detector) -> DataFrame:
    """Return one row for each log topic record that falls in a flagged sliding window.

    Adds the event time, client and level, the ``flagged_windows`` count, the maximum ``score`` of those windows, and
    the payload with that score as ``alert_json``. The topic is parsed once into a narrow table, from which the records
    are selected. Payloads are joined back afterwards, with a Bloom filter dropping most other records before the shuffle.
    Windows are aggregated to panes first, so each record has at most one match in the join.
    """
    events = filter_accepted(parse_logs(records)).select(
        *RECORD_KEY, "event_time", *ACTOR_KEY, "bytes_sent", "message_length"
    )
    salted = with_salt(materialize(events))
    flagged_panes = (
        explode_salts(
            score_windows(
                window_features(salted, SLIDING, salts=salt_bitmask()),
                model,
                ForwardMode.ANOMALIES,
            )
        )
        .withColumn("pane", explode(array("window_start", _midpoint("window_start"))))
        .groupBy("pane", *ACTOR_KEY, "salt")
        .agg(
            count("*").cast("int").alias("flagged_windows"),
            F.max("score").alias("score"),
        )
    )
    events_with_pane = salted.withColumn(
        "pane", floor_time("event_time", SLIDING.slide)
    )
    anomalies = null_safe_join(
        events_with_pane, flagged_panes, ("pane", *ACTOR_KEY, "salt")
    )
    anomalies = materialize(
        anomalies.select(
            *RECORD_KEY, "event_time", *ACTOR_KEY, "flagged_windows", "score"
        )
    )
    with_payloads = bloom_prefilter(records, anomalies, *RECORD_KEY).join(
        anomalies, list(RECORD_KEY)
    )
    return with_payloads.withColumn(
        "alert_json", with_score(col("payload"), col("score"))
    )


def find_near_misses(scored: DataFrame, top_n: int = 20) -> DataFrame:
    """Return the ``top_n`` highest-scoring unflagged windows per day and cluster."""
    unflagged = scored.where(~col("flagged")).select(
        to_date("window_start").alias("window_date"), "cluster", *WINDOW_KEY, "score"
    )
    return top_per_group(
        unflagged, ["window_date", "cluster"], [desc("score"), *WINDOW_KEY], top_n
    )


def build_risk_profiles(scored: DataFrame) -> DataFrame:
    """Summarize how often and on how many days each client was flagged, with its peak and exact median score."""
    age = -epoch_day("window_start")
    score_counts = scored.groupBy(
        "client_ip", "score", "flagged", age.alias("age")
    ).agg(
        count("*").alias("windows"),
        F.min("window_start").alias("first"),
        F.max("window_start").alias("last"),
    )
    # Older days sort last among tied scores, so a client's last row holds the earliest window with its peak score.
    ranked = with_running_totals(
        score_counts, ["client_ip"], ["score", "age"], ["windows"]
    )
    flagged = col("flagged")
    is_peak = col("windows_so_far") == col("windows_total")
    return ranked.groupBy("client_ip").agg(
        F.sum("windows").alias("windows"),
        total("windows", where=flagged).alias("flagged_windows"),
        count_distinct(when(flagged, col("age"))).alias("flagged_days"),
        F.min(when(flagged, col("first"))).alias("first_flagged"),
        F.max(when(flagged, col("last"))).alias("last_flagged"),
        F.max("score").alias("peak_score"),
        F.min(when(is_peak, col("first"))).alias("peak_window"),
        quantile("score", "windows", 50).alias("median_score"),
    )
