"""Build alerts from scored windows and prepare received alerts for analysis and storage."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    format_string,
    lit,
    row_number,
    struct,
    to_date,
    when,
)

from logsieve.functions.json_objects import with_score, drop_json_fields
from logsieve.functions.text import (
    contains_any,
    pad_left,
    pad_right,
    short_logger,
    single_line,
    two_decimals,
)
from logsieve.functions.times import daily_bucket
from logsieve.model import NUMERIC_FEATURES, Detector
from logsieve.operators.bloom import bloom_prefilter
from logsieve.operators.frames import null_safe_join
from logsieve.operators.hot_keys import explode_salts, salt_bitmask, with_salt
from logsieve.operators.records import LOG_FIELDS, filter_accepted, log_line
from logsieve.operators.scoring import ForwardMode, score_windows
from logsieve.operators.windows import ACTOR_KEY, SLIDING, WINDOW_KEY, window_features
from logsieve.scratch import materialize

UNKNOWN = "UNKNOWN"

# Internal model fields that some detectors leave in their alert payloads.
MODEL_FIELDS = (
    "features",
    "raw_features",
    "level_idx",
    "logger_idx",
    "cluster_prediction",
)

# A Bloom filter of 1M 64-bit words is cheap to broadcast and still rejects most non-matching events at 10M alerts.
_FILTER_ADDRESS_BITS = 20


@dataclass(frozen=True)
class ThreatRule:
    """Labels an event with ``threat`` when the predicate returned by ``applies`` is true."""

    threat: str
    applies: Callable[[], Column]


# Keyword and size heuristics for labelling threats. They help explain an alert but are not evidence of an attack.
THREAT_RULES = (
    ThreatRule(
        "brute_force",
        lambda: contains_any(col("message"), ["status 401", "Login attempt"]),
    ),
    ThreatRule(
        "sql_injection",
        lambda: contains_any(col("message"), ["SQL", "UNION", "SELECT"]),
    ),
    ThreatRule("data_exfiltration", lambda: col("bytes_sent") > 1_000_000),
    ThreatRule(
        "reconnaissance",
        lambda: contains_any(col("message"), ["denied", "blocked"], ignore_case=True),
    ),
)
DEFAULT_THREAT = "anomalous_pattern"


def to_alerts(
    windows: DataFrame, model: Detector, forward_mode: ForwardMode
) -> DataFrame:
    """Build alerts for the windows selected by ``forward_mode``. Each input window must have a representative log.

    ``payload`` is the representative log with the window's score added. The other columns identify the window and
    record how it was scored, since a window may be published more than once.
    """
    return score_windows(windows, model, forward_mode).select(
        "record_key",
        with_score(col("source_payload"), col("score")).alias("payload"),
        *WINDOW_KEY,
        *NUMERIC_FEATURES,
        lit(model.name).alias("model_name"),
        "vector",
        "cluster",
        "centre",
        "score",
        "flagged",
        "source_payload",
    )


def add_version_numbers(alerts: DataFrame) -> DataFrame:
    """Add a 1-based ``version`` and the per-window ``versions`` count to the alerts published by a single job.

    A job publishes a window at most once per batch, and only while it is open, so these groups are small.
    """
    by_offset = Window.partitionBy(*WINDOW_KEY).orderBy("offset_no")
    full_frame = by_offset.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return alerts.withColumns(
        {
            "version": row_number().over(by_offset),
            "versions": count("*").over(full_frame),
        }
    )


def get_latest_versions(alerts: DataFrame) -> DataFrame:
    """Return the latest alert a job published for each window, with the window's ``versions`` count."""
    return (
        add_version_numbers(alerts)
        .where(col("version") == col("versions"))
        .drop("version")
    )


def build_historical_alerts(events: DataFrame, model: Detector) -> DataFrame:
    """Build a storage-ready alert for each flagged sliding window of stored events.

    A window is represented by its latest event, with ties broken by the highest ``seq``. Aggregating string columns
    would force each task to sort its entire input, replicated per window. Instead, windows are scored using numeric
    aggregates only, and flagged windows are joined back to the events at their latest timestamp. A Bloom filter keeps
    most other events out of the shuffle.
    """
    detail_cols = [name for name in LOG_FIELDS if name not in ACTOR_KEY]
    salted = with_salt(filter_accepted(events), ["seq"])
    windows = window_features(
        salted, SLIDING, event_time=F.max("event_time"), salts=salt_bitmask()
    )
    group_cols = (*WINDOW_KEY, "score", "event_time")
    join_keys = (*ACTOR_KEY, "event_time", "salt")
    flagged = materialize(
        score_windows(windows, model, ForwardMode.ANOMALIES).select(
            *group_cols, "salts"
        )
    )
    logs = salted.select(*join_keys, "seq", *detail_cols)
    candidates = bloom_prefilter(
        logs, flagged, *ACTOR_KEY, "event_time", largest=_FILTER_ADDRESS_BITS
    )
    alerts = (
        null_safe_join(candidates, explode_salts(flagged).hint("merge"), join_keys)
        .groupBy(*group_cols)
        .agg(F.max(struct("seq", *detail_cols)).alias("latest"))
        .select(*group_cols, "latest.*")
    )
    return _add_bucket_columns(
        alerts.withColumn("alert_json", with_score(log_line(), col("score"))),
        col("event_time"),
    )


def prepare_for_storage(
    alerts: DataFrame, drop_fields: Sequence[str] = MODEL_FIELDS
) -> DataFrame:
    """Add ``alert_json`` (the payload without ``drop_fields``), ``alert_date`` and ``bucket_name`` to parsed alerts.

    The date comes from the event time, falling back to the publish time if the event time is null.
    """
    stripped = alerts.withColumn(
        "alert_json", drop_json_fields(col("payload"), drop_fields)
    )
    return _add_bucket_columns(stripped, coalesce("event_time", "broker_time"))


def _add_bucket_columns(alerts: DataFrame, timestamp: Column) -> DataFrame:
    return alerts.withColumn("alert_date", to_date(timestamp)).withColumn(
        "bucket_name", daily_bucket("alert_date")
    )


def summarise_alerts(alerts: DataFrame, *keys: str) -> DataFrame:
    """Compute the count, peak score and last publish time of stored alerts by ``alert_date``, client and ``keys``."""
    published_at = (
        col("broker_time")
        if "broker_time" in alerts.columns
        else lit(None).cast("timestamp")
    )
    return alerts.groupBy("alert_date", "client_ip", *keys).agg(
        count("*").alias("alerts"),
        F.max("score").alias("peak_score"),
        F.max(published_at).alias("last_published"),
    )


def fill_defaults(alerts: DataFrame, missing_message: str = UNKNOWN) -> DataFrame:
    """Fill null fields in parsed alerts with defaults. Empty strings and null timestamps are left unchanged."""
    defaults = {
        "level": UNKNOWN,
        "logger": UNKNOWN,
        "client_ip": UNKNOWN,
        "message": missing_message,
    }
    defaults |= {"bytes_sent": 0, "score": 0.0}
    return alerts.fillna(
        {name: value for name, value in defaults.items() if name in alerts.columns}
    )


def classify_threats(
    events: DataFrame, rules: Sequence[ThreatRule] = THREAT_RULES
) -> DataFrame:
    """Add ``threat`` from the first matching rule. A null field only affects the rules that reference it."""
    matches = [when(rule.applies(), rule.threat) for rule in rules]
    return events.withColumn("threat", coalesce(*matches, lit(DEFAULT_THREAT)))


def explain_alerts(
    alerts: DataFrame, rules: Sequence[ThreatRule] = THREAT_RULES
) -> DataFrame:
    """Fill nulls in parsed alerts and add ``threat``, ``short_logger`` and a column-aligned ``summary``."""
    summary = concat_ws(
        " | ",
        "threat",
        two_decimals(col("score")),
        pad_right(col("client_ip"), 15),
        pad_left(col("bytes_sent").cast("string"), 8),
        "short_logger",
        "message",
    )
    classified = classify_threats(fill_defaults(alerts), rules)
    return classified.withColumn(
        "short_logger", short_logger(col("logger"))
    ).withColumn("summary", summary)


def format_notices(alerts: DataFrame) -> DataFrame:
    """Fill nulls in parsed alerts and add a one-line ``notice`` with the time, level, client, logger and message."""
    timestamp = coalesce("ts_text", lit("no time"))
    notice = format_string(
        "[%s] %s alert for %s from %s: %s",
        timestamp,
        "level",
        "client_ip",
        "logger",
        "message",
    )
    return fill_defaults(alerts, missing_message="").withColumn(
        "notice", single_line(notice)
    )
