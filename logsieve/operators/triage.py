"""Reports on published alerts, and reconciliation of alerts against the stored logs."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    desc_nulls_last,
    explode,
    first,
    greatest,
    lit,
    row_number,
    struct,
    to_date,
    when,
)

from logsieve.functions.basics import total
from logsieve.functions.times import HOUR, add_seconds, floor_time, micros_between
from logsieve.operators.alerts import classify_threats
from logsieve.operators.frames import alias_columns, top_per_group
from logsieve.operators.hot_keys import collect_offsets, explode_offsets
from logsieve.operators.ranks import quantile, with_running_totals
from logsieve.operators.records import filter_accepted

RECORD_KEY = ("shard_id", "offset_no")
PUBLICATION_ORDER = ("broker_time", *RECORD_KEY)


def first_records(records: DataFrame, limit: int = 10) -> DataFrame:
    """Return the first ``limit`` records of a topic, unparsed, with a 1-based row number in ``place``."""
    earliest_df = records.orderBy(*PUBLICATION_ORDER).limit(limit)
    return earliest_df.select(
        row_number().over(Window.orderBy(*PUBLICATION_ORDER)).alias("place"), "*"
    )


def top_clients(alerts: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top ``limit`` clients by alert count for each event day, breaking ties by highest peak score."""
    daily_stats = (
        filter_accepted(alerts)
        .where(col("client_ip").isNotNull())
        .groupBy(to_date("event_time").alias("alert_date"), "client_ip")
        .agg(
            count("*").alias("alerts"),
            count_distinct("event_time").alias("distinct_times"),
            F.max("score").alias("peak_score"),
        )
    )
    return top_per_group(
        daily_stats,
        ["alert_date"],
        [desc("alerts"), desc_nulls_last("peak_score"), "client_ip"],
        limit,
    )


def dashboard_rollup(alerts: DataFrame) -> DataFrame:
    """Aggregate alerts, clients and scores by event hour and threat. Subtotal rows have null in either or both keys."""
    score = coalesce("score", lit(0.0))
    # Pre-aggregate per client, because the cube expands each input row into four.
    client_stats = (
        classify_threats(filter_accepted(alerts))
        .groupBy(
            floor_time("event_time", HOUR).alias("hour_start"), "threat", "client_ip"
        )
        .agg(
            count("*").alias("records"),
            F.sum(score).alias("score_total"),
            F.max(score).alias("peak"),
        )
    )
    return client_stats.cube("hour_start", "threat").agg(
        F.sum("records").alias("alerts"),
        count_distinct("client_ip").alias("clients"),
        (F.sum("score_total") / F.sum("records")).alias("mean_score"),
        F.max("peak").alias("peak_score"),
    )


def latency_report(alerts: DataFrame, target_us: int = 500_000) -> DataFrame:
    """Compute exact quantiles of event-to-alert latency per publish date.

    Negative latencies are caused by clock skew. They are counted as ``clock_ahead`` and otherwise excluded.
    """
    latency = col("latency")
    latency_counts = (
        filter_accepted(alerts)
        .withColumn(
            "latency", greatest(micros_between("event_time", "broker_time"), lit(-1))
        )
        .groupBy(to_date("broker_time").alias("publish_date"), "latency")
        .agg(
            count_if(latency >= 0).alias("measured"),
            count_if(latency < 0).alias("clock_ahead"),
        )
    )
    return (
        with_running_totals(latency_counts, ["publish_date"], ["latency"], ["measured"])
        .groupBy("publish_date")
        .agg(
            F.sum("measured").alias("measured"),
            F.sum("clock_ahead").alias("clock_ahead"),
            total("measured", where=latency < target_us).alias("within_target"),
            *(
                quantile("latency", "measured", percentile).alias(f"p{percentile}_us")
                for percentile in (50, 95, 99)
            ),
        )
    )


def find_unmatched_alerts(alerts: DataFrame, events: DataFrame) -> DataFrame:
    """Return the alerts that match no stored event on time, client, level and message.

    The ``reason`` is ``altered`` if an event has the same time and client, else ``no_such_event``.
    """
    # Struct keys make the joins null-safe, and each join reuses the shuffle that deduplicated the logs.
    match_cols = ("event_time", "client_ip", "level", "message")
    join_keys = {"moment": struct(*match_cols[:2]), "content": struct(*match_cols)}
    grouped_alerts = collect_offsets(filter_accepted(alerts), match_cols).withColumns(
        join_keys
    )
    stored_events = filter_accepted(events).withColumns(join_keys)
    content_keys, time_client_keys = (
        stored_events.select(key).distinct().hint("merge")
        for key in ("content", "moment")
    )
    unmatched_df = grouped_alerts.join(content_keys, "content", "left_anti")
    classified_df = unmatched_df.join(
        time_client_keys.withColumn("reason", lit("altered")), "moment", "left"
    )
    return explode_offsets(
        classified_df.drop(*join_keys).fillna({"reason": "no_such_event"})
    )


def summarize_alert_context(
    alerts: DataFrame, events: DataFrame, radius_seconds: int = 30
) -> DataFrame:
    """For each alert, aggregate its client's events within ``radius_seconds`` before and after it.

    This avoids a range join. A context range splits into the suffix of one second, whole seconds, and the prefix of
    another second. The whole seconds in turn split into the suffix of one time bucket, as long as the range, and the
    prefix of the next. Each alert emits a probe row for each of these four parts, which is populated by running
    aggregates over the client's second or bucket.
    """
    has_client = col("client_ip").isNotNull()
    agg_fns = {"context_events": F.sum, "error_events": F.sum, "context_bytes": F.sum}
    agg_fns |= {"first_time": F.min, "last_time": F.max}
    agg_exprs = alias_columns({name: agg_fn(name) for name, agg_fn in agg_fns.items()})
    per_timestamp_df = (
        filter_accepted(events)
        .where(has_client)
        .groupBy("client_ip", col("event_time").alias("time"))
        .agg(
            count("*").alias("context_events"),
            count_if(col("level") == "ERROR").alias("error_events"),
            F.sum(col("bytes_sent").cast("decimal(28, 0)")).alias("context_bytes"),
        )
        .withColumns({"first_time": col("time"), "last_time": col("time")})
    )
    per_second_df = per_timestamp_df.groupBy(
        "client_ip", floor_time("time", 1).alias("time")
    ).agg(*agg_exprs)
    totals = per_timestamp_df.withColumn("coarse", lit(False)).unionByName(
        per_second_df.withColumn("coarse", lit(True))
    )

    is_coarse, side = col("coarse"), col("side")
    grouped_alerts = collect_offsets(
        filter_accepted(alerts).where(has_client), ["client_ip", "event_time"]
    )
    boundary = when(side < 0, add_seconds("event_time", -radius_seconds)).otherwise(
        add_seconds("event_time", radius_seconds)
    )
    probes = (
        grouped_alerts.withColumn("side", explode(lit([-1, 1])))
        .withColumn("coarse", explode(lit([False, True])))
        .withColumn(
            "time", when(is_coarse, floor_time(boundary, 1)).otherwise(boundary)
        )
    )

    # Fine probes include events at their timestamp, so both bounds are inclusive. Coarse probes exclude their second.
    tiebreaker = when(is_coarse, -side).otherwise(side)
    bucket_window = Window.partitionBy("client_ip", "coarse", "slot").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    asc_window = bucket_window.orderBy("time", "tie")
    desc_window = bucket_window.orderBy(desc("time"), desc("tie"))
    running_aggs = {
        name: when(side > 0, agg_fn(name).over(asc_window)).otherwise(
            agg_fn(name).over(desc_window)
        )
        for name, agg_fn in agg_fns.items()
    }
    contexts = (
        totals.withColumn("side", lit(0))
        .unionByName(probes, allowMissingColumns=True)
        .withColumn(
            "slot",
            when(is_coarse, floor_time("time", 2 * radius_seconds)).otherwise(
                floor_time("time", 1)
            ),
        )
        .withColumn("tie", tiebreaker)
        .withColumns(running_aggs)
        .where(side != 0)
        .groupBy(*grouped_alerts.drop("offsets").columns)
        .agg(first("offsets").alias("offsets"), *agg_exprs)
    )
    return explode_offsets(contexts).withColumns(
        {
            "context_events": coalesce("context_events", lit(0)),
            "error_events": coalesce("error_events", lit(0)),
            "context_bytes": coalesce("context_bytes", lit(0)).try_cast("bigint"),
        }
    )
