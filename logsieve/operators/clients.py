"""Approximate distinct client counts and heavy hitter detection, without shuffling a row per client."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    inline,
    lit,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
    xxhash64,
)

from logsieve.functions.times import DAY, HOUR, floor_time
from logsieve.operators.frames import create_summary_df

# Sketches keep the 2^14 smallest hashes: exact up to that many clients, with a standard error of 0.8% beyond.
_SKETCH_BITS = 14


def count_distinct_clients(events: DataFrame) -> DataFrame:
    """Return exact event counts and approximate distinct client counts at the ``hour``, ``day`` and ``all`` grains.

    Hourly theta sketches are merged for the coarser grains. Estimates depend only on the set of clients, not on row
    order or duplicates.
    """
    # Hash the IP address first because sketches ignore empty strings.
    sketch = theta_sketch_agg(xxhash64("client_ip"), _SKETCH_BITS)
    hourly_sketches = (
        events.where(col("event_time").isNotNull() & col("client_ip").isNotNull())
        .groupBy(floor_time("event_time", HOUR).alias("hour"))
        .agg(F.count("*").alias("events"), sketch.alias("sketch"))
    )
    starts = {
        "hour": col("hour"),
        "day": floor_time("hour", DAY),
        "all": lit(None).cast("timestamp"),
    }
    grains = [
        struct(lit(grain).alias("grain"), start.alias("period_start"))
        for grain, start in starts.items()
    ]
    return (
        hourly_sketches.select("events", "sketch", inline(array(*grains)))
        .groupBy("grain", "period_start")
        .agg(
            F.sum("events").alias("event_count"),
            theta_sketch_estimate(theta_union_agg("sketch", _SKETCH_BITS)).alias(
                "clients"
            ),
        )
    )


def find_heavy_hitters(events: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Return the clients that account for at least ``min_share`` of the events with a non-null ``client_ip``.

    A frequent-items pass finds at most ``2 / min_share`` candidates, including every heavy hitter. A second scan
    counts events for those candidates, so the reported counts are exact.
    """
    clients = events.select("client_ip").where(col("client_ip").isNotNull())
    candidates = clients.freqItems(["client_ip"], min_share / 2).first()[0]
    candidate_ip = when(col("client_ip").isin(candidates), col("client_ip"))
    counts = dict(clients.groupBy(candidate_ip.alias("suspect")).count().collect())
    total_events = sum(counts.values())
    rows = [
        {"client_ip": client, "estimated_events": count, "total_events": total_events}
        for client, count in counts.items()
        if client is not None and count / total_events >= min_share
    ]
    return create_summary_df(
        events.sparkSession,
        rows,
        "client_ip string, estimated_events bigint, total_events bigint",
    )
