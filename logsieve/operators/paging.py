"""Throttle alerts to decide which ones page the on-call analyst.

Each page depends on the previous one, but a single task must not scan all alerts of a high-volume client. Alerts are
therefore bucketed by time modulo the cooldown, with one bucket (``lane``) per second. The next page is either in the
same bucket one cooldown period later, or is the first alert of some second, so each bucket can find its candidate
pages independently. Regardless of alert volume, at most one candidate remains per second and earlier cooldown period,
and only those candidates are scanned per client.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    desc,
    first,
    greatest,
    isnull,
    lag,
    lead,
    least,
    lit,
    pmod,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from logsieve.errors import InvalidOptionError
from logsieve.functions.times import MICROS_PER_SECOND
from logsieve.workers import map_partitions

# A *run* represents consecutive alerts by the first one, with its broker ``time`` in microseconds. ``alerts`` counts
# the alerts from that one up to the next run.
_RUN_COLUMNS = ("client_ip", "time", "shard_id", "offset_no", "alerts", "page_no")
DECISION_SCHEMA = (
    "client_ip string, time bigint, shard_id bigint, offset_no bigint, alerts bigint, page_no bigint, "
    "muted_before bigint, is_new boolean, is_latest boolean"
)


def decide_pages(
    alerts: DataFrame, previous_decisions: DataFrame, wait_seconds: int
) -> DataFrame:
    """Page on a client's first alert, then on its first alert at least ``wait_seconds`` after the previous page.

    The result follows ``DECISION_SCHEMA``. Pass it to ``get_new_pages``, and as ``previous_decisions`` with the next
    batch of alerts.
    """
    if wait_seconds < 1:
        raise InvalidOptionError("The wait between pages must be at least a second")
    wait_us = wait_seconds * MICROS_PER_SECOND
    second = col("time") - pmod("time", lit(MICROS_PER_SECOND))
    runs = (
        alerts.groupBy("client_ip", unix_micros("broker_time").alias("time"))
        .agg(
            F.min(struct("shard_id", "offset_no")).alias("first"),
            count("*").alias("alerts"),
        )
        .selectExpr("client_ip", "time", "first.*", "alerts", "0L AS page_no")
        .union(previous_decisions.where("is_latest").select(*_RUN_COLUMNS))
        .withColumn("lane", pmod(second, lit(wait_us)))
    )
    candidates = _throttle_runs(runs, ["client_ip", "lane"], second, wait_us)
    client_window = Window.partitionBy("client_ip").orderBy(*_paging_sort_order())
    return _throttle_runs(
        candidates, ["client_ip"], col("client_ip"), wait_us
    ).withColumns(
        {
            "page_no": F.sum(greatest("page_no", lit(1))).over(client_window),
            "muted_before": lag("alerts", default=1).over(client_window) - 1,
            "is_new": col("page_no") == 0,
            "is_latest": isnull(lead("time").over(client_window)),
        }
    )


def get_new_pages(decisions: DataFrame) -> DataFrame:
    """Return new pages with the client's ``page_no`` and the alerts muted since its last page (``muted_before``)."""
    broker_time = timestamp_micros("time").alias("broker_time")
    return decisions.where("is_new").select(
        "shard_id", "offset_no", "client_ip", broker_time, "page_no", "muted_before"
    )


def _paging_sort_order() -> list[Column]:
    """Sort the previous page first, so it mutes alerts received after it even if their broker time is older."""
    return [desc("page_no"), asc("time")]


def _throttle_runs(
    runs: DataFrame, keys: Sequence[str], segment: Column, wait_us: int
) -> DataFrame:
    """Keep the runs that would page if the first run of some ``segment`` did.

    Every other run is merged into the preceding retained run.
    """
    window_spec = Window.partitionBy(*keys).orderBy(*_paging_sort_order())
    first_time = first("time").over(window_spec)
    prev_time = lag("time").over(window_spec)
    # A gap of ``wait_us`` expires every cooldown, so one such gap also isolates the groups within a partition.
    gap = when(
        prev_time.isNotNull(),
        greatest("time", first_time) - greatest(prev_time, first_time),
    )
    is_segment_start = prev_time.isNull() | ~lag(segment).over(window_spec).eqNullSafe(
        segment
    )
    marked = runs.withColumns(
        {"pause": least(gap, lit(wait_us)), "opens_stretch": is_segment_start}
    )
    ordered = marked.sortWithinPartitions(*keys, *_paging_sort_order())
    return map_partitions(
        ordered, partial(_throttle_batches, wait_us=wait_us), marked.schema.toDDL()
    ).select(*_RUN_COLUMNS)


def _throttle_batches(
    batches: Iterator[pa.RecordBatch], wait_us: int
) -> Iterator[pa.RecordBatch]:
    remaining_waits = np.empty(0, np.int64)
    pending = []
    for batch in batches:
        elapsed_us = np.cumsum(batch["pause"].to_numpy())
        known_pages = np.append(
            np.flatnonzero(batch["opens_stretch"]),
            elapsed_us.searchsorted(remaining_waits),
        )
        pages = _find_page_positions(elapsed_us, known_pages, wait_us)
        remaining_waits = (
            np.append(remaining_waits, elapsed_us[pages] + wait_us) - elapsed_us[-1]
        )
        remaining_waits = remaining_waits[remaining_waits > 0]

        runs = pa.concat_batches([*pending, batch])
        starts = np.append(0, pages + 1) if pending else pages
        totals = pa.array(np.add.reduceat(runs["alerts"].to_numpy(), starts))
        merged_runs = runs.take(starts).set_column(
            runs.schema.get_field_index("alerts"), runs.field("alerts"), totals
        )
        yield merged_runs[:-1]
        pending = [merged_runs[-1:]]
    yield from pending


def _find_page_positions(
    elapsed_us: np.ndarray, known_pages: np.ndarray, wait_us: int
) -> np.ndarray:
    """Return the indices of all pages reachable from ``known_pages``, using pointer doubling."""
    jumps = np.append(elapsed_us.searchsorted(elapsed_us + wait_us), len(elapsed_us))
    is_page = np.zeros(len(jumps), bool)
    is_page[known_pages] = True
    while jumps[0] < len(elapsed_us):
        is_page[jumps[is_page]] = True
        jumps = jumps[jumps]
    return np.flatnonzero(is_page[:-1])
