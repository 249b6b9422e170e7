"""Ingestion jobs: load log files, deduplicate resent logs, and capture events dropped by the live windows."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit, pmod, sha2, unhex

from logsieve.filesystem import FileSystem
from logsieve.functions.times import HOUR, add_seconds, time_slot
from logsieve.operators.frames import select_unique_columns, top_per_group
from logsieve.operators.lateness import WatermarkPolicy
from logsieve.operators.records import filter_accepted, parse_logs, filter_rejected
from logsieve.operators.triage import PUBLICATION_ORDER
from logsieve.operators.windows import SLIDING, Windowing
from logsieve.scratch import cached
from logsieve.sources.stores import LogStore
from logsieve.sources.tables import AppendTable, Batch, empty_table
from logsieve.streaming.runtime import (
    SnapshotStateTable,
    RunningJob,
    StreamOptions,
    start_query,
)


def ingest_lines(
    lines: DataFrame, store: LogStore, options: StreamOptions, column: str = "line_text"
) -> RunningJob:
    """Parse a stream of log lines and write each to the store exactly once."""
    parsed = parse_logs(lines, column)
    store.declare(parsed)
    return RunningJob(start_query(parsed, "ingest", store.append, options))


def merge_loads(
    records: DataFrame,
    merge_fn: Callable[[DataFrame, str], None],
    options: StreamOptions,
) -> RunningJob:
    """Pass each batch of topic records to ``merge_fn`` (a table's ``add``) with a load ID that is stable on retry."""
    return RunningJob(
        start_query(
            records, "merge", lambda df, batch: merge_fn(df, str(batch)), options
        )
    )


class _SeenPayloads:
    """Append-only store of the ``digest`` of every emitted payload. Duplicates written by retries are harmless.

    Digests are partitioned by the ``slot`` of their event hour. Files are sorted by ``bucket`` so that a small batch
    can skip most Parquet pages.
    """

    _BUCKETS = 2**12

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._path = path
        self._files = FileSystem(spark, path)

    def identity(self) -> dict[str, Column]:
        return {
            "digest": unhex(sha2("payload", 256)),
            "slot": time_slot("event_time", HOUR),
            "bucket": pmod(F.hash("payload"), lit(self._BUCKETS)),
        }

    def before(self, batch: Batch, events: DataFrame) -> DataFrame:
        """Return the digests written by earlier batches for the slots and buckets in ``events``."""
        existing = set(self._files.names(self._path))
        slots, buckets = (
            events.agg(collect_set("slot"), collect_set("bucket")).first()
            if existing
            else ([], [])
        )
        partition_paths = [
            f"{self._path}/{name}"
            for name in existing & {f"slot={slot}" for slot in slots}
        ]
        if not partition_paths:
            return empty_table(self._spark, "digest binary")
        stored = self._spark.read.schema(
            "digest binary, bucket int, batch bigint"
        ).parquet(*partition_paths)
        return stored.where(
            f"batch < {batch.number} AND bucket IN ({', '.join(map(str, buckets))})"
        ).select("digest")

    def add(self, new_events: DataFrame, batch: Batch) -> None:
        digests = new_events.select(
            *self.identity(), lit(batch.number).cast("bigint").alias("batch")
        )
        sorted_digests = digests.hint("rebalance", "slot").sortWithinPartitions(
            "slot", "bucket"
        )
        sorted_digests.write.mode("append").partitionBy("slot").parquet(self._path)


def deduplicate_payloads(
    records: DataFrame,
    output_table: AppendTable,
    quarantine: AppendTable,
    options: StreamOptions,
) -> RunningJob:
    """Keep only the first occurrence of each accepted payload, no matter how late its duplicates arrive.

    Spark's built-in streaming deduplication keeps an arbitrary row within a batch, and holds every key in the state
    store indefinitely unless keys can expire. This job instead stores payload digests in a table partitioned by event
    hour. Duplicates share an event time, so a batch reads only the partitions for its own event hours.
    """
    seen = _SeenPayloads(records.sparkSession, f"{options.checkpoint}/seen")
    dedup_columns = seen.identity()

    def deduplicate_batch(parsed: DataFrame, batch: Batch) -> None:
        with cached(parsed):
            quarantine.append(filter_rejected(parsed).drop(*dedup_columns), batch)
            events = filter_accepted(parsed)
            seen_digests = seen.before(batch, events)
            first_occurrences = top_per_group(events, ["digest"], PUBLICATION_ORDER, 1)
            with cached(
                first_occurrences.join(seen_digests, "digest", "left_anti")
            ) as new_events:
                output_table.append(
                    select_unique_columns(new_events, *records.columns, "event_time"),
                    batch,
                )
                seen.add(new_events, batch)

    parsed_records = select_unique_columns(
        parse_logs(records), *records.columns, "event_time", "reject_reason"
    )
    return RunningJob(
        start_query(
            parsed_records.withColumns(dedup_columns),
            "resent",
            deduplicate_batch,
            options,
        )
    )


def write_dropped_events(
    records: DataFrame,
    side_output: AppendTable,
    options: StreamOptions,
    policy: WatermarkPolicy = WatermarkPolicy(),
    windowing: Windowing = SLIDING,
) -> RunningJob:
    """Write records dropped from live windows, with the ``reason`` and the watermark (``cutoff``) at the time.

    Spark only reports a count of rows dropped by its watermark, so this job tracks the same watermark across batches.
    """
    watermark_state = SnapshotStateTable(
        records.sparkSession, options, "cutoff", "cutoff timestamp"
    )

    def process_batch(events: DataFrame, batch: Batch) -> None:
        watermark = watermark_state.before(batch)
        with cached(events):
            annotated = events.withColumn("cutoff", watermark.scalar())
            annotated = annotated.withColumn(
                "reason", policy.loss(col("cutoff"), windowing)
            )
            side_output.append(annotated.where(col("reason").isNotNull()), batch)
            candidates = events.where(~policy.is_ahead()).select(
                add_seconds("event_time", -policy.allowance)
            )
            watermark_state.save(
                watermark.union(candidates).agg(F.max("cutoff").alias("cutoff")), batch
            )

    valid_events = select_unique_columns(
        filter_accepted(parse_logs(records)), *records.columns, "event_time"
    )
    return RunningJob(start_query(valid_events, "lost", process_batch, options))
