"""Utilities to start and monitor streaming queries and to persist state across micro-batches."""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, lit
from pyspark.sql.streaming import StreamingQuery

from logsieve.filesystem import FileSystem
from logsieve.operators.frames import top_per_group
from logsieve.session import configure, overridden
from logsieve.sources.tables import Batch, empty_table

log = logging.getLogger(__name__)

BatchHandler = Callable[[DataFrame, Batch], None]

_POLL_SECONDS = 5

_ROCKSDB_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Renames are atomic on a local or mounted disk. Without Hadoop's native library, Spark's default checkpoint file
# manager would spawn several subprocesses for each rename there.
_LOCAL_CHECKPOINT_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}


@dataclass(frozen=True)
class StreamOptions:
    """Checkpoint, trigger and state store options for a streaming job.

    ``checkpoint`` is a shared directory for the job's progress and state; reusing it resumes the job. With ``once``,
    the job processes all available data and stops. Otherwise it keeps running, triggering a batch every ``interval``
    or, by default, as soon as records arrive. ``state_partitions`` defaults to the session's shuffle partitions, and
    ``rocksdb`` stores open windows off-heap. Neither can be changed after the first start.
    """

    checkpoint: str
    once: bool = False
    interval: str | None = None
    state_partitions: int | None = None
    rocksdb: bool = False


def start_query(
    df: DataFrame,
    name: str,
    handler: BatchHandler,
    options: StreamOptions,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``handler`` on each micro-batch. A retry after a crash receives the same ``Batch``."""
    spark = configure(df.sparkSession)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        handler(batch_df, Batch(f"{name}-{query_id}", batch_id))

    writer = df.writeStream.outputMode(output_mode).option(
        "checkpointLocation", f"{options.checkpoint}/{name}"
    )
    if options.once:
        writer = writer.trigger(availableNow=True)
    elif options.interval:
        writer = writer.trigger(processingTime=options.interval)
    with overridden(spark, _settings(spark, options)):
        return writer.foreachBatch(process_batch).start()


def has_new_records(spark: SparkSession) -> bool:
    """Return whether the current batch has input records, rather than running only because the watermark advanced.

    Call it from a ``BatchHandler``, with the session that started the query.
    """
    query = spark.streams.get(
        spark.sparkContext.getLocalProperty("sql.streaming.queryId")
    )
    return query.status["isDataAvailable"]


def _settings(spark: SparkSession, options: StreamOptions) -> dict[str, str]:
    # With one stateful operator, late events can be filtered by the current watermark instead of the previous batch's.
    settings = {"spark.sql.streaming.statefulOperator.allowMultiple": "false"}
    if options.state_partitions:
        settings["spark.sql.shuffle.partitions"] = str(options.state_partitions)
    if options.rocksdb:
        settings |= _ROCKSDB_SETTINGS
    if FileSystem(spark, options.checkpoint).is_local:
        settings |= _LOCAL_CHECKPOINT_SETTINGS
    return settings


@dataclass
class RunReport:
    """Metrics for one job run: the number of input records and of late updates dropped for closed windows."""

    records: int = 0
    late_updates: int = 0


class RunningJob:
    """A handle to a job's streaming ``query``. When used as a context manager, it stops the job on exit."""

    def __init__(self, query: StreamingQuery) -> None:
        self.query = query
        self.report = RunReport()
        self._reported_batch = -1

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        self.stop()

    def wait(self) -> RunReport:
        """Block until the job finishes or is stopped. If it fails, raise its error."""
        with self:
            while not self.query.awaitTermination(_POLL_SECONDS):
                self._tally()
        return self._tally()

    def catch_up(self) -> RunReport:
        """Block until a long-running job has processed all currently available records."""
        self.query.processAllAvailable()
        return self._tally()

    def stop(self) -> None:
        self.query.stop()

    def _tally(self) -> RunReport:
        for progress in self.query.recentProgress:
            if progress.batchId > self._reported_batch and progress.numInputRows:
                self._reported_batch = progress.batchId
                num_dropped = sum(
                    operator.numRowsDroppedByWatermark
                    for operator in progress.stateOperators
                )
                self.report.records += progress.numInputRows
                self.report.late_updates += num_dropped
                if num_dropped:
                    log.warning(
                        "Batch %d dropped late events for %d closed windows",
                        progress.batchId,
                        num_dropped,
                    )
        return self.report


class SnapshotStateTable:
    """State persisted across micro-batches as full table snapshots in the job's checkpoint directory.

    Each batch reads the latest snapshot from an earlier batch, so a retry sees the same state as the first attempt.
    """

    def __init__(
        self, spark: SparkSession, options: StreamOptions, name: str, schema: str
    ) -> None:
        self._spark = spark
        self._path = f"{options.checkpoint}/{name}"
        self._schema = schema
        self._files = FileSystem(spark, self._path)

    def before(self, batch: Batch) -> DataFrame:
        """Return the latest snapshot saved before ``batch``. Batches with no work may not have saved one."""
        for previous_batch in (
            Batch(batch.writer, batch_id) for batch_id in reversed(range(batch.number))
        ):
            if self._files.exists(f"{self._path}/{previous_batch}"):
                return self._read(previous_batch)
        return empty_table(self._spark, self._schema)

    def save(self, state: DataFrame, batch: Batch) -> DataFrame:
        """Save and return the state after ``batch``. This run's snapshots are deleted once no retry can need them."""
        snapshot_path = f"{self._path}/{batch}"
        self._files.make_rotating_folder(snapshot_path, keep=2)
        state.write.mode("overwrite").parquet(snapshot_path)
        return self._read(batch)

    def _read(self, batch: Batch) -> DataFrame:
        return self._spark.read.schema(self._schema).parquet(f"{self._path}/{batch}")


class KeyedStateTable:
    """Like ``SnapshotStateTable``, for state with one row per non-null ``key`` where a batch needs only some keys.

    Each batch writes only its changed rows. Periodic full snapshots limit the number of directories to read.
    """

    _BATCHES_PER_SNAPSHOT = 32

    def __init__(
        self,
        spark: SparkSession,
        options: StreamOptions,
        name: str,
        schema: str,
        key: str,
    ) -> None:
        self._spark = spark
        self._path = f"{options.checkpoint}/{name}"
        self._schema = f"{schema}, saved_by bigint"
        self._key = key
        self._files = FileSystem(spark, self._path)

    def before(self, batch: Batch, lookup_keys: DataFrame) -> DataFrame:
        """Return the latest row saved before ``batch`` for each key in ``lookup_keys``."""
        history = self._history(batch).join(
            lookup_keys.select(self._key).distinct(), self._key, "semi"
        )
        return self._latest(history).drop("saved_by")

    def save(self, changes: DataFrame, batch: Batch) -> None:
        state = changes.withColumn("saved_by", lit(batch.number).cast("bigint"))
        if batch.number and batch.number % self._BATCHES_PER_SNAPSHOT == 0:
            state = self._latest(self._history(batch).unionByName(state))
        self._files.make_rotating_folder(
            f"{self._path}/{batch}", keep=self._BATCHES_PER_SNAPSHOT + 1
        )
        state.write.mode("overwrite").parquet(f"{self._path}/{batch}")

    def _history(self, batch: Batch) -> DataFrame:
        if batch.number == 0:
            return empty_table(self._spark, self._schema)
        snapshot_id = (
            (batch.number - 1)
            // self._BATCHES_PER_SNAPSHOT
            * self._BATCHES_PER_SNAPSHOT
        )
        paths = (
            f"{self._path}/{Batch(batch.writer, batch_id)}"
            for batch_id in range(snapshot_id, batch.number)
        )
        return self._spark.read.schema(self._schema).parquet(*paths)

    def _latest(self, history: DataFrame) -> DataFrame:
        return top_per_group(history, [self._key], [desc("saved_by")], 1).drop("place")
