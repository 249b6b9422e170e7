"""Topic sources and sinks backed by Kafka or a Parquet directory. Both return records with ``RECORD_SCHEMA``."""

import json
import re
import zlib
from typing import Protocol
from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    current_timestamp,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    regexp_extract,
    spark_partition_id,
    struct,
)
from pyspark.sql.types import StructType

from logsieve.filesystem import FileSystem
from logsieve.functions.basics import constant
from logsieve.functions.text import path_component
from logsieve.operators.windows import WINDOW_KEY
from logsieve.session import configure
from logsieve.sources.tables import AppendTable, Batch

RECORD_SCHEMA = "shard_id bigint, offset_no bigint, broker_time timestamp, record_key string, payload string"


class Topic(Protocol):
    def read(self) -> DataFrame:
        """Read the topic's current records as a batch DataFrame."""

    def stream(self) -> DataFrame:
        """Read the topic as a streaming DataFrame."""

    def stream_new(self, checkpoint: str) -> DataFrame:
        """Stream only the records published after the job first started with this checkpoint."""

    def publish(self, messages: DataFrame, batch: Batch) -> None:
        """Publish rows with ``record_key`` and ``payload`` columns."""


class KafkaTopic:
    """A Kafka topic. By default, reads start at the earliest offset and do not fail on data loss.

    ``options`` are passed to Spark's Kafka connector, which must be on the classpath. Delivery is at-least-once, so
    alerts include their window key in the headers to let consumers identify updates and duplicates.
    """

    HEADERS = (*WINDOW_KEY, "model_name", "flagged")

    def __init__(
        self, spark: SparkSession, bootstrap_servers: str, name: str, **options: str
    ) -> None:
        self.spark = configure(spark)
        connection = {"kafka.bootstrap.servers": bootstrap_servers}
        defaults = {
            "subscribe": name,
            "startingOffsets": "earliest",
            "failOnDataLoss": "false",
        }
        # Without this, parallelism is limited to one task per Kafka partition, even if partitions are few or skewed.
        defaults["minPartitions"] = str(spark.sparkContext.defaultParallelism)
        self.read_options = connection | defaults | options
        client_options = {
            key: value for key, value in options.items() if key.startswith("kafka.")
        }
        self.write_options = connection | {"topic": name} | client_options

    def read(self) -> DataFrame:
        return self.decode(
            self.spark.read.format("kafka").options(**self.read_options).load()
        )

    def stream(self) -> DataFrame:
        return self.decode(
            self.spark.readStream.format("kafka").options(**self.read_options).load()
        )

    def stream_new(self, checkpoint: str) -> DataFrame:
        """Stream from the latest offsets, which the connector checkpoints before any record arrives."""
        options = self.read_options | {"startingOffsets": "latest"}
        return self.decode(
            self.spark.readStream.format("kafka").options(**options).load()
        )

    def publish(self, messages: DataFrame, batch: Batch) -> None:
        self.encode(messages).write.format("kafka").options(**self.write_options).save()

    @staticmethod
    def decode(df: DataFrame) -> DataFrame:
        """Convert Kafka source rows to ``RECORD_SCHEMA``."""
        return df.select(
            col("partition").cast("bigint").alias("shard_id"),
            col("offset").alias("offset_no"),
            col("timestamp").alias("broker_time"),
            make_valid_utf8(col("key").cast("string")).alias("record_key"),
            make_valid_utf8(col("value").cast("string")).alias("payload"),
        )

    @classmethod
    def encode(cls, messages: DataFrame) -> DataFrame:
        """Convert messages to the Kafka sink schema."""
        headers = [
            struct(
                lit(name).alias("key"),
                col(name).cast("string").cast("binary").alias("value"),
            )
            for name in cls.HEADERS
            if name in messages.columns
        ]
        return messages.select(
            col("record_key").alias("key"),
            col("payload").alias("value"),
            array(*headers)
            .cast("array<struct<key string, value binary>>")
            .alias("headers"),
        )


class FolderTopic:
    """A topic stored as Parquet files. Each batch is published exactly once, and extra columns are preserved.

    ``options`` are passed to Spark's file stream source, for example ``maxBytesPerTrigger``.
    """

    # monotonically_increasing_id() stores the row number within a partition in its lower 33 bits.
    _ROWS_PER_TASK = 2**33
    _TASKS_PER_WRITER = 2**24
    # Splits a batch name into writer and batch number. Any other file or directory is treated as its own writer.
    _SERIES = r"(?s)\A(.*?)(?:-(\d{12}))?$"

    def __init__(self, spark: SparkSession, path: str, **options: str) -> None:
        self._table = AppendTable(spark, path)
        self._table.declare(StructType.fromDDL(RECORD_SCHEMA))
        self._files = FileSystem(spark, path)
        self._options = options

    def read(self) -> DataFrame:
        return self._table.read()

    def stream(self) -> DataFrame:
        return self._table.stream(**self._options)

    def stream_new(self, checkpoint: str) -> DataFrame:
        """Checkpoint each writer's latest batch on first start, and skip files up to that batch by name."""
        fs = FileSystem(self._table.spark, checkpoint)
        offsets_path = f"{checkpoint}/first-start.json"
        if not fs.exists(offsets_path):
            entries = (
                re.match(self._SERIES, name).groups("0")
                for name in self._files.names(self._table.path)
            )
            fs.create_text(
                offsets_path,
                json.dumps({writer: int(number) for writer, number in entries}),
            )
        offsets = constant(
            json.loads(fs.read_text(offsets_path)), "map<string, bigint>"
        )
        name = path_component(
            col("_metadata.file_path"), self._files.depth(self._table.path) + 1
        )
        writer, digits = (regexp_extract(name, self._SERIES, group) for group in (1, 2))
        return self.stream().where(
            concat(lit("0"), digits).cast("bigint") > coalesce(offsets[writer], lit(-1))
        )

    def publish(self, messages: DataFrame, batch: Batch) -> None:
        """Append messages, treating each writer task as a shard whose offsets increase across batches."""
        base_shard_id = zlib.crc32(batch.writer.encode()) * self._TASKS_PER_WRITER
        row_index = monotonically_increasing_id() % self._ROWS_PER_TASK
        records = messages.select(
            (spark_partition_id().cast("bigint") + base_shard_id).alias("shard_id"),
            (row_index + batch.number * self._ROWS_PER_TASK).alias("offset_no"),
            current_timestamp().alias("broker_time"),
            "*",
        )
        self._table.append(records, batch)


def open_topic(spark: SparkSession, uri: str) -> Topic:
    """Open ``kafka://host:port[,host:port]/name`` or a directory path, with optional ``?option=value&...``."""
    location, _, query = uri.partition("?")
    options = dict(parse_qsl(query))
    parts = urlsplit(location)
    if parts.scheme == "kafka":
        return KafkaTopic(spark, parts.netloc, parts.path.lstrip("/"), **options)
    return FolderTopic(spark, location, **options)


def as_messages(lines: DataFrame, column: str = "line_text") -> DataFrame:
    """Convert each line to a message with a null key and the unmodified line as its payload."""
    return lines.select(
        lit(None).cast("string").alias("record_key"), col(column).alias("payload")
    )
