"""Parquet tables with idempotent writes, so that a job can retry after a crash without creating duplicates.

Plain Parquet has no transactions. Instead, each write goes to its own directory, which becomes visible to readers only
after a commit marker is written. Concurrent runs of the same writer on a table are not supported.
"""

import json
import uuid
from collections.abc import Callable, Collection, Sequence
from contextlib import suppress
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from logsieve.errors import MissingInputError
from logsieve.filesystem import FileSystem, Journal
from logsieve.scratch import cached
from logsieve.session import configure


@dataclass(frozen=True)
class Batch:
    """Idempotency key for a write: stable across retries, and unique across jobs with different ``writer`` names."""

    writer: str
    number: int = 0

    @classmethod
    def unique(cls) -> "Batch":
        return cls(uuid.uuid4().hex)

    def __str__(self) -> str:
        return f"{self.writer}-{self.number:012d}"


def empty_table(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return an empty DataFrame with the given schema."""
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return (
        spark.range(1)
        .select(*(lit(None).cast(field.dataType).alias(field.name) for field in fields))
        .limit(0)
    )


class AppendTable:
    """A table of atomically appended batches, each in its own directory and partitioned by ``partition_by``."""

    def __init__(
        self, spark: SparkSession, path: str, partition_by: Sequence[str] = ()
    ) -> None:
        self.spark = configure(spark)
        self.path = path.rstrip("/")
        self._partition_by = partition_by
        self._files = FileSystem(spark, path)

    def declare(self, schema: StructType) -> None:
        """Store a schema alongside the data, so that the table is readable even if empty or with multiple writers."""
        schema_json = schema.toNullable().json()
        path = f"{self.path}/_schemas/{uuid.uuid5(uuid.NAMESPACE_OID, schema_json).hex}.json"
        if not self._files.exists(path):
            with suppress(FileExistsError):
                self._files.create_text(path, schema_json)

    def append(self, df: DataFrame, batch: Batch) -> None:
        """Append a batch idempotently. Rows from failed attempts are never visible to readers."""
        self._files.publish(self._complete_draft(df, batch), self._folder(batch))

    def replace(self, df: DataFrame, batch: Batch) -> None:
        """Overwrite a batch, leaving other batches unchanged."""
        self.declare(df.schema)
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
        writer.partitionBy(*self._partition_by).parquet(self._folder(batch))

    def read(self) -> DataFrame:
        """Read all rows. Filtering on the partition columns enables partition pruning."""
        schema = self._schema()
        return self.spark.read.schema(schema).parquet(self.path).select(*schema.names)

    def stream(self, **options: str) -> DataFrame:
        """Read an unpartitioned table as a stream, starting from its first batch."""
        reader = self.spark.readStream.schema(self._schema()).options(
            recursiveFileLookup="true", **options
        )
        return reader.parquet(self.path)

    def _complete_draft(self, df: DataFrame, batch: Batch) -> str:
        """Stage a batch unless an earlier attempt succeeded, and return its hidden staging directory."""
        staging_root = f"{self.path}/_drafts"
        marker_path = f"{staging_root}/{batch}.complete"
        if self._files.exists(marker_path):
            # A stateful stream only advances its state if the batch is computed.
            df.write.format("noop").mode("overwrite").save()
            return f"{staging_root}/{self._files.read_text(marker_path)}"
        self.declare(df.schema)
        staging_dir = self._files.new_folder_name(staging_root)
        df.write.partitionBy(*self._partition_by).parquet(staging_dir)
        self._files.create_text(marker_path, staging_dir.rpartition("/")[2])
        return staging_dir

    def _folder(self, batch: Batch) -> str:
        return f"{self.path}/batch={batch}"

    def _schema(self) -> StructType:
        schema_dir = f"{self.path}/_schemas"
        schemas = [
            StructType.fromJson(
                json.loads(self._files.read_text(f"{schema_dir}/{name}"))
            )
            for name in self._files.names(schema_dir)
        ]
        if not schemas:
            raise MissingInputError(f"Nothing has been written to {self.path}")
        widest_first = sorted(schemas, key=len, reverse=True)
        return StructType(
            list(
                {
                    field.name: field for schema in widest_first for field in schema
                }.values()
            )
        )


class MergeTable:
    """A copy-on-write table that applies updates by rewriting the affected partitions.

    ``partition_expr`` must evaluate to numbers or to strings of letters, digits, ``-`` and ``_``. A commit file maps
    each partition to its current directory, so merges are atomic and their cost scales with the affected partitions
    rather than the whole table.
    """

    def __init__(self, spark: SparkSession, path: str, partition_expr: Column) -> None:
        self.spark = configure(spark)
        self.path = path.rstrip("/")
        self._partition = partition_expr.cast("string").alias("part")
        self._files = FileSystem(spark, path)
        self._commits = Journal(self._files, f"{self.path}/commits")

    @property
    def version(self) -> int:
        """The number of commits so far."""
        return len(self._commits)

    def has_loaded(self, load_id: str) -> bool:
        return self._commit()["load"] == load_id or self._files.exists(
            f"{self.path}/loads/{load_id}"
        )

    def partitions(self) -> list[str]:
        return list(self._commit()["folders"])

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Return the distinct partition values in ``df``."""
        return [row.part for row in df.select(self._partition).distinct().collect()]

    def read(self, version: int | None = None) -> DataFrame:
        """Read the latest snapshot, or the snapshot as of commit number ``version``."""
        commit = self._commit(version)
        if commit["schema"] is None:
            raise MissingInputError(f"Nothing has been written to {self.path}")
        return self._read(
            commit["folders"].values(), StructType.fromJson(commit["schema"])
        )

    def read_partitions(
        self, partitions: Collection[str], schema: StructType
    ) -> DataFrame:
        """Read the given partitions, skipping any that do not exist yet."""
        folders = self._commit()["folders"]
        return self._read(
            [folders[name] for name in partitions if name in folders], schema
        )

    def merge(
        self, df: DataFrame, load_id: str, merge_fn: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Rewrite the affected partitions by applying ``merge_fn`` to the union of their existing rows and ``df``.

        Does nothing if ``load_id`` has already been merged.
        """
        if self.has_loaded(load_id):
            return
        with cached(df):
            partitions = self.partitions_of(df)
            self.commit(
                merge_fn(self.read_partitions(partitions, df.schema).unionByName(df)),
                load_id,
                partitions,
            )

    def commit(self, df: DataFrame, load_id: str, replacing: Collection[str]) -> None:
        """Overwrite the partitions in ``replacing``, which must include every existing partition ``df`` writes to."""
        version = self.version
        previous = self._commit(version)
        attempt_id = f"{version + 1:012d}-{uuid.uuid4().hex}"
        df.select("*", self._partition).write.partitionBy("part").parquet(
            f"{self.path}/{attempt_id}"
        )
        folders = {
            name: folder
            for name, folder in previous["folders"].items()
            if name not in replacing
        }
        for folder in self._files.names(f"{self.path}/{attempt_id}"):
            name = folder.removeprefix("part=")
            if name in folders:
                raise ValueError(
                    f"Rows fall into partition {name}, which is not being replaced"
                )
            folders[name] = f"{attempt_id}/{folder}"
        # A commit only records its own load ID, so write a marker for the previous load first.
        if previous["load"]:
            self._files.make_folder(f"{self.path}/loads/{previous['load']}")
        schema = df.schema.toNullable().jsonValue()
        self._commits.append(
            {"load": load_id, "schema": schema, "folders": folders}, after=version
        )

    def current_folders(self) -> list[str]:
        """List the data directories in use. A retention policy may delete others once no reader needs old versions."""
        return [
            f"{self.path}/{folder}" for folder in self._commit()["folders"].values()
        ]

    def _commit(self, version: int | None = None) -> dict:
        return self._commits.entry(version) or {
            "load": None,
            "schema": None,
            "folders": {},
        }

    def _read(self, folders: Collection[str], schema: StructType) -> DataFrame:
        if not folders:
            return empty_table(self.spark, schema)
        reader = self.spark.read.schema(schema).option("recursiveFileLookup", "true")
        return reader.parquet(*(f"{self.path}/{folder}" for folder in folders))
