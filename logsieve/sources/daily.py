"""A table partitioned by day first, so that reading or rewriting a day only touches that day's directory."""

import re
from collections.abc import Collection, Iterable, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, regexp_extract, xxhash64

from logsieve.operators.frames import null_safe_join
from logsieve.sources.tables import AppendTable, Batch, empty_table

_REWRITE_SUFFIX = ".all"
_PART_NAME_PATTERN = rf"(.*)-(\d{{12}})((?:{re.escape(_REWRITE_SUFFIX)})*)"


@dataclass(frozen=True, order=True)
class Part:
    """One batch's output for one day. If ``rewrites`` > 0, it supersedes the writer's earlier parts for that day."""

    day: str
    writer: str
    number: int
    rewrites: int = 0

    @classmethod
    def at(cls, path: str) -> Self:
        day, writer, number, suffixes = re.search(
            rf"=([^/=]*)/batch={_PART_NAME_PATTERN}$", path
        ).groups()
        return cls(day, writer, int(number), suffixes.count(_REWRITE_SUFFIX))

    @property
    def owner(self) -> tuple[str, str]:
        return self.day, self.writer


class DailyTable(AppendTable):
    """A table with the directory layout ``<day_column>=<day>/batch=<name>``.

    Rewrites are copy-on-write: each adds a directory whose name supersedes the older ones, so readers switch over
    atomically and a stream can append concurrently. Superseded directories written by this instance are deleted. Those
    from earlier runs are only ignored, and ``superseded_folders`` lists them for storage-level cleanup.

    Appending works on any file system. Rewriting requires atomic directory renames, as on HDFS.
    """

    def __init__(
        self, spark: SparkSession, path: str, day_column: str, order: Sequence[str] = ()
    ) -> None:
        super().__init__(spark, path, partition_by=[day_column])
        self._day_column = day_column
        self._order = order

    def append(self, df: DataFrame, batch: Batch) -> None:
        """Append a batch idempotently, rebalancing by day to minimise the number of files."""
        self._publish(
            self._complete_draft(df.hint("rebalance", self._day_column), batch), batch
        )

    def replace(self, df: DataFrame, batch: Batch) -> None:
        """Overwrite the rows written by ``batch.writer`` for the days present in ``df``."""
        self.update(df, df.select(self._day_column).distinct(), batch.writer)

    def update(self, df: DataFrame, delete_keys: DataFrame, writer: str) -> None:
        """Insert ``df`` and delete this ``writer``'s existing rows that match ``delete_keys`` on all its columns.

        Only days with a match are rewritten, so runs over different periods do not affect each other.
        """
        self.declare(df.schema)
        existing = self._read(
            part for part in self._live_parts() if part.writer == writer
        )
        matched = null_safe_join(existing, delete_keys, delete_keys.columns, "semi")
        days = [row[0] for row in matched.select(self._day_name()).distinct().collect()]
        retained = null_safe_join(
            existing.where(self._day_name().isin(days)),
            delete_keys,
            delete_keys.columns,
            "anti",
        )
        batch_ids = (
            part.number
            for part in self._parts() + self._closing_parts()
            if part.writer == writer
        )
        merged = df.unionByName(retained, allowMissingColumns=True).hint(
            "rebalance", self._day_column
        )
        self._publish(
            self._complete_draft(merged, Batch.unique()),
            Batch(writer, max(batch_ids, default=-1) + 1),
            days,
        )
        self._remove_superseded()

    def compact(self) -> list[str]:
        """Compact the days modified since their last compaction into a few sorted files, and return those days."""
        live_parts = self._live_parts()
        changed_owners = {part.owner for part in live_parts if not part.rewrites}
        parts = [part for part in live_parts if part.owner in changed_owners]
        if parts:
            df = self._read(parts, with_writer=True)
            sort_columns = (self._day_column, "_writer", *self._order)
            # The hash is a tiebreaker that lets rows with equal sort keys span several range partitions.
            partitioned = df.repartitionByRange(*sort_columns, xxhash64(*df.columns))
            self._supersede(
                parts, partitioned.sortWithinPartitions(*sort_columns), self.path
            )
        return sorted({part.day for part in parts})

    def read(self) -> DataFrame:
        return self._read(self._live_parts())

    def read_day(self, day: str) -> DataFrame:
        """Read one day, given as ``YYYY-MM-DD``, without listing other partitions."""
        return self._read(self._live_parts(day))

    def superseded_folders(self) -> list[str]:
        """List the superseded directories, which readers no longer need."""
        return [
            self._part_folder(self.path, part)
            for part in sorted({*self._parts()} - {*self._live_parts()})
        ]

    def _publish(
        self, staging_dir: str, batch: Batch, rewritten_days: Collection[str] = ()
    ) -> None:
        for day in rewritten_days:
            self._files.make_folder(f"{staging_dir}/{self._day_column}={day}")
        for name in self._files.names(staging_dir):
            day = name.partition("=")[2]
            part = Part(
                day, batch.writer, batch.number, rewrites=int(day in rewritten_days)
            )
            self._files.publish(
                f"{staging_dir}/{name}", self._part_folder(self.path, part)
            )

    def _supersede(self, parts: Iterable[Part], df: DataFrame, root: str) -> None:
        """Write ``df`` under ``root`` to supersede its source ``parts``. Requires the day and ``_writer`` columns."""
        staging_dir = self._files.new_folder_name(f"{self.path}/_drafts")
        df.write.partitionBy(self._day_column, "_writer").parquet(staging_dir)
        for latest in {part.owner: part for part in sorted(parts)}.values():
            source = f"{staging_dir}/{self._day_column}={latest.day}/_writer={latest.writer.encode().hex().upper()}"
            self._files.publish(
                source,
                self._part_folder(root, replace(latest, rewrites=latest.rewrites + 1)),
            )
        self._remove_superseded()

    def _remove_superseded(self) -> None:
        for folder in self.superseded_folders():
            self._files.remove_if_own(folder)

    def _parts(self, day: str = "*", root: str | None = None) -> list[Part]:
        return [
            Part.at(path)
            for path in self._files.matches(
                f"{root or self.path}/{self._day_column}={day}/batch=*"
            )
        ]

    def _closing_parts(self, day: str = "*") -> list[Part]:
        """Return externally stored parts that supersede parts of this table."""
        return []

    def _live_parts(self, day: str = "*") -> list[Part]:
        parts = sorted(self._parts(day))
        latest_rewrites = {
            part.owner: part
            for part in sorted(parts + self._closing_parts(day))
            if part.rewrites
        }
        return [part for part in parts if part >= latest_rewrites.get(part.owner, part)]

    def _part_folder(self, root: str, part: Part) -> str:
        name = f"{Batch(part.writer, part.number)}{_REWRITE_SUFFIX * part.rewrites}"
        return f"{root}/{self._day_column}={part.day}/batch={name}"

    def _day_name(self) -> Column:
        return col(self._day_column).cast("string")

    def _read(self, parts: Iterable[Part], with_writer: bool = False) -> DataFrame:
        schema = self._schema()
        folders = [self._part_folder(self.path, part) for part in parts]
        if not folders:
            return empty_table(self.spark, schema)
        reader = self.spark.read.schema(f"{schema.toDDL()}, batch string").option(
            "basePath", self.path
        )
        # Hex-encode the writer name so that it needs no escaping in a partition path.
        writer_cols = (
            [F.hex(regexp_extract("batch", _PART_NAME_PATTERN, 1)).alias("_writer")]
            if with_writer
            else []
        )
        return reader.parquet(*folders).select(*schema.names, *writer_cols)
