"""Replay a stored topic in arrival order to test a job, including its restart behaviour."""

import math
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql.functions import date_format

from logsieve.filesystem import FileSystem
from logsieve.functions.times import QUARTER_HOUR, floor_time

EMPTY_DELIVERY = "empty"

# Tasks read whole row groups, so small row groups let even a small delivery be parsed in parallel on all cores.
_ROW_GROUP_BYTES = 2**21


class Deliveries:
    """Topic records, partitioned in a single pass into one *delivery* per ``period`` seconds of ``broker_time``.

    Periods without records are skipped. An empty topic produces one empty delivery, so that the job still runs.
    """

    def __init__(
        self, records: DataFrame, folder: str, period: int = QUARTER_HOUR
    ) -> None:
        self._spark = records.sparkSession
        self._schema = records.schema
        self._files = FileSystem(self._spark, folder)
        self._waiting = f"{folder}/waiting"
        self._arrived = f"{folder}/arrived"
        period_start = date_format(
            floor_time("broker_time", period), "yyyyMMdd'T'HHmmss"
        )
        writer = records.withColumn("delivery", period_start).write.option(
            "parquet.block.size", _ROW_GROUP_BYTES
        )
        writer.partitionBy("delivery").parquet(self._waiting)
        if not self._files.names(self._waiting):
            records.write.parquet(f"{self._waiting}/delivery={EMPTY_DELIVERY}")
        self._files.make_folder(self._arrived)

    def tables(self) -> Iterator[tuple[str, DataFrame]]:
        """Yield the name and records of each pending delivery, in order."""
        for folder in self._files.names(self._waiting):
            records = self._spark.read.schema(self._schema).parquet(
                f"{self._waiting}/{folder}"
            )
            yield folder.removeprefix("delivery="), records

    def stream(self) -> DataFrame:
        """Read the delivered records as a stream."""
        return (
            self._spark.readStream.schema(self._schema)
            .option("recursiveFileLookup", "true")
            .parquet(self._arrived)
        )

    def arrivals(self, instalments: int | None = None) -> Iterator[DataFrame]:
        """Release deliveries one at a time, or in up to ``instalments`` groups, yielding ``stream()`` after each."""
        pending = self._files.names(self._waiting)
        group_size = math.ceil(len(pending) / instalments) if instalments else 1
        for start in range(0, len(pending), group_size):
            for folder in pending[start : start + group_size]:
                self._files.move(
                    f"{self._waiting}/{folder}", f"{self._arrived}/{folder}"
                )
            yield self.stream()
