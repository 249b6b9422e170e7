"""Scratch storage for intermediate results that must survive executor loss."""

import itertools
import tempfile
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from logsieve.errors import LogSieveError
from logsieve.filesystem import FileSystem
from logsieve.session import overridden

_STEP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Without this, AQE leaves a skewed key in one task if splitting it would add a shuffle for the next operator.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by ``spark.checkpoint.dir``.

    Only a session on a single machine may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder
    if sc.master.partition("[")[0] != "local":
        raise LogSieveError(
            "Set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="logsieve-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty folder under the shared folder for the lifetime of the application."""
    parent = get_shared_folder(spark)
    return FileSystem(spark, parent).make_temporary_folder(
        parent, f"logsieve-{purpose}"
    )


def materialize(df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` to a scratch Parquet table and return a DataFrame that reads from it.

    This truncates the lineage, freezes non-deterministic values, and gives the planner accurate size statistics, so
    that it broadcasts the table in a join only if it is small.
    """
    spark = df.sparkSession
    path = f"{create_scratch_folder(spark, 'table')}/rows"
    df.write.partitionBy(*partition_by).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


class Workspace:
    """Manages the intermediate tables for a single operator run.

    A step's shuffle files are released once its table is written, so peak disk usage depends on the largest step
    rather than the sum of all steps.
    """

    def __init__(self, folder: str) -> None:
        self._folder = folder
        self._numbers = itertools.count()

    def save(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` to a temporary table that is deleted when the workspace closes."""
        return self._write(df, f"{self._folder}/{next(self._numbers)}")

    def result(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` to a table that outlives the workspace."""
        return self._write(
            df, f"{create_scratch_folder(df.sparkSession, 'table')}/rows"
        )

    @staticmethod
    def _write(df: DataFrame, path: str) -> DataFrame:
        with overridden(df.sparkSession, _STEP_SETTINGS):
            df.write.parquet(path)
        return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Workspace]:
    """Yield a ``Workspace`` in the shared folder and delete its temporary tables on exit."""
    parent = get_shared_folder(spark)
    with FileSystem(spark, parent).working_folder(parent, "logsieve-steps") as folder:
        yield Workspace(folder)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache ``df`` for the duration of a ``with`` block. Lost cache blocks are recomputed from their lineage."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()
