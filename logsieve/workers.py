"""Helpers for running the library's NumPy code on Spark executors."""

import io
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from importlib.resources import files
from importlib.resources.abc import Traversable
from weakref import WeakSet

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from logsieve.filesystem import FileSystem
from logsieve.scratch import create_scratch_folder

# NumPy's temporary arrays are many times the size of a batch, and Spark's default of 64 MB is meant for narrow rows.
_ARROW_BATCH_SIZE_SETTING = ("spark.sql.execution.arrow.maxBytesPerBatch", "1m")

_PREPARED_APPS: WeakSet = WeakSet()
_PREPARE_LOCK = threading.Lock()


def prepare_workers(spark: SparkSession) -> None:
    """Ship the library to the executors once per application, and limit the Arrow batch size unless already set."""
    config_key, max_batch_size = _ARROW_BATCH_SIZE_SETTING
    if spark.conf.get(config_key, None) is None:
        spark.conf.set(config_key, max_batch_size)
    with _PREPARE_LOCK:
        if spark.sparkContext not in _PREPARED_APPS:
            path = f"{create_scratch_folder(spark, 'code')}/{__package__}-workers.zip"
            FileSystem(spark, path).create_bytes(path, _zip_library())
            spark.sparkContext.addPyFile(path)
            _PREPARED_APPS.add(spark.sparkContext)


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow``, making the library available on the executors first."""
    prepare_workers(df.sparkSession)
    return df.mapInArrow(lambda batches: func(batches), schema)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Ship the library and apply ``func`` with ``applyInArrow``. The caller must bound the group size."""
    prepare_workers(df.sparkSession)
    return df.groupBy(*keys).applyInArrow(lambda group: func(group), schema)


def _zip_library() -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, source in _iter_module_sources(files(__package__), __package__):
            archive.writestr(name, source)
    return buffer.getvalue()


def _iter_module_sources(folder: Traversable, path: str) -> Iterator[tuple[str, bytes]]:
    for entry in folder.iterdir():
        if entry.is_dir():
            yield from _iter_module_sources(entry, f"{path}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{path}/{entry.name}", entry.read_bytes()
