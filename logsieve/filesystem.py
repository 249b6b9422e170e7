"""Directory listing and small metadata file utilities for any file system that Spark supports."""

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import accumulate

from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper around the Hadoop file system for ``location``: local, HDFS or an object store."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._store = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        self._own_folders: set[str] = set()
        self._rotation: list[str] = []

    @property
    def is_local(self) -> bool:
        """Whether this is a local or mounted disk."""
        return self._store.getUri().getScheme() == "file"

    def exists(self, path: str) -> bool:
        return self._store.exists(self._path(path))

    def has_match(self, pattern: str) -> bool:
        """Return whether any path matches a glob pattern."""
        return bool(self._store.globStatus(self._path(pattern)))

    def matches(self, pattern: str) -> list[str]:
        """Return the paths that match a glob pattern."""
        return [
            status.getPath().toString()
            for status in self._store.globStatus(self._path(pattern)) or ()
        ]

    def names(self, folder: str) -> list[str]:
        """Return sorted entry names, excluding those Spark treats as hidden, or ``[]`` if the directory is missing."""
        if not self.exists(folder):
            return []
        names = (
            status.getPath().getName()
            for status in self._store.listStatus(self._path(folder))
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including its scheme, so it resolves the same way on every node."""
        return self._store.makeQualified(self._path(path)).toString()

    def depth(self, path: str) -> int:
        """Return the number of components in the absolute path."""
        return self._store.makeQualified(self._path(path)).depth()

    def make_folder(self, path: str) -> None:
        self._store.mkdirs(self._path(path))

    def move(self, source: str, target: str) -> None:
        """Rename a file or directory. The target must not exist."""
        if self.exists(target):
            raise FileExistsError(target)
        if not self._store.rename(self._path(source), self._path(target)):
            raise OSError(f"Could not move {source} to {target}")

    def new_folder_name(self, parent: str) -> str:
        """Return a unique path under ``parent`` and register it as owned by this instance."""
        path = f"{parent}/{uuid.uuid4().hex}"
        self._own_folders.add(path)
        return path

    def publish(self, staging_path: str, target: str) -> None:
        """Move a staging directory to ``target``, resuming a partial move since object store renames are not atomic."""
        if not self.exists(staging_path):
            return
        if not self.exists(target):
            self.make_folder(target.rpartition("/")[0])
            self.move(staging_path, target)
            if self._own_folders.intersection(
                accumulate(staging_path.split("/"), "{}/{}".format)
            ):
                self._own_folders.add(target)
        elif self._store.isDirectory(self._path(staging_path)):
            for name in self.names(staging_path):
                self.publish(f"{staging_path}/{name}", f"{target}/{name}")

    def remove_if_own(self, path: str) -> None:
        """Delete a directory only if this instance created it."""
        if path in self._own_folders:
            self._own_folders.remove(path)
            self._store.delete(self._path(path), True)

    def read_text(self, path: str) -> str:
        stream = self._store.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        self.create_bytes(path, text.encode())

    def create_bytes(self, path: str, content: bytes) -> None:
        """Create a new file atomically, so readers never see a partial write."""
        temp_path = f"{path.rpartition('/')[0]}/.{uuid.uuid4().hex}.draft"
        stream = self._store.create(self._path(temp_path), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self.move(temp_path, path)

    def make_temporary_folder(self, parent: str, prefix: str) -> str:
        """Create a unique directory under ``parent``. It is deleted on application exit; ``parent`` is not."""
        path = f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
        self.make_folder(path)
        self._store.deleteOnExit(self._path(path))
        return path

    @contextmanager
    def working_folder(self, parent: str, prefix: str) -> Iterator[str]:
        """Yield a temporary directory and delete it when the ``with`` block exits."""
        path = self.make_temporary_folder(parent, prefix)
        try:
            yield path
        finally:
            self._store.delete(self._path(path), True)
            self._store.cancelDeleteOnExit(self._path(path))

    def make_rotating_folder(self, path: str, keep: int) -> None:
        """Create a directory, retaining only the latest ``keep`` that this instance created with this method.

        Pre-existing directories are not owned by this instance and are never deleted.
        """
        if not self.exists(path):
            self.make_folder(path)
            self._own_folders.add(path)
            self._rotation.append(path)
        while len(self._rotation) > keep:
            self.remove_if_own(self._rotation.pop(0))


class Journal:
    """Append-only log stored as a directory of small JSON files, with sequence numbers starting at 1."""

    def __init__(self, files: FileSystem, folder: str) -> None:
        self._files = files
        self._folder = folder
        self._known = len(files.names(folder))

    def __len__(self) -> int:
        while self._files.exists(self._file(self._known + 1)):
            self._known += 1
        return self._known

    def entry(self, seq_num: int | None = None) -> dict | None:
        """Return the entry at ``seq_num`` (the latest by default), or ``None`` for sequence number 0."""
        seq_num = len(self) if seq_num is None else seq_num
        return (
            json.loads(self._files.read_text(self._file(seq_num))) if seq_num else None
        )

    def append(self, entry: dict, after: int) -> None:
        """Write entry ``after + 1``. Raises ``FileExistsError`` if a concurrent writer has already committed it."""
        self._files.create_text(self._file(after + 1), json.dumps(entry))

    def _file(self, seq_num: int) -> str:
        return f"{self._folder}/{seq_num:012d}.json"
