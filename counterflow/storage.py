"""Driver-side utilities for accessing paths and small files using Spark's Hadoop file system configuration."""

import json
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import SparkSession

_SNAPSHOT_PREFIX = "snapshot-"


class StoragePath:
    """A path on any file system that Spark supports, such as `hdfs:///counts` or `s3a://bucket/counts`."""

    def __init__(self, spark: SparkSession, path: str):
        self._parse = spark._jvm.org.apache.hadoop.fs.Path
        self._path = self._parse(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def uri(self) -> str:
        """Return the fully qualified URI. Executors would resolve a path without a scheme to their local disk."""
        return self._files.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def read_text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Create a text file atomically. Raises `FileExistsError` if it already exists."""
        temp_path = self._path.suffix(f".{uuid.uuid4().hex}.partial")
        stream = self._files.create(temp_path)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if self.exists() or not self._files.rename(temp_path, self._path):
            raise FileExistsError(f"Another writer has created {self.uri()}.")

    def visible_files(self) -> dict[str, str]:
        """List the non-hidden files for this file, directory or glob as {URI reported by Spark: glob-escaped path}."""
        matches = self._files.globStatus(self._path) or []
        statuses = (
            status
            for match in matches
            for status in self._files.listStatus(match.getPath())
        )
        paths = (status.getPath().toString() for status in statuses if status.isFile())
        return {
            self._parse(path)
            .toUri()
            .toString(): re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)
            for path in paths
            if not path.rpartition("/")[2].startswith((".", "_"))
        }


class VersionedPointer:
    """A small JSON value that is updated atomically by creating the next version file, `<path>/<version>.json`.

    Versions are consecutive, so the latest is found by exponential search instead of a directory listing.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        self.number = 0

    def read(self, default: Any = None) -> Any:
        """Return the latest value, or `default` if no version exists yet."""
        step = 1
        while step:
            found = self._file(self.number + step).exists()
            self.number, step = (
                (self.number + step, 2 * step) if found else (self.number, step // 2)
            )
        return (
            json.loads(self._file(self.number).read_text()) if self.number else default
        )

    def earlier(self, version: int) -> Any:
        """Return the value at the given version. Versions start at 1."""
        if not self._file(version).exists():
            raise ValueError(f"{self.path} has no version {version}.")
        return json.loads(self._file(version).read_text())

    def replace(self, value: Any) -> None:
        """Commit `value` as the next version. Fails if another writer has committed since the last read."""
        self._file(self.number + 1).create_text(json.dumps(value))
        self.number += 1

    def _file(self, version: int) -> StoragePath:
        return StoragePath(self.spark, f"{self.path}/{version}.json")


class SnapshotStore:
    """Stores a full snapshot per run. Nothing under `path` is deleted, so the previous snapshot survives a failed run.

    <path>/snapshot-<id>/...
    <path>/current/<version>.json   (the latest version points to the current snapshot)
    """

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._current = VersionedPointer(spark, f"{path}/current")

    def current(self) -> str:
        """Return the directory of the latest committed snapshot."""
        if (snapshot_name := self._current.read()) is None:
            raise FileNotFoundError(f"{self.path} has no complete snapshot.")
        return f"{self.path}/{snapshot_name}"

    @contextmanager
    def replacing(self) -> Iterator[str]:
        """Yield a new snapshot path and commit it as the current snapshot if the block succeeds."""
        if not str(self._current.read(default=_SNAPSHOT_PREFIX)).startswith(
            _SNAPSHOT_PREFIX
        ):
            raise FileExistsError(f"{self.path} holds another kind of table.")
        snapshot_name = f"{_SNAPSHOT_PREFIX}{uuid.uuid4().hex}"
        yield f"{self.path}/{snapshot_name}"
        self._current.replace(snapshot_name)


class ScratchFolder:
    """A uniquely named temporary directory, deleted by `remove` or when the application exits."""

    def __init__(self, spark: SparkSession, parent_dir: str):
        self.path = f"{parent_dir}/scratch-{uuid.uuid4().hex}"
        self._folder = spark._jvm.org.apache.hadoop.fs.Path(self.path)
        self._files = self._folder.getFileSystem(spark._jsc.hadoopConfiguration())
        self._files.mkdirs(self._folder)
        self._files.deleteOnExit(self._folder)

    def remove(self) -> None:
        self._files.delete(self._folder, True)
        self._files.cancelDeleteOnExit(self._folder)
