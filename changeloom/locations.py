"""Path helpers and small versioned JSON documents on any file system Spark can write to."""

from __future__ import annotations

import json
import uuid
from functools import cached_property
from typing import Any, Self

from pyspark.sql import SparkSession


class Location:
    """A file or directory accessed through the session's Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}")

    @cached_property
    def _hadoop_path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _files(self):
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._files.exists(self._hadoop_path)

    def is_file(self) -> bool:
        return self._files.isFile(self._hadoop_path)

    def names(self) -> list[str]:
        """Return the sorted entry names in this directory, or an empty list if it does not exist."""
        if not self.exists():
            return []
        statuses = self._files.listStatus(self._hadoop_path)
        return sorted(status.getPath().getName() for status in statuses)

    def size(self) -> int:
        """Return the total size in bytes of all files at or below this location."""
        return self._files.getContentSummary(self._hadoop_path).getLength()

    def read_text(self) -> str:
        stream = self._files.open(self._hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, text: str) -> None:
        """Create this file atomically. Raises ``FileExistsError`` if it already exists."""
        temp_file = Location(self.spark, f"{self.path}.{uuid.uuid4().hex}.draft")
        stream = self._files.create(temp_file._hadoop_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists() or not self._files.rename(
            temp_file._hadoop_path, self._hadoop_path
        ):
            raise FileExistsError(f"another writer has published {self.path}")


class ScratchDirectory(Location):
    """A randomly named temporary directory in ``parent``. No other location is ever deleted."""

    def __init__(self, parent: Location):
        super().__init__(parent.spark, f"{parent.path}/scratch-{uuid.uuid4().hex}")
        self._files.mkdirs(self._hadoop_path)

    def discard(self) -> None:
        self._files.delete(self._hadoop_path, True)

    def hand_over(self, name: str, destination: Location) -> None:
        """Move the entry ``name`` from this directory to its permanent ``destination``."""
        self._files.mkdirs(destination._hadoop_path.getParent())
        if not self._files.rename((self / name)._hadoop_path, destination._hadoop_path):
            raise OSError(f"could not move {name} to {destination.path}")

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info) -> None:
        self.discard()


class VersionedDocument:
    """A JSON document stored as ``1.json``, ``2.json``, ...; the highest version is current."""

    def __init__(self, directory: Location):
        self._folder = directory
        self._content: dict[str, Any] | None = None
        self.number = 0

    def read(self) -> dict[str, Any] | None:
        """Return the latest content, or None if no version has been published."""
        latest_version = self._newest_number()
        if latest_version != self.number:
            self._content, self.number = (
                json.loads(self._file(latest_version).read_text()),
                latest_version,
            )
        return self._content

    def publish(self, content: dict[str, Any]) -> None:
        """Write the version after the one last read; fails if a concurrent writer already has."""
        text = json.dumps(content)
        self._file(self.number + 1).publish_text(text)
        self._content, self.number = json.loads(text), self.number + 1

    def _file(self, version: int) -> Location:
        return self._folder / f"{version}.json"

    def _newest_number(self) -> int:
        """Find the latest version by exponential search; a stream's directory gets too large to list."""
        latest_version, step = self.number, 1
        while self._file(latest_version + step).exists():
            latest_version = latest_version + step
            step = step * 2
        while step := step // 2:
            if self._file(latest_version + step).exists():
                latest_version += step
        return latest_version
