"""Basic file operations for any Hadoop-compatible file system that Spark can access."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import SparkSession


class Folder:
    """A path on the cluster's file system. Never overwrites files, and deletes only what it created."""

    def __init__(self, spark: SparkSession, path: str):
        self._new_path = getattr(spark.sparkContext._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._new_path(path)
        self._system = self._path.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    def exists(self) -> bool:
        """Return whether the path exists and is a directory."""
        return self._system.isDirectory(self._path)

    def names(self) -> list[str]:
        """Return the sorted names of non-hidden direct children, or an empty list if the directory is missing."""
        entries = self._system.listStatus(self._path) if self.exists() else []
        names = (entry.getPath().getName() for entry in entries)
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def last_name(self) -> str | None:
        """Return the last entry of ``names`` without transferring the full listing from the JVM."""
        escaped_path = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", self._path.toString())
        entries = self._system.globStatus(self._new_path(f"{escaped_path}/[^_.]*"))
        return entries[len(entries) - 1].getPath().getName() if entries else None

    def size(self) -> int:
        """Return the total size in bytes of all files under the path."""
        return self._system.getContentSummary(self._path).getLength()

    def stamp(self) -> list[int]:
        """Return a fingerprint (size, file count, modification time) to detect added, removed or rewritten files."""
        summary = self._system.getContentSummary(self._path)
        status = self._system.getFileStatus(self._path)
        return [
            summary.getLength(),
            summary.getFileCount(),
            status.getModificationTime(),
        ]

    def qualified(self) -> str:
        """Return the fully qualified path. As in Spark, a path without a scheme uses the default file system."""
        return self._system.makeQualified(self._path).toString()

    def create_temporary(self) -> None:
        """Create the directory and mark it for deletion on application exit. Fails if it already exists."""
        if self._system.exists(self._path):
            raise FileExistsError(f"{self._path} exists already")
        self._system.mkdirs(self._path)
        self._system.deleteOnExit(self._path)

    def read_text(self, name: str) -> str:
        stream = self._system.open(self._new_path(self._path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically. Fails if ``name`` already exists."""
        temp_path = self._new_path(self._path, f"_{uuid.uuid4().hex}")
        target_path = self._new_path(self._path, name)
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._system.exists(target_path) or not self._system.rename(
            temp_path, target_path
        ):
            raise FileExistsError(f"{target_path} was written by another run")
