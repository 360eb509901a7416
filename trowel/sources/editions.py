"""Versioning for non-table outputs, such as downloads and models, that each run fully replaces."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from trowel.sources.files import Folder


class VersionedOutput:
    """Each run writes a new directory, then commits a pointer to it, so ``current`` never exposes mixed versions."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._pointers = Folder(spark, f"{path}/editions")

    def current(self) -> str:
        """Return the directory of the latest committed version."""
        pointer = self._pointers.last_name()
        if not pointer:
            raise FileNotFoundError(f"Nothing has been written to {self.path}")
        return f"{self.path}/{self._pointers.read_text(pointer)}"

    def exists(self) -> bool:
        return self._pointers.last_name() is not None

    def unused_folders(self, editions_kept: int = 2) -> list[str]:
        """List directories a retention job may delete: committed versions older than the latest ``editions_kept``.

        Uncommitted versions are excluded, since their writes may still be in progress.
        """
        superseded = self._pointers.names()[: -max(editions_kept, 1)]
        return [
            f"{self.path}/{self._pointers.read_text(pointer)}" for pointer in superseded
        ]

    @contextmanager
    def replacement(self) -> Iterator[str]:
        """Yield a new output directory and commit it as the current version if the block succeeds."""
        version_dir = f"files/{uuid.uuid4().hex}"
        yield f"{self.path}/{version_dir}"
        next_version = int(self._pointers.last_name() or 0) + 1
        self._pointers.create_text(f"{next_version:08d}", version_dir)
