"""Direct binary file I/O from Spark tasks, using PyArrow on a shared mount, HDFS, S3, GCS or Azure."""

from __future__ import annotations

import posixpath
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import lru_cache

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

from trowel.sources.files import Folder


def resolve_path(spark: SparkSession, folder: str) -> str:
    """Fully qualify ``folder`` as Spark does. Tasks would otherwise treat a path without a scheme as local."""
    return Folder(spark, str(folder)).qualified()


@lru_cache(maxsize=16)
def _get_filesystem(folder: str) -> tuple[fs.FileSystem, str]:
    """Return the filesystem and path for a Hadoop-style location, which is unescaped and may use s3a or s3n."""
    local_path = re.sub(r"^file:(//)?", "", folder)
    if "://" not in local_path:
        return fs.LocalFileSystem(), posixpath.abspath(local_path)
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", folder))


def require_empty_folder(folder: str) -> None:
    """Raise ``FileExistsError`` if ``folder`` is not empty, to avoid mixing new output with existing files."""
    filesystem, path = _get_filesystem(folder)
    if filesystem.get_file_info(fs.FileSelector(path, allow_not_found=True)):
        raise FileExistsError(f"{folder} is not empty")


@contextmanager
def create_file(uri: str) -> Iterator[pa.NativeFile]:
    """Write a file atomically. A task that fails mid-write leaves only a hidden temporary file."""
    folder, name = posixpath.split(uri)
    filesystem, path = _get_filesystem(folder)
    filesystem.create_dir(path)
    temp_path = f"{path}/.draft-{uuid.uuid4().hex}"
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    filesystem.move(temp_path, f"{path}/{name}")


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    folder, name = posixpath.split(uri)
    filesystem, path = _get_filesystem(folder)
    return filesystem.open_input_file(f"{path}/{name}")


def read_range(uri: str, offset: int, length: int) -> bytes:
    """Read exactly ``length`` bytes at ``offset``, raising ``EOFError`` on a short read."""
    with open_file(uri) as stream:
        data = stream.read_at(length, offset)
    if len(data) != length:
        raise EOFError(f"{uri} ends before byte {offset + length}")
    return data
