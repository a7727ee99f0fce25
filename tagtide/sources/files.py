"""Executor-side file access for operations that Spark's file sources do not support.

These include seeking within a file, loading a whole file over 2 GB, listing empty files and naming output files.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from tagtide.tasks import flat_map_rows

_SIDECAR_FILE_PATTERN = re.compile(r"\..+\.(crc|partial)")


class TaskFolder:
    """Executor-side access to a shared directory, identified by its fully qualified Hadoop URI."""

    def __init__(self, uri: str):
        scheme, _, location = uri.partition(":")
        if scheme == "file":
            self._files = fs.LocalFileSystem()
            self._path = "/" + location.lstrip("/")
        else:
            scheme = "s3" if scheme == "s3a" else scheme
            self._files, self._path = fs.FileSystem.from_uri(
                f"{scheme}:{quote(location, safe='/:@')}"
            )

    def files(self) -> Iterator[tuple[str, int]]:
        """Yield the name and size of each file (non-recursive), skipping checksum and partial files."""
        entries = self._files.get_file_info(
            fs.FileSelector(self._path, allow_not_found=True)
        )
        for entry in entries:
            if entry.is_file and not _SIDECAR_FILE_PATTERN.fullmatch(entry.base_name):
                yield entry.base_name, entry.size

    def size(self, name: str) -> int | None:
        """Return the file size in bytes, or ``None`` if there is no such file."""
        entry = self._files.get_file_info(self._child(name))
        return entry.size if entry.is_file else None

    def open(self, name: str) -> pa.NativeFile:
        """Open a file for random-access reads."""
        return self._files.open_input_file(self._child(name))

    @contextmanager
    def create(self, name: str) -> Iterator[pa.NativeFile]:
        """Write to a temporary file and rename it on success, so a failed task never leaves a partial target file."""
        target_path = self._child(name)
        temp_path = self._child(f".{uuid.uuid4().hex}.partial")
        self._files.create_dir(self._path)
        with self._files.open_output_stream(temp_path, compression=None) as stream:
            yield stream
        self._files.move(temp_path, target_path)

    def _child(self, name: str) -> str:
        if not is_valid_file_name(name):
            raise ValueError(f"{name!r} cannot be the name of a file in {self._path}")
        return f"{self._path}/{name}"


def is_valid_file_name(name: str) -> bool:
    """Return whether ``name`` is a valid base name. Guards against path traversal by names from input data."""
    return (
        name not in ("", ".", "..")
        and "/" not in name
        and "\0" not in name
        and len(name.encode()) <= 255
    )


def list_folder(spark: SparkSession, uri: str) -> DataFrame:
    """List ``file_name`` and ``size_bytes`` for each file in a directory (non-recursive), including empty files."""
    return flat_map_rows(
        spark.range(1, numPartitions=1),
        lambda _: TaskFolder(uri).files(),
        "file_name STRING, size_bytes BIGINT",
    )
