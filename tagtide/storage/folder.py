"""Access to markers and other small files alongside a table, using the session's configured file system."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from py4j.java_gateway import is_instance_of
from pyspark.sql import SparkSession

_FILTER_FILE_SYSTEM_CLASS = "org.apache.hadoop.fs.FilterFileSystem"

# Folders created by this process. Nothing outside them is ever deleted.
_made: set[str] = set()


class Folder:
    """A folder on the session's Hadoop file system. Names are relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        root = self._path_class(str(path))
        self._files = root.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.uri: str = self._files.makeQualified(root).toString()
        # Bypass Hadoop's local checksum sidecar files, which an interrupted write could leave out of sync with the data.
        if self.uri.startswith("file:") and is_instance_of(
            spark._sc._gateway, self._files, _FILTER_FILE_SYSTEM_CLASS
        ):
            self._files = self._files.getRawFileSystem()

    def create(self) -> Folder:
        """Create the folder if it does not exist."""
        self._files.mkdirs(self._path_class(self.uri))
        return self

    def matching(self, pattern: str) -> list[str]:
        """Return the sorted names that match a glob pattern."""
        statuses = self._files.globStatus(self._path(pattern)) or ()
        return sorted(
            status.getPath().toString().removeprefix(f"{self.uri}/")
            for status in statuses
        )

    def read_text(self, name: str) -> str | None:
        """Read a small text file, or return ``None`` if it does not exist."""
        path = self._path(name)
        if not self._files.exists(path):
            return None
        with closing(self._files.open(path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, name: str, text: str = "") -> None:
        """Create or overwrite a small text file."""
        with closing(self._files.create(self._path(name), True)) as stream:
            stream.write(text.encode())

    def new_child(self, prefix: str) -> str:
        """Generate a unique subfolder name and register it as owned by this process, without creating the folder."""
        name = f"{prefix}-{uuid.uuid4().hex}"
        _made.add(f"{self.uri}/{name}")
        return name

    def release(self, name: str) -> None:
        """Delete a folder at or under a :meth:`new_child` of this process. Folders from other runs are left intact."""
        child, *subpath_parts = name.split("/")
        if f"{self.uri}/{child}" in _made and ".." not in subpath_parts:
            self._files.delete(self._path(name), True)
            _made.discard(f"{self.uri}/{name}")

    @contextmanager
    def temporary_child(self, prefix: str) -> Iterator[str]:
        """Create a uniquely named subfolder and delete it when the ``with`` block exits."""
        name = self.new_child(prefix)
        self._files.mkdirs(self._path(name))
        try:
            yield name
        finally:
            self.release(name)

    def _path(self, name: str):
        return self._path_class(f"{self.uri}/{name}")
