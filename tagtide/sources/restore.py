"""Restore files stored as dataset table rows, with their content unchanged, for use as job input."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Row

from tagtide.sources.archives import archive_file_name
from tagtide.sources.files import TaskFolder
from tagtide.storage.folder import Folder


def restore_lines(
    lines: DataFrame, column: str, output_dir: str, compression: str = "none"
) -> None:
    """Write ``column`` to text files in a new directory, one line per row."""
    lines.select(column).write.text(output_dir, compression=compression)


def restore_archives(archive_files: DataFrame, output_dir: str) -> None:
    """Write each archive's ``content`` to a file named after its ``archive_name``."""
    uri = Folder(archive_files.sparkSession, output_dir).uri

    def write_partition(archives: Iterable[Row]) -> None:
        folder = TaskFolder(uri)
        for archive in archives:
            with folder.create(archive_file_name(archive.archive_name)) as file:
                file.write(archive.content)

    archive_files.select("archive_name", "content").foreachPartition(write_partition)
