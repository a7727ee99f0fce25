"""Readers for daily tar archives of bz2-compressed shards.

Each archive is read in two steps. First, one task scans the tar headers, skipping the content, to index each shard's
byte offset. Batches of adjacent shards are then distributed across the cluster and read by offset, so a very large
archive is decompressed in parallel and never fully loaded into memory.
"""

from __future__ import annotations

import hashlib
import tarfile
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby
from operator import itemgetter
from typing import BinaryIO

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtide.functions.text import strip
from tagtide.sources.compressed import (
    BLOCK_SCHEMA,
    SHARD_SUFFIX,
    explode_blocks,
    is_corrupt,
    read_shard_blocks,
)
from tagtide.sources.files import TaskFolder, is_valid_file_name, list_folder
from tagtide.storage.folder import Folder
from tagtide.tasks import flat_map_rows, repartition_work, map_partitions

_RUN_BYTES = 16 << 20


def parse_manifest_entries(entries: DataFrame) -> DataFrame:
    """Aggregate manifest ``entry`` lines into ``archive_name`` and ``times_listed``, ignoring blank lines."""
    archive_names = entries.select(strip("entry").alias("archive_name")).filter(
        "archive_name != ''"
    )
    return archive_names.groupBy("archive_name").agg(F.count("*").alias("times_listed"))


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Return the archives listed in the manifest at ``path``."""
    return parse_manifest_entries(spark.read.text(path, lineSep="\n").toDF("entry"))


class ArchiveFolder:
    """Download directory for the daily archives."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self.uri = Folder(spark, path).uri

    def files(self) -> DataFrame:
        """Return ``archive_name`` and ``size_bytes`` for each file in the directory."""
        return list_folder(self._spark, self.uri).withColumnRenamed(
            "file_name", "archive_name"
        )

    def index(self, archive_names: DataFrame) -> DataFrame:
        """Return the ``member`` name and byte offset (``position``) of each shard in the given archives.

        Each readable archive also gets one row with a null ``member``. Missing and unreadable archives yield no rows.
        """
        uri = self.uri

        def index_archive(archive_name: str) -> Iterator[tuple]:
            folder, file_name, offsets = (
                TaskFolder(uri),
                archive_file_name(archive_name),
                None,
            )
            if size := folder.size(file_name):
                with folder.open(file_name) as file:
                    offsets = find_shard_offsets(file, size)
            if offsets is not None:
                yield archive_name, None, None
                yield from (
                    (archive_name, member, offset) for member, offset in offsets.items()
                )

        schema = "archive_name STRING, member STRING, position BIGINT"
        return flat_map_rows(
            repartition_work(archive_names.select("archive_name")),
            index_archive,
            schema,
        )

    def shards(self, archive_names: DataFrame) -> DataFrame:
        """Return ``archive_name``, ``member`` and ``position`` for each shard, skipping unreadable archives."""
        return self.index(archive_names).filter("member IS NOT NULL")

    def visit(
        self,
        shard_index: DataFrame,
        read_shard: Callable[..., Iterable[tuple]],
        schema: str,
    ) -> DataFrame:
        """Flat-map ``read_shard`` over the rows of ``shard_index``, which may have extra columns.

        ``read_shard`` receives the compressed shard as a file object (``None`` if the row has no member), followed by
        the row's values except ``position``. An archive is opened once per batch of adjacent shards.
        """
        uri = self.uri

        def read_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
            for archive_name, archive_rows in groupby(rows, itemgetter(1)):
                with TaskFolder(uri).open(archive_file_name(archive_name)) as file:
                    for offset, *values in archive_rows:
                        yield from read_shard(
                            None if offset is None else _open_member_at(file, offset),
                            *values,
                        )

        extra_columns = shard_index.drop("position", "archive_name").columns
        partitioned = repartition_work(
            shard_index, "archive_name", F.expr(f"position div {_RUN_BYTES}")
        )
        ordered = partitioned.sortWithinPartitions("archive_name", "position").select(
            "position", "archive_name", *extra_columns
        )
        return map_partitions(ordered, read_partition, schema)

    def lines(self, archive_names: DataFrame) -> DataFrame:
        """Return each line with its archive name, member and line number, skipping corrupt shards."""

        def read_shard(
            shard: BinaryIO, archive_name: str, member: str
        ) -> Iterator[tuple]:
            return (
                (archive_name, member, *block) for block in read_shard_blocks(shard)
            )

        return explode_blocks(
            self.visit(
                self.shards(archive_names),
                read_shard,
                f"archive_name STRING, member STRING, {BLOCK_SCHEMA}",
            )
        )

    def inspect(self, archive_names: DataFrame) -> DataFrame:
        """Count total (``shards``) and corrupt (``bad_shards``) shards per archive, skipping unreadable archives."""

        def check_shard(shard: BinaryIO | None, archive_name: str) -> Iterator[tuple]:
            yield archive_name, shard and is_corrupt(shard)

        checked = self.visit(
            self.index(archive_names).drop("member"),
            check_shard,
            "archive_name STRING, damaged BOOLEAN",
        )
        return checked.groupBy("archive_name").agg(
            F.count("damaged").alias("shards"),
            F.count_if("damaged").alias("bad_shards"),
        )


def archive_file_name(archive_name: str) -> str:
    """Return ``archive_name`` if it is a valid file name, otherwise its SHA-256 hex digest."""
    return (
        archive_name
        if is_valid_file_name(archive_name)
        else hashlib.sha256(archive_name.encode()).hexdigest()
    )


def find_shard_offsets(
    archive_file: BinaryIO, size_bytes: int
) -> dict[str, int] | None:
    """Map each shard name to the offset of its last occurrence. Return ``None`` for a truncated or invalid tar file."""
    offsets = {}
    try:
        with tarfile.open(
            fileobj=archive_file, mode="r:", encoding="utf-8", errors="replace"
        ) as archive:
            for member in archive:
                # Advancing to the next member would seek past EOF, which raises an error on many file systems.
                if archive.offset > size_bytes:
                    return None
                if member.isreg() and member.name.endswith(SHARD_SUFFIX):
                    offsets[member.name] = member.offset
            archive_file.seek(archive.offset)
    except tarfile.TarError:
        return None
    # tarfile stops silently at a corrupt header, so check that the last member is followed by zero padding.
    return None if any(archive_file.read(tarfile.BLOCKSIZE)) else offsets


def _open_member_at(archive_file: BinaryIO, offset: int) -> BinaryIO:
    archive_file.seek(offset)
    archive = tarfile.TarFile(fileobj=archive_file)
    return archive.extractfile(archive.next())
