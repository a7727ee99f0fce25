"""Staging jobs: extract shards from archives, compact small shards and parse raw lines into typed posts."""

from __future__ import annotations

import hashlib
import io
from collections.abc import Iterator
from typing import BinaryIO

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagtide.functions.text import flat_shard_name, extract_shard_day
from tagtide.operators.posts import POST_KEY_COLUMNS, project_posts
from tagtide.settings import Settings
from tagtide.sources.archives import ArchiveFolder
from tagtide.sources.files import TaskFolder
from tagtide.sources.shards import parse_lines
from tagtide.storage.folder import Folder
from tagtide.storage.outputs import rebalance_and_sort, replace_output
from tagtide.storage.table import LoadTable
from tagtide.workspace import materialize, temporary_table

_CHUNK_BYTES = 1 << 20
# Spark skips files whose name begins with "_" or ".", and a name cannot contain "/", ":" or a control character.
_INVALID_NAME_PATTERN = r"^[_.]|[/:\p{Cntrl}]"
_MAX_NAME_BYTES = 255
_TAG_CHARS = 16
_ORIGINS_SCHEMA = (
    "archive_name STRING, member STRING, flat_name STRING, file_name STRING"
)


def stage_downloads(spark: SparkSession, settings: Settings) -> DataFrame:
    """Extract the archives listed in the manifest into the flat shard directory."""
    return stage_archives(*settings.downloads(spark), settings.location("shards"))


def stage_archives(
    manifest: DataFrame, archives: ArchiveFolder, output_dir: str
) -> DataFrame:
    """Copy each shard of the manifest's readable archives unchanged into a flat directory and return the file listing.

    Shards are written atomically and skipped if already staged with the same digest, so a rerun resumes after a
    failure and updates shards changed by a new download. Each shard is stored under its ``flat_name``. If that name
    collides or is invalid, ``file_name`` is prefixed with a hash of the archive and member names. File names are
    recorded in the hidden ``_origins`` table before the files are written, and never change.
    """
    spark = manifest.sparkSession
    target_uri = Folder(spark, output_dir).create().uri
    origins = LoadTable(spark, f"{target_uri}/_origins", _ORIGINS_SCHEMA)

    def stage_shard(
        shard: BinaryIO, archive_name: str, member: str, flat_name: str, file_name: str
    ) -> Iterator[tuple]:
        staging_dir = TaskFolder(target_uri)
        digest = _digest_if_staged(shard, staging_dir, file_name) or _copy_shard(
            shard, staging_dir, file_name
        )
        yield archive_name, member, flat_name, file_name, staging_dir.size(
            file_name
        ), digest

    with temporary_table(
        _assign_file_names(archives.shards(manifest), origins.read()), "named"
    ) as shards:
        if not shards.filter("new").isEmpty():
            origins.put(f"run-{len(origins.loads())}", shards.filter("new"))
        staged = archives.visit(
            shards.drop("new"),
            stage_shard,
            f"{_ORIGINS_SCHEMA}, size_bytes BIGINT, sha256 STRING",
        )
        return materialize(staged, "staged")


def compact_lines(lines: DataFrame, path: str) -> DataFrame:
    """Compact shard lines into large files partitioned by ``archive_day``. Overwrite ``path`` and read it back."""
    lineage_cols = [name for name in ("shard", "line_no") if name in lines.columns]
    dated_lines = lines.withColumn("archive_day", extract_shard_day("shard"))
    return replace_output(
        rebalance_and_sort(dated_lines, ["archive_day"], lineage_cols),
        path,
        ["archive_day"],
    )


def summarize_shards(compacted_lines: DataFrame) -> DataFrame:
    """Return the line count, last line number and total line bytes for each shard in the compacted data."""
    return compacted_lines.groupBy("shard", "archive_day").agg(
        F.count("*").alias("n_lines"),
        F.max("line_no").alias("last_line_no"),
        F.sum(F.octet_length("line")).alias("line_bytes"),
    )


def ingest_lines(lines: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Parse raw lines, write them to ``path`` and return the stored typed posts and quarantined lines.

    Both are written in a single pass and commit, to the partitions ``kind=post`` and ``kind=malformed``.
    """
    lineage_cols = [name for name in lines.columns if name != "line"]
    parsed = project_posts(parse_lines(lines), [*lineage_cols, "line", "kind"]).filter(
        "kind IN ('post', 'malformed')"
    )
    records = parsed.withColumn(
        "line", F.expr("CASE WHEN kind = 'malformed' THEN line END")
    )
    stored = replace_output(records, path, ["kind"])
    return (
        stored.filter("kind = 'post'").select(*lineage_cols, *POST_KEY_COLUMNS),
        stored.filter("kind = 'malformed'").select(*lineage_cols, "line"),
    )


def _assign_file_names(shards: DataFrame, origins: DataFrame) -> DataFrame:
    """Add ``flat_name``, ``file_name`` and a ``new`` flag for names not yet recorded in ``origins``."""
    flat_name = F.col("flat_name")
    named_shards = shards.withColumn(
        "flat_name", flat_shard_name("archive_name", "member")
    )
    joined = named_shards.join(
        origins.drop("load_id"), ["archive_name", "member", "flat_name"], "full"
    )
    has_collision = F.count("*").over(Window.partitionBy("flat_name")) > 1
    needs_prefix = (
        has_collision
        | flat_name.rlike(_INVALID_NAME_PATTERN)
        | (F.octet_length(flat_name) > _MAX_NAME_BYTES)
    )
    hash_prefix = F.left(
        F.sha2(F.to_json(F.array("archive_name", "member")), 256), F.lit(_TAG_CHARS)
    )
    max_bytes = _MAX_NAME_BYTES - _TAG_CHARS - 1
    suffix = F.when(F.octet_length(flat_name) <= max_bytes, flat_name).otherwise(
        F.right(flat_name, F.lit(max_bytes // 4))
    )
    prefixed_name = F.regexp_replace(
        F.concat_ws("-", hash_prefix, suffix), _INVALID_NAME_PATTERN, "_"
    )
    file_name = F.coalesce(
        "file_name", F.when(needs_prefix, prefixed_name).otherwise(flat_name)
    )
    return joined.withColumns(
        {"new": F.isnull("file_name"), "file_name": file_name}
    ).filter("position IS NOT NULL")


def _digest_if_staged(
    shard: BinaryIO, staging_dir: TaskFolder, file_name: str
) -> str | None:
    if staging_dir.size(file_name) != shard.seek(0, io.SEEK_END):
        return None
    shard.seek(0)
    with staging_dir.open(file_name) as file:
        digest = hashlib.file_digest(file, "sha256").hexdigest()
    return (
        digest if digest == hashlib.file_digest(shard, "sha256").hexdigest() else None
    )


def _copy_shard(shard: BinaryIO, staging_dir: TaskFolder, file_name: str) -> str:
    shard.seek(0)
    digest = hashlib.sha256()
    with staging_dir.create(file_name) as file:
        while chunk := shard.read(_CHUNK_BYTES):
            digest.update(chunk)
            file.write(chunk)
    return digest.hexdigest()
