"""Queries on the raw input: the manifest, tar archives and JSON shard lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tagtide.analytics import archive_audit, feed_audit
from tagtide.functions.text import flat_shard_name
from tagtide.jobs import staging
from tagtide.operators.posts import project_posts
from tagtide.plans.setup import (
    create_deployment_with_archives,
    create_deployment_with_shards,
    read_raw_lines,
)
from tagtide.sources.archives import parse_manifest_entries
from tagtide.sources.dataset import read_table
from tagtide.sources.shards import find_shards, read_shard_lines, read_posts
from tagtide.workspace import new_folder


def stage_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the manifest's archives into a flat directory and list each staged shard with its size and checksum."""
    settings = create_deployment_with_archives(spark, data_dir)
    return staging.stage_downloads(spark, settings).drop("file_name")


def archive_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read raw lines from the manifest's archives, numbered per shard, without extracting to disk."""
    manifest, archives = create_deployment_with_archives(spark, data_dir).downloads(
        spark
    )
    return archives.lines(manifest)


def archive_expand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the manifest's archives as ``(archive, member, line)`` rows."""
    return archive_lines(spark, data_dir).selectExpr(
        "archive_name AS archive", "member", "line"
    )


def flatten_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the flattened file name of each shard in the manifest's archives, reading only the tar headers."""
    manifest, archives = create_deployment_with_archives(spark, data_dir).downloads(
        spark
    )
    flat_name_col = flat_shard_name("archive_name", "member").alias("flat_name")
    return archives.shards(manifest).select("archive_name", "member", flat_name_col)


def shard_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the path and size of each shard in the staging directory."""
    return find_shards(spark, _staged_folder(spark, data_dir))


def shard_consolidate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consolidate the staged shard files into one dataset, preserving each line's shard and day."""
    lines = read_shard_lines(spark, _staged_folder(spark, data_dir))
    return staging.compact_lines(lines, new_folder(spark, "consolidated"))


def manifest_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report archives that are missing, unreadable, unlisted or listed twice, with their corrupt shard counts."""
    manifest, archives = create_deployment_with_archives(spark, data_dir).downloads(
        spark
    )
    archive_files = read_table(spark, data_dir, "archive_files")
    archive_sizes = archive_files.selectExpr(
        "archive_name", "bigint(length(content)) AS size_bytes"
    )
    return archive_audit.audit_archive_manifest(manifest, archives, archive_sizes)


def missing_archive_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find date ranges in which a source has no archive that is both listed in the manifest and downloaded."""
    manifest = parse_manifest_entries(read_table(spark, data_dir, "manifest_lines"))
    return archive_audit.find_missing_day_ranges(
        manifest, read_table(spark, data_dir, "archive_files")
    )


def compact_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact small shards into a few files per day and summarize the output by shard."""
    compacted_lines = staging.compact_lines(
        read_table(spark, data_dir, "shard_lines"), new_folder(spark, "compacted")
    )
    return staging.summarize_shards(compacted_lines)


def scan_posts_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read posts from a directory of JSON Lines files using the post schema."""
    return project_posts(
        read_posts(spark, create_deployment_with_shards(spark, data_dir).shards)
    )


def ingest_post_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw lines into a typed posts table and quarantine malformed records."""
    posts, _ = staging.ingest_lines(
        read_raw_lines(spark, data_dir), new_folder(spark, "ingested")
    )
    return posts


def shard_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines a load accepts and rejects per shard, broken down by rejection reason."""
    return feed_audit.count_line_outcomes(read_raw_lines(spark, data_dir))


def post_schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the raw feed's schema, counting the JSON types observed for every nested field."""
    return feed_audit.profile_json_schema(read_raw_lines(spark, data_dir))


def apply_delete_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly counts from raw lines, counting mentions from deleted posts separately."""
    return feed_audit.count_mentions_after_deletes(read_raw_lines(spark, data_dir))


def _staged_folder(spark: SparkSession, data_dir: str) -> str:
    settings = create_deployment_with_archives(spark, data_dir)
    staging.stage_downloads(spark, settings)
    return settings.shards
