"""The default as-of time for queries, and helpers that create deployments seeded from a dataset."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tagtide.operators.counts import hourly_counts
from tagtide.settings import Settings
from tagtide.sources.dataset import read_table
from tagtide.sources.documents import history_counts
from tagtide.sources.restore import restore_archives, restore_lines
from tagtide.tasks import ensure_scan_parallelism, run_concurrently
from tagtide.workspace import new_folder

AS_OF = datetime(2024, 4, 1)
IMPORTED = "imported"


def post_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly mention counts from the dataset's posts."""
    return hourly_counts(read_table(spark, data_dir, "posts"))


def read_stored_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the hourly counts from the dataset's history documents."""
    return history_counts(read_table(spark, data_dir, "history_docs"))


def read_raw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the dataset's raw shard lines with enough partitions to parse them in parallel."""
    return ensure_scan_parallelism(read_table(spark, data_dir, "shard_lines"))


def create_deployment(spark: SparkSession, as_of: datetime = AS_OF) -> Settings:
    """Create an empty deployment and return the settings read back from its settings file."""
    root = new_folder(spark, "deployment")
    path_fields = (
        "history_tier",
        "week_tier",
        "day_tier",
        "shards",
        "manifest",
        "archives",
    )
    settings = Settings(
        as_of,
        f"{as_of:%Y-%m-%d-%H}",
        **{name: f"{root}/{name}" for name in path_fields},
    )
    settings.save(spark, f"{root}/settings.json")
    return Settings.load(spark, f"{root}/settings.json")


def create_deployment_with_shards(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    *tier_loaders: Callable[[Settings], object],
) -> Settings:
    """Create a deployment with the dataset's raw lines as bz2 shards, running ``tier_loaders`` concurrently."""
    settings = create_deployment(spark, as_of)
    run_concurrently(
        spark,
        lambda: restore_lines(
            read_raw_lines(spark, data_dir), "line", settings.shards, "bzip2"
        ),
        *(partial(loader, settings) for loader in tier_loaders),
    )
    return settings


def create_deployment_with_archives(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> Settings:
    """Create a deployment with the dataset's manifest and archives restored as files."""
    settings = create_deployment(spark, as_of)
    run_concurrently(
        spark,
        lambda: restore_lines(
            read_table(spark, data_dir, "manifest_lines"), "entry", settings.manifest
        ),
        lambda: restore_archives(
            read_table(spark, data_dir, "archive_files"), settings.archives
        ),
    )
    return settings
