"""Storage audits: count reconciliation, capped-count detection and compression statistics."""

from __future__ import annotations

from collections.abc import Iterator

from pyarrow import parquet
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagtide.sources.files import TaskFolder
from tagtide.storage.tiers import CountTier
from tagtide.tasks import flat_map_rows


def reconcile_hourly_counts(
    history_counts: DataFrame, week_counts: DataFrame
) -> DataFrame:
    """Return the mismatches between two hourly count tables, classified in the ``problem`` column."""
    joined = history_counts.withColumnRenamed("mentions", "history_mentions").join(
        week_counts.withColumnRenamed("mentions", "week_mentions"),
        ["keyword", "hour_start"],
        "full",
    )
    mismatch_type = F.expr("""CASE WHEN week_mentions IS NULL THEN 'missing_in_week'
                WHEN history_mentions IS NULL THEN 'missing_in_history'
                WHEN history_mentions != week_mentions THEN 'count_differs' END""")
    return joined.withColumn("problem", mismatch_type).filter("problem IS NOT NULL")


def find_capped_keywords(
    counts: DataFrame, min_ceiling: int = 20, min_hours: int = 3
) -> DataFrame:
    """Find keywords whose hourly counts are capped by a collector's limit, which flattens their trend.

    Uncapped counts become less frequent near their maximum. A keyword is flagged if its maximum (``ceiling``) is
    at least ``min_ceiling``, occurs at least ``min_hours`` times, and outnumbers the three values below it combined.
    """
    distance_to_max = F.max("mentions").over(Window.partitionBy("keyword")) - F.col(
        "mentions"
    )
    return (
        counts.withColumn("below", distance_to_max)
        .groupBy("keyword")
        .agg(
            F.expr("max(mentions) AS ceiling"),
            F.expr("count(*) AS active_hours"),
            F.expr("count_if(below = 0) AS capped_hours"),
            F.expr("max(hour_start) FILTER (WHERE below = 0) AS last_capped_hour"),
            F.expr("count_if(below BETWEEN 1 AND 3) AS near_hours"),
        )
        .filter(
            f"ceiling >= {min_ceiling:d} AND capped_hours >= {min_hours:d} AND capped_hours > near_hours"
        )
        .drop("near_hours")
    )


def build_storage_report(tier: CountTier) -> DataFrame:
    """Summarise a tier in one row: the ``codec`` in its Parquet footers, totals from its data and ``stored_bytes``."""
    counts = tier.counts()
    folders = counts.sparkSession.createDataFrame(
        [(path,) for path in tier.table.paths()], "folder STRING"
    )
    file_stats = flat_map_rows(folders, _read_footers, "codec STRING, size BIGINT")
    keyword_stats = counts.groupBy("keyword").agg(
        F.count("*").alias("hours"), F.sum("mentions").alias("mentions")
    )
    # Empty files have no codec in their metadata.
    file_codecs = F.nullif(
        F.array_join(F.sort_array(F.collect_set("codec")), ","), F.lit("")
    )
    return keyword_stats.unionByName(file_stats, allowMissingColumns=True).agg(
        F.coalesce(file_codecs, F.lit(tier.codec)).alias("codec"),
        F.expr("coalesce(sum(hours), 0) AS n_rows"),
        F.expr("count(keyword) AS n_keywords"),
        F.expr("coalesce(sum(mentions), 0) AS mentions"),
        F.expr("coalesce(sum(size), 0) AS stored_bytes"),
    )


def _read_footers(uri: str) -> Iterator[tuple]:
    folder = TaskFolder(uri)
    for name, size in folder.files():
        with folder.open(name) as file:
            footer = parquet.read_metadata(file)
        yield (
            footer.row_group(0).column(0).compression.lower()
            if footer.num_row_groups
            else None
        ), size
