"""Pre-load completeness checks. Missing input would otherwise be indistinguishable from a falling trend."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagtide.functions.text import archive_day, extract_archive_source
from tagtide.sources.archives import ArchiveFolder
from tagtide.workspace import materialize


def audit_archive_manifest(
    manifest: DataFrame, archives: ArchiveFolder, files: DataFrame | None = None
) -> DataFrame:
    """Return each listed or downloaded archive's ``status``: ``missing``, ``unreadable``, ``unlisted`` or ``ok``.

    ``files`` holds each download's ``archive_name`` and ``size_bytes``. It defaults to a listing of the folder.
    """
    if files is None:
        files = materialize(archives.files(), "listing")
    joined = manifest.join(
        files.join(archives.inspect(files), "archive_name", "left"),
        "archive_name",
        "full",
    )
    return joined.selectExpr(
        "archive_name",
        "coalesce(times_listed, 0) AS times_listed",
        """CASE WHEN size_bytes IS NULL THEN 'missing' WHEN shards IS NULL THEN 'unreadable'
                WHEN times_listed IS NULL THEN 'unlisted' ELSE 'ok' END AS status""",
        "size_bytes",
        "shards",
        "bad_shards",
    )


def find_missing_day_ranges(manifest: DataFrame, downloaded: DataFrame) -> DataFrame:
    """Find date ranges with no listed and downloaded archive, between each source's first and last listed day."""
    listed = (
        manifest.join(
            downloaded.selectExpr("archive_name", "true AS covered"),
            "archive_name",
            "left",
        )
        .select(
            extract_archive_source("archive_name").alias("source"),
            archive_day("archive_name").alias("day"),
            "covered",
        )
        .filter("day IS NOT NULL")
    )
    # Gap boundaries are the covered days, plus a sentinel one day beyond each end of the source's range.
    source_window = Window.partitionBy("source").orderBy("day")
    boundaries = F.array(
        F.when(F.lag("day").over(source_window).isNull(), F.date_sub("day", 1)),
        F.when(F.col("covered"), F.col("day")),
        F.when(F.lead("day").over(source_window).isNull(), F.date_add("day", 1)),
    )
    boundary_days = listed.withColumn("fences", boundaries).select(
        "source", F.explode(F.array_compact("fences")).alias("day")
    )
    return (
        boundary_days.withColumn("next_day", F.lead("day").over(source_window))
        .selectExpr("source", "day + 1 AS gap_start", "next_day - 1 AS gap_end")
        .withColumn("gap_days", F.expr("datediff(gap_end, gap_start) + 1L"))
        .filter("gap_days > 0")
    )
