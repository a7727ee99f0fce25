"""Hourly counts, ``(keyword, hour_start, mentions)``: the base table for all downstream processing.

Counts are partially aggregated in each task and shuffled by keyword *and* hour, so even a hashtag in a third of all
posts yields one row per hour. Downstream keyword groups are bounded by the time range, not by post volume.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagtide.functions.evaluation import with_pushdown_barrier
from tagtide.functions.labels import day_key, day_label, time_of_day
from tagtide.functions.series import collect_series, series_to_labelled_points
from tagtide.functions.text import hashtag_text
from tagtide.functions.times import day_of, floor_hour, wall_clock
from tagtide.operators.posts import LANGUAGE, eligible_posts, mentions
from tagtide.spans import ALL_TIME, HORIZON_HOURS, Span


def count_mentions(mention_rows: DataFrame, *group_cols: Column | str) -> DataFrame:
    """Count rows as ``mentions``, grouped by ``group_cols``."""
    return mention_rows.groupBy(*group_cols).agg(F.count("*").alias("mentions"))


def sum_mentions(counts: DataFrame, *group_cols: Column | str) -> DataFrame:
    """Sum ``mentions``, grouped by ``group_cols``."""
    return counts.groupBy(*group_cols).agg(F.sum("mentions").alias("mentions"))


def hourly_counts(
    posts: DataFrame, language: str = LANGUAGE, span: Span = ALL_TIME
) -> DataFrame:
    """Count mentions per keyword and hour. Hours with no mentions are omitted."""
    return count_mentions(mentions(posts, language, span), "keyword", "hour_start")


def hourly_counts_with_post_totals(
    posts: DataFrame, language: str = LANGUAGE, time_format: str | None = None
) -> DataFrame:
    """Return hourly counts with a ``posts`` column that counts each eligible post once, under its first hashtag.

    Unparseable timestamps are grouped under a null hour, and hashtags with no text under a null keyword.
    """
    parsed = with_pushdown_barrier(
        eligible_posts(posts, language),
        "posted_at",
        wall_clock("created_at", time_format),
    )
    keywords = F.posexplode(hashtag_text(F.col("hashtags"))).alias("place", "keyword")
    grouped = parsed.select(
        floor_hour("posted_at").alias("hour_start"), keywords
    ).groupBy("keyword", "hour_start")
    return grouped.agg(
        F.count("*").alias("mentions"), F.count_if(F.col("place") == 0).alias("posts")
    )


def daily_counts(
    posts: DataFrame, language: str = LANGUAGE, span: Span = ALL_TIME
) -> DataFrame:
    """Count mentions per keyword and ``post_day``. Days with no mentions are omitted."""
    return count_mentions(
        mentions(posts, language, span),
        "keyword",
        day_of("posted_at").alias("post_day"),
    )


def merge_hourly_counts(counts: DataFrame) -> DataFrame:
    """Merge the hourly counts of several loads."""
    return sum_mentions(counts, "keyword", "hour_start")


def explode_horizons(df: DataFrame, as_of: datetime) -> DataFrame:
    """Repeat each row for every ``horizon`` ending at ``as_of`` that contains its ``hour_start``."""
    horizons = [
        F.when(Span.of_horizon(name, as_of).contains("hour_start"), name)
        for name in HORIZON_HOURS
    ]
    return df.withColumn("horizon", F.explode(F.array(*horizons))).filter(
        "horizon IS NOT NULL"
    )


def union_with_label(
    label_col: str, dfs_by_label: Mapping[str, DataFrame]
) -> DataFrame:
    """Union DataFrames with the same schema, prepending a ``label_col`` column that identifies each source."""
    labelled_dfs = (
        df.select(F.lit(label).alias(label_col), "*")
        for label, df in dfs_by_label.items()
    )
    return reduce(DataFrame.unionByName, labelled_dfs)


def summarize_activity(
    counts: DataFrame, group_cols: Sequence[str] = ("keyword",)
) -> DataFrame:
    """Return each group's total ``mentions``, ``active_hours``, ``first_hour`` and ``last_hour``."""
    return counts.groupBy(*group_cols).agg(
        F.sum("mentions").alias("mentions"),
        F.count("*").alias("active_hours"),
        F.min("hour_start").alias("first_hour"),
        F.max("hour_start").alias("last_hour"),
    )


def keyword_series(
    counts: DataFrame, group_cols: Sequence[str] = ("keyword",)
) -> DataFrame:
    """Collect each group's hourly counts into one time-ordered ``series``."""
    # There is already one row per hour, so partial aggregation would not reduce the shuffle size.
    return (
        counts.repartition(*group_cols)
        .groupBy(*group_cols)
        .agg(collect_series().alias("series"))
    )


def with_point_number(
    counts: DataFrame, group_cols: Sequence[str] = ("keyword",)
) -> DataFrame:
    """Add ``point_no``, the 1-based row number in time order within each group."""
    # Spark sorts fastest when the leading sort column has high cardinality.
    window = Window.partitionBy(
        *sorted(group_cols, key=lambda name: name != "keyword")
    ).orderBy("hour_start")
    return counts.withColumn("point_no", F.row_number().over(window).cast("long"))


def build_day_documents(counts: DataFrame) -> DataFrame:
    """Build week-tier documents from hourly counts: a ``day_key``, its ``points`` by time of day and their sum."""
    partitioned = counts.withColumn("day", day_of("hour_start")).repartition(
        "keyword", "day"
    )
    daily = partitioned.groupBy("keyword", "day").agg(
        collect_series().alias("series"), F.sum("mentions").alias("mentions")
    )
    return daily.select(
        day_key("keyword", day_label("day")).alias("day_key"),
        series_to_labelled_points("series", time_of_day).alias("points"),
        "mentions",
    )
