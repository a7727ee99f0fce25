"""Queries on the post feed: each transformation from raw posts to hourly counts, plus feed quality audits."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtide.analytics import feed_audit
from tagtide.functions import labels
from tagtide.functions.text import hashtag_text
from tagtide.functions.times import wall_clock
from tagtide.operators import posts as steps
from tagtide.operators.posts import LANGUAGE, query_posts
from tagtide.plans.setup import AS_OF, post_counts
from tagtide.sources.dataset import read_table

_ELIGIBLE_POSTS = """
    SELECT DISTINCT id, created_at, lang, entities.hashtags
    FROM feed
    WHERE lang = :language AND size(entities.hashtags) > 0
"""
_HOURLY_COUNTS = f"""
    WITH eligible AS ({_ELIGIBLE_POSTS}),
         labelled AS (SELECT post_hour_label(created_at) AS hour_label, hashtags FROM eligible),
         uses AS (SELECT hashtag_text(tag) AS keyword, hour_label FROM labelled LATERAL VIEW explode(hashtags) AS tag)
    SELECT keyword, hour_label, count(*) AS mentions FROM uses GROUP BY keyword, hour_label
"""
_LANGUAGES = """
    SELECT lang, count(*) AS deliveries, count_if(size(entities.hashtags) > 0) AS tagged FROM feed GROUP BY lang
"""
_DELIVERIES_PER_HOUR = """
    WITH labelled AS (SELECT post_hour_label(created_at) AS hour_label FROM feed)
    SELECT hour_label, count(*) AS deliveries FROM labelled GROUP BY hour_label
"""
_USES_PER_KEYWORD = """
    WITH uses AS (SELECT hashtag_text(tag) AS keyword FROM feed LATERAL VIEW explode(entities.hashtags) AS tag)
    SELECT keyword, count(*) AS uses FROM uses GROUP BY keyword
"""


def project_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each delivered post to the four columns used by the load jobs."""
    return steps.project_posts(read_table(spark, data_dir, "posts"))


def filter_language(
    spark: SparkSession, data_dir: str, language: str = LANGUAGE
) -> DataFrame:
    """Filter delivered posts by exact language match."""
    return steps.in_language(project_posts(spark, data_dir), language)


def filter_has_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return delivered posts with at least one hashtag, in any language."""
    return steps.filter_has_hashtags(project_posts(spark, data_dir))


def distinct_posts(
    spark: SparkSession, data_dir: str, language: str = LANGUAGE
) -> DataFrame:
    """Return the deduplicated posts that are eligible for loading."""
    return steps.eligible_posts(read_table(spark, data_dir, "posts"), language)


def eligible_posts(
    spark: SparkSession, data_dir: str, language: str = LANGUAGE
) -> DataFrame:
    """Select the posts that are eligible for loading, using SQL on the feed view."""
    return query_posts(
        read_table(spark, data_dir, "posts"), _ELIGIBLE_POSTS, {"language": language}
    )


def explode_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each eligible post into one row per hashtag element."""
    return steps.explode_tags(distinct_posts(spark, data_dir)).select(
        "id", "created_at", "tag_position", "tag.*"
    )


def tag_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the verbatim keyword from every delivered hashtag element."""
    tags = steps.explode_tags(project_posts(spark, data_dir))
    return tags.select(
        "id", "tag_position", hashtag_text(F.col("tag")).alias("keyword")
    )


def parse_created_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each delivered post's ``created_at`` as a wall-clock timestamp, or null if it is unparseable."""
    return read_table(spark, data_dir, "posts").select(
        "id", "created_at", wall_clock("created_at").alias("posted_at")
    )


def hour_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hour start and hour label of every delivered post with a valid timestamp."""
    timestamped_posts = steps.with_post_time(read_table(spark, data_dir, "posts"))
    return timestamped_posts.select(
        "id",
        "created_at",
        "hour_start",
        labels.hour_label("hour_start").alias("hour_label"),
    )


def derive_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keyword and hour of every mention."""
    return steps.mentions(read_table(spark, data_dir, "posts")).select(
        "keyword", "hour_start"
    )


def hashtag_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every mention with its post ID, timestamp, and the hour label and day key used for storage."""
    return steps.mentions(read_table(spark, data_dir, "posts")).select(
        "id",
        "tag_position",
        "keyword",
        "posted_at",
        labels.hour_label("posted_at").alias("hour_label"),
        labels.day_key("keyword", labels.day_label("posted_at")).alias("day_key"),
    )


def hourly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count mentions per keyword and hour."""
    return post_counts(spark, data_dir)


def day_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly counts with their hour and day labels."""
    hour_label_col = labels.hour_label("hour_start")
    return post_counts(spark, data_dir).select(
        "keyword",
        hour_label_col.alias("hour_label"),
        labels.day_of_hour_label(hour_label_col).alias("day_label"),
        "mentions",
    )


def day_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly counts with the key of the corresponding keyword's day document."""
    day_key_col = labels.day_key("keyword", "day_label").alias("day_key")
    return day_label(spark, data_dir).select(day_key_col, "hour_label", "mentions")


def hourly_counts_sql(
    spark: SparkSession, data_dir: str, language: str = LANGUAGE
) -> DataFrame:
    """Compute hourly counts with both SQL UDFs, including groups for null keywords and unparseable timestamps."""
    return query_posts(
        read_table(spark, data_dir, "posts"), _HOURLY_COUNTS, {"language": language}
    )


def sql_over_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total deliveries and deliveries with hashtags per language, using SQL on the feed view."""
    return query_posts(read_table(spark, data_dir, "posts"), _LANGUAGES)


def deliveries_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count deliveries per hour using the ``post_hour_label`` SQL UDF."""
    return query_posts(read_table(spark, data_dir, "posts"), _DELIVERIES_PER_HOUR)


def uses_per_keyword(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count keyword occurrences across deliveries in all languages using the ``hashtag_text`` SQL UDF."""
    return query_posts(read_table(spark, data_dir, "posts"), _USES_PER_KEYWORD)


def duplicate_post_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report redelivered posts and whether their duplicates differ or span multiple batches."""
    return feed_audit.find_redelivered_posts(read_table(spark, data_dir, "posts"))


def batch_lateness_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report post arrival delays for each daily batch."""
    return feed_audit.compute_batch_lateness(
        read_table(spark, data_dir, "posts"),
        read_table(spark, data_dir, "load_batches"),
    )


def feed_outages(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF, days: int = 63
) -> DataFrame:
    """Find consecutive hours of abnormally low feed volume, which make every hashtag appear to decline."""
    return feed_audit.detect_outages(read_table(spark, data_dir, "posts"), as_of, days)
