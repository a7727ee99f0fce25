"""Transform raw posts into mentions, with one row per hashtag occurrence."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagtide.functions.evaluation import with_pushdown_barrier
from tagtide.functions.routines import register_sql_functions
from tagtide.functions.text import hashtag_text
from tagtide.functions.times import floor_hour, wall_clock
from tagtide.spans import ALL_TIME, Span

LANGUAGE = "en"

# Deduplication key: two records are the same post only if all of these match, including the hashtag indices.
POST_KEY_COLUMNS = ["id", "created_at", "lang", "hashtags"]


def project_posts(posts: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Select the four post key columns and the columns in ``keep``."""
    return posts.select("id", "created_at", "lang", "entities.hashtags", *keep)


def in_language(posts: DataFrame, language: str | None = LANGUAGE) -> DataFrame:
    """Filter to posts whose language code is exactly ``language``; ``None`` accepts any non-null code."""
    return posts.filter(
        F.isnotnull("lang") if language is None else F.col("lang") == language
    )


def filter_has_hashtags(posts: DataFrame) -> DataFrame:
    """Filter projected posts to those with a non-empty ``hashtags`` array."""
    return posts.filter("size(hashtags) > 0")


def tagged_posts(
    posts: DataFrame, language: str | None = LANGUAGE, keep: Sequence[str] = ()
) -> DataFrame:
    """Return the posts in ``language`` that have hashtags, including duplicates."""
    return filter_has_hashtags(in_language(project_posts(posts, keep), language))


def eligible_posts(
    posts: DataFrame, language: str | None = LANGUAGE, keep: Sequence[str] = ()
) -> DataFrame:
    """Return the tagged posts, deduplicated on the post key and the columns in ``keep``."""
    return tagged_posts(posts, language, keep).distinct()


def with_post_time(
    posts: DataFrame, strict: bool = False, time_format: str | None = None
) -> DataFrame:
    """Add ``posted_at`` (wall-clock time) and ``hour_start``.

    Posts with an unparseable timestamp are dropped, or fail the job if ``strict``.
    """
    posted_at = wall_clock("created_at", time_format)
    if strict:
        error_message = F.concat_ws(" ", F.lit("unreadable created_at:"), "created_at")
        posted_at = F.coalesce(posted_at, F.raise_error(error_message))
    timestamped = with_pushdown_barrier(posts, "posted_at", posted_at).filter(
        "posted_at IS NOT NULL"
    )
    return timestamped.withColumn("hour_start", floor_hour("posted_at"))


def explode_tags(posts: DataFrame) -> DataFrame:
    """Explode ``hashtags`` into a 1-based ``tag_position`` and ``tag``, keeping duplicate and null elements."""
    tags = posts.select("*", F.posexplode("hashtags").alias("tag_position", "tag"))
    return tags.withColumn("tag_position", F.expr("tag_position + 1L")).drop("hashtags")


def explode_keywords(posts: DataFrame) -> DataFrame:
    """Explode ``hashtags`` into ``tag_position`` and ``keyword``, dropping hashtags with null text."""
    keywords = explode_tags(posts).withColumn("keyword", hashtag_text(F.col("tag")))
    return keywords.filter("keyword IS NOT NULL").drop("tag")


def mentions(
    posts: DataFrame,
    language: str | None = LANGUAGE,
    span: Span = ALL_TIME,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Extract mentions from the deduplicated posts in ``language`` that were created within ``span``."""
    tagged = tagged_posts(posts, language, keep)
    in_span = span.contains("posted_at")
    if span.start:
        # A span with a lower bound excludes much of the feed, so filter before the shuffle.
        return explode_keywords(with_post_time(tagged).filter(in_span).distinct())
    return explode_keywords(with_post_time(tagged.distinct()).filter(in_span))


def mentions_with_min(
    posts: DataFrame, column: str, language: str | None = LANGUAGE
) -> DataFrame:
    """Extract mentions from deduplicated posts, keeping the minimum of ``column`` across each post's duplicates."""
    tagged = tagged_posts(posts, language, [column])
    return explode_keywords(
        with_post_time(
            tagged.groupBy(*POST_KEY_COLUMNS).agg(F.min(column).alias(column))
        )
    )


def fingerprint_posts(
    posts: DataFrame, language: str | None = LANGUAGE, time_format: str | None = None
) -> DataFrame:
    """Convert each countable record to the compact form used to deduplicate posts across loads.

    The output has ``posted_at``, ``hour_start``, ``keywords`` and ``fingerprint``, a 32-byte hash of the post key.
    """
    fingerprint = F.unhex(F.sha2(F.to_json(F.struct(*POST_KEY_COLUMNS)), 256)).alias(
        "fingerprint"
    )
    keywords = hashtag_text(F.col("hashtags")).alias("keywords")
    timestamped = with_post_time(tagged_posts(posts, language), time_format=time_format)
    return timestamped.select(fingerprint, "posted_at", "hour_start", keywords)


def fingerprinted_mentions(posts: DataFrame) -> DataFrame:
    """Extract mentions from the output of :func:`fingerprint_posts`."""
    exploded = posts.withColumn("keyword", F.explode("keywords")).filter(
        "keyword IS NOT NULL"
    )
    return exploded.drop("fingerprint", "keywords")


def query_posts(
    posts: DataFrame,
    statement: str,
    parameters: Mapping[str, object] | None = None,
    view: str = "feed",
) -> DataFrame:
    """Run SQL over ``posts`` as the temp view ``view``, with the package's SQL functions and ``:parameters``."""
    spark = posts.sparkSession
    register_sql_functions(spark)
    posts.createOrReplaceTempView(view)
    return spark.sql(statement, args=dict(parameters or {}))
