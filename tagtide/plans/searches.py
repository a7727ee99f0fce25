"""Queries that serve logged trend search requests from the day, week and history stores."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tagtide.jobs import loads, serving
from tagtide.operators import cache, searches
from tagtide.operators.patterns import match_patterns, pattern_trends
from tagtide.plans.setup import AS_OF, create_deployment
from tagtide.sources.dataset import read_table
from tagtide.sources.documents import history_counts, week_counts, week_points
from tagtide.spans import Span


def serve_day_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve each day-horizon request from the cache as of its request time."""
    requests = read_table(spark, data_dir, "search_requests").filter("horizon = 'day'")
    return searches.answer_from_cache(
        requests, read_table(spark, data_dir, "day_writes")
    )


def cache_hit_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cache hit rate and mean entry age for day-horizon requests under different TTLs."""
    requests = read_table(spark, data_dir, "search_requests").filter("horizon = 'day'")
    return searches.cache_hit_rates(requests, read_table(spark, data_dir, "day_writes"))


def serve_week_trends(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Compute the trend and chart axes of each hashtag in week-horizon requests from its merged day documents."""
    counts = week_counts(
        read_table(spark, data_dir, "week_docs"), Span.of_horizon("week", as_of)
    )
    return searches.answer_keywords(
        _read_requested_keywords(spark, data_dir, "week"), counts
    )


def serve_history_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trend and chart axes of each hashtag in all-history requests from its first history document."""
    return searches.answer_keywords(
        _read_requested_keywords(spark, data_dir, "all"),
        lookup_history(spark, data_dir),
    )


def serve_searches_from_tiers(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Load the posts into three empty tiers and serve all logged search requests from them."""
    settings = replace(
        create_deployment(spark, as_of), searches=f"{data_dir}/search_requests.parquet"
    )
    loads.load_posts(read_table(spark, data_dir, "posts"), settings)
    return serving.answer_searches(spark, settings)


def lookup_day(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the hourly counts cached at ``as_of`` for hashtags in day-horizon requests."""
    snapshot = cache.get_cache_snapshot(
        read_table(spark, data_dir, "day_writes"), as_of
    )
    return cache.writes_to_counts(
        searches.lookup_keywords(
            snapshot, _read_requested_keywords(spark, data_dir, "day")
        )
    )


def lookup_week(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the last week's hourly counts for hashtags in week-horizon requests."""
    counts = week_counts(
        read_table(spark, data_dir, "week_docs"), Span.of_horizon("week", as_of)
    )
    return searches.lookup_keywords(
        counts, _read_requested_keywords(spark, data_dir, "week")
    )


def lookup_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly counts from the first history document of each hashtag in all-history requests."""
    docs = read_table(spark, data_dir, "history_docs")
    return history_counts(
        searches.get_first_documents(
            docs, _read_requested_keywords(spark, data_dir, "all")
        )
    )


def week_pattern_lookup(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Look up week-horizon search terms in pattern mode, where a term also matches as a hashtag suffix."""
    points = week_points(
        read_table(spark, data_dir, "week_docs"), Span.of_horizon("week", as_of)
    )
    return match_patterns(
        _read_requested_keywords(spark, data_dir, "week").selectExpr("keyword AS term"),
        points,
    )


def week_pattern_trends(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Compute the trend and chart axes of each week-horizon search pattern across all matching documents."""
    points = week_points(
        read_table(spark, data_dir, "week_docs"), Span.of_horizon("week", as_of)
    )
    return pattern_trends(
        _read_requested_keywords(spark, data_dir, "week").withColumnRenamed(
            "keyword", "term"
        ),
        points,
    )


def lookup_status(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Report which stores contain each requested hashtag and the fastest one that can serve it."""
    table_names = ("search_requests", "day_writes", "week_docs", "history_docs")
    tables = (read_table(spark, data_dir, name) for name in table_names)
    return searches.lookup_status(*tables, as_of)


def missed_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return search terms with no match in history, with the most likely stored hashtag as a suggestion."""
    counts = history_counts(read_table(spark, data_dir, "history_docs"))
    return searches.missed_searches(
        read_table(spark, data_dir, "search_requests"), counts
    )


def _read_requested_keywords(
    spark: SparkSession, data_dir: str, horizon: str
) -> DataFrame:
    return searches.requested_keywords(
        read_table(spark, data_dir, "search_requests"), horizon
    )
