"""Queries that read a table as a stream, run a streaming job on all available data and return its output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tagtide.plans.setup import create_deployment_with_shards, read_stored_history
from tagtide.sources.dataset import stream_table
from tagtide.sources.shards import stream_posts
from tagtide.storage.tiers import DayTier, HistoryTier, WeekTier
from tagtide.streaming.reports import (
    LiveBurstAlerts,
    LiveEpisodes,
    LiveSearchAnswers,
    LiveSlidingTop,
    LiveTrends,
)
from tagtide.streaming.tiers import (
    LiveDayCache,
    LiveHistory,
    LiveHourlyCounts,
    LiveWeekTier,
)
from tagtide.workspace import materialize, new_folder


def stream_shards_to_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the history tier as JSON shards arrive in a directory."""
    settings = create_deployment_with_shards(spark, data_dir)
    job = LiveHistory(
        spark,
        new_folder(spark, "live-history"),
        HistoryTier(spark, settings.history_tier),
    )
    return job.catch_up(
        stream_posts(spark, settings.shards, language=job.language, tagged=True)
    )


def stream_hourly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hashtags per hour from the post stream, quarantining rows that arrive more than a day late."""
    return LiveHourlyCounts(spark, new_folder(spark, "live-counts")).catch_up(
        stream_table(spark, data_dir, "posts")
    )


def stream_week_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a rolling seven-day window of day documents from the post stream."""
    root = new_folder(spark, "live-week")
    return LiveWeekTier(spark, root, WeekTier(spark, f"{root}/tier")).catch_up(
        stream_table(spark, data_dir, "posts")
    )


def stream_day_cache(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply a stream of writes to the day cache."""
    root = new_folder(spark, "live-day")
    job = LiveDayCache(spark, root, DayTier(spark, f"{root}/tier"))
    return job.catch_up(stream_table(spark, data_dir, "day_writes"))


def stream_keyword_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each hashtag's trend from the post stream."""
    return LiveTrends(spark, new_folder(spark, "live-trends")).catch_up(
        stream_table(spark, data_dir, "posts")
    )


def stream_sliding_top(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the top ten hashtags over a 24-hour window that slides every six hours."""
    return LiveSlidingTop(spark, new_folder(spark, "live-top")).catch_up(
        stream_table(spark, data_dir, "posts")
    )


def stream_keyword_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each hashtag's streaming mentions, starting a new episode after more than six inactive hours."""
    return LiveEpisodes(spark, new_folder(spark, "live-episodes")).catch_up(
        stream_table(spark, data_dir, "posts")
    )


def stream_burst_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain alerts for hashtags with more mentions in one hour than in the preceding 24 hours."""
    return LiveBurstAlerts(spark, new_folder(spark, "live-alerts")).catch_up(
        stream_table(spark, data_dir, "posts")
    )


def stream_search_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve streaming search requests from the stored history, using each request's horizon and timestamp."""
    history = materialize(
        read_stored_history(spark, data_dir).sortWithinPartitions("hour_start"),
        "history",
    )
    job = LiveSearchAnswers(spark, new_folder(spark, "live-answers"), history)
    return job.catch_up(stream_table(spark, data_dir, "search_requests"))
