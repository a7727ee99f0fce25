"""Analytics queries beyond the two-point trend: rankings, time series statistics and co-occurrence."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tagtide.analytics import audiences, daily_series, rankings, rhythms
from tagtide.analytics.joint_use import KeywordCooccurrence
from tagtide.operators.counts import daily_counts
from tagtide.operators.posts import mentions
from tagtide.operators.trends import trends
from tagtide.plans.setup import AS_OF, post_counts
from tagtide.sources.dataset import read_table
from tagtide.spans import WEEK, Span


def top_keywords(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Rank the top 100 hashtags by mentions for the last day, the last week and all history."""
    return rankings.rank_top_keywords(
        mentions(read_table(spark, data_dir, "posts")), as_of
    )


def daily_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top ten hashtags with their previous-day rank and consecutive days on the leaderboard."""
    return rankings.build_daily_leaderboard(
        daily_counts(read_table(spark, data_dir, "posts"))
    )


def week_over_week(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Compare each hashtag's mention count and share in the last week with the prior week."""
    return rankings.compare_week_over_week(read_table(spark, data_dir, "posts"), as_of)


def author_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how concentrated each hashtag's mentions are among its authors."""
    return rankings.compute_author_concentration(read_table(spark, data_dir, "posts"))


def keyword_adoption(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Count new, retained, reactivated and churned authors per hashtag and week."""
    return audiences.compute_weekly_adoption(
        _read_authored_counts(spark, data_dir), as_of
    )


def account_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each account's activity, including days with enough active hours to indicate automation."""
    return audiences.summarize_account_activity(_read_authored_counts(spark, data_dir))


def organic_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hashtag trends, excluding an account's mentions on days when it was flagged as automated."""
    return trends(
        audiences.count_organic_mentions(_read_authored_counts(spark, data_dir))
    )


def moving_averages(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF, weeks: int = 9
) -> DataFrame:
    """Return each hashtag's recent daily counts with 7- and 28-day moving averages and their crossovers."""
    span = Span(as_of - weeks * WEEK, as_of)
    return rhythms.compute_moving_averages(
        daily_counts(read_table(spark, data_dir, "posts"), span=span), span.last_day
    )


def burst_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect hours in which a hashtag's mentions spike above its baseline from the preceding week."""
    return rhythms.detect_burst_hours(post_counts(spark, data_dir))


def weekly_rhythm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each hashtag's day-of-week and hour-of-day seasonality relative to the whole feed."""
    return rhythms.compute_weekly_seasonality(
        mentions(read_table(spark, data_dir, "posts"))
    )


def trend_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the Mann-Kendall trend test on each hashtag's full daily series."""
    return daily_series.compute_trend_significance(*_read_series_input(spark, data_dir))


def trend_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the strongest change point in each hashtag's mean daily mentions."""
    return daily_series.detect_change_points(*_read_series_input(spark, data_dir))


def smoothed_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each hashtag's level and momentum with Holt smoothing and forecast seven days ahead."""
    return daily_series.apply_holt_smoothing(*_read_series_input(spark, data_dir))


def similar_trend_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each sufficiently active hashtag to the hashtag with the most correlated daily series."""
    return daily_series.find_correlated_keywords(*_read_series_input(spark, data_dir))


def keyword_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return co-occurring hashtag pairs and their lift."""
    return KeywordCooccurrence(read_table(spark, data_dir, "posts")).lifts()


def keyword_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group hashtags into topics using connected components over frequently co-occurring pairs."""
    return KeywordCooccurrence(read_table(spark, data_dir, "posts")).topics()


def keyword_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each hashtag's centrality in the co-occurrence graph."""
    return KeywordCooccurrence(read_table(spark, data_dir, "posts")).centrality()


def _read_authored_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return audiences.count_mentions_by_author(read_table(spark, data_dir, "posts"))


def _read_series_input(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, list[date]]:
    loaded_days = daily_series.get_loaded_days(
        read_table(spark, data_dir, "load_batches")
    )
    return daily_counts(read_table(spark, data_dir, "posts")), loaded_days
