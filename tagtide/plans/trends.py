"""Queries that compute hashtag usage trends."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtide.functions import trend
from tagtide.operators import trends
from tagtide.operators.trends import CONVENTIONAL_RULE, STANDARD_RULE, TrendRule
from tagtide.plans.setup import AS_OF, post_counts, read_stored_history
from tagtide.sources.dataset import read_table
from tagtide.spans import WEEK

_ENDS = ["keyword", "baseline", "latest"]


def keyword_trends(
    spark: SparkSession, data_dir: str, rule: TrendRule = STANDARD_RULE
) -> DataFrame:
    """Return the trend direction and percent change of each hashtag's hourly mentions."""
    return trends.trends(post_counts(spark, data_dir), rule=rule)


def series_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the baseline and latest counts used to compute each hashtag's trend."""
    return trends.aggregate_endpoints(post_counts(spark, data_dir))


def trend_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ratio of each hashtag's latest count to its baseline."""
    ratio = trend.trend_ratio(F.col("baseline"), F.col("latest")).alias("ratio")
    return series_endpoints(spark, data_dir).select(*_ENDS, ratio)


def trend_percent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the signed percent change for each hashtag."""
    return keyword_trends(spark, data_dir).select(*_ENDS, "pct_change")


def trend_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each hashtag's count increased or decreased."""
    return keyword_trends(spark, data_dir).select(*_ENDS, "direction")


def trend_non_decreasing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each hashtag's latest count is at least its baseline."""
    return keyword_trends(spark, data_dir).select(*_ENDS, "non_decreasing")


def horizon_trends(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return each hashtag's trend over the last day, the last week and all history."""
    return trends.horizon_trends(post_counts(spark, data_dir), as_of)


def chart_axes(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return chart data for each hashtag and horizon."""
    return trends.horizon_charts(post_counts(spark, data_dir), as_of)


def horizon_divergence(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Detect diverging short-term and long-term trends for hashtags used in the last week."""
    return trends.horizon_divergence(post_counts(spark, data_dir), as_of)


def language_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hashtag trends for each language in the feed."""
    return trends.language_trends(read_table(spark, data_dir, "posts"))


def author_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hashtag trends by distinct authors per hour, so repeated bot posts cannot inflate them."""
    return trends.author_trends(read_table(spark, data_dir, "posts"))


def case_folded_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trends with hashtags grouped case-insensitively."""
    return trends.case_folded_trends(post_counts(spark, data_dir))


def first_point_trends(
    spark: SparkSession, data_dir: str, rule: TrendRule = CONVENTIONAL_RULE
) -> DataFrame:
    """Return each stored hashtag's multi-year trend since its first point, reporting ties as ``not changed``."""
    hour_bounds = [
        F.min("hour_start").alias("first_hour"),
        F.max("hour_start").alias("last_hour"),
    ]
    return trends.trends(
        read_stored_history(spark, data_dir), rule=rule, also=hour_bounds
    ).drop("non_decreasing")


def daily_trend_snapshots(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF, weeks: int = 8
) -> DataFrame:
    """Return weekly trends as of each midnight in the last ``weeks`` weeks, using only posts received by then."""
    as_of_date = as_of.date()
    return trends.weekly_trend_snapshots(
        read_table(spark, data_dir, "posts"), as_of_date - weeks * WEEK, as_of_date
    )
