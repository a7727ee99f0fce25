"""Audience analytics: author adoption and retention per keyword, and mention counts excluding bots.

Rows are pre-aggregated per hour or week before grouping by account, which avoids partition skew even when a
single account writes a third of all posts.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagtide.functions.times import day_of
from tagtide.operators.counts import count_mentions, merge_hourly_counts, sum_mentions
from tagtide.operators.posts import LANGUAGE, mentions_with_min
from tagtide.spans import Span
from tagtide.workspace import materialize

# Humans need sleep, so an account active in at least this many hours of a day is flagged as automated for that day.
BOT_MIN_ACTIVE_HOURS = 18


def count_mentions_by_author(posts: DataFrame, language: str = LANGUAGE) -> DataFrame:
    """Count mentions per keyword, hour and ``user_id``, using the lowest id if a post's deliveries disagree."""
    return count_mentions(
        mentions_with_min(posts, "user_id", language),
        "keyword",
        "hour_start",
        "user_id",
    )


def compute_weekly_adoption(author_counts: DataFrame, as_of: datetime) -> DataFrame:
    """Count each keyword's ``authors`` per week (starting Monday), with a week-over-week breakdown.

    Authors are ``joined`` (new), ``stayed`` (retained) or ``returned`` (reactivated); ``lapsed`` counts the previous
    week's authors who are now inactive. Mentions with no author, or at or after ``as_of``, are excluded.
    """
    history_span = Span(end=as_of)
    day = day_of("hour_start")
    author_weeks = author_counts.filter(
        F.isnotnull("user_id") & history_span.contains("hour_start")
    ).select("keyword", "user_id", F.date_sub(day, F.weekday(day)).alias("week_start"))
    author_window = Window.partitionBy("keyword", "user_id").orderBy("week_start")
    gap_days = F.date_diff("week_start", F.lag("week_start").over(author_window))
    next_week = F.date_add("week_start", 7)
    transitions = author_weeks.distinct().withColumns(
        {
            "move": F.when(gap_days == 7, "stayed")
            .when(gap_days > 7, "returned")
            .otherwise("joined"),
            "missed": F.when(
                ~next_week.eqNullSafe(F.lead("week_start").over(author_window)),
                next_week,
            ),
        }
    )
    return (
        transitions.selectExpr(
            "keyword",
            "stack(2, week_start, move, missed, 'lapsed') AS (week_start, move)",
        )
        .filter(F.col("week_start") <= history_span.last_day)
        .groupBy("keyword", "week_start")
        .agg(
            F.count_if(F.col("move") != "lapsed").alias("authors"),
            *(
                F.count_if(F.col("move") == status).alias(status)
                for status in ("joined", "stayed", "returned", "lapsed")
            ),
        )
    )


def summarize_account_activity(
    author_counts: DataFrame, bot_min_hours: int = BOT_MIN_ACTIVE_HOURS
) -> DataFrame:
    """Summarize each author's mentions, active days, busiest hour, longest active day and ``automated_days``."""
    return (
        _sum_mentions_by_account_hour(author_counts)
        .groupBy("user_id", day_of("hour_start"))
        .agg(
            F.sum("mentions").alias("mentions"),
            F.max("mentions").alias("peak"),
            F.count("*").alias("hours"),
        )
        .groupBy("user_id")
        .agg(
            F.sum("mentions").alias("mentions"),
            F.count("*").alias("active_days"),
            F.max("peak").alias("busiest_hour_mentions"),
            F.max("hours").alias("longest_day_hours"),
            F.count_if(F.col("hours") >= bot_min_hours).alias("automated_days"),
        )
    )


def count_organic_mentions(
    author_counts: DataFrame, bot_min_hours: int = BOT_MIN_ACTIVE_HOURS
) -> DataFrame:
    """Return hourly counts excluding each account's automated days. Mentions with no author are kept."""
    author_counts = materialize(author_counts, "authored")
    daily_active_hours = F.count("*").over(
        Window.partitionBy("user_id", day_of("hour_start"))
    )
    bot_hours = (
        _sum_mentions_by_account_hour(author_counts)
        .withColumn("hours", daily_active_hours)
        .filter(F.col("hours") >= bot_min_hours)
    )
    return merge_hourly_counts(
        author_counts.join(bot_hours, ["user_id", "hour_start"], "left_anti")
    )


def _sum_mentions_by_account_hour(author_counts: DataFrame) -> DataFrame:
    return sum_mentions(
        author_counts.filter("user_id IS NOT NULL"), "user_id", "hour_start"
    )
