"""Hashtag trend metrics. A trend compares the latest observed hour with a baseline hour."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagtide.functions.series import series_to_chart_axes
from tagtide.functions.times import day_of
from tagtide.functions.trend import (
    non_decreasing,
    percent_change,
    trend_direction,
    trend_ratio,
)
from tagtide.operators.counts import (
    count_mentions,
    keyword_series,
    with_point_number,
    sum_mentions,
    explode_horizons,
)
from tagtide.operators.posts import (
    LANGUAGE,
    explode_keywords,
    mentions,
    mentions_with_min,
    tagged_posts,
    with_post_time,
)
from tagtide.spans import HORIZON_HOURS


@dataclass(frozen=True)
class TrendRule:
    """Trend settings: the baseline's 1-based position among observed hours, and whether to report ties separately."""

    baseline_position: int = 2
    report_ties: bool = False

    def __post_init__(self) -> None:
        if self.baseline_position < 1:
            raise ValueError("baseline_position counts from 1")


STANDARD_RULE = TrendRule()
CONVENTIONAL_RULE = TrendRule(baseline_position=1, report_ties=True)


def aggregate_endpoints(
    counts: DataFrame,
    keys: Sequence[str] = ("keyword",),
    rule: TrendRule = STANDARD_RULE,
    also: Sequence[Column] = (),
) -> DataFrame:
    """Compute each group's ``n_points``, ``baseline`` and ``latest`` counts, plus the aggregates in ``also``."""
    return (
        with_point_number(counts, keys)
        .groupBy(*keys)
        .agg(
            F.count("*").alias("n_points"),
            *also,
            F.expr(
                f"max(mentions) FILTER (WHERE point_no = {rule.baseline_position:d}) AS baseline"
            ),
            F.expr("max_by(mentions, point_no) AS latest"),
        )
    )


def with_trend_metrics(
    endpoints: DataFrame, rule: TrendRule = STANDARD_RULE
) -> DataFrame:
    """Add ``pct_change``, ``direction`` and ``non_decreasing``; all are null for an empty series."""
    baseline = F.col("baseline")
    latest = F.col("latest")
    has_points = F.isnotnull(latest)
    return endpoints.withColumns(
        {
            "pct_change": percent_change(baseline, latest),
            "direction": F.when(
                has_points, trend_direction(baseline, latest, rule.report_ties)
            ),
            "non_decreasing": F.when(has_points, non_decreasing(baseline, latest)),
        }
    )


def trends(
    counts: DataFrame,
    keys: Sequence[str] = ("keyword",),
    rule: TrendRule = STANDARD_RULE,
    also: Sequence[Column] = (),
) -> DataFrame:
    """Compute the trend of each group of hourly counts."""
    return with_trend_metrics(aggregate_endpoints(counts, keys, rule, also), rule)


def with_trend_and_chart(df: DataFrame, rule: TrendRule = STANDARD_RULE) -> DataFrame:
    """Replace the ``series`` column, which is null for a lookup miss, with its trend metrics and chart axes."""
    endpoints = df.selectExpr(
        "*",
        "coalesce(array_size(series), 0L) AS n_points",
        f"get(series.mentions, {rule.baseline_position - 1:d}) AS baseline",
        "try_element_at(series.mentions, -1) AS latest",
    )
    return (
        with_trend_metrics(endpoints, rule)
        .select("*", *series_to_chart_axes(F.col("series")))
        .drop("series")
    )


def horizon_trends(
    counts: DataFrame, as_of: datetime, rule: TrendRule = STANDARD_RULE
) -> DataFrame:
    """Compute each keyword's trend over the day, the week and all history before ``as_of``."""
    return trends(explode_horizons(counts, as_of), ["horizon", "keyword"], rule)


def horizon_charts(counts: DataFrame, as_of: datetime) -> DataFrame:
    """Build each keyword's chart axes over the day, the week and all history before ``as_of``."""
    series = keyword_series(explode_horizons(counts, as_of), ["horizon", "keyword"])
    n_points = F.size("series").cast("long").alias("n_points")
    return series.select(
        "horizon", "keyword", n_points, *series_to_chart_axes(F.col("series"))
    )


def horizon_divergence(counts: DataFrame, as_of: datetime) -> DataFrame:
    """Classify the last week's keywords by whether their day or week trend opposes their long-term trend."""
    endpoints = aggregate_endpoints(
        explode_horizons(counts.repartition("keyword"), as_of), ["keyword", "horizon"]
    )
    ratios = (
        endpoints.withColumn("ratio", trend_ratio(F.col("baseline"), F.col("latest")))
        .groupBy("keyword")
        .agg(
            *(
                F.expr(f"max(ratio) FILTER (WHERE horizon = '{name}') AS {name}_ratio")
                for name in HORIZON_HOURS
            ),
            F.expr("bool_or(horizon = 'week') AS recent"),
        )
    )
    pattern = F.expr(
        """CASE WHEN all_ratio < 1 AND (day_ratio > 1 OR week_ratio > 1) THEN 'rally_in_decline'
                WHEN all_ratio > 1 AND (day_ratio < 1 OR week_ratio < 1) THEN 'dip_in_rise'
                ELSE 'none' END"""
    )
    return ratios.filter("recent").drop("recent").withColumn("pattern", pattern)


def language_trends(posts: DataFrame, rule: TrendRule = STANDARD_RULE) -> DataFrame:
    """Compute each keyword's trend per language in the feed."""
    counts = count_mentions(
        mentions(posts, language=None), "lang", "keyword", "hour_start"
    )
    return trends(counts, ["lang", "keyword"], rule)


def author_trends(
    posts: DataFrame, rule: TrendRule = STANDARD_RULE, language: str = LANGUAGE
) -> DataFrame:
    """Compute each keyword's trend in distinct authors per hour, so one high-volume account cannot inflate it."""
    authored = tagged_posts(posts.filter("user_id IS NOT NULL"), language, ["user_id"])
    hourly_authors = (
        explode_keywords(with_post_time(authored))
        .select("keyword", "hour_start", "user_id")
        .distinct()
    )
    return trends(count_mentions(hourly_authors, "keyword", "hour_start"), rule=rule)


def case_folded_trends(counts: DataFrame, rule: TrendRule = STANDARD_RULE) -> DataFrame:
    """Compute case-insensitive keyword trends, with the number of case variants and the most frequent one."""
    lowercased = counts.withColumn("folded", F.lower("keyword"))
    spellings = (
        sum_mentions(lowercased, "folded", "keyword")
        .groupBy("folded")
        .agg(
            F.count("*").alias("spellings"),
            F.expr("min_by(keyword, struct(-mentions, keyword)) AS top_spelling"),
            F.sum("mentions").alias("mentions"),
        )
    )
    return spellings.join(
        trends(sum_mentions(lowercased, "folded", "hour_start"), ["folded"], rule),
        "folded",
    )


def weekly_trend_snapshots(
    posts: DataFrame, start_date: date, end_date: date, language: str = LANGUAGE
) -> DataFrame:
    """Compute point-in-time week trends at each midnight ``as_of`` from ``start_date`` to ``end_date``, inclusive.

    A mention is visible from the first midnight after it was both posted and received until it leaves the 7-day
    window. Mentions are pre-aggregated by that midnight, and only the counts are exploded, after the last shuffle.
    """
    posted_on = day_of("hour_start")
    valid_from = F.greatest(
        F.date_add(F.greatest(posted_on, day_of("received_at")), 1), F.lit(start_date)
    )
    valid_to = F.least(F.date_add(posted_on, 7), F.lit(end_date))
    arrival_counts = count_mentions(
        mentions_with_min(posts, "received_at", language),
        "keyword",
        "hour_start",
        valid_from.alias("shows_from"),
    )
    # An hour's running total is valid until late-arriving mentions update it.
    by_arrival = Window.partitionBy("keyword", "hour_start").orderBy("shows_from")
    replaced_after = F.date_sub(F.lead("shows_from").over(by_arrival), 1)
    snapshots = (
        arrival_counts.filter(F.col("shows_from") <= valid_to)
        .repartition("keyword")
        .withColumns(
            {
                "mentions": F.sum("mentions").over(by_arrival),
                "until": F.least(replaced_after, valid_to),
            }
        )
        .withColumn("as_of", F.explode(F.sequence("shows_from", "until")))
    )
    return trends(snapshots, ["as_of", "keyword"])
