"""Keyword rankings, week-over-week changes and author concentration."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagtide.operators.counts import count_mentions, explode_horizons
from tagtide.operators.ordering import with_global_row_number, top_n_per_group
from tagtide.operators.posts import LANGUAGE, mentions, mentions_with_min
from tagtide.spans import WEEK, Span
from tagtide.tasks import task_count
from tagtide.workspace import materialize


def rank_top_keywords(
    mentions_df: DataFrame, as_of: datetime, top_n: int = 100
) -> DataFrame:
    """Return the most mentioned keywords per horizon, with their ``share`` of the horizon's mentions."""
    keyword_counts = count_mentions(
        explode_horizons(mentions_df, as_of), "horizon", "keyword"
    )
    horizon_totals = keyword_counts.groupBy("horizon").agg(
        F.sum("mentions").alias("everything")
    )
    # Broadcast the totals, which have only one row for each of the three horizons.
    ranked = top_n_per_group(keyword_counts, "horizon", top_n).join(
        F.broadcast(horizon_totals), "horizon"
    )
    return ranked.selectExpr(
        "horizon", "place", "keyword", "mentions", "mentions / everything AS share"
    )


def build_daily_leaderboard(daily_counts: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each day's top keywords with their ``previous_place`` overall and ``streak_days`` on the leaderboard.

    The previous day's rank is computed by counting higher-ranked keywords, which avoids a full sort of each day.
    """
    daily_counts = materialize(daily_counts, "daily")
    leaders = top_n_per_group(daily_counts, "post_day", top_n)
    prior_counts = daily_counts.withColumn("post_day", F.date_add("post_day", 1))
    standings = (
        prior_counts.join(leaders, ["post_day", "keyword"], "left_semi")
        .groupBy("post_day")
        .agg(F.collect_list(F.struct("keyword", "mentions")).alias("leaders"))
    )
    # Salt the join key to spread each day's keywords over all tasks, replicating its small leader list per salt.
    n_salts = task_count(daily_counts.sparkSession)
    prior_ranks = (
        prior_counts.withColumn("part", F.pmod(F.hash("keyword"), F.lit(n_salts)))
        .join(
            standings.withColumn(
                "part", F.explode(F.sequence(F.lit(0), F.lit(n_salts - 1)))
            ),
            ["post_day", "part"],
        )
        .filter("mentions >= array_min(leaders.mentions)")
        .withColumn("leader", F.explode("leaders"))
        .filter(
            "mentions > leader.mentions OR (mentions = leader.mentions AND keyword <= leader.keyword)"
        )
        .groupBy("post_day", F.col("leader.keyword").alias("keyword"))
        .agg(F.count("*").alias("previous_place"))
    )
    # Gaps and islands: the date minus its row number is constant across consecutive days.
    streak_id = F.date_sub(
        "post_day",
        F.row_number().over(Window.partitionBy("keyword").orderBy("post_day")),
    )
    streak_days = F.count("*").over(
        Window.partitionBy("keyword", "streak").orderBy("post_day")
    )
    return (
        leaders.join(prior_ranks, ["post_day", "keyword"], "left")
        .withColumn("streak", streak_id)
        .select(
            "post_day",
            "place",
            "keyword",
            "mentions",
            "previous_place",
            streak_days.alias("streak_days"),
        )
    )


def compare_week_over_week(
    posts: DataFrame, as_of: datetime, language: str = LANGUAGE
) -> DataFrame:
    """Return each keyword's ``gain`` and change in share between the two weeks before ``as_of``, ranked by gain."""
    this_week = Span(as_of - WEEK, as_of)
    prior_week = Span(as_of - 2 * WEEK, as_of - WEEK)
    weekly_counts = materialize(
        mentions(posts, language, Span(prior_week.start, as_of))
        .groupBy("keyword")
        .agg(
            F.count_if(this_week.contains("posted_at")).alias("this_week"),
            F.count_if(prior_week.contains("posted_at")).alias("prior_week"),
        ),
        "weeks",
    )
    totals = weekly_counts.selectExpr(
        "struct(sum(this_week) AS this_week, sum(prior_week) AS prior_week)"
    ).scalar()
    changes = weekly_counts.withColumn("total", totals).selectExpr(
        *weekly_counts.columns,
        "this_week - prior_week AS gain",
        """CASE WHEN prior_week = 0 THEN 'new' WHEN this_week = 0 THEN 'gone' WHEN this_week > prior_week THEN 'up'
                WHEN this_week < prior_week THEN 'down' ELSE 'flat' END AS status""",
        """CASE WHEN this_week > 0 AND prior_week > 0
                THEN (this_week / total.this_week) / (prior_week / total.prior_week) END AS share_ratio""",
    )
    return with_global_row_number(changes, [F.desc("gain"), "keyword"], "place")


def compute_author_concentration(
    posts: DataFrame, language: str = LANGUAGE
) -> DataFrame:
    """Compute author statistics per keyword; ``concentration`` is the sum of squared shares (Herfindahl index)."""
    author_mentions = mentions_with_min(
        posts.filter("user_id IS NOT NULL"), "user_id", language
    )
    return (
        count_mentions(author_mentions, "keyword", "user_id")
        .withColumnRenamed("mentions", "own")
        .groupBy("keyword")
        .agg(
            F.expr("sum(own) AS mentions"),
            F.expr("count(*) AS authors"),
            F.expr("min_by(user_id, struct(-own, user_id)) AS top_user_id"),
            F.expr("max(own) / sum(own) AS top_share"),
            F.expr(
                "sum(double(own) * own) / (double(sum(own)) * sum(own)) AS concentration"
            ),
        )
    )
