"""Short-term movement against a keyword's own recent past: averages, bursts and routine swings."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagtide.functions.times import hour_number
from tagtide.operators.counts import count_mentions


def sum_of_prior_hours(value: Column | str, hours: int) -> Column:
    """The sum of ``value`` over a keyword's ``hours`` before the row's ``hour_no``, 0 if there are none.

    It is the difference of two running sums, which costs the same for any length of window.
    """
    by_hour = Window.partitionBy("keyword").orderBy("hour_no")

    def until(offset: int) -> Column:
        return F.coalesce(
            F.sum(value).over(by_hour.rangeBetween(Window.unboundedPreceding, offset)),
            F.lit(0),
        )

    return until(-1) - until(-hours - 1)


def compute_moving_averages(
    daily: DataFrame, last_day: date, short: int = 7, long: int = 28
) -> DataFrame:
    """Each keyword's days from its first mention to ``last_day``, with two trailing means and their ``crossing``."""
    by_day = Window.partitionBy("keyword").orderBy("post_day")
    quiet_until = F.coalesce(
        F.date_sub(F.lead("post_day").over(by_day), 1), F.lit(last_day)
    )
    filled = (
        daily.filter(F.col("post_day") <= last_day)
        .withColumn("days", F.sequence("post_day", quiet_until))
        .selectExpr("keyword", "mentions", "posexplode(days) AS (offset, post_day)")
        .selectExpr("keyword", "post_day", "IF(offset = 0, mentions, 0) AS mentions")
        .withColumn(
            "running",
            F.sum("mentions").over(by_day.rowsBetween(Window.unboundedPreceding, 0)),
        )
    )

    def trailing(days: int, days_ago: int = 0) -> Column:
        return F.lag("running", days_ago, 0).over(by_day) - F.lag(
            "running", days_ago + days, 0
        ).over(by_day)

    ahead, was_ahead = (
        trailing(short, ago) * long > trailing(long, ago) * short for ago in (0, 1)
    )
    return filled.select(
        "keyword",
        "post_day",
        "mentions",
        *((trailing(days) / days).alias(f"mean_{days}d") for days in (short, long)),
        F.when(ahead != was_ahead, F.when(ahead, "up").otherwise("down")).alias(
            "crossing"
        ),
    )


def detect_burst_hours(
    counts: DataFrame, hours: int = 168, threshold: int = 3
) -> DataFrame:
    """The hours more than ``threshold`` standard deviations above the mean of the ``hours`` before them.

    The deviation counts as at least 1. The comparison is made on whole numbers, scaled by ``hours``, so a
    score of exactly ``threshold`` is never let in by a floating-point error.
    """
    numbered = counts.withColumns(
        {
            "hour_no": hour_number("hour_start"),
            "square": F.expr("CAST(mentions AS DECIMAL(19, 0)) * mentions"),
        }
    )
    sums = numbered.withColumns(
        {
            "prior": sum_of_prior_hours("mentions", hours),
            "prior_squares": sum_of_prior_hours("square", hours),
        }
    )
    scaled = sums.selectExpr(
        "*",
        f"CAST({hours:d} * mentions - prior AS DECIMAL(19, 0)) AS excess",
        f"greatest({hours:d} * prior_squares - CAST(prior AS DECIMAL(19, 0)) * prior, {hours * hours:d}) AS variance",
    )
    return scaled.filter(
        f"excess > 0 AND excess * excess > {threshold**2} * variance"
    ).selectExpr(
        *counts.columns,
        f"prior / {hours:d} AS prior_mean",
        f"sqrt(variance) / {hours:d} AS spread",
        "excess / sqrt(variance) AS score",
    )


def compute_weekly_seasonality(mention_rows: DataFrame) -> DataFrame:
    """Each keyword's ``share`` of mentions per weekday and hour of day, and its ``lift`` over the whole feed's."""
    slotted = mention_rows.selectExpr(
        "keyword",
        "stack(2, 'weekday', weekday(posted_at) + 1, 'hour', hour(posted_at)) AS (cycle, slot)",
    )
    # The join would add this filter to one use of the counts only. Stated for both, they share one shuffle.
    counts = count_mentions(
        slotted.filter("slot IS NOT NULL"), "keyword", "cycle", "slot"
    )
    share = F.col("mentions") / F.sum("mentions").over(
        Window.partitionBy("keyword", "cycle")
    )
    usual = F.sum("mentions") / F.sum(F.sum("mentions")).over(
        Window.partitionBy("cycle")
    )
    # At most 7 + 24 rows.
    feed = F.broadcast(counts.groupBy("cycle", "slot").agg(usual.alias("usual")))
    return (
        counts.join(feed, ["cycle", "slot"])
        .withColumn("share", share)
        .selectExpr(
            "keyword", "cycle", "slot", "mentions", "share", "share / usual AS lift"
        )
    )
