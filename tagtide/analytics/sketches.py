"""Approximate aggregations using mergeable sketches, for queries that would otherwise need a full rescan."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagtide.functions.times import day_of
from tagtide.operators.counts import count_mentions, explode_horizons
from tagtide.operators.posts import (
    LANGUAGE,
    explode_keywords,
    tagged_posts,
    with_post_time,
)

# HyperLogLog sketches with 2 ** 14 registers take at most 16 KB and have a standard error of 0.8%.
_LOG_REGISTERS = 14
_MAX_BROADCAST_CELLS = 1 << 20


def build_daily_keyword_sketches(mentions_df: DataFrame) -> DataFrame:
    """Return the exact ``mentions`` count and a HyperLogLog ``sketch`` of distinct keywords per ``post_day``."""
    # Hash the keyword first because the sketch ignores empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64("keyword"), _LOG_REGISTERS)
    by_day = mentions_df.groupBy(day_of("posted_at").alias("post_day"))
    return by_day.agg(F.count("*").alias("mentions"), sketch.alias("sketch"))


def estimate_distinct_keywords(sketches: DataFrame) -> DataFrame:
    """Estimate daily, trailing 7-day and cumulative distinct keyword counts from daily sketches.

    The window is partitioned by year. Each partition is seeded with the last six days of the previous year and
    one merged sketch per earlier year.
    """
    daily_sketches = sketches.selectExpr(
        "*", "unix_date(post_day) AS day_no", "year(post_day) AS year"
    )
    overlap = daily_sketches.filter("year(post_day + 6) > year").selectExpr(
        "year + 1 AS year", "day_no", "sketch"
    )
    prior_year_sketches = (
        daily_sketches.groupBy(F.col("year").alias("earlier"))
        .agg(F.hll_union_agg("sketch").alias("sketch"))
        .withColumn("years", daily_sketches.agg(F.collect_set("year")).scalar())
        .selectExpr("explode(filter(years, year -> year > earlier)) AS year", "sketch")
    )
    window = Window.partitionBy("year").orderBy("day_no")
    return (
        daily_sketches.unionByName(overlap, allowMissingColumns=True)
        .unionByName(prior_year_sketches, allowMissingColumns=True)
        .select(
            "post_day",
            "mentions",
            F.hll_sketch_estimate("sketch").alias("day_keywords"),
            F.hll_sketch_estimate(
                F.hll_union_agg("sketch").over(window.rangeBetween(-6, 0))
            ).alias("week_keywords"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch").over(window)).alias(
                "all_keywords"
            ),
        )
        .filter("post_day IS NOT NULL")
    )


def estimate_keyword_reach(
    posts: DataFrame, as_of: datetime, language: str = LANGUAGE
) -> DataFrame:
    """Estimate distinct ``authors`` per keyword and horizon. HyperLogLog needs no prior deduplication."""
    tagged = tagged_posts(posts.filter("user_id IS NOT NULL"), language, ["user_id"])
    horizon_mentions = explode_horizons(explode_keywords(with_post_time(tagged)), as_of)
    author_count = F.hll_sketch_estimate(F.hll_sketch_agg("user_id", _LOG_REGISTERS))
    return horizon_mentions.groupBy("horizon", "keyword").agg(
        author_count.alias("authors")
    )


def find_heavy_hitters(mentions_df: DataFrame, share: float = 0.01) -> DataFrame:
    """Return every keyword with at least ``share`` of a week's mentions, and none with less than ``share / 2``.

    A frequent-items sketch with ``m`` counters has an error of at most ``3.5 / m`` of the total, and is sized to
    keep this below ``share / 4``. The threshold is the midpoint of ``share / 2`` and ``share``.
    """
    threshold = 0.75 * share
    top_keywords = F.expr(
        f"approx_top_k(keyword, {int(2 / share) + 1}, {int(20 / share)})"
    )
    by_week = mentions_df.groupBy(
        F.trunc(day_of("posted_at"), "week").alias("week_start")
    )
    return (
        by_week.agg(top_keywords.alias("leaders"), F.count("*").alias("week_mentions"))
        .selectExpr(
            "week_start", "inline(leaders) AS (keyword, mentions)", "week_mentions"
        )
        .filter(F.col("mentions") >= threshold * F.col("week_mentions"))
    )


@dataclass(frozen=True)
class CountMinSketch:
    """A count-min sketch stored as a table of at most ``depth * width`` cells.

    It never underestimates. The probability of overestimating by more than ``e / width`` of all mentions is at
    most ``exp(-depth)``. Sketches with the same dimensions can be merged by summing their cells.
    """

    depth: int = 5
    width: int = 1 << 17

    def build(self, mentions_df: DataFrame) -> DataFrame:
        """Return the sketch's non-empty cells as ``(row_no, bucket, mentions)`` rows."""
        return count_mentions(mentions_df.select(self._cells()), "row_no", "bucket")

    def estimate(self, cells: DataFrame, keywords: DataFrame) -> DataFrame:
        """Add estimated ``mentions`` to each distinct row of ``keywords``, which must have a ``keyword`` column."""
        if self.depth * self.width <= _MAX_BROADCAST_CELLS:
            cells = F.broadcast(cells)
        keyword_cells = keywords.select("*", self._cells()).join(
            cells, ["row_no", "bucket"], "left"
        )
        return keyword_cells.groupBy(*keywords.columns).agg(
            F.expr("min(coalesce(mentions, 0)) AS mentions")
        )

    def _cells(self) -> Column:
        buckets = ", ".join(
            f"pmod(xxhash64({row_no}, keyword), {self.width:d})"
            for row_no in range(self.depth)
        )
        return F.posexplode(F.expr(f"array({buckets})")).alias("row_no", "bucket")


def estimate_monthly_quantiles(counts: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Estimate the p50, p90 and p99 of hourly counts per month, with a relative rank error of ``1 / accuracy``."""
    monthly_stats = counts.groupBy(
        F.trunc(day_of("hour_start"), "month").alias("month_start")
    ).agg(
        F.count("*").alias("n_values"),
        F.max("mentions").alias("max_mentions"),
        F.percentile_approx("mentions", [0.5, 0.9, 0.99], accuracy).alias("q"),
    )
    return monthly_stats.selectExpr(
        "* EXCEPT (q)", "q[0] AS p50", "q[1] AS p90", "q[2] AS p99"
    )
