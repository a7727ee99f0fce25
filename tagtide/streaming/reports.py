"""Streaming jobs that maintain reports. Each micro-batch updates only the affected keywords and time ranges."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagtide import schemas
from tagtide.analytics.rhythms import sum_of_prior_hours
from tagtide.functions.times import (
    day_of,
    hour_number,
    is_in_dates,
    timestamp_ntz_literal,
    period_number,
)
from tagtide.operators.counts import merge_hourly_counts, sum_mentions
from tagtide.operators.ordering import top_n_per_group
from tagtide.operators.posts import LANGUAGE
from tagtide.operators.searches import (
    answer_from_history,
    lookup_keywords,
    prune_counts_for_requests,
)
from tagtide.operators.trends import STANDARD_RULE, TrendRule, trends
from tagtide.storage.table import LoadTable
from tagtide.storage.tiers import CountTier
from tagtide.streaming.job import StreamingJob, MentionJob
from tagtide.streaming.tables import BatchLoads, KeyedTable, LiveCounts

TREND_BUCKETS = 32


class LiveTrends(MentionJob):
    """Maintains each keyword's trend over its full history.

    A keyword's ``ends`` column stores its points up to the baseline, plus its last point. Hours are never removed,
    so an intermediate point can never become one of these, and the keyword's history need not be rescanned. Rows
    are bucketed by keyword, and a micro-batch reads only the buckets for its own keywords.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        rule: TrendRule = STANDARD_RULE,
        language: str = LANGUAGE,
    ):
        super().__init__(spark, root, language)
        self._rule = rule
        self._counts = LiveCounts(CountTier(spark, f"{root}/counts"))
        schema = f"keyword STRING, {schemas.TREND}, ends ARRAY<STRUCT<hour_start: TIMESTAMP_NTZ, mentions: BIGINT>>"
        self._bucket = F.pmod(F.xxhash64("keyword"), F.lit(TREND_BUCKETS))
        self._trends = KeyedTable(
            spark, f"{root}/trends", schema, ["keyword"], self._bucket
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the trends of the keywords in the micro-batch."""
        batch_counts = self._counts.add(batch_id, batch_df)
        prior_counts = self._counts.tier.on_days(
            _collect_distinct_days(batch_counts),
            without=[self._counts.loads.load_id(batch_id)],
        )
        existing_hours = prior_counts.selectExpr(
            "keyword", "hour_start", "0L AS hours"
        ).distinct()
        new_counts = batch_counts.join(
            existing_hours, ["keyword", "hour_start"], "left"
        ).fillna({"hours": 1})
        keywords = batch_counts.select("keyword").distinct()
        buckets = batch_counts.agg(F.collect_set(self._bucket)).first()[0]
        self._trends.revise(
            batch_id,
            lambda df: lookup_keywords(df, keywords),
            lambda existing_df: self._revised(existing_df, new_counts),
            buckets,
        )

    def result(self) -> DataFrame:
        """Return one trend per keyword."""
        return self._trends.read().drop("ends")

    def _revised(self, existing_df: DataFrame, new_counts: DataFrame) -> DataFrame:
        """Merge stored ``ends`` with new counts. ``hours`` is each row's contribution to its keyword's point count."""
        existing_points = existing_df.selectExpr(
            "keyword", "n_points", "posexplode(ends)"
        ).selectExpr("keyword", "col.*", "IF(pos = 0, n_points, 0) AS hours")
        merged_df = (
            new_counts.unionByName(existing_points)
            .repartition("keyword")
            .groupBy("keyword", "hour_start")
            .agg(F.sum("mentions").alias("mentions"), F.sum("hours").alias("hours"))
            .withColumn(
                "next_hour",
                F.lead("hour_start").over(
                    Window.partitionBy("keyword").orderBy("hour_start")
                ),
            )
        )
        is_endpoint = (
            f"point_no <= {self._rule.baseline_position:d} OR next_hour IS NULL"
        )
        endpoints = F.expr(
            f"collect_list(struct(hour_start, mentions)) FILTER (WHERE {is_endpoint}) AS ends"
        )
        updated_df = trends(
            merged_df, rule=self._rule, also=[endpoints, F.sum("hours").alias("hours")]
        )
        return updated_df.withColumn("n_points", F.col("hours"))


class LiveBurstAlerts(MentionJob):
    """Maintains an alert for each hour whose count reaches ``min_mentions`` and exceeds the prior 24 hours' total.

    A late post can trigger an alert for its own hour and retract alerts in the following 24 hours.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        min_mentions: int = 3,
        language: str = LANGUAGE,
    ):
        super().__init__(spark, root, language)
        self._min_mentions = min_mentions
        self._counts = LiveCounts(CountTier(spark, f"{root}/counts"))
        schema = f"day DATE, {schemas.HOURLY_COUNTS}, prior_mentions BIGINT"
        self._alerts = KeyedTable(
            spark, f"{root}/alerts", schema, ["day", "keyword", "hour_start"]
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Recompute alerts for the micro-batch's keywords, on each of its days and the following day."""
        batch_counts = self._counts.add(batch_id, batch_df)
        days = _collect_distinct_days(batch_counts)
        keywords = batch_counts.select("keyword").distinct()
        is_affected = is_in_dates("day", _expand_days(days, after=1))
        surrounding_counts = lookup_keywords(
            self._counts.tier.on_days(_expand_days(days, before=1, after=1)), keywords
        )
        active_alerts = (
            merge_hourly_counts(surrounding_counts.repartition("keyword"))
            .withColumns(
                {"day": day_of("hour_start"), "hour_no": hour_number("hour_start")}
            )
            .withColumn("prior_mentions", sum_of_prior_hours("mentions", 24))
            .filter(
                is_affected
                & F.expr(
                    f"mentions >= {self._min_mentions:d} AND mentions > prior_mentions"
                )
            )
        )
        self._alerts.revise(
            batch_id,
            lambda df: lookup_keywords(df.filter(is_affected), keywords),
            lambda _: active_alerts,
        )

    def result(self) -> DataFrame:
        """Return the active alerts."""
        return self._alerts.read().drop("day")


class LiveSlidingTop(MentionJob):
    """Maintains the top keywords in 24-hour sliding windows that start every ``slide_hours`` from midnight."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        places: int = 10,
        slide_hours: int = 6,
        language: str = LANGUAGE,
    ):
        super().__init__(spark, root, language)
        if 24 % slide_hours:
            raise ValueError("slide_hours must divide a day")
        self._places = places
        self._slide = slide_hours
        self._counts = LiveCounts(CountTier(spark, f"{root}/counts"))
        schema = (
            "window_start TIMESTAMP_NTZ, place BIGINT, keyword STRING, mentions BIGINT"
        )
        self._rankings = KeyedTable(
            spark, f"{root}/rankings", schema, ["window_start", "place"]
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Re-rank the windows affected by the micro-batch. Counts only increase, so no rank needs deleting."""
        batch_counts = self._counts.add(batch_id, batch_df)
        last_start = (
            f"hour_start - make_dt_interval(0, hour(hour_start) % {self._slide:d})"
        )
        first_start = f"{last_start} - INTERVAL {24 - self._slide} HOURS"
        window = F.expr(
            f"explode(sequence({first_start}, {last_start}, INTERVAL {self._slide:d} HOURS)) AS window_start"
        )
        surrounding_counts = self._counts.tier.on_days(
            _expand_days(_collect_distinct_days(batch_counts), before=1, after=1)
        )
        affected_windows = batch_counts.select("hour_start").distinct().select(window)
        totals = sum_mentions(
            surrounding_counts.select("keyword", "mentions", window),
            "window_start",
            "keyword",
        )
        top_keywords = top_n_per_group(totals, "window_start", self._places)
        self._rankings.upsert(
            batch_id, top_keywords.join(affected_windows, "window_start", "left_semi")
        )

    def result(self) -> DataFrame:
        """Return the rankings for all windows, including incomplete ones."""
        return self._rankings.read()


class LiveEpisodes(MentionJob):
    """Sessionizes each keyword's mentions into episodes, separated by inactivity longer than ``gap``."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        gap: timedelta = timedelta(hours=6),
        language: str = LANGUAGE,
    ):
        super().__init__(spark, root, language)
        self._quiet = gap
        schema = "keyword STRING, first_at TIMESTAMP_NTZ, last_at TIMESTAMP_NTZ, mentions BIGINT"
        self._episodes = KeyedTable(
            spark,
            f"{root}/episodes",
            schema,
            ["keyword", "first_at"],
            sort_by=["last_at"],
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Create, extend and merge episodes, deleting any that are merged into an earlier one."""
        # Mentions in the same gap-sized time bucket always belong to one episode, so pre-aggregate them
        # before all of a keyword's rows are shuffled to a single task.
        time_bucket = period_number("posted_at", int(self._quiet.total_seconds()))
        mentions = batch_df.selectExpr(
            "*", "posted_at AS first_at", "posted_at AS last_at", "1L AS mentions"
        )
        intervals = _merge_by_group(
            mentions.withColumn("stretch", time_bucket), "stretch"
        ).persist()
        keyword_starts = intervals.groupBy(F.col("keyword").alias("touched")).agg(
            F.min("first_at").alias("earliest")
        )
        is_candidate = F.col("removed") | (
            F.col("last_at") + F.lit(self._quiet) >= F.col("earliest")
        )
        try:
            min_start = intervals.selectExpr("CAST(min(first_at) AS STRING)").first()[0]
            if min_start is None:
                return
            # A literal cutoff allows predicate pushdown, so file statistics can skip episodes that ended long ago.
            cutoff = timestamp_ntz_literal(
                max(datetime.fromisoformat(min_start), datetime.min + self._quiet)
                - self._quiet
            )
            scan_filter = F.col("removed") | (F.col("last_at") >= cutoff)
            self._episodes.revise(
                batch_id,
                lambda df: df.filter(scan_filter).join(
                    keyword_starts,
                    F.expr("keyword = touched") & is_candidate,
                    "left_semi",
                ),
                lambda existing_df: self._joined(existing_df.unionByName(intervals)),
            )
        finally:
            intervals.unpersist()

    def result(self) -> DataFrame:
        """Return all episodes, including open ones."""
        return self._episodes.read()

    def _joined(self, intervals: DataFrame) -> DataFrame:
        window = Window.partitionBy("keyword").orderBy("first_at")
        max_prior_end = F.max("last_at").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        flagged_df = intervals.withColumn(
            "begins", F.col("first_at") > max_prior_end + F.lit(self._quiet)
        )
        return _merge_by_group(
            flagged_df.withColumn("episode_no", F.count_if("begins").over(window)),
            "episode_no",
        )


class LiveSearchAnswers(StreamingJob):
    """Answers a stream of search requests from stored hourly counts and appends the answers to a table."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        counts: DataFrame,
        rule: TrendRule = STANDARD_RULE,
    ):
        super().__init__(spark, root)
        self._counts = counts
        self._rule = rule
        self._answers = LoadTable(
            spark, f"{root}/answers", f"request_id BIGINT, {schemas.TREND}"
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Append the micro-batch's answers."""
        answers = answer_from_history(
            batch_df, prune_counts_for_requests(batch_df, self._counts), self._rule
        )
        self._answers.put(BatchLoads(self._answers).begin(batch_id), answers)

    def result(self) -> DataFrame:
        """Return one answer per request."""
        return self._answers.read().drop("load_id")


def _merge_by_group(intervals: DataFrame, group_col: str) -> DataFrame:
    merged_df = intervals.groupBy("keyword", group_col).agg(
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
        F.sum("mentions").alias("mentions"),
    )
    return merged_df.drop(group_col)


def _collect_distinct_days(counts: DataFrame) -> list[date]:
    return counts.agg(F.collect_set(day_of("hour_start"))).first()[0]


def _expand_days(days: list[date], before: int = 0, after: int = 0) -> list[date]:
    ordinals = {
        day.toordinal() + offset for day in days for offset in range(-before, after + 1)
    }
    return [
        date.fromordinal(ordinal)
        for ordinal in ordinals
        if 1 <= ordinal <= date.max.toordinal()
    ]
