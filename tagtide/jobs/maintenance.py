"""Storage maintenance jobs: backfills, compaction, nested document migration, repairs, expiry and rollups."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagtide.analytics.long_term import rollups
from tagtide.functions.evaluation import with_pushdown_barrier
from tagtide.functions.labels import join_hour_label
from tagtide.functions.times import wall_clock
from tagtide.jobs.loads import counted
from tagtide.operators.posts import LANGUAGE, tagged_posts, with_post_time
from tagtide.sources.documents import (
    parse_week_docs,
    explode_history_points,
    is_valid_point,
    with_hour_start,
)
from tagtide.spans import WEEK, Span
from tagtide.storage.outputs import rebalance_and_sort, replace_output
from tagtide.storage.table import LoadTable
from tagtide.storage.tiers import HistoryTier, Tiers


def backfill_history(
    history: HistoryTier,
    posts: DataFrame,
    first_day: date,
    last_day: date,
    language: str = LANGUAGE,
    time_format: str | None = None,
) -> None:
    """Recompute and overwrite the counts from ``first_day`` to ``last_day``, leaving other days unchanged.

    Posts outside the range are filtered out before the shuffle. Posts with unparseable timestamps are kept so that
    an incorrect time format can be detected.
    """
    date_range = Span.of_days(first_day, last_day)
    timestamped_posts = with_pushdown_barrier(
        posts, "posted_at", wall_clock("created_at", time_format)
    )
    backfill_posts = timestamped_posts.filter(
        date_range.contains("posted_at") | F.isnull("posted_at")
    )
    with counted(
        backfill_posts, f"backfill-{first_day}-{last_day}", language, time_format
    ) as (counts, report):
        # The report excludes posts outside the range, and any parseable timestamp among them validates the format.
        if (
            report.refused
            and with_post_time(
                tagged_posts(posts, language), time_format=time_format
            ).isEmpty()
        ):
            raise ValueError(
                f"the time format fits none of the {report.posts} posts, so the days are left as they are"
            )
        history.restate(report.load_id, date_range, counts)


def compact_history(history: HistoryTier, batches: DataFrame, before: date) -> None:
    """Compact the daily loads in the ``batches`` log whose ``batch_day`` is earlier than ``before``."""
    history.compact(
        [
            str(row.batch_id)
            for row in batches.filter(F.col("batch_day") < before).collect()
        ]
    )


def rebuild_week(tiers: Tiers, as_of: datetime) -> None:
    """Reset the week tier to an earlier or later ``as_of`` and repopulate it from history, preserving load ids."""
    history_rows = tiers.history.rows(Span.of_horizon("week", as_of))
    tiers.week.upsert(tiers.history.table.loads(), history_rows, as_of, reset=True)


def migrate_history_docs(docs: DataFrame, path: str, quarantine_path: str) -> DataFrame:
    """Flatten the history documents into an hourly table at ``path`` and return the written table.

    Every point is either aggregated into that table or, if invalid, written to ``quarantine_path`` with its ``doc_id``.
    """
    points = with_hour_start(explode_history_points(docs))
    is_valid = F.expr(
        "coalesce(keyword IS NOT NULL AND hour_start IS NOT NULL AND n > 0, false)"
    )
    replace_output(
        points.filter(~is_valid).drop("hour_start").hint("rebalance"), quarantine_path
    )
    per_document = (
        points.filter(is_valid)
        .groupBy("keyword", "hour_start", "doc_id")
        .agg(F.sum("n").alias("n"), F.count("*").alias("points"))
    )
    hourly_counts = per_document.groupBy("keyword", "hour_start").agg(
        F.sum("n").alias("mentions"),
        F.sum("points").alias("n_points"),
        F.count("*").alias("n_docs"),
    )
    return replace_output(
        hourly_counts.sortWithinPartitions("keyword", "hour_start"), path
    )


def repair_history_docs(docs: DataFrame, path: str) -> DataFrame:
    """Deduplicate replayed loads in the history documents, write them to ``path`` and return the written table.

    A replay has the same points, in any order, as an earlier non-empty load in the same document. Along with the
    deduplicated ``loads``, each row reports the original ``n_loads``, the number of ``replays``, and the mention totals
    before and after. Duplicates are found by grouping, which avoids comparing a document's loads pairwise.
    """
    sized_docs = docs.withColumn("size", F.array_size("loads"))
    loads = sized_docs.select(
        "doc_id",
        "keyword",
        "size",
        F.posexplode_outer("loads").alias("load_no", "points"),
    )
    # Empty loads never count as replays, so each gets a unique deduplication key.
    dedup_key = F.expr(
        "struct(sort_array(points), IF(size(points) > 0, NULL, load_no)) AS content"
    )
    distinct_loads = loads.groupBy("doc_id", "keyword", "size", dedup_key).agg(
        F.count("load_no").alias("copies"),
        F.min(F.struct("load_no", "points")).alias("first"),
    )
    valid_points = F.filter(
        "first.points", lambda point: is_valid_point(point.label, point.n)
    )
    repaired_docs = (
        distinct_loads.withColumn("mentions", _sum_point_counts(valid_points))
        .groupBy("doc_id", "keyword", "size")
        .agg(
            F.expr("sum(copies) AS n_loads"),
            F.expr("sum(greatest(copies - 1, 0)) AS replays"),
            F.expr("sum(copies * mentions) AS mentions_before"),
            F.expr("sum(mentions) AS mentions_after"),
            F.expr(
                "sort_array(collect_list(first) FILTER (WHERE copies > 0)).points AS kept"
            ),
        )
        .selectExpr(
            "* EXCEPT (size, kept)", "CASE WHEN size IS NOT NULL THEN kept END AS loads"
        )
    )
    return replace_output(repaired_docs, path)


def expire_week_docs(table: LoadTable, as_of: datetime) -> None:
    """Rewrite a table of week documents, dropping those older than seven days or with an unparseable key."""
    table.rewrite(parse_week_docs(table.read(), Span(start=as_of - WEEK)))


def summarize_week_docs(docs: DataFrame) -> DataFrame:
    """Return the keyword, day, valid point count and total mentions for each week document with a parseable key."""
    valid_points = F.filter(
        "points",
        lambda point: is_valid_point(
            join_hour_label("day_label", point.label), point.n
        ),
    )
    return (
        parse_week_docs(docs)
        .withColumn("valid", valid_points)
        .select(
            "doc_id",
            "keyword",
            "doc_day",
            F.expr("coalesce(array_size(valid), 0L) AS n_points"),
            _sum_point_counts(F.col("valid")).alias("mentions"),
        )
    )


def write_rollups(counts: DataFrame, path: str) -> DataFrame:
    """Overwrite the rollup table at ``path``, partitioned by ``grain``, and return the written table."""
    return replace_output(
        rebalance_and_sort(rollups(counts), ["grain"], ["keyword", "period_start"]),
        path,
        ["grain"],
    )


def _sum_point_counts(points: Column) -> Column:
    zero = F.expr("0L")
    return F.coalesce(
        F.aggregate(points, zero, lambda total, point: total + point.n), zero
    )
