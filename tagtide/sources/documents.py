"""Flatten documents from the long-term (history) and short-term (week) stores into hourly counts.

A history document holds a keyword and one list of ``(hour label, n)`` points per load. A week document holds
``(time of day, n)`` points for one keyword and day. A point is valid if its label parses and ``n > 0``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagtide.functions.evaluation import with_pushdown_barrier
from tagtide.functions.labels import (
    join_hour_label,
    parse_day_label,
    parse_hour_label,
    split_day_key,
)
from tagtide.operators.ordering import get_latest_per_key
from tagtide.spans import ALL_TIME, Span

STORAGE_ORDER = ["doc_id", "position"]


def is_valid_point(hour_label: Column, mentions: Column) -> Column:
    """Return a non-null boolean column that is true when the label parses and the count is positive."""
    return F.coalesce(
        (mentions > 0) & F.isnotnull(parse_hour_label(hour_label)), F.lit(False)
    )


def explode_history_points(docs: DataFrame) -> DataFrame:
    """Explode history documents into ``doc_id``, ``keyword``, ``label`` and ``n`` rows, including invalid points."""
    loads = docs.select("doc_id", "keyword", F.explode("loads").alias("points"))
    return loads.select("doc_id", "keyword", F.explode("points").alias("point")).select(
        "doc_id", "keyword", "point.*"
    )


def with_hour_start(points: DataFrame) -> DataFrame:
    """Add an ``hour_start`` column parsed from ``label``, with null for malformed labels."""
    return with_pushdown_barrier(points, "hour_start", parse_hour_label(F.col("label")))


def history_counts(docs: DataFrame) -> DataFrame:
    """Sum the valid points in history documents by keyword and hour."""
    points = explode_history_points(docs).filter("keyword IS NOT NULL AND n > 0")
    # Each hour has exactly one valid label, so it is safe to aggregate by label first and parse once per group.
    label_totals = points.groupBy("keyword", "label").agg(F.sum("n").alias("mentions"))
    return (
        with_hour_start(label_totals)
        .filter("hour_start IS NOT NULL")
        .select("keyword", "hour_start", "mentions")
    )


def parse_week_docs(docs: DataFrame, span: Span = ALL_TIME) -> DataFrame:
    """Return week documents with a valid key in ``span``, adding ``keyword``, ``day_label`` and ``doc_day``."""
    keyword, day_label = split_day_key(F.col("day_key"))
    labeled_docs = docs.withColumns({"keyword": keyword, "day_label": day_label})
    parsed_docs = with_pushdown_barrier(
        labeled_docs, "doc_day", parse_day_label(F.col("day_label"))
    )
    return parsed_docs.filter(
        f"doc_day BETWEEN DATE '{span.first_day}' AND DATE '{span.last_day}'"
    )


def week_points(docs: DataFrame, span: Span = ALL_TIME) -> DataFrame:
    """Return the latest valid point per keyword and hour in week documents, with its ``doc_id`` and ``position``.

    Later documents overwrite earlier ones for the hours they contain; counts are not summed.
    """
    points = parse_week_docs(docs, span).select(
        "doc_id",
        "keyword",
        "day_label",
        F.posexplode("points").alias("position", "point"),
    )
    parsed_points = with_hour_start(
        points.withColumn("label", join_hour_label("day_label", "point.label"))
    )
    valid_points = parsed_points.filter(
        "point.n > 0 AND hour_start IS NOT NULL"
    ).filter(span.contains("hour_start"))
    counts = valid_points.selectExpr(
        "keyword", "hour_start", "point.n AS mentions", *STORAGE_ORDER
    )
    return get_latest_per_key(counts, ["keyword", "hour_start"], STORAGE_ORDER)


def week_counts(docs: DataFrame, span: Span = ALL_TIME) -> DataFrame:
    """Return the hourly counts within ``span`` from week documents."""
    return week_points(docs, span).drop(*STORAGE_ORDER)
