"""Time series queries: nesting, sorting, serialization, saved reports and stored document parsing."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtide.functions import labels
from tagtide.functions import series as forms
from tagtide.operators import cache, counts
from tagtide.plans.setup import AS_OF, post_counts, read_stored_history
from tagtide.sources import documents
from tagtide.sources.dataset import read_table
from tagtide.spans import DAY, Span
from tagtide.storage import reports
from tagtide.workspace import new_folder


def keyword_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect each hashtag's hourly counts into one time-ordered series."""
    return counts.keyword_series(post_counts(spark, data_dir))


def sort_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each stored hashtag's hour labels in chronological rather than lexicographic order."""
    numbered_points = counts.with_point_number(read_stored_history(spark, data_dir))
    return numbered_points.select(
        "keyword", "point_no", labels.hour_label("hour_start").alias("hour_label")
    )


def series_to_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each hashtag's series in both JSON formats used by the day cache."""
    return keyword_series(spark, data_dir).select(
        "keyword",
        forms.encode_pairs_payload("series").alias("as_pairs"),
        forms.encode_object_payload("series").alias("as_object"),
    )


def series_from_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deserialize the series in each cache write, returning null if the payload contains no series."""
    writes = read_table(spark, data_dir, "day_writes")
    return writes.select(
        "write_id", "keyword", forms.decode_series_payload("payload").alias("series")
    )


def decode_day_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each cache write's payload into rows numbered in time order."""
    return cache.decode_writes(read_table(spark, data_dir, "day_writes"))


def series_map_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the entries of each stored hashtag's map from hour label to count, the format consumers expect."""
    series = counts.keyword_series(read_stored_history(spark, data_dir))
    return series.select(
        "keyword",
        F.explode(forms.series_to_map("series")).alias("hour_label", "mentions"),
    )


def series_axes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the chart axes for each stored hashtag's full history."""
    return counts.keyword_series(read_stored_history(spark, data_dir)).select(
        "keyword", *forms.series_to_chart_axes(F.col("series"))
    )


def parse_hour_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each history document point with its label parsed as ``hour_start``, which is null for invalid labels."""
    return documents.with_hour_start(
        documents.explode_history_points(read_table(spark, data_dir, "history_docs"))
    )


def rebuild_hour_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the full hour label of each point in week documents that have a valid key."""
    docs = documents.parse_week_docs(read_table(spark, data_dir, "week_docs"))
    points = docs.select("doc_id", "keyword", "day_label", F.inline("points"))
    return points.select(
        "doc_id",
        "keyword",
        labels.join_hour_label("day_label", "label").alias("hour_label"),
        "n",
    )


def merge_week_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each hashtag's day documents into one numbered series, keeping the latest document's value per hour."""
    numbered_points = counts.with_point_number(
        documents.week_points(read_table(spark, data_dir, "week_docs"))
    )
    hour_label = labels.hour_label("hour_start").alias("hour_label")
    return numbered_points.select(
        "keyword", hour_label, "point_no", "mentions", "doc_id"
    )


def merge_day_documents(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Merge the last week's day documents into hourly counts."""
    return documents.week_counts(
        read_table(spark, data_dir, "week_docs"), Span.of_horizon("week", as_of)
    )


def series_report(
    spark: SparkSession, data_dir: str, single_file: bool = False
) -> DataFrame:
    """Write a report with one hourly series per hashtag and read it back."""
    return _write_and_read_report(post_counts(spark, data_dir), single_file)


def write_report(
    spark: SparkSession, data_dir: str, single_file: bool = False
) -> DataFrame:
    """Write a snapshot of the history store as a series report and read it back."""
    return _write_and_read_report(read_stored_history(spark, data_dir), single_file)


def scan_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten a saved series report to one row per point."""
    return series_report(spark, data_dir).select("keyword", F.inline("series"))


def report_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the hashtags in the series report."""
    return reports.build_report(post_counts(spark, data_dir)).selectExpr(
        "count(*) AS keywords"
    )


def report_regression_check(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Compare a baseline report, cut off one day before ``as_of``, with a report built from all posts."""
    posts = read_table(spark, data_dir, "posts")
    baseline = _write_and_read_report(
        counts.hourly_counts(
            posts.filter(Span(end=as_of - DAY).contains("received_at"))
        )
    )
    return reports.compare_reports(
        baseline, reports.build_report(counts.hourly_counts(posts))
    )


def _write_and_read_report(
    hourly_counts: DataFrame, single_file: bool = False
) -> DataFrame:
    path = new_folder(hourly_counts.sparkSession, "report")
    reports.write_report(reports.build_report(hourly_counts), path, single_file)
    return reports.read_report(hourly_counts.sparkSession, path)
