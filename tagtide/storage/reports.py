"""Build, save and compare series reports: snapshots with one row per keyword."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtide.functions.series import series_to_labelled_points
from tagtide.operators.counts import keyword_series
from tagtide.storage.outputs import Output, replace_output


def build_report(counts_df: DataFrame) -> DataFrame:
    """Return one row per keyword with ``n_points`` and its ``series`` of labelled points in time order."""
    return keyword_series(counts_df).select(
        "keyword",
        F.size("series").cast("long").alias("n_points"),
        series_to_labelled_points("series").alias("series"),
    )


def write_report(report_df: DataFrame, path: str, single_file: bool = False) -> None:
    """Write a report, overwriting the previous one.

    Use ``single_file`` to share a small report. Only the final write stage then runs as a single task.
    """
    replace_output(report_df.repartition(1) if single_file else report_df, path)


def read_report(spark: SparkSession, path: str) -> DataFrame:
    """Read a saved report."""
    return Output(spark, path).read()


def compare_reports(saved_df: DataFrame, current_df: DataFrame) -> DataFrame:
    """Return a one-row summary of whether two reports' keyword counts match and how many keywords differ."""

    def select_sorted_series(report_df: DataFrame, alias: str) -> DataFrame:
        return report_df.select("keyword", F.sort_array("series").alias(alias))

    return (
        select_sorted_series(saved_df, "saved")
        .join(select_sorted_series(current_df, "current"), "keyword", "full")
        .selectExpr(
            "count(saved) AS saved_keywords",
            "count(current) AS current_keywords",
            "count(saved) = count(current) AS counts_match",
            "count_if(saved IS NULL) AS added",
            "count_if(current IS NULL) AS removed",
            "count_if(saved != current) AS changed",
            "count_if(saved = current) AS unchanged",
        )
    )
