"""Deduplication ledger that counts each post once across overlapping loads and redeliveries."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtide.functions.times import day_of, is_in_dates
from tagtide.operators.counts import count_mentions
from tagtide.operators.posts import LANGUAGE, fingerprint_posts, fingerprinted_mentions
from tagtide.spans import ALL_TIME, Span
from tagtide.storage.table import LoadTable
from tagtide.workspace import temporary_table

_SCHEMA = (
    "fingerprint BINARY, day DATE, hour_start TIMESTAMP_NTZ, keywords ARRAY<STRING>"
)


class PostLedger:
    """Stores one row per counted post, under the load that first recorded it."""

    def __init__(self, spark: SparkSession, root: str):
        self.table = LoadTable(spark, root, _SCHEMA, sort_by=["day"])

    def claim(
        self,
        load_id: str,
        posts_df: DataFrame,
        language: str = LANGUAGE,
        span: Span = ALL_TIME,
    ) -> None:
        """Record the posts within ``span`` under ``load_id``, deduplicated against all other loads."""
        in_span_df = fingerprint_posts(posts_df, language).filter(
            span.contains("posted_at")
        )
        entries_df = (
            in_span_df.drop("posted_at")
            .distinct()
            .withColumn("day", day_of("hour_start"))
        )
        if not set(self.table.loads()) - {load_id}:
            self.table.put(load_id, entries_df)
            return
        with temporary_table(entries_df, "claims") as candidates_df:
            # Duplicates fall on the same day and files are sorted by day, so only this load's days need to be scanned.
            days = candidates_df.agg(F.collect_set("day")).first()[0]
            existing_df = self.table.read(without=[load_id]).filter(
                is_in_dates("day", days)
            )
            self.table.put(
                load_id, candidates_df.join(existing_df, "fingerprint", "left_anti")
            )

    def counts(self, load_id: str) -> DataFrame:
        """Return hourly keyword counts for the posts recorded under ``load_id``."""
        return count_mentions(
            fingerprinted_mentions(self.table.read([load_id])), "keyword", "hour_start"
        )

    def forget_before(self, cutoff_day: date) -> None:
        """Remove posts dated before ``cutoff_day``, skipping the rewrite if there are none."""
        if not self.table.read().filter(F.col("day") < cutoff_day).isEmpty():
            self.table.rewrite(self.table.read().filter(F.col("day") >= cutoff_day))
