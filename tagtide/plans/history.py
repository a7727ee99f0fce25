"""Queries on the multi-year mention counts stored in the history documents."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tagtide.analytics import long_term, store_audit
from tagtide.jobs.maintenance import write_rollups
from tagtide.plans.setup import AS_OF, read_stored_history
from tagtide.spans import Span
from tagtide.workspace import new_folder


def history_rollups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily, weekly, monthly and yearly rollups for each hashtag and read them back."""
    return write_rollups(
        read_stored_history(spark, data_dir), new_folder(spark, "rollups")
    )


def keyword_lifecycle(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Report when each hashtag first appeared, peaked and reached half of its total mentions."""
    return long_term.compute_keyword_lifecycles(
        read_stored_history(spark, data_dir), as_of.date()
    )


def comeback_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hashtags reactivated after at least 180 inactive days, comparing mentions before and after the gap."""
    return long_term.detect_reactivations(read_stored_history(spark, data_dir))


def capped_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored hashtags whose hourly counts are capped at a collector limit, which understates their trends."""
    return store_audit.find_capped_keywords(read_stored_history(spark, data_dir))


def year_over_year(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Compare each hashtag's monthly mentions year over year for the last two years."""
    return long_term.compare_year_over_year(
        *_read_history_until(spark, data_dir, as_of)
    )


def recurring_cycles(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Detect seasonal hashtags and their cycle lengths over the last three years."""
    return long_term.detect_seasonality(*_read_history_until(spark, data_dir, as_of))


def keyword_cohorts(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Compute monthly retention for hashtag cohorts grouped by first-seen month."""
    return long_term.compute_cohort_retention(
        *_read_history_until(spark, data_dir, as_of)
    )


def _read_history_until(
    spark: SparkSession, data_dir: str, as_of: datetime
) -> tuple[DataFrame, date]:
    span = Span(end=as_of)
    return read_stored_history(spark, data_dir).filter(
        span.contains("hour_start")
    ), span.last_day.replace(day=1)


def backtest_trend_signals(
    spark: SparkSession,
    data_dir: str,
    first_monday: date = date(2021, 4, 12),
    last_monday: date = date(2024, 3, 25),
) -> DataFrame:
    """Compute weekly hit rates of the day, week and all-history trend signals against the following week."""
    return long_term.backtest_signals(
        read_stored_history(spark, data_dir), first_monday, last_monday
    )
