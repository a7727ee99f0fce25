"""Approximate and predictive queries based on sketches and ML models."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tagtide.analytics import sketches
from tagtide.analytics.joint_use import KeywordCooccurrence
from tagtide.models import embeddings, fading, forecast, lifetime, shapes
from tagtide.operators.counts import daily_counts
from tagtide.operators.posts import mentions
from tagtide.operators.searches import requested_keywords
from tagtide.plans.setup import AS_OF, read_stored_history
from tagtide.sources.dataset import read_table
from tagtide.spans import WEEK
from tagtide.storage.outputs import replace_output
from tagtide.workspace import materialize, new_folder


def approx_distinct_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, trailing-week and cumulative distinct hashtag counts from materialized daily sketches."""
    daily_sketches = sketches.build_daily_keyword_sketches(
        mentions(read_table(spark, data_dir, "posts"))
    )
    return sketches.estimate_distinct_keywords(
        materialize(daily_sketches, "daily-sketches")
    )


def approx_keyword_reach(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Estimate distinct authors per hashtag over the last day, the last week and all history."""
    return sketches.estimate_keyword_reach(read_table(spark, data_dir, "posts"), as_of)


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the hashtags that account for roughly 1% or more of a week's mentions."""
    return sketches.find_heavy_hitters(mentions(read_table(spark, data_dir, "posts")))


def approx_search_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate total mentions of each requested hashtag from a materialized, fixed-size count-min sketch."""
    sketch = sketches.CountMinSketch()
    cells = materialize(
        sketch.build(mentions(read_table(spark, data_dir, "posts"))), "count-min"
    )
    return sketch.estimate(
        cells, requested_keywords(read_table(spark, data_dir, "search_requests"))
    )


def approx_hourly_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of hourly hashtag counts for each month."""
    return sketches.estimate_monthly_quantiles(read_stored_history(spark, data_dir))


def forecast_mentions(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    quality: str | None = None,
) -> DataFrame:
    """Forecast each hashtag's mentions in the last week from the preceding eight weeks.

    Model and baseline errors are written as a single-row table to the ``quality`` directory (a new one by default).
    """
    result = forecast.forecast_week(
        daily_counts(read_table(spark, data_dir, "posts")), as_of.date() - WEEK
    )
    replace_output(result.errors(), quality or new_folder(spark, "forecast-quality"))
    return result.predictions


def predict_fading(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    quality: str | None = None,
) -> DataFrame:
    """Predict which hashtags drop in usage by more than half in the last week.

    That week's evaluation metrics are written as a single-row table to the ``quality`` directory (a new one by
    default).
    """
    result = fading.predict_fading(
        daily_counts(read_table(spark, data_dir, "posts")), as_of.date() - WEEK
    )
    replace_output(result.quality(), quality or new_folder(spark, "fading-quality"))
    return result.predictions


def cluster_trend_shapes(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF, weeks: int = 9
) -> DataFrame:
    """Cluster hashtags by their trend shape over the last ``weeks`` weeks, and save each cluster's mean shape."""
    counts = daily_counts(read_table(spark, data_dir, "posts"))
    start_date = as_of.date() - weeks * WEEK
    return shapes.cluster_shapes(
        counts, start_date, new_folder(spark, "mean-shapes"), weeks
    ).assignments


def related_keyword_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save hashtag embeddings from co-occurrence, and suggest five related hashtags for each."""
    vectors = embeddings.train_embeddings(
        KeywordCooccurrence(read_table(spark, data_dir, "posts"))
    )
    return embeddings.find_related_keywords(materialize(vectors, "keyword-vectors"))


def predict_trend_lifetime(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Predict each active trend's remaining lifetime in days, using a model trained on years of stored history."""
    return lifetime.predict_lifetimes(
        read_stored_history(spark, data_dir), as_of.date()
    )
