"""Serve trend queries, reading each horizon from the smallest tier that covers it."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtide import schemas
from tagtide.operators.counts import union_with_label
from tagtide.operators.searches import answer_keywords
from tagtide.operators.trends import STANDARD_RULE, TrendRule, trends
from tagtide.settings import Settings
from tagtide.spans import HORIZON_HOURS
from tagtide.storage.tiers import Tiers


def compute_tier_trends(
    tiers: Tiers, as_of: datetime, rule: TrendRule = STANDARD_RULE
) -> DataFrame:
    """Compute the day, week and full-history trends for every keyword."""
    return trends(_union_horizon_counts(tiers, as_of), ["horizon", "keyword"], rule)


def get_keyword_trend(
    tiers: Tiers, keyword: str, as_of: datetime, rule: TrendRule = STANDARD_RULE
) -> DataFrame:
    """Return a keyword's trend and chart for each horizon. ``n_points`` is 0 if the tier has no data for it.

    The keyword filter is pushed down to the sorted Parquet files, whose statistics let Spark skip most of the data.
    """
    counts = _union_horizon_counts(tiers, as_of).filter(F.col("keyword") == keyword)
    horizons = F.explode(F.lit(list(HORIZON_HOURS))).alias("horizon")
    queries = counts.sparkSession.range(1, numPartitions=1).select(
        horizons, F.lit(keyword).alias("keyword")
    )
    return answer_keywords(queries, counts, rule)


def answer_searches(
    spark: SparkSession, settings: Settings, rule: TrendRule = STANDARD_RULE
) -> DataFrame:
    """Return the trend and chart for each requested horizon and keyword, using all data in that horizon's tier.

    Duplicate searches are counted in ``requests`` and answered once. Unknown keywords and horizons have ``n_points`` 0.
    """
    requests = spark.read.schema(schemas.TABLES["search_requests"]).parquet(
        settings.location("searches")
    )
    queries = (
        requests.filter("keyword IS NOT NULL")
        .groupBy("horizon", "keyword")
        .agg(F.count("*").alias("requests"))
    )
    tiers = settings.tiers(spark)
    stored_counts = union_with_label(
        "horizon", {name: tiers.held(name, settings.as_of) for name in HORIZON_HOURS}
    )
    return answer_keywords(queries, stored_counts, rule)


def _union_horizon_counts(tiers: Tiers, as_of: datetime) -> DataFrame:
    return union_with_label(
        "horizon", {name: tiers.counts(name, as_of) for name in HORIZON_HOURS}
    )
