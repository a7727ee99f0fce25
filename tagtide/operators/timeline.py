"""As-of joins and next-event lookups that scale to hot keys.

Events with the same key and timestamp are first aggregated to one row. Each key is then partitioned into short
time buckets, which are processed independently and linked through one summary row per bucket.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagtide.functions.times import period_number

_BUCKET_SECONDS = 60


def as_of_join(
    probes: DataFrame,
    time_col: str,
    versions: DataFrame,
    key: str,
    order_by: Sequence[str],
) -> DataFrame:
    """Add a ``version`` struct to each probe row with its key's latest version at or before ``time_col``.

    ``order_by`` must start with the timestamp column of ``versions``. Both inputs are unioned into one timeline to
    avoid a range join, and each time bucket is seeded with the latest version from the preceding buckets.
    """
    version = F.struct(
        *order_by,
        *(name for name in versions.columns if name != key and name not in order_by),
    )
    timeline = (
        versions.select(
            key, F.col(order_by[0]).alias(time_col), version.alias("version")
        )
        .unionByName(probes.select(key, time_col), allowMissingColumns=True)
        .filter(F.isnotnull(key))
    )
    bucket = period_number(time_col, _BUCKET_SECONDS).alias("slice_no")
    aggregates = [
        F.max("version").alias("version"),
        F.bool_or(F.isnull("version")).alias("probed"),
    ]
    per_timestamp = timeline.groupBy(key, time_col).agg(*aggregates, bucket)
    preceding_buckets = (
        Window.partitionBy(key)
        .orderBy("slice_no")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # Seed rows get a null timestamp in the union, so they sort first in their bucket.
    seed_rows = (
        timeline.groupBy(key, bucket)
        .agg(*aggregates)
        .withColumn("version", F.max("version").over(preceding_buckets))
        .filter("probed AND version IS NOT NULL")
        .drop("probed")
    )
    forward_filled = (
        per_timestamp.unionByName(seed_rows, allowMissingColumns=True)
        .withColumn(
            "version",
            F.max("version").over(
                Window.partitionBy(key, "slice_no").orderBy(time_col)
            ),
        )
        .filter("probed")
    )
    return probes.join(forward_filled, [key, time_col], "left").select(
        *probes.columns, "version"
    )


def with_next_time(
    events: DataFrame, key: str, order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add the timestamp of the next event with the same key, or null for the last event.

    ``order_by`` is the timestamp column followed by a tie-breaker.
    """
    time_col, tie_breaker = order_by
    bucket = period_number(time_col, _BUCKET_SECONDS).alias("slice_no")
    per_timestamp = events.groupBy(key, time_col).agg(
        F.max(tie_breaker).alias("last_of_instant"), bucket
    )
    min_times = events.groupBy(key, bucket).agg(F.min(time_col).alias("opening"))
    buckets = min_times.withColumn(
        "next_opening",
        F.lead("opening").over(Window.partitionBy(key).orderBy("slice_no")),
    )
    next_in_bucket = F.lead(time_col).over(
        Window.partitionBy(key, "slice_no").orderBy(time_col)
    )
    successors = per_timestamp.withColumn("next_in_slice", next_in_bucket).join(
        buckets, [key, "slice_no"]
    )
    is_last = F.col(tie_breaker) == F.col("last_of_instant")
    next_time = F.when(is_last, F.coalesce("next_in_slice", "next_opening")).when(
        ~is_last, F.col(time_col)
    )
    return events.join(successors, [key, time_col], "left").select(
        *events.columns, next_time.alias(output_col)
    )
