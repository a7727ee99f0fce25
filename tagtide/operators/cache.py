"""The day cache, modelled as a write log: each write overwrites its keyword's series and has a one-day TTL."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagtide.functions.labels import hour_label
from tagtide.functions.series import (
    encode_pairs_payload,
    detect_payload_format,
    decode_series_payload,
)
from tagtide.functions.times import timestamp_ntz_literal
from tagtide.operators.counts import keyword_series
from tagtide.operators.ordering import get_latest_per_key
from tagtide.operators.timeline import with_next_time

TTL = timedelta(seconds=86_400)
WRITE_ORDER = ["written_at", "write_id"]


def expires_at(written_at: str = "written_at") -> Column:
    """Return a write's expiry time, the first instant at which it is no longer served."""
    return F.col(written_at) + F.lit(TTL)


def get_latest_writes(writes: DataFrame) -> DataFrame:
    """Return the latest write for each keyword."""
    return get_latest_per_key(writes, ["keyword"], WRITE_ORDER)


def filter_writes_as_of(writes: DataFrame, now: datetime) -> DataFrame:
    """Return the writes made at or before ``now``."""
    return writes.filter(F.col("written_at") <= timestamp_ntz_literal(now))


def filter_unexpired(writes: DataFrame, now: datetime) -> DataFrame:
    """Return the writes that have not expired as of ``now``."""
    return writes.filter(F.col("written_at") > timestamp_ntz_literal(now - TTL))


def get_cache_snapshot(writes: DataFrame, now: datetime) -> DataFrame:
    """Return the latest unexpired write for each keyword as of ``now``."""
    return get_latest_writes(filter_unexpired(filter_writes_as_of(writes, now), now))


def counts_to_writes(counts: DataFrame) -> DataFrame:
    """Convert hourly counts with ``write_id`` and ``written_at`` columns into one write per keyword and load."""
    group_cols = [
        name for name in counts.columns if name not in ("hour_start", "mentions")
    ]
    return keyword_series(counts, group_cols).select(
        *group_cols, encode_pairs_payload("series").alias("payload")
    )


def writes_to_counts(writes: DataFrame) -> DataFrame:
    """Decode the write payloads into hourly counts."""
    return writes.select("keyword", F.inline(decode_series_payload("payload")))


def decode_writes(writes: DataFrame) -> DataFrame:
    """Explode each write into one row per valid point, numbered in time order, with the payload format as ``form``."""
    with_format = writes.withColumn("form", detect_payload_format("payload"))
    points = with_format.select(
        "write_id", "keyword", "form", F.posexplode(decode_series_payload("payload"))
    )
    label = hour_label("col.hour_start").alias("hour_label")
    return points.select(
        "write_id", "keyword", "form", F.expr("pos + 1L AS point_no"), label, "col.*"
    )


def compute_validity_periods(writes: DataFrame, now: datetime) -> DataFrame:
    """Return each write's validity period, the reason it ends, and whether the write is live at ``now``."""
    with_next_write = with_next_time(
        writes.select("keyword", *WRITE_ORDER), "keyword", WRITE_ORDER, "next_at"
    )
    valid_from = F.col("written_at")
    valid_to = F.least("next_at", expires_at())
    return with_next_write.select(
        "write_id",
        "keyword",
        valid_from.alias("valid_from"),
        valid_to.alias("valid_to"),
        F.when(F.col("next_at") < expires_at(), "replaced")
        .otherwise("expired")
        .alias("ended_by"),
        (
            (valid_from <= timestamp_ntz_literal(now))
            & (valid_to > timestamp_ntz_literal(now))
        ).alias("live"),
    )
