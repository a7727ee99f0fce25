"""Load jobs: aggregate new posts into hourly hashtag counts, update the tiers and publish the affected records."""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Collection, Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtide.functions.times import day_of, timestamp_ntz_literal
from tagtide.operators import cache
from tagtide.operators.counts import (
    count_mentions,
    merge_hourly_counts,
    hourly_counts_with_post_totals,
)
from tagtide.operators.posts import LANGUAGE, mentions
from tagtide.operators.searches import lookup_keywords
from tagtide.settings import Settings
from tagtide.sources.shards import parse_posts, read_posts
from tagtide.spans import HORIZON_HOURS, Span
from tagtide.storage.export import StoreClient, export_records, build_store_records
from tagtide.storage.ledger import PostLedger
from tagtide.storage.table import with_load_id
from tagtide.storage.tiers import CountTier, Tiers
from tagtide.tasks import run_concurrently
from tagtide.workspace import temporary_table

_log = logging.getLogger(__name__)

# The maximum write id gives a load precedence over any logged cache write with the same timestamp.
_LOAD_WRITE_ID = 2**63 - 1

StoreClientFactory = Callable[[], StoreClient] | None


@dataclass(frozen=True)
class LoadReport:
    """Summary statistics for a load.

    ``posts`` counts the distinct posts with hashtags in the load's language, and ``unreadable`` counts those whose
    timestamp failed to parse. If all of them failed, the time format is assumed to be wrong: the load is marked
    ``refused`` and no tier is modified.
    """

    load_id: str
    posts: int
    unreadable: int
    refused: bool


def load_history(
    spark: SparkSession, settings: Settings, connect: StoreClientFactory = None
) -> LoadReport:
    """Add the shards' hourly counts to the history tier."""
    return load_posts(_read_shard_posts(spark, settings), settings, ["all"], connect)


def load_week(
    spark: SparkSession, settings: Settings, connect: StoreClientFactory = None
) -> LoadReport:
    """Add the shards' counts for the last seven days to the week tier and expire days outside that window."""
    return load_posts(_read_shard_posts(spark, settings), settings, ["week"], connect)


def load_day(
    spark: SparkSession, settings: Settings, connect: StoreClientFactory = None
) -> LoadReport:
    """Overwrite the cached series for each keyword the shards mention in the last day and expire stale entries."""
    return load_posts(_read_shard_posts(spark, settings), settings, ["day"], connect)


def load_archives(
    spark: SparkSession, settings: Settings, connect: StoreClientFactory = None
) -> LoadReport:
    """Load all three tiers directly from the archives in the manifest, reading and parsing them only once."""
    manifest, archives = settings.downloads(spark)
    return load_posts(
        parse_posts(archives.lines(manifest), settings.language),
        settings,
        connect=connect,
    )


def load_posts(
    posts: DataFrame,
    settings: Settings,
    horizons: Collection[str] = tuple(HORIZON_HOURS),
    connect: StoreClientFactory = None,
) -> LoadReport:
    """Add posts as a single load to the tiers for ``horizons``. If ``connect`` is set, publish the affected records.

    A rerun overwrites the load and republishes the same records, so it recovers from a failure at any point. The
    report is also written to the ``reports`` directory of each selected tier.
    """
    tiers = settings.tiers(posts.sparkSession)
    load_id = settings.load_id

    def load_tier(horizon: str, counts: DataFrame, report: LoadReport) -> None:
        tier = {"all": tiers.history, "week": tiers.week, "day": tiers.day}[horizon]
        if not report.refused:
            _write_tier(tiers, horizon, counts, settings)
        tier.table.root.write_text(
            f"reports/{load_id}.json", json.dumps(asdict(report))
        )

    with counted(posts, load_id, settings.language, settings.time_format) as (
        counts,
        report,
    ):
        run_concurrently(
            posts.sparkSession,
            *(partial(load_tier, horizon, counts, report) for horizon in horizons),
        )
        if connect and not report.refused:
            affected = {
                horizon: _read_affected_records(tiers, horizon, counts, settings.as_of)
                for horizon in horizons
            }
            _log.info(
                "published %d records",
                export_records(build_store_records(affected), connect),
            )
    _log.log(logging.ERROR if report.refused else logging.INFO, "%s", report)
    return report


@contextmanager
def counted(
    posts: DataFrame,
    load_id: str,
    language: str = LANGUAGE,
    time_format: str | None = None,
) -> Iterator[tuple[DataFrame, LoadReport]]:
    """Yield a load's hourly counts and report, computed in one pass. The counts stay materialized until exit."""
    with temporary_table(
        hourly_counts_with_post_totals(posts, language, time_format), "load"
    ) as counts:
        n_posts, n_unparsed = counts.selectExpr(
            "sum(posts)", "sum(IF(hour_start IS NULL, posts, 0))"
        ).first()
        report = LoadReport(
            load_id,
            n_posts or 0,
            n_unparsed or 0,
            refused=bool(n_posts) and n_unparsed == n_posts,
        )
        yield with_load_id(counts.drop("posts").dropna(), load_id), report


def batch_counts(
    posts: DataFrame, batch_ids: Collection[int], language: str = LANGUAGE
) -> DataFrame:
    """Return hourly counts for each daily load in ``batch_ids``, with ``batch_id`` and ``load_id`` columns."""
    batch_mentions = mentions(
        posts.filter(F.col("batch_id").isin(list(batch_ids))),
        language,
        keep=["batch_id"],
    )
    per_batch = count_mentions(batch_mentions, "batch_id", "keyword", "hour_start")
    return per_batch.withColumn("load_id", F.col("batch_id").cast("string"))


def refresh_tiers(
    tiers: Tiers,
    posts: DataFrame,
    batches: DataFrame,
    as_of: datetime,
    batch_ids: Collection[int] | None = None,
    language: str = LANGUAGE,
) -> None:
    """Apply the daily loads in ``batch_ids`` (default: every load in the ``batches`` log) to all three tiers.

    The posts are scanned once regardless of the number of loads. Loads are idempotent and order-independent. The day
    tier uses the latest write in the entire log as its current time, so replaying an old load cannot restore expired
    entries.
    """
    batch_log = batches.select("batch_id", F.col("written_at").cast("string")).collect()
    selected_ids = [
        row.batch_id
        for row in batch_log
        if batch_ids is None or row.batch_id in batch_ids
    ]
    if not selected_ids:
        return
    now = max(datetime.fromisoformat(row.written_at) for row in batch_log)
    load_ids = [str(batch_id) for batch_id in selected_ids]
    with temporary_table(
        batch_counts(posts, selected_ids, language), "batch-counts"
    ) as counts:
        run_concurrently(
            posts.sparkSession,
            lambda: tiers.history.add_all(load_ids, counts),
            lambda: tiers.week.upsert(load_ids, counts, as_of),
            lambda: tiers.day.write(
                load_ids,
                _build_cache_writes(counts, cache.filter_unexpired(batches, now)),
                now,
            ),
        )


def merge_exactly_once(
    tier: CountTier,
    ledger: PostLedger,
    load_id: str,
    posts: DataFrame,
    language: str = LANGUAGE,
) -> None:
    """Add a load that may overlap others, counting only the posts that no other load has claimed in the ledger.

    Counts are derived from the persisted claim, so a rerun after a failure at any point produces the same load.
    """
    ledger.claim(load_id, posts, language)
    tier.add(load_id, ledger.counts(load_id))


def _build_cache_writes(counts: DataFrame, batches: DataFrame) -> DataFrame:
    """Build each daily load's cache writes from the counts that fall on its ``batch_day``."""
    batch_day_counts = counts.join(batches, "batch_id").filter(
        day_of("hour_start") == F.col("batch_day")
    )
    return cache.counts_to_writes(
        batch_day_counts.drop("batch_day").withColumnRenamed("batch_id", "write_id")
    )


def _read_shard_posts(spark: SparkSession, settings: Settings) -> DataFrame:
    return read_posts(spark, settings.location("shards"), settings.language)


def _write_tier(
    tiers: Tiers, horizon: str, counts: DataFrame, settings: Settings
) -> None:
    load_ids = [settings.load_id]
    as_of = settings.as_of
    if horizon == "all":
        tiers.history.add_all(load_ids, counts)
    elif horizon == "week":
        tiers.week.upsert(load_ids, counts, as_of)
    else:
        series = cache.counts_to_writes(
            counts.filter(Span.of_horizon("day", as_of).contains("hour_start"))
        )
        writes = series.withColumns(
            {
                "write_id": F.lit(_LOAD_WRITE_ID),
                "written_at": timestamp_ntz_literal(as_of),
            }
        )
        tiers.day.write(load_ids, writes, as_of)


def _read_affected_records(
    tiers: Tiers, horizon: str, counts: DataFrame, as_of: datetime
) -> DataFrame:
    """Read a tier's current records for the keys in a load: keyword and day for the week tier, otherwise keyword."""
    if horizon == "all":
        return merge_hourly_counts(
            lookup_keywords(tiers.history.rows(), counts.select("keyword").distinct())
        )
    if horizon == "week":
        keyword_days = counts.select(
            "keyword", day_of("hour_start").alias("day")
        ).distinct()
        return merge_hourly_counts(
            tiers.week.rows().join(keyword_days, keyword_days.columns, "left_semi")
        )
    recent_counts = counts.filter(Span.of_horizon("day", as_of).contains("hour_start"))
    return cache.writes_to_counts(lookup_keywords(tiers.day.entries(), recent_counts))
