"""Queries that load, maintain and validate the three tiers. Each returns the resulting tier contents."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtide import schemas
from tagtide.analytics import store_audit
from tagtide.functions import labels
from tagtide.jobs import loads, maintenance, serving
from tagtide.operators import cache
from tagtide.operators.counts import (
    summarize_activity,
    build_day_documents,
    hourly_counts,
    union_with_label,
)
from tagtide.plans.setup import (
    AS_OF,
    IMPORTED,
    create_deployment_with_archives,
    create_deployment_with_shards,
    create_deployment,
    post_counts,
    read_stored_history,
)
from tagtide.settings import Settings
from tagtide.sources.dataset import read_table
from tagtide.sources.documents import week_counts
from tagtide.spans import DAY, HORIZON_HOURS, WEEK, Span
from tagtide.storage.export import FileStore, export_records, build_serving_records
from tagtide.storage.ledger import PostLedger
from tagtide.storage.table import LoadTable, with_load_id
from tagtide.storage.tiers import (
    COMPACTED_LOAD_ID,
    CountTier,
    DayTier,
    HistoryTier,
    Tiers,
    WeekTier,
)
from tagtide.workspace import materialize, new_folder

OVERLAPPING_ARRIVALS = (
    Span(end=datetime(2024, 3, 1)),
    Span(datetime(2024, 2, 25), datetime(2024, 3, 20)),
    Span(start=datetime(2024, 3, 15)),
)
SUCCESSIVE_ARRIVALS = {
    "1": Span(end=datetime(2024, 2, 20)),
    "2": Span(datetime(2024, 2, 20), datetime(2024, 3, 8)),
    "3": Span(start=datetime(2024, 3, 8)),
}
REBUILT_DAYS = date(2024, 3, 4), date(2024, 3, 10)


def load_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load raw shards into a history tier seeded from the history documents; ``loaded`` counts the new mentions."""

    def import_history(settings: Settings) -> None:
        HistoryTier(spark, settings.history_tier).add(
            IMPORTED, read_stored_history(spark, data_dir)
        )

    settings = create_deployment_with_shards(spark, data_dir, AS_OF, import_history)
    loads.load_history(spark, settings)
    return HistoryTier(spark, settings.history_tier).counts_with_share(settings.load_id)


def load_week(spark: SparkSession, data_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    """Load raw shards into a week tier seeded from the week documents, with seven-day retention."""

    def import_week(settings: Settings) -> None:
        WeekTier(spark, settings.week_tier).add(
            IMPORTED, week_counts(read_table(spark, data_dir, "week_docs"))
        )

    settings = create_deployment_with_shards(spark, data_dir, as_of, import_week)
    loads.load_week(spark, settings)
    return (
        WeekTier(spark, settings.week_tier)
        .counts()
        .select(
            labels.day_key("keyword", labels.day_label("hour_start")).alias("day_key"),
            labels.time_of_day("hour_start").alias("time_of_day"),
            "mentions",
        )
    )


def load_day(spark: SparkSession, data_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    """Load the last day of raw shard data into a day tier seeded from the logged cache writes."""

    def import_cache(settings: Settings) -> None:
        _import_day_tier(spark, data_dir, settings.day_tier, as_of)

    settings = create_deployment_with_shards(spark, data_dir, as_of, import_cache)
    loads.load_day(spark, settings)
    return (
        DayTier(spark, settings.day_tier)
        .entries()
        .select("keyword", "payload", "expires_at")
    )


def archives_to_trends(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Load the manifest's tar archives into all three tiers and compute each hashtag's trend per tier."""
    settings = create_deployment_with_archives(spark, data_dir, as_of)
    loads.load_archives(spark, settings)
    return serving.compute_tier_trends(settings.tiers(spark), as_of)


def refresh_tiers_by_batch(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Backfill empty tiers with the earlier daily batches, then apply the latest batch incrementally."""
    posts = read_table(spark, data_dir, "posts")
    batches = read_table(spark, data_dir, "load_batches")
    tiers = Tiers.under(spark, new_folder(spark, "tiers"))
    sorted_batch_ids = [
        row.batch_id
        for row in sorted(batches.select("written_at", "batch_id").collect())
    ]
    for batch_ids in (sorted_batch_ids[:-1], sorted_batch_ids[-1:]):
        loads.refresh_tiers(tiers, posts, batches, as_of, batch_ids)
    day_counts = cache.writes_to_counts(tiers.day.entries())
    counts_by_tier = {
        "history": tiers.history.counts(),
        "week": tiers.week.counts(),
        "day": day_counts,
    }
    return union_with_label("tier", counts_by_tier)


def merge_history_exactly_once(
    spark: SparkSession, data_dir: str, arrivals: Sequence[Span] = OVERLAPPING_ARRIVALS
) -> DataFrame:
    """Merge loads with overlapping arrival windows into an empty history tier, counting each post exactly once."""
    posts = read_table(spark, data_dir, "posts")
    root = new_folder(spark, "merged")
    history = HistoryTier(spark, f"{root}/history")
    ledger = PostLedger(spark, f"{root}/posts")
    for load_number, span in enumerate(arrivals, start=1):
        loads.merge_exactly_once(
            history,
            ledger,
            str(load_number),
            posts.filter(span.contains("received_at")),
        )
    load_number = F.col("load_id").cast("int")
    hourly_groups = history.rows().groupBy("keyword", "hour_start")
    return hourly_groups.agg(
        F.sum("mentions").alias("mentions"),
        F.min(load_number).alias("first_load"),
        F.max(load_number).alias("last_load"),
    )


def backfill_history(
    spark: SparkSession,
    data_dir: str,
    first_day: date = REBUILT_DAYS[0],
    last_day: date = REBUILT_DAYS[1],
) -> DataFrame:
    """Seed a history tier from the history documents, then rebuild a date range from the posts."""
    history = _import_history_tier(spark, data_dir)
    maintenance.backfill_history(
        history, read_table(spark, data_dir, "posts"), first_day, last_day
    )
    return history.counts().withColumn(
        "rebuilt", Span.of_days(first_day, last_day).contains("hour_start")
    )


def correct_history_loads(
    spark: SparkSession,
    data_dir: str,
    replaced: str = "2",
    withdrawn: str = "3",
    wrong_language: str = "es",
) -> DataFrame:
    """After a partial history backfill, replace a load that used the wrong language filter and roll back another."""
    posts = read_table(spark, data_dir, "posts")
    history = HistoryTier(spark, new_folder(spark, "history"))
    posts_by_load = {
        load_id: posts.filter(span.contains("received_at"))
        for load_id, span in SUCCESSIVE_ARRIVALS.items()
    }
    for load_id, batch in posts_by_load.items():
        history.add(
            load_id,
            (
                hourly_counts(batch, wrong_language)
                if load_id == replaced
                else hourly_counts(batch)
            ),
        )
    maintenance.backfill_history(history, posts, *REBUILT_DAYS)
    counts_before = materialize(history.counts(), "before")
    history.correct(replaced, hourly_counts(posts_by_load[replaced]))
    history.correct(withdrawn, None)
    snapshots = {
        "mentions_before": counts_before,
        "mentions_after": history.rows().select(*counts_before.columns),
    }
    agg_exprs = [
        F.sum(F.when(F.col("state") == name, F.col("mentions"))).alias(name)
        for name in snapshots
    ]
    return (
        union_with_label("state", snapshots)
        .groupBy("keyword", "hour_start")
        .agg(*agg_exprs)
        .fillna(0)
    )


def compact_history(
    spark: SparkSession, data_dir: str, before: date = date(2024, 3, 25)
) -> DataFrame:
    """Write all daily loads, compact those before the cutoff date, and replay the last compacted load."""
    posts = read_table(spark, data_dir, "posts")
    batches = read_table(spark, data_dir, "load_batches")
    history = HistoryTier(spark, new_folder(spark, "history"))
    batch_ids = [row.batch_id for row in batches.select("batch_id").collect()]
    history.add_all(list(map(str, batch_ids)), loads.batch_counts(posts, batch_ids))
    maintenance.compact_history(history, batches, before)
    if compacted_load_ids := history.compacted_loads():
        replay_batch_id = max(map(int, compacted_load_ids))
        history.add(str(replay_batch_id), loads.batch_counts(posts, [replay_batch_id]))
    is_compacted = F.col("load_id") == COMPACTED_LOAD_ID
    return (
        history.rows()
        .groupBy("keyword", "hour_start")
        .agg(
            F.sum("mentions").alias("mentions"),
            F.sum(F.when(is_compacted, F.col("mentions")).otherwise(0)).alias(
                "compacted"
            ),
            F.count_if(~is_compacted).alias("open_loads"),
        )
    )


def publish_loaded_keywords(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Load and publish earlier posts, then those received in the last day; return the second load's exported records."""
    posts = read_table(spark, data_dir, "posts")
    settings = create_deployment(spark, as_of)
    store = FileStore(spark, new_folder(spark, "stores"))
    for load_id, span in {
        "1": Span(end=as_of - DAY),
        "2": Span(start=as_of - DAY),
    }.items():
        batch = posts.filter(span.contains("received_at"))
        loads.load_posts(
            batch,
            replace(settings, load_id=load_id),
            connect=store.connector(sender=load_id),
        )
    return store.records(sender="2")


def append_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the posts' hourly counts to a history tier seeded from the history documents."""
    history = _import_history_tier(spark, data_dir)
    history.add("posts", post_counts(spark, data_dir))
    return history.counts()


def append_week(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Add the posts' hourly counts to a week tier seeded from the week documents and return its day documents."""
    week_tier = _import_week_tier(spark, data_dir)
    week_tier.upsert(
        ["posts"], with_load_id(post_counts(spark, data_dir), "posts"), as_of
    )
    return build_day_documents(week_tier.counts())


def expire_week(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Expire hourly counts older than seven days in a week tier seeded from the week documents."""
    week_tier = _import_week_tier(spark, data_dir)
    week_tier.expire(Span(start=as_of - WEEK))
    return week_tier.counts()


def expire_week_docs(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Enforce seven-day retention on a stored copy of the week documents and summarize those retained."""
    store = LoadTable(
        spark,
        new_folder(spark, "week-docs"),
        schemas.TABLES["week_docs"],
        codec=WeekTier.CODEC,
    )
    store.put(IMPORTED, read_table(spark, data_dir, "week_docs"))
    maintenance.expire_week_docs(store, as_of)
    return maintenance.summarize_week_docs(store.read())


def replace_day(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the day tier's entries after applying all logged writes up to ``as_of``, without TTL eviction."""
    return _import_day_tier(spark, data_dir, new_folder(spark, "day"), as_of).entries()


def expire_day(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the day tier's entries after evicting keywords whose one-day TTL has expired."""
    day_tier = _import_day_tier(spark, data_dir, new_folder(spark, "day"), as_of)
    day_tier.expire(as_of)
    return day_tier.entries()


def day_cache_versions(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return each cache write's validity period and whether it was replaced or expired."""
    return cache.compute_validity_periods(
        read_table(spark, data_dir, "day_writes"), as_of
    )


def horizon_counts(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Write the posts' hourly counts partitioned by day and aggregate each horizon using partition pruning."""
    tier = CountTier(spark, new_folder(spark, "counts"), grain="day")
    tier.add("posts", post_counts(spark, data_dir))
    return summarize_activity(_read_horizon_counts(tier, as_of), ["horizon", "keyword"])


def scan_horizon(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Read the day, week and all-history horizons of a history tier seeded from the history documents."""
    return _read_horizon_counts(_import_history_tier(spark, data_dir), as_of)


def migrate_history_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the nested history documents into one hourly table and quarantine invalid points."""
    root = new_folder(spark, "migrated")
    docs = read_table(spark, data_dir, "history_docs")
    return maintenance.migrate_history_docs(
        docs, f"{root}/history", f"{root}/quarantine"
    )


def repair_replayed_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the history documents with replayed loads deduplicated and report the overcount they caused."""
    docs = read_table(spark, data_dir, "history_docs")
    return maintenance.repair_history_docs(docs, new_folder(spark, "repaired")).drop(
        "loads"
    )


def tier_compression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the history counts with the history and week tier codecs and report each copy's storage size."""
    counts = materialize(read_stored_history(spark, data_dir), "counts")
    reports = {}
    for name, codec in {"history": HistoryTier.CODEC, "week": WeekTier.CODEC}.items():
        tier = CountTier(spark, new_folder(spark, name), grain="year", codec=codec)
        tier.add(IMPORTED, counts)
        reports[name] = store_audit.build_storage_report(tier)
    return union_with_label("tier", reports)


def reconcile_tiers(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the last week's hourly count mismatches between the week and history documents."""
    week_span = Span.of_horizon("week", as_of)
    history_counts = read_stored_history(spark, data_dir).filter(
        week_span.contains("hour_start")
    )
    return store_audit.reconcile_hourly_counts(
        history_counts, week_counts(read_table(spark, data_dir, "week_docs"), week_span)
    )


def export_keyword_documents(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Export the posts' series as keyed records to a file-backed mock of the three stores and read them back."""
    return _export_and_read_back(post_counts(spark, data_dir), as_of)


def export_keyed(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Repopulate a file-backed mock of the three stores from the history documents and read the records back."""
    return _export_and_read_back(read_stored_history(spark, data_dir), as_of)


def _import_history_tier(spark: SparkSession, data_dir: str) -> HistoryTier:
    history = HistoryTier(spark, new_folder(spark, "history"))
    history.add(IMPORTED, read_stored_history(spark, data_dir))
    return history


def _import_week_tier(spark: SparkSession, data_dir: str) -> WeekTier:
    week_tier = WeekTier(spark, new_folder(spark, "week"))
    week_tier.add(IMPORTED, week_counts(read_table(spark, data_dir, "week_docs")))
    return week_tier


def _import_day_tier(
    spark: SparkSession, data_dir: str, root: str, as_of: datetime
) -> DayTier:
    day_tier = DayTier(spark, root)
    writes = cache.filter_writes_as_of(read_table(spark, data_dir, "day_writes"), as_of)
    day_tier.write([IMPORTED], with_load_id(cache.get_latest_writes(writes), IMPORTED))
    return day_tier


def _read_horizon_counts(tier: CountTier, as_of: datetime) -> DataFrame:
    return union_with_label(
        "horizon",
        {name: tier.counts(Span.of_horizon(name, as_of)) for name in HORIZON_HOURS},
    )


def _export_and_read_back(counts: DataFrame, as_of: datetime) -> DataFrame:
    store = FileStore(counts.sparkSession, new_folder(counts.sparkSession, "stores"))
    export_records(build_serving_records(counts, as_of), store.connector())
    return store.records()
