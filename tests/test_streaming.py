"""Tests that streaming jobs match batch results regardless of input order, micro-batch boundaries or restarts."""

import random
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta

import pytest
from pyarrow import parquet
from pyspark.errors import StreamingQueryException

from tagtide.plans import live_sql, shared_sql
from tagtide.plans.setup import read_stored_history
from tagtide.sources.dataset import stream_table
from tagtide.sources.shards import stream_posts
from tagtide.storage.table import LoadTable
from tagtide.storage.tiers import DayTier, HistoryTier, WeekTier
from tagtide.streaming import tables
from tagtide.streaming.reports import (
    LiveBurstAlerts,
    LiveEpisodes,
    LiveSearchAnswers,
    LiveSlidingTop,
    LiveTrends,
)
from tagtide.streaming.tiers import (
    LiveDayCache,
    LiveHistory,
    LiveHourlyCounts,
    LiveWeekTier,
)
from tests.awkward import write_awkward_dataset
from tests.support import (
    Stop,
    arrow_table,
    assert_same_rows,
    at,
    connect,
    make_counts_df,
    data_files,
    make_df,
    physical_plan,
    post,
    rows,
    stopping_at,
)


def with_tier(job_cls, tier_cls):
    return lambda spark, root, _: job_cls(spark, root, tier_cls(spark, f"{root}/tier"))


def alone(job_cls):
    return lambda spark, root, _: job_cls(spark, root)


JOBS = {
    "shards_to_history": ("shard_lines", with_tier(LiveHistory, HistoryTier)),
    "hourly_counts": ("posts", alone(LiveHourlyCounts)),
    "week_tier": ("posts", with_tier(LiveWeekTier, WeekTier)),
    "day_cache": ("day_writes", with_tier(LiveDayCache, DayTier)),
    "keyword_trends": ("posts", alone(LiveTrends)),
    "sliding_top": ("posts", alone(LiveSlidingTop)),
    "keyword_episodes": ("posts", alone(LiveEpisodes)),
    "burst_alerts": ("posts", alone(LiveBurstAlerts)),
    "search_answers": (
        "search_requests",
        lambda spark, root, data_dir: LiveSearchAnswers(
            spark, root, read_stored_history(spark, data_dir)
        ),
    ),
}


class Feed:
    """A streaming source directory for one table, where each file is read as a separate micro-batch."""

    def __init__(self, spark, root, table_name):
        self._spark = spark
        self._root = root
        self._table = table_name
        self._folder = root / f"{table_name}.parquet"
        self._folder.mkdir()

    def land(self, batch):
        file = self._folder / f"piece-{len(list(self._folder.iterdir()))}"
        if self._table == "shard_lines":
            file.write_bytes("\n".join(batch["line"].to_pylist()).encode())
            return stream_posts(self._spark, str(self._folder), per_trigger=1)
        parquet.write_table(batch, file)
        return stream_table(self._spark, str(self._root), self._table, per_trigger=1)

    def land_posts(self, *posts):
        return self.land(arrow_table(posts, "posts"))


def fail_before_checkpoint(job):
    """Patch a job to fail after writing a micro-batch to its tables but before committing the checkpoint."""
    original_apply = job.apply

    def apply_and_fail(batch_df, batch_id):
        original_apply(batch_df, batch_id)
        raise Stop

    job.apply = apply_and_fail
    return job


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return write_awkward_dataset(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="module")
def finished(spark, data_dir, tmp_path_factory):
    """Run each job on four randomly ordered micro-batches, with an injected failure, restarts and load compaction."""

    def run_job(name, base_dir):
        table_name, job_factory = JOBS[name]
        session = spark.newSession()
        source_table = parquet.read_table(f"{data_dir}/{table_name}.parquet")
        indices = random.Random(3).sample(
            range(source_table.num_rows), source_table.num_rows
        )
        batches = [source_table.take(indices[start::4]) for start in range(4)]
        feed = Feed(session, base_dir, table_name)

        def create_job():
            return job_factory(session, str(base_dir / "job"), data_dir)

        create_job().catch_up(feed.land(batches[0]))
        with pytest.raises(StreamingQueryException, match="Stop"):
            fail_before_checkpoint(create_job()).catch_up(feed.land(batches[1]))
        feed.land(batches[2])
        create_job().catch_up(feed.land(batches[3]))
        return create_job()

    with pytest.MonkeyPatch.context() as monkeypatch, ThreadPoolExecutor(5) as pool:
        monkeypatch.setattr(tables, "FOLD_AFTER", 3)
        return {
            name: pool.submit(run_job, name, tmp_path_factory.mktemp(name))
            for name in JOBS
        }


@pytest.mark.parametrize("name", JOBS)
def test_result_is_independent_of_order_batching_and_restarts(name, finished, data_dir):
    expected_sql = getattr(live_sql, f"STREAM_{name.upper()}")
    assert_same_rows(finished[name].result().result(), connect(data_dir), expected_sql)


def test_late_rows_are_quarantined_exactly_once(finished, data_dir):
    late_rows_sql = (
        f"FROM posts WHERE received_at > {shared_sql.WALL_CLOCK} + INTERVAL 24 HOUR"
    )
    assert_same_rows(
        finished["hourly_counts"].result().late_rows(), connect(data_dir), late_rows_sql
    )


def test_most_duplicates_are_dropped_before_the_rocksdb_state_store(spark, tmp_path):
    job = LiveHistory(
        spark, str(tmp_path / "job"), HistoryTier(spark, str(tmp_path / "tier"))
    )
    conf_before = spark.conf.getAll
    (query,) = job.start(
        Feed(spark, tmp_path, "posts").land_posts(
            *[post(1, "2024-03-05", "rain")] * 50_000
        )
    )
    query.awaitTermination()
    (state_operator,) = query.recentProgress[0].stateOperators
    assert rows(job.result()) == [("rain", at("2024-03-05"), 1)]
    assert state_operator.customMetrics["numDroppedDuplicateRows"] < 50
    assert any(name.startswith("rocksdb") for name in state_operator.customMetrics)
    assert spark.conf.getAll == conf_before


def test_late_mention_merges_two_episodes(spark, tmp_path):
    feed = Feed(spark, tmp_path, "posts")
    job = LiveEpisodes(spark, str(tmp_path / "job"))
    separate_df = job.catch_up(
        feed.land_posts(
            post(1, "2024-03-05", "rain"), post(2, "2024-03-05 12:00", "rain")
        )
    )
    assert separate_df.count() == 2
    merged_df = job.catch_up(feed.land_posts(post(3, "2024-03-05 06:00", "rain")))
    assert rows(merged_df) == [("rain", at("2024-03-05"), at("2024-03-05 12:00"), 3)]


def test_late_post_retracts_next_day_alert(spark, tmp_path):
    feed = Feed(spark, tmp_path, "posts")
    job = LiveBurstAlerts(spark, str(tmp_path / "job"))
    alerts_df = job.catch_up(
        feed.land_posts(post(1, "2024-03-01 06:00", *["rain"] * 3))
    )
    assert rows(alerts_df) == [("rain", at("2024-03-01 06:00"), 3, 0)]
    late_posts = [
        post(2, "2024-02-29 06:00", "rain", "rain"),
        post(3, "2024-02-29 23:00", "rain"),
    ]
    assert rows(job.catch_up(feed.land_posts(*late_posts))) == []


def test_expired_days_are_evicted_from_state_and_storage_and_ignored_on_replay(
    spark, tmp_path
):
    feed = Feed(spark, tmp_path, "posts")
    job = LiveWeekTier(
        spark, str(tmp_path / "job"), WeekTier(spark, str(tmp_path / "tier"))
    )
    old_post = post(1, "2024-03-01", "old")
    future_post = post(2, "2031-01-01", "ahead", received_at=at("2024-03-01"))
    assert job.catch_up(feed.land_posts(old_post, future_post)).count() == 2
    feed.land_posts(post(3, "2024-03-08", lang="es"))
    assert rows(job.catch_up(feed.land_posts(old_post, future_post))) == [
        ("ahead-----2031-1-1", (("0:00", 1),), 1)
    ]
    assert all("2031-01-01" in name for name in data_files(tmp_path / "tier"))
    assert job.ledger.table.read().count() == 1


def test_micro_batch_compaction_is_crash_safe_and_preserves_other_loads(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "FOLD_AFTER", 3)
    history = HistoryTier(spark, str(tmp_path))
    counts_df = make_counts_df(spark, [("rain", "2024-03-05", 1)])
    history.add("nightly", counts_df)
    nightly_files = data_files(tmp_path)
    for batch_id in range(7):
        for step in (1, 2, 3) if batch_id == 3 else ():
            with stopping_at(step):
                tables.LiveCounts(history).add(batch_id, counts_df)
            assert history.counts().first().mentions in (4, 5)
        tables.LiveCounts(history).add(batch_id, counts_df)
        assert history.counts().first().mentions == batch_id + 2
    assert history.table.loads() == ["batch-folded", "batch.000000000006", "nightly"]
    assert nightly_files.items() <= data_files(tmp_path).items()


def corrupt_parquet_files(base_dir, should_keep):
    """Corrupt the Parquet files under ``base_dir``, except those whose names satisfy ``should_keep``."""
    corrupted_files = [name for name in data_files(base_dir) if not should_keep(name)]
    for name in corrupted_files:
        (base_dir / name).write_bytes(b"no Parquet file, so that opening it fails")
    return corrupted_files


def test_micro_batch_prunes_trend_buckets_by_keyword(spark, tmp_path):
    job = LiveTrends(spark, str(tmp_path))
    job.apply(make_counts_df(spark, [("rain", "2024-03-05", 1)]), 0)
    (bucket,) = {name.split("/")[2] for name in data_files(tmp_path / "trends")}
    for batch_id in (1, 2, 3):
        job.apply(
            make_counts_df(
                spark, [(f"{batch_id}-{n}", "2024-03-05", 1) for n in range(20)]
            ),
            batch_id,
        )
    assert (
        len(
            corrupt_parquet_files(
                tmp_path / "trends", lambda name: f"/{bucket}/" in name
            )
        )
        > 30
    )
    job.apply(make_counts_df(spark, [("rain", "2024-03-06", 1)]), 4)
    (new_file,) = [
        name for name in data_files(tmp_path / "trends") if "000004/" in name
    ]
    assert parquet.ParquetFile(tmp_path / "trends" / new_file).read()[
        "n_points"
    ].to_pylist() == [2]


def test_micro_batch_skips_old_episodes_with_predicate_pushdown(
    spark, tmp_path, monkeypatch
):
    job = LiveEpisodes(spark, str(tmp_path))
    plans = []
    for batch_id, day in enumerate(["2024-03-01", "2024-03-05"]):
        job.apply(
            make_df(
                spark, [("rain", at(day))], "keyword STRING, posted_at TIMESTAMP_NTZ"
            ),
            batch_id,
        )
        monkeypatch.setattr(
            LoadTable, "put", lambda table, load_id, df: plans.append(physical_plan(df))
        )
    assert "GreaterThanOrEqual(last_at,2024-03-04T18:00)" in plans[0]


def test_stream_parses_custom_time_format(spark, tmp_path):
    history = HistoryTier(spark, str(tmp_path / "tier"))
    job = LiveHistory(
        spark, str(tmp_path / "job"), history, time_format="%d.%m.%Y %H:%M:%S"
    )
    stream_df = Feed(spark, tmp_path, "posts").land_posts(
        post(1, "2024-01-01", "rain", created_at="05.03.2024 06:07:09")
    )
    assert rows(job.catch_up(stream_df)) == [("rain", at("2024-03-05 06:00"), 1)]


def test_cache_micro_batch_writes_only_updated_keywords(spark, tmp_path):
    job = LiveDayCache(spark, str(tmp_path), DayTier(spark, str(tmp_path)))
    job.apply(
        make_df(
            spark,
            [(n, str(n), "[]", at("2024-03-05")) for n in range(50)],
            "day_writes",
        ),
        0,
    )
    files_before = data_files(tmp_path)
    job.apply(
        make_df(spark, [(50, "0", "[]", at("2024-03-05 01:00"))], "day_writes"), 1
    )
    ((new_file, _),) = data_files(tmp_path).items() - files_before.items()
    assert (
        parquet.read_metadata(tmp_path / new_file).num_rows == 1
        and job.result().count() == 50
    )


@pytest.mark.parametrize(
    ("memory", "counted"), [(timedelta(days=1), 1), (timedelta(seconds=1), 2)]
)
def test_deduplication_state_expires_without_dropping_late_posts(
    spark, tmp_path, memory, counted
):
    feed = Feed(spark, tmp_path, "posts")
    history = HistoryTier(spark, str(tmp_path / "tier"))
    job = LiveHistory(spark, str(tmp_path / "job"), history).forgetting_after(memory)
    repeated_post = post(1, "2024-03-05", "rain")
    job.catch_up(feed.land_posts(repeated_post, repeated_post))
    time.sleep(2)
    job.catch_up(feed.land_posts(post(2, "1970-01-02", "late")))
    assert rows(job.catch_up(feed.land_posts(repeated_post))) == [
        ("late", at("1970-01-02"), 1),
        ("rain", at("2024-03-05"), counted),
    ]
