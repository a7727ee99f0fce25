"""Tests for tables and tiers: idempotent reruns, crash recovery, retention, file layout and compression."""

from datetime import date
from itertools import count
from pathlib import Path
from threading import Barrier
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyarrow import parquet
from pyspark import TaskContext
from pyspark.sql import functions as F

from tagtide.analytics.store_audit import build_storage_report
from tagtide.jobs.maintenance import rebuild_week
from tagtide.plans import shared_sql, tiers
from tagtide.spans import Span
from tagtide.storage.export import FileStore, export_records, build_serving_records
from tagtide.storage.folder import Folder
from tagtide.storage.outputs import Output, replace_output
from tagtide.storage.reports import (
    build_report,
    compare_reports,
    read_report,
    write_report,
)
from tagtide.storage.table import LoadTable, with_load_id
from tagtide.storage.tiers import CountTier, DayTier, HistoryTier, Tiers, WeekTier
from tagtide.tasks import run_concurrently
from tagtide.workspace import (
    materialize,
    new_folder,
    shared_root,
    temporary_table,
    working_space,
)
from tests.support import (
    as_line,
    at,
    connect,
    make_counts_df,
    data_files,
    make_df,
    post,
    rows,
    sample_dir,
    stopping_at,
    write_dataset,
)

AS_OF = at("2024-04-01")


def numbers(spark, *values):
    return make_df(spark, [(value,) for value in values], "n INT")


def test_put_overwrites_only_the_given_loads(spark, tmp_path):
    table = LoadTable(spark, str(tmp_path), "n INT")
    assert rows(table.read()) == []
    table.put("007", numbers(spark, 1))
    table.put("b", numbers(spark, 2))
    table.put("b", numbers(spark, 3))
    assert rows(table.read()) == [(1, "007"), (3, "b")]
    table.put_all(
        ["b", "c", "d"],
        make_df(spark, [(4, "c"), (5, "unnamed")], "n INT, load_id STRING"),
    )
    assert rows(table.read()) == [(1, "007"), (4, "c")]
    assert table.loads() == ["007", "b", "c", "d"]


def test_put_rejects_path_traversal_in_load_id(spark, tmp_path):
    with pytest.raises(ValueError, match="load id"):
        LoadTable(spark, str(tmp_path), "n INT").put("../a", numbers(spark, 1))


@pytest.mark.parametrize("load_id", ["a", "b"])
def test_interrupted_load_or_rerun_leaves_table_unchanged(spark, tmp_path, load_id):
    table = LoadTable(spark, str(tmp_path), "n INT")
    table.put("a", numbers(spark, 1))
    with stopping_at(1):
        table.put(load_id, numbers(spark, 2))
    assert rows(table.read()) == [(1, "a")]


def test_truncated_catalogue_falls_back_to_previous_version(spark, tmp_path):
    table = LoadTable(spark, str(tmp_path), "n INT")
    for load_id in "abc":
        table.put(load_id, numbers(spark, 1))
    latest_catalogue = max(
        tmp_path.glob("_catalogue*"), key=lambda path: path.stat().st_size
    )
    latest_catalogue.write_text(latest_catalogue.read_text()[:-9])
    assert table.loads() == ["a", "b"]
    table.put("d", numbers(spark, 1))
    assert table.loads() == ["a", "b", "d"]


def test_files_from_previous_run_are_listed_as_obsolete_but_not_deleted(
    spark, tmp_path, monkeypatch
):
    table = LoadTable(spark, str(tmp_path), "n INT")
    table.put("a", numbers(spark, 1))
    dirs_before = [f"file:{path}" for path in tmp_path.glob("data-*")]
    files_before = data_files(tmp_path)
    monkeypatch.setattr("tagtide.storage.folder._made", set())
    for n in (2, 3):
        table.put("a", numbers(spark, n))
    Folder(spark, str(tmp_path.parent)).release(tmp_path.name)
    assert rows(table.read()) == [(3, "a")] and table.obsolete() == dirs_before
    assert (
        len(data_files(tmp_path)) == 2
        and files_before.items() <= data_files(tmp_path).items()
    )


def test_rewrite_is_atomic_when_interrupted_at_any_step(spark, tmp_path):
    for step in count(1):
        table = LoadTable(spark, str(tmp_path / str(step)), "n INT")
        table.put("a", numbers(spark, 1, 2))
        with stopping_at(step) as interruption:
            table.rewrite(table.read().filter("n > 1"))
        assert rows(table.read()) in ([(1, "a"), (2, "a")], [(2, "a")])
        table.put("b", numbers(spark, 3))
        table.rewrite(table.read().filter("n > 1"))
        assert rows(table.read()) == [(2, "a"), (3, "b")]
        if not interruption.happened:
            break
    assert step > 1 and table.obsolete() == []


def test_horizon_query_prunes_day_partitions(spark, tmp_path):
    tier = CountTier(spark, str(tmp_path), grain="day")
    tier.add(
        "a",
        make_counts_df(
            spark,
            [
                ("rain", day, 1)
                for day in ("2024-03-24 23:00", "2024-03-25", "2024-04-01")
            ],
        ),
    )
    for name in data_files(tmp_path):
        if "part=2024-03-25" not in name:
            (tmp_path / name).write_bytes(b"no Parquet file, so that opening it fails")
    assert rows(tier.counts(Span.of_horizon("week", AS_OF))) == [
        ("rain", at("2024-03-25"), 1)
    ]
    assert tier.on_days([date(2024, 3, 25), date(1970, 1, 1)]).count() == 1


def test_week_tier_deletes_expired_partitions(spark, tmp_path):
    week_tier = WeekTier(spark, str(tmp_path))
    week_tier.add(
        "old",
        make_counts_df(
            spark, [("rain", "2024-03-24 23:00", 1), ("rain", "2024-03-25", 2)]
        ),
    )
    new_df = with_load_id(
        make_counts_df(spark, [("rain", "2024-03-25", 3), ("rain", "2024-03-26", 1)]),
        "new",
    )
    for _ in range(2):
        week_tier.upsert(["new"], new_df, AS_OF)
    assert rows(week_tier.counts()) == [
        ("rain", at("2024-03-25"), 5),
        ("rain", at("2024-03-26"), 1),
    ]
    assert not any("2024-03-24" in name for name in data_files(tmp_path))
    week_tier.expire(Span(start=at("2024-03-26")))
    assert all("2024-03-26" in name for name in data_files(tmp_path))


def test_replaying_old_load_does_not_rewind_retention_window(spark, tmp_path):
    week_tier = WeekTier(spark, str(tmp_path))
    old_df = with_load_id(
        make_counts_df(spark, [("rain", "2024-03-24", 1), ("rain", "2024-03-25", 2)]),
        "old",
    )
    week_tier.upsert(
        ["new"],
        with_load_id(make_counts_df(spark, [("rain", "2024-03-31", 3)]), "new"),
        AS_OF,
    )
    week_tier.upsert(["old"], old_df, at("2024-03-26"))
    assert rows(week_tier.counts()) == [
        ("rain", at("2024-03-25"), 2),
        ("rain", at("2024-03-31"), 3),
    ]


def test_daily_load_does_not_rewrite_files_of_other_loads(spark, tmp_path):
    tiers = Tiers.under(spark, str(tmp_path))
    files = {}
    for load_id, now in (("a", at("2024-03-31 12:00")), ("b", AS_OF)):
        tiers.week.upsert(
            [load_id],
            with_load_id(make_counts_df(spark, [(load_id, "2024-03-31", 1)]), load_id),
            now,
        )
        tiers.day.write(
            [load_id],
            with_load_id(
                make_df(spark, [(1, load_id, "[]", now)], "day_writes"), load_id
            ),
            now,
        )
        assert (
            len(data_files(tmp_path).items() - files.items()) == 2
            and files.items() <= data_files(tmp_path).items()
        )
        files = data_files(tmp_path)
    assert tiers.week.counts().count() == tiers.day.entries().count() == 2


def test_far_future_as_of_time_is_detected_and_fixed_by_rebuild(spark, tmp_path):
    tiers = Tiers.under(spark, str(tmp_path))
    counts_df = with_load_id(make_counts_df(spark, [("rain", "2024-03-31", 3)]), "a")
    tiers.history.add("a", counts_df)
    tiers.week.upsert(["a"], counts_df, at("2042-04-01"))
    with pytest.raises(ValueError, match="rebuild"):
        tiers.week.upsert(["a"], counts_df, AS_OF)
    rebuild_week(tiers, AS_OF)
    assert rows(tiers.week.counts()) == [("rain", at("2024-03-31"), 3)]
    tiers.week.upsert(["a"], counts_df, AS_OF)
    assert rows(tiers.week.counts()) == [("rain", at("2024-03-31"), 3)]


def test_load_correction_preserves_restated_days(spark, tmp_path):
    history = HistoryTier(spark, str(tmp_path))
    day_span = Span.of_days(date(2024, 3, 5), date(2024, 3, 5))
    history.add(
        "a",
        make_counts_df(spark, [("rain", "2024-03-05", 7), ("gone", "2024-03-05", 4)]),
    )
    history.restate(
        "backfill", day_span, make_counts_df(spark, [("rain", "2024-03-05", 1)])
    )
    history.correct(
        "a",
        make_counts_df(spark, [("rain", "2024-03-05", 1), ("rain", "2024-03-06", 2)]),
    )
    assert rows(history.counts()) == [
        ("rain", at("2024-03-05"), 1),
        ("rain", at("2024-03-06"), 2),
    ]
    history.add("late", make_counts_df(spark, [("rain", "2024-03-05", 10)]))
    history.correct("a", None)
    assert rows(history.counts()) == [("rain", at("2024-03-05"), 11)]


def test_counts_with_share_preserves_null_keys_and_excludes_restated_days(
    spark, tmp_path
):
    history = HistoryTier(spark, str(tmp_path))
    day_span = Span.of_days(date(2024, 1, 6), date(2024, 1, 6))
    assert rows(history.counts_with_share("b")) == []
    history.add(
        "a",
        make_counts_df(
            spark,
            [
                (None, "2024-01-05", 1),
                ("gone", "2024-01-06", 1),
                (None, "2024-02-05", 2),
            ],
        ),
    )
    history.restate("backfill", day_span, make_counts_df(spark, []))
    history.add(
        "b", make_counts_df(spark, [(None, "2024-02-05", 3), ("", "2024-03-05", 4)])
    )
    assert rows(history.counts_with_share("b")) == [
        (None, at("2024-01-05"), 1, 0),
        (None, at("2024-02-05"), 5, 3),
        ("", at("2024-03-05"), 4, 4),
    ]


def test_duplicate_points_and_lines_produce_one_row_per_hour_across_months(
    spark, tmp_path
):
    # Synthetic documents and lines, some deliberately malformed. Each is duplicated.
    points = [
        ("2024-1-31 23:00", 1),
        ("2024-01-31 23:00", 9),
        ("2024-2-1 0:00", 2),
        (None, 9),
        None,
    ]
    docs = [(1, "rain", [points, points]), (2, None, [points]), (3, "snow", None)]
    lines = [
        as_line(post(None, day, "rain", None)) for day in ("2024-02-01", "2024-03-01")
    ] + ["", '{"id": ']
    shard_rows = [("shard", line_no, line) for line_no, line in enumerate(lines * 2, 1)]
    assert rows(
        tiers.load_history(
            spark,
            write_dataset(tmp_path, history_docs=docs * 2, shard_lines=shard_rows),
        )
    ) == [
        ("rain", at("2024-01-31 23:00"), 4, 0),
        ("rain", at("2024-02-01"), 9, 1),
        ("rain", at("2024-03-01"), 1, 1),
    ]


def test_compaction_preserves_counts_and_rewrites_only_affected_months(spark, tmp_path):
    history = HistoryTier(spark, str(tmp_path))
    day_span = Span.of_days(date(2024, 2, 5), date(2024, 2, 5))
    monthly_df = make_counts_df(
        spark, [("rain", f"2024-0{month}-05", 1) for month in (1, 2, 3)]
    )
    for load_id in "abc":
        history.add(load_id, monthly_df)
    for step in (1, 2, 2):
        with stopping_at(step):
            history.compact(["a", "b", "c"])
        assert rows(history.counts().select("mentions")) == [(3,)] * 3
    (january_file,) = [
        item for item in data_files(tmp_path).items() if "2024-01" in item[0]
    ]
    history.add("c", monthly_df)
    with pytest.raises(ValueError, match="compacted"):
        history.correct("c", None)
    history.restate("backfill", day_span, monthly_df.limit(0))
    history.add("d", monthly_df.filter("month(hour_start) = 3"))
    history.compact(["d"])
    assert rows(history.counts()) == [
        ("rain", at("2024-01-05"), 3),
        ("rain", at("2024-03-05"), 4),
    ]
    assert (
        len(data_files(tmp_path)) == 2 and january_file in data_files(tmp_path).items()
    )


def test_cache_write_upserts_keyword_and_resets_ttl(spark, tmp_path):
    day_tier = DayTier(spark, str(tmp_path))

    def write_load(load_id, *records):
        day_tier.write(
            [load_id], with_load_id(make_df(spark, records, "day_writes"), load_id)
        )

    write_load(
        "b",
        (1, "rain", "first", at("2024-03-30")),
        (2, "radar", "first", at("2024-03-30")),
    )
    write_load(
        "a",
        (3, "rain", "second", at("2024-03-30 12:00")),
        (4, "radar", "older", at("2024-03-29")),
    )
    assert rows(day_tier.entries().select("keyword", "payload")) == [
        ("radar", "first"),
        ("rain", "second"),
    ]
    day_tier.expire(at("2024-03-31"))
    assert rows(day_tier.entries().select("keyword", "expires_at")) == [
        ("rain", at("2024-03-31 12:00"))
    ]
    day_tier.expire(at("2024-03-31 12:00"))
    assert rows(day_tier.entries()) == [] and not data_files(tmp_path)


@pytest.mark.parametrize(
    ("kind", "codec"), [(HistoryTier, "gzip"), (WeekTier, "uncompressed")]
)
def test_tiers_use_their_compression_codec(spark, tmp_path, kind, codec):
    tier = kind(spark, str(tmp_path))
    tier.add(
        "a",
        make_counts_df(spark, [("rain", "2024-02-01", 2), ("rain", "2024-03-01", 3)]),
    )
    files = [tmp_path / name for name in data_files(tmp_path)]
    assert {
        parquet.read_metadata(file).row_group(0).column(0).compression for file in files
    } == {codec.upper()}
    assert rows(build_storage_report(tier)) == [
        (codec, 2, 1, 5, sum(file.stat().st_size for file in files))
    ]


def test_compressed_and_uncompressed_tiers_contain_full_history(spark):
    data_dir = sample_dir("sf0.01")
    aggregates = "count(*), count(DISTINCT keyword), sum(mentions)"
    expected_totals = connect(data_dir).sql(
        f"SELECT {aggregates} FROM ({shared_sql.HISTORY_COUNTS})"
    )
    history_row, week_row = rows(tiers.tier_compression(spark, data_dir))
    assert (history_row[:2], week_row[:2]) == (
        ("history", "gzip"),
        ("week", "uncompressed"),
    )
    assert [history_row[2:5]] == [week_row[2:5]] == expected_totals.fetchall()
    assert 0 < history_row[5] < week_row[5]


def test_write_report_overwrites_previous_report(spark, tmp_path):
    previous_df = build_report(
        make_counts_df(
            spark, [(keyword, "2024-03-05", 1) for keyword in ("gone", "same", "other")]
        )
    )
    mentions = {"new": 1, "same": 1, "other": 2}
    current_df = build_report(
        make_counts_df(
            spark, [(keyword, "2024-03-05", n) for keyword, n in mentions.items()]
        )
    )
    path = str(tmp_path / "report")
    write_report(previous_df.repartition(3), path)
    write_report(current_df.repartition(3), path, single_file=True)
    assert len(data_files(tmp_path)) == 1
    assert rows(read_report(spark, path)) == rows(current_df)
    assert rows(compare_reports(previous_df, current_df)) == [(3, 3, True, 1, 1, 1, 1)]


def test_replace_output_does_not_overwrite_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("precious")
    with pytest.raises(FileExistsError, match="notes.txt"):
        replace_output(numbers(spark, 1), str(tmp_path))
    with pytest.raises(Py4JJavaError, match="FileAlreadyExists"):
        replace_output(numbers(spark, 1), str(tmp_path / "notes.txt"))
    assert (tmp_path / "notes.txt").read_text() == "precious"


def test_interrupted_or_failed_run_preserves_previous_output(spark, tmp_path):
    output = Output(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        output.read()
    output.replace(numbers(spark, 1))
    files_before = data_files(tmp_path)
    with stopping_at(1):
        output.replace(numbers(spark, 2))
    with pytest.raises(Exception, match="broken"):
        output.replace(spark.range(1).selectExpr("int(raise_error('broken')) AS n"))
    assert rows(output.read()) == [(1,)] and data_files(tmp_path) == files_before


def test_output_from_previous_run_is_superseded_but_not_deleted(
    spark, tmp_path, monkeypatch
):
    output = Output(spark, str(tmp_path))
    output.replace(numbers(spark, 1))
    previous_location = output.location()
    files_before = data_files(tmp_path)
    monkeypatch.setattr("tagtide.storage.folder._made", set())
    output.replace(output.read().selectExpr("n + 1 AS n"))
    assert rows(output.read()) == rows(spark.read.parquet(output.location())) == [(2,)]
    assert (
        output.obsolete() == [previous_location]
        and files_before.items() <= data_files(tmp_path).items()
    )


def test_concurrent_jobs_share_working_space_and_finish_when_one_fails(spark):
    barrier = Barrier(2, timeout=60)
    written_files = []

    def fail():
        barrier.wait()
        raise KeyError

    def write():
        barrier.wait()
        written_files.extend(materialize(numbers(spark, 1), "rows").inputFiles())

    with pytest.raises(KeyError), working_space(spark, "together"):
        run_concurrently(spark, fail, write)
    assert written_files and all("/together-" in path for path in written_files)


def test_repeated_export_upserts_one_record_per_key(spark, tmp_path):
    mentions = {"2024-03-31 10:00": 1, "2024-03-31 06:00": 2, "2023-01-01": 4}
    counts_df = make_counts_df(
        spark, [("rain", hour, n) for hour, n in mentions.items()]
    )
    store = FileStore(spark, str(tmp_path))
    records_df = build_serving_records(counts_df, AS_OF)
    export_records(records_df.withColumn("payload", F.lit("{}")), store.connector())
    assert export_records(records_df, store.connector(), records_per_put=2) == 3
    assert rows(store.records()) == [
        (
            "all",
            "rain",
            '{"2023-1-1 0:00":4,"2024-3-31 6:00":2,"2024-3-31 10:00":1}',
            None,
        ),
        ("day", "rain", '{"2024-3-31 6:00":2,"2024-3-31 10:00":1}', 86_400),
        ("week", "rain-----2024-3-31", '{"6:00":2,"10:00":1}', 604_800),
    ]


def test_export_is_idempotent_when_tasks_retry_after_a_put(spark, tmp_path):
    store = FileStore(spark, str(tmp_path))
    connect_to_store = store.connector()

    class FailOnceClient:
        def put_many(self, records):
            connect_to_store().put_many(records)
            if TaskContext.get().attemptNumber() == 0:
                raise ConnectionError("the executor is gone")

        def close(self):
            pass

    records_df = build_serving_records(
        make_counts_df(spark, [("rain", "2024-03-31", 1)]), AS_OF
    )
    assert export_records(records_df, FailOnceClient) == 3
    assert len(list(tmp_path.glob("*.json"))) > 1
    assert rows(store.records()) == rows(records_df)


def test_temporary_table_cleans_up_only_its_own_files(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    paths_before = set(checkpoint_dir.iterdir())
    with temporary_table(numbers(spark, 1), "test") as temp_df:
        assert rows(temp_df) == [(1,)] and set(checkpoint_dir.iterdir()) > paths_before
    assert set(checkpoint_dir.iterdir()) == paths_before


def test_working_space_cleans_up_intermediate_data_and_keeps_result(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    paths_before = set(checkpoint_dir.iterdir())
    with working_space(spark, "test") as save_result:
        result_df = save_result(materialize(numbers(spark, 1), "step"))
    assert (
        rows(result_df) == [(1,)]
        and len(set(checkpoint_dir.iterdir()) - paths_before) == 1
    )


def test_working_space_uses_configured_checkpoint_dir(spark):
    assert new_folder(spark, "test").startswith(
        f"file:{spark.conf.get('spark.checkpoint.dir')}/test-"
    )


def test_shared_root_requires_checkpoint_dir_on_a_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_root(SimpleNamespace(conf={}, sparkContext=spark_context))
