"""Test the batch jobs end to end: CLI invocation, recovery after interruption and idempotent reruns."""

import json
from dataclasses import replace
from datetime import date
from itertools import count
from unittest.mock import patch

import pytest

from tagtide import schemas
from tagtide.cli import main
from tagtide.jobs import loads, maintenance
from tagtide.operators.cache import writes_to_counts
from tagtide.settings import Settings
from tagtide.storage.export import FileStore
from tagtide.storage.ledger import PostLedger
from tagtide.storage.outputs import Output
from tagtide.storage.table import LoadTable
from tagtide.storage.tiers import HistoryTier, Tiers
from tests.support import (
    as_line,
    at,
    make_counts_df,
    data_files,
    make_df,
    post,
    rows,
    sample_dir,
    shard,
    stopping_at,
    tar,
)

AS_OF = at("2024-04-01")
# Synthetic posts. Post 2 is duplicated across two loads.
POSTS = [
    post(1, "2024-03-01 06:00", "rain", batch_id=1),
    post(2, "2024-03-30 06:00", "rain", "radar", batch_id=1),
    post(2, "2024-03-30 06:00", "rain", "radar", batch_id=2),
    post(3, "2024-03-31 10:00", "rain", "rain", batch_id=2),
]
DEDUPLICATED_COUNTS = [
    ("radar", at("2024-03-30 06:00"), 1),
    ("rain", at("2024-03-01 06:00"), 1),
    ("rain", at("2024-03-30 06:00"), 1),
    ("rain", at("2024-03-31 10:00"), 2),
]


def content(tiers):
    return (
        rows(tiers.history.counts()),
        rows(tiers.week.counts()),
        rows(writes_to_counts(tiers.day.entries())),
    )


@pytest.fixture
def config(tmp_path):
    (tmp_path / "archives").mkdir()
    # The second shard is intentionally truncated, although its first bzip2 stream is still readable.
    valid = shard(*map(as_line, POSTS), "{")
    truncated = (shard(as_line(post(4, "2024-03-31", "lost"))) * 2)[:-20]
    (tmp_path / "archives/feed_2024_03_31.tar").write_bytes(
        tar(("31/00.json.bz2", valid), ("31/01.json.bz2", truncated))
    )
    (tmp_path / "manifest").write_text("feed_2024_03_30.tar\nfeed_2024_03_31.tar\n")
    path_keys = (
        "manifest",
        "archives",
        "shards",
        "searches",
        "history_tier",
        "week_tier",
        "day_tier",
    )
    values = {
        "as_of": "2024-04-01",
        "load_id": "2024-03-31",
        **{name: str(tmp_path / name) for name in path_keys},
    }
    (tmp_path / "settings.json").write_text(json.dumps(values))
    return str(tmp_path / "settings.json")


def test_staged_loads_match_direct_load_and_are_idempotent(spark, config, capsys):
    tiers = Settings.load(spark, config).tiers(spark)
    expected = (
        DEDUPLICATED_COUNTS,
        [DEDUPLICATED_COUNTS[0], *DEDUPLICATED_COUNTS[2:]],
        DEDUPLICATED_COUNTS[3:],
    )
    for command in ("stage", "load-history", "load-week", "load-day"):
        main([command, "--config", config])
    assert content(tiers) == expected
    main(["load-archives", "--config", config])
    assert content(tiers) == expected

    main(["trend", "rain", "--config", config])
    results = {
        result["horizon"]: result
        for result in map(json.loads, capsys.readouterr().out.splitlines())
    }
    assert {horizon: result["yval"] for horizon, result in results.items()} == {
        "day": "2",
        "week": "1,2",
        "all": "1,1,2",
    }
    assert (results["all"]["pct_change"], results["all"]["direction"]) == (
        100.0,
        "increased",
    )
    main(["trend", "RAIN", "--config", config])
    assert [
        json.loads(line)["n_points"] for line in capsys.readouterr().out.splitlines()
    ] == [0, 0, 0]

    main(
        [
            "load-day",
            "--config",
            config,
            "--as-of",
            "2024-04-02",
            "--load-id",
            "2024-04-01",
        ]
    )
    assert rows(tiers.day.entries()) == []


def test_follow_and_backfill_commands(spark, config, tmp_path):
    main(["stage", "--config", config])
    main(["follow", "--config", config, "--state", str(tmp_path / "state")])
    main(["backfill", "2024-03-30", "2024-03-31", "--config", config])
    assert (
        rows(Settings.load(spark, config).tiers(spark).history.counts())
        == DEDUPLICATED_COUNTS
    )


def test_serving_publishing_and_maintenance_commands(spark, config, tmp_path, capsys):
    searches = [
        (n, "rain", horizon, AS_OF)
        for n, horizon in enumerate(["day", "day", "week", "all", "year"])
    ]
    make_df(spark, searches, "search_requests").write.parquet(
        str(tmp_path / "searches")
    )
    main(
        ["load-archives", "--config", config, "--publish-to", str(tmp_path / "stores")]
    )
    assert FileStore(spark, str(tmp_path / "stores")).records().count() == 6
    main(
        [
            "load-archives",
            "--config",
            config,
            "--load-id",
            "mistake",
            "--as-of",
            "2042-04-01",
        ]
    )
    for command in (
        ["withdraw", "mistake"],
        ["rebuild-week"],
        ["compact", "--before", "2025"],
        ["load-archives"],
    ):
        main([*command, "--config", config])
    main(["answer", "--config", config, "--output", str(tmp_path / "answers")])
    results = spark.read.parquet(str(tmp_path / "answers")).select(
        "horizon", "requests", "yval"
    )
    assert rows(results) == [
        ("all", 1, "1,1,2"),
        ("day", 2, "2"),
        ("week", 1, "1,2"),
        ("year", 1, None),
    ]
    main(["obsolete", "--config", config])
    assert capsys.readouterr().out == ""


def test_load_publishes_only_affected_keys_even_after_interruption(
    spark, config, tmp_path
):
    settings = Settings.load(spark, config)
    store = FileStore(spark, str(tmp_path / "stores"))
    loads.load_posts(
        make_df(spark, POSTS[:2], "posts"),
        replace(settings, load_id="1"),
        connect=store.connector("1"),
    )
    for step in (6, 99):
        with stopping_at(step):
            loads.load_posts(
                make_df(spark, POSTS[3:], "posts"),
                settings,
                connect=store.connector("2"),
            )
    assert rows(store.records("2").drop("ttl_seconds")) == [
        ("all", "rain", '{"2024-3-1 6:00":1,"2024-3-30 6:00":1,"2024-3-31 10:00":2}'),
        ("day", "rain", '{"2024-3-31 10:00":2}'),
        ("week", "rain-----2024-3-31", '{"10:00":2}'),
    ]


def test_load_with_wrong_time_format_is_rejected(spark, config, tmp_path):
    raw_times = [
        "2024-03-10T02:07:09+23:30",
        "2024-03-10T02:59:59Z",
        "2024-02-30T00:00:00Z",
        "2024-03-10T24:00:00Z",
        None,
    ]
    posts = make_df(
        spark,
        [post(1, "2024-03-10", "rain", created_at=raw_time) for raw_time in raw_times],
        "posts",
    )
    settings = Settings.load(spark, config)
    assert (
        loads.load_posts(
            posts, replace(settings, time_format="%Y-%m-%dT%H:%M:%S%:z"), ["all"]
        ).unreadable
        == 3
    )
    assert loads.load_posts(posts, settings, ["all"]) == loads.LoadReport(
        "2024-03-31", 5, 5, refused=True
    )
    assert json.loads((tmp_path / "history_tier/reports/2024-03-31.json").read_text())[
        "refused"
    ]
    with pytest.raises(ValueError, match="time format"):
        maintenance.backfill_history(
            settings.tiers(spark).history, posts, date(2024, 3, 10), date(2024, 3, 10)
        )
    assert rows(settings.tiers(spark).history.counts()) == [
        ("rain", at("2024-03-10 02:00"), 2)
    ]


def test_query_and_list_commands(spark, tmp_path, capsys):
    main(
        [
            "query",
            "report_row_count",
            "--data",
            sample_dir("sf0.001"),
            "--output",
            str(tmp_path / "out"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "out")).first().keywords > 0
    main(["list"])
    assert "keyword_trends" in capsys.readouterr().out


@pytest.mark.parametrize(
    ("change", "complaint"),
    [
        ({"histroy": "x"}, "unknown settings"),
        ({"as_of": "2024-04-01 00:30"}, "full hour"),
        ({"shards": None}, "needs"),
        ({"time_format": "%Y-%m-%d"}, "each field"),
        ({"time_format": "%j"}, "may use"),
    ],
)
def test_invalid_settings_are_rejected(spark, config, tmp_path, change, complaint):
    settings_path = tmp_path / "settings.json"
    settings_path.write_text(
        json.dumps({**json.loads(settings_path.read_text()), **change})
    )
    with pytest.raises(ValueError, match=complaint):
        loads.load_history(spark, Settings.load(spark, config))


def test_daily_loads_handle_interruptions_replays_and_out_of_order_batches(
    spark, tmp_path
):
    posts = make_df(spark, POSTS, "posts")
    batch_rows = [
        (1, date(2024, 3, 30), at("2024-03-31 00:10")),
        (2, date(2024, 3, 31), at("2024-04-01 00:10")),
    ]
    batches = make_df(spark, batch_rows, "load_batches")
    tiers = Tiers.under(spark, str(tmp_path))

    loads.refresh_tiers(
        tiers, posts, make_df(spark, batch_rows[:1], "load_batches"), at("2024-03-31")
    )
    assert content(tiers)[2] == [DEDUPLICATED_COUNTS[0], DEDUPLICATED_COUNTS[2]]
    for step in (1, 2, 3):
        with stopping_at(step):
            loads.refresh_tiers(tiers, posts, batches, AS_OF, [2])
    double_counted = [
        (keyword, hour, 2 * n if hour.day == 30 else n)
        for keyword, hour, n in DEDUPLICATED_COUNTS
    ]
    for batch_ids in (None, [1]):
        loads.refresh_tiers(tiers, posts, batches, AS_OF, batch_ids)
        assert content(tiers) == (
            double_counted,
            [double_counted[0], *double_counted[2:]],
            double_counted[3:],
        )


def test_overlapping_loads_count_each_post_once_across_interruptions_and_replays(
    spark, tmp_path
):
    history = HistoryTier(spark, str(tmp_path / "history"))
    ledger = PostLedger(spark, str(tmp_path / "posts"))
    first_batch = make_df(spark, POSTS[:2], "posts")
    second_batch = make_df(spark, POSTS[1:], "posts")
    loads.merge_exactly_once(history, ledger, "1", first_batch)
    for step in count(1):
        with stopping_at(step) as interruption:
            loads.merge_exactly_once(history, ledger, "2", second_batch)
        if not interruption.happened:
            break
        assert rows(history.counts()) == DEDUPLICATED_COUNTS[:3]
    loads.merge_exactly_once(history, ledger, "1", first_batch)
    assert rows(history.counts()) == DEDUPLICATED_COUNTS
    assert rows(history.loaded("2")) == DEDUPLICATED_COUNTS[3:]


def test_backfill_replaces_date_range_without_modifying_existing_files(spark, tmp_path):
    history = HistoryTier(spark, str(tmp_path))
    existing_counts = [
        ("rain", "2024-03-29 23:00", 7),
        ("rain", "2024-03-30 06:00", 7),
        ("gone", "2024-03-30 23:00", 7),
    ]
    history.add("a", make_counts_df(spark, existing_counts))
    files_before = data_files(tmp_path)
    for _ in range(2):
        maintenance.backfill_history(
            history,
            make_df(spark, POSTS, "posts"),
            date(2024, 3, 30),
            date(2024, 3, 30),
        )
        assert rows(history.counts()) == [
            DEDUPLICATED_COUNTS[0],
            ("rain", at("2024-03-29 23:00"), 7),
            DEDUPLICATED_COUNTS[2],
        ]
    assert files_before.items() <= data_files(tmp_path).items()


def test_backfill_does_not_count_posts_outside_date_range(spark, tmp_path):
    history = HistoryTier(spark, str(tmp_path))
    day = date(2024, 3, 30)
    with patch.object(
        loads, "temporary_table", wraps=loads.temporary_table
    ) as temporary_table_spy:
        maintenance.backfill_history(history, make_df(spark, POSTS, "posts"), day, day)
    counts = temporary_table_spy.call_args.args[0]
    assert rows(counts.drop("posts")) == [
        DEDUPLICATED_COUNTS[0],
        DEDUPLICATED_COUNTS[2],
    ]


def test_backfill_handles_malformed_posts_and_day_boundaries(spark, tmp_path):
    history = HistoryTier(spark, str(tmp_path))
    day = date(2024, 3, 30)
    # Duplicated synthetic posts with null IDs. Some intentionally have null hashtag text or an invalid timestamp.
    boundaries = (
        "2024-03-29 23:59:59",
        "2024-03-30 00:00:00",
        "2024-03-30 23:59:59",
        "2024-03-31 00:00:00",
    )
    posts = [post(None, timestamp, None, "rain") for timestamp in boundaries]
    posts += [
        post(None, boundaries[1], "rain", **overrides)
        for overrides in ({"created_at": None}, {"created_at": ""}, {"lang": None})
    ]
    posts += [post(None, boundaries[1]), post(None, boundaries[1], entities=None)]
    maintenance.backfill_history(history, make_df(spark, posts * 2, "posts"), day, day)
    assert rows(history.counts()) == [
        ("rain", at("2024-03-30 00:00"), 1),
        ("rain", at("2024-03-30 23:00"), 1),
    ]


def test_backfill_validates_time_format_against_eligible_posts_from_all_days(
    spark, tmp_path
):
    history = HistoryTier(spark, str(tmp_path))
    day = date(2024, 3, 30)
    history.add("a", make_counts_df(spark, [("rain", "2024-03-30", 7)]))

    def backfill(*posts):
        maintenance.backfill_history(
            history,
            make_df(spark, posts, "posts"),
            day,
            day,
            time_format="%Y-%m-%d %H:%M:%S",
        )

    # Synthetic posts outside the backfill range. Only those with created_at=raw_time match the format.
    raw_time = "2024-03-01 06:00:00"
    unparseable = [post(post_id, raw_time, "rain") for post_id in (1, 2, 2)]
    ineligible = [
        post(3, raw_time, "rain", created_at=raw_time, lang="es"),
        post(4, raw_time, created_at=raw_time),
    ]
    with pytest.raises(ValueError, match="none of the 2 posts"):
        backfill(*unparseable, *ineligible)
    assert rows(history.counts()) == [("rain", at("2024-03-30"), 7)]
    backfill(*unparseable, post(5, raw_time, "rain", created_at=raw_time))
    assert rows(history.counts()) == []


def test_migration_sums_or_quarantines_every_point(spark, tmp_path):
    hour = "2024-3-5 6:00"
    docs = [
        (1, "rain", [[(hour, 2), None, ("soon", 1)], None, [(hour, 3), (hour, 0)]]),
        (2, "rain", [[(hour, 1)]]),
        (3, None, [[(hour, 1)]]),
    ]
    quarantine_path = str(tmp_path / "quarantine")
    migrated = maintenance.migrate_history_docs(
        make_df(spark, docs, "history_docs"), str(tmp_path / "flat"), quarantine_path
    )
    assert rows(migrated) == [("rain", at("2024-03-05 06:00"), 6, 3, 2)]
    expected_quarantined = [
        (1, "rain", None, None),
        (1, "rain", hour, 0),
        (1, "rain", "soon", 1),
        (3, None, hour, 1),
    ]
    assert rows(Output(spark, quarantine_path).read()) == expected_quarantined


def test_repair_deduplicates_loads_keeping_first_occurrences_in_order(spark, tmp_path):
    a = ("2024-3-5 6:00", 2)
    b = ("2024-3-5 7:00", 1)
    invalid = (None, None)
    stored_loads = (
        (b, a, invalid),
        (),
        (a,),
        None,
        (invalid, a, b),
        (),
        (a, a),
        None,
        (a,),
    )
    docs = make_df(
        spark,
        [(1, "rain", stored_loads), (2, "rain", [[a]]), (3, None, None), (4, "", [])],
        "history_docs",
    )
    repaired = maintenance.repair_history_docs(docs, str(tmp_path / "once"))
    assert rows(repaired) == [
        (1, "rain", 9, 2, 14, 9, stored_loads[:4] + stored_loads[5:8]),
        (2, "rain", 1, 0, 2, 2, ((a,),)),
        (3, None, 0, 0, 0, 0, None),
        (4, "", 0, 0, 0, 0, ()),
    ]
    assert (
        maintenance.repair_history_docs(repaired, str(tmp_path / "twice"))
        .filter("replays > 0")
        .isEmpty()
    )


def test_expiry_leaves_retained_documents_unchanged(spark, tmp_path):
    retained_docs = [
        (1, "rain-----2024-3-25", (("6:00", 2), ("?", None))),
        (2, "rain-----2024-10-1", None),
    ]
    store = LoadTable(spark, str(tmp_path), schemas.TABLES["week_docs"])
    store.put(
        "a",
        make_df(
            spark,
            [*retained_docs, (3, "rain-----2024-3-4", []), (4, None, [])],
            "week_docs",
        ),
    )
    with stopping_at(1):
        maintenance.expire_week_docs(store, AS_OF)
    assert set(retained_docs) <= set(rows(store.read().drop("load_id")))
    maintenance.expire_week_docs(store, AS_OF)
    assert rows(store.read().drop("load_id")) == retained_docs
