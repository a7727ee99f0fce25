"""Query boundary-condition tests using small synthetic datasets and hand-calculated expected results."""

import re
from datetime import date

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tagtide.operators import patterns
from tagtide.plans import feed, history, insights, intake, searches, trends
from tests.support import as_line, at, post, rows, write_dataset

NOON = at("2024-03-31 12:00")
MISS = (0, None, None, None, None, None, None, None)


@pytest.fixture
def run(spark, tmp_path):
    return lambda query, **tables: rows(query(spark, write_dataset(tmp_path, **tables)))


def make_requests(horizon, *keywords):
    return [
        (request_id, keyword, horizon, NOON)
        for request_id, keyword in enumerate(keywords)
    ]


def make_posts(*post_specs):
    """Build one post for each ``(keyword, ISO timestamp, mention count)`` tuple."""
    return [
        post(post_id, timestamp, *[keyword] * n)
        for post_id, (keyword, timestamp, n) in enumerate(post_specs)
    ]


def test_day_search_serves_latest_write_within_24_hour_ttl(run):
    writes = [
        (1, "rain", '[["2024-3-29 1:00", 9]]', at("2024-03-30")),
        (
            2,
            "rain",
            '{"2024-3-29 10:00": 3, "2024-3-29 6:00": 1, "2024-3-29 7:00": 2}',
            at("2024-03-30"),
        ),
        (3, "snow", '[["2024-3-29 1:00", 9]]', at("2024-03-30")),
        (4, "snow", '[["2024-3-29', at("2024-03-30 01:00")),
    ]
    times = ["2024-03-29 23:59:59", "2024-03-30", "2024-03-30 23:59:59", "2024-03-31"]
    requests = [
        *((n, "rain", "day", at(timestamp)) for n, timestamp in enumerate(times)),
        (4, "snow", "day", at(times[2])),
    ]
    hit = (
        True,
        3,
        2,
        3,
        50.0,
        "increased",
        True,
        "'2024-3-29 6:00','2024-3-29 7:00','2024-3-29 10:00'",
        "1,2,3",
    )
    assert run(
        searches.serve_day_trends, day_writes=writes, search_requests=requests
    ) == [
        (0, "rain", False, *MISS),
        (1, "rain", *hit),
        (2, "rain", *hit),
        (3, "rain", False, *MISS),
        (4, "snow", False, *MISS),
    ]
    hit_rates = run(
        searches.cache_hit_rates, day_writes=writes, search_requests=requests
    )
    assert [row[:3] for row in hit_rates] == [
        (1, 5, 1),
        (6, 5, 1),
        (12, 5, 1),
        (24, 5, 2),
        (48, 5, 3),
        (168, 5, 3),
    ]


def test_week_search_covers_seven_days_and_keeps_latest_document(run):
    docs = [
        (1, "rain-----2024-3-24", [("23:00", 9)]),
        (2, "rain-----2024-3-25", [("0:00", 9)]),
        (3, "rain-----2024-3-25", [("0:00", 4)]),
        (4, "rain-----2024-3-31", [("23:00", 2)]),
        (5, "rain-----2024-4-1", [("0:00", 9)]),
    ]
    assert run(
        searches.serve_week_trends,
        week_docs=docs,
        search_requests=make_requests("week", "rain", "rain", "ain"),
    ) == [
        ("ain", 1, *MISS),
        (
            "rain",
            2,
            2,
            2,
            2,
            0.0,
            "decreased",
            True,
            "'2024-3-25 0:00','2024-3-31 23:00'",
            "4,2",
        ),
    ]


def test_history_search_sums_loads_from_first_document_only(run):
    docs = [
        (1, "rain", [[("2022-1-1 0:00", 1)], [("2022-1-1 0:00", 2)]]),
        (2, "rain", [[("2022-1-2 0:00", 9)]]),
    ]
    assert run(
        searches.serve_history_trends,
        history_docs=docs,
        search_requests=make_requests("all", "rain"),
    ) == [("rain", 1, 1, None, 3, None, "decreased", False, "'2022-1-1 0:00'", "3")]


def test_lookup_uses_fastest_store_and_suggests_keywords_for_misses(run):
    loads = [[("2024-3-30 0:00", 2)]]
    tables = {
        "day_writes": [
            (n, k, '{"2024-3-30 0:00": 2}', at(f"2024-03-31 00:00:0{n}"))
            for n, k in enumerate("ba")
        ],
        "week_docs": [
            (1, "b-----2024-3-25", [("0:00", 1)]),
            (2, "c-----2024-3-25", [("0:00", 0)]),
        ],
        "history_docs": [(1, "a", loads), (2, "c", loads), (3, "C", loads * 2)],
        "search_requests": make_requests("all", "a", "b", "c", " #c", None),
    }
    status = run(searches.lookup_status, **tables)
    assert [(row[0], row[-1]) for row in status] == [
        (" #c", "none"),
        ("a", "day"),
        ("b", "week"),
        ("c", "history"),
    ]
    assert run(searches.missed_searches, **tables) == [
        (" #c", 1, "C", 4),
        ("b", 1, None, None),
    ]


def test_patterns_match_in_linear_time_across_blocks(run, monkeypatch):
    monkeypatch.setattr(patterns, "_TERMS_PER_BLOCK", 2)
    monkeypatch.setattr(patterns, "_KEYWORDS_PER_BLOCK", 2)
    keywords = ["rain", "train", "rainy", "Radar", "moon", "z" * 200, "xy" * 3_000]
    docs = [
        (n, f"{keyword}-----2024-3-30", [(f"{n}:00", 1)])
        for n, keyword in enumerate(keywords)
    ]
    expected = {
        "rain": [0, 1],
        "^rain": [0],
        "rain|Radar": [0, 1, 2, 3],
        "[rR]adar": [3],
        "(?i)RADAR": [3],
        "(?<!t)rain": [0],
        r"(o)\1n": [4],
        "[[:upper:]]adar": [3],
        "3-30|nothing": [0, 1, 2, 3, 4, 5, 6],
        "(x|y)*": [0, 1, 2, 3, 4, 5, 6],
        "^(x|y)*": [6],
        ".*.*.*.*$": [],
        "rain(": [],
    }
    result = run(
        searches.week_pattern_lookup,
        week_docs=docs,
        search_requests=make_requests("week", *expected),
    )
    assert {
        term: [row[1].hour for row in result if row[0] == term] for term in expected
    } == expected


def test_pattern_trend_merges_matches_and_keeps_latest_document_per_hour(run):
    docs = [(1, "rain-----2024-3-30", [("1:00", 5), ("2:00", 5)])]
    docs.append((2, "train-----2024-3-30", [("2:00", 4), ("3:00", 3)]))
    assert run(
        searches.week_pattern_trends,
        week_docs=docs,
        search_requests=make_requests("week", "r.in", "r.in", "*"),
    ) == [
        ("*", 1, *MISS),
        (
            "r.in",
            2,
            3,
            4,
            3,
            -25.0,
            "decreased",
            False,
            "'2024-3-30 1:00','2024-3-30 2:00','2024-3-30 3:00'",
            "5,4,3",
        ),
    ]


def test_extract_anchors_returns_literal_substrings_of_regex_terms():
    assert patterns.extract_anchors("[rR]ain", ["-----2024-3-30"]) == {"ain"}
    assert patterns.extract_anchors("rain|radar", ["-----2024-3-30"]) == {"ra"}
    assert patterns.extract_anchors("(snow|hail)+s?", ["-----2024-3-30"]) == {
        "sno",
        "hai",
    }


@pytest.mark.filterwarnings("ignore::FutureWarning")
@given(
    st.lists(st.sampled_from([*"ab3-|.?*+()^", "[ab]", "(a|b)", "ab"]), max_size=7).map(
        "".join
    ),
    st.text("ab3-", max_size=6),
)
def test_matching_keyword_contains_at_least_one_anchor(term, keyword):
    try:
        matches = re.search(f"{term}-----", f"{keyword}-----2024-3-30")
    except re.error:
        return
    assert not matches or any(
        anchor in f"{keyword}---"
        for anchor in patterns.extract_anchors(term, ["-----2024-3-30"])
    )


def test_leaderboard_includes_previous_day_rank_and_streak(run):
    post_specs = [
        ("a", "2024-03-01", 1),
        ("b", "2024-03-01", 1),
        ("b", "2024-03-02", 2),
        ("c", "2024-03-02", 1),
    ]
    assert run(
        insights.daily_leaderboard,
        posts=make_posts(*post_specs, ("b", "2024-03-04", 1)),
    ) == [
        (date(2024, 3, 1), 1, "a", 1, None, 1),
        (date(2024, 3, 1), 2, "b", 1, None, 1),
        (date(2024, 3, 2), 1, "b", 2, 2, 2),
        (date(2024, 3, 2), 2, "c", 1, None, 1),
        (date(2024, 3, 4), 1, "b", 1, None, 1),
    ]


def test_delete_notice_removes_post_regardless_of_line_order(run):
    posts = [
        post(1, "2024-03-01", "a", "a"),
        post(2, "2024-03-01", "a"),
        post(None, "2024-03-01", "a"),
    ]
    lines = [
        '{"delete":{"id":1}}',
        *map(as_line, posts),
        '{"delete":{"id":1}}',
        '{"delete":{"id":"2"}}',
    ]
    result = run(
        intake.apply_delete_notices,
        shard_lines=[("s", n, line) for n, line in enumerate(lines, 1)],
    )
    assert result == [("a", at("2024-03-01"), 2, 2)]


def test_author_trends_count_distinct_authors_per_hour(run):
    authors = {"01:00": [1], "02:00": [1, 2], "03:00": [1, 1, 1]}
    posts = [
        post(n, f"2024-03-01 {hour}", "a", user_id=u)
        for hour in authors
        for n, u in enumerate(authors[hour])
    ]
    assert run(trends.author_trends, posts=posts) == [
        ("a", 3, 2, 1, -50.0, "decreased", False)
    ]


def test_snapshot_covers_trailing_week_of_posts_received_by_cutoff(run):
    posts = [
        post(1, "2024-03-01 00:00", "a"),
        post(2, "2024-03-01 01:00", "a", "a", received_at=at("2024-03-07")),
    ]
    result = [
        (row[0].day, *row[2:5])
        for row in run(trends.daily_trend_snapshots, posts=posts)
    ]
    assert result == [*((day, 1, None, 1) for day in range(2, 8)), (8, 2, 2, 2)]


def test_short_moving_average_crosses_down_when_mentions_leave_seven_day_window(run):
    result = run(insights.moving_averages, posts=make_posts(("a", "2024-03-24", 28)))
    assert [row[2:] for row in result] == [
        (28, 4.0, 1.0, "up"),
        *[(0, 4.0, 1.0, None)] * 6,
        (0, 0.0, 1.0, "down"),
    ]


def test_burst_requires_z_score_strictly_above_three(run):
    post_specs = [
        ("a", "2024-03-01", 3),
        ("b", "2024-03-01", 4),
        ("b", "2024-03-15", 1),
        ("b", "2024-03-22", 4),
    ]
    assert run(insights.burst_hours, posts=make_posts(*post_specs)) == [
        ("b", at("2024-03-01"), 4, 0.0, 1.0, 4.0),
        ("b", at("2024-03-22"), 4, 1 / 168, 1.0, pytest.approx(4 - 1 / 168)),
    ]


def test_comeback_requires_180_days_of_inactivity(run):
    pre_gap_load = [("2021-12-2 0:00", 7), ("2021-12-2 1:00", 1), ("2022-1-1 0:00", 1)]
    docs = [(1, "a", [pre_gap_load, [("2022-6-30 0:00", 5), ("2022-7-30 0:00", 7)]])]
    docs.append((2, "b", [pre_gap_load, [("2022-6-29 23:00", 5)]]))
    result = run(history.comeback_keywords, history_docs=docs)
    assert result == [("a", at("2022-01-01"), at("2022-06-30"), 4_320, 2, 5, 2.5)]


def test_cohort_includes_inactive_months(run):
    docs = [(1, "a", [[("2024-1-31 23:00", 1), ("2024-3-1 0:00", 4)]])]
    docs.append((2, "b", [[("2024-1-1 0:00", 2), ("2024-4-1 0:00", 9)]]))
    result = run(history.keyword_cohorts, history_docs=docs)
    assert [row[1:] for row in result] == [
        (0, 2, 2, 3, 1.0),
        (1, 2, 0, 0, 0.0),
        (2, 2, 1, 4, 0.5),
    ]


def test_keyword_is_capped_when_max_is_more_frequent_than_near_max_values(run):
    series = {"capped": [80] * 10 + [77] * 9 + [76], "natural": [80] * 10 + [77] * 10}
    docs = [
        (len(k), k, [[(f"2024-3-1 {hour}:00", n) for hour, n in enumerate(series[k])]])
        for k in series
    ]
    assert run(history.capped_keywords, history_docs=docs) == [
        ("capped", 80, 20, 10, at("2024-03-01 09:00"))
    ]


def test_backtest_evaluates_trend_signals_against_following_week(run):
    # 2024-03-04 is a Monday. The preceding counts are 5, 1 (older) and 2, 4, 3 (previous week, ending on Sunday).
    counts = {
        "2-1 0:00": 5,
        "2-1 1:00": 1,
        "2-26 0:00": 2,
        "3-2 23:00": 4,
        "3-3 23:00": 3,
        "3-4 0:00": 10,
    }
    docs = [(1, "a", [[(f"2024-{label}", n) for label, n in counts.items()]])]
    result = run(history.backtest_trend_signals, history_docs=docs)
    assert [row[1:] for row in result if row[0] == date(2024, 3, 4)] == [
        ("all", "increased", 1, 1, 0, 1.0),
        ("day", "decreased", 1, 1, 0, 0.0),
        ("week", "decreased", 1, 1, 0, 0.0),
    ]


def test_keyword_adoption_counts_new_retained_returning_and_lapsed_authors(run):
    # 2024-03-04 and 2024-04-01 are Mondays.
    post_specs = [
        (1, "03-04"),
        (1, "03-10 23:59:59"),
        (1, "03-11"),
        (2, "03-05"),
        (2, "03-31"),
        (3, "04-01"),
    ]
    post_specs.append((None, "03-05"))
    posts = [
        post(n, f"2024-{timestamp}", "rain", user_id=user_id)
        for n, (user_id, timestamp) in enumerate(post_specs)
    ]
    assert [row[1:] for row in run(insights.keyword_adoption, posts=posts)] == [
        (date(2024, 3, 4), 2, 2, 0, 0, 0),
        (date(2024, 3, 11), 1, 0, 1, 0, 1),
        (date(2024, 3, 18), 0, 0, 0, 0, 1),
        (date(2024, 3, 25), 1, 0, 0, 1, 0),
    ]


def test_automated_day_requires_18_active_hours_and_non_null_user_id(run):
    account_days = [(1, 5, 18, "pushed"), (1, 6, 17, "own"), (None, 5, 24, "unsigned")]
    posts = [
        post(hour, f"2024-03-0{day} {hour:02}:00", keyword, user_id=user_id)
        for user_id, day, active_hours, keyword in account_days
        for hour in range(active_hours)
    ]
    posts += [post(99, "2024-03-05 03:00", "pushed", "pushed", user_id=2)] * 2
    assert run(insights.account_activity, posts=posts) == [
        (1, 35, 2, 1, 18, 1),
        (2, 2, 1, 2, 1, 0),
    ]
    result = [
        (keyword, points, latest)
        for keyword, points, _, latest, *_ in run(insights.organic_trends, posts=posts)
    ]
    assert result == [("own", 17, 1), ("pushed", 1, 2), ("unsigned", 24, 1)]


def test_outage_spans_consecutive_hours_below_20_percent_of_baseline(spark, tmp_path):
    low_counts = {(29, 23): 1, (30, 0): 0, (30, 1): 2, (31, 23): 0}
    hours = [(day, hour) for day in range(27, 32) for hour in range(24)]
    posts = [
        post(1, "2024-03-{} {:02}:30".format(*hour))
        for hour in hours
        for _ in range(low_counts.get(hour, 10))
    ]
    assert rows(
        feed.feed_outages(spark, write_dataset(tmp_path, posts=posts), days=5)
    ) == [
        (at("2024-03-29 23:00"), at("2024-03-30 00:00"), 2, 1, 20.0),
        (at("2024-03-31 23:00"), at("2024-03-31 23:00"), 1, 0, 10.0),
    ]
