"""Test physical plan properties that affect performance at scale but are not visible in query results."""

import re

import pytest

from tagtide.jobs.serving import get_keyword_trend
from tagtide.operators.searches import prune_counts_for_requests
from tagtide.plans import feed, insights, intake, searches, trends
from tagtide.plans.tiers import correct_history_loads, load_history
from tagtide.storage.tiers import Tiers
from tagtide.workspace import materialize
from tests.support import (
    as_line,
    at,
    make_counts_df,
    make_df,
    physical_plan,
    post,
    rows,
    sample_dir,
    write_dataset,
)


@pytest.fixture(scope="module")
def plan_of(spark):
    return lambda query: physical_plan(query(spark, sample_dir("sf0.001")))


def test_trends_use_three_shuffles_and_parse_timestamps_once(plan_of):
    plan = plan_of(trends.keyword_trends)
    assert plan.count("Exchange ") == 3
    assert plan.count("RLIKE") == 1
    assert "Python" not in plan and "SinglePartition" not in plan


def test_scan_pushes_down_language_filter_and_prunes_columns(plan_of):
    plan = plan_of(feed.hourly_counts)
    assert "EqualTo(lang,en)" in plan
    assert not re.search("user_id|batch_id|received_at", plan)


def test_sql_functions_add_no_shuffles_or_python_udfs(plan_of):
    plan = plan_of(feed.hourly_counts_sql)
    assert plan.count("Exchange ") == 2 and "Python" not in plan


def test_raw_lines_are_parsed_once_and_only_suspect_lines_are_reparsed(plan_of):
    (parse_node,) = [
        node
        for node in plan_of(intake.scan_posts_json).split("+- ")
        if "from_json" in node
    ]
    shallow_parse, deep_nesting_fallback = parse_node.split("regexp_extract_all", 1)
    initial_parse, conditional_reparse = shallow_parse.split("RLIKE")
    assert "coalesce" in initial_parse and "from_json" in deep_nesting_fallback
    assert (
        initial_parse.count("from_json") == conditional_reparse.count("from_json") == 1
    )


def test_gap_detection_does_not_read_archive_content(plan_of):
    assert "content" not in plan_of(intake.missing_archive_days)


@pytest.mark.parametrize("query", [insights.top_keywords, insights.daily_leaderboard])
def test_rankings_apply_group_limit_before_shuffle(plan_of, query):
    assert re.search(r"WindowGroupLimit .* Partial", plan_of(query))


def test_single_keyword_lookup_pushes_down_filter(spark, tmp_path):
    tiers = Tiers.under(spark, str(tmp_path))
    tiers.history.add("a", make_counts_df(spark, [("rain", "2024-03-05", 1)]))
    assert "EqualTo(keyword,rain)" in physical_plan(
        get_keyword_trend(tiers, "rain", at("2024-04-01"))
    )


def test_load_history_shuffles_only_months_with_overlapping_loads(spark, tmp_path):
    docs = [
        (
            1,
            "rain",
            [[("2024-1-5 6:00", 1), ("2024-2-5 6:00", 1), ("2024-3-5 6:00", 1)]],
        )
    ]
    # Synthetic posts. The first arrives months late.
    lines = [
        ("shard", month, as_line(post(month, f"2024-0{month}-05", "rain")))
        for month in (1, 3, 4)
    ]
    plan = physical_plan(
        load_history(
            spark, write_dataset(tmp_path, history_docs=docs, shard_lines=lines)
        )
    )
    (shuffled_scan,) = re.findall(r"Exchange (?s:.*?)(FileScan .*)", plan)
    assert set(re.findall(r"part=([\d-]+)", shuffled_scan)) == {
        "2024-01-01",
        "2024-03-01",
    }


def test_correction_comparison_uses_one_shuffle_and_zero_fills_missing_hours(
    spark, tmp_path
):
    # Duplicated synthetic posts with null IDs. One has a hashtag with null text.
    posts = [
        post(None, "2024-02-01", "kept", None),
        post(None, "2024-02-25", "missed"),
        post(None, "2024-03-09", "rebuilt"),
        post(None, "2024-03-20", "withdrawn"),
        post(None, "2024-02-25", "wrong", lang="es"),
    ]
    comparison = correct_history_loads(spark, write_dataset(tmp_path, posts=posts * 2))
    assert physical_plan(comparison).count("Exchange ") == 1
    assert rows(comparison.drop("hour_start")) == [
        ("kept", 1, 1),
        ("missed", 0, 1),
        ("rebuilt", 1, 1),
        ("withdrawn", 1, 0),
        ("wrong", 1, 0),
    ]


def test_cached_payloads_are_scanned_once_and_decoded_before_joining_requests(plan_of):
    plan = plan_of(searches.serve_day_trends)
    assert plan.count("day_writes.parquet") == 1 and "Window" not in plan
    assert plan.index("Join [write_id") < plan.index("from_json")


def test_live_searches_push_down_date_and_keyword_filters_to_history_scan(spark):
    history = materialize(make_counts_df(spark, [("rain", "2024-03-05", 1)]), "history")
    now = at("2024-03-20")
    requests = make_df(
        spark, [(1, "rain", "week", now), (2, "snow", "all", now)], "search_requests"
    )
    pushed_filters = physical_plan(
        prune_counts_for_requests(requests, history)
    ).partition("PushedFilters")[2]
    assert (
        "GreaterThanOrEqual(hour_start,2024-03-12T23:00)" in pushed_filters
        and "EqualTo(keyword,snow)" in pushed_filters
    )
