"""Test the pipeline from raw lines to trends, using synthetic posts with hand-computed results."""

import random

import pytest
from pyspark.errors import PySparkException

from tagtide.operators.counts import hourly_counts
from tagtide.operators.posts import eligible_posts, mentions, with_post_time
from tagtide.operators.trends import (
    CONVENTIONAL_RULE,
    TrendRule,
    horizon_divergence,
    horizon_trends,
    trends,
)
from tagtide.sources.shards import parse_posts
from tagtide.spans import Span
from tests.support import as_line, at, make_df, post, rows

AS_OF = at("2019-08-22")
POSTS = [
    post(1, "2019-08-09 09:10", "rain"),
    post(2, "2019-08-18 23:59:59", "rain", "rain", "rain"),
    post(3, "2019-08-21 06:31", "rain", "radar"),
    post(3, "2019-08-21 06:31", "rain", "radar"),
    post(4, "2019-08-21 10:00", "rain"),
    post(
        4,
        "2019-08-21 10:00",
        entities={"hashtags": [{"indices": [9, 14], "text": "rain"}]},
    ),
    post(5, "2019-08-21 10:59:59", "Rain", "train", "radar"),
    post(6, "2019-08-21 01:31", "café", created_at="Wed Aug 21 01:31:00 +0530 2019"),
    post(7, "2019-08-21 06:40", "rain", lang="es"),
    post(8, "2019-08-21 06:41"),
    post(9, "2019-08-21 06:42", entities=None),
]
COUNTS = [
    ("Rain", at("2019-08-21 10:00"), 1),
    ("café", at("2019-08-21 01:00"), 1),
    ("radar", at("2019-08-21 06:00"), 1),
    ("radar", at("2019-08-21 10:00"), 1),
    ("rain", at("2019-08-09 09:00"), 1),
    ("rain", at("2019-08-18 23:00"), 3),
    ("rain", at("2019-08-21 06:00"), 1),
    ("rain", at("2019-08-21 10:00"), 2),
    ("train", at("2019-08-21 10:00"), 1),
]


@pytest.fixture(scope="module")
def posts(spark):
    lines = [*map(as_line, POSTS), '{"delete":{"id":1}}', '{"id":10,"created_at":']
    return parse_posts(make_df(spark, [(line,) for line in lines], "line STRING"))


def test_removes_only_exact_duplicate_posts(posts):
    assert eligible_posts(posts).count() == 7
    assert mentions(posts).count() == 12


def test_hourly_counts(posts):
    assert rows(hourly_counts(posts)) == COUNTS


def test_language_and_span_are_configurable(posts):
    assert rows(hourly_counts(posts, "es")) == [("rain", at("2019-08-21 06:00"), 1)]
    assert rows(
        hourly_counts(posts, span=Span(at("2019-08-18 23:00"), at("2019-08-21")))
    ) == [COUNTS[5]]


def test_counts_are_unaffected_by_input_order_and_redelivery(spark):
    shuffled = random.Random(1).sample(POSTS * 3, 3 * len(POSTS))
    assert rows(hourly_counts(make_df(spark, shuffled, "posts"))) == COUNTS


def test_strict_mode_fails_on_malformed_timestamp(spark):
    malformed_df = make_df(
        spark, [post(1, "2019-08-09", "rain", created_at="yesterday")], "posts"
    )
    assert with_post_time(malformed_df).count() == 0
    with pytest.raises(PySparkException, match="unreadable created_at: yesterday"):
        with_post_time(malformed_df, strict=True).collect()


def test_weekly_and_all_time_trends_can_diverge(posts):
    counts = hourly_counts(posts)
    result = {row[:2]: row[2:] for row in rows(horizon_trends(counts, AS_OF))}
    assert result["all", "rain"] == (4, 3, 2, -33.3, "decreased", False)
    assert result["week", "rain"] == (3, 1, 2, 100.0, "increased", True)
    assert result["day", "rain"] == (2, 2, 2, 0.0, "decreased", True)
    assert result["all", "train"] == (1, None, 1, None, "decreased", False)
    assert ("rain", 1.0, 2.0, 2 / 3, "rally_in_decline") in rows(
        horizon_divergence(counts, AS_OF)
    )


def test_baseline_position_and_tie_rule_are_configurable(posts):
    counts = hourly_counts(posts)
    conventional = {
        row[0]: row[2:6] for row in rows(trends(counts, rule=CONVENTIONAL_RULE))
    }
    assert conventional["rain"] == (1, 2, 100.0, "increased")
    assert conventional["train"] == (1, 1, 0.0, "not changed")
    with_ties = {
        row[0]: row[5] for row in rows(trends(counts, rule=TrendRule(report_ties=True)))
    }
    assert (with_ties["rain"], with_ties["radar"], with_ties["train"]) == (
        "decreased",
        "not changed",
        None,
    )


def test_rejects_invalid_settings():
    with pytest.raises(ValueError, match="counts from 1"):
        TrendRule(baseline_position=0)
    with pytest.raises(ValueError, match="unknown horizon"):
        Span.of_horizon("year", AS_OF)
