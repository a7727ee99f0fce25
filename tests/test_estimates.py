"""Test approximate queries against exact results and evaluate models on holdout weeks."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from tagtide.analytics import sketches
from tagtide.analytics.joint_use import KeywordCooccurrence
from tagtide.models import embeddings, fading, forecast, lifetime, shapes
from tagtide.operators.counts import daily_counts
from tagtide.plans import estimates, insights, insights_sql, shared_sql
from tagtide.plans.setup import read_stored_history
from tagtide.sources.dataset import read_table
from tagtide.storage.outputs import Output
from tagtide.workspace import materialize
from tests.awkward import write_awkward_dataset
from tests.support import (
    connect,
    make_counts_df,
    make_df,
    post,
    rows,
    sample_dir,
    solve_page_rank,
)

HOLDOUT_START = date(2024, 3, 25)
DAILY_COUNTS_SCHEMA = "keyword STRING, post_day DATE, mentions BIGINT"


@pytest.fixture(scope="module", params=["sample", "awkward"])
def data_dir(request, tmp_path_factory):
    return (
        sample_dir("sf0.01")
        if request.param == "sample"
        else write_awkward_dataset(tmp_path_factory.mktemp("odd"))
    )


@pytest.fixture(scope="module")
def daily(spark):
    return materialize(
        daily_counts(read_table(spark, sample_dir("sf0.01"), "posts")), "daily"
    )


def query_duckdb(data_dir, statement):
    return connect(data_dir).sql(statement).fetchall()


def with_altered_holdout(daily):
    """Inflate the holdout week's mentions and repartition, leaving the training values unchanged."""
    inflated = F.when(
        F.col("post_day") >= HOLDOUT_START, F.col("mentions") * 9
    ).otherwise(F.col("mentions"))
    return daily.withColumn("mentions", inflated).repartition(3)


def weekly_mentions(daily, first_day, n_weeks):
    """Return each keyword's weekly mention totals for ``n_weeks`` weeks starting on ``first_day``."""
    totals = defaultdict(lambda: np.zeros(n_weeks))
    for keyword, day, n in rows(daily):
        if 0 <= (week := (day - first_day).days // 7) < n_weeks:
            totals[keyword][week] += n
    return totals


def test_distinct_keywords(spark, data_dir):
    counts = query_duckdb(data_dir, shared_sql.DAILY_COUNTS)
    result = rows(estimates.approx_distinct_keywords(spark, data_dir))
    assert [row[0] for row in result] == sorted({day for _, day, _ in counts})
    for current_day, mentions, *estimated in result:
        assert mentions == sum(n for _, day, n in counts if day == current_day)
        ages = [(keyword, (current_day - day).days) for keyword, day, _ in counts]
        exact = [
            len({keyword for keyword, age in ages if 0 <= age < days})
            for days in (1, 7, math.inf)
        ]
        assert estimated == pytest.approx(exact, rel=0.05, abs=2)


def test_keyword_reach(spark, data_dir):
    posts_sql = "SELECT user_id, created_at, entities.hashtags FROM posts WHERE lang = 'en' AND user_id NOTNULL"
    mentions_sql = shared_sql.explode_horizons(shared_sql.mentions(posts_sql))
    exact = query_duckdb(
        data_dir,
        f"SELECT horizon, keyword, count(DISTINCT user_id) FROM ({mentions_sql}) GROUP BY ALL",
    )
    estimated = {
        (horizon, keyword): n
        for horizon, keyword, n in rows(estimates.approx_keyword_reach(spark, data_dir))
    }
    assert estimated == pytest.approx(
        {(horizon, keyword): n for horizon, keyword, n in exact}, rel=0.05, abs=2
    )


def test_heavy_hitters(spark, data_dir):
    counts, totals = Counter(), Counter()
    for keyword, day, n in query_duckdb(data_dir, shared_sql.DAILY_COUNTS):
        counts[day - timedelta(day.weekday()), keyword] += n
        totals[day - timedelta(day.weekday())] += n
    result = rows(estimates.approx_heavy_hitters(spark, data_dir))
    assert {key for key, n in counts.items() if 100 * n >= totals[key[0]]} <= {
        row[:2] for row in result
    }
    for week, keyword, mentions, total in result:
        assert total == totals[week] <= 200 * counts[week, keyword]
        assert 200 * abs(mentions - counts[week, keyword]) <= total


def test_search_counts(spark, data_dir):
    exact = Counter(
        keyword
        for (keyword,) in query_duckdb(
            data_dir, f"SELECT keyword FROM ({shared_sql.MENTIONS})"
        )
    )
    request_counts = query_duckdb(
        data_dir,
        "SELECT keyword, count(*) FROM search_requests WHERE keyword NOTNULL GROUP BY ALL",
    )
    result = rows(estimates.approx_search_counts(spark, data_dir))
    assert [row[:2] for row in result] == sorted(request_counts)
    assert all(
        0 <= mentions - exact[keyword] <= math.ceil(exact.total() / 10_000)
        for keyword, _, mentions in result
    )


def test_sketches_stay_within_error_bounds_at_high_cardinality(spark):
    n = 600_000
    # Three keywords account for a third, 1% and just under 0.5% of mentions. All other keywords occur once.
    keyword_expr = """CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 300 IN (1, 2, 4) THEN '' WHEN id % 201 = 1 THEN 'minor'
                      ELSE string(id) END AS keyword"""
    mentions = spark.range(n).selectExpr(
        keyword_expr, "TIMESTAMP_NTZ '2024-03-05 06:00:00' AS posted_at"
    )
    exact = mentions.groupBy("keyword").count()

    (daily_estimate,) = sketches.estimate_distinct_keywords(
        materialize(sketches.build_daily_keyword_sketches(mentions), "sketches")
    ).collect()
    assert daily_estimate.all_keywords == pytest.approx(exact.count(), rel=0.05)
    heavy_hitters = dict(
        rows(sketches.find_heavy_hitters(mentions).select("keyword", "mentions"))
    )
    assert heavy_hitters == pytest.approx({"hot": n / 3, "": n / 100}, abs=n / 200)
    count_min = sketches.CountMinSketch()
    estimated = count_min.estimate(count_min.build(mentions), exact)
    min_error, max_error = estimated.selectExpr(
        "min(mentions - count)", "max(mentions - count)"
    ).first()
    assert 0 <= min_error <= max_error <= n / 10_000


def test_hourly_quantiles(spark, data_dir):
    select_clause = (
        "SELECT date_trunc('month', hour_start)::DATE, list(mentions ORDER BY mentions)"
    )
    counts_by_month = dict(
        query_duckdb(
            data_dir, f"{select_clause} FROM ({shared_sql.HISTORY_COUNTS}) GROUP BY ALL"
        )
    )
    result = rows(estimates.approx_hourly_quantiles(spark, data_dir))
    assert [row[:3] for row in result] == sorted(
        (month, len(values), values[-1]) for month, values in counts_by_month.items()
    )
    for month, n, _, *quantiles in result:
        for q, value in zip((0.5, 0.9, 0.99), quantiles):
            ranks = range(
                bisect_left(counts_by_month[month], value) + 1,
                bisect_right(counts_by_month[month], value) + 1,
            )
            assert min(abs(rank - q * n) for rank in ranks) <= 0.005 * n + 1


def test_similar_keywords(spark, data_dir):
    days = [
        day
        for (day,) in query_duckdb(
            data_dir, "SELECT DISTINCT batch_day FROM load_batches"
        )
    ]
    series = defaultdict(lambda: np.zeros(len(days)))
    for keyword, day, n in query_duckdb(data_dir, shared_sql.DAILY_COUNTS):
        if day in days:
            series[keyword][days.index(day)] = n
    eligible = sorted(
        keyword for keyword, counts in series.items() if np.count_nonzero(counts) >= 14
    )
    result = rows(insights.similar_trend_keywords(spark, data_dir))
    assert [row[:2] for row in result] == [
        (keyword, np.count_nonzero(series[keyword])) for keyword in eligible
    ]
    if eligible:
        exact = np.corrcoef([series[keyword] for keyword in eligible]) - 3 * np.eye(
            len(eligible)
        )
        actual = [row[3] for row in result]
        assert actual == pytest.approx(
            [exact[n, eligible.index(row[2])] for n, row in enumerate(result)], abs=1e-6
        )
        assert np.mean(actual >= exact.max(axis=1) - 0.1) >= 0.9


def test_centrality(spark, data_dir):
    edges = [row[:3] for row in query_duckdb(data_dir, insights_sql.KEYWORD_PAIRS)]
    weights_by_keyword = defaultdict(list)
    for a, b, weight in edges:
        weights_by_keyword[a].append(weight)
        weights_by_keyword[b].append(weight)
    result = rows(insights.keyword_centrality(spark, data_dir))
    assert [row[:3] for row in result] == sorted(
        (keyword, len(weights), sum(weights))
        for keyword, weights in weights_by_keyword.items()
    )
    assert {row[0]: row[3] for row in result} == pytest.approx(
        solve_page_rank(edges), rel=1e-3
    )


def test_forecast_beats_weekly_mean_without_data_leakage(daily):
    result = forecast.forecast_week(daily, HOLDOUT_START)
    predictions = rows(result.predictions)
    errors = result.errors().first()
    weekly = weekly_mentions(daily, date(2024, 1, 29), 9)
    assert [row[:3] for row in predictions] == sorted(
        (k, n[:8].mean(), n[8]) for k, n in weekly.items() if n[:8].any()
    )
    assert all(0 <= row[3] < math.inf for row in predictions)
    assert errors.forecast_error < 0.9 * errors.baseline_error
    rerun_predictions = rows(
        forecast.forecast_week(with_altered_holdout(daily), HOLDOUT_START).predictions
    )
    assert [row[3] for row in rerun_predictions] == [row[3] for row in predictions]


def test_predicts_fading_without_data_leakage(daily):
    result = fading.predict_fading(daily, HOLDOUT_START)
    predictions = rows(result.predictions)
    weekly = weekly_mentions(daily, date(2024, 3, 18), 2)
    assert [row[:4] for row in predictions] == sorted(
        (k, *n, 2 * n[1] < n[0]) for k, n in weekly.items() if n[0] >= 5
    )
    assert result.area_under_curve() >= 0.7
    rerun_predictions = rows(
        fading.predict_fading(with_altered_holdout(daily), HOLDOUT_START).predictions
    )
    assert [row[4] for row in rerun_predictions] == [row[4] for row in predictions]


def test_clusters_explain_shape_variance(daily, tmp_path):
    result = shapes.cluster_shapes(daily, date(2024, 1, 29), str(tmp_path / "means"))
    vectors = {
        k: n / n.sum()
        for k, n in weekly_mentions(daily, date(2024, 1, 29), 9).items()
        if n.sum() >= 20
    }
    assignments = rows(result.assignments)
    assert [row[0] for row in assignments] == sorted(vectors)
    for cluster, size, centroid in rows(result.means):
        members = [row for row in assignments if row[2] == cluster]
        assert 0 <= cluster < 6 and len(members) == size
        assert centroid == pytest.approx(
            np.mean([vectors[row[0]] for row in members], axis=0)
        )
        assert [row[3] for row in members] == pytest.approx(
            [math.dist(vectors[row[0]], centroid) for row in members]
        )
    assert (
        sum(row[3] ** 2 for row in assignments)
        <= 0.65 * len(vectors) * np.var(list(vectors.values()), axis=0).sum()
    )


@pytest.mark.parametrize("n_shapes", [1, 2])
def test_fewer_shapes_than_clusters(spark, tmp_path, n_shapes):
    counts = [
        (f"k{n}", date(2024, 1, 29) + timedelta(weeks=n % n_shapes), 20 + n)
        for n in range(8)
    ]
    result = shapes.cluster_shapes(
        make_df(spark, counts, DAILY_COUNTS_SCHEMA),
        date(2024, 1, 29),
        str(tmp_path / "means"),
    )
    assert result.means.count() == n_shapes
    assert [row[3] for row in rows(result.assignments)] == [0] * 8


@pytest.mark.parametrize(
    "by_week", [[9] * 9, [9, 0] * 4, [0] * 7 + [9], [0] * 5 + [9, 9, 0], [10**9, 5] * 4]
)
def test_models_handle_single_keyword_with_degenerate_history(spark, by_week):
    counts = [
        ("rain", date(2024, 1, 29) + timedelta(weeks=week), n)
        for week, n in enumerate(by_week)
        if n
    ]
    counts_df = make_df(spark, counts, DAILY_COUNTS_SCHEMA)
    assert (
        0
        <= forecast.forecast_week(counts_df, HOLDOUT_START).predictions.first().forecast
        < math.inf
    )
    assert all(
        0 <= row.probability <= 1
        for row in fading.predict_fading(counts_df, HOLDOUT_START).predictions.collect()
    )


def test_related_keywords_cooccur(spark):
    data_dir = sample_dir("sf0.01")
    vectors_df = materialize(
        embeddings.train_embeddings(
            KeywordCooccurrence(read_table(spark, data_dir, "posts"))
        ),
        "vectors",
    )
    vectors = dict(rows(vectors_df))
    suggestions = rows(embeddings.find_related_keywords(vectors_df))
    cooccurring_sql = f"FROM ({insights_sql.KEYWORD_USES}) QUALIFY count(*) OVER (PARTITION BY post_no) > 1"
    eligible = sorted(
        query_duckdb(
            data_dir,
            f"SELECT keyword FROM ({cooccurring_sql}) GROUP BY ALL HAVING count(*) >= 10",
        )
    )
    assert [row[:2] for row in suggestions] == [
        (keyword, rank) for (keyword,) in eligible for rank in range(1, 6)
    ]
    similarities = [np.dot(vectors[a], vectors[b]) for a, _, b, _ in suggestions]
    assert [row[3] for row in suggestions] == pytest.approx(similarities)
    cooccurring_pairs = {
        frozenset(row[:2]) for row in query_duckdb(data_dir, insights_sql.KEYWORD_PAIRS)
    }
    assert (
        np.mean(
            [{a, b} in cooccurring_pairs for a, rank, b, _ in suggestions if rank == 1]
        )
        >= 0.5
    )


def test_trend_ends_after_four_inactive_weeks(spark):
    days = ("2023-10-01", "2023-10-20", "2024-03-01", "2024-03-29", "2024-04-02")
    examples = lifetime.build_trend_examples(
        make_counts_df(spark, [("rain", day, 2) for day in days]), date(2024, 4, 1)
    )
    assert rows(
        examples.select("cutoff", "started_on", "mentions", "went_on", "ended")
    ) == [
        (date(2023, 10, 16), date(2023, 10, 1), 2, 5, True),
        (date(2023, 11, 13), date(2023, 10, 1), 4, 0, True),
        (date(2024, 3, 4), date(2024, 3, 1), 2, 26, False),
        (date(2024, 4, 1), date(2024, 3, 1), 4, 0, False),
    ]


def test_lifetime_model_beats_best_constant_baseline(spark):
    errors = lifetime.backtest(
        read_stored_history(spark, sample_dir("sf0.1")), date(2024, 4, 1)
    ).first()
    assert errors.trends > 100
    assert errors.model_error < 0.9 * errors.baseline_error


def test_lifetimes_beyond_history_are_flagged_and_not_clipped(spark):
    predictions = estimates.predict_trend_lifetime(spark, sample_dir("sf0.01"))
    extrapolated = [
        days
        for (days,) in rows(
            predictions.filter("high_beyond_history").select("remaining_days_high")
        )
    ]
    assert len(set(extrapolated)) > 1
    assert (
        min(extrapolated)
        > predictions.filter("NOT high_beyond_history")
        .agg(F.max("remaining_days_high"))
        .first()[0]
    )


def test_embeddings_are_learned_from_pairs_that_occur_only_once(spark):
    pairs = [
        (hub, f"{group}{n}")
        for group, hubs in {"x": "ab", "y": "cd"}.items()
        for hub in hubs
        for n in range(12)
    ]
    posts = make_df(
        spark, [post(n, "2024-03-05", *pair) for n, pair in enumerate(pairs)], "posts"
    )
    vectors = dict(rows(embeddings.train_embeddings(KeywordCooccurrence(posts))))
    assert (
        np.dot(vectors["a"], vectors["b"]) > 0.95
        and np.dot(vectors["a"], vectors["c"]) < 0.7
    )


def test_models_write_holdout_metrics(spark, tmp_path):
    forecasts = estimates.forecast_mentions(
        spark, sample_dir("sf0.01"), quality=str(tmp_path / "forecast")
    )
    estimates.predict_fading(
        spark, sample_dir("sf0.01"), quality=str(tmp_path / "fading")
    )
    (errors,), (fading_metrics,) = (
        Output(spark, str(tmp_path / name)).read().collect()
        for name in ("forecast", "fading")
    )
    assert (
        errors.keywords == forecasts.count()
        and errors.forecast_error < errors.baseline_error
    )
    assert fading_metrics.area_under_curve > 0.55
