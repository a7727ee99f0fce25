"""Batch trend searches over a table of requests. Keywords are matched exactly."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagtide.functions.evaluation import with_pushdown_barrier
from tagtide.functions.labels import join_hour_label
from tagtide.functions.series import decode_series_payload
from tagtide.functions.text import clean_search_term
from tagtide.functions.times import hour_number, seconds_between
from tagtide.operators import cache
from tagtide.operators.counts import keyword_series, union_with_label, sum_mentions
from tagtide.operators.timeline import as_of_join
from tagtide.operators.trends import (
    STANDARD_RULE,
    TrendRule,
    with_trend_and_chart,
    with_trend_metrics,
)
from tagtide.sources.documents import parse_week_docs, is_valid_point
from tagtide.spans import HORIZON_HOURS, Span
from tagtide.tasks import task_count
from tagtide.workspace import materialize

_MAX_IN_LIST_KEYWORDS = 1_000


def requested_keywords(requests: DataFrame, horizon: str | None = None) -> DataFrame:
    """Count ``requests`` per keyword, optionally restricted to one horizon."""
    if horizon is not None:
        requests = requests.filter(F.col("horizon") == horizon)
    return (
        requests.filter("keyword IS NOT NULL")
        .groupBy("keyword")
        .agg(F.count("*").alias("requests"))
    )


def lookup_keywords(df: DataFrame, keywords: DataFrame) -> DataFrame:
    """Filter to the rows whose keyword appears in ``keywords``."""
    return df.join(keywords, "keyword", "left_semi")


def answer_keywords(
    keywords: DataFrame, counts: DataFrame, rule: TrendRule = STANDARD_RULE
) -> DataFrame:
    """Add each requested keyword's trend and chart; a keyword without counts has ``n_points`` 0."""
    join_keys = [name for name in keywords.columns if name in counts.columns]
    series = keyword_series(counts.join(keywords, join_keys, "left_semi"), join_keys)
    return with_trend_and_chart(
        keywords.join(series.hint("merge"), join_keys, "left"), rule
    )


def get_first_documents(history_docs: DataFrame, keywords: DataFrame) -> DataFrame:
    """Return the first stored history document for each requested keyword, which is the one a search finds."""
    first_ids = history_docs.groupBy("keyword").agg(F.min("doc_id").alias("doc_id"))
    return history_docs.join(
        lookup_keywords(first_ids, keywords).select("doc_id"), "doc_id", "left_semi"
    )


def answer_from_cache(
    requests: DataFrame, writes: DataFrame, rule: TrendRule = STANDARD_RULE
) -> DataFrame:
    """Serve each request from the day cache as of ``requested_at``.

    Payloads are excluded from the as-of join. Each write that was hit is then decoded and charted only once.
    """
    hit_id = F.when(
        cache.expires_at("version.written_at") > F.col("requested_at"),
        F.col("version.write_id"),
    )
    lookups = _with_last_write(requests, writes).select(
        "request_id", "keyword", hit_id.alias("write_id")
    )
    lookups = materialize(lookups, "hits")
    hit_writes = _with_salts(lookups.filter("write_id IS NOT NULL"), "write_id").join(
        writes, "write_id"
    )
    decoded = with_pushdown_barrier(
        hit_writes, "series", decode_series_payload("payload")
    )
    answers = with_trend_and_chart(
        decoded.selectExpr(
            "write_id", "parts", "series IS NOT NULL AS found", "series"
        ),
        rule,
    )
    hits = _join_answers_salted(
        lookups.filter("write_id IS NOT NULL"), answers, "write_id"
    )
    results = hits.unionByName(
        lookups.filter("write_id IS NULL"), allowMissingColumns=True
    )
    return results.fillna({"found": False, "n_points": 0}).drop("write_id")


def cache_hit_rates(
    requests: DataFrame,
    writes: DataFrame,
    ttl_hours: Sequence[int] = (1, 6, 12, 24, 48, 168),
) -> DataFrame:
    """Compute the day cache's hit count, hit rate and mean age of served entries for each candidate TTL."""
    validated = writes.withColumn(
        "sound", F.isnotnull(decode_series_payload("payload"))
    )
    lookups = _with_last_write(
        requests, materialize(validated.drop("payload"), "writes"), "sound"
    )
    age = F.when(
        F.col("version.sound"),
        seconds_between(F.col("version.written_at"), F.col("requested_at")),
    )
    return (
        lookups.select(
            age.alias("age"), F.explode(F.lit(list(ttl_hours))).alias("lifetime_hours")
        )
        .withColumn("served_age", F.expr("IF(age < 3600 * lifetime_hours, age, NULL)"))
        .groupBy("lifetime_hours")
        .agg(
            F.count("*").alias("requests"),
            F.count("served_age").alias("hits"),
            (F.count("served_age") / F.count("*")).alias("hit_rate"),
            F.avg("served_age").alias("mean_age_s"),
        )
    )


def prune_counts_for_requests(requests: DataFrame, counts: DataFrame) -> DataFrame:
    """Prune ``counts`` to what :func:`answer_from_history` may need for ``requests``, using predicate pushdown.

    Day and week requests need only their date range. All-history requests need every row of their keywords.
    """
    recent = requests.filter("horizon IN ('day', 'week')")
    start, end = recent.selectExpr(
        "string(min(requested_at))", "string(max(requested_at))"
    ).first()
    keywords = (
        requested_keywords(requests, "all").limit(_MAX_IN_LIST_KEYWORDS + 1).collect()
    )
    if len(keywords) > _MAX_IN_LIST_KEYWORDS:
        return counts
    predicate = (
        F.col("keyword").isin([row.keyword for row in keywords])
        if keywords
        else F.lit(False)
    )
    if start:
        lookback = timedelta(hours=HORIZON_HOURS["week"] + 1)
        span = Span(
            max(datetime.fromisoformat(start), datetime.min + lookback) - lookback,
            datetime.fromisoformat(end),
        )
        predicate |= span.contains("hour_start")
    return counts.filter(predicate)


def answer_from_history(
    requests: DataFrame, counts: DataFrame, rule: TrendRule = STANDARD_RULE
) -> DataFrame:
    """Compute each request's trend over its horizon, which ends at ``requested_at`` truncated to the hour.

    Identical queries are evaluated once. Each inserts marker rows into its keyword's series at the start and end
    of its horizon. Window functions then find the number of points before each marker, the latest point before
    the end and the baseline after the start. Cost scales with the sum of queries and points, not their product.
    """
    query_keys = ["keyword", "horizon", "until"]
    keyed = requests.select(
        "request_id", "keyword", "horizon", hour_number("requested_at").alias("until")
    )
    is_valid = F.isnotnull("horizon") & F.col("horizon").isin(*HORIZON_HOURS)
    is_valid &= F.isnotnull("keyword") & F.isnotnull("until")
    queries = _with_salts(keyed.filter(is_valid), *query_keys)
    start_cases = " ".join(
        f"WHEN '{name}' THEN until - {hours}"
        for name, hours in HORIZON_HOURS.items()
        if hours
    )
    markers = queries.selectExpr(
        "*", f"explode(array(CASE horizon {start_cases} ELSE -1 END, until)) AS hour_no"
    )
    points = lookup_keywords(counts, queries.select("keyword").distinct()).select(
        "keyword", hour_number("hour_start").alias("hour_no"), "mentions"
    )
    # Markers have null mentions, so they sort before the point for the same hour.
    window = Window.partitionBy("keyword").orderBy("hour_no", "mentions")
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    windowed = markers.unionByName(points, allowMissingColumns=True).withColumns(
        {
            "passed": F.count("mentions").over(running_window),
            "behind": F.last("mentions", ignorenulls=True).over(running_window),
            "ahead": F.expr(
                f"lead(mentions, {rule.baseline_position:d}) IGNORE NULLS"
            ).over(window),
        }
    )
    endpoints = (
        windowed.filter("mentions IS NULL")
        .groupBy(*query_keys, "parts")
        .agg(
            F.expr("max(passed) - min(passed) AS n_points"),
            F.expr("min_by(ahead, hour_no) AS ahead"),
            F.expr("max_by(behind, hour_no) AS behind"),
        )
    )
    joined = _join_answers_salted(keyed.filter(is_valid), endpoints, *query_keys)
    results = joined.unionByName(
        keyed.filter(~is_valid), allowMissingColumns=True
    ).selectExpr(
        "request_id",
        "coalesce(n_points, 0) AS n_points",
        f"CASE WHEN n_points >= {rule.baseline_position:d} THEN ahead END AS baseline",
        "CASE WHEN n_points > 0 THEN behind END AS latest",
    )
    return with_trend_metrics(results, rule)


def lookup_status(
    requests: DataFrame,
    day_writes: DataFrame,
    week_docs: DataFrame,
    history_docs: DataFrame,
    now: datetime,
) -> DataFrame:
    """Report which storage tiers have a valid point for each requested keyword at ``now``, and the fastest one."""
    in_week = F.exists(
        "points",
        lambda point: is_valid_point(
            join_hour_label("day_label", point.label), point.n
        ),
    )
    in_history = F.exists(
        "loads",
        lambda load: F.exists(load, lambda point: is_valid_point(point.label, point.n)),
    )
    tiers = {
        "day": cache.writes_to_counts(cache.get_cache_snapshot(day_writes, now)),
        "week": parse_week_docs(week_docs, Span.of_horizon("week", now)).filter(
            in_week
        ),
        "history": history_docs.filter(in_history),
    }
    keywords_by_source = {
        name: df.select("keyword")
        for name, df in {**tiers, "request": requests}.items()
    }
    status = (
        union_with_label("seen_in", keywords_by_source)
        .groupBy("keyword")
        .agg(
            F.expr("count_if(seen_in = 'request') AS requests"),
            *(F.expr(f"bool_or(seen_in = '{name}') AS in_{name}") for name in tiers),
        )
    )
    served_by = F.coalesce(
        *(F.when(F.col(f"in_{name}"), name) for name in tiers), F.lit("none")
    )
    return status.filter("keyword IS NOT NULL AND requests > 0").withColumn(
        "served_by", served_by
    )


def missed_searches(requests: DataFrame, counts: DataFrame) -> DataFrame:
    """Return search terms with no exact match in ``counts``, suggesting the most mentioned normalized match."""
    totals = materialize(sum_mentions(counts, "keyword"), "totals")
    suggestions = totals.groupBy(F.lower("keyword").alias("cleaned")).agg(
        F.expr("min_by(keyword, struct(-mentions, keyword)) AS suggestion"),
        F.max("mentions").alias("suggestion_mentions"),
    )
    unmatched = requested_keywords(requests).join(totals, "keyword", "left_anti")
    return (
        unmatched.withColumn("cleaned", clean_search_term("keyword"))
        .join(suggestions, "cleaned", "left")
        .selectExpr("keyword AS term", "requests", "suggestion", "suggestion_mentions")
    )


def _with_last_write(
    requests: DataFrame, writes: DataFrame, *extra_cols: str
) -> DataFrame:
    probes = requests.select("request_id", "keyword", "requested_at")
    versions = writes.select("keyword", *cache.WRITE_ORDER, *extra_cols)
    return as_of_join(probes, "requested_at", versions, "keyword", cache.WRITE_ORDER)


def _with_salts(requests: DataFrame, *keys: str) -> DataFrame:
    """Return each distinct key with the salts of its requests in ``parts``. Infrequent keys have few salts."""
    return requests.groupBy(*keys).agg(
        F.sort_array(F.collect_set(_request_salt(requests))).alias("parts")
    )


def _join_answers_salted(
    requests: DataFrame, answers: DataFrame, *keys: str
) -> DataFrame:
    """Join requests to answers replicated per salt, so that a hot key does not overload a single task."""
    replicated = (
        answers.withColumn("part", F.explode("parts")).drop("parts").hint("merge")
    )
    return (
        requests.withColumn("part", _request_salt(requests))
        .join(replicated, [*keys, "part"])
        .drop("part")
    )


def _request_salt(requests: DataFrame) -> Column:
    return F.pmod(F.xxhash64("request_id"), F.lit(task_count(requests.sparkSession)))
