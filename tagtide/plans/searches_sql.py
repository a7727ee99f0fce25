"""DuckDB SQL for the expected results of the search queries."""

from tagtide.plans import shared_sql as sql


def _requested_keywords_sql(condition: str = "true") -> str:
    return f"""
        SELECT keyword, count(*) AS requests FROM search_requests
        WHERE keyword IS NOT NULL AND {condition} GROUP BY ALL"""


def _answers(keywords_sql: str, counts_sql: str) -> str:
    return sql.trends(
        f"FROM ({keywords_sql}) LEFT JOIN ({counts_sql}) USING (keyword)",
        "keyword, requests",
        with_axes=True,
    )


_LIVE_POINTS = f"""
    SELECT keyword, hour_start, mentions FROM ({sql.CACHED_POINTS})
    WHERE write_id IN (SELECT write_id FROM ({sql.LATEST_CACHE_WRITES}) WHERE expires_at > {sql.AS_OF})"""

_LAST_WRITE_PER_DAY_REQUEST = """
    SELECT request_id, asked.keyword, write_id, floor(epoch(requested_at - written_at)) AS age
    FROM search_requests AS asked
    ASOF LEFT JOIN (SELECT keyword, written_at, max(write_id) AS write_id FROM day_writes GROUP BY ALL) AS written
      ON asked.keyword = written.keyword AND requested_at >= written_at
    WHERE horizon = 'day'"""

_POINTS_PER_DAY_REQUEST = f"""
    SELECT request_id, seen.keyword, hour_start IS NOT NULL AS found, hour_start, mentions
    FROM ({_LAST_WRITE_PER_DAY_REQUEST}) AS seen
    LEFT JOIN ({sql.CACHED_POINTS}) AS points ON seen.write_id = points.write_id AND age < 86400"""

CACHE_HIT_RATES = f"""
    SELECT lifetime_hours, count(*) AS requests, count(*) FILTER (sound AND age < 3600 * lifetime_hours) AS hits,
           hits / requests AS hit_rate, avg(age) FILTER (sound AND age < 3600 * lifetime_hours) AS mean_age_s
    FROM (SELECT age, write_id IN (SELECT write_id FROM ({sql.CACHED_POINTS})) AS sound,
                 unnest([1, 6, 12, 24, 48, 168]) AS lifetime_hours
          FROM ({_LAST_WRITE_PER_DAY_REQUEST}))
    GROUP BY lifetime_hours"""

LOOKUP_DAY = f"""FROM ({_LIVE_POINTS}) SEMI JOIN ({_requested_keywords_sql("horizon = 'day'")}) USING (keyword)"""

LOOKUP_WEEK = f"""FROM ({sql.LAST_WEEK_COUNTS}) SEMI JOIN ({_requested_keywords_sql("horizon = 'week'")}) USING (keyword)"""

LOOKUP_HISTORY = f"""
    SELECT keyword, hour_start, sum(n)::BIGINT AS mentions
    FROM ({sql.VALID_HISTORY_POINTS}) SEMI JOIN ({_requested_keywords_sql("horizon = 'all'")}) USING (keyword)
    WHERE doc_id IN (SELECT min(doc_id) FROM history_docs GROUP BY keyword) GROUP BY ALL"""

SERVE_DAY_TRENDS = sql.trends(
    _POINTS_PER_DAY_REQUEST, "request_id, keyword, found", with_axes=True
)

SERVE_WEEK_TRENDS = _answers(
    _requested_keywords_sql("horizon = 'week'"), sql.LAST_WEEK_COUNTS
)

SERVE_HISTORY_TRENDS = _answers(
    _requested_keywords_sql("horizon = 'all'"), LOOKUP_HISTORY
)

WEEK_PATTERN_LOOKUP = rf"""
    WITH terms AS MATERIALIZED (
        SELECT keyword AS term, keyword || '-----' AS pattern,
               regexp_matches(keyword, '[\\.\[\]{{}}()*+?^$|]') AS special
        FROM ({_requested_keywords_sql("horizon = 'week'")}) WHERE try(regexp_matches('', pattern)) IS NOT NULL),
    points AS (FROM ({sql.VALID_WEEK_POINTS}) WHERE {sql.IN_LAST_WEEK}),
    matches AS (
        SELECT term, day_key FROM terms JOIN (SELECT DISTINCT day_key FROM points)
          ON CASE WHEN special THEN regexp_matches(day_key, pattern) ELSE contains(day_key, pattern) END)
    SELECT term, hour_start, mentions, keyword AS matched_keyword FROM matches JOIN points USING (day_key)
    QUALIFY row_number() OVER (PARTITION BY term, hour_start ORDER BY doc_id DESC, place DESC) = 1"""

_TERMS = f"""SELECT keyword AS term, requests FROM ({_requested_keywords_sql("horizon = 'week'")})"""

WEEK_PATTERN_TRENDS = sql.trends(
    f"FROM ({_TERMS}) LEFT JOIN ({WEEK_PATTERN_LOOKUP}) USING (term)",
    "term, requests",
    with_axes=True,
)

_POINTS_PER_SEARCH = f"""
    FROM (SELECT horizon, keyword, count(*) AS requests FROM search_requests WHERE keyword IS NOT NULL GROUP BY ALL)
    LEFT JOIN (FROM ({sql.explode_horizons(sql.HOURLY)}) WHERE horizon != 'all'
               UNION ALL SELECT 'all', * FROM ({sql.HOURLY}))
    USING (horizon, keyword)"""

SERVE_SEARCHES_FROM_TIERS = sql.trends(
    _POINTS_PER_SEARCH, "horizon, keyword, requests", with_axes=True
)

LOOKUP_STATUS = f"""
    SELECT *, CASE WHEN in_day THEN 'day' WHEN in_week THEN 'week'
                   WHEN in_history THEN 'history' ELSE 'none' END AS served_by
    FROM (SELECT keyword, requests, keyword IN (SELECT keyword FROM ({_LIVE_POINTS})) AS in_day,
                 keyword IN (SELECT keyword FROM ({sql.LAST_WEEK_COUNTS})) AS in_week,
                 keyword IN (SELECT keyword FROM ({sql.HISTORY_COUNTS})) AS in_history
          FROM ({_requested_keywords_sql()}))"""

MISSED_SEARCHES = f"""
    WITH totals AS (
        SELECT keyword AS suggestion, sum(mentions)::BIGINT AS suggestion_mentions FROM ({sql.HISTORY_COUNTS}) GROUP BY ALL)
    SELECT keyword AS term, requests, suggestion, suggestion_mentions
    FROM ({_requested_keywords_sql()}) LEFT JOIN totals ON lower(suggestion) = lower(regexp_replace(trim(keyword, ' '), '^#', ''))
    WHERE keyword NOT IN (SELECT suggestion FROM totals)
    QUALIFY row_number() OVER (PARTITION BY keyword ORDER BY suggestion_mentions DESC, suggestion) = 1"""
