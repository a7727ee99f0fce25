"""DuckDB reference SQL for the expected results of the trend queries."""

from tagtide.plans import shared_sql as sql

_HORIZON_COUNTS = sql.explode_horizons(sql.HOURLY)

KEYWORD_TRENDS = sql.trends(sql.HOURLY)

SERIES_ENDPOINTS = f"SELECT keyword, n_points, baseline, latest FROM ({KEYWORD_TRENDS})"

TREND_RATIO = f"SELECT keyword, baseline, latest, latest / baseline AS ratio FROM ({KEYWORD_TRENDS})"

TREND_PERCENT = f"SELECT keyword, baseline, latest, pct_change FROM ({KEYWORD_TRENDS})"

TREND_DIRECTION = f"SELECT keyword, baseline, latest, direction FROM ({KEYWORD_TRENDS})"

TREND_NON_DECREASING = (
    f"SELECT keyword, baseline, latest, non_decreasing FROM ({KEYWORD_TRENDS})"
)

HORIZON_TRENDS = sql.trends(_HORIZON_COUNTS, "horizon, keyword")

CHART_AXES = f"SELECT horizon, keyword, count(*) AS n_points, {sql.AXES} FROM ({_HORIZON_COUNTS}) GROUP BY ALL"

HORIZON_DIVERGENCE = f"""
    SELECT keyword,
           max(latest / baseline) FILTER (horizon = 'day') AS day_ratio,
           max(latest / baseline) FILTER (horizon = 'week') AS week_ratio,
           max(latest / baseline) FILTER (horizon = 'all') AS all_ratio,
           CASE WHEN all_ratio < 1 AND greatest(day_ratio, week_ratio) > 1 THEN 'rally_in_decline'
                WHEN all_ratio > 1 AND least(day_ratio, week_ratio) < 1 THEN 'dip_in_rise' ELSE 'none' END AS pattern
    FROM ({HORIZON_TRENDS}) GROUP BY keyword HAVING bool_or(horizon = 'week')"""

_ALL_LANGUAGE_POSTS = """
    SELECT DISTINCT id, created_at, lang, entities.hashtags AS hashtags FROM posts WHERE lang IS NOT NULL"""

LANGUAGE_TRENDS = sql.trends(
    f"""SELECT lang, keyword, hour_start, count(*) AS mentions
        FROM ({sql.mentions(_ALL_LANGUAGE_POSTS)}) GROUP BY ALL""",
    "lang, keyword",
)

_AUTHORED_POSTS = "SELECT user_id, created_at, entities.hashtags FROM posts WHERE lang = 'en' AND user_id IS NOT NULL"

AUTHOR_TRENDS = sql.trends(
    f"""SELECT keyword, hour_start, count(DISTINCT user_id) AS mentions
        FROM ({sql.mentions(_AUTHORED_POSTS)}) GROUP BY ALL"""
)

_FOLDED_COUNTS = f"SELECT lower(keyword) AS folded, hour_start, count(*) AS mentions FROM ({sql.MENTIONS}) GROUP BY ALL"

CASE_FOLDED_TRENDS = f"""
    WITH spellings AS (
        SELECT lower(keyword) AS folded, count(*) AS spellings, first(keyword ORDER BY n DESC, keyword) AS top_spelling,
               sum(n)::BIGINT AS mentions
        FROM (SELECT keyword, count(*) AS n FROM ({sql.MENTIONS}) GROUP BY keyword) GROUP BY ALL)
    FROM spellings JOIN ({sql.trends(_FOLDED_COUNTS, "folded")}) USING (folded)"""

FIRST_POINT_TRENDS = f"""
    SELECT keyword, n_points, first_hour, last_hour, baseline, latest, pct_change,
           IF(latest = baseline, 'not changed', direction) AS direction
    FROM ({sql.trends(sql.HISTORY_COUNTS, baseline_position=1)})
    JOIN (SELECT keyword, min(hour_start) AS first_hour, max(hour_start) AS last_hour FROM ({sql.HISTORY_COUNTS}) GROUP BY ALL)
    USING (keyword)"""

_DAILY_POST_SNAPSHOTS = f"""
    SELECT DISTINCT midnight::DATE AS as_of, id, created_at, entities.hashtags AS hashtags
    FROM (SELECT *, {sql.WALL_CLOCK} AS written FROM posts WHERE lang = 'en')
    JOIN generate_series(TIMESTAMP '2024-02-05', {sql.AS_OF}, INTERVAL 1 DAY) AS days (midnight)
      ON received_at < midnight AND written < midnight AND written >= midnight - INTERVAL 168 HOUR"""

DAILY_TREND_SNAPSHOTS = sql.trends(
    f"""SELECT as_of, keyword, hour_start, count(*) AS mentions
        FROM ({sql.mentions(_DAILY_POST_SNAPSHOTS)}) GROUP BY ALL""",
    "as_of, keyword",
)
