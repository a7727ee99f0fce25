"""DuckDB SQL for the expected results of the series queries."""

from tagtide.plans import shared_sql as sql

_SERIES = "list({'hour_start': hour_start, 'mentions': mentions} ORDER BY hour_start) AS series"


def _report_sql(counts_sql: str) -> str:
    return f"""
        SELECT keyword, count(*) AS n_points,
               list({{'label': {sql.HOUR_LABEL}, 'n': mentions}} ORDER BY hour_start) AS series
        FROM ({counts_sql}) GROUP BY keyword"""


KEYWORD_SERIES = f"SELECT keyword, {_SERIES} FROM ({sql.HOURLY}) GROUP BY keyword"

SORT_SERIES = f"""
    SELECT keyword, row_number() OVER (PARTITION BY keyword ORDER BY hour_start) AS point_no,
           {sql.HOUR_LABEL} AS hour_label
    FROM ({sql.HISTORY_COUNTS})"""

SERIES_TO_JSON = f"""
    SELECT keyword, {sql.PAIRS_PAYLOAD} AS as_pairs, {sql.object_payload()} AS as_object FROM ({sql.HOURLY})
    GROUP BY keyword"""

SERIES_FROM_JSON = f"""
    SELECT write_id, keyword, series
    FROM day_writes LEFT JOIN (SELECT write_id, {_SERIES} FROM ({sql.CACHED_POINTS}) GROUP BY write_id)
    USING (write_id)"""

DECODE_DAY_VALUES = f"""
    SELECT write_id, keyword, form, row_number() OVER (PARTITION BY write_id ORDER BY hour_start) AS point_no,
           label AS hour_label, hour_start, mentions
    FROM ({sql.CACHED_POINTS})"""

SERIES_MAP_ENTRIES = f"SELECT keyword, {sql.HOUR_LABEL} AS hour_label, mentions FROM ({sql.HISTORY_COUNTS})"

SERIES_AXES = f"SELECT keyword, {sql.AXES} FROM ({sql.HISTORY_COUNTS}) GROUP BY keyword"

PARSE_HOUR_LABEL = sql.HISTORY_POINTS

REBUILD_HOUR_LABEL = f"SELECT doc_id, keyword, label AS hour_label, mentions AS n FROM ({sql.WEEK_DOC_POINTS})"

MERGE_WEEK_DOCS = f"""
    SELECT keyword, {sql.HOUR_LABEL} AS hour_label,
           row_number() OVER (PARTITION BY keyword ORDER BY hour_start) AS point_no,
           mentions, doc_id
    FROM ({sql.WEEK_POINTS})"""

MERGE_DAY_DOCUMENTS = sql.LAST_WEEK_COUNTS

SERIES_REPORT = _report_sql(sql.HOURLY)

WRITE_REPORT = _report_sql(sql.HISTORY_COUNTS)

SCAN_REPORT = (
    f"SELECT keyword, {sql.HOUR_LABEL} AS label, mentions AS n FROM ({sql.HOURLY})"
)

REPORT_ROW_COUNT = f"SELECT count(DISTINCT keyword) AS keywords FROM ({sql.MENTIONS})"

REPORT_REGRESSION_CHECK = f"""
    WITH saved AS ({_report_sql(sql.hourly_counts("FROM posts WHERE received_at < TIMESTAMP '2024-03-31'"))}),
         fresh AS ({SERIES_REPORT})
    SELECT count(saved.keyword) AS saved_keywords, count(fresh.keyword) AS current_keywords,
           saved_keywords = current_keywords AS counts_match,
           count(*) FILTER (saved.keyword IS NULL) AS added, count(*) FILTER (fresh.keyword IS NULL) AS removed,
           count(*) FILTER (saved.series != fresh.series) AS changed,
           count(*) FILTER (saved.series = fresh.series) AS unchanged
    FROM saved FULL JOIN fresh ON saved.keyword = fresh.keyword"""
