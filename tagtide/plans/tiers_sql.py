"""DuckDB reference SQL for the expected results of the storage tier queries."""

from tagtide.plans import shared_sql as sql


def _store_records_sql(counts_by_horizon: str) -> str:
    return f"""
        SELECT horizon AS store, IF(horizon = 'week', {sql.DAY_KEY}, keyword) AS record_key,
               {sql.object_payload(f"IF(horizon = 'week', {sql.TIME_OF_DAY}, {sql.HOUR_LABEL})")} AS payload,
               CASE horizon WHEN 'day' THEN 86400 WHEN 'week' THEN 604800 END::BIGINT AS ttl_seconds
        FROM ({counts_by_horizon}) GROUP BY horizon, record_key"""


LOAD_HISTORY = f"""
    SELECT keyword, hour_start, coalesce(earlier.mentions, 0) + coalesce(fresh.mentions, 0) AS mentions,
           coalesce(fresh.mentions, 0) AS loaded
    FROM ({sql.HISTORY_COUNTS}) AS earlier FULL JOIN ({sql.SHARD_HOURLY_COUNTS}) AS fresh USING (keyword, hour_start)"""

LOAD_WEEK = f"""
    SELECT {sql.DAY_KEY} AS day_key, {sql.TIME_OF_DAY} AS time_of_day, mentions
    FROM ({sql.merge_hourly_counts(sql.WEEK_POINTS, sql.SHARD_HOURLY_COUNTS)}) WHERE {sql.IN_LAST_WEEK}"""

LOAD_DAY = f"""
    WITH fresh AS (
        SELECT keyword, {sql.PAIRS_PAYLOAD} AS payload, {sql.AS_OF} + INTERVAL 1 DAY AS expires_at
        FROM ({sql.SHARD_HOURLY_COUNTS}) WHERE hour_start::DATE = DATE '2024-03-31' GROUP BY keyword)
    FROM fresh UNION ALL
    SELECT keyword, payload, expires_at FROM ({sql.LATEST_CACHE_WRITES}) ANTI JOIN fresh USING (keyword)
    WHERE expires_at > {sql.AS_OF}"""

_POSTS_PER_BATCH = """
    SELECT DISTINCT batch_id, batch_day, written_at, id, created_at, entities.hashtags AS hashtags
    FROM posts JOIN load_batches USING (batch_id) WHERE lang = 'en'"""

REFRESH_TIERS_BY_BATCH = f"""
    WITH uses AS ({sql.mentions(_POSTS_PER_BATCH)}),
    last_written AS (
        FROM uses WHERE hour_start::DATE = batch_day
        QUALIFY rank() OVER (PARTITION BY keyword ORDER BY written_at DESC, batch_id DESC) = 1)
    SELECT tier, keyword, hour_start, count(*) AS mentions FROM (
        SELECT 'history' AS tier, * FROM uses
        UNION ALL SELECT 'week', * FROM uses WHERE {sql.IN_LAST_WEEK}
        UNION ALL SELECT 'day', * FROM last_written
                  WHERE written_at + INTERVAL 86400 SECOND > (SELECT max(written_at) FROM load_batches))
    GROUP BY ALL"""

_POSTS_WITH_FIRST_LOAD = """
    SELECT id, created_at, entities.hashtags AS hashtags,
           min(CASE WHEN received_at < '2024-03-01' THEN 1 WHEN received_at < '2024-03-20' THEN 2 ELSE 3 END) AS load_no
    FROM posts WHERE lang = 'en' GROUP BY ALL"""

MERGE_HISTORY_EXACTLY_ONCE = f"""
    SELECT keyword, hour_start, count(*) AS mentions, min(load_no) AS first_load, max(load_no) AS last_load
    FROM ({sql.mentions(_POSTS_WITH_FIRST_LOAD)}) GROUP BY ALL"""

BACKFILL_HISTORY = f"""
    FROM (SELECT *, false AS rebuilt FROM ({sql.HISTORY_COUNTS}) UNION ALL SELECT *, true FROM ({sql.HOURLY}))
    WHERE rebuilt = (hour_start::DATE BETWEEN '2024-03-04' AND '2024-03-10')"""

_FIRST, _LAST = (
    sql.hourly_counts(f"FROM posts WHERE received_at {bound}")
    for bound in ("< '2024-02-20'", ">= '2024-03-08'")
)
_MIDDLE_LOAD_POSTS = (
    "FROM posts WHERE received_at >= '2024-02-20' AND received_at < '2024-03-08'"
)
_WRONG_LANGUAGE_COUNTS = sql.hourly_counts(
    f"SELECT * REPLACE ('en' AS lang) FROM ({_MIDDLE_LOAD_POSTS} AND lang = 'es')"
)

CORRECT_HISTORY_LOADS = f"""
    SELECT keyword, hour_start, sum(earlier)::BIGINT AS mentions_before, sum(later)::BIGINT AS mentions_after FROM (
        SELECT *, mentions AS earlier, 0 AS later, false AS rebuilt FROM ({sql.merge_hourly_counts(_FIRST, _WRONG_LANGUAGE_COUNTS, _LAST)})
        UNION ALL SELECT *, 0, mentions, false FROM ({sql.merge_hourly_counts(_FIRST, sql.hourly_counts(_MIDDLE_LOAD_POSTS))})
        UNION ALL SELECT *, mentions, mentions, true FROM ({sql.HOURLY}))
    WHERE rebuilt = (hour_start::DATE BETWEEN '2024-03-04' AND '2024-03-10') GROUP BY ALL"""

COMPACT_HISTORY = f"""
    SELECT keyword, hour_start, count(*) AS mentions, count(*) FILTER (batch_day < '2024-03-25') AS compacted,
           count(DISTINCT batch_id) FILTER (batch_day >= '2024-03-25') AS open_loads
    FROM ({sql.mentions(_POSTS_PER_BATCH)}) GROUP BY ALL"""

_EARLIER, _LATEST = (
    sql.hourly_counts(f"FROM posts WHERE received_at {op} '2024-03-31'")
    for op in ("<", ">=")
)

PUBLISH_LOADED_KEYWORDS = _store_records_sql(f"""
    WITH latest AS (SELECT *, hour_start::DATE AS day FROM ({_LATEST})),
    summed AS (SELECT *, hour_start::DATE AS day FROM ({sql.merge_hourly_counts(_EARLIER, _LATEST)}))
    SELECT 'all' AS horizon, * FROM summed SEMI JOIN latest USING (keyword)
    UNION ALL SELECT 'week', * FROM summed SEMI JOIN latest USING (keyword, day) WHERE {sql.IN_LAST_WEEK}
    UNION ALL SELECT 'day', * FROM latest WHERE day = '2024-03-31'""")

APPEND_HISTORY = sql.merge_hourly_counts(sql.HISTORY_COUNTS, sql.HOURLY)

APPEND_WEEK = sql.day_documents(
    f"FROM ({sql.merge_hourly_counts(sql.WEEK_POINTS, sql.HOURLY)}) WHERE {sql.IN_LAST_WEEK}"
)

EXPIRE_WEEK = f"SELECT keyword, hour_start, mentions FROM ({sql.WEEK_POINTS}) WHERE hour_start >= '2024-03-25'"

EXPIRE_WEEK_DOCS = f"""
    SELECT doc_id, docs.keyword, doc_day, count(mentions) AS n_points, coalesce(sum(mentions), 0)::BIGINT AS mentions
    FROM ({sql.WEEK_DOCS}) AS docs LEFT JOIN ({sql.VALID_WEEK_POINTS}) USING (doc_id)
    WHERE doc_day >= '2024-03-25' GROUP BY ALL"""

REPLACE_DAY = sql.LATEST_CACHE_WRITES

EXPIRE_DAY = f"FROM ({sql.LATEST_CACHE_WRITES}) WHERE expires_at > {sql.AS_OF}"

DAY_CACHE_VERSIONS = f"""
    SELECT write_id, keyword, written_at AS valid_from, least(next_at, expires_at) AS valid_to,
           IF(next_at < expires_at, 'replaced', 'expired') AS ended_by,
           valid_from <= {sql.AS_OF} AND {sql.AS_OF} < valid_to AS live
    FROM (SELECT *, written_at + INTERVAL 86400 SECOND AS expires_at,
                 lead(written_at) OVER (PARTITION BY keyword ORDER BY written_at, write_id) AS next_at
          FROM day_writes)"""

HORIZON_COUNTS = f"""
    SELECT horizon, keyword, sum(mentions)::BIGINT AS mentions, count(*) AS active_hours,
           min(hour_start) AS first_hour, max(hour_start) AS last_hour
    FROM ({sql.explode_horizons(sql.HOURLY)}) GROUP BY ALL"""

SCAN_HORIZON = sql.explode_horizons(sql.HISTORY_COUNTS)

MIGRATE_HISTORY_DOCS = f"""
    SELECT keyword, hour_start, sum(n)::BIGINT AS mentions, count(*) AS n_points, count(DISTINCT doc_id) AS n_docs
    FROM ({sql.VALID_HISTORY_POINTS}) GROUP BY ALL"""

REPAIR_REPLAYED_LOADS = f"""
    WITH each_load AS (
        SELECT *, coalesce(len(points) > 0, false)
                  AND row_number() OVER (PARTITION BY doc_id, list_sort(points) ORDER BY load_no) > 1 AS replay
        FROM (SELECT doc_id, generate_subscripts(loads, 1) AS load_no, unnest(loads) AS points FROM history_docs)),
    sums AS (
        SELECT doc_id, sum(n) AS with_replays, sum(n) FILTER (NOT replay) AS without_replays
        FROM (SELECT doc_id, replay, unnest(points).label AS label, unnest(points).n AS n FROM each_load)
        WHERE n > 0 AND {sql.HOUR_FROM_LABEL} IS NOT NULL GROUP BY doc_id)
    SELECT doc_id, keyword, coalesce(len(loads), 0) AS n_loads, coalesce(replays, 0) AS replays,
           coalesce(with_replays, 0)::BIGINT AS mentions_before, coalesce(without_replays, 0)::BIGINT AS mentions_after
    FROM history_docs LEFT JOIN sums USING (doc_id)
    LEFT JOIN (SELECT doc_id, count(*) AS replays FROM each_load WHERE replay GROUP BY doc_id) USING (doc_id)"""

RECONCILE_TIERS = f"""
    SELECT keyword, hour_start, long_term.mentions AS history_mentions, short_term.mentions AS week_mentions,
           CASE WHEN week_mentions IS NULL THEN 'missing_in_week'
                WHEN history_mentions IS NULL THEN 'missing_in_history'
                ELSE 'count_differs' END AS problem
    FROM ({sql.HISTORY_COUNTS}) AS long_term FULL JOIN ({sql.WEEK_POINTS}) AS short_term USING (keyword, hour_start)
    WHERE {sql.IN_LAST_WEEK} AND history_mentions IS DISTINCT FROM week_mentions"""

EXPORT_KEYWORD_DOCUMENTS = _store_records_sql(sql.explode_horizons(sql.HOURLY))

EXPORT_KEYED = _store_records_sql(sql.explode_horizons(sql.HISTORY_COUNTS))
