"""Shared DuckDB SQL fragments, written for readability rather than performance."""

AS_OF = "TIMESTAMP '2024-04-01'"
IN_LAST_WEEK = f"hour_start >= {AS_OF} - INTERVAL 7 DAY AND hour_start < {AS_OF}"
WHITESPACE = "' ' || chr(9) || chr(13) || chr(10)"

WALL_CLOCK = r"""
    CASE WHEN regexp_full_match(created_at,
        '(Mon|Tue|Wed|Thu|Fri|Sat|Sun) (Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) '
        || '\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d [+-]\d{4} \d{4}') AND created_at NOT LIKE '% 0000'
    THEN try_strptime(created_at[5:20] || created_at[27:30], '%b %d %H:%M:%S %Y') END"""
DAY_LABEL = "year(hour_start) || strftime(hour_start, '-%-m-%-d')"
TIME_OF_DAY = "strftime(hour_start, '%-H:00')"
HOUR_LABEL = f"{DAY_LABEL} || ' ' || {TIME_OF_DAY}"
DAY_KEY = f"keyword || '-----' || {DAY_LABEL}"
HOUR_FROM_LABEL = r"""
    CASE WHEN regexp_full_match(label, '[1-9]\d{3}-[1-9]\d?-[1-9]\d? (\d|1\d|2[0-3]):00')
    THEN try_strptime(label, '%Y-%m-%d %H:%M') END"""
AXES = f"""
    string_agg('''' || {HOUR_LABEL} || '''', ',' ORDER BY hour_start) AS xval,
    string_agg(mentions::VARCHAR, ',' ORDER BY hour_start) AS yval"""
PAIRS_PAYLOAD = f"""
    '[' || string_agg('["' || {HOUR_LABEL} || '", ' || mentions || ']', ', ' ORDER BY hour_start) || ']'"""


def object_payload(label_expr: str = HOUR_LABEL) -> str:
    """Build an aggregate expression that serializes hourly counts as a JSON object."""
    return f"""'{{' || string_agg('"' || {label_expr} || '":' || mentions, ',' ORDER BY hour_start) || '}}'"""


def eligible_posts(posts_sql: str = "FROM posts") -> str:
    """Build SQL that selects distinct English posts with hashtags."""
    return f"""
        SELECT DISTINCT id, created_at, lang, entities.hashtags AS hashtags
        FROM ({posts_sql}) WHERE lang = 'en' AND len(entities.hashtags) > 0"""


def mentions(distinct_posts_sql: str) -> str:
    """Build SQL that explodes posts with ``created_at`` and ``hashtags`` into one row per mention."""
    return f"""
        SELECT *, date_trunc('hour', posted_at)::TIMESTAMP AS hour_start FROM (
            SELECT * EXCLUDE (hashtags), {WALL_CLOCK} AS posted_at,
                   generate_subscripts(hashtags, 1) AS tag_position, unnest(hashtags).text AS keyword
            FROM ({distinct_posts_sql}))
        WHERE posted_at IS NOT NULL AND keyword IS NOT NULL"""


def hourly_counts(posts_sql: str = "FROM posts") -> str:
    """Build SQL that filters and deduplicates raw posts, then counts mentions per keyword and hour."""
    return f"SELECT keyword, hour_start, count(*) AS mentions FROM ({mentions(eligible_posts(posts_sql))}) GROUP BY ALL"


def merge_hourly_counts(*count_queries: str) -> str:
    """Build SQL that unions several queries of hourly counts and sums them per keyword and hour."""
    union_sql = " UNION ALL ".join(
        f"SELECT keyword, hour_start, mentions FROM ({query})"
        for query in count_queries
    )
    return f"SELECT keyword, hour_start, sum(mentions)::BIGINT AS mentions FROM ({union_sql}) GROUP BY ALL"


def explode_horizons(source_sql: str) -> str:
    """Build SQL that emits each row once per horizon containing its ``hour_start``."""
    return f"""
        WITH past AS (FROM ({source_sql}) WHERE hour_start < {AS_OF})
        SELECT 'all' AS horizon, * FROM past
        UNION ALL SELECT 'week', * FROM past WHERE hour_start >= {AS_OF} - INTERVAL 168 HOUR
        UNION ALL SELECT 'day', * FROM past WHERE hour_start >= {AS_OF} - INTERVAL 24 HOUR"""


def trends(
    counts_sql: str,
    group_by: str = "keyword",
    baseline_position: int = 2,
    with_axes: bool = False,
) -> str:
    """Build SQL for the trend of each group of hourly counts. A group with only a null hour is a lookup miss."""
    return f"""
        SELECT {group_by}, n_points, baseline, latest,
               CASE WHEN change * 4 = floor(change * 4) THEN round(change, 1)
                    ELSE printf('%.1f', change)::DOUBLE END AS pct_change,
               CASE WHEN latest > baseline THEN 'increased' WHEN n_points > 0 THEN 'decreased' END AS direction,
               CASE WHEN n_points > 0 THEN coalesce(latest >= baseline, false) END AS non_decreasing
               {", xval, yval" if with_axes else ""}
        FROM (
            SELECT {group_by}, count(hour_start) AS n_points,
                   list(mentions ORDER BY hour_start)[{baseline_position}] AS baseline,
                   list(mentions ORDER BY hour_start)[-1] AS latest,
                   (latest / baseline - 1) * 100 AS change, {AXES}
            FROM ({counts_sql}) GROUP BY {group_by})"""


def day_documents(counts_sql: str) -> str:
    """Build SQL that groups hourly counts into one document per keyword and day."""
    return f"""
        SELECT {DAY_KEY} AS day_key, list({{'label': {TIME_OF_DAY}, 'n': mentions}} ORDER BY hour_start) AS points,
               sum(mentions)::BIGINT AS mentions
        FROM ({counts_sql}) GROUP BY 1"""


def latest_writes(condition: str) -> str:
    """Build SQL that selects each keyword's latest cache write among those matching ``condition``."""
    return f"""
        SELECT *, written_at + INTERVAL 86400 SECOND AS expires_at FROM day_writes WHERE {condition}
        QUALIFY row_number() OVER (PARTITION BY keyword ORDER BY written_at DESC, write_id DESC) = 1"""


def _json_type_check(path: str, *allowed_types: str) -> str:
    return f"coalesce(json_type(doc, '{path}'), 'NULL') IN {('NULL', *allowed_types)}"


MENTIONS = mentions(eligible_posts())
HOURLY = hourly_counts()
DAILY_COUNTS = f"SELECT keyword, posted_at::DATE AS post_day, count(*) AS mentions FROM ({MENTIONS}) GROUP BY ALL"
LATEST_CACHE_WRITES = latest_writes(f"written_at <= {AS_OF}")

HISTORY_POINTS = f"""
    SELECT *, {HOUR_FROM_LABEL} AS hour_start FROM (
        SELECT doc_id, keyword, point.label AS label, point.n AS n
        FROM (SELECT doc_id, keyword, unnest(flatten(loads)) AS point FROM history_docs))"""
VALID_HISTORY_POINTS = f"FROM ({HISTORY_POINTS}) WHERE keyword IS NOT NULL AND hour_start IS NOT NULL AND n > 0"
HISTORY_COUNTS = f"SELECT keyword, hour_start, sum(n)::BIGINT AS mentions FROM ({VALID_HISTORY_POINTS}) GROUP BY ALL"

WEEK_DOCS = r"""
    FROM (
        SELECT doc_id, day_key, points, parts.keyword AS keyword, parts.day AS day_label,
               try_strptime(parts.day, '%Y-%m-%d')::DATE AS doc_day
        FROM (SELECT *, regexp_extract(day_key, '(?s)^(.*)-----([1-9]\d{3}-[1-9]\d?-[1-9]\d?)$',
                                       ['keyword', 'day']) AS parts
              FROM week_docs))
    WHERE doc_day IS NOT NULL"""
WEEK_DOC_POINTS = f"""
    SELECT *, {HOUR_FROM_LABEL} AS hour_start FROM (
        SELECT doc_id, day_key, keyword, generate_subscripts(points, 1) AS place,
               day_label || ' ' || unnest(points).label AS label, unnest(points).n AS mentions
        FROM ({WEEK_DOCS}))"""
VALID_WEEK_POINTS = (
    f"FROM ({WEEK_DOC_POINTS}) WHERE hour_start IS NOT NULL AND mentions > 0"
)
WEEK_POINTS = f"""
    SELECT keyword, hour_start, mentions, doc_id FROM ({VALID_WEEK_POINTS})
    QUALIFY row_number() OVER (PARTITION BY keyword, hour_start ORDER BY doc_id DESC, place DESC) = 1"""
LAST_WEEK_COUNTS = (
    f"SELECT keyword, hour_start, mentions FROM ({WEEK_POINTS}) WHERE {IN_LAST_WEEK}"
)

CACHED_POINTS = f"""
    WITH sound AS (
        SELECT write_id, keyword, CASE WHEN json_valid(payload) THEN payload::JSON END AS doc FROM day_writes),
    entries AS (
        SELECT write_id, keyword, 'object' AS form, item.id AS place, item.key AS label, item.value AS n
        FROM sound, json_each(doc) AS item WHERE json_type(doc) = 'OBJECT'
        UNION ALL
        SELECT write_id, keyword, 'pairs', item.id, json_extract_string(item.value, '$[0]'),
               json_extract(item.value, '$[1]')
        FROM sound, json_each(doc) AS item WHERE json_type(doc) = 'ARRAY'
        QUALIFY bool_and(item.type = 'NULL' OR json_array_length(item.value) = 2) OVER (PARTITION BY write_id))
    SELECT write_id, keyword, form, label, hour_start, mentions FROM (
        SELECT *, {HOUR_FROM_LABEL} AS hour_start,
               CASE WHEN json_type(n) IN ('BIGINT', 'UBIGINT') THEN try_cast(n AS BIGINT) END AS mentions
        FROM entries)
    WHERE hour_start IS NOT NULL AND mentions > 0
    QUALIFY row_number() OVER (PARTITION BY write_id, hour_start ORDER BY place DESC) = 1"""

PARSED_LINES = f"""
    WITH raw AS (SELECT *, CASE WHEN json_valid(line) THEN line::JSON END AS doc FROM shard_lines),
    sound AS (
        SELECT shard, line_no, line, CASE WHEN json_type(doc) = 'OBJECT'
            AND {_json_type_check("$.id", "BIGINT", "UBIGINT")} AND {_json_type_check("$.created_at", "VARCHAR")}
            AND {_json_type_check("$.lang", "VARCHAR")} AND {_json_type_check("$.entities", "OBJECT")}
            AND {_json_type_check("$.entities.hashtags", "ARRAY")}
            AND list_has_all(['NULL', 'OBJECT'], json_type(doc, '$.entities.hashtags[*]'))
            AND list_has_all(['NULL', 'VARCHAR'], json_type(doc, '$.entities.hashtags[*].text'))
            AND list_has_all(['NULL', 'ARRAY'], json_type(doc, '$.entities.hashtags[*].indices'))
            AND list_has_all(['NULL', 'BIGINT', 'UBIGINT'], json_type(doc, '$.entities.hashtags[*].indices[*]'))
            THEN doc END AS doc
        FROM raw)
    SELECT shard, line_no, line, doc IS NOT NULL AS well_formed,
           try_cast(json_extract(doc, '$.id') AS BIGINT) AS id,
           json_extract_string(doc, '$.created_at') AS created_at, json_extract_string(doc, '$.lang') AS lang,
           from_json(json_extract(doc, '$.entities'),
                     '{{"hashtags": [{{"indices": ["BIGINT"], "text": "VARCHAR"}}]}}') AS entities,
           CASE WHEN {_json_type_check("$.delete.id", "BIGINT", "UBIGINT")}
                THEN try_cast(json_extract(doc, '$.delete.id') AS BIGINT) END AS deleted_id,
           id IS NOT NULL OR created_at IS NOT NULL OR lang IS NOT NULL OR entities['hashtags'] IS NOT NULL AS is_post
    FROM sound"""
SHARD_HOURLY_COUNTS = hourly_counts(PARSED_LINES)
