"""DuckDB SQL equivalents of the intake queries. Queries that read tar archives have no equivalent."""

from tagtide.plans.shared_sql import (
    PARSED_LINES,
    WALL_CLOCK,
    WHITESPACE,
    eligible_posts,
    mentions,
)

MISSING_ARCHIVE_DAYS = rf"""
    WITH names AS (SELECT DISTINCT trim(entry, {WHITESPACE}) AS name FROM manifest_lines),
    listed AS (
        SELECT name, name[:-16] AS source, try_strptime(name[-14:-5], '%Y_%m_%d')::DATE AS day
        FROM names WHERE regexp_full_match(name, '(?s).+_\d{{4}}_\d\d_\d\d\.tar') AND day IS NOT NULL),
    uncovered AS (
        SELECT source, unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM listed
        GROUP BY source
        EXCEPT SELECT source, day FROM listed WHERE name IN (SELECT archive_name FROM archive_files))
    SELECT source, min(day) AS gap_start, max(day) AS gap_end, count(*) AS gap_days
    FROM (SELECT *, day - (row_number() OVER (PARTITION BY source ORDER BY day))::INTEGER AS run FROM uncovered)
    GROUP BY source, run"""

COMPACT_SHARDS = r"""
    SELECT shard, try_strptime(regexp_extract(shard, '_\d{4}_\d\d_\d\d'), '_%Y_%m_%d')::DATE AS archive_day,
           count(*) AS n_lines, max(line_no) AS last_line_no, sum(strlen(line))::BIGINT AS line_bytes
    FROM shard_lines GROUP BY shard"""

INGEST_POST_LINES = f"""
    SELECT shard, line_no, id, created_at, lang, entities.hashtags AS hashtags FROM ({PARSED_LINES}) WHERE is_post"""

SCAN_POSTS_JSON = f"SELECT * EXCLUDE (shard, line_no) FROM ({INGEST_POST_LINES})"

SHARD_QUALITY_REPORT = f"""
    SELECT shard, outcome, count(*) AS n_lines FROM (
        SELECT shard, CASE
            WHEN trim(line, {WHITESPACE}) = '' THEN 'blank'
            WHEN NOT well_formed THEN 'malformed'
            WHEN NOT is_post THEN 'no_post'
            WHEN lang IS DISTINCT FROM 'en' THEN 'other_language'
            WHEN coalesce(len(entities.hashtags), 0) = 0 THEN 'no_hashtags'
            WHEN {WALL_CLOCK} IS NULL THEN 'bad_time'
            WHEN row_number() OVER (PARTITION BY id, created_at, lang, entities.hashtags ORDER BY shard, line_no) > 1
                THEN 'duplicate'
            ELSE 'kept' END AS outcome
        FROM ({PARSED_LINES}))
    GROUP BY ALL"""

POST_SCHEMA_PROFILE = """
    WITH RECURSIVE fields (shard, line_no, path, doc) AS (
        SELECT shard, line_no, NULL::VARCHAR, doc
        FROM (SELECT *, CASE WHEN json_valid(line) THEN line::JSON END AS doc FROM shard_lines)
        WHERE json_type(doc) = 'OBJECT'
        UNION ALL
        SELECT shard, line_no, CASE WHEN name IS NULL THEN path || '[]' ELSE concat(path || '.', name) END, child FROM (
            SELECT shard, line_no, path, unnest(json_keys(doc)) AS name,
                   unnest(json_extract(doc, '$.*') || json_extract(doc, '$[*]')) AS child
            FROM fields))
    SELECT path,
           CASE coalesce(json_type(doc), 'NULL') WHEN 'VARCHAR' THEN 'string' WHEN 'NULL' THEN 'null'
                WHEN 'BIGINT' THEN 'number' WHEN 'UBIGINT' THEN 'number' WHEN 'DOUBLE' THEN 'number'
                ELSE lower(json_type(doc)) END AS json_type,
           count(*) AS n_values, count(DISTINCT (shard, line_no)) AS n_lines
    FROM fields WHERE path IS NOT NULL GROUP BY ALL"""

APPLY_DELETE_NOTICES = f"""
    WITH parsed AS ({PARSED_LINES})
    SELECT keyword, hour_start, count(*) - count(deleted_id) AS mentions, count(deleted_id) AS withdrawn
    FROM ({mentions(eligible_posts("FROM parsed"))}) LEFT JOIN (SELECT DISTINCT deleted_id FROM parsed) ON id = deleted_id
    GROUP BY ALL"""
