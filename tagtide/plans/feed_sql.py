"""DuckDB SQL equivalents of the feed queries."""

from tagtide.plans import shared_sql as sql

PROJECT_POSTS = "SELECT id, created_at, lang, entities.hashtags AS hashtags FROM posts"

FILTER_LANGUAGE = f"{PROJECT_POSTS} WHERE lang = 'en'"

FILTER_HAS_TAGS = f"{PROJECT_POSTS} WHERE len(entities.hashtags) > 0"

DISTINCT_POSTS = sql.eligible_posts()

ELIGIBLE_POSTS = DISTINCT_POSTS

EXPLODE_TAGS = f"""
    SELECT id, created_at, generate_subscripts(hashtags, 1) AS tag_position,
           unnest(hashtags).indices AS indices, unnest(hashtags).text AS text
    FROM ({DISTINCT_POSTS})"""

TAG_TEXT = f"""
    SELECT id, generate_subscripts(hashtags, 1) AS tag_position, unnest(hashtags).text AS keyword
    FROM ({PROJECT_POSTS})"""

PARSE_CREATED_AT = f"SELECT id, created_at, {sql.WALL_CLOCK} AS posted_at FROM posts"

HOUR_LABEL = f"""
    SELECT id, created_at, date_trunc('hour', posted_at)::TIMESTAMP AS hour_start, {sql.HOUR_LABEL} AS hour_label
    FROM ({PARSE_CREATED_AT}) WHERE posted_at IS NOT NULL"""

DERIVE_MENTIONS = f"SELECT keyword, hour_start FROM ({sql.MENTIONS})"

HASHTAG_MENTIONS = f"""
    SELECT id, tag_position, keyword, posted_at, {sql.HOUR_LABEL} AS hour_label, {sql.DAY_KEY} AS day_key
    FROM ({sql.MENTIONS})"""

HOURLY_COUNTS = sql.HOURLY

DAY_LABEL = f"""
    SELECT keyword, {sql.HOUR_LABEL} AS hour_label, {sql.DAY_LABEL} AS day_label, mentions FROM ({sql.HOURLY})"""

DAY_KEY = f"SELECT {sql.DAY_KEY} AS day_key, {sql.HOUR_LABEL} AS hour_label, mentions FROM ({sql.HOURLY})"

HOURLY_COUNTS_SQL = f"""
    SELECT text AS keyword, {sql.HOUR_LABEL} AS hour_label, count(*) AS mentions
    FROM (SELECT text, {sql.WALL_CLOCK} AS hour_start FROM ({EXPLODE_TAGS})) GROUP BY ALL"""

SQL_OVER_POSTS = """
    SELECT lang, count(*) AS deliveries, count(*) FILTER (len(entities.hashtags) > 0) AS tagged FROM posts
    GROUP BY lang"""

DELIVERIES_PER_HOUR = f"""
    SELECT {sql.HOUR_LABEL} AS hour_label, count(*) AS deliveries
    FROM (SELECT {sql.WALL_CLOCK} AS hour_start FROM posts) GROUP BY ALL"""

USES_PER_KEYWORD = (
    f"SELECT keyword, count(*) AS uses FROM ({TAG_TEXT}) GROUP BY keyword"
)

DUPLICATE_POST_AUDIT = """
    SELECT id, count(*) AS deliveries, count(DISTINCT (created_at, lang, entities.hashtags)) AS versions,
           count(DISTINCT batch_id) AS batches, min(received_at) AS first_received, max(received_at) AS last_received
    FROM posts WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1"""

BATCH_LATENESS_REPORT = f"""
    WITH timed AS (
        SELECT batch_id, received_at,
               try_cast(created_at[22:23] AS INTEGER) * 60 + try_cast(created_at[24:25] AS INTEGER) AS offset_minutes,
               {sql.WALL_CLOCK} - to_minutes(IF(created_at[21] = '-', -1, 1) * offset_minutes) AS posted_utc,
               floor((epoch_us(received_at) - epoch_us(posted_utc)) / 1000000)::BIGINT AS delay
        FROM posts)
    SELECT batch_id, batch_day, count(received_at) AS n_rows, count(delay) AS timed_rows,
           count(*) FILTER (posted_utc < batch_day) AS late_rows, count(*) FILTER (delay < 0) AS early_rows,
           list(delay ORDER BY delay NULLS LAST)[ceil(count(delay) / 2)::BIGINT] AS median_delay_s,
           list(delay ORDER BY delay NULLS LAST)[ceil(99 * count(delay) / 100)::BIGINT] AS p99_delay_s
    FROM load_batches LEFT JOIN timed USING (batch_id) GROUP BY batch_id, batch_day"""

FEED_OUTAGES = f"""
    WITH counted AS (
        SELECT hour_start, count(received_at) AS n,
               median(nullif(n, 0)) OVER (PARTITION BY hour(hour_start)) AS typical
        FROM range({sql.AS_OF} - INTERVAL 63 DAY, {sql.AS_OF}, INTERVAL 1 HOUR) AS period(hour_start)
        LEFT JOIN posts ON date_trunc('hour', received_at) = hour_start GROUP BY hour_start),
    judged AS (
        SELECT *, n < 0.2::DOUBLE * typical AS thin, count(*) FILTER (NOT thin) OVER (ORDER BY hour_start) AS run
        FROM counted)
    SELECT min(hour_start) AS first_hour, max(hour_start) AS last_hour, count(*) AS n_hours,
           sum(n)::BIGINT AS deliveries, sum(typical) AS usual
    FROM judged WHERE thin GROUP BY run"""
