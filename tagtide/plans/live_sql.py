"""DuckDB SQL for the expected output of each streaming job after it has consumed its entire input table."""

from tagtide.plans import shared_sql as sql

STREAM_SHARDS_TO_HISTORY = sql.SHARD_HOURLY_COUNTS

STREAM_HOURLY_COUNTS = sql.hourly_counts(
    f"FROM posts WHERE received_at <= {sql.WALL_CLOCK} + INTERVAL 24 HOUR"
)

STREAM_WEEK_TIER = sql.day_documents(
    f"FROM ({sql.HOURLY}) WHERE hour_start::DATE >= (SELECT max(received_at)::DATE - 6 FROM posts)"
)

STREAM_DAY_CACHE = f"""
    SELECT keyword, write_id, payload, expires_at FROM ({sql.latest_writes("true")})
    WHERE expires_at > (SELECT max(written_at) FROM day_writes)"""

STREAM_KEYWORD_TRENDS = sql.trends(sql.HOURLY)

STREAM_SLIDING_TOP = f"""
    SELECT window_start, row_number() OVER (PARTITION BY window_start ORDER BY count(*) DESC, keyword) AS place,
           keyword, count(*) AS mentions
    FROM (SELECT keyword, time_bucket(INTERVAL 6 HOUR, posted_at) - to_hours(unnest([0, 6, 12, 18])) AS window_start
          FROM ({sql.MENTIONS}))
    GROUP BY window_start, keyword QUALIFY place <= 10"""

STREAM_KEYWORD_EPISODES = f"""
    SELECT keyword, min(posted_at) AS first_at, max(posted_at) AS last_at, count(*) AS mentions FROM (
        SELECT *, count(*) FILTER (pause > 21600) OVER (PARTITION BY keyword ORDER BY posted_at) AS episode FROM (
            SELECT *, epoch(posted_at - lag(posted_at) OVER (PARTITION BY keyword ORDER BY posted_at)) AS pause
            FROM ({sql.MENTIONS})))
    GROUP BY keyword, episode"""

STREAM_BURST_ALERTS = f"""
    SELECT *, coalesce(sum(mentions) OVER eve, 0)::BIGINT AS prior_mentions FROM ({sql.HOURLY})
    WINDOW eve AS (PARTITION BY keyword ORDER BY hour_start
                   RANGE BETWEEN INTERVAL 24 HOUR PRECEDING AND INTERVAL 1 HOUR PRECEDING)
    QUALIFY mentions >= 3 AND mentions > prior_mentions"""

_POINTS_PER_REQUEST = f"""
    SELECT request_id, hour_start, mentions FROM search_requests AS asked LEFT JOIN ({sql.HISTORY_COUNTS}) AS hours
      ON asked.keyword = hours.keyword AND hour_start < date_trunc('hour', requested_at)
     AND hour_start >= CASE horizon WHEN 'day' THEN date_trunc('hour', requested_at) - INTERVAL 24 HOUR
                                    WHEN 'week' THEN date_trunc('hour', requested_at) - INTERVAL 168 HOUR
                                    WHEN 'all' THEN TIMESTAMP '-infinity' END"""

STREAM_SEARCH_ANSWERS = sql.trends(_POINTS_PER_REQUEST, "request_id")
