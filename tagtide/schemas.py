"""Spark DDL schemas for the feed and the dataset tables."""

HASHTAG = "STRUCT<indices: ARRAY<BIGINT>, text: STRING>"
POINT = "STRUCT<label: STRING, n: BIGINT>"

POST = f"id BIGINT, created_at STRING, lang STRING, entities STRUCT<hashtags: ARRAY<{HASHTAG}>>"
HOURLY_COUNTS = "keyword STRING, hour_start TIMESTAMP_NTZ, mentions BIGINT"
CACHE_WRITE = (
    "write_id BIGINT, keyword STRING, payload STRING, written_at TIMESTAMP_NTZ"
)
TREND = "n_points BIGINT, baseline BIGINT, latest BIGINT, pct_change DOUBLE, direction STRING, non_decreasing BOOLEAN"

TABLES = {
    "posts": f"{POST}, user_id BIGINT, batch_id BIGINT, received_at TIMESTAMP_NTZ",
    "load_batches": "batch_id BIGINT, batch_day DATE, written_at TIMESTAMP_NTZ",
    "shard_lines": "shard STRING, line_no BIGINT, line STRING",
    "archive_files": "archive_name STRING, content BINARY",
    "manifest_lines": "entry STRING",
    "history_docs": f"doc_id BIGINT, keyword STRING, loads ARRAY<ARRAY<{POINT}>>",
    "week_docs": f"doc_id BIGINT, day_key STRING, points ARRAY<{POINT}>",
    "day_writes": CACHE_WRITE,
    "search_requests": "request_id BIGINT, keyword STRING, horizon STRING, requested_at TIMESTAMP_NTZ",
}
