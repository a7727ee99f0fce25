"""Data quality audits for the feed: dropped lines, schema drift, duplicates, late arrivals and deletes."""

from __future__ import annotations

import json
import re
from collections import Counter
from collections.abc import Iterator
from datetime import datetime, timedelta
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagtide.functions.evaluation import with_pushdown_barrier
from tagtide.functions.strict_json import mask_json_values
from tagtide.functions.times import (
    day_of,
    floor_hour,
    timestamp_ntz_literal,
    seconds_between,
    utc_offset,
    wall_clock,
)
from tagtide.operators.ordering import exact_quantiles
from tagtide.operators.posts import LANGUAGE, POST_KEY_COLUMNS, mentions, project_posts
from tagtide.sources.shards import POST_FIELDS, parse_lines
from tagtide.spans import Span
from tagtide.workspace import materialize

_DELAY_QUANTILES = {"median_delay_s": Fraction(1, 2), "p99_delay_s": Fraction(99, 100)}
_WHITE_SPACE = re.compile(r"[ \t\r\n]*")
_JSON_TYPES = {
    dict: "object",
    list: "array",
    str: "string",
    float: "number",
    bool: "boolean",
    type(None): "null",
}


def count_line_outcomes(lines: DataFrame, language: str = LANGUAGE) -> DataFrame:
    """Count, per ``shard``, the lines that a load keeps and the lines it drops for each reason.

    For duplicate posts, the copy in the first shard is kept. Duplicates are pre-aggregated per shard to avoid
    skew, so even a heavily duplicated post contributes only one row per shard.
    """
    outcome = (
        F.when(F.expr("kind != 'post'"), F.col("kind"))
        .when(~F.equal_null("lang", F.lit(language)), "other_language")
        .when(F.expr("coalesce(array_size(hashtags), 0) = 0"), "no_hashtags")
        .when(F.isnull(wall_clock("created_at")), "bad_time")
    )
    classified = with_pushdown_barrier(
        project_posts(parse_lines(lines), ["shard", "kind"]), "outcome", outcome
    )
    post_key = F.when(F.isnull("outcome"), F.struct(*POST_KEY_COLUMNS)).alias("post")
    counts = materialize(
        classified.groupBy("shard", "outcome", post_key).agg(
            F.count("*").alias("n_lines")
        ),
        "tallies",
    )
    # Count every valid line as a duplicate, then reclassify one line per post as "kept".
    adjustments = (
        counts.filter("outcome IS NULL")
        .groupBy("post")
        .agg(F.min("shard").alias("shard"))
        .selectExpr(
            "shard", "stack(2, 'kept', 1L, 'duplicate', -1L) AS (outcome, n_lines)"
        )
    )
    adjusted = counts.selectExpr(
        "shard", "coalesce(outcome, 'duplicate') AS outcome", "n_lines"
    ).unionByName(adjustments)
    return (
        adjusted.groupBy("shard", "outcome")
        .agg(F.sum("n_lines").alias("n_lines"))
        .filter("n_lines > 0")
    )


def profile_json_schema(lines: DataFrame) -> DataFrame:
    """Count ``n_values`` and ``n_lines`` per field ``path`` and ``json_type`` across lines that are JSON objects.

    Spark masks the values in each line and counts the resulting shapes. Nesting depth is unknown, so each distinct
    shape is then traversed once in Python.
    """
    shapes = lines.groupBy(mask_json_values(F.col("line")).alias("shape")).count()
    partial = shapes.mapInArrow(
        _count_fields, "path STRING, json_type STRING, n_values BIGINT, n_lines BIGINT"
    )
    return partial.groupBy("path", "json_type").agg(
        *(F.sum(name).alias(name) for name in ("n_values", "n_lines"))
    )


def find_redelivered_posts(posts: DataFrame) -> DataFrame:
    """Return each id delivered more than once, with its number of ``deliveries``, ``versions`` and ``batches``."""
    deliveries = project_posts(posts, ["batch_id", "received_at"]).filter(
        "id IS NOT NULL"
    )
    duplicate_ids = materialize(
        deliveries.groupBy("id").count().filter("count > 1").select("id"),
        "repeated-ids",
    )
    # Pre-aggregate each post to one row per version and one per batch, so heavy duplication does not cause skew.
    delivery_counts = (
        deliveries.join(duplicate_ids, "id", "left_semi")
        .groupingSets(
            [POST_KEY_COLUMNS, ["id", "batch_id"]], *POST_KEY_COLUMNS, "batch_id"
        )
        .agg(
            (F.grouping("batch_id") == 1).alias("is_version"),
            F.count("*").alias("copies"),
            F.min("received_at").alias("earliest"),
            F.max("received_at").alias("latest"),
        )
    )
    return delivery_counts.groupBy("id").agg(
        F.expr("sum(copies) FILTER (WHERE is_version) AS deliveries"),
        F.expr("count_if(is_version) AS versions"),
        F.expr("count_if(NOT is_version) AS batches"),
        F.expr("min(earliest) AS first_received"),
        F.expr("max(latest) AS last_received"),
    )


def compute_batch_lateness(posts: DataFrame, batches: DataFrame) -> DataFrame:
    """Per batch, count late rows and rows received before their post time, with the exact median and p99 delay."""
    timestamped = with_pushdown_barrier(
        posts, "posted_utc", wall_clock("created_at") - utc_offset("created_at")
    )
    delay = seconds_between(F.col("posted_utc"), F.col("received_at")).alias("value")
    histogram = materialize(
        timestamped.groupBy(
            "batch_id", day_of("posted_utc").alias("posted_on"), delay
        ).agg(F.count("*").alias("weight")),
        "delays",
    )
    per_day = histogram.groupBy(
        "batch_id", "posted_on", F.expr("value < 0 AS early")
    ).agg(F.expr("sum(weight) AS n"))
    conditions = {
        "n_rows": "true",
        "timed_rows": "posted_on IS NOT NULL",
        "late_rows": "posted_on < batch_day",
        "early_rows": "early",
    }
    return (
        batches.join(per_day, "batch_id", "left")
        .groupBy("batch_id", "batch_day")
        .agg(
            *(
                F.expr(f"coalesce(sum(n) FILTER (WHERE {condition}), 0) AS {name}")
                for name, condition in conditions.items()
            )
        )
        .join(
            exact_quantiles(histogram, "batch_id", _DELAY_QUANTILES), "batch_id", "left"
        )
    )


def detect_outages(
    posts: DataFrame, as_of: datetime, days: int, threshold: float = 0.2
) -> DataFrame:
    """Find runs of hours with abnormally low feed volume in the ``days`` before the hour-aligned ``as_of``.

    An hour is flagged if its row count is below ``threshold`` times the baseline (``usual``): the median of the
    non-empty hours at that time of day. After the first aggregation there is only one row per hour of the period.
    """
    period = Span(as_of - timedelta(days=days), as_of)
    arrival_counts = (
        posts.filter(period.contains("received_at"))
        .groupBy(floor_hour("received_at").alias("hour_start"))
        .count()
    )
    hour_start = F.timestamp_add(
        "HOUR", "id", timestamp_ntz_literal(period.start)
    ).alias("hour_start")
    hour_spine = posts.sparkSession.range(24 * days, numPartitions=1).select(
        "id", hour_start
    )
    baseline = F.median(F.when(F.col("count") > 0, F.col("count"))).over(
        Window.partitionBy(F.hour("hour_start"))
    )
    hourly = (
        hour_spine.join(arrival_counts, "hour_start", "left")
        .fillna({"count": 0})
        .withColumn("usual", baseline)
    )
    # Gaps and islands: the hour index minus the row number is constant across consecutive hours.
    outage_id = F.col("id") - F.row_number().over(Window.orderBy("id"))
    outages = (
        hourly.filter(F.col("count") < threshold * F.col("usual"))
        .withColumn("run", outage_id)
        .groupBy("run")
    )
    return outages.agg(
        F.min("hour_start").alias("first_hour"),
        F.max("hour_start").alias("last_hour"),
        F.count("*").alias("n_hours"),
        F.sum("count").alias("deliveries"),
        F.sum("usual").alias("usual"),
    ).drop("run")


def count_mentions_after_deletes(
    lines: DataFrame, language: str = LANGUAGE
) -> DataFrame:
    """Split hourly counts into remaining ``mentions`` and those ``withdrawn`` by any delete notice in the input."""
    is_relevant = F.isnotnull("deleted_id") | (
        (F.col("lang") == language) & F.expr("size(entities.hashtags) > 0")
    )
    parsed = materialize(
        parse_lines(lines.select("line"))
        .filter(is_relevant)
        .select(*POST_FIELDS, "deleted_id"),
        "parsed",
    )
    deleted_ids = materialize(
        parsed.select("deleted_id").dropna().distinct(), "notices"
    )
    all_mentions = mentions(parsed, language).select("id", "keyword", "hour_start")
    # Posts with a null id cannot be deleted. They bypass the join to avoid skew on the null join key.
    joined = all_mentions.filter("id IS NOT NULL").join(
        deleted_ids, F.col("id") == F.col("deleted_id"), "left"
    )
    return (
        joined.unionByName(all_mentions.filter("id IS NULL"), allowMissingColumns=True)
        .groupBy("keyword", "hour_start")
        .agg(
            F.expr("count_if(deleted_id IS NULL) AS mentions"),
            F.count("deleted_id").alias("withdrawn"),
        )
    )


def _count_fields(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    decoder = json.JSONDecoder(parse_int=float, parse_constant=_reject_json_constant)
    for batch in batches:
        value_counts, line_counts = Counter(), Counter()
        for shape, n_lines in zip(*batch.to_pydict().values()):
            try:
                fields = Counter(_extract_field_types(_decode(shape, decoder)))
            except ValueError:
                continue
            value_counts.update(
                {field: n_lines * occurrences for field, occurrences in fields.items()}
            )
            line_counts.update(dict.fromkeys(fields, n_lines))
        if value_counts:
            yield pa.record_batch(
                {
                    "path": [
                        path.encode(errors="replace").decode()
                        for path, _ in value_counts
                    ],
                    "json_type": [
                        _JSON_TYPES[value_type] for _, value_type in value_counts
                    ],
                    "n_values": list(value_counts.values()),
                    "n_lines": [line_counts[field] for field in value_counts],
                }
            )


def _decode(line: str, decoder: json.JSONDecoder) -> object:
    try:
        return decoder.decode(line)
    except RecursionError:
        return _decode_with_stack(line, decoder)


def _decode_with_stack(line: str, decoder: json.JSONDecoder) -> object:
    """Decode arbitrarily nested JSON without recursion, using ``decoder`` only for keys and scalar values."""
    pos, root = 0, []

    def accept(token: str) -> bool:
        nonlocal pos
        pos = _WHITE_SPACE.match(line, pos).end()
        if found := line.startswith(token, pos):
            pos += len(token)
        return found

    def parse_value() -> object:
        nonlocal pos
        if accept("{") or accept("["):
            return {} if line[pos - 1] == "{" else []
        scalar, pos = decoder.raw_decode(line, pos)
        return scalar

    stack = [root]
    while stack[-1] is not root or not root:
        parent = stack[-1]
        if parent is not root and accept("}" if isinstance(parent, dict) else "]"):
            stack.pop()
            continue
        if parent and not accept(","):
            raise ValueError("a comma is missing")
        child = parse_value()
        if isinstance(parent, list):
            parent.append(child)
        elif isinstance(child, str) and accept(":"):
            parent[child] = child = parse_value()
        else:
            raise ValueError("a key is missing")
        if isinstance(child, dict | list):
            stack.append(child)
    if not _WHITE_SPACE.fullmatch(line, pos):
        raise ValueError("the line goes on after its value")
    return root[0]


def _extract_field_types(root: object) -> list[tuple[str, type]]:
    field_types = []
    pending = list(root.items()) if isinstance(root, dict) else []
    while pending:
        path, value = pending.pop()
        field_types.append((path, type(value)))
        if isinstance(value, dict):
            pending.extend((f"{path}.{key}", child) for key, child in value.items())
        elif isinstance(value, list):
            pending.extend((f"{path}[]", child) for child in value)
    return field_types


def _reject_json_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON")
