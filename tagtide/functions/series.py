"""Time series aggregation, serialisation and chart formatting.

A series is a time-ordered array of ``(hour_start, mentions)`` with one point per observed hour. It is always
built from hourly counts, so it holds at most 8,784 points per year regardless of mention volume.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tagtide.functions.evaluation import evaluate_once
from tagtide.functions.labels import hour_label, parse_hour_label
from tagtide.functions.strict_json import as_integer, parse_json
from tagtide.functions.text import strip

LabelFormatter = Callable[[Column], Column]


def collect_series() -> Column:
    """Aggregate a group's hourly counts into a series."""
    return F.sort_array(F.collect_list(F.struct("hour_start", "mentions")))


def series_to_labelled_points(
    series: Column | str, formatter: LabelFormatter = hour_label
) -> Column:
    """Convert a series to the ``(label, n)`` points used in reports and documents."""
    return F.transform(
        series,
        lambda point: F.struct(
            formatter(point.hour_start).alias("label"), point.mentions.alias("n")
        ),
    )


def series_to_map(
    series: Column | str, formatter: LabelFormatter = hour_label
) -> Column:
    """Convert a series to a map from label to count."""
    return F.map_from_entries(series_to_labelled_points(series, formatter))


def series_to_chart_axes(series: Column) -> list[Column]:
    """Return the comma-separated chart columns ``xval`` (quoted hour labels) and ``yval`` (counts)."""
    quote = F.lit("'")
    labels = F.transform(
        series["hour_start"], lambda hour: F.concat(quote, hour_label(hour), quote)
    )
    counts = series["mentions"].cast("array<string>")
    return [
        F.array_join(labels, ",").alias("xval"),
        F.array_join(counts, ",").alias("yval"),
    ]


def encode_pairs_payload(series: Column | str) -> Column:
    """The series as JSON pairs, like ``[["2024-3-31 6:00", 2], ["2024-3-31 10:00", 1]]``."""
    pairs = F.transform(
        series,
        lambda point: F.concat(
            F.lit('["'),
            hour_label(point.hour_start),
            F.lit('", '),
            point.mentions,
            F.lit("]"),
        ),
    )
    return F.concat(F.lit("["), F.array_join(pairs, ", "), F.lit("]"))


def encode_object_payload(
    series: Column | str, formatter: LabelFormatter = hour_label
) -> Column:
    """The series as a JSON object, like ``{"2024-3-31 6:00":2,"2024-3-31 10:00":1}``."""
    return F.to_json(series_to_map(series, formatter))


def detect_payload_format(payload: Column | str) -> Column:
    """Return ``pairs`` or ``object`` based on the first non-whitespace character, or null if neither matches."""
    first_char = F.substring(strip(payload), 1, 1)
    return F.when(first_char == "[", "pairs").when(first_char == "{", "object")


def decode_series_payload(payload: Column | str) -> Column:
    """Decode a payload in either format; return null if it is malformed, has another schema or has no valid points.

    A valid point has a parseable label and a positive integer count. For duplicate labels, the last valid one is kept.
    """
    fmt = detect_payload_format(payload)
    pairs = F.transform(
        parse_json(payload, "ARRAY<ARRAY<VARIANT>>", _are_pairs), _pair_to_entry
    )
    entries = F.map_entries(parse_json(payload, "MAP<STRING, VARIANT>"))
    points = F.transform(
        F.when(fmt == "pairs", pairs).when(fmt == "object", entries),
        _parse_indexed_point,
    )
    valid_points = F.filter(
        points, lambda point: F.isnotnull(point.hour_start) & (point.mentions > 0)
    )
    return evaluate_once(F.sort_array(valid_points), _deduplicate_points_by_hour)


def _are_pairs(items: Column) -> Column:
    return F.forall(items, lambda item: F.isnull(item) | (F.size(item) == 2))


def _pair_to_entry(pair: Column) -> Column:
    return F.struct(
        F.get(pair, 0).try_cast("string").alias("key"), F.get(pair, 1).alias("value")
    )


def _parse_indexed_point(entry: Column, position: Column) -> Column:
    return F.struct(
        parse_hour_label(entry["key"]).alias("hour_start"),
        position.alias("position"),
        as_integer(entry["value"]).alias("mentions"),
    )


def _deduplicate_points_by_hour(points: Column) -> Column:
    deduplicated = F.filter(
        points,
        lambda point, i: ~F.equal_null(
            point.hour_start, F.get(points, i + 1).hour_start
        ),
    )
    return F.when(
        F.size(points) > 0,
        F.transform(deduplicated, lambda point: point.dropFields("position")),
    )
