"""Readers for shards: plain or bz2-compressed JSON Lines files with one post or notice per line."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from tagtide import schemas
from tagtide.functions.evaluation import evaluate_once, with_pushdown_barrier
from tagtide.functions.strict_json import (
    as_integer,
    is_text_or_null,
    may_exceed_max_depth,
    parse_json,
    limit_json_depth,
)
from tagtide.functions.text import path_to_flat_name, strip
from tagtide.sources.compressed import (
    BLOCK_SCHEMA,
    SHARD_SUFFIX,
    explode_blocks,
    read_shard_blocks,
)
from tagtide.sources.dataset import BYTES_PER_TRIGGER
from tagtide.sources.files import TaskFolder
from tagtide.storage.folder import Folder
from tagtide.tasks import flat_map_rows

POST_FIELDS = ["id", "created_at", "lang", "entities"]

_LINE_SCHEMA = f"STRUCT<{schemas.POST}, delete VARIANT>"
_TEXT_FIELDS = "created_at VARIANT, lang VARIANT, entities STRUCT<hashtags: ARRAY<STRUCT<text: VARIANT>>>"
_NON_STRING_JSON_PATTERN = r"\n(?:[-\d\[{]|true\b|false\b)"
_NON_EMPTY_HASHTAGS_PATTERN = r'"hashtags"\s*+:\s*+\[\s*+[^\]]'

_SHARD_GLOB = f"*{SHARD_SUFFIX}"
_BINARY_FILE_SCHEMA = (
    "path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY"
)


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse the ``line`` column against the post schema, evaluated once and entirely in the JVM.

    Adds the post fields; ``deleted_id``, the post ID referenced by a delete notice; and ``kind``, which is
    ``post``, ``no_post`` (a notice or another object without post fields), ``blank`` or ``malformed``.
    All parsed fields are null for a malformed line, even if some of them were readable.
    """
    line = F.col("line")
    fallback_parse = F.when(
        may_exceed_max_depth(line), evaluate_once(limit_json_depth(line), _parse)
    )
    parsed_df = with_pushdown_barrier(
        lines, "parsed", F.coalesce(_parse(line), fallback_parse)
    )
    has_post = F.expr(
        "parsed.id IS NOT NULL OR parsed.created_at IS NOT NULL "
        "OR parsed.lang IS NOT NULL OR parsed.entities.hashtags IS NOT NULL"
    )
    kind = (
        F.when(has_post, "post")
        .when(F.isnotnull("parsed"), "no_post")
        .when(strip("line") == "", "blank")
        .otherwise("malformed")
    )
    deleted_id = as_integer(
        F.try_variant_get("parsed.delete", "$.id", "variant")
    ).alias("deleted_id")
    return parsed_df.select(
        *lines.columns, "parsed.*", deleted_id, kind.alias("kind")
    ).drop("delete")


def parse_posts(lines: DataFrame, language: str | None = None) -> DataFrame:
    """Parse posts from raw lines, optionally filtered by language. Notices, blank and malformed lines are skipped."""
    if language is None:
        return (
            parse_lines(lines.select("line"))
            .filter("kind = 'post'")
            .select(*POST_FIELDS)
        )
    return parse_posts(lines.filter(_may_contain_string(language))).filter(
        F.col("lang") == language
    )


def read_posts(
    spark: SparkSession, folder: str, language: str | None = None
) -> DataFrame:
    """Recursively read posts from the shards under ``folder``."""
    return parse_posts(_read_file_lines(lambda: spark.read, folder), language)


def read_raw_json(spark: SparkSession, folder: str) -> DataFrame:
    """Read all fields of every JSON object under ``folder``, unvalidated. Schema inference costs an extra pass."""
    return spark.read.json(
        folder, lineSep="\n", recursiveFileLookup=True, mode="DROPMALFORMED"
    )


def stream_posts(
    spark: SparkSession,
    folder: str,
    per_trigger: int = BYTES_PER_TRIGGER,
    language: str | None = None,
    tagged: bool = False,
) -> DataFrame:
    """Stream posts from shards arriving under ``folder``, about ``per_trigger`` bytes per micro-batch.

    Filtering by ``language``, or to posts with hashtags (``tagged``), avoids parsing most non-matching lines.
    """
    lines = _read_file_lines(
        lambda: spark.readStream.option("maxBytesPerTrigger", per_trigger), folder
    )
    if not tagged:
        return parse_posts(lines, language)
    return parse_posts(lines.filter(_may_contain_hashtags()), language).filter(
        "size(entities.hashtags) > 0"
    )


def find_shards(
    spark: SparkSession, root: str, pattern: str = _SHARD_GLOB
) -> DataFrame:
    """Recursively list non-empty shards as ``path`` (relative to ``root``) and ``size_bytes`` without opening them."""
    files_df = spark.read.load(
        root, "binaryFile", recursiveFileLookup=True, pathGlobFilter=pattern
    )
    return files_df.select(
        _relative_path("_metadata.file_path", Folder(spark, root)),
        F.col("length").alias("size_bytes"),
    )


def read_shard_lines(
    spark: SparkSession, root: str, pattern: str = _SHARD_GLOB
) -> DataFrame:
    """Read each ``line`` of the matching shards under ``root``, with the flattened file path as ``shard``."""
    shard_name = path_to_flat_name(_relative_path("file_path", Folder(spark, root)))
    return _read_file_lines(lambda: spark.read, root, pattern).select(
        shard_name.alias("shard"), "line"
    )


def _read_file_lines(
    reader_factory: Callable[[], DataFrameReader | DataStreamReader],
    folder: str,
    pattern: str = "*",
) -> DataFrame:
    """Read ``file_path`` and ``line`` from the files under ``folder`` whose name matches ``pattern``.

    Spark's text source fails on a corrupt bz2 file, and ``ignoreCorruptFiles`` would also hide storage errors.
    Spark therefore only lists the compressed shards, and tasks stream them through the decompressor, which
    skips only the corrupt ones, regardless of size.
    """

    def decompress_shard(path: str, file_path: str) -> Iterator[tuple]:
        parent, _, name = path.rpartition("/")
        with TaskFolder(parent).open(name) as shard:
            yield from ((file_path, *block) for block in read_shard_blocks(shard))

    is_compressed = f"endswith(_metadata.file_name, '{SHARD_SUFFIX}')"
    read_options = {"recursiveFileLookup": True, "pathGlobFilter": pattern}
    compressed_df = (
        reader_factory()
        .load(folder, "binaryFile", _BINARY_FILE_SCHEMA, **read_options)
        .filter(is_compressed)
    )
    text_df = (
        reader_factory()
        .text(folder, lineSep="\n", **read_options)
        .filter(f"NOT {is_compressed}")
    )
    blocks_df = flat_map_rows(
        compressed_df.select("path", "_metadata.file_path"),
        decompress_shard,
        f"file_path STRING, {BLOCK_SCHEMA}",
    )
    decompressed_df = explode_blocks(blocks_df).drop("line_no")
    strip_cr_expr = r"IF(endswith(value, '\r'), left(value, length(value) - 1), value)"
    return decompressed_df.union(
        text_df.selectExpr("_metadata.file_path", strip_cr_expr)
    )


def _relative_path(uri_column: str, root: Folder) -> Column:
    root_path = root.uri.partition(":")[2].lstrip("/")
    path_expr = f"regexp_replace(url_decode(replace({uri_column}, '+', '%2B')), '^[^:]*:/*', '')"
    return F.expr(f"substr({path_expr}, {len(root_path) + 2}) AS path")


def _may_contain_string(text: str) -> Column:
    """Build a cheap prefilter that avoids parsing lines in which no JSON string can equal ``text``.

    JSON encodes letters and hyphens either literally or as Unicode escapes, so escape prefixes also match.
    """
    if not re.fullmatch("[A-Za-z-]+", text):
        return F.lit(True)
    substrings = [f'"{text}"', *sorted({f"\\u00{ord(char) // 16}" for char in text})]
    return reduce(or_, (F.col("line").contains(substring) for substring in substrings))


def _may_contain_hashtags() -> Column:
    """Build a cheap prefilter that avoids parsing lines without a non-empty hashtags array.

    Lines with a Unicode-escaped lowercase letter also pass, since the escape may be part of the ``hashtags`` key.
    """
    line = F.col("line")
    return (
        line.rlike(_NON_EMPTY_HASHTAGS_PATTERN)
        | line.contains("\\u006")
        | line.contains("\\u007")
    )


def _parse(line: Column) -> Column:
    return parse_json(
        line, _LINE_SCHEMA, lambda post: _text_fields_are_strings(line, post)
    )


def _text_fields_are_strings(line: Column, post: Column) -> Column:
    """Check that the line's non-null text fields are JSON strings.

    Spark coerces any other value in a string field to its JSON text. Only lines with a value that looks
    coerced are therefore parsed a second time, with the fields typed as VARIANT.
    """
    joined_text = F.concat_ws(
        "\n",
        F.lit(""),
        post["created_at"],
        post["lang"],
        post["entities"]["hashtags"]["text"],
    )

    def are_all_strings(fields: Column) -> Column:
        hashtags_valid = F.coalesce(
            F.forall(fields["entities"]["hashtags"]["text"], is_text_or_null),
            F.lit(True),
        )
        return (
            is_text_or_null(fields["created_at"])
            & is_text_or_null(fields["lang"])
            & hashtags_valid
        )

    return ~joined_text.rlike(_NON_STRING_JSON_PATTERN) | evaluate_once(
        F.from_json(line, _TEXT_FIELDS), are_all_strings
    )
