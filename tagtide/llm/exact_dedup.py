"""Exact deduplication by progressive filtering: match on length, then prefix hash, then full hash.

Texts are duplicates if they are identical after ASCII lowercasing; null is treated as empty. The duplicate keys from
each stage prefilter the next, so only candidate duplicates are normalised and hashed in full. A false positive from
a prefilter simply ends up in a singleton group. Only DataFrame functions are used.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagtide.llm.bounded import Sieve, salted_join
from tagtide.llm.texts import document_id, lowercase_ascii, to_row_struct, sanitize_text
from tagtide.workspace import materialize, temporary_table

PREFIX_CHARS = 128

_DEDUP_RESULT_COLUMNS = ("keep_id", "group_size", "kept")


def normalised_sha256(text: Column) -> Column:
    """Return the hex SHA-256 digest of the ASCII-lowercased text."""
    return F.sha2(lowercase_ascii(text), 256)


def find_exact_duplicates(
    docs: DataFrame, carry: Sequence[str] = (), prefix_chars: int = PREFIX_CHARS
) -> DataFrame:
    """Return ``doc_id``, the ``carry`` columns, ``keep_id``, ``group_size`` and ``kept`` for each row.

    Exactly one row per duplicate group is kept: the one with the largest id, with nulls ordered first. Identical rows
    all count towards ``group_size``, but at most one of them is kept. No text is shuffled.
    """
    passthrough_cols = dict.fromkeys(
        name for name in ("doc_id", *carry) if name not in _DEDUP_RESULT_COLUMNS
    )
    hashed = _with_full_hash(docs, to_row_struct(passthrough_cols), prefix_chars)
    # Materialize the generated row ids so they stay stable if executors are lost later.
    rows = materialize(
        hashed.withColumn("serial", F.monotonically_increasing_id()), "hashes"
    )
    unique_rows = rows.filter("full_hash IS NULL")
    candidates = rows.filter("full_hash IS NOT NULL")
    representative = F.max(F.struct("doc_id", "serial")).alias("winner")
    groups = materialize(
        candidates.groupBy("full_hash").agg(
            representative, F.count("*").alias("group_size")
        ),
        "groups",
    )
    joined = salted_join(
        candidates, groups, "full_hash", "group_size", F.xxhash64("serial")
    )
    flagged = joined.selectExpr(
        "row.*",
        "winner.doc_id AS keep_id",
        "group_size",
        "serial = winner.serial AS kept",
    )
    return flagged.union(unique_rows.selectExpr("row.*", "doc_id", "1L", "true"))


def drop_exact_duplicates(
    docs: DataFrame, prefix_chars: int = PREFIX_CHARS
) -> DataFrame:
    """Return the rows that ``find_exact_duplicates`` keeps, unchanged. Only candidate duplicates are shuffled."""
    rows = _with_full_hash(docs, to_row_struct(docs.columns), prefix_chars)
    deduplicated = (
        rows.filter("suspect")
        .groupBy("full_hash")
        .agg(F.max_by("row", F.struct("doc_id")).alias("row"))
    )
    return (
        rows.filter("NOT suspect").select("row.*").union(deduplicated.select("row.*"))
    )


def _with_full_hash(
    docs: DataFrame, row_struct: Column, prefix_chars: int
) -> DataFrame:
    """Return ``row``, ``doc_id``, a candidate duplicate flag (``suspect``) and ``full_hash`` (null unless flagged)."""
    signature_cols = {
        "length": F.octet_length("text"),
        "prefix": F.xxhash64(lowercase_ascii(F.left("text", F.lit(prefix_chars)))),
    }
    rows = docs.select(
        row_struct, document_id(), sanitize_text().alias("text")
    ).withColumns(signature_cols)
    with temporary_table(rows.select(*signature_cols), "outlines") as signatures:
        length_matches = _build_duplicate_key_filter(signatures, "length").filter(
            signatures
        )
        prefix_filter = _build_duplicate_key_filter(length_matches, "length", "prefix")
    full_hash = F.when(F.col("suspect"), F.unhex(normalised_sha256(F.col("text"))))
    return prefix_filter.mark(rows, "suspect").select(
        "row", "doc_id", "suspect", full_hash.alias("full_hash")
    )


def _build_duplicate_key_filter(df: DataFrame, *key_cols: str) -> Sieve:
    return Sieve(df.groupBy(*key_cols).count().filter("count > 1").select(*key_cols))
