"""Spark column expressions for documents and their text."""

from __future__ import annotations

import string
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

_WORD = r"[^\x20\x09-\x0D]+"


def sanitize_text(column_name: str = "text") -> Column:
    """Return a text column with nulls replaced by empty strings and invalid UTF-8 replaced by U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(column_name).cast("string"), F.lit("")))


def document_id() -> Column:
    """Return the ``doc_id`` column cast to long."""
    return F.col("doc_id").cast("long").alias("doc_id")


def lowercase_ascii(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def has_word(text: Column) -> Column:
    """Return whether the text contains any character other than ASCII whitespace."""
    return text.rlike(_WORD)


def word_count(text: Column) -> Column:
    """Count words delimited by ASCII whitespace."""
    return F.regexp_count(text, F.lit(_WORD)).cast("long")


def to_row_struct(column_names: Iterable[str]) -> Column:
    """Nest the given columns in a ``row`` struct to avoid name collisions with an operator's intermediate columns."""
    return F.struct(
        *(F.col("`" + name.replace("`", "``") + "`") for name in column_names)
    ).alias("row")
