"""Helpers for building small test corpora. All texts are synthetic, including deliberate edge cases."""

from __future__ import annotations

import os
import random
import re
import string
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_df

DOCUMENT_SCHEMA = "doc_id BIGINT, text STRING, source STRING"
# Column names that the operators use internally, plus names that need escaping.
CONFLICTING_COLUMNS = (
    "row computed document size lot node address shard salt count rank target copies suspect length prefix serial "
    "pool toxic grade n_lines n_tokens kept priority sieve_word original a.b `"
).split()

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def random_text(seed: object, n_words: int, vocab_size: int = 5_000) -> str:
    """Generate a text of ``n_words`` random words, deterministic for a given seed."""
    rng = random.Random(str(seed))
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(n_words))


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "ONE",
    "Émile ÉMILE İstanbul ǅ ß",
    "no\u00a0break\u2003space \u3000 wide \x85 next \x1c",
    "雨が降る 🌧️ \U0001f9ea\0nul",
    "it's  two   spaces\n\n  and 'll\tend ",
    "<|endoftext|> in a text",
    "x" * 30_000,
    random_text("long", 60_000),
]


def documents(spark: SparkSession, records: Iterable[tuple]) -> DataFrame:
    """Create a three-partition documents DataFrame from ``(doc_id, text)`` or ``(doc_id, text, source)`` tuples."""
    return make_df(spark, records, DOCUMENT_SCHEMA).repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names need escaping or could collide with an operator's internal columns."""
    return df.select(
        "*",
        *(
            F.lit("extra").alias(name)
            for name in CONFLICTING_COLUMNS
            if name not in df.columns
        ),
    )


def fold(text: str | None) -> str:
    """Lowercase ASCII letters only, treating ``None`` as an empty string."""
    return (text or "").translate(_LOWER)


def words(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def tokenizer_file(filename: str) -> str:
    """Return the path of a public tokenizer file in ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)
