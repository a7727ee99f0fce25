"""Joins, filters and sampling with bounded load per node, implemented using only the DataFrame API."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagtide.workspace import materialize

_MAX_HOT_KEYS = 1_000
_ROWS_PER_PART = 250
_BLOOM_FILTER_WORDS = 1 << 20
_BLOOM_FILTER_FILES = 4


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    count_col: str,
    salt_source: Column,
    how: str = "inner",
) -> DataFrame:
    """Join ``df`` to ``lookup``, which has one row per ``key``, salting hot keys to mitigate skew.

    ``count_col`` in ``lookup`` holds the number of ``df`` rows with that key. Rows with hot keys are spread across
    tasks by the integer ``salt_source``, and their lookup row is replicated for each salt. ``lookup`` is read twice.
    """
    skewed_keys = lookup.filter(F.col(count_col) > _ROWS_PER_PART).select(
        F.xxhash64(key), count_col
    )
    hot_keys = dict(
        skewed_keys.orderBy(F.desc(count_col)).limit(_MAX_HOT_KEYS).collect()
    )
    if not hot_keys:
        return df.join(lookup, key, how)
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_salts = F.when(
        F.xxhash64(key).isin(*hot_keys),
        min(4 * n_partitions, max(hot_keys.values()) // _ROWS_PER_PART + 1),
    ).otherwise(1)
    replicated = lookup.withColumn("salt", F.explode(F.sequence(F.lit(0), n_salts - 1)))
    return (
        df.withColumn("salt", F.pmod(salt_source, n_salts).cast("int"))
        .join(replicated, [key, "salt"], how)
        .drop("salt")
    )


class Sieve:
    """A Bloom filter over the rows of ``keys``, stored as a broadcastable table of at most 2**20 words by default.

    There are no false negatives. The false positive rate is negligible up to a few million keys and rises beyond that.
    """

    def __init__(self, keys: DataFrame, words: int = _BLOOM_FILTER_WORDS):
        key_hash = F.xxhash64(*keys.columns)
        bits = (
            F.call_function(
                "shiftleft", F.lit(1).cast("long"), F.hash(key_hash, F.lit(probe))
            )
            for probe in range(3)
        )
        self._slot = F.pmod(key_hash, F.lit(words))
        self._mask = reduce(lambda left, right: left.bitwiseOR(right), bits)
        bitset = keys.groupBy(self._slot.alias("sieve_slot")).agg(
            F.bit_or(self._mask).alias("sieve_word")
        )
        self._words = materialize(bitset.coalesce(_BLOOM_FILTER_FILES), "sieve")

    def mark(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add a boolean column that is false only if the row's key is definitely absent, without shuffling ``df``."""
        joined = df.join(
            F.broadcast(self._words), self._slot == F.col("sieve_slot"), "left"
        )
        might_contain = (
            F.col("sieve_word").bitwiseAND(self._mask).eqNullSafe(self._mask)
        )
        return joined.withColumn(output_col, might_contain).drop(
            "sieve_slot", "sieve_word"
        )

    def filter(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key may be in the Bloom filter."""
        return self.mark(df, "sieve_passed").filter("sieve_passed").drop("sieve_passed")


def bounded_sample(df: DataFrame, limit: int, *id_cols: str) -> DataFrame:
    """Sample ``limit`` rows deterministically by hashing ``id_cols``, or return all rows if there are fewer."""
    bucket = F.pmod(F.xxhash64(F.lit("sample"), *id_cols), F.lit(max(df.count(), 1)))
    # Pre-filter the rows, or every task would send its own top ``limit`` rows to the single task that merges them.
    return df.filter(bucket < 2 * limit).orderBy(bucket, *id_cols).limit(limit)
