"""Near-duplicate candidate generation using a pigeonhole join on parity sketches.

Keys that occur in only one text are dropped during counting, which eliminates nearly all texts. The remaining keys
are ordered globally, rarest first, for prefix filtering: if two texts must share ``r`` keys, the first shared key is
followed by at least ``r - 1`` others in both, so each text can skip its ``r - 1`` most frequent keys (its boilerplate).
Texts that retain the same key form a candidate group (``neighbourhood``). Keys with the same ``pivot``, the minimum
hash of the texts that contain them, share a group. Candidate pairs are never materialized.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagtide.llm.arrays import to_list_array, find_run_starts
from tagtide.llm.parity import JaccardSimilarity
from tagtide.llm.workers import map_slices, cache_per_worker, with_computed_columns

MAX_HOT_KEYS = 200_000

_SLICE_HOT_KEY_THRESHOLD = 4
_KEYS_PER_BUCKET = 1_000_000
_MIN_BUCKETS = 256
_MAX_SEEN_TEXTS = 500_000

# For the shuffle, a key is encoded within its bucket as 32 bits: the band, then hash bits. Hot keys use a reserved
# band number, followed by their index in the hot key table.
_HASH_BITS = 27
_HASH_MASK = (1 << _HASH_BITS) - 1
_HOT_BAND = 31


def profile_texts(texts: DataFrame, similarity: JaccardSimilarity) -> DataFrame:
    """Replace ``text`` with ``n_shingles``, its size ``bands`` and ``crowded`` (a slice's hot keys, on its first row).

    The input ``address`` column is a 64-bit hash of the text, used to map join results back to it.
    """

    def profile_slice(texts: pa.Array, text_hashes: pa.Array) -> list:
        postings = _Postings(texts, text_hashes.to_numpy(), similarity)
        order = np.argsort(postings.keys)
        keys = postings.keys[order]
        starts = find_run_starts(keys)
        counts = np.diff(starts, append=len(keys))
        pivots = np.minimum.reduceat(postings.addresses[order], starts)
        is_shared = np.maximum.reduceat(postings.addresses[order], starts) > pivots
        columns = (
            keys[starts].view(np.int64),
            postings.bands[order[starts]],
            counts,
            pivots,
        )
        hot_keys = list(
            zip(
                *(
                    column[is_shared & (counts >= _SLICE_HOT_KEY_THRESHOLD)].tolist()
                    for column in columns
                )
            )
        )
        return [
            postings.sizes,
            postings.needs,
            [hot_keys if row == 0 else [] for row in range(len(texts))],
        ]

    schema = """
        n_shingles BIGINT, bands ARRAY<STRUCT<band: INT, n_keys: BIGINT, required: BIGINT>>,
        crowded ARRAY<STRUCT<key: BIGINT, band: BIGINT, holders: BIGINT, pivot: BIGINT>>
    """
    return with_computed_columns(
        texts, profile_slice, schema, F.col("text"), F.col("address")
    ).drop("text")


def find_candidate_groups(
    texts: DataFrame, profiles: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Return ``(neighbourhood, node, n_shingles)`` rows. Any two distinct matching texts share at least one group."""
    n_keys = profiles.select(F.inline("bands")).agg(F.sum("n_keys")).first()[0] or 0
    n_buckets = max(n_keys // _KEYS_PER_BUCKET, _MIN_BUCKETS)
    partitioner = cache_per_worker(
        texts.sparkSession, _KeyPartitioner, n_buckets, *_hot_keys(profiles)
    )

    def partition_keys(slices: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in _deduplicate_within_task(slices):
            yield partitioner().send(
                _Postings(batch["text"], batch["address"].to_numpy(), similarity)
            )

    def find_shared_keys(bucket_rows: pa.Table) -> pa.Table:
        return partitioner().shared(bucket_rows)

    bucketed_keys = map_slices(
        texts.select("address", "text"),
        partition_keys,
        "bucket BIGINT, codes ARRAY<INT>, addresses ARRAY<BIGINT>",
    )
    shared_keys = bucketed_keys.groupBy("bucket").applyInArrow(
        find_shared_keys, "address BIGINT, band INT, holders BIGINT, pivot BIGINT"
    )
    frequency_window = Window.partitionBy("address", "band").orderBy(
        F.desc("holders"), F.desc("pivot")
    )
    ranked_keys = (
        shared_keys.groupBy(*shared_keys.columns)
        .count()
        .withColumn("from_here", F.sum("count").over(frequency_window))
    )
    overlap_thresholds = profiles.select(
        "address", "node", "n_shingles", F.inline("bands")
    ).distinct()
    prefix_keys = ranked_keys.join(overlap_thresholds, ["address", "band"]).filter(
        "from_here >= required"
    )
    return prefix_keys.select(
        F.xxhash64("band", "pivot").alias("neighbourhood"), "node", "n_shingles"
    ).distinct()


class _Postings:
    """A batch's join ``keys`` with their bands and text hashes, plus each text's set size and overlap thresholds."""

    def __init__(
        self, texts: pa.Array, text_hashes: np.ndarray, similarity: JaccardSimilarity
    ):
        self.sizes, self.needs = [], []
        keys, bands, rows = [], [], []
        for row, shingles in enumerate(similarity.shingle_sets(texts)):
            self.sizes.append(len(shingles))
            self.needs.append([])
            for band, band_keys, min_overlap in similarity.join_keys(shingles):
                self.needs[row].append((band, len(band_keys), min_overlap))
                keys.append(band_keys)
                bands.append(band)
                rows.append(row)
        lengths = np.array([len(key_array) for key_array in keys], np.int64)
        self.keys = np.concatenate([np.zeros(0, np.uint64), *keys])
        self.bands = np.repeat(np.array(bands, np.int64), lengths)
        self.addresses = np.repeat(text_hashes[rows], lengths)


class _KeyPartitioner:
    """Partitions keys into buckets for counting. Hot keys are precounted and spread over all buckets to avoid skew."""

    def __init__(
        self,
        n_buckets: int,
        keys: np.ndarray,
        bands: np.ndarray,
        counts: np.ndarray,
        pivots: np.ndarray,
    ):
        self._n_buckets = n_buckets
        self._hot_keys = keys
        self._hot_facts = (bands, counts, pivots)

    def send(self, postings: _Postings) -> list:
        """Partition postings into one row per bucket, containing its encoded keys and their text hashes."""
        keys = postings.keys.view(np.int64)
        indices = np.searchsorted(self._hot_keys, keys)
        is_hot = indices < len(self._hot_keys)
        is_hot[is_hot] = self._hot_keys[indices[is_hot]] == keys[is_hot]
        buckets = (
            np.where(is_hot, postings.addresses, keys >> _HASH_BITS) % self._n_buckets
        )
        codes = np.where(
            is_hot,
            _HOT_BAND << _HASH_BITS | indices,
            postings.bands << _HASH_BITS | keys & _HASH_MASK,
        )
        order = np.argsort(
            buckets.astype(np.min_scalar_type(self._n_buckets)), kind="stable"
        )
        starts = find_run_starts(buckets[order])
        offsets = np.append(starts, len(order))
        lists = (
            to_list_array(offsets, column[order])
            for column in (codes.astype(np.int32), postings.addresses)
        )
        return [buckets[order[starts]], *lists]

    def shared(self, bucket_rows: pa.Table) -> pa.Table:
        """Return a row per posting of each key shared by multiple texts, with the key's band, frequency and pivot."""
        codes, text_hashes = (
            bucket_rows[name].combine_chunks().flatten().to_numpy()
            for name in ("codes", "addresses")
        )
        order = np.argsort(codes)
        codes = codes[order].view(np.uint32)
        text_hashes = text_hashes[order]
        starts = find_run_starts(codes)
        counts = np.diff(starts, append=len(codes))
        pivots = np.minimum.reduceat(text_hashes, starts)
        key_stats = (
            (codes[starts] >> _HASH_BITS).astype(np.int32),
            counts.copy(),
            pivots.copy(),
        )
        is_hot = key_stats[0] == _HOT_BAND
        for stat, precomputed in zip(key_stats, self._hot_facts):
            stat[is_hot] = precomputed[codes[starts[is_hot]] & _HASH_MASK]
        is_shared = is_hot | (np.maximum.reduceat(text_hashes, starts) > pivots)
        columns = text_hashes[np.repeat(is_shared, counts)], *(
            np.repeat(stat[is_shared], counts[is_shared]) for stat in key_stats
        )
        return pa.table(list(columns), ["address", "band", "holders", "pivot"])


def _hot_keys(profiles: DataFrame) -> list[np.ndarray]:
    """Collect the most frequent keys. The selection and counts affect only load balancing, not the matches found."""
    by_key = profiles.select(F.inline("crowded")).groupBy("key")
    totals = by_key.agg(
        F.min("band"), F.sum("holders").alias("holders"), F.min("pivot")
    )
    table = (
        totals.orderBy(F.desc("holders"), "key")
        .limit(MAX_HOT_KEYS)
        .toArrow()
        .sort_by("key")
    )
    return [column.to_numpy() for column in table.columns]


def _deduplicate_within_task(
    slices: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Skip texts this task has recently emitted, so a heavily duplicated text is processed about once per task."""
    seen = set()
    for batch in slices:
        new_rows = {
            text_hash: row
            for row, text_hash in enumerate(batch["address"].tolist())
            if text_hash not in seen
        }
        if len(seen) > _MAX_SEEN_TEXTS:
            seen.clear()
        seen.update(new_rows)
        if new_rows:
            yield batch.take(list(new_rows.values()))
