"""Cross-document line deduplication using a sharded minimal perfect hash index.

Texts are split on ``\\n``; a null or empty text counts as one empty line. A line's key is the line with ASCII
whitespace trimmed and ASCII letters lowercased. Keys are identified by a 128-bit hash, so there is no join on lines.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from tagtide.llm.arrays import (
    to_utf8_bytes,
    to_list_array,
    lengths_to_offsets,
    offsets_to_parent_indices,
)
from tagtide.llm.bounded import salted_join
from tagtide.llm.perfect_hash import PerfectHash
from tagtide.llm.texts import document_id, sanitize_text
from tagtide.llm.workers import map_slices, cache_per_worker, with_computed_columns
from tagtide.workspace import materialize

KEYS_PER_SHARD = 500_000
MAX_BROADCAST_BYTES = 64 << 20

# Each shard array is stored as one binary column. The last three have one entry per slot.
_INDEX_ARRAY_DTYPES = {
    "level_words": "<i8",
    "bits": "<u8",
    "fingerprints": "<u8",
    "counts": "<u4",
    "owners": "<i8",
}
_PROBES_PER_TASK = 2_000_000
_RESULT_SCHEMA = "text STRING, n_lines BIGINT, n_dropped BIGINT"


@dataclass(frozen=True)
class LineIndex:
    """Sharded index of each line key's 64-bit fingerprint, document frequency and owner (smallest document id)."""

    shards: DataFrame
    n_shards: int
    n_bytes: int
    min_chars: int


def build_line_index(
    docs: DataFrame,
    min_chars: int = 10,
    min_documents: int = 2,
    keys_per_shard: int = KEYS_PER_SHARD,
) -> LineIndex:
    """Index the distinct keys that have at least ``min_chars`` code points and occur in at least ``min_documents`` rows.

    Less frequent keys need no slot, because a fingerprint mismatch identifies them. Every row counts as a document,
    but a row with a null id cannot own a line; keys that occur only in such rows are excluded.
    """
    line_hashes = _extract_line_hashes(
        docs.select(document_id(), sanitize_text().alias("text")), min_chars
    )
    key_stats = line_hashes.groupBy("high", "low").agg(
        F.count("*").alias("documents"), F.min("doc_id").alias("owner")
    )
    keys = materialize(
        key_stats.filter(
            (F.col("documents") >= min_documents) & F.col("owner").isNotNull()
        ),
        "lines",
    )
    n_shards = keys.count() // keys_per_shard + 1
    schema = "shard BIGINT, " + ", ".join(
        f"{name} BINARY" for name in _INDEX_ARRAY_DTYPES
    )
    serialized_shards = (
        keys.withColumn("shard", _shard_id(n_shards))
        .groupBy("shard")
        .applyInArrow(_build_shard, schema)
    )
    shards = materialize(
        serialized_shards.withColumn(
            "n_bytes", sum(map(F.octet_length, _INDEX_ARRAY_DTYPES))
        ),
        "line-index",
    )
    return LineIndex(
        shards, n_shards, shards.agg(F.sum("n_bytes")).first()[0] or 0, min_chars
    )


def drop_repeated_lines(
    docs: DataFrame,
    index: LineIndex,
    min_documents: int = 2,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
    with_counts: bool = True,
) -> DataFrame:
    """Remove lines whose key occurs in at least ``min_documents`` documents, except from the key's owner.

    ``text`` is replaced by the remaining lines and is never null; ``with_counts`` adds ``n_lines`` (before removal)
    and ``n_dropped``. All rows with the owner's id keep the line. An index of up to ``max_broadcast_bytes`` is
    broadcast. Otherwise the hashes are shuffled to the shards and one aggregated result is joined back to each
    document. Both strategies produce the same output.
    """
    document = F.struct("*").withField("text", F.lit("")).alias("document")
    rows = docs.select(document, document_id(), sanitize_text().alias("text"))
    probe = (
        _probe_with_broadcast
        if index.n_bytes <= max_broadcast_bytes
        else _probe_with_shuffle
    )
    document = F.col("document")
    for name in ("text", "n_lines", "n_dropped") if with_counts else ("text",):
        document = document.withField(name, F.col(name))
    return (
        probe(rows, index, min_documents)
        .select(document.alias("document"))
        .select("document.*")
    )


class _LineBatch:
    """A batch of texts split into lines.

    For each line whose key has at least ``min_chars`` code points, ``places`` holds its index in the flattened
    lines, ``rows`` its parent row index and ``hashes`` its key hash.
    """

    def __init__(self, texts: pa.Array, min_chars: int):
        lines = pc.split_pattern(texts, "\n")
        self._lines = lines.flatten()
        self._offsets = lines.offsets.to_numpy()
        keys = pc.ascii_lower(pc.ascii_trim_whitespace(self._lines))
        self.places = np.flatnonzero(pc.utf8_length(keys).to_numpy() >= min_chars)
        self.rows = offsets_to_parent_indices(self._offsets)[self.places]
        digests = b"".join(map(xxh3_128_digest, to_utf8_bytes(keys.take(self.places))))
        self.hashes = np.frombuffer(digests, "<u8").reshape(-1, 2)

    def without(self, drop_mask: np.ndarray) -> list:
        """Return the result columns after removing the hashed lines selected by ``drop_mask``."""
        keep_mask = np.ones(len(self._lines), bool)
        keep_mask[self.places[drop_mask]] = False
        offsets = lengths_to_offsets(keep_mask)[self._offsets]
        n_lines = np.diff(self._offsets)
        texts = pc.binary_join(
            to_list_array(offsets, self._lines.filter(keep_mask)),
            pa.scalar("\n", self._lines.type),
        )
        return [texts, n_lines, n_lines - np.diff(offsets)]


class _IndexShard:
    def __init__(self, serialized: dict):
        arrays = (
            np.frombuffer(serialized[name], dtype)
            for name, dtype in _INDEX_ARRAY_DTYPES.items()
        )
        level_words, bits, self._fingerprints, self._counts, self._owners = arrays
        self._function = PerfectHash(level_words, bits)

    def drops(
        self, hashes: np.ndarray, doc_ids: pa.Array, min_documents: int
    ) -> np.ndarray:
        """Return a boolean mask of the lines to drop from their documents."""
        slots = self._function.slots(hashes)
        is_duplicate = (
            (slots >= 0)
            & (self._fingerprints[slots] == hashes[:, 1])
            & (self._counts[slots] >= min_documents)
        )
        is_non_owner = pc.not_equal(doc_ids, pa.array(self._owners[slots])).fill_null(
            True
        )
        return is_duplicate & is_non_owner.to_numpy(zero_copy_only=False)


def _build_shard(keys: pa.Table) -> pa.Table:
    hashes = _hashes_to_numpy(keys)
    perfect_hash = PerfectHash.build(hashes)
    order = np.argsort(perfect_hash.slots(hashes))
    counts = np.minimum(
        keys["documents"].to_numpy(), np.iinfo(_INDEX_ARRAY_DTYPES["counts"]).max
    )
    arrays = (
        perfect_hash.level_words,
        perfect_hash.bits,
        hashes[order, 1],
        counts[order],
        keys["owner"].to_numpy()[order],
    )
    serialized = {
        name: [array.astype(dtype).tobytes()]
        for (name, dtype), array in zip(_INDEX_ARRAY_DTYPES.items(), arrays)
    }
    return pa.table({"shard": keys["shard"][:1], **serialized})


def _extract_line_hashes(rows: DataFrame, min_chars: int) -> DataFrame:
    """Explode each ``text`` into its distinct line hashes (``high``, ``low``). Other columns pass through as longs."""
    passthrough_cols = [name for name in rows.columns if name != "text"]

    def hash_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            lines = _LineBatch(batch["text"], min_chars)
            row_indices, high, low = np.unique(
                np.column_stack([lines.rows, lines.hashes.view("<i8")]), axis=0
            ).T
            yield [
                high,
                low,
                *(batch[name].take(row_indices) for name in passthrough_cols),
            ]

    return map_slices(
        rows,
        hash_lines,
        ", ".join(f"{name} BIGINT" for name in ("high", "low", *passthrough_cols)),
    )


def _probe_with_broadcast(
    rows: DataFrame, index: LineIndex, min_documents: int
) -> DataFrame:
    n_shards = index.n_shards
    min_chars = index.min_chars
    serialized_shards = index.shards.toArrow().to_pylist()
    get_shards = cache_per_worker(
        rows.sparkSession,
        lambda records: {record["shard"]: _IndexShard(record) for record in records},
        serialized_shards,
    )

    def deduplicate_batch(texts: pa.Array, doc_ids: pa.Array) -> list:
        lines = _LineBatch(texts, min_chars)
        shard_ids = lines.hashes[:, 0].view("<i8") % n_shards
        drop_mask = np.zeros(len(lines.rows), bool)
        for shard_id, shard in get_shards().items():
            in_shard = shard_ids == shard_id
            drop_mask[in_shard] = shard.drops(
                lines.hashes[in_shard],
                doc_ids.take(lines.rows[in_shard]),
                min_documents,
            )
        return lines.without(drop_mask)

    return with_computed_columns(
        rows, deduplicate_batch, _RESULT_SCHEMA, F.col("text"), F.col("doc_id")
    )


def _probe_with_shuffle(
    rows: DataFrame, index: LineIndex, min_documents: int
) -> DataFrame:
    min_chars = index.min_chars

    def probe_shard(probes: pa.Table, shard: pa.Table) -> pa.Table:
        drop_mask = _IndexShard(shard.to_pylist()[0]).drops(
            _hashes_to_numpy(probes), probes["doc_id"], min_documents
        )
        return probes.filter(drop_mask).select(["doc_id", "sender", "low"])

    def deduplicate_batch(texts: pa.Array, hashes_to_drop: pa.Array) -> list:
        lines = _LineBatch(texts, min_chars)
        drop_sets = [set(low_hashes or ()) for low_hashes in hashes_to_drop.to_pylist()]
        row_hash_pairs = zip(
            lines.rows.tolist(), lines.hashes[:, 1].view("<i8").tolist()
        )
        return lines.without(
            np.array([low in drop_sets[row] for row, low in row_hash_pairs], bool)
        )

    rows = rows.withColumn("sender", F.xxhash64("doc_id", "text"))
    hashes = _extract_line_hashes(rows.select("doc_id", "sender", "text"), min_chars)
    probes = materialize(
        hashes.withColumn("shard", _shard_id(index.n_shards)), "probes"
    )
    # Replicate each shard in proportion to its probe count, so a line found in every document does not cause task skew.
    shard_loads = (
        probes.groupBy("shard")
        .agg(F.count("*").alias("load"))
        .join(index.shards, "shard", "left_semi")
    )
    shard_loads = materialize(
        shard_loads.withColumn("copies", F.ceil(F.col("load") / _PROBES_PER_TASK)),
        "loads",
    )
    salted_probes = salted_join(
        probes, shard_loads, "shard", "load", F.col("sender")
    ).selectExpr(
        "shard AS home",
        "pmod(sender, copies) AS copy",
        "doc_id",
        "sender",
        "high",
        "low",
    )
    replica_expr = "explode(sequence(0, copies - 1)) AS copy"
    replicated_shards = index.shards.join(shard_loads, "shard").selectExpr(
        "shard AS home", replica_expr, *_INDEX_ARRAY_DTYPES
    )
    cogrouped = salted_probes.groupBy("home", "copy").cogroup(
        replicated_shards.groupBy("home", "copy")
    )
    probe_results = cogrouped.applyInArrow(
        probe_shard, "doc_id BIGINT, sender BIGINT, low BIGINT"
    )
    join_key = F.struct("doc_id", "sender")
    drops_by_doc = probe_results.groupBy(join_key.alias("address")).agg(
        F.collect_set("low").alias("lost")
    )
    joined = rows.withColumn("address", join_key).join(drops_by_doc, "address", "left")
    return with_computed_columns(
        joined, deduplicate_batch, _RESULT_SCHEMA, F.col("text"), F.col("lost")
    )


def _shard_id(n_shards: int) -> Column:
    return F.pmod("high", F.lit(n_shards))


def _hashes_to_numpy(table: pa.Table) -> np.ndarray:
    return np.column_stack([table["high"].to_numpy(), table["low"].to_numpy()]).view(
        np.uint64
    )
