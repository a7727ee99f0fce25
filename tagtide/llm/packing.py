"""Hierarchical packing of documents into training sequences of several context sizes (after Yao et al., 2025).

Documents are hash-partitioned into pools of a few megabytes, which is the only time they are shuffled. Within a pool:

1. Each document fills as many of the largest windows as it can; the remainder goes to the smallest tier that fits it.
2. Tiers are packed from largest to smallest, filling each window greedily with the longest piece that still fits.
3. Space that a tier cannot fill is filled from the smaller tiers and, as a last resort, by splitting the shortest piece.
4. Each tier's sequences are grouped into steps of similar attention cost and load-balanced across the ranks.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import batched, count, groupby
from operator import attrgetter
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagtide.llm.encoding import TOKEN_ID_DTYPE, TokenEncoder
from tagtide.llm.texts import document_id, sanitize_text
from tagtide.llm.workers import map_slices, cache_per_worker
from tagtide.workspace import temporary_table

POOL_BYTES = 8 << 20

_ID_BYTES = np.dtype(TOKEN_ID_DTYPE).itemsize
_ROW_BYTES = 64
_MAX_HOT_KEYS = 1_000
_SEQUENCES_SCHEMA = """
    sequence_id BIGINT, context_size INT, step_id BIGINT, rank INT, ids BINARY,
    pieces ARRAY<STRUCT<
        doc_id: BIGINT, row_id: BIGINT, start: BIGINT, length: BIGINT, doc_tokens: BIGINT, offset: BIGINT
    >>
"""


@dataclass(frozen=True)
class PackingLayout:
    """Packing settings: ascending tier ``context_sizes``, and ``ranks`` workers with ``rank_tokens`` each per step."""

    context_sizes: tuple[int, ...] = (512, 1024, 2048)
    ranks: int = 8
    rank_tokens: int = 4096

    def __post_init__(self):
        sizes = list(self.context_sizes)
        if (
            not sizes
            or sizes != sorted(set(sizes))
            or sizes[0] < 1
            or self.ranks < 1
            or self.rank_tokens < sizes[-1]
        ):
            raise ValueError(
                "context sizes must ascend, and every rank must have room for the longest"
            )


class _Document(NamedTuple):
    pool: int
    doc_id: int | None
    ids: np.ndarray


class _Piece(NamedTuple):
    length: int
    row: int
    start: int


def pack_sequences(
    docs: DataFrame,
    tokenizer_path: str,
    eos_token_id: int,
    layout: PackingLayout = PackingLayout(),
    pool_bytes: int = POOL_BYTES,
    special_tokens_as_text: bool = False,
) -> DataFrame:
    """Tokenize documents and pack them into training sequences.

    Returns one row per sequence: ``sequence_id``, ``context_size``, ``step_id``, ``rank``, ``ids`` and ``pieces``.

    ``ids`` holds unpadded little-endian uint32 token IDs. Each document ends with ``eos_token_id``; a null or empty
    text yields only that token. Within a pool, only the last sequence and each tier's last step can be incomplete.
    Every row is packed regardless of its ID; a piece's ``row_id`` distinguishes duplicate rows. Sequence, step and
    row IDs are unique and deterministic, but not consecutive. Only the ``doc_id`` and ``text`` columns are read.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    encoder = cache_per_worker(
        docs.sparkSession, TokenEncoder, tokenizer_json, special_tokens_as_text
    )
    eos = np.array([eos_token_id], TOKEN_ID_DTYPE)

    def pack_pools(slices: Iterator[pa.RecordBatch]) -> Iterator[Iterable]:
        documents = (
            _Document(pool, doc_id, np.concatenate([ids, eos]))
            for batch in slices
            for pool, doc_id, ids in zip(
                batch["pool"].tolist(),
                batch["doc_id"].tolist(),
                encoder()(batch["text"]),
            )
        )
        for pool, pool_docs in groupby(documents, attrgetter("pool")):
            for sequences in batched(
                _pack_pool(pool, _split_pool(pool_docs, pool_bytes), layout), 256
            ):
                yield zip(*sequences)

    pooled = (
        _assign_pools(docs, pool_bytes)
        .repartition("pool")
        .sortWithinPartitions("pool", "lot", "doc_id")
    )
    return map_slices(pooled, pack_pools, _SEQUENCES_SCHEMA)


def explode_sequence_pieces(sequences: DataFrame) -> DataFrame:
    """Explode sequences into one row per document piece, with ``ids`` sliced to that piece."""
    ids = F.substring(
        "ids",
        (F.col("offset") * _ID_BYTES + 1).cast("int"),
        (F.col("length") * _ID_BYTES).cast("int"),
    )
    return (
        sequences.select("*", F.inline("pieces")).drop("pieces").withColumn("ids", ids)
    )


def _assign_pools(docs: DataFrame, pool_bytes: int) -> DataFrame:
    rows = docs.select(document_id(), sanitize_text().alias("text")).withColumn(
        "lot", F.xxhash64("doc_id", "text")
    )
    key_sizes = rows.groupBy("lot").agg(
        F.sum(F.octet_length("text") + _ROW_BYTES).alias("bytes"),
        F.count("*").alias("n"),
    )
    with temporary_table(key_sizes, "loads") as key_sizes:
        n_pools = (key_sizes.agg(F.sum("bytes")).first()[0] or 0) // pool_bytes + 1
        hot_keys = key_sizes.filter(
            (F.col("n") > 1) & (F.col("bytes") > pool_bytes)
        ).orderBy(F.desc("bytes"), "lot")
        is_hot = F.col("lot").isin(
            [row.lot for row in hot_keys.limit(_MAX_HOT_KEYS).collect()]
        )
    # Salt hot keys with the input partition ID: nothing else distinguishes duplicate rows that would overflow a pool.
    return rows.withColumn(
        "pool",
        F.pmod(
            F.xxhash64("lot", F.when(is_hot, F.spark_partition_id())), F.lit(n_pools)
        ),
    )


def _split_pool(
    documents: Iterable[_Document], max_tokens: int
) -> Iterator[list[_Document]]:
    """Split a pool into chunks that fit in memory. A typical pool yields a single chunk."""
    chunk, n_tokens = [], 0
    for document in documents:
        if n_tokens > max_tokens:
            yield chunk
            chunk, n_tokens = [], 0
        chunk.append(document)
        n_tokens += len(document.ids) + _ROW_BYTES // _ID_BYTES
    yield chunk


def _pack_pool(
    pool: int, chunks: Iterable[list[_Document]], layout: PackingLayout
) -> Iterator[tuple]:
    sequence_ids = count(pool << 32)
    step_ids = count(pool << 32)
    first_row_id = pool << 32
    for documents in chunks:
        tiers = _pack_context_windows(
            [len(document.ids) for document in documents], layout.context_sizes
        )
        for size, sequences in tiers.items():
            for step, step_id in zip(
                _balance_steps(sequences, layout.rank_tokens // size, layout.ranks),
                step_ids,
            ):
                for rank, pieces in step:
                    yield next(sequence_ids), size, step_id, rank, *_assemble_sequence(
                        pieces, documents, first_row_id
                    )
        first_row_id += len(documents)


def _pack_context_windows(
    lengths: list[int], sizes: tuple[int, ...]
) -> dict[int, list[list[_Piece]]]:
    """Bin-pack documents of the given lengths and return the sequences for each context size."""
    max_size, packed, pending = (
        sizes[-1],
        {size: [] for size in sizes},
        [[] for _ in sizes],
    )
    for row, length in enumerate(lengths):
        remainder = length % max_size
        packed[max_size] += [
            [_Piece(max_size, row, start)]
            for start in range(0, length - remainder, max_size)
        ]
        if remainder:
            pending[bisect_left(sizes, remainder)].append(
                _Piece(remainder, row, length - remainder)
            )
    pending = [sorted(tier) for tier in pending]
    for size, tier in reversed(list(zip(sizes, pending))):
        while tier:
            pieces, capacity = [], size
            while capacity and any(pending):
                pieces.append(_pop_best_fit_piece(pending, sizes, capacity))
                capacity -= pieces[-1].length
            packed[size].append(pieces)
    return packed


def _pop_best_fit_piece(
    pending: list[list[_Piece]], sizes: tuple[int, ...], capacity: int
) -> _Piece:
    """Pop the longest piece that fits ``capacity``. If none fits, split the shortest and requeue its remainder."""
    for tier in reversed(pending):
        if n_fitting := bisect_right(tier, capacity, key=attrgetter("length")):
            return tier.pop(n_fitting - 1)
    length, row, start = next(filter(None, pending)).pop(0)
    insort(
        pending[bisect_left(sizes, length - capacity)],
        _Piece(length - capacity, row, start + capacity),
    )
    return _Piece(capacity, row, start)


def _balance_steps(
    sequences: list[list[_Piece]], per_rank: int, n_ranks: int
) -> Iterator[list[tuple[int, list]]]:
    """Group sequences into steps by attention cost, assigning each to the least loaded rank with a free slot."""
    for batch in batched(
        sorted(sequences, key=_attention_cost, reverse=True), per_rank * n_ranks
    ):
        step, loads, free_slots = [], [0] * n_ranks, [per_rank] * n_ranks
        for pieces in batch:
            rank = min(
                (rank for rank in range(n_ranks) if free_slots[rank]),
                key=loads.__getitem__,
            )
            loads[rank] += _attention_cost(pieces)
            free_slots[rank] -= 1
            step.append((rank, pieces))
        yield step


def _attention_cost(pieces: list[_Piece]) -> int:
    return sum(piece.length**2 for piece in pieces)


def _assemble_sequence(
    pieces: list[_Piece], documents: list[_Document], first_row_id: int
) -> tuple[bytes, list[tuple]]:
    buffers, piece_metadata, offset = [], [], 0
    for length, row, start in pieces:
        _, doc_id, ids = documents[row]
        buffers.append(ids[start : start + length].tobytes())
        piece_metadata.append(
            (doc_id, first_row_id + row, start, length, len(ids), offset)
        )
        offset += length
    return b"".join(buffers), piece_metadata
