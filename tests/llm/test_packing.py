"""Tests that sequence packing round-trips every document's token IDs exactly."""

import random
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tagtide.llm import queries
from tagtide.llm.encoding import TokenEncoder
from tagtide.llm.packing import PackingLayout, pack_sequences
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    tokenizer_file,
    with_conflicting_columns,
)
from tests.support import rows

BYTE_BPE_PATH = tokenizer_file("byte_bpe_50k.json")
LAYOUT = PackingLayout((64, 128, 256), ranks=4, rank_tokens=512)
RECORDS = [
    *enumerate(EDGE_CASE_TEXTS),
    *[(None, "without an id"), (20, "a repeated row")] * 2,
    *(
        (100 + n, random_text(n, int(random.Random(n).lognormvariate(3, 1))))
        for n in range(1_500)
    ),
]


@pytest.fixture(scope="module")
def sequences(spark):
    return pack_sequences(
        with_conflicting_columns(documents(spark, RECORDS)),
        BYTE_BPE_PATH,
        1,
        LAYOUT,
        pool_bytes=300_000,
    )


def test_every_token_is_packed_exactly_once(sequences):
    tokenizer = Tokenizer.from_file(BYTE_BPE_PATH)
    ids_by_row = defaultdict(list)
    next_offsets = Counter()
    pieces = queries.build_piece_manifest(sequences).collect()
    for piece in sorted(pieces, key=lambda piece: piece.start):
        ids = ids_by_row[piece.doc_id, piece.doc_tokens, piece.row_id]
        assert (piece.start, 4 * piece.length, piece.ids_crc32) == (
            len(ids),
            len(piece.ids),
            zlib.crc32(piece.ids),
        )
        ids += np.frombuffer(piece.ids, "<u4").tolist()
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == next_offsets[piece.sequence_id]
        next_offsets[piece.sequence_id] += piece.length
    expected = [
        (doc_id, [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1])
        for doc_id, text in RECORDS
    ]
    actual = Counter(
        (doc_id, n_tokens, *ids) for (doc_id, n_tokens, _), ids in ids_by_row.items()
    )
    assert actual == Counter((doc_id, len(ids), *ids) for doc_id, ids in expected)


def test_fills_all_context_sizes_and_balances_load_across_ranks(sequences):
    packed = sequences.collect()
    loads = defaultdict(Counter)
    underfilled = [row for row in packed if len(row.ids) != 4 * row.context_size]
    assert len(underfilled) <= len({row.sequence_id >> 32 for row in packed}) == 3
    assert {row.context_size for row in packed} == {64, 128, 256}
    assert any(
        piece.doc_tokens <= 64
        for row in packed
        if row.context_size == 256
        for piece in row.pieces
    )
    assert (
        np.mean(
            [
                p.length < p.doc_tokens
                for row in packed
                for p in row.pieces
                if p.doc_tokens <= 256
            ]
        )
        < 0.25
    )
    for row in packed:
        loads[row.step_id, row.context_size][row.rank] += sum(
            piece.length**2 for piece in row.pieces
        )
    assert len(loads) == len({row.step_id for row in packed})
    assert (
        np.median(
            [
                max(step.values()) / np.mean(list(step.values()))
                for step in loads.values()
            ]
        )
        < 1.02
    )


def test_packing_is_independent_of_input_order_and_partitioning(spark, sequences):
    repacked_df = pack_sequences(
        documents(spark, RECORDS[::-1]).coalesce(1),
        BYTE_BPE_PATH,
        1,
        LAYOUT,
        pool_bytes=300_000,
    )
    assert rows(repacked_df) == rows(sequences)


def test_spreads_heavily_duplicated_row_across_pools(spark):
    duplicates_df = documents(
        spark, [(7, "one row, again and again")] * 4_000
    ).repartition(8)
    pieces_df = queries.build_piece_manifest(
        pack_sequences(duplicates_df, BYTE_BPE_PATH, 1, LAYOUT, pool_bytes=5_000)
    )
    n_rows, n_pools = pieces_df.selectExpr(
        "count(DISTINCT row_id)", "count(DISTINCT sequence_id >> 32)"
    ).first()
    assert n_rows == 4_000 and n_pools > 4


def test_empty_input_returns_no_sequences(spark):
    assert pack_sequences(documents(spark, []), BYTE_BPE_PATH, 1).count() == 0


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def both_encoders(request):
    path = tokenizer_file(request.param)
    return TokenEncoder(Path(path).read_text()), Tokenizer.from_file(path)


ADVERSARIAL_TEXTS = st.lists(
    st.sampled_from(
        [*" \n\n\t\x1c\x85\xa0\u1680\u2028\u3000'sa1.é雨<", "<|endoftext|>"]
    )
).map("".join)


@settings(deadline=None, max_examples=1_000)
@given(st.lists(ADVERSARIAL_TEXTS | st.text(), max_size=4))
@example(["\n\n", "1", "a\n\n<|endoftext|>"])
def test_per_word_encoding_matches_reference_tokenizer(both_encoders, texts):
    encoder, tokenizer = both_encoders
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [
        ids.tolist() for ids in encoder(pa.array(["skipped", *texts])[1:])
    ] == expected


def test_full_word_cache_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr("tagtide.llm.words._CACHE_BYTES", 2_000)
    encoder = TokenEncoder(Path(BYTE_BPE_PATH).read_text())
    tokenizer = Tokenizer.from_file(BYTE_BPE_PATH)
    for text in ["x" * 30_000, *(random_text(seed, 60, 200) for seed in range(30))]:
        assert (
            encoder(pa.array([text]))[0].tolist()
            == tokenizer.encode(text, add_special_tokens=False).ids
        )
