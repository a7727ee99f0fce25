"""Tests for line deduplication against a pure-Python reference, using both broadcast and join-based index lookups."""

from collections import defaultdict

import numpy as np
import pytest

from tagtide.llm.line_dedup import build_line_index, drop_repeated_lines
from tagtide.llm.perfect_hash import PerfectHash
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    fold,
    random_text,
    with_conflicting_columns,
)
from tests.support import physical_plan, rows

RECORDS = [
    *enumerate(EDGE_CASE_TEXTS * 2),
    (-5, "the first holder\nthe first holder\nshort one\néééééééééé\nééééééééé"),
    (-5, "The first holder"),
    (30, " \tTHE First holder\r\n\nshort one\néééééééééé\nÉÉÉÉÉÉÉÉÉÉ\nééééééééé\n"),
    (31, "the first holder"),
    (32, "twice in one text\ntwice in one text\n\u00a0the first holder"),
    (None, "the first holder\nonly without an id"),
    (None, "only without an id"),
    *(
        (
            100 + n,
            "\n".join(
                [
                    random_text(n % 7, 5),
                    "a line in very many texts",
                    random_text(n // 2, 6),
                ]
            ),
        )
        for n in range(900)
    ),
]


def plain(records, min_documents):
    doc_ids_by_line = defaultdict(list)
    for doc_id, text in records:
        for key in {
            fold(line.strip(" \t\r\x0b\x0c")) for line in (text or "").split("\n")
        }:
            doc_ids_by_line[key].append(doc_id)

    def should_keep_line(doc_id, line):
        key = fold(line.strip(" \t\r\x0b\x0c"))
        min_doc_id = min(
            (other_id for other_id in doc_ids_by_line[key] if other_id is not None),
            default=None,
        )
        return (
            len(key) < 10
            or len(doc_ids_by_line[key]) < min_documents
            or doc_id == min_doc_id
        )

    for doc_id, text in records:
        lines = (text or "").split("\n")
        retained_lines = [line for line in lines if should_keep_line(doc_id, line)]
        yield doc_id, "\n".join(retained_lines), len(lines), len(lines) - len(
            retained_lines
        )


@pytest.mark.parametrize(
    ("max_broadcast_bytes", "min_documents"), [(1 << 20, 2), (0, 2), (1 << 20, 5)]
)
def test_keeps_duplicate_lines_only_in_lowest_id_document(
    spark, max_broadcast_bytes, min_documents
):
    docs_df = with_conflicting_columns(documents(spark, RECORDS))
    index = build_line_index(docs_df, keys_per_shard=100)
    deduped_df = drop_repeated_lines(docs_df, index, min_documents, max_broadcast_bytes)
    assert index.n_shards > 3 and index.n_bytes < 23 * 100 * index.n_shards
    assert deduped_df.columns == [*docs_df.columns, "n_dropped"]
    assert ("Join" in physical_plan(deduped_df)) == (not max_broadcast_bytes)
    actual = rows(deduped_df.select("doc_id", "text", "n_lines", "n_dropped"))
    assert sorted(actual, key=repr) == sorted(plain(RECORDS, min_documents), key=repr)


@pytest.mark.parametrize("records", [[], [(1, "nothing is repeated")]])
@pytest.mark.parametrize("max_broadcast_bytes", [0, -1])
def test_empty_index_drops_no_lines(spark, records, max_broadcast_bytes):
    docs_df = documents(spark, records)
    deduped_df = drop_repeated_lines(
        docs_df, build_line_index(docs_df), max_broadcast_bytes=max_broadcast_bytes
    )
    assert rows(deduped_df.select("doc_id", "text")) == records


@pytest.mark.parametrize("n_keys", [0, 1, 2, 50_000])
def test_hash_function_is_minimal_and_perfect(n_keys):
    keys = np.column_stack([np.arange(n_keys) // 2, np.arange(n_keys) % 2]).astype(
        np.uint64
    )
    perfect_hash = PerfectHash.build(keys)
    assert sorted(perfect_hash.slots(keys)) == list(range(n_keys))
    assert perfect_hash.bits.nbytes * 8 <= 4 * n_keys + 128
    assert np.array_equal(PerfectHash.build(keys[::-1]).bits, perfect_hash.bits)
