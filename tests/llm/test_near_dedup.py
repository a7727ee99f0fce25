"""Tests for the Jaccard similarity join against a brute-force all-pairs reference."""

import random
from collections import Counter
from functools import partial
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tagtide.llm.bounded import Sieve
from tagtide.llm.near_dedup import NearDuplicates
from tagtide.llm.parity import JaccardSimilarity, build_bit_sketches, hamming_distances
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    fold,
    random_text,
    with_conflicting_columns,
    words,
)
from tests.support import rows


def apply_random_edits(text, n_edits, seed):
    rng, tokens = random.Random(seed), text.split()
    for _ in range(n_edits):
        tokens[rng.randrange(len(tokens))] = f"e{rng.randrange(10**6)}"
    return " ".join(tokens)


def corpus():
    """Build records with duplicates, a near-duplicate cluster and chain, threshold and cross-band pairs, and shared passages."""
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "a b c d",
        "A  b\tc d",
        "a b c d e",
        "b c d",
        "a a a a a a a",
        "a a a a a",
    ]
    texts += [
        apply_random_edits(random_text("crowd", 150), n % 6, n) for n in range(250)
    ]
    chain_tokens = random_text("chain", 900).split()
    texts += [
        " ".join(chain_tokens[start : start + 100]) for start in range(0, 800, 12)
    ]
    for size in (4, 8, 40, 600, 680, 1_200):
        tokens = random_text(size, size + 4).split()
        texts += [
            " ".join(tokens),
            " ".join(tokens[: size * 3 // 4 + 4]),
            " ".join(tokens[size // 4 + 1 :]),
        ]
    texts += [
        f"{random_text('passage', 60)} {random_text(n, n % 40)}" for n in range(160)
    ]
    texts += ["a flood of the very same text"] * 300
    random.Random(0).shuffle(texts)
    return list(enumerate(texts))


def plain(records, similarity):
    shingles = {}
    for doc_id, text in records:
        tokens = words(fold(text))
        starts = range(max(len(tokens) - similarity.words + 1, bool(tokens)))
        shingles[doc_id] = {
            tuple(tokens[start : start + similarity.words]) for start in starts
        }
    components = {doc_id: {doc_id} for doc_id in shingles}
    for a, b in combinations(shingles, 2):
        if components[a] is not components[b] and (
            overlap := len(shingles[a] & shingles[b])
        ):
            if 100 * overlap >= similarity.percent * (
                len(shingles[a]) + len(shingles[b]) - overlap
            ):
                merged = components[a] | components[b]
                components.update(dict.fromkeys(merged, merged))
    return [
        (doc_id, len(shingles[doc_id]), min(component), len(component))
        for doc_id, component in components.items()
    ]


@pytest.mark.parametrize(
    ("similarity", "block_size"),
    [
        (JaccardSimilarity(), 1_000_000),
        (JaccardSimilarity(), 25_000),
        (JaccardSimilarity(3, 50), 60_000),
    ],
)
def test_connected_components_match_brute_force(spark, similarity, block_size):
    records = corpus()
    near_duplicates = NearDuplicates(documents(spark, records), similarity, block_size)
    expected = plain(records, similarity)
    assert rows(near_duplicates.components()) == expected
    assert rows(near_duplicates.representatives().select("doc_id")) == sorted(
        {row[2:3] for row in expected}
    )


def test_groups_null_and_duplicate_ids_by_text(spark):
    text = random_text(1, 80)
    unrelated_text = random_text(2, 80)
    edited_text = apply_random_edits(text, 1, 0)
    records = [
        (None, text),
        (5, edited_text),
        (5, edited_text),
        (5, "short"),
        (None, unrelated_text),
        (None, unrelated_text),
    ]
    docs_df = with_conflicting_columns(documents(spark, [*records, (7, ""), (7, "")]))
    near_duplicates = NearDuplicates(docs_df)
    actual = Counter(
        rows(
            near_duplicates.components().select("doc_id", "component_id", "group_size")
        )
    )
    assert actual == {
        (None, 5, 3): 1,
        (5, 5, 3): 2,
        (5, 5, 1): 1,
        (None, None, 2): 2,
        (7, 7, 1): 2,
    }
    deduped_df = near_duplicates.representatives()
    assert deduped_df.columns == docs_df.columns
    assert Counter(rows(deduped_df.select("doc_id", "text"))) == Counter(
        [*records[2:5], (7, ""), (7, "")]
    )


def test_saturated_bloom_filters_do_not_change_representatives(spark, monkeypatch):
    monkeypatch.setattr("tagtide.llm.near_dedup.Sieve", partial(Sieve, words=1))
    texts = [
        apply_random_edits(random_text(n // 3, 90), n % 3 // 2, n) for n in range(300)
    ] + [random_text(-n, 30) for n in range(1, 40)]
    records = list(enumerate(texts + [None, "", " \n"] * 2))
    deduped_df = NearDuplicates(documents(spark, records)).representatives()
    assert rows(deduped_df.select("doc_id")) == sorted(
        {row[2:3] for row in plain(records, JaccardSimilarity())}
    )


def test_empty_input_returns_no_components(spark):
    near_duplicates = NearDuplicates(documents(spark, []))
    assert (
        near_duplicates.components().count()
        == near_duplicates.representatives().count()
        == 0
    )


@settings(deadline=None, max_examples=300)
@given(
    st.integers(1, 1_500),
    st.floats(0, 1),
    st.integers(5, 100),
    st.sampled_from([0, 6, 40]),
)
def test_sets_at_threshold_share_required_join_keys(
    overlap, left_fraction, percent, shift_bits
):
    similarity = JaccardSimilarity(percent=percent)
    n_differing = overlap * 100 // percent - overlap
    # Right-shifting concentrates the hashes in a few buckets, simulating skew that could occur by chance.
    hashes = (
        np.random.default_rng(overlap).integers(
            1 << 64, size=overlap + n_differing, dtype=np.uint64
        )
        >> shift_bits
    )
    hashes = hashes // len(hashes) * len(hashes) + np.arange(
        len(hashes), dtype=np.uint64
    )
    n_left_only = round(n_differing * left_fraction)
    left = np.sort(hashes[: n_left_only + overlap])
    right = np.sort(hashes[n_left_only:])
    assert similarity.links(left, right) and n_differing <= similarity.max_difference(
        len(left) + len(right)
    )
    sketches = build_bit_sketches([left, right])
    assert hamming_distances(sketches[:1], sketches[1]) <= n_differing
    assert any(
        left_band == right_band
        and (Counter(left_keys) & Counter(right_keys)).total()
        >= max(left_required, right_required)
        for left_band, left_keys, left_required in similarity.join_keys(left)
        for right_band, right_keys, right_required in similarity.join_keys(right)
    )
