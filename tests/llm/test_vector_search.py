"""Test nearest-neighbour search against a brute-force baseline."""

import math

import numpy as np
import pytest

from tagtide.llm import queries
from tagtide.llm.vector_scan import adaptive_scan, exhaustive_scan, make_segment
from tagtide.llm.vector_search import VectorIndex
from tests.llm.corpus import with_conflicting_columns
from tests.support import make_df, physical_plan, rows, sample_dir

VECTOR_SCHEMA = "vec_id BIGINT, embedding ARRAY<DOUBLE>"


def pairwise_cosine_similarity(matrix):
    normalized = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    return normalized @ normalized.T - 9 * np.eye(len(normalized))


def test_nearest_embeddings_meets_recall_target_with_exact_scores(spark):
    data_dir = sample_dir("sf0.1")
    embeddings = rows(
        queries.read_corpus(spark, data_dir, "embeddings").select("vec_id", "embedding")
    )
    exact_scores = pairwise_cosine_similarity(
        np.array([vector for _, vector in embeddings])
    )
    results = rows(queries.nearest_embeddings(spark, data_dir))
    assert [row[:2] for row in results] == [
        (query, rank) for query in range(0, len(embeddings), 50) for rank in range(1, 6)
    ]
    assert [row[3] for row in results] == pytest.approx(
        [exact_scores[query, neighbour] for query, _, neighbour, _ in results],
        abs=1e-12,
    )
    assert (
        np.mean(
            [
                neighbour in np.argsort(-exact_scores[query])[:5]
                for query, _, neighbour, _ in results
            ]
        )
        >= 0.9
    )


def test_clustered_vectors_need_few_probes_and_ties_break_by_id(spark):
    rng = np.random.default_rng(1)
    matrix = rng.normal(size=(30, 40))[rng.integers(30, size=1_800)] + 0.3 * rng.normal(
        size=(1_800, 40)
    )
    matrix[::3] = matrix[0]
    vectors = make_df(spark, list(enumerate(matrix.tolist())), VECTOR_SCHEMA)
    index = VectorIndex(vectors, segment_values=4_000)
    query_df = vectors.filter("vec_id % 20 = 0")
    probes = index.probes_for(query_df, 5, recall=0.97)
    results = index.search(query_df, 5, probes)
    assert probes <= 3 and index.recall_of(results, query_df, 5) >= 0.95
    assert rows(results.filter("query_id = 60").select("rank", "vec_id")) == list(
        enumerate([0, 3, 6, 9, 12], 1)
    )


@pytest.mark.parametrize("precision", ["FLOAT", "DOUBLE"])
def test_broadcast_and_join_searches_match_with_exact_scores(spark, precision):
    matrix = (
        np.random.default_rng(3)
        .normal(size=(700, 20))
        .astype("f4" if precision == "FLOAT" else "f8")
    )
    vectors = make_df(
        spark,
        list(enumerate(matrix.tolist())),
        f"vec_id BIGINT, embedding ARRAY<{precision}>",
    )
    indexes = (
        VectorIndex(vectors, n_lists=4, segment_values=2_000, max_broadcast_bytes=n)
        for n in (1 << 20, 0)
    )
    broadcast_df, joined_df = (
        index.search(vectors, k=5, probes=4) for index in indexes
    )
    assert "Join" not in physical_plan(
        broadcast_df
    ) and "SortMergeJoin" in physical_plan(joined_df)
    results = rows(broadcast_df)
    exact_scores = pairwise_cosine_similarity(matrix.astype(float))
    assert results == rows(joined_df) and len(results) == 5 * len(matrix)
    assert [row[3] for row in results] == pytest.approx(
        [exact_scores[query, neighbour] for query, _, neighbour, _ in results],
        abs=1e-12,
    )


def test_adaptive_scan_skips_most_dimensions_and_preserves_recall():
    rng = np.random.default_rng(2)
    matrix = rng.normal(size=(50, 256))[np.arange(2_000) % 50] + 0.4 * rng.normal(
        size=(2_000, 256)
    )
    rotation = np.linalg.qr(rng.normal(size=(256, 256))).Q
    query_segment, segment = (
        make_segment(np.arange(n), matrix[:n], rotation, 16) for n in (100, 2_000)
    )
    hits = adaptive_scan(query_segment, np.full(100, np.nan), segment, 5, 2.1)
    exact_hits = exhaustive_scan(query_segment, segment, 5)
    assert hits.share_read < 0.2
    assert len(set(zip(*hits[:2])) & set(zip(*exact_hits[:2]))) >= 0.98 * 500


def test_search_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(
    spark,
):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
    ]
    valid_rows = [
        (0, [1.0, 0.0]),
        (1, [1e300, 1e300]),
        (2, [-1e-300]),
        (3, [0.0, 2.0]),
        (3, [0.0, 2.0]),
        (0, [1.0, 0.0]),
    ]
    vectors = with_conflicting_columns(
        make_df(
            spark,
            [*valid_rows, *enumerate(invalid_vectors, 10), (None, [1.0, 0.0])],
            VECTOR_SCHEMA,
        )
    )
    results = VectorIndex(vectors, n_lists=4).search(
        vectors.filter("vec_id = 0 OR vec_id >= 10"), k=5, probes=1
    )
    assert rows(results) == [
        (0, 1, 1, pytest.approx(0.5**0.5)),
        (0, 2, 3, 0.0),
        (0, 3, 3, 0.0),
        (0, 4, 2, -1.0),
    ]


def test_empty_index_returns_no_neighbours(spark):
    vectors = make_df(spark, [], VECTOR_SCHEMA)
    index = VectorIndex(vectors)
    assert rows(index.search(vectors, 5, index.probes_for(vectors, 5, 0.9))) == []
