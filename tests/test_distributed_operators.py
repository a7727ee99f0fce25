"""Test the operators that split hot keys against single-machine reference implementations."""

import math
import random
from collections import Counter
from datetime import timedelta
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tagtide.operators import neighbours
from tagtide.operators.graph import WeightedGraph, connected_components, page_rank
from tagtide.operators.neighbours import SearchParams, find_nearest_neighbours
from tagtide.operators.ordering import exact_quantiles, with_global_row_number
from tagtide.operators.timeline import as_of_join, with_next_time
from tests.support import at, make_df, physical_plan, rows, solve_page_rank

EDGE_SCHEMA = "keyword_a STRING, keyword_b STRING, weight BIGINT"
EVENT_SCHEMA = "id INT, key STRING, at TIMESTAMP_NTZ"
VECTOR_SCHEMA = "keyword STRING, vector ARRAY<DOUBLE>"


def generate_events(seed, n):
    rng = random.Random(seed)
    return [
        (
            i,
            rng.choice("aaab"),
            at("2024-03-05") + timedelta(seconds=50 * rng.randrange(400)),
        )
        for i in range(n)
    ]


def test_global_row_number_spans_range_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    numbered = with_global_row_number(
        session.range(3_000).withColumn("gain", F.col("id") % 3),
        [F.desc("gain"), "id"],
        "place",
    )
    expected = sorted(range(3_000), key=lambda n: (-(n % 3), n))
    assert [n for _, n in rows(numbered.select("place", "id"))] == expected
    assert rows(numbered.select("place")) == [
        (row_number,) for row_number in range(1, 3_001)
    ]


def test_exact_quantiles(spark):
    rng = random.Random(2)
    scales = [1, 1_024, 10**9]
    groups = {
        size: sorted(rng.randint(-9, 9) * rng.choice(scales) for _ in range(size))
        for size in (1, 2, 501)
    }
    histogram = [
        (size, value, n)
        for size, values in groups.items()
        for value, n in Counter([*values, None]).items()
    ]
    quantiles = {
        "low": Fraction(1, 100),
        "median": Fraction(1, 2),
        "greatest": Fraction(1),
    }
    result = exact_quantiles(
        make_df(spark, histogram, "g INT, value BIGINT, weight BIGINT"), "g", quantiles
    )
    expected = [
        (n, *(values[math.ceil(q * n) - 1] for q in quantiles.values()))
        for n, values in groups.items()
    ]
    assert rows(result) == expected


def test_as_of_join(spark):
    events = [
        *generate_events(1, 300),
        (300, None, at("2024-03-06")),
        (301, "c", at("2024-03-06")),
    ]
    versions = generate_events(2, 80)
    joined = as_of_join(
        make_df(spark, events, EVENT_SCHEMA),
        "at",
        make_df(spark, versions, EVENT_SCHEMA),
        "key",
        ["at", "id"],
    )

    def get_version_as_of(key, timestamp):
        return max(
            ((t, i) for i, k, t in versions if k == key and t <= timestamp),
            default=None,
        )

    assert rows(joined) == [
        (i, key, timestamp, get_version_as_of(key, timestamp))
        for i, key, timestamp in events
    ]


def test_next_time(spark):
    events = generate_events(3, 300)

    def get_next_time(event_id, key, timestamp):
        return min(
            (t for i, k, t in events if k == key and (t, i) > (timestamp, event_id)),
            default=None,
        )

    expected = [(*event, get_next_time(*event)) for event in events]
    assert (
        rows(
            with_next_time(
                make_df(spark, events, EVENT_SCHEMA), "key", ["at", "id"], "next_at"
            )
        )
        == expected
    )


@pytest.mark.parametrize("last_links", [0, 1_000])
def test_connected_components_separates_chain_star_and_pair(spark, last_links):
    chain = [(f"chain{n:03}", f"chain{n + 1:03}", 1) for n in range(300)]
    star = [("star", f"star{n}", 1) for n in range(50)]
    members = rows(
        connected_components(
            make_df(spark, [*chain, *star, ("pair1", "pair2", 1)], EDGE_SCHEMA),
            last_links,
        )
    )
    assert sorted(Counter(component for _, component in members).values()) == [
        2,
        51,
        301,
    ]
    assert all(keyword[:4] == component[:4] for keyword, component in members)


def test_page_rank_converges_on_split_hub_and_chain(spark):
    edges = [("hub", f"leaf{n}", 2 + n % 7) for n in range(150)]
    edges += [(f"leaf{n}", f"leaf{n + 1}", 3) for n in range(149, 170)]
    edges.append(("x", "y", 2))
    scores = dict(
        rows(
            page_rank(
                WeightedGraph(make_df(spark, edges, EDGE_SCHEMA), links_per_part=10)
            )
        )
    )
    assert scores == pytest.approx(solve_page_rank(edges), rel=1e-3)


def test_gather_aggregates_only_for_given_receivers(spark):
    edges = [("hub", f"leaf{n}", n) for n in range(1, 31)] + [("leaf1", "leaf2", 100)]
    graph = WeightedGraph(make_df(spark, edges, EDGE_SCHEMA), links_per_part=10)
    receivers = make_df(
        spark, [("hub",), ("leaf2",), ("leaf2",), ("unlinked",)], "keyword STRING"
    )
    aggregated = graph.gather(
        graph.nodes,
        F.sum(F.col("weight") * F.col("links")).alias("total"),
        receivers=receivers,
    )
    assert rows(aggregated.select("keyword", "total")) == [
        ("hub", sum(range(31)) + 1 + 2),
        ("leaf2", 2 * 30 + 100 * 2),
    ]


def test_candidates_are_merged_and_ranked_in_one_shuffle(spark):
    candidates = [("a", "b", 0.5), ("a", "b", 0.5), ("a", "c", 0.4), ("a", "d", 0.3)]
    top_k = neighbours._merge_candidates(
        make_df(
            spark, candidates, "keyword STRING, neighbour STRING, similarity DOUBLE"
        ),
        2,
    )
    assert physical_plan(top_k).count("Exchange ") == 1
    assert rows(top_k) == [("a", 1, "b", 0.5), ("a", 2, "c", 0.4)]


def test_block_search_deduplicates_pairs_and_prunes_below_threshold():
    block = {
        "keyword": ["c", "b", "a", "d"],
        "vector": [[0.0, 1.0], [2.0, 0.0], [1.0, 0.0], [1.0, 0.0]],
        "cells": [[1], [0, 1], [1, 0], [2]],
        "to_beat": [None, 0.5, 1.0, None],
    }
    expected = [("a", "b", 1.0), ("b", "a", 1.0), ("c", "a", 0.0), ("c", "b", 0.0)]
    assert rows(neighbours._best_partners(pa.table(block), 2)) == expected


def test_neighbours_are_near_optimal_on_unclustered_data(spark):
    vectors = np.random.default_rng(4).standard_normal((5_000, 61))
    normalized = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    cosines = normalized @ normalized.T - 2 * np.eye(len(normalized))
    results = rows(
        find_nearest_neighbours(
            make_df(
                spark, [(str(n), list(v)) for n, v in enumerate(vectors)], VECTOR_SCHEMA
            ),
            1,
        )
    )
    assert len(results) == len(vectors)
    assert [row[3] for row in results] == pytest.approx(
        [cosines[int(row[0]), int(row[2])] for row in results]
    )
    assert (
        np.mean(
            [
                similarity >= cosines[int(keyword)].max() - 0.1
                for keyword, _, _, similarity in results
            ]
        )
        >= 0.95
    )


def test_extra_passes_reach_recall_target_with_1000_cells(spark):
    rng = np.random.default_rng(5)
    matrix = rng.standard_normal((16_000, 10)) @ rng.standard_normal((10, 32))
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    expected_pairs = {
        (str(n), str(neighbour))
        for n, neighbour in enumerate(np.argsort(-matrix[:500] @ matrix.T)[:, 1])
    }
    vectors = make_df(
        spark,
        [(str(n), list(vector)) for n, vector in enumerate(matrix)],
        VECTOR_SCHEMA,
    )

    def compute_recall(passes):
        results = find_nearest_neighbours(
            vectors, 1, SearchParams(cell_size=16, passes=passes)
        ).select("keyword", "neighbour")
        return len(expected_pairs & set(rows(results))) / len(expected_pairs)

    assert compute_recall(passes=0) < 0.95 < compute_recall(passes=2)


@pytest.mark.parametrize("n_equal", [0, 3, 3_000])
def test_returns_neighbours_for_every_vector_despite_duplicates(spark, n_equal):
    vectors = [(f"same{n}", [1.0, 2.0, 0.0]) for n in range(n_equal)] + [
        ("alone", [-1.0, -2.0, 0.0])
    ]
    results = rows(find_nearest_neighbours(make_df(spark, vectors, VECTOR_SCHEMA), 5))
    pairs = {
        (keyword, neighbour)
        for keyword, _, neighbour, _ in results
        if keyword != neighbour
    }
    assert len(pairs) == len(vectors) * min(5, n_equal)


def test_python_worker_block_size_is_bounded_for_high_dimensional_vectors(
    spark, monkeypatch
):
    search_block = neighbours._best_partners

    def search_with_size_limit(block, k):
        if block.nbytes > 16 << 20:
            raise MemoryError(f"a worker was handed {block.nbytes} bytes at once")
        return search_block(block, k)

    monkeypatch.setattr(neighbours, "_best_partners", search_with_size_limit)
    vector_expr = "transform(sequence(1, 2000), day -> double(hash(id, day))) AS vector"
    vectors = spark.range(1_500).selectExpr("string(id) AS keyword", vector_expr)
    assert (
        find_nearest_neighbours(vectors, 1, SearchParams(tables=1, passes=1)).count()
        == 1_500
    )
