"""Approximate nearest neighbour search by cosine similarity, without an all-pairs comparison.

Each of a fixed number of hash tables sorts the vectors by a long random-projection hash code (cross-polytope LSH:
Andoni et al., 2015) and splits them into equal-sized cells. A matrix product finds each vector's nearest neighbours in
its cell. Refinement passes then check neighbours of neighbours (NN-descent: Dong, Charikar and Li, 2011). Each vector
is replicated a fixed number of times, so the work per task is bounded regardless of input size or duplicate vectors.

Cells are batched into blocks. A vector is shuffled to a block once, even if it belongs to several of its cells, and
only candidates that can still enter its top k are returned.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagtide.operators.ordering import with_global_row_number
from tagtide.workspace import materialize, working_space

_DIRECTIONS = 16
_LEVELS = 12
_CIRCLES_PER_BLOCK = 2_048
_VALUES_PER_BLOCK = 1_600_000
_PAIRS = "keyword STRING, neighbour STRING, similarity DOUBLE"


@dataclass(frozen=True)
class SearchParams:
    """Tuning parameters: hash ``tables``, their ``cell_size``, and refinement ``passes`` over ``width`` neighbours."""

    tables: int = 6
    cell_size: int = 256
    passes: int = 2
    width: int = 12


def find_nearest_neighbours(
    vectors: DataFrame, k: int, params: SearchParams = SearchParams()
) -> DataFrame:
    """Return each ``keyword``'s top ``k`` matches by ``vector``, as ``place``, ``neighbour`` and ``similarity``.

    The search is approximate, but similarities are exact. A keyword has fewer than ``k`` neighbours only if there
    are not enough other keywords. ``vectors`` is read several times, so it should be materialized.
    """
    vectors = vectors.select("keyword", "vector")
    width = max(k, params.width)
    with working_space(vectors.sparkSession, "neighbours") as save_result:
        hashed = _assign_hash_cells(
            vectors, params.tables, max(params.cell_size, k + 1)
        )
        cells = hashed.selectExpr(
            "cell AS block", "keyword", "array(0) AS cells", "double(NULL) AS to_beat"
        )
        neighbours = _merge_candidates(_find_candidates(cells, vectors, width), width)
        # Keywords that are close in hash order share many neighbours, so co-locate their neighbourhoods in a block.
        block_size = _neighbourhoods_per_block(vectors, width)
        assignments = hashed.filter("table_no = 0").selectExpr(
            "keyword",
            f"rank div {block_size} AS block",
            f"int(rank % {block_size}) AS cell",
        )
        for pass_no in range(1, params.passes + 1):
            current, top_k = materialize(neighbours, "known"), (
                k if pass_no == params.passes else width
            )
            thresholds = current.filter(F.col("place") == top_k).selectExpr(
                "keyword", "similarity AS to_beat"
            )
            members = _build_neighbourhoods(
                current.drop("place"), assignments, width
            ).join(thresholds, "keyword", "left")
            current_top_k = current.filter(F.col("place") <= top_k).drop("place")
            neighbours = _merge_candidates(
                current_top_k.union(_find_candidates(members, vectors, width)), top_k
            )
        return save_result(neighbours.filter(F.col("place") <= k))


def _assign_hash_cells(vectors: DataFrame, tables: int, cell_size: int) -> DataFrame:
    @F.arrow_udf("array<bigint>")
    def hash_vectors(batch: pa.Array) -> pa.Array:
        return _compute_hash_codes(_as_matrix(batch), tables)

    n_vectors = vectors.count()
    hashed = materialize(
        vectors.select(
            "keyword", F.posexplode(hash_vectors("vector")).alias("table_no", "code")
        ),
        "codes",
    )
    ranked = with_global_row_number(
        hashed,
        ["table_no", "code", F.xxhash64("keyword", "table_no"), "keyword"],
        "rank",
    )
    cell = F.expr(
        f"(rank - 1) * {max(n_vectors // cell_size, 1)} div {max(n_vectors, 1)}"
    )
    return ranked.select(cell.alias("cell"), "keyword", "table_no", "rank")


def _neighbourhoods_per_block(vectors: DataFrame, width: int) -> int:
    """Return the block size, reduced for longer vectors because a Python worker holds a whole block in memory."""
    (dimensions,) = vectors.select(F.size("vector")).first() or (1,)
    return min(
        _CIRCLES_PER_BLOCK, max(_VALUES_PER_BLOCK // max(2 * width * dimensions, 1), 1)
    )


def _build_neighbourhoods(
    neighbours: DataFrame, assignments: DataFrame, width: int
) -> DataFrame:
    """Build one cell per keyword, containing its neighbours and its closest reverse neighbours."""
    reverse = _top_k_neighbours(
        neighbours.selectExpr(
            "neighbour AS keyword", "keyword AS neighbour", "similarity"
        ),
        width,
    )
    members = neighbours.union(reverse.drop("place")).join(assignments, "keyword")
    return members.groupBy("block", F.col("neighbour").alias("keyword")).agg(
        F.collect_set("cell").alias("cells")
    )


def _find_candidates(members: DataFrame, vectors: DataFrame, k: int) -> DataFrame:
    """Find each ``keyword``'s top ``k`` candidates in its ``cells`` per ``block``, pruning those below ``to_beat``."""

    def search_block(block: pa.Table) -> pa.Table:
        return _best_partners(block, k)

    return (
        members.join(vectors, "keyword")
        .groupBy("block")
        .applyInArrow(search_block, _PAIRS)
    )


def _merge_candidates(candidates: DataFrame, k: int) -> DataFrame:
    # Deduplication and ranking share one shuffle. Each block contributes only a few candidates per keyword.
    pairs = candidates.repartition("keyword").groupBy("keyword", "neighbour")
    return _top_k_neighbours(pairs.agg(F.max("similarity").alias("similarity")), k)


def _top_k_neighbours(pairs: DataFrame, k: int) -> DataFrame:
    window = Window.partitionBy("keyword").orderBy(F.desc("similarity"), "neighbour")
    return (
        pairs.select(
            "keyword",
            F.row_number().over(window).alias("place"),
            "neighbour",
            "similarity",
        )
        .filter(F.col("place") <= k)
        .withColumn("place", F.col("place").cast("long"))
    )


def _compute_hash_codes(matrix: np.ndarray, tables: int) -> pa.Array:
    rng = np.random.default_rng(0)
    codes = np.zeros((len(matrix), tables), dtype=np.int64)
    for table in range(tables):
        for _ in range(_LEVELS):
            directions = rng.standard_normal((matrix.shape[1], _DIRECTIONS))
            projections = matrix @ (directions / np.linalg.norm(directions, axis=0))
            codes[:, table] = codes[:, table] * 2 * _DIRECTIONS + np.hstack(
                [projections, -projections]
            ).argmax(axis=1)
    return pa.ListArray.from_arrays(
        np.arange(0, codes.size + 1, tables, dtype=np.int32), codes.ravel()
    )


def _best_partners(block: pa.Table, k: int) -> pa.Table:
    block = block.sort_by("keyword")
    matrix = _as_matrix(block["vector"].combine_chunks())
    matrix /= np.maximum(
        np.linalg.norm(matrix, axis=1, keepdims=True), np.finfo(float).tiny
    )
    matches = (
        _top_k_in_cell(members, matrix[members], k)
        for members in _cell_members(block["cells"].combine_chunks())
    )
    rows, neighbours, scores = map(np.concatenate, zip(*matches))
    candidates = np.flatnonzero(
        ~(scores < block["to_beat"].fill_null(-np.inf).to_numpy()[rows])
    )
    ranked = candidates[
        np.lexsort((neighbours[candidates], -scores[candidates], rows[candidates]))
    ]
    _, first_indices = np.unique(
        rows[ranked] * len(block) + neighbours[ranked], return_index=True
    )
    distinct = ranked[np.sort(first_indices)]
    top_k = distinct[
        np.arange(len(distinct)) - np.searchsorted(rows[distinct], rows[distinct]) < k
    ]
    columns = [
        block["keyword"].take(rows[top_k]),
        block["keyword"].take(neighbours[top_k]),
        scores[top_k],
    ]
    return pa.table(columns, ["keyword", "neighbour", "similarity"])


def _cell_members(cells: pa.Array) -> list[np.ndarray]:
    """Invert the per-row cell lists into the row indices of each cell, in ascending order."""
    cell_ids = cells.flatten().to_numpy()
    rows = cells.value_parent_indices().to_numpy()
    order = np.argsort(cell_ids, kind="stable")
    return np.split(rows[order], np.flatnonzero(np.diff(cell_ids[order])) + 1)


def _top_k_in_cell(
    members: np.ndarray, unit_vectors: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    similarity = unit_vectors @ unit_vectors.T
    np.fill_diagonal(similarity, -np.inf)
    neighbours = np.argsort(-similarity, axis=1, kind="stable")[
        :, : min(k, len(members) - 1)
    ]
    scores = np.take_along_axis(similarity, neighbours, axis=1).clip(-1, 1)
    return (
        members.repeat(neighbours.shape[1]),
        members[neighbours.ravel()],
        scores.ravel(),
    )


def _as_matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), -1).astype(np.float64)
