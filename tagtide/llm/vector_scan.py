"""Adaptive scan of a single vector segment (Gao and Long, "High-dimensional ANN search", 2023).

After a random rotation, the first ``d`` of ``D`` coordinates account for about ``d / D`` of any squared distance. A
candidate is read one block of columns at a time and pruned once its partial distance rejects the hypothesis that
it is within the query's current radius. The probability of a false rejection decays as ``exp(-c * confidence ** 2)``.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tagtide.llm.arrays import offsets_to_parent_indices, find_run_starts

_ROUNDING_TOLERANCE = 1e-5
_VALUES_PER_STEP = 1 << 20


class VectorSegment(NamedTuple):
    """The original vectors, plus normalized and rotated copies split into column ``blocks``."""

    ids: np.ndarray
    vectors: np.ndarray
    blocks: list[np.ndarray]


class ScanResult(NamedTuple):
    """The top candidates per query, and the fraction of columns read across all query-candidate pairs."""

    query_ids: np.ndarray
    vec_ids: np.ndarray
    scores: np.ndarray
    share_read: float


def as_matrix(vectors: pa.Array, dimensions: int) -> np.ndarray:
    """Convert lists of doubles to zero-padded rows. Each is scaled by a power of two, preserving cosine similarity."""
    offsets = vectors.offsets.to_numpy() - vectors.offsets[0].as_py()
    rows = offsets_to_parent_indices(offsets)
    matrix = np.zeros((len(vectors), dimensions))
    matrix[rows, np.arange(len(rows)) - offsets[rows]] = vectors.flatten().to_numpy()
    return np.ldexp(matrix, -np.frexp(abs(matrix).max(axis=1, keepdims=True))[1])


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Scale each row to unit length."""
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def make_segment(
    ids: np.ndarray, vectors: np.ndarray, rotation: np.ndarray, block_columns: int
) -> VectorSegment:
    """Normalize and rotate vectors, then split them into float32 column blocks."""
    rotated = (l2_normalize(vectors) @ rotation).astype(np.float32)
    blocks = np.split(
        rotated, range(block_columns, len(rotation), block_columns), axis=1
    )
    return VectorSegment(
        ids, vectors, [np.ascontiguousarray(block) for block in blocks]
    )


def adaptive_scan(
    queries: VectorSegment,
    min_scores: np.ndarray,
    segment: VectorSegment,
    k: int,
    confidence: float,
) -> ScanResult:
    """Return the top ``k`` unpruned candidates per query. ``min_scores`` are cosine thresholds, NaN if unknown."""
    left, right = queries.blocks[0], segment.blocks[0]
    partial_dists = (
        (left * left).sum(axis=1)[:, None]
        + (right * right).sum(axis=1)
        - 2 * left @ right.T
    )
    partial_dists[queries.ids[:, None] == segment.ids] = np.inf
    radii = (
        2
        - 2
        * np.fmax(
            min_scores, _initial_score_thresholds(queries, segment, partial_dists, k)
        )
        + _ROUNDING_TOLERANCE
    )

    cumulative_dims = np.cumsum([block.shape[1] for block in segment.blocks])
    limits = np.minimum(
        cumulative_dims
        / cumulative_dims[-1]
        * (1 + confidence / np.sqrt(cumulative_dims)) ** 2,
        1,
    )
    query_idx, row_idx = np.nonzero(partial_dists <= limits[0] * radii[:, None])
    distances = partial_dists[query_idx, row_idx]
    values_read = partial_dists.size * cumulative_dims[0]
    for left, right, limit in zip(queries.blocks[1:], segment.blocks[1:], limits[1:]):
        values_read += len(query_idx) * left.shape[1]
        distances = distances + _score_pairs(
            _squared_distances, left, right, query_idx, row_idx
        )
        within_limit = distances <= limit * radii[query_idx]
        query_idx = query_idx[within_limit]
        row_idx = row_idx[within_limit]
        distances = distances[within_limit]
    return ScanResult(
        *_select_top_k(queries, segment, query_idx, row_idx, k),
        values_read / (partial_dists.size * cumulative_dims[-1]),
    )


def exhaustive_scan(
    queries: VectorSegment, segment: VectorSegment, k: int
) -> ScanResult:
    """Return the top ``k`` candidates per query by brute force."""
    cosines = l2_normalize(queries.vectors) @ l2_normalize(segment.vectors).T
    cosines[queries.ids[:, None] == segment.ids] = -np.inf
    min_scores = np.sort(cosines, axis=1)[:, -min(k, len(segment.ids))].clip(min=-1)
    return ScanResult(
        *_select_top_k(
            queries,
            segment,
            *np.nonzero(cosines >= min_scores[:, None] - _ROUNDING_TOLERANCE),
            k,
        ),
        1.0,
    )


def _initial_score_thresholds(
    queries: VectorSegment, segment: VectorSegment, partial_dists: np.ndarray, k: int
) -> np.ndarray:
    """Return the ``k``-th highest cosine of the ``2 * k`` nearest candidates in the first block, or -1 if too few."""
    if len(segment.ids) < 2 * k:
        return np.full(len(queries.ids), -1.0)
    row_idx = np.argpartition(partial_dists, 2 * k - 1, axis=1)[:, : 2 * k].ravel()
    query_idx = np.repeat(np.arange(len(queries.ids)), 2 * k)
    cosines = _score_pairs(
        _cosines, queries.vectors, segment.vectors, query_idx, row_idx
    )
    return np.sort(
        np.where(np.isfinite(partial_dists[query_idx, row_idx]), cosines, -1).reshape(
            -1, 2 * k
        ),
        axis=1,
    )[:, k]


def _select_top_k(
    queries: VectorSegment,
    segment: VectorSegment,
    query_idx: np.ndarray,
    row_idx: np.ndarray,
    k: int,
) -> list[np.ndarray]:
    scores = _score_pairs(
        _cosines, queries.vectors, segment.vectors, query_idx, row_idx
    )
    order = np.lexsort([segment.ids[row_idx], -scores, query_idx])
    starts = find_run_starts(query_idx[order])
    order = order[
        np.arange(len(order)) - np.repeat(starts, np.diff(starts, append=len(order)))
        < k
    ]
    return [queries.ids[query_idx[order]], segment.ids[row_idx[order]], scores[order]]


def _score_pairs(
    metric,
    left: np.ndarray,
    right: np.ndarray,
    query_idx: np.ndarray,
    row_idx: np.ndarray,
) -> np.ndarray:
    n_chunks = len(query_idx) * left.shape[1] // _VALUES_PER_STEP + 1
    chunks = zip(np.array_split(query_idx, n_chunks), np.array_split(row_idx, n_chunks))
    return np.concatenate(
        [
            metric(left.take(left_idx, axis=0), right.take(right_idx, axis=0))
            for left_idx, right_idx in chunks
        ]
    )


def _squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    diffs = left - right
    return np.einsum("ij,ij->i", diffs, diffs)


def _cosines(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    # Row-wise sums give identical vectors identical scores, which a matrix product does not guarantee.
    return (left * right).sum(axis=1) / np.sqrt(
        (left * left).sum(axis=1) * (right * right).sum(axis=1)
    )
