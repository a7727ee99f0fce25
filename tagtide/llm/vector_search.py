"""Approximate nearest neighbour search by cosine similarity, using an inverted file (IVF) index with early pruning.

A vector is a row with a ``vec_id`` and an ``embedding``. It is skipped if either is null, or if the embedding is all
zeros or has a null or non-finite component. Shorter vectors are zero-padded, and queries longer than every indexed
vector are dropped. Rows with the same id are separate candidates but are deduplicated as queries. A query never
matches a row with its own id. Other columns are ignored.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagtide.llm.arrays import lengths_to_offsets
from tagtide.llm.bounded import bounded_sample
from tagtide.llm.vector_scan import (
    ScanResult,
    VectorSegment,
    adaptive_scan,
    as_matrix,
    l2_normalize,
    exhaustive_scan,
    make_segment,
)
from tagtide.llm.workers import cache_per_worker, configure_arrow_batch_size
from tagtide.workspace import materialize, temporary_table

MAX_SAMPLE_COMPONENTS = 1 << 24
MAX_LISTS = 4_096
SEGMENT_VALUES = 1 << 19
RECALL_QUERIES = 200
MAX_BROADCAST_BYTES = 32 << 20

_SAMPLES_PER_LIST = 128
_KMEANS_ITERATIONS = 10
_QUERIES_PER_BLOCK = 512
_QUERY_BLOCK_SCHEMA = (
    "list_no INT, part INT, query_ids BINARY, query_vectors BINARY, floors BINARY"
)
_HITS_SCHEMA = "query_id BIGINT, vec_id BIGINT, score DOUBLE, list_no INT"

ScanFunction = Callable[[VectorSegment, np.ndarray, VectorSegment], ScanResult]


@dataclass(frozen=True)
class IndexParams:
    """The inverted list ``centroids``, the random ``rotation`` matrix, and the number of rotated columns per block."""

    centroids: np.ndarray
    rotation: np.ndarray
    block_columns: int

    def closeness(self, vectors: np.ndarray) -> np.ndarray:
        """Return the cosine similarity between each vector and each centroid."""
        return l2_normalize(vectors) @ self.centroids.T

    def matrix(self, vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
        """Convert an Arrow column of vectors to a matrix."""
        combined = (
            vectors.combine_chunks()
            if isinstance(vectors, pa.ChunkedArray)
            else vectors
        )
        return as_matrix(combined, len(self.rotation))

    def segment(self, ids: np.ndarray, vectors: np.ndarray) -> VectorSegment:
        """Build a segment for scanning from ids and vectors."""
        return make_segment(ids, vectors, self.rotation, self.block_columns)

    def unpack(self, ids: bytes, vectors: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Deserialize ids and vectors, returning the vectors as float64."""
        id_array = np.frombuffer(ids, np.int64)
        shape = len(id_array), len(self.rotation)
        return id_array, np.frombuffer(
            vectors, f"f{len(vectors) // math.prod(shape)}"
        ).reshape(shape).astype(float)

    def stored_segment(self, row: dict) -> VectorSegment:
        """Deserialize the segment stored in an index row."""
        ids, vectors = self.unpack(row["ids"], row["vectors"])
        return VectorSegment(
            ids,
            vectors,
            [
                np.frombuffer(block, "f4").reshape(len(ids), -1)
                for block in row["blocks"]
            ],
        )


class VectorIndex:
    """IVF index that assigns each valid vector to the inverted list of its nearest centroid.

    Centroids are fitted on a sample of at most ``max_sample_values`` components. Lists are stored in segments capped at
    roughly ``segment_values`` components and twice the average list size, so a skewed list is scanned by many tasks.

    Query sets of up to ``max_broadcast_bytes`` are broadcast to avoid shuffling the segments. Larger sets are split
    into blocks and joined with the segments. Both strategies return the same result.
    """

    def __init__(
        self,
        vectors: DataFrame,
        n_lists: int | None = None,
        block_columns: int = 16,
        segment_values: int = SEGMENT_VALUES,
        max_sample_values: int = MAX_SAMPLE_COMPONENTS,
        seed: int = 0,
        max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
    ):
        configure_arrow_batch_size(vectors.sparkSession)
        self._max_broadcast_bytes = max_broadcast_bytes
        valid_vectors = _filter_valid_vectors(vectors)
        count, dimensions = valid_vectors.agg(
            F.count("*"), F.coalesce(F.max(F.size("embedding")), F.lit(1))
        ).first()
        n_lists = min(n_lists or math.isqrt(count) // 2 + 1, MAX_LISTS)
        limit = min(n_lists * _SAMPLES_PER_LIST, max_sample_values // dimensions + 1)
        sample = (
            bounded_sample(valid_vectors, limit, "vec_id", "embedding")
            .toArrow()["embedding"]
            .combine_chunks()
        )
        rotation = np.linalg.qr(
            np.random.default_rng(seed).normal(size=(dimensions, dimensions))
        ).Q
        self._geometry = IndexParams(
            _fit_centroids(as_matrix(sample, dimensions), n_lists),
            rotation,
            block_columns,
        )

        assignments = valid_vectors.withColumn(
            "list_no", _make_nearest_lists_udf(self._geometry, 1)("embedding")[0]
        )
        with temporary_table(
            assignments.withColumn("serial", F.monotonically_increasing_id()), "listed"
        ) as assignments:
            self._parts = np.zeros(len(self._geometry.centroids), np.int64)
            segment_rows = min(
                segment_values / dimensions, 2 * count / len(self._parts)
            )
            for list_no, size in assignments.groupBy("list_no").count().collect():
                self._parts[list_no] = math.ceil(size / max(segment_rows, 1))
            self._segments = materialize(self._cut_segments(assignments), "segments")

    def search(
        self, queries: DataFrame, k: int, probes: int, confidence: float = 2.1
    ) -> DataFrame:
        """Return ``query_id``, ``rank``, ``vec_id`` and exact cosine ``score`` for each query's top ``k`` hits.

        The nearest list is scanned first, and its ``k``-th highest score is the threshold for the other ``probes - 1``
        lists. If the nearest list has too few candidates, the query probes all lists. Ties are broken by id.
        """

        def scan(
            queries: VectorSegment, min_scores: np.ndarray, segment: VectorSegment
        ) -> ScanResult:
            return adaptive_scan(queries, min_scores, segment, k, confidence)

        nearest_lists = _make_nearest_lists_udf(self._geometry, probes)("embedding")
        routed_queries = materialize(
            self._distinct(queries).withColumn("lists", nearest_lists), "queries"
        )
        first_probes = routed_queries.withColumns(
            {"lists": F.slice("lists", 1, 1), "floor": F.lit(math.nan)}
        )
        first_hits = materialize(
            _top_k_hits(self._scan(first_probes, scan), k), "first-hits"
        )
        min_scores = first_hits.filter(F.col("rank") == k).selectExpr(
            "query_id AS vec_id", "score AS floor"
        )
        lists = F.when(F.col("floor").isNull(), self._all_lists()).otherwise(
            F.col("lists")
        )
        remaining_probes = routed_queries.join(min_scores, "vec_id", "left").withColumn(
            "lists", F.array_remove(lists, F.col("lists")[0])
        )
        hits = self._scan(remaining_probes, scan)
        return _top_k_hits(hits.union(first_hits.select(*hits.columns)), k).drop(
            "list_no"
        )

    def exact_search(self, queries: DataFrame, k: int) -> DataFrame:
        """Find the exact ``k`` nearest neighbours by brute force, returning the ``search`` columns plus ``list_no``."""
        routed_queries = self._distinct(queries).withColumns(
            {"lists": self._all_lists(), "floor": F.lit(math.nan)}
        )
        return _top_k_hits(
            self._scan(
                routed_queries,
                lambda queries, _, segment: exhaustive_scan(queries, segment, k),
            ),
            k,
        )

    def probes_for(
        self,
        queries: DataFrame,
        k: int,
        recall: float,
        max_queries: int = RECALL_QUERIES,
    ) -> int:
        """Return the minimum probe count that reaches ``recall`` on a sample of up to ``max_queries`` queries."""
        sample = materialize(
            bounded_sample(self._distinct(queries), max_queries, "vec_id"), "sample"
        )
        nearest_lists = _make_nearest_lists_udf(self._geometry, len(self._parts))(
            "embedding"
        )
        probe_order = sample.select(
            F.col("vec_id").alias("query_id"), nearest_lists.alias("lists")
        )
        required_probes = (
            self.exact_search(sample, k)
            .join(probe_order, "query_id")
            .selectExpr("array_position(lists, list_no)")
        )
        return int(
            np.quantile(
                [row[0] for row in required_probes.collect()] or [1],
                recall,
                method="higher",
            )
        )

    def recall_of(
        self,
        results: DataFrame,
        queries: DataFrame,
        k: int,
        max_queries: int = RECALL_QUERIES,
    ) -> float:
        """Return the recall@k of ``results`` on a sample of up to ``max_queries`` queries."""
        ground_truth = self.exact_search(
            bounded_sample(self._distinct(queries), max_queries, "embedding", "vec_id"),
            k,
        )
        hits = results.select("query_id", "vec_id", F.lit(1).alias("hit")).distinct()
        recall = (
            ground_truth.join(hits, ["query_id", "vec_id"], "left")
            .agg(F.avg(F.coalesce("hit", F.lit(0))))
            .first()[0]
        )
        return 1.0 if recall is None else recall

    def _distinct(self, queries: DataFrame) -> DataFrame:
        valid_queries = _filter_valid_vectors(queries).filter(
            F.size("embedding") <= len(self._geometry.rotation)
        )
        return valid_queries.groupBy("vec_id").agg(
            F.max("embedding").alias("embedding")
        )

    def _all_lists(self) -> Column:
        return F.sequence(F.lit(0), F.lit(len(self._parts) - 1))

    def _cut_segments(self, assignments: DataFrame) -> DataFrame:
        params = self._geometry

        def serialize_segment(rows: pa.Table) -> pa.Table:
            rows = rows.sort_by("vec_id")
            ids, vectors, blocks = params.segment(
                rows["vec_id"].to_numpy(), params.matrix(rows["embedding"])
            )
            payload = {
                "ids": [ids.tobytes()],
                "vectors": [_serialize_vectors(vectors)],
                "blocks": [[b.tobytes() for b in blocks]],
            }
            return pa.table(
                {"list_no": rows["list_no"][:1], "part": rows["part"][:1], **payload}
            )

        part = F.pmod(
            F.xxhash64("serial"), F.get(F.lit(self._parts), F.col("list_no"))
        ).cast("int")
        schema = (
            "list_no INT, part INT, ids BINARY, vectors BINARY, blocks ARRAY<BINARY>"
        )
        return (
            assignments.withColumn("part", part)
            .groupBy("list_no", "part")
            .applyInArrow(serialize_segment, schema)
        )

    def _scan(self, routed_queries: DataFrame, scan: ScanFunction) -> DataFrame:
        """Return the hits from every segment of each query's ``lists``, using ``floor`` as the score threshold."""
        routed_queries = routed_queries.select("vec_id", "embedding", "lists", "floor")
        n_bytes = (
            routed_queries.agg(
                F.sum(8 * (F.size("lists") + len(self._geometry.rotation) + 2))
            ).first()[0]
            or 0
        )
        return (
            self._scan_in_place
            if 0 < n_bytes <= self._max_broadcast_bytes
            else self._scan_by_join
        )(routed_queries, scan)

    def _scan_in_place(
        self, routed_queries: DataFrame, scan: ScanFunction
    ) -> DataFrame:
        params = self._geometry
        (batch,) = routed_queries.toArrow().combine_chunks().to_batches()
        get_probes = cache_per_worker(
            routed_queries.sparkSession, _QueryProbes, *_QueryProbes.of(batch, params)
        )

        def scan_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for row in _iter_rows(batches):
                segment = params.stored_segment(row)
                for ids, vectors, min_scores in get_probes().blocks(row["list_no"]):
                    yield _hits_to_record_batch(
                        scan(params.segment(ids, vectors), min_scores, segment),
                        row["list_no"],
                    )

        probed_lists = batch["lists"].flatten().unique().tolist()
        return self._segments.filter(F.col("list_no").isin(probed_lists)).mapInArrow(
            scan_partition, _HITS_SCHEMA
        )

    def _scan_by_join(self, routed_queries: DataFrame, scan: ScanFunction) -> DataFrame:
        params = self._geometry
        segment_counts = self._parts

        def build_query_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from _iter_query_blocks(
                    _QueryProbes.of(batch, params), segment_counts
                )

        def scan_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for pair in _iter_rows(batches):
                queries = params.segment(
                    *params.unpack(pair["query_ids"], pair["query_vectors"])
                )
                hits = scan(
                    queries, np.frombuffer(pair["floors"]), params.stored_segment(pair)
                )
                yield _hits_to_record_batch(hits, pair["list_no"])

        # Force a sort-merge join: Spark would estimate the blocks to be as small as the queries and broadcast them.
        pairs = routed_queries.mapInArrow(build_query_blocks, _QUERY_BLOCK_SCHEMA).join(
            self._segments.hint("merge"), ["list_no", "part"]
        )
        return pairs.mapInArrow(scan_partition, _HITS_SCHEMA)


class _QueryProbes(NamedTuple):
    """A batch of queries. ``rows[offsets[n]:offsets[n + 1]]`` holds the indices of those that probe list ``n``."""

    ids: np.ndarray
    vectors: np.ndarray
    floors: np.ndarray
    rows: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch, params: IndexParams) -> _QueryProbes:
        """Build from rows with a ``vec_id``, an ``embedding``, ``lists`` to probe and a score threshold (``floor``)."""
        lists = batch["lists"].flatten().to_numpy()
        rows = (
            batch["lists"]
            .value_parent_indices()
            .to_numpy()[np.argsort(lists, kind="stable")]
        )
        columns = (
            batch["vec_id"].to_numpy(),
            params.matrix(batch["embedding"]),
            batch["floor"].to_numpy(False),
        )
        return cls(
            *columns,
            rows,
            lengths_to_offsets(np.bincount(lists, minlength=len(params.centroids))),
        )

    def blocks(
        self, list_no: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the ids, vectors and score thresholds of the queries that probe a list, in bounded-size blocks."""
        rows = self.rows[self.offsets[list_no] : self.offsets[list_no + 1]]
        for start in range(0, len(rows), _QUERIES_PER_BLOCK):
            block_rows = rows[start : start + _QUERIES_PER_BLOCK]
            yield self.ids[block_rows], self.vectors[block_rows], self.floors[
                block_rows
            ]


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    precision = (
        "float"
        if vectors.select("embedding").dtypes[0][1] == "array<float>"
        else "double"
    )
    typed = vectors.select(
        F.col("vec_id").cast("long"), F.col("embedding").cast(f"array<{precision}>")
    )
    is_finite = F.forall(
        "embedding", lambda value: value.isNotNull() & (F.abs(value) < math.inf)
    )
    return typed.filter(
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("embedding", lambda value: value != 0)
    )


def _fit_centroids(sample: np.ndarray, n_lists: int) -> np.ndarray:
    """Run spherical k-means, initialized with the first distinct unit vectors of a randomly ordered sample."""
    if not len(sample):
        return np.eye(1, sample.shape[1])
    points = l2_normalize(sample)
    centroids = points[
        np.sort(np.unique(points, axis=0, return_index=True)[1])[:n_lists]
    ]
    chunks = np.array_split(points, len(points) // _QUERIES_PER_BLOCK + 1)
    for _ in range(_KMEANS_ITERATIONS):
        sums = np.zeros_like(centroids)
        np.add.at(
            sums,
            np.concatenate([(chunk @ centroids.T).argmax(axis=1) for chunk in chunks]),
            points,
        )
        centroids = l2_normalize(
            np.where(sums.any(axis=1, keepdims=True), sums, centroids)
        )
    return centroids


def _make_nearest_lists_udf(
    params: IndexParams, probes: int
) -> Callable[[str], Column]:
    def find_nearest_lists(vectors: pa.Array) -> pa.Array:
        chunks = np.array_split(
            params.matrix(vectors), len(vectors) // _QUERIES_PER_BLOCK + 1
        )
        lists = np.concatenate(
            [_top_k_indices(params.closeness(chunk), probes) for chunk in chunks]
        )
        return pa.array(list(lists.astype(np.int32)), pa.list_(pa.int32()))

    return F.arrow_udf(find_nearest_lists, "ARRAY<INT>")


def _top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    if k == 1:
        return scores.argmax(axis=1)[:, None]
    return np.argsort(-scores, axis=1, kind="stable")[:, :k].copy()


def _iter_query_blocks(
    query_probes: _QueryProbes, segment_counts: np.ndarray
) -> Iterator[pa.RecordBatch]:
    for list_no, n_segments in enumerate(segment_counts):
        for ids, vectors, min_scores in query_probes.blocks(list_no):
            block = (
                [ids.tobytes()],
                [_serialize_vectors(vectors)],
                [min_scores.tobytes()],
            )
            for part in range(n_segments):
                yield pa.record_batch(
                    [np.int32([list_no]), np.int32([part]), *block],
                    ["list_no", "part", "query_ids", "query_vectors", "floors"],
                )


def _serialize_vectors(vectors: np.ndarray) -> bytes:
    """Serialize vectors as float32 if the cast is lossless, otherwise as float64."""
    downcast = vectors.astype(np.float32)
    return (downcast if np.array_equal(downcast, vectors) else vectors).tobytes()


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    return (row for batch in batches for row in batch.to_pylist())


def _hits_to_record_batch(hits: ScanResult, list_no: int) -> pa.RecordBatch:
    columns = [
        hits.query_ids,
        hits.vec_ids,
        hits.scores,
        np.full(len(hits.scores), list_no, np.int32),
    ]
    return pa.record_batch(columns, ["query_id", "vec_id", "score", "list_no"])


def _top_k_hits(hits: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return hits.select(
        "query_id", rank.alias("rank"), "vec_id", "score", "list_no"
    ).filter(F.col("rank") <= k)
