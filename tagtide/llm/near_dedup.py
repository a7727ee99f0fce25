"""Near-duplicate detection: the connected components of an exact Jaccard similarity join on word shingles.

Texts are split into words on ASCII whitespace, with ASCII letters lowercased. The sketch join reduces the corpus
to candidate groups (neighbourhoods), which are compared in tiles (block pairs) of bounded size. Each tile skips pairs
that are already connected, prefilters the rest by Hamming distance, verifies them on their shingle sets and returns
only a spanning forest. There are two passes:

1. Compare each text with a few dozen others in its largest neighbourhood. This connects almost all near duplicates,
   and a group of size ``n`` costs about ``n`` verifications.
2. Compare every pair that shares a neighbourhood and is still unconnected, so no match is missed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagtide.llm.bounded import Sieve, salted_join
from tagtide.llm.parity import JaccardSimilarity, build_bit_sketches, hamming_distances
from tagtide.llm.sketch_join import find_candidate_groups, profile_texts
from tagtide.llm.texts import document_id, has_word, to_row_struct, sanitize_text
from tagtide.llm.workers import with_computed_columns
from tagtide.operators.graph import connected_components
from tagtide.workspace import materialize, working_space

SHINGLES_PER_BLOCK = 1_000_000

_SHINGLES_PER_TEXT = 1_000
_SMALL_BLOCKS_PER_BLOCK = 16
_BRIDGE_SAMPLE_INTERVAL = 8
_TEXTS_PER_FILE = 500_000


class NearDuplicates:
    """Near-duplicate groups in ``docs``, computed as the connected components of the similarity graph.

    A text that is null or has no words never matches, not even its exact duplicates. All other rows are grouped by
    text alone, so ids may be null or duplicated. Only texts that pass the sketch join are shuffled.
    """

    def __init__(
        self,
        docs: DataFrame,
        similarity: JaccardSimilarity = JaccardSimilarity(),
        block_size: int = SHINGLES_PER_BLOCK,
    ):
        # Each node is a distinct text, identified by a 128-bit digest.
        node = F.unhex(F.substring(F.sha2("text", 256), 1, 32))
        rows = docs.select(
            to_row_struct(docs.columns), document_id(), sanitize_text().alias("text")
        )
        self._rows = rows.withColumns({"node": node, "address": F.xxhash64("text")})
        self._similarity = similarity
        self._block_size = block_size
        profiles = profile_texts(self._rows.drop("row"), similarity)
        self._profiles = materialize(
            profiles.withColumn("serial", F.monotonically_increasing_id()), "profiles"
        )
        parallelism = docs.sparkSession.sparkContext.defaultParallelism
        self._n_files = max(parallelism, self._profiles.count() // _TEXTS_PER_FILE)
        with working_space(docs.sparkSession, "near-duplicates") as persist_result:
            members = find_candidate_groups(self._rows, self._profiles, similarity)
            members = members.withColumn(
                "load", F.col("n_shingles") + _SHINGLES_PER_TEXT
            )
            self._grouped = persist_result(self._describe_groups(self._link(members)))

    def components(self) -> DataFrame:
        """Return each row's ``doc_id``, ``n_shingles``, ``component_id`` (its group's smallest id) and ``group_size``."""
        joined = salted_join(
            self._profiles,
            self._grouped,
            "node",
            "copies",
            F.xxhash64("serial"),
            "left",
        )
        return joined.selectExpr(
            "doc_id",
            "n_shingles",
            "coalesce(component_id, doc_id) AS component_id",
            "nvl(group_size, 1) AS group_size",
        )

    def representatives(self) -> DataFrame:
        """Return one row per group, unchanged: the one with the smallest id, with nulls ordered last."""
        flagged = Sieve(
            self._grouped.filter("copies > 1 OR NOT leads").select("node")
        ).mark(self._rows, "suspect")
        is_candidate = F.col("suspect") & has_word(F.col("text"))
        # Map-side aggregation shuffles each text once per task, and the join sees one row per text.
        first_rows = (
            flagged.filter(is_candidate)
            .groupBy("node")
            .agg(F.min_by("row", _nulls_last_sort_key("doc_id")).alias("row"))
        )
        deduplicated = first_rows.join(
            self._grouped.filter("NOT leads"), "node", "left_anti"
        )
        return (
            flagged.filter(~is_candidate)
            .select("row")
            .union(deduplicated.select("row"))
            .select("row.*")
        )

    def _link(self, members: DataFrame) -> DataFrame:
        """Run both comparison passes and return each connected ``node`` with its ``component``."""
        members = self._store(
            self._with_totals(members).filter("size > 1"), "neighbours"
        )
        shingle_sets = materialize(
            self._shingle_sets(members.select("node").distinct()), "shingles"
        )
        components = self._components(self._first_tiles(members), shingle_sets)
        labelled = members.join(components, "node", "left").withColumn(
            "label", F.coalesce("component", "node")
        )
        merged = self._components(
            self._open_tiles(self._store(labelled, "labelled")), shingle_sets
        )
        component_mapping = merged.toDF("component", "merged").join(
            components.groupBy("component").count(), "component"
        )
        remapped = salted_join(
            components,
            component_mapping,
            "component",
            "count",
            F.xxhash64("node"),
            "left",
        )
        new_nodes = merged.join(components, "node", "left_anti")
        return remapped.selectExpr(
            "node", "coalesce(merged, component) AS component"
        ).union(new_nodes)

    def _shingle_sets(self, nodes: DataFrame) -> DataFrame:
        similarity = self._similarity
        texts = (
            Sieve(nodes)
            .filter(self._rows.select("node", "text"))
            .dropDuplicates(["node"])
        )
        return with_computed_columns(
            texts.join(nodes, "node", "left_semi"),
            lambda texts: [
                [shingles.tobytes() for shingles in similarity.shingle_sets(texts)]
            ],
            "shingles BINARY",
            F.col("text"),
        ).drop("text")

    def _first_tiles(self, members: DataFrame) -> DataFrame:
        """Assign each text to a small block of its largest neighbourhood. A sample is assigned twice to bridge blocks."""
        ranked_neighbourhoods = F.sort_array(
            F.collect_list(F.struct("size", "neighbourhood")), asc=False
        )["neighbourhood"]
        assignments = (
            members.groupBy("node", "load")
            .agg(ranked_neighbourhoods.alias("ranked"))
            .selectExpr(
                "node",
                "load",
                f"posexplode(slice(ranked || ranked, 1, IF(pmod(hash(node), {_BRIDGE_SAMPLE_INTERVAL}) = 0, 2, 1)))"
                " AS (visit, neighbourhood)",
            )
        )
        block_id = F.pmod(
            F.xxhash64("node", "visit"),
            F.ceil(F.col("total") * _SMALL_BLOCKS_PER_BLOCK / self._block_size),
        )
        block_assignments = self._with_totals(assignments).withColumn("block", block_id)
        return block_assignments.selectExpr(
            "*", "block AS low", "block AS high", "node AS label"
        )

    def _open_tiles(self, labelled: DataFrame) -> DataFrame:
        """Build tiles covering all pairs that share a neighbourhood but have different labels.

        A neighbourhood's largest component (``settled``) needs no internal comparisons. Neighbourhoods with the same
        largest component are merged. Each block of the remaining (``loose``) members is paired with every block.
        """
        component_loads = labelled.groupBy(
            "neighbourhood", "size", "total", "label"
        ).agg(F.sum("load").alias("load"))
        largest_components = component_loads.groupBy(
            "neighbourhood", "size", "total"
        ).agg(F.max(F.struct("load", "label")).alias("settled"))
        unresolved = self._store(
            largest_components.filter("settled.load < total").select(
                "neighbourhood", "size", "settled"
            ),
            "mixed",
        )
        merged = salted_join(
            labelled.drop("size"),
            unresolved,
            "neighbourhood",
            "size",
            F.xxhash64("node"),
        ).selectExpr(
            "settled.label AS neighbourhood",
            "node",
            "label",
            "load",
            "label != settled.label AS loose",
        )
        block_plan = self._with_totals(
            merged.distinct(), F.expr("sum(IF(loose, load, 0)) AS loose_total")
        )
        # When there are few ``loose`` members they are cheap to replicate, so the largest component can use small blocks.
        min_block_size = self._block_size // _SMALL_BLOCKS_PER_BLOCK
        block_size = F.least(
            F.greatest("loose_total", F.lit(min_block_size)), F.lit(self._block_size)
        )
        block_plan = block_plan.withColumns(
            {
                "n_loose": F.ceil(F.col("loose_total") / block_size),
                "n_settled": F.ceil(F.expr("total - loose_total") / block_size),
            }
        )
        block_assignments = block_plan.selectExpr(
            "*",
            "IF(loose, pmod(hash(node), n_loose), n_loose + pmod(hash(node), n_settled)) AS block",
            "explode(sequence(0, n_loose + IF(loose, n_settled, 0) - 1)) AS other",
        )
        return block_assignments.withColumns(
            {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
        )

    def _components(self, tiles: DataFrame, shingle_sets: DataFrame) -> DataFrame:
        similarity = self._similarity

        def compare_tile(tile: pa.Table) -> pa.Table:
            return _find_spanning_edges(tile, similarity)

        tiles = self._store(
            tiles.select("neighbourhood", "low", "high", "block", "node", "label"),
            "tiles",
        )
        tiles_with_shingles = tiles.join(
            Sieve(tiles.select("node")).filter(shingle_sets), "node"
        )
        edges = tiles_with_shingles.groupBy(
            "neighbourhood", "low", "high"
        ).applyInArrow(compare_tile, "label BINARY, root BINARY")
        return connected_components(edges.repartition(self._n_files)).toDF(
            "node", "component"
        )

    def _describe_groups(self, components: DataFrame) -> DataFrame:
        """Return ``copies``, group id, group size and a representative flag (``leads``) per text in a multi-row group."""
        nonempty_by_node = self._profiles.filter("n_shingles > 0").groupBy("node")
        text_stats = nonempty_by_node.agg(
            F.min("doc_id").alias("first_id"), F.count("*").alias("copies")
        )
        grouped = text_stats.join(components, "node", "left").filter(
            "copies > 1 OR component IS NOT NULL"
        )
        grouped = self._store(
            grouped.withColumn("component", F.coalesce("component", "node")), "grouped"
        )
        group_stats = grouped.groupBy("component").agg(
            F.min("first_id").alias("component_id"),
            F.sum("copies").alias("group_size"),
            F.count("*").alias("texts"),
            F.min(F.struct(_nulls_last_sort_key("first_id"), "node"))["node"].alias(
                "leader"
            ),
        )
        joined = salted_join(
            grouped,
            self._store(group_stats, "groups"),
            "component",
            "texts",
            F.xxhash64("node"),
        )
        return joined.selectExpr(
            "node", "copies", "component_id", "group_size", "node = leader AS leads"
        )

    def _with_totals(self, members: DataFrame, *extra_aggs: Column) -> DataFrame:
        """Add each neighbourhood's ``size``, its ``total`` load and any ``extra_aggs``."""
        members = self._store(members, "members")
        totals = members.groupBy("neighbourhood").agg(
            F.count("*").alias("size"), F.sum("load").alias("total"), *extra_aggs
        )
        return salted_join(members, totals, "neighbourhood", "size", F.xxhash64("node"))

    def _store(self, df: DataFrame, purpose: str) -> DataFrame:
        """Coalesce and materialize narrow rows. Session partitioning is sized for texts and would write many small files."""
        return materialize(df.coalesce(self._n_files), purpose)


def _nulls_last_sort_key(col_name: str) -> Column:
    return F.struct(F.col(col_name).isNull(), col_name)


def _find_spanning_edges(tile: pa.Table, similarity: JaccardSimilarity) -> pa.Table:
    """Compare block ``low`` with block ``high`` and return edges from each label to the smallest in its component."""
    labels = tile["label"].to_pylist()
    unique_labels = sorted(set(labels))
    label_to_index = {label: index for index, label in enumerate(unique_labels)}
    roots = np.array([label_to_index[label] for label in labels])
    shingle_sets = [
        np.frombuffer(serialized, np.uint64)
        for serialized in tile["shingles"].to_pylist()
    ]
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    sketches = build_bit_sketches(shingle_sets)
    in_low, in_high = (
        tile["block"].to_numpy() == tile[side][0].as_py() for side in ("low", "high")
    )

    is_eligible = in_low & ~in_high
    for member in np.flatnonzero(in_high):
        max_distances = similarity.max_difference(sizes + sizes[member])
        size_matches = np.flatnonzero(
            is_eligible
            & (roots != roots[member])
            & (abs(sizes - sizes[member]) <= max_distances)
        )
        excess = (
            hamming_distances(sketches[size_matches], sketches[member])
            - max_distances[size_matches]
        )
        candidates = size_matches[excess <= 0][np.argsort(excess[excess <= 0])]
        while len(candidates):
            candidate = candidates[0]
            candidates = candidates[1:]
            if similarity.links(shingle_sets[member], shingle_sets[candidate]):
                min_root, max_root = sorted((roots[member], roots[candidate]))
                roots[roots == max_root] = min_root
                candidates = candidates[roots[candidates] != min_root]
        is_eligible[member] = in_low[member]

    edges = {
        label: unique_labels[root]
        for label, root in zip(labels, roots)
        if label != unique_labels[root]
    }
    return pa.table(
        {
            "label": pa.array(edges, pa.binary()),
            "root": pa.array(edges.values(), pa.binary()),
        }
    )
