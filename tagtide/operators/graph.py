"""Algorithms on the undirected keyword graph.

Each edge is a single ``(keyword_a, keyword_b)`` row. Each pass is written to the shared checkpoint directory to
truncate lineage, so query plans stay small and losing an executor only recomputes the current pass.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagtide.tasks import map_partitions
from tagtide.workspace import checkpoint, materialize, working_space

_EDGES_PER_PARTITION = 100_000
_EDGES_PER_FILE = 2_000_000
_STEPS_PER_PASS = 4
_MAX_PASSES = 100
_ORDERED_PASSES = 3


class WeightedGraph:
    """A graph with a ``weight`` on each edge, prepared for iterative message passing.

    ``nodes`` holds each keyword's degree (``links``), weighted degree (``strength``) and number of salt buckets
    (``parts``). To limit skew, a hub's edges are salted into buckets of bounded size and its state is replicated to
    each bucket, so no single task processes all neighbours of the highest-degree hashtag.
    """

    def __init__(self, edges: DataFrame, links_per_part: int = _EDGES_PER_PARTITION):
        links = _symmetrize_edges(checkpoint(edges), "weight")
        nodes = links.groupBy("keyword").agg(
            F.count("*").alias("links"), F.sum("weight").alias("strength")
        )
        self.nodes = materialize(
            nodes.withColumn("parts", F.ceil(F.col("links") / links_per_part)), "nodes"
        )
        # There is at most one hub per ``links_per_part`` edges, so broadcast the hubs to avoid shuffling the edges.
        hubs = self.nodes.filter("parts > 1")
        salted_edges = links.join(F.broadcast(hubs), "keyword", "left").selectExpr(
            "keyword AS sender",
            "pmod(hash(neighbour), coalesce(parts, 1)) AS part",
            "neighbour",
            "weight",
        )
        # Add null-weight self-loops so each node receives its own state along with its neighbours' messages.
        self._routes = checkpoint(
            salted_edges.union(self.nodes.selectExpr("keyword", "0", "keyword", "NULL"))
        )
        self._has_hubs = not hubs.isEmpty()

    def gather(
        self,
        state: DataFrame,
        *aggregates: Column,
        keep: tuple[str, ...] = (),
        receivers: DataFrame | None = None,
    ) -> DataFrame:
        """Send each node's ``state`` row to its neighbours and to itself, and aggregate the messages per receiver.

        ``state`` extends ``nodes``. The aggregates can reference the sender's columns and the edge ``weight``, which
        is null on self-loops. The result also has the node's own ``strength``, ``parts`` and ``keep`` columns.
        If ``receivers`` is given, only the nodes in its ``keyword`` column receive messages and are returned.
        """
        routes = self._routes
        if receivers is not None:
            routes = routes.join(
                receivers.selectExpr("keyword AS neighbour"), "neighbour", "left_semi"
            )
        senders = state.withColumnRenamed("keyword", "sender")
        join_keys = ["sender"]
        # Without hubs, skip salting so the join reuses the state's partitioning from the previous step.
        if self._has_hubs:
            senders = senders.selectExpr("*", "explode(sequence(0, parts - 1)) AS part")
            join_keys = ["sender", "part"]
        own_state = (
            F.expr(f"max(IF(weight IS NULL, {name}, NULL)) AS {name}")
            for name in ("strength", "parts", *keep)
        )
        messages = routes.join(senders.hint("shuffle_hash"), join_keys)
        return messages.groupBy(F.col("neighbour").alias("keyword")).agg(
            *own_state, *aggregates
        )


def page_rank(
    graph: WeightedGraph, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Compute each node's weighted PageRank ``score``, scaled to a mean of 1, within the relative ``tolerance``.

    The edges are symmetric, so Chebyshev semi-iteration applies and needs about a third of the power iteration steps.

    Convergence uses a per-node bound. If all residuals are within ``w * (1 + slack * strength)``, every error is
    within ``w * (score + slack * strength) / (1 - damping)``. The slack avoids an overly strict threshold for hubs.
    """
    state = graph.nodes.selectExpr("*", "1D AS score", "1D AS previous", "1D AS boost")
    slack = 0.0
    for _ in range(_MAX_PASSES):
        for _ in range(_STEPS_PER_PASS):
            state = _chebyshev_step(graph, state, damping)
        state = checkpoint(state)
        residual, min_ratio = state.selectExpr(
            f"max(abs(improved - previous) / (1 + {slack}D * strength))",
            "min(improved / strength)",
        ).first()
        if residual is None or (
            min_ratio > 0
            and residual * (1 + slack / min_ratio) <= tolerance * (1 - damping)
        ):
            return state.selectExpr("keyword", "improved AS score")
        slack = max(min_ratio, 0.0)
    raise RuntimeError(f"PageRank did not reach a tolerance of {tolerance}")


def connected_components(
    edges: DataFrame, max_local_edges: int = _EDGES_PER_PARTITION
) -> DataFrame:
    """Label each ``keyword`` in ``edges`` with its connected ``component``, identified by a representative keyword.

    The first two columns of ``edges`` are the endpoints, of any orderable type. Each pass contracts every node into
    the minimum of its neighbourhood. The first passes compare node IDs, which converges immediately on star graphs
    centred on their minimum node. Later passes compare hashes, which removes a constant fraction of the nodes
    regardless of topology; even a long chain takes a logarithmic number of passes
    (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020). Once the contracted graph has at
    most ``max_local_edges`` edges, a single task finishes it with union-find.
    """
    with working_space(edges.sparkSession, "components") as save_result:
        return save_result(_contract_graph(edges, max_local_edges))


def _contract_graph(edges: DataFrame, max_local_edges: int) -> DataFrame:
    links = _symmetrize_edges(
        materialize(
            edges.select(*edges.columns[:2]).toDF("keyword_a", "keyword_b"), "edges"
        )
    )
    mappings = []
    n_links = links.count()
    parallelism = edges.sparkSession.sparkContext.defaultParallelism
    for seed in count():
        min_priority = F.min(
            F.least(
                _random_priority("keyword", seed), _random_priority("neighbour", seed)
            )
        )
        n_files = max(parallelism, n_links // _EDGES_PER_FILE)
        mapping = materialize(
            links.groupBy("keyword")
            .agg(min_priority["node"].alias("component"))
            .coalesce(n_files),
            "merge",
        )
        mappings.append(mapping)
        labelled = links.join(mapping, "keyword").join(
            mapping.toDF("neighbour", "other"), "neighbour"
        )
        contracted = labelled.filter("component != other").selectExpr(
            "component AS keyword", "other AS neighbour"
        )
        links = materialize(contracted.distinct().coalesce(n_files), "links")
        if (n_links := links.count()) <= max_local_edges:
            break
    components = map_partitions(links.coalesce(1), _union_find, mapping.schema.toDDL())
    for mapping in reversed(mappings):
        resolved = mapping.join(
            components.toDF("component", "final"), "component", "left"
        )
        components = resolved.selectExpr(
            "keyword", "coalesce(final, component) AS component"
        )
    return components


def _union_find(links: Iterator[tuple]) -> Iterator[tuple]:
    parents = {}

    def find_root(node: object) -> object:
        while parents.setdefault(node, node) != node:
            parents[node] = parents[parents[node]]
            node = parents[node]
        return node

    for endpoints in links:
        min_root, max_root = sorted(map(find_root, endpoints))
        parents[max_root] = min_root
    return ((node, find_root(node)) for node in parents)


def _chebyshev_step(
    graph: WeightedGraph, state: DataFrame, damping: float
) -> DataFrame:
    updated_score = F.expr(
        f"1D - {damping}D + {damping}D * sum(score * weight / strength) AS improved"
    )
    # ``boost`` is a column rather than a literal so that every step reuses the same generated code.
    return graph.gather(
        state, updated_score, keep=("score", "previous", "boost")
    ).selectExpr(
        "* EXCEPT (score, previous, boost)",
        "previous + boost * (improved - previous) AS score",
        "score AS previous",
        f"1 / (1 - {damping**2}D * IF(boost = 1, 2, boost) / 4) AS boost",
    )


def _random_priority(node_col: str, seed: int) -> Column:
    priority_sql = "0L" if seed < _ORDERED_PASSES else f"xxhash64({node_col}, {seed:d})"
    return F.expr(f"struct({priority_sql} AS lot, {node_col} AS node)")


def _symmetrize_edges(edges: DataFrame, *keep: str) -> DataFrame:
    return edges.selectExpr(
        "stack(2, keyword_a, keyword_b, keyword_b, keyword_a) AS (keyword, neighbour)",
        *keep,
    )
