"""Train keyword embeddings from co-occurrence and use them to suggest related keywords.

Each embedding is randomly initialized and repeatedly updated with a weighted sum of its neighbours, which is power
iteration towards the leading eigenvectors of the graph (Rychalska et al., "Cleora", 2021). Each iteration is a join
and an aggregation, so the vocabulary is never collected to a single machine.
"""

from __future__ import annotations

import sys

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagtide.analytics.joint_use import KeywordCooccurrence
from tagtide.functions.evaluation import evaluate_once
from tagtide.operators.graph import WeightedGraph
from tagtide.operators.neighbours import find_nearest_neighbours
from tagtide.workspace import materialize

_MAX_DIMENSIONS = 64
# Without a self-loop weight, a keyword with one neighbour would just swap vectors with it.
_SELF_WEIGHT = 0.3


def train_embeddings(
    cooccurrence: KeywordCooccurrence,
    min_posts: int = 10,
    dimensions: int = 32,
    steps: int = 2,
) -> DataFrame:
    """Train on all pairs and return a unit ``vector`` per keyword that co-occurs in at least ``min_posts`` posts."""
    if not 1 <= dimensions <= _MAX_DIMENSIONS:
        raise ValueError(
            f"dimensions must be from 1 to {_MAX_DIMENSIONS}, one for each bit of a keyword's hash"
        )
    initial_vector = _l2_normalize(
        F.expr(
            f"transform(sequence(0, {dimensions - 1}), i -> bit_get(xxhash64(keyword), i) - 0.5D)"
        )
    )
    # Normalize each edge weight by the neighbour's total co-occurrence weight, so the most frequent hashtags do not
    # dominate every embedding.
    weight_sql = f"coalesce(weight / strength, {_SELF_WEIGHT}D)"
    weighted_sum = F.expr(
        "array({})".format(
            ", ".join(f"sum(vector[{i}] * {weight_sql})" for i in range(dimensions))
        )
    )

    graph = WeightedGraph(
        cooccurrence.pairs(min_shared=1).withColumnRenamed("shared_posts", "weight")
    )
    frequent_keywords = cooccurrence.keywords.filter(F.col("accompanied") >= min_posts)
    vocabulary = materialize(frequent_keywords.select("keyword"), "established")
    state = graph.nodes.withColumn("vector", initial_vector)
    for step in range(1, steps + 1):
        # Rare keywords contribute to every iteration, but their own vectors need no update in the last one.
        sums = graph.gather(
            state,
            weighted_sum.alias("vector"),
            receivers=vocabulary if step == steps else None,
        )
        state = sums.withColumn("vector", _l2_normalize(F.col("vector")))
    return vocabulary.join(state, "keyword").select("keyword", "vector")


def find_related_keywords(vectors: DataFrame, suggestions: int = 5) -> DataFrame:
    """Return each keyword's ``related_keyword`` values, with their rank (``place``) and cosine ``similarity``."""
    return find_nearest_neighbours(vectors, suggestions).withColumnRenamed(
        "neighbour", "related_keyword"
    )


def _l2_normalize(vector: Column) -> Column:
    def normalize(values: Column) -> Column:
        squared_norm = F.aggregate(
            values, F.lit(sys.float_info.min), lambda acc, x: acc + x * x
        )
        return evaluate_once(
            F.sqrt(squared_norm), lambda norm: F.transform(values, lambda x: x / norm)
        )

    return evaluate_once(vector, normalize)
