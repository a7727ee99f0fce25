"""Hashtag co-occurrence within posts: pair counts, topic clusters and centrality."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagtide.operators.graph import WeightedGraph, connected_components, page_rank
from tagtide.operators.posts import LANGUAGE, eligible_posts
from tagtide.tasks import repartition_work
from tagtide.workspace import materialize

_LARGE_SET_THRESHOLD = 128


class KeywordCooccurrence:
    """Co-occurrence statistics derived from each post's keyword set.

    Posts with the same set are pre-aggregated into one row, ``keywords`` with its number of ``posts``,
    so a campaign repeated a million times is processed once.
    """

    def __init__(self, posts: DataFrame, language: str = LANGUAGE, min_shared: int = 2):
        keywords = F.expr(
            "sort_array(array_distinct(array_compact(hashtags.text))) AS keywords"
        )
        sets = (
            eligible_posts(posts, language)
            .groupBy(keywords)
            .agg(F.count("*").alias("posts"))
        )
        self.sets = materialize(sets, "keyword-sets").filter("size(keywords) > 0")
        self._min_shared = min_shared

    @cached_property
    def keywords(self) -> DataFrame:
        """Per-keyword counts of all ``posts`` and of posts that also contain another keyword (``accompanied``)."""
        shared = F.expr("IF(size(keywords) > 1, posts, 0) AS shared")
        exploded = self.sets.select(
            F.explode("keywords").alias("keyword"), "posts", shared
        )
        totals = exploded.groupBy("keyword").agg(
            F.sum("posts").alias("posts"), F.sum("shared").alias("accompanied")
        )
        # Spark only splits a skewed join partition if the other side is a plain table rather than an aggregate.
        return materialize(totals, "keyword-posts")

    def pairs(self, min_shared: int | None = None) -> DataFrame:
        """Return the pairs ``keyword_a < keyword_b`` with at least ``min_shared`` ``shared_posts``.

        Pairs are generated within each post, never across a keyword's posts. Very large keyword sets are first
        pruned of keywords too rare to form a pair, then split across many tasks.
        """
        min_shared = min_shared or self._min_shared
        small_sets = self.sets.filter(
            F.size("keywords").between(2, _LARGE_SET_THRESHOLD)
        )
        return (
            small_sets.unionByName(self._wide_set_tails(min_shared))
            .selectExpr(
                "*",
                f"posexplode(slice(keywords, 1, {_LARGE_SET_THRESHOLD})) AS (place, keyword_a)",
            )
            .selectExpr(
                "keyword_a",
                "explode(slice(keywords, place + 2, size(keywords))) AS keyword_b",
                "posts",
            )
            .groupBy("keyword_a", "keyword_b")
            .agg(F.sum("posts").alias("shared_posts"))
            .filter(F.col("shared_posts") >= min_shared)
        )

    def lifts(self) -> DataFrame:
        """Return each pair with its lift: observed co-occurrence divided by that expected by chance."""
        total_posts = self.sets.agg(F.sum("posts")).scalar()
        lift = (
            F.expr("double(shared_posts)")
            * total_posts
            / F.expr("double(posts_a) * posts_b")
        )
        return self._pairs_with_posts().withColumn("lift", lift)

    def topics(self, inverse_threshold: int = 20) -> DataFrame:
        """Assign each keyword a ``topic``: its connected component over pairs with Jaccard >= ``1 / inverse_threshold``."""
        edges = self._pairs_with_posts().filter(
            f"{inverse_threshold:d} * shared_posts >= posts_a + posts_b - shared_posts"
        )
        labelled = self.keywords.join(connected_components(edges), "keyword", "left")
        members = materialize(
            labelled.selectExpr("keyword", "coalesce(component, keyword) AS component"),
            "members",
        )
        topic_names = members.groupBy("component").agg(
            F.min("keyword").alias("topic"), F.count("*").alias("topic_keywords")
        )
        post_counts = (
            _explode_keyword_sets(self.sets)
            .join(members, "keyword")
            .select("component", "set_id", "posts")
            .distinct()
            .groupBy("component")
            .agg(F.sum("posts").alias("topic_posts"))
        )
        topics = materialize(topic_names.join(post_counts, "component"), "topics")
        return members.join(topics, "component").drop("component")

    def centrality(self) -> DataFrame:
        """Return each linked keyword's degree (``links``), ``strength`` in shared posts and PageRank ``score``."""
        graph = WeightedGraph(self.pairs().withColumnRenamed("shared_posts", "weight"))
        return graph.nodes.drop("parts").join(page_rank(graph), "keyword")

    def _pairs_with_posts(self) -> DataFrame:
        post_counts = self.keywords.select("keyword", "posts")
        return (
            self.pairs()
            .join(post_counts.toDF("keyword_a", "posts_a"), "keyword_a")
            .join(post_counts.toDF("keyword_b", "posts_b"), "keyword_b")
            .select("keyword_a", "keyword_b", "shared_posts", "posts_a", "posts_b")
        )

    def _wide_set_tails(self, min_shared: int) -> DataFrame:
        """Split each large set into suffixes, one starting every ``_LARGE_SET_THRESHOLD`` keywords.

        Each suffix generates the pairs for its first ``_LARGE_SET_THRESHOLD`` keywords.
        """
        large_sets = self.sets.filter(F.size("keywords") > _LARGE_SET_THRESHOLD)
        if large_sets.isEmpty():
            return large_sets
        frequent_keywords = self.keywords.filter(F.col("posts") >= min_shared)
        suffixes = (
            _explode_keyword_sets(large_sets)
            .join(frequent_keywords, "keyword", "left_semi")
            .groupBy("set_id", "posts")
            .agg(F.sort_array(F.collect_list("keyword")).alias("kept"))
            .selectExpr(
                "*",
                f"explode(sequence(1, size(kept), {_LARGE_SET_THRESHOLD})) AS start",
            )
            .selectExpr("slice(kept, start, size(kept)) AS keywords", "posts")
        )
        return repartition_work(suffixes)


def _explode_keyword_sets(sets: DataFrame) -> DataFrame:
    sets_with_id = sets.selectExpr(
        "unhex(sha2(to_json(keywords), 256)) AS set_id", "posts", "keywords"
    )
    return sets_with_id.select(
        "set_id", "posts", F.explode("keywords").alias("keyword")
    )
