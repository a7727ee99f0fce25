"""Cluster hashtag time series with k-means to find typical shapes, such as rising, fading or spiking."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagtide.storage.outputs import replace_output
from tagtide.workspace import materialize


@dataclass(frozen=True)
class ShapeClusters:
    """The saved centroids (``mean_shape``), and each keyword's ``cluster_id`` and ``distance`` to its centroid."""

    means: DataFrame
    assignments: DataFrame


def cluster_shapes(
    daily: DataFrame,
    first_day: date,
    means_path: str,
    weeks: int = 9,
    n_clusters: int = 6,
    min_mentions: int = 20,
) -> ShapeClusters:
    """Cluster keywords by the distribution of their mentions over the ``weeks`` starting on ``first_day``."""
    with_week = daily.withColumn(
        "week", F.floor(F.datediff("post_day", F.lit(first_day)) / 7)
    )
    shares_sql = ", ".join(
        f"sum(IF(week = {week}, mentions, 0)) / sum(mentions)" for week in range(weeks)
    )
    shapes = materialize(
        with_week.filter(F.col("week").between(0, weeks - 1))
        .groupBy("keyword")
        .agg(
            F.sum("mentions").alias("mentions"), F.expr(f"array({shares_sql}) AS shape")
        )
        .filter(F.col("mentions") >= min_mentions),
        "shapes",
    )
    if not shapes.isEmpty():
        points = shapes.withColumn("features", array_to_vector("shape"))
        # The default solver fails when there are fewer distinct shapes than clusters.
        clustered = (
            KMeans(k=n_clusters, seed=1, solver="row", predictionCol="cluster_id")
            .fit(points)
            .transform(points)
        )
    else:
        clustered = shapes.limit(0).withColumn("cluster_id", F.lit(0))
    averages_sql = ", ".join(f"avg(shape[{week}])" for week in range(weeks))
    aggregates = [
        F.count("*").alias("keywords"),
        F.expr(f"array({averages_sql}) AS mean_shape"),
    ]
    centroids = replace_output(
        clustered.groupBy("cluster_id").agg(*aggregates), means_path
    )
    distance_sql = "sqrt(aggregate(zip_with(shape, mean_shape, (x, m) -> (x - m) * (x - m)), 0D, (s, x) -> s + x))"
    # Broadcast the centroids, which have only one row per cluster.
    joined = clustered.join(F.broadcast(centroids), "cluster_id")
    return ShapeClusters(
        centroids,
        joined.selectExpr(
            "keyword", "mentions", "cluster_id", f"{distance_sql} AS distance"
        ),
    )
