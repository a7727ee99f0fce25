"""Skew-safe latest-row, ranking and quantile operators that never send a whole table or hot key to one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagtide.workspace import materialize

_VALUES_PER_BAND = 4096


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by ``order_by``, using partial aggregation before the shuffle."""
    value_cols = [name for name in df.columns if name not in keys]
    latest = df.groupBy(*keys).agg(
        F.max_by(F.struct(*value_cols), F.struct(*order_by)).alias("last_row")
    )
    return latest.select(*keys, "last_row.*").select(*df.columns)


def top_n_per_group(counts: DataFrame, group_col: str, n: int) -> DataFrame:
    """Return the top ``n`` keywords per group by mentions, ranked in ``place``. Ties sort by ascending keyword.

    Spark applies the limit within each task before the shuffle, so few rows per group reach the reducer.
    """
    rank_window = Window.partitionBy(group_col).orderBy(F.desc("mentions"), "keyword")
    top = counts.withColumn("place", F.row_number().over(rank_window)).filter(
        F.col("place") <= n
    )
    return top.withColumn("place", F.col("place").cast("long"))


def with_global_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a 1-based global row number. ``order_by`` must define a total order.

    Rows are numbered within sorted range partitions, then offset by the sizes of the preceding partitions.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    indexed = sorted_df.withColumns(
        {"range_no": F.spark_partition_id(), "serial": F.monotonically_increasing_id()}
    )
    # Materialize the nondeterministic IDs so they stay stable if an executor is lost.
    stored = materialize(indexed, "numbered")
    partition_stats = (
        stored.groupBy("range_no").agg(F.min("serial"), F.count("*")).collect()
    )
    offsets = [0] * (1 + max((row.range_no for row in partition_stats), default=0))
    next_number = 1
    for partition_id, min_id, row_count in sorted(partition_stats):
        offsets[partition_id] = next_number - min_id
        next_number += row_count
    row_number = F.expr(
        f"serial + array({', '.join(f'{offset}L' for offset in offsets)})[range_no]"
    )
    return stored.withColumn(output_col, row_number).drop("range_no", "serial")


def exact_quantiles(
    histogram: DataFrame, group_col: str, quantiles: Mapping[str, Fraction]
) -> DataFrame:
    """Return the value at ascending rank ``ceil(q * n)`` for each group and quantile ``q``.

    ``histogram`` has an integer ``value`` and its ``weight``. Values are bucketed into bands, and cumulative band
    weights locate each target rank, so only the bands that contain one are sorted.
    """
    banded = histogram.filter("value IS NOT NULL").withColumn(
        "band", F.expr(f"value div {_VALUES_PER_BAND}")
    )
    window = Window.partitionBy(group_col)
    targets_sql = ", ".join(
        f"named_struct('quantile', '{name}', 'target', (total * {q.numerator} - 1) div {q.denominator} + 1)"
        for name, q in quantiles.items()
    )
    target_bands = (
        banded.groupBy(group_col, "band")
        .agg(F.sum("weight").alias("size"))
        .withColumns(
            {
                "total": F.sum("size").over(window),
                "reach": F.sum("size").over(window.orderBy("band")),
            }
        )
        .selectExpr(
            group_col,
            "band",
            "reach",
            "reach - size AS below",
            f"inline(array({targets_sql}))",
        )
        .filter("below < target AND target <= reach")
    )
    band_window = Window.partitionBy(group_col, "quantile").orderBy("value")
    cumulative = banded.join(target_bands, [group_col, "band"]).withColumn(
        "seen", F.sum("weight").over(band_window)
    )
    return (
        cumulative.filter("below + seen >= target")
        .groupBy(group_col)
        .agg(
            *(
                F.expr(f"min(value) FILTER (WHERE quantile = '{name}') AS {name}")
                for name in quantiles
            )
        )
    )
