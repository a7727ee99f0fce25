"""Statistics over each keyword's full daily time series.

A series has one count for every day on which the feed was loaded, so outages are skipped rather than treated as
zero mentions. Most keywords are rare, so series are stored sparsely as the ``places`` (zero-based indices) and
``counts`` of their active days. Series length is bounded by the number of calendar days.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagtide.functions.times import date_array_literal
from tagtide.operators.neighbours import find_nearest_neighbours
from tagtide.workspace import materialize

_EPSILON = 1e-9


def get_loaded_days(batches: DataFrame) -> list[date]:
    """Return the distinct batch days in ascending order."""
    return sorted(
        row.batch_day for row in batches.select("batch_day").distinct().collect()
    )


def compute_trend_significance(
    daily: DataFrame, days: Sequence[date], critical_z: float = 1.96
) -> DataFrame:
    """Compute each keyword's least-squares ``slope`` per calendar day and run a Mann-Kendall trend test."""
    series = _build_sparse_series(
        daily, days, _zero_if_negligible(_least_squares_slope(days)).alias("slope")
    )
    stats = series.withColumns(
        {"kendall_s": _kendall_s(len(days)), "variance": _kendall_variance(len(days))}
    )
    z = F.expr("coalesce(try_divide(kendall_s - sign(kendall_s), sqrt(variance)), 0)")
    trend_label = (
        F.when(z > critical_z, "rising")
        .when(z < -critical_z, "falling")
        .otherwise("unclear")
    )
    return stats.select(
        "keyword", "slope", "kendall_s", z.alias("z"), trend_label.alias("verdict")
    )


def detect_change_points(daily: DataFrame, days: Sequence[date]) -> DataFrame:
    """Find the mean-shift change point that minimizes each keyword's squared error, taking the earliest on ties.

    This is the split that maximizes ``separation``, which is ``n`` times the explained sum of squares.
    It has no maximum inside a run of zero-count days, so only splits adjacent to an active day are evaluated.
    """
    n = len(days)
    running_window = Window.partitionBy("keyword").orderBy("place")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    splits = (
        _with_day_index(daily, days)
        .withColumns(
            {
                "running": F.sum("mentions").over(running_window),
                "total": F.sum("mentions").over(full_window),
                "squares": F.sum(F.pow("mentions", 2)).over(full_window),
            }
        )
        .selectExpr(
            "*",
            "stack(2, place, running - mentions, place + 1, running) AS (n_before, before)",
        )
        .filter(f"n_before BETWEEN 1 AND {n - 1}")
        .selectExpr(
            "*",
            f"pow({n} * before - n_before * total, 2) / (n_before * ({n} - n_before)) AS separation",
        )
    )
    split_rank = F.row_number().over(
        Window.partitionBy("keyword").orderBy(F.desc("separation"), "n_before")
    )
    return (
        splits.withColumn("choice", split_rank)
        .filter("choice = 1 AND separation > 0")
        .select(
            "keyword",
            F.get(date_array_literal(days), "n_before").alias("change_day"),
            F.expr("before / n_before AS mean_before"),
            F.expr(f"(total - before) / ({n} - n_before) AS mean_after"),
            F.expr(
                f"try_divide(separation, {n} * squares - pow(total, 2)) AS explained"
            ),
        )
    )


def apply_holt_smoothing(
    daily: DataFrame,
    days: Sequence[date],
    alpha: float = 0.3,
    beta: float = 0.1,
    days_ahead: int = 7,
) -> DataFrame:
    """Apply Holt's linear smoothing and return each keyword's final ``level``, trend (``momentum``) and forecast."""

    def make_state(level: Column, momentum: Column) -> Column:
        return F.struct(level.alias("level"), momentum.alias("momentum"))

    def update_state(state: Column, count: Column) -> Column:
        level = alpha * count + (1 - alpha) * (state.level + state.momentum)
        return make_state(
            level, beta * (level - state.level) + (1 - beta) * state.momentum
        )

    final_state = F.aggregate(
        F.slice("vector", 2, len(days)),
        make_state(F.get("vector", 0), F.lit(0.0)),
        update_state,
    )
    level = F.col("last.level")
    momentum = F.col("last.momentum")
    results = {
        "level": level,
        "momentum": momentum,
        "projected": F.greatest(F.lit(0.0), level + days_ahead * momentum),
    }
    return (
        _build_dense_series(daily, days)
        .select("keyword", final_state.alias("last"))
        .select(
            "keyword",
            *(
                _zero_if_negligible(value).alias(name)
                for name, value in results.items()
            ),
        )
    )


def find_correlated_keywords(
    daily: DataFrame, days: Sequence[date], min_active_days: int = 14
) -> DataFrame:
    """Find the approximate best-correlated match for each keyword with at least ``min_active_days`` active days.

    Pearson correlation is the cosine similarity of the centred series, so this is a nearest-neighbour search.
    """
    centred = materialize(
        _build_dense_series(daily, days)
        .filter(f"size(counts) >= {min_active_days:d}")
        .filter(f"size(counts) < {len(days)} OR array_min(counts) < array_max(counts)")
        .selectExpr(
            "keyword",
            "bigint(size(counts)) AS active_days",
            "aggregate(counts, 0L, (s, x) -> s + x, s -> transform(vector, x -> x - s / size(vector))) AS vector",
        ),
        "centred",
    )
    nearest = find_nearest_neighbours(centred, 1).join(
        centred.drop("vector"), "keyword"
    )
    return nearest.selectExpr(
        "keyword",
        "active_days",
        "neighbour AS similar_keyword",
        "similarity AS correlation",
    )


def _least_squares_slope(days: Sequence[date]) -> Column:
    """Build the least-squares slope aggregate. Zero-count days add nothing to the numerator, so they need no rows."""
    n = len(days)
    offsets = [(day - days[0]).days for day in days]
    denominator = n * sum(offset**2 for offset in offsets) - sum(offsets) ** 2
    centred = F.datediff("post_day", F.get(date_array_literal(days), 0)).cast(
        "double"
    ) * n - sum(offsets)
    return F.try_divide(F.sum(centred * F.col("mentions")), F.lit(float(denominator)))


def _kendall_s(n_days: int) -> Column:
    """Compute the Mann-Kendall S statistic: the number of increasing pairs of days minus the decreasing pairs."""

    def score_day(count: Column, i: Column) -> Column:
        zeros_before = F.get("places", i) - i
        zeros_after = n_days - F.size("counts") - zeros_before
        active_pair_signs = F.transform(
            F.slice("counts", 1, i), lambda earlier: F.signum(count - earlier)
        )
        return zeros_before - zeros_after + _array_sum(active_pair_signs)

    return _array_sum(F.transform("counts", score_day)).cast("long")


def _kendall_variance(n_days: int) -> Column:
    """Compute the variance of Mann-Kendall S under the null hypothesis of no trend, corrected for ties."""

    def variance_term(size: Column) -> Column:
        return size * (size - 1.0) * (2 * size + 5)

    n_active = F.size("counts")
    tie_terms = F.transform(
        F.array_distinct("counts"),
        lambda x: variance_term(n_active - F.size(F.array_remove("counts", x))),
    )
    return (
        variance_term(F.lit(n_days))
        - variance_term(n_days - n_active)
        - _array_sum(tie_terms)
    ) / 18


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda total, value: total + value)


def _with_day_index(daily: DataFrame, days: Sequence[date]) -> DataFrame:
    day_index = (
        F.array_position(date_array_literal(days), F.col("post_day")).cast("int") - 1
    )
    return daily.withColumn("place", day_index).filter("place >= 0")


def _build_sparse_series(
    daily: DataFrame, days: Sequence[date], *extra_aggs: Column
) -> DataFrame:
    points = F.sort_array(F.collect_list(F.struct("place", "mentions"))).alias("points")
    series = (
        _with_day_index(daily, days)
        .repartition("keyword")
        .groupBy("keyword")
        .agg(points, *extra_aggs)
    )
    return series.withColumns(
        {"places": F.col("points.place"), "counts": F.col("points.mentions")}
    )


def _build_dense_series(daily: DataFrame, days: Sequence[date]) -> DataFrame:
    zero_fill_sql = "array_repeat(0D, place - coalesce(get(places, i - 1), -1) - 1)"
    prefix_sql = f"flatten(transform(places, (place, i) -> {zero_fill_sql} || array(double(counts[i]))))"
    vector = F.expr(
        f"{prefix_sql} || array_repeat(0D, {len(days) - 1} - element_at(places, -1))"
    )
    return _build_sparse_series(daily, days).withColumn("vector", vector)


def _zero_if_negligible(value: Column) -> Column:
    return F.when(F.abs(value) < _EPSILON, 0.0).otherwise(value)
