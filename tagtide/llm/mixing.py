"""Source mixing to target weights using Pareto order sampling (Rosén, 1997). Only DataFrame functions are used.

Sizes are word counts. If a source's target is 1.4 times its size, every document is included once and the other 0.4
is a fixed-size sample: documents are ranked by the odds of a uniform draw divided by the odds of their inclusion
probability, then selected in that order until the sample is as close to its target size as whole documents allow.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagtide.llm.bounded import salted_join
from tagtide.llm.texts import to_row_struct, sanitize_text, word_count
from tagtide.operators.ordering import with_global_row_number
from tagtide.workspace import materialize, working_space

MAX_BROADCAST_BYTES = 16 << 20

_BYTES_PER_SOURCE = 128
_ADDED_COLUMNS = ("size", "source_size", "target", "copies", "taken")


def assign_cyclic_weights(docs: DataFrame, weight_cycle: Sequence[float]) -> DataFrame:
    """Assign each distinct ``source`` a ``weight`` round-robin from ``weight_cycle``, in code point order, nulls last."""
    numbered = with_global_row_number(
        docs.select("source").distinct(), [F.asc_nulls_last("source")], "place"
    )
    weight = F.get(
        F.lit([float(weight) for weight in weight_cycle]),
        ((F.col("place") - 1) % len(weight_cycle)).cast("int"),
    )
    return numbered.select("source", weight.alias("weight"))


class Mixture:
    """Sampling plan that splits ``budget`` times the total word count across sources according to ``weights``.

    Each target is capped at ``max_copies`` times its source's size; the excess is redistributed to the other sources
    by weight. Each source ends within half a document of its target. ``priority`` maps a document's size to a value
    that its inclusion probability is proportional to, and may also reference the document's columns.

    A null text has size 0, and a null source is treated as a regular source. Sources without a positive weight are
    not sampled, and multiple weights for one source are summed. A document without a positive priority appears only
    in full passes over its source. The random draw depends only on ``seed``, ``doc_id`` and text, so reruns are
    deterministic and duplicate rows get the same number of copies.
    """

    def __init__(
        self,
        docs: DataFrame,
        weights: DataFrame,
        budget: float = 1.0,
        max_copies: int = 2,
        priority: Callable[[Column], Column] = F.log1p,
        seed: int = 0,
        max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
    ):
        size = word_count(sanitize_text())
        self._rows = docs.select(
            to_row_struct(docs.drop(*_ADDED_COLUMNS).columns),
            F.struct("*").alias("document"),
            _source_key(),
            size.alias("size"),
            F.greatest(
                F.nanvl(priority(size).cast("double"), F.lit(0.0)), F.lit(0.0)
            ).alias("priority"),
            F.xxhash64(F.lit(seed), "doc_id", sanitize_text()).alias("lot"),
        )
        with working_space(docs.sparkSession, "mixture") as persist_result:
            sizes = materialize(self._rows.drop("row", "document"), "sizes")
            sources = _with_targets(
                _compute_source_totals(sizes, weights), budget, max_copies
            )
            n_bytes = sources.agg(
                F.sum(F.octet_length("source_key") + _BYTES_PER_SOURCE)
            ).first()[0]
            self._broadcast = (n_bytes or 0) <= max_broadcast_bytes
            self._plan = persist_result(
                sources.join(self._cutoffs(sizes, sources), "source_key", "left")
            )

    def allocation(self) -> DataFrame:
        """Return each row once with its ``size``, ``source_size``, source ``target``, ``copies`` and words ``taken``."""
        return (
            self._with_copies()
            .withColumn("taken", F.col("copies") * F.col("size"))
            .select("row.*", *_ADDED_COLUMNS)
        )

    def documents(self) -> DataFrame:
        """Return the mixed dataset: each input row, unchanged, once per allocated copy."""
        repeats = F.explode(F.array_repeat(F.lit(True), F.col("copies").cast("int")))
        return self._with_copies().select("document", repeats).select("document.*")

    def _with_copies(self) -> DataFrame:
        is_sampled = F.coalesce(_pareto_rank() <= F.col("cutoff"), F.lit(False))
        return self._by_source(self._rows, self._plan).withColumn(
            "copies", F.col("whole") + is_sampled.cast("long")
        )

    def _cutoffs(self, sizes: DataFrame, sources: DataFrame) -> DataFrame:
        """Return the largest sampled rank for each source.

        A source's ``n`` documents are aggregated into about ``sqrt(n)`` rank bins. Only the bin at the sample
        boundary is then sorted, so no task sorts an entire source.
        """
        ranked = (
            self._by_source(sizes, sources)
            .withColumn("rank", _pareto_rank())
            .filter("rank IS NOT NULL")
        )
        # Invert the odds transform for a document of average priority, so the bins are roughly balanced.
        approx_quantile = F.expr(
            "1 - 1 / (1 + rank * (remainder / (source_size - remainder)))"
        )
        binned = ranked.withColumn(
            "bin", F.floor(approx_quantile * F.sqrt("documents"))
        )
        bin_totals = binned.groupBy("source_key", "documents", "remainder", "bin").agg(
            F.sum("size").alias("words"), F.max("rank").alias("rank")
        )
        preceding_words = F.sum("words").over(
            Window.partitionBy("source_key").orderBy("bin")
        ) - F.col("words")
        bins = materialize(
            bin_totals.withColumn("room", F.col("remainder") - preceding_words), "bins"
        )

        boundary_bins = bins.filter("room >= 0 AND room < words").selectExpr(
            "source_key", "documents", "room", "bin AS last_bin"
        )
        joined = self._by_source(
            binned.select("source_key", "lot", "bin", "rank", "size"), boundary_bins
        )
        boundary_ranks = (
            joined.filter("bin = last_bin")
            .groupBy("source_key", "room", "rank")
            .agg(F.sum("size").alias("words"))
        )
        running_totals = boundary_ranks.withColumn(
            "reach",
            F.sum("words").over(Window.partitionBy("source_key").orderBy("rank")),
        )
        selected_ranks = running_totals.filter("reach - words / 2 <= room").select(
            "source_key", "rank"
        )
        full_bin_ranks = bins.filter("room >= words").select("source_key", "rank")
        return (
            full_bin_ranks.union(selected_ranks)
            .groupBy("source_key")
            .agg(F.max("rank").alias("cutoff"))
        )

    def _by_source(self, df: DataFrame, source_stats: DataFrame) -> DataFrame:
        if self._broadcast:
            return df.join(F.broadcast(source_stats), "source_key")
        return salted_join(df, source_stats, "source_key", "documents", F.col("lot"))


def _source_key() -> Column:
    return F.coalesce(
        F.concat(F.lit("="), F.col("source").cast("string")), F.lit("")
    ).alias("source_key")


def _compute_source_totals(sizes: DataFrame, weights: DataFrame) -> DataFrame:
    totals = sizes.groupBy("source_key").agg(
        F.count("*").alias("documents"),
        F.sum("size").alias("source_size"),
        F.sum(F.col("size") * F.col("priority")).alias("mass"),
    )
    positive_weights = weights.filter("weight > 0 AND NOT isnan(weight)").groupBy(
        _source_key()
    )
    weighted = totals.join(
        positive_weights.agg(F.sum("weight").cast("double").alias("weight")),
        "source_key",
        "left",
    )
    return materialize(weighted.fillna(0.0, "weight"), "sources")


def _with_targets(sources: DataFrame, budget: float, max_copies: int) -> DataFrame:
    """Add each source's ``target``, split into ``whole`` passes over the source and a ``remainder`` in words."""
    max_words = F.col("source_size") * max_copies
    words_per_weight = 0.0
    while True:
        is_capped = max_words <= F.col("weight") * words_per_weight
        remaining_budget = F.sum("source_size") * float(budget) - F.sum(
            F.when(is_capped, max_words).otherwise(0)
        )
        next_words_per_weight = sources.agg(
            F.try_divide(remaining_budget, F.sum(F.when(~is_capped, F.col("weight"))))
        ).first()[0]
        if next_words_per_weight is None or next_words_per_weight <= words_per_weight:
            break
        words_per_weight = next_words_per_weight
    return (
        sources.withColumn(
            "target",
            F.least(max_words.cast("double"), F.col("weight") * words_per_weight),
        )
        .withColumn(
            "whole", F.expr("coalesce(floor(try_divide(target, source_size)), 0)")
        )
        .withColumn("remainder", F.expr("target - whole * source_size"))
    )


def _pareto_rank() -> Column:
    """Return random odds divided by inclusion odds: 0 if the inclusion probability is 1, and null if it is 0."""
    inclusion_prob = F.least(
        F.col("priority") * F.coalesce(F.try_divide("remainder", "mass"), F.lit(0.0)),
        F.lit(1.0),
    )
    uniform = (F.shiftrightunsigned("lot", 12) + 0.5) / float(1 << 52)
    return F.try_divide(uniform / (1 - uniform) * (1 - inclusion_prob), inclusion_prob)
