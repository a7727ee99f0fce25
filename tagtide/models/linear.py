"""Shared utilities for the week-ahead models: weekly training examples and a fitted linear model."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Floating-point sums depend on task completion order. Rounding coefficients to this many decimals keeps
# that noise out of the predictions.
_DECIMALS = 5
_RIDGE_PENALTY = 1e-4


@dataclass(frozen=True)
class LinearModel:
    """An intercept plus a weighted sum of feature columns."""

    intercept: float = 0.0
    weights: Mapping[str, float] = field(default_factory=dict)

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        features: Sequence[str],
        family: str,
        weight: Column | None = None,
    ) -> LinearModel:
        """Fit a generalized linear model to the ``label`` column, which must not be constant."""
        weighted = examples.withColumn(
            "weight", F.lit(1.0) if weight is None else weight
        )
        assembled = VectorAssembler(
            inputCols=list(features), outputCol="features"
        ).transform(weighted)
        model = GeneralizedLinearRegression(
            family=family, weightCol="weight", regParam=_RIDGE_PENALTY
        ).fit(assembled)
        weights = {
            name: round(float(value), _DECIMALS)
            for name, value in zip(features, model.coefficients)
        }
        return cls(round(model.intercept, _DECIMALS), weights)

    def column(self) -> Column:
        """Return the linear predictor as a column expression."""
        terms = [f"{weight}D * {name}" for name, weight in self.weights.items()]
        return F.expr(" + ".join([f"{self.intercept}D", *terms]))


def mentions_between_sql(min_days_ago: int | str, max_days_ago: int | str) -> str:
    """Return SQL that sums mentions from ``min_days_ago`` to ``max_days_ago`` days before the cut-off, inclusive."""
    return f"sum(IF(days_ago BETWEEN {min_days_ago} AND {max_days_ago}, mentions, 0))"


def build_weekly_examples(
    daily: DataFrame, today: date, weeks_back: int, features: Mapping[str, str]
) -> DataFrame:
    """Build one example per keyword and weekly cut-off, going back from ``today`` (``weeks_back`` 0).

    ``features`` are SQL aggregates over ``mentions`` and ``days_ago``, which is 1 for the day before the cut-off.
    Mentions on or after the cut-off are masked to prevent leakage; the first seven days are summed as ``next_week``.
    A keyword only has rows for cut-offs after its first mention.
    """
    daily_by_cutoff = daily.selectExpr(
        "keyword",
        "mentions AS observed",
        f"datediff(DATE '{today}', post_day) AS before_today",
        f"explode(sequence(0, {weeks_back:d})) AS weeks_back",
    ).selectExpr(
        "*",
        "before_today - 7 * weeks_back AS days_ago",
        "IF(days_ago > 0, observed, 0) AS mentions",
    )
    return (
        daily_by_cutoff.filter("days_ago > -7")
        .groupBy("keyword", "weeks_back")
        .agg(
            F.expr("sum(mentions) AS so_far"),
            F.expr("sum(observed - mentions) AS next_week"),
            *(F.expr(aggregate).alias(name) for name, aggregate in features.items()),
        )
        .filter("so_far > 0")
    )
