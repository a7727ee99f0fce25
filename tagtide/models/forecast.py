"""Forecast each keyword's mentions in the coming week.

A single linear model for all keywords combines several features of recent activity. It minimizes the absolute
error using iteratively reweighted least squares (IRLS), so that a past spike does not inflate every forecast.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagtide.models.linear import (
    LinearModel,
    mentions_between_sql,
    build_weekly_examples,
)
from tagtide.spans import WEEK
from tagtide.workspace import materialize

_IRLS_ITERATIONS = 2
_MIN_RESIDUAL = 0.1


@dataclass(frozen=True)
class ForecastResult:
    """The fitted ``model`` and, per keyword, ``weekly_mean``, ``actual`` and ``forecast``."""

    model: LinearModel
    predictions: DataFrame

    def errors(self) -> DataFrame:
        """Return one row with the total absolute error of the forecast and of the weekly mean baseline."""
        return self.predictions.selectExpr(
            "count(*) AS keywords",
            "sum(abs(forecast - actual)) AS forecast_error",
            "sum(abs(weekly_mean - actual)) AS baseline_error",
        )


def forecast_week(
    daily: DataFrame, week_start: date, training_weeks: int = 8
) -> ForecastResult:
    """Forecast the week starting on ``week_start``, training only on the preceding ``training_weeks``."""
    recent_weeks_sql = ", ".join(
        mentions_between_sql(offset, offset + 6) for offset in (1, 8, 15)
    )
    features = {
        "weekly_mean": f"sum(mentions) / ({training_weeks:d} - weeks_back)",
        "last_week": mentions_between_sql(1, 7),
        "middle_week": f"sort_array(array({recent_weeks_sql}))[1]",
        "fast_average": _decayed_weekly_rate_sql(half_life_days=2),
        "slow_average": _decayed_weekly_rate_sql(half_life_days=7),
    }
    history = daily.filter(F.col("post_day") >= week_start - training_weeks * WEEK)
    examples = materialize(
        build_weekly_examples(history, week_start, training_weeks // 2, features),
        "examples",
    )
    training_data = examples.filter("weeks_back > 0").withColumn(
        "label", F.col("next_week")
    )
    can_fit = training_data.selectExpr("min(label) < max(label)").first()[0]
    model = (
        _fit_lad_regression(training_data, list(features))
        if can_fit
        else LinearModel(weights={"weekly_mean": 1.0})
    )
    predictions = examples.filter("weeks_back = 0").select(
        "keyword",
        "weekly_mean",
        F.col("next_week").alias("actual"),
        F.greatest(model.column(), F.lit(0.0)).alias("forecast"),
    )
    return ForecastResult(model, predictions)


def _fit_lad_regression(training_data: DataFrame, features: list[str]) -> LinearModel:
    model = LinearModel.fit(
        training_data, features, "gaussian", F.expr("1 / (1 + weekly_mean)")
    )
    for _ in range(_IRLS_ITERATIONS):
        residual = F.greatest(
            F.abs(model.column() - F.col("label")), F.lit(_MIN_RESIDUAL)
        )
        model = LinearModel.fit(training_data, features, "gaussian", 1 / residual)
    return model


def _decayed_weekly_rate_sql(half_life_days: float) -> str:
    decay = 0.5 ** (1 / half_life_days)
    # Use fixed-point integers (scaled by 1e6) so the result does not depend on summation order.
    return f"sum(mentions * bigint({7e6 * (1 - decay)}D * pow({decay}D, days_ago - 1))) / 1e6"
