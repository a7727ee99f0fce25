"""Predict which active keywords will lose more than half of their mentions in the coming week."""

from __future__ import annotations

import math
from dataclasses import dataclass
from datetime import date

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagtide.models.linear import (
    LinearModel,
    mentions_between_sql,
    build_weekly_examples,
)
from tagtide.spans import WEEK
from tagtide.workspace import materialize


@dataclass(frozen=True)
class FadingResult:
    """The fitted log-odds ``model`` and, per keyword, ``this_week``, ``next_week``, ``faded`` and ``probability``."""

    model: LinearModel
    predictions: DataFrame

    def area_under_curve(self) -> float | None:
        """Return the ROC AUC for the predicted week, or ``None`` unless both classes are present."""
        if not self.predictions.selectExpr("min(faded) < max(faded)").first()[0]:
            return None
        scored = self.predictions.selectExpr("probability", "double(faded) AS label")
        return BinaryClassificationEvaluator(rawPredictionCol="probability").evaluate(
            scored
        )

    def quality(self) -> DataFrame:
        """Return one row of metrics: the ``keywords`` count, the ``faded`` count and ``area_under_curve``."""
        totals = self.predictions.selectExpr(
            "count(*) AS keywords", "count_if(faded) AS faded"
        )
        return totals.withColumn(
            "area_under_curve", F.lit(self.area_under_curve()).cast("double")
        )


def predict_fading(
    daily: DataFrame, week_start: date, training_weeks: int = 8, min_mentions: int = 5
) -> FadingResult:
    """Fit a logistic regression on the weeks before ``week_start`` and score the week that starts on it.

    A keyword tends to fade when its weekly mentions were unusually high, concentrated in a few days, or declining.
    ``training_weeks`` limits the training data to that many weeks before ``week_start``.
    """
    this_week_sql = mentions_between_sql(1, 7)
    earlier_weeks_sql = f"({training_weeks:d} - 1 - weeks_back)"
    features = {
        "log_this_week": f"log1p({this_week_sql})",
        "log_prior_week": f"log1p({mentions_between_sql(8, 14)})",
        "log_usual_week": f"log1p((sum(mentions) - {this_week_sql}) / {earlier_weeks_sql})",
        "active_share": "count_if(days_ago BETWEEN 1 AND 7) / 7",
        "usual_active_share": f"count_if(days_ago > 7) / (7 * {earlier_weeks_sql})",
        "peak_share": f"try_divide(max(IF(days_ago <= 7, mentions, 0)), {this_week_sql})",
        "closing_share": f"try_divide({mentions_between_sql(1, 2)}, {this_week_sql})",
    }
    history = daily.filter(F.col("post_day") >= week_start - training_weeks * WEEK)
    weekly = build_weekly_examples(
        history,
        week_start,
        training_weeks - 2,
        {**features, "this_week": this_week_sql},
    )
    examples = materialize(
        weekly.filter(F.col("this_week") >= min_mentions), "examples"
    )
    examples = examples.withColumn("faded", F.expr("2 * next_week < this_week"))
    training_data = examples.filter("weeks_back > 0").withColumn(
        "label", F.col("faded").cast("double")
    )
    n_faded, n_not_faded = training_data.selectExpr(
        "count_if(faded)", "count_if(NOT faded)"
    ).first()
    if n_faded and n_not_faded:
        model = LinearModel.fit(training_data, list(features), "binomial")
    else:
        model = LinearModel(math.log((n_faded + 1) / (n_not_faded + 1)))
    probability = (1 / (1 + F.exp(-model.column()))).alias("probability")
    predictions = examples.filter("weeks_back = 0").select(
        "keyword", "this_week", "next_week", "faded", probability
    )
    return FadingResult(model, predictions)
