"""Predict the remaining lifetime in days of each active trend from years of history.

A trend is a sequence of a keyword's active days with no gap of ``inactivity_days`` or more. The model is trained on
snapshots of trends at past cut-offs, labelled with their remaining lifetime. Trends that have not ended yet are
right-censored (only a lower bound on the lifetime is known), so the model uses survival regression.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import AFTSurvivalRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagtide.functions.times import day_of
from tagtide.operators.counts import sum_mentions
from tagtide.workspace import materialize

INACTIVITY_DAYS = 28
_DAYS_BETWEEN_CUTOFFS = 28
_QUANTILES = {
    "remaining_days": 0.5,
    "remaining_days_low": 0.1,
    "remaining_days_high": 0.9,
}
_FEATURES = {
    "log_age": "log(age_days)",
    "log_active_days": "log(active_days)",
    "log_idle_days": "log(idle_days)",
    "log_recent_days": "log(recent_days)",
    "log_daily_mentions": "log(mentions / active_days)",
    "log_earlier_days": "log1p(earlier_days)",
}


def predict_lifetimes(
    counts: DataFrame, today: date, inactivity_days: int = INACTIVITY_DAYS
) -> DataFrame:
    """Predict the remaining lifetime of each trend active on ``today``, using the hourly counts before that day.

    ``remaining_days`` is the median number of days, ``today`` included, up to the trend's last mention;
    ``remaining_days_low`` and ``remaining_days_high`` are the 10th and 90th percentile. ``beyond_history`` and
    ``high_beyond_history`` flag a median or upper value above the longest observed lifetime, where the model can only
    extrapolate. All are null if there is not enough history to fit a model.
    """
    examples = materialize(
        build_trend_examples(counts, today, inactivity_days), "examples"
    )
    any_ended, max_days = examples.selectExpr("bool_or(ended)", "max(went_on)").first()
    features = examples.withColumns(
        {name: F.expr(expression) for name, expression in _FEATURES.items()}
    )
    assembled = VectorAssembler(
        inputCols=list(_FEATURES), outputCol="features"
    ).transform(features)
    active_trends = assembled.filter(F.col("cutoff") == today)
    if any_ended and max_days:
        probabilities = list(_QUANTILES.values())
        estimator = AFTSurvivalRegression(
            quantileProbabilities=probabilities, quantilesCol="times", tol=1e-4
        )
        # Survival times must be positive, so add one day to the label and subtract it from the predictions.
        model = estimator.fit(
            assembled.selectExpr(
                "features", "went_on + 1D AS label", "double(ended) AS censor"
            )
        )
        remaining_days = F.transform(
            vector_to_array("times"), lambda t: F.greatest(t - 1, F.lit(0))
        )
        scored = model.transform(active_trends).withColumn("days", remaining_days)
    else:
        scored = active_trends.withColumn("days", F.lit(None).cast("array<double>"))
    quantiles = [f"days[{i}] AS {name}" for i, name in enumerate(_QUANTILES)]
    flags = (
        f"days[0] > {max_days or 0} AS beyond_history",
        f"days[2] > {max_days or 0} AS high_beyond_history",
    )
    return scored.selectExpr(
        "keyword",
        "started_on",
        "last_seen_on",
        "active_days",
        "mentions",
        *quantiles,
        *flags,
    )


def backtest(
    counts: DataFrame,
    today: date,
    cutoffs_back: int = 6,
    inactivity_days: int = INACTIVITY_DAYS,
) -> DataFrame:
    """Predict as of an earlier cut-off and compare with the outcomes observed by ``today``.

    Returns one row with the mean absolute error in days of the model and of the best constant baseline in hindsight.
    Lifetimes are capped at the maximum that is observable by ``today``.
    """
    days_back = cutoffs_back * _DAYS_BETWEEN_CUTOFFS
    cutoff = today - timedelta(days=days_back)
    max_observable = days_back - inactivity_days
    outcomes = (
        build_trend_examples(counts, today, inactivity_days)
        .filter(F.col("cutoff") == cutoff)
        .select("keyword", "went_on")
    )
    comparison = (
        predict_lifetimes(counts, cutoff, inactivity_days)
        .join(outcomes, "keyword")
        .selectExpr(
            f"least(remaining_days, {max_observable}) AS predicted",
            f"least(went_on, {max_observable}) AS actual",
        )
    )
    return comparison.withColumn(
        "typical", comparison.agg(F.median("actual")).scalar()
    ).selectExpr(
        "count(*) AS trends",
        "avg(abs(predicted - actual)) AS model_error",
        "avg(abs(typical - actual)) AS baseline_error",
    )


def build_trend_examples(
    counts: DataFrame, today: date, inactivity_days: int = INACTIVITY_DAYS
) -> DataFrame:
    """Build a snapshot of each active trend at each ``cutoff``, labelled with its remaining days (``went_on``).

    ``ended`` is false if the trend is still active on ``today``.
    """
    daily = sum_mentions(counts, "keyword", day_of("hour_start").alias("day")).filter(
        F.col("day") < today
    )
    keyword_window = Window.partitionBy("keyword").orderBy("day_no")
    trend_window = Window.partitionBy("keyword", "trend_no").orderBy("day_no")
    is_trend_start = F.coalesce(
        F.col("day_no") - F.lag("day_no").over(keyword_window) > inactivity_days,
        F.lit(True),
    )
    trend_days = (
        daily.withColumn("day_no", F.datediff("day", F.lit(today)))
        .withColumn("begins", is_trend_start)
        .withColumns(
            {
                "next_no": F.lead("day_no", 1, 0).over(keyword_window),
                "seen": F.count("*").over(keyword_window),
            }
        )
        .withColumn("trend_no", F.count_if("begins").over(keyword_window))
        .withColumns(
            {
                "started_on": F.min("day").over(trend_window),
                "active_days": F.count("*").over(trend_window),
                "mentions": F.sum("mentions").over(trend_window),
                "recent_days": F.count("*").over(
                    trend_window.rangeBetween(-inactivity_days, 0)
                ),
                "last_no": F.max("day_no").over(
                    Window.partitionBy("keyword", "trend_no")
                ),
            }
        )
    )
    # Day numbers are negative offsets from today. Each active day is the snapshot for cut-offs up to the next one.
    first_cutoff = f"day_no + 1 + pmod(-day_no - 1, {_DAYS_BETWEEN_CUTOFFS})"
    last_cutoff = f"least(next_no, day_no + {inactivity_days:d})"
    return (
        trend_days.filter(f"{first_cutoff} <= {last_cutoff}")
        .selectExpr(
            "*",
            f"explode(sequence({first_cutoff}, {last_cutoff}, {_DAYS_BETWEEN_CUTOFFS})) AS cutoff_no",
        )
        .selectExpr(
            "keyword",
            f"DATE '{today}' + cutoff_no AS cutoff",
            "started_on",
            "day AS last_seen_on",
            "datediff(cutoff, started_on) AS age_days",
            "cutoff_no - day_no AS idle_days",
            "active_days",
            "recent_days",
            "seen - active_days AS earlier_days",
            "mentions",
            "greatest(last_no - cutoff_no + 1, 0) AS went_on",
            f"last_no < -{inactivity_days:d} AS ended",
        )
    )
