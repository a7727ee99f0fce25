"""Long-term analytics on hourly counts: rollups, lifecycles, reactivations, seasonality, cohorts and backtests."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagtide.functions.evaluation import with_pushdown_barrier
from tagtide.functions.times import day_of, hour_number
from tagtide.functions.trend import trend_direction
from tagtide.operators.counts import sum_mentions
from tagtide.operators.trends import STANDARD_RULE, TrendRule

GRAINS = ("day", "week", "month", "year")


def backtest_signals(
    counts: DataFrame,
    first_monday: date,
    last_monday: date,
    rule: TrendRule = STANDARD_RULE,
) -> DataFrame:
    """Measure how often the trend signal predicted the following week, per Monday, horizon and direction.

    Keywords active in the preceding week are evaluated. A keyword ``rose`` or ``fell`` if it has more or fewer
    mentions in the following week. All Mondays are computed from a single sort of each keyword's hours, so the
    cost does not grow with the number of Mondays.
    """
    keyword_window = Window.partitionBy("keyword").orderBy("hour_start")
    day = day_of("hour_start")
    position = rule.baseline_position
    hourly = counts.withColumn("as_of", F.next_day(day, "Mon"))

    def get_baseline(first_day: Column) -> Column:
        """Return the count on the row at the baseline position, counting from ``first_day``, and null elsewhere."""
        lagged_days = (
            F.lag(day, offset).over(keyword_window)
            for offset in (position - 1, position)
        )
        in_range = [
            F.coalesce(lagged_day >= first_day, F.lit(False))
            for lagged_day in lagged_days
        ]
        return F.when(in_range[0] & ~in_range[1], F.col("mentions"))

    baselines = {
        "day": get_baseline(F.date_sub("as_of", 1)),
        "week": get_baseline(F.date_sub("as_of", 7)),
        "all": F.nth_value("mentions", position).over(
            keyword_window.rowsBetween(Window.unboundedPreceding, 0)
        ),
    }
    weekly = (
        hourly.withColumns(baselines)
        .groupBy("keyword", "as_of")
        .agg(
            F.sum("mentions").alias("before"),
            F.max_by("mentions", "hour_start").alias("latest"),
            (F.max(day) == F.date_sub("as_of", 1)).alias("on_sunday"),
            F.create_map(
                *(part for name in baselines for part in (F.lit(name), F.max(name)))
            ).alias("baselines"),
        )
    )
    next_row = F.lead(F.struct("as_of", "before")).over(
        Window.partitionBy("keyword").orderBy("as_of")
    )
    next_week_mentions = F.when(
        next_row["as_of"] == F.date_add("as_of", 7), next_row["before"]
    ).otherwise(0)
    outcomes = F.expr("count_if(after > before) AS rose"), F.expr(
        "count_if(after < before) AS fell"
    )
    return (
        weekly.withColumn("after", next_week_mentions)
        .filter(F.col("as_of").between(first_monday, last_monday))
        .select("*", F.explode("baselines").alias("horizon", "baseline"))
        .filter("horizon != 'day' OR on_sunday")
        .groupBy(
            "as_of",
            "horizon",
            trend_direction(F.col("baseline"), F.col("latest")).alias("direction"),
        )
        .agg(F.count("*").alias("keywords"), *outcomes)
        .withColumn(
            "hit_rate",
            F.expr("IF(direction = 'increased', rose, keywords - rose) / keywords"),
        )
    )


def rollups(counts: DataFrame) -> DataFrame:
    """Aggregate each keyword by calendar day, week, month and year. Coarser grains are rolled up from daily totals."""
    daily = counts.groupBy("keyword", day_of("hour_start").alias("day")).agg(
        F.sum("mentions").alias("total"),
        F.count("*").alias("hours"),
        F.max("mentions").alias("peak"),
    )
    starts = {
        grain: F.col("day") if grain == "day" else F.trunc("day", grain)
        for grain in GRAINS
    }
    periods = [
        F.struct(F.lit(grain).alias("grain"), start.alias("period_start"))
        for grain, start in starts.items()
    ]
    return (
        daily.select("*", F.inline(F.array(*periods)))
        .groupBy("grain", "keyword", "period_start")
        .agg(
            F.sum("total").alias("mentions"),
            F.sum("hours").alias("active_hours"),
            F.max("peak").alias("peak_mentions"),
        )
    )


def compute_keyword_lifecycles(counts: DataFrame, today: date) -> DataFrame:
    """Compute when each keyword first appeared, peaked and reached half its mentions, and its post-peak share."""
    running_window = Window.partitionBy("keyword").orderBy("hour_start")
    hourly = counts.withColumns(
        {
            "running": F.sum("mentions").over(running_window),
            "total": F.sum("mentions").over(
                running_window.rowsBetween(
                    Window.unboundedPreceding, Window.unboundedFollowing
                )
            ),
        }
    )
    daily = hourly.groupBy("keyword", day_of("hour_start").alias("day")).agg(
        F.expr("sum(mentions) AS on_day"),
        F.expr("min(total - running) AS afterwards"),
        F.expr("min(hour_start) AS opening"),
        F.expr("max(hour_start) AS closing"),
        F.expr(
            "min(hour_start) FILTER (WHERE running >= total - running) AS past_half"
        ),
    )
    keyword_stats = daily.groupBy("keyword").agg(
        F.expr("sum(on_day) AS mentions"),
        F.expr("min(opening) AS first_hour"),
        F.expr("max(closing) AS last_hour"),
        F.expr("min(past_half) AS half_hour"),
        F.expr("min(struct(-on_day, day, on_day, afterwards)) AS peak"),
    )
    return keyword_stats.selectExpr(
        "keyword",
        "mentions",
        "first_hour",
        "last_hour",
        "peak.day AS peak_day",
        "peak.on_day AS peak_day_mentions",
        "half_hour",
        "peak.afterwards / mentions AS share_after_peak",
        f"bigint(datediff(DATE '{today}', peak.day)) AS days_since_peak",
    )


def detect_reactivations(
    counts: DataFrame, min_gap_hours: int = 4320, window_hours: int = 720
) -> DataFrame:
    """Find reactivations after a gap of at least ``min_gap_hours``, with the mentions just before and after it."""
    keyword_window = Window.partitionBy("keyword").orderBy("hour_no")

    def running_sum(offset: int) -> Column:
        return F.coalesce(
            F.sum("mentions").over(
                keyword_window.rangeBetween(Window.unboundedPreceding, offset)
            ),
            F.lit(0),
        )

    rolling_sums = counts.withColumn("hour_no", hour_number("hour_start")).withColumns(
        {
            "ending": running_sum(0) - running_sum(-window_hours),
            "beginning": running_sum(window_hours - 1) - running_sum(-1),
        }
    )
    gaps = rolling_sums.select(
        "keyword",
        F.lag("hour_start").over(keyword_window).alias("last_seen"),
        F.col("hour_start").alias("back_at"),
        (F.col("hour_no") - F.lag("hour_no").over(keyword_window)).alias("gap_hours"),
        F.lag("ending").over(keyword_window).alias("mentions_before"),
        F.col("beginning").alias("mentions_after"),
    )
    reactivations = gaps.filter(F.col("gap_hours") >= min_gap_hours)
    return reactivations.selectExpr("*", "mentions_after / mentions_before AS strength")


def compare_year_over_year(
    counts: DataFrame, last_month: date, months: int = 24
) -> DataFrame:
    """Compare each keyword's monthly mentions with the prior year, for the ``months`` ending at ``last_month``."""
    monthly = sum_mentions(counts, "keyword", _month_start().alias("month"))
    current_and_prior = monthly.selectExpr(
        "keyword",
        "stack(2, month, mentions, 0L, add_months(month, 12), 0L, mentions) AS (month_start, now, before)",
    )
    return (
        current_and_prior.filter(
            _months_between(F.col("month_start"), F.lit(last_month)).between(
                0, months - 1
            )
        )
        .groupBy("keyword", "month_start")
        .agg(
            F.sum("now").alias("mentions"), F.sum("before").alias("prior_year_mentions")
        )
        .withColumn("ratio", F.try_divide("mentions", "prior_year_mentions"))
    )


def detect_seasonality(
    counts: DataFrame,
    last_month: date,
    months: int = 36,
    lags: tuple[int, int] = (3, 18),
    min_strength: float = 0.3,
) -> DataFrame:
    """Find keywords with a seasonal monthly series, along with the lag that has the highest autocorrelation.

    Deviations from the mean are scaled to integers, so equally strong lags tie exactly and the shortest is chosen.
    """
    age = _months_between(_month_start(), F.lit(last_month))
    monthly = sum_mentions(
        counts.filter(age.between(0, months - 1)), "keyword", age.alias("age")
    )
    series = monthly.groupBy("keyword").agg(
        F.expr(
            "map_from_entries(collect_list(struct(age, double(mentions)))) AS by_age"
        ),
        F.expr("sum(mentions) AS total"),
        F.expr("count(*) AS active_months"),
    )
    deviations = f"transform(sequence(0, {months - 1:d}), age -> {months:d} * coalesce(by_age[age], 0D) - total)"
    covariance = f"aggregate(sequence(lag, {months - 1:d}), 0D, (s, i) -> s + deviations[i] * deviations[i - lag])"
    best_lag = f"""array_min(transform(sequence({lags[0]:d}, {lags[1]:d}),
        lag -> struct(-{covariance} AS opposite, lag)))"""
    scored = with_pushdown_barrier(
        with_pushdown_barrier(series, "deviations", F.expr(deviations)),
        "best",
        F.expr(best_lag),
    )
    return scored.selectExpr(
        "keyword",
        "best.lag AS cycle_months",
        "try_divide(-best.opposite, aggregate(deviations, 0D, (s, x) -> s + x * x)) AS strength",
        "active_months",
    ).filter(F.col("strength") > min_strength)


def compute_cohort_retention(counts: DataFrame, last_month: date) -> DataFrame:
    """Compute monthly retention through ``last_month``, with keywords grouped into cohorts by first-seen month."""
    monthly = sum_mentions(
        counts.filter(_month_start() <= last_month),
        "keyword",
        _month_start().alias("month"),
    )
    cohort_activity = (
        monthly.withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("keyword"))
        )
        .groupBy(
            "cohort_month",
            _months_between(F.col("cohort_month"), F.col("month")).alias("age"),
        )
        .agg(F.count("*").alias("keywords"), F.sum("mentions").alias("mentions"))
    )
    ages = F.sequence(
        F.lit(0), _months_between(F.col("cohort_month"), F.lit(last_month))
    )
    return (
        cohort_activity.groupBy("cohort_month")
        .agg(
            F.expr(
                "map_from_entries(collect_list(struct(age, struct(keywords, mentions)))) AS by_age"
            )
        )
        .withColumn("age_months", F.explode(ages))
        .selectExpr(
            "cohort_month",
            "age_months",
            "by_age[0].keywords AS cohort_size",
            "coalesce(by_age[age_months].keywords, 0) AS active_keywords",
            "coalesce(by_age[age_months].mentions, 0) AS mentions",
            "active_keywords / cohort_size AS active_share",
        )
    )


def _month_start() -> Column:
    return F.trunc(day_of("hour_start"), "month")


def _months_between(start: Column, end: Column) -> Column:
    return (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)
