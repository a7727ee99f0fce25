"""DuckDB SQL equivalents of the history queries."""

from tagtide.plans.shared_sql import HISTORY_COUNTS

_MONTHLY_COUNTS = f"""
    SELECT keyword, date_trunc('month', hour_start)::DATE AS month_start, sum(mentions)::BIGINT AS n
    FROM ({HISTORY_COUNTS}) WHERE hour_start < '2024-04-01' GROUP BY ALL"""

HISTORY_ROLLUPS = f"""
    SELECT grain, keyword, date_trunc(grain, hour_start)::DATE AS period_start, sum(mentions)::BIGINT AS mentions,
           count(*) AS active_hours, max(mentions) AS peak_mentions
    FROM (SELECT *, unnest(['day', 'week', 'month', 'year']) AS grain FROM ({HISTORY_COUNTS})) GROUP BY ALL"""

KEYWORD_LIFECYCLE = f"""
    WITH hours AS (
        SELECT *, sum(n) OVER (PARTITION BY keyword ORDER BY hour_start) AS running,
               sum(n) OVER (PARTITION BY keyword) AS total,
               sum(n) OVER (PARTITION BY keyword, hour_start::DATE) AS on_day
        FROM (SELECT keyword, hour_start, mentions AS n FROM ({HISTORY_COUNTS})))
    SELECT keyword, sum(n)::BIGINT AS mentions, min(hour_start) AS first_hour, max(hour_start) AS last_hour, peak_day,
           max(on_day)::BIGINT AS peak_day_mentions, min(hour_start) FILTER (2 * running >= total) AS half_hour,
           sum(IF(hour_start::DATE > peak_day, n, 0)) / sum(n) AS share_after_peak,
           DATE '2024-04-01' - peak_day AS days_since_peak
    FROM (SELECT *, first(hour_start::DATE) OVER (PARTITION BY keyword ORDER BY on_day DESC, hour_start) AS peak_day
          FROM hours)
    GROUP BY keyword, peak_day"""

COMEBACK_KEYWORDS = f"""
    WITH hours AS ({HISTORY_COUNTS}),
    returns AS (
        SELECT keyword, lag(hour_start) OVER (PARTITION BY keyword ORDER BY hour_start) AS last_seen,
               hour_start AS back_at,
               date_diff('hour', last_seen, back_at) AS gap_hours
        FROM hours QUALIFY gap_hours >= 4320)
    SELECT keyword, last_seen, back_at, gap_hours,
           sum(mentions) FILTER (date_diff('hour', hour_start, last_seen) BETWEEN 0 AND 719)::BIGINT AS mentions_before,
           sum(mentions) FILTER (date_diff('hour', back_at, hour_start) BETWEEN 0 AND 719)::BIGINT AS mentions_after,
           mentions_after / mentions_before AS strength
    FROM returns JOIN hours USING (keyword) GROUP BY keyword, last_seen, back_at, gap_hours"""

CAPPED_KEYWORDS = f"""
    WITH hours AS ({HISTORY_COUNTS})
    SELECT keyword, ceiling, count(*) AS active_hours, count(*) FILTER (mentions = ceiling) AS capped_hours,
           max(hour_start) FILTER (mentions = ceiling) AS last_capped_hour
    FROM hours JOIN (SELECT keyword, max(mentions) AS ceiling FROM hours GROUP BY keyword) USING (keyword)
    WHERE ceiling >= 20 GROUP BY keyword, ceiling
    HAVING capped_hours >= 3 AND 2 * capped_hours > count(*) FILTER (mentions >= ceiling - 3)"""

YEAR_OVER_YEAR = f"""
    WITH monthly AS ({_MONTHLY_COUNTS})
    SELECT keyword, month_start, coalesce(n, 0) AS mentions, coalesce(earlier, 0) AS prior_year_mentions,
           coalesce(n, 0) / earlier AS ratio
    FROM monthly
    FULL JOIN (SELECT keyword, (month_start + INTERVAL 1 YEAR)::DATE AS month_start, n AS earlier FROM monthly)
    USING (keyword, month_start) WHERE month_start BETWEEN '2022-04-01' AND '2024-03-01'"""

RECURRING_CYCLES = f"""
    WITH monthly AS (FROM ({_MONTHLY_COUNTS}) WHERE month_start >= '2021-04-01'),
    series AS (
        SELECT keyword, month_start, n, 36 * coalesce(n, 0) - sum(n) OVER (PARTITION BY keyword) AS deviation
        FROM (SELECT keyword, (DATE '2021-04-01' + to_months(unnest(range(36))))::DATE AS month_start
              FROM monthly GROUP BY keyword)
        LEFT JOIN monthly USING (keyword, month_start)),
    lags AS (
        SELECT keyword, date_diff('month', a.month_start, b.month_start)::INTEGER AS cycle_months,
               sum(a.deviation * b.deviation) AS products
        FROM series AS a JOIN series AS b USING (keyword) WHERE cycle_months BETWEEN 3 AND 18 GROUP BY ALL)
    SELECT keyword, cycle_months, products / squares AS strength, active_months
    FROM lags JOIN (SELECT keyword, sum(deviation * deviation) AS squares, count(n) AS active_months
                    FROM series GROUP BY ALL)
    USING (keyword) WHERE 10 * products > 3 * squares
    QUALIFY row_number() OVER (PARTITION BY keyword ORDER BY products DESC, cycle_months) = 1"""

KEYWORD_COHORTS = f"""
    WITH monthly AS (
        SELECT *, min(month_start) OVER (PARTITION BY keyword) AS cohort_month,
               date_diff('month', cohort_month, month_start) AS age_months
        FROM ({_MONTHLY_COUNTS})),
    ages AS (
        SELECT cohort_month,
               unnest(generate_series(0, date_diff('month', cohort_month, DATE '2024-03-01'))) AS age_months,
               count(DISTINCT keyword) AS cohort_size
        FROM monthly GROUP BY cohort_month)
    SELECT cohort_month, age_months::INTEGER AS age_months, cohort_size, count(keyword) AS active_keywords,
           coalesce(sum(n), 0)::BIGINT AS mentions, active_keywords / cohort_size AS active_share
    FROM ages LEFT JOIN monthly USING (cohort_month, age_months) GROUP BY cohort_month, age_months, cohort_size"""

BACKTEST_TREND_SIGNALS = f"""
    WITH history AS MATERIALIZED ({HISTORY_COUNTS}),
    judged AS (
        SELECT keyword, as_of, sum(mentions) FILTER (hour_start < as_of) AS earlier,
               coalesce(sum(mentions) FILTER (hour_start >= as_of), 0) AS later
        FROM generate_series(TIMESTAMP '2021-04-12', TIMESTAMP '2024-03-25', INTERVAL 7 DAY) AS mondays(as_of)
        JOIN history ON hour_start >= as_of - INTERVAL 7 DAY AND hour_start < as_of + INTERVAL 7 DAY
        GROUP BY ALL HAVING earlier > 0),
    verdicts AS (
        SELECT keyword, as_of, horizon, earlier, later, list(mentions ORDER BY hour_start) AS series
        FROM judged JOIN history USING (keyword),
             (VALUES ('day', 1), ('week', 7), ('all', NULL)) AS spans(horizon, days)
        WHERE hour_start < as_of AND (days IS NULL OR hour_start >= as_of - to_days(days)) GROUP BY ALL)
    SELECT *, IF(direction = 'increased', rose, keywords - rose) / keywords AS hit_rate FROM (
        SELECT as_of::DATE AS as_of, horizon, IF(series[-1] > series[2], 'increased', 'decreased') AS direction,
               count(*) AS keywords,
               count(*) FILTER (later > earlier) AS rose, count(*) FILTER (later < earlier) AS fell
        FROM verdicts GROUP BY ALL)"""
