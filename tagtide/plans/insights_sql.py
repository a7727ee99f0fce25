"""DuckDB SQL equivalents of the insight queries. Queries with approximate results have no equivalent."""

from tagtide.plans import shared_sql as sql

TOP_KEYWORDS = f"""
    SELECT horizon, row_number() OVER (PARTITION BY horizon ORDER BY n DESC, keyword) AS place, keyword, n AS mentions,
           n / sum(n) OVER (PARTITION BY horizon) AS share
    FROM (SELECT horizon, keyword, count(*) AS n FROM ({sql.explode_horizons(sql.MENTIONS)}) GROUP BY ALL)
    QUALIFY place <= 100"""

DAILY_LEADERBOARD = f"""
    WITH placed AS (
        SELECT *, row_number() OVER (PARTITION BY post_day ORDER BY mentions DESC, keyword) AS place
        FROM ({sql.DAILY_COUNTS})),
    leaders AS (
        SELECT today.post_day, today.place, today.keyword, today.mentions, eve.place AS previous_place
        FROM placed AS today
        LEFT JOIN placed AS eve ON eve.keyword = today.keyword AND eve.post_day + 1 = today.post_day
        WHERE today.place <= 10)
    SELECT *, 1 + post_day - max(IF(previous_place <= 10, NULL, post_day)) OVER (PARTITION BY keyword ORDER BY post_day)
              AS streak_days
    FROM leaders"""

WEEK_OVER_WEEK = f"""
    SELECT *, this_week - prior_week AS gain,
           CASE WHEN prior_week = 0 THEN 'new' WHEN this_week = 0 THEN 'gone'
                WHEN gain > 0 THEN 'up' WHEN gain < 0 THEN 'down' ELSE 'flat' END AS status,
           (nullif(this_week, 0) / sum(this_week) OVER ())
                / (nullif(prior_week, 0) / sum(prior_week) OVER ()) AS share_ratio,
           row_number() OVER (ORDER BY gain DESC, keyword) AS place
    FROM (SELECT keyword, count(*) FILTER (posted_at >= '2024-03-25') AS this_week, count(*) - this_week AS prior_week
          FROM ({sql.MENTIONS}) WHERE posted_at::DATE BETWEEN '2024-03-18' AND '2024-03-31' GROUP BY keyword)"""

_POSTS_WITH_AUTHOR = """
    SELECT id, created_at, entities.hashtags AS hashtags, min(user_id) AS user_id
    FROM posts WHERE lang = 'en' AND user_id IS NOT NULL GROUP BY ALL"""

AUTHOR_CONCENTRATION = f"""
    SELECT keyword, sum(n)::BIGINT AS mentions, count(*) AS authors,
           first(user_id ORDER BY n DESC, user_id) AS top_user_id,
           max(share) AS top_share, sum(share * share) AS concentration
    FROM (SELECT keyword, user_id, count(*) AS n, count(*) / sum(count(*)) OVER (PARTITION BY keyword) AS share
          FROM ({sql.mentions(_POSTS_WITH_AUTHOR)}) GROUP BY keyword, user_id)
    GROUP BY keyword"""

_AUTHORED_MENTIONS = sql.mentions("""
    SELECT id, created_at, entities.hashtags AS hashtags, min(user_id) AS user_id
    FROM posts WHERE lang = 'en' GROUP BY ALL""")

KEYWORD_ADOPTION = f"""
    WITH present AS (
        SELECT DISTINCT keyword, user_id, posted_at::DATE - (isodow(posted_at) - 1)::INTEGER AS week_start,
               min(posted_at) OVER (PARTITION BY keyword, user_id) >= week_start AS is_new
        FROM ({_AUTHORED_MENTIONS}) WHERE user_id IS NOT NULL AND posted_at < {sql.AS_OF}),
    expected AS (SELECT keyword, user_id, week_start + 7 AS week_start, true AS was_there FROM present)
    SELECT keyword, week_start, count(is_new) AS authors, count(*) FILTER (is_new) AS joined,
           count(is_new) FILTER (was_there) AS stayed, authors - joined - stayed AS returned,
           count(*) - authors AS lapsed
    FROM present FULL JOIN expected USING (keyword, user_id, week_start)
    WHERE week_start < {sql.AS_OF} GROUP BY keyword, week_start"""

_WITH_DAILY_ACTIVE_HOURS = f"""
    SELECT *, count(DISTINCT hour_start) OVER (PARTITION BY user_id, posted_at::DATE) AS hours_that_day,
           count(*) OVER (PARTITION BY user_id, hour_start) AS in_that_hour
    FROM ({_AUTHORED_MENTIONS})"""

ACCOUNT_ACTIVITY = f"""
    SELECT user_id, count(*) AS mentions, count(DISTINCT posted_at::DATE) AS active_days,
           max(in_that_hour) AS busiest_hour_mentions, max(hours_that_day) AS longest_day_hours,
           count(DISTINCT posted_at::DATE) FILTER (hours_that_day >= 18) AS automated_days
    FROM ({_WITH_DAILY_ACTIVE_HOURS}) WHERE user_id IS NOT NULL GROUP BY user_id"""

ORGANIC_TRENDS = sql.trends(
    f"""
    SELECT keyword, hour_start, count(*) AS mentions
    FROM ({_WITH_DAILY_ACTIVE_HOURS}) WHERE user_id IS NULL OR hours_that_day < 18 GROUP BY ALL"""
)

MOVING_AVERAGES = f"""
    WITH daily AS (FROM ({sql.DAILY_COUNTS}) WHERE post_day BETWEEN '2024-01-29' AND '2024-03-31'),
    filled AS (
        SELECT keyword, post_day, coalesce(mentions, 0) AS mentions
        FROM (SELECT keyword,
                     unnest(generate_series(min(post_day), DATE '2024-03-31', INTERVAL 1 DAY))::DATE AS post_day
              FROM daily GROUP BY keyword)
        LEFT JOIN daily USING (keyword, post_day)),
    sums AS (
        SELECT *, sum(mentions) OVER (PARTITION BY keyword ORDER BY post_day ROWS 6 PRECEDING) AS short_sum,
               sum(mentions) OVER (PARTITION BY keyword ORDER BY post_day ROWS 27 PRECEDING) AS long_sum,
               4 * short_sum > long_sum AS ahead
        FROM filled)
    SELECT keyword, post_day, mentions, short_sum / 7 AS mean_7d, long_sum / 28 AS mean_28d,
           CASE WHEN ahead != lag(ahead, 1, false) OVER (PARTITION BY keyword ORDER BY post_day)
                THEN IF(ahead, 'up', 'down') END AS crossing
    FROM sums"""

BURST_HOURS = f"""
    SELECT keyword, hour_start, mentions, total / 168 AS prior_mean, sqrt(variance) / 168 AS spread,
           (mentions - prior_mean) / spread AS score
    FROM (SELECT *, coalesce(sum(mentions) OVER week, 0) AS total,
                 greatest(168 * coalesce(sum(mentions * mentions) OVER week, 0) - total * total, 168 * 168) AS variance
          FROM ({sql.HOURLY})
          WINDOW week AS (PARTITION BY keyword ORDER BY hour_start
                          RANGE BETWEEN INTERVAL 168 HOUR PRECEDING AND INTERVAL 1 HOUR PRECEDING))
    WHERE 168 * mentions - total > 3 * sqrt(variance)"""

WEEKLY_RHYTHM = f"""
    SELECT *, mentions / sum(mentions) OVER (PARTITION BY keyword, cycle) AS share,
           share / (sum(mentions) OVER (PARTITION BY cycle, slot) / sum(mentions) OVER (PARTITION BY cycle)) AS lift
    FROM (SELECT keyword, cycle, slot, count(*) AS mentions
          FROM (SELECT keyword, unnest(['weekday', 'hour']) AS cycle,
                       unnest([isodow(posted_at), hour(posted_at)])::INTEGER AS slot
                FROM ({sql.MENTIONS}))
          GROUP BY ALL)"""

_SERIES = f"""
    WITH days AS (SELECT post_day, row_number() OVER (ORDER BY post_day) AS place
                  FROM (SELECT DISTINCT batch_day AS post_day FROM load_batches)),
    daily AS (FROM ({sql.DAILY_COUNTS}) SEMI JOIN days USING (post_day))
    SELECT keyword, post_day, place, coalesce(mentions, 0) AS x
    FROM (SELECT keyword, unnest((SELECT list(post_day) FROM days)) AS post_day FROM daily GROUP BY keyword)
    JOIN days USING (post_day) LEFT JOIN daily USING (keyword, post_day)"""

TREND_SIGNIFICANCE = f"""
    WITH series AS ({_SERIES}),
    fits AS (
        SELECT keyword, count(*) AS n, IF(n > 1, regr_slope(x, post_day - DATE '2024-01-01'), NULL) AS slope
        FROM series GROUP BY keyword),
    orders AS (
        SELECT keyword, sum(IF(later.place > earlier.place, sign(later.x - earlier.x), 0))::BIGINT AS kendall_s
        FROM series AS earlier JOIN series AS later USING (keyword) GROUP BY keyword),
    tied AS (
        SELECT keyword, sum(t * (t - 1) * (2 * t + 5)) AS correction
        FROM (SELECT keyword, count(*) AS t FROM series GROUP BY keyword, x) GROUP BY keyword)
    SELECT keyword, IF(abs(slope) < 1e-9, 0, slope) AS slope, kendall_s,
           coalesce((kendall_s - sign(kendall_s))
                / sqrt(nullif(n * (n - 1) * (2 * n + 5) - correction, 0) / 18), 0) AS z,
           CASE WHEN z > 1.96 THEN 'rising' WHEN z < -1.96 THEN 'falling' ELSE 'unclear' END AS verdict
    FROM fits JOIN orders USING (keyword) JOIN tied USING (keyword)"""

TREND_CHANGE_POINTS = f"""
    SELECT keyword, post_day AS change_day, head / k AS mean_before, (total - head) / (n - k) AS mean_after,
           k * (n - k) * pow(mean_before - mean_after, 2) / (n * squares - total * total) AS explained
    FROM (SELECT *, place - 1 AS k, sum(x) OVER (PARTITION BY keyword ORDER BY place) - x AS head,
                 count(*) OVER whole AS n, sum(x) OVER whole AS total, sum(x * x) OVER whole AS squares
          FROM ({_SERIES}) WINDOW whole AS (PARTITION BY keyword))
    WHERE k > 0 AND n * squares > total * total
    QUALIFY row_number() OVER (
        PARTITION BY keyword
        ORDER BY (head * head * (n - k) + (total - head) * (total - head) * k) / (k * (n - k)) DESC, k) = 1"""

SMOOTHED_TRENDS = f"""
    WITH RECURSIVE series AS (SELECT keyword, list(x::DOUBLE ORDER BY place) AS xs FROM ({_SERIES}) GROUP BY keyword),
    steps (keyword, xs, level, momentum) AS (
        SELECT keyword, xs[2:], xs[1], 0::DOUBLE FROM series
        UNION ALL
        SELECT keyword, xs[2:], 0.3 * xs[1] + 0.7 * (level + momentum) AS updated,
               0.1 * (updated - level) + 0.9 * momentum
        FROM steps WHERE len(xs) > 0)
    SELECT keyword, IF(abs(level) < 1e-9, 0, level) AS level, IF(abs(momentum) < 1e-9, 0, momentum) AS momentum,
           IF(steps.level + 7 * steps.momentum < 1e-9, 0, steps.level + 7 * steps.momentum) AS projected
    FROM steps WHERE len(xs) = 0"""

KEYWORD_USES = f"""
    SELECT DISTINCT post_no, keyword FROM (
        SELECT post_no, unnest(hashtags).text AS keyword
        FROM (SELECT row_number() OVER () AS post_no, hashtags FROM ({sql.eligible_posts()})))
    WHERE keyword IS NOT NULL"""

KEYWORD_PAIRS = f"""
    WITH uses AS MATERIALIZED (SELECT *, count(*) OVER (PARTITION BY keyword) AS n FROM ({KEYWORD_USES}))
    SELECT a.keyword AS keyword_a, b.keyword AS keyword_b, count(*) AS shared_posts, a.n AS posts_a, b.n AS posts_b,
           count(*) * (SELECT count(DISTINCT post_no) FROM uses) / (a.n * b.n) AS lift
    FROM uses AS a JOIN uses AS b ON a.post_no = b.post_no AND a.keyword < b.keyword
    GROUP BY a.keyword, b.keyword, a.n, b.n HAVING count(*) >= 2"""

KEYWORD_TOPICS = f"""
    WITH RECURSIVE uses AS MATERIALIZED ({KEYWORD_USES}),
    links AS MATERIALIZED (
        SELECT unnest([keyword_a, keyword_b]) AS keyword, unnest([keyword_b, keyword_a]) AS neighbour
        FROM ({KEYWORD_PAIRS}) WHERE 20 * shared_posts >= posts_a + posts_b - shared_posts),
    reached (keyword, origin) AS (
        SELECT DISTINCT keyword, keyword FROM uses
        UNION SELECT neighbour, origin FROM reached JOIN links USING (keyword) WHERE origin < neighbour),
    members AS (SELECT keyword, min(origin) AS topic FROM reached GROUP BY keyword)
    SELECT keyword, topic, topic_keywords, topic_posts FROM members JOIN (
        SELECT topic, count(DISTINCT keyword) AS topic_keywords, count(DISTINCT post_no) AS topic_posts
        FROM members JOIN uses USING (keyword) GROUP BY topic) USING (topic)"""
