"""Reference SQL (DuckDB dialect) for the app-activity reports; see ``star_reference``."""

from playmart.plans.star_reference import FACT_CTE

# UTC day of an epoch-millisecond ts.
DAY = "CAST(make_timestamp(ts * 1000) AS DATE)"

PAGE_VIEWS_DAILY_SQL = f"""
SELECT {DAY} AS day, page, count(*) AS events, count(DISTINCT user_id) AS users
FROM event_log WHERE ts IS NOT NULL GROUP BY 1, 2
"""

ERROR_RATE_DAILY_SQL = f"""
SELECT {DAY} AS day, count(*) AS requests, count(*) FILTER (WHERE status = 404) AS errors,
       (count(*) FILTER (WHERE status = 404)) / count(*) AS error_rate
FROM event_log WHERE ts IS NOT NULL GROUP BY 1
"""

AD_IMPRESSIONS_DAILY_SQL = f"""
SELECT {DAY} AS day, count(*) AS adverts, count(*) FILTER (WHERE level = 'free') AS free_adverts,
       count(DISTINCT user_id) AS users_reached,
       CASE WHEN count(DISTINCT user_id) > 0 THEN count(*) / count(DISTINCT user_id) END AS adverts_per_user
FROM event_log WHERE page = 'Roll Advert' AND ts IS NOT NULL GROUP BY 1
"""

DAILY_ACTIVE_USERS_SQL = f"""
SELECT {DAY} AS day, count(DISTINCT user_id) AS active_users,
       count(DISTINCT user_id) FILTER (WHERE level = 'paid') AS paid_users, count(*) AS events
FROM event_log WHERE user_id IS NOT NULL AND ts IS NOT NULL GROUP BY 1
"""

WEEKLY_ACTIVE_USERS_SQL = f"""
SELECT CAST(date_trunc('week', {DAY}) AS DATE) AS week_start, count(DISTINCT user_id) AS active_users,
       count(*) FILTER (WHERE page = 'NextSong') AS plays
FROM event_log WHERE user_id IS NOT NULL AND ts IS NOT NULL GROUP BY 1
"""

PLAYS_BY_LEVEL_DAILY_SQL = f"""
SELECT {DAY} AS day, level, count(*) AS plays, count(DISTINCT user_id) AS listeners
FROM event_log WHERE page = 'NextSong' AND ts IS NOT NULL GROUP BY 1, 2
"""

TOP_LOCATIONS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY plays DESC, location) AS INT) AS rank, location, plays, listeners FROM (
    SELECT location, count(*) AS plays, count(DISTINCT user_id) AS listeners
    FROM event_log WHERE page = 'NextSong' AND location IS NOT NULL GROUP BY location
) ORDER BY plays DESC, location LIMIT 10
"""

PLAYS_BY_USER_AGENT_SQL = """
SELECT user_agent, count(*) AS plays, count(DISTINCT user_id) AS listeners
FROM event_log WHERE page = 'NextSong' GROUP BY user_agent
"""

SUSPICIOUS_PLAY_RATES_SQL = """
SELECT user_id, make_timestamp((ts - ts % 3600000) * 1000) AS hour_start, count(*) AS plays,
       count(DISTINCT session_id) AS sessions
FROM event_log WHERE page = 'NextSong' AND user_id IS NOT NULL AND ts IS NOT NULL
GROUP BY 1, 2 HAVING count(*) > 60
"""

LISTENING_SECONDS_PER_USER_DAY_SQL = f"""
SELECT user_id, {DAY} AS day, count(*) AS plays, CAST(coalesce(sum(length), 0) AS DECIMAL(28,5)) AS listened_seconds
FROM event_log WHERE page = 'NextSong' AND user_id IS NOT NULL AND ts IS NOT NULL GROUP BY 1, 2
"""

SESSION_SUMMARY_SQL = """
SELECT session_id, min(user_id) AS user_id, min(ts) AS start_ts, max(ts) AS end_ts, max(ts) - min(ts) AS duration_ms,
       count(*) AS events, count(*) FILTER (WHERE page = 'NextSong') AS plays,
       count(DISTINCT song) FILTER (WHERE page = 'NextSong') AS distinct_songs
FROM event_log WHERE session_id IS NOT NULL GROUP BY session_id
"""

USER_LISTENING_SUMMARY_SQL = FACT_CTE + """
, per_user AS (
    SELECT user_id, count(*) FILTER (WHERE page = 'NextSong') AS plays, count(DISTINCT session_id) AS sessions,
           min(ts) AS first_ts, max(ts) AS last_ts,
           CAST(coalesce(sum(length) FILTER (WHERE page = 'NextSong'), 0) AS DECIMAL(28,5)) AS listening_seconds
    FROM event_log WHERE user_id IS NOT NULL GROUP BY user_id
),
matched AS (
    SELECT user_id, count(*) AS matched_plays, count(DISTINCT song_id) AS distinct_songs,
           count(DISTINCT artist_id) AS distinct_artists
    FROM fact GROUP BY user_id
)
SELECT u.user_id, u.plays, coalesce(m.matched_plays, 0) AS matched_plays, coalesce(m.distinct_songs, 0) AS distinct_songs,
       coalesce(m.distinct_artists, 0) AS distinct_artists, u.sessions, u.first_ts, u.last_ts, u.listening_seconds
FROM per_user u LEFT JOIN matched m ON u.user_id = m.user_id
"""

CHURNED_USERS_SQL = f"""
WITH cancels AS (
    SELECT user_id, ts AS churn_ts, level FROM (
        SELECT user_id, ts, level,
               row_number() OVER (PARTITION BY user_id ORDER BY ts ASC NULLS LAST, songplay_id) AS rn
        FROM event_log WHERE user_id IS NOT NULL AND page = 'Cancellation Confirmation'
    ) WHERE rn = 1
),
activity AS (
    SELECT user_id, count(DISTINCT {DAY}) AS active_days, count(*) FILTER (WHERE page = 'NextSong') AS plays
    FROM event_log WHERE user_id IS NOT NULL GROUP BY user_id
)
SELECT c.user_id, c.churn_ts, c.level, a.active_days, a.plays FROM cancels c JOIN activity a ON c.user_id = a.user_id
"""

UPGRADE_FUNNEL_SQL = """
WITH free_users AS (SELECT DISTINCT user_id FROM event_log WHERE user_id IS NOT NULL AND level = 'free'),
first_submit AS (
    SELECT user_id, min(ts) AS ts FROM event_log WHERE user_id IS NOT NULL AND page = 'Submit Upgrade' GROUP BY user_id
)
SELECT
    (SELECT count(*) FROM free_users) AS free_users,
    (SELECT count(DISTINCT e.user_id) FROM event_log e JOIN free_users f ON e.user_id = f.user_id WHERE e.page = 'Upgrade') AS visited_upgrade,
    (SELECT count(DISTINCT e.user_id) FROM event_log e JOIN free_users f ON e.user_id = f.user_id WHERE e.page = 'Submit Upgrade') AS submitted_upgrade,
    (SELECT count(DISTINCT e.user_id) FROM event_log e JOIN free_users f ON e.user_id = f.user_id
        JOIN first_submit s ON e.user_id = s.user_id WHERE e.level = 'paid' AND e.ts > s.ts) AS paid_after
"""

FIRST_WEEK_COHORT_RETENTION_SQL = f"""
WITH weeks AS (
    SELECT DISTINCT user_id, CAST(date_trunc('week', {DAY}) AS DATE) AS week
    FROM event_log WHERE user_id IS NOT NULL AND ts IS NOT NULL
),
cohorts AS (SELECT user_id, min(week) AS cohort_week FROM weeks GROUP BY user_id),
sizes AS (SELECT cohort_week, count(*) AS cohort_size FROM cohorts GROUP BY cohort_week)
SELECT c.cohort_week, CAST((w.week - c.cohort_week) / 7 AS INT) AS week_offset, s.cohort_size,
       count(*) AS active_users, count(*) / s.cohort_size AS retention
FROM weeks w JOIN cohorts c ON w.user_id = c.user_id JOIN sizes s ON s.cohort_week = c.cohort_week
GROUP BY c.cohort_week, w.week, s.cohort_size
"""

NEW_VS_RETURNING_USERS_DAILY_SQL = f"""
WITH days AS (SELECT DISTINCT user_id, {DAY} AS day FROM event_log WHERE user_id IS NOT NULL AND ts IS NOT NULL),
firsts AS (SELECT user_id, min(day) AS first_day FROM days GROUP BY user_id)
SELECT d.day, count(*) FILTER (WHERE d.day = f.first_day) AS new_users,
       count(*) FILTER (WHERE d.day > f.first_day) AS returning_users
FROM days d JOIN firsts f ON d.user_id = f.user_id GROUP BY d.day
"""

USER_LOCATION_CHANGES_SQL = """
SELECT user_id, count(DISTINCT location) AS locations,
       arg_min(location, (ts IS NULL, ts, songplay_id)) AS first_location,
       arg_max(location, (ts IS NULL, ts, songplay_id)) AS last_location
FROM event_log WHERE user_id IS NOT NULL AND location IS NOT NULL
GROUP BY user_id HAVING count(DISTINCT location) >= 2
"""

APPROX_DAILY_ACTIVE_USERS_EXACT_SQL = f"""
SELECT {DAY} AS day, count(DISTINCT user_id) AS active_users
FROM event_log WHERE user_id IS NOT NULL AND ts IS NOT NULL GROUP BY 1
"""

USER_LISTENING_STREAKS_SQL = f"""
WITH days AS (
    SELECT DISTINCT user_id, {DAY} AS day FROM event_log
    WHERE page = 'NextSong' AND user_id IS NOT NULL AND ts IS NOT NULL
),
runs AS (
    SELECT user_id, min(day) AS d0, max(day) AS d1, count(*) AS n FROM (
        SELECT user_id, day, day - CAST(row_number() OVER (PARTITION BY user_id ORDER BY day) AS INT) AS island FROM days
    ) GROUP BY user_id, island
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY n DESC, d0) AS rn,
           count(*) OVER (PARTITION BY user_id) AS streaks
    FROM runs
)
SELECT user_id, CAST(n AS INT) AS longest_days, d0 AS longest_from, d1 AS longest_to, streaks FROM ranked WHERE rn = 1
"""

SUBSCRIBER_MOVEMENTS_MONTHLY_SQL = """
WITH e AS (
    SELECT user_id, make_timestamp(ts * 1000) AS t, songplay_id, coalesce(page = 'Cancellation Confirmation', false) AS cancels, level
    FROM event_log WHERE user_id IS NOT NULL AND ts IS NOT NULL AND level IS NOT NULL
),
months AS (
    SELECT unnest(generate_series(date_trunc('month', min(t)), date_trunc('month', max(t)), INTERVAL 1 MONTH)) AS month FROM e
),
states AS (
    SELECT month, user_id,
           arg_max(level = 'paid' AND NOT cancels, (t, songplay_id)) FILTER (WHERE t < month) AS before,
           arg_max(level = 'paid' AND NOT cancels, (t, songplay_id)) AS after,
           arg_max(cancels, (t, songplay_id)) AS cancels
    FROM months JOIN e ON t < month + INTERVAL 1 MONTH GROUP BY month, user_id
)
SELECT CAST(month AS DATE) AS month, count(*) FILTER (WHERE before) AS opening,
       count(*) FILTER (WHERE after AND before IS NULL) AS joined, count(*) FILTER (WHERE after AND NOT before) AS upgraded,
       count(*) FILTER (WHERE before AND NOT after AND cancels) AS cancelled,
       count(*) FILTER (WHERE before AND NOT after AND NOT cancels) AS downgraded, count(*) FILTER (WHERE after) AS closing
FROM states GROUP BY month
"""
