"""Reference SQL (DuckDB dialect) for the listening reports; see ``star_reference``."""

from playmart.plans.audits_reference import DEDUPE_EVENT_LOG_SQL
from playmart.plans.star_reference import FACT_CTE

TOP_ARTISTS_SQL = FACT_CTE + """
SELECT CAST(row_number() OVER (ORDER BY plays DESC, artist_id) AS INT) AS rank, artist_id, name, plays, listeners FROM (
    SELECT f.artist_id, a.name, count(*) AS plays, count(DISTINCT f.user_id) AS listeners
    FROM fact f LEFT JOIN artists_dim a ON f.artist_id = a.artist_id
    GROUP BY f.artist_id, a.name
) ORDER BY plays DESC, artist_id LIMIT 10
"""

PLAYS_BY_HOUR_SQL = FACT_CTE + """
SELECT t.hour, count(*) AS plays, count(DISTINCT f.user_id) AS listeners
FROM fact f JOIN time_dim t ON f.start_time = t.start_time GROUP BY t.hour
"""

PLAYS_BY_WEEKDAY_SQL = FACT_CTE + """
SELECT t.weekday, count(*) AS plays, count(DISTINCT f.user_id) AS listeners
FROM fact f JOIN time_dim t ON f.start_time = t.start_time GROUP BY t.weekday
"""

TOP_SONGS_PER_LOCATION_SQL = FACT_CTE + """
SELECT location, rank, song_id, plays FROM (
    SELECT location, song_id, plays,
           CAST(row_number() OVER (PARTITION BY location ORDER BY plays DESC, song_id) AS INT) AS rank
    FROM (SELECT location, song_id, count(*) AS plays FROM fact WHERE location IS NOT NULL GROUP BY location, song_id)
) WHERE rank <= 3
"""

PLAYS_BY_SONG_DECADE_SQL = FACT_CTE + """
SELECT CAST(CASE WHEN s.year > 0 THEN s.year - s.year % 10 END AS INT) AS decade,
       count(*) AS plays, count(DISTINCT f.song_id) AS songs
FROM fact f JOIN songs_dim s ON f.song_id = s.song_id
GROUP BY 1
"""

REPEAT_LISTENS_SQL = FACT_CTE + """
SELECT user_id, song_id, count(*) AS plays, min(start_time) AS first_play, max(start_time) AS last_play
FROM fact GROUP BY user_id, song_id HAVING count(*) >= 2
"""

SONG_FIRST_PLAY_SQL = FACT_CTE + """
, firsts AS (
    SELECT song_id, user_id AS first_user FROM (
        SELECT song_id, user_id,
               row_number() OVER (PARTITION BY song_id ORDER BY start_time ASC NULLS LAST, songplay_id) AS rn
        FROM fact
    ) WHERE rn = 1
)
SELECT f.song_id, min(f.start_time) AS first_play, max(f.start_time) AS last_play, any_value(x.first_user) AS first_user,
       count(*) AS plays, count(DISTINCT f.user_id) AS listeners
FROM fact f JOIN firsts x ON f.song_id = x.song_id GROUP BY f.song_id
"""

ARTIST_GEO_PLAYS_SQL = FACT_CTE + """
SELECT a.artist_id, a.name, a.location, a.latitude, a.longitude, c.plays, c.listeners,
       (a.latitude IS NOT NULL AND a.longitude IS NOT NULL) AS has_coordinates
FROM (SELECT artist_id, count(*) AS plays, count(DISTINCT user_id) AS listeners FROM fact GROUP BY artist_id) c
JOIN artists_dim a ON a.artist_id = c.artist_id
"""

ARTIST_CATALOG_SUMMARY_SQL = FACT_CTE + """
SELECT a.artist_id, a.name, count(s.song_id) AS songs,
       CAST(min(s.year) FILTER (WHERE s.year > 0) AS INT) AS first_year,
       CAST(max(s.year) FILTER (WHERE s.year > 0) AS INT) AS last_year,
       CAST(sum(s.duration) AS DECIMAL(28,5)) AS total_duration
FROM artists_dim a LEFT JOIN songs_dim s ON s.artist_id = a.artist_id
GROUP BY a.artist_id, a.name
"""

ARTIST_ROLLING_7DAY_PLAYS_SQL = FACT_CTE + """
, daily AS (
    SELECT artist_id, CAST(start_time AS DATE) AS day, count(*) AS plays FROM fact GROUP BY 1, 2
),
spans AS (SELECT artist_id, min(day) AS d0, max(day) AS d1 FROM daily GROUP BY artist_id),
calendar AS (
    SELECT artist_id, CAST(unnest(generate_series(d0, d1, INTERVAL 1 DAY)) AS DATE) AS day FROM spans
),
filled AS (
    SELECT c.artist_id, c.day, coalesce(d.plays, 0) AS plays
    FROM calendar c LEFT JOIN daily d ON c.artist_id = d.artist_id AND c.day = d.day
)
SELECT artist_id, day, CAST(plays AS BIGINT) AS plays,
       CAST(sum(plays) OVER (PARTITION BY artist_id ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS BIGINT) AS plays_7d
FROM filled
"""

TRENDING_SONGS_WEEKLY_SQL = FACT_CTE + """
, weekly AS (
    SELECT CAST(date_trunc('week', start_time) AS DATE) AS week_start, song_id, count(*) AS plays FROM fact GROUP BY 1, 2
),
growth AS (
    SELECT w.week_start, w.song_id, w.plays, coalesce(p.plays, 0) AS prev_plays, w.plays - coalesce(p.plays, 0) AS growth
    FROM weekly w LEFT JOIN weekly p ON p.song_id = w.song_id AND p.week_start = w.week_start - INTERVAL 7 DAY
)
SELECT week_start, rank, song_id, plays, prev_plays, growth FROM (
    SELECT *, CAST(row_number() OVER (PARTITION BY week_start ORDER BY growth DESC, song_id) AS INT) AS rank FROM growth
) WHERE rank <= 5
"""

SONG_TRANSITIONS_SQL = FACT_CTE + """
SELECT from_song_id, to_song_id, count(*) AS transitions, count(DISTINCT session_id) AS sessions FROM (
    SELECT session_id, song_id AS from_song_id,
           lead(song_id) OVER (PARTITION BY session_id ORDER BY start_time ASC NULLS LAST, songplay_id) AS to_song_id
    FROM fact WHERE session_id IS NOT NULL
) WHERE to_song_id IS NOT NULL
GROUP BY from_song_id, to_song_id
"""

ARTIST_CO_LISTENING_SQL = FACT_CTE + """
, listens AS (SELECT DISTINCT artist_id, user_id FROM fact WHERE user_id IS NOT NULL),
sizes AS (SELECT artist_id, count(*) AS n FROM listens GROUP BY artist_id),
pairs AS (
    SELECT a.artist_id AS artist_a, b.artist_id AS artist_b, count(*) AS shared
    FROM listens a JOIN listens b ON a.user_id = b.user_id AND a.artist_id < b.artist_id
    GROUP BY 1, 2 HAVING count(*) >= 5
)
SELECT p.artist_a, p.artist_b, p.shared, p.shared / (sa.n + sb.n - p.shared) AS jaccard
FROM pairs p JOIN sizes sa ON sa.artist_id = p.artist_a JOIN sizes sb ON sb.artist_id = p.artist_b
"""

APPROX_DISTINCT_LISTENERS_PER_SONG_EXACT_SQL = FACT_CTE + """
SELECT song_id, count(DISTINCT user_id) AS listeners FROM fact GROUP BY song_id
"""

SONG_DISCOVERIES_DAILY_SQL = FACT_CTE + """
, daily AS (SELECT CAST(start_time AS DATE) AS day, count(*) AS plays FROM fact WHERE start_time IS NOT NULL GROUP BY 1),
firsts AS (
    SELECT CAST(min(start_time) AS DATE) AS day, user_id FROM fact
    WHERE start_time IS NOT NULL AND user_id IS NOT NULL GROUP BY user_id, song_id
),
found AS (SELECT day, count(*) AS discoveries, count(DISTINCT user_id) AS discoverers FROM firsts GROUP BY day)
SELECT d.day, d.plays, coalesce(f.discoveries, 0) AS discoveries, coalesce(f.discoverers, 0) AS discoverers,
       coalesce(f.discoveries, 0) / d.plays AS discovery_share
FROM daily d LEFT JOIN found f ON d.day = f.day
"""

ARTIST_PAYOUT_SHARES_MONTHLY_SQL = FACT_CTE + f""",
paid AS (
    SELECT CAST(date_trunc('month', start_time) AS DATE) AS month, user_id, artist_id FROM fact
    WHERE level = 'paid' AND start_time IS NOT NULL AND user_id IS NOT NULL AND artist_id IS NOT NULL
      AND songplay_id IN (SELECT songplay_id FROM ({DEDUPE_EVENT_LOG_SQL}))
),
parts AS (
    SELECT month, user_id, artist_id, count(*) / sum(count(*)) OVER (PARTITION BY month, user_id) AS part
    FROM paid GROUP BY month, user_id, artist_id
)
SELECT p.month, p.artist_id, count(*) AS plays,
       count(*) / (SELECT count(*) FROM paid m WHERE m.month = p.month) AS pro_rata_share,
       (SELECT sum(part) FROM parts a WHERE a.month = p.month AND a.artist_id = p.artist_id)
           / (SELECT count(DISTINCT user_id) FROM paid m WHERE m.month = p.month) AS user_centric_share
FROM paid p GROUP BY p.month, p.artist_id
"""
