"""Reference SQL (DuckDB dialect) for the order-dependent reports; see ``star_reference``."""

from playmart.plans.audits_reference import EVENT_IDENTITY_COLUMNS
from playmart.plans.star_reference import FACT_CTE

SKIPPED_PLAYS_SQL = FACT_CTE + """
, nexts AS (
    SELECT songplay_id, lead(ts) OVER (PARTITION BY session_id ORDER BY ts, songplay_id) AS next_ts
    FROM event_log WHERE ts IS NOT NULL AND session_id IS NOT NULL
)
SELECT f.song_id, count(*) AS plays,
       count(*) FILTER (WHERE n.next_ts IS NOT NULL AND n.next_ts - f.ts < f.length * 1000) AS skipped,
       (count(*) FILTER (WHERE n.next_ts IS NOT NULL AND n.next_ts - f.ts < f.length * 1000)) / count(*) AS skip_rate
FROM fact f JOIN nexts n ON f.songplay_id = n.songplay_id
GROUP BY f.song_id
"""

_RATED = """
WITH ordered AS (
    SELECT *, max(CASE WHEN page = 'NextSong' THEN play_seq END)
                  OVER (PARTITION BY session_id ORDER BY ts, songplay_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_seq
    FROM (SELECT *, row_number() OVER (PARTITION BY session_id ORDER BY ts, songplay_id) AS play_seq
          FROM event_log WHERE ts IS NOT NULL AND session_id IS NOT NULL)
),
rated AS (
    SELECT r.page, r.user_id, p.song, p.artist
    FROM ordered r JOIN ordered p ON p.session_id = r.session_id AND p.play_seq = r.prev_seq
    WHERE r.page IN ({pages})
)
"""

THUMBS_PER_SONG_SQL = _RATED.format(pages="'Thumbs Up', 'Thumbs Down'") + """
SELECT song, artist, count(*) FILTER (WHERE page = 'Thumbs Up') AS thumbs_up,
       count(*) FILTER (WHERE page = 'Thumbs Down') AS thumbs_down
FROM rated GROUP BY song, artist
"""

PLAYLIST_ADDS_PER_SONG_SQL = _RATED.format(pages="'Add to Playlist'") + """
SELECT song, artist, count(*) AS adds, count(DISTINCT user_id) AS users FROM rated GROUP BY song, artist
"""

SESSIONIZE_BY_INACTIVITY_SQL = """
WITH r AS (
    SELECT user_id, ts, page,
           CASE WHEN lag(ts) OVER (PARTITION BY user_id ORDER BY ts) IS NULL
                  OR ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts) > 1800000 THEN 1 ELSE 0 END AS starts
    FROM event_log WHERE user_id IS NOT NULL AND ts IS NOT NULL
),
n AS (
    SELECT *, CAST(sum(starts) OVER (PARTITION BY user_id ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS INT) AS session_number
    FROM r
)
SELECT user_id, session_number, min(ts) AS session_start, max(ts) AS session_end, count(*) AS events,
       count(*) FILTER (WHERE page = 'NextSong') AS plays
FROM n GROUP BY user_id, session_number
"""

USER_LEVEL_HISTORY_SQL = """
WITH r AS (
    SELECT user_id, ts, songplay_id, level,
           CASE WHEN lag(level) OVER w IS NULL OR lag(level) OVER w <> level THEN 1 ELSE 0 END AS chg
    FROM event_log WHERE user_id IS NOT NULL AND ts IS NOT NULL AND level IS NOT NULL
    WINDOW w AS (PARTITION BY user_id ORDER BY ts, songplay_id)
),
p AS (
    SELECT *, sum(chg) OVER (PARTITION BY user_id ORDER BY ts, songplay_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS period
    FROM r
),
spans AS (SELECT user_id, period, arg_min(level, (ts, songplay_id)) AS level, min(ts) AS t0 FROM p GROUP BY user_id, period)
SELECT user_id, make_timestamp(t0 * 1000) AS valid_from,
       make_timestamp(lead(t0) OVER (PARTITION BY user_id ORDER BY period) * 1000) AS valid_to,
       level, lead(t0) OVER (PARTITION BY user_id ORDER BY period) IS NULL AS is_current
FROM spans
"""

PEAK_CONCURRENT_PLAYS_SQL = FACT_CTE + """
, spans AS (
    SELECT CAST(start_time AS DATE) AS day, CAST(ts AS DECIMAL(30,5)) AS s,
           CAST(ts AS DECIMAL(30,5)) + length * 1000 AS e
    FROM fact
),
points AS (
    SELECT day, s AS t, 1 AS kind, 1 AS d FROM spans WHERE e IS NOT NULL AND e > s
    UNION ALL SELECT day, e, 0, -1 FROM spans WHERE e IS NOT NULL AND e > s
),
running AS (
    SELECT day, t, kind, sum(d) OVER (PARTITION BY day ORDER BY t, kind ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS open
    FROM points
),
peaks AS (
    SELECT day, max(open) AS peak, arg_min(t, (-open, t)) AS peak_at FROM running WHERE kind = 1 GROUP BY day
),
days AS (SELECT CAST(start_time AS DATE) AS day, min(ts) AS first_ts FROM fact GROUP BY 1)
SELECT d.day, CAST(coalesce(p.peak, 0) AS BIGINT) AS peak,
       make_timestamp(CAST(coalesce(p.peak_at, d.first_ts) AS BIGINT) * 1000) AS peak_at
FROM days d LEFT JOIN peaks p ON d.day = p.day
"""

NEXT_SONGS_SQL = FACT_CTE + f"""
, kept AS (SELECT min(songplay_id) AS songplay_id FROM event_log GROUP BY {EVENT_IDENTITY_COLUMNS}),
steps AS (
    SELECT session_id, song_id, lead(song_id) OVER w AS following, row_number() OVER w AS place,
           count(*) OVER (PARTITION BY session_id) AS plays
    FROM fact SEMI JOIN kept USING (songplay_id)
    WHERE session_id IS NOT NULL AND start_time IS NOT NULL
    WINDOW w AS (PARTITION BY session_id ORDER BY start_time, songplay_id)
),
followers AS (
    SELECT song_id, following, count(*) AS transitions,
           row_number() OVER (PARTITION BY song_id ORDER BY count(*) DESC, following) AS rank
    FROM steps WHERE place < plays - 1 GROUP BY song_id, following
)
SELECT s.session_id, CAST(f.rank AS INT) AS rank, f.following AS song_id, f.transitions, f.following = s.following AS hit
FROM steps s JOIN followers f ON s.song_id = f.song_id
WHERE s.place = s.plays - 1 AND f.rank <= 10
"""

USER_VERSIONS_OF_PLAYS_SQL = FACT_CTE + """
, marked AS (
    SELECT user_id, ts, songplay_id, level,
           row(user_first_name, user_last_name, gender, level) IS DISTINCT FROM
               lag(row(user_first_name, user_last_name, gender, level)) OVER w OR row_number() OVER w = 1 AS starts
    FROM event_log WHERE user_id IS NOT NULL AND ts IS NOT NULL
    WINDOW w AS (PARTITION BY user_id ORDER BY ts, songplay_id)
),
versions AS (
    SELECT user_id, ts, level, CAST(row_number() OVER (PARTITION BY user_id ORDER BY ts, songplay_id) AS INT) AS version
    FROM marked WHERE starts
),
latest AS (SELECT user_id, arg_max(level, version) AS level FROM versions GROUP BY user_id),
placed AS (
    SELECT f.songplay_id, f.user_id, max(v.version) AS version
    FROM fact f JOIN versions v ON v.user_id = f.user_id AND v.ts <= f.ts GROUP BY 1, 2
)
SELECT p.songplay_id, p.user_id, p.version, make_timestamp(v.ts * 1000) AS valid_from, v.level AS level_then, l.level AS level_now
FROM placed p JOIN versions v USING (user_id, version) JOIN latest l USING (user_id)
"""
