"""Reference SQL (DuckDB dialect): the final results the stream jobs must reach, as batch SQL."""

from playmart.plans.star_reference import FACT_CTE

STREAM_DAILY_PLAYS_WITH_LATENESS_SQL = """
WITH r AS (
    SELECT songplay_id, ts, page,
           max(ts) OVER (ORDER BY songplay_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS earlier_max
    FROM event_log
),
p AS (
    SELECT CAST(make_timestamp(ts * 1000) AS DATE) AS day,
           coalesce(earlier_max IS NOT NULL AND ts < earlier_max - 86400000, false) AS late
    FROM r WHERE page = 'NextSong' AND ts IS NOT NULL
)
SELECT day, count(*) FILTER (WHERE NOT late) AS plays, count(*) FILTER (WHERE late) AS late_plays FROM p GROUP BY day
"""

STREAM_HOURLY_PLAYS_SQL = """
SELECT make_timestamp((ts - ts % 3600000) * 1000) AS window_start, count(*) AS plays, count(DISTINCT user_id) AS listeners
FROM event_log WHERE page = 'NextSong' AND ts IS NOT NULL GROUP BY 1
"""

STREAM_SONGPLAYS_DEDUP_SQL = FACT_CTE + """
, firsts AS (
    SELECT min(songplay_id) AS songplay_id FROM event_log
    GROUP BY artist, auth, user_first_name, gender, item_in_session, user_last_name, length, level, location,
             method, page, registration, session_id, song, status, ts, user_agent, user_id
)
SELECT f.songplay_id, f.start_time, f.user_id, f.level, f.song_id, f.artist_id, f.session_id, f.location, f.user_agent
FROM fact f JOIN firsts d ON f.songplay_id = d.songplay_id
"""
