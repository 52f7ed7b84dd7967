"""Reference SQL (DuckDB dialect) for the input and star audits; see ``star_reference``."""

from playmart.plans.star_reference import FACT_CTE

# Every event_log column that identifies one logged event.
EVENT_IDENTITY_COLUMNS = (
    "artist, auth, user_first_name, gender, item_in_session, user_last_name, length, level, location, "
    "method, page, registration, session_id, song, status, ts, user_agent, user_id"
)

DUPLICATE_EVENTS_REPORT_SQL = f"""
SELECT min(songplay_id) AS first_id, count(*) AS copies, count(DISTINCT log_file) AS files, page, user_id, ts
FROM event_log GROUP BY {EVENT_IDENTITY_COLUMNS} HAVING count(*) >= 2
"""

DEDUPE_EVENT_LOG_SQL = f"""
SELECT songplay_id, {EVENT_IDENTITY_COLUMNS}, log_file FROM (
    SELECT *, row_number() OVER (PARTITION BY {EVENT_IDENTITY_COLUMNS} ORDER BY songplay_id) AS rn FROM event_log
) WHERE rn = 1
"""

LATE_ROWS_REPORT_SQL = """
WITH r AS (
    SELECT CAST(make_timestamp(ts * 1000) AS DATE) AS event_day,
           CAST(regexp_extract(log_file, '(\\d{4}-\\d{2}-\\d{2})', 1) AS DATE) AS file_day
    FROM event_log WHERE ts IS NOT NULL
)
SELECT event_day, count(*) AS rows, count(*) FILTER (WHERE file_day > event_day) AS late_rows,
       CAST(coalesce(max(file_day - event_day) FILTER (WHERE file_day > event_day), 0) AS INT) AS max_delay_days
FROM r GROUP BY event_day
"""

CATALOG_CONFLICTS_SQL = """
WITH versions AS (SELECT DISTINCT * FROM song_catalog),
per_song AS (
    SELECT song_id, count(*) AS versions,
           count(DISTINCT ROW(title)) AS n_title, count(DISTINCT ROW(artist_id)) AS n_artist_id,
           count(DISTINCT ROW(artist_name)) AS n_artist_name, count(DISTINCT ROW(artist_location)) AS n_artist_location,
           count(DISTINCT ROW(artist_latitude)) AS n_artist_latitude, count(DISTINCT ROW(artist_longitude)) AS n_artist_longitude,
           count(DISTINCT ROW(duration)) AS n_duration, count(DISTINCT ROW(year)) AS n_year,
           count(DISTINCT ROW(num_songs)) AS n_num_songs
    FROM versions GROUP BY song_id
),
rows_per_song AS (SELECT song_id, count(*) AS rows FROM song_catalog GROUP BY song_id)
SELECT p.song_id, r.rows, p.versions,
       list_filter([
           CASE WHEN n_title > 1 THEN 'title' END, CASE WHEN n_artist_id > 1 THEN 'artist_id' END,
           CASE WHEN n_artist_name > 1 THEN 'artist_name' END, CASE WHEN n_artist_location > 1 THEN 'artist_location' END,
           CASE WHEN n_artist_latitude > 1 THEN 'artist_latitude' END, CASE WHEN n_artist_longitude > 1 THEN 'artist_longitude' END,
           CASE WHEN n_duration > 1 THEN 'duration' END, CASE WHEN n_year > 1 THEN 'year' END,
           CASE WHEN n_num_songs > 1 THEN 'num_songs' END], lambda x: x IS NOT NULL) AS conflicting_fields
FROM per_song p JOIN rows_per_song r ON p.song_id IS NOT DISTINCT FROM r.song_id
WHERE p.versions >= 2
"""

ARTIST_CONFLICTS_SQL = """
SELECT artist_id, count(DISTINCT ROW(artist_name)) AS names, count(DISTINCT ROW(artist_location)) AS locations,
       count(DISTINCT ROW(artist_latitude)) AS latitudes, count(DISTINCT ROW(artist_longitude)) AS longitudes,
       count(DISTINCT song_id) AS songs
FROM song_catalog WHERE artist_id IS NOT NULL GROUP BY artist_id
HAVING count(DISTINCT ROW(artist_name)) > 1 OR count(DISTINCT ROW(artist_location)) > 1
    OR count(DISTINCT ROW(artist_latitude)) > 1 OR count(DISTINCT ROW(artist_longitude)) > 1
"""

CATALOG_MATCH_RATE_DAILY_SQL = FACT_CTE + """
SELECT CAST(make_timestamp(p.ts * 1000) AS DATE) AS day, count(*) AS plays, count(f.songplay_id) AS matched,
       count(f.songplay_id) / count(*) AS match_rate
FROM plays p LEFT JOIN fact f ON p.songplay_id = f.songplay_id
WHERE p.ts IS NOT NULL GROUP BY 1
"""

UNMATCHED_PLAYS_SQL = """
SELECT p.song, p.artist, p.length, count(*) AS plays, count(DISTINCT p.user_id) AS listeners
FROM event_log p
WHERE p.page = 'NextSong' AND NOT EXISTS (
    SELECT 1 FROM song_catalog c WHERE c.title = p.song AND c.artist_name = p.artist AND c.duration = p.length
)
GROUP BY p.song, p.artist, p.length
"""

UNPLAYED_CATALOG_SONGS_SQL = FACT_CTE + """
, near AS (
    SELECT lower(trim(song)) AS t, lower(trim(artist)) AS a, count(*) AS n FROM plays GROUP BY 1, 2
)
SELECT s.song_id, s.title, s.artist_id, s.year, s.duration, coalesce(n.n, 0) AS near_plays
FROM songs_dim s
LEFT JOIN artists_dim a ON s.artist_id = a.artist_id
LEFT JOIN near n ON n.t = lower(trim(s.title)) AND n.a = lower(trim(a.name))
WHERE NOT EXISTS (SELECT 1 FROM fact f WHERE f.song_id = s.song_id)
"""

DISCOVER_LOG_KEYS_SQL = r"""
WITH records AS (
    SELECT log_file, landed_at, line FROM log_lines
    WHERE CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END
),
found AS (
    SELECT e.key,
           CASE WHEN e.type = 'VARCHAR' THEN 'string' WHEN e.type IN ('BOOLEAN', 'OBJECT', 'ARRAY', 'NULL') THEN lower(e.type)
                ELSE 'number' END AS value_type,
           count(*) AS lines, count(DISTINCT log_file) AS files, min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at
    FROM records r, json_each(r.line) e GROUP BY 1, 2
),
listed AS (
    SELECT regexp_replace(path, '^\$(\[''|\.)|''\]$', '', 'g') AS key, min(position) AS position FROM log_jsonpaths GROUP BY 1
)
SELECT coalesce(f.key, l.key) AS key, value_type, position, coalesce(lines, 0) AS lines, coalesce(files, 0) AS files,
       first_landed_at, last_landed_at
FROM found f FULL JOIN listed l ON f.key = l.key
"""
