"""Reference SQL (DuckDB dialect) for the star tables and the checks on them.

Each constant states, in plain SQL over the input tables ``event_log`` and
``song_catalog``, what the corresponding Spark plan returns. Tests run both
and compare the rows. The shared CTEs below define plays, the exact catalog
match and the fact once.
"""

# Plays, the catalog reduced to its lowest (song_id, artist_id) per match key,
# and the fact with the event's own ts and length carried along.
FACT_CTE = """
WITH plays AS (
    SELECT * FROM event_log WHERE page = 'NextSong'
),
catalog_best AS (
    SELECT title, artist_name, duration, song_id, artist_id FROM (
        SELECT title, artist_name, duration, song_id, artist_id,
               row_number() OVER (PARTITION BY title, artist_name, duration
                                  ORDER BY song_id ASC NULLS LAST, artist_id ASC NULLS LAST) AS rn
        FROM song_catalog
        WHERE title IS NOT NULL AND artist_name IS NOT NULL AND duration IS NOT NULL
    ) WHERE rn = 1
),
fact AS (
    SELECT p.songplay_id, make_timestamp(p.ts * 1000) AS start_time, p.user_id, p.level,
           c.song_id, c.artist_id, p.session_id, p.location, p.user_agent, p.ts, p.length
    FROM plays p
    JOIN catalog_best c ON p.song = c.title AND p.artist = c.artist_name AND p.length = c.duration
),
songs_dim AS (
    SELECT song_id, title, artist_id, year, duration FROM (
        SELECT *, row_number() OVER (PARTITION BY song_id
                                     ORDER BY year DESC NULLS LAST, title ASC NULLS LAST,
                                              artist_id ASC NULLS LAST, duration ASC NULLS LAST) AS rn
        FROM song_catalog WHERE song_id IS NOT NULL
    ) WHERE rn = 1
),
artists_dim AS (
    SELECT artist_id, artist_name AS name, artist_location AS location,
           CAST(artist_latitude AS VARCHAR) AS latitude, CAST(artist_longitude AS VARCHAR) AS longitude
    FROM (
        SELECT *, row_number() OVER (
                   PARTITION BY artist_id
                   ORDER BY (CAST(artist_name IS NOT NULL AS INT) + CAST(artist_location IS NOT NULL AS INT)
                             + CAST(artist_latitude IS NOT NULL AS INT) + CAST(artist_longitude IS NOT NULL AS INT)) DESC,
                            artist_name ASC NULLS LAST, artist_location ASC NULLS LAST,
                            artist_latitude ASC NULLS LAST, artist_longitude ASC NULLS LAST) AS rn
        FROM song_catalog WHERE artist_id IS NOT NULL
    ) WHERE rn = 1
),
users_dim AS (
    SELECT user_id, user_first_name, user_last_name, gender, level FROM (
        SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY ts DESC NULLS LAST, songplay_id DESC) AS rn
        FROM event_log WHERE user_id IS NOT NULL
    ) WHERE rn = 1
),
time_dim AS (
    SELECT start_time, CAST(hour(start_time) AS INT) AS hour, CAST(day(start_time) AS INT) AS day,
           CAST(weekofyear(start_time) AS INT) AS week, CAST(month(start_time) AS INT) AS month,
           CAST(year(start_time) AS INT) AS year, CAST(dayofweek(start_time) AS INT) AS weekday
    FROM (SELECT DISTINCT start_time FROM fact)
)
"""

FACT_SONGPLAYS_SQL = FACT_CTE + """
SELECT songplay_id, start_time, user_id, level, song_id, artist_id, session_id, location, user_agent FROM fact
"""

FACT_SONGPLAYS_ALL_MATCHES_SQL = """
SELECT p.songplay_id, make_timestamp(p.ts * 1000) AS start_time, p.user_id, p.level,
       c.song_id, c.artist_id, p.session_id, p.location, p.user_agent
FROM event_log p
JOIN song_catalog c ON p.song = c.title AND p.artist = c.artist_name AND p.length = c.duration
WHERE p.page = 'NextSong'
"""

FACT_SONGPLAYS_WHOLE_SECONDS_SQL = """
SELECT songplay_id, start_time, user_id, level, song_id, artist_id, session_id, location, user_agent FROM (
    SELECT p.songplay_id, make_timestamp(p.ts * 1000) AS start_time, p.user_id, p.level,
           c.song_id, c.artist_id, p.session_id, p.location, p.user_agent,
           row_number() OVER (PARTITION BY p.songplay_id
                              ORDER BY c.song_id ASC NULLS LAST, c.artist_id ASC NULLS LAST) AS rn
    FROM event_log p
    JOIN song_catalog c ON p.song = c.title AND p.artist = c.artist_name
                       AND trunc(p.length) = trunc(c.duration)
    WHERE p.page = 'NextSong'
) WHERE rn = 1
"""

DIM_USERS_SQL = FACT_CTE + "SELECT * FROM users_dim"

DIM_USERS_LITERAL_SQL = """
SELECT user_id, user_first_name, user_last_name, gender, level FROM event_log WHERE user_id IS NOT NULL
"""

DIM_SONGS_SQL = FACT_CTE + "SELECT * FROM songs_dim"

DIM_ARTISTS_SQL = FACT_CTE + "SELECT * FROM artists_dim"

DIM_TIME_SQL = FACT_CTE + "SELECT * FROM time_dim"

TOP_SONGS_SQL = FACT_CTE + """
SELECT CAST(row_number() OVER (ORDER BY plays DESC, song_id) AS INT) AS rank, song_id, title, plays FROM (
    SELECT f.song_id, s.title, count(*) AS plays
    FROM fact f LEFT JOIN songs_dim s ON f.song_id = s.song_id
    GROUP BY f.song_id, s.title
) ORDER BY plays DESC, song_id LIMIT 10
"""

CHECK_NOT_NULL_SQL = FACT_CTE + """
SELECT table_name, column_name, null_count FROM (
    SELECT 'songplays' AS table_name, 'songplay_id' AS column_name, count(*) FILTER (WHERE songplay_id IS NULL) AS null_count FROM fact
    UNION ALL SELECT 'songplays', 'start_time', count(*) FILTER (WHERE start_time IS NULL) FROM fact
    UNION ALL SELECT 'songplays', 'user_id', count(*) FILTER (WHERE user_id IS NULL) FROM fact
    UNION ALL SELECT 'songplays', 'song_id', count(*) FILTER (WHERE song_id IS NULL) FROM fact
    UNION ALL SELECT 'songplays', 'artist_id', count(*) FILTER (WHERE artist_id IS NULL) FROM fact
    UNION ALL SELECT 'songplays', 'session_id', count(*) FILTER (WHERE session_id IS NULL) FROM fact
    UNION ALL SELECT 'users', 'user_id', count(*) FILTER (WHERE user_id IS NULL) FROM users_dim
    UNION ALL SELECT 'users', 'user_first_name', count(*) FILTER (WHERE user_first_name IS NULL) FROM users_dim
    UNION ALL SELECT 'users', 'user_last_name', count(*) FILTER (WHERE user_last_name IS NULL) FROM users_dim
    UNION ALL SELECT 'users', 'level', count(*) FILTER (WHERE level IS NULL) FROM users_dim
    UNION ALL SELECT 'songs', 'song_id', count(*) FILTER (WHERE song_id IS NULL) FROM songs_dim
    UNION ALL SELECT 'songs', 'title', count(*) FILTER (WHERE title IS NULL) FROM songs_dim
    UNION ALL SELECT 'songs', 'artist_id', count(*) FILTER (WHERE artist_id IS NULL) FROM songs_dim
    UNION ALL SELECT 'artists', 'artist_id', count(*) FILTER (WHERE artist_id IS NULL) FROM artists_dim
    UNION ALL SELECT 'artists', 'name', count(*) FILTER (WHERE name IS NULL) FROM artists_dim
    UNION ALL SELECT 'time', 'start_time', count(*) FILTER (WHERE start_time IS NULL) FROM time_dim
    UNION ALL SELECT 'time', 'hour', count(*) FILTER (WHERE hour IS NULL) FROM time_dim
    UNION ALL SELECT 'time', 'day', count(*) FILTER (WHERE day IS NULL) FROM time_dim
    UNION ALL SELECT 'time', 'week', count(*) FILTER (WHERE week IS NULL) FROM time_dim
    UNION ALL SELECT 'time', 'month', count(*) FILTER (WHERE month IS NULL) FROM time_dim
    UNION ALL SELECT 'time', 'year', count(*) FILTER (WHERE year IS NULL) FROM time_dim
    UNION ALL SELECT 'time', 'weekday', count(*) FILTER (WHERE weekday IS NULL) FROM time_dim
)
"""

CHECK_PRIMARY_KEYS_SQL = FACT_CTE + """
SELECT table_name, key_value, row_count FROM (
    SELECT 'event_log' AS table_name, CAST(songplay_id AS VARCHAR) AS key_value, count(*) AS row_count
        FROM event_log GROUP BY songplay_id
    UNION ALL SELECT 'song_catalog', song_id, count(*) FROM song_catalog GROUP BY song_id
    UNION ALL SELECT 'songplays', CAST(songplay_id AS VARCHAR), count(*) FROM fact GROUP BY songplay_id
    UNION ALL SELECT 'users', CAST(user_id AS VARCHAR), count(*) FROM users_dim GROUP BY user_id
    UNION ALL SELECT 'songs', song_id, count(*) FROM songs_dim GROUP BY song_id
    UNION ALL SELECT 'artists', artist_id, count(*) FROM artists_dim GROUP BY artist_id
    UNION ALL SELECT 'time', strftime(start_time, '%Y-%m-%d %H:%M:%S.%g'), count(*) FROM time_dim GROUP BY start_time
) WHERE key_value IS NULL OR row_count > 1
"""

STAR_ORPHAN_KEYS_SQL = FACT_CTE + """
SELECT 'songplays' AS from_table, 'user_id' AS from_column, 'users' AS to_table, count(*) AS checked_rows,
       count(*) FILTER (WHERE f.user_id IS NULL OR u.user_id IS NULL) AS orphan_rows
    FROM fact f LEFT JOIN users_dim u ON f.user_id = u.user_id
UNION ALL
SELECT 'songplays', 'song_id', 'songs', count(*), count(*) FILTER (WHERE f.song_id IS NULL OR s.song_id IS NULL)
    FROM fact f LEFT JOIN songs_dim s ON f.song_id = s.song_id
UNION ALL
SELECT 'songplays', 'artist_id', 'artists', count(*), count(*) FILTER (WHERE f.artist_id IS NULL OR a.artist_id IS NULL)
    FROM fact f LEFT JOIN artists_dim a ON f.artist_id = a.artist_id
UNION ALL
SELECT 'songplays', 'start_time', 'time', count(*), count(*) FILTER (WHERE f.start_time IS NULL OR t.start_time IS NULL)
    FROM fact f LEFT JOIN time_dim t ON f.start_time = t.start_time
UNION ALL
SELECT 'songs', 'artist_id', 'artists', count(*), count(*) FILTER (WHERE s.artist_id IS NULL OR a.artist_id IS NULL)
    FROM songs_dim s LEFT JOIN artists_dim a ON s.artist_id = a.artist_id
"""

GROUP_FAVOURITES_SQL = FACT_CTE + """
SELECT s.song_id, s.title, a.name AS artist, count(*) AS plays, count(DISTINCT p.user_id) AS listeners
FROM fact p JOIN songs_dim s USING (song_id) JOIN artists_dim a ON a.artist_id = p.artist_id JOIN users_dim u ON u.user_id = p.user_id
WHERE u.gender = 'F' AND dayofweek(p.start_time) = 6 AND p.start_time >= TIMESTAMP '2020-12-01 00:00:00'
GROUP BY s.song_id, s.title, a.name
"""

_FOLDED = r"regexp_replace(trim(lower(nfc_normalize({}))), '\s+', ' ', 'g')"

MERGED_SONGS_SQL = FACT_CTE.replace("WITH", "WITH RECURSIVE", 1) + f"""
, named AS (
    SELECT DISTINCT song_id, {_FOLDED.format("title")} AS title, {_FOLDED.format("artist_name")} AS artist, duration
    FROM song_catalog WHERE song_id IS NOT NULL
),
pairs AS (
    SELECT DISTINCT a.song_id AS a, b.song_id AS b
    FROM named a JOIN named b ON a.title = b.title AND a.artist = b.artist AND abs(a.duration - b.duration) <= 0.5
),
reached AS (SELECT a, b FROM pairs UNION SELECT r.a, p.b FROM reached r JOIN pairs p ON r.b = p.a),
kept AS (SELECT a AS song_id, min(b) AS kept_song_id FROM reached GROUP BY a),
plays_of AS (SELECT coalesce(k.kept_song_id, f.song_id) AS song_id, count(*) AS plays FROM fact f LEFT JOIN kept k ON f.song_id = k.song_id GROUP BY 1)
SELECT k.song_id, k.kept_song_id, coalesce(p.plays, 0) AS plays
FROM kept k LEFT JOIN plays_of p ON p.song_id = k.kept_song_id WHERE k.song_id <> k.kept_song_id
"""

# All columns of the published plays but the pseudonym, with the user behind it.
PUBLISHED_PLAYS_SQL = FACT_CTE + """
, latest AS (
    SELECT f.user_id, e.gender, e.location FROM fact f JOIN event_log e ON e.songplay_id = f.songplay_id
    QUALIFY row_number() OVER (PARTITION BY f.user_id ORDER BY f.start_time DESC, f.songplay_id DESC) = 1
),
whole AS (SELECT *, count(*) OVER (PARTITION BY gender, location) >= 5 AS fits FROM latest),
regional AS (
    SELECT user_id, gender, region, count(*) OVER (PARTITION BY gender, region) >= 5 AS fits
    FROM (SELECT *, CASE WHEN contains(location, ',') THEN trim(string_split(location, ',')[-1]) END AS region FROM whole WHERE NOT fits)
),
placeless AS (SELECT user_id, gender, count(*) OVER (PARTITION BY gender) >= 5 AS fits FROM regional WHERE NOT fits),
shown AS (
    SELECT user_id, gender, location FROM whole WHERE fits
    UNION ALL SELECT user_id, gender, region FROM regional WHERE fits
    UNION ALL SELECT user_id, gender, NULL FROM placeless WHERE fits
)
SELECT f.user_id, CAST(f.start_time AS DATE) AS day, f.song_id, f.artist_id, f.level, s.gender, s.location
FROM fact f JOIN shown s ON s.user_id = f.user_id
"""
