"""Table specifications: column types, primary keys, required columns, layout.

Staging tables hold what the loaders produce; the five star tables are the
product. Each spec names the key its rows are bucketed and sorted by when
written, and the columns that must never be null.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 5)


@dataclass(frozen=True)
class TableSpec:
    name: str
    schema: T.StructType
    key: str | None
    required: tuple[str, ...]
    layout_key: str
    # Bucket count when written; None follows the session's shuffle partitions.
    buckets: int | None = None

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]


# The staged log in load order of its columns; position i of the JSON path
# list fills the i-th column after songplay_id.
STAGING_EVENTS = TableSpec(
    name="staging_events",
    schema=T.StructType(
        [
            T.StructField("songplay_id", T.LongType()),
            T.StructField("artist", T.StringType()),
            T.StructField("auth", T.StringType()),
            T.StructField("user_first_name", T.StringType()),
            T.StructField("gender", T.StringType()),
            T.StructField("item_in_session", T.IntegerType()),
            T.StructField("user_last_name", T.StringType()),
            T.StructField("length", MONEY),
            T.StructField("level", T.StringType()),
            T.StructField("location", T.StringType()),
            T.StructField("method", T.StringType()),
            T.StructField("page", T.StringType()),
            T.StructField("registration", T.LongType()),
            T.StructField("session_id", T.LongType()),
            T.StructField("song", T.StringType()),
            T.StructField("status", T.IntegerType()),
            T.StructField("ts", T.LongType()),
            T.StructField("user_agent", T.StringType()),
            T.StructField("user_id", T.LongType()),
        ]
    ),
    key="songplay_id",
    required=("songplay_id",),
    layout_key="songplay_id",
)

# The catalog: JSON keys equal these column names.
STAGING_SONGS = TableSpec(
    name="staging_songs",
    schema=T.StructType(
        [
            T.StructField("artist_id", T.StringType()),
            T.StructField("artist_latitude", MONEY),
            T.StructField("artist_location", T.StringType()),
            T.StructField("artist_longitude", MONEY),
            T.StructField("artist_name", T.StringType()),
            T.StructField("duration", MONEY),
            T.StructField("num_songs", T.IntegerType()),
            T.StructField("song_id", T.StringType()),
            T.StructField("title", T.StringType()),
            T.StructField("year", T.IntegerType()),
        ]
    ),
    key=None,
    required=(),
    layout_key="song_id",
)

SONGPLAYS = TableSpec(
    name="songplays",
    schema=T.StructType(
        [
            T.StructField("songplay_id", T.LongType()),
            T.StructField("start_time", T.TimestampNTZType()),
            T.StructField("user_id", T.LongType()),
            T.StructField("level", T.StringType()),
            T.StructField("song_id", T.StringType()),
            T.StructField("artist_id", T.StringType()),
            T.StructField("session_id", T.LongType()),
            T.StructField("location", T.StringType()),
            T.StructField("user_agent", T.StringType()),
        ]
    ),
    key="songplay_id",
    required=("songplay_id", "start_time", "user_id", "song_id", "artist_id", "session_id"),
    layout_key="songplay_id",
)

USERS = TableSpec(
    name="users",
    schema=T.StructType(
        [
            T.StructField("user_id", T.LongType()),
            T.StructField("user_first_name", T.StringType()),
            T.StructField("user_last_name", T.StringType()),
            T.StructField("gender", T.StringType()),
            T.StructField("level", T.StringType()),
        ]
    ),
    key="user_id",
    required=("user_id", "user_first_name", "user_last_name", "level"),
    layout_key="user_id",
)

SONGS = TableSpec(
    name="songs",
    schema=T.StructType(
        [
            T.StructField("song_id", T.StringType()),
            T.StructField("title", T.StringType()),
            T.StructField("artist_id", T.StringType()),
            T.StructField("year", T.IntegerType()),
            T.StructField("duration", MONEY),
        ]
    ),
    key="song_id",
    required=("song_id", "title", "artist_id"),
    layout_key="song_id",
)

ARTISTS = TableSpec(
    name="artists",
    schema=T.StructType(
        [
            T.StructField("artist_id", T.StringType()),
            T.StructField("name", T.StringType()),
            T.StructField("location", T.StringType()),
            T.StructField("latitude", T.StringType()),
            T.StructField("longitude", T.StringType()),
        ]
    ),
    key="artist_id",
    required=("artist_id", "name"),
    layout_key="artist_id",
)

TIME = TableSpec(
    name="time",
    schema=T.StructType(
        [
            T.StructField("start_time", T.TimestampNTZType()),
            T.StructField("hour", T.IntegerType()),
            T.StructField("day", T.IntegerType()),
            T.StructField("week", T.IntegerType()),
            T.StructField("month", T.IntegerType()),
            T.StructField("year", T.IntegerType()),
            T.StructField("weekday", T.IntegerType()),
        ]
    ),
    key="start_time",
    required=("start_time", "hour", "day", "week", "month", "year", "weekday"),
    layout_key="start_time",
)

STAR_TABLES = (SONGPLAYS, USERS, SONGS, ARTISTS, TIME)
STAGING_TABLES = (STAGING_EVENTS, STAGING_SONGS)
ALL_TABLES = STAGING_TABLES + STAR_TABLES
SPECS = {spec.name: spec for spec in ALL_TABLES}

# Columns of the staged log that the JSON path list fills, in path order.
LOG_PATH_COLUMNS = tuple(STAGING_EVENTS.columns[1:])
