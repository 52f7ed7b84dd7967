"""The star schema: one play fact and the users, songs, artists and time dimensions.

Every builder is a lazy DataFrame-in, DataFrame-out plan. None forces a join
strategy; catalog-side inputs are reduced to one row per join key first, so
the play-to-catalog join is many-to-one and needs no window over plays.
Adaptive execution decides at run time whether the reduced catalog is small
enough to broadcast and splits skewed play partitions (the hot song).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart import schemas
from playmart.config import fresh_run_dir
from playmart.functions.columns import ascending_key, descending_numeric_key, order_key
from playmart.functions.numeric import decimal_text, quantize, truncate_whole
from playmart.functions.time import calendar_parts, epoch_ms_to_timestamp
from playmart.operators.keys import first_by_key
from playmart.operators.quality import enforce
from playmart.sources.table_store import TableStore

PLAY_PAGE = "NextSong"


def plays(events: DataFrame) -> DataFrame:
    """Events that are plays: ``page`` exactly 'NextSong' (a null page is not)."""
    return events.where(F.col("page") == PLAY_PAGE)


def _whole(c: str, rounding: str):
    """A length in whole seconds: truncated toward zero, or rounded half away from zero."""
    return truncate_whole(c) if rounding == "down" else quantize(c, 0, "half_up").cast("long")


def _catalog_keys(catalog: DataFrame, whole_seconds: bool, rounding: str = "down") -> DataFrame:
    """One row per (title, artist_name, duration) with its lowest (song_id, artist_id)."""
    duration = _whole("duration", rounding) if whole_seconds else F.col("duration")
    keyed = catalog.select(
        F.col("title").alias("_song"),
        F.col("artist_name").alias("_artist"),
        duration.alias("_length"),
        "song_id",
        "artist_id",
    ).where(F.col("_song").isNotNull() & F.col("_artist").isNotNull() & F.col("_length").isNotNull())
    best = keyed.groupBy("_song", "_artist", "_length").agg(
        F.min_by(
            F.struct("song_id", "artist_id"),
            order_key(ascending_key("song_id"), ascending_key("artist_id")),
        ).alias("_best")
    )
    return best.select("_song", "_artist", "_length", "_best.song_id", "_best.artist_id")


def _catalog_rows(catalog: DataFrame) -> DataFrame:
    return catalog.select(
        F.col("title").alias("_song"),
        F.col("artist_name").alias("_artist"),
        F.col("duration").alias("_length"),
        "song_id",
        "artist_id",
    ).where(F.col("_song").isNotNull() & F.col("_artist").isNotNull() & F.col("_length").isNotNull())


def _fact_columns(df: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    return df.select(
        F.col("songplay_id").cast("long").alias("songplay_id"),
        epoch_ms_to_timestamp("ts").alias("start_time"),
        F.col("user_id").cast("long").alias("user_id"),
        "level",
        "song_id",
        "artist_id",
        F.col("session_id").cast("long").alias("session_id"),
        "location",
        "user_agent",
        *extra,
    )


def matched_plays(
    events: DataFrame,
    catalog: DataFrame,
    whole_seconds: bool = False,
    all_matches: bool = False,
    extra: tuple[str, ...] = (),
    rounding: str = "down",
) -> DataFrame:
    """Plays joined to the catalog on song = title, artist = artist_name, length = duration.

    The match is exact (case, blanks and Unicode form count) and nulls never
    match. By default each play keeps its lowest (song_id, artist_id) match;
    ``all_matches`` keeps one row per matching catalog row. ``whole_seconds``
    truncates both lengths to whole seconds before comparing (``rounding=
    "half_up"`` rounds them instead). ``extra`` names event columns to carry
    beside the fact columns.
    """
    if rounding not in ("down", "half_up"):
        raise ValueError(f"unknown rounding {rounding!r}")
    length = _whole("length", rounding) if whole_seconds else F.col("length")
    p = plays(events).select(
        "songplay_id", "ts", "user_id", "level", "session_id", "location", "user_agent",
        F.col("song").alias("_song"), F.col("artist").alias("_artist"), length.alias("_length"), *extra,
    )
    cat = _catalog_rows(catalog) if all_matches else _catalog_keys(catalog, whole_seconds, rounding)
    joined = p.join(cat, ["_song", "_artist", "_length"], "inner")
    return _fact_columns(joined, extra)


def fact_rows(events: DataFrame, catalog: DataFrame, **options) -> DataFrame:
    """The songplays rows, without the required-column check."""
    return matched_plays(events, catalog, **options)


def written(df: DataFrame, spec: schemas.TableSpec, store: TableStore | None = None) -> DataFrame:
    """Write ``df`` as the table of ``spec`` and return the written rows.

    The required columns are checked before the table is published, so a
    failed check leaves its earlier contents. Without a ``store`` the table
    goes to a new one below the session's shared folder.
    """
    store = store or TableStore(df.sparkSession, fresh_run_dir(df.sparkSession, spec.name))
    store.write(
        spec.name, df.select(*spec.columns), spec.layout_key, spec.buckets,
        check=lambda rows: enforce(rows, spec.name, None, spec.required),
    )
    return store.read(spec.name).select(*spec.columns)


def fact_songplays(events: DataFrame, catalog: DataFrame, store: TableStore | None = None, **options) -> DataFrame:
    """Write the songplays fact; fails, with null counts per column, if a required column would be null."""
    return written(fact_rows(events, catalog, **options), schemas.SONGPLAYS, store)


def users_rows(events: DataFrame, dedupe: bool = True) -> DataFrame:
    """Users from every event naming one: the latest row per user_id.

    Latest is the greatest ts (nulls last), then the greatest songplay_id.
    ``dedupe=False`` keeps one row per event instead.
    """
    cols = schemas.USERS.columns
    keyed = events.where(F.col("user_id").isNotNull())
    if not dedupe:
        return keyed.select(*cols)
    latest_first = order_key(descending_numeric_key("ts"), descending_numeric_key("songplay_id"))
    return first_by_key(keyed.select(*cols, "ts", "songplay_id"), "user_id", latest_first, cols)


def songs_rows(catalog: DataFrame) -> DataFrame:
    """One row per song_id: year desc, then title, artist_id, duration asc, nulls last."""
    order = order_key(
        descending_numeric_key("year"),
        ascending_key("title"),
        ascending_key("artist_id"),
        ascending_key("duration"),
    )
    return first_by_key(catalog, "song_id", order, schemas.SONGS.columns)


ARTIST_ATTRIBUTES = ("artist_name", "artist_location", "artist_latitude", "artist_longitude")


def artists_rows(catalog: DataFrame) -> DataFrame:
    """One row per artist_id: its most complete catalog version, coordinates as text."""
    filled = sum(F.col(c).isNotNull().cast("int") for c in ARTIST_ATTRIBUTES)
    order = order_key([-filled], *[ascending_key(c) for c in ARTIST_ATTRIBUTES])
    kept = first_by_key(catalog, "artist_id", order, ["artist_id", *ARTIST_ATTRIBUTES])
    return kept.select(
        "artist_id",
        F.col("artist_name").alias("name"),
        F.col("artist_location").alias("location"),
        decimal_text("artist_latitude").alias("latitude"),
        decimal_text("artist_longitude").alias("longitude"),
    )


def time_rows(songplays: DataFrame) -> DataFrame:
    """Calendar parts of every distinct start_time of the fact."""
    return songplays.select("start_time").distinct().select(*calendar_parts("start_time"))


def dim_users(events: DataFrame, store: TableStore | None = None) -> DataFrame:
    return written(users_rows(events), schemas.USERS, store)


def dim_songs(catalog: DataFrame, store: TableStore | None = None) -> DataFrame:
    return written(songs_rows(catalog), schemas.SONGS, store)


def dim_artists(catalog: DataFrame, store: TableStore | None = None) -> DataFrame:
    return written(artists_rows(catalog), schemas.ARTISTS, store)


def dim_time(songplays: DataFrame, store: TableStore | None = None) -> DataFrame:
    return written(time_rows(songplays), schemas.TIME, store)


def star_rows(events: DataFrame, catalog: DataFrame, fact: DataFrame | None = None) -> dict[str, DataFrame]:
    """All five star tables as unchecked lazy plans, keyed by table name; ``fact`` are fact rows that exist already."""
    fact = fact_rows(events, catalog) if fact is None else fact
    return {
        "songplays": fact,
        "users": users_rows(events),
        "songs": songs_rows(catalog),
        "artists": artists_rows(catalog),
        "time": time_rows(fact),
    }
