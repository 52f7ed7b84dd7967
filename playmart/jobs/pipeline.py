"""Load jobs: raw JSON to staging and star tables, written to a fresh table store.

Each job writes under a new folder below the session's shared folder
(``spark.checkpoint.dir``) and returns what it wrote, read back, or its
summary rows.
"""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart import schemas
from playmart.config import fresh_run_dir, materialized
from playmart.jobs import inputs
from playmart.plans import audits, duplicate_songs, etl, playlists, publishing, sequences, user_versions
from playmart.sources import loaders, log_keys
from playmart.sources.table_store import TableStore


def new_store(spark: SparkSession, label: str) -> TableStore:
    return TableStore(spark, fresh_run_dir(spark, label))


def load_staging_events(spark: SparkSession, source_dir: str) -> DataFrame:
    fields = loaders.read_path_list(inputs.log_jsonpaths(spark, source_dir))
    staged, quarantine = loaders.load_staging_events(inputs.log_lines(spark, source_dir), fields)
    store = new_store(spark, "load_staging_events")
    spec = schemas.STAGING_EVENTS
    store.write(spec.name, staged, spec.layout_key, spec.buckets)
    store.write(etl.LOG_QUARANTINE, quarantine, "log_file")
    return store.read(spec.name).select(*spec.columns)


def load_staging_songs(spark: SparkSession, source_dir: str) -> DataFrame:
    staged, quarantine = loaders.load_staging_songs(inputs.song_docs(spark, source_dir))
    store = new_store(spark, "load_staging_songs")
    spec = schemas.STAGING_SONGS
    store.write(spec.name, staged, spec.layout_key, spec.buckets)
    store.write(etl.SONG_QUARANTINE, quarantine, "song_file")
    return store.read(spec.name).select(*spec.columns)


def validate_log_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    fields = loaders.read_path_list(inputs.log_jsonpaths(spark, source_dir))
    return loaders.log_quarantine(loaders.parse_log_lines(inputs.log_lines(spark, source_dir), fields))


def validate_song_docs(spark: SparkSession, source_dir: str) -> DataFrame:
    return loaders.song_quarantine(loaders.parse_song_docs(inputs.song_docs(spark, source_dir)))


def load_staging(spark: SparkSession, source_dir: str) -> DataFrame:
    store = new_store(spark, "load_staging")
    return etl.load_staging(
        store, inputs.log_lines(spark, source_dir), inputs.log_jsonpaths(spark, source_dir),
        inputs.song_docs(spark, source_dir),
    )


def build_star(spark: SparkSession, source_dir: str) -> DataFrame:
    store = new_store(spark, "build_star")
    return etl.build_star(store, inputs.staging_events(spark, source_dir), inputs.song_catalog(spark, source_dir))


def run_etl(spark: SparkSession, source_dir: str) -> DataFrame:
    store = new_store(spark, "run_etl")
    return etl.run_etl(
        store, inputs.log_lines(spark, source_dir), inputs.log_jsonpaths(spark, source_dir),
        inputs.song_docs(spark, source_dir),
    )


def dedupe_event_log(spark: SparkSession, source_dir: str) -> DataFrame:
    """The log without repeated deliveries, written as a table keyed by songplay_id."""
    deduped = audits.dedupe_event_log(inputs.event_log(spark, source_dir))
    store = new_store(spark, "dedupe_event_log")
    store.write("event_log_deduped", deduped, "songplay_id")
    return store.read("event_log_deduped").select(*deduped.columns)


def user_level_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Level validity periods, written as a table laid out by user."""
    history = sequences.user_level_history(inputs.staging_events(spark, source_dir))
    store = new_store(spark, "user_level_history")
    store.write("user_level_history", history, "user_id")
    return store.read("user_level_history").select(*history.columns)


def load_raw_log_tree(spark: SparkSession, root: str, path_file: str) -> DataFrame:
    """Load all log files below a folder; each row keeps its file, line number and landing time.

    ``path_file`` is the path list. Writes ``staging_events`` and the
    quarantine, and returns the written rows.
    """
    staged, quarantine = loaders.load_log_tree(spark, root, loaders.read_path_file(spark, path_file))
    store = new_store(spark, "load_raw_log_tree")
    store.write(schemas.STAGING_EVENTS.name, staged, schemas.STAGING_EVENTS.layout_key)
    store.write(etl.LOG_QUARANTINE, quarantine, "log_file")
    return store.read(schemas.STAGING_EVENTS.name).select(*staged.columns)


def load_raw_song_tree(spark: SparkSession, root: str) -> DataFrame:
    """Load all song files below a folder; each row keeps its file. Writes ``staging_songs`` and the quarantine."""
    staged, quarantine = loaders.load_song_tree(spark, root)
    store = new_store(spark, "load_raw_song_tree")
    store.write(schemas.STAGING_SONGS.name, staged, schemas.STAGING_SONGS.layout_key)
    store.write(etl.SONG_QUARANTINE, quarantine, "song_file")
    return store.read(schemas.STAGING_SONGS.name).select(*staged.columns)


def load_audit_per_file(spark: SparkSession, source_dir: str) -> DataFrame:
    """What became of every raw log line, file by file."""
    fields = loaders.read_path_list(inputs.log_jsonpaths(spark, source_dir))
    parsed = loaders.classify_log_lines(inputs.log_lines(spark, source_dir), fields, ("log_file", "landed_at"))
    songs, _ = loaders.load_staging_songs(inputs.song_docs(spark, source_dir))
    return audits.load_audit(materialized(parsed, "parsed_log"), songs)


def erase_cancelled_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the star, then erase every user who cancelled."""
    store = new_store(spark, "erase_users")
    events, catalog = inputs.staging_events(spark, source_dir), inputs.song_catalog(spark, source_dir)
    store.write(schemas.STAGING_EVENTS.name, events, schemas.STAGING_EVENTS.layout_key)
    etl.build_star(store, store.read(schemas.STAGING_EVENTS.name), catalog)
    return etl.erase_users(store, events.where(F.col("page") == "Cancellation Confirmation"))


def song_recommendations_per_session(spark: SparkSession, source_dir: str) -> DataFrame:
    """Suggested next songs of every open session, written as a table beside their share of hits."""
    plays = materialized(inputs.distinct_plays(spark, source_dir), "plays")
    store = new_store(spark, "next_songs")
    store.write("next_songs", playlists.next_songs(plays), "session_id")
    suggestions = store.read("next_songs").select("session_id", "rank", "song_id", "transitions", "hit")
    store.write("next_songs_hit_share", playlists.hit_share(suggestions, plays), "open_sessions", 1)
    return suggestions


def frequent_song_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sequences of songs that at least one in a hundred sessions plays in order."""
    return playlists.frequent_song_sequences(materialized(inputs.distinct_plays(spark, source_dir), "plays"))


def star_with_user_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the star with all versions of each user, and return each play's version."""
    events, catalog = inputs.staging_events(spark, source_dir), inputs.song_catalog(spark, source_dir)
    return user_versions.build_star_with_versions(new_store(spark, "star_with_user_history"), events, catalog)


def discover_log_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """The keys and value types of the raw log, beside the path list that reads them."""
    return log_keys.discover_log_keys(inputs.log_lines(spark, source_dir), inputs.log_jsonpaths(spark, source_dir))


def merge_duplicate_songs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the star, then keep one song id of each recording."""
    store = new_store(spark, "merge_duplicate_songs")
    catalog = inputs.song_catalog(spark, source_dir)
    etl.build_star(store, inputs.staging_events(spark, source_dir), catalog)
    return duplicate_songs.merge_duplicate_songs(store, catalog)


def publish_anonymous_plays(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the plays without personal data as a table; pseudonyms hold for this publication only."""
    plays = publishing.anonymous_plays(inputs.staging_events(spark, source_dir), inputs.song_catalog(spark, source_dir), secrets.token_bytes(32))
    store = new_store(spark, "publish_anonymous_plays")
    store.write("published_plays", plays, "listener")
    return store.read("published_plays").select(*plays.columns)
