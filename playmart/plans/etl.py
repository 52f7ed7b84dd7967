"""The warehouse load: raw JSON to staging tables to the star, checked and resumable.

* ``load_staging`` parses the raw log lines and song files, numbers events,
  and writes ``staging_events``, ``staging_songs`` and the quarantine of
  rejected input, replacing earlier contents.
* ``build_star`` builds the five star tables from staged data. Each table is
  written as an unpublished version, checked for null or repeated keys and
  null required columns, and only then published; ``time`` is derived from
  the published ``songplays``.
* ``run_etl`` does both in one call. Given the ``run_id`` of a stopped run
  and ``resume=True`` it skips the tables that run already published, so the
  final tables equal those of one uninterrupted run (event numbering is
  repeatable, and later tables read the published earlier ones).
* ``merge_new_log_files`` adds newly landed log files to an existing star:
  it appends new plays and instants, upserts users, and never loads a line
  twice.
* ``merge_new_songs`` adds newly delivered catalog songs, and matches earlier
  plays with them.
* ``erase_users`` removes users and all that is known of them.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playmart import schemas
from playmart.config import materialized
from playmart.functions.columns import ascending_key, order_key
from playmart.operators.keys import assign_identity
from playmart.operators.quality import enforce
from playmart.plans import star
from playmart.sources.loaders import (
    identity_order,
    load_staging_songs,
    log_quarantine,
    parse_log_lines,
    read_path_list,
)
from playmart.sources.table_store import TableStore

SUMMARY_SCHEMA = T.StructType(
    [T.StructField("table_name", T.StringType()), T.StructField("row_count", T.LongType())]
)
STAGING_SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("loaded_rows", T.LongType()),
        T.StructField("rejected", T.LongType()),
    ]
)
LOADED_LINES = "loaded_lines"
LOG_QUARANTINE = "quarantine_log_lines"
SONG_QUARANTINE = "quarantine_song_docs"


def _checker(spec: schemas.TableSpec) -> Callable[[DataFrame], int]:
    return lambda written: enforce(written, spec.name, spec.key, spec.required)


def _write_spec(store: TableStore, spec: schemas.TableSpec, df: DataFrame, run_id: str, check: bool = True, mode: str = "replace") -> int:
    return store.write(
        spec.name, df.select(*spec.columns), spec.layout_key, spec.buckets, run_id,
        check=_checker(spec) if check else None, mode=mode,
    )


def load_staging(
    store: TableStore,
    log_lines: DataFrame,
    jsonpaths: DataFrame,
    song_docs: DataFrame,
    run_id: str | None = None,
    skip: frozenset[str] = frozenset(),
) -> DataFrame:
    """Fill both staging tables and the quarantine; returns (table_name, loaded_rows, rejected)."""
    spark = store.spark
    run_id = run_id or uuid.uuid4().hex
    fields = read_path_list(jsonpaths)  # fails before any log line is read
    summary = []
    if "staging_events" not in skip:
        parsed = materialized(parse_log_lines(log_lines, fields), "parsed_log")
        loaded = parsed.where(F.col("_reason").isNull()).drop("_reason", "_field")
        numbered = assign_identity(loaded, identity_order(), "songplay_id")
        store.write(LOADED_LINES, numbered.select("log_file", "line_no", "songplay_id"), "songplay_id",
                    None, run_id)
        store.write(LOG_QUARANTINE, log_quarantine(parsed), "log_file", None, run_id)
        _write_spec(store, schemas.STAGING_EVENTS, numbered, run_id)  # last: a resumed run takes it as the sign that all three are there
    if "staging_songs" not in skip:
        songs, song_q = load_staging_songs(song_docs)
        store.write(SONG_QUARANTINE, song_q, "song_file", None, run_id)
        _write_spec(store, schemas.STAGING_SONGS, songs, run_id, check=False)
    latest = store.latest()
    for table, quarantine in (("staging_events", LOG_QUARANTINE), ("staging_songs", SONG_QUARANTINE)):
        summary.append((table, latest[table]["row_count"], latest[quarantine]["row_count"]))
    return spark.createDataFrame(summary, STAGING_SUMMARY_SCHEMA)


def build_star(
    store: TableStore,
    events: DataFrame,
    catalog: DataFrame,
    run_id: str | None = None,
    skip: frozenset[str] = frozenset(),
) -> DataFrame:
    """Write the five star tables from staged rows; returns (table_name, row_count)."""
    run_id = run_id or uuid.uuid4().hex
    builders = {
        "songplays": lambda: star.fact_rows(events, catalog),
        "users": lambda: star.users_rows(events),
        "songs": lambda: star.songs_rows(catalog),
        "artists": lambda: star.artists_rows(catalog),
        "time": lambda: star.time_rows(store.read("songplays")),
    }
    for spec in schemas.STAR_TABLES:
        if spec.name not in skip:
            _write_spec(store, spec, builders[spec.name](), run_id)
    return _summary(store, [s.name for s in schemas.STAR_TABLES])


def _summary(store: TableStore, tables: list[str]) -> DataFrame:
    latest = store.latest()
    rows = []
    for t in tables:
        if t not in latest:
            continue
        count = latest[t]["row_count"]
        for extra in store.appends_since(t, latest[t]["committed_at"]):
            count += extra["row_count"]
        rows.append((t, count))
    return store.spark.createDataFrame(rows, SUMMARY_SCHEMA)


def run_etl(
    store: TableStore,
    log_lines: DataFrame,
    jsonpaths: DataFrame,
    song_docs: DataFrame,
    run_id: str | None = None,
    resume: bool = False,
) -> DataFrame:
    """Raw JSON to the star in one call; returns (table_name, row_count) for all seven tables.

    With ``resume=True`` and the ``run_id`` of a stopped run, tables that run
    already published are kept and the rest are built.
    """
    run_id = run_id or uuid.uuid4().hex
    done = frozenset(store.committed_in_run(run_id)) if resume else frozenset()
    load_staging(store, log_lines, jsonpaths, song_docs, run_id, skip=done)
    events = store.read("staging_events")
    catalog = store.read("staging_songs")
    build_star(store, events, catalog, run_id, skip=done)
    return _summary(store, [s.name for s in schemas.ALL_TABLES])


def merge_new_songs(store: TableStore, songs: DataFrame) -> DataFrame:
    """Merge newly delivered catalog rows into a star, so that earlier plays find them too.

    The store must hold the staging tables the star was built from. Only plays
    of the new rows' songs are joined: those without a match are added to the
    fact, and those that now match a lower (song_id, artist_id) move to it.
    Rows that the catalog holds already change nothing. Returns
    ``(songplay_id, previous_song_id, song_id, artist_id)`` for each play that
    was added or moved to another song.
    """
    run_id = uuid.uuid4().hex
    added = materialized(songs.select(*schemas.STAGING_SONGS.columns).exceptAll(store.read("staging_songs")), "new_songs")
    held = store.read("songplays").select("songplay_id", F.col("song_id").alias("previous_song_id"), F.col("artist_id").alias("_artist"))
    matched = star.fact_rows(store.read("staging_events"), added).join(held, "songplay_id", "left")
    new, old = (order_key(ascending_key(s), ascending_key(a)) for s, a in (("song_id", "artist_id"), ("previous_song_id", "_artist")))
    changed = materialized(matched.where(F.col("previous_song_id").isNull() | (new < old)).drop("_artist"), "changed_plays")

    _write_spec(store, schemas.STAGING_SONGS, added, run_id, check=False, mode="append")
    moved = changed.where(F.col("previous_song_id").isNotNull())
    if moved.isEmpty():
        _write_spec(store, schemas.SONGPLAYS, changed, run_id, mode="append")
    else:
        kept = store.read("songplays").join(moved.select("songplay_id"), "songplay_id", "left_anti")
        _write_spec(store, schemas.SONGPLAYS, kept.unionByName(changed.drop("previous_song_id")), run_id)
    instants = star.time_rows(changed).join(store.read("time").select("start_time"), "start_time", "left_anti")
    _write_spec(store, schemas.TIME, instants, run_id, mode="append")
    catalog = store.read("staging_songs")
    for spec, build in ((schemas.SONGS, star.songs_rows), (schemas.ARTISTS, star.artists_rows)):
        touched = added.select(spec.key).distinct()
        refreshed = build(catalog.join(touched, spec.key, "left_semi"))
        _write_spec(store, spec, store.read(spec.name).join(touched, spec.key, "left_anti").unionByName(refreshed), run_id)
    return changed.where(~F.col("song_id").eqNullSafe(F.col("previous_song_id"))).select("songplay_id", "previous_song_id", "song_id", "artist_id")


def merge_new_log_files(store: TableStore, new_lines: DataFrame, jsonpaths: DataFrame, song_docs: DataFrame | None = None) -> DataFrame:
    """Merge newly landed log lines (and optionally song files) into an existing star.

    All tables are published in one commit, so a merge that stops half way
    leaves the star as it was and can simply be run again. Lines whose
    (log_file, line_no) were loaded or rejected before are skipped. New events
    are numbered after the largest existing songplay_id, in the same order a
    full load uses. Returns (table_name, row_count) of every merged table.
    """
    with store.published_together():
        return _merge(store, new_lines, jsonpaths, song_docs)


def _merge(store: TableStore, new_lines: DataFrame, jsonpaths: DataFrame, song_docs: DataFrame | None) -> DataFrame:
    run_id = uuid.uuid4().hex
    fields = read_path_list(jsonpaths)
    if song_docs is not None:
        songs, rejected = load_staging_songs(song_docs)
        merge_new_songs(store, songs)
        rejected_before = store.read(SONG_QUARANTINE).select("song_file")
        store.write(SONG_QUARANTINE, rejected.join(rejected_before, "song_file", "left_anti"), "song_file", None, run_id, mode="append")
    loaded_before = store.read(LOADED_LINES).select("log_file", "line_no").unionByName(store.read(LOG_QUARANTINE).select("log_file", "line_no"))
    fresh = new_lines.join(loaded_before, ["log_file", "line_no"], "left_anti")
    parsed = materialized(parse_log_lines(fresh, fields), "parsed_log")
    new_rows = parsed.where(F.col("_reason").isNull()).drop("_reason", "_field")
    start = store.read("staging_events").agg(F.max("songplay_id")).first()[0]
    seed = 0 if start is None else int(start) + 1
    numbered = assign_identity(new_rows, identity_order(), "songplay_id", seed=seed)

    store.write(LOADED_LINES, numbered.select("log_file", "line_no", "songplay_id"), "songplay_id",
                None, run_id, mode="append")
    store.write(LOG_QUARANTINE, log_quarantine(parsed), "log_file", None, run_id, mode="append")
    _write_spec(store, schemas.STAGING_EVENTS, numbered, run_id, check=False, mode="append")
    new_events = numbered.select(*schemas.STAGING_EVENTS.columns)

    catalog = store.read("staging_songs")

    # New plays, then the instants they add.
    new_plays = star.fact_rows(new_events, catalog)
    _write_spec(store, schemas.SONGPLAYS, new_plays, run_id, mode="append")
    new_times = star.time_rows(new_plays).join(store.read("time").select("start_time"), "start_time", "left_anti")
    _write_spec(store, schemas.TIME, new_times, run_id, mode="append")

    # Users: the latest event overall of every user seen in the new lines.
    all_events = store.read("staging_events")
    touched = new_events.where(F.col("user_id").isNotNull()).select("user_id").distinct()
    refreshed = star.users_rows(all_events.join(touched, "user_id", "left_semi"))
    kept = store.read("users").join(touched, "user_id", "left_anti")
    _write_spec(store, schemas.USERS, kept.unionByName(refreshed), run_id)

    return _summary(store, [s.name for s in schemas.STAR_TABLES])


def erase_users(store: TableStore, users: DataFrame) -> DataFrame:
    """Remove all rows of the given users from the staged log and the star.

    ``users`` holds their ``user_id``. Instants at which nobody else played go
    too; rows without a user, songs and artists stay. All tables are published
    in one commit. Earlier versions of the tables stay in their folders, as
    ``store.commits()`` lists them; delete those to finish the erasure. Returns
    ``(table_name, rows_before, rows_after)``.
    """
    run_id = uuid.uuid4().hex
    names = ["staging_events", *(s.name for s in schemas.STAR_TABLES)]
    before = _summary(store, names).withColumnRenamed("row_count", "rows_before")
    gone = materialized(users.select("user_id").where(F.col("user_id").isNotNull()).distinct(), "erased_users")
    plays = store.read("songplays")
    left = plays.join(gone, "user_id", "left_anti")
    unused = plays.join(gone, "user_id", "left_semi").select("start_time").distinct().join(left, "start_time", "left_anti")
    with store.published_together():
        _write_spec(store, schemas.TIME, store.read("time").join(unused, "start_time", "left_anti"), run_id)
        for spec in (schemas.SONGPLAYS, schemas.USERS, schemas.STAGING_EVENTS):
            _write_spec(store, spec, store.read(spec.name).join(gone, "user_id", "left_anti"), run_id)
    return before.join(_summary(store, names).withColumnRenamed("row_count", "rows_after"), "table_name")


__all__ = ["build_star", "erase_users", "load_staging", "merge_new_log_files", "merge_new_songs", "run_etl"]
