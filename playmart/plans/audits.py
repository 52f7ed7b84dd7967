"""Audits of the inputs and of the star: repeats, lateness, conflicts, coverage.

These answer "can the load be trusted?" rather than "what do users listen
to?". Row-equality groupings treat nulls as equal, as ``GROUP BY`` does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playmart import schemas
from playmart.functions.text import trim_lower
from playmart.functions.time import utc_date
from playmart.operators.quality import duplicate_keys, null_counts, orphan_count
from playmart.plans.star import PLAY_PAGE, _catalog_keys, matched_plays, plays
from playmart.sources.loaders import BLANK


# The columns that identify one logged event: all but the load number and file.
EVENT_IDENTITY = tuple(c for c in schemas.STAGING_EVENTS.columns if c != "songplay_id")

CATALOG_FIELDS = (
    "title", "artist_id", "artist_name", "artist_location", "artist_latitude",
    "artist_longitude", "duration", "year", "num_songs",
)


def duplicate_events_report(events: DataFrame) -> DataFrame:
    groups = events.groupBy(*EVENT_IDENTITY).agg(
        F.min("songplay_id").alias("first_id"),
        F.count(F.lit(1)).alias("copies"),
        F.countDistinct("log_file").alias("files"),
    )
    return groups.where(F.col("copies") >= 2).select("first_id", "copies", "files", "page", "user_id", "ts")


def dedupe_event_log(events: DataFrame) -> DataFrame:
    """One row per distinct event: its row with the smallest songplay_id."""
    kept = events.groupBy(*EVENT_IDENTITY).agg(
        F.min_by(F.struct("songplay_id", "log_file"), F.col("songplay_id")).alias("_first")
    )
    return kept.select(
        *[F.col("_first.songplay_id").alias("songplay_id")],
        *[c for c in EVENT_IDENTITY],
        F.col("_first.log_file").alias("log_file"),
    ).select(*events.columns)


def first_deliveries(events: DataFrame) -> DataFrame:
    """The ``songplay_id`` of each row that ``dedupe_event_log`` keeps; events are told apart by a fingerprint, so whole rows stay in place."""
    whole = F.unhex(F.sha2(F.to_json(F.struct(*EVENT_IDENTITY)), 256))
    return events.groupBy(whole.alias("_print")).agg(F.min("songplay_id").alias("songplay_id")).select("songplay_id")


def late_rows_report(events: DataFrame) -> DataFrame:
    rows = events.where(F.col("ts").isNotNull()).select(
        utc_date("ts").alias("event_day"),
        F.to_date(F.regexp_extract("log_file", r"(\d{4}-\d{2}-\d{2})", 1)).alias("file_day"),
    )
    delay = F.datediff("file_day", "event_day")
    return rows.groupBy("event_day").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("file_day") > F.col("event_day")).alias("late_rows"),
        F.coalesce(F.max(F.when(F.col("file_day") > F.col("event_day"), delay)), F.lit(0)).cast("int").alias("max_delay_days"),
    )


def catalog_conflicts(catalog: DataFrame) -> DataFrame:
    rows = catalog.groupBy("song_id").agg(F.count(F.lit(1)).alias("rows"))
    versions = catalog.distinct().groupBy("song_id").agg(
        F.count(F.lit(1)).alias("versions"),
        *[F.countDistinct(F.struct(c)).alias(f"_n_{c}") for c in CATALOG_FIELDS],
    )
    conflicting = F.array_compact(
        F.array(*[F.when(F.col(f"_n_{c}") > 1, F.lit(c)) for c in CATALOG_FIELDS])
    )
    joined = versions.where(F.col("versions") >= 2).join(rows, "song_id")
    return joined.select("song_id", "rows", "versions", conflicting.alias("conflicting_fields"))


def artist_conflicts(catalog: DataFrame) -> DataFrame:
    rows = catalog.where(F.col("artist_id").isNotNull())
    agg = rows.groupBy("artist_id").agg(
        F.countDistinct(F.struct("artist_name")).alias("names"),
        F.countDistinct(F.struct("artist_location")).alias("locations"),
        F.countDistinct(F.struct("artist_latitude")).alias("latitudes"),
        F.countDistinct(F.struct("artist_longitude")).alias("longitudes"),
        F.countDistinct("song_id").alias("songs"),
    )
    differs = (F.col("names") > 1) | (F.col("locations") > 1) | (F.col("latitudes") > 1) | (F.col("longitudes") > 1)
    return agg.where(differs)


def _matched_flag(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Plays with ``_matched``: whether an exact catalog match exists."""
    keys = _catalog_keys(catalog, whole_seconds=False).select("_song", "_artist", "_length").withColumn(
        "_matched", F.lit(True)
    )
    p = plays(events).select(
        "*", F.col("song").alias("_song"), F.col("artist").alias("_artist"), F.col("length").alias("_length")
    )
    return p.join(keys, ["_song", "_artist", "_length"], "left").withColumn(
        "_matched", F.coalesce(F.col("_matched"), F.lit(False))
    )


def catalog_match_rate_daily(events: DataFrame, catalog: DataFrame) -> DataFrame:
    flagged = _matched_flag(events.where(F.col("ts").isNotNull()), catalog)
    agg = flagged.groupBy(utc_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("plays"), F.count_if("_matched").alias("matched")
    )
    return agg.withColumn("match_rate", F.col("matched") / F.col("plays"))


def unmatched_plays(events: DataFrame, catalog: DataFrame) -> DataFrame:
    flagged = _matched_flag(events, catalog).where(~F.col("_matched"))
    return flagged.groupBy("song", "artist", "length").agg(
        F.count(F.lit(1)).alias("plays"), F.countDistinct("user_id").alias("listeners")
    )


def unplayed_catalog_songs(events: DataFrame, songs: DataFrame, artists: DataFrame, fact: DataFrame) -> DataFrame:
    played = fact.select("song_id").distinct()
    unplayed = songs.join(played, "song_id", "left_anti")
    named = unplayed.join(artists.select("artist_id", F.col("name").alias("_artist_name")), "artist_id", "left")
    near = (
        plays(events)
        .groupBy(trim_lower("song").alias("_t"), trim_lower("artist").alias("_a"))
        .agg(F.count(F.lit(1)).alias("near_plays"))
    )
    keyed = named.select("*", trim_lower("title").alias("_t"), trim_lower("_artist_name").alias("_a"))
    joined = keyed.join(near, ["_t", "_a"], "left")
    return joined.select(
        "song_id", "title", "artist_id", "year", "duration",
        F.coalesce(F.col("near_plays"), F.lit(0)).cast("long").alias("near_plays"),
    )


def check_not_null(star: dict[str, DataFrame]) -> DataFrame:
    """Null counts of all 22 required star columns, 0 included."""
    parts = [null_counts(star[spec.name], spec.name, spec.required) for spec in schemas.STAR_TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_primary_keys(events: DataFrame, catalog: DataFrame, star: dict[str, DataFrame]) -> DataFrame:
    """Null or repeated key values of the staged inputs and the star tables."""
    parts = [duplicate_keys(events, "event_log", "songplay_id"), duplicate_keys(catalog, "song_catalog", "song_id")]
    parts += [duplicate_keys(star[spec.name], spec.name, spec.key) for spec in schemas.STAR_TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


REFERENCES = (
    ("songplays", "user_id", "users", "user_id"),
    ("songplays", "song_id", "songs", "song_id"),
    ("songplays", "artist_id", "artists", "artist_id"),
    ("songplays", "start_time", "time", "start_time"),
    ("songs", "artist_id", "artists", "artist_id"),
)


def star_orphan_keys(star: dict[str, DataFrame]) -> DataFrame:
    parts = []
    for src, col, dst, key in REFERENCES:
        counts = orphan_count(star[src], col, star[dst], key)
        parts.append(
            counts.select(
                F.lit(src).alias("from_table"), F.lit(col).alias("from_column"), F.lit(dst).alias("to_table"),
                "checked_rows", "orphan_rows",
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def load_audit(parsed: DataFrame, catalog: DataFrame) -> DataFrame:
    """Where every raw log line went, file by file.

    ``parsed`` holds all lines, blank ones included, as ``classify_log_lines``
    gives them, with ``log_file`` and ``landed_at``. ``redelivered`` counts the
    loaded lines whose whole row an earlier file has too: rows are reduced to a
    fingerprint and counted per file first, so a row repeated often is still
    one row per file.
    """
    loaded, reason = F.col("_reason").isNull(), F.col("_reason")
    counts = parsed.groupBy("log_file").agg(
        F.count("*").alias("lines"), F.count_if(reason == BLANK).alias("blank"), F.count_if(reason != BLANK).alias("rejected"),
        F.count_if(loaded).alias("loaded"), F.count_if(loaded & (F.col("page") == PLAY_PAGE)).alias("plays"),
    )
    rows = parsed.where(loaded)
    prints = rows.groupBy(F.sha2(F.to_json(F.struct(*EVENT_IDENTITY)), 256).alias("_print"), "log_file", "landed_at").agg(F.count("*").alias("_n"))
    first = F.min("landed_at").over(Window.partitionBy("_print"))
    again = prints.withColumn("_first", first).where(F.col("landed_at") > F.col("_first")).groupBy("log_file").agg(F.sum("_n").alias("redelivered"))
    unnumbered = rows.withColumn("songplay_id", F.lit(None).cast("bigint"))
    matched = matched_plays(unnumbered, catalog, extra=("log_file",)).groupBy("log_file").agg(F.count("*").alias("matched_plays"))
    joined = counts.join(again, "log_file", "left").join(matched, "log_file", "left").fillna(0, ["redelivered", "matched_plays"])
    return joined.select("log_file", "lines", "blank", "rejected", "loaded", "redelivered", "plays", "matched_plays")
