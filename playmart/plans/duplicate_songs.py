"""One song id per recording: merge catalog songs that were delivered under several ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playmart import schemas
from playmart.config import materialized
from playmart.functions.text import fold_text
from playmart.operators.graph import connected_components
from playmart.plans.matching import DURATION_TOLERANCE
from playmart.plans.star import written
from playmart.sources.table_store import TableStore


def same_recordings(catalog: DataFrame, tolerance: float = DURATION_TOLERANCE) -> DataFrame:
    """``(song_id, kept_song_id)`` for every song id that is the same recording as a lower one.

    Two ids are the same recording if a row of each has the same folded title
    and artist, and durations at most ``tolerance`` seconds apart, or if other
    ids connect them in this way. Only neighbouring durations are linked, which
    connects the same ids as all pairs would.
    """
    complete = catalog.dropna(subset=["song_id", "title", "artist_name", "duration"])
    folded = materialized(complete.select("song_id", fold_text("title").alias("title"), fold_text("artist_name").alias("artist"), "duration"), "folded_songs")
    recording = ["title", "artist", "duration"]
    lowest = folded.groupBy(*recording).agg(F.min("song_id").alias("lowest"))
    shorter = Window.partitionBy("title", "artist").orderBy("duration")
    near = F.col("duration") - F.lag("duration").over(shorter) <= F.lit(tolerance)
    neighbours = lowest.select(F.col("lowest").alias("src"), F.when(near, F.lag("lowest").over(shorter)).alias("dst")).where("dst IS NOT NULL")
    links = folded.join(lowest, recording).select(F.col("song_id").alias("src"), F.col("lowest").alias("dst")).unionByName(neighbours)
    links = materialized(links.where("src != dst"), "same_recordings")
    ids = links.select(F.explode(F.array("src", "dst")).alias("id")).distinct()
    return connected_components(ids, links).where("id != component").select(F.col("id").alias("song_id"), F.col("component").alias("kept_song_id"))


def merge_duplicate_songs(store: TableStore, catalog: DataFrame) -> DataFrame:
    """Keep the lowest song id of each recording in a written star, and point all plays at it.

    ``catalog`` holds the rows the star was built from. Plays move before the
    songs go, so a merge that stops half way can simply be run again; after a
    whole one nothing is left to merge. Returns ``(song_id, kept_song_id,
    plays)`` for each id removed; ``plays`` counts those of the kept song.
    """
    songs, fact = store.read("songs"), store.read("songplays")
    merged = materialized(same_recordings(catalog).join(songs, "song_id", "left_semi"), "merged_songs")
    kept = songs.select(F.col("song_id").alias("kept_song_id"), F.col("artist_id").alias("_kept_artist"))
    moved = fact.join(merged.join(kept, "kept_song_id"), "song_id", "left")
    is_moved = F.col("kept_song_id").isNotNull()
    moved = moved.withColumns({"artist_id": F.when(is_moved, F.col("_kept_artist")).otherwise(F.col("artist_id")), "song_id": F.coalesce("kept_song_id", "song_id")})
    if not merged.isEmpty():
        written(moved, schemas.SONGPLAYS, store)
        written(songs.join(merged, "song_id", "left_anti"), schemas.SONGS, store)
    plays = store.read("songplays").groupBy(F.col("song_id").alias("kept_song_id")).agg(F.count("*").alias("plays"))
    return merged.join(plays, "kept_song_id", "left").select("song_id", "kept_song_id", F.coalesce("plays", F.lit(0)).alias("plays"))
