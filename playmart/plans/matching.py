"""Fuzzy play-to-catalog matching, to recover plays the exact join loses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions.columns import ascending_key, order_key
from playmart.functions.text import fold_text
from playmart.plans.star import plays

DURATION_TOLERANCE = 0.5


def fuzzy_catalog_match(events: DataFrame, catalog: DataFrame, fact: DataFrame, tolerance: float = DURATION_TOLERANCE) -> DataFrame:
    """One row per play with a fuzzy match: folded song and artist equal, lengths within ``tolerance``.

    The catalog is first reduced to one row per (folded title, folded artist,
    duration) keeping the lowest (song_id, artist_id), so the equi-join on
    the folded names is many plays to few catalog rows even for a hot song.
    The best candidate per play is picked with a hash aggregate (smallest
    difference, then song_id, then artist_id).
    """
    p = plays(events).where(F.col("song").isNotNull() & F.col("artist").isNotNull() & F.col("length").isNotNull())
    p = p.select("songplay_id", "length", fold_text("song").alias("_s"), fold_text("artist").alias("_a"))
    c = catalog.where(F.col("title").isNotNull() & F.col("artist_name").isNotNull() & F.col("duration").isNotNull())
    c = c.select("song_id", "artist_id", "duration", fold_text("title").alias("_s"), fold_text("artist_name").alias("_a"))
    c = c.groupBy("_s", "_a", "duration").agg(
        F.min_by(F.struct("song_id", "artist_id"), order_key(ascending_key("song_id"), ascending_key("artist_id"))).alias("_b")
    ).select("_s", "_a", "duration", "_b.song_id", "_b.artist_id")
    diff = F.abs(F.col("length") - F.col("duration"))
    cand = p.join(c, ["_s", "_a"]).where(diff <= F.lit(tolerance)).withColumn("duration_diff", diff)
    best = cand.groupBy("songplay_id").agg(
        F.min_by(
            F.struct("song_id", "artist_id", "duration_diff"),
            order_key([F.col("duration_diff")], ascending_key("song_id"), ascending_key("artist_id")),
        ).alias("_m")
    )
    chosen = best.select("songplay_id", "_m.song_id", "_m.artist_id", F.col("_m.duration_diff").cast("decimal(19,5)").alias("duration_diff"))
    exact = fact.select("songplay_id", F.col("song_id").alias("_exact_song"))
    joined = chosen.join(exact, "songplay_id", "left")
    return joined.select(
        "songplay_id", "song_id", "artist_id", "duration_diff",
        F.coalesce(F.col("_exact_song") == F.col("song_id"), F.lit(False)).alias("exact"),
    )
