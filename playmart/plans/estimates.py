"""Approximate answers with stated error bounds, from mergeable sketches.

* Distinct counts use HyperLogLog sketches (``hll_sketch_agg``, lgK = 14):
  exact-ish for small groups (the sketch keeps a coupon list until it fills),
  about 0.8% relative standard error beyond, and mergeable, so per-day or
  per-song sketches could be stored and combined later.
* Quantiles use ``percentile_approx`` with a rank error of 1/10,000.
* Heavy hitters are counted exactly with a partially aggregated group-by;
  the share reported is exact, which meets any error bound.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions.time import utc_date
from playmart.plans.star import plays

HLL_LG_K = 14
QUANTILE_ACCURACY = 10_000
PLAY_LENGTH_PERCENTILES = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99)


def _approx_distinct(col: str):
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.col(col), HLL_LG_K)).cast("double")


def approx_distinct_listeners_per_song(fact: DataFrame) -> DataFrame:
    return fact.groupBy("song_id").agg(_approx_distinct("user_id").alias("approx_listeners"))


def approx_daily_active_users(events: DataFrame) -> DataFrame:
    rows = events.where(F.col("user_id").isNotNull() & F.col("ts").isNotNull())
    return rows.groupBy(utc_date("ts").alias("day")).agg(_approx_distinct("user_id").alias("approx_active_users"))


def approx_play_length_quantiles(events: DataFrame, percentiles=PLAY_LENGTH_PERCENTILES) -> DataFrame:
    lengths = plays(events).where(F.col("length").isNotNull())
    ps = F.array(*[F.lit(float(p)) for p in percentiles])
    agg = lengths.agg(F.percentile_approx("length", ps, QUANTILE_ACCURACY).alias("_q"))
    pairs = agg.select(F.explode(F.arrays_zip(ps.alias("p"), F.col("_q").alias("v"))).alias("_pv"))
    return pairs.select(
        F.col("_pv.p").alias("p"), F.col("_pv.v").cast("decimal(18,5)").alias("length_seconds")
    )


def approx_heavy_hitter_songs(events: DataFrame, min_share: float = 0.01) -> DataFrame:
    """(song, artist) pairs making up at least ``min_share`` of all plays, with their share."""
    p = plays(events)
    counts = p.groupBy("song", "artist").agg(F.count(F.lit(1)).alias("_n"))
    total = p.agg(F.count(F.lit(1))).first()[0]
    if not total:
        return counts.where(F.lit(False)).select("song", "artist", F.lit(0.0).alias("share"))
    share = F.col("_n") / F.lit(float(total))
    return counts.where(share >= min_share).select("song", "artist", share.alias("share"))
