"""Graphs over listening: artist co-listening, its components, and song PageRank."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.config import materialized
from playmart.operators.graph import connected_components, pagerank, shared_members, spanning_edges
from playmart.plans.sequences import song_transitions

MIN_SHARED_LISTENERS = 5

# Listeners of one artist that travel in one row.
LISTENER_CHUNK = 100_000


def artist_co_listening(fact: DataFrame, min_shared: int = MIN_SHARED_LISTENERS) -> DataFrame:
    """Artist pairs sharing at least ``min_shared`` listeners, with overlap and Jaccard similarity.

    Plays are reduced to distinct (artist, user) pairs, which are written once.
    The pairs of artists are counted between blocks of artists
    (``shared_members``), so those with too few common listeners never leave a task.
    """
    return _co_listening(_listens(fact), min_shared)


def _listens(fact: DataFrame) -> DataFrame:
    return materialized(fact.select("artist_id", "user_id").distinct(), "listens")


def _co_listening(listens: DataFrame, min_shared: int) -> DataFrame:
    listeners = listens.where(F.col("user_id").isNotNull()).select(F.col("artist_id").alias("id"), F.col("user_id").alias("member"))
    either = F.col("size_a") + F.col("size_b") - F.col("shared")
    return shared_members(listeners, min_shared, LISTENER_CHUNK).select(
        F.least("a", "b").alias("artist_a"), F.greatest("a", "b").alias("artist_b"), "shared", (F.col("shared") / either).alias("jaccard")
    )


def artist_co_listen_components(fact: DataFrame, min_shared: int = MIN_SHARED_LISTENERS) -> DataFrame:
    """Connected components of the co-listening graph; every played artist appears once."""
    listens = _listens(fact)
    vertices = listens.select(F.col("artist_id").alias("id")).where(F.col("id").isNotNull()).distinct()
    edges = _co_listening(listens, min_shared).select(F.col("artist_a").alias("src"), F.col("artist_b").alias("dst"))
    labels = connected_components(vertices, spanning_edges(edges))
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "component").select(F.col("id").alias("artist_id"), "component", "size")


def song_transition_pagerank(fact: DataFrame) -> DataFrame:
    """PageRank of played songs over the weighted song-to-song transition graph."""
    vertices = fact.select(F.col("song_id").alias("id")).distinct()
    edges = song_transitions(fact).select(
        F.col("from_song_id").alias("src"), F.col("to_song_id").alias("dst"), F.col("transitions").cast("double").alias("weight")
    )
    ranks = pagerank(vertices, edges)
    return ranks.select(F.col("id").alias("song_id"), F.col("rank").alias("pagerank"))
