"""What to play next: followers of the current song, and sequences that many sessions share.

Both take fact rows of distinct events and follow each app session in order of
``start_time``, then ``songplay_id``. Plays without a session or a start time
have no place in that order and are left out.
"""

from __future__ import annotations

import math

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playmart.config import materialized
from playmart.operators.sessions import chunked_next


def _placed(plays: DataFrame) -> DataFrame:
    return plays.where(F.col("session_id").isNotNull() & F.col("start_time").isNotNull())


def next_songs(plays: DataFrame, k: int = 10) -> DataFrame:
    """For each open session, the ``k`` songs that most often follow its current song.

    A session's last play is held out to judge by, and the play before it is
    the current song. Followers are counted over all sessions without their
    held-out plays; ties go to the lower song_id. Each task keeps only its
    ``k`` best followers of a song before they meet. Returns ``(session_id,
    rank, song_id, transitions, hit)``; ``hit`` marks the song that was played.
    """
    play = F.struct("song_id", "start_time", "songplay_id")
    rows = _placed(plays).select("session_id", "song_id", "start_time", "songplay_id", play.alias("_play"))
    hour = F.date_trunc("hour", F.col("start_time"))
    steps = chunked_next(rows, "session_id", "start_time", "songplay_id", "_play", "_next", hour).where(F.col("_next").isNotNull())
    last = rows.groupBy("session_id").agg(F.max(F.struct("start_time", "songplay_id")).alias("_last"))
    is_last = F.col("_next.songplay_id") == F.col("_last.songplay_id")
    steps = materialized(steps.join(last, "session_id").select("session_id", "song_id", F.col("_next.song_id").alias("_following"), is_last.alias("_is_last")), "session_steps")

    counted = steps.where("not _is_last").groupBy("song_id", "_following").agg(F.count("*").alias("transitions"))
    best = Window.partitionBy("song_id").orderBy(F.desc("transitions"), "_following")
    followers = counted.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    current = steps.where("_is_last").select("session_id", "song_id", F.col("_following").alias("_held_out"))
    return current.join(followers, "song_id").select(
        "session_id", "rank", F.col("_following").alias("song_id"), "transitions", (F.col("_following") == F.col("_held_out")).alias("hit")
    )


def hit_share(suggestions: DataFrame, plays: DataFrame) -> DataFrame:
    """``(open_sessions, hits, share)``: in how many open sessions the song played next was suggested."""
    hits = suggestions.where("hit").count()
    sessions = _placed(plays).groupBy("session_id").count().where("count > 1")
    return sessions.agg(F.count("*").alias("open_sessions")).withColumn("hits", F.lit(hits)).withColumn("share", F.try_divide("hits", "open_sessions"))


def frequent_song_sequences(plays: DataFrame, share: float = 0.01, least: int = 20) -> DataFrame:
    """Sequences of two or more songs that many sessions play in this order, other songs in between or not.

    A sequence counts when at least ``share`` of all sessions and at least
    ``least`` of them contain it; it may be of any length and repeat a song.
    Songs that too few sessions play can be part of none, so they are left out
    before the search. Returns ``(song_ids, sessions)``.
    """
    rows = _placed(plays).select("session_id", "start_time", "songplay_id", "song_id")
    needed = max(least, math.ceil(round(share * rows.select("session_id").distinct().count(), 6)))
    common = rows.groupBy("song_id").agg(F.countDistinct("session_id").alias("_n")).where(F.col("_n") >= needed).select("song_id")
    ordered = F.sort_array(F.collect_list(F.struct("start_time", "songplay_id", "song_id")))
    sessions = materialized(rows.join(common, "song_id", "left_semi").groupBy("session_id").agg(F.transform(ordered, lambda p: F.array(p["song_id"])).alias("sequence")), "sessions")
    total = sessions.count()
    if total < needed:
        return plays.sparkSession.createDataFrame([], "song_ids array<string>, sessions bigint")
    mining = PrefixSpan(minSupport=(needed - 0.5) / total, maxPatternLength=2**31 - 1)
    found = mining.findFrequentSequentialPatterns(sessions.select("sequence"))
    return found.where(F.size("sequence") > 1).select(F.flatten("sequence").alias("song_ids"), F.col("freq").alias("sessions"))
