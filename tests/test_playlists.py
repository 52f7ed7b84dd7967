"""Frequent song sequences against counting all of them. Sessions are made up for the test."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter
from itertools import combinations

from playmart.plans.playlists import frequent_song_sequences, hit_share, next_songs

SCHEMA = "songplay_id bigint, session_id bigint, start_time timestamp_ntz, song_id string"
START = dt.datetime(2024, 1, 1)


def plays(spark, sessions):
    rows = [(100 * s + i, s, START + dt.timedelta(minutes=i // 2), song) for s, songs in enumerate(sessions) for i, song in enumerate(songs)]
    return spark.createDataFrame([*rows, (99_999, None, START, "a"), (99_998, 1, None, "a")], SCHEMA).repartition(3)


def test_sequences_equal_a_full_count(spark):
    rng = random.Random(1)
    sessions = [rng.choices("abcdefgh", [9, 5, 4, 3, 2, 1, 1, 1], k=rng.randint(1, 9)) for _ in range(60)]
    counts = Counter(c for s in sessions for c in {c for n in range(2, len(s) + 1) for c in combinations(s, n)})
    found = frequent_song_sequences(plays(spark, sessions), share=0.1, least=5)
    assert {tuple(r["song_ids"]): r["sessions"] for r in found.collect()} == {c: n for c, n in counts.items() if n >= 6}
    assert any(len(set(c)) < len(c) for c, n in counts.items() if n >= 6)


def test_too_few_sessions_have_no_frequent_sequences(spark):
    assert frequent_song_sequences(plays(spark, ["ab"] * 19)).count() == 0
    assert frequent_song_sequences(plays(spark, ["ab"] * 20)).count() == 1
    assert frequent_song_sequences(plays(spark, [])).count() == 0


def test_share_of_hits_counts_open_sessions(spark):
    rows = plays(spark, ["abab", "aba", "ab", "a", "cba", "aac"])
    found = next_songs(rows)
    after_a, after_b = {("b", 2), ("a", 1)}, {("a", 1)}
    expected = {0: (after_a, "b"), 1: (after_b, "a"), 2: (after_a, "b"), 4: (after_b, "a"), 5: (after_a, "c")}
    assert {(r["session_id"], r["song_id"], r["transitions"], r["hit"]) for r in found.collect()} == {
        (i, song, n, song == played) for i, (songs, played) in expected.items() for song, n in songs}
    assert tuple(hit_share(found, rows).first()) == (5, 4, 0.8)
