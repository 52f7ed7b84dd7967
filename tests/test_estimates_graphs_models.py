"""Sketches against exact answers, graph algorithms against brute force, and model sanity."""

from __future__ import annotations

import collections

import numpy as np

from playmart.jobs import inputs, reports
from playmart.operators.graph import pagerank
from playmart.plans import activity_reference as act
from playmart.plans import listening_reference as lis
from support import duckdb_rows


def test_distinct_listener_estimates_within_bound(spark, sf001):
    _, exact = duckdb_rows(sf001, lis.APPROX_DISTINCT_LISTENERS_PER_SONG_EXACT_SQL)
    exact = dict(exact)
    got = {r.song_id: r.approx_listeners for r in reports.approx_distinct_listeners_per_song(spark, sf001).collect()}
    assert set(got) == set(exact)
    for song, n in exact.items():
        allowed = 1 if n < 20 else 0.05 * n
        assert abs(got[song] - n) <= allowed, (song, got[song], n)


def test_daily_active_estimates_within_bound(spark, sf001):
    _, exact = duckdb_rows(sf001, act.APPROX_DAILY_ACTIVE_USERS_EXACT_SQL)
    got = {r.day: r.approx_active_users for r in reports.approx_daily_active_users(spark, sf001).collect()}
    assert len(got) == len(exact)
    for day, n in exact:
        assert abs(got[day] - n) <= (1 if n < 20 else 0.05 * n)


def test_length_quantiles_within_rank_error(spark, sf001):
    _, rows = duckdb_rows(sf001, "SELECT length FROM event_log WHERE page = 'NextSong' AND length IS NOT NULL")
    lengths = sorted(r[0] for r in rows)
    n = len(lengths)
    got = sorted((r.p, r.length_seconds) for r in reports.approx_play_length_quantiles(spark, sf001).collect())
    assert [p for p, _ in got] == [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]
    previous = None
    for p, v in got:
        assert v in lengths
        lo = lengths.index(v) + 1
        hi = n - lengths[::-1].index(v)
        assert lo - 0.01 * n <= p * n <= hi + 0.01 * n
        assert previous is None or v >= previous
        previous = v


def test_heavy_hitters(spark, sf001):
    _, rows = duckdb_rows(
        sf001,
        "SELECT song, artist, count(*) / (SELECT count(*) FROM event_log WHERE page = 'NextSong') AS share "
        "FROM event_log WHERE page = 'NextSong' GROUP BY song, artist",
    )
    got = {(r.song, r.artist): r.share for r in reports.approx_heavy_hitter_songs(spark, sf001).collect()}
    for song, artist, share in rows:
        if share >= 0.01:
            assert abs(got[(song, artist)] - share) <= 0.001
        if share < 0.009:
            assert (song, artist) not in got


def test_pagerank_solves_the_stated_equations(spark, sf001):
    got = {r.song_id: r.pagerank for r in reports.song_transition_pagerank(spark, sf001).collect()}
    edges = [(r.from_song_id, r.to_song_id, r.transitions) for r in reports.song_transitions(spark, sf001).collect()]
    ids = sorted(got)
    index = {s: i for i, s in enumerate(ids)}
    n = len(ids)
    weights = np.zeros((n, n))
    for a, b, w in edges:
        weights[index[a], index[b]] += w
    out = weights.sum(axis=1)
    transition = np.zeros((n, n))
    for i in range(n):
        transition[i] = weights[i] / out[i] if out[i] > 0 else 1.0 / n
    # rank = 0.15/N + 0.85 * rank @ transition, solved directly.
    system = np.eye(n) - 0.85 * transition.T
    exact = np.linalg.solve(system, np.full(n, 0.15 / n))
    assert abs(sum(got.values()) - 1) < 1e-9
    assert max(abs(got[s] - exact[index[s]]) for s in ids) < 1e-9


def test_pagerank_broadcasts_no_ranks(spark):
    edges = spark.range(10).selectExpr("id AS src", "(id + 1) % 10 AS dst", "1.0D AS weight")
    ranks = pagerank(spark.range(10), edges, tolerance=10.0)  # one iteration, so that the plan still shows it
    plan = ranks._jdf.queryExecution().toString()
    assert "ShuffledHashJoin" in plan and "BroadcastHashJoin" not in plan


def test_components_match_union_find(spark, sf001):
    comps = {r.artist_id: (r.component, r.size) for r in reports.artist_co_listen_components(spark, sf001).collect()}
    pairs = [(r.artist_a, r.artist_b) for r in reports.artist_co_listening(spark, sf001).collect()]
    parent = {a: a for a in comps}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        parent[max(ra, rb)] = min(ra, rb)
    members = collections.defaultdict(list)
    for a in comps:
        members[find(a)].append(a)
    for root, group in members.items():
        smallest = min(group)
        for a in group:
            assert comps[a] == (smallest, len(group))


def test_churn_scores_only_held_out_users(spark, sf001):
    rows = reports.churn_prediction(spark, sf001).collect()
    assert rows and all(r.user_id % 5 == 0 for r in rows)
    assert all(0.0 <= r.churn_probability <= 1.0 for r in rows)
    assert len({r.user_id for r in rows}) == len(rows)


def test_upgrade_scores_only_held_out_free_starters(spark, sf001):
    rows = reports.upgrade_propensity(spark, sf001).collect()
    assert rows and all(r.user_id % 5 == 0 for r in rows)
    assert all(0.0 <= r.upgrade_probability <= 1.0 for r in rows)


def test_taste_segments_cover_every_listener(spark, sf001):
    seg = reports.user_taste_segments(spark, sf001)
    rows = seg.collect()
    listeners = inputs.fact(spark, sf001).select("user_id").distinct().count()
    assert len(rows) == listeners
    assert len({r.segment for r in rows}) > 1
