"""Order-dependent operators against brute force on generated rows (made up for the test)."""

from __future__ import annotations

import random

GAP = 30
CHUNK = 100


def _brute_sessions(rows):
    out = []
    by_user = {}
    for u, t, p in rows:
        by_user.setdefault(u, []).append((t, p))
    for u, items in by_user.items():
        items.sort()
        sessions = []
        for t, p in items:
            if sessions and t - sessions[-1][1] <= GAP:
                s = sessions[-1]
                s[1] = t
                s[2] += 1
                s[3] += p
            else:
                sessions.append([t, t, 1, p])
        out += [(u, i + 1, s[0], s[1], s[2], s[3]) for i, s in enumerate(sessions)]
    return sorted(out)


def _brute_runs(rows):
    out = []
    by_user = {}
    for u, t, k, v in rows:
        by_user.setdefault(u, []).append((t, k, v))
    for u, items in by_user.items():
        items.sort()
        previous = None
        for t, k, v in items:
            if v != previous:
                out.append((u, v, t, k))
            previous = v
    return sorted(out)


def test_co_listening_counts_with_salted_heavy_listeners(spark, monkeypatch):
    import itertools

    from playmart.plans import graphs

    monkeypatch.setattr(graphs, "LISTENER_CHUNK", 3)
    rng = random.Random(5)
    rows = []
    for u in range(1, 40):
        artists = rng.sample(range(30), 25 if u < 4 else rng.randint(1, 8))
        rows += [(f"AR{a:02d}", u) for a in artists for _ in range(rng.randint(1, 2))]
    fact = spark.createDataFrame(rows, "artist_id string, user_id long")
    got = {(r.artist_a, r.artist_b): r.shared for r in graphs.artist_co_listening(fact).collect()}
    listeners = {}
    for a, u in rows:
        listeners.setdefault(a, set()).add(u)
    want = {}
    for a, b in itertools.combinations(sorted(listeners), 2):
        n = len(listeners[a] & listeners[b])
        if n >= 5:
            want[(a, b)] = n
    assert got == want


def test_identity_is_consecutive_and_ignores_partitioning(spark):
    from pyspark.sql import functions as F

    from playmart.operators.keys import assign_identity

    rng = random.Random(3)
    rows = [(rng.choice([None, rng.randint(0, 50)]), f"f{rng.randint(0, 3)}", i) for i in range(500)]
    df = spark.createDataFrame(rows, "ts long, log_file string, line_no int")
    order = [F.asc_nulls_first("ts"), F.asc("log_file"), F.asc("line_no")]
    a = {(r.log_file, r.line_no): r.songplay_id for r in assign_identity(df.repartition(7), order).collect()}
    b = {(r.log_file, r.line_no): r.songplay_id for r in assign_identity(df.coalesce(1), order, partitions=3).collect()}
    assert a == b
    assert sorted(a.values()) == list(range(500))
    expected = sorted(rows, key=lambda r: (r[0] is not None, r[0] if r[0] is not None else 0, r[1], r[2]))
    assert [a[(f, n)] for _, f, n in expected] == list(range(500))
