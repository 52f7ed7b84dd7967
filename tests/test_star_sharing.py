"""What leaves the star: plays without personal data, and changes for systems that keep a copy; and one id per recording."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from playmart import schemas
from playmart.config import fresh_run_dir
from playmart.jobs import inputs
from playmart.plans import changes, duplicate_songs, etl, publishing, star
from playmart.plans.star_reference import PUBLISHED_PLAYS_SQL
from playmart.plans.subscriptions import subscriber_movements
from playmart.sources.table_store import TableStore
from support import duckdb_rows, normalized


@pytest.fixture(scope="module")
def events(spark, sf0001):
    return inputs.staging_events(spark, sf0001)


@pytest.fixture(scope="module")
def catalog(spark, sf0001):
    return inputs.song_catalog(spark, sf0001)


def built(spark, events, catalog):
    store = TableStore(spark, fresh_run_dir(spark, "store"))
    etl.build_star(store, events, catalog)
    return store


def test_published_plays_are_those_of_the_sql_under_one_pseudonym_a_user(spark, sf001):
    plays = publishing.anonymous_plays(inputs.staging_events(spark, sf001), inputs.song_catalog(spark, sf001), b"made up for the test")
    got = plays.collect()
    _, expected = duckdb_rows(sf001, PUBLISHED_PLAYS_SQL)
    assert normalized(r[1:] for r in got) == normalized(r[1:] for r in expected)

    def by_user(rows):
        users = {}
        for user, *play in rows:
            users.setdefault(user, []).append(tuple(play))
        return normalized((tuple(normalized(p)),) for p in users.values())

    assert by_user(got) == by_user(expected)
    listeners = {}
    for r in got:
        listeners.setdefault((r.gender, r.location), set()).add(r.listener)
    assert min(map(len, listeners.values())) >= 5


def test_places_widen_until_five_users_share_them(spark):
    # Users made up for the test: five in one town, three and two in towns of one region, five in towns of their own, and one of another gender.
    towns = ["A, X"] * 5 + ["B, Y"] * 3 + ["C, Y"] * 2 + ["D, Q", "E, R", "F, S", "nowhere", None]
    users = spark.createDataFrame([("F", t) for t in towns] + [("M", "A, X")], "gender string, location string")
    found = {(r.gender, r.location): r.shown for r in publishing._published_places(users, 5).collect()}
    alone = {("F", t): None for t in towns[10:]}
    assert found == {("F", "A, X"): "A, X", ("F", "B, Y"): "Y", ("F", "C, Y"): "Y", **alone}


def test_changes_turn_the_old_star_into_the_new(spark, events, catalog):
    # One song gets another title and year, made up for the test.
    changed = catalog.agg(F.min("song_id")).first()[0]
    is_changed = F.col("song_id") == changed
    renamed = catalog.withColumns({"title": F.when(is_changed, "Renamed").otherwise(F.col("title")), "year": F.when(is_changed, 1900).otherwise(F.col("year"))})
    old = built(spark, events.where("songplay_id % 3 != 0"), catalog)
    new = built(spark, events.where("songplay_id % 3 != 1"), renamed.where(~F.col("song_id").endswith("7") | is_changed))
    listed = {}
    for r in changes.star_changes(old, new).collect():
        assert (r.table_name, r.key_value) not in listed
        listed[r.table_name, r.key_value] = (r.change, r.changed_columns)
    assert listed.pop(("songs", changed)) == ("update", ["title", "year"])
    expected = {}
    for spec in schemas.STAR_TABLES:
        a, b = ({r[spec.key]: r.asDict() for r in store.read(spec.name).collect()} for store in (old, new))
        for key in (a.keys() | b.keys()) - {changed}:
            text = key.isoformat(" ", "milliseconds") if isinstance(key, dt.datetime) else str(key)
            if key not in a or key not in b:
                expected[spec.name, text] = ("delete" if key in a else "insert", [])
            elif a[key] != b[key]:
                expected[spec.name, text] = ("update", sorted(c for c in a[key] if a[key][c] != b[key][c]))
    assert listed == expected
    assert {c for c, _ in listed.values()} >= {"insert", "delete"}
    assert changes.star_changes(new, new).count() == 0


def test_one_song_id_is_kept_of_each_recording(spark, events, catalog):
    # Twins made up for the test: higher ids, other case and blanks, and each 0.4 seconds longer than the one before.
    played = star.fact_rows(events, catalog).select("song_id").distinct()
    real = catalog.join(played, "song_id", "left_semi").dropDuplicates(["song_id"]).select(*catalog.columns)

    def twin(n):
        return real.withColumns({
            "song_id": F.concat(F.lit(f"Z{n}"), "song_id"), "artist_id": F.concat(F.lit(f"Z{n}"), "artist_id"),
            "title": F.concat(F.lit(" "), F.upper("title")), "duration": (F.col("duration") + F.lit(Decimal("0.4")) * n).cast("decimal(18,5)"),
        })

    exact = real.withColumn("song_id", F.concat(F.lit("A"), "song_id"))
    everything = catalog.unionByName(twin(1)).unionByName(twin(2)).unionByName(exact)
    store = built(spark, events, everything)
    before = {r.songplay_id: r.song_id for r in store.read("songplays").collect()}
    merged = {r.song_id: (r.kept_song_id, r.plays) for r in duplicate_songs.merge_duplicate_songs(store, everything).collect()}
    ids = [r.song_id for r in real.select("song_id").collect()]
    assert all(merged[i][0] == merged[f"Z1{i}"][0] == merged[f"Z2{i}"][0] <= f"A{i}" for i in ids)
    songs = {r.song_id: r.artist_id for r in store.read("songs").collect()}
    after = store.read("songplays").collect()
    assert {r.songplay_id: r.song_id for r in after} == {p: merged[s][0] if s in merged else s for p, s in before.items()}
    assert all(songs[r.song_id] == r.artist_id for r in after if r.song_id in {k for k, _ in merged.values()})
    assert not merged.keys() & songs.keys()
    assert all(n == sum(r.song_id == kept for r in after) for kept, n in merged.values())
    assert duplicate_songs.merge_duplicate_songs(store, everything).count() == 0


def test_subscribers_move_through_quiet_months(spark):
    # Events made up for the test.
    def at(month, day):
        return int(dt.datetime(2021, month, day, tzinfo=dt.timezone.utc).timestamp() * 1000)

    rows = [
        (1, at(1, 5), 1, "paid", "Home"), (1, at(4, 2), 9, "paid", "Cancellation Confirmation"),
        (2, at(1, 6), 2, "free", "Home"), (2, at(2, 6), 3, "paid", None), (2, at(4, 6), 4, "free", "Home"),
        (3, at(4, 7), 6, "paid", "Home"), (3, at(4, 7), 5, "free", "Home"), (None, at(7, 1), 7, "paid", "Home"), (4, at(7, 1), 8, None, "Home"),
    ]
    events = spark.createDataFrame(rows, "user_id long, ts long, songplay_id long, level string, page string")
    got = [tuple(r)[1:] for r in subscriber_movements(events).orderBy("month").collect()]
    assert got == [(0, 1, 0, 0, 0, 1), (1, 0, 1, 0, 0, 2), (2, 0, 0, 0, 0, 2), (2, 1, 0, 1, 1, 1)]
    assert subscriber_movements(events.limit(0)).count() == 0
