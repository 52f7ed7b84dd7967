"""Changing a written star in place: late songs and erased users give what a full build gives."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from playmart import schemas
from playmart.config import fresh_run_dir
from playmart.plans import etl, star
from playmart.sources.table_store import TableStore
from support import normalized


@pytest.fixture(scope="module")
def events(spark, sf0001):
    return spark.read.parquet(os.path.join(sf0001, "event_log.parquet")).select(*schemas.STAGING_EVENTS.columns)


@pytest.fixture(scope="module")
def catalog(spark, sf0001):
    return spark.read.parquet(os.path.join(sf0001, "song_catalog.parquet")).select(*schemas.STAGING_SONGS.columns)


def built(spark, events, catalog):
    store = TableStore(spark, fresh_run_dir(spark, "store"))
    store.write("staging_events", events, "songplay_id")
    store.write("staging_songs", catalog, "song_id")
    etl.build_star(store, store.read("staging_events"), store.read("staging_songs"))
    return store


def tables(store):
    return {s.name: normalized(store.read(s.name).select(*s.columns).collect()) for s in schemas.STAR_TABLES}


def test_late_songs_give_the_star_of_a_full_build(spark, events, catalog):
    # Twins of catalog songs under lower ids, made up for the test, so that matched plays move.
    twins = catalog.where(F.col("song_id").rlike("[A-F]$")).withColumn("song_id", F.concat(F.lit("SO00"), F.substring("song_id", 5, 14)))
    late = F.col("song_id").rlike("[0-9]$")
    store = built(spark, events, catalog.where(~late))
    before = {r["songplay_id"]: r["song_id"] for r in store.read("songplays").collect()}
    new = catalog.where(late).union(twins)
    changes = {r["songplay_id"]: r for r in etl.merge_new_songs(store, new).collect()}
    expected = tables(built(spark, events, catalog.union(twins)))
    assert tables(store) == expected
    after = {r["songplay_id"]: r["song_id"] for r in store.read("songplays").collect()}
    assert {i: (r["previous_song_id"], r["song_id"]) for i, r in changes.items()} == {i: (before.get(i), s) for i, s in after.items() if before.get(i) != s}
    assert any(r["previous_song_id"] for r in changes.values()) and any(not r["previous_song_id"] for r in changes.values())
    assert etl.merge_new_songs(store, new).count() == 0
    assert tables(store) == expected


def test_erased_users_leave_the_star_of_the_others(spark, events, catalog):
    store = built(spark, events, catalog)
    users = store.read("users").select("user_id").where("user_id % 3 = 0")
    counts = {r["table_name"]: (r["rows_before"], r["rows_after"]) for r in etl.erase_users(store, users).collect()}
    gone = {r["user_id"] for r in users.collect()}
    left = events.where(F.col("user_id").isNull() | ~F.col("user_id").isin(gone))
    assert normalized(store.read("staging_events").collect()) == normalized(left.collect())
    expected = {name: normalized(rows.collect()) for name, rows in star.star_rows(left, catalog).items()}
    assert tables(store) == expected
    assert counts["users"][0] - counts["users"][1] == len(gone)
    assert {t: n for t, (_, n) in counts.items() if t != "staging_events"} == {t: len(rows) for t, rows in expected.items()}
    again = {r["table_name"]: (r["rows_before"], r["rows_after"]) for r in etl.erase_users(store, users).collect()}
    assert again == {t: (n, n) for t, (_, n) in counts.items()}
