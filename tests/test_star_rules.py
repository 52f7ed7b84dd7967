"""Hand-built rows for the star's rules: matching, survivors, calendar parts, checks.

All rows here are made up for the test.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from playmart import schemas
from playmart.operators.quality import ConstraintError
from playmart.plans import star
from playmart.sources.table_store import TableStore

CATALOG = [
    # song_id, title, duration, year, artist_id, artist_name, location, latitude, longitude
    ("SO1", "Dawn", "200.25", 2001, "AR1", "North", "Oslo", "59.91", "10.75"),
    ("SO2", "Dusk", "180.5", 0, "AR1", "North", None, None, None),
    ("SO3", "Dusk", "180.5", 2010, "AR1", "North", None, None, None),
    ("SO4", "Noon", "99", 1999, "AR2", "South", "Lima", "-12.05", "-77.04"),
]

EVENTS = [
    # songplay_id, page, user_id, level, song, artist, length, ts
    (0, "NextSong", 1, "free", "Dawn", "North", "200.25", 1546300799999),
    (1, "NextSong", 2, "free", "Dawn", "North", "200.25", 1546300799999),
    (2, "NextSong", 1, "free", "Dusk", "North", "180.5", 1582977600000),
    (3, "NextSong", 1, "paid", "Dawn", "North", "200.4", 1609632000001),
    (4, "NextSong", 2, "free", "DAWN", "North", "200.25", 1609632000002),
    (5, "NextSong", 2, "free", "Dawn", "North", None, 1609632000003),
    (6, "Home", 3, "free", "Dawn", "North", "200.25", 1710037800123),
    (7, "Login", None, "free", None, None, None, 1710037800124),
]


def _dec(v):
    return Decimal(v) if v is not None else None


@pytest.fixture()
def catalog(spark):
    rows = [
        (a, _dec(lat), loc, _dec(lon), name, _dec(d), 1, s, t, y)
        for s, t, d, y, a, name, loc, lat, lon in CATALOG
    ]
    return spark.createDataFrame(rows, schemas.STAGING_SONGS.schema)


def _events(spark, events=EVENTS):
    rows = []
    for sid, page, uid, level, song, artist, length, ts in events:
        rows.append((
            sid, artist, "Logged In" if uid is not None else "Logged Out", "Ann" if uid else None,
            "F" if uid else None, 0, "Lee" if uid else None, _dec(length), level, "Here", "PUT", page,
            1_500_000_000_000, 100, song, 200, ts, "agent", uid,
        ))
    return spark.createDataFrame(rows, schemas.STAGING_EVENTS.schema)


def test_fact_matches_exactly_and_keeps_lowest_song(spark, catalog):
    fact = star.fact_songplays(_events(spark), catalog)
    assert sorted((r.songplay_id, r.song_id) for r in fact.collect()) == [(0, "SO1"), (1, "SO1"), (2, "SO2")]


def test_fact_all_matches_keeps_twins(spark, catalog):
    fact = star.fact_rows(_events(spark), catalog, all_matches=True)
    assert sorted((r.songplay_id, r.song_id) for r in fact.collect()) == [(0, "SO1"), (1, "SO1"), (2, "SO2"), (2, "SO3")]


def test_whole_seconds_matches_below_one_second(spark, catalog):
    fact = star.fact_rows(_events(spark), catalog, whole_seconds=True)
    assert sorted((r.songplay_id, r.song_id) for r in fact.collect()) == [(0, "SO1"), (1, "SO1"), (2, "SO2"), (3, "SO1")]


def test_whole_seconds_can_round_half_up(spark, catalog):
    events = EVENTS + [(8, "NextSong", 1, "free", "Dawn", "North", "199.6", 1609632000009)]
    truncated = star.fact_rows(_events(spark, events), catalog, whole_seconds=True)
    rounded = star.fact_rows(_events(spark, events), catalog, whole_seconds=True, rounding="half_up")
    assert 8 not in {r.songplay_id for r in truncated.collect()}
    assert {r.songplay_id for r in rounded.collect()} == {0, 1, 2, 3, 8}


def test_users_take_latest_event(spark):
    users = star.dim_users(_events(spark))
    assert sorted((r.user_id, r.level) for r in users.collect()) == [(1, "paid"), (2, "free"), (3, "free")]
    assert star.users_rows(_events(spark), dedupe=False).count() == 7


def test_songs_keep_every_song_and_year_zero(spark, catalog):
    songs = {r.song_id: r for r in star.dim_songs(catalog).collect()}
    assert set(songs) == {"SO1", "SO2", "SO3", "SO4"}
    assert songs["SO2"].year == 0


def test_artists_take_most_complete_version_as_text(spark, catalog):
    artists = {r.artist_id: r for r in star.dim_artists(catalog).collect()}
    assert (artists["AR1"].location, artists["AR1"].latitude, artists["AR1"].longitude) == ("Oslo", "59.91000", "10.75000")
    assert artists["AR2"].latitude == "-12.05000"


def test_time_has_one_row_per_instant(spark, catalog):
    fact = star.fact_rows(_events(spark), catalog)
    assert star.dim_time(fact).count() == 2


def test_star_tables_are_written_and_survive_a_failed_check(spark, catalog, tmp_path):
    store = TableStore(spark, str(tmp_path))
    fact = star.fact_songplays(_events(spark), catalog, store)
    star.dim_time(fact, store)
    assert store.read("time").count() == 2
    without_user = [(0, "NextSong", None, "free", "Dawn", "North", "200.25", 1546300799999)]
    with pytest.raises(ConstraintError):
        star.fact_songplays(_events(spark, without_user), catalog, store)
    assert store.read("songplays").count() == 3


CALENDAR = [
    (1546300799999, dt.datetime(2018, 12, 31, 23, 59, 59, 999000), 23, 31, 1, 12, 2018, 1),
    (1582977600000, dt.datetime(2020, 2, 29, 12, 0, 0), 12, 29, 9, 2, 2020, 6),
    (1609632000001, dt.datetime(2021, 1, 3, 0, 0, 0, 1000), 0, 3, 53, 1, 2021, 0),
    (1710037800123, dt.datetime(2024, 3, 10, 2, 30, 0, 123000), 2, 10, 10, 3, 2024, 0),
]


@pytest.mark.parametrize("zone", ["UTC", "America/Los_Angeles", "Asia/Kolkata"])
def test_calendar_parts_ignore_session_time_zone(spark, zone):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame([(c[0],) for c in CALENDAR], "ts long")
        from playmart.functions.time import calendar_parts, epoch_ms_to_timestamp

        parts = df.select(epoch_ms_to_timestamp("ts").alias("start_time")).select(*calendar_parts()).collect()
        got = sorted(tuple(r) for r in parts)
        assert got == sorted(c[1:] for c in CALENDAR)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_fact_fails_on_null_user_before_returning(spark, catalog):
    events = [(0, "NextSong", None, "free", "Dawn", "North", "200.25", 1546300799999)] + EVENTS[1:]
    with pytest.raises(ConstraintError, match="songplays.user_id: 1 null"):
        star.fact_songplays(_events(spark, events), catalog)


def test_builders_fail_on_the_odd_copy(spark):
    from support import data_dir
    from playmart.jobs import inputs

    odd = data_dir("odd")
    with pytest.raises(ConstraintError):
        star.dim_songs(inputs.song_catalog(spark, odd))
    with pytest.raises(ConstraintError):
        star.dim_users(inputs.staging_events(spark, odd))


def test_fact_plan_has_no_python_and_no_cartesian(spark, sf001):
    from playmart.jobs import inputs

    plan = inputs.fact(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "Cartesian" not in plan and "BroadcastNestedLoop" not in plan


def test_scan_reads_only_needed_columns(spark, sf001):
    from playmart.jobs import reports

    plan = reports.error_rate_daily(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<status:int,ts:bigint>" in plan
    assert "PushedFilters: [IsNotNull(ts)]" in plan


def test_play_filter_reaches_the_scan(spark, sf001):
    from playmart.jobs import reports

    plan = reports.plays_by_user_agent(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(page,NextSong)" in plan


def test_hot_user_dedupe_is_a_partial_aggregate(spark, sf001):
    from playmart.jobs import inputs

    users = star.users_rows(inputs.staging_events(spark, sf001))
    plan = users._jdf.queryExecution().executedPlan().toString()
    assert "partial_min_by" in plan and "Window" not in plan
    assert users.where(F.col("user_id").isNull()).count() == 0
