"""The load lifecycle: staging, star, checks before publication, reruns, resume and merge."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from playmart import schemas
from playmart.operators.quality import ConstraintError, enforce
from playmart.plans import etl, star
from playmart.sources.table_store import TableStore
from playmart.plans import star_reference as st
from support import data_dir, duckdb_rows, normalized


def _store(spark):
    return TableStore(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))


def _raw(spark, source):
    def read(table):
        return spark.read.parquet(os.path.join(source, f"{table}.parquet"))

    return read("log_lines"), read("log_jsonpaths"), read("song_docs")


def _rows(df):
    return normalized(df.collect())


@pytest.fixture(scope="module")
def sf0001_raw(spark):
    return _raw(spark, data_dir("sf0.001"))


def test_store_publishes_only_checked_versions(spark):
    store = _store(spark)
    good = spark.createDataFrame([(1, "a"), (2, "b")], "k long, v string")

    def check(written):
        return enforce(written, "t", "k", ["k"])

    store.write("t", good, "k", 2, check=check)
    bad = spark.createDataFrame([(1, "a"), (1, "b")], "k long, v string")
    with pytest.raises(ConstraintError):
        store.write("t", bad, "k", 2, check=check)
    assert _rows(store.read("t")) == [(1, "a"), (2, "b")]


def test_store_append_adds_to_current_version(spark):
    store = _store(spark)
    store.write("t", spark.createDataFrame([(1,)], "k long"), "k", 2)
    store.write("t", spark.createDataFrame([(2,)], "k long"), "k", 2, mode="append")
    assert _rows(store.read("t")) == [(1,), (2,)]
    store.write("t", spark.createDataFrame([(3,)], "k long"), "k", 2)
    assert _rows(store.read("t")) == [(3,)]


def test_store_tables_are_bucketed_by_key(spark):
    store = _store(spark)
    store.write("t", spark.range(100).withColumnRenamed("id", "k"), "k", 4)
    store.write("u", spark.range(100).withColumnRenamed("id", "k"), "k", 4)
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = store.read("t").join(store.read("u"), "k")
        plan = joined._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "Exchange" not in plan
        assert joined.count() == 100
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)


def test_run_etl_builds_the_star_and_reruns_to_equal_tables(spark, sf0001_raw):
    store = _store(spark)
    first = dict((r.table_name, r.row_count) for r in etl.run_etl(store, *sf0001_raw).collect())
    tables = {t: _rows(store.read(t)) for t in first}
    again = dict((r.table_name, r.row_count) for r in etl.run_etl(store, *sf0001_raw).collect())
    assert first == again
    assert all(_rows(store.read(t)) == rows for t, rows in tables.items())
    # The star built from the written staging tables equals the star plans over them.
    events, catalog = store.read("staging_events"), store.read("staging_songs")
    assert _rows(store.read("songplays")) == _rows(star.fact_rows(events, catalog))
    assert _rows(store.read("users")) == _rows(star.users_rows(events))
    assert _rows(store.read("time")) == _rows(star.time_rows(star.fact_rows(events, catalog)))


def test_resumed_run_equals_one_clean_run(spark, sf0001_raw):
    clean = _store(spark)
    etl.run_etl(clean, *sf0001_raw)
    resumed = _store(spark)
    etl.load_staging(resumed, *sf0001_raw, run_id="r1")
    events, catalog = resumed.read("staging_events"), resumed.read("staging_songs")
    etl.build_star(resumed, events, catalog, "r1", skip=frozenset({"users", "songs", "artists", "time"}))
    etl.run_etl(resumed, *sf0001_raw, run_id="r1", resume=True)
    for spec in schemas.ALL_TABLES:
        assert _rows(resumed.read(spec.name)) == _rows(clean.read(spec.name)), spec.name
    # Tables finished before the stop were not written again.
    commits = resumed.commits().where(F.col("table_name") == "songplays").count()
    assert commits == 1


def test_failed_check_keeps_previous_contents(spark):
    store = _store(spark)
    events = spark.createDataFrame(
        [(0, "NextSong", 1, 1_600_000_000_000, "Dawn", "North")],
        "songplay_id long, page string, user_id long, ts long, song string, artist string",
    )
    cols = schemas.STAGING_EVENTS.columns
    full = events
    for c in cols:
        if c not in full.columns:
            full = full.withColumn(c, F.lit(None).cast(schemas.STAGING_EVENTS.schema[c].dataType))
    full = full.select(*cols).withColumn("length", F.lit("200.00000").cast("decimal(18,5)")).withColumn(
        "session_id", F.lit(5).cast("long")).withColumn("level", F.lit("free")).withColumn(
        "user_first_name", F.lit("A")).withColumn("user_last_name", F.lit("B"))
    catalog = spark.createDataFrame(
        [("AR1", None, None, None, "North", "200.00000", 1, "SO1", "Dawn", 2000)],
        "artist_id string, artist_latitude decimal(18,5), artist_location string, artist_longitude decimal(18,5), "
        "artist_name string, duration string, num_songs int, song_id string, title string, year int",
    ).withColumn("duration", F.col("duration").cast("decimal(18,5)"))
    etl.build_star(store, full, catalog)
    before = _rows(store.read("songplays"))
    broken = full.withColumn("user_id", F.lit(None).cast("long"))
    with pytest.raises(ConstraintError, match="songplays.user_id"):
        etl.build_star(store, broken, catalog)
    assert _rows(store.read("songplays")) == before


def test_merge_of_late_files_equals_a_full_run(spark, sf0001_raw):
    lines, paths, docs = sf0001_raw
    cutoff = dt.datetime(2021, 1, 1)
    full = _store(spark)
    etl.run_etl(full, lines, paths, docs)
    merged = _store(spark)
    etl.run_etl(merged, lines.where(F.col("landed_at") < cutoff), paths, docs)
    etl.merge_new_log_files(merged, lines.where(F.col("landed_at") >= cutoff), paths)
    summary = etl.merge_new_log_files(merged, lines.where(F.col("landed_at") >= cutoff), paths)
    assert {r.table_name for r in summary.collect()} == {s.name for s in schemas.STAR_TABLES}
    for table in ("users", "songs", "artists", "time"):
        assert _rows(merged.read(table)) == _rows(full.read(table)), table
    assert _rows(merged.read("songplays").drop("songplay_id")) == _rows(full.read("songplays").drop("songplay_id"))
    ids = merged.read("songplays").select("songplay_id")
    assert ids.count() == ids.distinct().count()


def test_build_star_matches_reference_counts(spark, sf0001):
    store = _store(spark)
    events = spark.read.parquet(os.path.join(sf0001, "event_log.parquet")).select(*schemas.STAGING_EVENTS.columns)
    catalog = spark.read.parquet(os.path.join(sf0001, "song_catalog.parquet")).select(*schemas.STAGING_SONGS.columns)
    counts = {r.table_name: r.row_count for r in etl.build_star(store, events, catalog).collect()}
    expected = {
        "songplays": st.FACT_SONGPLAYS_SQL, "users": st.DIM_USERS_SQL, "songs": st.DIM_SONGS_SQL,
        "artists": st.DIM_ARTISTS_SQL, "time": st.DIM_TIME_SQL,
    }
    for table, sql in expected.items():
        assert counts[table] == len(duckdb_rows(sf0001, sql)[1]), table


def test_create_keeps_data_and_drop_covers_the_same_tables(spark):
    from playmart.sources import tables

    store = _store(spark)
    assert tables.create_tables(store) == [s.name for s in schemas.ALL_TABLES]
    tables.insert_positional(store, schemas.SONGS, spark.createDataFrame([("SO1", "Dawn", "AR1", 2001, "1.5")]))
    assert tables.create_tables(store) == []
    assert store.read("songs").count() == 1
    assert sorted(tables.drop_tables(store)) == sorted(s.name for s in schemas.ALL_TABLES)
    assert tables.drop_tables(store) == []
    with pytest.raises(KeyError):
        store.read("songs")


def test_insert_by_column_list(spark):
    from playmart.sources import tables

    store = _store(spark)
    tables.create_tables(store, [schemas.ARTISTS])
    rows = spark.createDataFrame([("North", "AR1", "59.91000")], "a string, b string, c string")
    tables.insert_by_columns(store, schemas.ARTISTS, ["name", "artist_id", "latitude"], rows)
    got = store.read("artists").collect()
    assert [(r.artist_id, r.name, r.location, r.latitude) for r in got] == [("AR1", "North", None, "59.91000")]


def test_grouping_and_stopping_a_store_with_appends(spark):
    from playmart.config import fresh_run_dir
    from playmart.sources.table_store import TableStore

    store = TableStore(spark, fresh_run_dir(spark, "store"))
    rows = spark.range(10).withColumnRenamed("id", "k")
    store.write("t", rows, "k", 4)
    store.write("t", rows, "k", 4, mode="append")
    store.write("t", rows, "k", 4, mode="append")
    assert store.read("t").groupBy("k").count().collect() and store.read("t").groupBy("k").count().count() == 10
    assert store.read("t").distinct().count() == 10
    try:
        with store.published_together():
            store.write("t", rows, "k", 4, mode="append")
            store.write("u", rows, "k", 4)
            assert store.read("u").count() == 10
            raise RuntimeError("stopped half way")
    except RuntimeError:
        pass
    assert store.read("t").count() == 30 and not store.has("u")
