"""Repeated deliveries in a stream: dropped in later batches and after a restart, by a small memory of seen plays."""

from __future__ import annotations

from decimal import Decimal

from playmart.config import fresh_run_dir
from playmart.streaming import log_streams


def test_repeats_are_dropped_after_a_restart(spark):
    root = fresh_run_dir(spark, "repeats")
    catalog = spark.sql("SELECT 'S1' song_id, 'A1' artist_id, 'Song' title, 'Band' artist_name, CAST(100 AS DECIMAL(18,5)) duration")
    schema = log_streams.EVENT_LOG_SCHEMA
    base = {f.name: None for f in schema.fields} | {"song": "Song", "artist": "Band", "length": Decimal(100), "page": "NextSong", "user_id": 1, "ts": 1000}

    def land(*events: dict) -> None:
        rows = [tuple((base | e)[f.name] for f in schema.fields) for e in events]
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{root}/landing")
        log_streams.stream_songplays_dedup(spark, f"{root}/landing", catalog, f"{root}/out", f"{root}/checkpoint")

    land({"songplay_id": 1, "log_file": "a"}, {"songplay_id": 2, "log_file": "b"}, {"songplay_id": 3, "page": "Home"})
    # The same word in another column, nulls elsewhere, is another event.
    land({"songplay_id": 4}, {"songplay_id": 5, "level": "x"}, {"songplay_id": 6, "location": "x"}, {"songplay_id": 7, "level": "x"})
    kept = log_streams.songplays_dedup_result(spark, f"{root}/out")
    assert sorted(r.songplay_id for r in kept.collect()) == [1, 5, 6]
    seen = spark.read.parquet(f"{root}/out/seen")
    assert sorted(r.songplay_id for r in seen.collect()) == [1, 4, 5, 6]
