"""Streaming jobs over the activity log as it lands.

Each job reads a folder that files keep landing in (``readStream``, oldest
file first, ``max_files`` per micro-batch), keeps its progress in a
checkpoint folder, and writes exactly-once outputs under ``out``. Running
the job again with the same checkpoint resumes where it stopped; a
``result`` function reads the current answer from ``out``.

* ``stream_staging_events``: parse, number and quarantine raw log lines.
* ``stream_hourly_plays``: plays and listeners per event-time hour, late rows
  included (state per hour and user in Spark's state store).
* ``stream_daily_plays_with_lateness``: daily plays that close a day once the
  log has moved a day past it, with too-late plays set aside.
* ``stream_user_upsert``: the users dimension kept current by latest event.
* ``stream_songplays_dedup``: catalog-matched plays appended to the fact,
  repeated deliveries dropped (keys of seen plays kept per batch).
* ``stream_sessions``: inactivity sessions per user, merged as rows arrive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playmart import schemas
from playmart.config import materialized
from playmart.functions.time import MS_PER_DAY, utc_date, utc_hour_start
from playmart.operators.keys import assign_identity
from playmart.plans.audits import EVENT_IDENTITY
from playmart.plans.star import PLAY_PAGE, fact_rows, plays
from playmart.sources.loaders import identity_order, log_quarantine, parse_log_lines
from playmart.streaming.changelog import (
    batch_path,
    earlier_batches,
    latest_per_key,
    prefix_max,
    previous_state,
    read_batches,
    run_to_completion,
    write_batch,
)

LOG_LINES_SCHEMA = T.StructType(
    [
        T.StructField("log_file", T.StringType()),
        T.StructField("landed_at", T.TimestampNTZType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]
)
EVENT_LOG_SCHEMA = T.StructType(
    schemas.STAGING_EVENTS.schema.fields + [T.StructField("log_file", T.StringType())]
)

# Event ids of batch n are n * 2**32 + position, so ids never collide across
# batches and a replayed batch assigns the same ids again.
BATCH_ID_SHIFT = 32


def _source(spark: SparkSession, landing: str, schema: T.StructType, max_files: int) -> DataFrame:
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files).parquet(landing)


# Raw lines -> staging -------------------------------------------------------

def stream_staging_events(spark: SparkSession, landing: str, fields, out: str, checkpoint: str, max_files: int = 1):
    """Load landing log-line files into staging events and a quarantine, exactly once."""

    def load(batch: DataFrame, batch_id: int) -> None:
        parsed = materialized(parse_log_lines(batch, fields), "parsed_log")
        loaded = parsed.where(F.col("_reason").isNull()).drop("_reason", "_field")
        numbered = assign_identity(loaded, identity_order(), "songplay_id", seed=batch_id << BATCH_ID_SHIFT)
        write_batch(numbered.select("log_file", "line_no", *schemas.STAGING_EVENTS.columns), f"{out}/staging_events", batch_id)
        write_batch(log_quarantine(parsed), f"{out}/quarantine", batch_id)

    stream = _source(spark, landing, LOG_LINES_SCHEMA, max_files)
    return run_to_completion(stream.writeStream.foreachBatch(load), checkpoint)


def staging_events_result(spark: SparkSession, out: str) -> DataFrame:
    cols = ["log_file", "line_no", *schemas.STAGING_EVENTS.columns]
    return read_batches(spark, f"{out}/staging_events").select(*cols)


# Hourly plays -------------------------------------------------------------

def stream_hourly_plays(spark: SparkSession, landing: str, out: str, checkpoint: str, max_files: int = 1):
    """Running plays per (hour, user) in the state store; each batch's changed counts go to a changelog."""
    stream = _source(spark, landing, EVENT_LOG_SCHEMA, max_files)
    per_user_hour = (
        stream.where((F.col("page") == PLAY_PAGE) & F.col("ts").isNotNull())
        .groupBy(utc_hour_start("ts").alias("window_start"), "user_id")
        .agg(F.count(F.lit(1)).alias("plays"))
    )
    sink = per_user_hour.writeStream.outputMode("update").foreachBatch(
        lambda df, bid: write_batch(df, f"{out}/changes", bid)
    )
    return run_to_completion(sink, checkpoint)


def hourly_plays_result(spark: SparkSession, out: str) -> DataFrame:
    current = latest_per_key(spark, f"{out}/changes", ["window_start", "user_id"])
    return current.groupBy("window_start").agg(
        F.sum("plays").cast("long").alias("plays"), F.count("user_id").alias("listeners")
    )


# Users ---------------------------------------------------------------------

def stream_user_upsert(spark: SparkSession, landing: str, out: str, checkpoint: str, max_files: int = 1):
    """Latest event per user in the state store; changed users go to a changelog."""
    stream = _source(spark, landing, EVENT_LOG_SCHEMA, max_files)
    cols = [c for c in schemas.USERS.columns if c != "user_id"]
    latest = F.max_by(F.struct(*cols), F.struct(F.col("ts").isNotNull(), F.col("ts"), F.col("songplay_id")))
    per_user = stream.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(latest.alias("u"))
    flat = per_user.select("user_id", *[F.col(f"u.{c}").alias(c) for c in cols])
    sink = flat.writeStream.outputMode("update").foreachBatch(lambda df, bid: write_batch(df, f"{out}/changes", bid))
    return run_to_completion(sink, checkpoint)


def user_upsert_result(spark: SparkSession, out: str) -> DataFrame:
    return latest_per_key(spark, f"{out}/changes", ["user_id"]).select(*schemas.USERS.columns)


# Deduplicated fact --------------------------------------------------------

SEEN = T.StructType([T.StructField(c, T.LongType()) for c in ("event_a", "event_b", "songplay_id")])


def _event_keys() -> list[Column]:
    """128 bits that tell events apart; hashes skip nulls, so the null flags go in as well."""
    parts = [*EVENT_IDENTITY, *[F.col(c).isNull() for c in EVENT_IDENTITY]]
    return [F.xxhash64(*parts).alias("event_a"), F.xxhash64(F.lit(1), *parts).alias("event_b")]


def stream_songplays_dedup(spark: SparkSession, landing: str, catalog: DataFrame, out: str, checkpoint: str, max_files: int = 1):
    """Append matched plays of first deliveries only.

    Each batch writes the keys of its plays to ``seen``, 24 bytes a play. Of
    equal plays in a batch the smallest songplay_id counts as the first, and
    plays that an earlier batch has seen are dropped however late they come
    again. Other events never reach the fact, so none of them is remembered.
    """
    stream = _source(spark, landing, EVENT_LOG_SCHEMA, max_files)

    def append(batch: DataFrame, batch_id: int) -> None:
        keys = ["event_a", "event_b"]
        played = plays(batch)
        firsts = played.select(*_event_keys(), "songplay_id").groupBy(*keys).agg(F.min("songplay_id").alias("songplay_id"))
        write_batch(firsts, f"{out}/seen", batch_id)
        own = spark.read.schema(SEEN).parquet(batch_path(f"{out}/seen", batch_id))
        new = own.join(earlier_batches(spark, f"{out}/seen", batch_id, SEEN), keys, "left_anti")
        kept = played.join(new.select("songplay_id"), "songplay_id", "left_semi")
        write_batch(fact_rows(kept.select(*schemas.STAGING_EVENTS.columns), catalog), f"{out}/songplays", batch_id)

    return run_to_completion(stream.writeStream.foreachBatch(append), checkpoint)


def songplays_dedup_result(spark: SparkSession, out: str) -> DataFrame:
    return read_batches(spark, f"{out}/songplays").select(*schemas.SONGPLAYS.columns)


# Daily plays with a one-day allowance -------------------------------------

RUNNING_MAX = T.StructType([T.StructField("max_ts", T.LongType())])


def stream_daily_plays_with_lateness(spark: SparkSession, landing: str, out: str, checkpoint: str, max_files: int = 1):
    """Count plays per day, set aside too-late plays, and emit each day when it closes.

    A play is too late when its ts is more than a day below the largest ts of
    all earlier rows (any page, smaller songplay_id). That running maximum is
    exact per row: the maximum of earlier batches (stored per batch) and of
    earlier rows of the same batch. A day closes once the running maximum is
    a full day past its end; no on-time play can arrive for it afterwards.
    """
    stream = _source(spark, landing, EVENT_LOG_SCHEMA, max_files)

    def process(batch: DataFrame, batch_id: int) -> None:
        prev = previous_state(spark, f"{out}/running_max", batch_id, RUNNING_MAX).first()
        before = prev["max_ts"] if prev is not None else None
        rows = batch.select("songplay_id", "ts", "page").where(F.col("songplay_id").isNotNull())
        ranked = prefix_max(rows, "songplay_id", "ts", "_earlier_max")
        earlier = F.greatest(F.col("_earlier_max"), F.lit(before).cast("long")) if before is not None else F.col("_earlier_max")
        plays = ranked.where((F.col("page") == PLAY_PAGE) & F.col("ts").isNotNull()).withColumn("_m", earlier)
        late = F.col("_m").isNotNull() & (F.col("ts") < F.col("_m") - F.lit(MS_PER_DAY))
        flagged = plays.select(utc_date("ts").alias("day"), "songplay_id", "ts", late.alias("_late"))
        write_batch(flagged.where("_late").drop("_late"), f"{out}/late_plays", batch_id)
        counts = flagged.where(~F.col("_late")).groupBy("day").agg(F.count(F.lit(1)).alias("plays"))
        write_batch(counts, f"{out}/day_counts", batch_id)
        top = batch.agg(F.max("ts")).first()[0]
        new_max = max(v for v in (before, top) if v is not None) if (before is not None or top is not None) else None
        write_batch(spark.createDataFrame([(new_max,)], RUNNING_MAX), f"{out}/running_max", batch_id)
        if new_max is not None:
            closed_now = _closed_days(spark, out, batch_id, before, new_max)
            write_batch(closed_now, f"{out}/closed_days", batch_id)

    return run_to_completion(stream.writeStream.foreachBatch(process), checkpoint)


def _day_end_ms(day_col):
    return (F.unix_date(day_col).cast("long") + 1) * F.lit(MS_PER_DAY)


def _closed_days(spark: SparkSession, out: str, batch_id: int, before, new_max: int) -> DataFrame:
    """Days whose close (end + one day) passed between the previous and the new running maximum."""
    counts = read_batches(spark, f"{out}/day_counts").where(F.col("batch_id") <= batch_id)
    totals = counts.groupBy("day").agg(F.sum("plays").cast("long").alias("plays"))
    closes = _day_end_ms(F.col("day")) + F.lit(MS_PER_DAY)
    now_closed = closes <= F.lit(new_max)
    was_closed = closes <= F.lit(before) if before is not None else F.lit(False)
    return totals.where(now_closed & ~was_closed)


def daily_plays_result(spark: SparkSession, out: str) -> DataFrame:
    """Closed days as emitted, every still-open day at the end of the stream, and late plays per day."""
    counts = read_batches(spark, f"{out}/day_counts").groupBy("day").agg(F.sum("plays").cast("long").alias("plays"))
    late = read_batches(spark, f"{out}/late_plays").groupBy("day").agg(F.count(F.lit(1)).alias("late_plays"))
    both = counts.join(late, "day", "full_outer")
    return both.select(
        "day",
        F.coalesce(F.col("plays"), F.lit(0)).cast("long").alias("plays"),
        F.coalesce(F.col("late_plays"), F.lit(0)).cast("long").alias("late_plays"),
    )


def closed_days_emitted(spark: SparkSession, out: str) -> DataFrame:
    return read_batches(spark, f"{out}/closed_days")


__all__ = [
    "stream_staging_events", "stream_hourly_plays", "stream_user_upsert", "stream_songplays_dedup",
    "stream_daily_plays_with_lateness", "staging_events_result", "hourly_plays_result",
    "user_upsert_result", "songplays_dedup_result", "daily_plays_result",
]
