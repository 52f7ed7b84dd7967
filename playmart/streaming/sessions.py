"""Inactivity sessions kept per user as the log arrives.

The per-user state is the user's list of sessions (start, end, events,
plays). Each batch merges the user's new rows into it: new rows become
one-instant sessions, and sessions closer than the gap are merged, which
yields exactly the sessions of all rows seen so far, whatever order they
arrived in. This is the same definition the batch job uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from playmart.plans.star import PLAY_PAGE
from playmart.streaming.changelog import run_to_completion, write_batch
from playmart.streaming.log_streams import EVENT_LOG_SCHEMA, _source
from playmart.streaming.session_state import update_user

OUTPUT_SCHEMA = "user_id long, session_number int, session_start long, session_end long, events long, plays long"
STATE_SCHEMA = "starts array<long>, ends array<long>, events array<long>, plays array<long>"


def stream_sessions(spark: SparkSession, landing: str, out: str, checkpoint: str, max_files: int = 1):
    """Keep every user's sessions current; each batch writes the changed users' sessions."""
    stream = _source(spark, landing, EVENT_LOG_SCHEMA, max_files)
    rows = stream.where(F.col("user_id").isNotNull() & F.col("ts").isNotNull()).select(
        "user_id", "ts", (F.col("page") == PLAY_PAGE).cast("int").alias("is_play")
    ).fillna(0, subset=["is_play"])
    sessions = rows.groupBy("user_id").applyInPandasWithState(
        update_user, OUTPUT_SCHEMA, STATE_SCHEMA, "update", GroupStateTimeout.NoTimeout
    )
    sink = sessions.writeStream.outputMode("update").foreachBatch(
        lambda df, bid: write_batch(df, f"{out}/changes", bid)
    )
    return run_to_completion(sink, checkpoint)


def sessions_result(spark: SparkSession, out: str) -> DataFrame:
    """Each user's sessions as written by the latest batch that changed the user."""
    rows = spark.read.parquet(f"{out}/changes")
    last = rows.groupBy("user_id").agg(F.max("batch_id").alias("batch_id"))
    current = rows.join(last, ["user_id", "batch_id"])
    return current.select(
        "user_id", F.col("session_number").cast("int"), "session_start", "session_end", "events", "plays"
    )
