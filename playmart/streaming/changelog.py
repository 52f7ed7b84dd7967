"""Exactly-once sinks and small per-batch state for Structured Streaming jobs.

A micro-batch may run again after a failure, with the same batch id and the
same input. Every sink here therefore writes one folder per batch id,
``<path>/batch_id=<n>``, replacing that folder if it exists; a replay
overwrites its own earlier attempt and never adds rows twice. Readers see
the union of the batch folders, or, for update-mode outputs, the latest row
per key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def batch_path(path: str, batch_id: int) -> str:
    return f"{path.rstrip('/')}/batch_id={batch_id}"


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's rows to its own folder, replacing an earlier attempt."""
    df.write.mode("overwrite").parquet(batch_path(path, batch_id))


def read_batches(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """All rows written by every batch (with a ``batch_id`` column)."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(T.StructType(schema.fields + [T.StructField("batch_id", T.LongType())]))
    return reader.parquet(path)


def latest_per_key(spark: SparkSession, path: str, keys: Sequence[str]) -> DataFrame:
    """For update-mode changelogs: the row of each key from the latest batch that wrote it."""
    rows = spark.read.parquet(path)
    cols = [c for c in rows.columns if c not in keys and c != "batch_id"]
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*cols), F.col("batch_id")).alias("_r"))
    return latest.select(*keys, *[F.col(f"_r.{c}").alias(c) for c in cols])


def previous_state(spark: SparkSession, path: str, batch_id: int, schema: T.StructType) -> DataFrame:
    """The state written by the most recent batch before ``batch_id`` (empty if none).

    Small per-batch state (a high-water mark, a running maximum) is stored
    like any other batch output, so a replayed batch reads the same state it
    read the first time.
    """
    before = earlier_batches(spark, path, batch_id, schema)
    last = before.agg(F.max("batch_id").alias("_b"))
    return before.join(last, before["batch_id"] == last["_b"]).select(*schema.fieldNames())


def earlier_batches(spark: SparkSession, path: str, batch_id: int, schema: T.StructType) -> DataFrame:
    """All rows written by the batches before ``batch_id``, with their ``batch_id`` (empty if none)."""
    with_batch = T.StructType(schema.fields + [T.StructField("batch_id", T.LongType())])
    try:
        rows = spark.read.schema(with_batch).parquet(path)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], with_batch)  # nothing written yet
    return rows.where(F.col("batch_id") < batch_id)


def run_to_completion(query_builder, checkpoint: str):
    """Start a stream over everything available now, wait for it, and return the query."""
    q = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    return q


def prefix_max(df: DataFrame, order: str, value: str, column: str, block: int = 100_000) -> DataFrame:
    """For each row, the maximum of ``value`` over rows with a smaller ``order``.

    Rows are cut into fixed ranges of ``order`` (``block`` wide), so no group
    grows with the data: a running maximum inside each range, plus the
    maximum of all earlier ranges from a table with one row per range.
    ``order`` must be unique.
    """
    blocked = df.withColumn("_blk", F.floor(F.col(order) / block))
    per_block = blocked.groupBy("_blk").agg(F.max(value).alias("_bmax"))
    before = Window.orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_block.select("_blk", F.max("_bmax").over(before).alias("_pmax"))
    inside = Window.partitionBy("_blk").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    local = blocked.withColumn("_lmax", F.max(value).over(inside))
    joined = local.join(offsets, "_blk", "left")
    return joined.withColumn(column, F.greatest("_lmax", "_pmax")).drop("_blk", "_lmax", "_pmax")
