"""Key operators: first row per key, distinct keys, and repeatable row numbering.

All of them avoid putting a whole key, or the whole table, into one task:

* ``first_by_key`` is a hash aggregate of ``min_by`` over a struct ordering
  key, so each map task keeps one candidate per key before the shuffle and a
  hot key costs no more than a cold one.
* ``assign_identity`` numbers rows globally with a balanced range
  partitioning, per-partition counts and a broadcast table of offsets whose
  size is the number of partitions, never the number of rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playmart.functions.columns import order_key


def first_by_key(df: DataFrame, key: str | Sequence[str], order: Column, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per non-null key: the row whose ``order`` value is smallest.

    ``order`` should be a struct built with ``playmart.functions.columns.order_key``
    and must be total over the columns kept, so the chosen row does not depend on
    input order or partitioning.
    """
    keys = [key] if isinstance(key, str) else list(key)
    cols = list(columns) if columns is not None else [c for c in df.columns]
    payload = [c for c in cols if c not in keys]
    keep = df
    for k in keys:
        keep = keep.where(F.col(k).isNotNull())
    agg = keep.groupBy(*keys).agg(F.min_by(F.struct(*payload), order).alias("_first"))
    return agg.select(*keys, *[F.col(f"_first.{c}").alias(c) for c in payload]).select(*cols)


def distinct_keys(df: DataFrame, key: str) -> DataFrame:
    """Distinct values of one column, null included (partial and final hash aggregate)."""
    return df.select(key).distinct()


def join_distinct_keys(df: DataFrame, key: str) -> DataFrame:
    """Rows whose key is non-null.

    Joining a table's distinct keys back to the table matches each keyed row
    exactly once and drops null keys; this is that result without the
    aggregate and the self-join.
    """
    return df.where(F.col(key).isNotNull())


def assign_identity(
    df: DataFrame,
    order: Sequence[Column],
    column: str = "songplay_id",
    seed: int = 0,
    step: int = 1,
    partitions: int | None = None,
) -> DataFrame:
    """Number every row ``seed, seed + step, ...`` in a total order, in parallel.

    1. Range-partition and sort rows by ``order`` (sampled boundaries keep the
       partitions balanced even when one value of the leading column is hot).
    2. Record each row's partition and position, and pin that assignment with a
       reliable checkpoint so a retried task cannot renumber rows.
    3. Count rows per partition, turn the counts into running offsets over a
       table with one row per partition, and broadcast it back.

    ``order`` must be total (unique per row) for the numbers to be repeatable.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("long"), 33))
    )
    from playmart.config import shared_dir

    shared_dir(spark)
    pinned = ranged.checkpoint(eager=True)
    counts = pinned.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"),
    ).fillna(0, subset=["_offset"])
    numbered = pinned.join(F.broadcast(offsets), "_part").withColumn(
        column, F.lit(seed) + (F.col("_offset") + F.col("_pos")) * F.lit(step)
    )
    return numbered.drop("_part", "_pos", "_offset")


__all__ = ["assign_identity", "distinct_keys", "first_by_key", "join_distinct_keys", "order_key"]
