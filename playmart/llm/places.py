"""Positions of rows within groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playmart.config import materialized

#: SQL for a row's position in its group, from 0, once rows and stretches are joined.
POSITION = "_before + _row - _first"


def stretches(rows: DataFrame, group: Sequence[str], order: Sequence[Column]) -> tuple[DataFrame, DataFrame]:
    """Sort rows by group and order, and sum up where each group's stretches start.

    A group may span many partitions; each keeps one stretch of it. Returns the
    sorted rows with ``_part`` and ``_row``, and one row per stretch with
    ``_first``, ``_before`` (rows of the group in earlier partitions) and
    ``_members`` (rows of the whole group). Joined on ``["_part", *group]``,
    they give ``POSITION``. The group's columns must not be null.
    """
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = [*map(F.col, group), *order]
    # Range bounds are sampled first, so what the rows cost is paid once by writing them.
    ranged = materialized(rows, "unsorted").repartitionByRange(parts, *keys).sortWithinPartitions(*keys)
    placed = materialized(ranged.withColumns({"_part": F.spark_partition_id(), "_row": F.monotonically_increasing_id()}), "sorted")
    whole = Window.partitionBy(*group)
    found = placed.groupBy("_part", *group).agg(F.count("*").alias("_n"), F.min("_row").alias("_first"))
    before = F.coalesce(F.sum("_n").over(whole.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return placed, found.withColumns({"_before": before, "_members": F.sum("_n").over(whole)}).drop("_n")
