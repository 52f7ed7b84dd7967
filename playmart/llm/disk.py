"""Keeping the disks of the executors free between the steps of long jobs."""

from __future__ import annotations

import gc

from pyspark.sql import SparkSession


def free_finished_shuffles(spark: SparkSession) -> None:
    """Have Spark delete the shuffle files that no plan in use can read any more.

    Spark deletes them once the driver's JVM has collected their plans. A driver
    with memory to spare may not do that for half an hour, while large steps
    pile up their files. Plans still referred to keep theirs.
    """
    gc.collect()  # Python objects that nothing uses hold on to their plans as well
    spark.sparkContext._jvm.System.gc()
