"""Session-level settings the library relies on.

Everything that must survive the loss of an executor (checkpoints, table
versions, streaming progress) lives under a shared folder. The cluster names it
in ``spark.checkpoint.dir``; the library reads it from the session and only
falls back to a folder under the SQL warehouse when the setting is absent.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
PARTITIONS_CONF = "spark.sql.shuffle.partitions"
SIZE_CONFS = ("spark.sql.files.maxPartitionBytes", "spark.sql.adaptive.advisoryPartitionSizeInBytes")
INPUT_PER_PARTITION = 16 << 20


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Reads ``spark.checkpoint.dir``. When it is unset, the folder
    ``<spark.sql.warehouse.dir>/_playmart`` is used and recorded as the
    session's checkpoint directory, so ``DataFrame.checkpoint()`` works too.
    """
    configured = spark.conf.get(CHECKPOINT_CONF, None)
    if configured:
        _ensure_context_checkpoint(spark, configured)
        return configured.rstrip("/")
    warehouse = spark.conf.get("spark.sql.warehouse.dir", "spark-warehouse")
    fallback = warehouse.rstrip("/") + "/_playmart"
    spark.conf.set(CHECKPOINT_CONF, fallback)
    _ensure_context_checkpoint(spark, fallback)
    return fallback


def _ensure_context_checkpoint(spark: SparkSession, path: str) -> None:
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(path.rstrip("/") + "/rdd")


def fresh_run_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder under the shared folder for one run's outputs."""
    return f"{shared_dir(spark)}/runs/{label}-{uuid.uuid4().hex[:12]}"


def fit_partitions(table: DataFrame) -> DataFrame:
    """Fit the session's partitions to a stored ``table``, and return the table.

    A task sorts or groups a whole partition, so with a fixed number of them
    its memory grows with the table. Afterwards there is at least one shuffle
    partition for every ``INPUT_PER_PARTITION`` bytes of the table's files; a
    larger number that the session has already stays. Where the number had to
    be raised, tasks also read, and adaptive execution merges, no more than
    that at once, unless the session names other sizes: compressed rows take
    many times their size in memory.
    """
    spark = table.sparkSession
    stored = table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    wanted = -(-stored // INPUT_PER_PARTITION)
    if wanted > int(spark.conf.get(PARTITIONS_CONF)):
        spark.conf.set(PARTITIONS_CONF, wanted)
        for size in SIZE_CONFS:
            if spark.conf.get(size, None) is None:
                spark.conf.set(size, INPUT_PER_PARTITION)
    return table


def input_path(source_dir: str, table: str) -> str:
    """Path of an input table stored as ``<source_dir>/<table>.parquet``."""
    return f"{source_dir.rstrip('/')}/{table}.parquet"


def read_input(spark: SparkSession, source_dir: str, table: str):
    """Read one input table of a source folder."""
    return spark.read.parquet(input_path(source_dir, table))


def materialized(df: DataFrame, label: str) -> DataFrame:
    """The same rows, computed once and read back from a new table in the shared folder."""
    folder = fresh_run_dir(df.sparkSession, label)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
