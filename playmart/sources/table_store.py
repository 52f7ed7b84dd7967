"""A folder of versioned, bucketed Parquet tables with atomic publication.

Writes never touch the data a reader sees. Each write goes to a new version
folder ``<root>/<table>/<version>/``, laid out by the table's key
(``bucketBy`` + ``sortBy``, so later joins and aggregations on the key need
no shuffle), and is checked there. Only then is one row appended to the
commit log ``<root>/_commits`` (a small Parquet table), which is the moment
the version becomes the table's contents. A write that fails or is stopped
part way leaves the previous version in place and visible; a half-written
folder is never named by a commit, so it is never read.

The commit log also records which run wrote each table, so a stopped run can
be resumed by skipping tables it already committed. Old versions stay in
place; removing them is left to the operator, since the store never deletes
what an earlier run wrote.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

COMMIT_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("version", T.StringType()),
        T.StructField("path", T.StringType()),
        T.StructField("layout_key", T.StringType()),
        T.StructField("buckets", T.IntegerType()),
        T.StructField("run_id", T.StringType()),
        T.StructField("row_count", T.LongType()),
        T.StructField("committed_at", T.LongType()),
        T.StructField("mode", T.StringType()),
    ]
)


class TableStore:
    """Versioned tables under ``root``, registered in the session catalog under ``database``."""

    def __init__(self, spark: SparkSession, root: str, database: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.database = database or "playmart_" + uuid.uuid5(uuid.NAMESPACE_URL, self.root).hex[:12]
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database}`")
        self._log: list[dict] | None = None
        self._held: list[tuple] | None = None

    # Commit log -------------------------------------------------------------

    @property
    def _commit_path(self) -> str:
        return f"{self.root}/_commits"

    def commits(self) -> DataFrame:
        """Every commit so far (empty when nothing was written)."""
        try:
            return self.spark.read.schema(COMMIT_SCHEMA).parquet(self._commit_path)
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], COMMIT_SCHEMA)  # nothing was committed yet

    def _commit_log(self) -> list[dict]:
        """The commit log, read once per store and kept current by this store's writes.

        It holds one small row per published write, so it is read to the
        driver whole.
        """
        if self._log is None:
            self._log = sorted((r.asDict() for r in self.commits().collect()), key=lambda c: c["committed_at"])
        return self._log

    def refresh(self) -> None:
        """Forget the cached commit log (to see commits made by other writers)."""
        self._log = None

    def latest(self) -> dict[str, dict]:
        """The current base commit of each table, as small dicts (one per table)."""
        current: dict[str, dict] = {}
        for c in self._commit_log():
            mode = c.get("mode") or "replace"
            if mode == "replace":
                current[c["table_name"]] = c
            elif mode == "drop":
                current.pop(c["table_name"], None)
        return current

    def appends_since(self, table: str, committed_at: int) -> list[dict]:
        """Append commits of ``table`` made after its current base."""
        return [
            c for c in self._commit_log()
            if c["table_name"] == table and c.get("mode") == "append" and c["committed_at"] > committed_at
        ]

    def committed_in_run(self, run_id: str) -> set[str]:
        return {c["table_name"] for c in self._commit_log() if c["run_id"] == run_id}

    # Reads ------------------------------------------------------------------

    def _catalog_name(self, table: str, version: str) -> str:
        return f"`{self.database}`.`{table}__{version.replace('-', '_')}`"

    def read(self, table: str) -> DataFrame:
        """The committed contents of ``table``; raises ``KeyError`` if never committed.

        A table with appended versions is read in one plain Parquet scan: a
        union of bucketed scans would claim to be partitioned by the layout
        key although a key can stand in several versions.
        """
        commit = self.latest().get(table)
        if commit is None:
            raise KeyError(f"table {table!r} has no committed version under {self.root}")
        current = self._register(commit)
        appended = self.appends_since(table, commit["committed_at"])
        if not appended:
            return current
        return self.spark.read.schema(current.schema).parquet(commit["path"], *[c["path"] for c in appended])

    def has(self, table: str) -> bool:
        return table in self.latest()

    def drop(self, table: str, run_id: str = "") -> bool:
        """Unpublish ``table``: later reads fail until it is written again.

        Only the commit log and the catalog change; the version folders stay,
        since the store never deletes data an earlier run wrote. Returns
        whether the table existed.
        """
        existed = self.has(table)
        if existed:
            self._commit((table, "", "", "", 0, run_id, 0, time.time_ns(), "drop"))
        return existed

    def _register(self, commit: dict) -> DataFrame:
        name = self._catalog_name(commit["table_name"], commit["version"])
        if not self.spark.catalog.tableExists(name.replace("`", "")):
            schema = self.spark.read.parquet(commit["path"]).schema
            cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
            key = commit["layout_key"]
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {name} ({cols}) USING parquet "
                f"CLUSTERED BY (`{key}`) SORTED BY (`{key}`) INTO {commit['buckets']} BUCKETS "
                f"LOCATION '{commit['path']}'"
            )
        return self.spark.table(name)

    # Writes -----------------------------------------------------------------

    def write(
        self,
        table: str,
        df: DataFrame,
        layout_key: str,
        buckets: int | None = None,
        run_id: str = "",
        check: Callable[[DataFrame], int] | None = None,
        mode: str = "replace",
    ) -> int:
        """Write ``df`` as a new version of ``table``, check it, then publish it.

        ``check`` receives the written (not yet published) rows, raises to
        stop publication (the table then keeps its previous contents) and
        returns the row count. ``mode="append"`` publishes the rows in
        addition to the current ones instead of replacing them. Returns the
        number of rows published.
        """
        if buckets is None:
            buckets = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        version = f"v{time.time_ns()}-{uuid.uuid4().hex[:8]}"
        path = f"{self.root}/{table}/{version}"
        name = self._catalog_name(table, version)
        (
            df.repartition(buckets, layout_key)
            .write.format("parquet")
            .bucketBy(buckets, layout_key)
            .sortBy(layout_key)
            .option("path", path)
            .saveAsTable(name)
        )
        written = self.spark.table(name)
        count = check(written) if check is not None else written.count()
        self._commit((table, version, path, layout_key, buckets, run_id, int(count), time.time_ns(), mode))
        return int(count)

    def _commit(self, entry: tuple) -> None:
        log = self._commit_log()
        if self._held is None:
            self._publish([entry])
        else:
            self._held.append(entry)
        log.append(dict(zip(COMMIT_SCHEMA.fieldNames(), entry)))

    def _publish(self, entries: list[tuple]) -> None:
        self.spark.createDataFrame(entries, COMMIT_SCHEMA).coalesce(1).write.mode("append").parquet(self._commit_path)

    @contextmanager
    def published_together(self) -> Iterator[None]:
        """Publish the writes of the ``with`` block in one commit file at its end, or none of them.

        Inside the block this store already reads what it wrote.
        """
        self._commit_log()
        self._held = []
        try:
            yield
            self._publish(self._held)
        except BaseException:
            self.refresh()
            raise
        finally:
            self._held = None
