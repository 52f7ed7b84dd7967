"""Data checks that stand in for NOT NULL and PRIMARY KEY constraints.

Parquet tables accept neither constraint, so they are enforced as distributed
queries over the rows about to be written. Each check is one aggregate whose
result has one row per column or per offending key value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class ConstraintError(ValueError):
    """A table about to be written breaks a required-column or key constraint."""


def null_counts(df: DataFrame, table: str, columns: Sequence[str]) -> DataFrame:
    """One row per column: ``(table_name, column_name, null_count)``."""
    agg = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    return agg.unpivot([], list(columns), "column_name", "null_count").select(
        F.lit(table).alias("table_name"), "column_name", F.col("null_count").cast("long")
    )


def duplicate_keys(df: DataFrame, table: str, key: str) -> DataFrame:
    """One row per key value that is null or occurs more than once."""
    counted = df.groupBy(key).agg(F.count(F.lit(1)).alias("row_count"))
    return counted.where(F.col(key).isNull() | (F.col("row_count") > 1)).select(
        F.lit(table).alias("table_name"),
        F.col(key).cast("string").alias("key_value"),
        F.col("row_count").cast("long"),
    )


def profile(df: DataFrame, key: str | None, required: Sequence[str]) -> dict:
    """Row count, null counts of ``required`` and key problems, in one aggregation job.

    With a key, rows are first grouped by it (partial aggregation keeps a hot
    key to one row per task before the shuffle); the second, tiny aggregate
    adds the groups up.
    """
    others = [c for c in required if c != key]
    if key is None:
        row = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.count_if(F.col(c).isNull()).alias(c) for c in others]).first()
        return {"rows": int(row["_rows"]), "nulls": {c: int(row[c]) for c in others if row[c]}, "null_keys": 0, "repeated_keys": 0}
    groups = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"), *[F.count_if(F.col(c).isNull()).alias(c) for c in others])
    zero = F.lit(0)
    row = groups.agg(
        F.coalesce(F.sum("_n"), zero).alias("_rows"),
        F.coalesce(F.sum(F.when(F.col(key).isNull(), F.col("_n"))), zero).alias("_null_keys"),
        F.coalesce(F.sum(F.when(F.col(key).isNotNull() & (F.col("_n") > 1), F.col("_n"))), zero).alias("_repeated"),
        *[F.coalesce(F.sum(c), zero).alias(c) for c in others],
    ).first()
    nulls = {c: int(row[c]) for c in others if row[c]}
    if key in required and row["_null_keys"]:
        nulls = {key: int(row["_null_keys"]), **nulls}
    return {"rows": int(row["_rows"]), "nulls": nulls, "null_keys": int(row["_null_keys"]), "repeated_keys": int(row["_repeated"])}


def raise_on_problems(problems: dict, table: str, key: str | None) -> None:
    messages = [f"{table}.{c}: {n} null value(s)" for c, n in problems["nulls"].items()]
    if problems["null_keys"] and key not in problems["nulls"]:
        messages.append(f"{table}.{key}: {problems['null_keys']} null key(s)")
    if problems["repeated_keys"]:
        messages.append(f"{table}.{key}: {problems['repeated_keys']} row(s) share a repeated key")
    if messages:
        raise ConstraintError("; ".join(messages))


def enforce(df: DataFrame, table: str, key: str | None, required: Sequence[str]) -> int:
    """Raise ``ConstraintError`` naming the table, column and bad-row count; else return the row count."""
    problems = profile(df, key, required)
    raise_on_problems(problems, table, key)
    return problems["rows"]


def orphan_count(from_df: DataFrame, from_column: str, to_df: DataFrame, to_column: str) -> DataFrame:
    """``(checked_rows, orphan_rows)`` for one reference; a null counts as an orphan.

    The referenced keys are reduced to distinct values before the left join,
    so a referenced table with repeated keys cannot multiply rows.
    """
    keys = (
        to_df.select(F.col(to_column).alias("_ref"))
        .where(F.col("_ref").isNotNull())
        .distinct()
        .withColumn("_found", F.lit(True))
    )
    refs = from_df.select(F.col(from_column).alias("_ref"))
    return refs.join(keys, "_ref", "left").agg(
        F.count(F.lit(1)).alias("checked_rows"),
        F.count_if(F.col("_found").isNull()).alias("orphan_rows"),
    )
