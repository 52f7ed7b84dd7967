"""What changed between two loads of the star, for systems that keep a copy of it."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playmart import schemas
from playmart.sources.table_store import TableStore


def _key_text(spec: schemas.TableSpec) -> Column:
    """A key as text; times always have three decimals."""
    text = F.col(spec.key).cast("string")
    if not isinstance(spec.schema[spec.key].dataType, T.TimestampNTZType):
        return text
    return F.concat(F.substring(text, 1, 19), F.lit("."), F.rpad(F.substring(text, 21, 3), 3, "0"))


def _table_changes(spec: schemas.TableSpec, old: DataFrame, new: DataFrame) -> DataFrame:
    columns = sorted(c for c in spec.columns if c != spec.key)
    both = old.select(spec.key, F.struct(*columns).alias("old")).join(new.select(spec.key, F.struct(*columns).alias("new")), spec.key, "full_outer")
    change = F.when(F.col("old").isNull(), "insert").when(F.col("new").isNull(), "delete").otherwise("update")
    differing = F.array_compact(F.array(*[F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), F.lit(c)) for c in columns]))
    changes = both.where(~F.col("old").eqNullSafe(F.col("new"))).select(F.lit(spec.name).alias("table_name"), _key_text(spec).alias("key_value"), change.alias("change"), differing.alias("changed_columns"))
    return changes.withColumn("changed_columns", F.when(F.col("change") == "update", F.col("changed_columns")).otherwise(F.array().cast("array<string>")))


def star_changes(old: TableStore, new: TableStore) -> DataFrame:
    """Every row of the star that only one of the two loads has, or that differs between them.

    Returns ``(table_name, key_value, change, changed_columns)``. ``change`` is
    'insert', 'delete' or 'update'; only updates name their columns. Deleting,
    then inserting and updating the listed keys turns the old star into the new.
    """
    return reduce(DataFrame.unionByName, [_table_changes(spec, old.read(spec.name), new.read(spec.name)) for spec in schemas.STAR_TABLES])
