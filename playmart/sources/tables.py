"""Table lifecycle over a table store: create, drop and the two insert forms.

* ``create_tables`` publishes an empty, typed version of each table that does
  not exist yet; existing tables keep their rows.
* ``drop_tables`` unpublishes tables; absent ones are ignored. Create and
  drop are driven by the same list of table specs, so a reset always covers
  the same tables.
* ``insert_by_columns`` appends rows through a column list that may differ
  from the table's column order and from the incoming names;
  ``insert_positional`` appends rows by position. Both cast to the table's
  types and append as a new published version.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart import schemas
from playmart.sources.table_store import TableStore


def create_tables(store: TableStore, specs: Sequence[schemas.TableSpec] = schemas.ALL_TABLES) -> list[str]:
    """Create the missing tables empty; returns the names created."""
    created = []
    for spec in specs:
        if not store.has(spec.name):
            empty = store.spark.createDataFrame([], spec.schema)
            store.write(spec.name, empty, spec.layout_key, spec.buckets)
            created.append(spec.name)
    return created


def drop_tables(store: TableStore, specs: Sequence[schemas.TableSpec] = schemas.ALL_TABLES) -> list[str]:
    """Drop the tables that exist; returns the names dropped."""
    return [spec.name for spec in specs if store.drop(spec.name)]


def _typed(df: DataFrame, spec: schemas.TableSpec) -> DataFrame:
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in spec.schema.fields])


def insert_by_columns(store: TableStore, spec: schemas.TableSpec, columns: Sequence[str], rows: DataFrame) -> int:
    """Append ``rows`` whose i-th column fills table column ``columns[i]``; others are null."""
    if len(columns) != len(rows.columns):
        raise ValueError(f"{len(columns)} target columns for {len(rows.columns)} incoming columns")
    unknown = set(columns) - set(spec.columns)
    if unknown:
        raise ValueError(f"{spec.name} has no column(s) {sorted(unknown)}")
    renamed = rows.toDF(*columns)
    for f in spec.schema.fields:
        if f.name not in columns:
            renamed = renamed.withColumn(f.name, F.lit(None).cast(f.dataType))
    return store.write(spec.name, _typed(renamed, spec), spec.layout_key, spec.buckets, mode="append")


def insert_positional(store: TableStore, spec: schemas.TableSpec, rows: DataFrame) -> int:
    """Append ``rows`` by position: the i-th incoming column fills the i-th table column."""
    if len(rows.columns) != len(spec.columns):
        raise ValueError(f"{spec.name} has {len(spec.columns)} columns, got {len(rows.columns)}")
    return store.write(spec.name, _typed(rows.toDF(*spec.columns), spec), spec.layout_key, spec.buckets, mode="append")
