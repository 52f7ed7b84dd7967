"""Small helpers shared by the column-expression modules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_column(c) -> Column:
    return c if isinstance(c, Column) else F.col(c)


def null_safe_struct(*cols: str) -> Column:
    """A struct of columns, usable as a grouping or join key where nulls equal nulls."""
    return F.struct(*[F.col(c) for c in cols])


def ascending_key(c, nulls_last: bool = True) -> list[Column]:
    """Parts of an ordering key that sort a column ascending with nulls placed."""
    col = as_column(c)
    flag = col.isNull() if nulls_last else col.isNotNull()
    return [flag, col]


def descending_numeric_key(c, nulls_last: bool = True) -> list[Column]:
    """Parts of an ordering key that sort a numeric column descending."""
    col = as_column(c)
    flag = col.isNull() if nulls_last else col.isNotNull()
    return [flag, -col]


def order_key(*parts: list[Column]) -> Column:
    """Combine key parts into one struct whose natural order is the wanted order.

    Structs compare field by field, so ``F.min_by(value, order_key(...))``
    picks the first row under the combined order inside a hash aggregate,
    which pre-aggregates before the shuffle and so copes with hot keys.
    """
    fields = []
    for i, group in enumerate(parts):
        for j, c in enumerate(group):
            fields.append(c.alias(f"k{i}_{j}"))
    return F.struct(*fields)
