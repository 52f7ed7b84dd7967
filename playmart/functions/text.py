"""Text normalisation for matching play text against catalog text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from playmart.functions.columns import as_column


def trim_lower(c) -> Column:
    """Lower case with blanks trimmed at both ends."""
    return F.lower(F.trim(as_column(c)))


def fold_text(c) -> Column:
    """Unicode NFC, lower case, trimmed, inner white space collapsed (an Arrow-batched pandas UDF)."""
    from playmart.functions.text_udf import fold_text as _fold

    return _fold(as_column(c))
