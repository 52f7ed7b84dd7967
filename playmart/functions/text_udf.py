"""Vectorized text folding for fuzzy matching (runs on executors).

Spark has no Unicode normalization function, so NFC is applied with pandas
on Arrow batches. The module depends only on pandas and the standard
library and is shipped to Python workers by value.
"""

from __future__ import annotations

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import functions as F

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def fold_series(s: pd.Series) -> pd.Series:
    """NFC, lower case, trimmed at both ends, inner white space runs collapsed to one space."""
    return s.str.normalize("NFC").str.lower().str.strip().str.replace(r"\s+", " ", regex=True)


fold_text = F.pandas_udf(fold_series, "string")
