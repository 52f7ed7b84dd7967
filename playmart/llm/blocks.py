"""Comparing all members of a group in pieces of bounded size."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def block_pairs(rows: DataFrame, key: list[str], member: str, weight: Column, size: int) -> DataFrame:
    """Deal groups out so that any two members meet in one task of bounded size.

    A group whose weights add up to more than ``size`` is cut into blocks, and
    every pair of blocks becomes a group of its own. Adds ``_block`` (the
    row's block) and ``_left`` and ``_right`` (the pair of blocks); group by
    ``[*key, "_left", "_right"]``. Groups of one member are left out.
    """
    totals = rows.groupBy(*key).agg(F.count("*").alias("_members"), F.ceil(F.sum(weight) / size).cast("int").alias("_blocks")).where("_members > 1")
    dealt = rows.join(totals, key).withColumn("_block", F.pmod(F.xxhash64(member), F.col("_blocks")).cast("int"))
    met = dealt.withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
    return met.select("*", F.least("_block", "_other").alias("_left"), F.greatest("_block", "_other").alias("_right")).drop("_members", "_blocks", "_other")


def smallest_linked(ids: np.ndarray, linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric link matrix, the smallest id it reaches through links."""
    least = ids.copy()
    while True:
        offered = np.where(linked, least[None, :], least[:, None]).min(axis=1)
        if (offered == least).all():
            return least
        least = offered
