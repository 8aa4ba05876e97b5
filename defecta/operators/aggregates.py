"""Aggregations over product keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distinct_products(df: DataFrame) -> DataFrame:
    """Distinct (group_code, item_code) pairs.

    A hash aggregate that combines map-side, so a group repeated on many
    rows shuffles one row per input partition.
    """
    return df.select("group_code", "item_code").distinct()


def count_copies(df: DataFrame, name: str) -> DataFrame:
    """Distinct rows with their number of copies, NULLs equal.

    Most rows are distinct, so combining them per input file would hold a whole file part in memory.
    They are dealt out by a hash first, in parts of the size that Spark aims at for
    shuffles; Spark also splits a part that many copies make too large.
    """
    dealt = df.withColumn("_hash", F.hash(*df.columns)).hint("rebalance", "_hash")
    return dealt.groupBy(*df.columns).agg(F.count("*").alias(name))
