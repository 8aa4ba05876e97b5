"""Ordering within partitions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def order_history(df: DataFrame, by: Sequence[str], on: str) -> DataFrame:
    """Co-locate each key's history and sort it by time within each partition.

    One shuffle on ``by``; no global sort. Useful before writing a history
    table that later per-key scans read in order.
    """
    return df.repartition(*by).sortWithinPartitions(*by, on)
