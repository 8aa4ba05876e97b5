"""Runs of consecutive days ("gaps and islands") and validity intervals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def day_runs(df: DataFrame, keys: Sequence[str], day: str,
             start: str = "start_date", end: str = "end_date") -> DataFrame:
    """Maximal runs of consecutive calendar days per key.

    Repeated (key, day) rows count once. Within a key, ``day - dense_rank``
    is constant exactly along a run of consecutive days, so one window
    sort per key and one aggregation give every run. NULL key values form
    their own key.
    """
    keys = list(keys)
    days = df.select(*keys, F.col(day).alias("_day")).distinct()
    w = Window.partitionBy(*keys).orderBy("_day")
    tagged = days.withColumn("_run", F.date_sub(F.col("_day"), F.row_number().over(w).cast("int")))
    return (tagged.groupBy(*keys, "_run")
            .agg(F.min("_day").alias(start), F.max("_day").alias(end))
            .drop("_run"))


def next_change(df: DataFrame, keys: Sequence[str], on: str, name: str) -> DataFrame:
    """Add the key's next greater ``on`` value (NULL for the latest) as ``name``."""
    w = Window.partitionBy(*keys).orderBy(on)
    return df.withColumn(name, F.lead(F.col(on)).over(w))
