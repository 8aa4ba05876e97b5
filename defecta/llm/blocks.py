"""Compare the rows of unevenly sized buckets in tasks of bounded size."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def deal_out(rows: DataFrame, bucket: str, row_id: str, size: int) -> DataFrame:
    """Send each row to the groups in which its bucket's comparisons are dealt out.

    A bucket of more than ``size`` rows is cut into blocks by a hash of ``row_id``, and every
    two blocks meet in one group. Smaller buckets share groups, of about ``size`` rows each.
    Adds group, meeting and block, for ``comparable``; buckets of a single row are left out.
    ``rows`` is read more than once.
    """
    counts = rows.groupBy(bucket).agg(F.count("*").alias("_n")).filter("_n > 1")
    shared = counts.filter(F.col("_n") <= size).agg(F.sum("_n")).first()[0] or 0
    blocks = F.ceil(F.col("_n") / size).cast("int")
    own = F.xxhash64(bucket, "_first", "_second")
    return (rows.join(counts, bucket)
            .withColumn("block", F.pmod(F.xxhash64(row_id, F.lit("block")), blocks).cast("int"))
            .withColumn("_other", F.explode(F.sequence(F.lit(0), blocks - 1)))
            .withColumn("_first", F.least("block", "_other"))
            .withColumn("_second", F.greatest("block", "_other"))
            .withColumn("meeting", own)
            .withColumn("block", F.when(F.col("_first") < F.col("_second"), F.col("block")).otherwise(-1))
            .withColumn("group", F.when(blocks > 1, own).otherwise(F.pmod(F.xxhash64(bucket), F.lit(shared // size + 1))))
            .drop("_n", "_other", "_first", "_second"))


def comparable(rows: pd.DataFrame) -> np.ndarray:
    """Which rows of a group are to be compared: one meeting's, across its two blocks if it has two."""
    meeting, block = rows["meeting"].to_numpy(), rows["block"].to_numpy()
    return (meeting[:, None] == meeting) & ((block[:, None] != block) | (block == -1))


def local_components(linked: np.ndarray) -> np.ndarray:
    """For a symmetric boolean matrix, the smallest index each row is connected to."""
    best = np.arange(len(linked))
    a, b = np.nonzero(linked)
    while True:
        nearest = best.copy()
        np.minimum.at(nearest, a, best[b])
        nearest = nearest[nearest]
        if (nearest == best).all():
            return best
        best = nearest
