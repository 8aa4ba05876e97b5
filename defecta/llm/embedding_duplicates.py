"""Link embeddings of one label by cosine, with random-hyperplane hashing.

In each of several tables, vectors with equal signs against a few random hyperplanes share a
bucket. Cosines are then computed exactly, in double precision, within buckets. A pair is
counted in the first table where it meets. Large buckets are compared in blocks, and a task
returns a count and one link per vector, never the pairs. Equal vectors are compared once.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from defecta.llm.blocks import comparable, deal_out, local_components
from defecta.llm.common import written
from defecta.llm.components import connected_components

MIN_COSINE = 0.93
# A pair at the least cosine shares a table's bucket with probability 0.28, and none of 24 with 0.0004.
TABLES = 24
BITS = 10
BLOCK = 768


def _signatures(vectors: pd.Series) -> pd.Series:
    """One bucket number per table; vectors of one length share their hyperplanes."""
    out = [None] * len(vectors)
    sizes = vectors.map(len)
    for size in sizes.unique():
        at = np.flatnonzero(sizes == size)
        planes = np.random.default_rng(size).normal(size=(size, TABLES * BITS))
        signs = np.stack(vectors.iloc[at].to_list()).astype(float) @ planes > 0
        numbers = signs.reshape(len(at), TABLES, BITS) @ (1 << np.arange(BITS))
        for i, row in zip(at, numbers):
            out[i] = row.astype(np.int32)
    return pd.Series(out)


def _compare(rows: pd.DataFrame, min_cosine: float) -> pd.DataFrame:
    """Links among the vectors of one group, counted unless an earlier table has them.

    Vectors of other lengths than the first's are compared among themselves.
    """
    sizes = rows["embedding"].map(len)
    if sizes.nunique() > 1:
        return pd.concat([_compare(part, min_cosine) for _, part in rows.groupby(sizes)])
    vectors = np.stack(rows["embedding"].to_list()).astype(float)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = (vectors @ vectors.T >= min_cosine) & comparable(rows)
    np.fill_diagonal(linked, False)
    a, b = np.nonzero(linked)
    signatures = np.stack(rows["signatures"].to_list())
    # The first table in which the two meet.
    fresh = (signatures[a] == signatures[b]).argmax(axis=1) == rows["table"].to_numpy()[a]
    copies, ids = rows["copies"].to_numpy(), rows["rep"].to_numpy()
    links = np.bincount(a[fresh], copies[b[fresh]], len(rows)).astype(int)
    found = pd.DataFrame({"rep": ids, "links": links, "other": ids[local_components(linked)]})
    return found[linked.any(axis=1)]


def link_embeddings(embeddings: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """vec_id, n_links, component_id and kept for every row of ``embeddings``.

    n_links counts the other rows of the same label with a cosine of at least
    ``min_cosine``. component_id is the smallest vec_id reachable by links; the row that
    has it is kept. Null labels, null, empty or zero vectors, and vectors with a null or
    non-finite component link with nothing, as do vectors of different lengths. Repeated
    rows are separate vectors. Other columns are ignored.
    """
    vector = F.col("embedding").cast("array<double>")
    usable = (F.col("label").isNotNull() & F.coalesce(F.forall(
        vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))
        & F.exists(vector, lambda x: x != 0))
    rows = embeddings.select("vec_id", "label", vector.alias("embedding"), F.coalesce(usable, F.lit(False)).alias("usable"))
    good = rows.filter("usable")
    distinct = good.groupBy("label", "embedding").agg(F.min("vec_id").alias("rep"), F.count("*").alias("copies"))
    signed = written(distinct.withColumn("signatures", F.pandas_udf(_signatures, "array<int>")("embedding")), "signed")
    tables = signed.select("*", F.posexplode("signatures").alias("table", "number")).withColumn(
        "bucket", F.xxhash64("label", "table", "number", F.size("embedding")))
    met = deal_out(tables, "bucket", "rep", BLOCK)
    found = written(met.groupBy("group").applyInPandas(
        lambda rows: _compare(rows, min_cosine), "rep long, links long, other long"), "cosine-links")
    counts = found.groupBy("rep").agg(F.sum("links").alias("links"))
    parts = connected_components(found.select(F.col("rep").alias("a"), F.col("other").alias("b")))
    classes = (signed.select("label", "embedding", "rep", "copies").join(counts, "rep", "left")
               .join(parts.withColumnRenamed("node", "rep"), "rep", "left")
               .select("label", "embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                       F.coalesce("component", "rep").alias("component_id")))
    linked = good.join(classes, ["label", "embedding"]).select("vec_id", "n_links", "component_id")
    alone = rows.filter("not usable").select("vec_id", F.lit(0).cast("long").alias("n_links"),
                                             F.col("vec_id").alias("component_id"))
    return linked.unionByName(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
