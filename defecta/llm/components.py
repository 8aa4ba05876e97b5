"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from defecta.llm.common import written


def connected_components(links: DataFrame) -> DataFrame:
    """node and component (its smallest node) for every node of ``links`` (a, b).

    Each round gives every node the neighbour, or itself, that a new random order puts first,
    and merges it into that one. The links left shrink by a constant factor a round, also
    along chains. Every round is written out, so nothing is computed twice or held by the
    driver. Links to null are ignored; links of a node to itself make it a component.
    """
    links = written(links.filter("a is not null and b is not null"), "links")
    nodes = links.select(F.col("a").alias("node")).union(links.select("b")).distinct()
    left = written(links.filter("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
                   .distinct(), "links")
    rounds = []
    while not left.isEmpty():
        rank = lambda c: F.struct(F.xxhash64(c, F.lit(len(rounds))).alias("rank"), F.col(c).alias("node"))
        both = left.unionByName(left.select(F.col("b").alias("a"), F.col("a").alias("b")))
        first = both.groupBy("a").agg(F.min(rank("b")).alias("other"))
        into = written(first.select(F.col("a").alias("node"),
                                    F.least(F.col("other"), rank("a"))["node"].alias("into")), "merges")
        rounds.append(into)
        ends = (left.join(into.select(F.col("node").alias("a"), F.col("into").alias("a2")), "a")
                .join(into.select(F.col("node").alias("b"), F.col("into").alias("b2")), "b"))
        left = written(ends.filter("a2 <> b2").select(F.least("a2", "b2").alias("a"), F.greatest("a2", "b2").alias("b"))
                       .distinct(), "links")
    # From the last round back: where a node went, and where that one went later.
    roots = None
    for into in reversed(rounds):
        if roots is not None:
            later = roots.select(F.col("node").alias("into"), F.col("root").alias("later"))
            into = into.join(later, "into", "left").select("node", F.coalesce("later", "into").alias("root"))
        else:
            into = into.select("node", F.col("into").alias("root"))
        roots = into
    if roots is None:
        return nodes.select("node", F.col("node").alias("component"))
    roots = written(nodes.join(roots, "node", "left").select("node", F.coalesce("root", "node").alias("root")), "roots")
    smallest = roots.groupBy("root").agg(F.min("node").alias("component"))
    return roots.join(smallest, "root").select("node", "component")
