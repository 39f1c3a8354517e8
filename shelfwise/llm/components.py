"""Connected components of a large graph, by joins over its edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.common import stored


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node that its edges ``a``, ``b`` lead to.

    Nodes are long integers; a node without an edge is not listed. Each pass ties
    every node's neighbours to the smallest of them, first the larger neighbours and
    then the smaller, which halves distances until only stars are left. Passes are
    written out, so no plan grows and a lost executor costs one pass at most. Joins are
    by sorting: a table of nodes packs well in a file but not in the driver's memory.
    """
    links = edges.where("a <> b").select(F.greatest("a", "b").alias("node"),
                                         F.least("a", "b").alias("root")).distinct()
    before = None
    while True:
        links = stored(links, "links")
        now = tuple(links.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)")))
                    .first())
        if now == before:
            return links
        before = now
        both = links.union(links.select("root", "node")).toDF("node", "other")
        least = both.groupBy("node").agg(F.least("node", F.min("other")).alias("root"))
        larger = (both.join(least.hint("merge"), "node").where("other > node")
                  .select(F.col("other").alias("node"), "root").distinct())
        least = larger.groupBy("node").agg(F.min("root").alias("least"))
        links = (larger.join(least.hint("merge"), "node").where("root <> least")
                 .select(F.col("root").alias("node"), F.col("least").alias("root"))
                 .union(least).distinct())
