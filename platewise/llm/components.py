"""Connected components of a table of links, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platewise.llm.storage import saved


def components(links: DataFrame) -> DataFrame:
    """For links (a, b): every linked node with the smallest node it can reach (node, root).

    Each round points every node's neighbours at the smallest of them, until all
    components are stars.  The root itself has no row.  Nothing is collected, and
    a node with very many links is only ever reduced to a minimum or joined.
    """
    apart = lambda df: df.where("a <> b").distinct()
    edges = saved(apart(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))), "links")
    mark = None
    while True:
        found = edges.agg(F.count("*"), F.sum(F.pmod(F.xxhash64("a", "b"), F.lit(1 << 40)))).first()
        if not found[0] or found == mark:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        mark = found
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        large = apart(both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")))
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        joined = large.join(least, "a")
        edges = saved(apart(joined.select("b", "least").union(least.select("a", "least")).toDF("a", "b")), "links")
