"""Connected components of a graph given as a table of links."""

from __future__ import annotations

import pyspark.sql.functions as F
from pyspark.sql import DataFrame

from ledgerline.llm import tables


def connected_components(links: DataFrame) -> DataFrame:
    """Columns ``node`` and ``root``, the smallest node it is linked to, for every node of ``links`` (a, b).

    Large-star and small-star steps alternate until every node points to its
    root.  Both hand each neighbour on to the smallest one, so the number of
    links never grows, and a few rounds do even for long chains.  Every round
    is written to the shared folder.
    """
    links = links.where("a <> b").selectExpr("greatest(a, b) a", "least(a, b) b").distinct()
    seen = None
    while True:
        both = links.unionByName(links.selectExpr("b a", "a b"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).selectExpr("a", "least(a, m) m")
        large = both.join(least, "a").where("b > a").selectExpr("b a", "m b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.inline(F.array(
            F.struct(F.col("a"), F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))))
        links = tables.staged(small.where("a <> b").distinct(), "components")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == seen:
            return links.selectExpr("a node", "b root").unionByName(links.selectExpr("b node", "b root").distinct())
        seen = now
