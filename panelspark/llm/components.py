"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelspark.llm.rows import stored


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (columns a and b).

    The component is its smallest node. Each step links every node's larger
    neighbours to its smallest one, then its smaller neighbours likewise, which
    shortens paths by half or more until only stars are left. Steps are stored,
    so a lost executor costs no more than the running one.
    """
    edges = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .filter("a != b").distinct(), "links")
    mark = None
    while True:
        both = edges.union(edges.select("b", "a")).toDF("u", "v")
        smallest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = (both.join(smallest, "u").filter("v > u").select(F.col("v").alias("a"),
                                                                F.col("m").alias("b")).distinct())
        centre = large.groupBy("a").agg(F.min("b").alias("m"))
        small = (large.join(centre, "a").filter("b != m").select("b", "m").union(centre)
                 .toDF("a", "b").distinct())
        edges = stored(small, "links")
        before, mark = mark, tuple(edges.agg(
            F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first())
        if mark == before:
            return edges.union(edges.select("b", "b").distinct()).toDF("node", "component")
