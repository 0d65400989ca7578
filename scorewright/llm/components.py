"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorewright.llm.storage import discard, stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``links(a, b)``, two longs; ``root`` is the least node.

    Nodes take turns in linking their larger neighbours, then all their smaller ones, to
    the least of their neighbourhood, until nothing changes. Every step keeps the components
    and at most the number of links, and a hub's links are spread by AQE's skew joins.
    """
    links = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        joined = large.join(least, "a")
        small = joined.select("b", "least").where("b <> least").union(joined.select("a", "least")).toDF("a", "b").distinct()
        new = stored(small, "links")
        settled = new.exceptAll(links).isEmpty() and links.exceptAll(new).isEmpty()
        discard(links)
        links = new
        if settled:
            break
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        links.select("b", "b")).distinct()
