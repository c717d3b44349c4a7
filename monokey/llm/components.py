"""Connected components of a graph given as links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monokey.llm.texts import stored


def _large_star(links: DataFrame) -> DataFrame:
    """Tie each node's larger neighbours to the least node around it."""
    both = links.union(links.select("b", "a"))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))


def _small_star(links: DataFrame) -> DataFrame:
    """Tie each node and its smaller neighbours to the least of them."""
    least = links.groupBy("a").agg(F.min("b").alias("m"))
    others = links.join(least, "a").filter("b > m").select("b", "m")
    return others.union(least.select("a", "m")).toDF("a", "b").distinct()


def components(links: DataFrame) -> DataFrame:
    """(node, component) of every linked node; a component is named by its least node.

    ``links`` has two columns of nodes, in any order and possibly repeated.  Star
    contraction: the rounds grow with the logarithm of the longest path.
    """
    a, b = links.columns
    links = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).filter("a > b").distinct()
    links, before = stored(links, "links"), None
    while (now := tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())) != before:
        before = now
        links = stored(_small_star(_large_star(links)), "links")
    return links.toDF("node", "component")
