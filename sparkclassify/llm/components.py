"""Connected components of a link table, without gathering links in one place.

Alternates two steps on the links until nothing changes: every node links its larger
neighbours to its smallest one, then its smaller neighbours and itself. Each step keeps
the components and brings the links closer to stars around the smallest node, so the
number of rounds grows with the logarithm of the longest chain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkclassify.sources.scratch import materialize


def _star(links: DataFrame, nearest: DataFrame) -> DataFrame:
    """Replaces each link (u, v) by (v, smallest neighbour of u). The smallest neighbours
    are read from a written table, so that Spark can split a node with very many links."""
    nearest = materialize(nearest, label="nearest")
    return (links.join(nearest, "u").select(F.col("v").alias("u"), F.col("least").alias("v"))
            .where("u <> v"))


def component_roots(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node`` and ``root`` (the smallest node it is linked to, over any number of links)
    for every node of the link table that is not a root itself. Links of a node to itself,
    repeated links and links with a NULL end count for nothing."""
    edges = links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
    edges = edges.where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("u") != F.col("v")))
    edges = materialize(edges.distinct(), label="links")
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        nearest = both.groupBy("u").agg(F.min("v").alias("v")).select("u", F.least("u", "v").alias("least"))
        edges = materialize(_star(both.where("v > u"), nearest).distinct(), label="links")
        nearest = edges.groupBy("u").agg(F.min("v").alias("least"))
        edges = materialize(_star(edges, nearest).unionByName(
            nearest.select("u", F.col("least").alias("v"))).distinct(), label="links")
        previous, state = state, edges.agg(
            F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == previous:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
