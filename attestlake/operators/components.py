"""Connected components of a distributed graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from attestlake.sources.scratch import materialise


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each linked node.

    ``links`` has columns ``a`` and ``b`` of one type that has an order. Returns ``node``, ``root``
    for every node that isn't the smallest of its component.

    Every round points each node's larger neighbours, then its smaller ones,
    at the smallest neighbour, until all links lead to a root. Rounds grow
    with the logarithm of the graph. Minima are combined before the shuffle,
    so a node with very many links is no burden, and nothing leaves Spark.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()
    state = None
    while True:
        links = materialise(links)
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if now == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = now

        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        links = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()

        least = links.groupBy("a").agg(F.min("b").alias("m"))
        inner = links.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        links = inner.union(least.select("a", F.col("m").alias("b"))).distinct()
