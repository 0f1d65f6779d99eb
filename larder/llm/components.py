"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm.tables import written


def connected_components(links: DataFrame) -> DataFrame:
    """Label every linked node with the smallest node it can reach.

    ``links`` has two columns of one comparable type. Alternating star steps
    hang each node's neighbours below its smallest one, until the links form
    stars; the number of steps grows with the logarithm of a component's size.
    Links of a node with many neighbours are joined, never gathered in one task.
    Returns ``node, component``; nodes without links are absent.
    """
    a, b = links.columns
    links = links.where(F.col(a) != F.col(b)).select(
        F.greatest(a, b).alias("node"), F.least(a, b).alias("component")).distinct()
    links, before = written(links, "links"), None
    while True:
        both = links.union(links.select("component", "node"))
        least = both.groupBy("node").agg(F.least("node", F.min("component")).alias("least"))
        large = (both.where("component > node").join(least, "node")
                 .select(F.col("component").alias("node"), F.col("least").alias("component")).distinct())
        least = large.groupBy("node").agg(F.min("component").alias("least"))
        small = (large.join(least, "node").select(F.col("component").alias("node"), F.col("least").alias("component"))
                 .union(least.select("node", "least")).where("node != component").distinct())
        links = written(small, "links")
        state = links.agg(F.count("*"), F.count_distinct("node"), F.sum(F.xxhash64("node", "component") % (1 << 40))).first()
        if state == before:
            return links
        before = state
