"""Connected components of a table of links, by alternating star contraction.

Each pass joins and groups the remaining links; hubs are absorbed by partial
aggregation and by the splitting of skewed joins. The number of passes grows
with the logarithm of the longest chain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.store import stored


def large_star(links: DataFrame) -> DataFrame:
    """Link every greater neighbour of a node to the least one around it."""
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
    return both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).filter("a != b").distinct()


def small_star(links: DataFrame) -> DataFrame:
    """Link a node's smaller neighbours, and itself, to the least of them."""
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    moved = links.join(least, "a").filter("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.union(least.select("a", F.col("least").alias("b"))).distinct()


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its least node) for every linked node.

    ``links`` has the columns ``a`` and ``b``; order, repeats and loops do not
    matter. Nodes without links, and nulls, are not in the result.
    """
    links = links.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    seen = None
    while True:
        links = stored(small_star(large_star(links)), "components")
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        seen = state
