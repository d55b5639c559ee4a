"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlane.llm.storage import stored


def _pull(edges: DataFrame, downward: bool) -> DataFrame:
    """Tie every node's neighbours (the larger ones, or with `downward` the smaller) to its smallest."""
    if downward:
        near = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    else:
        near = edges.union(edges.select("b", "a"))
    least = near.groupBy(F.col("a").alias("_a")).agg(F.min("b").alias("m")).withColumn("m", F.least("_a", "m"))
    tied = near.join(least, F.col("a") == F.col("_a"))
    if downward:
        pairs = tied.select(F.col("b").alias("a"), F.col("m").alias("b")).union(least.select("_a", "m"))
    else:
        pairs = tied.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return pairs.where("a != b").distinct()


def smallest_reachable(links: DataFrame) -> DataFrame:
    """(node, root) for every node that has a link, root being the smallest node reachable.

    `links` has the columns a and b. Alternating the two pulls turns every component into a
    star around its smallest node, in a number of rounds that grows with the logarithm of
    its size.
    """
    edges = stored(links.select("a", "b").where("a != b").distinct(), "links")
    state = None
    while True:
        mark = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = mark
        edges = stored(_pull(_pull(edges, False), True), "links")
