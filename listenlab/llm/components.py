"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .storage import stored


def components(links: DataFrame) -> DataFrame:
    """node and root, the smallest node of its component, for every node with a link.

    links: columns a and b of one type. Rounds of large-star and small-star steps replace
    links by links to smaller neighbours until each node is linked to its root alone; their
    number grows with the logarithm of the longest path. Each round is written to the shared
    folder.
    """
    small_first = lambda df: df.select(F.least("a", "b").alias("root"), F.greatest("a", "b").alias("node")).where("root < node").distinct()
    now = stored(small_first(links), "links")
    seen = None
    while True:
        # Large star: larger neighbours get linked to the smallest neighbour, or the node itself.
        both = now.select(F.col("node").alias("of"), F.col("root").alias("near")).union(now.select(F.col("root").alias("of"), F.col("node").alias("near")))
        least = both.groupBy("of").agg(F.min("near").alias("least")).select("of", F.least("of", "least").alias("least"))
        large = both.where("near > of").join(least, "of").select(F.col("least").alias("a"), F.col("near").alias("b"))
        large = small_first(large)
        # Small star: a node and its smaller neighbours get linked to the smallest of them.
        least = large.groupBy("node").agg(F.min("root").alias("least"))
        small = large.join(least, "node").select(F.col("least").alias("a"), F.col("root").alias("b")).union(least.select(F.col("least").alias("a"), F.col("node").alias("b")))
        now = stored(small_first(small), "links")
        state = now.agg(F.count("*").alias("n"), F.sum(F.xxhash64("root", "node") % 1000003).alias("sum"), F.countDistinct("node").alias("nodes")).first()
        if state == seen:
            return now
        seen = state
