"""Connected components of a graph given as links, by joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pavelab.sources.storage import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Each linked ``node`` with the smallest node of its ``component``.

    ``links`` has two long columns ``a`` and ``b``. Each turn first ties the larger
    neighbours of every node to the smallest node around it, then the smaller
    ones, until only stars are left. Turns grow with the logarithm of the
    longest path. Each turn's links are checkpointed, so lost executors cost no
    more than the present turn.
    """
    links = materialize(links.select("a", "b").where("a != b").distinct())
    before = None
    while True:
        both = links.union(links.select("b", "a"))
        lowest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        large = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        # every link now leads from a node to a smaller one
        least = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(least, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b"))
        links = materialize(small.where("a != b").distinct())
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if now == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = now
