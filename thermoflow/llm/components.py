"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermoflow.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """From links (``a``, ``b``) to (``node``, ``component``): the smallest node each linked node reaches.

    Large-star and small-star steps replace links by links to smaller nodes until only
    stars are left, which takes a number of rounds that grows with the logarithm of the
    graph. Links to null and of a node to itself are ignored. Nodes without links and the
    smallest node of each component are not listed: they are their own components. Every
    round is written to the checkpoint folder.
    """

    def written(links: DataFrame) -> tuple[DataFrame, tuple]:
        links = materialize(links.distinct())
        return links, tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())

    links, before = written(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")))
    while before[0]:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(lowest, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        links, after = written(small.union(lowest))
        if after == before:
            break
        before = after
    return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
