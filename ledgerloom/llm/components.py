"""Connected components of a large graph of links, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """node and ``component`` (its smallest reachable node) for every node with a link.

    ``links`` has a and b. Every step points neighbours at the smallest node around them, until the
    graph is a set of stars. The number of steps grows with the logarithm of the longest chain.
    """
    links = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        # Larger neighbours of each node move to its smallest neighbour, then smaller ones do.
        large = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        large = large.where("a != b").distinct()
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(low, "a").select(F.explode(F.array(F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("l")).select("l.*")
        done = small.where("a != b").distinct().checkpoint()
        if done.count() == links.count() and done.join(links, ["a", "b"], "left_anti").isEmpty():
            return done.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                done.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        links = done
