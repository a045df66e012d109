"""Connected components of a graph given as links, by joins alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (smallest node reachable) for every node in a link.

    ``links`` has two columns of one ordered type. Links are redirected to ever
    smaller neighbours, alternately at a node's larger and at its smaller ones,
    until each node hangs on the smallest of its component; that takes about as
    many rounds as the logarithm of the longest chain. Each round is written to
    the checkpoint folder. Links from a node to itself and null ends are ignored.
    """
    a, b = links.columns
    down = (links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
            .filter((F.col("u") != F.col("v")))
            .distinct().checkpoint())
    state = _state(down)
    while True:
        both = down.union(down.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy("u").agg(F.least("u", F.min("v")).alias("low"))
        large = (both.join(lowest, "u").filter(F.col("v") > F.col("u"))
                 .select(F.col("v").alias("u"), F.col("low").alias("v")).distinct())
        lowest = large.groupBy("u").agg(F.min("v").alias("low"))
        small = large.join(lowest, "u")
        down = (small.filter(F.col("v") != F.col("low")).select(F.col("v").alias("u"), F.col("low").alias("v"))
                .union(lowest.select("u", F.col("low").alias("v"))).distinct().checkpoint())
        before, state = state, _state(down)
        if state == before:
            break
    roots = down.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return down.select(F.col("u").alias("node"), F.col("v").alias("component")).union(roots)


def _state(links: DataFrame) -> tuple:
    """Changes whenever the set of links does."""
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v")),
                           F.sum(F.hash("u", "v").cast("bigint"))).first())
