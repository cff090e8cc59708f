"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.text import stored


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node with a link in (``a``, ``b``).

    Each step first links every node's larger neighbours to its smallest neighbour, then its
    smaller neighbours and itself, until all links lead straight to the smallest node.  The
    number of steps grows with the logarithm of the graph's size.  Minima are combined before
    rows move, and every step is stored, so a lost executor repeats one step at most.
    """
    links = stored(links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where("a < b").distinct())
    state = _state(links)
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        larger = both.where("b > a").join(smallest, "a").select(F.col("least").alias("a"), "b").where("a < b").distinct()
        smallest = larger.groupBy("b").agg(F.min("a").alias("least"))
        smaller = larger.join(smallest, "b").select(F.col("least"), F.explode(F.array("a", "b")).alias("b"))
        links = stored(smaller.select(F.col("least").alias("a"), "b").where("a < b").distinct())
        before, state = state, _state(links)
        if state == before:
            break
    return links.select(F.col("b").alias("node"), F.col("a").alias("component")).unionByName(
        links.select(F.col("a").alias("node"), F.col("a").alias("component")).distinct())
