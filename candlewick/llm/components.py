"""Connected components of a graph that no single machine needs to hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.llm.storage import written


def connected_components(links: DataFrame, max_rounds: int = 60) -> DataFrame:
    """``id, component`` for each end of ``links`` (``a, b``); a component is named by its smallest id.

    Each round points every node, first from above and then from below, at the
    smallest node next to it, until only stars are left. A component of n nodes
    takes about log n rounds. Links that repeat or join a node to itself do no harm.
    """
    down = written(_pairs_down(links.select(F.col("a").alias("u"), F.col("b").alias("v"))), "links")
    before = None
    for _ in range(max_rounds):
        both = down.union(down.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        large = _pairs_down(large)
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).union(least)
        down = written(_pairs_down(small), "links")
        now = tuple(down.agg(F.count("*"), F.expr("bit_xor(xxhash64(u, v))")).first())
        if now == before:
            break
        before = now
    else:
        raise RuntimeError(f"components did not settle in {max_rounds} rounds")
    return down.select(F.col("u").alias("id"), F.col("v").alias("component")).union(down.select("v", "v").distinct())


def _pairs_down(pairs: DataFrame) -> DataFrame:
    """Different pairs from the larger to the smaller id."""
    return pairs.where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct()
