"""Groups of things that are linked, directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``: the smallest node that each node of ``links`` (columns ``a`` and ``b``) is linked with.

    Nodes can be of any type that has an order.  Two steps take turns until nothing changes: a node's larger
    neighbours are linked to its smallest one instead of to itself, then its smaller neighbours are.  Each is a
    grouped minimum and a join, so the neighbours of a hub are never gathered, and the number of rounds grows
    with the logarithm of the longest chain.  Rows with a null or with one node twice link nothing.
    """
    now = links.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).where("a IS NOT NULL AND b IS NOT NULL")
    now, seen = checkpoint(now.where("high <> low").distinct()), None
    while (state := tuple(now.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first())) != seen:
        seen = state
        around = now.unionByName(now.select(F.col("low").alias("high"), F.col("high").alias("low")))
        least = around.groupBy("high").agg(F.least(F.min("low"), F.col("high")).alias("root"))
        larger = around.join(least, "high").where("low > high").select(F.col("low").alias("high"), F.col("root").alias("low")).distinct()
        least = larger.groupBy("high").agg(F.min("low").alias("root"))
        smaller = larger.join(least, "high").where("low <> root").select(F.col("low").alias("high"), F.col("root").alias("low"))
        now = checkpoint(smaller.unionByName(least.select("high", F.col("root").alias("low"))).distinct())
    pairs = now.select(F.col("high").alias("node"), F.col("low").alias("root"))
    return pairs.unionByName(now.select(F.col("low").alias("node"), F.col("low").alias("root")).distinct())
