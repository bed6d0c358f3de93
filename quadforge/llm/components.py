"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .text import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """Every node of ``edges`` (columns ``a``, ``b``, long) with the smallest node it can reach.

    Alternates two steps until the edges stop changing: each node links its
    larger neighbours to its smallest neighbour, then its smaller neighbours
    to the smallest.  Both are a grouped minimum and a join, so a hub's
    neighbours are never gathered in one place.  Each round is written to the
    shared folder.  Self-links and repeated edges are allowed; no edges give
    no rows.  Returns ``node``, ``root``.
    """
    now = stored(
        edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u IS NOT NULL").distinct(),
        "components", "edges",
    )
    state = _digest(now)
    while state[0]:
        both = now.where("u <> v").unionByName(now.where("u <> v").select(F.col("v").alias("u"), F.col("u").alias("v")))
        low = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.join(low, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        low = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(low, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        loops = now.where("u = v")
        now = stored(small.unionByName(low.select("u", F.col("m").alias("v"))).unionByName(loops).distinct(),
                     "components", "round")
        before, state = state, _digest(now)
        if state == before:
            break
    linked = now.where("u <> v")
    return (
        linked.select(F.col("u").alias("node"), F.col("v").alias("root"))
        .unionByName(linked.select(F.col("v").alias("node"), F.col("v").alias("root")))
        .unionByName(now.where("u = v").select(F.col("u").alias("node"), F.col("u").alias("root"))
                     .join(linked.select(F.col("u").alias("node")), "node", "left_anti"))
        .distinct()
    )


def _digest(edges: DataFrame) -> tuple:
    """A count and an order-free fingerprint, equal for equal sets of edges."""
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v")), F.bit_xor(F.xxhash64("v", "u"))).first())
