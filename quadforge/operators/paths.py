"""Property paths: inverse, sequence, alternative and transitive closure.

Closures run as a breadth-first frontier loop: each round joins the newest
pairs with the edges, removes pairs already known with an anti join, and adds
the rest with their hop count.  A pair is first found at its least hop count,
and the loop ends when a round finds nothing new, so cycles terminate.  Each
round's state is checkpointed to the shared folder to cut the lineage.
"""

from __future__ import annotations

from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint
from .skew import salted_join


def edges(triples: DataFrame, predicate: str) -> DataFrame:
    """(x, y) for each distinct statement ``x predicate y``."""
    return triples.where(F.col("p") == predicate).select(F.col("s").alias("x"), F.col("o").alias("y")).distinct()


def inverse(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.col("y").alias("x"), F.col("x").alias("y"))


def sequence(first: DataFrame, second: DataFrame, hot_safe: bool = False) -> DataFrame:
    """``first/second``: pairs (x, z) with a middle node; one row per (x, mid, z).

    With ``hot_safe`` a middle node shared by a large share of the pairs is
    split over many tasks (see :mod:`quadforge.operators.skew`).
    """
    a = first.select(F.col("x"), F.col("y").alias("mid"))
    b = second.select(F.col("x").alias("mid"), F.col("y").alias("z"))
    joined = salted_join(a, b, "mid") if hot_safe else a.join(b, on="mid")
    return joined.select("x", "mid", "z")


def alternative(*pairs: DataFrame) -> DataFrame:
    return pairs[0].unionByName(*pairs[1:]) if len(pairs) > 1 else pairs[0]


def _compose(left: DataFrame, right: DataFrame) -> DataFrame:
    """(x, z, h1 + h2) for (x, y, h1) in ``left`` and (y, z, h2) in ``right``, least hops per pair."""
    a = left.select("x", F.col("y").alias("mid"), F.col("hops").alias("h1"))
    b = right.select(F.col("x").alias("mid"), "y", F.col("hops").alias("h2"))
    return a.join(b, on="mid").groupBy("x", "y").agg(F.min(F.col("h1") + F.col("h2")).alias("hops"))


def closure(pairs: DataFrame, max_rounds: int = 64) -> DataFrame:
    """Transitive closure ``path+`` of (x, y) pairs with the least number of hops.

    Path doubling: the closure R is the least fixpoint of R = E + R.R, where
    composing adds hop counts and each pair keeps its least count.  Each round
    composes only the pairs that are new or got shorter in the previous round
    with the whole closure (on both sides), so a chain of length L needs about
    log2(L) + 1 rounds instead of L.  A round is one checkpointed job for the
    merged closure plus a count over it; the loop ends when neither the number
    of pairs nor the total of their hops changes, so cycles terminate.
    Returns (x, y, hops).
    """
    spark = pairs.sparkSession
    known = checkpoint(pairs.select("x", "y").distinct().withColumn("hops", F.lit(1)), spark)
    delta = known
    size = known.agg(F.count(F.lit(1)).alias("n"), F.sum("hops").alias("h")).first()
    for _ in range(max_rounds):
        found = _compose(delta, known).unionByName(_compose(known, delta))
        merged = checkpoint(known.unionByName(found).groupBy("x", "y").agg(F.min("hops").alias("hops")), spark)
        new_size = merged.agg(F.count(F.lit(1)).alias("n"), F.sum("hops").alias("h")).first()
        if (new_size["n"], new_size["h"]) == (size["n"], size["h"]):
            return merged
        old = known.select("x", "y", F.col("hops").alias("old_hops"))
        delta = merged.join(old, on=["x", "y"], how="left").where(
            F.col("old_hops").isNull() | (F.col("hops") < F.col("old_hops"))).drop("old_hops")
        known, size = merged, new_size
    raise RuntimeError(f"closure did not settle in {max_rounds} rounds")


def reachable(pairs: DataFrame, seeds: DataFrame) -> DataFrame:
    """Nodes reachable from ``seeds`` (column ``x``) over ``pairs`` by one or more steps.

    A breadth-first frontier loop: each round joins the newest nodes with the
    edges and keeps those not reached before, so each node is found at its
    least number of hops.  Only the new nodes of a round are checkpointed;
    the nodes known so far are the union of those checkpoints.  Returns
    (x, y, hops) with ``x`` the seed.
    """
    spark = pairs.sparkSession
    step = checkpoint(pairs.select("x", "y").distinct(), spark)
    frontier = checkpoint(step.join(seeds.select("x").distinct(), on="x", how="left_semi")
                          .withColumn("hops", F.lit(1)), spark)
    levels = [frontier]
    for hops in count(2):
        known = reduce(lambda a, b: a.unionByName(b), [lv.select("x", "y") for lv in levels])
        nxt = (
            frontier.select("x", F.col("y").alias("mid"))
            .join(step.select(F.col("x").alias("mid"), "y"), on="mid")
            .select("x", "y")
            .distinct()
            .join(known, on=["x", "y"], how="left_anti")
            .withColumn("hops", F.lit(hops))
        )
        nxt = checkpoint(nxt, spark)
        if nxt.isEmpty():
            break
        levels.append(nxt)
        frontier = nxt
    return reduce(lambda a, b: a.unionByName(b), levels)


def path(triples: DataFrame, steps: list, repeat: str | None = None) -> DataFrame:
    """Pairs (x, y) linked by a property path over a triples DataFrame.

    ``steps`` is a sequence; each step is a predicate IRI, ``"^" + IRI`` for
    its inverse, or a list of such for an alternative.  ``repeat`` is None
    (the sequence once), ``"+"`` (one or more times, with the least hops) or
    ``"*"`` (also zero times: every node of the pairs with itself).
    """
    def step_pairs(step):
        options = step if isinstance(step, list) else [step]
        parts = [inverse(edges(triples, o[1:])) if o.startswith("^") else edges(triples, o) for o in options]
        return alternative(*parts).distinct()

    pairs = step_pairs(steps[0])
    for step in steps[1:]:
        pairs = sequence(pairs, step_pairs(step)).select("x", F.col("z").alias("y")).distinct()
    if repeat is None:
        return pairs
    reach = closure(pairs)
    if repeat == "+":
        return reach
    nodes = pairs.select("x").unionByName(pairs.select(F.col("y").alias("x"))).distinct()
    zero = nodes.select("x", F.col("x").alias("y"), F.lit(0).alias("hops"))
    return zero.unionByName(reach.where(F.col("x") != F.col("y")))
