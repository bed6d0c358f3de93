"""Merkle trees over the rows of a table, so that any row can be proved to belong to a published root.

The rows of each group form a tree of their own, in a given order; what remains of each tree (its top) is a
leaf of one more tree, whose top is the root.  A run of up to ``arity`` consecutive nodes becomes one parent,
the hash of their digests in order, until a single node is left.  Every level is one table: its nodes find
their siblings by joining the table with itself on shifted slots, and the first node of each run then gives
the parent.  Paths are handed down from the root the same way, so no task ever holds a tree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .text import stored

_STEP = "array<struct<before:string,after:string>>"


def digest(*values: Column) -> Column:
    """SHA-256 of the values' texts in order, as lower-case hex.  Each counts with its size in bytes; a null is ``-``."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def folded(leaf: Column, path: Column) -> Column:
    """The root that a leaf's digest and its path lead to."""
    return F.aggregate(path, leaf, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def siblings(path: Column) -> Column:
    """The digests on a path, from the leaf's level up and left to right, as one text."""
    return F.array_join(F.transform(path, lambda step: F.concat(step["before"], step["after"])), "")


def prove(rows: DataFrame, leaf: str, group: str, order: list[str], arity: int = 2) -> DataFrame:
    """Every row with its proof: ``row`` (all columns of ``rows``), ``subroot``, ``root`` and ``path``.

    ``leaf`` holds each row's digest (see :func:`digest`; a null counts as an empty text).  Rows with the same
    ``group`` form a tree, in ascending ``order`` with nulls first; rows equal in ``order`` follow their digests.
    Groups are in ascending order too, the null group first.  Repeated rows are leaves of their own, and an
    empty table gives no rows.  ``path`` has the siblings before and after the row's branch at every level, so that
    ``folded(leaf, path)`` is ``root``.
    """
    leaves = rows.select(
        F.struct(F.col(f"`{group}`").alias("group")).alias("tree"), F.struct(*[F.col(f"`{c}`") for c in order]).alias("key"),
        F.coalesce(F.col(f"`{leaf}`"), F.lit("")).alias("digest"), F.struct(*[F.col(f"`{c}`") for c in rows.columns]).alias("row"))
    levels, tops = _climb(_placed(leaves), arity)
    above = tops.select(F.struct(F.lit(0).alias("group")).alias("tree"), F.col("tree").alias("key"), "digest", F.struct("tree", "digest").alias("row"))
    upper, root = _climb(_placed(above), arity)
    found = _descend(upper, root.select("tree", "slot", F.col("digest").alias("root"), F.lit(None).cast("string").alias("subroot"),
                                        F.array().cast(_STEP).alias("path")), arity)
    start = found.select("row.tree", F.lit(0).cast("long").alias("slot"), "root", F.col("row.digest").alias("subroot"), "path")
    return _descend(levels, stored(start, "merkle", "tops"), arity).select("row", "subroot", "root", "path")


def _placed(leaves: DataFrame) -> DataFrame:
    """The leaves with their ``slot`` in their tree and its size ``n``.

    Rows are sorted over all tasks and numbered within each; a table with one row for each task and tree then
    gives where the task's rows of that tree begin.
    """
    ordered = leaves.repartitionByRange("tree", "key", "digest").sortWithinPartitions("tree", "key", "digest")
    ordered = stored(ordered.drop("key").withColumn("number", F.monotonically_increasing_id()), "merkle", "leaves")
    part = F.shiftright("number", 33).alias("part")
    runs = ordered.groupBy("tree", part).agg(F.min("number").alias("first"), F.count("*").alias("size"))
    tree = Window.partitionBy("tree")
    before = F.sum("size").over(tree.orderBy("part")) - F.col("size")
    runs = runs.select("tree", "part", (before - F.col("first")).alias("shift"), F.sum("size").over(tree).alias("n"))
    return ordered.withColumn("part", part).join(runs, ["tree", "part"]).withColumn("slot", F.col("number") + F.col("shift")).drop("part", "number", "shift")


def _climb(nodes: DataFrame, arity: int) -> tuple[list[DataFrame], DataFrame]:
    """Every level's nodes with the siblings before and after them, from the leaves up, and the top of each tree."""
    levels, place = [], F.col("slot") % arity
    nodes = stored(nodes, "merkle", "nodes")
    size = nodes.agg(F.max("n")).first()[0] or 1
    while size > 1 or not levels:
        level, others = nodes, []
        for shift in range(1, arity):
            # The node ``shift`` places further in the run, counted round; for pairs that is the slot with its last bit flipped.
            slot = F.col("slot").bitwiseXOR(1) if arity == 2 else F.col("slot") - place + (place + arity - shift) % arity
            level = level.join(nodes.select("tree", slot.alias("slot"), F.col("digest").alias(f"other{shift}")), ["tree", "slot"], "left")
            others.append(F.coalesce(f"other{shift}", F.lit("")))
        side = lambda inside: F.concat(*[F.when((place + i < arity) == inside, o).otherwise("") for i, o in enumerate(others, 1)])
        level = stored(level.select(*nodes.columns, side(False).alias("before"), side(True).alias("after")), "merkle", "level")
        levels.append(level)
        # A tree with one node is complete and goes up unchanged.
        parent = F.when(F.col("n") == 1, F.col("digest")).otherwise(F.sha2(F.concat("digest", "after"), 256))
        nodes = level.where(place == 0).select(
            "tree", F.expr(f"slot DIV {arity}").alias("slot"), F.expr(f"(n + {arity - 1}) DIV {arity}").alias("n"), parent.alias("digest"))
        size = -(-size // arity)
    return levels, nodes


def _descend(levels: list[DataFrame], above: DataFrame, arity: int) -> DataFrame:
    """The leaves with what ``above`` has for their tree, their own siblings added to its ``path`` at every level."""
    for level in reversed(levels):
        step = F.when(F.col("n") > 1, F.array(F.struct("before", "after"))).otherwise(F.array().cast(_STEP))
        above = level.withColumn("child", F.col("slot")).withColumn("slot", F.expr(f"slot DIV {arity}")).join(above, ["tree", "slot"]).select(
            "tree", F.col("child").alias("slot"), *(["row"] if "row" in level.columns else []), "root", "subroot",
            F.concat(step, "path").alias("path"))
    return above
