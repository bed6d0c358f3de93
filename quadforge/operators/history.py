"""When statements were in the store, from a base store and an ordered log of transactions.

A transaction takes effect as a whole at its end, and transactions with the same end take effect together.  The
history has one row for each quad and unbroken stay: the end that brought it in and the one that took it out.
A clear can end many stays at once; it is looked up for each pair of a graph and an end at which one of the
graph's quads changed, not for each quad and clear.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpoint
from .skew import copied_if_few
from .updates import QUAD

FIRST, LAST = Window.unboundedPreceding, Window.unboundedFollowing


def along(df: DataFrame, keys: list[str], order: str, function: Callable[[str], Column], value: str, into: str,
          later: bool = False, parts: int = 1000) -> DataFrame:
    """``function`` (``F.sum`` or ``F.min``) of ``value`` over the rows of the same ``keys`` up to each row's ``order``.

    With ``later``, over those after it instead.  ``keys`` must not be null; ``order`` is a whole number.  Each
    key's range is cut into ``parts``: they are summarised first, so a key with most of the rows isn't ordered
    in one task.  Null if there are no such values.
    """
    low, high = df.agg(F.min(order), F.max(order)).first()
    step = ((high or 0) - (low or 0)) // parts + 1
    df = df.withColumn("_part", F.expr(f"(`{order}` - {low or 0}) DIV {step}"))
    others = Window.partitionBy(*keys).orderBy("_part").rowsBetween(*((1, LAST) if later else (FIRST, -1)))
    parts_ = df.groupBy(*keys, "_part").agg(function(value).alias("_own")).withColumn("_others", function("_own").over(others)).drop("_own")
    within = Window.partitionBy(*keys, "_part").orderBy(order).rangeBetween(*((1, LAST) if later else (FIRST, Window.currentRow)))
    both = df.withColumn("_within", function(value).over(within)).join(parts_, [*keys, "_part"])
    merged = F.least("_within", "_others") if function is F.min else F.coalesce(F.col("_within") + F.col("_others"), "_within", "_others")
    return both.withColumn(into, merged).drop("_part", "_within", "_others")


def lifetimes(base: DataFrame, events: DataFrame) -> DataFrame:
    """``g, s, p, o, from_seq, to_seq``: every stay of a quad in the store.

    ``base`` holds canonical quads, and ``events`` canonical change rows of committed transactions with ``end``
    and ``ord``, a struct ending in the clock position and the operation's rank (see
    :func:`.updates.committed_events`).  ``from_seq`` is null for quads of the base and ``to_seq`` for those
    still there.  For any ``x``, the rows with ``from_seq`` null or at most ``x`` and ``to_seq`` null or above
    ``x`` are the store after all ends up to ``x``.
    """
    start = (events.agg(F.min("end")).first()[0] or 0) - 1  # stands for the base
    graph = F.struct("g").alias("graph")  # not null, also for the default graph
    # Clock position and rank as one number, whose maximum needs no sort; calls without a position come first.
    call = F.expr("coalesce(CAST(ord.seq AS decimal(20,0)), CAST('-10000000000000000000' AS decimal(20,0))) * 10BD + ord.rank").cast("decimal(38,0)")
    changes = events.where("op IN ('add', 'remove') AND s IS NOT NULL AND p IS NOT NULL AND o IS NOT NULL")
    own = base.select(*QUAD, F.lit(start).cast("long").alias("end"), F.lit(None).cast("decimal(38,0)").alias("last"))
    own = own.unionByName(changes.select(*QUAD, "end", call.alias("last"))).groupBy(*QUAD, "end").agg(F.max("last").alias("last"))
    own = checkpoint(own.withColumn("graph", graph))

    clears = events.where("op = 'clear_all' OR op = 'clear' AND NOT coalesce(startswith(g, '_:'), false)")
    clears = checkpoint(clears.groupBy("op", F.when(F.col("op") == "clear", F.col("g")).alias("g"), "end").agg(F.max(call).alias("clear")))
    moments = own.select("graph", "end").distinct()
    moments = _with_clears(moments, clears.where("op = 'clear'").select(graph, "end", "clear"), ["graph"], "one")
    every = clears.where("op = 'clear_all'").select(F.lit(0).alias("any"), "end", "clear")
    everywhere = _with_clears(moments.select(F.lit(0).alias("any"), "end").distinct(), every, ["any"], "all")
    moments = moments.join(everywhere.drop("any"), "end").select(
        "graph", "end", F.greatest("one", "all").alias("clear"), F.least("next_one", "next_all").alias("next_clear"))

    quad = Window.partitionBy(*QUAD).orderBy("end")
    of_base = F.col("end") == start  # most quads are in the base, where each graph has one moment
    stays = own.where(of_base).join(copied_if_few(moments.where(of_base)), ["graph", "end"]).unionByName(own.where(~of_base).join(moments.where(~of_base), ["graph", "end"]))
    present = F.col("last").isNull() | (F.pmod("last", F.lit(10)) == 2) & F.coalesce(F.col("last") > F.col("clear"), F.lit(True))
    stays = stays.select(*QUAD, "end", "next_clear", present.alias("present"))
    stays = stays.withColumn("next_end", F.lead("end").over(quad)).withColumn("next_present", F.lead("present").over(quad))
    # A stay goes on into the next row if the quad is present there too and no clear came between.
    goes_on = F.col("present") & F.coalesce("next_present", F.lit(False)) & F.coalesce(F.col("next_clear") >= F.col("next_end"), F.lit(True))
    out = F.least("next_clear", F.when(~F.col("next_present"), F.col("next_end")))
    stays = stays.withColumn("goes_on", goes_on).withColumn("begins", F.col("present") & ~F.coalesce(F.lag("goes_on").over(quad), F.lit(False)))
    stays = stays.withColumn("out", out).where("present AND (begins OR NOT goes_on)")
    stays = stays.withColumn("to_seq", F.when(F.col("goes_on"), F.lead("out").over(quad)).otherwise(F.col("out"))).where("begins")
    return stays.select(*QUAD, F.when(F.col("end") != start, F.col("end")).alias("from_seq"), "to_seq")


def _with_clears(moments: DataFrame, clears: DataFrame, keys: list[str], name: str) -> DataFrame:
    """``moments`` (``keys`` and ``end``) with the last clear at that end and the end of the next clear after it."""
    points = moments.join(clears, [*keys, "end"], "full").withColumn("cleared", F.when(F.col("clear").isNotNull(), F.col("end")))
    found = along(points, keys, "end", F.min, "cleared", f"next_{name}", later=True)
    return moments.join(found.select(*keys, "end", F.col("clear").alias(name), f"next_{name}"), [*keys, "end"])


def graph_sizes(stays: DataFrame) -> DataFrame:
    """``g, end_seq, statements``: the size of each graph at first (``end_seq`` null) and whenever it changed.

    ``stays`` are rows of :func:`lifetimes`.  A graph that becomes empty has 0 statements.
    """
    graph = F.struct("g").alias("graph")
    first = stays.where("from_seq IS NULL").groupBy(graph).agg(F.count("*").alias("at_first"))
    moves = stays.where("from_seq IS NOT NULL").select(graph, F.col("from_seq").alias("end_seq"), F.lit(1).alias("move")).unionByName(
        stays.where("to_seq IS NOT NULL").select(graph, F.col("to_seq").alias("end_seq"), F.lit(-1).alias("move")))
    moves = checkpoint(moves.groupBy("graph", "end_seq").agg(F.sum("move").alias("move")).where("move <> 0"))
    grown = along(moves, ["graph"], "end_seq", F.sum, "move", "grown").join(first, "graph", "left")
    return first.select("graph.g", F.lit(None).cast("long").alias("end_seq"), F.col("at_first").alias("statements")).unionByName(
        grown.select("graph.g", "end_seq", (F.coalesce("at_first", F.lit(0)) + F.col("grown")).alias("statements")))
