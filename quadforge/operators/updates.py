"""Set operations and ordered change sets over the statement store.

Stores are DataFrames of canonical quads ``g, s, p, o``.  Graphs compare
null-safe (null is the default graph).  Every operator returns a new
DataFrame; callers write it to a new location rather than over their input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.terms import canonical, graph_as_iri

QUAD = ["g", "s", "p", "o"]

# Rank of an operation among those sharing one clock position: clears first,
# then removes, then adds.
OP_RANK = {"clear_all": 0, "clear": 0, "remove": 1, "add": 2}


def op_rank(op: Column) -> Column:
    return F.when(op.isin("clear", "clear_all"), 0).when(op == "remove", 1).when(op == "add", 2)


def quad_match(left: DataFrame, right: DataFrame) -> Column:
    """Join condition of equal quads, null-safe on the graph."""
    return (left["g"].eqNullSafe(right["g"]) & (left["s"] == right["s"]) & (left["p"] == right["p"])
            & (left["o"] == right["o"]))


def insert_data(base: DataFrame, new: DataFrame, graphs: list | None = None) -> DataFrame:
    """Set union; with ``graphs`` the new statements go into each of them."""
    if graphs:
        new = assign_graphs(new, graphs)
    return base.select(*QUAD).unionByName(new.select(*QUAD)).distinct()


def insert_into_graphs(base: DataFrame, new: DataFrame, graphs: DataFrame) -> DataFrame:
    """Set union of the distinct quads ``base`` with ``new`` in each of the ``graphs``, or in its own without any.

    New statements are compared before they are copied, so a long text is moved once and not for every graph.
    """
    if graphs.isEmpty():
        return insert_data(base, new)
    new = new.select("s", "p", "o").distinct()
    targets = graphs.select(graph_as_iri(F.col(graphs.columns[0])).alias("g")).distinct()
    inside = base.join(targets, "g", "left_semi").join(new, ["s", "p", "o"], "left_anti")
    outside = base.join(targets, "g", "left_anti")
    return outside.select(*QUAD).unionByName(inside.select(*QUAD)).unionByName(assign_graphs(new, targets))


def delete_data(base: DataFrame, old: DataFrame) -> DataFrame:
    """Set difference on exact quads; removing an absent statement changes nothing."""
    old = old.select(*QUAD).distinct()
    return base.join(old, on=quad_match(base, old), how="left_anti")


def clear_graphs(base: DataFrame, graphs: list | None = None) -> DataFrame:
    """Clear graphs: None or an empty list clears everything, a None entry the default graph.

    A blank-node graph (``_:label``) cannot be cleared by name; clear its
    ``urn:nodeid:`` IRI instead.
    """
    if not graphs:
        return base.limit(0)
    for g in graphs:
        if g is not None and g.startswith("_:"):
            raise ValueError(f"cannot clear blank-node graph {g}")
    named = [g for g in graphs if g is not None]
    keep = ~F.coalesce(F.col("g").isin(*named), F.lit(False)) if named else F.lit(True)
    if None in graphs:
        keep = keep & F.col("g").isNotNull()
    return base.where(keep)


def assign_graphs(quads: DataFrame, graphs) -> DataFrame:
    """Copy every statement into each given graph, overriding its own.

    ``graphs`` is a list of graph names or a one-column DataFrame of them.  A
    blank-node graph ``_:label`` becomes ``urn:nodeid:label``.  A table without
    rows asks for no copies, while an empty list leaves the statements as they are.
    The result pairs every statement with every graph, which is what is asked for.
    """
    spo = quads.select("s", "p", "o")
    if isinstance(graphs, DataFrame):
        targets = graphs.select(graph_as_iri(F.col(graphs.columns[0])).alias("g")).distinct()
        return spo.crossJoin(targets).select(*QUAD)
    if not graphs:
        return quads.select(*QUAD)
    arr = F.array(*[F.lit(g) for g in graphs])
    return spo.select(F.explode(graph_as_iri_array(arr)).alias("g"), "s", "p", "o")


def graph_as_iri_array(arr: Column) -> Column:
    return F.transform(arr, graph_as_iri)


def canonical_changes(changes: DataFrame) -> DataFrame:
    """Change rows with canonical terms (null terms stay null on clears)."""
    return changes.withColumn("s", canonical("s")).withColumn("o", canonical("o"))


PACK_LIMIT = 10 ** 18


def _order_encoding(events: DataFrame):
    """How to compare event orders, and the order of the last ``clear_all``.

    Orders are structs of clock positions ending in the operation rank.  When
    there are at most two positions and all lie in [0, 10^18), an order packs
    into one ``decimal(38,0)``: the rank in the last digit, the last position
    times 10, the one before times 10^19.  A hash aggregate can take the
    maximum of that; otherwise the struct itself is compared.  One aggregate
    over the events finds the bounds and the last ``clear_all``.
    Returns (order column, last clear_all as a literal or None, packed?).
    """
    struct_type = events.schema["ord"].dataType
    fields = [f.name for f in struct_type.fields]
    positions = fields[:-1]
    stats = [F.min(F.col("ord")[f]).alias(f"lo_{f}") for f in positions]
    stats += [F.max(F.col("ord")[f]).alias(f"hi_{f}") for f in positions]
    stats.append(F.max(F.when(F.col("op") == "clear_all", F.col("ord"))).alias("last_clear_all"))
    row = events.agg(*stats).first()
    packable = len(positions) <= 2 and all(
        row[f"lo_{f}"] is None or (row[f"lo_{f}"] >= 0 and row[f"hi_{f}"] < PACK_LIMIT) for f in positions)
    multipliers = [10 * PACK_LIMIT ** i for i in range(len(positions))][::-1]
    last = row["last_clear_all"]
    if packable:
        terms = [f"CAST(ord.`{fields[-1]}` AS decimal(38,0))"]
        terms += [f"CAST(ord.`{f}` AS decimal(38,0)) * CAST('{m}' AS decimal(38,0))"
                  for f, m in zip(positions, multipliers)]
        order = F.expr(" + ".join(terms)).cast("decimal(38,0)")
        last_clear_all = None
        if last is not None:
            value = last[fields[-1]] + sum(last[f] * m for f, m in zip(positions, multipliers))
            last_clear_all = F.lit(str(value)).cast("decimal(38,0)")
        return order, last_clear_all, True
    last_clear_all = None
    if last is not None:
        last_clear_all = F.struct(*[F.lit(last[f]).alias(f) for f in fields]).cast(struct_type)
    return F.col("ord"), last_clear_all, False


def replay_state(base: DataFrame, events: DataFrame) -> DataFrame:
    """Per-quad outcome of applying ordered events to a base store.

    ``base`` holds canonical quads (repeats allowed).  ``events`` holds
    canonical change rows with ``op`` and an orderable ``ord`` struct whose
    last field is the operation rank (clears before removes before adds).  A
    quad ends present when its last add comes after its last remove and after
    the last clear of its graph (``clear`` of ``g``, null for the default
    graph, or ``clear_all``), or when it was in the base and nothing later
    removed or cleared it.  A clear of a ``_:`` graph has no effect.

    The base and the quad events go through one aggregation keyed by quad,
    partial on the map side, so repeated rows collapse before the shuffle.
    The last operation is the greatest order, whose rank says add or remove,
    so the aggregate is a plain maximum.  Clears reduce to one row per
    cleared graph and one scalar for ``clear_all``.  Returns ``g, s, p, o,
    in_base, present``.
    """
    order, last_clear_all, packed = _order_encoding(events)
    ev = events.withColumn("ord_", order)
    quad_events = ev.where(F.col("op").isin("add", "remove") & F.col("s").isNotNull()
                           & F.col("p").isNotNull() & F.col("o").isNotNull())
    tagged = base.select(*QUAD, F.lit(True).alias("in_base"),
                         F.lit(None).cast(ev.schema["ord_"].dataType).alias("ord_"))
    per_quad = tagged.unionByName(quad_events.select(*QUAD, F.lit(False).alias("in_base"), "ord_")).groupBy(
        *QUAD).agg(F.max("in_base").alias("in_base"), F.max("ord_").alias("last_ord"))
    clears = ev.where((F.col("op") == "clear") & ~F.coalesce(F.col("g").startswith("_:"), F.lit(False)))
    per_graph = clears.groupBy(F.col("g").alias("cleared_g")).agg(F.max("ord_").alias("graph_clear"))
    state = per_quad.join(per_graph, on=F.col("g").eqNullSafe(F.col("cleared_g")), how="left").drop("cleared_g")
    last_clear = F.col("graph_clear")
    if last_clear_all is not None:
        last_clear = F.greatest(last_clear, last_clear_all)
    last_rank = (F.col("last_ord") % 10).cast("int") if packed else F.col("last_ord")[events.schema["ord"].dataType.fields[-1].name]
    quad_wins = F.col("last_ord").isNotNull() & (last_clear.isNull() | (F.col("last_ord") > last_clear))
    present = (
        F.when(quad_wins, last_rank == OP_RANK["add"])
        .when(last_clear.isNotNull(), F.lit(False))
        .otherwise(F.col("in_base"))
    )
    return state.select(*QUAD, "in_base", present.alias("present"))


def apply_changes(base: DataFrame, events: DataFrame) -> DataFrame:
    """The store after ordered events: the quads whose final state is present."""
    return replay_state(base, events).where("present").select(*QUAD)


def committed_ends(outcomes: DataFrame) -> DataFrame:
    """Committed transactions with their end: the least end_seq of a commit row."""
    return outcomes.where(F.col("outcome") == "commit").groupBy("txn").agg(F.min("end_seq").alias("end"))


def committed_events(changes: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Change rows of committed transactions, ordered by (end, seq, op rank)."""
    ends = committed_ends(outcomes)
    ev = canonical_changes(changes).join(ends, on="txn", how="inner")
    return ev.withColumn("ord", F.struct(F.col("end"), F.col("seq"), op_rank(F.col("op")).alias("rank")))


def open_transaction_events(changes: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Change rows of transactions with no outcome row, ordered by (seq, op rank)."""
    ended = outcomes.select("txn").distinct()
    ev = canonical_changes(changes).join(ended, on="txn", how="left_anti")
    return ev.withColumn("ord", F.struct(F.col("seq"), op_rank(F.col("op")).alias("rank")))


def apply_committed(base: DataFrame, changes: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Replay committed transactions in commit order; others have no effect."""
    return apply_changes(base, committed_events(changes, outcomes))
