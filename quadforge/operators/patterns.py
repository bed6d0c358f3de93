"""Graph patterns over triple DataFrames.

A *triples* DataFrame has columns ``s`` (term), ``p`` (string) and ``o``
(term), normally from :func:`quadforge.operators.store.triples`.  A
*solutions* DataFrame has one nullable term column per variable; null means
unbound.  Patterns are Python values: a variable is ``"?x"`` (or ``Var``), a
constant is a :class:`~quadforge.functions.terms.Term` or, for predicates, an
IRI string.

Constants become filters that Catalyst pushes to the scan, variables become
projections, shared variables become equi-joins.  Nothing is collected.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import xsd
from ..functions.terms import TERM_DDL, TERM_TYPE, XSD, Term, as_var, iri, iri_sql, sql_literal, term_equals_sql, term_sql
from .mapping import double_lex_sql


def _pred_const(p):
    if isinstance(p, Term):
        if p.kind != "iri":
            return None, False
        return p.lex, True
    return p, True


def match(data: DataFrame, s, p, o) -> DataFrame:
    """One triple pattern to solutions.

    Constants filter, variables project, and a variable repeated within the
    pattern forces equality.  A predicate variable is lifted to an IRI term.
    """
    conds: list[str] = []
    cols: dict[str, str] = {}
    for pos, value in (("s", s), ("p", p), ("o", o)):
        name = as_var(value)
        col_sql = iri_sql("p") if pos == "p" else pos
        if name is None:
            if pos == "p":
                const, ok = _pred_const(value)
                conds.append(f"p = {sql_literal(const)}" if ok else "false")
            else:
                conds.append(term_equals_sql(pos, value))
        elif name in cols:
            conds.append(f"{cols[name]} = {col_sql}")
        else:
            cols[name] = col_sql
    out = data.where(F.expr(" AND ".join(conds))) if conds else data
    return out.selectExpr(*[f"{c} AS `{n}`" for n, c in cols.items()])


def substitute(pattern, params: dict):
    """Replace variables of a pattern by the parameters bound to them."""
    return tuple(params.get(as_var(x), x) if as_var(x) is not None else x for x in pattern)


def _with_params(df: DataFrame, params: dict) -> DataFrame:
    for name, value in params.items():
        if name not in df.columns:
            col = value.col() if isinstance(value, Term) else iri(F.lit(value))
            df = df.withColumn(name, col)
    return df


def match_all(data: DataFrame, patterns, params: dict | None = None) -> DataFrame:
    """A basic graph pattern: scans joined on shared variables.

    Parameters fix variables before evaluation, so they act as filters on each
    scan and the bound variables stay in the output.  Patterns join in the
    given order; a pattern that shares no variable with what has been joined
    so far waits until one does, and only a truly disconnected pattern gives
    a cross product.
    """
    params = params or {}
    pending = [substitute(pt, params) for pt in patterns]
    result = None
    while pending:
        pick = 0
        if result is not None:
            for i, pt in enumerate(pending):
                names = {as_var(x) for x in pt} - {None}
                if names & set(result.columns):
                    pick = i
                    break
        pt = pending.pop(pick)
        scan = match(data, *pt)
        result = scan if result is None else join_solutions(result, scan)
    return _with_params(result, params)


def ask(solutions: DataFrame) -> bool:
    """ASK: whether any solution exists; stops at the first one found."""
    return solutions.limit(1).count() > 0


def ask_each(params: DataFrame, solutions: DataFrame, key: str) -> DataFrame:
    """ASK once per parameter row: ``params`` rows with an ``answer`` column.

    ``params`` and ``solutions`` share their variable columns; ``key``
    identifies a parameter row.  The matched keys are found with one semi
    join and joined back, so every parameter row gets exactly one answer.
    """
    shared = [c for c in params.columns if c in solutions.columns and c != key]
    hits = params.join(solutions.select(*shared).distinct(), on=shared, how="left_semi").select(key).distinct()
    answered = params.join(hits.withColumn("answer", F.lit(True)), on=key, how="left")
    return answered.withColumn("answer", F.coalesce(F.col("answer"), F.lit(False)))


def bind_params(data: DataFrame, patterns, params) -> DataFrame:
    """Fix variables before evaluation.

    ``params`` is a dict of variable to term (one binding, pushed into every
    scan as a filter) or a DataFrame of term columns (many bindings in one
    job, joined on the variables it shares with the patterns).  Bound
    variables stay in the output.
    """
    if isinstance(params, dict):
        return match_all(data, patterns, params)
    return join_solutions(match_all(data, patterns), params)


def shared_variables(left: DataFrame, right: DataFrame) -> list[str]:
    return [c for c in left.columns if c in right.columns]


def _cases(left: DataFrame, right: DataFrame, comparing: bool) -> list[tuple[Column, list[tuple[Column, list[str]]]]]:
    """Parts of the left side by which shared variables are bound, each with the parts of the right side to join.

    An unbound variable is compatible with any value, so it isn't compared: every pair of parts comes with the
    variables bound in both.  A variable that can't be null by its schema doesn't split its side, so solutions
    straight from patterns are joined whole.
    """
    parts = [(F.lit(True), [(F.lit(True), [])])]
    for v in shared_variables(left, right):
        bound, right_null = F.col(v).isNotNull(), right.schema[v].nullable

        def compared(others):
            same = [(b & bound if right_null else b, [*names, v]) for b, names in others]
            return same + [(b & ~bound, names) for b, names in others] if right_null else same

        if left.schema[v].nullable:
            parts = [part for a, others in parts for part in ((a & bound, compared(others)), (a & ~bound, others))]
        else:
            parts = [(a, compared(others)) for a, others in parts]
    return [(a, [(b, names) for b, names in others if names or not comparing]) for a, others in parts]


def join_solutions(left: DataFrame, right: DataFrame, how: str = "inner", cond: Column | None = None,
                   comparing: bool = False) -> DataFrame:
    """Join solutions that agree on their shared variables; an unbound one agrees with any value.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``.  Both sides are split by which shared
    variables are bound, so every part is an equi-join.  A variable unbound on the left takes the right side's
    value.  ``cond`` must hold too, over the variables of both sides.  With ``comparing``, solutions that have no
    bound variable in common don't match.
    """
    shared, cases = shared_variables(left, right), _cases(left, right, comparing)
    out = []
    if how == "left" and len(cases) == len(cases[0][1]) == 1:
        return _joined(left, right, shared, shared, cond, "left")
    for a, others in cases:
        rest = left.where(a) if len(cases) > 1 else left
        for b, names in others:
            part = right.where(b)
            if how in ("inner", "left"):
                out.append(_joined(rest, part, names, shared, cond, "inner"))
                continue
            if how == "left_semi":  # what has no match yet goes on to the next part, so nothing is returned twice
                out.append(_joined(rest, part, names, shared, cond, "left_semi"))
            if how == "left_anti" or len(others) > 1:
                rest = _joined(rest, part, names, shared, cond, "left_anti")
        if how == "left_anti":
            out.append(rest)
    if how == "left":
        out.append(join_solutions(left, right, "left_anti", cond))
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), out) if out else left.limit(0)


def _joined(left: DataFrame, right: DataFrame, names: list[str], shared: list[str], cond: Column | None, how: str) -> DataFrame:
    """One case of a join: equal on ``names``; of the other ``shared`` variables one side at most is bound."""
    only_match = how in ("left_semi", "left_anti")
    if cond is None and only_match:
        right = right.select(*names).distinct() if names else right.select(F.lit(1).alias("_any")).limit(1)
        return left.join(right, on=names or F.lit(True), how=how)
    if cond is None and set(names) == set(shared):
        return left.join(right, on=names or F.lit(True), how=how)
    other = right.select(*[F.col(c).alias(f"__r_{c}") if c in shared else F.col(c) for c in right.columns])
    equal = reduce(lambda a, b: a & b, [F.col(c) == F.col(f"__r_{c}") for c in names], F.lit(True))
    out = left.join(other, on=equal if cond is None else equal & cond, how=how)
    if only_match:
        return out
    merged = {c: F.coalesce(c, f"__r_{c}").alias(c) for c in shared if c not in names}
    return out.select(*[merged.get(c, F.col(c)) for c in out.columns if not c.startswith("__r_")])


def optional(left: DataFrame, right: DataFrame, cond: Column | None = None) -> DataFrame:
    """OPTIONAL: extend rows where the right side matches, keep the rest.

    ``cond`` sees shared variables as the left side has them.
    """
    return join_solutions(left, right, "left", cond)


def union(*solutions: DataFrame) -> DataFrame:
    """Bag union; variables missing on one side are unbound."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), solutions)


def exists(left: DataFrame, right: DataFrame) -> DataFrame:
    """FILTER EXISTS: keep solutions that agree with one of the right side."""
    return join_solutions(left, right, "left_semi")


def not_exists(left: DataFrame, right: DataFrame) -> DataFrame:
    """FILTER NOT EXISTS: keep solutions that agree with none of the right side."""
    return join_solutions(left, right, "left_anti")


def minus(left: DataFrame, right: DataFrame) -> DataFrame:
    """MINUS: drop solutions that agree with one of the right side and have a bound variable in common with it."""
    return join_solutions(left, right, "left_anti", comparing=True)


def filter_solutions(df: DataFrame, cond: Column) -> DataFrame:
    """FILTER: a condition that is null (a type error) drops the row."""
    return df.where(F.coalesce(cond, F.lit(False)))


def extend(df: DataFrame, var: str, expr: Column) -> DataFrame:
    """BIND: an expression error leaves the new variable unbound (null)."""
    return df.withColumn(var, expr)


def values(df: DataFrame, variables: list[str], rows: list[tuple]) -> DataFrame:
    """Join with an inline table; a None cell (UNDEF) matches anything.

    A solution matching two rows appears twice, as in SPARQL.
    """
    schema = ", ".join(f"`{v}` {TERM_DDL}" for v in variables)
    cells = [tuple(c.as_tuple() if isinstance(c, Term) else c for c in row) for row in rows]
    return join_solutions(df, df.sparkSession.createDataFrame(cells, schema))


def _total_sql(func: str, dt: str, lex: str, distinct: str) -> str:
    """SQL of the ``sum`` or ``avg`` of a group's numeric literals as a term of the widest type among them."""
    kind = f"CASE WHEN coalesce({xsd.lexical_valid_sql(dt, lex)}, false) THEN {xsd.numeric_kind_sql(dt)} END"
    whole = f"try_sum({distinct}CASE WHEN {kind} = 'integer' THEN try_cast({lex} AS decimal(38,0)) END)"
    exact = f"try_{func}({distinct}CASE WHEN {kind} IN ('integer', 'decimal') THEN try_cast({lex} AS decimal(38,12)) END)"
    double = f"{func}({distinct}{xsd.numeric_value_sql(dt, lex)})"
    literal = lambda text, name: term_sql("'literal'", text, sql_literal(XSD + name))
    is_whole = "" if func == "avg" else f"WHEN every({kind} = 'integer') THEN {literal(f'CAST({whole} AS string)', 'integer')} "
    return (f"CASE WHEN count({kind}) = 0 THEN NULL WHEN some({kind} IN ('double', 'float')) THEN {literal(double_lex_sql(double), 'double')} "
            f"{is_whole}ELSE {literal(xsd.canonical_decimal_sql(f'CAST({exact} AS string)'), 'decimal')} END")


def aggregate(df: DataFrame, keys: list[str], aggs: dict, having: Column | None = None) -> DataFrame:
    """GROUP BY with SPARQL aggregates.

    ``aggs`` maps an output variable to ``(function, variable)`` or
    ``(function, variable, options)``, with function one of ``count``,
    ``sum``, ``avg``, ``min``, ``max``, ``sample`` or ``group_concat`` and
    options ``distinct`` (bool) and ``separator`` (str).  ``count`` of ``"*"``
    counts solutions.  ``sum`` and ``avg`` give a literal: exact for integers and
    decimals, a double if any value is one, unbound if there are no numbers.
    ``min``/``max`` compare terms by value, as :func:`by_value` does.  Grouping is one shuffle
    with partial aggregation on the map side.
    """
    out = []
    for name, spec in aggs.items():
        func, var = spec[0], spec[1]
        opts = spec[2] if len(spec) > 2 else {}
        distinct = opts.get("distinct", False)
        col = F.col(var) if var != "*" else None
        if func == "count":
            if col is None:
                out.append(F.count(F.lit(1)).alias(name))
            else:
                out.append((F.count_distinct(col) if distinct else F.count(col)).alias(name))
        elif func in ("sum", "avg"):
            out.append(F.expr(_total_sql(func, f"`{var}`.datatype", f"`{var}`.lex", "DISTINCT " if distinct else "")).alias(name))
        elif func in ("min", "max"):
            # An unbound value is no candidate: a null order is skipped.
            order = F.when(col.isNotNull(), by_value(var))
            out.append((F.min_by(col, order) if func == "min" else F.max_by(col, order)).alias(name))
        elif func == "sample":
            out.append(F.first(col, ignorenulls=True).alias(name))
        elif func == "group_concat":
            texts = F.collect_set(col["lex"]) if distinct else F.collect_list(col["lex"])
            out.append(F.array_join(texts, opts.get("separator", " ")).alias(name))
        else:
            raise ValueError(f"unknown aggregate {func}")
    grouped = df.groupBy(*keys).agg(*out) if keys else df.agg(*out)
    return grouped.where(F.coalesce(having, F.lit(False))) if having is not None else grouped


def by_value(var: str) -> Column:
    """Sort key of a term column in SPARQL's order: unbound, blank nodes, IRIs, then literals by value.

    Use it in :func:`order_slice`, with ``.desc()`` for the reverse order.
    """
    return F.expr(xsd.value_order_sql(f"`{var}`"))


def order_slice(df: DataFrame, order: list[Column], offset: int = 0, limit: int | None = None,
                distinct: bool = False) -> DataFrame:
    """ORDER BY, DISTINCT, OFFSET and LIMIT.

    With a limit Spark plans a top-k (``TakeOrderedAndProject``): each task
    keeps its best ``offset + limit`` rows, so no full sort is shuffled.
    """
    data = df.distinct() if distinct else df
    data = data.orderBy(*order)
    if offset:
        data = data.offset(offset)
    if limit is not None:
        data = data.limit(limit)
    return data


def in_graph(quads: DataFrame, graph: str | None = None, var: str | None = None) -> DataFrame:
    """GRAPH: keep one named graph, or bind the graph to a variable column."""
    if var is not None:
        return quads.where(F.col("g").isNotNull()).withColumnRenamed("g", var)
    return quads.where(F.col("g") == graph)


def null_term() -> Column:
    return F.lit(None).cast(TERM_TYPE)
