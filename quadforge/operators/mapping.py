"""Tables to statements and solutions to native typed columns.

``to_quads`` gives each row one subject IRI and one statement per non-null
mapped column.  It is a union of one narrow projection per column, so a
pattern that fixes the predicate prunes every other branch at planning time
and the Parquet scan reads only the key and that one column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import xsd
from ..functions.terms import XSD, iri_sql, sql_literal, term_sql

TD = "urn:td:"


def subject_iri_sql(table: str, key_sql: str, prefix: str = TD) -> str:
    """``<prefix><table>:<key>``, the key URL-encoded so any text is a legal IRI part."""
    return iri_sql(f"concat({sql_literal(prefix + table + ':')}, url_encode(CAST({key_sql} AS string)))")


def double_lex_sql(c: str) -> str:
    """Canonical xsd:double text of a Spark double column or expression."""
    return (f"CASE WHEN isnan({c}) THEN 'NaN' WHEN ({c}) = double('Infinity') THEN 'INF' "
            f"WHEN ({c}) = double('-Infinity') THEN '-INF' ELSE {xsd.canonical_double_sql(f'CAST({c} AS string)')} END")


def timestamp_lex_sql(c: str, session_tz: str) -> str:
    """xsd:dateTime text in UTC: seconds, then the fraction without trailing zeros, then Z."""
    utc = f"to_utc_timestamp({c}, {sql_literal(session_tz)})"
    frac = f"regexp_replace(date_format({utc}, 'SSSSSS'), '0+$', '')"
    return (f"concat(date_format({utc}, \"yyyy-MM-dd'T'HH:mm:ss\"), "
            f"CASE WHEN {frac} = '' THEN '' ELSE concat('.', {frac}) END, 'Z')")


# Spark types and the XML Schema datatype their values get; other types become xsd:string text.
XSD_OF_TYPE = [
    (T.StringType, "string"), (T.IntegerType, "int"), (T.LongType, "long"), (T.ShortType, "short"),
    (T.ByteType, "byte"), (T.DoubleType, "double"), (T.FloatType, "float"), (T.BooleanType, "boolean"),
    (T.DecimalType, "decimal"), (T.TimestampType, "dateTime"), (T.TimestampNTZType, "dateTime"),
    (T.DateType, "date"),
]


def value_term_sql(name: str, dtype: T.DataType, session_tz: str = "UTC") -> str:
    """SQL of the literal a typed Spark column maps to, with the XML Schema datatype of its type."""
    ref = f"`{name}`"
    kind = next((x for t, x in XSD_OF_TYPE if isinstance(dtype, t)), "string")
    if kind == "string":
        lex = ref if isinstance(dtype, T.StringType) else f"CAST({ref} AS string)"
    elif kind == "double":
        lex = double_lex_sql(ref)
    elif kind == "boolean":
        lex = f"CASE WHEN {ref} THEN 'true' ELSE 'false' END"
    elif kind == "decimal":
        lex = xsd.canonical_decimal_sql(f"CAST({ref} AS string)")
    elif kind == "dateTime":
        lex = timestamp_lex_sql(ref, session_tz if isinstance(dtype, T.TimestampType) else "UTC")
    elif kind == "date":
        lex = f"date_format({ref}, 'yyyy-MM-dd')"
    else:
        lex = f"CAST({ref} AS string)"
    return term_sql("'literal'", lex, sql_literal(XSD + kind))


def to_quads(df: DataFrame, table: str, key: str | None = None, foreign_keys: dict | None = None,
             prefix: str = TD, graph: str | None = None) -> DataFrame:
    """Rows of ``df`` to quads.

    The subject is ``<prefix><table>:<key>`` with ``key`` the first column by
    default; each other non-null column gives ``<prefix><column>``.  Columns
    named in ``foreign_keys`` (column to referenced table) give IRIs of the
    referenced row instead of literals.  The table is read once, whatever its width.
    """
    foreign_keys = foreign_keys or {}
    key = key or df.columns[0]
    tz = df.sparkSession.conf.get("spark.sql.session.timeZone", "UTC")
    subject = subject_iri_sql(table, f"`{key}`", prefix)
    objects = []
    for field in df.schema.fields:
        if field.name == key:
            continue
        if field.name in foreign_keys:
            obj = subject_iri_sql(foreign_keys[field.name], f"`{field.name}`", prefix)
        else:
            obj = value_term_sql(field.name, field.dataType, tz)
        objects.append((prefix + field.name, obj))
    # Objects are computed in a step of their own, where Spark evaluates their common parts once.
    made = df.selectExpr(f"{subject} AS s", *[f"{obj} AS o{i}" for i, (_, obj) in enumerate(objects)])
    pairs = ", ".join(f"named_struct('p', {sql_literal(p)}, 'o', o{i})" for i, (p, _) in enumerate(objects))
    rows = made.selectExpr("s", f"inline(array({pairs})) AS (p, o)").where("o.lex IS NOT NULL")
    return rows.selectExpr(f"{sql_literal(graph)} AS g", "s", "p", "o")


def typed_value_sql(t: str, target: str) -> str:
    """SQL of the native value of a term for one target type; invalid or wrong-typed is NULL.

    ``t`` is the SQL text of a term column; ``target`` is one of ``long``,
    ``double``, ``decimal(p,s)``, ``timestamp``, ``boolean`` or ``string``.
    """
    dt, lex = f"({t}).datatype", f"({t}).lex"
    ok = f"({t}).kind = 'literal' AND coalesce({xsd.lexical_valid_sql(dt, lex)}, false)"
    if target == "long":
        return f"CASE WHEN {ok} AND {dt} IN {xsd.in_list(xsd.INTEGER_TYPES)} THEN try_cast({lex} AS bigint) END"
    if target == "double":
        return (f"CASE WHEN {ok} AND {dt} IN ({xsd.q(xsd.DOUBLE)}, {xsd.q(xsd.FLOAT)}) "
                f"THEN {xsd.double_value_sql(lex)} END")
    if target.startswith("decimal"):
        return f"CASE WHEN {ok} AND {dt} = {xsd.q(xsd.DECIMAL)} THEN try_cast({lex} AS {target}) END"
    if target == "timestamp":
        return (f"CASE WHEN ({t}).kind = 'literal' AND {dt} = {xsd.q(xsd.DATETIME)} "
                f"THEN {xsd.datetime_to_timestamp_sql(lex)} END")
    if target == "boolean":
        return f"CASE WHEN {ok} AND {dt} = {xsd.q(xsd.BOOLEAN)} THEN {xsd.boolean_value_sql(lex)} END"
    if target == "string":
        return f"CASE WHEN ({t}).kind = 'literal' AND {dt} = {xsd.q(XSD + 'string')} THEN {lex} END"
    raise ValueError(f"unknown target type {target}")


def typed_value(t: str, target: str) -> Column:
    """Native value of a term column (SQL text) for one target type; see :func:`typed_value_sql`."""
    return F.expr(typed_value_sql(t, target))


def to_typed_table(solutions: DataFrame, targets: dict, keep: list[str] | None = None) -> DataFrame:
    """Term columns to native columns: ``targets`` maps a variable to a target type.

    Values of the wrong type or with an invalid lexical form become null.
    Columns named in ``keep`` are carried unchanged.
    """
    cols = [F.col(c) for c in (keep or [])]
    cols += [typed_value(f"`{var}`", target).alias(var) for var, target in targets.items()]
    return solutions.select(*cols)
