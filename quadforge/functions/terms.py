"""RDF terms as Spark struct columns.

A term is ``struct<kind, lex, datatype, lang>``: ``kind`` is ``iri``, ``bnode``
or ``literal``; ``lex`` holds the IRI, the blank-node label (without ``_:``)
or the literal's lexical form; ``datatype`` and ``lang`` are null on IRIs and
blank nodes.  Everything here builds Column expressions, so it runs inside
whole-stage codegen on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

XSD = "http://www.w3.org/2001/XMLSchema#"
RDF = "http://www.w3.org/1999/02/22-rdf-syntax-ns#"
RDFS = "http://www.w3.org/2000/01/rdf-schema#"

XSD_STRING = XSD + "string"
XSD_BOOLEAN = XSD + "boolean"
XSD_INTEGER = XSD + "integer"
XSD_DECIMAL = XSD + "decimal"
XSD_DOUBLE = XSD + "double"
XSD_FLOAT = XSD + "float"
XSD_INT = XSD + "int"
XSD_LONG = XSD + "long"
XSD_DATETIME = XSD + "dateTime"
RDF_LANGSTRING = RDF + "langString"
RDF_TYPE = RDF + "type"
RDFS_LABEL = RDFS + "label"

TERM_DDL = "struct<kind:string,lex:string,datatype:string,lang:string>"
TERM_TYPE = T.StructType(
    [
        T.StructField("kind", T.StringType()),
        T.StructField("lex", T.StringType()),
        T.StructField("datatype", T.StringType()),
        T.StructField("lang", T.StringType()),
    ]
)
QUAD_DDL = f"g string, s {TERM_DDL}, p string, o {TERM_DDL}"
QUAD_COLUMNS = ["g", "s", "p", "o"]


def sql_literal(value) -> str:
    """A Python string or None as a Spark SQL string literal."""
    if value is None:
        return "CAST(NULL AS string)"
    return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"


def term_sql(kind: str, lex: str, datatype: str = "CAST(NULL AS string)", lang: str = "CAST(NULL AS string)") -> str:
    """SQL of a term struct from the SQL texts of its four fields."""
    return f"named_struct('kind', {kind}, 'lex', {lex}, 'datatype', {datatype}, 'lang', {lang})"


def term(kind, lex, datatype=None, lang=None) -> Column:
    """Build a term struct from Columns or Python values."""
    if not any(isinstance(x, Column) for x in (kind, lex, datatype, lang)):
        return F.expr(term_sql(sql_literal(kind), sql_literal(lex), sql_literal(datatype), sql_literal(lang)))

    def col(x):
        return x.cast("string") if isinstance(x, Column) else F.lit(x).cast("string")

    return F.struct(col(kind).alias("kind"), col(lex).alias("lex"), col(datatype).alias("datatype"),
                    col(lang).alias("lang"))


def iri(lex) -> Column:
    return term("iri", lex)


def iri_sql(lex_sql: str) -> str:
    """SQL of an IRI term whose text is the SQL expression ``lex_sql``."""
    return term_sql("'iri'", lex_sql)


def bnode(label) -> Column:
    return term("bnode", label)


def literal(lex, datatype=XSD_STRING, lang=None) -> Column:
    return term("literal", lex, datatype, lang)


def canonical_sql(t: str, nullable: bool = True) -> str:
    """SQL of the canonical form of the term column or expression ``t``."""
    k, lex, dt, lang = f"({t}).kind", f"({t}).lex", f"({t}).datatype", f"({t}).lang"
    datatype = (f"CASE WHEN {k} <> 'literal' THEN {dt} WHEN {lang} IS NOT NULL THEN '{RDF_LANGSTRING}' "
                f"WHEN {dt} IS NULL THEN '{XSD_STRING}' ELSE {dt} END")
    tag = f"CASE WHEN {k} = 'literal' AND {lang} IS NOT NULL THEN lower({lang}) ELSE {lang} END"
    struct = term_sql(k, lex, datatype, tag)
    return f"CASE WHEN ({t}) IS NULL THEN NULL ELSE {struct} END" if nullable else struct


def canonical(t, nullable: bool = True) -> Column:
    """Canonical form of a term column (a name, SQL text, or a Column).

    A literal with a language tag gets ``rdf:langString`` and a lower-cased
    tag; a literal with neither datatype nor tag gets ``xsd:string``.  The
    lexical form is never touched, so terms then compare exactly as structs.
    With ``nullable=False`` (columns that are never null) the result is a plain
    struct, so filters on ``kind`` and ``lex`` still reach the Parquet scan.
    """
    if isinstance(t, str):
        return F.expr(canonical_sql(t, nullable))
    is_lit = t["kind"] == "literal"
    has_lang = t["lang"].isNotNull()
    datatype = (
        F.when(~is_lit, t["datatype"])
        .when(has_lang, F.lit(RDF_LANGSTRING))
        .when(t["datatype"].isNull(), F.lit(XSD_STRING))
        .otherwise(t["datatype"])
    )
    lang = F.when(is_lit & has_lang, F.lower(t["lang"])).otherwise(t["lang"])
    struct = F.struct(t["kind"].alias("kind"), t["lex"].alias("lex"), datatype.alias("datatype"),
                      lang.alias("lang"))
    if not nullable:
        return struct
    return F.when(t.isNull(), F.lit(None).cast(TERM_TYPE)).otherwise(struct)


def graph_as_iri(g: Column) -> Column:
    """A graph written ``_:label`` becomes ``urn:nodeid:label``; IRIs stay."""
    return F.when(g.startswith("_:"), F.concat(F.lit("urn:nodeid:"), F.substring(g, 3, 1 << 30))).otherwise(g)


class Var(str):
    """A pattern variable, written ``Var("x")`` or as the string ``"?x"``."""


def as_var(x):
    """Return the variable name if ``x`` denotes a variable, else None."""
    if isinstance(x, Var):
        return str(x)
    if isinstance(x, str) and x.startswith("?"):
        return x[1:]
    return None


class Term:
    """A constant term used in patterns, parameters and inline tables."""

    __slots__ = ("kind", "lex", "datatype", "lang")

    def __init__(self, kind, lex, datatype=None, lang=None):
        if kind == "literal" and lang is not None:
            datatype, lang = RDF_LANGSTRING, lang.lower()
        elif kind == "literal" and datatype is None:
            datatype = XSD_STRING
        self.kind, self.lex, self.datatype, self.lang = kind, lex, datatype, lang

    def col(self) -> Column:
        return F.expr(self.sql())

    def sql(self) -> str:
        return term_sql(sql_literal(self.kind), sql_literal(self.lex), sql_literal(self.datatype),
                        sql_literal(self.lang))

    def as_tuple(self):
        return (self.kind, self.lex, self.datatype, self.lang)

    def __repr__(self):
        return f"Term({self.kind!r}, {self.lex!r}, {self.datatype!r}, {self.lang!r})"

    def __eq__(self, other):
        return isinstance(other, Term) and self.as_tuple() == other.as_tuple()

    def __hash__(self):
        return hash(self.as_tuple())


def IRI(lex: str) -> Term:
    return Term("iri", lex)


def BNode(label: str) -> Term:
    return Term("bnode", label)


def Literal(lex: str, datatype: str | None = None, lang: str | None = None) -> Term:
    return Term("literal", lex, datatype, lang)


def term_equals_sql(c: str, t: Term) -> str:
    """Equality on leaf fields, so Parquet can push each one down to the scan."""
    parts = [f"{c}.kind = {sql_literal(t.kind)}", f"{c}.lex = {sql_literal(t.lex)}",
             f"{c}.datatype IS NULL" if t.datatype is None else f"{c}.datatype = {sql_literal(t.datatype)}",
             f"{c}.lang IS NULL" if t.lang is None else f"{c}.lang = {sql_literal(t.lang)}"]
    return "(" + " AND ".join(parts) + ")"


def term_equals(c: str, t: Term) -> Column:
    return F.expr(term_equals_sql(c, t))
