"""SPARQL Results XML replies to solutions.

Each reply body is parsed on the executors with ``from_xml`` and a declared
schema, so no Python runs per row.  A reply is accepted or rejected with the
first reason that applies:

``http_status``       the status is not 200
``empty``             the body is null or empty
``malformed``         not well-formed XML, cut short, or a root other than
                      ``sparql`` in the results namespace
``rdf_star``          a binding holds a triple
``repeated_binding``  a result binds one variable twice
``no_boolean``        an ASK reply without a ``boolean`` element

Literals keep their text exactly; whitespace-only text reads as ``''``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.terms import TERM_TYPE, term

RESULTS_NS = "http://www.w3.org/2005/sparql-results#"

_LITERAL = "struct<_VALUE:string,_datatype:string,`_xml:lang`:string>"
_BINDING = f"struct<_name:string,uri:string,bnode:string,literal:{_LITERAL},triple:string>"
# Declared schema of one reply document (root element ``sparql``).
RESULTS_XML_SCHEMA = (
    "head struct<variable: array<struct<_name:string>>>, "
    f"results struct<result: array<struct<binding: array<{_BINDING}>>>>, "
    "boolean string, _corrupt_record string"
)
XML_OPTIONS = {"ignoreSurroundingSpaces": "false", "mode": "PERMISSIVE",
               "columnNameOfCorruptRecord": "_corrupt_record"}

# Root element check: an optional declaration and document type, then <sparql> in the results namespace (the
# default one or with a prefix, which is group 4), and nothing but white space after it.
_ATTRIBUTES = r"""(?:[^<>"']|"[^"]*"|'[^']*')*"""
ROOT_RE = (
    r"^\uFEFF?\s*(<\?xml\s[^>]*\?>)?\s*(?:<!DOCTYPE\s(?:[^<>\[\]\"']|\"[^\"]*\"|'[^']*'|\[[^\]]*\])*>\s*)?"
    rf"(<sparql(\s{_ATTRIBUTES})?\sxmlns|<([\w.-]+):sparql(\s{_ATTRIBUTES})?\sxmlns:\4)"
    r"\s*=\s*(\"http://www\.w3\.org/2005/sparql-results#\"|'http://www\.w3\.org/2005/sparql-results#')"
    rf"(?:\s{_ATTRIBUTES}|/)?>"
)
END_RE = rf"</([\w.-]+:)?sparql\s*>\s*$|{ROOT_RE}(?<=/>)\s*$"
BOOLEAN_RE = r"<boolean[\s/>]"
# Comments and processing instructions, but for the declaration; CDATA sections are matched to be kept.
_REMARKS_RE = r"(?s)(<!\[CDATA\[.*?\]\]>)|<!--.*?-->|<\?(?!xml\s).*?\?>"
_CDATA_RE = r"(?s)<!\[CDATA\[.*?\]\]>"

REASONS = ["http_status", "empty", "malformed", "rdf_star", "repeated_binding", "no_boolean"]


def query_form(query: Column) -> Column:
    """'select', 'ask' or 'other' from the query text (leading white space, any case)."""
    return (F.when(query.rlike(r"(?i)^\s*select"), F.lit("select"))
            .when(query.rlike(r"(?i)^\s*ask"), F.lit("ask"))
            .otherwise(F.lit("other")))


def binding_value(b: Column) -> Column:
    """Term of one ``binding`` element; null for ``<unbound/>`` or no value."""
    lit = b["literal"]
    lang = lit["_xml:lang"]
    return (
        F.when(b["uri"].isNotNull(), term("iri", b["uri"]))
        .when(b["bnode"].isNotNull(), term("bnode", b["bnode"]))
        .when(lit.isNotNull(), term("literal", F.coalesce(lit["_VALUE"], F.lit("")),
                                    F.when(lang.isNull(), lit["_datatype"]), lang))
        .otherwise(F.lit(None).cast(TERM_TYPE))
    )


def bindings_of(result: Column) -> Column:
    return F.coalesce(result["binding"], F.array())


def without_remarks(body: Column) -> Column:
    """The document without comments and processing instructions, which would split the text around them."""
    return F.regexp_replace(body, _REMARKS_RE, "$1")


def without_prefix(body: Column) -> Column:
    """The document with the root's namespace prefix, if any, taken off all tags (not off text in CDATA)."""
    prefix = F.regexp_extract(body, ROOT_RE, 4)
    tags = F.concat(F.lit(r"(?s)(<!\[CDATA\[.*?\]\]>)|(</?)\Q"), prefix, F.lit(r":\E"))
    return F.when(prefix == "", body).otherwise(F.regexp_replace(body, tags, F.lit("$1$2")))


def is_ask_document(body: Column) -> Column:
    """Whether a document has a ``boolean`` element, comments and CDATA text aside."""
    return F.regexp_replace(without_prefix(without_remarks(body)), _CDATA_RE, "").rlike(BOOLEAN_RE)


def spread(df: DataFrame) -> DataFrame:
    """Round-robin a small input over all task slots before CPU-heavy parsing.

    An input already split into at least as many partitions as the cluster
    runs at once is left as it is, so a large table is never shuffled here.
    """
    slots = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < slots:
        return df.repartition(slots)
    return df


def decode_responses(responses: DataFrame) -> DataFrame:
    """Parse every reply once.

    Returns ``resp_id, endpoint, status, received_at, form, reason, head,
    results, boolean`` where ``head`` is the ordered variable names,
    ``results`` an array (document order) of arrays of ``struct<name, value>``
    and ``boolean`` the raw text of the boolean element.  ``reason`` is null
    for accepted replies.
    """
    body = F.col("body")
    has_body = body.isNotNull() & (body != "")
    doc = F.when(has_body, F.from_xml(without_prefix(body), RESULTS_XML_SCHEMA, XML_OPTIONS))
    plain = spread(responses).withColumn("has_body", has_body).withColumn("body", without_remarks(body))
    parsed = plain.select(
        "resp_id", "endpoint", "status", "received_at", query_form(F.col("query")).alias("form"),
        "has_body",
        (body.rlike(ROOT_RE) & body.rlike(END_RE)).alias("root_ok"),
        without_prefix(body).rlike(BOOLEAN_RE).alias("boolean_tag"),
        doc.alias("doc"),
    )
    d = F.col("doc")
    results = F.coalesce(d["results"]["result"], F.array())
    rdf_star = F.exists(results, lambda r: F.exists(bindings_of(r), lambda b: b["triple"].isNotNull()))
    repeated = F.exists(results, lambda r: F.size(F.array_distinct(F.transform(bindings_of(r), lambda b: b["_name"])))
                        < F.size(bindings_of(r)))
    malformed = d.isNull() | d["_corrupt_record"].isNotNull() | ~F.coalesce(F.col("root_ok"), F.lit(False))
    no_boolean = (F.col("form") == "ask") & d["boolean"].isNull() & ~F.coalesce(F.col("boolean_tag"), F.lit(False))
    reason = (
        F.when(F.col("status") != 200, F.lit("http_status"))
        .when(~F.col("has_body"), F.lit("empty"))
        .when(malformed, F.lit("malformed"))
        .when(rdf_star, F.lit("rdf_star"))
        .when(repeated, F.lit("repeated_binding"))
        .when(no_boolean, F.lit("no_boolean"))
    )
    head = F.transform(F.coalesce(d["head"]["variable"], F.array()), lambda x: x["_name"])
    decoded_results = F.transform(
        results,
        lambda r: F.transform(bindings_of(r), lambda b: F.struct(b["_name"].alias("name"), binding_value(b).alias("value"))),
    )
    return parsed.select(
        "resp_id", "endpoint", "status", "received_at", "form",
        reason.alias("reason"),
        F.when(reason.isNull(), head).alias("head"),
        F.when(reason.isNull(), decoded_results).alias("results"),
        F.when(reason.isNull(), d["boolean"]).alias("boolean"),
    )


def lookup(bindings: Column, name: Column) -> Column:
    """Value bound to ``name`` in one result's bindings, or null."""
    hit = F.filter(bindings, lambda b: (b["name"] == name) & b["value"].isNotNull())
    return F.try_element_at(hit, F.lit(1))["value"]


def accepted_selects(decoded: DataFrame) -> DataFrame:
    return decoded.where(F.col("reason").isNull() & (F.col("form") == "select"))


def bindings_long(decoded: DataFrame) -> DataFrame:
    """One row per accepted SELECT reply, result and head variable (``resp_id, pos, var, value``)."""
    sel = accepted_selects(decoded)
    rows = sel.select("resp_id", F.array_distinct("head").alias("head"),
                      F.posexplode("results").alias("pos", "bindings"))
    rows = rows.select("resp_id", "pos", "bindings", F.explode("head").alias("var"))
    return rows.select("resp_id", F.col("pos").cast("int").alias("pos"), "var",
                       lookup(F.col("bindings"), F.col("var")).alias("value"))


def result_maps(decoded: DataFrame) -> DataFrame:
    """One row per result of accepted SELECT replies: ``resp_id, pos, bindings`` as a map.

    Only variables of the head that the result binds are in the map.
    """
    sel = accepted_selects(decoded)
    rows = sel.select("resp_id", "head", F.posexplode("results").alias("pos", "bindings"))
    kept = F.filter("bindings", lambda b: b["value"].isNotNull() & F.array_contains(F.col("head"), b["name"]))
    entries = F.transform(kept, lambda b: F.struct(b["name"].alias("key"), b["value"].alias("value")))
    return rows.select("resp_id", F.col("pos").cast("int").alias("pos"), F.map_from_entries(entries).alias("bindings"))


def result_variables(decoded: DataFrame) -> DataFrame:
    """Ordered head variables of accepted SELECT replies: ``resp_id, idx, var``."""
    sel = accepted_selects(decoded)
    return sel.select("resp_id", F.posexplode("head").alias("idx", "var")).select(
        "resp_id", F.col("idx").cast("int").alias("idx"), "var")


def wide_results(decoded: DataFrame, variables: list[str]) -> DataFrame:
    """Accepted SELECT replies whose head is exactly ``variables``, one term column each."""
    sel = accepted_selects(decoded).where(F.col("head") == F.array(*[F.lit(v) for v in variables]))
    rows = sel.select("resp_id", F.posexplode("results").alias("pos", "bindings"))
    return rows.select("resp_id", F.col("pos").cast("int").alias("pos"),
                       *[lookup(F.col("bindings"), F.lit(v)).alias(v) for v in variables])


def ask_answers(decoded: DataFrame) -> DataFrame:
    """Accepted ASK replies with their answer: only 'true' in any case is true."""
    ask = decoded.where(F.col("reason").isNull() & (F.col("form") == "ask"))
    return ask.select("resp_id", F.coalesce(F.lower(F.col("boolean")) == "true", F.lit(False)).alias("answer"))


def rejected(decoded: DataFrame) -> DataFrame:
    """Replies that cannot be decoded, with the first reason that applies."""
    return decoded.where(F.col("reason").isNotNull()).select("resp_id", "endpoint", "status", "reason")


def parse_results_xml(df: DataFrame, body: str = "body", source: str = "source") -> DataFrame:
    """A column of whole result documents to one row per result: ``source, pos, bindings``.

    ``bindings`` maps each head variable the result binds to its term.
    Documents that cannot be decoded give no rows; see :func:`rejected`.
    """
    as_replies = df.select(
        F.xxhash64(F.col(source)).alias("resp_id"), F.col(source).alias("endpoint"),
        F.when(is_ask_document(F.col(body)), F.lit("ASK")).otherwise(F.lit("SELECT")).alias("query"),
        F.lit(200).alias("status"), F.lit(None).cast("timestamp").alias("received_at"), F.col(body).alias("body"))
    dec = accepted_selects(decode_responses(as_replies))
    rows = dec.select(F.col("endpoint").alias(source), "head", F.posexplode("results").alias("pos", "bindings"))
    kept = F.filter("bindings", lambda b: b["value"].isNotNull() & F.array_contains(F.col("head"), b["name"]))
    entries = F.transform(kept, lambda b: F.struct(b["name"].alias("key"), b["value"].alias("value")))
    return rows.select(source, F.col("pos").cast("int").alias("pos"), F.map_from_entries(entries).alias("bindings"))
