"""Jobs over the whole statement store: cleaning, profiling, updates and exports.

They read the ``triples`` table (and ``changes`` or ``graph_catalog`` where
named) of a data folder.  Jobs that produce a new store, a quarantine or text
files write them to a new folder under the shared output folder and return
the written table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import xsd
from ..functions.terms import canonical, term_sql
from ..operators import updates
from ..operators.mapping import TD, subject_iri_sql, to_quads
from ..operators.patterns import by_value
from ..operators.store import canonical_quads, dedupe_store as _dedupe, distinct_quads
from ..session import checkpoint
from ..sinks.text import quad_block, statement_line, write_text
from ..sources.tables import read_table
from .base import (CANONICAL_QUADS_SQL, DISTINCT_QUADS_SQL, SPO_SQL, all_triples, canonical_term_sql, new_output_dir,
                   raw_quads, write_and_read, write_table)

IMPORTS_MARCH = "http://kb.example.org/graph/imports/2026-03"


def dedupe_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw dump as a set of canonical quads with the number of raw rows each stands for."""
    return _dedupe(raw_quads(spark, data_dir))


def clear_graphs(spark: SparkSession, data_dir: str, graphs=(None, IMPORTS_MARCH)) -> DataFrame:
    """The store without the default graph and the March import graph."""
    return updates.clear_graphs(distinct_quads(raw_quads(spark, data_dir)), list(graphs))


def copy_into_target_graphs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct statement copied into each target graph of the catalog.

    Statements and targets are each distinct, and so are their pairs.
    """
    catalog = read_table(spark, data_dir, "graph_catalog").where(F.col("is_target")).select("graph")
    return updates.assign_graphs(all_triples(spark, data_dir), catalog)


def _change_quads(spark: SparkSession, data_dir: str, op: str) -> DataFrame:
    ch = read_table(spark, data_dir, "changes").where(F.col("op") == op)
    ch = ch.where(F.col("s").isNotNull() & F.col("p").isNotNull() & F.col("o").isNotNull())
    return canonical_quads(ch.select("g", "s", "p", "o"))


def insert_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """The store united with the statements of every add row of the change log."""
    return updates.insert_data(canonical_quads(raw_quads(spark, data_dir)), _change_quads(spark, data_dir, "add"))


def delete_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """The store without the statements named by remove rows of the change log."""
    return updates.delete_data(distinct_quads(raw_quads(spark, data_dir)), _change_quads(spark, data_dir, "remove"))


def normalize_numerics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid integer, decimal and double literals rewritten to canonical form; repeats kept."""
    q = raw_quads(spark, data_dir)
    o = F.col("o")
    is_lit = o["kind"] == "literal"
    new_lex = F.when(is_lit, xsd.canonical_numeric_lex("o.datatype", "o.lex")).otherwise(o["lex"])
    return q.withColumn("o", o.withField("lex", new_lex))


def literal_datatype_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Literals per canonical datatype, with invalid and blank lexical forms counted."""
    q = distinct_quads(raw_quads(spark, data_dir).where(F.col("o.kind") == "literal"))
    dt, lex = F.col("o.datatype"), F.col("o.lex")
    return q.groupBy(dt.alias("datatype")).agg(
        F.count(F.lit(1)).alias("literals"),
        F.count_if(xsd.lexical_invalid("o.datatype", "o.lex")).alias("invalid"),
        F.count_if(lex.rlike(r"^\s*$")).alias("blank"),
    )


def validation_reasons(q: DataFrame) -> DataFrame:
    """Canonical quads with the checks they fail: 'iri', 'lexical', 'lang', in that order."""
    bad = xsd.IRI_ILLEGAL_RE

    def bad_iri_term(c):
        return (F.col(c)["kind"] == "iri") & F.col(c)["lex"].rlike(bad)

    g = F.col("g")
    iri_bad = (bad_iri_term("s") | F.col("p").rlike(bad) | bad_iri_term("o")
               | (g.isNotNull() & ~g.startswith("_:") & g.rlike(bad)))
    o = F.col("o")
    lexical_bad = (o["kind"] == "literal") & xsd.lexical_invalid("o.datatype", "o.lex")
    lang_bad = (o["kind"] == "literal") & o["lang"].isNotNull() & ~o["lang"].rlike(xsd.LANG_RE)
    reasons = F.filter(
        F.array(
            F.when(F.coalesce(iri_bad, F.lit(False)), F.lit("iri")),
            F.when(F.coalesce(lexical_bad, F.lit(False)), F.lit("lexical")),
            F.when(F.coalesce(lang_bad, F.lit(False)), F.lit("lang")),
        ),
        lambda r: r.isNotNull(),
    )
    return q.withColumn("reasons", reasons)


def validate_statements(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Quarantine quads with illegal IRIs, invalid typed literals or bad tags.

    One write, partitioned by whether a quad passes: ``checked/passed=true``
    is the clean store and ``checked/passed=false`` the quarantine with its
    reasons.  Returns the quarantine table.
    """
    checked = validation_reasons(distinct_quads(raw_quads(spark, data_dir)))
    checked = checked.withColumn("passed", F.size("reasons") == 0)
    path = write_table(checked, spark, "validate_statements", "checked", out_dir, partition_by=["passed"])
    quarantine = spark.read.parquet(path).where(~F.col("passed"))
    return quarantine.select("g", "s", "p", "o", "reasons")


def export_statement_lines(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The store as statement lines, graphs dropped; written as text files.

    The lines are computed once into a table, which the text files are
    written from and which is returned (one row per distinct statement).
    """
    t = all_triples(spark, data_dir)
    lines = t.select(statement_line(F.col("s"), F.col("p"), F.col("o")).alias("line"))
    base = out_dir or new_output_dir(spark, "export_statement_lines")
    lines = spark.read.parquet(write_table(lines, spark, "export_statement_lines", "lines", base))
    write_text(lines, "line", f"{base}/text")
    return lines


def export_quad_lines(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The store as statement text, named-graph statements wrapped in GRAPH blocks; written as text files.

    The blocks are computed once into a table, which the text files are
    written from and which is returned (one row per distinct quad).
    """
    q = distinct_quads(raw_quads(spark, data_dir))
    text = q.select(quad_block(F.col("g"), statement_line(F.col("s"), F.col("p"), F.col("o"))).alias("text"))
    base = out_dir or new_output_dir(spark, "export_quad_lines")
    text = spark.read.parquet(write_table(text, spark, "export_quad_lines", "blocks", base))
    write_text(text, "text", f"{base}/text")
    return text


def add_documents_to_graphs(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The store with the document library added to every target graph, written to a new location.

    Each document is a subject with one statement per value; its text is tagged with its language.  Without
    target graphs the statements go to the default graph.
    """
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    text = term_sql("'literal'", "text", "CAST(NULL AS string)", "nullif(lang, '')")
    texts = docs.where("text IS NOT NULL").selectExpr(
        "CAST(NULL AS string) AS g", f"{subject_iri_sql('documents', 'doc_id')} AS s", f"'{TD}text' AS p",
        f"{text} AS o")
    new = to_quads(docs.drop("text"), "documents", "doc_id").unionByName(texts).unionByName(
        to_quads(labels, "documents", "doc_id"))
    targets = read_table(spark, data_dir, "graph_catalog").where("is_target").select("graph")
    store = updates.insert_into_graphs(distinct_quads(raw_quads(spark, data_dir)), canonical_quads(new), targets)
    return write_and_read(store, spark, "add_documents_to_graphs", "store", out_dir)


def in_value_order(quads: DataFrame) -> DataFrame:
    """Canonical quads in order of predicate, then object, subject and graph, in SPARQL's order.

    Values are read once for each row: a sort by expressions would read them at each comparison.
    """
    graph = F.expr("CASE WHEN g IS NULL THEN 0 WHEN startswith(g, '_:') THEN 1 ELSE 2 END")
    texts = ("lex", "datatype", "lang")  # sorted by where they are, not copied
    keyed = quads.withColumns({f"_{c}": by_value(c).dropFields(*texts) for c in "os"} | {"_g": graph})
    return keyed.orderBy("p", *(k for c in "os" for k in (f"_{c}", *(f"{c}.{x}" for x in texts))), "_g", "g").select("p", "o", "s", "g")


def sort_store_by_value(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The store in order of predicate and object value, with each quad's position, written in that order."""
    ordered = in_value_order(distinct_quads(raw_quads(spark, data_dir)))
    # Places within a task's range, then the number of quads in the ranges before it.
    placed = checkpoint(ordered.select("p", "o", "s", "g", F.spark_partition_id().alias("part"),
                                       F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1).alias("place")), spark)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row for each task
    starts = placed.groupBy("part").agg(F.count("*").alias("n")).select(
        "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    numbered = placed.join(F.broadcast(starts), "part").select((F.col("start") + F.col("place") + 1).alias("position"), "p", "o", "s", "g")
    return write_and_read(numbered, spark, "sort_store_by_value", "store", out_dir)


def predicate_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per graph and predicate: statements, distinct subjects and distinct objects."""
    q = distinct_quads(raw_quads(spark, data_dir))
    return q.groupBy("g", "p").agg(
        F.count(F.lit(1)).alias("statements"),
        F.count_distinct("s").alias("subjects"),
        F.count_distinct("o").alias("objects"),
    )


def language_tag_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Literals per lower-cased language tag and the raw spellings seen."""
    raw = raw_quads(spark, data_dir).where(F.col("o.lang").isNotNull())
    tag = F.lower("o.lang").alias("lang")
    literals = distinct_quads(raw).groupBy(tag).agg(F.count(F.lit(1)).alias("literals"))
    # Distinct spellings first, so that a list holds spellings and not literals.
    spellings = raw.select(tag, F.col("o.lang").alias("raw")).distinct().groupBy("lang").agg(
        F.array_sort(F.collect_list("raw")).alias("spellings"))
    return literals.join(spellings, "lang")


def distinct_objects_approx(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Per predicate: an estimate of distinct objects (HyperLogLog++) and exact distinct subjects.

    Copies change neither figure, so the raw statements are read without removing them.  The two are
    counted apart: together, Spark would keep a sketch for every subject of a predicate.
    """
    t = raw_quads(spark, data_dir).select("p", canonical("s", nullable=False).alias("s"), canonical("o", nullable=False).alias("o"))
    estimate = t.groupBy("p").agg(
        F.approx_count_distinct(F.xxhash64(F.col("o.kind"), F.col("o.lex"), F.col("o.datatype"),
                                           F.col("o.lang")), rsd).cast("double").alias("estimate"))
    return estimate.join(t.groupBy("p").agg(F.count_distinct("s").alias("exact_subjects")), "p")


def score_quantiles_approx(spark: SparkSession, data_dir: str, accuracy: int = 100_000) -> DataFrame:
    """Median, 90th and 99th percentile of finite v:score doubles, with the exact count."""
    from .graph import score_value
    from .base import v

    t = all_triples(spark, data_dir).where(F.col("p") == v("score"))
    vals = t.select(score_value("o").alias("value"))
    vals = vals.where(F.col("value").isNotNull() & ~F.isnan("value")
                      & (F.abs(F.col("value")) != float("inf")))
    qs = [0.5, 0.9, 0.99]
    agg = vals.agg(F.percentile_approx("value", qs, accuracy).alias("vals"), F.count(F.lit(1)).alias("n"))
    return agg.select(
        F.inline(F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("vals").alias("value"))),
        "n",
    )


_XSDNS = "http://www.w3.org/2001/XMLSchema#"

DEDUPE_STORE_SQL = f"SELECT g, s, p, o, count(*) AS copies FROM ({CANONICAL_QUADS_SQL}) GROUP BY ALL"

CLEAR_GRAPHS_SQL = f"""
SELECT * FROM ({DISTINCT_QUADS_SQL}) WHERE g IS NOT NULL AND g <> '{IMPORTS_MARCH}'
"""

COPY_INTO_TARGET_GRAPHS_SQL = f"""
SELECT DISTINCT CASE WHEN c.graph LIKE '\\_:%' ESCAPE '\\' THEN 'urn:nodeid:' || substr(c.graph, 3) ELSE c.graph END AS g,
       t.s, t.p, t.o
FROM ({SPO_SQL}) t, graph_catalog c WHERE c.is_target
"""

PREDICATE_PROFILE_SQL = f"""
SELECT g, p, count(*) AS statements, count(DISTINCT s) AS subjects, count(DISTINCT o) AS objects
FROM ({DISTINCT_QUADS_SQL}) GROUP BY g, p
"""


INSERT_STATEMENTS_SQL = f"""
SELECT DISTINCT * FROM (
  {CANONICAL_QUADS_SQL}
  UNION ALL
  {CANONICAL_QUADS_SQL.replace("FROM triples", "FROM changes WHERE op = 'add' AND s IS NOT NULL AND p IS NOT NULL AND o IS NOT NULL")}
)
"""

DELETE_STATEMENTS_SQL = f"""
SELECT * FROM ({DISTINCT_QUADS_SQL}) q
WHERE NOT EXISTS (
  SELECT 1 FROM ({CANONICAL_QUADS_SQL.replace("FROM triples", "FROM changes WHERE op = 'remove'")}) r
  WHERE r.g IS NOT DISTINCT FROM q.g AND r.s = q.s AND r.p = q.p AND r.o = q.o)
"""

LANGUAGE_TAG_PROFILE_SQL = f"""
WITH raw AS (SELECT g, {canonical_term_sql('s')} AS s, p, {canonical_term_sql('o')} AS o, o.lang AS raw_lang
             FROM triples WHERE o.lang IS NOT NULL)
SELECT o.lang AS lang, count(DISTINCT (g, s, p, o)) AS literals,
       list_sort(list(DISTINCT raw_lang)) AS spellings
FROM raw GROUP BY o.lang
"""
