"""Graph-pattern jobs over the statement store.

Each job reads the ``triples`` table of a data folder, works on the set of
distinct canonical statements (over all graphs unless it names one) and
returns solutions as term columns.  Constant predicates and objects are
filters that Catalyst pushes below the distinct and into the Parquet scan,
so every job reads only the statements its patterns can match.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from ..functions import xsd
from ..functions.terms import IRI, RDF_TYPE, RDFS_LABEL, XSD, Literal, canonical
from ..operators import paths
from ..operators.mapping import typed_value
from ..operators.patterns import match, minus, not_exists, optional, union, values
from ..operators.skew import salted_join
from ..operators.store import triples
from .base import CANONICAL_QUADS_SQL, DISTINCT_QUADS_SQL, SPO_SQL, all_triples, raw_quads, v

PEOPLE_GRAPH = "http://kb.example.org/graph/people"
HUB = "http://kb.example.org/id/hub"
SEED_PERSON = "http://kb.example.org/id/person/00-0000000"


def _order_key(t: Column) -> Column:
    """Order of terms by lex (code point), an IRI before a blank node on equal lex."""
    rank = F.when(t["kind"] == "iri", 0).when(t["kind"] == "bnode", 1).otherwise(2)
    return F.struct(t["lex"].alias("lex"), rank.alias("rank"))


def match_knows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pattern ?s v:knows ?o over the default graph."""
    data = triples(raw_quads(spark, data_dir), graph="default")
    return match(data, "?s", v("knows"), "?o")


def knows_in_people_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """knows statements inside the people graph only."""
    data = triples(raw_quads(spark, data_dir), graph=PEOPLE_GRAPH)
    return match(data, "?s", v("knows"), "?o")


def friends_of_friends(spark: SparkSession, data_dir: str) -> DataFrame:
    """People two knows steps apart, with the number of distinct intermediaries."""
    data = all_triples(spark, data_dir)
    knows = paths.edges(data, v("knows"))
    pairs = paths.sequence(knows, knows, hot_safe=True).withColumnRenamed("mid", "y")
    pairs = pairs.where(F.col("x") != F.col("z"))
    # Statements are distinct, so each (x, y, z) occurs once and a count is a distinct count.
    return pairs.groupBy("x", "z").agg(F.count(F.lit(1)).alias("paths"))


def mutual_likes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unordered pairs that like each other, the smaller term first."""
    data = all_triples(spark, data_dir)
    likes = match(data, "?x", v("likes"), "?y")
    back = likes.select(F.col("y").alias("x"), F.col("x").alias("y"))
    both = likes.join(back, on=["x", "y"], how="left_semi")
    return both.where((F.col("x") != F.col("y")) & (_order_key(F.col("x")) < _order_key(F.col("y"))))


def likes_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Directed likes cycles of three distinct subjects, rotated to start at the smallest."""
    data = all_triples(spark, data_dir)
    e = match(data, "?a", v("likes"), "?b")
    xy = e.select(F.col("a").alias("x"), F.col("b").alias("y"))
    yz = e.select(F.col("a").alias("y"), F.col("b").alias("z"))
    zx = e.select(F.col("a").alias("z"), F.col("b").alias("x"))
    kx, ky = _order_key(F.col("x")), _order_key(F.col("y"))
    paths2 = salted_join(xy.where(kx < ky), yz, "y").where(_order_key(F.col("x")) < _order_key(F.col("z")))
    paths2 = paths2.where(F.col("y") != F.col("z"))
    return paths2.join(zx, on=["z", "x"], how="left_semi").select("x", "y", "z")


def persons_optional_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every person with each of their ages, or one row with a null age."""
    data = all_triples(spark, data_dir)
    persons = match(data, "?p", RDF_TYPE, IRI(v("Person")))
    ages = match(data, "?p", v("age"), "?age")
    return optional(persons, ages)


def names_and_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bag union of v:name and rdfs:label solutions."""
    data = all_triples(spark, data_dir)
    return union(match(data, "?x", v("name"), "?n"), match(data, "?x", RDFS_LABEL, "?n"))


def persons_without_email(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persons with no v:email statement."""
    data = all_triples(spark, data_dir)
    persons = match(data, "?p", RDF_TYPE, IRI(v("Person")))
    return not_exists(persons, match(data, "?p", v("email"), "?e"))


def orgs_without_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Organisations that are the object of no v:memberOf statement."""
    data = all_triples(spark, data_dir)
    orgs = match(data, "?o", RDF_TYPE, IRI(v("Organization")))
    return minus(orgs, match(data, "?m", v("memberOf"), "?o"))


def numeric_at_least(t: str, bound: int) -> Column:
    """``t >= bound`` by value for numeric literals (``t`` is a term column's SQL); NULL otherwise.

    Integer-family and decimal values compare exactly on their text; float
    and double compare as IEEE doubles, where NaN is never at least anything.
    """
    dt, lex = f"{t}.datatype", f"{t}.lex"
    valid = f"({t}.kind = 'literal' AND coalesce({xsd.lexical_valid_sql(dt, lex)}, false))"
    kind = xsd.numeric_kind_sql(dt)
    whole = f"regexp_replace(regexp_extract({lex}, '^[+-]?([0-9]*)', 1), '^0+', '')"
    negative = f"(startswith({lex}, '-') AND {lex} rlike '[1-9]')"
    b = str(bound)
    exact = f"(NOT {negative} AND (length({whole}) > {len(b)} OR (length({whole}) = {len(b)} AND {whole} >= '{b}')))"
    dbl = xsd.double_value_sql(lex)
    return F.expr(
        f"CASE WHEN {valid} AND {kind} IN ('integer', 'decimal') THEN {exact} "
        f"WHEN {valid} AND {kind} IN ('double', 'float') THEN (NOT isnan({dbl}) AND {dbl} >= {bound}) END"
    )


def adults_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """?p v:age ?age FILTER(?age >= 18), compared by value."""
    data = all_triples(spark, data_dir)
    ages = match(data, "?p", v("age"), "?age")
    return ages.where(F.coalesce(numeric_at_least("age", 18), F.lit(False)))


def birth_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """?p v:born ?d with ?year = YEAR(?d), unbound when d is not a valid dateTime."""
    data = all_triples(spark, data_dir)
    born = match(data, "?p", v("born"), "?d")
    d = F.col("d")
    ok = (d["kind"] == "literal") & (d["datatype"] == XSD + "dateTime") & xsd.datetime_valid("d.lex")
    year = F.regexp_extract(d["lex"], r"^(-?[0-9]+)-", 1).try_cast("bigint")
    return born.withColumn("year", F.when(ok, year))


# The inline table of inline_values_join: (predicate, object), None for UNDEF.
INLINE_VALUES = [
    (IRI(v("active")), Literal("true", XSD + "boolean")),
    (IRI(v("memberOf")), None),
    (None, Literal("Mar Kor")),
]


def inline_values_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """?s ?p ?o joined with a VALUES table whose undefined cells match anything."""
    data = all_triples(spark, data_dir)
    sol = match(data, "?s", "?p", "?o")
    joined = values(sol, ["p", "o"], INLINE_VALUES)
    return joined.select("s", F.col("p.lex").alias("p"), "o")


def members_per_org(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members per organisation, keeping those with at least five."""
    data = all_triples(spark, data_dir)
    m = match(data, "?m", v("memberOf"), "?org")
    return m.groupBy("org").agg(F.count(F.lit(1)).alias("members")).where(F.col("members") >= 5)


def labels_group_concat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each subject's distinct rdfs:label texts, sorted and joined by a space."""
    data = all_triples(spark, data_dir)
    lab = match(data, "?x", RDFS_LABEL, "?l").select("x", F.col("l.lex").alias("lex")).distinct()
    texts = F.array_sort(F.collect_list("lex"))
    return lab.groupBy("x").agg(F.count(F.lit(1)).alias("n"), F.array_join(texts, " ").alias("labels"))


def score_value(t: str) -> Column:
    """Double of a score literal (``t`` is a term column's SQL) typed xsd:double with a valid form."""
    return F.expr(f"CASE WHEN {t}.kind = 'literal' AND {t}.datatype = '{XSD}double' "
                  f"THEN {xsd.double_value_sql(t + '.lex')} END")


def avg_score_by_org(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean member score per organisation over the matching (member, score) solutions."""
    data = all_triples(spark, data_dir)
    members = match(data, "?m", v("memberOf"), "?org")
    scores = match(data, "?m", v("score"), "?s").withColumn("value", score_value("s"))
    scores = scores.where(F.col("value").isNotNull())
    j = members.join(scores, on="m")
    return j.groupBy("org").agg(F.count(F.lit(1)).alias("n"), F.avg("value").alias("avg_score"))


def top_scores(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` greatest person scores, ranked."""
    data = all_triples(spark, data_dir)
    s = match(data, "?p", v("score"), "?s").withColumn("value", score_value("s"))
    s = s.where(F.col("value").isNotNull() & ~F.isnan("value"))
    order = [F.col("value").desc(), F.col("p.lex").asc(), F.col("s.lex").asc()]
    top = s.orderBy(*order).limit(k)
    # The window runs over the k rows the top-k left, never over the data.
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int")).select(
        "rank", "p", "s", "value")


def subject_degree_top(spark: SparkSession, data_dir: str, k: int = 50) -> DataFrame:
    """The ``k`` subjects with the most distinct statements."""
    data = all_triples(spark, data_dir)
    deg = data.groupBy("s").agg(F.count(F.lit(1)).alias("degree"))
    order = [F.col("degree").desc(), F.col("s.kind").asc(), F.col("s.lex").asc()]
    top = deg.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int")).select(
        "rank", "s", "degree")


def statements_per_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """GRAPH ?g { ?s ?p ?o }: statements and distinct subjects per named graph."""
    from ..operators.store import distinct_quads

    q = distinct_quads(raw_quads(spark, data_dir).where(F.col("g").isNotNull()))
    return q.groupBy("g").agg(F.count(F.lit(1)).alias("statements"), F.count_distinct("s").alias("subjects"))


def knows_reachable(spark: SparkSession, data_dir: str, seed: str = SEED_PERSON) -> DataFrame:
    """Everyone reachable from the seed over knows+, with the fewest steps."""
    data = all_triples(spark, data_dir)
    e = paths.edges(data, v("knows"))
    seeds = spark.range(1).select(IRI(seed).col().alias("x"))
    reach = paths.reachable(e, seeds)
    return reach.select(F.col("y").alias("node"), F.col("hops").cast("int").alias("hops"))


def partof_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transitive closure of v:partOf with the least number of hops."""
    data = all_triples(spark, data_dir)
    reach = paths.closure(paths.edges(data, v("partOf")))
    return reach.select("x", "y", F.col("hops").cast("int").alias("hops"))


def coauthors(spark: SparkSession, data_dir: str) -> DataFrame:
    """?p ^v:author/v:author ?q with p != q, and the number of linking documents."""
    data = all_triples(spark, data_dir)
    a = paths.edges(data, v("author"))
    pairs = paths.sequence(paths.inverse(a), a, hot_safe=True).where(F.col("x") != F.col("z"))
    return pairs.groupBy(F.col("x").alias("p"), F.col("z").alias("q")).agg(F.count(F.lit(1)).alias("docs"))


def contacts_any_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """?x (v:knows|v:likes) ?y with the predicates that link each pair."""
    data = all_triples(spark, data_dir)
    links = data.where(F.col("p").isin(v("knows"), v("likes"))).select(
        F.col("s").alias("x"), F.col("o").alias("y"), "p")
    return links.groupBy("x", "y").agg(F.array_sort(F.collect_set("p")).alias("via"))


def class_instance_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct instances per class from rdf:type statements."""
    data = all_triples(spark, data_dir)
    t = match(data, "?x", RDF_TYPE, "?class")
    return t.groupBy("class").agg(F.count(F.lit(1)).alias("instances"))


# Typed columns of a person: predicate, output column and target type.
PERSON_COLUMNS = [
    ("name", "name", "string"),
    ("age", "age", "integer"),
    ("height", "height", "decimal(24,4)"),
    ("score", "score", "double"),
    ("born", "born", "timestamp"),
    ("active", "active", "boolean"),
]


def _person_value(o: str, target: str) -> Column:
    if target == "integer":
        return F.when(F.col("o.datatype") == XSD + "integer", typed_value(o, "long"))
    if target == "double":
        return F.when(F.col("o.datatype") == XSD + "double", typed_value(o, "double"))
    return typed_value(o, target)


def typed_person_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every person as one row of native typed columns; invalid values are null."""
    data = all_triples(spark, data_dir)
    persons = match(data, "?p", RDF_TYPE, IRI(v("Person"))).select(F.col("p.lex").alias("person"))
    preds = [v(p) for p, _, _ in PERSON_COLUMNS]
    facts = data.where(F.col("p").isin(*preds)).select(F.col("s.lex").alias("person"), "p", "o")
    facts = facts.join(persons, on="person", how="left_semi")
    aggs = [
        F.min(F.when(F.col("p") == v(pred), _person_value("o", target))).alias(col)
        for pred, col, target in PERSON_COLUMNS
    ]
    per_person = facts.groupBy("person").agg(*aggs)
    return persons.join(per_person, on="person", how="left").select(
        "person", "name", "age", "height", "score", "born", "active")


def hub_attribute_profile(spark: SparkSession, data_dir: str, subject: str = HUB) -> DataFrame:
    """Per predicate of the wide hub subject: raw rows, distinct values and graphs."""
    raw = raw_quads(spark, data_dir)
    hub = raw.where((F.col("s.kind") == "iri") & (F.col("s.lex") == subject))
    hub = hub.select("p", "g", canonical("o", nullable=False).alias("o"))
    return hub.groupBy("p").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("o").alias("values"),
        F.count_distinct(F.struct("g")).alias("graphs"),
    )


def dangling_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per predicate, IRI objects that are never the subject of any statement (broken links).

    ``dangling`` counts such distinct objects and ``example`` is the least of
    them by code point, to start a fix from.  One anti join of the distinct
    IRI objects against the distinct IRI subjects.
    """
    data = all_triples(spark, data_dir)
    objects = data.where(F.col("o.kind") == "iri").select("p", F.col("o.lex").alias("iri")).distinct()
    subjects = data.where(F.col("s.kind") == "iri").select(F.col("s.lex").alias("iri")).distinct()
    missing = objects.join(subjects, on="iri", how="left_anti")
    return missing.groupBy("p").agg(F.count(F.lit(1)).alias("dangling"), F.min("iri").alias("example"))


# Reference SQL (DuckDB) for the jobs above, over the same tables as views.
_V = "http://kb.example.org/vocab#"
_TYPE = "http://www.w3.org/1999/02/22-rdf-syntax-ns#type"
_LABEL = "http://www.w3.org/2000/01/rdf-schema#label"
_XSD = "http://www.w3.org/2001/XMLSchema#"

MATCH_KNOWS_SQL = f"""
SELECT DISTINCT s, o FROM ({CANONICAL_QUADS_SQL}) WHERE g IS NULL AND p = '{_V}knows'
"""

KNOWS_IN_PEOPLE_GRAPH_SQL = f"""
SELECT DISTINCT s, o FROM ({CANONICAL_QUADS_SQL})
WHERE g = 'http://kb.example.org/graph/people' AND p = '{_V}knows'
"""

FRIENDS_OF_FRIENDS_SQL = f"""
WITH t AS ({SPO_SQL}), k AS (SELECT s, o FROM t WHERE p = '{_V}knows')
SELECT a.s AS x, b.o AS z, count(DISTINCT a.o) AS paths
FROM k a JOIN k b ON a.o = b.s WHERE a.s <> b.o GROUP BY a.s, b.o
"""

MUTUAL_LIKES_SQL = f"""
WITH t AS ({SPO_SQL}), l AS (SELECT s, o FROM t WHERE p = '{_V}likes')
SELECT a.s AS x, a.o AS y FROM l a JOIN l b ON a.s = b.o AND a.o = b.s
WHERE a.s <> a.o AND (a.s.lex < a.o.lex OR (a.s.lex = a.o.lex AND a.s.kind = 'iri'))
"""

LIKES_TRIANGLES_SQL = f"""
WITH t AS ({SPO_SQL}), l AS (SELECT s, o FROM t WHERE p = '{_V}likes')
SELECT a.s AS x, b.s AS y, c.s AS z FROM l a JOIN l b ON a.o = b.s JOIN l c ON b.o = c.s AND c.o = a.s
WHERE a.s <> b.s AND b.s <> c.s AND a.s <> c.s
  AND (a.s.lex, CASE a.s.kind WHEN 'iri' THEN 0 ELSE 1 END) < (b.s.lex, CASE b.s.kind WHEN 'iri' THEN 0 ELSE 1 END)
  AND (a.s.lex, CASE a.s.kind WHEN 'iri' THEN 0 ELSE 1 END) < (c.s.lex, CASE c.s.kind WHEN 'iri' THEN 0 ELSE 1 END)
"""

PERSONS_OPTIONAL_AGE_SQL = f"""
WITH t AS ({SPO_SQL}),
persons AS (SELECT s AS p FROM t WHERE p = '{_TYPE}' AND o.kind = 'iri' AND o.lex = '{_V}Person'),
ages AS (SELECT s AS p, o AS age FROM t WHERE p = '{_V}age')
SELECT persons.p, ages.age FROM persons LEFT JOIN ages ON persons.p = ages.p
"""

NAMES_AND_LABELS_SQL = f"""
WITH t AS ({SPO_SQL})
SELECT s AS x, o AS n FROM t WHERE p = '{_V}name'
UNION ALL SELECT s AS x, o AS n FROM t WHERE p = '{_LABEL}'
"""

PERSONS_WITHOUT_EMAIL_SQL = f"""
WITH t AS ({SPO_SQL})
SELECT DISTINCT s AS p FROM t WHERE p = '{_TYPE}' AND o.kind = 'iri' AND o.lex = '{_V}Person'
AND s NOT IN (SELECT s FROM t WHERE p = '{_V}email')
"""

ORGS_WITHOUT_MEMBERS_SQL = f"""
WITH t AS ({SPO_SQL})
SELECT DISTINCT s AS o FROM t WHERE p = '{_TYPE}' AND o.kind = 'iri' AND o.lex = '{_V}Organization'
AND s NOT IN (SELECT o FROM t WHERE p = '{_V}memberOf')
"""

MEMBERS_PER_ORG_SQL = f"""
WITH t AS ({SPO_SQL})
SELECT o AS org, count(DISTINCT s) AS members FROM t WHERE p = '{_V}memberOf'
GROUP BY o HAVING count(DISTINCT s) >= 5
"""

LABELS_GROUP_CONCAT_SQL = f"""
WITH t AS ({SPO_SQL}), l AS (SELECT DISTINCT s AS x, o.lex AS lex FROM t WHERE p = '{_LABEL}')
SELECT x, count(*) AS n, string_agg(lex, ' ' ORDER BY lex COLLATE "C") AS labels FROM l GROUP BY x
"""

SUBJECT_DEGREE_TOP_SQL = f"""
WITH t AS ({SPO_SQL}), d AS (SELECT s, count(*) AS degree FROM t GROUP BY s)
SELECT CAST(row_number() OVER (ORDER BY degree DESC, s.kind, s.lex COLLATE "C") AS INTEGER) AS rank, s, degree
FROM d ORDER BY degree DESC, s.kind, s.lex COLLATE "C" LIMIT 50
"""

STATEMENTS_PER_GRAPH_SQL = f"""
SELECT g, count(*) AS statements, count(DISTINCT s) AS subjects FROM ({DISTINCT_QUADS_SQL})
WHERE g IS NOT NULL GROUP BY g
"""

COAUTHORS_SQL = f"""
WITH t AS ({SPO_SQL}), a AS (SELECT s AS d, o AS who FROM t WHERE p = '{_V}author')
SELECT a1.who AS p, a2.who AS q, count(DISTINCT a1.d) AS docs FROM a a1 JOIN a a2 ON a1.d = a2.d
WHERE a1.who <> a2.who GROUP BY a1.who, a2.who
"""

CONTACTS_ANY_PATH_SQL = f"""
WITH t AS ({SPO_SQL})
SELECT s AS x, o AS y, list_sort(list(DISTINCT p)) AS via FROM t
WHERE p IN ('{_V}knows', '{_V}likes') GROUP BY s, o
"""

CLASS_INSTANCE_COUNTS_SQL = f"""
WITH t AS ({SPO_SQL})
SELECT o AS class, count(DISTINCT s) AS instances FROM t WHERE p = '{_TYPE}' GROUP BY o
"""

HUB_ATTRIBUTE_PROFILE_SQL = f"""
WITH h AS ({CANONICAL_QUADS_SQL} WHERE s.kind = 'iri' AND s.lex = 'http://kb.example.org/id/hub')
SELECT p, count(*) AS rows, count(DISTINCT o) AS "values",
       count(DISTINCT coalesce('<' || g, 'default')) AS graphs FROM h GROUP BY p
"""

PARTOF_CLOSURE_SQL = f"""
WITH RECURSIVE e AS (SELECT DISTINCT s AS x, o AS y FROM ({SPO_SQL}) WHERE p = '{_V}partOf'),
r(x, y, hops) AS (
  SELECT x, y, 1 FROM e
  UNION
  SELECT r.x, e.y, r.hops + 1 FROM r JOIN e ON r.y = e.x WHERE r.hops < 64
)
SELECT x, y, CAST(min(hops) AS INTEGER) AS hops FROM r GROUP BY x, y
"""

_DOUBLE_RE = r"^(([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([Ee][+-]?[0-9]+)?)|-?INF|NaN)$"
_SCORE_VALUE_SQL = (
    f"CASE WHEN o.kind = 'literal' AND o.datatype = '{_XSD}double' AND regexp_matches(o.lex, '{_DOUBLE_RE}') "
    "THEN (CASE o.lex WHEN 'INF' THEN 'Infinity'::DOUBLE WHEN '-INF' THEN '-Infinity'::DOUBLE "
    "WHEN 'NaN' THEN 'NaN'::DOUBLE ELSE CAST(o.lex AS DOUBLE) END) END"
)

AVG_SCORE_BY_ORG_SQL = f"""
WITH t AS ({SPO_SQL}),
m AS (SELECT s AS m, o AS org FROM t WHERE p = '{_V}memberOf'),
sc AS (SELECT s AS m, {_SCORE_VALUE_SQL} AS value FROM t WHERE p = '{_V}score')
SELECT org, count(*) AS n, avg(value) AS avg_score FROM m JOIN sc ON m.m = sc.m
WHERE value IS NOT NULL GROUP BY org
"""

TOP_SCORES_SQL = f"""
WITH t AS ({SPO_SQL}),
sc AS (SELECT s AS p, o AS s, {_SCORE_VALUE_SQL} AS value FROM t WHERE p = '{_V}score')
SELECT CAST(row_number() OVER (ORDER BY value DESC, p.lex COLLATE "C", s.lex COLLATE "C") AS INTEGER) AS rank,
       p, s, value
FROM sc WHERE value IS NOT NULL AND NOT isnan(value)
ORDER BY value DESC, p.lex COLLATE "C", s.lex COLLATE "C" LIMIT 100
"""

INLINE_VALUES_JOIN_SQL = f"""
WITH t AS ({SPO_SQL}),
vals(vp, vo) AS (VALUES
  ('{_V}active', {{'kind': 'literal', 'lex': 'true', 'datatype': '{_XSD}boolean', 'lang': NULL::VARCHAR}}),
  ('{_V}memberOf', NULL),
  (NULL, {{'kind': 'literal', 'lex': 'Mar Kor', 'datatype': '{_XSD}string', 'lang': NULL::VARCHAR}}))
SELECT t.s, t.p, t.o FROM t JOIN vals ON (vals.vp IS NULL OR vals.vp = t.p) AND (vals.vo IS NULL OR vals.vo = t.o)
"""

KNOWS_REACHABLE_SQL = f"""
WITH RECURSIVE e AS (SELECT DISTINCT s AS x, o AS y FROM ({SPO_SQL}) WHERE p = '{_V}knows'),
r(node, hops) AS (
  SELECT y, 1 FROM e WHERE x.kind = 'iri' AND x.lex = '{SEED_PERSON}'
  UNION
  SELECT e.y, r.hops + 1 FROM r JOIN e ON r.node = e.x WHERE r.hops < 64
)
SELECT node, CAST(min(hops) AS INTEGER) AS hops FROM r GROUP BY node
"""

DANGLING_REFERENCES_SQL = f"""
WITH t AS ({SPO_SQL}),
obj AS (SELECT DISTINCT p, o.lex AS iri FROM t WHERE o.kind = 'iri'),
subj AS (SELECT DISTINCT s.lex AS iri FROM t WHERE s.kind = 'iri')
SELECT p, count(*) AS dangling, min(iri COLLATE "C") AS example FROM obj
WHERE iri NOT IN (SELECT iri FROM subj) GROUP BY p
"""
