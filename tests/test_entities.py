"""Jobs about whole entities against brute-force versions over the same tables."""

import os
import re
from collections import defaultdict

import duckdb
import pytest

from quadforge.functions.terms import QUAD_DDL, RDF_TYPE
from quadforge.operators import components, entities
from quadforge.operators.store import triples
from quadforge.plans import entities as jobs
from test_updates import _canon

V = "http://kb.example.org/vocab#"


def _folder(name):
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def _quads(data):
    return {(g, _canon(s), p, _canon(o)) for g, s, p, o in duckdb.sql(f"SELECT g, s, p, o FROM '{data}/triples.parquet'").fetchall()}


def merged(quads):
    """Quads with subjects of a shared email replaced by their least member, by repeated search."""
    by_email = defaultdict(set)
    for _, s, p, o in quads:
        if p == V + "email" and o[0] == "literal" and o[1].strip():
            by_email[o].add(s)
    groups = []
    for members in by_email.values():
        joined = [g for g in groups if g & members]
        groups = [g for g in groups if not g & members] + [set().union(members, *joined)]
    first = {}
    for group in groups:
        best = min(group, key=lambda t: (t[0] != "iri", t[1].encode()))
        first |= dict.fromkeys(group, best)
    return {(g, first.get(s, s), p, first.get(o, o)) for g, s, p, o in quads}


def _rows(df):
    return sorted(((r.g, tuple(r.s), r.p, tuple(r.o)) for r in df.collect()), key=repr)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_merged_people(spark, folder):
    assert _rows(jobs.merge_duplicate_people(spark, _folder(folder))) == sorted(merged(_quads(_folder(folder))), key=repr)


def test_merging_chains_and_odd_emails(spark, tmp_path):
    node = lambda i: ("bnode" if i % 5 == 0 else "iri", f"n{i * 37 % 100}", None, None)
    lit = lambda x: ("literal", x, None, None)
    rows = [(None, node(i), V + "email", lit(f"mail {i // 2 if k else (i + 1) // 2} {k}")) for i in range(40) for k in (0, 1)]
    rows += [("g", node(50), V + "email", lit(" ")), (None, node(51), V + "email", lit(" ")), (None, node(52), V + "email", node(51)),
             (None, node(50), "p", node(3)), (None, node(50), "p", node(4)), (None, node(39), "p", lit("n3"))]
    spark.createDataFrame(rows, QUAD_DDL).selectExpr("s", "p", "o", "g").write.parquet(f"{tmp_path}/triples.parquet")
    want = merged({(g, _canon(dict(zip(("kind", "lex", "datatype", "lang"), s))), p, _canon(dict(zip(("kind", "lex", "datatype", "lang"), o)))) for g, s, p, o in rows})
    again = jobs.merge_duplicate_people(spark, str(tmp_path))
    assert _rows(again) == sorted(want, key=repr)
    assert entities.same_by(triples(again), V + "email").count() == 0


def test_components_of_chains_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 140)] + [(200, 200), (None, 5), (300, 299)]
    got = {tuple(r) for r in components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {(i, 0) for i in range(61)} | {(i, 100) for i in range(100, 140)} | {(300, 299), (299, 299)}
    assert components.connected_components(spark.createDataFrame([], "a long, b long")).collect() == []


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_search_documents(spark, folder):
    spo = {q[1:] for q in _quads(_folder(folder))}
    names = defaultdict(list)
    for s, p, o in spo:
        if p in (V + "name", V + "title", "http://www.w3.org/2000/01/rdf-schema#label") and o[0] == "literal" and o[1].strip():
            names[s].append(o[1].encode())
    want = {s: (set(), set(), set()) for s, _, _ in spo}
    for s, p, o in spo:
        if o[0] == "literal":
            want[s][1].add((p, o[1]))
        elif p != RDF_TYPE:
            want[s][2].add((p, o[0], o[1], min(names[o]).decode() if names[o] else None))
        elif o[0] == "iri":
            want[s][0].add(o[1])
    got = jobs.search_documents(spark, _folder(folder)).collect()
    order = lambda rows: sorted(rows, key=lambda r: [x.encode() for x in (r if isinstance(r, tuple) else (r,)) if x is not None])
    assert {tuple(r.s): (r.types, [tuple(t) for t in r.texts], [tuple(x) for x in r.links]) for r in got} == {
        s: tuple(map(order, lists)) for s, lists in want.items()}
    assert len(got) == len(want)


def test_suggested_classes(spark, sf001):
    spo = {q[1:] for q in _quads(sf001)}
    known, busy = defaultdict(set), set()
    for s, p, o in spo:
        if p != RDF_TYPE:
            busy |= {s, o}
        elif o[0] == "iri":
            known[s].add(o[1])
    got = {tuple(r.s): r for r in jobs.infer_missing_types(spark, sf001).collect()}
    assert got.keys() == {s for s, _, _ in spo} and all(r.known == sorted(known[s]) and r.guess for s, r in got.items())
    judged = [s for s in got if known[s] and s in busy]
    assert sum(got[s].guess in known[s] for s in judged) >= 0.9 * len(judged)
    # Without its own class, or with another, a subject gets the same guess.
    triples_df = triples(spark.createDataFrame([(None, *t) for t in spo], QUAD_DDL))
    for s in sorted(judged, key=repr)[::len(judged) // 2]:
        others = triples_df.where(~((triples_df.p == RDF_TYPE) & (triples_df.s.lex == s[1])))
        assert {tuple(r.s): r.guess for r in entities.suggest_classes(others).collect()}[s] == got[s].guess
    none = entities.suggest_classes(triples_df.where(triples_df.p != RDF_TYPE))
    assert {r.guess for r in none.select("guess").distinct().collect()} == {None}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_broken_rules(spark, folder):
    spo = {q[1:] for q in _quads(_folder(folder))}
    held, members = defaultdict(set), defaultdict(set)
    for s, p, o in spo:
        held[s, p].add(o)
        if p == RDF_TYPE and o[0] == "iri":
            members[o[1]].add(s)
    whole = lambda o: o[0] == "literal" and o[2].endswith("#integer") and re.fullmatch("[+-]?[0-9]+", o[1])
    person, document = members[V + "Person"], members[V + "Document"]
    want = {(s, V + "name", "minCount", None) for s in person if not held[s, V + "name"]}
    want |= {(s, V + "age", "maxCount", None) for s in person if len(held[s, V + "age"]) > 1}
    want |= {(s, V + "age", "datatype", o) for s in person for o in held[s, V + "age"] if not whole(o)}
    want |= {(s, V + "memberOf", "class", o) for s in person for o in held[s, V + "memberOf"] if o not in members[V + "Organization"]}
    want |= {(s, V + "title", "minCount", None) for s in document if not held[s, V + "title"]}
    want |= {(s, V + "author", "class", o) for s in document for o in held[s, V + "author"] if o not in person}
    got = [(tuple(r.focus), r.path, r.rule, r.value and tuple(r.value)) for r in jobs.validate_shapes(spark, _folder(folder)).collect()]
    assert len(got) == len(set(got)) and set(got) == want


def test_few_merged_terms_leave_the_store_in_place(spark):
    from quadforge.functions.terms import QUAD_DDL, TERM_DDL
    from quadforge.operators.entities import replace_terms

    iri = lambda x: ("iri", x, None, None)
    quads = spark.createDataFrame([(None, iri("a"), "p", iri("b")), (None, iri("b"), "p", iri("b")), (None, iri("c"), "p", iri("b"))], QUAD_DDL)
    merged = replace_terms(quads, spark.createDataFrame([(iri("b"), iri("a"))], f"term {TERM_DDL}, same {TERM_DDL}"))
    assert sorted((r.s.lex, r.o.lex) for r in merged.collect()) == [("a", "a"), ("c", "a")]
    assert merged._jdf.queryExecution().optimizedPlan().toString().count("strategy=broadcast") == 2
