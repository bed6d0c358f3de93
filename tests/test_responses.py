"""Decoding of result replies: hand-built documents and a brute-force decoder over the tables."""

import csv
import io
import json
import os
import re
import xml.etree.ElementTree as ET
from collections import Counter

import duckdb
import pytest

from pyspark.sql import functions as F

from quadforge.plans import changelog, files
from quadforge.plans import responses as R
from quadforge.sinks.documents import write_documents
from quadforge.sources import result_files
from quadforge.sources import results_xml as rx

NS_ATTR = 'xmlns="http://www.w3.org/2005/sparql-results#"'
XSD = "http://www.w3.org/2001/XMLSchema#"
SCHEMA = ("resp_id bigint, endpoint string, query string, status int, content_type string, "
          "received_at timestamp, body string")


def _doc(head, results):
    vars_ = "".join(f'<variable name="{v}"/>' for v in head)
    res = "".join(f"<result>{r}</result>" for r in results)
    return f'<?xml version="1.0"?>\n<sparql {NS_ATTR}><head>{vars_}</head><results>{res}</results></sparql>'


def _b(name, inner):
    return f'<binding name="{name}">{inner}</binding>'


# Made-up replies for the test: a typed result table, edge cases, ASK answers and broken bodies.
TEST_REPLIES = [
    (1, "SELECT ?a ?b ?c WHERE { ?a ?b ?c }", 200, _doc(["a", "b", "c"], [
        _b("a", "<uri>http://shop.test/item/7</uri>") + _b("b", "<uri>http://shop.test/colour</uri>")
        + _b("c", "<literal>dark blue</literal>"),
        _b("a", "<uri>http://shop.test/item/7</uri>") + _b("b", "<uri>http://shop.test/stock</uri>")
        + _b("c", f'<literal datatype="{XSD}integer">+007</literal>'),
        _b("a", "<uri>http://shop.test/item/7</uri>") + _b("b", "<uri>http://shop.test/sold</uri>")
        + _b("c", f'<literal datatype="{XSD}dateTime">2026-05-17T08:30:15.25+02:00</literal>'),
        _b("a", "<bnode>b1</bnode>") + _b("c", '<literal xml:lang="de">hallo</literal>'),
        _b("a", "<uri>urn:x:a,b</uri>") + _b("b", "<unbound/>") + _b("c", "<literal>   </literal>"),
        _b("c", "<literal><![CDATA[x</result>y]]></literal>") + _b("zzz", "<uri>ignored</uri>"),
        _b("c", '<literal>q"r &amp; a,b\nz</literal>'),
        "",
    ])),
    (2, "  ask { ?s ?p ?o }", 200, f"<sparql {NS_ATTR}><head/><boolean>TRUE</boolean></sparql>"),
    (3, "ASK {}", 200, f"<sparql {NS_ATTR}><head/><boolean>1</boolean></sparql>"),
    (4, "ASK {}", 200, f"<sparql {NS_ATTR}><head/></sparql>"),
    (5, "SELECT ?a {}", 500, "<!DOCTYPE html><html><body>error</body></html>"),
    (6, "SELECT ?a {}", 200, '{"message": "Syntax error", "code": 400}'),
    (7, "SELECT ?a {}", 200, _doc(["a"], [_b("a", "<uri>x</uri>")])[:-30]),
    (8, "SELECT ?a {}", 200, "<!DOCTYPE html><html><head><title>x</title></head></html>"),
    (9, "SELECT ?a {}", 200, None),
    (10, "SELECT ?a {}", 200, _doc(["a"], [_b("a", "<uri>x</uri>") + _b("a", "<uri>y</uri>")])),
    (11, "SELECT ?a {}", 200, _doc(["a"], [_b("a", "<triple><subject><uri>x</uri></subject></triple>")])),
    (12, "SELECT ?x ?X {}", 200, _doc(["x", "X"], [])),
]


@pytest.fixture(scope="module")
def replies(spark):
    rows = [(i, "https://ep/" + str(i % 2), q, st, "application/sparql-results+xml", None, body)
            for i, q, st, body in TEST_REPLIES]
    return rx.decode_responses(spark.createDataFrame(rows, SCHEMA)).cache()


def test_reject_reasons(replies):
    got = {r["resp_id"]: r["reason"] for r in rx.rejected(replies).collect()}
    assert got == {4: "no_boolean", 5: "http_status", 6: "malformed", 7: "malformed", 8: "malformed",
                   9: "empty", 10: "repeated_binding", 11: "rdf_star"}


def test_ask_answers(replies):
    got = {r["resp_id"]: r["answer"] for r in rx.ask_answers(replies).collect()}
    assert got == {2: True, 3: False}


def test_select_values(replies):
    rows = {(r["pos"], r["var"]): (None if r["value"] is None else tuple(r["value"]))
            for r in rx.bindings_long(replies).where("resp_id = 1").collect()}
    assert rows[(0, "c")] == ("literal", "dark blue", None, None)
    assert rows[(1, "c")] == ("literal", "+007", XSD + "integer", None)
    assert rows[(3, "a")] == ("bnode", "b1", None, None)
    assert rows[(3, "c")] == ("literal", "hallo", None, "de")
    assert rows[(3, "b")] is None
    assert rows[(4, "b")] is None and rows[(4, "c")] == ("literal", "", None, None)
    assert rows[(5, "c")] == ("literal", "x</result>y", None, None)
    assert rows[(6, "c")][1] == 'q"r & a,b\nz'
    assert rows[(7, "a")] is None
    assert len(rows) == 8 * 3


def test_result_variables_keep_case_and_empty_replies(replies):
    got = [(r["resp_id"], r["idx"], r["var"]) for r in rx.result_variables(replies).orderBy("resp_id", "idx").collect()]
    assert got == [(1, 0, "a"), (1, 1, "b"), (1, 2, "c"), (12, 0, "x"), (12, 1, "X")]


def test_csv_and_json_round_trip(spark, replies, monkeypatch):
    monkeypatch.setattr(R, "decoded", lambda spark, data_dir: replies)
    text = {r["resp_id"]: r["csv"] for r in R.export_results_csv(spark, "unused").collect()}
    assert text[12] == "x,X\r\n"
    parsed = list(csv.reader(io.StringIO(text[1], newline="")))
    assert parsed[0] == ["a", "b", "c"]
    assert parsed[2] == ["http://shop.test/item/7", "http://shop.test/stock", "7"]
    assert parsed[5] == ["urn:x:a,b", "", ""]
    assert parsed[7] == ["", "", 'q"r & a,b\nz']
    assert len(parsed) == 9
    lines = {(r["resp_id"], r["pos"]): json.loads(r["line"]) for r in R.export_results_json(spark, "unused").collect()}
    assert lines[(1, 3)] == {"a": {"type": "bnode", "value": "b1"},
                             "c": {"type": "literal", "value": "hallo", "xml:lang": "de"}}
    assert lines[(1, 1)]["c"] == {"type": "literal", "value": "+007", "datatype": XSD + "integer"}
    assert lines[(1, 7)] == {}


def _brute_force(data):
    """An independent decoder with ElementTree, for comparison."""
    ns = "{http://www.w3.org/2005/sparql-results#}"
    lang_attr = "{http://www.w3.org/XML/1998/namespace}lang"
    rows = duckdb.connect().execute(f"SELECT resp_id, status, query, body FROM '{data}/responses.parquet'").fetchall()
    rejected, bindings = {}, Counter()
    for rid, status, query, body in rows:
        form = "select" if re.match(r"(?i)\s*select", query) else "ask" if re.match(r"(?i)\s*ask", query) else ""
        if status != 200:
            rejected[rid] = "http_status"
            continue
        if not body:
            rejected[rid] = "empty"
            continue
        try:
            root = ET.fromstring(body)
        except ET.ParseError:
            rejected[rid] = "malformed"
            continue
        if root.tag != ns + "sparql":
            rejected[rid] = "malformed"
            continue
        results = root.findall(f"{ns}results/{ns}result")
        if any(b.find(ns + "triple") is not None for r in results for b in r.findall(ns + "binding")):
            rejected[rid] = "rdf_star"
            continue
        if any(len({b.get("name") for b in r.findall(ns + "binding")}) < len(r.findall(ns + "binding"))
               for r in results):
            rejected[rid] = "repeated_binding"
            continue
        if form == "ask" and root.find(ns + "boolean") is None:
            rejected[rid] = "no_boolean"
            continue
        if form != "select":
            continue
        head = [v.get("name") for v in root.findall(f"{ns}head/{ns}variable")]
        for pos, r in enumerate(results):
            by_name = {b.get("name"): b for b in r.findall(ns + "binding")}
            for var in dict.fromkeys(head):
                b, value = by_name.get(var), None
                if b is not None and b.find(ns + "uri") is not None:
                    value = ("iri", b.find(ns + "uri").text or "", None, None)
                elif b is not None and b.find(ns + "bnode") is not None:
                    value = ("bnode", b.find(ns + "bnode").text, None, None)
                elif b is not None and b.find(ns + "literal") is not None:
                    lit = b.find(ns + "literal")
                    text = lit.text or ""
                    lang = lit.get(lang_attr)
                    value = ("literal", "" if text.strip() == "" else text, None if lang else lit.get("datatype"), lang)
                bindings[(rid, pos, var, value)] += 1
    return rejected, bindings


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_decoding_matches_brute_force(spark, folder):
    data = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    want_rejected, want_bindings = _brute_force(data)
    got_rejected = {r["resp_id"]: r["reason"] for r in R.rejected_responses(spark, data).collect()}
    assert got_rejected == want_rejected
    got = Counter((r["resp_id"], r["pos"], r["var"], None if r["value"] is None else tuple(r["value"]))
                  for r in R.ingest_select_responses(spark, data).collect())
    assert got == want_bindings


def _brute_documents(data):
    """Accepted replies decoded with ElementTree: heads, results per position, and ASK answers."""
    ns = "{http://www.w3.org/2005/sparql-results#}"
    lang_attr = "{http://www.w3.org/XML/1998/namespace}lang"
    rejected, _ = _brute_force(data)
    rows = duckdb.connect().execute(f"SELECT resp_id, query, body FROM '{data}/responses.parquet'").fetchall()
    heads, results, asks = {}, {}, {}
    for rid, query, body in rows:
        if rid in rejected:
            continue
        root = ET.fromstring(body)
        if re.match(r"(?i)\s*ask", query):
            asks[rid] = root.find(ns + "boolean").text is not None and root.find(ns + "boolean").text.lower() == "true"
            continue
        if not re.match(r"(?i)\s*select", query):
            continue
        heads[rid] = [v.get("name") for v in root.findall(f"{ns}head/{ns}variable")]
        for pos, r in enumerate(root.findall(f"{ns}results/{ns}result")):
            values = {}
            for b in r.findall(ns + "binding"):
                if b.get("name") not in heads[rid]:
                    continue
                if b.find(ns + "uri") is not None:
                    values[b.get("name")] = ("iri", b.find(ns + "uri").text or "", None, None)
                elif b.find(ns + "bnode") is not None:
                    values[b.get("name")] = ("bnode", b.find(ns + "bnode").text, None, None)
                elif b.find(ns + "literal") is not None:
                    lit = b.find(ns + "literal")
                    text = lit.text or ""
                    lang = lit.get(lang_attr)
                    values[b.get("name")] = ("literal", "" if text.strip() == "" else text,
                                             None if lang else lit.get("datatype"), lang)
            results[(rid, pos)] = values
    return heads, results, asks


def test_reply_views_match_brute_force(spark, sf001):
    heads, results, asks = _brute_documents(sf001)
    got_asks = {r["resp_id"]: r["answer"] for r in R.ingest_ask_responses(spark, sf001).collect()}
    assert got_asks == asks
    got_heads = {}
    for r in R.result_variables(spark, sf001).orderBy("resp_id", "idx").collect():
        got_heads.setdefault(r["resp_id"], []).append(r["var"])
    assert got_heads == {k: v for k, v in heads.items() if v}
    maps = {(r["resp_id"], r["pos"]): {k: tuple(v) for k, v in r["bindings"].items()}
            for r in R.parse_result_documents(spark, sf001).collect()}
    assert maps == results
    abc = {(r["resp_id"], r["pos"]): tuple(None if r[v] is None else tuple(r[v]) for v in "abc")
           for r in R.read_abc_results(spark, sf001).collect()}
    assert abc == {k: tuple(vals.get(v) for v in "abc") for k, vals in results.items() if heads[k[0]] == ["a", "b", "c"]}
    typed = {(r["resp_id"], r["pos"]): r for r in R.typed_abc_results(spark, sf001).collect()}
    for key, row in typed.items():
        c = abc[key][2]
        assert row["c_text"] == (None if c is None else c[1])
        if c is not None and c[0] == "literal" and c[2] == XSD + "integer" and re.fullmatch(r"[+-]?[0-9]+", c[1]):
            assert row["c_long"] == (int(c[1]) if -2**63 <= int(c[1]) < 2**63 else None)
        if c is not None and c[0] == "literal" and c[2] == XSD + "boolean":
            assert row["c_bool"] == {"true": True, "1": True, "false": False, "0": False}.get(c[1])
    for r in R.export_results_json(spark, sf001).collect():
        obj = json.loads(r["line"])
        want = results[(r["resp_id"], r["pos"])]
        assert set(obj) == set(want)
        for name, (kind, lex, dt, lang) in want.items():
            assert obj[name]["type"] == {"iri": "uri"}.get(kind, kind) and obj[name]["value"] == lex
            assert obj[name].get("xml:lang") == lang and obj[name].get("datatype") == dt


def test_import_graph_replies(spark, sf001):
    heads, results, _ = _brute_documents(sf001)
    xsd_string = XSD + "string"

    def canon(t):
        if t is None or t[0] != "literal":
            return t
        if t[3] is not None:
            return ("literal", t[1], "http://www.w3.org/1999/02/22-rdf-syntax-ns#langString", t[3].lower())
        return ("literal", t[1], t[2] or xsd_string, None)

    want = set()
    for (rid, pos), vals in results.items():
        if heads[rid] != ["s", "p", "o", "g"]:
            continue
        s, p, o, g = (vals.get(v) for v in "spog")
        if s and s[0] in ("iri", "bnode") and p and p[0] == "iri" and o and (g is None or g[0] != "literal"):
            graph = None if g is None else (g[1] if g[0] == "iri" else "_:" + g[1])
            want.add((graph, canon(s), p[1], canon(o)))
    for g, s, p, o in duckdb.connect().execute(f"SELECT g, s, p, o FROM '{sf001}/triples.parquet'").fetchall():
        want.add((g, canon(tuple(s.values())), p, canon(tuple(o.values()))))
    got = {(r["g"], tuple(r["s"]), r["p"], tuple(r["o"])) for r in R.import_graph_responses(spark, sf001).collect()}
    assert got == want


def test_trailing_comment_after_the_document(spark):
    # A made-up reply for the test, with a comment after the root element.
    body = f"<sparql {NS_ATTR}><head/><boolean>true</boolean></sparql>\n<!-- served\nby a test -->\n"
    rows = [(1, "ep", "ASK {}", 200, None, None, body)]
    dec = rx.decode_responses(spark.createDataFrame(rows, SCHEMA))
    assert [r["answer"] for r in rx.ask_answers(dec).collect()] == [True]


def test_remarks_prefixes_and_cdata(spark):
    ns = NS_ATTR[7:-1]
    cell = lambda text: _doc(["a"], [_b("a", f"<literal>{text}</literal>")])
    prefixed = cell("<![CDATA[</s:x>]]>").replace("<sparql xmlns=", "<sparql xmlns:s=")
    prefixed = re.sub(r"<(/?)(?=(sparql|head|variable|results?|binding|literal)\b)", r"<\1s:", prefixed)
    bodies = [cell("a<!-- x -->b"), cell("a<?x y?>b"), cell("<![CDATA[<!-- kept -->]]>"), prefixed,
              cell("c").replace("\n", '\n<?xml-stylesheet href="a.xsl"?>\n<!-- two\nlines -->\n'),
              f"<sparql {NS_ATTR}><head/><!-- <boolean>true</boolean> --></sparql>"]
    assert ns in prefixed
    rows = [(i, "e", "ASK {}" if i == 5 else "SELECT * {}", 200, None, None, b) for i, b in enumerate(bodies)]
    decoded = rx.decode_responses(spark.createDataFrame(rows, SCHEMA)).cache()
    assert {r["resp_id"]: r["value"]["lex"] for r in rx.bindings_long(decoded).collect()} == {
        0: "ab", 1: "ab", 2: "<!-- kept -->", 3: "</s:x>", 4: "c"}
    assert [(r["resp_id"], r["reason"]) for r in rx.rejected(decoded).collect()] == [(5, "no_boolean")]


def test_every_reply_has_its_own_handler(spark, replies, sf001):
    lines = Counter((r["resp_id"], r["pos"] >= 0) for r in R.handle_with(spark, sf001).collect())
    sizes = {r["resp_id"]: r["results"] for r in R.response_row_counts(spark, sf001).collect()}
    assert lines == Counter({(i, False): 1 for i in sizes} | {(i, True): n for i, n in sizes.items() if n})


@pytest.mark.parametrize("body,results", [
    (f"<!DOCTYPE sparql>\n<sparql {NS_ATTR}><head/><results><result/></results></sparql>", 1),
    (f"<?xml version='1.0'?><!DOCTYPE sparql [<!ENTITY x 'y>'>]><sparql {NS_ATTR}><head/></sparql>", 0),
    (f"<sparql {NS_ATTR}/>", 0), (f"<sparql note='a > b' {NS_ATTR} more=\"/>\"><head/></sparql>", 0),
    (f'<r:sparql x=">" {NS_ATTR.replace("xmlns", "xmlns:r")} ><r:head/></r:sparql>\n', 0),
    (f"<sparql {NS_ATTR}/><sparql/>", None), ("<sparql/>", None), (f"<!-- <sparql {NS_ATTR}/> --><other/>", None)])
def test_root_elements(spark, body, results):
    df = spark.createDataFrame([(1, "e", "SELECT", 200, None, None, body)], SCHEMA)
    (row,) = rx.decode_responses(df).collect()
    assert (row.reason, row.results and len(row.results) or 0) == ("malformed" if results is None else None, results or 0)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_stale_results(spark, folder):
    data = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    text = lambda t: "" if t.kind == "bnode" or t.kind == "literal" and not t.lex.strip() else t.lex

    def alike(t):
        plain = t.kind == "literal" and t.lang is None and t.datatype is None
        tagged = t.kind == "literal" and t.lang is not None
        return (t.kind, text(t), f"{XSD}string" if plain else "tagged" if tagged else t.datatype, t.lang and t.lang.lower())

    store = {(alike(r.s), r.p, alike(r.o)) for r in changelog.replay_committed_changes(spark, data).collect()}
    want = sorted((r.resp_id, r.pos) for r in R.read_abc_results(spark, data).collect()
                  if r.a and r.b and r.c and r.a.kind != "literal" and r.b.kind == "iri" and (alike(r.a), r.b.lex, alike(r.c)) not in store)
    got = R.stale_results(spark, data)
    assert got.columns == ["resp_id", "pos", "a", "b", "c"] and sorted((r.resp_id, r.pos) for r in got.collect()) == want != []


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_loaded_files_hold_what_the_replies_held(spark, folder, tmp_path):
    data = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    replies = spark.read.parquet(f"{data}/responses.parquet").where("status = 200 AND body IS NOT NULL")
    write_documents(replies.withColumn("name", F.concat("resp_id", F.lit(".xml"))), f"{tmp_path}/files", "name", "body")
    got = Counter((r.file, r.pos, r["var"], r.value, r.answer) for r in files.load_result_files(spark, f"{tmp_path}/files", str(tmp_path)).collect())
    is_ask = F.col("body").contains("</boolean>") | F.col("body").contains("<boolean/>")
    dec = rx.decode_responses(replies.withColumn("query", F.when(is_ask, "ASK").otherwise("SELECT"))).cache()
    want = Counter((f"{r.resp_id}.xml", r.pos, r["var"], r.value, None) for r in rx.bindings_long(dec).collect())
    want += Counter((f"{r.resp_id}.xml", None, None, None, r.answer) for r in rx.ask_answers(dec).collect())
    assert got == want
    quarantine = {tuple(r) for r in spark.read.parquet(f"{tmp_path}/quarantine").collect()}
    assert quarantine == {(f"{r.resp_id}.xml", r.reason) for r in rx.rejected(dec).collect()}


def test_encodings_of_files(spark, tmp_path):
    doc = "<?xml version='1.0' encoding='%s'?><sparql " + NS_ATTR + "><head><variable name='a'/></head><results><result>" + _b("a", "<literal>é</literal>") + "</result></results></sparql>"
    for name, code in (("a", "UTF-8"), ("b", "ISO-8859-1"), ("c", "UTF-16")):
        (tmp_path / f"{name}.xml").write_bytes((doc % code).encode(code))
    assert [r.bindings["a"].lex for r in result_files.read_results_xml(spark, str(tmp_path)).collect()] == ["é"] * 3


def test_a_handler_gets_a_long_reply_in_small_batches(spark):
    """Results reach Python as rows, not as whole replies, and every reply keeps a handler of its own."""
    from quadforge.sinks.results import handle_replies

    class Sizes:  # tells how many results there were, beside a number that a float can't hold
        def start(self, names):
            self.names, self.n = names, 0

        def handle(self, row):
            assert list(row) == self.names and row["x"]["lex"] == str(self.n) and row["y"] is None
            self.n += 1
            return [(None,)] if self.n == 1 else []

        def end(self):
            return [(2**60 + self.n,)]

    term = "named_struct('kind', 'literal', 'lex', string(i), 'datatype', string(null), 'lang', string(null))"
    replies = spark.sql(f"""SELECT id AS resp_id, array('x', 'y') AS head,
        transform(filter(sequence(0, n), i -> i < n), i -> array(named_struct('name', 'x', 'value', {term}))) AS results
        FROM VALUES (1L, 0), (2L, 30000), (3L, 1), (3L, 2) AS t(id, n)""").coalesce(1)
    handled = handle_replies(replies, Sizes, "n bigint")
    assert sorted((r.resp_id, r.n - 2**60) for r in handled.where("n IS NOT NULL").collect()) == [(1, 0), (2, 30000), (3, 1), (3, 2)]
    plan = handled._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("MapInPandas") < plan.index("Generate posexplode")
