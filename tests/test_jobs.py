"""Jobs without reference SQL, checked against brute-force Python over the same tables."""

import math
import os
import re
from collections import Counter, defaultdict
from datetime import datetime, timezone
from decimal import ROUND_HALF_UP, Decimal

import duckdb
import pytest

from quadforge.plans import changelog, graph, responses, store, tables

XSD = "http://www.w3.org/2001/XMLSchema#"
V = "http://kb.example.org/vocab#"
RDF_TYPE = "http://www.w3.org/1999/02/22-rdf-syntax-ns#type"
LANGSTRING = "http://www.w3.org/1999/02/22-rdf-syntax-ns#langString"

# Value ranges of the integer datatypes, written out for the check.
RANGES = {
    "integer": (None, None), "long": (-2**63, 2**63 - 1), "int": (-2**31, 2**31 - 1),
    "short": (-2**15, 2**15 - 1), "byte": (-128, 127), "nonNegativeInteger": (0, None),
    "positiveInteger": (1, None), "nonPositiveInteger": (None, 0), "negativeInteger": (None, -1),
    "unsignedLong": (0, 2**64 - 1), "unsignedInt": (0, 2**32 - 1), "unsignedShort": (0, 2**16 - 1),
    "unsignedByte": (0, 255),
}
CHECKED = {"integer", "int", "long", "short", "byte", "decimal", "float", "double", "boolean", "dateTime"}


def _folder(name):
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def canon(t):
    if t is None:
        return None
    kind, lex, dt, lang = t["kind"], t["lex"], t["datatype"], t["lang"]
    if kind == "literal":
        if lang is not None:
            dt, lang = LANGSTRING, lang.lower()
        elif dt is None:
            dt = XSD + "string"
    return (kind, lex, dt, lang)


def raw_rows(data):
    return duckdb.connect().execute(f"SELECT g, s, p, o FROM '{data}/triples.parquet'").fetchall()


def valid(dt, lex):
    """XML Schema 1.0 lexical check, written independently of the library."""
    if not dt or not dt.startswith(XSD):
        return None
    local = dt[len(XSD):]
    if local in RANGES:
        if not re.fullmatch(r"[+-]?[0-9]+", lex):
            return False
        lo, hi = RANGES[local]
        n = int(lex)
        return (lo is None or n >= lo) and (hi is None or n <= hi)
    if local == "decimal":
        return re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)", lex) is not None
    if local in ("double", "float"):
        return (lex in ("INF", "-INF", "NaN")
                or re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([Ee][+-]?[0-9]+)?", lex) is not None)
    if local == "boolean":
        return lex in ("true", "false", "1", "0")
    if local == "dateTime":
        m = re.fullmatch(r"(-?[0-9]{4,})-([0-9]{2})-([0-9]{2})T([0-9]{2}):([0-9]{2}):([0-9]{2})(\.[0-9]+)?"
                         r"(Z|[+-][0-9]{2}:[0-9]{2})?", lex)
        if not m or (len(m.group(1).lstrip("-")) > 4 and m.group(1).lstrip("-")[0] == "0"):
            return False
        y, mo, d, h, mi, s = (int(m.group(i)) for i in range(1, 7))
        if m.group(8) and m.group(8) != "Z":
            oh, om = int(m.group(8)[1:3]), int(m.group(8)[4:6])
            if om > 59 or oh > 14 or (oh == 14 and om):
                return False
        if h == 24:
            return mi == 0 and s == 0 and set((m.group(7) or ".0")[1:]) <= {"0"}
        if not (1 <= mo <= 12 and h < 24 and mi < 60 and s < 60):
            return False
        leap = (y % 4 == 0 and y % 100 != 0) or y % 400 == 0
        days = [31, 29 if leap else 28, 31, 30, 31, 30, 31, 31, 30, 31, 30, 31][mo - 1]
        return 1 <= d <= days
    return None


def canonical_number(dt, lex):
    local = dt[len(XSD):] if dt and dt.startswith(XSD) else ""
    if not valid(dt, lex) or local in ("float",) or (local not in RANGES and local not in ("decimal", "double")):
        return lex
    if local in RANGES:
        return str(int(lex))
    if local == "decimal":
        d = Decimal(lex)
        if d == 0:
            return "0.0"
        text = format(d, "f")
        if "." not in text:
            text += ".0"
        whole, frac = text.split(".")
        frac = frac.rstrip("0") or "0"
        return f"{whole}.{frac}"
    if lex in ("INF", "-INF", "NaN"):
        return lex
    d = Decimal(lex)
    if d == 0:
        return "0.0E0"
    sign, digits, exp = d.as_tuple()
    significant = "".join(map(str, digits)).lstrip("0")
    exponent = len(significant) - 1 + exp
    mant = significant.rstrip("0")
    return f"{'-' if sign else ''}{mant[0]}.{mant[1:] or '0'}E{exponent}"


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_normalize_numerics(spark, folder):
    data = _folder(folder)
    want = Counter()
    for g, s, p, o in raw_rows(data):
        lex = o["lex"]
        if o["kind"] == "literal":
            lex = canonical_number(o["datatype"], o["lex"])
        want[(g, tuple(s.values()), p, (o["kind"], lex, o["datatype"], o["lang"]))] += 1
    got = Counter((r["g"], tuple(r["s"]), r["p"], tuple(r["o"])) for r in store.normalize_numerics(spark, data).collect())
    assert got == want


def _lang_ok(lang):
    return re.fullmatch(r"[A-Za-z]{1,8}(-[A-Za-z0-9]{1,8})*", lang) is not None


def _iri_bad(text):
    return re.search(r"[\s<>\"{}|^`\\]", text) is not None


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_validate_and_audit(spark, folder):
    data = _folder(folder)
    quads = {(g, canon(s), p, canon(o)) for g, s, p, o in raw_rows(data)}
    want_bad, audit = {}, defaultdict(lambda: [0, 0, 0])
    for g, s, p, o in quads:
        reasons = []
        iris = [p] + [t[1] for t in (s, o) if t[0] == "iri"] + ([g] if g and not g.startswith("_:") else [])
        if any(_iri_bad(x) for x in iris):
            reasons.append("iri")
        lexical_bad = (o[0] == "literal" and o[2] and o[2][len(XSD):] in CHECKED and o[2].startswith(XSD)
                       and valid(o[2], o[1]) is False)
        if lexical_bad:
            reasons.append("lexical")
        if o[0] == "literal" and o[3] is not None and not _lang_ok(o[3]):
            reasons.append("lang")
        if reasons:
            want_bad[(g, s, p, o)] = reasons
        if o[0] == "literal":
            row = audit[o[2]]
            row[0] += 1
            row[1] += int(bool(lexical_bad))
            row[2] += int(o[1].strip(" \t\n\r\x0b\x0c") == "")
    got = {(r["g"], tuple(r["s"]), r["p"], tuple(r["o"])): list(r["reasons"])
           for r in store.validate_statements(spark, data).collect()}
    assert got == want_bad
    got_audit = {r["datatype"]: [r["literals"], r["invalid"], r["blank"]]
                 for r in store.literal_datatype_audit(spark, data).collect()}
    assert got_audit == dict(audit)


def _spo(data):
    return {(canon(s), p, canon(o)) for g, s, p, o in raw_rows(data)}


def test_typed_person_table(spark, sf001):
    spo = _spo(sf001)
    persons = {s[1] for s, p, o in spo if p == RDF_TYPE and o == ("iri", V + "Person", None, None)}
    values = defaultdict(lambda: defaultdict(list))
    for s, p, o in spo:
        if s[1] not in persons or o[0] != "literal":
            continue
        name, dt, lex = p[len(V):] if p.startswith(V) else None, o[2], o[1]
        if name == "name" and dt == XSD + "string":
            values[s[1]]["name"].append(lex)
        elif name == "age" and dt == XSD + "integer" and valid(dt, lex) and -2**63 <= int(lex) < 2**63:
            values[s[1]]["age"].append(int(lex))
        elif name == "height" and dt == XSD + "decimal" and valid(dt, lex):
            q = Decimal(lex).quantize(Decimal("0.0001"), rounding=ROUND_HALF_UP)
            if len(q.as_tuple().digits) <= 24:
                values[s[1]]["height"].append(q)
        elif name == "score" and dt == XSD + "double" and valid(dt, lex):
            values[s[1]]["score"].append({"INF": math.inf, "-INF": -math.inf}.get(lex, float(lex)))
        elif name == "born" and dt == XSD + "dateTime" and valid(dt, lex):
            text = lex if re.search(r"(Z|[+-][0-9]{2}:[0-9]{2})$", lex) else lex + "Z"
            try:
                ts = datetime.fromisoformat(text.replace("Z", "+00:00"))
                values[s[1]]["born"].append(ts.astimezone(timezone.utc).replace(tzinfo=None))
            except ValueError:
                pass
        elif name == "active" and dt == XSD + "boolean" and valid(dt, lex):
            values[s[1]]["active"].append(lex in ("true", "1"))

    def least(xs):
        if not xs:
            return None
        finite = [x for x in xs if not (isinstance(x, float) and math.isnan(x))]
        return min(finite) if finite else xs[0]

    got = {r["person"]: r for r in graph.typed_person_table(spark, sf001).collect()}
    assert set(got) == persons
    for person in persons:
        row = got[person]
        for col in ("name", "age", "height", "score", "born", "active"):
            want = least(values[person][col])
            have = row[col]
            if isinstance(want, float) and math.isnan(want):
                assert math.isnan(have)
            else:
                assert have == want, (person, col, have, want)


def _scores(spo):
    out = []
    for s, p, o in spo:
        if p == V + "score" and o[0] == "literal" and o[2] == XSD + "double" and valid(o[2], o[1]):
            x = {"INF": math.inf, "-INF": -math.inf, "NaN": math.nan}.get(o[1])
            out.append(float(o[1]) if x is None else x)
    return out


def test_approximate_quantiles_and_distinct_counts(spark, sf001):
    spo = _spo(sf001)
    vals = sorted(x for x in _scores(spo) if math.isfinite(x))

    def exact(q):
        return vals[max(0, math.ceil(q * len(vals)) - 1)]

    for r in store.score_quantiles_approx(spark, sf001).collect():
        assert r["n"] == len(vals)
        assert exact(max(r["q"] - 0.01, 0)) <= r["value"] <= exact(min(r["q"] + 0.01, 1))
    objects, subjects = defaultdict(set), defaultdict(set)
    for s, p, o in spo:
        objects[p].add(o)
        subjects[p].add(s)
    got = {r["p"]: r for r in store.distinct_objects_approx(spark, sf001).collect()}
    assert set(got) == set(objects)
    for p, objs in objects.items():
        assert abs(got[p]["estimate"] - len(objs)) <= 0.05 * len(objs)
        assert got[p]["exact_subjects"] == len(subjects[p])


def test_adults_and_birth_years(spark, sf001):
    spo = _spo(sf001)
    want = set()
    for s, p, o in spo:
        if p != V + "age" or o[0] != "literal" or not valid(o[2], o[1]):
            continue
        local = o[2][len(XSD):]
        if local in RANGES or local == "decimal":
            ok = Decimal(o[1]) >= 18
        elif local in ("double", "float"):
            x = {"INF": math.inf, "-INF": -math.inf, "NaN": math.nan}.get(o[1], None)
            x = float(o[1]) if x is None else x
            ok = not math.isnan(x) and x >= 18
        else:
            ok = False
        if ok:
            want.add((s, o))
    got = {(tuple(r["p"]), tuple(r["age"])) for r in graph.adults_by_age(spark, sf001).collect()}
    assert got == want
    years = {(tuple(r["p"]), tuple(r["d"])): r["year"] for r in graph.birth_year(spark, sf001).collect()}
    for (s, d), year in years.items():
        expect = int(re.match(r"-?[0-9]+", d[1]).group(0)) if d[2] == XSD + "dateTime" and valid(d[2], d[1]) else None
        assert year == expect


def test_write_conflicts(spark, sf001):
    con = duckdb.connect()
    rows = con.execute(f"SELECT txn, seq, op, g, s, p, o FROM '{sf001}/changes.parquet' "
                       "WHERE op IN ('add', 'remove')").fetchall()
    ends = {}
    for txn, outcome, end in con.execute(f"SELECT txn, outcome, end_seq FROM '{sf001}/outcomes.parquet'").fetchall():
        if outcome == "commit":
            ends[txn] = min(end, ends.get(txn, end))
    rank = {"remove": 1, "add": 2}
    per = defaultdict(dict)
    for txn, seq, op, g, s, p, o in rows:
        if txn not in ends:
            continue
        quad = (g, canon(s), p, canon(o))
        prev = per[quad].get(txn)
        if prev is None or (seq, rank[op]) > prev[0]:
            per[quad][txn] = ((seq, rank[op]), op)
    want = {}
    for quad, by_txn in per.items():
        if len(by_txn) >= 2:
            winner = max(by_txn, key=lambda t: (ends[t], t))
            want[quad] = (len(by_txn), winner, by_txn[winner][1] == "add")
    got = {(r["g"], tuple(r["s"]), r["p"], tuple(r["o"])): (r["writers"], r["winner"], r["present"])
           for r in changelog.write_conflicts(spark, sf001).collect()}
    assert got == want


def _label(text):
    for raw, esc in (("\\", "\\\\"), ("\t", "\\t"), ("\n", "\\n"), ("\r", "\\r"), ("\b", "\\b"),
                     ("\f", "\\f"), ('"', '\\"'), ("'", "\\'")):
        text = text.replace(raw, esc)
    return text


def _term_text(t):
    if t[0] == "iri":
        return f"<{t[1]}>"
    if t[0] == "bnode":
        return f"_:{t[1]}"
    if t[3] is not None:
        return f'"{_label(t[1])}"@{t[3]}'
    return f'"{_label(t[1])}"^^<{t[2]}>'


def test_statement_and_quad_lines(spark):
    data = _folder("odd")
    quads = {(g, canon(s), p, canon(o)) for g, s, p, o in raw_rows(data)}
    lines = Counter()
    for s, p, o in {(s, p, o) for g, s, p, o in quads}:
        lines[f"{_term_text(s)} <{p}> {_term_text(o)} . \n"] += 1
    got = Counter(r["line"] for r in store.export_statement_lines(spark, data).collect())
    assert got == lines
    blocks = Counter()
    for g, s, p, o in quads:
        line = f"{_term_text(s)} <{p}> {_term_text(o)} . \n"
        if g is None:
            blocks[line] += 1
        else:
            name = "urn:nodeid:" + g[2:] if g.startswith("_:") else g
            blocks[f"    GRAPH <{name}> {{ \n{line}    }}\n"] += 1
    assert Counter(r["text"] for r in store.export_quad_lines(spark, data).collect()) == blocks


def test_published_tables_round_trip(spark, sf0001):
    st = {(r["s"]["lex"], r["p"]): r["o"] for r in tables.publish_tables_as_statements(spark, sf0001).collect()}
    con = duckdb.connect()
    for key, name, nation, bal, seg in con.execute(f"SELECT * FROM '{sf0001}/customer.parquet'").fetchall():
        subject = f"urn:td:customer:{key}"
        if name is not None:
            assert st[(subject, "urn:td:c_name")]["lex"] == name
        if nation is not None:
            assert st[(subject, "urn:td:c_nationkey")]["lex"] == f"urn:td:nation:{nation}"
        if bal is not None:
            o = st[(subject, "urn:td:c_acctbal")]
            assert o["datatype"] == XSD + "double" and float(o["lex"]) == bal
            assert re.fullmatch(r"-?[1-9]\.[0-9]+E-?[0-9]+|0\.0E0", o["lex"])
    for key, _, _, _, odate, _ in con.execute(f"SELECT * FROM '{sf0001}/orders.parquet'").fetchall():
        if odate is not None:
            lex = st[(f"urn:td:orders:{key}", "urn:td:o_orderdate")]["lex"]
            assert datetime.fromisoformat(lex.replace("Z", "")) == odate


def test_reply_reports_agree_with_bindings(spark, sf001):
    b = responses.ingest_select_responses(spark, sf001).collect()
    per = defaultdict(lambda: [set(), set(), 0])
    for r in b:
        per[r["resp_id"]][0].add(r["pos"])
        per[r["resp_id"]][1].add(r["var"])
        per[r["resp_id"]][2] += r["value"] is None
    counts = {r["resp_id"]: (r["results"], r["variables"], r["unbound"])
              for r in responses.response_row_counts(spark, sf001).collect()}
    for rid, (pos, names, unbound) in per.items():
        assert counts[rid][0] == len(pos) and counts[rid][2] == unbound
    report = responses.response_quality_report(spark, sf001).collect()
    assert sum(r["results"] for r in report) == sum(c[0] for c in counts.values())
    assert all(r["replies"] == r["accepted"] + r["rejected"] for r in report)


def test_update_scripts(spark, sf001):
    con = duckdb.connect()
    rows = con.execute(f"SELECT txn, seq, op, g, s, p, o FROM '{sf001}/changes.parquet'").fetchall()
    ends = {}
    for txn, outcome, end in con.execute(f"SELECT txn, outcome, end_seq FROM '{sf001}/outcomes.parquet'").fetchall():
        if outcome == "commit":
            ends[txn] = min(end, ends.get(txn, end))
    bad = set()
    calls = defaultdict(lambda: defaultdict(set))
    for txn, seq, op, g, s, p, o in rows:
        if txn not in ends:
            continue
        if op == "remove" and ((s and s["kind"] == "bnode") or (o and o["kind"] == "bnode")):
            bad.add(txn)
        if op == "clear" and g is not None and g.startswith("_:"):
            bad.add(txn)
        if op in ("add", "remove") and s and p is not None and o:
            line = f"{_term_text(canon(s))} <{p}> {_term_text(canon(o))} . \n"
            if g is not None:
                name = "urn:nodeid:" + g[2:] if g.startswith("_:") else g
                line = f"    GRAPH <{name}> {{ \n{line}    }}\n"
            calls[txn][(seq, {"remove": 1, "add": 2}[op], op)].add(line)
        elif op == "clear":
            calls[txn][(seq, 0, op)].add("CLEAR DEFAULT" if g is None else f"CLEAR GRAPH <{g}>")
        elif op == "clear_all":
            calls[txn][(seq, 0, op)].add("CLEAR ALL")
    want = {}
    for txn, by_call in calls.items():
        if txn in bad:
            continue
        parts = []
        for (seq, rank, op), blocks in sorted(by_call.items()):
            body = "".join(sorted(blocks))
            if op == "add":
                parts.append(f"INSERT DATA \n{{ \n{body}}}; ")
            elif op == "remove":
                parts.append(f"DELETE DATA \n{{ \n{body}}}; ")
            else:
                parts.append(body + "; ")
        want[txn] = (ends[txn], "".join(parts))
    got = {r["txn"]: (r["end_seq"], r["script"]) for r in changelog.export_update_scripts(spark, sf001).collect()}
    assert got == want


def test_text_files_hold_the_exact_blocks(spark):
    import glob
    import tempfile

    data = _folder("odd")
    out = os.path.join(tempfile.mkdtemp(prefix="quad-text-"), "run")
    blocks = Counter(r["text"] for r in store.export_quad_lines(spark, data, out_dir=out).collect())
    text = "".join(open(f, encoding="utf-8").read() for f in sorted(glob.glob(f"{out}/text/part-*")))
    assert len(text) == sum(len(b) * n for b, n in blocks.items())
    assert Counter(re.findall(r"    GRAPH <[^>]*> \{ \n.*? \. \n    \}\n", text, re.S)) == Counter(
        {b: n for b, n in blocks.items() if b.startswith("    GRAPH")})


def test_sorted_store_numbers_every_quad_in_order(spark, sf0001):
    rows = sorted(store.sort_store_by_value(spark, sf0001).collect(), key=lambda r: r["position"])
    assert [r["position"] for r in rows] == list(range(1, len(rows) + 1))
    assert len(rows) == store.dedupe_store(spark, sf0001).count()
    assert [r["p"] for r in rows] == sorted(r["p"] for r in rows)
    plain = [int(r["o"]["lex"]) for r in rows if r["p"].endswith("vocab#age") and r["o"]["datatype"].endswith("#integer")
             and r["o"]["lex"].isascii() and r["o"]["lex"].isdigit()]
    assert plain and plain == sorted(plain)


def test_value_order_reads_each_value_once(spark):
    iri, number = "named_struct('kind', 'iri', 'lex', 'x:s', 'datatype', string(null), 'lang', string(null))", "http://www.w3.org/2001/XMLSchema#integer"
    quads = spark.sql(f"""SELECT g, {iri} AS s, 'x:p' AS p, named_struct('kind', 'literal', 'lex', lex, 'datatype', '{number}', 'lang', string(null)) AS o
                          FROM VALUES ('x:g', '10'), (null, '10'), ('_:b', '10'), (null, '042'), (null, '9'), (null, '42'), (null, 'x') AS t(g, lex)""")
    ordered = store.in_value_order(quads)
    assert [(r.o.lex, r.g) for r in ordered.collect()] == [
        ("9", None), ("10", None), ("10", "_:b"), ("10", "x:g"), ("042", None), ("42", None), ("x", None)]
    plan = ordered._jdf.queryExecution().optimizedPlan().toString()
    (sort,) = [line for line in plan.splitlines() if "Sort [" in line]
    assert "RLIKE" not in sort and "CASE" not in sort


def test_copies_in_graphs_are_not_compared_again(spark, tmp_path):
    term = "struct<kind:string,lex:string,datatype:string,lang:string>"
    s, o = ("iri", "x:s", None, None), ("literal", "1", None, None)
    quads = [(g, s, "x:p", o) for g in (None, "x:a", "x:b", "x:b")]
    spark.createDataFrame(quads, f"g string, s {term}, p string, o {term}").write.parquet(str(tmp_path / "triples.parquet"))
    graphs = [("_:t", "T", True), ("urn:nodeid:t", "T", True), ("x:u", "U", True), ("x:v", "V", False)]
    spark.createDataFrame(graphs, "graph string, title string, is_target boolean").write.parquet(str(tmp_path / "graph_catalog.parquet"))
    got = store.copy_into_target_graphs(spark, str(tmp_path))
    assert sorted(r.g for r in got.collect()) == ["urn:nodeid:t", "x:u"]
    plan = got._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Join") < plan.index("Aggregate")
