"""Ordered change sets against a sequential replay on a Python set."""

import os
from datetime import datetime

import duckdb
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quadforge.functions.terms import RDF_LANGSTRING, XSD_STRING
from quadforge.operators import updates
from quadforge.plans import changelog
from quadforge.sources.tables import TABLE_SCHEMAS

TERM = "struct<kind:string,lex:string,datatype:string,lang:string>"
CHANGES = f"txn string, seq bigint, op string, g string, s {TERM}, p string, o {TERM}"
OUTCOMES = "txn string, outcome string, end_seq bigint"
RANK = {"clear": 0, "clear_all": 0, "remove": 1, "add": 2}


def _lit(x):
    return ("literal", x, XSD_STRING, None)


def _canon(t):
    if t is None:
        return None
    kind, lex, dt, lang = t["kind"], t["lex"], t["datatype"], t["lang"]
    if kind == "literal":
        if lang is not None:
            dt, lang = RDF_LANGSTRING, lang.lower()
        elif dt is None:
            dt = XSD_STRING
    return (kind, lex, dt, lang)


def sequential_replay(base, rows, key):
    """The expected store: apply each change row in order to a Python set; rows missing s, p or o do nothing."""
    state = set(base)
    for txn, seq, op, g, s, p, o in sorted(rows, key=key):
        complete = s is not None and p is not None and o is not None
        if op == "add" and complete:
            state.add((g, s, p, o))
        elif op == "remove" and complete:
            state.discard((g, s, p, o))
        elif op == "clear" and not (g or "").startswith("_:"):
            state = {q for q in state if q[0] != g}
        elif op == "clear_all":
            state = set()
    return state


def _quads(df):
    return {(r["g"], tuple(r["s"]), r["p"], tuple(r["o"])) for r in df.collect()}


GRAPHS = [None, "http://g/1", "http://g/2", "_:b"]
SUBJECTS = [("iri", "http://s/1", None, None), ("bnode", "n1", None, None)]
OBJECTS = [_lit("a"), _lit("a "), ("literal", "7", "http://www.w3.org/2001/XMLSchema#integer", None)]


@st.composite
def change_logs(draw):
    n_txn = draw(st.integers(1, 4))
    rows, outcomes = [], []
    seq = 0
    for t in range(n_txn):
        txn = f"t{t}"
        for _ in range(draw(st.integers(0, 5))):
            seq += draw(st.integers(0, 2))
            op = draw(st.sampled_from(["add", "add", "remove", "remove", "clear", "clear_all"]))
            if op in ("add", "remove"):
                quad = (draw(st.sampled_from(GRAPHS[:3])), draw(st.sampled_from(SUBJECTS)), "http://p",
                        draw(st.sampled_from(OBJECTS)))
                rows.append((txn, seq, op, quad[0], quad[1], quad[2], quad[3]))
            elif op == "clear":
                rows.append((txn, seq, op, draw(st.sampled_from(GRAPHS)), None, None, None))
            else:
                rows.append((txn, seq, op, None, None, None, None))
        fate = draw(st.sampled_from(["commit", "commit", "rollback", "open"]))
        if fate != "open":
            outcomes.append((txn, fate, draw(st.integers(0, 40))))
    base = {(draw(st.sampled_from(GRAPHS[:3])), s, "http://p", o) for s in SUBJECTS for o in OBJECTS
            if draw(st.booleans())}
    return base, rows, outcomes


@settings(max_examples=25, deadline=None)
@given(change_logs())
def test_committed_replay_matches_sequential(spark, log):
    base, rows, outcomes = log
    base_df = spark.createDataFrame(sorted(base, key=repr) or [], f"g string, s {TERM}, p string, o {TERM}")
    changes = spark.createDataFrame(rows, CHANGES)
    outs = spark.createDataFrame(outcomes, OUTCOMES)
    ends = {}
    for txn, outcome, end in outcomes:
        if outcome == "commit":
            ends[txn] = min(end, ends.get(txn, end))
    committed = [r for r in rows if r[0] in ends]
    want = sequential_replay(base, committed, key=lambda r: (ends[r[0]], r[1], RANK[r[2]]))
    got = _quads(updates.apply_committed(base_df, changes, outs))
    assert got == want


def test_transactions_commit_rollback_and_remove(spark):
    """Add two statements and roll back, leave open, commit; then remove one and commit."""
    m = [(None, SUBJECTS[0], "http://p/name", _lit("x")),
         (None, SUBJECTS[0], "http://p/age", ("literal", "3", "http://www.w3.org/2001/XMLSchema#int", None))]
    empty = spark.createDataFrame([], f"g string, s {TERM}, p string, o {TERM}")

    def run(rows, outcomes, base=empty):
        return _quads(updates.apply_committed(base, spark.createDataFrame(rows, CHANGES),
                                              spark.createDataFrame(outcomes, OUTCOMES)))

    adds = [("t1", 1, "add", *q) for q in m]
    assert run(adds, [("t1", "rollback", 2)]) == set()
    assert run(adds, []) == set()
    assert len(run(adds, [("t1", "commit", 2)])) == 2
    base = spark.createDataFrame(m, f"g string, s {TERM}, p string, o {TERM}")
    remove = [("t2", 3, "remove", *m[0])]
    assert len(run(remove, [], base)) == 2
    assert run(remove, [("t2", "commit", 4)], base) == {m[1]}


def test_later_commit_wins(spark):
    """Two transactions that commit in the reverse of their start order: the later commit wins."""
    q = (None, SUBJECTS[0], "http://p", _lit("v"))
    rows = [("a", 1, "add", *q), ("b", 2, "remove", *q)]
    outs = [("a", "commit", 10), ("b", "commit", 5)]
    empty = spark.createDataFrame([], f"g string, s {TERM}, p string, o {TERM}")
    got = _quads(updates.apply_committed(empty, spark.createDataFrame(rows, CHANGES),
                                         spark.createDataFrame(outs, OUTCOMES)))
    assert got == {q}


def test_assign_and_clear_graphs(spark):
    q = [("g0", SUBJECTS[0], "http://p", _lit("v"))]
    df = spark.createDataFrame(q, f"g string, s {TERM}, p string, o {TERM}")
    copied = updates.assign_graphs(df, ["g1", "_:n1"])
    assert {r["g"] for r in copied.collect()} == {"g1", "urn:nodeid:n1"}
    assert updates.clear_graphs(copied, ["g1"]).count() == 1
    assert updates.clear_graphs(copied, None).count() == 0
    assert updates.clear_graphs(copied, []).count() == 0
    assert updates.assign_graphs(copied, spark.createDataFrame([], "graph string")).count() == 0
    try:
        updates.clear_graphs(copied, ["_:n1"])
        raise AssertionError("clearing a blank-node graph must fail")
    except ValueError:
        pass


def test_replay_job_matches_sequential_on_tables(spark):
    for folder in ("sf0.001", "odd"):
        data = os.path.join(os.environ["TEST_DATA_DIR"], folder)
        con = duckdb.connect()
        base = {(g, _canon(s), p, _canon(o))
                for g, s, p, o in con.execute(f"SELECT g, s, p, o FROM '{data}/triples.parquet'").fetchall()}
        rows = [(t, q, op, g, _canon(s), p, _canon(o)) for t, q, op, g, s, p, o in
                con.execute(f"SELECT txn, seq, op, g, s, p, o FROM '{data}/changes.parquet'").fetchall()]
        outs = con.execute(f"SELECT txn, outcome, end_seq FROM '{data}/outcomes.parquet'").fetchall()
        ends = {}
        for txn, outcome, end in outs:
            if outcome == "commit":
                ends[txn] = min(end, ends.get(txn, end))
        want = sequential_replay(base, [r for r in rows if r[0] in ends],
                                 key=lambda r: (ends[r[0]], r[1], RANK[r[2]]))
        assert _quads(changelog.replay_committed_changes(spark, data)) == want
        ended = {t for t, _, _ in outs}
        want_open = sequential_replay(base, [r for r in rows if r[0] not in ended],
                                      key=lambda r: (r[1], RANK[r[2]]))
        assert _quads(changelog.preview_open_changes(spark, data)) == want_open
        diff = {(r["g"], tuple(r["s"]), r["p"], tuple(r["o"]), r["change"])
                for r in changelog.snapshot_diff(spark, data).collect()}
        assert diff == ({q + ("added",) for q in want - base} | {q + ("removed",) for q in base - want})


def _lines(text):
    return sorted(line for line in text.split("\n") if line.endswith(" . "))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_split_requests_respect_the_bound(spark, folder):
    sf001 = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    whole = {r["txn"]: r["script"] for r in changelog.export_update_scripts(spark, sf001).collect()}
    for bound in (1000, 3):
        parts = changelog.split_update_scripts(spark, sf001, max_blocks=bound)
        by_txn = {}
        for r in parts.orderBy("txn", "request").collect():
            by_txn.setdefault(r["txn"], []).append(r["script"])
        assert set(by_txn) == {txn for txn, script in whole.items() if script}
        for txn, scripts in by_txn.items():
            assert all(len(_lines(sc)) <= bound for sc in scripts)
            assert _lines("".join(scripts)) == _lines(whole[txn])
            if bound == 1000:
                assert "".join(scripts) == whole[txn]


def test_replay_with_positions_beyond_packing(spark):
    """Clock positions of 10^18 and more take the struct order path and give the same result."""
    big = 10 ** 18
    q1 = (None, SUBJECTS[0], "http://p", _lit("a"))
    q2 = ("http://g/1", SUBJECTS[1], "http://p", _lit("b"))
    rows = [("t1", big + 5, "add", *q1), ("t1", big + 6, "add", *q2), ("t2", big + 1, "remove", *q1),
            ("t3", big + 2, "clear", "http://g/1", None, None, None)]
    outs = [("t1", "commit", big + 10), ("t2", "commit", big + 20), ("t3", "commit", big + 30)]
    empty = spark.createDataFrame([], f"g string, s {TERM}, p string, o {TERM}")
    got = _quads(updates.apply_committed(empty, spark.createDataFrame(rows, CHANGES),
                                         spark.createDataFrame(outs, OUTCOMES)))
    ends = {"t1": big + 10, "t2": big + 20, "t3": big + 30}
    want = sequential_replay(set(), rows, key=lambda r: (ends[r[0]], r[1], RANK[r[2]]))
    assert got == want == set()


def test_split_requests_keep_several_clears_of_one_call(spark, tmp_path):
    data = str(tmp_path)
    clears = [("t", 1, "clear", g, None, None, None, datetime(2026, 3, 1)) for g in ("http://g/1", "http://g/2", None)]
    spark.createDataFrame(clears, TABLE_SCHEMAS["changes"]).write.parquet(f"{data}/changes.parquet")
    spark.createDataFrame([("t", "commit", 2, None)], TABLE_SCHEMAS["outcomes"]).write.parquet(f"{data}/outcomes.parquet")
    (row,) = changelog.split_update_scripts(spark, data).collect()
    assert row["script"] == "CLEAR DEFAULT; CLEAR GRAPH <http://g/1>; CLEAR GRAPH <http://g/2>; "


def test_new_statements_join_what_the_graphs_hold(spark):
    quad = lambda g, i: (g, ("iri", f"x:{i}", None, None), "x:p", _lit(str(i)))
    schema = f"g string, s {TERM}, p string, o {TERM}"
    held = [quad(g, i) for g in (None, "x:a", "urn:nodeid:b", "x:other") for i in (1, 2)]
    base = spark.createDataFrame(held, schema)
    new = spark.createDataFrame([quad(None, 2), quad("x:z", 3), quad(None, 3)], schema)
    graphs = spark.createDataFrame([("x:a",), ("_:b",)], "graph string")
    rows = lambda df: sorted(((r.g or "", r.s.lex, r.o.lex) for r in df.collect()))
    got = updates.insert_into_graphs(base, new, graphs)
    assert rows(got) == rows(updates.insert_data(base, updates.assign_graphs(new, graphs)))
    assert len(rows(got)) == len(held) + 2
    assert rows(updates.insert_into_graphs(base, new, graphs.limit(0))) == rows(updates.insert_data(base, new))
    plan = got._jdf.queryExecution().optimizedPlan().toString()
    assert plan.rindex("Join Cross" if "Join Cross" in plan else "Join Inner") < plan.rindex("Aggregate [s")  # copied after they are compared
