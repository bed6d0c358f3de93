"""The graph-pattern algebra on small hand-built graphs."""

import pytest
from pyspark.sql import functions as F

from quadforge.functions.terms import IRI, Literal
from quadforge.operators import paths, patterns
from quadforge.operators.store import triples

TERM = "struct<kind:string,lex:string,datatype:string,lang:string>"
QUADS = f"g string, s {TERM}, p string, o {TERM}"
XSD = "http://www.w3.org/2001/XMLSchema#"
NEXT = "http://ex/next"


def _iri(x):
    return ("iri", "http://ex/" + x, None, None)


def _lit(x, dt=XSD + "string"):
    return ("literal", x, dt, None)


def _stations(spark):
    rows = [
        (None, _iri("north"), NEXT, _iri("east")),
        (None, _iri("east"), NEXT, _iri("south")),
        (None, _iri("south"), NEXT, _iri("west")),
        (None, _iri("west"), NEXT, _iri("north")),
        ("http://ex/g1", _iri("north"), NEXT, _iri("east")),
        (None, _iri("north"), "http://ex/name", ("literal", "North", None, None)),
        (None, _iri("east"), "http://ex/name", _lit("East")),
        (None, _iri("east"), "http://ex/age", _lit("+030", XSD + "integer")),
        (None, _iri("north"), "http://ex/age", _lit("abc", XSD + "integer")),
    ]
    return triples(spark.createDataFrame(rows, QUADS))


def test_match_and_bound_parameters(spark):
    spo = _stations(spark)
    assert patterns.match(spo, "?a", "?b", "?c").count() == 8
    bound = patterns.match_all(spo, [("?a", "?b", "?c")], params={"b": IRI(NEXT)})
    assert bound.count() == 4 and set(bound.columns) == {"a", "b", "c"}
    # A plain literal matches its xsd:string form once terms are canonical.
    assert patterns.match(spo, "?x", "http://ex/name", Literal("North")).count() == 1
    # A repeated variable forces equality.
    assert patterns.match(spo, "?x", NEXT, "?x").count() == 0


def test_ask_semantics(spark):
    spo = _stations(spark)
    assert patterns.match(spo, IRI("http://ex/north"), NEXT, IRI("http://ex/east")).limit(1).count() == 1
    assert patterns.match(spo, IRI("http://ex/north"), NEXT, IRI("http://ex/south")).limit(1).count() == 0


def test_join_optional_minus_union(spark):
    spo = _stations(spark)
    stations = patterns.match(spo, "?x", NEXT, "?y").select("x").distinct()
    ages = patterns.match(spo, "?x", "http://ex/age", "?age")
    with_age = patterns.optional(stations, ages)
    assert with_age.count() == 4 and with_age.where(F.col("age").isNull()).count() == 2
    names = patterns.match(spo, "?x", "http://ex/name", "?n")
    assert patterns.not_exists(stations, names).count() == 2
    assert patterns.minus(stations, spo.select(F.col("s").alias("unrelated"))).count() == 4
    assert patterns.union(names, ages).count() == 4


def test_values_with_undefined_cells(spark):
    spo = _stations(spark)
    sol = patterns.match(spo, "?s", "?p", "?o")
    rows = [(IRI(NEXT), None), (None, Literal("East")), (IRI(NEXT), IRI("http://ex/east"))]
    got = patterns.values(sol, ["p", "o"], rows)
    # Four steps of the ring, the East name, and north-to-east a second time.
    assert got.count() == 6


def test_aggregates_and_top_k(spark):
    spo = _stations(spark)
    steps = patterns.match(spo, "?x", NEXT, "?y")
    counts = patterns.aggregate(steps, ["x"], {"n": ("count", "*")}, having=F.col("n") >= 1)
    assert counts.count() == 4
    ages = patterns.match(spo, "?x", "http://ex/age", "?age")
    total = patterns.aggregate(ages, [], {"sum": ("sum", "age"), "names": ("group_concat", "age", {"separator": "|"})})
    row = total.collect()[0]
    assert tuple(row["sum"]) == ("literal", "30", XSD + "integer", None) and sorted(row["names"].split("|")) == ["+030", "abc"]
    top = patterns.order_slice(steps, [F.col("x.lex").desc()], limit=1)
    assert top.collect()[0]["x"]["lex"] == "http://ex/west"


def test_paths_on_a_cycle(spark):
    spo = _stations(spark)
    steps = paths.edges(spo, NEXT)
    closure = paths.closure(steps)
    assert closure.count() == 16
    assert {r["hops"] for r in closure.where(F.col("x") == F.col("y")).collect()} == {4}
    seeds = spark.createDataFrame([(_iri("north"),)], f"x {TERM}")
    reach = paths.reachable(steps, seeds)
    assert {(r["y"]["lex"], r["hops"]) for r in reach.collect()} == {
        ("http://ex/east", 1), ("http://ex/south", 2), ("http://ex/west", 3), ("http://ex/north", 4)}
    inverse_then_forward = paths.sequence(paths.inverse(steps), steps)
    assert inverse_then_forward.count() == 4


def test_wide_entity(spark):
    rows = [(None, _iri("wide"), f"http://ex/p{i:04d}", _lit("same")) for i in range(1000)]
    spo = triples(spark.createDataFrame(rows, QUADS))
    assert patterns.match(spo, "?a", "?b", "?c").count() == 1000


def test_ask_each_and_typed_table(spark):
    from quadforge.operators.mapping import to_typed_table

    spo = _stations(spark)
    ages = patterns.match(spo, "?x", "http://ex/age", "?age")
    assert patterns.ask(ages) and not patterns.ask(ages.where("false"))
    params = spark.createDataFrame([(1, _iri("east")), (2, _iri("south"))], f"id int, x {TERM}")
    answers = {r["id"]: r["answer"] for r in patterns.ask_each(params, ages, "id").collect()}
    assert answers == {1: True, 2: False}
    typed = {r["x"]["lex"]: r["age"] for r in to_typed_table(ages, {"age": "long"}, keep=["x"]).collect()}
    assert typed == {"http://ex/east": 30, "http://ex/north": None}


def test_csv_and_json_files(spark, tmp_path):
    import csv
    import glob
    import json

    from quadforge.sinks.results import write_results_csv, write_results_json

    spo = _stations(spark)
    sol = patterns.optional(patterns.match(spo, "?x", NEXT, "?y").select("x").distinct(),
                            patterns.match(spo, "?x", "http://ex/age", "?age"))
    out = write_results_csv(sol, ["x", "age"], str(tmp_path / "csv"))
    header = "".join(open(f, newline="").read() for f in glob.glob(out + "/header/part-*"))
    rows = "".join(open(f, newline="").read() for f in sorted(glob.glob(out + "/rows/part-*")))
    assert header == "x,age\r\n"
    parsed = sorted(csv.reader(rows.splitlines()))
    assert parsed == [["http://ex/east", "30"], ["http://ex/north", "abc"], ["http://ex/south", ""], ["http://ex/west", ""]]
    out = write_results_json(sol, ["x", "age"], str(tmp_path / "json"))
    lines = [json.loads(x) for f in glob.glob(out + "/part-*") for x in open(f).read().splitlines()]
    assert {"x": {"type": "uri", "value": "http://ex/south"}} in lines
    assert len(lines) == 4


def test_handle_with_calls_start_rows_and_end(spark):
    from quadforge.sinks.results import handle_with

    class CountingHandler:
        """Checks the call order and reports rows per partition at the end."""

        def start(self, names):
            self.names, self.rows = names, 0

        def handle(self, row):
            assert set(row) == set(self.names)
            self.rows += 1
            return [("row", 1)]

        def end(self):
            return [("end", self.rows)]

    spo = _stations(spark)
    sol = patterns.match(spo, "?a", "?b", "?c").repartition(3)
    out = handle_with(sol, CountingHandler, "kind string, n bigint").collect()
    rows = [r for r in out if r["kind"] == "row"]
    ends = [r for r in out if r["kind"] == "end"]
    assert len(rows) == 8
    assert len(ends) == 3 and sum(r["n"] for r in ends) == 8


def test_sides_without_shared_variables(spark):
    spo = _stations(spark)
    names, ages = patterns.match(spo, "?x", "http://ex/name", "?n"), patterns.match(spo, "?y", "http://ex/age", "?age")
    none = ages.where("false")
    assert patterns.optional(names, ages).count() == 4 and patterns.optional(names, none).count() == 2
    assert patterns.exists(names, ages).count() == 2 and patterns.exists(names, none).count() == 0
    assert patterns.not_exists(names, ages).count() == 0 and patterns.not_exists(names, none).count() == 2


def test_order_by_value(spark):
    date, number = XSD + "dateTime", XSD + "integer"
    rising = [None, ("bnode", "b", None, None), _iri("a"), _lit("-1.5", XSD + "decimal"), _lit("9", number), _lit("10", number),
              _lit("INF", XSD + "double"), _lit("NaN", XSD + "double"), _lit("0", XSD + "boolean"), _lit("true", XSD + "boolean"),
              _lit("2026-01-01T01:00:00+02:00", date), _lit("2026-01-01T00:00:00", date), _lit("2026-01-01T24:00:00Z", date),
              _lit("10"), _lit("8", date)]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(rising)][::-1], f"i int, v {TERM}").repartition(3)
    assert [r["i"] for r in patterns.order_slice(df, [patterns.by_value("v")]).collect()] == list(range(len(rising)))
    low, high = patterns.aggregate(df.where("i IN (0, 4, 5)"), [], {"low": ("min", "v"), "high": ("max", "v")}).first()
    assert (low["lex"], high["lex"]) == ("9", "10")


def test_triangle_and_mutual_jobs_on_a_built_table(spark, tmp_path):
    from quadforge.plans import graph

    likes = "http://kb.example.org/vocab#likes"
    edges = [("a", "b"), ("b", "c"), ("c", "a"), ("a", "c"), ("c", "b"), ("b", "a"), ("d", "d"), ("d", "e"),
             ("e", "d")]
    rows = [(_iri(x), likes, _iri(y), None) for x, y in edges]
    # The same statement in a named graph changes nothing.
    rows.append((_iri("a"), likes, _iri("b"), "http://kb.example.org/graph/people"))
    spark.createDataFrame(rows, f"s {TERM}, p string, o {TERM}, g string").write.parquet(
        str(tmp_path / "triples.parquet"))
    tri = {tuple(r[k]["lex"][len("http://ex/"):] for k in ("x", "y", "z"))
           for r in graph.likes_triangles(spark, str(tmp_path)).collect()}
    assert tri == {("a", "b", "c"), ("a", "c", "b")}
    mutual = {tuple(r[k]["lex"][len("http://ex/"):] for k in ("x", "y"))
              for r in graph.mutual_likes(spark, str(tmp_path)).collect()}
    assert mutual == {("a", "b"), ("a", "c"), ("b", "c"), ("d", "e")}


def _agree(a, b):
    return all(a[v] is None or b[v] is None or a[v] == b[v] for v in a.keys() & b.keys())


def test_unbound_variables_agree_with_any_value(spark):
    """Every join against a pairwise comparison, with either or both shared variables unbound on either side."""
    term = lambda x: None if x is None else _iri(x)
    cells = [(x, y) for x in ("a", "b", None) for y in ("a", None)]
    lefts = [{"x": x, "y": y, "l": str(i)} for i, (x, y) in enumerate([*cells, ("a", "a")])]
    rights = [{"x": x, "y": y, "r": str(i)} for i, (x, y) in enumerate([("a", "a"), ("a", "b"), (None, "c"), ("c", None)])]
    for right in (rights, rights[:2], [*rights, {"x": None, "y": None, "r": "9"}], []):
        make = lambda rows, names: spark.createDataFrame([tuple(term(r[n]) for n in names) for r in rows], ", ".join(f"{n} {TERM}" for n in names))
        left_df, right_df = make(lefts, "xyl"), make(right, "xyr")
        plain = lambda df: sorted(tuple(str(r[n].lex if r[n] else None)[10:] for n in "xylr" if n in df.columns) for r in df.collect())
        want = lambda rows, names: sorted(tuple(str(None if r.get(n) is None else "http://ex/" + r[n])[10:] for n in names) for r in rows)
        pairs = [(a, b) for a in lefts for b in right if _agree(a, b)]
        merged = [{**b, **{k: v for k, v in a.items() if v is not None}} for a, b in pairs]
        alone = [a for a in lefts if not any(a is x for x, _ in pairs)]
        common = [a for a, b in pairs if any(a[v] is not None and b[v] is not None for v in "xy")]
        assert plain(patterns.join_solutions(left_df, right_df)) == want(merged, "xylr")
        assert plain(patterns.optional(left_df, right_df)) == want(merged + alone, "xylr")
        assert plain(patterns.not_exists(left_df, right_df)) == want(alone, "xyl")
        assert plain(patterns.exists(left_df, right_df)) == want([a for a in lefts if a not in alone], "xyl")
        assert plain(patterns.minus(left_df, right_df)) == want([a for a in lefts if not any(a is x for x in common)], "xyl")


def test_sums_are_exact(spark):
    rows = [("whole", "9007199254740993", "integer"), ("whole", "+1", "long"), ("whole", "x", "integer"), ("mixed", "0.1", "decimal"),
            ("mixed", "0.2", "decimal"), ("mixed", "12345678901234567890", "integer"), ("float", "1.5", "float"), ("float", "2", "int"), ("none", "x", "string")]
    df = spark.createDataFrame([(k, _lit(x, XSD + dt)) for k, x, dt in rows], f"k string, v {TERM}")
    got = patterns.aggregate(df, ["k"], {"sum": ("sum", "v"), "avg": ("avg", "v")}).collect()
    read = lambda t: t and (t.lex, t.datatype.removeprefix(XSD))
    assert {r.k: (read(r["sum"]), read(r["avg"])) for r in got} == {
        "whole": (("9007199254740994", "integer"), ("4503599627370497.0", "decimal")),
        "mixed": (("12345678901234567890.3", "decimal"), ("4115226300411522630.1", "decimal")),
        "float": (("3.5E0", "double"), ("1.75E0", "double")), "none": (None, None)}
