"""N-Quads lines against the grammar, and dumps that come back as they were."""

import os

import duckdb
import pytest
import regex

from quadforge.plans import files
from quadforge.plans.base import raw_quads
from quadforge.sources.statement_files import read_lines, write_lines
from test_updates import _canon

GOOD = {
    r'<http://a> <p> "x\\n\n\t\"\'\u00e9\U0001F600\\u0041" .': (None, "iri", "http://a", "p", ("literal", "x\\n\n\t\"'é😀\\u0041", None, None)),
    '<a\\u0020b> <p> <o> <g> . # "said"': ("g", "iri", "a b", "p", ("iri", "o", None, None)),
    '_:b.1-x <p>"" _:g.': ("_:g", "bnode", "b.1-x", "p", ("literal", "", None, None)),
    '\t<a><p>"x"@en-GB<g>.': ("g", "iri", "a", "p", ("literal", "x", None, "en-GB")),
    '<a> <p> "1"^^<int> .\r': (None, "iri", "a", "p", ("literal", "1", "int", None)),
    '_:é <p> _:1 .': (None, "bnode", "é", "p", ("bnode", "1", None, None)),
}
BAD = ['<a b> <p> <o> .', '<a> _:p <o> .', '"a" <p> <o> .', '<a> <p> "x .', r'<a> <p> "\x" .', '<a> <p> "x"@1 .', '<a> <p> <o>', '<a> <p> <o> <g> <h> .',
       '<a> <p> "x" "g" .', '<a> <p> _:-b .', '<a> <p> <{}> .', 'nonsense', '<a> <p> "a"b" .']


def test_lines_of_the_grammar(spark, tmp_path):
    long = '"' + "word\\n " * 50_000 + '"'
    (tmp_path / "some.nq").write_text("\n".join([*GOOD, "", "# a comment", *BAD, f"<a> <p> {long} ."]), encoding="utf-8", newline="")
    got = {r.line: r for r in read_lines(spark, str(tmp_path)).collect()}
    assert len(got) == len(GOOD) + len(BAD) + 1 and {r.file for r in got.values()} == {"some.nq"}
    for line, want in GOOD.items():
        r = got[line.rstrip("\r")]
        assert (r.g, r.s.kind, r.s.lex, r.p, tuple(r.o)) == want
    assert all((got[line].g, got[line].s, got[line].p, got[line].o) == (None,) * 4 for line in BAD)
    assert got[f"<a> <p> {long} ."].o.lex == "word\n " * 50_000


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_dump_comes_back(spark, folder, tmp_path):
    data = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    rows = duckdb.sql(f"SELECT g, s, p, o FROM '{data}/triples.parquet'").fetchall()
    iri = lambda x: not regex.search(r'[\x00-\x20<>"{}|^`\\]', x)
    label = lambda x: regex.fullmatch(r"[\p{L}0-9_:]([\p{L}0-9_:.-]*[\p{L}0-9_:-])?", x) is not None

    def fits(t):
        if t["kind"] != "literal":
            return (iri if t["kind"] == "iri" else label)(t["lex"])
        return regex.fullmatch("[A-Za-z]+(-[A-Za-z0-9]+)*", t["lang"]) is not None if t["lang"] is not None else iri(t["datatype"] or "")

    good = [fits(s) and iri(p) and fits(o) and (g is None or (label(g[2:]) if g.startswith("_:") else iri(g))) for g, s, p, o in rows]
    want = {(g, _canon(s), p, _canon(o)) for (g, s, p, o), ok in zip(rows, good) if ok}
    write_lines(raw_quads(spark, data), f"{tmp_path}/files")
    got = [(r.g, tuple(r.s), r.p, tuple(r.o)) for r in files.load_statement_files(spark, f"{tmp_path}/files", str(tmp_path)).collect()]
    assert len(got) == len(set(got)) and set(got) == want
    assert spark.read.parquet(f"{tmp_path}/quarantine").count() == good.count(False) > 0


def test_lines_are_taken_apart_once_for_both_tables(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in/a.nq").write_text("<x:s> <x:p> <x:o> .\nbroken\n<x:s> <x:p> <x:o> .\n")
    assert files.load_statement_files(spark, f"{tmp_path}/in", f"{tmp_path}/out").count() == 1
    lines = spark.read.parquet(f"{tmp_path}/out/lines").collect()
    assert sorted((r.p or "", r.line) for r in lines) == [("", "broken"), ("x:p", None), ("x:p", None)]
    assert [tuple(r) for r in spark.read.parquet(f"{tmp_path}/out/quarantine").collect()] == [("a.nq", "broken")]
