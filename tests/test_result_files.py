"""Result documents stored as files, in batch and as a stream."""

import os
import tempfile

from quadforge.sources import result_files as rf

NS = 'xmlns="http://www.w3.org/2005/sparql-results#"'
XSD = "http://www.w3.org/2001/XMLSchema#"

# Made-up result documents for the test, one of them cut short.
DOCS = {
    "select.srx": (f'<?xml version="1.0"?>\n<sparql {NS}><head><variable name="a"/><variable name="c"/></head>'
                   '<results><result><binding name="a"><uri>http://ex.org/station/harbour</uri></binding>'
                   f'<binding name="c"><literal datatype="{XSD}integer">317</literal></binding></result>'
                   '<result><binding name="a"><bnode>b1</bnode></binding></result></results></sparql>\n'),
    "empty.srx": f'<sparql {NS}><head><variable name="x"/></head><results/></sparql>',
    "ask.srx": f"<sparql {NS}><head/><boolean>True</boolean></sparql>",
    "cut.srx": f'<sparql {NS}><head><variable name="a"/></head><results><result><binding name="a"><uri>x</u',
}


def _write_docs(folder, names):
    os.makedirs(folder, exist_ok=True)
    for name in names:
        with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
            fh.write(DOCS[name])


def test_read_result_files(spark):
    folder = os.path.join(tempfile.mkdtemp(prefix="result-files-"), "docs")
    _write_docs(folder, DOCS)
    rows = {(os.path.basename(r["source"]), r["pos"]): {k: tuple(v) for k, v in r["bindings"].items()}
            for r in rf.read_results_xml(spark, folder).collect()}
    assert rows == {
        ("select.srx", 0): {"a": ("iri", "http://ex.org/station/harbour", None, None), "c": ("literal", "317", XSD + "integer", None)},
        ("select.srx", 1): {"a": ("bnode", "b1", None, None)},
    }
    heads = sorted((os.path.basename(r["source"]), r["idx"], r["var"])
                   for r in rf.read_result_variables(spark, folder).collect())
    assert heads == [("empty.srx", 0, "x"), ("select.srx", 0, "a"), ("select.srx", 1, "c")]
    asks = {os.path.basename(r["source"]): r["answer"] for r in rf.read_ask_results(spark, folder).collect()}
    assert asks == {"ask.srx": True}
    bad = {os.path.basename(r["source"]): r["reason"] for r in rf.rejected_documents(spark, folder).collect()}
    assert bad == {"cut.srx": "malformed"}


def test_stream_result_files_restart(spark):
    work = tempfile.mkdtemp(prefix="result-stream-")
    folder, out = os.path.join(work, "docs"), os.path.join(work, "out")
    _write_docs(folder, ["select.srx"])
    rf.stream_results_xml(spark, folder, out)
    _write_docs(folder, ["empty.srx", "cut.srx"])
    rf.stream_results_xml(spark, folder, out)
    rows = spark.read.parquet(out + "/results").collect()
    assert len(rows) == 4
    assert {os.path.basename(r["source"]) for r in spark.read.parquet(out + "/quarantine").collect()} == {"cut.srx"}
