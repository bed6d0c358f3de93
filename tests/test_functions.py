"""Term, XML Schema and text functions on small hand-built rows, odd values included."""

from pyspark.sql import functions as F

from quadforge.functions import xsd
from quadforge.functions.terms import RDF_LANGSTRING, XSD, XSD_STRING, canonical
from quadforge.sinks.results import csv_cell

TERM = "struct<kind:string,lex:string,datatype:string,lang:string>"


def _one(spark, rows, schema, expr):
    df = spark.createDataFrame(rows, schema)
    return [r[0] for r in df.select(expr).collect()]


def test_canonical_terms(spark):
    rows = [
        (("literal", "a", None, None),),
        (("literal", "a", XSD_STRING, None),),
        (("literal", "hi", None, "EN"),),
        (("literal", "hi", RDF_LANGSTRING, "en-GB"),),
        (("iri", "http://x", None, None),),
        (("bnode", "b1", None, None),),
        (None,),
    ]
    got = _one(spark, rows, f"t {TERM}", canonical(F.col("t")))
    got = [None if g is None else tuple(g) for g in got]
    assert got == [
        ("literal", "a", XSD_STRING, None),
        ("literal", "a", XSD_STRING, None),
        ("literal", "hi", RDF_LANGSTRING, "en"),
        ("literal", "hi", RDF_LANGSTRING, "en-gb"),
        ("iri", "http://x", None, None),
        ("bnode", "b1", None, None),
        None,
    ]


def test_lexical_validity(spark):
    cases = [
        (XSD + "integer", "+007", True),
        (XSD + "integer", " 42", False),
        (XSD + "integer", "042", True),
        (XSD + "integer", "1" * 60, True),
        (XSD + "byte", "127", True),
        (XSD + "byte", "128", False),
        (XSD + "byte", "-128", True),
        (XSD + "long", "9223372036854775808", False),
        (XSD + "unsignedLong", "18446744073709551615", True),
        (XSD + "nonNegativeInteger", "-0", True),
        (XSD + "positiveInteger", "0", False),
        (XSD + "decimal", "1,5", False),
        (XSD + "decimal", "1.50", True),
        (XSD + "decimal", ".5", True),
        (XSD + "double", "1d", False),
        (XSD + "double", "NaN", True),
        (XSD + "double", "-INF", True),
        (XSD + "double", "+INF", False),
        (XSD + "double", "1.5e+03", True),
        (XSD + "boolean", "yes", False),
        (XSD + "boolean", "1", True),
        (XSD + "dateTime", "2026-05-17T08:30:15.25+02:00", True),
        (XSD + "dateTime", "2020-02-30T00:00:00", False),
        (XSD + "dateTime", "2024-02-29T00:00:00Z", True),
        (XSD + "dateTime", "2020-10-15", False),
        (XSD + "dateTime", "30/11/2012 07:57", False),
        (XSD + "string", "anything", None),
    ]
    got = _one(spark, [(d, l) for d, l, _ in cases], "dt string, lex string",
               xsd.lexical_valid("dt", "lex"))
    assert got == [e for _, _, e in cases]


def test_canonical_numbers(spark):
    cases = [
        (XSD + "integer", "+007", "7"),
        (XSD + "int", "-0", "0"),
        (XSD + "integer", "-0042", "-42"),
        (XSD + "decimal", "1.50", "1.5"),
        (XSD + "decimal", "3", "3.0"),
        (XSD + "decimal", "-.50", "-0.5"),
        (XSD + "decimal", "-0.0", "0.0"),
        (XSD + "double", "1.23", "1.23E0"),
        (XSD + "double", "100", "1.0E2"),
        (XSD + "double", "0.00123e-2", "1.23E-5"),
        (XSD + "double", "-12.5E+1", "-1.25E2"),
        (XSD + "double", "0", "0.0E0"),
        (XSD + "double", "INF", "INF"),
        (XSD + "float", "1.26", "1.26"),
        (XSD + "integer", "abc", "abc"),
        (XSD + "integer", " 42", " 42"),
        (XSD + "decimal", "1,5", "1,5"),
        (XSD + "short", "99999", "99999"),
    ]
    got = _one(spark, [(d, l) for d, l, _ in cases], "dt string, lex string",
               xsd.canonical_numeric_lex("dt", "lex"))
    assert got == [e for _, _, e in cases]


def test_csv_cells(spark):
    rows = [
        (("bnode", "b1", None, None),),
        (None,),
        (("literal", "hallo", None, "de"),),
        (("literal", "a,b", None, None),),
        (("literal", 'q"r', None, None),),
        (("literal", "x\ny", None, None),),
        (("iri", "urn:x:a,b", None, None),),
        (("literal", "+007", XSD + "integer", None),),
        (("literal", "1.50", XSD + "decimal", None),),
        (("literal", "1.23", XSD + "double", None),),
        (("literal", "1.26", XSD + "float", None),),
        (("literal", "abc", XSD + "integer", None),),
    ]
    got = _one(spark, rows, f"t {TERM}", csv_cell("t"))
    assert got == ["_:b1", "", "hallo", '"a,b"', '"q""r"', '"x\ny"', '"urn:x:a,b"', "7", "1.5", "1.23E0",
                   "1.26", "abc"]


def test_a_final_line_feed_is_not_part_of_a_value(spark):
    values = {"integer": "42", "decimal": "1.5", "double": "1E3", "boolean": "true", "dateTime": "2026-03-01T10:00:00Z"}
    rows = [(XSD + kind, lex + end, not end) for kind, lex in values.items() for end in ("", "\n")]
    df = spark.createDataFrame(rows, "dt string, lex string, expected boolean")
    wrong = df.where(~xsd.lexical_valid("dt", "lex").eqNullSafe(F.col("expected"))).collect()
    assert wrong == []
