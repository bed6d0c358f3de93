"""N-Quads files to quads, and back.

One regular expression checks a line against the N-Quads grammar and takes it apart, so lines are read
inside the JVM.  Files split into many tasks, as no line depends on another; a blank-node label names the
same node in all of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.terms import TERM_TYPE, term
from ..sinks.text import LABEL_ESCAPES, escape_label

# Characters of blank-node labels in the grammar: at the start, and further ones after it.
_START = (r"A-Za-z0-9_:\u00C0-\u00D6\u00D8-\u00F6\u00F8-\u02FF\u0370-\u037D\u037F-\u1FFF\u200C-\u200D\u2070-\u218F\u2C00-\u2FEF"
          r"\u3001-\uD7FF\uF900-\uFDCF\uFDF0-\uFFFD\x{10000}-\x{EFFFF}")
_LATER = rf"{_START}\-\u00B7\u0300-\u036F\u203F-\u2040"
_CODE = r"\\u[0-9A-Fa-f]{4}|\\U[0-9A-Fa-f]{8}"
# Repetitions never give characters back, so long texts need no stack.
_IRI = rf"<(?:[^\x00-\x20<>\"{{}}|^`\\]++|{_CODE})*+>"
_BNODE = rf"_:[{_START}](?:\.*+[{_LATER}])*+"
_TEXT = rf"\"(?:[^\"\\\n\r]++|\\[tbnrf\"'\\]|{_CODE})*+\""
_TYPE = rf"@[A-Za-z]++(?:-[A-Za-z0-9]++)*+|\^\^{_IRI}"
LINE_RE = (rf"^[ \t]*({_IRI}|{_BNODE})[ \t]*({_IRI})[ \t]*(?:({_IRI}|{_BNODE})|({_TEXT})({_TYPE})?)"
           rf"[ \t]*({_IRI}|{_BNODE})?[ \t]*\.[ \t]*(?:#.*)?$")


def quad_line(g: Column, s: Column, p: Column, o: Column) -> Column:
    """One N-Quads line, without its end, from terms as they are."""

    def text(t: Column) -> Column:
        quoted = F.concat(F.lit('"'), escape_label(t["lex"]), F.lit('"'))
        kind = F.coalesce(F.concat(F.lit("@"), t["lang"]), F.concat(F.lit("^^<"), t["datatype"], F.lit(">")), F.lit(""))
        return (F.when(t["kind"] == "iri", F.concat(F.lit("<"), t["lex"], F.lit(">")))
                .when(t["kind"] == "bnode", F.concat(F.lit("_:"), t["lex"])).otherwise(F.concat(quoted, kind)))

    graph = F.when(g.startswith("_:"), F.concat(g, F.lit(" "))).otherwise(F.concat(F.lit("<"), g, F.lit("> ")))
    return F.concat(text(s), F.lit(" <"), p, F.lit("> "), text(o), F.lit(" "), F.coalesce(graph, F.lit("")), F.lit("."))


def write_lines(quads: DataFrame, path: str) -> None:
    """Write quads, terms as they are, as N-Quads files in the new folder ``path``."""
    quads.select(quad_line(*[F.col(c) for c in "gspo"]).alias("value")).write.option("lineSep", "\n").text(path)


def unescaped(text: Column) -> Column:
    """The text that an escaped one stands for."""

    def code(piece: Column) -> Column:
        size = F.when(piece.startswith("\\u"), 4).when(piece.startswith("\\U"), 8)
        char = F.decode(F.unhex(F.lpad(F.substr(piece, F.lit(3), size), 8, "0")), "UTF-32")
        return F.when(size.isNull(), piece).otherwise(F.concat(char, F.substr(piece, size + 3)))

    def part(x: Column) -> Column:  # has no escaped backslash, so what follows a backslash is its escape
        for raw, escape in LABEL_ESCAPES[1:]:
            x = F.replace(x, F.lit(escape), F.lit(raw))
        return F.when(x.contains("\\"), F.array_join(F.transform(F.split(x, r"(?=\\[uU])"), code), "")).otherwise(x)

    parts = F.transform(F.split(text, r"\\\\"), part)
    return F.when(text.contains("\\"), F.array_join(parts, "\\")).otherwise(text)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Every line of the files under ``path`` with the name of its ``file`` and its quad ``g, s, p, o``.

    All four are null for a line that breaks the grammar.  Empty lines and comments are left out.
    """
    lines = spark.read.option("lineSep", "\n").text(path).select(F.col("_metadata.file_name").alias("file"), F.col("value").alias("line"))
    lines = lines.where(~F.col("line").rlike(r"^[ \t\r]*(#.*)?$")).withColumn("line", F.regexp_replace("line", r"\r$", ""))
    # The fields of a line, one after the other; a line that doesn't match stays whole.
    fields = F.split(F.regexp_replace("line", LINE_RE, "$1\n$2\n$3\n$4\n$5\n$6"), "\n")
    lines = lines.withColumn("f", fields).withColumn("f", F.when(F.size("f") == 6, F.col("f")))
    at = lambda i: F.col("f")[i]
    inside = lambda x: unescaped(F.substr(x, F.lit(2), F.length(x) - 2))
    node = lambda x: F.when(x.startswith("<"), term("iri", inside(x))).when(x.startswith("_:"), term("bnode", F.substr(x, F.lit(3))))
    kind = at(4)
    literal = term("literal", inside(at(3)), F.when(kind.startswith("^^"), inside(F.substr(kind, F.lit(3)))),
                   F.when(kind.startswith("@"), F.substr(kind, F.lit(2))))
    graph = F.when(at(5).startswith("<"), inside(at(5))).when(at(5) != "", at(5))
    return lines.select("file", "line", graph.alias("g"), node(at(0)).cast(TERM_TYPE).alias("s"), inside(at(1)).alias("p"),
                        F.when(at(3) != "", literal).otherwise(node(at(2))).alias("o"))
