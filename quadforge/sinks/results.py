"""Solutions to SPARQL CSV and SPARQL JSON text, and row handlers."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import chain, groupby, islice

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StructType

from ..functions import xsd

CRLF = "\r\n"
# Characters that make a CSV field need quotes.
CSV_SPECIAL_RE = r'[,\r\n"]'


def _quote_if_sql(text: str, cond: str) -> str:
    return f"CASE WHEN {cond} THEN concat('\"', replace({text}, '\"', '\"\"'), '\"') ELSE {text} END"


def csv_cell_sql(t: str) -> str:
    """SQL of one SPARQL CSV cell of a term (``t`` is the term's SQL text).

    Unbound is empty; an IRI is bare (quoted if it holds a comma); a blank
    node is ``_:label``; a valid integer, decimal or double is written in
    canonical form; any other literal is its text, quoted if it holds a
    comma, CR, LF or double quote, with inner quotes doubled.
    """
    lex, dt = f"({t}).lex", f"({t}).datatype"
    numeric = (f"(coalesce({xsd.lexical_valid_sql(dt, lex)}, false) "
               f"AND {xsd.numeric_kind_sql(dt)} IN ('integer', 'decimal', 'double'))")
    iri_needs_quotes = f"contains({lex}, ',')"
    text_needs_quotes = f"({lex}) rlike {xsd.q(CSV_SPECIAL_RE)}"
    return (
        f"CASE WHEN ({t}) IS NULL THEN '' "
        f"WHEN ({t}).kind = 'iri' THEN {_quote_if_sql(lex, iri_needs_quotes)} "
        f"WHEN ({t}).kind = 'bnode' THEN concat('_:', {lex}) "
        f"WHEN {numeric} THEN {xsd.canonical_numeric_sql(dt, lex)} "
        f"ELSE {_quote_if_sql(lex, text_needs_quotes)} END"
    )


def csv_cell(t: str) -> Column:
    return F.expr(csv_cell_sql(t))


def json_binding(t: Column) -> Column:
    """A SPARQL JSON binding object as a struct; null fields are left out by ``to_json``."""
    kind = F.when(t["kind"] == "iri", F.lit("uri")).otherwise(t["kind"])
    return F.when(t.isNotNull(), F.struct(
        kind.alias("type"),
        t["lex"].alias("value"),
        t["lang"].alias("xml:lang"),
        F.when(t["lang"].isNull(), t["datatype"]).alias("datatype"),
    ))


def handle_with(df: DataFrame, handler_factory: Callable[[], object], output_schema: str) -> DataFrame:
    """Feed rows to a handler, one handler per partition.

    Each handler gets ``start(names)`` with the column names, ``handle(row)``
    once per row (a dict), and ``end()`` at the end, also when a call fails,
    in which case the error is raised after ``end``.  Whatever ``handle`` and
    ``end`` return (lists of tuples) becomes the output rows.  Rows move in
    Arrow batches between the JVM and Python.
    """
    names = df.columns
    out_cols = StructType.fromDDL(output_schema).names

    def run(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        handler = handler_factory()
        handler.start(list(names))
        out: list = []
        try:
            for batch in batches:
                for rec in batch.to_dict("records"):
                    out.extend(handler.handle(rec) or [])
                if len(out) >= 10_000:
                    yield pd.DataFrame(out, columns=out_cols)
                    out = []
        finally:
            out.extend(handler.end() or [])
        if out:
            yield pd.DataFrame(out, columns=out_cols)

    return df.mapInPandas(run, output_schema)


def handle_replies(replies: DataFrame, handler_factory: Callable[[], object], output_schema: str) -> DataFrame:
    """Feed every reply (``resp_id``, ``head``, ``results``) to a handler of its own.

    The handler gets ``start(names)`` with the reply's variable names, ``handle(row)`` for each result in
    order (a dict from every name to its term, or to None if unbound), and ``end()`` last, also when a call
    fails; the error is then raised.  ``handle`` and ``end`` may return lists of tuples, which become output
    rows of ``output_schema`` after the reply's ``resp_id``.

    Results travel as rows, which follow each other within a reply, so a task holds a batch of results at a time,
    whatever the number and size of the replies.
    """
    fields = StructType.fromDDL(f"resp_id bigint, {output_schema}").fields

    def feed(rows: Iterator[tuple]) -> Iterator[tuple]:
        """One reply's calls; its first row has the variable names."""
        first = next(rows)
        handler, names = handler_factory(), list(first.head)
        try:
            handler.start(list(names))
            for row in chain([first], rows):
                if row.bindings is not None:
                    bound = {b["name"]: b["value"] for b in row.bindings if b["value"] is not None}
                    for made in handler.handle({name: bound.get(name) for name in names}) or []:
                        yield (first.resp_id, *made)
        finally:
            last = handler.end() or []
        for made in last:
            yield (first.resp_id, *made)

    def frame(rows: tuple[tuple, ...]) -> pd.DataFrame:
        # Whole numbers stay as they are: beside a None, pandas would make them floats.
        return pd.DataFrame({f.name: pd.Series(values, dtype=object if isinstance(f.dataType, IntegralType) else None)
                             for f, values in zip(fields, zip(*rows))})

    def run(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows, replies = (row for batch in batches for row in batch.itertuples(index=False)), 0

        def reply(row: tuple) -> int:
            nonlocal replies
            replies += row.head is not None
            return replies

        made = (row for _, own in groupby(rows, reply) for row in feed(own))
        while some := tuple(islice(made, 5000)):
            yield frame(some)

    results = replies.select("resp_id", "head", F.posexplode_outer("results").alias("pos", "bindings"))
    first = F.when(F.coalesce("pos", F.lit(0)) == 0, F.col("head")).alias("head")
    return results.select("resp_id", first, "bindings").mapInPandas(run, f"resp_id bigint, {output_schema}")


def csv_lines(solutions: DataFrame, variables: list[str]) -> DataFrame:
    """One SPARQL CSV line (without its CRLF) per solution, cells in ``variables`` order."""
    cells = ", ".join(csv_cell_sql(f"`{v}`") for v in variables)
    return solutions.select(F.expr(f"concat_ws(',', {cells})").alias("value"))


def write_results_csv(solutions: DataFrame, variables: list[str], path: str) -> str:
    """Write solutions as SPARQL CSV text files with CRLF line ends.

    The header goes to ``<path>/header`` and the rows to ``<path>/rows``, so
    the header is written once however many tasks write rows; reading the
    header file first and then the row files gives the whole document.
    """
    spark = solutions.sparkSession
    spark.createDataFrame([(",".join(variables),)], "value string").coalesce(1).write.option(
        "lineSep", CRLF).text(f"{path}/header")
    csv_lines(solutions, variables).write.option("lineSep", CRLF).text(f"{path}/rows")
    return path


def json_lines(solutions: DataFrame, variables: list[str]) -> DataFrame:
    """One SPARQL JSON bindings object per solution; unbound variables are left out."""
    obj = F.struct(*[json_binding(F.col(v)).alias(v) for v in variables])
    return solutions.select(F.to_json(obj).alias("value"))


def write_results_json(solutions: DataFrame, variables: list[str], path: str) -> str:
    """Write solutions as JSON lines, one bindings object per line."""
    json_lines(solutions, variables).write.text(path)
    return path
