"""Checking the store against rules for its classes."""

from __future__ import annotations

from dataclasses import astuple, dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import xsd
from ..functions.terms import RDF_TYPE


@dataclass(frozen=True)
class Shape:
    """What instances of the class ``of`` must have under the predicate ``path``; None asks for nothing."""

    of: str
    path: str
    min_count: int | None = None
    max_count: int | None = None
    datatype: str | None = None
    node_class: str | None = None


def violations(spo: DataFrame, shapes: list[Shape]) -> DataFrame:
    """``focus, path, rule, value`` for every breach of ``shapes`` by the distinct triples ``spo``.

    ``rule`` is ``minCount`` or ``maxCount`` (distinct objects; ``value`` is null), ``datatype`` (``value`` isn't a
    valid literal of that type) or ``class`` (``value`` isn't an instance of that class).  Subclasses don't count.
    """
    rules = spo.sparkSession.createDataFrame(
        [astuple(s) for s in shapes], "of string, path string, min_count int, max_count int, datatype string, node_class string")
    types = spo.where((F.col("p") == RDF_TYPE) & (F.col("o.kind") == "iri")).select(F.col("s").alias("focus"), F.col("o.lex").alias("of"))
    due = types.join(rules, "of").drop("of").distinct()
    held = spo.where(F.col("p").isin(*{s.path for s in shapes})).select(F.col("s").alias("focus"), F.col("p").alias("path"), F.col("o").alias("value"))
    found = due.join(held, ["focus", "path"], "left")
    counted = found.groupBy("focus", "path", "min_count", "max_count").agg(F.count("value").alias("n"))
    counts = counted.select("focus", "path", F.when(F.col("n") < F.col("min_count"), "minCount").when(
        F.col("n") > F.col("max_count"), "maxCount").alias("rule")).where("rule IS NOT NULL")
    valid = f"value.kind = 'literal' AND value.datatype = datatype AND coalesce({xsd.lexical_valid_sql('value.datatype', 'value.lex')}, true)"
    typed = found.where(f"value IS NOT NULL AND datatype IS NOT NULL AND NOT coalesce({valid}, false)").withColumn("rule", F.lit("datatype"))
    members = types.select(F.col("focus").alias("value"), F.col("of").alias("node_class"))
    classed = found.where("value IS NOT NULL AND node_class IS NOT NULL").join(members, ["value", "node_class"], "left_anti").withColumn("rule", F.lit("class"))
    values = typed.unionByName(classed).select("focus", "path", "rule", "value")
    return values.unionByName(counts, allowMissingColumns=True).distinct()
