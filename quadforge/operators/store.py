"""The statement store: raw quads to canonical quads, sets and triples.

A raw dump repeats statements and spells the same literal in several ways.
These operators give the views every other job starts from: canonical quads,
the set of distinct quads with their copy counts, and the set of distinct
(s, p, o) over all graphs or one graph.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.terms import canonical


def canonical_quads(quads: DataFrame) -> DataFrame:
    """Quads with canonical subject and object terms; ``g`` and ``p`` unchanged."""
    return quads.select(
        F.col("g"),
        canonical("s", nullable=False).alias("s"),
        F.col("p"),
        canonical("o", nullable=False).alias("o"),
    )


def dedupe_store(quads: DataFrame) -> DataFrame:
    """One row per distinct canonical quad, with how many raw rows it stands for.

    The count is a partial aggregate on the map side, so repeated statements
    collapse before the shuffle even when one statement is very hot.
    """
    return canonical_quads(quads).groupBy("g", "s", "p", "o").agg(F.count(F.lit(1)).alias("copies"))


def distinct_quads(quads: DataFrame) -> DataFrame:
    """The store as a set of canonical quads."""
    return canonical_quads(quads).distinct()


def triples(quads: DataFrame, graph: str = "all") -> DataFrame:
    """Distinct canonical (s, p, o).

    ``graph="all"`` merges every graph, ``graph="default"`` keeps statements
    whose ``g`` is null, and any other value keeps that named graph only.
    Filters a caller puts on the result are pushed below the distinct and,
    on ``p``, ``s.kind/lex`` and ``o.kind/lex``, into the Parquet scan.
    """
    data = quads
    if graph == "default":
        data = data.where(F.col("g").isNull())
    elif graph != "all":
        data = data.where(F.col("g") == graph)
    return canonical_quads(data).select("s", "p", "o").distinct()
