"""Shared steps of the jobs: loading the store and writing result tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators.store import triples
from ..session import new_output_dir
from ..sources.tables import read_table

VOCAB = "http://kb.example.org/vocab#"


def v(name: str) -> str:
    """IRI of a term of the knowledge base's vocabulary."""
    return VOCAB + name


def raw_quads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "triples").select("g", "s", "p", "o")


def all_triples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct canonical (s, p, o) over all graphs of the store."""
    return triples(raw_quads(spark, data_dir), graph="all")


def write_table(df: DataFrame, spark: SparkSession, job: str, name: str, out_dir: str | None = None,
                partition_by: list[str] | None = None) -> str:
    """Write ``df`` as Parquet to a new folder of the job and return its path."""
    base = out_dir or new_output_dir(spark, job)
    path = f"{base}/{name}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def write_and_read(df: DataFrame, spark: SparkSession, job: str, name: str, out_dir: str | None = None) -> DataFrame:
    """Write ``df`` and return the written table, which also cuts the lineage."""
    return spark.read.parquet(write_table(df, spark, job, name, out_dir))


def canonical_term_sql(c: str) -> str:
    return (
        f"CASE WHEN {c} IS NULL THEN NULL ELSE {{'kind': {c}.kind, 'lex': {c}.lex, "
        f"'datatype': CASE WHEN {c}.kind <> 'literal' THEN {c}.datatype "
        f"WHEN {c}.lang IS NOT NULL THEN 'http://www.w3.org/1999/02/22-rdf-syntax-ns#langString' "
        f"WHEN {c}.datatype IS NULL THEN 'http://www.w3.org/2001/XMLSchema#string' ELSE {c}.datatype END, "
        f"'lang': CASE WHEN {c}.kind = 'literal' AND {c}.lang IS NOT NULL THEN lower({c}.lang) ELSE {c}.lang END}} END"
    )


# Reference SQL building blocks (DuckDB): canonical quads and distinct triples of the store.
CANONICAL_QUADS_SQL = (
    f"SELECT g, {canonical_term_sql('s')} AS s, p, {canonical_term_sql('o')} AS o FROM triples"
)
DISTINCT_QUADS_SQL = f"SELECT DISTINCT g, s, p, o FROM ({CANONICAL_QUADS_SQL})"
SPO_SQL = f"SELECT DISTINCT s, p, o FROM ({CANONICAL_QUADS_SQL})"
