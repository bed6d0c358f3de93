"""Jobs about the entities of the store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..functions.terms import RDFS_LABEL, XSD_INTEGER
from ..operators import entities
from ..operators.shapes import Shape, violations
from ..operators.store import canonical_quads, triples
from ..session import checkpoint
from .base import all_triples, raw_quads, v, write_and_read


def merge_duplicate_people(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The store with subjects that share an email address merged into one; written to a new location."""
    quads = canonical_quads(raw_quads(spark, data_dir))  # made distinct once, after the merge
    same = entities.same_by(triples(raw_quads(spark, data_dir)), v("email"))
    return write_and_read(entities.replace_terms(quads, same), spark, "merge_duplicate_people", "store", out_dir)


def search_documents(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One document per subject with its classes, texts and named links, written for loading into a search index."""
    found = entities.documents(checkpoint(all_triples(spark, data_dir)), [v("name"), RDFS_LABEL, v("title")])
    return write_and_read(found, spark, "search_documents", "documents", out_dir)


def infer_missing_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every subject's classes, and the class that its other statements suggest."""
    return entities.suggest_classes(checkpoint(all_triples(spark, data_dir)))


# Rules for people and documents of the knowledge base.
SHAPES = [
    Shape(v("Person"), v("name"), min_count=1),
    Shape(v("Person"), v("age"), max_count=1, datatype=XSD_INTEGER),
    Shape(v("Person"), v("memberOf"), node_class=v("Organization")),
    Shape(v("Document"), v("title"), min_count=1),
    Shape(v("Document"), v("author"), node_class=v("Person")),
]


def validate_shapes(spark: SparkSession, data_dir: str, shapes: list[Shape] | None = None) -> DataFrame:
    """Every breach of the given rules for classes of the store, by default of :data:`SHAPES`."""
    return violations(checkpoint(all_triples(spark, data_dir)), SHAPES if shapes is None else shapes)
