"""From raw documents to packed training tokens, in five stages.

Each stage takes what the one before kept; its result is written and read again before the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quadforge.llm import decontaminate, jobs, mixing, quality_classifier, simhash
from quadforge.session import new_output_dir
from quadforge.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of the best grade, by a classifier trained on the rated documents."""
    return quality_classifier.select(docs, jobs.quality_model(spark, sf_dir), min_grade=2)


def keep_distinct(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return simhash.keep_one_per_group(docs, shingle_words=4, max_bits=4)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without long passages of the benchmark."""
    return decontaminate.remove_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Nine tenths of the tokens, with calmer shares of sources, languages and topics."""
    return mixing.sample(docs, budget=0.9)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token files of the documents, and the place, size and checksum of each document in them."""
    return jobs.packed(docs)


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", keep_distinct),
    ("decontamination", keep_uncontaminated),
    ("mixing", mix),
    ("token_files", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``."""
    docs, folder = read_table(spark, sf_dir, "documents"), new_output_dir(spark, "corpus")
    for name, stage in STAGES:
        path = f"{folder}/{name}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
