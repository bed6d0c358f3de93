"""Ready jobs over the text tables, each ``job(spark, data_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import new_output_dir
from ..sources.tables import read_table
from . import (decontaminate, lexical_search, lm_scoring, merkle, mixing, page_text, quality_classifier, quality_rules, secret_scan, simhash,
               token_files, warc)
from .text import documents, stored, word_count


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return simhash.near_duplicates(documents(spark, data_dir), shingle_words=4, max_bits=4)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, the words and items of the benchmark found in it, and whether it is contaminated."""
    found = decontaminate.mark_passages(documents(spark, data_dir), read_table(spark, data_dir, "benchmark"), ["doc_id"])
    items = F.sort_array("shared.items")
    return found.select(
        "doc_id", "shared.n_words", decontaminate.hit_words().alias("n_hit"),
        F.size("shared.items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", items), 256).alias("items_sha256"),
        decontaminate.is_contaminated().alias("contaminated"))


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder named by the environment variable TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def pack_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents as token files, and list what the files hold."""
    return packed(documents(spark, data_dir))


def packed(docs: DataFrame) -> DataFrame:
    """Write ``docs`` as token files and return each document's place, size and checksum, read from them."""
    spark = docs.sparkSession
    path = f"{new_output_dir(spark, 'token_files')}/tokens"
    token_files.write_token_files(docs, path, tokenizer_file("word_bpe_49k.json"), end_id=2)
    return token_files.read_token_files(spark, path, "ids_crc32 bigint", token_files.checksums)


def rated_documents(spark: SparkSession, data_dir: str, max_examples: int = 20_000) -> DataFrame:
    """Some ``max_examples`` rated texts with their ``grade``: 0 for toxic, 1 for poor and 2 for good ones."""
    labels = read_table(spark, data_dir, "labels").select("doc_id", F.expr(
        "CASE WHEN toxic = 1 THEN 0 WHEN quality = 0 THEN 1 WHEN quality = 1 THEN 2 END").alias("grade"))
    picked = quality_classifier.at_most(labels.where("grade IS NOT NULL"), max_examples, "doc_id")
    return documents(spark, data_dir).select("doc_id", "text").join(F.broadcast(picked), "doc_id")


def quality_model(spark: SparkSession, data_dir: str) -> quality_classifier.OrdinalModel:
    return quality_classifier.train(rated_documents(spark, data_dir), n_grades=3)


def grade_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The expected quality grade of every document, and whether it is good enough to train on."""
    graded = quality_classifier.grade(documents(spark, data_dir), quality_model(spark, data_dir), ["doc_id"])
    return graded.select(
        "doc_id", F.col("quality.expected").alias("expected_grade"),
        F.element_at("quality.reaches", 1).alias("p_not_toxic"), F.element_at("quality.reaches", 2).alias("p_good"),
        quality_classifier.is_selected("quality", 2).alias("kept"))


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's chance to be drawn so that sources, languages and topics get calmer shares, and the draw."""
    docs = documents(spark, data_dir).select(
        "doc_id", "source", "lang", mixing.topic(F.col("text")).alias("topic"), word_count(F.col("text")).alias("n_words"))
    docs = stored(docs, "mixing", "documents")
    margins = {name: F.col(name) for name in ("source", "lang", "topic")}
    return mixing.with_probability(docs, margins, F.col("n_words"), budget=0.9).withColumn(
        "drawn", mixing.is_drawn(F.col("probability"), F.col("doc_id")))


def apply_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """The word and repetition counts of every document, and whether fixed and learned rules keep it."""
    counts = stored(quality_rules.statistics(documents(spark, data_dir)), "quality_rules", "counts")
    labels = read_table(spark, data_dir, "labels").where("toxic = 0").selectExpr("doc_id", "quality = 0 AS poor")
    rated = quality_classifier.at_most(labels, 20_000, "doc_id")
    rules = quality_rules.learn(counts.join(F.broadcast(rated), "doc_id"))
    rule = quality_rules.rejected_by(rules)
    return counts.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        quality_rules.base_failed().alias("base_failed"), (~quality_rules.base_failed() & rule.isNull()).alias("kept"),
        rule.alias("rule"))


def secret_samples(spark: SparkSession, data_dir: str, size: int = 4000) -> DataFrame:
    """Random strings in usual encodings, and ordinary long words and addresses from some ``size`` documents."""
    docs = quality_classifier.at_most(documents(spark, data_dir).select("doc_id", "text"), size, "doc_id")
    made = "unhex(sha2(concat('sample ', doc_id), 256))"
    random = docs.selectExpr(f"explode(array(base64({made}), translate(base64({made}), '+/=', '-_'), "
                             f"substring(upper(hex({made})), 1, 32))) AS text", "true AS is_random")
    ordinary = docs.selectExpr(r"explode(regexp_extract_all(text, '[A-Za-z0-9/_-]{9,}', 0)) AS text", "false AS is_random")
    return random.unionByName(ordinary)


def scan_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The places of credentials in every document."""
    found = secret_scan.find(documents(spark, data_dir), secret_scan.train(secret_samples(spark, data_dir)))
    counts = [secret_scan.count("base", kind).alias(f"n_{kind}") for kind in ("assign", "access", "hex")]
    return found.select("doc_id", *counts, F.sha2(secret_scan.listed("base"), 256).alias("base_sha256"),
                        secret_scan.listed("spans").alias("spans"))


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages as WARC archives, and list the records read back."""
    return archived(read_table(spark, data_dir, "pages"), f"{new_output_dir(spark, 'warc')}/archives")


def archived(pages: DataFrame, path: str) -> DataFrame:
    """Write ``pages`` to archives in ``path`` and return each page's record, read from them.

    A revisit leaves its content out; size and digest are those that its headers give for the whole content.
    """
    warc.write_archives(pages, path)
    page = lambda name: F.expr(f"try_cast(regexp_extract({name}, '<urn:page:(-?[0-9]+)>', 1) AS bigint)")
    response = F.col("type") == "response"
    size = F.regexp_extract("http", r"Content-Length: ([0-9]+)", 1).cast("long")
    return warc.read_archives(pages.sparkSession, path).select(
        page("record_id").alias("page_id"), F.when(response, F.octet_length("payload")).otherwise(size).cast("long").alias("payload_bytes"),
        F.when(response, warc.base32_sha1(F.encode("payload", "UTF-8"))).otherwise(F.substring("digest", 6, 32)).alias("payload_digest"),
        F.col("type").alias("record_type"), page("refers_to").alias("refers_to"))


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's probability under a language model learned from six sevenths of them."""
    docs = documents(spark, data_dir).withColumn("held_out", F.expr("crc32(CAST(doc_id AS string)) % 7 <=> 2"))
    training = docs.where("NOT held_out")
    counts = stored(lm_scoring.word_counts(training), "lm_scoring", "counts")
    model = lm_scoring.fit(training, counts, tokenizer_file("word_bpe_49k.json"), "doc_id")
    return lm_scoring.score(docs, counts, model, ["doc_id", "held_out"]).select(
        "doc_id", "held_out", "n_tokens", "n_known", F.lit(model.total).cast("long").alias("train_tokens"), "base_score", "score")


def prove_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's proof in a Merkle manifest of all documents, tried on a copy in which some were changed.

    The manifest has a tree for each language.  About a seventh of the documents, picked by a checksum of their
    ids, are checked with one character more than they have, so they must fail.
    """
    docs = documents(spark, data_dir)
    leaf = lambda n_chars: merkle.digest(F.col("doc_id"), F.col("source"), F.col("lang"), n_chars, F.col("text"))
    changed = F.expr("crc32(CAST(doc_id AS string)) % 7 = 0 AND n_chars IS NOT NULL")
    leaves = docs.select("doc_id", "lang", leaf(F.col("n_chars")).alias("leaf"),
                         F.when(changed, leaf(F.col("n_chars") + 1)).alias("changed_leaf"))
    proofs = merkle.prove(leaves, "leaf", "lang", ["doc_id"])
    found = merkle.folded(F.coalesce("row.changed_leaf", "row.leaf"), F.col("path"))
    return proofs.select("row.doc_id", "row.leaf", "subroot", "root", F.sha2(merkle.siblings(F.col("path")), 256).alias("proof_sha256"),
                         found.alias("folded_root")).withColumn("verified", F.col("folded_root") == F.col("root"))


def search_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 documents closest in words to each benchmark item."""
    index = lexical_search.build_index(documents(spark, data_dir))
    return lexical_search.search(index, read_table(spark, data_dir, "benchmark"), k=50)


def extract_page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page, and its size."""
    texts = page_text.extract(read_table(spark, data_dir, "pages"), ["page_id", "url"])
    return texts.withColumn("n_chars", F.length("text").cast("long"))
