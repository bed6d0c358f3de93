"""SPARQL Results XML documents stored as files.

Each file is one document, read whole with the binary file source and decoded by
the same executor-side parser as reply bodies.  The file path names the
document in every output.  A blank-node label is local to its document, so
outputs keep the path beside every value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..streaming.responses import write_batch
from . import results_xml as rx

# Columns of Spark's binary file source.
BINARY_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def documents(spark: SparkSession, path: str) -> DataFrame:
    """One row per file under ``path`` (a folder, file or glob): ``source, body``."""
    files = spark.read.format("binaryFile").load(path)
    return files.select(F.col("path").alias("source"), text_of("content").alias("body"))


def text_of(content: str) -> Column:
    """The text of an XML document from its bytes, in the encoding that its first bytes or its declaration give."""
    start = F.decode(F.substring(content, 1, 200), "ISO-8859-1")
    declared = F.upper(F.regexp_extract(start, r"""^<\?xml[^>]*\sencoding\s*=\s*["']([^"']+)""", 1))
    return (F.when(F.hex(F.substring(content, 1, 2)).isin("FEFF", "FFFE"), F.decode(content, "UTF-16"))
            .when(declared == "ISO-8859-1", F.decode(content, "ISO-8859-1")).otherwise(F.decode(content, "UTF-8")))


def decode_documents(docs: DataFrame) -> DataFrame:
    """Decode ``source, body`` rows; a document with a ``boolean`` element is read as an ASK answer."""
    as_replies = docs.select(
        F.xxhash64("source").alias("resp_id"),
        F.col("source").alias("endpoint"),
        F.when(rx.is_ask_document(F.col("body")), F.lit("ASK")).otherwise(F.lit("SELECT")).alias("query"),
        F.lit(200).alias("status"),
        F.lit(None).cast("timestamp").alias("received_at"),
        "body",
    )
    return rx.decode_responses(as_replies).withColumnRenamed("endpoint", "source")


def read_results_xml(spark: SparkSession, path: str) -> DataFrame:
    """Results of SELECT documents: ``source, pos, bindings`` (variable to term, bound ones only)."""
    dec = rx.accepted_selects(decode_documents(documents(spark, path)))
    rows = dec.select("source", "head", F.posexplode("results").alias("pos", "bindings"))
    kept = F.filter("bindings", lambda b: b["value"].isNotNull() & F.array_contains(F.col("head"), b["name"]))
    entries = F.transform(kept, lambda b: F.struct(b["name"].alias("key"), b["value"].alias("value")))
    return rows.select("source", F.col("pos").cast("int").alias("pos"), F.map_from_entries(entries).alias("bindings"))


def read_result_variables(spark: SparkSession, path: str) -> DataFrame:
    """Ordered head variables of every SELECT document, also those with no results."""
    dec = rx.accepted_selects(decode_documents(documents(spark, path)))
    return dec.select("source", F.posexplode("head").alias("idx", "var")).select(
        "source", F.col("idx").cast("int").alias("idx"), "var")


def read_ask_results(spark: SparkSession, path: str) -> DataFrame:
    """``source, answer`` of ASK documents: only 'true', in any case, is true."""
    dec = decode_documents(documents(spark, path)).where(F.col("reason").isNull() & (F.col("form") == "ask"))
    return dec.select("source", F.coalesce(F.lower("boolean") == "true", F.lit(False)).alias("answer"))


def result_rows(decoded: DataFrame) -> DataFrame:
    """Accepted documents of both kinds as ``file, pos, var, value, answer``.

    A SELECT document has a row for each result and head variable, an ASK document one with its ``answer``.
    ``file`` is the name of the document's file.
    """
    file = F.element_at(F.split("source", "/"), -1).alias("file")
    asks = decoded.where("reason IS NULL AND form = 'ask'").select(file, (F.lower("boolean") == "true").alias("answer"))
    selects = rx.accepted_selects(decoded).select(file, F.array_distinct("head").alias("head"), F.posexplode("results").alias("pos", "bindings"))
    rows = selects.select("file", "bindings", F.col("pos").cast("int").alias("pos"), F.explode("head").alias("var"))
    rows = rows.select("file", "pos", "var", rx.lookup(F.col("bindings"), F.col("var")).alias("value"))
    answers = asks.withColumn("answer", F.coalesce("answer", F.lit(False)))
    return rows.unionByName(answers, allowMissingColumns=True)


def rejected_documents(spark: SparkSession, path: str) -> DataFrame:
    """Documents that cannot be decoded, with the first reason that applies."""
    dec = decode_documents(documents(spark, path))
    return dec.where(F.col("reason").isNotNull()).select("source", "reason")


def stream_results_xml(spark: SparkSession, path: str, out_dir: str, checkpoint_dir: str | None = None,
                       max_files_per_trigger: int = 100, available_now: bool = True):
    """Decode result documents as files arrive, writing ``source, pos, var, value`` rows.

    Each micro-batch goes to a folder named by its batch id, written once, and
    progress is checkpointed, so a restart adds no duplicate and loses no row.
    """
    checkpoint_dir = checkpoint_dir or f"{out_dir}/_checkpoint"
    stream = (spark.readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA)
              .option("maxFilesPerTrigger", max_files_per_trigger)
              .load(path).select(F.col("path").alias("source"), text_of("content").alias("body")))

    def process(batch: DataFrame, batch_id: int) -> None:
        dec = decode_documents(batch).persist()
        try:
            sel = rx.accepted_selects(dec)
            rows = sel.select("source", F.array_distinct("head").alias("head"),
                              F.posexplode("results").alias("pos", "bindings"))
            rows = rows.select("source", "pos", "bindings", F.explode("head").alias("var"))
            rows = rows.select("source", F.col("pos").cast("int").alias("pos"), "var",
                               rx.lookup(F.col("bindings"), F.col("var")).alias("value"))
            write_batch(rows, f"{out_dir}/results", batch_id)
            write_batch(dec.where(F.col("reason").isNotNull()).select("source", "reason"),
                        f"{out_dir}/quarantine", batch_id)
        finally:
            dec.unpersist()

    writer = stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint_dir)
    if available_now:
        writer.trigger(availableNow=True).start().awaitTermination()
        return None
    return writer.start()
