"""Loading folders of files into tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.store import distinct_quads
from ..session import checkpoint, new_output_dir
from ..sources import result_files, statement_files
from .base import write_and_read, write_table


def load_result_files(spark: SparkSession, path: str, out_dir: str | None = None) -> DataFrame:
    """All result documents of a folder, SELECT and ASK mixed, as ``file, pos, var, value, answer``.

    Files that can't be decoded go to a quarantine table with their name and reason.
    """
    base = out_dir or new_output_dir(spark, "load_result_files")
    decoded = checkpoint(result_files.decode_documents(result_files.documents(spark, path)), spark)
    rejected = decoded.where("reason IS NOT NULL").select(F.element_at(F.split("source", "/"), -1).alias("file"), "reason")
    write_table(rejected, spark, "load_result_files", "quarantine", base)
    return write_and_read(result_files.result_rows(decoded), spark, "load_result_files", "results", base)


def load_statement_files(spark: SparkSession, path: str, out_dir: str | None = None) -> DataFrame:
    """A folder of N-Quads files as a store of distinct quads.

    Lines that can't be read go to a quarantine table with the name of their file.
    """
    base = out_dir or new_output_dir(spark, "load_statement_files")
    # Written once, so that lines are taken apart once for both tables; a line itself is only kept if it can't be read.
    lines = statement_files.read_lines(spark, path).withColumn("line", F.when(F.col("p").isNull(), F.col("line")))
    lines = write_and_read(lines, spark, "load_statement_files", "lines", base)
    write_table(lines.where("p IS NULL").select("file", "line"), spark, "load_statement_files", "quarantine", base)
    return write_and_read(distinct_quads(lines.where("p IS NOT NULL")), spark, "load_statement_files", "store", base)
