"""Helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from ..plans.base import write_and_read
from ..sources.tables import read_table

# The six ASCII characters that separate words, as a Java regular expression class and as a string.
SPACE_CLASS = r"[\x20\x09-\x0D]"
SPACES = " \t\n\x0b\x0c\r"


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def utf8(column: pa.Array) -> list[bytes]:
    """The UTF-8 bytes of each text; a null counts as an empty text."""
    return column.cast(pa.binary()).fill_null(b"").to_pylist()


def groups(texts: list[bytes], size: int = 4_000_000) -> Iterator[list[bytes]]:
    """The texts in order, some ``size`` bytes at a time, so that work on a group takes bounded memory."""
    group, held = [], 0
    for text in texts:
        group.append(text)
        held += len(text)
        if held >= size:
            yield group
            group, held = [], 0
    if group:
        yield group


def words(text: Column) -> Column:
    """The words of a text: maximal runs of characters other than ASCII white space.  Null has none."""
    return F.array_remove(F.split(F.translate(F.coalesce(text, F.lit("")), SPACES[1:], " " * 5), " "), "")


def word_count(text: Column) -> Column:
    return F.size(words(text)).cast("long")


def stored(df: DataFrame, job: str, name: str) -> DataFrame:
    """``df`` written to the shared folder and read back, so that later steps neither repeat nor lose it."""
    return write_and_read(df, df.sparkSession, job, name)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` is called that."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def map_texts(docs: DataFrame, text_col: str, keep: list[str], fields: str,
              start: Callable[[], Callable[[list[bytes]], list[pa.Array]]]) -> DataFrame:
    """The ``keep`` columns of every row, then the ``fields`` (a schema string) computed from its text.

    ``start`` is called once in each task and returns the function from a batch of texts to one array
    for each field.
    """
    read = keep if text_col in keep else [*keep, text_col]
    at, names = read.index(text_col), [f"c{i}" for i in range(len(keep))]
    new = StructType.fromDDL(fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = start()
        for batch in batches:
            made = compute(utf8(batch.column(at)))
            yield pa.RecordBatch.from_arrays([*batch.columns[:len(keep)], *made], names=[*names, *new.names])

    kept = [StructField(n, docs.schema[c].dataType) for n, c in zip(names, keep)]
    source = docs.select(*[F.col(f"`{c}`") for c in read])
    out = source.mapInArrow(run, StructType([*kept, *new.fields]))
    return out.select(*[F.col(n).alias(c) for n, c in zip(names, keep)], *new.names)
