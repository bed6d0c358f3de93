"""Token ids of documents in compact files, and reading them back.

A folder of token files has two Parquet tables:

``code``    one row with ``symbols`` (ids, ascending) and ``lengths`` (bits of each).  The code is canonical:
            shorter codes come first, equal lengths in ascending order of id.
``blocks``  documents in ascending order of id, whole documents to a block.  ``part`` and ``place`` order the
            blocks; ``doc_ids`` and ``sizes`` give the documents and their numbers of ids; ``bits`` is the
            coded ids, most significant bit first; ``checkpoints`` is the bit offset of every
            ``CHECKPOINT_IDS``-th id, as little-endian signed 64-bit integers.

A block can be decoded without any other, and its checkpoints let many stretches be decoded at once.
Frequent ids get short codes, from their counts over all documents.
"""

from __future__ import annotations

import os
import re
import string
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain, compress
from operator import not_

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import new_output_dir
from .text import groups, utf8

CHECKPOINT_IDS = 256
BLOCK_IDS = 1 << 18
MAX_CODE_BITS = 18
# Words whose ids a task remembers before it starts afresh.
REMEMBERED_WORDS = 1_400_000
# ASCII punctuation that never joins the letters before it; an apostrophe may.
_MARKS = string.punctuation.replace("'", "").encode()
_STOP, _COMMA = re.compile(rb"\.(?=\s)(?<=[a-z]\.)"), re.compile(rb",(?=\s)(?<=[a-z],)")


def vocabulary_size(tokenizer_file: str) -> int:
    from tokenizers import Tokenizer

    return Tokenizer.from_file(tokenizer_file).get_vocab_size()


@lru_cache(maxsize=2)
def word_encoder(tokenizer_file: str, end_id: int | None) -> Callable[[list[bytes]], list[np.ndarray]]:
    """A function from texts to their ids, ``end_id`` last if given, in the smallest type that fits all ids.

    The tokenizer must lower-case texts, treat runs of letters, and words between ASCII white space,
    independently, and drop the white space.  Each word is then encoded once and remembered, which gives
    the ids of encoding the whole text.  Words stay remembered for later tasks of the same process.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer, known = Tokenizer.from_file(tokenizer_file), {}
    size = max(tokenizer.get_vocab_size(), 1 + (end_id or 0))
    kind = np.dtype("<u2" if size <= 1 << 16 else "<u4")
    end = np.array([] if end_id is None else [end_id], kind).tobytes()
    closes = np.zeros(size, bool)  # pieces that end a run of letters
    closes[[i for piece, i in tokenizer.get_vocab().items() if piece.endswith("</w>")]] = True

    def encode_each(texts: list[str]) -> list[bytes]:
        coded = tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(c.ids, kind).tobytes() for c in coded]

    def learn_letters(runs: list[str]) -> None:
        """Runs of letters are encoded many to a text, as each gives exactly one closing piece."""
        for low in range(0, len(runs), 1000):
            some = runs[low:low + 1000]
            ids = np.frombuffer(encode_each([" ".join(some)])[0], kind)
            cuts = [0, *(kind.itemsize * (np.flatnonzero(closes[ids]) + 1)).tolist()]
            raw = ids.tobytes()
            coded = [raw[a:b] for a, b in zip(cuts, cuts[1:])]
            known.update(zip(map(str.encode, some), coded if len(coded) == len(some) else encode_each(some)))

    def learn(new: list[bytes]) -> None:
        texts = b" ".join(new).decode().split(" ")
        letters = list(map(str.isalpha, texts))
        learn_letters(list(compress(texts, letters)))
        marked, other = [], []
        for word in compress(new, map(not_, letters)):
            core = word.rstrip(_MARKS)
            (marked if core.decode().isalpha() else other).append((word, core, word[len(core):]))
        learn_letters(list({core.decode() for _, core, _ in marked if core not in known}))
        marks = {mark for *_, mark in marked}
        tails = dict(zip(marks, encode_each([m.decode() for m in marks])))
        known.update((word, known[core] + tails[mark]) for word, core, mark in marked)
        known.update(zip([w for w, *_ in other], encode_each([w.decode() for w, *_ in other])))

    def encode(texts: list[bytes]) -> list[np.ndarray]:
        if len(known) > REMEMBERED_WORDS:
            known.clear()
        # A full stop or comma after a letter is a piece of its own, so most words are learnt without it.
        found = [_COMMA.sub(b" ,", _STOP.sub(b" .", text.lower())).split() for text in texts]
        if new := list(set(chain.from_iterable(found)).difference(known)):
            learn(new)
        get = known.__getitem__
        return [np.frombuffer(b"".join(map(get, words)) + end, kind) for words in found]

    return encode


def count_ids(blocks: DataFrame) -> DataFrame:
    """``id`` and ``n``: how often each id occurs in all ``blocks`` (columns ``ids`` and ``id_bytes``)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(1, np.int64)
        for batch in batches:
            for raw, width in zip(batch.column(0), batch.column(1).to_pylist()):
                new = np.bincount(np.frombuffer(raw.as_buffer(), f"<u{width}"), minlength=len(totals))
                new[:len(totals)] += totals
                totals = new
        seen = np.flatnonzero(totals)
        yield pa.RecordBatch.from_pydict({"id": seen, "n": totals[seen]})

    return blocks.select("ids", "id_bytes").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))


def code_lengths(counts: np.ndarray, max_bits: int = MAX_CODE_BITS) -> np.ndarray:
    """Code lengths of least total size among those of at most ``max_bits`` (more if there are more symbols).

    Package-merge: for each bit of depth, the symbols are merged with pairs from the depth below; the
    cheapest ``2n - 2`` of the last list say how often each symbol is used, which is its length.
    """
    n = len(counts)
    if n < 2:
        return np.ones(n, np.int64)
    order = np.argsort(counts, kind="stable")
    leaves = counts[order].astype(np.int64)
    is_leaf, level = [], np.zeros(0, np.int64)
    for _ in range(max(max_bits, int(n - 1).bit_length())):
        pairs = level[:len(level) // 2 * 2].reshape(-1, 2).sum(axis=1)
        both = np.concatenate([leaves, pairs])
        by_weight = np.argsort(both, kind="stable")
        level = both[by_weight]
        is_leaf.append(by_weight < n)
    lengths, take = np.zeros(n, np.int64), 2 * n - 2
    for flags in reversed(is_leaf):
        used = int(flags[:take].sum())
        lengths[order[:used]] += 1
        take = 2 * (take - used)
    return lengths


class Code:
    """A canonical prefix code over ids."""

    def __init__(self, symbols: np.ndarray, lengths: np.ndarray):
        self.symbols, self.lengths = np.asarray(symbols, np.int64), np.asarray(lengths, np.int64)
        self.width = int(self.lengths.max(initial=1))
        order = np.lexsort((self.symbols, self.lengths))
        spans = 1 << (self.width - self.lengths[order])
        starts = np.cumsum(spans) - spans
        size = int(self.symbols.max(initial=0)) + 1
        self.bits_of, self.code_of = np.zeros(size, np.int64), np.zeros(size, np.uint64)
        self.bits_of[self.symbols] = self.lengths
        self.code_of[self.symbols[order]] = starts >> (self.width - self.lengths[order])
        self.table_id, self.table_bits = np.zeros(1 << self.width, np.uint32), np.ones(1 << self.width, np.uint8)
        self.table_id[:spans.sum()] = np.repeat(self.symbols[order], spans)
        self.table_bits[:spans.sum()] = np.repeat(self.lengths[order], spans)

    def encode(self, ids: np.ndarray) -> tuple[bytes, np.ndarray]:
        """The coded ids and the bit offsets of the checkpoints."""
        sizes = self.bits_of[ids]
        ends = np.cumsum(sizes)
        begins = ends - sizes
        cell, free = begins >> 6, 64 - (begins & 63) - sizes
        code, words = self.code_of[ids], np.zeros((int(ends[-1]) >> 6) + 2 if len(ids) else 1, np.uint64)
        here = np.where(free >= 0, code << np.maximum(free, 0).astype(np.uint64),
                        code >> np.maximum(-free, 0).astype(np.uint64))
        first = np.flatnonzero(np.diff(cell, prepend=-1))
        if len(ids):
            words[cell[first]] = np.bitwise_or.reduceat(here, first)
        over = np.flatnonzero(free < 0)  # at most one code runs over the end of each cell
        words[cell[over] + 1] |= code[over] << (64 + free[over]).astype(np.uint64)
        used = (int(ends[-1]) + 7) // 8 if len(ids) else 0
        return words.astype(">u8").tobytes()[:used], begins[::CHECKPOINT_IDS]

    def decode(self, bits: bytes, checkpoints: np.ndarray, total: int) -> np.ndarray:
        """The first ``total`` ids, decoding the stretches between checkpoints side by side."""
        pad = CHECKPOINT_IDS * self.width // 8 + 8
        raw = np.frombuffer(bits + bytes(pad), np.uint8).astype(np.uint32)
        window = (raw[:-3] << 24) | (raw[1:-2] << 16) | (raw[2:-1] << 8) | raw[3:]
        at = np.array(checkpoints, np.int64)
        out = np.empty((CHECKPOINT_IDS, len(at)), np.uint32)
        for step in range(CHECKPOINT_IDS):
            seen = (window[at >> 3] << (at & 7).astype(np.uint32)) >> np.uint32(32 - self.width)
            out[step] = self.table_id[seen]
            at += self.table_bits[seen]
        return out.T.reshape(-1)[:total]


def encoded_blocks(docs: DataFrame, encoder: Callable[[], Callable[[list[bytes]], list[np.ndarray]]], id_col: str,
                   text_col: str) -> DataFrame:
    """The ids of the documents in order: ``part``, ``place``, ``doc_ids``, ``sizes``, ``ids``, ``id_bytes``."""

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part = encoder(), TaskContext.get().partitionId()
        place, waiting, names, held = 0, 0, [], []

        def block() -> pa.RecordBatch:
            ids = np.concatenate(held)
            listed = pa.ListArray.from_arrays([0, len(names)], pa.concat_arrays(names))
            return pa.RecordBatch.from_pydict({
                "part": [part], "place": [place], "doc_ids": listed, "sizes": [[len(x) for x in held]],
                "ids": [ids.tobytes()], "id_bytes": [ids.itemsize]})

        for batch in batches:
            for i, ids in enumerate(chain.from_iterable(map(encode, groups(utf8(batch.column(1)))))):
                names.append(batch.column(0).slice(i, 1))
                held.append(ids)
                waiting += len(ids)
                if waiting >= BLOCK_IDS:
                    yield block()
                    place, waiting, names, held = place + 1, 0, [], []
        if names:
            yield block()

    kind = docs.schema[id_col].dataType.simpleString()
    ordered = docs.select(id_col, text_col).repartitionByRange(id_col).sortWithinPartitions(id_col, text_col)
    return ordered.mapInArrow(tokenize, f"part bigint, place bigint, doc_ids array<{kind}>, sizes array<bigint>, "
                                        "ids binary, id_bytes bigint")


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int | None = None,
                      id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode every document and write the ids to the new folder ``path``.

    A null text counts as empty.  Documents with a null id come first, and rows with equal ids are in
    order of their texts.  Other columns are ignored; an empty table gives files without documents.
    The plain ids are written to the shared folder first, so that each text is encoded once.
    """
    spark, plain = docs.sparkSession, f"{new_output_dir(docs.sparkSession, 'token_files')}/plain"
    encoded_blocks(docs, lambda: word_encoder(tokenizer_file, end_id), id_col, text_col).write.option(
        "compression", "zstd").parquet(plain)
    blocks = spark.read.parquet(plain)
    # One row for each id of the vocabulary, so the size doesn't grow with the documents.
    counts = sorted((r.id, r.n) for r in count_ids(blocks).collect())
    symbols, weights = np.array(counts, np.int64).reshape(-1, 2).T
    lengths = code_lengths(weights)
    if len(symbols) and lengths.max() > 25:
        raise ValueError("codes of over 25 bits can't be decoded; use a smaller vocabulary")
    spark.createDataFrame([(symbols.tolist(), lengths.tolist())], "symbols array<bigint>, lengths array<int>").coalesce(
        1).write.parquet(f"{path}/code")
    code = spark.sparkContext.broadcast((symbols, lengths))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = Code(*code.value)
        for batch in batches:
            for i, width in enumerate(batch.column(5).to_pylist()):
                bits, checkpoints = table.encode(np.frombuffer(batch.column(4)[i].as_buffer(), f"<u{width}"))
                yield pa.RecordBatch.from_arrays(
                    [*(c.slice(i, 1) for c in batch.columns[:4]), pa.array([bits]),
                     pa.array([checkpoints.astype("<i8").tobytes()])],
                    names=["part", "place", "doc_ids", "sizes", "bits", "checkpoints"])

    kind = blocks.schema["doc_ids"].dataType.simpleString()
    blocks.select("part", "place", "doc_ids", "sizes", "ids", "id_bytes").mapInArrow(
        pack, f"part bigint, place bigint, doc_ids {kind}, sizes array<bigint>, bits binary, checkpoints binary",
    ).write.option("compression", "none").parquet(f"{path}/blocks")


def read_token_files(spark: SparkSession, path: str, fields: str, make: Callable[[list[np.ndarray]], list[pa.Array]],
                     id_col: str = "doc_id") -> DataFrame:
    """``id_col``, ``start``, ``n_tokens`` and the ``fields`` that ``make`` computes from the ids of each document.

    ``start`` is the number of ids in all documents before.  ``make`` takes the ids of a block's documents
    and returns one array for each field.
    """
    symbols, lengths = spark.read.parquet(f"{path}/code").first()
    code = spark.sparkContext.broadcast((np.array(symbols), np.array(lengths)))
    blocks = spark.read.parquet(f"{path}/blocks")
    # One row for each block: far fewer than documents, and their running total gives each block's start.
    sizes = blocks.select("part", "place", F.expr("aggregate(sizes, 0L, (a, n) -> a + n)").alias("n"))
    parts = sizes.groupBy("part").agg(F.sum("n").alias("total")).select("part", F.coalesce(
        F.sum("total").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("low"))
    within = F.sum("n").over(Window.partitionBy("part").orderBy("place").rowsBetween(Window.unboundedPreceding, -1))
    starts = sizes.withColumn("before", F.coalesce(within, F.lit(0))).join(parts, "part").select(
        "part", "place", (F.col("low") + F.col("before")).alias("start"))

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = Code(*code.value)
        for batch in batches:
            for i in range(batch.num_rows):
                part, place, names, sizes, bits, marks = (c[i] for c in batch.columns)
                sizes = np.array(sizes.as_py(), np.int64)
                ends = np.cumsum(sizes)
                ids = table.decode(bits.as_py(), np.frombuffer(marks.as_py(), "<i8"), int(ends[-1]))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([x.as_py()] * len(sizes), pa.int64()) for x in (part, place)]
                    + [names.values, pa.array(ends - sizes), pa.array(sizes), *make(np.split(ids, ends[:-1]))],
                    names=["part", "place", "name", "offset", "n_tokens", *extra])

    kind = blocks.schema["doc_ids"].dataType.elementType.simpleString()
    extra = [f.split()[0] for f in fields.split(",")]
    found = blocks.select("part", "place", "doc_ids", "sizes", "bits", "checkpoints").mapInArrow(
        unpack, f"part bigint, place bigint, name {kind}, offset bigint, n_tokens bigint, {fields}")
    return found.join(starts, ["part", "place"]).select(
        F.col("name").alias(id_col), (F.col("start") + F.col("offset")).alias("start"), "n_tokens", *extra)


def checksums(documents: list[np.ndarray]) -> list[pa.Array]:
    """The CRC-32 of each document's ids as little-endian unsigned 32-bit integers."""
    return [pa.array([zlib.crc32(ids.astype("<u4").tobytes()) for ids in documents], pa.int64())]
