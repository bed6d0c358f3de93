"""Finding and removing training documents that contain passages of benchmarks.

A benchmark item is cut into windows of consecutive words, and a document is hit wherever it contains
a whole window.  A window holds several overlapping shingles, and a document that contains it contains
all of them, so it is enough to look for the rarest one.  The steps are:

1. count every benchmark shingle over all documents;
2. index each window under its rarest shingle, with the shingle's place in the window;
3. join document shingles to that index, which gives the place where the window would start; drop it
   where the window would begin before or end after the document;
4. compare the words of the remaining places one by one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .text import free_name, map_texts, stored

# Letters a-z and digits stay, A-Z become a-z, other ASCII characters separate words, as does nothing else.
_FOLD = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()
_PRIME = np.uint64(0x9E3779B97F4A7C15)
_FILTER_BITS = 20


def word_list(text: bytes) -> list[bytes]:
    """Lower-cased words: runs of ASCII letters, digits and non-ASCII characters."""
    return text.translate(_FOLD).split()


def _rolled(ids: np.ndarray, length: int) -> np.ndarray:
    """A hash of every run of ``length`` word numbers."""
    total = len(ids) - length + 1
    out = np.zeros(max(0, total), np.uint64)
    for k in range(length if total > 0 else 0):
        out *= _PRIME
        out += ids[k:k + total]
        out ^= out >> np.uint64(29)
    return out


class _Lookup:
    """Positions of values in a sorted array; a bit table turns most absent ones away."""

    def __init__(self, values: np.ndarray):
        self.values, self.near = values, np.zeros(1 << _FILTER_BITS, bool)
        self.near[values >> np.uint64(64 - _FILTER_BITS)] = True

    def find(self, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where ``wanted`` holds one of the values, and which."""
        at = np.flatnonzero(self.near[wanted >> np.uint64(64 - _FILTER_BITS)])
        which = np.searchsorted(self.values, wanted[at])
        which[which == len(self.values)] = 0
        same = self.values[which] == wanted[at] if len(self.values) else np.zeros(0, bool)
        return at[same], which[same]


class WindowIndex:
    """The windows of a block of benchmark items."""

    def __init__(self, items: list[tuple[str | None, bytes]], window: int, shingle: int):
        self.vocabulary: dict[bytes, int] = {}
        owners: dict[tuple[int, ...], set[str]] = {}
        for item, text in items:
            ids = [self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in word_list(text)]
            size = min(window, len(ids))
            for i in range(len(ids) - size + 1 if ids else 0):
                owners.setdefault(tuple(ids[i:i + size]), set()).update([item] if item is not None else [])
        self.windows = [np.array(w, np.uint64) for w in owners]
        self.owners = [sorted(o) for o in owners.values()]
        self.lengths = sorted({min(shingle, len(w)) for w in self.windows})
        hashes = {n: [_rolled(w, n) for w in self.windows if min(shingle, len(w)) == n] for n in self.lengths}
        self.shingles = {n: _Lookup(np.unique(np.concatenate(h))) for n, h in hashes.items()}
        self.shingle = shingle

    def ids(self, text: bytes) -> np.ndarray:
        """Word numbers of a document; 0 for words that no item has."""
        found = word_list(text)
        return np.fromiter(map(self.vocabulary.get, found, repeat(0)), np.uint64, len(found))

    def order_by_rarity(self, counts: dict[int, np.ndarray]) -> None:
        """Index each window under the shingle with the smallest count."""
        self.entries = {}
        for n in self.lengths:
            rows = []
            for w, words in enumerate(self.windows):
                if min(self.shingle, len(words)) == n:
                    which = np.searchsorted(self.shingles[n].values, _rolled(words, n))
                    place = int(np.argmin(counts[n][which]))
                    rows.append((self.shingles[n].values[which[place]], w, place, len(words)))
            rows.sort(key=lambda r: (r[0], r[1]))
            keys, first = np.unique(np.array([r[0] for r in rows], np.uint64), return_index=True)
            self.entries[n] = (_Lookup(keys), np.append(first, len(rows)), np.array([r[1:] for r in rows], np.int64))

    def search(self, text: bytes) -> tuple[int, np.ndarray, set[int]]:
        """Number of words, the hit words as a mask, and the windows found."""
        ids = self.ids(text)
        edges, found = np.zeros(len(ids) + 1, np.int64), set()
        for n in self.lengths:
            lookup, first, rows = self.entries[n]
            at, which = lookup.find(_rolled(ids, n))
            sizes = first[which + 1] - first[which]
            for k in range(int(sizes.max()) if len(sizes) else 0):
                more = sizes > k
                window, place, length = rows[first[which[more]] + k].T
                begin = at[more] - place
                fits = (begin >= 0) & (begin + length <= len(ids))
                for w in np.unique(window[fits]).tolist():
                    words = self.windows[w]
                    starts = begin[fits & (window == w)]
                    same = np.ones(len(starts), bool)
                    for i, word in enumerate(words):
                        same &= ids[starts + i] == word
                    if same.any():
                        found.add(w)
                        np.add.at(edges, starts[same], 1)
                        np.add.at(edges, starts[same] + len(words), -1)
        return len(ids), np.cumsum(edges[:-1]) > 0, found


def _blocks(benchmark: DataFrame, item_col: str, text_col: str, block_bytes: int) -> Iterator[list]:
    """The items, a bounded number of bytes at a time."""
    block, size = [], 0
    rows = benchmark.select(F.col(item_col).cast("string"), F.col(text_col).cast("binary")).where(
        F.col(text_col).isNotNull())
    for item, text in rows.toLocalIterator():
        block.append((item, bytes(text)))
        size += len(text)
        if size >= block_bytes:
            yield block
            block, size = [], 0
    yield block  # what is left, or nothing: documents are read even if there is no benchmark


def _rarity(docs: DataFrame, text_col: str, shared, index: WindowIndex) -> dict[int, np.ndarray]:
    """How often each shingle of the index occurs in all documents."""
    lengths, sizes = index.lengths, {n: len(s.values) for n, s in index.shingles.items()}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = shared.value
        totals = {n: np.zeros(sizes[n], np.int64) for n in lengths}
        for batch in batches:
            for text in batch.column(0).to_pylist():
                ids = index.ids(text or b"")
                for n in lengths:
                    totals[n] += np.bincount(index.shingles[n].find(_rolled(ids, n))[1], minlength=sizes[n])
        for n in lengths:
            which = np.flatnonzero(totals[n])
            yield pa.RecordBatch.from_pydict({"length": np.full(len(which), n), "which": which, "n": totals[n][which]})

    found = docs.select(F.col(text_col).cast("binary")).mapInArrow(count, "length long, which long, n long")
    counts = {n: np.zeros(sizes[n], np.int64) for n in lengths}
    for n, which, total in found.groupBy("length", "which").agg(F.sum("n")).toLocalIterator():
        counts[n][which] = total
    return counts


def mark_passages(docs: DataFrame, benchmark: DataFrame, keep: list[str], into: str = "shared", text_col: str = "text",
                  item_col: str = "item_id", item_text_col: str = "text", window: int = 13, shingle: int = 4,
                  block_bytes: int = 8_000_000) -> DataFrame:
    """The ``keep`` columns of every document and a struct ``into`` of what it shares with the benchmark.

    ``into`` has ``n_words``, ``spans`` (stretches of hit words, first word and the word after the last)
    and ``items`` (ids as text).  An item shorter than ``window`` words is one window; an item or document
    without words, or with a null text, has none.  An item with a null id marks words but isn't listed,
    and items that share an id count as one.  Rows that repeat are returned as often as they occur.

    The benchmark is taken ``block_bytes`` at a time, and only such a block is sent to all tasks.  Each
    further block goes over the written result of the one before.
    """
    context, now, before = docs.sparkSession.sparkContext, free_name(docs, "found"), free_name(docs, "found_before")
    held = [*keep, *([] if text_col in keep else [text_col])]
    out = docs.select(*[F.col(f"`{c}`") for c in held])
    for number, block in enumerate(_blocks(benchmark, item_col, item_text_col, block_bytes)):
        index = WindowIndex(block, window, shingle)
        index.order_by_rarity(_rarity(docs, text_col, context.broadcast(index), index))
        if number:
            out = stored(out.withColumnRenamed(now, before), "decontaminate", "block")
        out = map_texts(out, text_col, out.columns, f"{now} {_FOUND}", _searcher(context.broadcast(index)))
        if number:
            out = out.withColumn(now, F.expr(
                f"named_struct('n_words', {now}.n_words, 'spans', concat({before}.spans, {now}.spans), "
                f"'items', array_union({before}.items, {now}.items))")).drop(before)
    return out.select(*[F.col(f"`{c}`") for c in keep], F.col(now).alias(into))


_FOUND = "struct<n_words:bigint,spans:array<struct<start:bigint,stop:bigint>>,items:array<string>>"
_FOUND_ARROW = pa.struct([
    ("n_words", pa.int64()), ("spans", pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))),
    ("items", pa.list_(pa.string()))])


def _searcher(shared) -> Callable:
    def start() -> Callable:
        index = shared.value

        def search(texts: list[bytes]) -> list[pa.Array]:
            rows = []
            for text in texts:
                n_words, hit, windows = index.search(text)
                turns = np.flatnonzero(np.diff(hit.astype(np.int8), prepend=0, append=0)).tolist()
                rows.append({"n_words": n_words,
                             "spans": [{"start": a, "stop": b} for a, b in zip(turns[::2], turns[1::2])],
                             "items": sorted(set().union(*(index.owners[w] for w in windows)))})
            return [pa.array(rows, _FOUND_ARROW)]

        return search

    return start


def hit_words(shared: str = "shared") -> Column:
    """The number of words in the union of the struct's spans."""
    return F.expr(
        f"aggregate(array_sort({shared}.spans), named_struct('upto', 0L, 'n', 0L), (a, s) -> named_struct("
        "'upto', greatest(a.upto, s.stop), 'n', a.n + greatest(0L, s.stop - greatest(a.upto, s.start))), a -> a.n)")


def is_contaminated(shared: str = "shared", min_share: float = 0.05) -> Column:
    """Whether at least ``min_share`` of the words, and at least one, lie in benchmark passages."""
    share = F.try_divide(hit_words(shared), F.col(f"{shared}.n_words"))  # null without words
    return (hit_words(shared) > 0) & F.coalesce(share >= min_share, F.lit(False))


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", min_share: float = 0.05,
                        window: int = 13) -> DataFrame:
    """The documents that aren't contaminated, columns unchanged."""
    into = free_name(docs, "shared")
    return mark_passages(docs, benchmark, docs.columns, into, text_col, window=window).where(
        ~is_contaminated(into, min_share)).drop(into)
