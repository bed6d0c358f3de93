"""Ranked search for the words of many queries in all documents.

The documents are indexed in segments of bounded size: each has, for every term, the documents that hold it and
how often.  A query's score of a document is the sum over the query's terms of a weight (rare terms count more)
times a share that grows with the term's occurrences and shrinks with the document's length; see :func:`_share`.

In each segment a query's short lists are taken term by term: their scores are summed into one list of
documents.  That list then counts as one more term beside the long lists, with its highest sum as its bound.  All
of them are read in order of documents, a stretch at a time.  Lists whose bounds together can't reach the query's
``k``-th best score so far name no candidates; they are only looked up for candidates of the others, for as long
as a candidate can still get there.  Nothing is left out that belongs among the best ``k``.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .text import groups, stored, utf8

_INDEX = "ids array<bigint>, sizes binary, terms array<binary>, starts binary, docs binary, times binary, filled bigint, total bigint"
# Lower-cases A-Z; ASCII characters other than letters and digits become spaces.
_TERMS = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())


def terms(text: bytes) -> list[bytes]:
    """The terms of a UTF-8 text: runs of ASCII letters and digits and of all characters beyond ASCII."""
    return text.translate(_TERMS).split()


def build_index(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", segment_bytes: int = 16_000_000) -> DataFrame:
    """Index all documents and write the index to the shared folder: one row for each segment of some ``segment_bytes``.

    A null or empty text has no terms.  Rows with a null id can't be named in a result and are left out.  Rows
    that share an id are documents of their own.
    """

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segment, held = _Segment(), 0
        for batch in batches:
            ids, at = batch.column(0).to_numpy(), 0
            for texts in groups(utf8(batch.column(1)), min(segment_bytes, 4_000_000)):
                segment.add(ids[at:at + len(texts)], texts)
                at, held = at + len(texts), held + sum(map(len, texts))
                if held >= segment_bytes:
                    yield segment.row()
                    segment, held = _Segment(), 0
        if segment.ids:
            yield segment.row()

    named = docs.where(F.col(f"`{id_col}`").isNotNull()).select(F.col(f"`{id_col}`").cast("bigint"), F.col(f"`{text_col}`"))
    return stored(named.mapInArrow(index, _INDEX), "lexical_search", "index")


class _Segment:
    """Documents that are indexed together, in ascending order of id once written."""

    def __init__(self):
        self.ids, self.sizes, self.found, self.numbers = [], [], [], defaultdict()
        self.numbers.default_factory = self.numbers.__len__

    def add(self, ids: np.ndarray, texts: list[bytes]) -> None:
        words = [terms(t) for t in texts]
        self.ids.append(ids)
        self.sizes.append(np.fromiter(map(len, words), np.int64, len(words)))
        self.found.append(np.fromiter(map(self.numbers.__getitem__, chain.from_iterable(words)), np.int64))

    def row(self) -> pa.RecordBatch:
        ids, sizes, found = map(np.concatenate, (self.ids, self.sizes, self.found))
        order = np.argsort(ids, kind="stable")
        place = np.empty(len(ids), np.int64)
        place[order] = np.arange(len(ids))
        pairs, times = np.unique(found * len(ids) + np.repeat(place, sizes), return_counts=True)
        starts = np.searchsorted(pairs, np.arange(len(self.numbers) + 1) * len(ids))
        raw = lambda values: [np.asarray(values, "<u4").tobytes()]
        return pa.RecordBatch.from_pydict({
            "ids": [ids[order]], "sizes": raw(sizes[order]), "terms": pa.array([list(self.numbers)], pa.list_(pa.binary())), "starts": raw(starts),
            "docs": raw(pairs % len(ids)), "times": raw(times), "filled": [int((sizes > 0).sum())], "total": [int(sizes.sum())]})


def search(index: DataFrame, queries: DataFrame, k: int = 50, id_col: str = "item_id", text_col: str = "text",
           block_bytes: int = 8_000_000, short_share: float = 0.05, stretch: int = 2048) -> DataFrame:
    """The ``k`` best documents of each query: ``id_col``, ``rank`` (from 1), ``doc_id`` and ``score``.

    Only scores above 0 count; of equal ones the smaller ``doc_id`` comes first.  A query without known terms
    has no rows.  Queries that share an id, or have none, are ranked each for itself.  All segments are
    searched for ``block_bytes`` of queries at a time, which is what a task holds of them.  Lists with up to
    ``short_share`` of a segment's documents are short, and ``stretch`` documents are read together; both change the
    speed only.
    """
    filled, total = index.agg(F.sum("filled"), F.sum("total")).first()
    kind, first, found = queries.schema[id_col].dataType.simpleString(), 0, []
    for block in _blocks(queries.select(F.col(f"`{id_col}`"), F.col(f"`{text_col}`").cast("binary")), block_bytes):
        wanted = [sorted(set(terms(bytes(text or b"")))) for _, text in block]
        weights = _weights(index, sorted(set(chain.from_iterable(wanted))), filled or 0)
        best = index.mapInArrow(_searcher(index, wanted, weights, _Reader(k, short_share, stretch), filled, total), "query bigint, doc_id bigint, score bigint")
        order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
        best = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        names = queries.sparkSession.createDataFrame([(i, name) for i, (name, _) in enumerate(block)], f"query bigint, `{id_col}` {kind}")
        found.append(stored(best.join(names, "query").select(f"`{id_col}`", "rank", "doc_id", "score"), "lexical_search", "found"))
    return reduce(DataFrame.unionByName, found)


def _blocks(queries: DataFrame, block_bytes: int) -> Iterator[list]:
    block, size = [], 0
    for row in queries.toLocalIterator():
        block.append(row)
        size += 50 + len(row[1] or b"")
        if size >= block_bytes:
            yield block
            block, size = [], 0
    yield block


def _weights(index: DataFrame, wanted: list[bytes], filled: int) -> dict[bytes, int]:
    """The weight of each of the ``wanted`` terms that occurs, from the number of documents that hold it."""
    shared = index.sparkSession.sparkContext.broadcast(wanted)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted, held = pa.array(shared.value, pa.binary()), np.zeros(len(shared.value), np.int64)
        for batch in batches:
            for names, starts in zip(batch.column(0), batch.column(1)):
                which, at = _lookup(names.values, wanted)
                held[which] += np.diff(np.frombuffer(starts.as_buffer(), "<u4").astype(np.int64))[at]
        yield pa.RecordBatch.from_pydict({"term": np.flatnonzero(held), "n": held[held > 0]})

    counts = index.select("terms", "starts").mapInArrow(count, "term bigint, n bigint").groupBy("term").agg(F.sum("n"))
    return {wanted[term]: int(np.floor(1000 * np.log((2 * filled + 2) / (2 * n + 1)))) for term, n in counts.toLocalIterator()}


def _lookup(names: pa.Array, wanted: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Which of the ``wanted`` terms are in a segment, and where."""
    at = pc.index_in(wanted, value_set=names)
    return np.flatnonzero(at.is_valid().to_numpy(zero_copy_only=False)), at.drop_null().to_numpy().astype(np.int64)


def _share(times: np.ndarray, length: np.ndarray) -> np.ndarray:
    """How much of a term's weight a document gets, in millionths: more for more occurrences, less for a long document.

    ``length`` is 100 for a document of average length, of which half doesn't depend on the length.
    """
    return 1_000_000_000 * times // (1000 * times + 20 * length)


def _searcher(index: DataFrame, wanted: list[list[bytes]], weights: dict[bytes, int], reader: _Reader, filled: int, total: int):
    names = sorted(t for t, weight in weights.items() if weight > 0)
    number = {t: i for i, t in enumerate(names)}
    shared = index.sparkSession.sparkContext.broadcast(
        (names, np.array([weights[t] for t in names], np.int64), [np.array([number[t] for t in q if t in number], np.int64) for q in wanted]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, weight, queries = shared.value
        names, best = pa.array(names, pa.binary()), [_Best(reader.k) for _ in queries]
        for batch in batches:
            for row in range(batch.num_rows):
                ids, sizes, held, *lists = (c[row] for c in batch.columns[:6])
                which, at = _lookup(held.values, names)
                starts, docs, times = (np.frombuffer(raw.as_buffer(), "<u4").astype(np.int64) for raw in lists)
                length = 50 + 50 * np.frombuffer(sizes.as_buffer(), "<u4").astype(np.int64) * filled // max(total, 1)
                ids, place = ids.values.to_numpy(), np.full(len(names), -1)
                place[which] = at
                scored = {}  # terms that several queries have are scored once for a segment
                for terms, top in zip(queries, best):
                    found = []
                    for term in terms[place[terms] >= 0].tolist():
                        if term not in scored:
                            own = slice(starts[place[term]], starts[place[term] + 1])
                            scores = weight[term] * _share(times[own], length[docs[own]])
                            scored[term] = docs[own], scores, int(scores.max())
                        found.append(scored[term])
                    if found:
                        reader.read(found, ids, top)
        kept = [(i, top) for i, top in enumerate(best) if len(top.ids)]
        if kept:
            yield pa.RecordBatch.from_pydict({
                "query": np.repeat([i for i, _ in kept], [len(top.ids) for _, top in kept]),
                "doc_id": np.concatenate([top.ids for _, top in kept]), "score": np.concatenate([top.scores for _, top in kept])})

    return run


class _Best:
    """The ``k`` best documents so far; ``least`` is the score that a further one needs at least."""

    def __init__(self, k: int):
        self.k, self.ids, self.scores, self.least = k, np.zeros(0, np.int64), np.zeros(0, np.int64), 1

    def add(self, ids: np.ndarray, scores: np.ndarray) -> None:
        ids, scores = np.concatenate([self.ids, ids]), np.concatenate([self.scores, scores])
        order = np.lexsort((ids, -scores))[:self.k]
        self.ids, self.scores = ids[order], scores[order]
        if len(order) == self.k:
            self.least = max(1, int(self.scores[-1]))


def _summed(lists: list[tuple]) -> tuple[np.ndarray, np.ndarray]:
    """The documents in any of the lists, ascending, with the sums of their scores."""
    docs, at = np.unique(np.concatenate([docs for docs, _ in lists]), return_inverse=True)
    sums = np.zeros(len(docs), np.int64)
    np.add.at(sums, at, np.concatenate([scores for _, scores in lists]))
    return docs, sums


@dataclass
class _Reader:
    """Finds the ``k`` best documents of a query in a segment."""

    k: int
    short_share: float
    stretch: int

    def read(self, found: list[tuple], ids: np.ndarray, top: _Best) -> None:
        """Add a segment's documents to the best of a query, from the documents, scores and highest score of each list."""
        short = [(docs, scores) for docs, scores, _ in found if len(docs) <= self.short_share * len(ids)]
        lists = [entry for entry in found if len(entry[0]) > self.short_share * len(ids)]
        if short:
            docs, sums = _summed(short)
            lists.append((docs, sums, int(sums.max())))
        lists.sort(key=lambda entry: entry[2])
        reach = np.cumsum([bound for *_, bound in lists])  # what a list and all with lower bounds can give together
        for low in range(0, len(ids), self.stretch):
            optional = int(np.searchsorted(reach, top.least))  # documents in these lists only can't get there
            if optional == len(lists):
                return
            parts = []
            for docs, scores, _ in lists[optional:]:
                own = slice(*np.searchsorted(docs, (low, low + self.stretch)))
                parts.append((docs[own], scores[own]))
            docs, sums = _summed(parts)
            for i in range(optional - 1, -1, -1):
                fits = sums + reach[i] >= top.least
                docs, sums = docs[fits], sums[fits]
                if not len(docs):
                    break
                others, scores, _ = lists[i]
                at = np.minimum(np.searchsorted(others, docs), len(others) - 1)
                sums = sums + np.where(others[at] == docs, scores[at], 0)
            fits = sums >= top.least
            if fits.any():
                top.add(ids[docs[fits]], sums[fits])
