"""Scoring texts with a small causal language model over subword ids.

The model reads a text as the ids of its subwords, with an end after each text, and gives every id a
probability after those before it: one layer of masked self-attention looks back over a window, and its
result predicts first the class of the next id, then the id within the class.  The probabilities of all ids
add up to one.  White space only separates words, so it isn't predicted.

Counts of ids cover all training texts.  The attention is trained in rounds: many tasks each improve a copy of
the model on their own texts, and the copies are averaged.  Every training text is used.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .text import groups, map_texts, stored, utf8
from .token_files import vocabulary_size, word_encoder

WINDOW, OVERLAP, WIDTH = 48, 8, 32
CAUSAL = np.tri(WINDOW, dtype=np.float32)  # nothing sees what comes later
TRAINING_WINDOWS = 128  # windows in a training step
END = b" "  # no word has a space


def word_counts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``word`` and ``n`` over all texts, lower-cased (A-Z), with one ``END`` for each text."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in groups(utf8(batch.column(0)), 16_000_000):
                found = Counter(chain.from_iterable(t.lower().split() for t in texts))
                found[END] = len(texts)
                yield pa.RecordBatch.from_pydict({"word": pa.array(found.keys(), pa.binary()), "n": list(found.values())})

    return docs.select(text_col).mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _exp(logits: np.ndarray) -> np.ndarray:
    """Exponentials in place; beyond 80, a float would overflow."""
    return np.exp(np.clip(logits, -80, 80, out=logits), out=logits)


def _class_edges(mass: np.ndarray) -> np.ndarray:
    """Where each class of units starts, and where the last ends, so that finding a unit takes few comparisons.

    A unit costs one comparison for each class and one for each unit of its own class.  Frequent units come
    first and so lie in small classes, rare ones in large classes.
    """
    size, ends = len(mass), np.append(0, np.cumsum(mass) / mass.sum())
    most, best = int(np.ceil(8 * np.sqrt(size))), (np.inf, None)
    for cost in 0.25 * 1.5 ** np.arange(12):
        edges = [0]
        while (a := edges[-1]) < size:
            costs = (ends[a + 1:a + most + 1] - ends[a]) * np.arange(1, min(most, size - a) + 1)
            edges.append(a + max(1, int(np.searchsorted(costs, cost))))
        edges = np.array(edges)
        best = min(best, (len(edges) + float(np.diff(ends[edges]) @ np.diff(edges)), edges), key=lambda b: b[0])
    return best[1]


def _log_shares(known: np.ndarray, rows: np.ndarray, bias: np.ndarray, own: np.ndarray) -> np.ndarray:
    """The natural log-probability of each place's ``own`` row among all ``rows``."""
    logits = rows @ known.T
    logits += bias[:, None]
    out = logits[own, np.arange(len(own))]
    return out - np.log(np.ones(len(bias), logits.dtype) @ _exp(logits))


@dataclass
class AttentionModel:
    """One layer of causal self-attention over units, which are numbered by falling frequency.

    Class ``c`` holds the units from ``edges[c]`` to ``edges[c + 1]``.  ``weights`` start so that every unit has
    its ``mass`` as its share.  The products of the query and key matrices (``look``), and of the value and output
    matrices (in ``out``), are learnt as one matrix each, which can express the same in fewer steps.
    """

    weights: dict[str, np.ndarray]
    edges: np.ndarray

    @staticmethod
    def new(mass: np.ndarray, seed: int = 0) -> AttentionModel:
        rng, edges = np.random.default_rng(seed), _class_edges(mass)
        shapes = {"embed": (len(mass) + 1, WIDTH), "place": (WINDOW, WIDTH), "look": (WIDTH, WIDTH), "out": (2 * WIDTH, WIDTH),
                  "classes": (len(edges) - 1, WIDTH), "units": (len(mass), WIDTH)}
        weights = {name: (rng.standard_normal(s) * (0.0225 if name == "look" else 0.15)).astype(np.float32) for name, s in shapes.items()}
        held = np.add.reduceat(mass, edges[:-1])
        return AttentionModel(weights | {"class_bias": np.log(held / mass.sum()).astype(np.float32),
                                         "unit_bias": np.log(mass / np.repeat(held, np.diff(edges))).astype(np.float32)}, edges)

    @property
    def start(self) -> int:
        """What stands before the first unit of a text."""
        return len(self.weights["embed"]) - 1

    def look_back(self, before: np.ndarray) -> tuple[np.ndarray, ...]:
        """What each place of some windows knows of the units up to ``before`` it, and the steps that led there."""
        w, n = self.weights, before.shape[1]
        x = np.take(w["embed"], before, axis=0, mode="clip")
        x += w["place"][:n]
        asked = (x.reshape(-1, WIDTH) @ w["look"]).reshape(x.shape)
        attention = _exp(asked @ x.transpose(0, 2, 1))
        attention *= CAUSAL[:n, :n]
        total = (attention.reshape(-1, n) @ np.ones(n, attention.dtype))[:, None]
        both = np.empty((len(total), 2 * WIDTH), x.dtype)
        both[:, :WIDTH] = x.reshape(-1, WIDTH)
        np.divide((attention @ x).reshape(-1, WIDTH), total, out=both[:, WIDTH:])
        known = both @ w["out"]
        return np.maximum(known, 0, out=known).reshape(x.shape), both, attention, total, x, asked

    def reader(self) -> Callable[[np.ndarray], np.ndarray]:
        """The first result of ``look_back`` for whole windows, in less time.

        All steps before and after the attention are linear, so they are multiplied out once for every unit
        and place, and then looked up.
        """
        w, out = self.weights, self.weights["out"]
        steps = np.concatenate([w["look"], np.eye(WIDTH, dtype=np.float32), out[WIDTH:], out[:WIDTH]], axis=1)
        units, places, ones = w["embed"] @ steps, w["place"] @ steps, np.ones(WINDOW, np.float32)

        def read(before: np.ndarray) -> np.ndarray:
            x = np.take(units, before, axis=0, mode="clip")
            x += places
            asked, keys, values, own = np.split(x, 4, axis=2)
            attention = _exp(asked @ keys.transpose(0, 2, 1))
            attention *= CAUSAL
            known = attention @ values
            known /= (attention.reshape(-1, WINDOW) @ ones).reshape(-1, WINDOW, 1)
            known += own
            return np.maximum(known, 0, out=known)

        return read

    def _by_class(self, units: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[tuple[int, int, int]]]:
        """Classes, places in them, an order by class, and for each class present where it starts and ends in that order."""
        sizes = np.diff(self.edges)
        which = np.repeat(np.arange(len(sizes), dtype=np.uint16), sizes)[units]
        order = np.argsort(which, kind="stable")
        ends = np.cumsum(np.bincount(which, minlength=len(sizes))).tolist()
        return which, units - self.edges[which], order, [(c, a, b) for c, (a, b) in enumerate(zip([0, *ends], ends)) if a < b]

    def log_shares(self, known: np.ndarray, units: np.ndarray) -> np.ndarray:
        """The natural log-probability of each unit, from what its place ``known``."""
        w = self.weights
        which, place, order, classes = self._by_class(units)
        out = _log_shares(known, w["classes"], w["class_bias"], which)
        known, place, inner = np.take(known, order, axis=0, mode="clip"), place[order], np.empty(len(units), known.dtype)
        for c, a, b in classes:
            low, high = self.edges[c:c + 2]
            inner[a:b] = _log_shares(known[a:b], w["units"][low:high], w["unit_bias"][low:high], place[a:b])
        out[order] += inner
        return out

    def gradient(self, before: np.ndarray, units: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean negative log-probability."""
        w, units = self.weights, units.ravel()
        known, both, attention, total, x, asked = self.look_back(before)
        known, flat_x = known.reshape(-1, WIDTH), x.reshape(-1, WIDTH)
        which, place, order, classes = self._by_class(units)

        def missed(known: np.ndarray, rows: np.ndarray, bias: np.ndarray, own: np.ndarray) -> np.ndarray:
            share = rows @ known.T
            share += bias[:, None]
            _exp(share)
            share *= 1 / (len(units) * (np.ones(len(bias), share.dtype) @ share))
            share[own, np.arange(len(own))] -= 1 / len(units)
            return share

        share = missed(known, w["classes"], w["class_bias"], which)
        g = {"classes": share @ known, "class_bias": share.sum(axis=1),
             "units": np.zeros_like(w["units"]), "unit_bias": np.zeros_like(w["unit_bias"])}
        d_known, inner, place = share.T @ w["classes"], np.take(known, order, axis=0, mode="clip"), place[order]
        d_inner = np.empty_like(known)
        for c, a, b in classes:
            low, high = self.edges[c:c + 2]
            share = missed(inner[a:b], w["units"][low:high], w["unit_bias"][low:high], place[a:b])
            np.matmul(share, inner[a:b], out=g["units"][low:high])
            share.sum(axis=1, out=g["unit_bias"][low:high])
            np.matmul(share.T, w["units"][low:high], out=d_inner[a:b])
        back = np.empty_like(order)
        back[order] = np.arange(len(order))
        d_known += np.take(d_inner, back, axis=0, mode="clip")
        d_known *= known > 0
        g["out"], d_both = both.T @ d_known, d_known @ w["out"].T
        d_x, d_mix = d_both[:, :WIDTH].reshape(x.shape), d_both[:, WIDTH:] / total
        kept = np.einsum("ij,ij->i", d_mix, both[:, WIDTH:]).reshape(*before.shape, 1)
        d_mix = d_mix.reshape(x.shape)
        d_scores = d_mix @ x.transpose(0, 2, 1)
        d_scores -= kept
        d_scores *= attention
        d_asked = (d_scores @ x).reshape(-1, WIDTH)
        d_x += attention.transpose(0, 2, 1) @ d_mix
        d_x += d_scores.transpose(0, 2, 1) @ asked
        d_x += (d_asked @ w["look"].T).reshape(x.shape)
        g["look"] = flat_x.T @ d_asked
        g["place"] = np.zeros_like(w["place"])
        g["place"][:before.shape[1]] = d_x.sum(axis=0)
        before = before.ravel().astype(np.min_scalar_type(self.start))
        at = np.argsort(before, kind="stable")
        before = before[at]
        first = np.flatnonzero(np.append(True, before[1:] != before[:-1]))
        g["embed"] = np.zeros_like(w["embed"])
        g["embed"][before[first]] = np.add.reduceat(np.take(d_x.reshape(-1, WIDTH), at, axis=0, mode="clip"), first, axis=0)
        return g

    def windows(self, texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """All units, those before them, where each window starts, and where its text ends.

        A window may read on into the next text: nothing sees what comes later, and such places aren't scored.
        """
        sizes = np.array([len(t) for t in texts])
        ends = np.cumsum(sizes)
        units = np.concatenate([*texts, np.zeros(WINDOW, np.int64)]).astype(np.int64)
        before = np.concatenate([[self.start], units[:-1]])
        before[ends - sizes] = self.start
        each = np.maximum(1, -(-(sizes - OVERLAP) // (WINDOW - OVERLAP)))
        nth = np.arange(each.sum()) - np.repeat(np.cumsum(each) - each, each)
        return units, before, np.repeat(ends - sizes, each) + nth * (WINDOW - OVERLAP), np.repeat(ends, each)

    def log10(self, texts: list[np.ndarray], batch: int = 16, block: int = 256) -> np.ndarray:
        """The log-probability of each text; none is empty, as all have an end.

        Windows overlap, so that a unit has at least ``OVERLAP`` units before it, but at the start; each
        unit is scored in one window only.  Windows of different texts share a batch.
        """
        units, before, starts, ends = self.windows(texts)
        out, place, read = np.zeros(len(units)), np.arange(WINDOW), self.reader()
        fresh = np.concatenate([[True], ends[1:] != ends[:-1]])
        for low in range(0, len(starts), block):
            known, places = [], []
            for first in range(low, min(low + block, len(starts)), batch):
                some = slice(first, min(first + batch, low + block))
                at = starts[some, None] + place
                scored = (at < ends[some, None]) & (fresh[some, None] | (place >= OVERLAP))
                known.append(read(before[at])[scored])
                places.append(at[scored])
            at = np.concatenate(places)
            out[at] = self.log_shares(np.concatenate(known), units[at])
        sizes = np.array([len(t) for t in texts])
        return np.add.reduceat(out, np.cumsum(sizes) - sizes) / np.log(10)


class Trainer:
    """Adam over the windows of texts, in random order."""

    def __init__(self, model: AttentionModel, rate: float = 0.01, seed: int = 0):
        self.model, self.rate, self.rng, self.step = model, rate, np.random.default_rng(seed), 0
        self.mean = {n: np.zeros_like(w) for n, w in model.weights.items()}
        self.spread = {n: np.zeros_like(w) for n, w in model.weights.items()}

    def learn(self, texts: list[np.ndarray]) -> None:
        units, before, starts, _ = self.model.windows(texts)
        self.rng.shuffle(starts)
        for low in range(0, len(starts), TRAINING_WINDOWS):
            at = starts[low:low + TRAINING_WINDOWS, None] + np.arange(WINDOW)
            self.step += 1
            rate = np.float32(self.rate * np.sqrt(1 - 0.99**self.step) / (1 - 0.9**self.step))
            for name, gradient in self.model.gradient(before[at], units[at]).items():
                whole = [a.reshape(-1) for a in (gradient, self.mean[name], self.spread[name], self.model.weights[name])]
                for first in range(0, gradient.size, 1 << 14):  # pieces that stay in the processor's cache
                    g, mean, spread, weights = (a[first:first + (1 << 14)] for a in whole)
                    mean *= np.float32(0.9)
                    mean += np.float32(0.1) * g
                    g *= g
                    g *= np.float32(0.01)
                    spread *= np.float32(0.99)
                    spread += g
                    step = np.sqrt(spread)
                    step += np.float32(1e-8)
                    np.divide(mean, step, out=step)
                    step *= rate
                    weights -= step


@dataclass
class LanguageModel:
    """The attention over units, and the word counts that the base score uses.

    ``units`` numbers the ids of the tokenizer and, last, the end of a text.  Ids that no training text has
    share the last unit, ``unseen`` of them.
    """

    words: dict[bytes, int]  # the most frequent words, to look them up in place
    counts: np.ndarray
    total: int
    distinct: int
    tokenizer_file: str
    units: np.ndarray
    unseen: int
    attention: AttentionModel

    def encoder(self) -> Callable[[list[bytes]], list[np.ndarray]]:
        encode = word_encoder(self.tokenizer_file, len(self.units) - 1)
        return lambda texts: [self.units[ids] for ids in encode(texts)]

    def log10(self, texts: list[np.ndarray]) -> np.ndarray:
        """The log-probability of the units of each text."""
        sizes = np.array([len(t) for t in texts])
        new = np.add.reduceat(np.concatenate(texts) == len(self.attention.weights["embed"]) - 2, np.cumsum(sizes) - sizes, dtype=np.int64)
        return self.attention.log10(texts) - (new * np.log10(self.unseen) if self.unseen else 0)


def count_ids(counts: DataFrame, tokenizer_file: str) -> np.ndarray:
    """How often each id of the tokenizer and, last, the end of a text occurs in texts with these word counts."""
    size = vocabulary_size(tokenizer_file)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, found = word_encoder(tokenizer_file, None), np.zeros(size + 1, np.int64)
        for batch in batches:
            words, times = batch.column(0).to_pylist(), batch.column(1).to_numpy()
            ids = encode(words)
            if ids:
                np.add.at(found, np.concatenate(ids), np.repeat(times, [len(i) for i in ids]))
            found[size] += sum(n for word, n in zip(words, times.tolist()) if word == END)
        seen = np.flatnonzero(found)
        yield pa.RecordBatch.from_pydict({"id": seen, "n": found[seen]})

    found = np.zeros(size + 1, np.int64)
    for row in counts.select("word", "n").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).collect():
        found[row.id] = row.n
    return found


def _pack(weights: dict[str, np.ndarray]) -> np.ndarray:
    return np.concatenate([weights[n].ravel() for n in sorted(weights)])


def _unpack(flat: np.ndarray, like: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    names = sorted(like)
    cuts = np.cumsum([like[n].size for n in names])[:-1]
    return {n: part.reshape(like[n].shape).astype(np.float32) for n, part in zip(names, np.split(flat, cuts))}


def train_round(texts: DataFrame, model: LanguageModel, trainers: int, passes: int, rate: float) -> None:
    """Improve the model on ``texts`` (columns ``place`` and ``text``): the mean of what ``trainers`` tasks make of it.

    A copy counts by the units it has seen.  Weights travel in pieces, which are added up as they arrive, so
    that neither a task nor the driver holds more than one set of them at a time.
    """
    shared, piece = texts.sparkSession.sparkContext.broadcast(model), 1 << 16

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, seen = shared.value, 0
        own = AttentionModel({n: w.copy() for n, w in model.attention.weights.items()}, model.attention.edges)
        encode, trainer = model.encoder(), Trainer(own, rate)
        for batch in batches:
            for some in groups(utf8(batch.column(0))):
                units = encode(some)
                seen += sum(map(len, units))
                for _ in range(passes):
                    trainer.learn(units)
        if seen:
            flat = _pack(own.weights).astype(np.float64) * seen
            parts = [flat[i:i + piece].tobytes() for i in range(0, len(flat), piece)]
            yield pa.RecordBatch.from_pydict({"piece": range(len(parts)), "seen": [seen] * len(parts), "sums": pa.array(parts, pa.binary())})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, seen = {}, Counter()
        for batch in batches:
            for at, n, raw in zip(*(c.to_pylist() for c in batch.columns)):
                sums[at], seen[at] = sums.get(at, 0) + np.frombuffer(raw), seen[at] + n
        yield pa.RecordBatch.from_pydict({"piece": pa.array(sums, pa.int64()), "seen": pa.array([seen[i] for i in sums], pa.int64()),
                                          "sums": pa.array([s.tobytes() for s in sums.values()], pa.binary())})

    fields = "piece long, seen long, sums binary"
    made = texts.repartition(trainers, "place").select("text").mapInArrow(train, fields)
    rows = made.repartition("piece").mapInArrow(add, fields).collect()
    if rows:
        flat = np.concatenate([np.frombuffer(r.sums) / r.seen for r in sorted(rows, key=lambda r: r.piece)])
        model.attention.weights = _unpack(flat, model.attention.weights)


def fit(docs: DataFrame, counts: DataFrame, tokenizer_file: str, key: str, text_col: str = "text",
        least_bytes: int = 8_000_000, rounds: int = 4, task_bytes: int = 16_000_000, frequent_words: int = 100_000) -> LanguageModel:
    """Fit the model on ``docs``, whose words are in ``counts``.

    Ids are counted in all texts, and the attention learns from all.  ``rounds`` follow each other, each with its
    own part of the texts, dealt by ``key``, and a task for every ``task_bytes``.  Texts of less than ``least_bytes``
    together are read up to eight times.  The ``frequent_words`` only save joins: they change no result.
    """
    n, size = F.col("n"), F.octet_length("word") + 1
    total, distinct, held = counts.agg(*(F.coalesce(c, F.lit(0)) for c in (F.sum(n), F.count("*"), F.sum(n * size)))).first()
    top = counts.orderBy(F.desc("n"), "word").limit(frequent_words).collect()
    found = count_ids(counts, tokenizer_file)
    seen = np.argsort(-found, kind="stable")[:np.count_nonzero(found)]
    units = np.full(len(found), len(seen))
    units[seen] = np.arange(len(seen))
    mass = np.append(found[seen], max(1, np.count_nonzero(found == 1))).astype(float)
    model = LanguageModel({bytes(r.word): i for i, r in enumerate(top)}, np.array([r.n for r in top], np.int64), total, distinct,
                          tokenizer_file, units, len(found) - len(seen), AttentionModel.new(mass))
    if held:
        place = F.pmod(F.xxhash64(F.col(f"`{key}`")), F.lit(1 << 40)) / float(1 << 40)
        placed = docs.select(place.alias("place"), F.col(f"`{text_col}`").alias("text"))
        passes = min(8, max(1, round(least_bytes / held)))
        for i in range(rounds):
            some = placed.where((F.col("place") >= i / rounds) & (F.col("place") < (i + 1) / rounds))
            train_round(some, model, 1 + int(held / rounds / task_bytes), passes, 0.01 * 0.6**i)
    return model


def score(docs: DataFrame, counts: DataFrame, model: LanguageModel, keep: list[str], text_col: str = "text") -> DataFrame:
    """The ``keep`` columns, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` of every text.

    ``score`` is the model's log10 probability.  ``base_score`` is that of independent words with one
    added to every count; ``n_known`` words are in ``counts``.  Frequent words are looked up in place, and
    only the others are joined to ``counts``.  A null text is empty and has only its end.  Repeated rows are
    scored each for itself, and an empty table gives no rows.
    """
    shared, floor = docs.sparkSession.sparkContext.broadcast(model), float(np.log10(model.total + model.distinct + 1))

    def start() -> Callable:
        model = shared.value
        encode, find = model.encoder(), model.words.get
        logs = np.append(np.log10(model.counts + 1.0) - floor, 0.0)

        def compute(texts: list[bytes]) -> list[pa.Array]:
            rows, scores = [], [np.zeros(0)]
            for some in groups(texts):
                scores.append(model.log10(encode(some)))
                for text in some:
                    words = [*text.lower().split(), END]
                    at = [find(w, -1) for w in words]
                    rare = [w for w, i in zip(words, at) if i < 0]
                    rows.append((len(words), len(words) - len(rare), float(logs[at].sum()), rare))
            sizes, common, base, rare = zip(*rows) if rows else [[]] * 4
            return [pa.array(sizes, pa.int64()), pa.array(common, pa.int64()), pa.array(base, pa.float64()),
                    pa.array(np.concatenate(scores)), pa.array(rare, pa.list_(pa.binary()))]

        return compute

    source = docs.select(F.struct(*(F.col(f"`{c}`") for c in keep)).alias("kept"), F.col(f"`{text_col}`").alias("text"))
    made = map_texts(source, "text", ["kept"], "n_tokens long, common long, base double, score double, rare array<binary>", start)
    made = stored(made.withColumn("row", F.monotonically_increasing_id()), "lm_scoring", "scored")
    rare = made.select("row", F.explode("rare").alias("word")).groupBy("row", "word").agg(F.count("*").alias("times"))
    looked = rare.join(counts, "word", "left").groupBy("row").agg(
        F.sum(F.when(F.col("n") > 0, F.col("times")).otherwise(0)).alias("known"),
        F.sum(F.col("times") * (F.log10(F.coalesce("n", F.lit(0)) + 1) - floor)).alias("rest"))
    return made.drop("rare").join(looked, "row", "left").select(
        "kept.*", "n_tokens", (F.col("common") + F.coalesce("known", F.lit(0))).alias("n_known"),
        (F.col("base") + F.coalesce("rest", F.lit(0.0))).alias("base_score"), "score")
