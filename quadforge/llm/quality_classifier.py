"""Selecting documents by a quality grade learned from rated examples.

Grades are ordered, from 0 for the worst.  One weight for each text feature gives a document a score, and
ordered thresholds turn the score into the probability of reaching each grade (a cumulative-link
regression).  All grades share the weights, so few ratings of one grade still help the others.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .decontaminate import word_list
from .text import free_name, map_texts, stored

_SYMBOLS = b"#*$%&|<>!{}[]\\^~_=+@"
_CAPITALS = bytes(range(65, 91))
_LETTERS = _CAPITALS + bytes(range(97, 123))


def _level(part: int, whole: int) -> int:
    """How large a share is, in powers of two: 0 for none, 9 for more than a half."""
    return 0 if not part else max(1, 10 - (max(whole, 1) // part).bit_length())


def features(text: bytes) -> set[bytes]:
    """The distinct words of a text, and the levels of what shapes it: symbols, capitals, repeated words and lines."""
    found = word_list(text)
    distinct, lines = set(found), [x for x in text.split(b"\n") if x.strip()]
    letters = len(text) - len(text.translate(None, _LETTERS))
    levels = {
        b"symbols": _level(len(text) - len(text.translate(None, _SYMBOLS)), len(text)),
        b"capitals": _level(max(0, len(text) - len(text.translate(None, _CAPITALS)) - len(found) // 5), letters),
        b"repeated lines": _level(len(lines) - len(set(lines)), len(lines)),
        b"same word": _level(sum(map(bytes.__eq__, found, found[1:])), len(found)),
    }
    return distinct | {b"%s: %d" % level for level in levels.items()}


def _hashed(names: set[bytes]) -> np.ndarray:
    return np.array([xxhash.xxh64_intdigest(n) for n in names], np.uint64)


@dataclass
class OrdinalModel:
    """``weights`` by feature hash, and one threshold for each grade above 0."""

    weights: dict[int, float]
    thresholds: np.ndarray

    def reaches(self, score: np.ndarray) -> np.ndarray:
        """For each score, the probability of each grade above 0 or a better one."""
        return 1 / (1 + np.exp(np.clip(self.thresholds - score[:, None], -50, 50)))


def at_most(rows: DataFrame, n: int, *identity: str) -> DataFrame:
    """Some ``n`` of the rows, or all if there are fewer, chosen by a hash of ``identity``."""
    share = min(1.0, n / max(rows.count(), 1))
    return rows.where(F.pmod(F.xxhash64(*identity), F.lit(1_000_003)) < share * 1_000_003)


def train(examples: DataFrame, n_grades: int, text_col: str = "text", grade_col: str = "grade",
          max_examples: int = 20_000, min_documents: int = 8, min_effect: float = 0.2, steps: int = 300,
          penalty: float = 2e-5) -> OrdinalModel:
    """Fit the model on some ``max_examples`` rated texts, chosen by a hash of the text, or on all if fewer.

    A feature gets a weight if at least ``min_documents`` examples have it and their mean grade differs
    from the mean of all by ``min_effect`` and by five standard errors: thousands of words that say
    nothing would otherwise add up in long texts.  Rows with a null grade are left out.
    Without examples every document surely has the best grade, so that nothing is rejected unseen.
    """
    rated = examples.where(F.col(grade_col).isNotNull()).select(
        F.col(text_col).alias("text"), F.col(grade_col).cast("bigint").alias("grade"))
    picked = at_most(rated, max_examples, "text", "grade")

    def start() -> Callable:
        return lambda texts: [pa.array([_hashed(features(t)).view(np.int64) for t in texts], pa.list_(pa.int64()))]

    read = stored(map_texts(picked, "text", ["grade"], "hashes array<bigint>", start), "quality", "examples")
    mean, deviation = read.agg(F.avg("grade"), F.stddev_pop("grade")).first()
    if mean is None:
        return OrdinalModel({}, np.arange(n_grades - 1) - 60.0)
    having = read.select("grade", F.explode("hashes").alias("hash")).groupBy("hash").agg(
        F.count("*").alias("n"), F.abs(F.avg("grade") - mean).alias("effect"))
    telling = having.where((F.col("n") >= min_documents) & (F.col("effect") >= min_effect)
                           & (F.col("effect") * F.sqrt("n") >= 5 * deviation))
    chosen = telling.agg(F.sort_array(F.collect_list("hash")).alias("chosen"))  # bounded by the examples' features
    rows = read.crossJoin(F.broadcast(chosen)).select(
        "grade", F.transform(F.array_intersect("hashes", "chosen"), lambda h: F.array_position("chosen", h) - 1)).collect()
    names = np.array(chosen.first()[0], np.int64).view(np.uint64)
    doc = np.repeat(np.arange(len(rows)), [len(places) for _, places in rows])
    column = np.array([p for _, places in rows for p in places], np.int64)
    weights, cuts = _fit(doc, column, len(names), np.array([g for g, _ in rows]), n_grades, steps, penalty)
    return OrdinalModel(dict(zip(names.tolist(), weights.tolist())), cuts)


def _fit(doc: np.ndarray, column: np.ndarray, n_features: int, grades: np.ndarray, n_grades: int, steps: int,
         penalty: float) -> tuple[np.ndarray, np.ndarray]:
    """Greatest likelihood by Adam; the thresholds are a first one and positive steps, which keeps them in order."""
    n, above = len(grades), grades[:, None] > np.arange(n_grades - 1)
    # Each threshold is a yes-or-no question; a grade's probability is the difference of neighbouring answers.
    values = np.concatenate([np.zeros(n_features), [-1.0], np.zeros(n_grades - 2)])
    mean, spread = np.zeros_like(values), np.zeros_like(values)
    for step in range(1, steps + 1):
        gaps = np.exp(values[n_features + 1:])
        cuts = values[n_features] + np.concatenate([[0.0], np.cumsum(gaps)])
        score = np.bincount(doc, values[column], n)
        reach = 1 / (1 + np.exp(np.clip(cuts - score[:, None], -50, 50)))
        edge = np.concatenate([np.ones((n, 1)), reach, np.zeros((n, 1))], axis=1)
        slope = np.pad(reach * (1 - reach), ((0, 0), (1, 1)))
        row = np.arange(n)
        share = np.maximum(edge[row, grades] - edge[row, grades + 1], 1e-12)
        by_score = (slope[row, grades + 1] - slope[row, grades]) / share / n
        by_cut = np.where(above & (np.arange(n_grades - 1) == grades[:, None] - 1), slope[:, 1:-1] / share[:, None], 0)
        by_cut -= np.where(np.arange(n_grades - 1) == grades[:, None], slope[:, 1:-1] / share[:, None], 0)
        by_cut = by_cut.sum(axis=0) / n
        later = np.cumsum(by_cut[::-1])[::-1]
        gradient = np.concatenate([np.bincount(column, by_score[doc], n_features) + penalty * values[:n_features],
                                   [later[0]], later[1:] * gaps])
        mean, spread = 0.9 * mean + 0.1 * gradient, 0.99 * spread + 0.01 * gradient**2
        values -= 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-8)
    return values[:n_features], values[n_features] + np.concatenate([[0.0], np.cumsum(np.exp(values[n_features + 1:]))])


def grade(docs: DataFrame, model: OrdinalModel, keep: list[str], into: str = "quality", text_col: str = "text") -> DataFrame:
    """The ``keep`` columns of every document and a struct ``into`` of its expected grade.

    ``into`` has ``expected`` and ``reaches``, the probability of each grade above 0 or a better one.  A
    null text counts as empty.  The whole text is read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kind = pa.struct([("expected", pa.float64()), ("reaches", pa.list_(pa.float64()))])

    def start() -> Callable:
        model = shared.value
        by_name = {}

        def weight(name: bytes) -> float:
            if len(by_name) > 500_000:
                by_name.clear()
            value = by_name[name] = model.weights.get(xxhash.xxh64_intdigest(name), 0.0)
            return value

        def score(texts: list[bytes]) -> list[pa.Array]:
            totals = []
            for text in texts:
                names = features(text)
                known = [by_name[n] if n in by_name else weight(n) for n in sorted(names)]
                totals.append(sum(known))
            reach = model.reaches(np.array(totals))
            return [pa.array([{"expected": r.sum(), "reaches": r} for r in reach], kind)]

        return score

    now = free_name(docs, "graded")
    out = map_texts(docs, text_col, keep, f"{now} struct<expected:double,reaches:array<double>>", start)
    return out.withColumnRenamed(now, into)


def is_selected(into: str, min_grade: int, min_probability: float = 0.5) -> Column:
    """Whether a document reaches ``min_grade`` with at least ``min_probability``."""
    return F.col(into)["reaches"][min_grade - 1] >= min_probability


def select(docs: DataFrame, model: OrdinalModel, min_grade: int, text_col: str = "text",
           min_probability: float = 0.5) -> DataFrame:
    """The documents that reach ``min_grade``, columns unchanged."""
    into = free_name(docs, "quality")
    return grade(docs, model, docs.columns, into, text_col).where(is_selected(into, min_grade, min_probability)).drop(into)
