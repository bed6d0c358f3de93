"""Finding credentials in texts: by known forms, and by looking random.

Known forms are regular expressions.  Other long strings are judged by two character models, one of random
strings and one of ordinary identifiers: each gives the probability of every character after the one
before, and a string is reported if the random model explains it much better.
"""

from __future__ import annotations

import math
from collections import Counter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Kind, pattern, group that must be long, and its least length.
FORMS = [
    ("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    ("access", r"AKIA[A-Z0-9]+", 0, 18),
    ("hex", r"[0-9a-f]{16,}", 0, 16),  # a shorter run can't hold a longer one
]
CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}"
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
_SIZE = len(ALPHABET) + 1
_PRIOR = 10.0


def _spans(text: str, kind: str, pattern: str, group: int, least: int, test: str = "true") -> str:
    """SQL for the matches of a pattern, with places counted in characters.

    Cutting the text at its matches gives the stretches between them, whose lengths say where each starts.
    """
    quoted = "'" + pattern.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return f"""
element_at(transform(array(regexp_extract_all({text}, {quoted}, 0)), found -> IF(size(found) = 0, {_NONE},
  filter(aggregate(
    zip_with(zip_with(found, slice(split({text}, {quoted}, -1), 1, size(found)), (m, gap) -> named_struct('m', m, 'gap', gap)),
      regexp_extract_all({text}, {quoted}, {group}), (x, part) -> named_struct('m', x.m, 'gap', x.gap, 'part', part)),
    named_struct('at', 0, 'out', {_NONE}),
    (a, x) -> named_struct('at', a.at + length(x.gap) + length(x.m), 'out', concat(a.out, array(named_struct(
      'start', a.at + length(x.gap), 'kind', {_ORDER[kind]}, 'stop', a.at + length(x.gap) + length(x.m),
      'keep', length(x.part) >= {least} AND {test}))))
    , a -> a.out), s -> s.keep))), 1)"""


_ORDER = {"assign": 0, "access": 1, "hex": 2, "random": 3}
_NONE = "CAST(array() AS array<struct<start:int,kind:int,stop:int,keep:boolean>>)"


def train(samples: DataFrame, text_col: str = "text", random_col: str = "is_random") -> list[float]:
    """The log-likelihood ratio of each pair of characters, from samples of random and ordinary strings.

    The counts have at most two rows for each pair, however many the samples.  After a character seen
    rarely, a model falls back on how often the next one occurs at all.
    """
    pairs = samples.where(F.col(text_col).isNotNull() & F.col(random_col).isNotNull()).select(
        F.col(random_col).alias("is_random"), F.explode(F.expr(
            f"transform(sequence(1, greatest(length(`{text_col}`) - 1, 1)), i -> {_pair(f'`{text_col}`')})")).alias("pair"))
    counts = {(r.is_random, r.pair): r.n for r in pairs.groupBy("is_random", "pair").agg(F.count("*").alias("n")).collect()}
    first, second = Counter(), Counter()
    for (kind, pair), n in counts.items():
        first[kind, pair // _SIZE] += n
        second[kind, pair % _SIZE] += n

    def share(kind: bool, pair: int) -> float:
        alone = (second[kind, pair % _SIZE] + 0.5) / (sum(second[kind, k] for k in range(_SIZE)) + 0.5 * _SIZE)
        return (counts.get((kind, pair), 0) + _PRIOR * alone) / (first[kind, pair // _SIZE] + _PRIOR)

    return [math.log(share(True, p) / share(False, p)) for p in range(_SIZE * _SIZE)]


def _pair(text: str) -> str:
    """SQL for the number of the pair of characters at place i; characters outside the alphabet are 0."""
    return f"locate(substring({text}, i, 1), '{ALPHABET}') * {_SIZE} + IF(i < length({text}), locate(substring({text}, i + 1, 1), '{ALPHABET}'), 0)"


def randomness(model: list[float], text: str) -> str:
    """SQL for the mean log-likelihood ratio of a string's pairs of characters."""
    table = "CAST(split('" + ",".join(f"{v:.4f}" for v in model) + "', ',') AS array<double>)"
    return f"(aggregate(sequence(1, length({text}) - 1), 0D, (t, i) -> t + get({table}, {_pair(text)})) / (length({text}) - 1))"


def find(docs: DataFrame, model: list[float], id_col: str = "doc_id", text_col: str = "text", min_ratio: float = 0.7) -> DataFrame:
    """``id_col``, ``base`` and ``spans`` of every document: places of known forms, and of all findings.

    A place has ``start``, ``kind`` and ``stop`` (exclusive), in characters.  A string that looks random is
    added only where it overlaps no known form.  A null text has no findings.
    """
    read = docs.select(F.col(id_col), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    base = "array_sort(concat(" + ", ".join(_spans("text", *form) for form in FORMS) + "))"
    mixed = "x.m RLIKE '[0-9]' AND x.m RLIKE '[A-Za-z]' AND "
    more = _spans("text", "random", CANDIDATE, 0, 20, f"{mixed} {randomness(model, 'x.m')} >= {min_ratio}")
    found = read.select(id_col, F.expr(base).alias("base"), F.expr(more).alias("more"))
    return found.select(id_col, "base", F.expr(
        "array_sort(concat(base, filter(more, m -> NOT exists(base, b -> b.start < m.stop AND m.start < b.stop))))").alias("spans"))


def listed(spans: Column | str) -> Column:
    """The places as text, like ``hex:10:42,assign:50:80``."""
    names = "array('" + "','".join(_ORDER) + "')"
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(F.expr(names), s.kind), s.start, s.stop)), ",")


def count(spans: Column | str, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s.kind == _ORDER[kind])).cast("long")
