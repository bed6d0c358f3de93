"""Readable quality rules, learned from rated documents and applied as SQL conditions.

Documents are described by counts of their words, symbols and repetitions.  Learning grows one rule
after the other, each a few thresholds that poor documents meet and good ones don't, and stops when no
rule is precise enough on documents set aside.  The ordered rules become one conditional expression.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .text import SPACES, words

SYMBOLS = "#*$%&|<>"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
WINDOW = 8

# Words in windows of eight words that occur twice or more in the text.  Windows are compared by hash: equal
# ones stand together once sorted, and the places they cover are added up in order.
_REPEATED_WORDS = f"""
element_at(transform(array(IF(size(words) < {WINDOW}, array(),
    transform(sequence(0, size(words) - {WINDOW}), i -> xxhash64(slice(words, i + 1, {WINDOW}))))), hashes ->
  IF(size(array_distinct(hashes)) = size(hashes), 0L,
    element_at(transform(array(array_sort(transform(hashes, (h, i) -> named_struct('h', h, 'i', i)))), found ->
      aggregate(
        array_sort(transform(filter(found, (f, k) -> f.h <=> get(found, k - 1).h OR f.h <=> get(found, k + 1).h), f -> f.i)),
        named_struct('n', 0L, 'upto', 0),
        (a, i) -> named_struct('n', a.n + i + {WINDOW} - greatest(a.upto, i), 'upto', i + {WINDOW}),
        a -> a.n)), 1))), 1)"""


def statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and the counts of every document; all are 0 for a null text."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    read = docs.select(F.col(id_col), text.alias("text"), words(F.col(text_col)).alias("words"))
    outside = lambda characters: F.length(F.translate("text", characters, ""))
    lines = F.filter(F.split("text", "\n", -1), lambda line: F.length(F.translate(line, SPACES, "")) > 0)
    return read.select(
        id_col, F.size("words").cast("long").alias("n_words"), outside(SPACES).cast("long").alias("word_chars"),
        (F.length("text") - outside(SYMBOLS)).cast("long").alias("n_symbols"),
        (F.length("text") - outside(CAPITALS)).cast("long").alias("n_capitals"),
        F.aggregate(F.array(lines), F.lit(0), lambda _, x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        F.size(F.array_distinct("words")).cast("long").alias("n_distinct_words"),
        F.expr(_REPEATED_WORDS).cast("long").alias("n_repeat_words"))


# What the rules may test, as SQL over the counts.
MEASURES = {
    "symbol share": "n_symbols / greatest(word_chars, 1)",
    "capital share": "n_capitals / greatest(word_chars, 1)",
    "repeated word share": "n_repeat_words / greatest(n_words, 1)",
    "distinct word share": "n_distinct_words / greatest(n_words, 1)",
    "repeated lines": "double(n_dup_lines)",
    "mean word length": "word_chars / greatest(n_words, 1)",
}
Rule = list[tuple[str, str, float]]


def _met(rule: Rule, values: np.ndarray) -> np.ndarray:
    met = np.ones(len(values), bool)
    for name, sign, limit in rule:
        column = values[:, list(MEASURES).index(name)]
        met &= column >= limit if sign == ">=" else column <= limit
    return met


def _grown(values: np.ndarray, poor: np.ndarray, max_tests: int) -> Rule:
    """Add the threshold that most raises the share of poor documents, weighed by how many stay covered."""
    rule, inside = [], np.ones(len(poor), bool)
    while len(rule) < max_tests and inside.any() and not poor[inside].all():
        before, best = np.log2(max(poor[inside].mean(), 1e-9)), (1e-9, None)
        for k, name in enumerate(MEASURES):
            for limit in np.unique(np.quantile(values[inside & poor, k], np.linspace(0, 1, 33))).tolist():
                for sign, met in ((">=", values[:, k] >= limit), ("<=", values[:, k] <= limit)):
                    hit = poor[met & inside]
                    gain = hit.sum() * (np.log2(hit.mean()) - before) if hit.any() else 0
                    best = max(best, (gain, (name, sign, limit)), key=lambda b: b[0])
        if best[1] is None:
            break
        rule.append(best[1])
        inside = _met(rule, values)
    return rule


def learn(examples: DataFrame, poor_col: str = "poor", min_precision: float = 0.97, max_rules: int = 12,
          max_tests: int = 3, min_covered: int = 5) -> list[Rule]:
    """An ordered list of rules that only poor documents should meet.

    ``examples`` has the counts of ``statistics`` and whether the document is poor; it is read to the
    driver, so give a bounded sample.  Every third example is set aside: a rule loses its last tests while
    that makes it better there, and learning ends with the first rule that isn't precise there.
    """
    rows = examples.where(F.col(poor_col).isNotNull()).select(F.col(poor_col).cast("boolean"), *map(F.expr, MEASURES.values()))
    data = np.array(sorted(map(tuple, rows.collect())), float).reshape(-1, len(MEASURES) + 1)
    aside, poor, values = np.arange(len(data)) % 3 == 2, data[:, 0] > 0, data[:, 1:]
    left, rules = np.ones(len(data), bool), []
    while len(rules) < max_rules and poor[left & ~aside].any():
        rule = _grown(values[left & ~aside], poor[left & ~aside], max_tests)
        worth = lambda r: (2 * poor[left & aside & _met(r, values)].mean() - 1) if (left & aside & _met(r, values)).any() else -1
        while len(rule) > 1 and worth(rule[:-1]) >= worth(rule):
            rule = rule[:-1]
        held = poor[left & aside & _met(rule, values)]
        if not rule or len(held) < min_covered or held.mean() < min_precision:
            break
        rules.append(rule)
        left &= ~_met(rule, values)
    return rules


def rejected_by(rules: list[Rule]) -> Column:
    """The number of the first rule that a document's counts meet, from 1, or null."""
    out = F.lit(None).cast("int")
    for number, rule in reversed(list(enumerate(rules, 1))):
        out = F.when(F.expr(" AND ".join(f"{MEASURES[name]} {sign} {limit!r}D" for name, sign, limit in rule)), number).otherwise(out)
    return out


def base_failed() -> Column:
    """Too short, or mostly repetition."""
    return F.expr("n_words < 20 OR 100 * n_repeat_words > 30 * n_words")
