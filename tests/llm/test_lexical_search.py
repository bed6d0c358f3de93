import math
import random
import re
from collections import Counter

import pytest

from quadforge.llm import lexical_search


def ranked(docs, queries, k):
    """Every query's best documents, by scoring all of them."""
    terms = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    held = [(i, Counter(terms(text))) for i, text in docs if i is not None]
    n, total = sum(bool(c) for _, c in held), sum(sum(c.values()) for _, c in held)
    df = Counter(t for _, c in held for t in c)
    rows = []
    for name, text in queries:
        scores = []
        for i, c in held:
            m = 50 + 50 * sum(c.values()) * n // max(total, 1)
            scores.append((-sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * m))
                                for t in set(terms(text)) if c[t]), i))
        rows += [(name, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:k], 1) if score < 0]
    return sorted(rows, key=str)


@pytest.mark.parametrize("short,stretch,segment", [(0.05, 2048, 16_000_000), (0.2, 16, 3000), (0.0, 7, 500), (1.0, 64, 10_000)])
def test_best_documents_match_scoring_all(spark, short, stretch, segment):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(60)] + ["Été", "中文", "x1"]
    text = lambda n: rng.choice([" ", "-", "\n"]).join(rng.choices(words, [1 / (i + 1) for i in range(len(words))], k=n))
    docs = [(i * 7 % 301, text(rng.randint(1, 40))) for i in range(301)]
    docs += [(900, None), (901, ""), (902, "?!"), (903, "w3 " * 30_000), (5, "w9 w50"), (5, "w9 w50"), (None, "w1 w2")]
    docs += [(1000 + i, "w40 w41 same") for i in range(20)]  # ties
    queries = [(i, text(6)) for i in range(12)] + [(20, "same"), (21, "nowhere"), (22, None), (22, "W3 w3, w59"), (None, "été")]
    df = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, score string").repartition(3)
    items = spark.createDataFrame(queries, "item_id long, text string")
    index = lexical_search.build_index(df, segment_bytes=segment)
    want = ranked(docs, queries, 10)
    got = lexical_search.search(index, items, 10, short_share=short, stretch=stretch)
    assert sorted(map(tuple, got.collect()), key=str) == want
    assert sorted(map(tuple, lexical_search.search(index, items, 10, block_bytes=200, short_share=short, stretch=stretch).collect()), key=str) == want


def test_empty_tables(spark):
    df = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert lexical_search.search(lexical_search.build_index(df.limit(0)), items).collect() == []
    assert lexical_search.search(lexical_search.build_index(df), items.limit(0)).collect() == []
