import math
import os
import random
from collections import Counter

import numpy as np

from quadforge.llm import lm_scoring

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
ROWS = "doc_id bigint, text string, n bigint, row string"


def made_up_texts(seed, n):
    rng = random.Random(seed)
    return ["".join(rng.choice(["the cat", "The dog", "a bird"]) + rng.choice([" sat on ", " saw "]) + rng.choice("abcdefgh") * 3 + "\n"
                    for _ in range(rng.choice([1, 5, 60]))) for _ in range(n)]


def made_up_model(size, seed):
    return lm_scoring.AttentionModel.new(np.random.default_rng(seed).integers(2, 50, size) + 0.5, seed)


def test_gradients_match_small_changes():
    rng, model = np.random.default_rng(3), made_up_model(60, 1)
    model.weights = {k: v.astype(np.float64) for k, v in model.weights.items()}
    before, units = rng.integers(0, 61, (2, 7)), rng.integers(0, 60, (2, 7))
    loss = lambda: -model.log_shares(model.look_back(before)[0].reshape(14, -1), units.ravel()).mean()
    gradients = model.gradient(before, units)
    assert set(gradients) == set(model.weights)
    for name, gradient in gradients.items():
        at = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        old = model.weights[name][at]
        model.weights[name][at] = old + 1e-5
        up = loss()
        model.weights[name][at] = old
        assert abs((up - loss()) / 1e-5 - gradient[at]) < 1e-3 * max(1e-2, abs(gradient[at])), name


def test_each_unit_is_scored_once_with_what_came_before():
    model, rng = made_up_model(90, 2), np.random.default_rng(1)
    texts = [rng.integers(0, 90, n) for n in (1, 8, 9, 47, 48, 49, 88, 89, 300, 5000)]
    together = model.log10(texts)
    for text, got in zip(texts, together):
        stride, expected = lm_scoring.WINDOW - lm_scoring.OVERLAP, 0
        for i, unit in enumerate(text):  # one place at a time, with the window it belongs to cut off behind it
            first = max(0, (i - lm_scoring.OVERLAP) // stride) * stride
            if len(text) > 1000 and i % 500:
                continue
            before = np.concatenate([[model.start], text])[None, first:i + 1].copy()
            expected += model.log_shares(model.look_back(before)[0][0, -1:], np.array([unit]))[0] / np.log(10)
        assert len(text) > 1000 or abs(got - expected) < 1e-3 * abs(expected)
        assert abs(got - model.log10([text], batch=3, block=7)[0]) < 1e-3 * abs(got)


def test_probabilities_of_all_units_add_up_to_one():
    model = made_up_model(200, 3)
    first = model.log10([np.array([7])])[0]
    assert abs(sum(10 ** model.log10([np.array([u]) for u in range(200)])) - 1) < 1e-4
    assert abs(sum(10 ** (model.log10([np.array([7, u]) for u in range(200)]) - first)) - 1) < 1e-4


def test_scores(spark):
    texts = [*made_up_texts(1, 300), None, "", "unseen zebra", "the cat sat " * 20_000, "x" * 50_000]
    df = spark.createDataFrame([(i, t, 1, "") for i, t in enumerate(texts)], ROWS)
    df = df.union(df.where("doc_id = 250"))  # a repeated row
    train = df.where("doc_id < 200")
    counts = lm_scoring.word_counts(train)
    model = lm_scoring.fit(train, counts, TOKENIZER, "doc_id", frequent_words=6)
    rows = lm_scoring.score(df, counts, model, ["doc_id", "n", "row"]).collect()
    got = {r.doc_id: r for r in rows}
    assert len(rows) == len(texts) + 1 and len(got) == len(texts) and {(r.n, r.row) for r in rows} == {(1, "")}
    split = lambda t: [*(t or "").lower().split(), None]
    seen = Counter(w for t in texts[:200] for w in split(t))
    total = sum(seen.values())
    for i, t in enumerate(texts):
        base = sum(math.log10((seen[w] + 1) / (total + len(seen) + 1)) for w in split(t))
        assert got[i].n_tokens == len(split(t)) and got[i].n_known == sum(seen[w] > 0 for w in split(t))
        assert abs(got[i].base_score - base) < 1e-6 * max(1, abs(base)) and got[i].score < 0
    held_out = [got[i] for i in range(200, 300)]
    assert sum(r.score for r in held_out) > 0.7 * sum(r.base_score for r in held_out)
    assert got[300].score == got[301].score
    assert lm_scoring.score(df.limit(0), counts, model, ["doc_id"]).count() == 0


def test_a_model_of_no_texts_knows_no_unit(spark):
    none = spark.createDataFrame([], ROWS)
    counts = lm_scoring.word_counts(none)
    model = lm_scoring.fit(none, counts, TOKENIZER, "doc_id")
    (row,) = lm_scoring.score(spark.createDataFrame([(1, "a cat", 1, "")], ROWS), counts, model, ["doc_id"]).collect()
    assert row.n_tokens == 3 and row.n_known == 0 and row.score < -10


def test_attention_learns_from_every_text(spark, monkeypatch):
    df = spark.createDataFrame([(i, t, 1, "") for i, t in enumerate(made_up_texts(5, 200))], ROWS)
    seen = []
    monkeypatch.setattr(lm_scoring, "train_round", lambda texts, *rest: seen.extend(r.text for r in texts.collect()))
    lm_scoring.fit(df, lm_scoring.word_counts(df), TOKENIZER, "doc_id", least_bytes=1)
    assert sorted(seen) == sorted(r.text for r in df.collect())


def test_finding_a_unit_takes_few_comparisons():
    mass = 1 / np.arange(1, 50_001)
    edges = lm_scoring.AttentionModel.new(mass).edges
    sizes = np.diff(edges)
    assert edges[0] == 0 and edges[-1] == len(mass) and sizes.min() > 0
    expected = len(sizes) + np.repeat(sizes, sizes) @ mass / mass.sum()
    assert expected < 0.6 * 2 * len(mass) ** 0.5  # of what classes of equal size take
