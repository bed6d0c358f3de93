import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from quadforge.llm import mixing

ROWS = "doc_id bigint, text string, lang string, source string, cell_0 string, probability string"


def made_up_documents(n):
    rng = random.Random(4)
    return [(i, "word " * rng.choice([3, 40, 200]) + rng.choice(["", "license"]), rng.choice(["en", "en", "en", "de", None]),
             rng.choice(["big"] * 6 + ["small", "tiny"]), "x", "y") for i in range(n)]


def test_fitting_meets_all_margins():
    rng = np.random.default_rng(2)
    a, b = np.divmod(np.arange(12), 4)
    targets = [np.array([0.2, 0.3, 0.5]), np.array([0.1, 0.2, 0.3, 0.4])]
    fitted = mixing.rake(rng.random(12), [a, b], targets)
    assert np.allclose(np.bincount(a, fitted), targets[0]) and np.allclose(np.bincount(b, fitted), targets[1])


def test_expected_and_drawn_tokens_follow_the_targets(spark):
    df = spark.createDataFrame(made_up_documents(6000), ROWS)
    targets = {"source": {"big": 0.4, "small": 0.3, "tiny": 0.3}, "lang": {"en": 0.5, "de": 0.3, mixing.MISSING: 0.2}}
    size = mixing.word_count(F.col("text"))
    out = mixing.with_probability(df, mixing.standard_margins(), size, "p", targets)
    assert out.count() == 6000 and out.agg(F.max("p")).first()[0] == pytest.approx(1)
    for margin, wanted in targets.items():
        expected = dict(out.groupBy(F.coalesce(margin, F.lit(mixing.MISSING))).agg(F.sum(F.col("p") * size)).collect())
        for name, share in wanted.items():
            assert expected[name] / sum(expected.values()) == pytest.approx(share, abs=1e-6)
    kept = mixing.sample(df, targets)
    assert kept.schema.names == df.schema.names
    drawn = dict(kept.groupBy("source").agg(F.sum(size)).collect())
    assert drawn["small"] / sum(drawn.values()) == pytest.approx(0.3, abs=0.05)
    assert sorted(kept.collect()) == sorted(mixing.sample(df.repartition(7), targets).collect())


def test_rare_categories_empty_texts_and_empty_tables(spark):
    rows = [(1, "a b", "en", "s1", "", ""), (2, "a", "en", "s2", "", ""), (2, "a", "en", "s2", "", ""),
            (3, None, None, None, None, None), (None, "", "en", "s3", "", "")]
    df = spark.createDataFrame(rows, ROWS)
    out = mixing.with_probability(df, mixing.standard_margins(), mixing.word_count(F.col("text")), "p", max_categories=1)
    got = sorted((r.source or "", r.p) for r in out.collect())
    assert [s for s, _ in got] == ["", "s1", "s2", "s2", "s3"]
    assert got[0][1] == got[4][1] == 1 and all(0 < p <= 1 for _, p in got)
    assert mixing.sample(df.limit(0)).count() == 0


def test_a_rare_document_does_not_shrink_the_sample(spark):
    docs = [(i, "word " * 200, "en", f"s{i % 5}", "", "") for i in range(500)]
    size, kept = mixing.word_count(F.col("text")), []
    for rare in ([], [(500, "word " * 5, "fo", "tiny", "", "")]):
        df = spark.createDataFrame(docs + rare, ROWS)
        out = mixing.with_probability(df, mixing.standard_margins(), size, "p", budget=0.9)
        kept.append(out.agg(F.sum(F.col("p") * size) / F.sum(size)).first()[0])
        assert all(r.p == 1 for r in out.where("source = 'tiny'").collect())
    assert kept[0] == pytest.approx(0.9) and kept[1] == pytest.approx(0.9, abs=0.01)


def test_every_category_counts_by_itself_wherever_cells_are_fitted(spark, monkeypatch):
    docs = [(i, "word " * (1 + i % 130), ["en", "de"][i % 3 % 2], f"s{i % 130}", "", "") for i in range(780)]
    df, size = spark.createDataFrame(docs, ROWS), mixing.word_count(F.col("text"))
    margins = {"source": F.col("source"), "lang": F.col("lang")}
    found = []
    for few in (mixing.FEW_CELLS, 0):
        monkeypatch.setattr(mixing, "FEW_CELLS", few)
        out = mixing.with_probability(df, margins, size, "p", {"lang": {"en": 0.6, "de": 0.4}}, power=0.5)
        found.append(dict(out.select("doc_id", "p").collect()))
    assert found[0] == pytest.approx(found[1], rel=1e-6)
    drawn = Counter()
    for i, text, _, source, *_ in docs:
        drawn[source] += found[0][i] * len(text.split())
    for k in range(130):
        assert drawn[f"s{k}"] / drawn["s0"] == pytest.approx((k + 1) ** 0.5, rel=1e-6)
