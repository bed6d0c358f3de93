import random

import numpy as np

from quadforge.llm import quality_classifier

ROWS = "doc_id bigint, text string, grade int, quality string, graded string"


def made_up_ratings(seed, n):
    """Grade 0 has one of a few nasty words, grade 1 shouts, grade 2 is plain."""
    rng, out = random.Random(seed), []
    for i in range(n):
        words, grade = [f"w{rng.randrange(400)}" for _ in range(rng.choice([8, 50, 300]))], rng.choice([0, 1, 2, 2, 2])
        if grade == 0:
            words[rng.randrange(len(words))] = rng.choice(["nasty", "horrid"])
        text = " ".join(words)
        out.append((i, text.upper().replace(" ", "!! ") if grade == 1 else text, grade, "", ""))
    return out


def test_held_out_grades_are_predicted(spark):
    model = quality_classifier.train(spark.createDataFrame(made_up_ratings(1, 1500), ROWS), 3)
    assert (np.diff(model.thresholds) > 0).all()
    test = made_up_ratings(2, 400) + [(900, None, None, "", ""), (901, "", None, "", "")]
    df = spark.createDataFrame(test, ROWS)
    graded = quality_classifier.grade(df, model, df.columns, "score").collect()
    assert len(graded) == len(test)
    right = [round(r.score.expected) == r.grade for r in graded if r.grade is not None]
    assert sum(right) / len(right) > 0.97
    assert all(r.score.reaches[0] >= r.score.reaches[1] for r in graded)
    kept = quality_classifier.select(df, model, min_grade=2)
    assert kept.schema.names == df.schema.names
    assert kept.where("grade = 2").count() >= 0.98 * sum(g == 2 for _, _, g, *_ in test)
    assert kept.where("grade < 2").count() <= 5


def test_without_ratings_everything_is_kept(spark):
    df = spark.createDataFrame([(1, "a", None, "", ""), (1, "a", None, "", ""), (None, None, None, None, None)], ROWS)
    model = quality_classifier.train(df, 3)
    assert quality_classifier.select(df, model, min_grade=2).count() == 3
    assert quality_classifier.select(df.limit(0), model, min_grade=2).count() == 0
