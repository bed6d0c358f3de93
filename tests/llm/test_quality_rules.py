import random
import re

from quadforge.llm import quality_rules

ROWS = "doc_id bigint, text string, words string, found string"


def brute(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(8)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))


def made_up_texts():
    rng = random.Random(8)
    out = [None, "", " \n ", "a " * 40, "x\n\nx\n x\n", "é# \U0001f600 <b>\x0bz"]
    for _ in range(60):
        words = [rng.choice("ab") if rng.random() < 0.3 else f"w{rng.randrange(50)}" for _ in range(rng.choice([7, 8, 60, 200]))]
        if rng.random() < 0.5:
            low = rng.randrange(len(words))
            words += words[low:low + rng.choice([7, 8, 30])]
        out.append("".join(w + rng.choice([" ", " ", "\n", "  "]) for w in words))
    return out


def test_counts_match_a_plain_count(spark):
    texts = made_up_texts()
    df = spark.createDataFrame([(i, t, "", "") for i, t in enumerate(texts)] + [(None, "a b", "", "")], ROWS)
    got = quality_rules.statistics(df).collect()
    assert len(got) == len(texts) + 1
    assert {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in got
            if r.doc_id is not None} == {i: brute(t) for i, t in enumerate(texts)}
    assert quality_rules.statistics(df.limit(0)).count() == 0


def test_learned_rules_hold_on_new_documents(spark):
    def made_up(seed, n):
        rng, rows = random.Random(seed), []
        for i in range(n):
            words = [f"word{rng.randrange(3000)}" for _ in range(rng.choice([30, 100]))]
            kind = rng.choice(["good", "good", "symbols", "shouting"])
            text = " ".join(w + "#" * (kind == "symbols") for w in words)
            rows.append((i, text.upper() if kind == "shouting" else text, kind, ""))
        return spark.createDataFrame(rows, ROWS)

    train, test = made_up(1, 900), made_up(2, 300)
    rules = quality_rules.learn(quality_rules.statistics(train).join(train.selectExpr("doc_id", "words <> 'good' AS poor"), "doc_id"))
    judged = quality_rules.statistics(test).join(test.select("doc_id", "words"), "doc_id").withColumn(
        "rejected", quality_rules.rejected_by(rules).isNotNull())
    assert judged.where("rejected = (words = 'good')").count() <= 3
    assert quality_rules.learn(quality_rules.statistics(train).selectExpr("*", "CAST(NULL AS boolean) AS poor")) == []
    assert judged.select(quality_rules.rejected_by([]).alias("r")).where("r IS NULL").count() == 300
