import random
import re

from pyspark.sql import functions as F

from quadforge.llm import decontaminate

DOCS = "doc_id bigint, text string, found string, shared string"


def brute_words(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", lower)


def brute(text, items, size):
    """Hit words and items, by comparing every window at every place."""
    words, hit, found = brute_words(text), set(), set()
    for item, item_text in items:
        own = brute_words(item_text)
        n = min(size, len(own))
        for i in range(len(own) - n + 1 if own else 0):
            for j in range(len(words) - n + 1):
                if words[j:j + n] == own[i:i + n]:
                    hit.update(range(j, j + n))
                    found.add(item)
    return len(words), len(hit), sorted(str(i) for i in found if i is not None)


def made_up_tables():
    rng = random.Random(11)
    vocabulary = ["the", "of", "a", "É", "naïve", "x1", *(f"w{i}" for i in range(40))]
    some = lambda n: [rng.choice(vocabulary) for _ in range(n)]
    items = [(i, " ".join(some(rng.choice([1, 3, 5, 12, 13, 14, 40])))) for i in range(12, 36)]
    items += [(40, "the the the the the the the the the the the the the the the"), (41, None), (42, " .,! "),
              (None, "item without an id but with words in it"), (12, "second text of item twelve, which has one id")]
    docs = [None, "", "...", "the " * 60, "THE, Of-a"]
    for _ in range(60):
        words = some(rng.choice([2, 30, 300]))
        for _ in range(rng.choice([0, 1, 3])):
            own = brute_words(rng.choice(items)[1])
            low = rng.randrange(len(own) + 1)
            at = rng.randrange(len(words))
            words[at:at] = own[low:low + rng.choice([5, 13, 20, 60])]
        docs.append(rng.choice([" ", ", ", "\n"]).join(words).title())
    return [(i, t, "x", "y") for i, t in enumerate(docs)], items


def test_passages_match_comparison_of_every_window(spark):
    docs, items = made_up_tables()
    docs.append(docs[-1])
    df, benchmark = spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, "item_id bigint, text string")
    for size, block_bytes in ((13, 8_000_000), (4, 700)):
        got = decontaminate.mark_passages(df, benchmark, ["doc_id"], window=size, block_bytes=block_bytes)
        rows = got.select("doc_id", "shared.n_words", decontaminate.hit_words().alias("n_hit"),
                          F.sort_array("shared.items").alias("items")).collect()
        assert len(rows) == len(docs)
        expected = {i: brute(t, items, size) for i, t, *_ in docs}
        assert {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in rows} == expected
        assert sum(1 for _, n, _ in expected.values() if n) > 10


def test_share_is_exact_at_the_threshold(spark):
    passage = [f"p{i}" for i in range(7)]
    rows = [(n, " ".join(passage + ["f"] * (n - 7)), "", "") for n in (139, 140, 141)]
    df = spark.createDataFrame(rows, DOCS)
    benchmark = spark.createDataFrame([(1, " ".join(passage))], "item_id int, text string")
    assert [r.doc_id for r in decontaminate.remove_contaminated(df, benchmark).collect()] == [141]


def test_contaminated_documents_go_and_columns_stay(spark):
    passage = " ".join(f"p{i}" for i in range(13))
    filler = " ".join(f"f{i}" for i in range(247))
    rows = [(1, passage, "", ""), (2, f"{filler} {passage}", "", ""), (3, f"{filler} more {passage}", "", ""),
            (4, None, "", ""), (None, "clean", "", "")]
    df, benchmark = spark.createDataFrame(rows, DOCS), spark.createDataFrame([(1, passage)], "item_id int, text string")
    kept = decontaminate.remove_contaminated(df, benchmark)
    assert kept.schema.names == df.schema.names
    assert sorted(r.doc_id or -1 for r in kept.collect()) == [-1, 3, 4]
    assert decontaminate.remove_contaminated(df, benchmark.limit(0)).count() == len(rows)
    assert decontaminate.remove_contaminated(df.limit(0), benchmark).count() == 0
