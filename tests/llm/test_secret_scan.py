import random
import re
import string

from quadforge.llm import secret_scan

ROWS = "doc_id bigint, text string, base string, more string"
ASSIGN = re.compile(r"""((?ai:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")


def brute(text):
    """The places of known forms."""
    text, found = text or "", []
    found += [(m.start(), 0, "assign", m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    found += [(m.start(), 1, "access", m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
    found += [(m.start(), 2, "hex", m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]
    return ",".join(f"{kind}:{a}:{b}" for a, _, kind, b in sorted(found))


def samples(spark, seed):
    """Made-up random strings and identifiers."""
    rng = random.Random(seed)
    parts = ["get", "user", "name", "value", "handler", "request", "parse", "config", "2", "list"]
    rows = [("".join(rng.choices(string.ascii_letters + string.digits, k=32)), True) for _ in range(400)]
    rows += [("_".join(rng.choices(parts, k=6)), False) for _ in range(400)]
    return spark.createDataFrame(rows, "text string, is_random boolean")


def test_known_forms_match_a_plain_scan(spark):
    rng = random.Random(2)
    # Made-up fragments of credentials, whole and broken, to be joined at random.
    parts = ["password", "Token=", "secret: ", "api_key", "APIKEY", "'", '"', " = ", ":", "abcdef012345", "0123456789abcdef",
             "AKIA", "AKIAQQQQWWWWEEEERR", "é\U0001f600", " ", "\n", "x.y-z", "feedfacefeedface99"]
    texts = [None, "", "token=secret: abcdefghijkl", *("".join(rng.choices(parts, k=rng.choice([3, 12, 60]))) for _ in range(300))]
    df = spark.createDataFrame([(i, t, "", "") for i, t in enumerate(texts)] + [(None, "a", "", "")], ROWS)
    got = secret_scan.find(df, secret_scan.train(samples(spark, 1))).select("doc_id", secret_scan.listed("base").alias("found"))
    assert {r.doc_id: r.found for r in got.collect()} == {**{i: brute(t) for i, t in enumerate(texts)}, None: ""}


def test_models_tell_random_strings_from_identifiers(spark):
    model = secret_scan.train(samples(spark, 1))
    test = samples(spark, 2).selectExpr("is_random", "concat('see ', text, ' there') AS text", "monotonically_increasing_id() AS doc_id")
    found = test.select("doc_id", "is_random").join(secret_scan.find(test, model), "doc_id").selectExpr("is_random", "size(spans) AS n")
    assert found.where("is_random AND n = 1").count() >= 380
    assert found.where("NOT is_random AND n > 0").count() == 0
    assert secret_scan.find(test.limit(0), model).count() == 0
    assert set(secret_scan.train(samples(spark, 1).limit(0))) == {0.0}
