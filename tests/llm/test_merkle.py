import hashlib

import pytest
from pyspark.sql import functions as F

from quadforge.llm import merkle

H = lambda *parts: hashlib.sha256("".join(parts).encode()).hexdigest()


def climb(nodes, arity):
    """The top of a tree, and for each node the siblings on its way there."""
    found, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for leaf, slot in enumerate(at):
            run = slot - slot % arity
            found[leaf] += [nodes[i] for i in range(run, min(run + arity, len(nodes))) if i != slot]
            at[leaf] = slot // arity
        nodes = [H(*nodes[i:i + arity]) for i in range(0, len(nodes), arity)]
    return nodes[0], found


@pytest.mark.parametrize("arity", [2, 3])
def test_proofs_match_a_tree_built_in_memory(spark, arity):
    # Odd rows: a null group, null and repeated ids, repeated rows, a long text, and columns named like internal ones.
    rows = [(i, ["a", "b", None][i % 7 % 3], f"text {i}" if i % 5 else None, i) for i in range(41)]
    rows += [(7, "a", "again", 1), (7, "a", "again", 1), (None, "b", "", 2), (3, "é", "word " * 50_000, None)]
    df = spark.createDataFrame(rows, "id long, tree string, text string, slot long").repartition(3)
    df = df.withColumn(
        "digest", merkle.digest(F.col("id"), F.col("tree"), F.col("text")))
    got = merkle.prove(df, "digest", "tree", ["id"], arity).select(
        "row.*", "subroot", "root", merkle.siblings(F.col("path")).alias("proof"), merkle.folded(F.col("row.digest"), F.col("path")).alias("folded"))
    part = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    first = lambda v: (v is not None, v)
    leaves = {}
    for i, tree, text, _ in rows:
        leaves.setdefault(tree, []).append((first(i), H(part(i), part(tree), part(text))))
    tops = {tree: climb([leaf for _, leaf in sorted(found)], arity) for tree, found in leaves.items()}
    order = sorted(tops, key=lambda t: (t is not None, (t or "").encode()))
    root, above = climb([tops[t][0] for t in order], arity)
    want = sorted((leaf, tops[t][0], root, "".join(own + above[k]), root)
                  for k, t in enumerate(order) for (_, leaf), own in zip(sorted(leaves[t]), tops[t][1]))
    assert sorted((r.digest, r.subroot, r.root, r.proof, r.folded) for r in got.collect()) == want


def test_single_and_missing_rows(spark):
    df = spark.createDataFrame([("x", None)], "leaf string, lang string")
    assert merkle.prove(df, "leaf", "lang", ["leaf"]).select("subroot", "root", F.size("path")).collect() == [("x", "x", 0)]
    assert merkle.prove(df.limit(0), "leaf", "lang", ["leaf"]).collect() == []
