import itertools
import random

import xxhash

from quadforge.llm import simhash

ROWS = "doc_id bigint, text string, fp string, root string"


def brute_print(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for c in "\t\n\x0b\x0c\r":
        words = words.replace(c, " ")
    words = [w for w in words.split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(values, max_bits):
    """Smallest id reachable, by comparing every pair."""
    root = {i: i for i, _ in values}

    def find(a):
        while root[a] != a:
            a = root[a]
        return a

    for (i, x), (j, y) in itertools.combinations(values, 2):
        if (x ^ y).bit_count() <= max_bits:
            a, b = sorted((find(i), find(j)))
            root[b] = a
    return {i: find(i) for i in root}


def made_up_documents():
    rng = random.Random(3)
    vocabulary = [f"w{i}É" for i in range(300)]
    out = [None, "", " \n\t", "one", "One", "two words", "x " * 5000]
    for _ in range(25):
        words = [rng.choice(vocabulary) for _ in range(rng.choice([3, 60, 400]))]
        out.append(" ".join(words))
        out.append("\t".join(words).upper().replace("É", "É"))
        for _ in range(3):
            words = words[:]
            words[rng.randrange(len(words))] = "changed"
            out.append(" ".join(words))
    return list(enumerate(out, 10))


def test_groups_match_comparison_of_all_pairs(spark):
    docs = made_up_documents()
    df = spark.createDataFrame([(i, t, "a", "b") for i, t in docs], ROWS)
    got = {r.doc_id: r for r in simhash.near_duplicates(df).collect()}
    prints = [(i, brute_print(t)) for i, t in docs]
    assert {i: r.fingerprint for i, r in got.items()} == {i: f"{f:016x}" for i, f in prints}
    assert {i: r.component_id for i, r in got.items()} == groups(prints, 4)


def test_links_connect_the_same_values_in_sparse_and_dense_lists(spark):
    rng = random.Random(5)
    values = set()
    for _ in range(6):
        value = rng.getrandbits(64)
        for _ in range(25):
            values.add(value)
            for bit in rng.sample(range(64), rng.randint(1, 4)):
                value ^= 1 << bit
    values = sorted(v - (1 << 64) if v >> 63 else v for v in values)
    df = spark.createDataFrame([(v,) for v in values], "fp bigint")
    pairs = [(v, v % (1 << 64)) for v in values]
    for max_bits in (3, 4):
        expected = groups(pairs, max_bits)
        for dense_at in (4200, 3):
            found = simhash.connected_components(simhash.links(df, max_bits, dense_at)).collect()
            assert {r.node: r.root for r in found} == {v: r for v, r in expected.items()
                                                       if list(expected.values()).count(r) > 1}


def test_every_close_pair_shares_a_byte_block():
    for max_bits in range(8):
        masks = [m % (1 << 64) for m in simhash.byte_blocks(max_bits)]
        for changed in itertools.combinations(range(8), max_bits):
            difference = sum(1 << (8 * p) for p in changed)
            assert any(difference & m == 0 for m in masks)
    assert len(simhash.byte_blocks(4)) == 20


def test_repeated_rows_missing_ids_and_empty_tables(spark):
    rows = [(5, "a b c d e", "", ""), (5, "a b c d e", "", ""), (None, "a b c d e", "", ""), (7, "a b c d e", "", ""),
            (None, "alone in here with nothing else", "", "")]
    df = spark.createDataFrame(rows, ROWS)
    got = sorted((r.doc_id or -1, r.component_id or -1) for r in simhash.near_duplicates(df).collect())
    assert got == [(-1, -1), (-1, 5), (5, 5), (5, 5), (7, 5)]
    kept = simhash.keep_one_per_group(df)
    assert kept.columns == df.columns
    assert sorted(r.doc_id or -1 for r in kept.collect()) == [-1, -1, 5]
    assert simhash.near_duplicates(df.limit(0)).count() == 0
    assert simhash.keep_one_per_group(df.limit(0)).count() == 0
