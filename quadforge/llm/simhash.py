"""Near-duplicate documents by 64-bit similarity fingerprints."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .components import connected_components
from .text import stored, utf8

HASH_SEED = 42
# Shingles whose bits are tallied at once; bounds the memory that one very long text takes.
TALLY_ROWS = 1 << 16


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Bit i is set if it is set in more than half of the hashes of the text's word shingles.

    A-Z are lower-cased, words are split at ASCII white space.  A text of fewer
    words than a shingle is one shingle; a text without words gives 0.
    """
    found = text.lower().split()
    if not found:
        return 0
    joined = b" ".join(found)
    if len(found) <= shingle_words:
        return xxhash.xxh64_intdigest(joined, HASH_SEED)
    starts = [0, *accumulate(len(w) + 1 for w in found)]
    total = len(found) - shingle_words + 1
    digest, seed, bits = xxhash.xxh64_intdigest, HASH_SEED, np.zeros(64, np.int64)
    for low in range(0, total, TALLY_ROWS):
        high = min(total, low + TALLY_ROWS)
        ends = starts[low + shingle_words:high + shingle_words]
        hashes = [digest(joined[a:b - 1], seed) for a, b in zip(starts[low:high], ends)]
        rows = np.array(hashes, ">u8").view(np.uint8).reshape(-1, 8)
        bits += np.unpackbits(rows, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * bits > total).tobytes(), "big")


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 4) -> DataFrame:
    """``id_col`` and ``fp``, the fingerprint as a signed long, for every row."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(t, shingle_words) for t in utf8(batch.column(1))], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))], names=[id_col, "fp"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(compute, f"`{id_col}` {kind}, fp bigint")


def byte_blocks(max_bits: int) -> list[int]:
    """Masks of byte positions such that two close fingerprints agree on all bytes of one mask at least.

    ``max_bits`` differing bits leave at least ``8 - max_bits`` of the eight bytes equal.  From four
    equal bytes up, some 20 triples always include one within them: those inside one of the groups
    (0,1,2), (3,4,5), (6,7), and those with two bytes in a group and one in the next.
    """
    if not 0 <= max_bits <= 7:
        raise ValueError("max_bits must be between 0 and 7: beyond that no byte need be equal")
    group = (0, 0, 0, 1, 1, 1, 2, 2)
    if max_bits <= 4:
        chosen = [c for c in combinations(range(8), 3)
                  if (sizes := [sum(group[p] == g for p in c) for g in range(3)])
                  and (3 in sizes or any(sizes[g] == 2 and sizes[(g + 1) % 3] == 1 for g in range(3)))]
    else:
        chosen = list(combinations(range(8), 8 - max_bits))
    return [_signed(sum(0xFF << (8 * p) for p in c)) for c in chosen]


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def _flips(most: int) -> list[tuple[int, int]]:
    """Every mask of at most ``most`` set bits, with their number."""
    return [(_signed(sum(1 << p for p in c)), n) for n in range(most + 1) for c in combinations(range(64), n)]


def links(prints: DataFrame, max_bits: int = 4, dense_at: int = 4200) -> DataFrame:
    """Edges ``a``, ``b`` that connect exactly the fingerprints (column ``fp``, distinct) within ``max_bits`` bits.

    An inverted index lists fingerprints under their bytes at fixed positions (``byte_blocks``).  For
    two that meet in a list, equal positional bytes are counted; pairs that reach the number every
    close pair must have are verified by their bit distance.

    A list of more than ``dense_at`` fingerprints would cost the square of its length.  Its members
    instead list every value within half the distance, and each value links its members to the
    smallest, which is exact too: two fingerprints are close if and only if such a value lies between
    them.  That costs the same for each member however long the list.
    """
    masks = byte_blocks(max_bits)
    keys = prints.select("fp", F.posexplode(F.array(*[F.expr(f"fp & {m}L") for m in masks])).alias("block", "key"))
    keys = stored(keys, "simhash", "postings")
    dense = keys.groupBy("block", "key").agg(F.count("*").alias("n")).where(F.col("n") > dense_at).select("block", "key")
    sparse = keys.join(dense, ["block", "key"], "left_anti")
    x = "(l.fp ^ r.fp)"
    equal_bytes = " + ".join(f"int({x} & {_signed(0xFF << (8 * p))}L = 0)" for p in range(8))
    first_block = "CASE " + " ".join(f"WHEN {x} & {m}L = 0 THEN {i}" for i, m in enumerate(masks)) + " END"
    pairs = sparse.alias("l").join(sparse.alias("r"), F.expr(
        f"l.block = r.block AND l.key = r.key AND l.fp < r.fp AND ({equal_bytes}) >= {8 - max_bits}"
        f" AND bit_count({x}) <= {max_bits} AND {first_block} = l.block")).selectExpr("l.fp AS a", "r.fp AS b")

    near, far = max_bits // 2, (max_bits + 1) // 2
    crowded = keys.join(dense, ["block", "key"], "left_semi").select("fp").distinct()
    flips = F.broadcast(prints.sparkSession.createDataFrame(_flips(far), "mask bigint, n int"))
    around = crowded.crossJoin(flips).selectExpr("fp", "fp ^ mask AS value", "n")
    centre = around.where(F.col("n") <= near).groupBy("value").agg(F.min("fp").alias("first"))
    stars = around.join(centre, "value").where("fp <> first").selectExpr("first AS a", "fp AS b").distinct()
    return pairs.unionByName(stars)


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 4,
                    max_bits: int = 4, dense_at: int = 4200) -> DataFrame:
    """One row per document: its id, ``fingerprint`` (16 hex digits) and ``component_id``.

    ``component_id`` is the smallest id reachable over links of at most ``max_bits`` differing bits.
    Equal fingerprints are one node, so copies are never paired.  Null and empty texts have fingerprint
    zero and are linked like others.  Repeated rows are returned as often as they occur; a null id is
    never the smallest, and a group with no other id has a null ``component_id``.  Other columns are
    ignored; an empty table gives no rows.
    """
    prints = stored(fingerprints(docs, id_col, text_col, shingle_words), "simhash", "fingerprints")
    classes = stored(prints.groupBy("fp").agg(F.min(id_col).alias("first_id")), "simhash", "classes")
    roots = connected_components(links(classes.select("fp"), max_bits, dense_at)).withColumnRenamed("node", "fp")
    linked = stored(classes.join(roots, "fp"), "simhash", "linked")
    smallest = linked.groupBy("root").agg(F.min("first_id").alias("group_id"))
    grouped = linked.join(smallest, "root").select("fp", "group_id")
    owner = classes.join(grouped, "fp", "left").select("fp", F.coalesce("group_id", "first_id").alias("component_id"))
    return prints.join(owner, "fp").select(
        id_col, F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_per_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 4,
                       max_bits: int = 4) -> DataFrame:
    """The documents without near copies of an earlier one, columns unchanged.

    Of each group the document with the smallest id stays, once if its row is repeated.  Documents
    without an id stay, as nothing can name them as copies.
    """
    found = near_duplicates(docs, id_col, text_col, shingle_words, max_bits)
    kept = stored(found.where(f"`{id_col}` IS NULL OR `{id_col}` = component_id").select(F.col(id_col).alias("kept_id")),
                  "simhash", "kept")
    out = docs.join(kept.distinct(), docs[id_col].eqNullSafe(kept["kept_id"]), "left_semi")
    repeated = kept.where("kept_id IS NOT NULL").groupBy("kept_id").count().where("count > 1")
    if repeated.isEmpty():
        return out
    return out.where(F.col(id_col).isNull()).unionByName(out.where(F.col(id_col).isNotNull()).dropDuplicates([id_col]))
