import heapq
import os
import zlib

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from quadforge.llm import token_files

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def unlimited_size(counts):
    """Total bits of an ordinary Huffman code."""
    heap, total = list(counts), 0
    heapq.heapify(heap)
    while len(heap) > 1:
        both = heapq.heappop(heap) + heapq.heappop(heap)
        total += both
        heapq.heappush(heap, both)
    return total


def test_code_lengths_are_complete_limited_and_least():
    rng = np.random.default_rng(1)
    for n in (2, 3, 7, 200):
        counts = rng.integers(1, 1000, n)
        assert (counts * token_files.code_lengths(counts, 30)).sum() == unlimited_size(counts.tolist())
    steep = np.array([1, 1, 2, 3, 5, 8, 13, 21, 34, 55, 89])
    lengths = token_files.code_lengths(steep, 5)
    assert lengths.max() == 5 and (0.5 ** lengths).sum() == 1
    assert sorted(token_files.code_lengths(np.array([1, 1, 1, 10]), 2)) == [2, 2, 2, 2]


@settings(max_examples=40, deadline=None)
@given(st.lists(st.integers(0, 40), max_size=900))
def test_coded_ids_are_read_back(ids):
    ids = np.array(ids, np.uint32) ** 2
    symbols, counts = np.unique(ids, return_counts=True)
    code = token_files.Code(symbols, token_files.code_lengths(counts))
    bits, checkpoints = code.encode(ids)
    assert code.decode(bits, checkpoints, len(ids)).tolist() == ids.tolist()


@settings(max_examples=150, deadline=None)
@given(st.text(st.one_of(st.characters(codec="utf-8"), st.sampled_from(" \t\n\r\x0b\x0c\x1c\x85\xa0'sdé́ΣŸaB1")), max_size=60))
def test_words_give_the_ids_of_the_whole_text(text):
    encode = test_words_give_the_ids_of_the_whole_text.encode
    assert encode([text.encode()])[0].tolist() == [*WHOLE.encode(text, add_special_tokens=False).ids, 2]


WHOLE = Tokenizer.from_file(TOKENIZER)
test_words_give_the_ids_of_the_whole_text.encode = token_files.word_encoder(TOKENIZER, 2)


def test_files_hold_every_document_in_order(spark, tmp_path):
    texts = ["Hello, world", None, "", "the the <|endoftext|> É", "word " * 3000, "it's\x0bfine", "same", "same"]
    rows = [(i * 3 % 8, t, i, i) for i, t in enumerate(texts)] + [(None, "no id", 0, 0), (4, "again", 0, 0)]
    df = spark.createDataFrame(rows, "doc_id bigint, text string, start int, part int").repartition(3)
    for name, docs in (("some", df), ("none", df.limit(0))):
        path = str(tmp_path / name)
        token_files.write_token_files(docs, path, TOKENIZER, end_id=2)
        got = token_files.read_token_files(spark, path, "crc bigint", token_files.checksums).orderBy("start").collect()
        start = 0
        expected = []
        for i, t, *_ in sorted(rows, key=lambda r: (r[0] is not None, r[0], r[1] or "")) if name == "some" else []:
            ids = [*WHOLE.encode(t or "", add_special_tokens=False).ids, 2]
            expected.append((i, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
            start += len(ids)
        assert [tuple(r) for r in got] == expected
