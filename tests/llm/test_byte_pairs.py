"""Merge replay against the tiktoken library, and the round trip back to the text."""

from __future__ import annotations

import os
import random
from pathlib import Path

import numpy as np
import pytest
import tiktoken

from fxstreaks.llm import byte_pairs


@pytest.fixture(scope="module")
def ranks() -> dict[bytes, int]:
    return byte_pairs.parse_ranks(Path(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken").read_bytes())


def made_up_texts() -> list[str]:
    rng = random.Random(1)
    texts = ["", " ", "a", "<|endoftext|>", "it's  we'll\n\n x", "a" * 999, "ab" * 500, "\n " * 99, "漢字" * 50, "x՘֋y \U00011de0 9"]
    for k in range(3000):
        n = rng.randint(0, 60)
        if k % 3 == 0:
            texts.append("".join(chr(rng.choice([rng.randint(0, 0x2FF), rng.randint(0x300, 0xD7FF), rng.randint(0xE000, 0x3FFFF)])) for _ in range(n)))
        elif k % 3 == 1:
            texts.append("".join(rng.choices("aeinrst ", k=5 * n)))
        else:
            texts.append(" ".join("".join(rng.choices("abcdefghijklmnopqrstuvwxyzéüßñ", k=rng.randint(1, 12))) for _ in range(n)))
    return texts


@pytest.mark.parametrize("common", [0, 500])
def test_same_ids_as_tiktoken_and_back(spark, ranks, common):
    library = tiktoken.Encoding("own", pat_str=byte_pairs.WORD_PATTERN, mergeable_ranks=ranks, special_tokens={})
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, text, 1, "x") for i, text in enumerate(texts)], "doc_id long, text string, word int, ids string")
    encoded = byte_pairs.encode_texts(docs.repartition(3), ranks, common)
    for row in byte_pairs.decode_ids(encoded, ranks).collect():
        assert np.frombuffer(row.ids, "<u4").tolist() == library.encode_ordinary(texts[row.doc_id])
        assert bytes(row.decoded).decode() == texts[row.doc_id]


def test_merges_follow_ranks_even_when_a_merge_opens_a_lower_one():
    ranks = {bytes([i]): i for i in range(256)} | {b"bc": 300, b"abc": 260, b"ca": 270, b"cab": 256}
    library = tiktoken.Encoding("small", pat_str=r"(?s).+", mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(7)
    words = ["".join(rng.choices("abc", k=rng.randint(1, 12))) for _ in range(3000)]
    for word, ids in zip(words, byte_pairs.replay_merges([word.encode() for word in words], ranks), strict=True):
        if word.encode() not in ranks:
            assert ids == library.encode_ordinary(word)


def test_null_and_repeated_rows(spark, ranks):
    docs = spark.createDataFrame([(None, None), (7, "a b"), (7, "a b"), (None, "a b")], "doc_id long, text string")
    rows = byte_pairs.decode_ids(byte_pairs.encode_texts(docs, ranks), ranks).collect()
    assert sorted((row.doc_id or 0, bytes(row.decoded)) for row in rows) == [(0, b""), (0, b"a b"), (7, b"a b"), (7, b"a b")]
    assert byte_pairs.encode_texts(docs.limit(0), ranks).count() == 0
    gaps = spark.createDataFrame([(1, None), (2, b"")], "doc_id long, ids binary")
    assert {row.doc_id: row.decoded for row in byte_pairs.decode_ids(gaps, ranks).collect()} == {1: None, 2: b""}
