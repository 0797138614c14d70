"""Token alignment against a plain version that compares every two tokens of a group."""

from __future__ import annotations

import hashlib
import os
import random
from bisect import bisect_left
from collections import Counter
from itertools import accumulate
from pathlib import Path

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from fxstreaks.llm import alignment
from fxstreaks.llm.tokens import byte_letters


@pytest.fixture(scope="module")
def files() -> tuple[str, bytes]:
    folder = Path(os.environ["TOKENIZER_DIR"])
    return (folder / "byte_bpe_50k.json").read_text(encoding="utf-8"), (folder / "piece_bpe_32k.model").read_bytes()


def made_up_texts() -> list[str | None]:
    rng = random.Random(3)
    texts = [None, "", " ", "a", "<|endoftext|> x", "<s> <0x41>", "a▁b", "x\x00y\x1f", "ab" * 900, " " * 3001, "é" * 700, "=-" * 999, "日本語" * 30]
    for k in range(120):
        n = rng.randint(0, 300)
        if k % 3:
            texts.append(" ".join("".join(rng.choices("abcdefghijklmnoprstuvwyéüß", k=rng.randint(1, 12))) for _ in range(n)))
        else:
            texts.append("".join(chr(rng.choice([rng.randint(0, 0x2FF), rng.randint(0x300, 0xD7FF)])) for _ in range(n // 5)))
    return texts + texts[:20]


def plain_groups(text: str, tokenizer: Tokenizer, model: SentencePieceProcessor) -> list[tuple[list[int], list[int]]]:
    values = {letter: byte for byte, letter in enumerate(byte_letters())}
    a = tokenizer.encode(f" {text}", add_special_tokens=False).ids
    b = model.encode(text)
    spelled = (
        [bytes(values[c] for c in tokenizer.id_to_token(i)) for i in a],
        [bytes([int(model.id_to_piece(i)[3:5], 16)]) if model.is_byte(i) else model.id_to_piece(i).replace("▁", " ").encode() for i in b],
    )
    if not text or any(b"".join(side) != f" {text}".encode() for side in spelled):
        return []
    ends = [list(accumulate(map(len, side))) for side in spelled]
    cuts = sorted(set(ends[0]) & set(ends[1]))
    groups = [([], []) for _ in cuts]
    for side, ids in enumerate((a, b)):
        for end, i in zip(ends[side], ids, strict=True):
            groups[bisect_left(cuts, end)][side].append(i)
    return groups


def test_alignment_matches_a_plain_version(spark, files):
    tokenizer, model = Tokenizer.from_str(files[0]), SentencePieceProcessor(model_proto=files[1])
    tokenizer.encode_special_tokens = True
    texts = made_up_texts()
    groups = [plain_groups(text or "", tokenizer, model) for text in texts]
    links = [Counter((x, y) for a, b in found for x in a for y in b) for found in groups]
    total = Counter(pair for found in links for pair in found)
    best: dict[int, int] = {}
    for (a, _), n in total.items():
        best[a] = max(best.get(a, 0), n)
    want = {}
    for i, found in enumerate(groups):
        written = ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in found)
        want[i] = (
            i, sum(len(a) for a, _ in found), sum(len(b) for _, b in found), len(found), sum(links[i].values()),
            sum(n for pair, n in links[i].items() if total[pair] == best[pair[0]]), sum(n * total[pair] for pair, n in links[i].items()),
            hashlib.sha256(written.encode()).hexdigest() if found else "",
        )
    docs = spark.createDataFrame([(i, text, 1, "x") for i, text in enumerate(texts)], "doc_id long, text string, block int, pair string")
    got = {row.doc_id: tuple(row) for row in alignment.align_tokens(docs.repartition(3), *files).collect()}
    assert got == want


def test_rows_with_odd_ids_and_empty_tables(spark, files):
    docs = spark.createDataFrame([(None, "one two"), (7, "one two"), (7, "one two"), (None, None)], "doc_id long, text string")
    rows = alignment.align_tokens(docs, *files).collect()
    assert sorted((row.doc_id or 0, row.n_links, row.count_sum) for row in rows) == [(0, 0, 0), (0, 2, 6), (7, 2, 6), (7, 2, 6)]
    assert alignment.align_tokens(docs.limit(0), *files).count() == 0
