"""Align the tokens of two tokenizers and score the links by how common they are.

Both tokenizers cover the same bytes, so their tokens are merged by where they
end. All texts of a batch advance in lockstep: NumPy arrays hold one pointer into
either token list for every text, long texts in several stretches. Each step
links the two current tokens, cuts where both end together, moves the pointers
behind and drops what is finished.

The cuts form groups: the smallest stretches that hold whole tokens of both
sides. Every token of a group is linked to all tokens of its other side. A pair
of ids counts the documents that link it anywhere. Pairs are counted within a
block of texts first, so a frequent pair sends one row for each block to the
corpus-wide sum, and each block gets the sums of its own pairs back.

Texts that are null or empty have no tokens. Neither have texts whose tokens on
one side don't spell the text, because that tokenizer changes it. Rows are
independent: repeated rows and repeated or null ids each keep their own result
and count as documents of their own. Other columns are ignored.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from fxstreaks.llm.byte_pairs import split_words
from fxstreaks.llm.components import stored
from fxstreaks.llm.text_arrays import chunks
from fxstreaks.llm.tokens import byte_letters

STRETCH_TOKENS = 256
KEPT_WORDS = 250_000


class TokenBytes(NamedTuple):
    """The bytes of every id of a vocabulary, joined, with each id's place and length."""

    data: np.ndarray
    start: np.ndarray
    length: np.ndarray

    @classmethod
    def of(cls, tokens: list[bytes]) -> TokenBytes:
        length = np.array([len(token) for token in tokens])
        return cls(np.frombuffer(b"".join(tokens), np.uint8), np.cumsum(length) - length, length)

    def spell(self, ids: np.ndarray) -> np.ndarray:
        """The bytes that ``ids`` stand for, in a row."""
        length = self.length[ids]
        shift = np.repeat(self.start[ids] - (np.cumsum(length) - length), length)
        return self.data[np.arange(len(shift)) + shift]


class ByteLevelSide:
    """Ids of a byte-level BPE vocabulary for texts with a space before them."""

    def __init__(self, vocabulary: str):
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.tokenizer.encode_special_tokens = True
        letters = byte_letters()
        self.letters = str.maketrans(dict(enumerate(letters)))
        values = {letter: byte for byte, letter in enumerate(letters)}
        added = {token["id"]: token["content"].encode() for token in json.loads(vocabulary).get("added_tokens", [])}
        names = self.tokenizer.get_vocab(with_added_tokens=True)
        tokens = [b""] * (max(names.values()) + 1)
        for name, i in names.items():
            tokens[i] = added[i] if i in added else bytes(map(values.__getitem__, name))
        self.tokens = TokenBytes.of(tokens)
        self.known: dict[str, bytes] = {}
        self.beyond_latin = re.compile("[ɐ-\U0010ffff]").search

    def _of_word(self, word: str) -> bytes:
        if word not in self.known:
            spelled = word.encode().decode("latin-1").translate(self.letters)
            self.known[word] = b"".join([token.id.to_bytes(4, "little") for token in self.tokenizer.model.tokenize(spelled)])
        return self.known[word]

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row and how many each has; Latin texts go word by word."""
        if len(self.known) > KEPT_WORDS:
            self.known.clear()
        ids = [
            np.array(self.tokenizer.encode(f" {text}", add_special_tokens=False).ids, "<u4").tobytes()
            if self.beyond_latin(text) else b"".join(map(self._of_word, split_words(f" {text}")))
            for text in texts
        ]
        return np.frombuffer(b"".join(ids), "<u4").astype(np.int64), np.array([len(found) // 4 for found in ids], np.int64)


class PieceSide:
    """Ids of a sentencepiece model, which puts a space before each text itself."""

    def __init__(self, model: bytes):
        self.model = SentencePieceProcessor(model_proto=model)
        pieces = [(self.model.id_to_piece(i), self.model.is_byte(i)) for i in range(len(self.model))]
        self.tokens = TokenBytes.of([
            bytes([int(piece[3:5], 16)]) if is_byte else piece.replace("▁", " ").encode() for piece, is_byte in pieces
        ])

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row and how many each has."""
        ids = self.model.encode(texts, num_threads=1)
        return np.array([*chain.from_iterable(ids)], np.int64), np.array([len(found) for found in ids], np.int64)


def merge_ends(a_ends: np.ndarray, b_ends: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, ...]:
    """Links and cuts of two token lists that cover the same bytes.

    ``a_ends`` and ``b_ends`` are the places where tokens end, and ``starts`` the
    tokens of the first list at which a pointer begins; each runs to the next.
    Returns the linked tokens of both sides, which overlap, and the cuts as
    numbers of tokens before them.
    """
    stop = np.concatenate((starts[1:], [len(a_ends)]))
    i = starts
    j = np.searchsorted(b_ends, np.where(starts > 0, a_ends[starts - 1], 0), "right")
    links, cuts = [], []
    while len(i):
        links.append((i, j))
        a, b = a_ends[i], b_ends[j]
        together = a == b
        cuts.append((i[together] + 1, j[together] + 1))
        i, j = i + (a <= b), j + (b <= a)
        going = i < stop
        if not going.all():
            i, j, stop = i[going], j[going], stop[going]
    merged = [np.concatenate(part) for part in (*zip(*links, strict=True), *zip(*cuts, strict=True))]
    return merged[0], merged[1], np.sort(merged[2]), np.sort(merged[3])


def _distinct(group: np.ndarray, ids: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct ids of each group and how often each occurs in it."""
    keys, times = np.unique(group * size + ids, return_counts=True)
    return keys // size, keys % size, times


def _wide_links(a: tuple[np.ndarray, ...], b: tuple[np.ndarray, ...]) -> tuple[np.ndarray, ...]:
    """All pairs of distinct ids within each group, with how many links each stands for."""
    groups = np.unique(a[0])
    b_first, b_count = np.searchsorted(b[0], groups), np.diff(np.searchsorted(b[0], np.append(groups, groups[-1:] + 1)))
    at = np.searchsorted(groups, a[0])
    width = b_count[at]
    left = np.repeat(np.arange(len(width)), width)
    right = np.arange(len(left)) - np.repeat(np.cumsum(width) - width - b_first[at], width)
    return a[0][left], a[1][left], b[1][right], a[2][left] * b[2][right]


class _Block:
    """Encodes and aligns the texts of one batch."""

    def __init__(self, vocabulary: str, model: bytes):
        self.a, self.b = ByteLevelSide(vocabulary), PieceSide(model)
        self.sizes = len(self.a.tokens.length), len(self.b.tokens.length)
        ends = (b",", b"|", b";")
        self.names = [b"%d%s" % (i, end) for i in range(max(self.sizes)) for end in ends]

    def _faithful(self, texts: list[str]) -> tuple[np.ndarray, ...]:
        """Joined ids of either side and their text's number, for texts that both sides spell."""
        asked = [k for k, text in enumerate(texts) if text]
        spelled = [b" " + texts[k].encode() for k in asked]
        kept = np.ones(len(asked), bool)
        sides = []
        for side in (self.a, self.b):
            ids, counts = side.encode([texts[k] for k in asked])
            data = side.tokens.spell(ids).tobytes()
            bounds = np.concatenate(([0], np.cumsum(side.tokens.length[ids])))[np.concatenate(([0], np.cumsum(counts)))].tolist()
            kept &= np.array([data[low:high] == text for low, high, text in zip(bounds, bounds[1:], spelled, strict=False)], bool)
            sides.append((ids, np.repeat(np.arange(len(asked)), counts)))
        places = np.array(asked, np.int64)
        return tuple(part for ids, text in sides for part in (ids[kept[text]], places[text[kept[text]]]))

    def _group_digests(self, a, b, a_group, b_group, texts: np.ndarray, n: int) -> list[str]:
        """SHA-256 of each text's groups, written as ids of both sides."""
        last = lambda group: np.append(group[1:] != group[:-1], True)
        side = np.concatenate((np.where(last(a_group), 1, 0), np.where(last(b_group), 2, 0)))
        order = np.argsort(np.concatenate((2 * a_group, 2 * b_group + 1)), kind="stable")
        parts = list(map(self.names.__getitem__, (3 * np.concatenate((a, b)) + side)[order].tolist()))
        bounds = np.searchsorted(texts[order], np.arange(n + 1)).tolist()
        return [
            hashlib.sha256(b"".join(parts[low:high])[:-1]).hexdigest() if high > low else ""
            for low, high in zip(bounds, bounds[1:], strict=False)
        ]

    def align(self, texts: list[str]) -> dict:
        n = len(texts)
        a, a_text, b, b_text = self._faithful(texts)
        count = lambda text, weights=None: np.bincount(text, weights, n).astype(np.int64)
        if len(a) == 0:
            nothing = np.zeros(0, np.int64)
            return {
                **dict.fromkeys(("n_a", "n_b", "n_groups", "n_links"), np.zeros(n, np.int64)), "groups_sha256": [""] * n,
                "a": nothing, "b": nothing, "n": nothing, "bounds": np.zeros(n + 1, np.int64), "pair": nothing, "times": nothing,
            }
        first = np.flatnonzero(np.append(True, a_text[1:] != a_text[:-1]))
        starts = np.union1d(first, np.arange(0, len(a), STRETCH_TOKENS))
        i, j, a_cut, b_cut = merge_ends(np.cumsum(self.a.tokens.length[a]), np.cumsum(self.b.tokens.length[b]), starts)
        a_group, b_group = np.searchsorted(a_cut, np.arange(len(a)), "right"), np.searchsorted(b_cut, np.arange(len(b)), "right")
        a_size, b_size = np.diff(a_cut, prepend=0), np.diff(b_cut, prepend=0)
        text = a_text[a_cut - 1]

        wide = (a_size > 1) & (b_size > 1)  # here some tokens of a group don't overlap
        near = ~wide[a_group[i]]
        i, j = i[near], j[near]
        in_a, in_b = wide[a_group], wide[b_group]
        more = _wide_links(_distinct(a_group[in_a], a[in_a], self.sizes[0]), _distinct(b_group[in_b], b[in_b], self.sizes[1]))
        pairs = self.sizes[0] * self.sizes[1]
        key = np.concatenate((a_text[i] * pairs + a[i] * self.sizes[1] + b[j], text[more[0]] * pairs + more[1] * self.sizes[1] + more[2]))
        times = np.concatenate((np.ones(len(i), np.int64), more[3]))
        order = np.argsort(key, kind="stable")
        key, times = key[order], times[order]
        new = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
        key, times = key[new], np.add.reduceat(times, new)
        pair, place, n_texts = np.unique(key % pairs, return_inverse=True, return_counts=True)
        return {
            "n_a": count(a_text), "n_b": count(b_text), "n_groups": count(text),
            "n_links": count(text, a_size * b_size),
            "groups_sha256": self._group_digests(a, b, a_group, b_group, np.concatenate((a_text, b_text)), n),
            "a": pair // self.sizes[1], "b": pair % self.sizes[1], "n": n_texts,
            "bounds": np.searchsorted(key // pairs, np.arange(n + 1)), "pair": place, "times": times,
        }


_LISTS = ("n_a", "n_b", "n_groups", "n_links")
_BLOCKS = (
    f"block long, doc_id array<long>, {', '.join(f'{name} array<long>' for name in _LISTS)}, groups_sha256 array<string>, "
    "a array<int>, b array<int>, n array<int>, bounds array<long>, pair binary, times binary"
)


def _row(values: dict) -> pa.RecordBatch:
    """One row that holds each value whole."""
    listed = lambda v, kind: pa.ListArray.from_arrays(pa.array([0, len(v)], pa.int32()), pa.array(v, kind))
    columns = {
        "block": pa.array([values["block"]], pa.int64()), "doc_id": listed(values["doc_id"], pa.int64()),
        **{name: listed(values[name], pa.int64()) for name in _LISTS}, "groups_sha256": listed(values["groups_sha256"], pa.string()),
        **{name: listed(values[name].astype(np.int32), pa.int32()) for name in ("a", "b", "n")}, "bounds": listed(values["bounds"], pa.int64()),
        "pair": pa.array([values["pair"].astype("<u4").tobytes()]), "times": pa.array([values["times"].astype("<u8").tobytes()]),
    }
    return pa.RecordBatch.from_arrays(list(columns.values()), names=list(columns))


def _align(shared):
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, number = _Block(*shared.value), TaskContext.get().partitionId() << 32
        for batch in chunks(batches, "text"):
            found = block.align(batch.column("text").to_pylist())
            yield _row({"block": number, "doc_id": batch.column("doc_id"), **found})
            number += 1

    return align


def _score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up each document's links with the corpus-wide counts of their pairs."""
    for batch in batches:
        for k in range(batch.num_rows):
            row = {name: batch.column(name)[k] for name in batch.schema.names}
            pair, times = np.frombuffer(row["pair"].as_py(), "<u4"), np.frombuffer(row["times"].as_py(), "<u8").astype(np.int64)
            place, total, best = (np.asarray(row["sums"].values.field(name)) for name in ("place", "total", "best"))
            totals, bests = np.zeros(len(place), np.int64), np.zeros(len(place), np.int64)
            totals[place], bests[place] = total, best
            sums = lambda values: np.diff(np.concatenate(([0], np.cumsum(values[pair] * times)))[np.asarray(row["bounds"].values)])
            yield pa.RecordBatch.from_arrays(
                [row[name].values for name in ("doc_id", *_LISTS)] + [pa.array(sums(bests)), pa.array(sums(totals)), row["groups_sha256"].values],
                names=["doc_id", *_LISTS, "n_best", "count_sum", "groups_sha256"],
            )


def align_tokens(docs: DataFrame, vocabulary: str, model: bytes) -> DataFrame:
    """One row for each document: its tokens on both sides, groups, links and their scores.

    ``vocabulary`` is the content of a byte-level BPE file of the ``tokenizers``
    library, ``model`` that of a sentencepiece model. ``n_best`` counts the links
    whose pair occurs in as many documents as any pair of the same first id, and
    ``count_sum`` adds up the documents of all links' pairs.
    """
    shared = docs.sparkSession.sparkContext.broadcast((vocabulary, model))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    blocks = stored(texts.mapInArrow(_align(shared), _BLOCKS), "aligned-blocks")
    pairs = blocks.select("block", F.posexplode(F.arrays_zip("a", "b", "n")).alias("place", "pair")).select("block", "place", "pair.*")
    totals = pairs.groupBy("a", "b").agg(F.sum("n").alias("total"))
    scored = totals.withColumn("best", (F.col("total") == F.max("total").over(Window.partitionBy("a"))).cast("int"))
    sums = pairs.join(scored, ["a", "b"]).groupBy("block").agg(F.collect_list(F.struct("place", "total", "best")).alias("sums"))
    none = F.array().cast("array<struct<place: int, total: bigint, best: int>>")
    return blocks.drop("a", "b", "n").join(sums, "block", "left").withColumn("sums", F.coalesce("sums", none)).mapInArrow(
        _score, "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"
    )
