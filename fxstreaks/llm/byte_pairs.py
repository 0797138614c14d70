"""Encode and decode texts with byte-level BPE ranks by replaying the merges over a whole corpus.

Encoding word by word repeats the same merges for every copy of a word. Here all
distinct words are merged together: an inverted index lists the places of every
mergeable pair of tokens, the merges are applied in rank order at all their
places, and only the neighbours of a merged pair are looked up again.

1. Spark counts the words of all texts. The most frequent ones, a table of
   bounded size, are merged once for the corpus and broadcast.
2. The remaining words are rare. Each task merges those of a block of texts
   together and keeps them for the blocks that follow.

Within a word, the pair of lowest rank is merged first and the leftmost of
equal ones before the others, and a word that is a token by itself is not
merged, as the tiktoken library does it. Null texts are empty: they have no ids.
Rows are independent, so repeated rows, repeated ids and null ids keep their
own results. Other columns are ignored.
"""

from __future__ import annotations

import base64
import re
import unicodedata
from collections import Counter
from collections.abc import Iterable, Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxstreaks.llm.text_arrays import chunks

WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
COMMON_WORDS = 1 << 17
COMMON_WORD_CHARS = 32
KEPT_WORDS = 400_000
_NONE = 1 << 40


def parse_ranks(content: bytes) -> dict[bytes, int]:
    """Ranks by token, from the lines of a rank file: base64 of the token, a space and its rank."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines())}


def replay_merges(words: list[bytes], ranks: dict[bytes, int]) -> list[list[int]]:
    """The token ids of every word, with all words merged together.

    The words lie in one buffer with a stop after each. A token is known by its
    first byte's place; ``after`` and ``before`` link the tokens, and a stop has
    no ``after``.
    """
    data = b"\0".join([*words, b""])
    size = len(data)
    stops = np.cumsum([len(word) + 1 for word in words], dtype=np.int64) - 1
    links = np.arange(1, size + 1)
    links[stops] = 0
    after, before = links.tolist(), list(range(-1, size - 1))

    two = np.full(1 << 16, _NONE)
    for token, rank in ranks.items():
        if len(token) == 2:
            two[token[0] << 8 | token[1]] = rank
    codes = np.frombuffer(data, np.uint8).astype(np.int64)
    first = np.full(size, _NONE)
    first[:-1] = two[codes[:-1] << 8 | codes[1:]]
    first[stops] = _NONE
    first[stops[stops > 0] - 1] = _NONE
    pair = first.tolist()
    order = np.argsort(first, kind="stable")[: int((first < _NONE).sum())]
    found, starts = np.unique(first[order], return_index=True)
    places = dict(zip(found.tolist(), map(np.ndarray.tolist, np.split(order, starts[1:])), strict=False)) if len(found) else {}
    waiting = list(places)
    heapify(waiting)
    rank_of = ranks.get

    def note(rank: int, at: int) -> None:
        if rank in places:
            places[rank].append(at)
        else:
            places[rank] = [at]
            heappush(waiting, rank)

    while waiting:
        rank = heappop(waiting)
        turn = sorted(places.pop(rank))
        for done, at in enumerate(turn, 1):
            if pair[at] != rank:
                continue
            middle = after[at]
            end = after[middle]
            after[at], before[end], pair[middle] = end, at, _NONE
            far = after[end]
            right = pair[at] = rank_of(data[at:far], _NONE) if far else _NONE
            if right < _NONE:
                note(right, at)
            left, left_at = _NONE, before[at]
            if after[left_at]:
                left = pair[left_at] = rank_of(data[left_at:end], _NONE)
                if left < _NONE:
                    note(left, left_at)
            if (left < rank or right < rank) and done < len(turn):  # the new pair comes before the other places
                for other in turn[done:]:
                    note(rank, other)
                break

    ids, at = [], 0
    for stop in stops.tolist():
        word = []
        while at < stop:
            end = after[at]
            word.append(ranks[data[at:end]])
            at = end
        ids.append(word)
        at = stop + 1
    return ids


def _latin_pattern() -> str:
    """The split pattern for texts of characters below U+0250, with its classes spelled out."""
    members = {kind: "".join(chr(c) for c in range(0x250) if unicodedata.category(chr(c))[0] == kind) for kind in "LN"}
    letters, numbers, spaces = members["L"], members["N"], "\t-\r \x85\xa0"
    return (
        f"'s|'t|'re|'ve|'m|'ll|'d| ?[{letters}]+| ?[{numbers}]+| ?[^{spaces}{letters}{numbers}]+"
        f"|[{spaces}]+(?![^{spaces}])|[{spaces}]+"
    )


class _Splitter:
    """Splits texts into words with the character classes of the tiktoken library.

    Latin texts take the faster ``re`` module. The ``regex`` module may know
    characters of a newer Unicode version: they are shown to the pattern as a
    symbol, and the words are cut from the text itself.
    """

    def __init__(self):
        known = regex.compile(r"[\p{L}\p{N}]")
        ours = known.findall("".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)])))
        classes = tiktoken.Encoding(
            "letters and numbers", pat_str=known.pattern, mergeable_ranks={bytes([i]): i for i in range(256)}, special_tokens={}
        )
        newer = set(ours).difference(bytes(classes.encode_ordinary("".join(ours))).decode())
        self.stand_ins = dict.fromkeys(map(ord, newer), "•")
        self.find = regex.compile(WORD_PATTERN).findall
        self.find_latin = re.compile(_latin_pattern()).findall
        self.beyond_latin = re.compile("[\u0250-\U0010ffff]").search

    def __call__(self, text: str) -> list[str]:
        if not self.beyond_latin(text):
            return self.find_latin(text)
        shown = text.translate(self.stand_ins)
        words = self.find(shown)
        if shown == text:
            return words
        ends = np.cumsum([len(word) for word in words]).tolist()
        return [text[start:end] for start, end in zip([0, *ends], ends, strict=False)]


_splitter: list[_Splitter] = []


def split_words(text: str) -> list[str]:
    """The matches of the split pattern, which cover the whole text."""
    if not _splitter:
        _splitter.append(_Splitter())
    return _splitter[0](text)


def _word_ids(words: Iterable[str], ranks: dict[bytes, int]) -> dict[str, bytes]:
    """Ids of distinct words as little-endian unsigned 32-bit integers."""
    known, merged = {}, []
    for word in words:
        rank = ranks.get(word.encode())
        if rank is None:
            merged.append(word)
        else:
            known[word] = rank.to_bytes(4, "little")
    if merged:
        ids = replay_merges([word.encode() for word in merged], ranks)
        sizes = np.cumsum([4 * len(word) for word in ids]).tolist()
        joined = np.fromiter((i for word in ids for i in word), "<u4").tobytes()
        known.update((word, joined[a:b]) for word, a, b in zip(merged, [0, *sizes], sizes, strict=False))
    return known


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words with their counts, summed over as many texts as fit."""
    counts: Counter[str] = Counter()

    def rows() -> pa.RecordBatch:
        out = pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], names=["word", "n"])
        counts.clear()
        return out

    for batch in chunks(batches, "text"):
        for text in batch.column("text").to_pylist():
            counts.update(word for word in split_words(text) if len(word) <= COMMON_WORD_CHARS)
        if len(counts) > KEPT_WORDS:
            yield rows()
    yield rows()


def common_words(docs: DataFrame, ranks: dict[bytes, int], limit: int = COMMON_WORDS) -> dict[str, bytes]:
    """Ids of the ``limit`` most frequent words of up to 32 characters, which bounds the table's size."""
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            known = _word_ids(batch.column("word").to_pylist(), shared.value)
            yield pa.RecordBatch.from_arrays([pa.array(known.keys(), pa.string()), pa.array(known.values(), pa.binary())], names=["word", "ids"])

    texts = docs.select(F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    words = texts.mapInArrow(_counted, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")).where("n > 1")
    top = words.orderBy(F.desc("n"), "word").limit(limit).select("word")
    found = top.repartition("word").mapInArrow(merge, "word string, ids binary").toArrow()
    return dict(zip(found["word"].to_pylist(), found["ids"].to_pylist(), strict=True))


def encode_texts(docs: DataFrame, ranks: dict[bytes, int], limit: int = COMMON_WORDS) -> DataFrame:
    """``doc_id`` and ``ids`` (little-endian unsigned 32-bit integers, binary) of every text.

    ``limit`` bounds the table of words that are merged for the whole corpus at
    once; it changes the speed and never the ids.
    """
    shared = docs.sparkSession.sparkContext.broadcast((ranks, common_words(docs, ranks, limit)))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks, common = shared.value
        known = dict(common)
        for batch in chunks(batches, "text"):
            texts = [split_words(text) for text in batch.column("text").to_pylist()]
            words = set().union(*texts)
            if len(known) + len(words) > len(common) + KEPT_WORDS:
                known = dict(common)
            known.update(_word_ids(words.difference(known), ranks))
            ids = [b"".join(map(known.__getitem__, found)) for found in texts]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(ids, pa.binary())], names=["doc_id", "ids"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    return texts.mapInArrow(encode, "doc_id long, ids binary")


def decode_ids(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``encoded`` with ``decoded``, the bytes that its ``ids`` stand for; null ids stay null."""
    shared = encoded.sparkSession.sparkContext.broadcast(ranks)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = {rank: token for token, rank in shared.value.items()}
        for batch in chunks(batches, "ids"):
            texts = [
                None if ids is None else b"".join(map(tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))
                for ids in batch.column("ids").to_pylist()
            ]
            yield batch.append_column("decoded", pa.array(texts, pa.binary()))

    schema = encoded.schema.simpleString()[len("struct<"):-1]
    return encoded.mapInArrow(decode, f"{schema},decoded:binary")
