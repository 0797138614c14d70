"""Vectorised work on the bytes of many texts at once.

Spark hands Python workers Arrow batches of texts. These helpers treat the
texts of a batch as one byte array with offsets, so that words, lines and
n-grams of thousands of documents are found and hashed by a few NumPy calls.
Batches are cut to about a megabyte of text first, which bounds a task's memory
by the longest single text.

Hashes are 64-bit polynomials of the bytes, finished with a bit mixer.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20
BASES = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD1342543DE82EF95))
_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


class Texts(NamedTuple):
    """Texts ``i`` is ``data[offsets[i]:offsets[i + 1]]``; nulls are empty."""

    data: np.ndarray
    offsets: np.ndarray


class Pieces(NamedTuple):
    """Byte ranges found in texts, in order, and the text each lies in."""

    start: np.ndarray
    end: np.ndarray
    text: np.ndarray


def chunks(batches: Iterator[pa.RecordBatch], column: str, limit: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds at most ``limit`` bytes of text, or one text."""
    for batch in batches:
        offsets = texts_of(batch.column(column)).offsets
        low = 0
        while low < batch.num_rows:
            high = max(low + 1, int(np.searchsorted(offsets, offsets[low] + limit, "right")) - 1)
            yield batch.slice(low, high - low)
            low = high


def texts_of(column: pa.Array) -> Texts:
    """The bytes and offsets of a string column, without copying the text."""
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    if len(column) == 0:
        return Texts(np.zeros(0, np.uint8), np.zeros(1, np.int64))
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1]
    offsets = offsets.astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return Texts(data[offsets[0] : offsets[-1]], offsets - offsets[0])


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power_tables(which: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of a base and of its inverse modulo 2**64, at least ``n`` of each."""
    if which not in _powers or len(_powers[which][0]) < n:
        size = max(n, CHUNK_BYTES + 1)
        inverse = np.uint64(pow(int(BASES[which]), -1, 1 << 64))
        tables = []
        for factor in (BASES[which], inverse):
            steps = np.full(size, factor, np.uint64)
            steps[0] = 1
            tables.append(np.multiply.accumulate(steps))
        if size > CHUNK_BYTES + 1:  # one very long text: not worth keeping
            return tables[0], tables[1]
        _powers[which] = (tables[0], tables[1])
    return _powers[which]


class ByteHasher:
    """Hashes of any byte ranges of ``data``, after one pass over it."""

    def __init__(self, data: np.ndarray, which: int = 0):
        powers, self.inverse = _power_tables(which, len(data) + 1)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers[: len(data)], out=self.sums[1:])

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.inverse[start])


def byte_table(members: bytes) -> np.ndarray:
    """A 256-entry lookup that is true for the given byte values."""
    table = np.zeros(256, bool)
    table[list(members)] = True
    return table


def runs(texts: Texts, member: np.ndarray) -> Pieces:
    """Maximal runs of bytes for which ``member`` is true, never across texts."""
    n = len(texts.data)
    first = np.zeros(n + 1, bool)
    first[texts.offsets] = True
    before = np.concatenate(([False], member))
    after = np.concatenate((member, [False]))
    start = np.flatnonzero(after & (~before | first))
    end = np.flatnonzero(before & (~after | first))
    return Pieces(start, end, np.searchsorted(texts.offsets, start, "right") - 1)


def lines(texts: Texts) -> Pieces:
    """The parts of each text between newlines; an empty text has one empty line."""
    breaks = np.flatnonzero(texts.data == 10)
    start = np.concatenate((texts.offsets[:-1], breaks + 1))
    text = np.concatenate((np.arange(len(texts.offsets) - 1), np.searchsorted(texts.offsets, breaks, "right") - 1))
    order = np.lexsort((start, text))
    start, text = start[order], text[order]
    last = np.concatenate((text[1:] != text[:-1], [True])) if len(text) else np.zeros(0, bool)
    end = np.where(last, texts.offsets[text + 1], np.concatenate((start[1:] - 1, [0]))[: len(start)])
    return Pieces(start, end, text)


def count_in(mask: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """How often ``mask`` is true between consecutive ``bounds``."""
    sums = np.concatenate(([0], np.cumsum(mask, dtype=np.int64)))
    return sums[bounds[1:]] - sums[bounds[:-1]]


def word_bounds(words: Pieces, n_texts: int) -> np.ndarray:
    """Word numbers at which each text's words begin, with the total at the end."""
    return np.searchsorted(words.text, np.arange(n_texts + 1), "left")


def windows(hashes: np.ndarray, text: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of ``size`` consecutive words of one text, and its first word's number."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    inside = np.flatnonzero(text[:n] == text[size - 1 :])
    total = np.zeros(n, np.uint64)
    for k in range(size):
        total = total * BASES[1] + hashes[k : k + n]
    return mix(total[inside]), inside
