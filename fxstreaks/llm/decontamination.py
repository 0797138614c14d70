"""Find and remove benchmark passages in training documents.

The benchmark's word windows are hashed into a sorted set and broadcast. Each
task slides a window over its documents' words, looks the hashes up and
compares the words of every hit, so a hash collision never marks a word.

A broadcast set is built from at most ``block_bytes`` of benchmark text. A
larger benchmark is cut into blocks, and the documents pass through one scan
for each block. They are stored in between, so only one block is in memory at a
time and every item is searched.

Words are runs of ASCII letters (in either case), digits and all non-ASCII
characters. Null texts have no words. A benchmark item of fewer than ``size``
words is one window by itself; one without words is skipped. The passages of an
item without an id are hit like all others, but no id is listed for them.
Repeated rows are scanned one by one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from fxstreaks.llm.components import stored
from fxstreaks.llm.text_arrays import (
    ByteHasher,
    Pieces,
    Texts,
    byte_table,
    chunks,
    count_in,
    runs,
    texts_of,
    windows,
    word_bounds,
)

WINDOW_WORDS = 10
BLOCK_BYTES = 4 << 20
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
WORD = byte_table(bytes(range(0x30, 0x3A)) + bytes(range(0x61, 0x7B)) + bytes(range(0x80, 0x100)))


class WindowSet(NamedTuple):
    """Windows of one length, sorted by hash; ``start:end`` locates each in ``text``."""

    hashes: np.ndarray
    item: np.ndarray
    start: np.ndarray
    end: np.ndarray


class Block(NamedTuple):
    """The windows of some benchmark items, by length, over their normalised text."""

    items: list[str | None]
    text: bytes
    sets: dict[int, WindowSet]


def _words(texts: Texts) -> tuple[np.ndarray, Pieces, np.ndarray]:
    data = LOWER[texts.data]
    words = runs(Texts(data, texts.offsets), WORD[data])
    return data, words, ByteHasher(data)(words.start, words.end)


def _spaced(data: bytes, starts: np.ndarray, ends: np.ndarray) -> bytes:
    return b" ".join(data[s:e] for s, e in zip(starts.tolist(), ends.tolist(), strict=True))


def build_block(rows: list[tuple[str | None, str]], size: int) -> Block:
    """Hash the windows of a bounded list of (item id, text)."""
    items = [item for item, _ in rows]
    texts = texts_of(pa.array([text for _, text in rows], pa.string()))
    data, words, hashes = _words(texts)
    # Normalised text: the words separated by one space.
    length = words.end - words.start
    at = np.concatenate(([0], np.cumsum(length + 1)))
    sizes = np.diff(word_bounds(words, len(items)))
    sets = {}
    for n in sorted({min(size, int(k)) for k in sizes if k}):
        found, first = windows(hashes, words.text, n)
        if n < size:
            whole = sizes[words.text[first]] == n
            found, first = found[whole], first[whole]
        order = np.argsort(found, kind="stable")
        found, first = found[order], first[order]
        sets[n] = WindowSet(found, words.text[first], at[first], at[first + n] - 1)
    return Block(items, _spaced(data.tobytes(), words.start, words.end), sets)


def _find(block: Block, data: bytes, words: Pieces, hashes: np.ndarray) -> tuple[np.ndarray, list[tuple[int, int]]]:
    """Which words lie in benchmark windows, and (text, item) pairs."""
    hit = np.zeros(len(words.start), bool)
    pairs = set()
    for n, wanted in block.sets.items():
        found, first = windows(hashes, words.text, n)
        low = np.searchsorted(wanted.hashes, found, "left")
        near = np.flatnonzero(wanted.hashes[np.minimum(low, len(wanted.hashes) - 1)] == found)
        for w, k in zip(first[near].tolist(), low[near].tolist(), strict=True):
            window = _spaced(data, words.start[w : w + n], words.end[w : w + n])
            value = wanted.hashes[k]
            while k < len(wanted.hashes) and wanted.hashes[k] == value:
                if block.text[wanted.start[k] : wanted.end[k]] == window:
                    hit[w : w + n] = True
                    pairs.add((int(words.text[w]), int(wanted.item[k])))
                k += 1
    return hit, sorted(pairs)


def _lists(values: np.ndarray | list, bounds: np.ndarray, kind: pa.DataType) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(values, kind))


def _scanner(block, cut: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Scan documents for one broadcast block; ``cut`` removes all words hit so far."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "text"):
            texts = texts_of(batch.column("text"))
            data, words, hashes = _words(texts)
            bounds = word_bounds(words, batch.num_rows)
            hit, pairs = _find(block.value, data.tobytes(), words, hashes)
            earlier = batch.column("hit_words")
            owner = np.repeat(np.arange(batch.num_rows), np.asarray(earlier.value_lengths()))
            hit[bounds[owner] + np.asarray(earlier.flatten())] = True
            items = batch.column("items").to_pylist()
            for text, item in pairs:
                if block.value.items[item] is not None:
                    items[text].append(block.value.items[item])
            at = np.flatnonzero(hit)
            text = _without(texts, words, hit) if cut else batch.column("text")
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc"),
                    text,
                    pa.array(np.diff(bounds), pa.int64()),
                    _lists(at - bounds[words.text[at]], np.searchsorted(at, bounds), pa.int64()),
                    pa.array(items, pa.list_(pa.string())),
                ],
                names=["doc", "text", "n_words", "hit_words", "items"],
            )

    return scan


def _without(texts: Texts, words: Pieces, hit: np.ndarray) -> pa.Array:
    """The texts without each run of hit words and what stands between them."""
    change = np.zeros(len(texts.data) + 1, np.int32)
    same = np.concatenate((hit[1:] & hit[:-1] & (words.text[1:] == words.text[:-1]), [False]))[: len(hit)]
    end = np.where(same, np.concatenate((words.start[1:], [0]))[: len(hit)], words.end)
    np.add.at(change, words.start[hit], 1)
    np.add.at(change, end[hit], -1)
    keep = np.cumsum(change[:-1]) == 0
    offsets = np.concatenate(([0], np.cumsum(count_in(keep, texts.offsets))))
    return pa.StringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(texts.data[keep])
    )


def _scan(docs: DataFrame, doc: Column, benchmark: DataFrame, size: int, block_bytes: int, cut: bool) -> DataFrame:
    items = benchmark.select(
        F.col("item_id").cast("string").alias("item_id"), F.col("text").cast("string").alias("text")
    ).where("text IS NOT NULL").distinct()
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_blocks = max(1, -(-total // block_bytes))
    rows = docs.select(
        doc.alias("doc"), F.col("text").cast("string").alias("text"), F.lit(0).cast("long").alias("n_words"),
        F.expr("cast(array() AS array<bigint>)").alias("hit_words"),
        F.expr("cast(array() AS array<string>)").alias("items"),
    )
    schema = StructType([
        rows.schema["doc"], StructField("text", StringType()), StructField("n_words", LongType()),
        StructField("hit_words", ArrayType(LongType())), StructField("items", ArrayType(StringType())),
    ])
    context = docs.sparkSession.sparkContext
    part = F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks))
    for k in range(n_blocks):
        block = context.broadcast(build_block([tuple(r) for r in items.where(part == k).collect()], size))
        rows = rows.mapInArrow(_scanner(block, cut and k == n_blocks - 1), schema)
        if k < n_blocks - 1:
            rows = stored(rows, "scanned")
            block.unpersist()
    return rows


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, size: int = WINDOW_WORDS, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """For every document: ``doc_id``, ``n_words``, ``hit_words`` (word numbers) and ``items`` (ids as strings)."""
    found = _scan(docs, F.col("doc_id"), benchmark, size, block_bytes, cut=False)
    return found.select(
        F.col("doc").alias("doc_id"), "n_words", "hit_words", F.array_sort(F.array_distinct("items")).alias("items")
    )


def remove_leaks(
    docs: DataFrame, benchmark: DataFrame, size: int = WINDOW_WORDS, block_bytes: int = BLOCK_BYTES,
    drop_documents: bool = False,
) -> DataFrame:
    """``docs`` with leaked passages cut out of ``text``, or without the leaking documents.

    Documents that hold nothing but leaked words are dropped either way.
    Clean documents are returned unchanged.
    """
    others = [name for name in docs.columns if name != "text"]
    doc = F.struct(F.col("text").isNull().alias("no_text"), F.struct(F.lit(0), *[F.col(f"`{n}`") for n in others]).alias("row"))
    found = _scan(docs, doc, benchmark, size, block_bytes, cut=not drop_documents)
    n_hit = F.size("hit_words")
    kept = found.where(n_hit == 0 if drop_documents else (n_hit == 0) | (n_hit < F.col("n_words")))
    text = F.when(~F.col("doc.no_text"), F.col("text")).alias("text")
    return kept.select(*[text if name == "text" else F.col(f"doc.row.`{name}`") for name in docs.columns])
