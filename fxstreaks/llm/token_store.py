"""Token files with direct access to every token.

A token id is split into bytes, lowest first. Level 0 holds the first byte of
every id, and a bitmap beside it marks the ids that go on; level 1 holds their
next bytes, with a bitmap of its own, and so on. A rank directory counts the set
bits before every 512th position. The position of an id's next byte is the
number of set bits before it, so any token is read in a few steps and no block
is decoded.

A store is a Parquet folder with one row for each segment of consecutive
documents. Spark's writer commits it, so it lives on any file system and
survives lost executors. ``part`` and ``start`` order the segments.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxstreaks.llm.tokens import encoder

SEGMENT_TOKENS = 1 << 19
RANK_BITS = 512
STORE_SCHEMA = (
    "part int, start long, n_tokens long, doc_ids array<long>, lengths array<long>, "
    "levels array<struct<chunks: binary, more: binary, ranks: binary>>"
)


def encode_levels(ids: np.ndarray) -> list[dict[str, bytes]]:
    """The levels of a segment: byte chunks, continuation bitmap and rank directory."""
    levels = []
    while True:
        rest = ids >> np.uint32(8)
        more = rest > 0
        sums = np.concatenate(([0], np.cumsum(more, dtype=np.int64)))
        levels.append({
            "chunks": ids.astype(np.uint8).tobytes(),
            "more": np.packbits(more, bitorder="little").tobytes(),
            "ranks": sums[:-1:RANK_BITS].astype("<u4").tobytes(),
        })
        if not more.any():
            return levels
        ids = rest[more]


def token_at(levels: list[dict[str, bytes]], place: int) -> int:
    """The id at one position of a segment."""
    value = 0
    for k, level in enumerate(levels):
        value |= level["chunks"][place] << (8 * k)
        byte, bit = divmod(place, 8)
        if not level["more"][byte] >> bit & 1:
            break
        block = place // RANK_BITS
        before = int.from_bytes(level["ranks"][4 * block : 4 * block + 4], "little")
        bits = int.from_bytes(level["more"][block * RANK_BITS // 8 : byte + 1], "little")
        place = before + (bits & ((1 << (place - block * RANK_BITS)) - 1)).bit_count()
    return value


def decode_levels(levels: list[dict[str, bytes]]) -> np.ndarray:
    """All ids of a segment."""
    values = np.zeros(0, np.uint32)
    for level in reversed(levels):
        ids = np.frombuffer(level["chunks"], np.uint8).astype(np.uint32)
        if len(values):
            more = np.unpackbits(np.frombuffer(level["more"], np.uint8), count=len(ids), bitorder="little")
            ids[more.astype(bool)] |= values << np.uint32(8)
        values = ids
    return values


def _encode(vocabulary, end_id: int):
    end = end_id.to_bytes(4, "little")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(vocabulary.value).encode
        part, start = TaskContext.get().partitionId(), 0
        held: list[tuple[int, bytes]] = []
        size = 0

        def segment() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join([data for _, data in held]), "<u4")
            row = {
                "part": part, "start": start, "n_tokens": len(ids), "doc_ids": [doc for doc, _ in held],
                "lengths": [len(data) // 4 for _, data in held], "levels": encode_levels(ids),
            }
            return pa.RecordBatch.from_pylist([row], schema=SEGMENT)

        for batch in batches:
            docs = batch.column("doc_id").to_pylist()
            for doc, text in zip(docs, batch.column("text"), strict=True):
                data = encode(text.as_py() or "") + end
                if held and size + len(data) // 4 > SEGMENT_TOKENS:
                    yield segment()
                    start, size, held = start + size, 0, []
                held.append((doc, data))
                size += len(data) // 4
        if held:
            yield segment()

    return write


_LEVEL = pa.struct([("chunks", pa.binary()), ("more", pa.binary()), ("ranks", pa.binary())])
SEGMENT = pa.schema([
    ("part", pa.int32()), ("start", pa.int64()), ("n_tokens", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
    ("lengths", pa.list_(pa.int64())), ("levels", pa.list_(_LEVEL)),
])


def write_tokens(docs: DataFrame, vocabulary: str, path: str, end_id: int) -> None:
    """Encode every text, add ``end_id`` and write the ids in ascending ``doc_id`` order.

    ``vocabulary`` is the content of a vocabulary file. Null texts are empty.
    Rows without ``doc_id`` come first, and rows that share one are ordered by
    their text.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    ordered = texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(_encode(shared, end_id), STORE_SCHEMA).write.parquet(path)


def read_segments(spark: SparkSession, path: str) -> DataFrame:
    """The segments of a store, with ``start`` counted from the first token of the whole store.

    Only the number of tokens in each part is summed in one place: one row for
    each task that wrote the store.
    """
    segments = spark.read.schema(STORE_SCHEMA).parquet(path)
    parts = {row["part"]: row["n"] for row in segments.groupBy("part").agg(F.sum("n_tokens").alias("n")).collect()}
    before, rows = 0, []
    for part in sorted(parts):
        rows.append((part, before))
        before += parts[part]
    starts = spark.createDataFrame(rows, "part int, before long")
    return segments.join(F.broadcast(starts), "part").withColumn("start", F.col("start") + F.col("before")).drop("before")


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            data = memoryview(decode_levels(row["levels"]).astype("<u4").tobytes())
            lengths = np.array(row["lengths"], np.int64)
            ends = np.cumsum(lengths)
            sums = [zlib.crc32(data[4 * (end - n) : 4 * end]) for end, n in zip(ends.tolist(), lengths.tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(row["doc_ids"], pa.int64()), pa.array(row["start"] + ends - lengths), pa.array(lengths),
                 pa.array(sums, pa.int64())],
                names=["doc_id", "start", "n_tokens", "ids_crc32"],
            )


def stored_documents(segments: DataFrame) -> DataFrame:
    """Each stored document's ``doc_id``, ``start``, ``n_tokens`` and checksum, from the ids in the files.

    ``ids_crc32`` covers the ids as little-endian unsigned 32-bit integers.
    """
    return segments.select("start", "doc_ids", "lengths", "levels").mapInArrow(
        _documents, "doc_id long, start long, n_tokens long, ids_crc32 long"
    )
