"""Pack documents into training sequences of several permitted lengths.

Documents are dealt into groups of bounded size, and each group is packed by
itself with best-fit decreasing: the longest pieces first, each into the open
sequence that it fills best. Where none has room, a new sequence is opened in
the permitted length that costs least for each token it can still take. When
all pieces are placed, every sequence shrinks to the shortest permitted length
that holds its contents.

Documents longer than the longest sequence are cut: each full part is a
sequence of its own, and the rest is packed. Nothing is dropped. Every document
takes one token more than its text, for the end mark, so null and empty texts
take one token.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxstreaks.llm.components import stored
from fxstreaks.llm.tokens import encoder

CAPACITIES = (512, 1024, 2048, 4096, 8192)
GROUP_PIECES = 50_000
SEQUENCE_COST = 64
ATTENTION_LENGTH = 16_384
BIN_SCHEMA = (
    "bin_id long, capacity long, used long, doc_ids array<long>, starts array<long>, lengths array<long>"
)


def sequence_cost(capacity: int) -> float:
    """Cost of training on one sequence: a fixed part, its length, and attention over its length."""
    return SEQUENCE_COST + capacity + capacity * capacity / ATTENTION_LENGTH


def pack(lengths: np.ndarray, capacities: tuple[int, ...] = CAPACITIES) -> list[tuple[int, int, list[int]]]:
    """(capacity, used, piece numbers) of each sequence for the pieces of one group."""
    capacities = tuple(sorted(capacities))
    order = np.argsort(-lengths, kind="stable").tolist()
    rest = int(lengths.sum())
    room: dict[int, list[int]] = {}  # open sequences by the tokens that they can still take
    rooms = 0  # bit r is set while room[r] has a sequence
    used: list[int] = []
    held: list[list[int]] = []
    for piece in order:
        need = int(lengths[piece])
        fits = rooms >> need
        if fits:
            left = need + (fits & -fits).bit_length() - 1
            where = room[left].pop()
            if not room[left]:
                rooms &= ~(1 << left)
        else:
            size = min((c for c in capacities if c >= need), key=lambda c: sequence_cost(c) / min(c, rest))
            left, where = size, len(used)
            used.append(0)
            held.append([])
        rest -= need
        used[where] += need
        held[where].append(piece)
        left -= need
        if left:
            room.setdefault(left, []).append(where)
            rooms |= 1 << left
    return [(next(c for c in capacities if c >= n), n, pieces) for n, pieces in zip(used, held, strict=True)]


def _lengths(vocabulary):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(vocabulary.value).encode
        for batch in batches:
            sizes = [len(encode(text or "")) // 4 + 1 for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sizes, pa.int64())], names=["doc_id", "n_tokens"])

    return count


def token_lengths(docs: DataFrame, vocabulary: str) -> DataFrame:
    """``doc_id`` and ``n_tokens`` (with the end mark) by the vocabulary file's content."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(_lengths(shared), "doc_id long, n_tokens long")


def _pack_group(capacities: tuple[int, ...]):
    def pack_rows(table: pa.Table) -> pa.Table:
        table = table.sort_by([("doc_id", "ascending"), ("start", "ascending"), ("length", "ascending")])
        ids, starts, lengths = (table.column(name) for name in ("doc_id", "start", "length"))
        bins = pack(lengths.to_numpy(), capacities)
        order = pa.array([piece for _, _, pieces in bins for piece in pieces], pa.int64())
        bounds = pa.array(np.concatenate(([0], np.cumsum([len(pieces) for _, _, pieces in bins]))), pa.int32())
        group = table.column("group")[0].as_py()
        return pa.table({
            "bin_id": pa.array((group << 32) + np.arange(len(bins))),
            "capacity": pa.array([capacity for capacity, _, _ in bins], pa.int64()),
            "used": pa.array([used for _, used, _ in bins], pa.int64()),
            **{name: pa.ListArray.from_arrays(bounds, column.combine_chunks().take(order))
               for name, column in (("doc_ids", ids), ("starts", starts), ("lengths", lengths))},
        })

    return pack_rows


def pack_documents(lengths: DataFrame, capacities: tuple[int, ...] = CAPACITIES) -> DataFrame:
    """One row per sequence for documents given as ``doc_id`` and ``n_tokens``.

    ``doc_ids``, ``starts`` and ``lengths`` list the pieces: the document, the
    first of its tokens in the sequence and their number. ``bin_id`` is unique.
    """
    longest = max(capacities)
    lengths = stored(lengths.select("doc_id", "n_tokens").where("n_tokens > 0"), "lengths")
    whole = F.floor(F.col("n_tokens") / longest)
    full = lengths.where(F.col("n_tokens") >= longest).select(
        "doc_id", F.explode(F.sequence(F.lit(0), whole - 1)).alias("part")
    ).select(
        (-1 - F.monotonically_increasing_id()).alias("bin_id"), F.lit(longest).cast("long").alias("capacity"),
        F.lit(longest).cast("long").alias("used"), F.array("doc_id").alias("doc_ids"),
        F.array(F.col("part") * longest).alias("starts"), F.array(F.lit(longest).cast("long")).alias("lengths"),
    )
    rest = lengths.select(
        "doc_id", (whole * longest).alias("start"), (F.col("n_tokens") % longest).alias("length")
    ).where("length > 0")
    groups = max(1, -(-lengths.count() // GROUP_PIECES))
    dealt = rest.withColumn("group", F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(groups)))
    return full.unionByName(dealt.groupBy("group").applyInArrow(_pack_group(capacities), BIN_SCHEMA))
