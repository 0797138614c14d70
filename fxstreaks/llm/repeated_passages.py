"""Remove byte strings that also occur earlier in the corpus.

A suffix array would sort every byte position of the corpus. Only positions
whose first 100 bytes repeat matter, so positions are grouped by hashes of ever
longer pieces around an anchor, and a position leaves as soon as its rank is
unique:

1. Every 100-byte string is assigned an anchor: the position of the smallest
   hash among its 32-byte strings. Equal strings have equal anchors, and one
   anchor serves about 35 neighbouring strings. Anchors are ranked by their
   first 32 bytes, and those with a unique rank are dropped.
2. The rest are ranked by the whole stretch of strings that they serve. Only the
   first occurrence of each stretch goes on, and all others are removed as a whole.
3. A 100-byte string reaches 34 bytes beyond its anchor on one side at least. So
   the anchors are ranked by 66 bytes to the left and to the right, and a side
   with a unique rank is dropped.
4. The sides of one rank meet in one task with their bytes, which compares their
   100-byte strings and so settles the ends of copied passages exactly. A rank with
   very many sides would overload a task, so its strings are ranked one by one.

Rows for single strings would outgrow the corpus many times. Therefore a side
travels as one row, and the copies of a stretch as none: the last step finds the
stretches of each text again and is told only which of them come first. Anchors
and sides are counted in packed lists of short hashes, and the texts are shuffled once for
both steps that need them.

Step 1 marks the repeated ranks in a bitmap of fixed size, which is broadcast
so that most positions are never shuffled. If the bitmap fills up on a very
large corpus, more positions pass, and the grouping still settles them.

Null texts are empty. Rows with the same ``doc_id`` and the same text are one
document. Rows that share an id only are ordered by a hash of their text, and
rows without an id come first.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxstreaks.llm.components import stored
from fxstreaks.llm.marks import is_marked, keep_marked, mark_hashes
from fxstreaks.llm.text_arrays import CHUNK_BYTES, ByteHasher, Texts, chunks, count_in, texts_of

MIN_BYTES = 100
ANCHOR_BYTES = 32
REACH = (MIN_BYTES - ANCHOR_BYTES) // 2
HASH_PART = np.uint64(0xFFFFFF << 40)
PLACE_PART = np.uint64((1 << 40) - 1)
CROWD = 5_000  # sides of one rank that a task compares at once
PART_BITS = 10  # hashes are counted in so many parts, by their first bits
LISTED_BITS = PART_BITS + 32  # and told apart by so many
HASHES_AT_ONCE = 1 << 18


def _lowest(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` consecutive values."""
    reach = 1
    while 2 * reach <= width:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    rest = width - reach
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


def _stretches(texts: Texts, hasher: ByteHasher) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """First start, number of starts, anchor and anchor hash of every stretch of strings with one anchor."""
    n = len(texts.data) - ANCHOR_BYTES + 1
    if len(texts.data) < MIN_BYTES:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    at = np.arange(n)
    hashes = hasher(at, at + ANCHOR_BYTES)
    anchor = _lowest((hashes & HASH_PART) | at.astype(np.uint64), MIN_BYTES - ANCHOR_BYTES + 1) & PLACE_PART
    inside = np.ones(len(texts.data) + 1, np.int8)
    for end in texts.offsets[1:]:
        inside[max(0, end - MIN_BYTES + 1) : end] = 0
    start = np.flatnonzero(inside[: len(anchor)])
    anchor = anchor[start].astype(np.int64)
    text = np.searchsorted(texts.offsets, start, "right")
    new = np.flatnonzero(np.concatenate(([True], (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1])))) if len(start) else start
    return start[new], np.diff(np.concatenate((new, [len(start)]))), anchor[new], hashes[anchor[new]]


def _packed(hashes: np.ndarray, copies: int) -> pa.RecordBatch:
    """One list of 32-bit hashes for each part, with at most so many copies of each."""
    hashes = np.sort(hashes >> np.uint64(64 - LISTED_BITS))
    hashes = hashes[np.concatenate((np.ones(min(copies, len(hashes)), bool), hashes[copies:] != hashes[:-copies]))]
    bounds = np.searchsorted(hashes, np.arange((1 << PART_BITS) + 1, dtype=np.uint64) << np.uint64(32))
    part = np.flatnonzero(np.diff(bounds))
    ends = np.concatenate((bounds[part], bounds[-1:])).astype(np.int32) * 4
    data = pa.Array.from_buffers(pa.binary(), len(part), [None, pa.py_buffer(ends), pa.py_buffer(hashes.astype(np.uint32))])
    return pa.RecordBatch.from_arrays([pa.array(part.astype(np.int32)), data], names=["part", "hashes"])


def _lists(found: Iterator[np.ndarray], copies: int) -> Iterator[pa.RecordBatch]:
    waiting: list[np.ndarray] = []
    for hashes in found:
        waiting.append(hashes)
        if sum(map(len, waiting)) >= HASHES_AT_ONCE:
            yield _packed(np.concatenate(waiting), copies)
            waiting = []
    if waiting:
        yield _packed(np.concatenate(waiting), copies)


def _anchor_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    texts = (texts_of(batch.column("text")) for batch in chunks(batches, "text"))
    return _lists((_stretches(some, ByteHasher(some.data))[3] for some in texts), 2)


def _rank_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return _lists((batch.column("rank").to_numpy().view(np.uint64) for batch in batches), CROWD + 1)


def _count_listed(lists: pa.Table) -> pa.Table:
    """The hashes that occur more than once in the lists of one part."""
    found = np.concatenate([np.frombuffer(data.as_py(), np.uint32) for data in lists.column("hashes")])
    hashes, n = np.unique(found, return_counts=True)
    part = np.uint64(lists.column("part")[0].as_py())
    hashes = ((part << np.uint64(32)) | hashes[n > 1].astype(np.uint64)) << np.uint64(64 - LISTED_BITS)
    return pa.table({"hash": hashes.view(np.int64), "n": n[n > 1]})


def _repeated(lists: DataFrame) -> DataFrame:
    """Repeated hashes, cut to their first ``LISTED_BITS``, and their number."""
    return lists.groupBy("part").applyInArrow(_count_listed, "hash long, n long")


def _repeated_stretches(repeats):
    """Stretches whose anchor may be repeated, with a hash of all their bytes and of either side.

    ``extent`` packs the start, the number of strings and the turn, in this order.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marks = repeats.value
        for batch in chunks(batches, "text"):
            texts = texts_of(batch.column("text"))
            start, count, place, anchor = _stretches(texts, ByteHasher(texts.data))
            passed = is_marked(marks, anchor)
            start, count, place, anchor = start[passed], count[passed], place[passed], anchor[passed]
            hasher = ByteHasher(texts.data, 1)
            whole = hasher(start, start + count - 1 + MIN_BYTES)
            turn = place - REACH  # strings that start up to here reach far to the left, and from here on to the right
            left = hasher(np.maximum(turn, start), place + ANCHOR_BYTES)
            right = hasher(place, np.minimum(place + ANCHOR_BYTES + REACH, start + count - 1 + MIN_BYTES))
            text = np.searchsorted(texts.offsets, start, "right") - 1
            yield pa.RecordBatch.from_arrays(
                [
                    *[pa.array(h.view(np.int64)) for h in (whole, left, right)],
                    batch.column("id").take(pa.array(text)),
                    batch.column("tie").take(pa.array(text)),
                    pa.array((start - texts.offsets[text] << 16) | (count << 8) | (turn - start + REACH)),
                ],
                names=["whole", "left", "right", "id", "tie", "extent"],
            )

    return find


def _side_bytes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each listed side with the bytes of all its strings."""
    for batch in chunks(batches, "text"):
        texts = texts_of(batch.column("text"))
        spans = batch.column("spans")
        text = np.repeat(np.arange(batch.num_rows), np.asarray(spans.value_lengths()))
        start, count, rank = (np.asarray(spans.flatten().field(k)) for k in ("start", "count", "rank"))
        length = count + MIN_BYTES - 1
        bounds = np.concatenate(([0], np.cumsum(length)))
        at = np.arange(bounds[-1]) + np.repeat(texts.offsets[text] + start - bounds[:-1], length)
        data = pa.Array.from_buffers(
            pa.binary(), len(text), [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(texts.data[at])]
        )
        yield pa.RecordBatch.from_arrays(
            [pa.array(rank), batch.column("id").take(pa.array(text)), batch.column("tie").take(pa.array(text)), pa.array(start), data],
            names=["rank", "id", "tie", "start", "bytes"],
        )


def _strings(sides: pa.RecordBatch | pa.Table) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Side number, start and two hashes of every 100-byte string of some sides."""
    column = sides.column("bytes")
    texts = texts_of(column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column)
    count = np.diff(texts.offsets) - MIN_BYTES + 1
    side = np.repeat(np.arange(len(count)), count)
    offset = np.arange(len(side)) - np.repeat(np.cumsum(count) - count, count)
    at = texts.offsets[side] + offset
    return side, sides.column("start").to_numpy()[side] + offset, [ByteHasher(texts.data, k)(at, at + MIN_BYTES) for k in range(2)]


def _single_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every 100-byte string of the sides, by two hashes."""
    for batch in chunks(batches, "bytes", CHUNK_BYTES // 8):
        side, start, hashes = _strings(batch)
        yield pa.RecordBatch.from_arrays(
            [*[pa.array(h.view(np.int64)) for h in hashes], *[batch.column(k).take(pa.array(side)) for k in ("id", "tie")], pa.array(start)],
            names=["hash_a", "hash_b", "id", "tie", "start"],
        )


def _later_strings(sides: pa.Table) -> pa.RecordBatch:
    """Runs of strings that start earlier in another place of ``sides``, which holds whole ranks."""
    side, start, hashes = _strings(sides)
    place = [start, *[sides.column(k).to_numpy()[side] for k in ("tie", "id")]]
    order = np.lexsort([*place, *hashes])
    changes = lambda columns: np.concatenate(([True], np.any([c[order][1:] != c[order][:-1] for c in columns], axis=0)))
    first = np.flatnonzero(changes(hashes))
    first = order[np.repeat(first, np.diff(np.concatenate((first, [len(order)]))))]
    later = np.zeros(len(order) + 1, bool)
    later[order] = np.any([c[order] != c[first] for c in place], axis=0)
    opens = np.concatenate(([True], side[1:] != side[:-1]))
    begin = np.flatnonzero(later[:-1] & (opens | ~np.concatenate(([False], later[:-2]))))
    end = np.flatnonzero(later[:-1] & (np.concatenate((opens[1:], [True])) | ~later[1:]))
    return pa.RecordBatch.from_arrays(
        [*[pa.array(c[begin]) for c in reversed(place)], pa.array(end - begin + 1)], names=["id", "tie", "start", "count"]
    )


def _compare_sides(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``_later_strings`` of sides that come sorted by rank."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        rank = batch.column("rank").to_numpy()
        last = int(np.searchsorted(rank, rank[-1]))  # the last rank may go on in the next batch
        if waiting and (last or waiting[-1].column("rank")[-1].as_py() != rank[0]):
            yield _later_strings(pa.Table.from_batches([*waiting, batch.slice(0, last)]))
            waiting = []
        elif last:
            yield _later_strings(pa.Table.from_batches([batch.slice(0, last)]))
        waiting.append(batch.slice(last))
    if waiting:
        yield _later_strings(pa.Table.from_batches(waiting))


def _cut(repeats):
    """Remove repeated stretches and the listed spans from each text's bytes; a span of no strings marks a first stretch."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marks = repeats.value
        for batch in chunks(batches, "text"):
            texts = texts_of(batch.column("text"))
            spans = batch.column("spans").fill_null([])
            text = np.repeat(np.arange(batch.num_rows), np.asarray(spans.value_lengths()))
            extent = np.asarray(spans.flatten())
            start, count = texts.offsets[text] + (extent >> 8), extent & 255
            first_stretch = np.zeros(len(texts.data) + 1, bool)
            first_stretch[start[count == 0]] = True
            stretch, strings, _, anchor = _stretches(texts, ByteHasher(texts.data))
            copied = is_marked(marks, anchor) & ~first_stretch[stretch]
            start = np.concatenate((start[count > 0], stretch[copied]))
            count = np.concatenate((count[count > 0], strings[copied]))
            change = np.zeros(len(texts.data) + 1, np.int64)
            np.add.at(change, start, 1)
            np.add.at(change, start + count - 1 + MIN_BYTES, -1)
            gone = np.cumsum(change[:-1]) > 0
            first = np.zeros(len(texts.data) + 1, bool)
            first[texts.offsets] = True
            opens = gone & (first[:-1] | ~np.concatenate(([False], gone))[:-1])
            removed = count_in(gone, texts.offsets)
            bounds = np.concatenate(([0], np.cumsum(np.diff(texts.offsets) - removed))).astype(np.int32)
            kept = pa.Array.from_buffers(
                pa.binary(), batch.num_rows, [None, pa.py_buffer(bounds), pa.py_buffer(texts.data[~gone])]
            )
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.diff(texts.offsets)), pa.array(removed),
                 pa.array(count_in(opens, texts.offsets)), kept],
                names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"],
            )

    return cut


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept`` (bytes), one row per input row.

    A byte goes if some 100-byte string that covers it also starts earlier, in a
    smaller ``doc_id`` or before it in the same text. ``kept`` joins the
    remaining bytes; a cut can fall inside a multi-byte character.
    """
    doc_id = F.col("doc_id").cast("long")
    ids_repeat = not docs.groupBy(doc_id.alias("id")).count().where("count > 1").isEmpty()
    texts = docs.select(
        doc_id.alias("doc_id"), F.coalesce(doc_id, F.lit(-(1 << 63))).alias("id"),
        (F.xxhash64("text") if ids_repeat else F.lit(0).cast("long")).alias("tie"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
    )
    lists = "part int, hashes binary"
    repeated = _repeated(texts.select("text").mapInArrow(_anchor_lists, lists))
    marks = docs.sparkSession.sparkContext.broadcast(mark_hashes(repeated))
    found = texts.select("id", "tie", "text").mapInArrow(
        _repeated_stretches(marks), "whole long, left long, right long, id long, tie long, extent long"
    )
    ranked = found.groupBy("whole", "left", "right").agg(F.min(F.struct("id", "tie", "extent")).alias("first"))
    extent = F.col("first.extent")
    stretches = stored(ranked.select(
        "first.id", "first.tie", F.shiftright(extent, 16).alias("start"),
        F.shiftright(extent, 8).bitwiseAND(255).alias("count"), (extent.bitwiseAND(255) - REACH).alias("turn"), "left", "right",
    ), "stretches")

    sides = stretches.select("id", "tie", F.explode(F.array(
        F.struct("start", F.least("count", F.col("turn") + 1).alias("count"), F.col("left").alias("rank")),
        F.struct(
            (F.col("start") + F.greatest("turn", F.lit(0))).alias("start"),
            (F.col("count") - F.greatest("turn", F.lit(0))).alias("count"), F.col("right").alias("rank"),
        ),
    )).alias("side")).select("id", "tie", "side.*").where("count > 0")
    shared = stored(_repeated(sides.select("rank").mapInArrow(_rank_lists, lists)), "ranks")
    crowded = stored(shared.where(F.col("n") > CROWD).select(F.col("hash").alias("listed")), "crowded-ranks")
    sides = keep_marked(sides.withColumn("hash", F.col("rank")), mark_hashes(shared)).withColumn(
        "listed", F.col("rank").bitwiseAND(F.lit(-1 << (64 - LISTED_BITS)))
    )

    def with_bytes(some: DataFrame, among: DataFrame) -> DataFrame:
        ends = some.groupBy("id", "tie").agg(F.collect_list(F.struct("start", "count", "rank")).alias("spans"))
        # With the columns that the last join reads, so that Spark shuffles the texts once for both.
        return among.join(ends, ["id", "tie"]).select(*texts.columns, "spans").mapInArrow(
            _side_bytes, "rank long, id long, tie long, start long, bytes binary"
        )

    span = "id long, tie long, start long, count long"
    later = with_bytes(sides.join(crowded, "listed", "left_anti"), texts).repartition("rank").sortWithinPartitions("rank").mapInArrow(_compare_sides, span)
    if not crowded.isEmpty():
        crowd = stored(sides.join(crowded, "listed", "left_semi"), "crowded-sides")
        place_hash = F.xxhash64("id", "tie").alias("hash")
        open_texts = keep_marked(texts.select("*", place_hash), mark_hashes(crowd.select(place_hash)))
        strings = stored(
            with_bytes(crowd, open_texts).mapInArrow(
                _single_strings, "hash_a long, hash_b long, id long, tie long, start long"
            ),
            "strings",
        )
        place = F.struct("id", "tie", "start")
        firsts = strings.groupBy("hash_a", "hash_b").agg(F.min(place).alias("first"), F.max(place).alias("last")).where("first < last")
        later = later.unionByName(strings.join(firsts, ["hash_a", "hash_b"]).where(place > F.col("first")).select(
            "id", "tie", "start", F.lit(1).cast("long").alias("count")
        ))
    spans = stretches.select("id", "tie", "start", F.lit(0).cast("long").alias("count")).unionByName(later).groupBy("id", "tie").agg(
        F.collect_list(F.shiftleft("start", 8).bitwiseOR(F.col("count"))).alias("spans")  # a side has under 70 strings
    )
    return texts.join(spans, ["id", "tie"], "left").select("doc_id", "text", "spans").mapInArrow(
        _cut(marks), "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"
    )
