"""Near-duplicate documents by an inverted join on MinHash coordinates.

A document is the set of its five-word shingles. Two documents are linked when
their sets' Jaccard similarity is 0.75 or more, and the groups are the connected
components of these links.

1. Each text gets a sketch of 128 minimum hashes. Documents with equal sets
   form one class, and only its smallest ``doc_id`` goes on.
2. The first 32 coordinates are posted: one row for each (coordinate, value).
   Linked documents agree on at least 13 of them in all but about one case in
   100,000 at the threshold, and far fewer above it. So two of them must meet
   in one of their 20 rarest postings (the prefix), and the others are skipped.
   Values that many unrelated documents share, such as those of a licence text,
   are seldom among the rarest.
3. Within a posting list, sketches count the collisions on all coordinates.
   First, documents are tied to a few leaders, so a group of copies gives one
   candidate for each copy and not one for each pair. Most lists then hold one
   component and are done.
4. In the others, documents outside the list's main component are compared with
   the other components on their full shingle sets, unless their sketches agree
   on fewer than 74 coordinates (at a similarity of 0.75, about 6 cases in a
   million). A link merges two components at once, so each document adds at most
   one link for each component that it joins.

Every candidate is confirmed on the full shingle sets.

Long lists are split into shards. The documents outside the main component are
split too, and each of their shards meets each shard of the list in a block of
its own, so no block grows with the list. Words are separated by ASCII white space,
with A-Z in lower case. A text of one to four words is one shingle. Null and
empty texts have no shingles and are linked with nothing. Rows that share a
``doc_id`` are one document with several texts. A row without ``doc_id`` only
joins the group of documents with the same shingles.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxstreaks.llm.components import connected_components, relabel, stored
from fxstreaks.llm.marks import keep_marked, mark_hashes
from fxstreaks.llm.text_arrays import (
    BASES,
    ByteHasher,
    Texts,
    byte_table,
    chunks,
    mix,
    runs,
    texts_of,
    windows,
    word_bounds,
)

SHINGLE_WORDS = 5
COORDINATES = 128
POSTED = 32
POSTED_MATCHES = 13
LEADER_MATCHES = 90
NEAR_MATCHES = 74
SHARD_ROWS = 8192
SHARD_SHINGLES = 1 << 20

SPACE = byte_table(b" \t\n\v\f\r")
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
FACTORS = mix(np.arange(1, COORDINATES + 1, dtype=np.uint64)) | np.uint64(1)


def shingles(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text and the text's number, ordered by text."""
    raw = texts_of(column)
    texts = Texts(LOWER[raw.data], raw.offsets)
    words = runs(texts, ~SPACE[texts.data])
    hashes = ByteHasher(texts.data)(words.start, words.end)
    found, first = windows(hashes, words.text, SHINGLE_WORDS)
    text = words.text[first]
    sizes = np.diff(word_bounds(words, len(column)))
    for n in range(1, SHINGLE_WORDS):
        if (sizes == n).any():
            short, first = windows(hashes, words.text, n)
            whole = sizes[words.text[first]] == n
            found, text = np.concatenate((found, short[whole])), np.concatenate((text, words.text[first[whole]]))
    _, one = np.unique(mix(found ^ mix(text.astype(np.uint64) + BASES[0])), return_index=True)
    one = one[np.argsort(text[one], kind="stable")]
    return found[one], text[one]


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in chunks(batches, "text"):
        found, text = shingles(batch.column("text"))
        n = batch.num_rows
        size = np.bincount(text, minlength=n)
        filled = np.flatnonzero(size)
        at = (np.cumsum(size) - size)[filled]
        sums = np.zeros((2, n), np.uint64)
        lowest = np.zeros((n, COORDINATES), np.uint64)
        if len(filled):
            for k in range(2):
                sums[k, filled] = np.add.reduceat(mix(found + BASES[k]), at)
            for k in range(COORDINATES):
                lowest[filled, k] = np.minimum.reduceat(found * FACTORS[k], at)
        lowest = mix(lowest)
        posted = np.ascontiguousarray(lowest[:, :POSTED]).astype(np.uint32).view(np.int32)
        sketch = lowest.astype(np.uint8)
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id"),
                pa.array(size, pa.int64()),
                pa.array(sums[0].view(np.int64)),
                pa.array(sums[1].view(np.int64)),
                pa.ListArray.from_arrays(pa.array(np.arange(n + 1) * POSTED, pa.int32()), pa.array(posted.ravel())),
                pa.array([row.tobytes() for row in sketch], pa.binary()),
            ],
            names=["doc_id", "n_shingles", "sum_a", "sum_b", "posted", "sketch"],
        )


def _shingle_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text's shingles as 32-bit hashes, packed into one binary value."""
    for batch in chunks(batches, "text"):
        found, text = shingles(batch.column("text"))
        offsets = 4 * np.searchsorted(text, np.arange(batch.num_rows + 1))
        buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(found.astype(np.uint32))]
        sets = pa.Array.from_buffers(pa.binary(), batch.num_rows, buffers)
        yield pa.RecordBatch.from_arrays([batch.column("id"), sets], names=["id", "shingles"])


def _posting_lists(classes: DataFrame) -> DataFrame:
    """``list`` and ``id`` for each document's rarest shared coordinate values."""
    posts = classes.select("id", F.posexplode("posted").alias("coordinate", "value")).select(
        "id", (F.shiftleft(F.col("coordinate").cast("long"), 32) + F.col("value")).alias("list")
    )
    shared = posts.groupBy("list").agg(F.count("*").alias("n")).where("n > 1")
    ranked = posts.join(shared, "list").groupBy("id").agg(F.sort_array(F.collect_list(F.struct("n", "list"))).alias("lists"))
    prefix = F.slice("lists", 1, F.size("lists") - (POSTED_MATCHES - 1))
    return (
        ranked.where(F.size("lists") >= POSTED_MATCHES)
        .select("id", F.explode(prefix).alias("post"))
        .select("id", F.col("post.list").alias("list"))
    )


def _bytes(column: pa.Array) -> np.ndarray:
    return texts_of(column).data.reshape(-1, COORDINATES)


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup batches sorted by ``list`` and ``shard`` so that no list's shard is cut."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if batch.num_rows == 0:
            continue
        lists, shards = np.asarray(batch.column("list")), np.asarray(batch.column("shard"))
        change = np.flatnonzero((lists[1:] != lists[:-1]) | (shards[1:] != shards[:-1])) + 1
        if held and (held[-1].column("list")[-1].as_py(), held[-1].column("shard")[-1].as_py()) != (lists[0], shards[0]):
            yield pa.Table.from_batches(held).combine_chunks().to_batches()[0]
            held = []
        if len(change):
            held.append(batch.slice(0, int(change[-1])))
            yield pa.Table.from_batches(held).combine_chunks().to_batches()[0]
            held = [batch.slice(int(change[-1]))]
        else:
            held.append(batch)
    if held:
        yield pa.Table.from_batches(held).combine_chunks().to_batches()[0]


def _pairs(a: np.ndarray, b: np.ndarray) -> pa.RecordBatch:
    a, b = np.minimum(a, b), np.maximum(a, b)
    pairs = np.unique(np.stack((a, b), 1), axis=0) if len(a) else np.zeros((0, 2), np.int64)
    return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], names=["a", "b"])


def _tie_to_leaders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In each list, tie documents to the first one that they resemble."""
    for batch in _groups(batches):
        ids, lists, sketch = np.asarray(batch.column("id")), np.asarray(batch.column("list")), _bytes(batch.column("sketch"))
        shards = np.asarray(batch.column("shard"))
        left, found = np.arange(len(ids)), []
        while len(left):
            new = np.concatenate(([True], (lists[left[1:]] != lists[left[:-1]]) | (shards[left[1:]] != shards[left[:-1]])))
            leader = left[np.flatnonzero(new)[np.cumsum(new) - 1]]
            like = (sketch[left] == sketch[leader]).sum(1) >= LEADER_MATCHES
            tied = like & (left != leader)
            found.append((ids[leader[tied]], ids[left[tied]]))
            left = left[~like]
        yield _pairs(*(np.concatenate(side) for side in zip(*found, strict=True)))


def _common(codes: np.ndarray, start: np.ndarray, size: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """How many of the codes in each range are wanted; no range is empty."""
    at = np.cumsum(size) - size
    hits = wanted[codes[np.repeat(start - at, size) + np.arange(size.sum())]]
    return np.add.reduceat(hits, at, dtype=np.int64)


def _join_components(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Link documents outside a list's main component with one document of each component they resemble."""
    for batch in _groups(batches):
        names = ("id", "list", "shard", "component", "outside")
        ids, lists, shards, component, outside = (batch.column(n).to_numpy(zero_copy_only=False) for n in names)
        component, sketch, sets = component.copy(), _bytes(batch.column("sketch")), texts_of(batch.column("shingles"))
        hashes, bounds = sets.data.view(np.uint32), sets.offsets // 4
        sizes = np.diff(bounds)
        cuts = np.flatnonzero((lists[1:] != lists[:-1]) | (shards[1:] != shards[:-1])) + 1
        found_a, found_b = [], []
        for low, high in zip([0, *cuts.tolist()], [*cuts.tolist(), len(ids)], strict=True):
            asks, offers = np.flatnonzero(outside[low:high]) + low, np.flatnonzero(~outside[low:high]) + low
            values, codes = np.unique(hashes[bounds[low] : bounds[high]], return_inverse=True)
            start, wanted = bounds - bounds[low], np.zeros(len(values), bool)
            for x in asks.tolist():
                near = offers[component[offers] != component[x]]
                near = near[np.count_nonzero(sketch[near] == sketch[x], axis=1) >= NEAR_MATCHES]
                if len(near) == 0:
                    continue
                own = codes[start[x] : start[x + 1]]
                wanted[own] = True
                common = _common(codes, start[near], sizes[near], wanted)
                wanted[own] = False
                linked = near[100 * common >= 75 * (sizes[x] + sizes[near] - common)]
                merged, first = np.unique(component[linked], return_index=True)
                found_a.append(np.full(len(first), ids[x]))
                found_b.append(ids[linked[first]])
                if len(merged):
                    part = component[low:high]
                    part[np.isin(part, merged)] = component[x]
        if found_a:
            yield _pairs(np.concatenate(found_a), np.concatenate(found_b))


def _confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep the pairs whose full shingle sets are similar enough."""
    for batch in chunks(batches, "text_a"):
        keys, sizes = [], []
        for name in ("text_a", "text_b"):
            found, text = shingles(batch.column(name))
            keys.append(mix(found ^ mix(text.astype(np.uint64) + BASES[0])))
            sizes.append(np.bincount(text, minlength=batch.num_rows))
            last = text
        _, _, in_b = np.intersect1d(keys[0], keys[1], assume_unique=True, return_indices=True)
        common = np.bincount(last[in_b], minlength=batch.num_rows)
        yield batch.select(["a", "b"]).filter(pa.array(100 * common >= 75 * (sizes[0] + sizes[1] - common)))


def _links(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    for side in ("a", "b"):
        pairs = pairs.join(texts.select(F.col("id").alias(side), F.col("text").alias(f"text_{side}")), side)
    return pairs.select("a", "b", "text_a", "text_b").mapInArrow(_confirm, "a long, b long")


def _outsiders(lists: DataFrame, labels: DataFrame, members: DataFrame) -> DataFrame:
    """Lists that still hold several components, in blocks of some rows and some that search them."""
    labelled = lists.join(labels, "id", "left").withColumn("component", F.coalesce("component", "id"))
    sizes = labelled.groupBy("list", "component").agg(F.count("*").alias("n"), F.sum("n_shingles").alias("size"))
    largest = F.struct("n", "component")
    shards = lambda size: F.ceil(size / SHARD_SHINGLES).cast("long")
    mixed = (
        sizes.groupBy("list")
        .agg(
            F.sum("size").alias("size"), F.count("*").alias("components"),
            F.max_by("component", largest).alias("main"), F.max_by("size", largest).alias("main_size"),
        )
        .where("components > 1")
        .select("list", "main", shards(F.col("size")).alias("shards"), shards(F.col("size") - F.col("main_size")).alias("asking_shards"))
    )
    rows = labelled.join(mixed, "list")
    dealt = lambda count: F.pmod(F.xxhash64("id"), count)
    each = lambda count: F.explode(F.sequence(F.lit(0).cast("long"), F.col(count) - 1))
    block = (F.col("asking_shard") * F.col("shards") + F.col("shard")).alias("shard")
    own = rows.withColumns({"shard": dealt("shards"), "asking_shard": each("asking_shards"), "outside": F.lit(False)})
    asking = rows.where("component <> main").withColumns(
        {"shard": each("shards"), "asking_shard": dealt("asking_shards"), "outside": F.lit(True)}
    )
    rows = stored(own.unionByName(asking).select("list", block, "id", "sketch", "component", "outside"), "outsiders")
    sets = members.join(rows.select("id").distinct(), "id").select("id", "text").mapInArrow(_shingle_sets, "id long, shingles binary")
    return rows.join(sets, "id")


def _grouped(rows: DataFrame, search) -> DataFrame:
    dealt = rows.repartition("list", "shard").sortWithinPartitions("list", "shard", "id")
    return dealt.mapInArrow(search, "a long, b long").distinct()


def near_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept``, one row per input row.

    ``component_id`` is the smallest ``doc_id`` of the group, and ``kept`` is
    true for the document that bears it.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    sketches = stored(
        texts.mapInArrow(
            _sketch, "doc_id long, n_shingles long, sum_a long, sum_b long, posted array<int>, sketch binary"
        ),
        "sketches",
    )
    same = ["n_shingles", "sum_a", "sum_b"]
    filled = sketches.where("n_shingles > 0")
    classes = stored(
        filled.where("doc_id IS NOT NULL").groupBy(*same)
        .agg(F.min(F.struct("doc_id", "posted", "sketch")).alias("one"))
        .select(*same, F.col("one.doc_id").alias("id"), "one.posted", "one.sketch"),
        "classes",
    )
    lists = stored(_posting_lists(classes).join(classes.select("id", "n_shingles", "sketch"), "id"), "postings")
    wanted = lists.select(F.col("id").alias("doc_id")).distinct()
    key = F.xxhash64("doc_id").alias("hash")
    likely = keep_marked(texts.select("doc_id", "text", key), mark_hashes(wanted.select(key)))
    members = stored(
        likely.join(wanted, "doc_id").select(F.col("doc_id").alias("id"), "text"), "texts"
    )

    shards = lists.groupBy("list").agg(F.ceil(F.count("*") / SHARD_ROWS).cast("int").alias("shards"))
    sharded = lists.join(shards, "list").withColumn("shard", F.pmod(F.xxhash64("id"), "shards").cast("int"))
    links = _links(_grouped(sharded.select("list", "shard", "id", "sketch"), _tie_to_leaders), members)
    labels = connected_components(links)
    links = _links(_grouped(_outsiders(lists, labels, members), _join_components), members)
    for side in ("a", "b"):
        names = labels.select(F.col("id").alias(side), F.col("component").alias(f"of_{side}"))
        links = links.join(names, side, "left").withColumn(side, F.coalesce(f"of_{side}", side)).drop(f"of_{side}")
    labels = stored(relabel(labels, connected_components(links)), "labels")

    named = filled.select("doc_id", *same).join(classes.select(*same, "id"), same, "left").join(labels, "id", "left")
    grouped = named.select("doc_id", "n_shingles", F.coalesce("component", "id").alias("component_id"))
    alone = sketches.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return grouped.unionByName(alone).withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False)))


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """One row of ``docs`` for each group of near-duplicates, with its own columns.

    Rows are told apart by id and text together. So different texts that share an
    id, or have none, each keep their own group, and a row that is repeated in both
    counts once. Texts without shingles are kept.
    """
    doc_id, text = F.col("doc_id").cast("long"), F.col("text").cast("string")
    tie = F.xxhash64("doc_id", text)
    # The id comes first, so the smallest id of a group stays; ids too large for that are hashed with the text.
    number = F.when(
        doc_id.between(0, (1 << 36) - 1), F.shiftleft(doc_id, 27).bitwiseOR(F.shiftrightunsigned(tie, 37))
    ).otherwise(tie.bitwiseOR(F.lit(-(1 << 63))))
    rows = docs.select(F.struct(*[F.col(f"`{name}`") for name in docs.columns]).alias("row"), number.alias("number"))
    named = rows.select(F.col("number").alias("doc_id"), F.col("row.text").alias("text"))
    dropped = near_duplicates(named).where("NOT kept").select(F.col("doc_id").alias("number")).distinct()
    return rows.dropDuplicates(["number"]).join(dropped, "number", "left_anti").select("row.*")
