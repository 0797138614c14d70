"""A bitmap of hashes, of fixed size, that keeps rows without a partner out of a shuffle.

The bitmap has 2**27 bits (16 MB) whatever the table's size, so it can always be
broadcast. It never drops a row whose hash was marked. When very many hashes are
marked, more rows without a partner pass, and the join that follows drops them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MARK_BITS = 27


def mark_hashes(hashes: DataFrame) -> np.ndarray:
    """Mark every value of the column ``hash``; Spark combines the bits before they reach the driver."""
    slot = F.shiftrightunsigned("hash", 64 - MARK_BITS)
    bit = F.expr(f"shiftleft(1L, cast(shiftrightunsigned(hash, {64 - MARK_BITS}) & 63 AS int))")
    found = hashes.groupBy(F.shiftright(slot, 6).alias("word")).agg(F.bit_or(bit).alias("bits")).toArrow()
    marks = np.zeros(1 << (MARK_BITS - 6), np.uint64)
    marks[found["word"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)
    return marks


def is_marked(marks: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    slot = (hashes >> np.uint64(64 - MARK_BITS)).astype(np.int64)
    return ((marks[slot >> 6] >> (slot & 63).astype(np.uint64)) & np.uint64(1)).astype(bool)


def keep_marked(rows: DataFrame, marks: np.ndarray) -> DataFrame:
    """The rows whose column ``hash`` may be marked."""
    shared = rows.sparkSession.sparkContext.broadcast(marks)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = batch.column("hash").to_numpy(zero_copy_only=False).view(np.uint64)
            yield batch.filter(pa.array(is_marked(shared.value, hashes)))

    return rows.mapInArrow(keep, rows.schema)
