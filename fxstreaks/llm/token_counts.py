"""Count tokens per document in flat token files that have no index.

A flat file is nothing but ids in a row, 16 bits each in little-endian order,
with a separator id after every document. Files are cut into blocks without
regard to documents. Each block is searched for separators in one vectorised
pass, and a prefix scan over the blocks of a file gives each block the place of
the last separator before it, so documents that cross blocks are counted whole.

``write_flat_tokens`` makes such files with Spark's text writer, whose line
separator is the separator id. Ids are stored plus one, which frees 0 for it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fxstreaks.llm.tokens import encoder

BLOCK_IDS = 1 << 20
SEPARATOR = 0


def _flat(vocabulary):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(vocabulary.value).encode
        for batch in batches:
            rows = [
                (np.frombuffer(encode(text or ""), "<u4") + 1).astype("<u2").tobytes()
                for text in batch.column("text").to_pylist()
            ]
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.binary())], names=["ids"])

    return write


def write_flat_tokens(docs: DataFrame, vocabulary: str, path: str, file_documents: int = 50_000) -> None:
    """Write every text's ids to flat files of at most ``file_documents`` documents each.

    ``vocabulary`` is the content of a vocabulary file with fewer than 65,535
    ids. Null and empty texts are documents without tokens.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    ids = docs.select(F.col("text").cast("string").alias("text")).mapInArrow(_flat(shared), "ids binary")
    ids.select(F.col("ids").cast("string").alias("value")).write.option("lineSep", "\0\0").option(
        "maxRecordsPerFile", file_documents
    ).text(path)


def _separators(separator: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, content in zip(batch.column("file"), batch.column("content"), strict=True):
                ids = np.frombuffer(content.as_buffer(), "<u2")
                for low in range(0, len(ids), BLOCK_IDS):
                    found = np.flatnonzero(ids[low : low + BLOCK_IDS] == separator) + low
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([file.as_py()]), pa.array([low // BLOCK_IDS], pa.int64()),
                         pa.ListArray.from_arrays(pa.array([0, len(found)], pa.int32()), pa.array(found, pa.int64()))],
                        names=["file", "block", "ends"],
                    )

    return search


def count_tokens(spark: SparkSession, path: str, separator: int = SEPARATOR) -> DataFrame:
    """``file``, ``start`` and ``n_tokens`` of every document in the flat files under ``path``.

    ``start`` is the place of the document's first id in its file. A file is read
    whole by one task, and Spark reads files of up to 2 GB this way. Ids after a
    file's last separator belong to no document.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    blocks = files.select(F.element_at(F.split("path", "/"), -1).alias("file"), "content").mapInArrow(
        _separators(separator), "file string, block long, ends array<long>"
    )
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    last = F.last(F.when(F.size("ends") > 0, F.element_at("ends", -1)), ignorenulls=True).over(earlier)
    stitched = blocks.select("file", "ends", F.coalesce(last, F.lit(-1)).alias("last"))
    starts = F.concat(F.array("last"), F.slice("ends", 1, F.greatest(F.size("ends") - 1, F.lit(0))))
    spans = F.arrays_zip(starts.alias("before"), F.col("ends").alias("end"))
    return (
        stitched.where(F.size("ends") > 0).select("file", F.explode(spans).alias("d"))
        .select("file", (F.col("d.before") + 1).alias("start"), (F.col("d.end") - F.col("d.before") - 1).alias("n_tokens"))
    )
