"""Logs that stream batches append to: one folder per batch, compacted now and then.

A batch overwrites only its own folder, so a replay after a failure writes the same
rows again. ``compact`` writes the latest row of every key, of all batches so far,
to a folder of its own; from then on readers take that folder and the later
batches. Folders that a compaction covers are not read any more. They stay until
an operator of the job clears them, since a reader may still be using them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxstreaks.session import folder_names, path_exists

COMPACT_AFTER = 64


class ChangeLog:
    """One log of rows with the given schema, whose latest version of each key is found by ``order``.

    With ``split_by`` every folder is split by that column, so filters on it skip
    files.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, key: list[str], order: list[str], split_by: str | None = None):
        self.spark, self.path, self.schema, self.key, self.order, self.split_by = spark, path.rstrip("/"), schema, key, order, split_by

    def batch_path(self, batch_id: int) -> str:
        return f"{self.path}/batch_id={batch_id}"

    def has_batch(self, batch_id: int) -> bool:
        return path_exists(self.spark, f"{self.batch_path(batch_id)}/_SUCCESS")

    def _write(self, rows: DataFrame, path: str) -> None:
        if self.split_by is None:
            rows.write.mode("overwrite").parquet(path)
        else:
            rows.hint("rebalance", F.col(self.split_by)).write.mode("overwrite").partitionBy(self.split_by).parquet(path)

    def write(self, batch_id: int, rows: DataFrame) -> None:
        """Log the rows of one batch, in place of what an earlier try of it wrote."""
        self._write(rows, self.batch_path(batch_id))

    def _compacted(self) -> int | None:
        """The batch up to which the newest whole compaction reaches."""
        done = [int(name.split("=")[1]) for name in folder_names(self.spark, f"{self.path}-compacted")]
        done = [n for n in done if path_exists(self.spark, f"{self.path}-compacted/through={n}/_SUCCESS")]
        return max(done, default=None)

    def _later_batches(self, compacted: int | None) -> list[int]:
        found = sorted(int(name.split("=")[1]) for name in folder_names(self.spark, self.path))
        return found if compacted is None else [n for n in found if n > compacted]

    def read(self) -> DataFrame:
        """The logged rows with their ``batch_id``: those kept by the last compaction and all later ones."""
        compacted = self._compacted()
        rows = self.spark.createDataFrame([], f"{self.schema}, batch_id bigint")
        if compacted is not None:
            rows = self.spark.read.schema(rows.schema).parquet(f"{self.path}-compacted/through={compacted}")
        later = [self.batch_path(n) for n in self._later_batches(compacted)]
        if later:
            newer = self.spark.read.schema(rows.schema).option("basePath", self.path).parquet(*later)
            rows = newer if compacted is None else rows.select(newer.columns).unionByName(newer)
        return rows

    def latest(self, rows: DataFrame | None = None) -> DataFrame:
        """The latest version of every key, of all logged rows or of the given ones."""
        rows = self.read() if rows is None else rows
        others = [name for name in rows.columns if name not in [*self.key, *self.order]]
        latest = rows.groupBy(*self.key).agg(F.max(F.struct(*self.order, *others)).alias("row")).select(*self.key, "row.*")
        return latest.select(*self.key, *[name for name in rows.columns if name not in self.key])

    def compact(self, batch_id: int, after: int = COMPACT_AFTER) -> None:
        """Before batch ``batch_id``: compact the earlier ones if ``after`` or more piled up."""
        earlier = [n for n in self._later_batches(self._compacted()) if n < batch_id]
        if len(earlier) >= after:
            rows = self.latest(self.read().where(F.col("batch_id") < batch_id))
            self._write(rows, f"{self.path}-compacted/through={earlier[-1]}")
