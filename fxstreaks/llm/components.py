"""Connected components of a graph held in DataFrames.

Every node points to its smallest neighbour, pointers are followed to their
roots, and the edges are redrawn between roots until none is left. Each step is
a join or an aggregate with one row for each node, written to the session's
shared folder, so nothing is gathered on the driver and a lost executor costs
one step at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxstreaks.session import work_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new path in the shared folder and read it back."""
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _roots(up: DataFrame) -> DataFrame:
    """Follow ``id -> up`` pointers to their ends; pointers never go to a larger id."""
    while True:
        over = up.select(F.col("id").alias("up"), F.col("up").alias("top"))
        further = stored(
            up.join(over, "up", "left").select("id", F.coalesce("top", "up").alias("up"), (F.col("top") < F.col("up")).alias("moved")),
            "pointers",
        )
        up = further.select("id", "up")
        if further.where("moved").isEmpty():
            return up


def relabel(labels: DataFrame, newer: DataFrame) -> DataFrame:
    """``labels`` (id, component) with components replaced as ``newer`` says; its other ids are added."""
    renamed = newer.select(F.col("id").alias("old"), F.col("component").alias("new"))
    moved = labels.join(renamed, labels["component"] == renamed["old"], "left").select(
        "id", F.coalesce("new", "component").alias("component")
    )
    return moved.unionByName(newer.join(labels, "id", "left_anti"))


def connected_components(edges: DataFrame) -> DataFrame:
    """``id`` and ``component`` (its smallest reachable id) for every node of ``edges`` (a, b)."""
    spark: SparkSession = edges.sparkSession
    kind = edges.schema["a"].dataType.simpleString()
    labels = spark.createDataFrame([], f"id {kind}, component {kind}")
    edges = stored(edges.select("a", "b").where("a <> b").distinct(), "edges")
    while not edges.isEmpty():
        both = edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        up = both.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("up"))
        roots = _roots(stored(up.select("id", F.least("id", "up").alias("up")), "pointers"))
        labels = stored(relabel(labels, roots.select("id", F.col("up").alias("component"))), "components")
        ends = roots.withColumnRenamed("up", "root")
        edges = stored(
            edges.join(ends.select(F.col("id").alias("a"), F.col("root").alias("x")), "a")
            .join(ends.select(F.col("id").alias("b"), F.col("root").alias("y")), "b")
            .where("x <> y").select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct(),
            "edges",
        )
    return labels
