"""Stored tables kept as Parquet, one folder or file per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one stored table; filters and column choices reach the scan."""
    return spark.read.parquet(table_path(root, name))


def register_tables(spark: SparkSession, root: str, names: list[str]) -> None:
    """Expose stored tables to SQL under their own names."""
    for name in names:
        read_table(spark, root, name).createOrReplaceTempView(name)
