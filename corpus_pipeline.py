"""Prepare a documents table for training: five stages, each on what the last one kept.

``STAGES`` lists the stages by name. Each takes ``(spark, docs, sf_dir)`` and
returns a DataFrame; all but the last keep the columns of ``documents``. ``run``
writes every stage's result as Parquet to the session's shared folder and reads
it back for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxstreaks.llm import decontamination, near_duplicates, packing, quality, secret_scan
from fxstreaks.llm.components import stored
from fxstreaks.llm.jobs import read_vocabulary


def _recounted(docs: DataFrame) -> DataFrame:
    """``n_chars`` brought in line with a changed ``text``."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def reject_poor_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality.keep_good(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return near_duplicates.keep_one_of_each(docs)


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that they share with the benchmark."""
    benchmark = spark.read.parquet(f"{sf_dir.rstrip('/')}/benchmark.parquet")
    return _recounted(decontamination.remove_leaks(docs, benchmark))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with their secrets masked."""
    return _recounted(secret_scan.mask_secrets(docs, secret_scan.train_ratios(docs)))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training sequences that hold all remaining documents."""
    return packing.pack_documents(packing.token_lengths(docs, read_vocabulary()))


STAGES = [
    ("quality rules", reject_poor_text),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", remove_benchmark_passages),
    ("secret scan", mask_secrets),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
