"""Snapshots, exports, SQL scripts and JDBC: the write-side rules."""

from __future__ import annotations

import csv
import datetime as dt
import math
import os
import tempfile

import pytest

from fxstreaks import sinks
from fxstreaks.schema import RATES_SCHEMA


def rates(spark, rows):
    return spark.createDataFrame(rows, RATES_SCHEMA)


RISING = [("USD", "CAD", dt.date(2024, 1, d), float(d)) for d in range(1, 6)]


def test_create_tables_from_schemas(spark):
    db = sinks.work_database(spark, "create_test")
    names = sinks.create_tables(spark, db)
    assert names == [f"{db}.currency_metadata", f"{db}.exchange_rates"]
    assert spark.table(f"{db}.exchange_rates").schema == RATES_SCHEMA
    assert sinks.create_tables(spark, db) == names  # a second run keeps the tables


def test_report_date_key(spark):
    from pyspark.sql import functions as F

    from fxstreaks.functions.columns import report_date_key

    row = spark.range(1).select(report_date_key(F.lit(dt.datetime(2026, 12, 3, 23, 59))).alias("k")).first()
    assert row.k == "2026-12-03.csv"


def test_failed_partitioned_publish_keeps_published_dates(spark):
    from pyspark.sql import functions as F

    root = tempfile.mkdtemp(prefix="month-ends-")
    good = spark.createDataFrame([(dt.date(2024, 1, 31), "USD"), (dt.date(2024, 2, 29), "EUR")], "report_date date, base string")
    sinks.publish_partitioned(good, root)
    # A made-up failing computation for one of the dates: the text is not a number under ANSI rules.
    bad = spark.createDataFrame([(dt.date(2024, 1, 31), "x")], "report_date date, base string").select(
        "report_date", F.col("base").cast("int").cast("string").alias("base"))
    with pytest.raises(Exception):
        sinks.publish_partitioned(bad, root)
    kept = sinks.read_csv(spark, root, "base string, report_date date").collect()
    assert sorted((r.report_date, r.base) for r in kept) == [(dt.date(2024, 1, 31), "USD"), (dt.date(2024, 2, 29), "EUR")]
