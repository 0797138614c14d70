"""Load rules: a failed replace keeps the old table; no accepted response writes nothing."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fxstreaks import sinks
from fxstreaks.operators.report import streak_report
from fxstreaks.plans import service_jobs
from fxstreaks.schema import RATES_SCHEMA
from tests.compare import canon_rows, spark_rows
from tests.test_plans import plan_text


def test_failed_replace_keeps_the_old_table(spark):
    db = sinks.work_database(spark, "replace_test")
    table = f"{db}.exchange_rates"
    sinks.replace_table(spark, spark.createDataFrame([("USD", "CAD", dt.date(2024, 1, 1), 1.3)], RATES_SCHEMA), table)
    # A made-up failing load: the text cannot be cast to a number under ANSI rules.
    bad = spark.createDataFrame([("USD", "CAD", dt.date(2024, 1, 2), "x")], "b string, c string, d date, r string")
    bad = bad.select(F.col("b").alias("base_currency_symbol"), F.col("c").alias("currency_symbol"),
                     F.col("d").alias("rate_date"), F.col("r").cast("double").alias("exchange_rate"))
    with pytest.raises(Exception):
        sinks.replace_table(spark, bad, table)
    assert [tuple(r) for r in spark.table(table).collect()] == [("USD", "CAD", dt.date(2024, 1, 1), 1.3)]


def failed_only(spark):
    # Made-up failed responses for the test: a rate limit, a server error and an empty payload.
    rows = [
        (1, dt.datetime(2024, 1, 3), "USD", "CAD", "2024-01-01", "2024-01-02", 429, '{"success": false}'),
        (2, dt.datetime(2024, 1, 3), "USD", "CAD", "2024-01-01", "2024-01-02", 503, None),
        (3, dt.datetime(2024, 1, 3), "USD", "CAD", "2024-01-01", "2024-01-02", 200, '{"rates": {}}'),
    ]
    return spark.createDataFrame(
        rows,
        "request_id bigint, requested_at timestamp, base string, symbols string, start_date string, "
        "end_date string, status_code int, body string",
    )


def test_no_accepted_response_writes_nothing(spark):
    db = sinks.work_database(spark, "nothing_test")
    out = service_jobs.load_timeseries(spark, failed_only(spark), f"{db}.exchange_rates", f"{db}.rejects")
    assert out.count() == 0
    assert not spark.catalog.tableExists(f"{db}.exchange_rates")
    symbols = failed_only(spark).select("request_id", "requested_at", "status_code", "body")
    out = service_jobs.load_symbols(spark, symbols, f"{db}.currency_metadata", f"{db}.symbol_rejects")
    assert out.count() == 0
    assert not spark.catalog.tableExists(f"{db}.currency_metadata")


def test_slower_of_two_loads_fails_and_readers_keep_their_rows(spark):
    table = f"{sinks.work_database(spark)}.shared"
    sinks.replace_table(spark, spark.range(3), table)
    reader = spark.table(table)

    class SlowRows:
        """Stands for new rows whose write takes so long that another load finishes first."""

        schema = spark.range(1).schema

        @property
        def write(self):
            sinks.replace_table(spark, spark.range(5), table)
            return spark.range(9).write

    with pytest.raises(sinks.ConcurrentReplacement):
        sinks.replace_table(spark, SlowRows(), table)
    assert spark.table(table).count() == 5
    assert reader.count() == 3
    assert sinks.replace_table(spark, spark.table(table).where("id > 0"), table).count() == 4
    left = [t.name for t in spark.catalog.listTables(table.split(".")[0]) if not t.isTemporary]
    assert left == ["shared"]


def test_replacement_needs_the_same_columns_and_buckets(spark):
    table = f"{sinks.work_database(spark)}.exchange_rates"
    rates = spark.createDataFrame([("USD", "CAD", dt.date(2024, 1, 1), 1.3)], RATES_SCHEMA)
    sinks.replace_table(spark, rates, table, buckets=4)
    for rows, buckets in ((spark.range(2), 4), (rates, 0), (rates, 8)):
        with pytest.raises(ValueError):
            sinks.replace_table(spark, rows, table, buckets)
    assert sinks.replace_table(spark, rates.union(rates), table, buckets=4).count() == 2


def test_bucketed_table_needs_no_shuffle_on_the_pair(spark, sf0001):
    rates = spark.read.parquet(f"{sf0001}/exchange_rates.parquet")
    table = f"{sinks.work_database(spark)}.exchange_rates"
    for _ in range(2):  # as first stored, and after a replacement
        stored = sinks.replace_table(spark, rates, table, buckets=8)
        report = streak_report(stored)
        assert "Exchange hashpartitioning" not in plan_text(report, "simple")
        assert canon_rows(spark_rows(report)) == canon_rows(spark_rows(streak_report(rates)))
