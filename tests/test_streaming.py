"""Stream merges: restart from the checkpoint, replay, and equality with the batch merge."""

from __future__ import annotations

import datetime as dt
import os
import random
import tempfile

from fxstreaks.operators.report import streak_report
from fxstreaks.schema import RATES_SCHEMA
from fxstreaks.streaming import arrivals
from tests.compare import canon_rows, spark_rows
from tests.test_plans import plan_text

LINES = "file_id bigint, file_name string, landed_at timestamp_ntz, line_no int, line string"


def landed_file(file_id, landed_at, header, body):
    # Made-up landed CSV file for the test.
    lines = [header] + body
    return [(file_id, f"landing/f{file_id}.csv", landed_at, i + 1, text) for i, text in enumerate(lines)]


def land(spark, folder, rows):
    spark.createDataFrame(rows, LINES).coalesce(1).write.mode("append").parquet(folder)


def stored(spark):
    return spark.createDataFrame(
        [("USD", "CAD", dt.date(2024, 1, d), 1.0 + d / 10) for d in range(1, 4)]
        + [("USD", "EUR", dt.date(2024, 1, 1), 0.9), ("USD", "EUR", dt.date(2024, 1, 1), 0.9)],
        RATES_SCHEMA,
    )


FILE_A = landed_file(1, dt.datetime(2024, 1, 5, 8), "currency,base_currency,date,exchange_rate",
                     ["CAD,USD,2024-01-03,1.5", "CAD,USD,2024-01-04,1.6", "CAD,USD,2024-01-05,1.7", "bad,line"])
FILE_B = landed_file(2, dt.datetime(2024, 1, 6, 8), "date,note,base_currency,currency,exchange_rate",
                     ['2024-01-06,"late, revised",USD,CAD,1.8', "2024-01-04,,USD,CAD,1.65"])
# A late file landing after B but restating an older day: it wins by landing time.
FILE_C = landed_file(3, dt.datetime(2024, 1, 7, 8), "base_currency_symbol,currency_symbol,rate_date,exchange_rate",
                     ["USD,EUR,2024-01-01,0.95"])


def test_replayed_file_changes_nothing(spark):
    work = tempfile.mkdtemp(prefix="stream-")
    landing = f"{work}/landing"
    land(spark, landing, FILE_A + FILE_B)
    once = arrivals.apply_landed_lines(
        spark, arrivals.read_landing(spark, landing, LINES, files_per_batch=5), stored(spark), f"{work}/s", f"{work}/c"
    )
    before = canon_rows(spark_rows(once))
    # The same file lands again with identical content under a new id.
    replay = [(10, name, landed, n, line) for _, name, landed, n, line in FILE_A]
    land(spark, landing, replay)
    again = arrivals.apply_landed_lines(
        spark, arrivals.read_landing(spark, landing, LINES), stored(spark), f"{work}/s", f"{work}/c"
    )
    assert canon_rows(spark_rows(again)) == before


def test_batches_read_only_the_months_they_touch(spark):
    work = tempfile.mkdtemp(prefix="stream-")
    land(spark, f"{work}/landing", FILE_A)
    arrivals.apply_landed_lines(spark, arrivals.read_landing(spark, f"{work}/landing", LINES), stored(spark), f"{work}/s", f"{work}/c")
    one_month = arrivals.landed_log(spark, f"{work}/s").read().where("month IN (DATE '2024-01-01')")
    assert "PartitionFilters: [month" in plan_text(one_month, "simple").replace("isnotnull(month#", "month#")


def test_batch_of_bad_lines_still_publishes(spark):
    work = tempfile.mkdtemp(prefix="stream-")
    # Made-up landed file without a single valid line.
    bad = landed_file(4, dt.datetime(2024, 1, 9, 8), "currency,base_currency,date,exchange_rate", ["CAD,USD,n/a,abc"])
    land(spark, f"{work}/landing", bad)
    report = arrivals.refresh_on_arrival(
        spark, arrivals.read_landing(spark, f"{work}/landing", LINES), stored(spark), f"{work}/s", f"{work}/c", f"{work}/reports"
    )
    assert canon_rows(spark_rows(report)) == canon_rows(spark_rows(streak_report(stored(spark))))
    published = spark.read.option("header", True).csv(f"{work}/reports").select("report_date").distinct().collect()
    assert [str(r.report_date) for r in published] == ["2024-01-09"]


def test_alerts_once_per_streak(spark):
    work = tempfile.mkdtemp(prefix="stream-")
    landing = f"{work}/landing"
    land(spark, landing, FILE_A)
    land(spark, landing, FILE_B)
    alerts = arrivals.streak_alerts(
        spark, arrivals.read_landing(spark, landing, LINES), stored(spark), f"{work}/s", f"{work}/c"
    )
    got = [(r.currency_symbol, r.since_date, r.current_length) for r in alerts.collect()]
    # CAD rises every day from 2024-01-02: alerted in the first batch only.
    assert got == [("CAD", dt.date(2024, 1, 2), 4)]


RESPONSES = (
    "request_id bigint, requested_at timestamp_ntz, base string, symbols string, start_date string, "
    "end_date string, status_code int, body string"
)


def response(request_id, hour, rates, status=200):
    # Made-up rate-service response for the test.
    body = '{"success": true, "rates": %s}' % rates
    return (request_id, dt.datetime(2024, 1, 10, hour), "USD", "CAD, eur", "2024-01-01", "2024-01-05", status, body)


def test_response_stream_restart_and_later_request_wins(spark):
    work = tempfile.mkdtemp(prefix="stream-")
    landing = f"{work}/landing"
    first = [response(1, 8, '{"2024-01-02": {"CAD": 1.4, "EUR": 0.9, "JPY": 140}}'),
             response(2, 9, '{"2024-01-03": {"CAD": null}}')]
    # Arrives later but was requested earlier: it must not override request 1.
    second = [response(3, 7, '{"2024-01-02": {"CAD": 1.1}, "2024-01-04": {"CAD": 1.5}}'),
              response(4, 10, '{"2024-01-01": {"CAD": 1.2}}', status=500)]
    spark.createDataFrame(first, RESPONSES).coalesce(1).write.mode("append").parquet(landing)
    stream = arrivals.read_landing(spark, landing, arrivals.RESPONSES_SCHEMA)
    arrivals.apply_responses(spark, stream, stored(spark), f"{work}/s", f"{work}/c")
    spark.createDataFrame(second, RESPONSES).coalesce(1).write.mode("append").parquet(landing)
    stream = arrivals.read_landing(spark, landing, arrivals.RESPONSES_SCHEMA)
    final = arrivals.apply_responses(spark, stream, stored(spark), f"{work}/s", f"{work}/c")
    got = sorted(tuple(r) for r in final.collect())
    assert got == sorted([
        ("USD", "CAD", dt.date(2024, 1, 1), 1.1),
        ("USD", "CAD", dt.date(2024, 1, 2), 1.4),
        ("USD", "CAD", dt.date(2024, 1, 3), 1.3),
        ("USD", "CAD", dt.date(2024, 1, 4), 1.5),
        ("USD", "EUR", dt.date(2024, 1, 1), 0.9),
        ("USD", "EUR", dt.date(2024, 1, 1), 0.9),
        ("USD", "EUR", dt.date(2024, 1, 2), 0.9),
    ])
