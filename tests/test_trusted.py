"""The clean rate table against a plain version, and what must not change it."""

from __future__ import annotations

import datetime as dt
import json
import math
import re
from fxstreaks.operators import trusted
from fxstreaks.schema import RATES_SCHEMA
from tests.compare import canon_rows, spark_rows

LINES = "file_id bigint, file_name string, landed_at timestamp_ntz, line_no int, line string"
RESPONSES = (
    "request_id bigint, requested_at timestamp_ntz, base string, symbols string, start_date string, "
    "end_date string, status_code int, body string"
)
NOON, LATER = dt.datetime(2024, 2, 1, 12), dt.datetime(2024, 2, 2)
DAY, NEXT = dt.date(2024, 1, 1), dt.date(2024, 1, 2)


def made_up_sources(spark):
    stored = [
        ("USD", "CAD", DAY, 1.1), ("USD", "CAD", DAY, 1.1), (" usd", "CAD ", DAY, 1.2), ("USD", "EUR", DAY, 0.9), ("USD", "GBP", DAY, 0.0),
        ("USD", "JPY", DAY, math.inf), ("USD", "ABCD", DAY, 1.0), (None, "CAD", DAY, 1.0), ("USD", "CHF", None, 1.0), ("USD", "SEK", DAY, None),
        ("USD", "CAD\n", DAY, 9.0), ("USD", "ſek", DAY, 9.0),
    ]
    lines = [
        "currency,base_currency,date,exchange_rate", "cad,USD,2024-01-02,1.3", "CAD,usd,2024-01-02,1.4", "EUR,USD,2024-01-01,0.8",
        "EUR,USD,2024-02-30,0.8", "NOK,USD,2024-01-01,-5", "DKK,USD,2024-01-01,abc",
    ]
    reply = {"2024-01-01": {"EUR": 0.8, "NOK": 10}, "2024-01-02": {"CAD": 1.25, "XXX": 3}}
    return (
        spark.createDataFrame(stored, RATES_SCHEMA),
        spark.createDataFrame([(1, "f.csv", NOON, i + 1, line) for i, line in enumerate(lines)], LINES),
        spark.createDataFrame([
            (1, NOON, "USD", "EUR, cad,NOK", "2024-01-01", "2024-01-02", 200, json.dumps({"rates": reply})),
            (2, LATER, "USD", "CAD", "2024-01-02", "2024-01-02", 500, json.dumps({"rates": reply})),
        ], RESPONSES),
    )


def test_repeats_and_spelling_change_nothing(spark, sf0001):
    tables = [spark.read.parquet(f"{sf0001}/{name}.parquet") for name in ("exchange_rates", "rate_file_lines", "rate_responses")]
    once = spark_rows(trusted.newest_rates(trusted.rate_candidates(*tables)))
    assert len({row[:3] for row in once}) == len(once) > 0
    assert all(re.fullmatch("[A-Z]{3}", symbol) for row in once for symbol in row[:2])
    stored = tables[0]
    respelt = stored.selectExpr("concat(' ', lower(base_currency_symbol)) AS base_currency_symbol", "currency_symbol", "rate_date", "exchange_rate")
    again = trusted.newest_rates(trusted.rate_candidates(stored.union(respelt), *tables[1:]))
    assert canon_rows(spark_rows(again)) == canon_rows(once)
