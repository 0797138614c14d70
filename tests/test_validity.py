"""Rates by the time for which they hold: versions of a rate, and amounts converted at a past date."""

from __future__ import annotations

import datetime as dt

from fxstreaks.operators.cross import convert_amounts
from fxstreaks.operators.merge import rate_versions
from fxstreaks.schema import RATES_SCHEMA

DAY = dt.date(2024, 1, 1)
LANDED = (
    "base_currency_symbol string, currency_symbol string, rate_date date, exchange_rate double, "
    "landed_at timestamp_ntz, file_id long, line_no int"
)


def at(hour: int) -> dt.datetime:
    return dt.datetime(2024, 1, 2, hour)


def test_versions_start_where_the_value_changes(spark):
    stored = spark.createDataFrame(
        [("USD", "CAD", DAY, 1.3), ("USD", "CAD", DAY, 1.2), ("USD", "JPY", DAY, float("nan")), ("USD", None, DAY, 9.0),
         ("USD", "CHF", DAY, 0.9)], RATES_SCHEMA,
    )
    landed = spark.createDataFrame(
        [("USD", "CAD", DAY, 1.3, at(1), 1, 2),   # repeats the stored value
         ("USD", "CAD", DAY, 1.5, at(2), 1, 2), ("USD", "CAD", DAY, 1.4, at(2), 1, 3),  # the last line counts
         ("USD", "CAD", DAY, 1.4, at(3), 2, 2), ("USD", "CAD", DAY, 1.3, at(4), 3, 2),
         ("USD", "JPY", DAY, 140.0, at(5), 4, 2)], LANDED,
    )
    got = sorted(tuple(row)[1:] for row in rate_versions(stored, landed).collect())
    assert got == [
        ("CAD", DAY, 1, 1.3, None, at(2)), ("CAD", DAY, 2, 1.4, at(2), at(4)), ("CAD", DAY, 3, 1.3, at(4), None),
        ("CHF", DAY, 1, 0.9, None, None), ("JPY", DAY, 1, 140.0, at(5), None),
    ]


def test_amounts_take_the_last_rate_known_on_their_date(spark):
    rates = spark.createDataFrame(
        [("USD", "CAD", DAY, 2.0), ("USD", "CAD", DAY, float("inf")), ("USD", "CAD", dt.date(2024, 1, 5), 4.0),
         ("USD", "CAD", dt.date(2024, 1, 3), -1.0), ("EUR", "CAD", dt.date(2024, 1, 2), 8.0)], RATES_SCHEMA,
    )
    amounts = spark.createDataFrame(
        [(1, "CAD", dt.date(2024, 1, 4), 10.0), (2, "CAD", dt.date(2024, 1, 5), 10.0), (3, "CAD", dt.date(2023, 12, 31), 10.0),
         (4, None, DAY, 10.0), (5, "CAD", None, 10.0), (6, "CAD", DAY, None), (7, "XXX", DAY, 1.0), (7, "CAD", DAY, 1.0)],
        "number int, currency_symbol string, invoice_date date, amount double",
    )
    found = convert_amounts(amounts, rates).select("number", "currency_symbol", "rate_date", "amount_usd").collect()
    assert sorted(map(tuple, found), key=str) == [
        (1, "CAD", DAY, 5.0), (2, "CAD", dt.date(2024, 1, 5), 2.5), (3, "CAD", None, None), (4, None, None, None),
        (5, "CAD", None, None), (6, "CAD", DAY, None), (7, "CAD", DAY, 0.5), (7, "XXX", None, None),
    ]
