"""Small worked examples of the streak rules, in both report modes."""

from __future__ import annotations

import datetime as dt

import pytest

from fxstreaks.operators import rates as rate_ops
from fxstreaks.operators import report, streaks
from fxstreaks.schema import RATES_SCHEMA, REPORT_COLUMNS


def day(n: int) -> dt.date:
    return dt.date(2024, 1, n)


def frame(spark, rows):
    return spark.createDataFrame(rows, RATES_SCHEMA)


def series(currency, values, base="USD", days=None):
    days = days or range(1, len(values) + 1)
    return [(base, currency, day(d), None if v is None else float(v)) for d, v in zip(days, values)]


def rows(df):
    return [tuple(r) for r in df.collect()]


ONE_SERIES = series("CAD", [1, 1.25, 1.5, 2, 2, 2.5, 2, 2.5, 3, 1])
INTERFERING = (
    series("CAD", [1.0, 2.0, 3.0, 4.0]) + series("EUR", [8.0, 4.0, 5.0, 6.0]) + series("JPY", [100.0, 101.0, 102.0, 101.0])
)


def test_one_series_per_pair(spark):
    out = rows(report.streak_report(frame(spark, ONE_SERIES)))
    assert out == [("USD", "CAD", 2.5, 75.0, 1, 1)]


def test_one_series_literal(spark):
    out = rows(report.streak_report_literal(frame(spark, ONE_SERIES)))
    assert out == [("CAD", 2.666667, 133.333333, 1, 1)]


def test_currencies_interfering_per_pair(spark):
    out = rows(report.streak_report(frame(spark, INTERFERING)))
    assert out == [("USD", "CAD", 3.0, 300.0, 1, 1), ("USD", "EUR", 2.0, 50.0, 2, 2), ("USD", "JPY", 2.0, 2.0, 2, 3)]


def test_currencies_interfering_literal(spark):
    out = rows(report.streak_report_literal(frame(spark, INTERFERING)))
    assert out == [("CAD", 5.0, 10100.0, 1, 1), ("JPY", 5.0, 10100.0, 1, 1), ("EUR", 3.5, 5300.0, 3, 3)]


def test_one_day_lookback(spark):
    df = frame(spark, INTERFERING)
    one_day = dt.timedelta(days=1)
    noon = dt.datetime(2024, 1, 4, 12)
    assert rows(report.streak_report_literal(df, as_of=noon, lookback=one_day)) == [("EUR", 2.0, 500.0, 1, 1)]
    assert rows(report.streak_report(df, as_of=noon, lookback=one_day)) == []
    midnight = dt.datetime(2024, 1, 5)
    assert rows(report.streak_report_literal(df, as_of=midnight, lookback=one_day)) == []
    assert rows(report.streak_report(df, as_of=midnight, lookback=one_day)) == []


def test_two_bases(spark):
    df = frame(spark, [("USD", "CAD", day(1), 1.25), ("USD", "CAD", day(3), 1.0), ("EUR", "CAD", day(2), 1.5)])
    per_pair = rate_ops.rate_flags(df)
    assert [r.rate_change for r in per_pair.collect()] == [0, 0, 0]
    literal = report.streak_report_literal(df, top_k=5)
    assert rows(literal) == []  # a single rise is dropped as its streak's first row


def test_calendar_gaps_do_not_matter(spark):
    out = rows(streaks.rate_streaks(frame(spark, series("CAD", [1.0, 2.0, 3.0], days=[1, 5, 20]))))
    assert out == [("USD", "CAD", day(5), day(20), 2, 1.0, 3.0, 200.0)]


@pytest.mark.parametrize("values", [[], [1.0], [2.0, 2.0, 2.0], [3.0, 2.0, 1.0]])
def test_no_streak_gives_empty_report_with_schema(spark, values):
    out = report.streak_report(frame(spark, series("CAD", values)))
    assert out.columns == REPORT_COLUMNS
    assert [f.dataType.simpleString() for f in out.schema] == ["string", "string", "double", "double", "bigint", "bigint"]
    assert out.count() == 0


def test_null_rate_breaks_a_rise(spark):
    flags = rate_ops.rate_flags(frame(spark, series("CAD", [1.0, None, 2.0, 3.0])))
    assert [r.rate_change for r in flags.orderBy("rate_date").collect()] == [0, 0, 0, 1]


def test_zero_low_gives_null_gain(spark):
    out = rows(streaks.rate_streaks(frame(spark, series("CAD", [0.0, 1.0, 2.0]))))
    assert out == [("USD", "CAD", day(2), day(3), 2, 0.0, 2.0, None)]


def test_top_five_by_either_rank(spark):
    averages = spark.createDataFrame(
        [("USD", c, float(n), float(g)) for c, n, g in
         [("A", 9, 70), ("B", 8, 60), ("C", 7, 50), ("D", 6, 40), ("E", 5, 30), ("F", 5, 20), ("G", 3, 10),
          ("H", 2, 80)]],
        "base_currency_symbol string, currency_symbol string, avg_cons_pos_days double, avg_cons_perc_change double",
    )
    out = report.order_report(report.top_either(report.rank_pairs(averages), 5))
    assert [(r.currency_symbol, r.avg_cons_pos_days_rank, r.avg_cons_perc_change_rank) for r in out.collect()] == [
        ("A", 1, 2), ("B", 2, 3), ("C", 3, 4), ("D", 4, 5), ("E", 5, 6), ("F", 5, 7), ("H", 8, 1),
    ]


def test_repeated_rows_and_nan_use_the_largest_usable_rate(spark):
    df = frame(spark, [
        ("USD", "CAD", day(1), 1.0), ("USD", "CAD", day(1), 1.0), ("USD", "CAD", day(2), float("nan")),
        ("USD", "CAD", day(2), 2.0), ("USD", "CAD", day(2), 1.5), ("USD", "CAD", day(3), 3.0),
        ("USD", None, day(3), 9.0), (None, "CAD", day(3), 9.0), ("USD", "CAD", None, 9.0),
    ])
    assert rows(report.pair_rankings(df)) == [("USD", "CAD", 2.0, 200.0, 1, 1)]


def test_month_end_reports_count_only_rises_in_window(spark):
    # Rises from 2024-01-01 to 2024-01-10 (no rise on the first date of the series).
    values = [float(v) for v in range(1, 11)]
    df = frame(spark, series("CAD", values))
    out = rows(report.month_end_reports(df, dt.date(2024, 1, 1), dt.date(2024, 4, 30), window_days=90))
    # Jan 31: 9 rises; Feb 29 and Mar 31: still inside 90 days; Apr 30: window starts Feb 1, nothing left.
    assert [(r[0], r[3]) for r in out] == [(dt.date(2024, 1, 31), 9.0), (dt.date(2024, 2, 29), 9.0),
                                           (dt.date(2024, 3, 31), 9.0)]


def test_month_end_reports_use_more_tasks_for_more_rates(spark, capsys):
    df = spark.createDataFrame([("USD", "AAA", dt.date(2024, 1, 1), 1.0)], "base_currency_symbol string, currency_symbol string, rate_date date, exchange_rate double")
    report.month_end_reports(df, dt.date(2024, 1, 1), dt.date(2024, 4, 30), n_rates=50_000_000).explain()
    assert ", 100), REPARTITION_BY_NUM" in capsys.readouterr().out
