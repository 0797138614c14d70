"""Merged summaries against the streak operators over the whole history."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from fxstreaks.operators import report, streaks, summaries
from fxstreaks.operators.rates import daily_rates
from fxstreaks.schema import RATES_SCHEMA
from tests.compare import canon_rows, spark_rows


@pytest.mark.parametrize("min_length", [1, 2, 4])
def test_summaries_give_the_same_streaks(spark, min_length):
    rng = random.Random(min_length)
    rows = []
    for pair in range(60):
        day, rate = dt.date(2023, 12, 25), 5.0
        for _ in range(rng.randint(1, 90)):
            day += dt.timedelta(days=rng.choice([1, 1, 1, 2, 40]))
            rate = rng.choice([None, 0.0, rate, *[(rate or 1.0) + rng.choice([0.5, 0.25, -0.125])] * 12])
            rows.append(("USD", f"C{pair}", day, rate))
    rates = spark.createDataFrame(rows, RATES_SCHEMA)
    pairs = summaries.summarise_pairs(summaries.summarise_months(daily_rates(rates), min_length), min_length)
    got = summaries.averages(pairs, min_length).where("avg_cons_pos_days IS NOT NULL")
    assert canon_rows(spark_rows(got)) == canon_rows(spark_rows(report.pair_averages(report.report_streaks(rates), min_length)))
    assert canon_rows(spark_rows(summaries.current_streaks(pairs))) == canon_rows(spark_rows(streaks.current_streaks(rates)))
