"""Properties of the per-pair leaderboard on generated series."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from fxstreaks.operators import report
from fxstreaks.schema import RATES_SCHEMA

rates_strategy = st.lists(st.sampled_from([1.0, 1.5, 2.0, 2.5, 3.0, None]), min_size=2, max_size=25)
SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def series(currency, values, base="USD"):
    return [(base, currency, dt.date(2024, 1, 1) + dt.timedelta(days=i), v) for i, v in enumerate(values)]


def averages(spark, rows, partitions=None):
    df = spark.createDataFrame(rows, RATES_SCHEMA)
    if partitions:
        df = df.repartition(partitions)
    return sorted(tuple(r) for r in report.pair_rankings(df).select(
        "base_currency_symbol", "currency_symbol", "avg_cons_pos_days", "avg_cons_perc_change").collect())


@SETTINGS
@given(a=rates_strategy, b=rates_strategy)
def test_order_partitions_and_repeats_do_not_matter(spark, a, b):
    rows = series("CAD", a) + series("EUR", b)
    expected = averages(spark, rows)
    assert averages(spark, list(reversed(rows)), partitions=5) == expected
    assert averages(spark, rows + rows) == expected


@SETTINGS
@given(a=rates_strategy, b=rates_strategy)
def test_adding_a_pair_leaves_other_pairs_alone(spark, a, b):
    alone = averages(spark, series("CAD", a))
    together = averages(spark, series("CAD", a) + series("EUR", b, base="GBP"))
    assert [r for r in together if r[1] == "CAD"] == alone
