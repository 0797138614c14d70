"""Return correlations where rounding, infinities and tiles matter."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from fxstreaks.operators import series
from fxstreaks.schema import RATES_SCHEMA


def test_return_correlation_of_drifts_and_infinite_rates(spark, monkeypatch):
    monkeypatch.setattr(series, "TILE_CURRENCIES", 1)  # several tiles for a few currencies
    first, noise = dt.date(2024, 1, 1), np.random.default_rng(3).normal(size=80)
    steady = np.exp(np.cumsum(0.01 + 1e-9 * noise))
    lively = np.exp(np.cumsum(0.01 * noise + 0.01 * np.random.default_rng(4).normal(size=80)))
    spans = {"AAA": steady, "BBB": 2 * steady, "CCC": lively, "DDD": np.concatenate((lively[:60], [np.inf], lively[61:])),
             "EEE": lively[:50] * 3, "FFF": 2.0 ** np.arange(80)}
    rows = [("USD", name, first + dt.timedelta(i), float(rate)) for name, rates in spans.items() for i, rate in enumerate(rates)]
    got = {(r.currency_a, r.currency_b): r for r in series.return_correlation(spark.createDataFrame(rows, RATES_SCHEMA)).collect()}
    assert len(got) == 15
    moves = {name: np.diff(np.log(rates[:50])) for name, rates in spans.items()}
    assert got["AAA", "BBB"].correlation == pytest.approx(1.0, abs=1e-6)
    assert got["DDD", "EEE"].common_days == 49  # the infinite rate lies outside the common days
    assert got["DDD", "EEE"].correlation == pytest.approx(np.corrcoef(moves["DDD"], moves["EEE"])[0, 1])
    assert got["CCC", "DDD"].correlation is None
    assert got["CCC", "FFF"].correlation is None  # constant returns


def test_pair_moments_stay_few_over_a_long_history(spark):
    days = [dt.date(2020, 1, 1) + dt.timedelta(i) for i in range(0, 1400, 7)]
    rows = [("USD", name, day, 1.0 + (i * step) % 7) for step, name in enumerate(("AAA", "BBB", "CCC"), 1) for i, day in enumerate(days)]
    moments = series.pair_moments(spark.createDataFrame(rows, RATES_SCHEMA)).collect()
    assert sorted((m.currency_a, m.currency_b, m.n) for m in moments) == [("AAA", "BBB", 199), ("AAA", "CCC", 199), ("BBB", "CCC", 199)]
