"""Cross-rate jobs against brute force on small made-up rate sets."""

from __future__ import annotations

import datetime as dt
import itertools
import random

import pytest

from fxstreaks.operators import cross
from fxstreaks.schema import RATES_SCHEMA

DAY = dt.date(2024, 1, 2)


def made_up_rates(seed: int):
    # Made-up rates for the test: bases share quotes, several cross rates tie
    # exactly, some loops sit right at the 0.2 percent threshold, and one quote is off.
    rng = random.Random(seed)
    bases = ["AAA", "BBB", "CCC", "DDD"]
    quotes = [f"Q{i:02d}" for i in range(14)]
    value = {q: rng.choice([1.0, 2.0, 4.0]) for q in quotes}
    rows = []
    for i, base in enumerate(bases):
        level = 1.0 + i / 4
        for q in rng.sample(quotes, 11):
            nudge = 1 + rng.choice([0, 0, 0, 0.001, 0.002, 0.0021, 0.0025])
            rows.append((base, q, DAY, value[q] * level * nudge * (1.03 if (base, q) == ("CCC", "Q03") else 1.0)))
    rows.append(("AAA", "Q00", DAY - dt.timedelta(days=1), 99.0))  # another date does not count
    return rows


def brute_force(rows, threshold=0.2):
    rate = {(b, q): r for b, q, d, r in rows if d == DAY and r > 0}
    bases = sorted({b for b, _ in rate})
    quotes = sorted({q for _, q in rate})
    out = []
    for b1, b2 in itertools.combinations(bases, 2):
        for q1, q2 in itertools.combinations(quotes, 2):
            keys = [(b1, q1), (b2, q2), (b2, q1), (b1, q2)]
            if all(k in rate for k in keys):
                p = rate[(b1, q1)] * rate[(b2, q2)] / (rate[(b2, q1)] * rate[(b1, q2)])
                gain = (max(p, 1 / p) - 1) * 100
                if gain > threshold:
                    out.append((b1, b2, q1, q2, gain))
    return out


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_arbitrage_loops_match_brute_force(spark, seed):
    rows = made_up_rates(seed)
    got = cross.arbitrage_loops(spark.createDataFrame(rows, RATES_SCHEMA), DAY).collect()
    want = brute_force(rows)
    assert sorted((r[0], r[1], r[2], r[3]) for r in got) == sorted(w[:4] for w in want)
    for r, w in zip(sorted(got), sorted(want)):
        assert r.gain_pct == pytest.approx(w[4], rel=1e-12)


def test_cross_rate_fill_moves_each_rate_only(spark):
    # Made-up rates: AAA has no rate for Q1 on the second day.
    second, third = DAY + dt.timedelta(days=1), DAY + dt.timedelta(days=2)
    rows = [("AAA", "Q1", DAY, 2.0), ("AAA", "Q1", third, 2.0)]
    rows += [("AAA", quote, second, rate) for quote, rate in (("Q2", 4.0), ("Q3", 9.0), ("Q4", 8.0))]
    rows += [("BBB", quote, second, rate) for quote, rate in (("Q1", 3.0), ("Q2", 2.0), ("Q3", 3.0))]
    rows += [("CCC", quote, second, rate) for quote, rate in (("Q1", 5.0), ("Q4", 4.0))]
    rows += [("DDD", "Q1", second, 7.0)]  # shares no quote with AAA
    filled = cross.cross_rate_fill(spark.createDataFrame(rows, RATES_SCHEMA))
    assert [tuple(row) for row in filled.collect()] == [("AAA", "Q1", second, (3.0 * 2.5 + 5.0 * 2.0) / 2, 2)]
    assert "Join" not in filled._jdf.queryExecution().optimizedPlan().toString()  # no rows for every two bases
