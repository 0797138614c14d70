"""Approximate and sampled jobs checked against their stated bounds."""

from __future__ import annotations

import math
from collections import defaultdict

import pyarrow.parquet as pq

from fxstreaks.plans import series_jobs


def daily(root):
    best = {}
    for r in pq.read_table(f"{root}/exchange_rates.parquet").to_pylist():
        k = (r["base_currency_symbol"], r["currency_symbol"], r["rate_date"])
        if None in k:
            continue
        v = r["exchange_rate"]
        v = None if v is None or math.isnan(v) else v
        if k not in best or (v is not None and (best[k] is None or v > best[k])):
            best[k] = v
    series = defaultdict(list)
    for (b, c, d), v in sorted(best.items(), key=lambda kv: (kv[0][0], kv[0][1], kv[0][2])):
        series[(b, c)].append(v)
    return series


def test_move_quantiles_within_rank_bounds(spark, sf001):
    moves = {}
    for pair, values in daily(sf001).items():
        m = [abs(cur - prev) / prev * 100 for prev, cur in zip(values, values[1:])
             if cur is not None and prev is not None and prev > 0]
        if m:
            moves[pair] = sorted(m)
    out = {(r[0], r[1]): r for r in series_jobs.approx_move_quantiles(spark, sf001).collect()}
    assert set(out) == set(moves)
    for pair, m in moves.items():
        n = len(m)
        assert out[pair].moves == n
        for q, value in ((0.5, out[pair].p50_move), (0.95, out[pair].p95_move)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(m) if x == value]
            assert any(abs(r - target) <= 0.01 * n + 1e-9 for r in ranks), (pair, q)


def test_quotes_per_base_within_five_percent(spark, sf001):
    exact = defaultdict(set)
    rows = defaultdict(int)
    for r in pq.read_table(f"{sf001}/exchange_rates.parquet").to_pylist():
        if None in (r["base_currency_symbol"], r["currency_symbol"], r["rate_date"]):
            continue
        key = (r["base_currency_symbol"], r["rate_date"].year)
        exact[key].add(r["currency_symbol"])
        rows[key] += 1
    out = {(r.base_currency_symbol, r.year): r for r in series_jobs.approx_quotes_per_base(spark, sf001).collect()}
    assert set(out) == set(exact)
    for key, symbols in exact.items():
        assert abs(out[key].quotes - len(symbols)) <= 0.05 * len(symbols)
        assert out[key].rows == rows[key]


def test_sample_is_reproducible_and_near_one_percent(spark, sf001):
    first = series_jobs.sample_rates(spark, sf001)
    n = pq.read_metadata(f"{sf001}/exchange_rates.parquet").num_rows
    kept = first.count()
    assert abs(kept - 0.01 * n) <= 4 * math.sqrt(n * 0.01 * 0.99)
    assert sorted(map(repr, first.collect())) == sorted(map(repr, series_jobs.sample_rates(spark, sf001).collect()))
