"""Rate-service response jobs compared with plain-Python JSON handling on sf0.01."""

from __future__ import annotations

import datetime as dt
import json
import math
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from fxstreaks.plans import service_jobs as sj
from tests.compare import canon_rows, spark_rows


@pytest.fixture(scope="module", params=["sf001", "odd"])
def root(request):
    return request.getfixturevalue(request.param)


def same(df, want):
    got = canon_rows(spark_rows(df))
    expected = canon_rows(want)
    assert got == expected, (list((expected - got).elements())[:3], list((got - expected).elements())[:3])


def payload(body, field):
    if body is None:
        return None
    try:
        obj = json.loads(body)
    except ValueError:
        return None
    if not isinstance(obj, dict):
        return None
    p = obj.get(field)
    return p if isinstance(p, dict) and p else None


def outcome(status, body, field):
    if status != 200:
        return "http_error"
    return "accepted" if payload(body, field) is not None else "no_data"


def as_date(text):
    try:
        return dt.date.fromisoformat(text)
    except ValueError:
        return None


@pytest.fixture(scope="module")
def rate_responses(root):
    return pq.read_table(f"{root}/rate_responses.parquet").to_pylist()


@pytest.fixture(scope="module")
def symbol_responses(root):
    return pq.read_table(f"{root}/symbol_responses.parquet").to_pylist()


def entries(rate_responses):
    out = []
    for r in rate_responses:
        if outcome(r["status_code"], r["body"], "rates") != "accepted":
            continue
        for day, inner in payload(r["body"], "rates").items():
            if not isinstance(inner, dict):
                continue
            for sym, value in inner.items():
                out.append((r, sym, as_date(day), None if value is None else float(value)))
    return out


def test_guard_responses(spark, root, rate_responses, symbol_responses):
    want = [("rates", r["request_id"], outcome(r["status_code"], r["body"], "rates")) for r in rate_responses]
    want += [("symbols", r["request_id"], outcome(r["status_code"], r["body"], "symbols")) for r in symbol_responses]
    assert {w[2] for w in want} == {"accepted", "http_error", "no_data"}
    same(sj.guard_responses(spark, root), want)


def test_flatten_rates(spark, root, rate_responses):
    want = [(r["request_id"], r["base"], sym, day, v) for r, sym, day, v in entries(rate_responses)]
    same(sj.flatten_rates(spark, root), want)


def service_winners(rate_responses):
    best = {}
    for r, sym, day, v in entries(rate_responses):
        wanted = [s.strip().lower() for s in r["symbols"].split(",")]
        if day is None or not (as_date(r["start_date"]) <= day <= as_date(r["end_date"])):
            continue
        if sym.lower() not in wanted:
            continue
        key = (r["base"], sym, day)
        order = (r["requested_at"], r["request_id"])
        if key not in best or order > best[key][0]:
            best[key] = (order, v)
    return {k: v for k, (_, v) in best.items()}


def test_ingest_timeseries(spark, root, rate_responses):
    want = [(*k, v) for k, v in service_winners(rate_responses).items()
            if v is not None and math.isfinite(v) and len(k[0]) <= 3 and len(k[1]) <= 3]
    same(sj.ingest_timeseries(spark, root), want)


def test_source_disagreements(spark, root, rate_responses):
    stored = {}
    for r in pq.read_table(f"{root}/exchange_rates.parquet").to_pylist():
        k = (r["base_currency_symbol"], r["currency_symbol"], r["rate_date"])
        v = r["exchange_rate"]
        if None in k or v is None or math.isnan(v):
            continue
        stored[k] = max(stored.get(k, v), v)
    want = []
    for k, v in service_winners(rate_responses).items():
        if v is None or k not in stored or stored[k] <= 0:
            continue
        diff = (v - stored[k]) / stored[k] * 100
        if abs(diff) > 0.1:
            want.append((*k, stored[k], v, diff))
    same(sj.source_disagreements(spark, root), want)


def test_response_audit(spark, root, rate_responses):
    groups = defaultdict(lambda: [0, 0])
    for r in rate_responses:
        o = outcome(r["status_code"], r["body"], "rates")
        g = groups[(r["requested_at"].date(), r["base"], o)]
        g[0] += 1
        if o == "accepted":
            g[1] += sum(len(v) for v in payload(r["body"], "rates").values() if isinstance(v, dict))
    same(sj.response_audit(spark, root), [(*k, *v) for k, v in groups.items()])


def symbol_entries(symbol_responses):
    for r in symbol_responses:
        if outcome(r["status_code"], r["body"], "symbols") == "accepted":
            for code, name in payload(r["body"], "symbols").items():
                yield r, code, name


def test_flatten_symbols_and_changes(spark, root, symbol_responses):
    rows = list(symbol_entries(symbol_responses))
    same(sj.flatten_symbols(spark, root), [(r["request_id"], c, n) for r, c, n in rows])
    seen = defaultdict(list)
    for r, c, n in rows:
        if n is not None:
            seen[(c, n)].append(r["requested_at"])
    same(sj.symbol_changes(spark, root), [(*k, min(v), max(v), len(v)) for k, v in seen.items()])


def test_ingest_and_upsert_symbols(spark, root, symbol_responses):
    rows = list(symbol_entries(symbol_responses))
    latest = max((r["requested_at"], r["request_id"]) for r, _, _ in rows)
    mine = [(c, n) for r, c, n in rows if (r["requested_at"], r["request_id"]) == latest]
    names = defaultdict(int)
    for _, n in mine:
        if n is not None:
            names[n] += 1
    want = [(c, n) for c, n in mine if n is not None and len(c) <= 3 and len(n) <= 200 and names[n] == 1]
    same(sj.ingest_symbols(spark, root), want)

    best = {}
    for r, c, n in rows:
        if n is None or len(c) > 3 or len(n) > 200:
            continue
        order = (r["requested_at"], r["request_id"])
        if c not in best or order > best[c][0]:
            best[c] = (order, n)
    stored = pq.read_table(f"{root}/currency_metadata.parquet").to_pylist()
    merged = [(m["currency_symbol"], m["currency_name"]) for m in stored if m["currency_symbol"] not in best]
    merged += [(c, n) for c, (_, n) in best.items()]
    same(sj.upsert_symbols(spark, root), merged)


def test_outcomes_of_odd_bodies(spark):
    from fxstreaks.sources import responses as rs
    # Made-up response bodies for the test, one per outcome rule.
    bodies = [
        (1, 200, '{"rates": {"2024-01-01": {"CAD": 1, "EUR": 0.9}, "2024-01-02": {"CAD": 1.25}}}', "accepted"),
        (2, 500, '{"rates": {"2024-01-01": {"CAD": 1}}}', "http_error"),
        (3, 200, '{"success": false}', "no_data"),
        (4, 200, '{"rates": {}}', "no_data"),
        (5, 200, '{"rates": {"2024-01-01": {"CAD": 1', "no_data"),
        (6, 200, None, "no_data"),
        (7, 200, "<html>busy</html>", "no_data"),
        (8, 200, '{"rates": [1, 2]}', "no_data"),
    ]
    df = spark.createDataFrame(
        [(i, dt.datetime(2024, 1, 3), "USD", "CAD,EUR", "2024-01-01", "2024-01-02", s, b) for i, s, b, _ in bodies],
        "request_id bigint, requested_at timestamp, base string, symbols string, start_date string, "
        "end_date string, status_code int, body string",
    )
    got = {r.request_id: r.outcome for r in rs.classify(df, "rates").collect()}
    assert got == {i: o for i, _, _, o in bodies}
    flat = sorted((r.currency_symbol, str(r.rate_date), r.exchange_rate) for r in rs.flatten_rates(df).collect())
    assert flat == [("CAD", "2024-01-01", 1.0), ("CAD", "2024-01-02", 1.25), ("EUR", "2024-01-01", 0.9)]


def test_landed_reply_files_become_response_rows(spark, tmp_path):
    from fxstreaks.sources import responses as rs
    # Made-up reply files for the test: one good time series, one truncated.
    (tmp_path / "a.json").write_text(json.dumps({
        "success": True, "base": "USD", "start_date": "2024-01-01", "end_date": "2024-01-02",
        "rates": {"2024-01-01": {"CAD": 1.3, "EUR": 0.9}, "2024-01-02": {"CAD": 1.31}}}, indent=2))
    (tmp_path / "b.json").write_text('{"success": true, "base": "USD", "rates": {"2024-01-01": {"CA')
    rows = rs.read_response_files(spark, str(tmp_path))
    got = {r.body[:20]: (r.base, r.symbols, r.start_date, r.end_date) for r in rows.collect()}
    assert sorted(got.values(), key=repr) == sorted([("USD", "CAD,EUR", "2024-01-01", "2024-01-02"),
                                                     (None, "", None, None)], key=repr)
    assert sorted(r.outcome for r in rs.classify(rows, "rates").collect()) == ["accepted", "no_data"]
    loaded = rs.service_rates(rows).collect()
    assert sorted((r.currency_symbol, str(r.rate_date), r.exchange_rate) for r in loaded) == [
        ("CAD", "2024-01-01", 1.3), ("CAD", "2024-01-02", 1.31), ("EUR", "2024-01-01", 0.9)]
