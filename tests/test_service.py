"""Backfill from the rate service: planning, fetching inside tasks, landing and resuming."""

from __future__ import annotations

import datetime as dt
import io
import json
import random
import tempfile
import urllib.error

from fxstreaks.schema import RATES_SCHEMA
from fxstreaks.sources import responses, service

ORDERS = "order_id long, base string, symbols string, start_date date, end_date date"
RECORDINGS = "base string, symbols string, start_date date, end_date date, status_code int, body string"


def day(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def orders(spark, *rows):
    return spark.createDataFrame([(i, b, s, day(a), day(z)) for i, (b, s, a, z) in enumerate(rows)], ORDERS)


def made_up_reply(symbols, start, end):
    # Made-up reply of the rate service: one rate per requested symbol and day.
    days = (day(end) - day(start)).days + 1
    dates = [(day(start) + dt.timedelta(days=i)).isoformat() for i in range(days)]
    return json.dumps({"success": True, "rates": {d: {s: 1.0 + i for s in symbols.split(",")} for i, d in enumerate(dates)}})


def fake_fetch(base, symbols, start, end):
    if base == "EUR":
        return 429, json.dumps({"success": False, "error": {"type": "rate_limited"}})
    if base == "GBP":
        raise ConnectionError("unreachable")
    return 200, made_up_reply(symbols, start, end)


def planned(df):
    return sorted((r.base, r.symbols, r.start_date, r.end_date) for r in df.collect())


def test_orders_are_merged_and_cut_at_month_ends(spark):
    got = planned(service.plan_requests(orders(
        spark,
        ("USD", "CAD,EUR", "2024-01-20", "2024-02-10"),
        ("USD", "CAD,EUR", "2024-01-20", "2024-02-10"),  # ordered again
        ("USD", "CAD,EUR", "2024-02-05", "2024-02-12"),  # overlaps
        ("USD", "CAD,EUR", "2024-02-13", "2024-02-14"),  # touches
        ("USD", "CAD,EUR", "2024-02-20", "2024-02-29"),
        ("USD", " cad, eur", "2024-02-01", "2024-02-01"),  # another list: sent as ordered
        ("USD", "CAD", "2024-03-09", "2024-03-08"),  # ends before it starts
        ("JPY", "CAD", "2023-12-31", "2024-01-01"),
    )))
    assert got == [
        ("JPY", "CAD", "2023-12-31", "2023-12-31"), ("JPY", "CAD", "2024-01-01", "2024-01-01"),
        ("USD", " cad, eur", "2024-02-01", "2024-02-01"),
        ("USD", "CAD,EUR", "2024-01-20", "2024-01-31"), ("USD", "CAD,EUR", "2024-02-01", "2024-02-14"),
        ("USD", "CAD,EUR", "2024-02-20", "2024-02-29"),
    ]


def test_plan_covers_each_ordered_day_once(spark):
    rng = random.Random(5)
    rows, wanted = [], set()
    for _ in range(80):
        first = dt.date(2023, 11, 1) + dt.timedelta(days=rng.randrange(200))
        last = first + dt.timedelta(days=rng.randrange(-3, 45))
        base = rng.choice(["USD", "EUR"])
        rows.append((base, "CAD", first.isoformat(), last.isoformat()))
        wanted.update((base, first + dt.timedelta(days=i)) for i in range((last - first).days + 1))
    covered = []
    for base, _, first, last in planned(service.plan_requests(orders(spark, *rows))):
        assert first[:7] == last[:7]
        covered += [(base, day(first) + dt.timedelta(days=i)) for i in range((day(last) - day(first)).days + 1)]
    assert sorted(covered) == sorted(wanted)


def test_backfill_of_stored_coverage_lands_every_outcome(spark):
    stored = spark.createDataFrame(
        [("USD", "CAD", dt.date(2024, 1, 1), 1.3), ("USD", "JPY", dt.date(2024, 1, 1), 140.0),
         ("EUR", "CAD", dt.date(2024, 1, 1), 1.5), ("GBP", "CAD", dt.date(2024, 1, 1), 1.7)],
        RATES_SCHEMA,
    )
    wanted = service.coverage(stored).selectExpr("*", "DATE '2024-01-01' AS start_date", "DATE '2024-03-10' AS end_date")
    path = tempfile.mkdtemp(prefix="landed-responses-") + "/responses"
    replies = service.backfill(wanted, lambda requests: service.fetch_responses(requests, fake_fetch, parallelism=3), path)
    outcomes = sorted((r.base, r.outcome) for r in replies.collect())
    assert outcomes == [("EUR", "http_error")] * 3 + [("GBP", "http_error")] * 3 + [("USD", "accepted")] * 3
    landed = service.landed_responses(spark, path)
    assert responses.flatten_rates(landed).count() == 2 * 70
    assert landed.where("base = 'GBP'").first().body.startswith("fetch failed")


def test_second_run_sends_only_what_has_no_accepted_reply(spark):
    wanted = orders(spark, ("USD", "CAD", "2024-01-01", "2024-02-03"), ("EUR", "CAD", "2024-01-01", "2024-01-02"))
    path = tempfile.mkdtemp(prefix="landed-responses-") + "/responses"
    service.backfill(wanted, lambda requests: service.fetch_responses(requests, fake_fetch), path)
    recordings = spark.createDataFrame(
        [("EUR", "CAD", day("2024-01-01"), day("2024-01-02"), 200, made_up_reply("CAD", "2024-01-01", "2024-01-02"))], RECORDINGS
    )
    sent = []

    def replay(requests):
        sent.extend(planned(requests))
        return service.recorded_replies(requests, recordings)

    replies = service.backfill(wanted, replay, path)
    assert sent == [("EUR", "CAD", "2024-01-01", "2024-01-02")]
    assert {(r.base, r.start_date, r.outcome) for r in replies.collect()} == {
        ("EUR", "2024-01-01", "accepted"), ("USD", "2024-01-01", "accepted"), ("USD", "2024-02-01", "accepted"),
    }


def test_requests_without_a_recording_and_repeated_recordings(spark):
    wanted = orders(spark, ("USD", "CAD", "2024-01-05", "2024-01-06"), ("USD", "EUR", "2024-01-05", "2024-01-06"))
    recording = ("USD", "CAD", day("2024-01-05"), day("2024-01-06"), 503, None)
    recordings = spark.createDataFrame([recording, recording, ("USD", "EUR", day("2024-01-05"), day("2024-01-07"), 200, "{}")], RECORDINGS)
    replies = service.recorded_replies(service.plan_requests(wanted), recordings).collect()
    assert sorted((r.symbols, r.status_code or 0, r.body) for r in replies) == [("CAD", 503, None), ("EUR", 0, None)]


def test_busy_service_is_asked_again(monkeypatch):
    # Made-up answers of a rate service: busy twice, then ready.
    answers = [429, 503, 200]

    def reply(url, timeout):
        status = answers.pop(0)
        if status != 200:
            raise urllib.error.HTTPError(url, status, "busy", None, io.BytesIO(b"{}"))
        ready = io.BytesIO(b'{"rates": {}}')
        ready.status = 200
        return ready

    monkeypatch.setattr(service.urllib.request, "urlopen", reply)
    fetch = service.http_fetcher("https://rates.invalid/timeseries", "key", wait=0.0)
    assert fetch("USD", "CAD", "2024-01-01", "2024-01-31") == (200, '{"rates": {}}')
    answers[:] = [500] * 4
    assert fetch("USD", "CAD", "2024-01-01", "2024-01-31")[0] == 500
