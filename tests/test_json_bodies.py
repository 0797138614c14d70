"""Response classification and flattening against the json module on generated bodies."""

from __future__ import annotations

import datetime as dt
import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from fxstreaks.sources import responses

rates = st.dictionaries(
    st.sampled_from(["2024-01-01", "2024-01-02", "2024-01-03"]),
    st.dictionaries(st.sampled_from(["CAD", "EUR", "jpy", " GBP"]),
                    st.one_of(st.none(), st.integers(1, 500), st.floats(0.001, 1000, allow_nan=False))),
    max_size=3,
)
# Made-up response bodies for the test: good payloads, pretty-printed, truncated or not objects.
bodies = st.tuples(rates, st.sampled_from(["plain", "pretty", "truncated", "array", "failure"]))


def render(payload, form):
    if form == "array":
        return json.dumps([payload])
    if form == "failure":
        return json.dumps({"success": False, "error": {"code": 101}})
    text = json.dumps({"success": True, "rates": payload}, indent=2 if form == "pretty" else None)
    return text[: len(text) // 2] if form == "truncated" else text


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(items=st.lists(st.tuples(bodies, st.sampled_from([200, 200, 429])), min_size=1, max_size=12))
def test_classify_and_flatten_match_json(spark, items):
    rows, want_outcome, want_rows = [], {}, []
    for i, ((payload, form), status) in enumerate(items):
        body = render(payload, form)
        rows.append((i, dt.datetime(2024, 1, 5), "USD", "CAD", "2024-01-01", "2024-01-03", status, body))
        try:
            parsed = json.loads(body)
        except ValueError:
            parsed = None
        usable = isinstance(parsed, dict) and isinstance(parsed.get("rates"), dict) and parsed["rates"]
        want_outcome[i] = "http_error" if status != 200 else ("accepted" if usable else "no_data")
        if status == 200 and usable:
            for day, inner in parsed["rates"].items():
                for sym, v in inner.items():
                    want_rows.append((i, sym, dt.date.fromisoformat(day), None if v is None else float(v)))
    df = spark.createDataFrame(
        rows,
        "request_id bigint, requested_at timestamp_ntz, base string, symbols string, start_date string, "
        "end_date string, status_code int, body string",
    )
    assert {r.request_id: r.outcome for r in responses.classify(df, "rates").collect()} == want_outcome
    got = [(r.request_id, r.currency_symbol, r.rate_date, r.exchange_rate) for r in responses.flatten_rates(df).collect()]
    assert sorted(got, key=repr) == sorted(want_rows, key=repr)
