"""Leaderboards and per-pair jobs against their reference SQL on generated tables with ties and dirt."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile
from collections import defaultdict

import pyarrow as pa
import pyarrow.parquet as pq
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from fxstreaks.plans import series_jobs, streak_jobs
from tests.compare import assert_same_rows, canon_rows, spark_rows

row = st.tuples(
    st.sampled_from(["USD", "EUR"]),
    st.sampled_from(["CAD", "JPY", "GBP"]),
    st.integers(1, 6),
    st.sampled_from([1.0, 1.5, 2.0, 2.5, 3.0, None, float("nan")]),
)


def literal_report(rows):
    """The mixed-currency leaderboard for (base, currency, day, rate) rows, by loops."""
    clean = [(day, base, cur, None if r is None or math.isnan(r) else r) for base, cur, day, r in rows]
    clean.sort(key=lambda r: (r[0], r[1], r[2], r[3] is None, r[3] or 0))
    last, flagged = {}, []
    for day, base, cur, rate in clean:
        before = last.get(cur)
        flagged.append((day, base, cur, rate, rate is not None and before is not None and rate > before))
        last[cur] = rate
    streaks = defaultdict(list)
    for row in flagged:
        if row[4]:
            streaks[sum(1 for other in flagged if not other[4] and other[0] <= row[0])].append(row)
    found = defaultdict(list)
    for members in streaks.values():
        rest = members[1:]
        for _, base, cur, _, _ in rest:
            high, low = max(r[3] for r in rest), min(r[3] for r in rest)
            found[base, cur].append((len(members), (high - low / low) * 100))
    means = {pair: tuple(round(sum(v) / len(v), 6) for v in zip(*values, strict=True)) for pair, values in found.items()}
    out = []
    for (_, cur), (length, gain) in means.items():
        ranks = [1 + sum(1 for m in means.values() if m[k] > value) for k, value in enumerate((length, gain))]
        if min(ranks) <= 5:
            out.append((cur, length, gain, *ranks))
    return out


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(row, min_size=1, max_size=40))
def test_literal_report_matches_plain_python(spark, rows):
    root = tempfile.mkdtemp(prefix="literal-")
    table = pa.table(
        {
            "base_currency_symbol": [r[0] for r in rows],
            "currency_symbol": [r[1] for r in rows],
            "rate_date": [dt.date(2024, 1, r[2]) for r in rows],
            "exchange_rate": pa.array([r[3] for r in rows], type=pa.float64()),
        }
    )
    # Without column statistics: Parquet min/max leave NaN out, which DuckDB may read as "no NaN here".
    pq.write_table(table, os.path.join(root, "exchange_rates.parquet"), write_statistics=False)
    df = streak_jobs.streak_report_literal(spark, root)
    assert canon_rows(spark_rows(df)) == canon_rows(literal_report(rows))


PER_PAIR = [
    (streak_jobs, "streak_report", True), (streak_jobs, "rise_flag", False), (streak_jobs, "rate_streaks", False),
    (streak_jobs, "current_streaks", False), (series_jobs, "stale_rates", False), (series_jobs, "pair_drawdowns", False),
]


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(row, min_size=1, max_size=40))
def test_per_pair_jobs_match_their_sql(spark, rows):
    root = tempfile.mkdtemp(prefix="per-pair-")
    table = pa.table(
        {
            "base_currency_symbol": [r[0] for r in rows],
            "currency_symbol": [r[1] for r in rows],
            "rate_date": [dt.date(2024, 1, r[2]) for r in rows],
            "exchange_rate": pa.array([r[3] for r in rows], type=pa.float64()),
        }
    )
    # Without column statistics: Parquet min/max leave NaN out, which DuckDB may read as "no NaN here".
    pq.write_table(table, os.path.join(root, "exchange_rates.parquet"), write_statistics=False)
    for module, job, ordered in PER_PAIR:
        df = getattr(module, job)(spark, root)
        assert_same_rows(df, getattr(module, f"{job.upper()}_SQL"), root, ordered=ordered)


dirty_row = st.tuples(
    st.sampled_from(["USD", "EUR", " USD", "usd", None]),
    st.sampled_from(["CAD", "JPY", "GBPX", None]),
    st.one_of(st.none(), st.integers(1, 4)),
    st.sampled_from([1.0, 1.5, 2.0, 0.0, None, float("nan"), float("inf")]),
)

QUALITY = ["check_not_null", "check_unique", "check_types", "dedupe_rates", "duplicate_conflicts",
           "currency_coverage"]


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(dirty_row, min_size=1, max_size=40))
def test_checks_match_their_sql(spark, rows):
    from fxstreaks.plans import quality_jobs

    root = tempfile.mkdtemp(prefix="checks-")
    table = pa.table(
        {
            "base_currency_symbol": pa.array([r[0] for r in rows], type=pa.string()),
            "currency_symbol": pa.array([r[1] for r in rows], type=pa.string()),
            "rate_date": pa.array([None if r[2] is None else dt.date(2024, 1, r[2]) for r in rows], type=pa.date32()),
            "exchange_rate": pa.array([r[3] for r in rows], type=pa.float64()),
        }
    )
    # Without column statistics: Parquet min/max leave NaN out, which DuckDB may read as "no NaN here".
    pq.write_table(table, os.path.join(root, "exchange_rates.parquet"), write_statistics=False)
    for job in QUALITY:
        df = getattr(quality_jobs, job)(spark, root)
        assert_same_rows(df, getattr(quality_jobs, f"{job.upper()}_SQL"), root)
