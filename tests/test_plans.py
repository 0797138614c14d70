"""Physical plan shapes: no Python in the hot path, pushdown, and where the shuffles are."""

from __future__ import annotations

import contextlib
import io

import pytest

from fxstreaks.operators import merge
from fxstreaks.plans import  quality_jobs, series_jobs, service_jobs, streak_jobs
from fxstreaks.sources.tables import read_table


def plan_text(df, mode: str = "formatted") -> str:
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain(mode)
    return buffer.getvalue()


def test_leaderboard_shuffles_raw_rows_by_key_only(spark, sf0001):
    text = plan_text(streak_jobs.streak_report(spark, sf0001), "simple")
    lines = text.splitlines()
    single = [i for i, line in enumerate(lines) if "Exchange SinglePartition" in line]
    assert len(single) == 1
    below = "\n".join(lines[single[0]:])
    # Below the single-partition step there is a per-pair aggregate, so only one row per pair moves there.
    assert "HashAggregate(keys=[base_currency_symbol" in below.splitlines()[1]
    hashed = [line for line in lines if "Exchange hashpartitioning" in line]
    assert len(hashed) == 2


def test_literal_report_never_moves_raw_rows_to_one_task(spark, sf0001):
    lines = plan_text(streak_jobs.streak_report_literal(spark, sf0001), "simple").splitlines()
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            child = lines[i + 1]
            # Either the per-date non-rise counts or the per-pair averages: both are aggregates.
            assert "HashAggregate" in child or "Window" in child or "Sort" in child


def test_date_filter_reaches_the_scan(spark, sf0001):
    text = plan_text(series_jobs.arbitrage_loops(spark, sf0001))
    pushed = [line for line in text.splitlines() if "PushedFilters" in line]
    assert pushed and all("EqualTo(rate_date,2026-12-01)" in line for line in pushed)


def test_scan_reads_only_needed_columns(spark, sf0001):
    text = plan_text(quality_jobs.check_types(spark, sf0001).select("reasons"))
    assert "ReadSchema: struct<base_currency_symbol:string,currency_symbol:string,exchange_rate:double>" in text


def test_each_body_is_parsed_once(spark, sf0001):
    text = plan_text(service_jobs.flatten_rates(spark, sf0001), "simple")
    assert text.count("parseJson") == 1


def test_correlation_runs_python_once_on_quarter_blocks(spark, sf0001):
    text = plan_text(series_jobs.return_correlation(spark, sf0001), "simple")
    assert text.count("FlatMapGroupsInPandas") == 1
    assert "FlatMapGroupsInPandas [base_currency_symbol" in text and "block" in text


def test_upsert_shuffles_the_versions_of_winners_once(spark, sf0001):
    rates = read_table(spark, sf0001, "exchange_rates")
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        text = plan_text(merge.upsert(rates, merge.latest_per_key(rates, ["rate_date"])), "simple")
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert text.count("ReusedExchange") == 1
