"""Mergeable summaries of a pair's rates, so that a change is applied without its whole history.

A summary stands for a stretch of one pair's dates. It keeps what a later merge
needs: the first and last rate, the run of rises that is open at either end, and
totals of the streaks that ended inside. ``merge`` joins the summaries of two
neighbouring stretches, so the streaks of any span follow from those of its parts,
and a new rate changes one month's summary only.

The streaks are those of ``fxstreaks.operators.streaks``: a rise needs two known
rates, and a streak's gain runs from the rate before its first rise to its last.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fxstreaks.functions.columns import percent_change
from fxstreaks.operators.report import AVG_GAIN, AVG_LENGTH
from fxstreaks.schema import DATE, PAIR, RATE

MONTH = "month"
SUMMARY_TYPE = (
    "struct<first_date: date, last_date: date, first_rate: double, last_rate: double, broken: boolean, "
    "head: bigint, head_high: double, tail: bigint, tail_low: double, tail_start: date, "
    "streaks: bigint, days: bigint, gains: double, gained: bigint>"
)
TOTALS = ["streaks", "days", "gains", "gained"]


def _streak_totals(length: Column, low: Column, high: Column, min_length: int) -> list[Column]:
    """What one finished run adds to ``TOTALS``; shorter runs add nothing."""
    counts, gain = length >= min_length, percent_change(high, low)
    amounts = (F.lit(1), length, gain, gain.isNotNull().cast("bigint"))
    return [F.coalesce(F.when(counts, amount), F.lit(0)) for amount in amounts]


def _one_day(day: Column) -> Column:
    date, rate, none = day[DATE], day[RATE], F.lit(0)
    return F.struct(date, date, rate, rate, F.lit(False), none, rate, none, rate, F.lit(None), *[none] * 4).cast(SUMMARY_TYPE)


def merge(a: Column, b: Column, min_length: int) -> Column:
    """The summary of two neighbouring stretches, ``a`` before ``b``.

    ``broken`` says that a date inside a stretch was no rise. The runs at its two
    ends are then different ones; otherwise all its dates form a single run.
    """
    rise = F.coalesce(b["first_rate"] > a["last_rate"], F.lit(False))
    joined = a["tail"] + 1 + b["head"]
    into_head, into_tail = rise & ~a["broken"], rise & ~b["broken"]
    ended = [
        (rise & a["broken"] & b["broken"], joined, a["tail_low"], b["head_high"]),
        (~rise & a["broken"], a["tail"], a["tail_low"], a["last_rate"]),
        (~rise & b["broken"], b["head"], b["first_rate"], b["head_high"]),
    ]
    added = [_streak_totals(F.when(happens, length), low, high, min_length) for happens, length, low, high in ended]
    return F.struct(
        a["first_date"], b["last_date"], a["first_rate"], b["last_rate"], a["broken"] | b["broken"] | ~rise,
        F.when(into_head, joined).otherwise(a["head"]), F.when(into_head, b["head_high"]).otherwise(a["head_high"]),
        F.when(into_tail, joined).otherwise(b["tail"]), F.when(into_tail, a["tail_low"]).otherwise(b["tail_low"]),
        F.when(into_tail, F.when(a["tail"] > 0, a["tail_start"]).otherwise(b["first_date"])).otherwise(b["tail_start"]),
        *[a[name] + b[name] + sum(parts, F.lit(0)) for name, *parts in zip(TOTALS, *added, strict=True)],
    ).cast(SUMMARY_TYPE)


def _merge_all(parts: Column, min_length: int) -> Column:
    return F.aggregate(F.slice(parts, 2, F.size(parts)), parts[0], lambda a, b: merge(a, b, min_length))


def summarise_months(daily: DataFrame, min_length: int = 2) -> DataFrame:
    """One ``summary`` for each pair and month of ``daily``, which has one row per pair and date."""
    days = daily.groupBy(*PAIR, F.trunc(DATE, "month").alias(MONTH)).agg(
        F.array_sort(F.collect_list(F.struct(DATE, RATE))).alias("days")
    )
    return days.select(*PAIR, MONTH, _merge_all(F.transform("days", _one_day), min_length).alias("summary"))


def summarise_pairs(months: DataFrame, min_length: int = 2) -> DataFrame:
    """One ``summary`` for each pair, merged from those of its months."""
    listed = months.groupBy(*PAIR).agg(F.array_sort(F.collect_list(F.struct(MONTH, "summary"))).alias("months"))
    return listed.select(*PAIR, _merge_all(F.transform("months", lambda m: m["summary"]), min_length).alias("summary"))


def averages(pairs: DataFrame, min_length: int = 2) -> DataFrame:
    """Mean length and gain of each pair's streaks, as the leaderboard ranks them; null without a streak."""
    s = F.col("summary")
    runs = [
        (F.when(s["broken"], s["head"]), s["first_rate"], s["head_high"]),
        (s["tail"], s["tail_low"], s["last_rate"]),
    ]
    added = [_streak_totals(*run, min_length) for run in runs]
    streaks, days, gains, gained = [s[name] + head + tail for name, head, tail in zip(TOTALS, *added, strict=True)]
    return pairs.select(
        *PAIR, F.round(F.try_divide(days, streaks), 6).alias(AVG_LENGTH), F.round(F.try_divide(gains, gained), 6).alias(AVG_GAIN)
    )


def current_streaks(pairs: DataFrame) -> DataFrame:
    """Pairs whose latest date is a rise, with the streak that runs up to it."""
    s = F.col("summary")
    return pairs.where(s["tail"] > 0).select(
        *PAIR, s["last_date"].alias("last_date"), s["tail_start"].alias("since_date"), s["tail"].alias("current_length"),
        percent_change(s["last_rate"], s["tail_low"]).alias("gain_pct"),
    )
