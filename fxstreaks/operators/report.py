"""The streak leaderboard.

``streak_report`` ranks currency pairs by the mean length and mean gain of
their rising streaks and keeps the top ``top_k`` pairs by either measure.
Averages are rounded to six places before ranking so that summation order can
never flip a tie.

Plan shape: one partial aggregate per (pair, date), one hash exchange on the
pair for the windows and the per-pair aggregates, then one small
single-partition exchange holding one row per pair for the global ranks.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fxstreaks.functions.columns import is_finite, percent_change, usable
from fxstreaks.operators.rates import cutoff_condition
from fxstreaks.operators.streaks import flagged_streak_rows, streaks_from_ids
from fxstreaks.schema import (
    AVG_GAIN,
    AVG_LENGTH,
    BASE,
    CURRENCY,
    DATE,
    GAIN_RANK,
    LENGTH_RANK,
    PAIR,
    RATE,
    REPORT_COLUMNS,
)
from fxstreaks.session import checkpoint_root

# Rates that one task copies to their month ends; each takes most of a kilobyte there.
ROWS_PER_TASK = 500_000


def pair_averages(streaks: DataFrame, min_length: int = 2, keys: list[str] = PAIR) -> DataFrame:
    """Mean length and mean non-null gain of each pair's streaks of at least ``min_length``."""
    return (
        streaks.where(F.col("length") >= min_length)
        .groupBy(*keys)
        .agg(
            F.round(F.avg("length"), 6).alias(AVG_LENGTH),
            F.round(F.avg("gain_pct"), 6).alias(AVG_GAIN),
        )
    )


def rank_pairs(averages: DataFrame, within: list[str] = ()) -> DataFrame:
    """Competition ranks, descending, ties shared; a null gain ranks last."""
    by_length = Window.partitionBy(*within).orderBy(F.desc(AVG_LENGTH))
    by_gain = Window.partitionBy(*within).orderBy(F.desc_nulls_last(AVG_GAIN))
    return averages.withColumn(LENGTH_RANK, F.rank().over(by_length).cast("bigint")).withColumn(
        GAIN_RANK, F.rank().over(by_gain).cast("bigint")
    )


def top_either(ranked: DataFrame, top_k: int) -> DataFrame:
    """Pairs within ``top_k`` on either rank (ties included, so it can exceed 2k rows)."""
    return ranked.where((F.col(LENGTH_RANK) <= top_k) | (F.col(GAIN_RANK) <= top_k))


def order_report(report: DataFrame, leading: list[str] = ()) -> DataFrame:
    return report.orderBy(*leading, LENGTH_RANK, GAIN_RANK, BASE, CURRENCY)


def report_streaks(
    rates: DataFrame,
    as_of: dt.datetime | Column | None = None,
    lookback: dt.timedelta | None = None,
) -> DataFrame:
    """Streaks of every pair; with a lookback only rises after the cut-off count."""
    return streaks_from_ids(flagged_streak_rows(rates), cutoff_condition(as_of, lookback))


def pair_rankings(
    rates: DataFrame,
    *,
    as_of: dt.datetime | Column | None = None,
    lookback: dt.timedelta | None = None,
    min_length: int = 2,
) -> DataFrame:
    """Both ranks for every pair with a qualifying streak, without the cut."""
    averages = pair_averages(report_streaks(rates, as_of, lookback), min_length)
    return rank_pairs(averages).select(*REPORT_COLUMNS)


def streak_report(
    rates: DataFrame,
    *,
    as_of: dt.datetime | Column | None = None,
    lookback: dt.timedelta | None = None,
    min_length: int = 2,
    top_k: int = 5,
) -> DataFrame:
    """The leaderboard: pairs in the top ``top_k`` by mean streak length or gain.

    With ``lookback`` only rises dated after ``as_of - lookback`` count; each is
    still compared with its true previous date.
    """
    ranked = pair_rankings(rates, as_of=as_of, lookback=lookback, min_length=min_length)
    return order_report(top_either(ranked, top_k))


def streak_report_by_base(rates: DataFrame, *, min_length: int = 2, top_k: int = 5) -> DataFrame:
    """The leaderboard computed separately within each base currency."""
    averages = pair_averages(report_streaks(rates), min_length)
    ranked = rank_pairs(averages, within=[BASE])
    return order_report(top_either(ranked, top_k).select(*REPORT_COLUMNS), leading=[BASE])


def currency_names(metadata: DataFrame) -> DataFrame:
    """One display name per exact symbol: the smallest non-null name, by code point."""
    return (
        metadata.where(F.col("currency_symbol").isNotNull())
        .groupBy("currency_symbol")
        .agg(F.min("currency_name").alias("currency_name"))
    )


def named_streak_report(rates: DataFrame, metadata: DataFrame, **options) -> DataFrame:
    """The leaderboard with each quoted currency's display name (null when unknown).

    The name table is one row per currency, so the adaptive planner can
    broadcast it once its measured size is small; otherwise it is a normal
    shuffle join.
    """
    report = streak_report(rates, **options)
    named = report.join(currency_names(metadata), on=CURRENCY, how="left")
    return order_report(
        named.select(BASE, CURRENCY, "currency_name", *REPORT_COLUMNS[2:])
    )


def report_dates(first: dt.date, last: dt.date) -> list[dt.date]:
    """Month-end dates from the month of ``first`` to the month of ``last``."""
    out = []
    year, month = first.year, first.month
    while (year, month) <= (last.year, last.month):
        nxt = dt.date(year + (month == 12), month % 12 + 1, 1)
        out.append(nxt - dt.timedelta(days=1))
        year, month = nxt.year, nxt.month
    return out


def month_end_reports(
    rates: DataFrame,
    first_month: dt.date,
    last_month: dt.date,
    *,
    window_days: int = 90,
    min_length: int = 2,
    top_k: int = 5,
    n_rates: int | None = None,
) -> DataFrame:
    """Leaderboards as of every month end, each over the ``window_days`` before it.

    For report date D only dates up to D exist and a rise counts when dated
    from D - (window_days - 1) to D.  Rather than re-running the report per
    date, each rise is copied to the (at most four) month ends whose window
    holds it, and all reports are computed in one pass grouped by report date.
    With ``n_rates``, the number of rows in ``rates``, the pairs are spread over so
    many tasks that the memory of each stays the same as the table grows.
    """
    tasks = None if n_rates is None else max(rates.sparkSession.sparkContext.defaultParallelism, -(-n_rates // ROWS_PER_TASK))
    span = window_days - 1
    last_report = report_dates(last_month, last_month)[-1]
    first_report = report_dates(first_month, first_month)[-1]
    rises = flagged_streak_rows(rates, tasks).where(F.col("rate_change") == 1)
    month_starts = F.sequence(
        F.trunc(DATE, "month"), F.trunc(F.date_add(DATE, span), "month"), F.expr("INTERVAL 1 MONTH")
    )
    ends = F.transform(month_starts, lambda m: F.last_day(m))
    in_window = F.filter(
        ends,
        lambda d: (d >= F.col(DATE))
        & (F.datediff(d, F.col(DATE)) <= span)
        & (d >= F.lit(first_report))
        & (d <= F.lit(last_report)),
    )
    tagged = rises.withColumn("report_date", F.explode(in_window))
    streaks = streaks_from_ids(tagged, extra_keys=["report_date"])
    averages = pair_averages(streaks, min_length, keys=["report_date", *PAIR])
    ranked = rank_pairs(averages, within=["report_date"])
    return top_either(ranked, top_k).select("report_date", *REPORT_COLUMNS)


def reports_over_history(rates: DataFrame, **options) -> DataFrame:
    """``month_end_reports`` for every month from the first to the last stored date."""
    first, last, n_rates = rates.agg(F.min(DATE), F.max(DATE), F.count("*")).first()
    if first is None:  # no dates, so any month gives the empty result
        first = last = dt.date(2000, 1, 1)
    return month_end_reports(rates, first, last, n_rates=n_rates, **options)


def leaderboard_followup(reports: DataFrame, monthly: DataFrame) -> DataFrame:
    """How the pairs of each leaderboard did in the month after it, beside all other pairs.

    ``reports`` holds leaderboard rows by report date and ``monthly`` the close of
    each pair and month.  A pair counts when its closes of both months are finite
    and the first is positive.
    """
    by_month = Window.partitionBy(*PAIR).orderBy("month")
    following = F.when(F.lead("month").over(by_month) == F.add_months("month", 1), F.lead("close_rate").over(by_month))
    changes = monthly.withColumn("next_rate", following).where(
        (F.col("close_rate") > 0) & is_finite(F.col("close_rate")) & is_finite(F.col("next_rate"))
    ).select(F.last_day("month").alias("report_date"), *PAIR, percent_change(F.col("next_rate"), F.col("close_rate")).alias("change"))
    listed = reports.select("report_date", *PAIR, F.lit(True).alias("listed"))
    joined = changes.join(listed, on=["report_date", *PAIR], how="full")
    columns = []
    for name, group in (("listed", F.col("listed")), ("other", F.col("listed").isNull())):
        change = F.when(group, F.col("change"))
        columns += [
            F.count(change).alias(f"{name}_pairs"),
            F.avg(change).alias(f"{name}_change_pct"),
            F.avg((change > 0).cast("int")).alias(f"{name}_risen_share"),
        ]
    return joined.groupBy("report_date").agg(*columns, F.count("listed").alias("leaders")).where("leaders > 0").drop("leaders")


def _with_previous_in_currency(rows: DataFrame) -> DataFrame:
    """Add the rate of the preceding row of each quoted currency, whatever its base, to distinct rows.

    Rows are ordered by date, base and rate, nulls last. Within a day a window
    finds the preceding row. A day's first row gets the last rate of the currency's
    day before, carried over from a table with one row per currency and day, so no
    task holds all rows of a currency.
    """
    in_order = [F.col(BASE), F.col(RATE).isNull(), F.col(RATE)]
    last_rates = rows.groupBy(CURRENCY, DATE).agg(F.max_by(RATE, F.struct(*in_order)).alias("last_rate"))
    carried = last_rates.select(
        CURRENCY, DATE, F.lag("last_rate").over(Window.partitionBy(CURRENCY).orderBy(DATE)).alias("carried_rate")
    )
    in_day = Window.partitionBy(CURRENCY, DATE).orderBy(*in_order)
    return rows.join(carried, on=[CURRENCY, DATE]).withColumn(
        "previous_rate", F.when(F.row_number().over(in_day) == 1, F.col("carried_rate")).otherwise(F.lag(RATE).over(in_day))
    )


def streak_report_literal(
    rates: DataFrame,
    *,
    as_of: dt.datetime | Column | None = None,
    lookback: dt.timedelta | None = None,
    top_k: int = 5,
) -> DataFrame:
    """The leaderboard exactly as its SQL definition computes it when read literally.

    It differs from ``streak_report`` on purpose: the previous rate is taken
    per quoted currency whatever the base; streak ids count non-rises of all
    currencies dated on or before each row; the first rise of every id is
    dropped; the gain is (high - low / low) * 100; averages weigh rows, not
    streaks; and the base is not output.  NaN rates count as null and repeated
    rows all count.  With ``lookback`` (the deployed report uses one day), rows
    dated before the cut-off are dropped after the previous rate is taken.

    A streak id is the same for all rows of a date, so there are at most as many
    ids as days. The running count and each id's length, first rise and extreme
    rates are therefore small tables, built from partial aggregates and joined
    back. No step moves the rows of one currency or one id to a single task.
    """
    # Equal rows are counted first, not repeated: at most the first of them is a rise.
    by_value = (
        rates.where(F.col(BASE).isNotNull() & F.col(CURRENCY).isNotNull() & F.col(DATE).isNotNull())
        .groupBy(CURRENCY, DATE, BASE, usable(RATE).alias(RATE))
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )
    rise = F.coalesce((F.col(RATE) > F.col("previous_rate")).cast("int"), F.lit(0))
    flagged = _with_previous_in_currency(by_value).withColumn("rate_change", rise)
    cutoff = cutoff_condition(as_of, lookback)
    if cutoff is not None:
        flagged = flagged.where(cutoff)
    # Several small tables follow from the flagged rows, so these are stored.
    checkpoint_root(rates.sparkSession)
    flagged = flagged.select(DATE, BASE, CURRENCY, RATE, "n_rows", "rate_change").checkpoint()
    per_date = flagged.groupBy(DATE).agg(F.sum(F.col("n_rows") - F.col("rate_change")).alias("non_rises"))
    streak_ids = per_date.select(DATE, F.sum("non_rises").over(Window.orderBy(DATE)).alias("streak_id"))
    rises = flagged.where("rate_change = 1").join(streak_ids, on=DATE)
    row = F.struct(DATE, BASE, CURRENCY, RATE)
    firsts = rises.groupBy("streak_id").agg(F.min(row).alias("first_rise"), F.count(F.lit(1)).alias("length"))
    kept = rises.join(firsts, on="streak_id").where(row != F.col("first_rise"))
    extremes = kept.groupBy("streak_id").agg(F.max(RATE).alias("high"), F.min(RATE).alias("low"))
    gain = (F.col("high") - F.try_divide(F.col("low"), F.col("low"))) * F.lit(100.0)
    measured = (
        kept.groupBy("streak_id", "length", BASE, CURRENCY).agg(F.count(F.lit(1)).alias("n"))
        .join(extremes.select("streak_id", gain.alias("gain")), on="streak_id")
    )
    averages = measured.groupBy(BASE, CURRENCY).agg(
        F.round(F.sum(F.col("length") * F.col("n")) / F.sum("n"), 6).alias(AVG_LENGTH),
        F.round(F.try_divide(F.sum(F.col("gain") * F.col("n")), F.sum(F.when(F.col("gain").isNotNull(), F.col("n")))), 6).alias(AVG_GAIN),
    )
    ranked = top_either(rank_pairs(averages), top_k)
    return ranked.orderBy(LENGTH_RANK, GAIN_RANK, BASE, CURRENCY).select(
        CURRENCY, AVG_LENGTH, AVG_GAIN, LENGTH_RANK, GAIN_RANK
    )
