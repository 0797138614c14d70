"""Daily rate series: one rate per pair and date, previous rate, rise flag.

Every series operator starts here.  The plan is the same each time:

1. ``daily_rates`` groups raw rows by (base, currency, date) with a partial
   (map-side) aggregate, so repeated batches and re-sent rows collapse before
   the shuffle.  After it a pair holds at most one row per calendar day, which
   bounds every later per-pair window by the length of the date span, however
   the raw rows are skewed.
2. ``rise_flags`` adds the previous observed rate with one window partitioned
   by pair and ordered by date (one hash exchange on the pair).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fxstreaks.functions.columns import all_not_null, usable
from fxstreaks.schema import BASE, CURRENCY, DATE, KEY, PAIR, RATE

PREVIOUS = "previous_rate"
RISE = "rate_change"


def with_keys(rates: DataFrame) -> DataFrame:
    """Rows whose pair and date are all present; symbols are compared as stored."""
    return rates.where(all_not_null(BASE, CURRENCY, DATE))


def daily_rates(rates: DataFrame) -> DataFrame:
    """One row per pair and date: the largest non-null, non-NaN rate, else null."""
    return with_keys(rates).groupBy(*KEY).agg(F.max(usable(RATE)).alias(RATE))


def usable_daily_rates(rates: DataFrame) -> DataFrame:
    """``daily_rates`` without the dates that have no usable rate."""
    return daily_rates(rates).where(F.col(RATE).isNotNull())


def pair_order() -> Window:
    return Window.partitionBy(*PAIR).orderBy(DATE)


def rise_flags(daily: DataFrame) -> DataFrame:
    """Add the previous observed rate and a strict-rise flag.

    The previous rate comes from the pair's previous date, whatever the calendar
    gap.  The flag is 1 only when both rates are present and the rate is
    strictly greater, so a series 1, null, 2, 3 gives 0, 0, 0, 1.
    """
    return daily.withColumn(PREVIOUS, F.lag(RATE).over(pair_order())).withColumn(
        RISE, F.when(F.col(RATE) > F.col(PREVIOUS), F.lit(1)).otherwise(F.lit(0))
    )


def rate_flags(rates: DataFrame) -> DataFrame:
    """Raw rows to flagged daily rows (the rise_flag output)."""
    return rise_flags(daily_rates(rates)).select(*KEY, RATE, PREVIOUS, RISE)


def cutoff_condition(as_of: dt.datetime | Column | None, lookback: dt.timedelta | None) -> Column | None:
    """Dates later than ``as_of - lookback``, each date taken as midnight.

    ``as_of`` defaults to the session's local wall clock, as a daily job would
    use.  Returns None when there is no lookback.
    """
    if lookback is None:
        return None
    if as_of is None:
        as_of_col = F.localtimestamp()
    elif isinstance(as_of, Column):
        as_of_col = as_of
    else:
        # From text, so the wall-clock time does not shift with any time zone.
        as_of_col = F.lit(as_of.isoformat(sep=" ")).cast("timestamp_ntz")
    cutoff = as_of_col - F.make_dt_interval(
        F.lit(lookback.days), F.lit(0), F.lit(0), F.lit(lookback.seconds + lookback.microseconds / 1e6)
    )
    return F.col(DATE).cast("timestamp_ntz") > cutoff


def lookback_filter(flags: DataFrame, as_of, lookback: dt.timedelta) -> DataFrame:
    """Keep flagged rows dated after the cut-off.

    Applied after the previous rate is taken, so the first kept date of a pair
    is still compared with its true predecessor.
    """
    return flags.where(cutoff_condition(as_of, lookback))
