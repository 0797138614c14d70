"""Small column builders used across operators.

Everything here returns a ``Column`` made of built-in functions, so the
expressions stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def usable(rate: Column | str) -> Column:
    """The rate, or null when it is null or NaN."""
    rate = F.col(rate) if isinstance(rate, str) else rate
    return F.when(~F.isnan(rate), rate)


def is_finite(value: Column) -> Column:
    """True for a number that is neither NaN nor infinite (null stays null)."""
    return ~F.isnan(value) & (F.abs(value) < F.lit(float("inf")))


def percent_change(new: Column, old: Column) -> Column:
    """(new - old) / old * 100; null when old is null or 0."""
    return F.try_divide(new - old, old) * F.lit(100.0)


def reasons(*checks: tuple[str, Column]) -> Column:
    """Array of the names whose condition holds, in the given order.

    Pass the checks already sorted by name to get an alphabetical list.
    """
    return F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]))


def all_not_null(*cols: str) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def report_date_key(run_time: Column) -> Column:
    """The name of a run's report file: the run date as YYYY-MM-DD.csv."""
    return F.concat(F.date_format(run_time, "yyyy-MM-dd"), F.lit(".csv"))
