"""Cross rates between bases: implied dollar rates, arbitrage loops, best paths."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fxstreaks.operators.rates import pair_order, usable_daily_rates
from fxstreaks.schema import BASE, CURRENCY, DATE, KEY, PAIR, RATE

DOLLAR = "USD"


def positive_daily_rates(rates: DataFrame) -> DataFrame:
    return usable_daily_rates(rates).where(F.col(RATE) > 0)


def convert_amounts(amounts: DataFrame, rates: DataFrame, base: str = DOLLAR) -> DataFrame:
    """Add ``rate_date``, ``exchange_rate`` and ``amount_usd``: amounts at the last rate up to their date.

    ``amounts`` has ``currency_symbol``, ``invoice_date`` and ``amount``.  The rate
    is looked up once for each currency and date in use; only that small table is
    sorted by time, and the amounts meet it in an equi-join.  So a currency with
    most of the amounts never fills one task's window.
    """
    quoted = usable_daily_rates(rates.where((F.col(BASE) == base) & (F.col(RATE) > 0) & (F.col(RATE) < float("inf"))))
    known = quoted.select(CURRENCY, F.col(DATE).alias("invoice_date"), F.struct(DATE, RATE).alias("rate"))
    wanted = amounts.select(CURRENCY, "invoice_date").distinct()
    so_far = Window.partitionBy(CURRENCY).orderBy("invoice_date").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    dated = wanted.join(known, on=[CURRENCY, "invoice_date"], how="full").withColumn(
        "rate", F.last("rate", ignorenulls=True).over(so_far)
    )
    found = dated.select(CURRENCY, "invoice_date", "rate.*")
    return amounts.join(found, on=[CURRENCY, "invoice_date"], how="left").withColumn("amount_usd", F.col("amount") / F.col(RATE))


def usd_cross_rates(rates: DataFrame, anchor: str = DOLLAR) -> DataFrame:
    """Units of each other base per one ``anchor`` unit, implied through each shared quote.

    An equi-join on (date, quoted currency): every output row is one shared
    quote on one date, so the join emits nothing it does not return.
    """
    daily = positive_daily_rates(rates)
    anchor_side = daily.where(F.col(BASE) == anchor).select(
        DATE, CURRENCY, F.col(RATE).alias("anchor_rate")
    )
    others = daily.where(F.col(BASE) != anchor)
    joined = others.join(anchor_side, on=[DATE, CURRENCY])
    return joined.select(
        DATE,
        BASE,
        F.col(CURRENCY).alias("via_symbol"),
        (F.col("anchor_rate") / F.col(RATE)).alias("implied_rate"),
    )


FILL_DDL = (
    "base_currency_symbol string, currency_symbol string, rate_date date, estimated_rate double, via_bases bigint"
)


def _medians(values: np.ndarray) -> np.ndarray:
    """The median of every row without its NaN; NaN for a row with nothing else."""
    row, n = np.arange(len(values)), (~np.isnan(values)).sum(axis=1)
    ordered = np.sort(values, axis=1)  # NaN last
    return ordered[row, np.maximum(n - 1, 0) // 2] * 0.5 + ordered[row, np.minimum(n // 2, values.shape[1] - 1)] * 0.5


def _fill_day(day: pa.Table) -> pa.Table:
    """Estimates for the rows of one date that have no rate, from those that have one."""
    bases, base = np.unique(day[BASE].to_numpy(), return_inverse=True)
    currencies, currency = np.unique(day[CURRENCY].to_numpy(), return_inverse=True)
    rate = day[RATE].to_numpy()
    quoted = np.full((len(bases), len(currencies)), np.nan)
    quoted[base, currency] = rate
    estimate, partners = np.full(len(rate), np.nan), np.zeros(len(rate), np.int64)
    missing = np.isnan(rate)
    with np.errstate(over="ignore", under="ignore"):
        for a in np.unique(base[missing]):
            value = _medians(quoted[a] / quoted)  # of this base in every other one
            value[a] = np.nan
            rows = np.flatnonzero(missing & (base == a))
            offers = quoted[:, currency[rows]].T * value
            estimate[rows], partners[rows] = _medians(offers), (~np.isnan(offers)).sum(axis=1)
    found = pa.array(partners > 0)
    return day.select(KEY).append_column("estimated_rate", pa.array(estimate)).append_column("via_bases", pa.array(partners)).filter(found)


def cross_rate_fill(rates: DataFrame) -> DataFrame:
    """Estimate the rates missing inside each pair's history from other bases' rates of the same day.

    Base A is valued in base B by the median of their rates' ratio over all
    currencies that both quote that day. Each B that quotes the missing currency
    then gives an estimate, and the median of these is returned, with their number.
    A day's rates and gaps meet in one group, with one row per pair at most, so the
    comparisons between bases are never shuffled.
    """
    daily = positive_daily_rates(rates.where(F.col(RATE) < float("inf")))
    following = F.lead(DATE).over(pair_order())
    missing = F.when(F.datediff(following, DATE) > 1, F.sequence(F.date_add(DATE, 1), F.date_sub(following, 1)))
    # Every rate, and after it the days without one until the pair's next rate.
    days = F.concat(F.array(DATE), F.coalesce(missing, F.array().cast("array<date>")))
    series = daily.select(*PAIR, RATE, days.alias("days")).select(*PAIR, RATE, F.posexplode("days").alias("place", DATE))
    known = F.when(F.col("place") == 0, F.col(RATE)).otherwise(F.lit(float("nan")))
    return series.select(*KEY, known.alias(RATE)).groupBy(DATE).applyInArrow(_fill_day, FILL_DDL)


def cross_rate_consistency(rates: DataFrame, anchor: str = DOLLAR) -> DataFrame:
    """Spread of the implied anchor rates per base and date, where two or more exist."""
    implied = usd_cross_rates(rates, anchor)
    return (
        implied.groupBy(DATE, BASE)
        .agg(
            F.count(F.lit(1)).alias("via_count"),
            F.min("implied_rate").alias("min_implied"),
            F.max("implied_rate").alias("max_implied"),
        )
        .where(F.col("via_count") >= 2)
        .withColumn("spread_pct", (F.col("max_implied") / F.col("min_implied") - F.lit(1.0)) * F.lit(100.0))
    )


def rates_on(rates: DataFrame, on_date: dt.date) -> DataFrame:
    """Positive daily rates of one date; the date filter reaches the Parquet scan."""
    return positive_daily_rates(rates.where(F.col(DATE) == F.lit(on_date)))


def arbitrage_loops(rates: DataFrame, on_date: dt.date, min_gain_pct: float = 0.2) -> DataFrame:
    """Loops base_a -> quote_a -> base_b -> quote_b -> base_a returning over ``min_gain_pct``.

    For two bases, each shared quote Q gives a cross rate x_Q = r(a, Q) / r(b, Q),
    and the loop through Q1 and Q2 gains max(x1 / x2, x2 / x1) - 1.  So a loop
    qualifies exactly when the two log cross rates differ by more than
    ln(1 + min_gain_pct / 100).  The quotes of each base pair are sorted by
    log cross rate; a range window counts how many lie within the threshold
    above each quote, and only the positions beyond it are generated and
    joined back.  The work therefore follows the number of qualifying loops,
    not the square of the quotes.  Candidates are re-checked with the exact
    product formula.  Only the rates of one date take part.
    """
    day = rates_on(rates, on_date).select(BASE, CURRENCY, RATE)
    a = day.select(F.col(BASE).alias("base_a"), CURRENCY, F.col(RATE).alias("r_a"))
    b = day.select(F.col(BASE).alias("base_b"), CURRENCY, F.col(RATE).alias("r_b"))
    shared = a.join(b, on=CURRENCY).where(F.col("base_a") < F.col("base_b"))
    group = ["base_a", "base_b"]
    threshold = math.log1p(min_gain_pct / 100.0)
    sorted_quotes = Window.partitionBy(*group).orderBy("log_x")
    with_log = shared.withColumn("log_x", F.log(F.col("r_a")) - F.log(F.col("r_b")))
    quotes = with_log.select(
        *group,
        F.col(CURRENCY).alias("quote"),
        "r_a",
        "r_b",
        "log_x",
        F.row_number().over(sorted_quotes).alias("position"),
        F.count(F.lit(1)).over(Window.partitionBy(*group)).alias("quotes"),
        # Quotes at or below log_x + threshold (a small margin keeps borderline loops for the exact check).
        (
            F.rank().over(sorted_quotes)
            - 1
            + F.expr(
                "count(1) OVER (PARTITION BY base_a, base_b ORDER BY log_x "
                f"RANGE BETWEEN CURRENT ROW AND {threshold * (1 - 1e-9)!r} FOLLOWING)"
            )
        ).alias("within"),
    )
    lower = quotes.where(F.col("within") < F.col("quotes")).select(
        *group,
        F.col("quote").alias("q_low"),
        F.col("r_a").alias("ra_low"),
        F.col("r_b").alias("rb_low"),
        F.explode(F.sequence(F.col("within") + 1, F.col("quotes"))).alias("position"),
    )
    upper = quotes.select(
        *group, "position", F.col("quote").alias("q_high"), F.col("r_a").alias("ra_high"), F.col("r_b").alias("rb_high")
    )
    pairs = lower.join(upper, on=[*group, "position"])
    first_low = F.col("q_low") < F.col("q_high")
    quote_a = F.when(first_low, F.col("q_low")).otherwise(F.col("q_high"))
    quote_b = F.when(first_low, F.col("q_high")).otherwise(F.col("q_low"))
    r_a1 = F.when(first_low, F.col("ra_low")).otherwise(F.col("ra_high"))
    r_b1 = F.when(first_low, F.col("rb_low")).otherwise(F.col("rb_high"))
    r_a2 = F.when(first_low, F.col("ra_high")).otherwise(F.col("ra_low"))
    r_b2 = F.when(first_low, F.col("rb_high")).otherwise(F.col("rb_low"))
    p = r_a1 * r_b2 / (r_b1 * r_a2)
    gain = (F.greatest(p, F.lit(1.0) / p) - F.lit(1.0)) * F.lit(100.0)
    return pairs.select(
        *group, quote_a.alias("quote_a"), quote_b.alias("quote_b"), gain.alias("gain_pct")
    ).where(F.col("gain_pct") > min_gain_pct)


def best_conversion_path(rates: DataFrame, on_date: dt.date, hops: int = 4, start: str = DOLLAR) -> DataFrame:
    """Most one ``start`` unit can become in each currency within ``hops`` conversions.

    A pair (B, Q) with rate r converts one B into r Q and one Q into 1/r B.
    Because factors are positive, the best value after k conversions is the
    best value after k - 1 times one more factor, so each hop is one join of
    a per-currency frontier with the edges and one max per currency
    (a max-product relaxation).
    """
    day = rates_on(rates, on_date)
    edges = day.select(F.col(BASE).alias("src"), F.col(CURRENCY).alias("dst"), F.col(RATE).alias("factor")).unionByName(
        day.select(F.col(CURRENCY).alias("src"), F.col(BASE).alias("dst"), (F.lit(1.0) / F.col(RATE)).alias("factor"))
    )
    frontier = (
        edges.where(F.col("src") == start)
        .groupBy(F.col("dst").alias("node"))
        .agg(F.max("factor").alias("value"))
    )
    reached = frontier
    for _ in range(hops - 1):
        frontier = (
            frontier.join(edges, frontier["node"] == edges["src"])
            .groupBy(F.col("dst").alias("node"))
            .agg(F.max(F.col("value") * F.col("factor")).alias("value"))
        )
        reached = reached.unionByName(frontier)
    best = reached.groupBy(F.col("node").alias(CURRENCY)).agg(F.max("value").alias("best_value"))
    direct = day.where(F.col(BASE) == start).select(CURRENCY, F.col(RATE).alias("direct_value"))
    return best.where(F.col(CURRENCY) != start).join(direct, on=CURRENCY, how="left")
