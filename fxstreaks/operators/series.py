"""Per-pair time-series analytics on the daily rate series.

All of them start from ``daily_rates`` (one row per pair and date after a
map-side combine) and use windows partitioned by pair, so each per-pair
group is bounded by the number of calendar days in the span.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fxstreaks.functions.columns import percent_change
from fxstreaks.operators.rates import PREVIOUS, daily_rates, pair_order, rise_flags, usable_daily_rates
from fxstreaks.schema import BASE, CURRENCY, DATE, PAIR, RATE


def rate_outliers(rates: DataFrame, threshold_pct: float = 20.0) -> DataFrame:
    """Day-to-day moves larger than ``threshold_pct`` percent in either direction."""
    flags = rise_flags(daily_rates(rates))
    moves = flags.where(
        F.col(RATE).isNotNull() & F.col(PREVIOUS).isNotNull() & (F.col(PREVIOUS) != 0)
    ).withColumn("change_pct", (F.col(RATE) - F.col(PREVIOUS)) / F.col(PREVIOUS) * F.lit(100.0))
    # Two infinite rates in a row have no change; NaN would compare as larger than any number.
    return moves.where((F.abs("change_pct") > threshold_pct) & ~F.isnan("change_pct")).select(
        BASE, CURRENCY, DATE, PREVIOUS, RATE, "change_pct"
    )


def stale_rates(rates: DataFrame, min_dates: int = 5) -> DataFrame:
    """Runs of at least ``min_dates`` consecutive usable dates with exactly equal rates."""
    daily = usable_daily_rates(rates)
    order = pair_order()
    starts = daily.withColumn(
        "new_run",
        F.when(F.lag(RATE).over(order).eqNullSafe(F.col(RATE)), F.lit(0)).otherwise(F.lit(1)),
    )
    runs = starts.withColumn(
        "run_id", F.sum("new_run").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    grouped = runs.groupBy(*PAIR, "run_id").agg(
        F.min(DATE).alias("run_start"),
        F.max(DATE).alias("run_end"),
        F.count(F.lit(1)).alias("dates"),
        F.min(RATE).alias(RATE),
    )
    return grouped.where(F.col("dates") >= min_dates).select(
        BASE, CURRENCY, "run_start", "run_end", "dates", RATE
    )


def latest_rates(rates: DataFrame) -> DataFrame:
    """Each pair's latest usable rate, its date and the change since the previous usable date."""
    daily = usable_daily_rates(rates)
    order = pair_order()
    marked = daily.withColumn(PREVIOUS, F.lag(RATE).over(order)).withColumn(
        "is_latest", F.lead(DATE).over(order).isNull()
    )
    return marked.where("is_latest").select(
        BASE, CURRENCY, DATE, RATE, PREVIOUS,
        percent_change(F.col(RATE), F.col(PREVIOUS)).alias("change_pct"),
    )


def rate_gaps(rates: DataFrame, max_gap_days: int = 7) -> DataFrame:
    """Holes of more than ``max_gap_days`` calendar days between consecutive usable dates."""
    daily = usable_daily_rates(rates)
    nxt = daily.withColumn("next_date", F.lead(DATE).over(pair_order()))
    return nxt.where(F.datediff("next_date", DATE) > max_gap_days).select(
        BASE, CURRENCY, F.col(DATE).alias("last_date"), "next_date",
        (F.datediff("next_date", DATE) - 1).alias("missing_days"),
    )


def pair_drawdowns(rates: DataFrame) -> DataFrame:
    """Each pair's largest peak-to-trough decline of its usable, positive rates.

    A running maximum per pair (one window, bounded by the date span) gives
    every date's peak so far and the earliest date that peak was reached; the
    trough is the date with the deepest fall below its peak (the earliest on
    ties).  Pairs that never fell below an earlier peak are not listed.
    """
    daily = usable_daily_rates(rates).where(F.col(RATE) > 0)
    so_far = pair_order().rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # The largest rate so far, the earliest date on ties (largest negated day number).
    peak = F.max(F.struct(F.col(RATE).alias("rate"), (-F.unix_date(DATE)).alias("day"))).over(so_far)
    marked = daily.withColumn("peak", peak).select(
        BASE,
        CURRENCY,
        DATE,
        RATE,
        F.col("peak.rate").alias("peak_rate"),
        F.date_from_unix_date(-F.col("peak.day")).alias("peak_date"),
    ).withColumn("drawdown_pct", (F.col(RATE) - F.col("peak_rate")) / F.col("peak_rate") * F.lit(100.0))
    deepest = marked.groupBy(*PAIR).agg(
        F.min_by(
            F.struct("peak_date", "peak_rate", F.col(DATE).alias("trough_date"), F.col(RATE).alias("trough_rate"),
                     "drawdown_pct"),
            F.struct("drawdown_pct", DATE),
        ).alias("worst")
    )
    return deepest.select(*PAIR, "worst.*").where(F.col("drawdown_pct") < 0)


def fill_missing_dates(rates: DataFrame) -> DataFrame:
    """Every calendar day from each pair's first to last usable date, rates carried forward.

    Each usable date expands to itself and the days before the next usable
    date, so the fill needs one window and no join against a calendar.
    """
    daily = usable_daily_rates(rates)
    nxt = daily.withColumn("next_date", F.lead(DATE).over(pair_order()))
    last_day = F.coalesce(F.date_sub("next_date", 1), F.col(DATE))
    expanded = nxt.select(BASE, CURRENCY, RATE, F.posexplode(F.sequence(F.col(DATE), last_day)).alias("pos", "day"))
    return expanded.select(
        BASE, CURRENCY, F.col("day").alias(DATE), RATE, (F.col("pos") > 0).alias("filled")
    )


def monthly_ohlc(rates: DataFrame) -> DataFrame:
    """Open, high, low and close of each pair in each calendar month."""
    daily = usable_daily_rates(rates)
    return daily.groupBy(*PAIR, F.trunc(DATE, "month").alias("month")).agg(
        F.min_by(RATE, DATE).alias("open_rate"),
        F.max(RATE).alias("high_rate"),
        F.min(RATE).alias("low_rate"),
        F.max_by(RATE, DATE).alias("close_rate"),
        F.count(F.lit(1)).alias("days"),
    )


def log_returns(rates: DataFrame) -> DataFrame:
    """ln(rate / previous rate) on dates where both are present and positive."""
    flags = rise_flags(daily_rates(rates))
    return flags.where((F.col(RATE) > 0) & (F.col(PREVIOUS) > 0)).select(
        BASE, CURRENCY, DATE, F.ln(F.col(RATE) / F.col(PREVIOUS)).alias("log_return")
    )


def currency_strength_index(rates: DataFrame) -> DataFrame:
    """Each base currency's value against all its quotes, as an index that starts from 100.

    A base's return on a date is the mean log return of its pairs.  Pairs are
    averaged per (base, date) before the running sum, so its window holds one row
    per calendar day.
    """
    finite = F.lit(float("inf"))
    returns = rise_flags(daily_rates(rates)).where(
        (F.col(RATE) > 0) & (F.col(PREVIOUS) > 0) & (F.col(RATE) < finite) & (F.col(PREVIOUS) < finite)
    )
    daily = returns.groupBy(BASE, DATE).agg(
        F.count(F.lit(1)).alias("pairs"), F.avg(F.ln(RATE) - F.ln(PREVIOUS)).alias("mean_return")
    )
    so_far = Window.partitionBy(BASE).orderBy(DATE).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.select(BASE, DATE, "pairs", (F.exp(F.sum("mean_return").over(so_far)) * 100).alias("index_value"))


def pair_volatility(rates: DataFrame) -> DataFrame:
    """Count, mean and sample standard deviation of daily log returns per pair and month."""
    returns = log_returns(rates)
    return returns.groupBy(*PAIR, F.trunc(DATE, "month").alias("month")).agg(
        F.count(F.lit(1)).alias("returns"),
        F.avg("log_return").alias("mean_return"),
        F.stddev_samp("log_return").alias("volatility"),
    )


BLOCK_MOMENTS_DDL = (
    "base_currency_symbol string, currency_a string, currency_b string, n bigint, mean_a double, mean_b double, "
    "m2_a double, m2_b double, co_m double, min_a double, max_a double, min_b double, max_b double"
)


TILE_CURRENCIES = 512
BLOCK_YEARS = 10
CACHED_DAYS = 64


def _block_moments(block: pd.DataFrame) -> pd.DataFrame:
    """Pairwise moments over common days of one base, decade and pair of currency tiles.

    For every two currencies a < b that share days in the block: the number
    of common days, the means of both series over those days, their centred
    sums of squares and cross products, and the extremes of both series (to
    recognise a constant series exactly).  Each series is centred on its own
    block mean first, so steady drifts keep their digits.  An infinite return
    makes the moments NaN, but only for pairs that have it on a common day.
    """
    days, day_index = np.unique(block["rate_date"].to_numpy(), return_inverse=True)
    names, name_index = np.unique(block["currency_symbol"].to_numpy(dtype=str), return_inverse=True)
    x = np.full((len(days), len(names)), np.nan)
    x[day_index, name_index] = block["log_return"].to_numpy(dtype="float64")
    present = ~np.isnan(x)
    finite = np.isfinite(x)
    shift = np.where(finite, x, 0.0).sum(axis=0) / np.maximum(finite.sum(axis=0), 1)
    x0 = np.where(finite, x - shift, 0.0)
    mask = present.astype("float64")
    infinite = (present & ~finite).astype("float64").T @ mask
    n = mask.T @ mask
    sums = x0.T @ mask
    squares = (x0 * x0).T @ mask
    cross = x0.T @ x0
    lows = np.full(n.shape, np.inf)
    highs = np.full(n.shape, -np.inf)
    for first in range(0, len(days), CACHED_DAYS):
        some, known = x[first : first + CACHED_DAYS], present[first : first + CACHED_DAYS]
        for i in np.flatnonzero(known.any(axis=0)):
            both = known[:, [i]] & known
            lows[i] = np.minimum(lows[i], np.where(both, some[:, [i]], np.inf).min(axis=0))
            highs[i] = np.maximum(highs[i], np.where(both, some[:, [i]], -np.inf).max(axis=0))
    a_idx, b_idx = np.triu_indices(len(names), k=1)
    count = n[a_idx, b_idx]
    tile = np.zeros(len(names), dtype="int64")
    tile[name_index] = block["tile"].to_numpy()
    keep = (count > 0) & ((tile[a_idx] != tile[b_idx]) | (block["tile_a"].iloc[0] == block["tile_b"].iloc[0]))
    a_idx, b_idx, count = a_idx[keep], b_idx[keep], count[keep]
    sum_a, sum_b = sums[a_idx, b_idx], sums[b_idx, a_idx]
    mean_a, mean_b = sum_a / count, sum_b / count
    unbounded = np.where(infinite[a_idx, b_idx] + infinite[b_idx, a_idx] > 0, np.nan, 0.0)
    return pd.DataFrame(
        {
            "base_currency_symbol": block["base_currency_symbol"].iloc[0],
            "currency_a": np.asarray(names, dtype=object)[a_idx],
            "currency_b": np.asarray(names, dtype=object)[b_idx],
            "n": count.astype("int64"),
            "mean_a": mean_a + shift[a_idx],
            "mean_b": mean_b + shift[b_idx],
            "m2_a": squares[a_idx, b_idx] - sum_a * mean_a,
            "m2_b": squares[b_idx, a_idx] - sum_b * mean_b,
            "co_m": cross[a_idx, b_idx] - sum_a * mean_b + unbounded,
            "min_a": lows[a_idx, b_idx],
            "max_a": highs[a_idx, b_idx],
            "min_b": lows[b_idx, a_idx],
            "max_b": highs[b_idx, a_idx],
        }
    )


def pair_moments(rates: DataFrame) -> DataFrame:
    """Moments of the log returns of every two currencies of one base, one row per decade.

    Returns are grouped by base, decade and pair of currency tiles (about
    ``TILE_CURRENCIES`` currencies each), which bounds the matrices in a task. The
    rows that leave a group are one per currency pair, so long blocks keep them few.
    """
    decade = F.floor(F.year(DATE) / BLOCK_YEARS).cast("int")
    returns = log_returns(rates).select(BASE, CURRENCY, DATE, "log_return", decade.alias("block"))
    tiles = rates.where(F.col(BASE).isNotNull()).groupBy(BASE).agg(
        F.ceil(F.count_distinct(CURRENCY) / TILE_CURRENCIES).cast("int").alias("tiles")
    )
    tiled = returns.join(tiles, on=BASE).withColumn("tile", F.pmod(F.xxhash64(CURRENCY), "tiles").cast("int"))
    dealt = tiled.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))).select(
        BASE, CURRENCY, DATE, "log_return", "block", "tile",
        F.least("tile", "other").alias("tile_a"), F.greatest("tile", "other").alias("tile_b"),
    )
    return dealt.groupBy(BASE, "block", "tile_a", "tile_b").applyInPandas(_block_moments, BLOCK_MOMENTS_DDL)


def return_correlation(rates: DataFrame, min_common_days: int = 30) -> DataFrame:
    """Pearson correlation of daily log returns for every two currencies of one base.

    Only the days both currencies moved count.  Rather than joining every two
    currencies on every common day, ``pair_moments`` summarises each decade, and
    each pair combines its decades exactly with the parallel-variance rule: pair
    means first, then each block's moments corrected by its offset from those
    means.  A constant series (equal extremes) gets a null correlation, and so does
    a pair with an infinite return on a common day.
    """
    blocks = pair_moments(rates)
    pair = [BASE, "currency_a", "currency_b"]
    # One row per pair holding its blocks (at most one per decade of the span).
    grouped = blocks.groupBy(*pair).agg(
        F.collect_list(F.struct("n", "mean_a", "mean_b", "m2_a", "m2_b", "co_m")).alias("blocks"),
        F.sum("n").alias("common_days"),
        (F.min("min_a") == F.max("max_a")).alias("flat_a"),
        (F.min("min_b") == F.max("max_b")).alias("flat_b"),
    ).where(F.col("common_days") >= min_common_days)

    def over_blocks(term) -> F.Column:
        return F.aggregate("blocks", F.lit(0.0), lambda acc, b: acc + term(b))

    with_means = grouped.withColumn(
        "mu_a", over_blocks(lambda b: b["n"] * b["mean_a"]) / F.col("common_days")
    ).withColumn("mu_b", over_blocks(lambda b: b["n"] * b["mean_b"]) / F.col("common_days"))
    m2_a = over_blocks(lambda b: b["m2_a"] + b["n"] * (b["mean_a"] - F.col("mu_a")) * (b["mean_a"] - F.col("mu_a")))
    m2_b = over_blocks(lambda b: b["m2_b"] + b["n"] * (b["mean_b"] - F.col("mu_b")) * (b["mean_b"] - F.col("mu_b")))
    co_m = over_blocks(lambda b: b["co_m"] + b["n"] * (b["mean_a"] - F.col("mu_a")) * (b["mean_b"] - F.col("mu_b")))
    spread = F.sqrt(F.greatest(m2_a, F.lit(0.0)) * F.greatest(m2_b, F.lit(0.0)))
    correlation = F.when(~F.col("flat_a") & ~F.col("flat_b"), F.try_divide(co_m, spread))
    return with_means.select(*pair, "common_days", F.nullif(correlation, F.lit(float("nan"))).alias("correlation"))


def approx_move_quantiles(rates: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 95th percentile of each pair's absolute daily % moves.

    ``percentile_approx`` keeps a bounded sketch per group, so the rank error
    is at most n / accuracy whatever the group size.
    """
    flags = rise_flags(daily_rates(rates))
    moves = flags.where(F.col(RATE).isNotNull() & (F.col(PREVIOUS) > 0)).select(
        BASE, CURRENCY, (F.abs(F.col(RATE) - F.col(PREVIOUS)) / F.col(PREVIOUS) * F.lit(100.0)).alias("move")
    )
    q = F.percentile_approx("move", [0.5, 0.95], accuracy)
    return moves.groupBy(*PAIR).agg(F.count(F.lit(1)).alias("moves"), q.alias("q")).select(
        BASE, CURRENCY, "moves", F.col("q")[0].alias("p50_move"), F.col("q")[1].alias("p95_move")
    )


def approx_quotes_per_base(rates: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Approximate distinct quoted currencies per base and year, with exact row counts."""
    keyed = rates.where(F.col(BASE).isNotNull() & F.col(CURRENCY).isNotNull() & F.col(DATE).isNotNull())
    return keyed.groupBy(BASE, F.year(DATE).alias("year")).agg(
        F.approx_count_distinct(CURRENCY, relative_sd).cast("double").alias("quotes"),
        F.count(F.lit(1)).alias("rows"),
    )


def sample_rates(rates: DataFrame, fraction: float = 0.01, seed: int = 20240101) -> DataFrame:
    """A random sample of a table's stored rows, whatever the cluster.

    ``rates`` must come straight from files: each row is kept or not by a seeded
    hash of its file's name and its place in the file.
    """
    place = F.xxhash64(F.lit(seed), F.col("_metadata.file_name"), F.col("_metadata.row_index"))
    return rates.where(F.pmod(place, F.lit(1 << 30)) < int(fraction * (1 << 30)))


def filter_request(
    rates: DataFrame,
    base: str,
    symbols: DataFrame | list[str],
    start: dt.date,
    end: dt.date,
) -> DataFrame:
    """Rates of one base, a list of symbols and an inclusive date range, rows unchanged.

    ``symbols`` may be a list or a one-column DataFrame of symbols; a DataFrame
    becomes a semi join, which the planner broadcasts when it is small.
    """
    selected = rates.where((F.col(BASE) == base) & F.col(DATE).between(F.lit(start), F.lit(end)))
    if isinstance(symbols, DataFrame):
        wanted = symbols.select(F.col(symbols.columns[0]).alias(CURRENCY)).where(F.col(CURRENCY).isNotNull())
        return selected.join(wanted.distinct(), on=CURRENCY, how="left_semi").select(*rates.columns)
    return selected.where(F.col(CURRENCY).isin(list(symbols)))


def rate_panel(rates: DataFrame, base: str = "USD") -> DataFrame:
    """One row per date with a map from each quoted currency to its rate."""
    daily = usable_daily_rates(rates.where(F.col(BASE) == base))
    return (
        daily.groupBy(DATE)
        .agg(F.map_from_entries(F.collect_list(F.struct(CURRENCY, RATE))).alias("rates"))
        .withColumn("currencies", F.size("rates"))
    )
