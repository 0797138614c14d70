"""Time-series and cross-rate jobs over the stored rate history."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from fxstreaks.operators import cross, series
from fxstreaks.plans.sql_text import DAILY, FLAGS
from fxstreaks.schema import CURRENCY_METADATA, EXCHANGE_RATES
from fxstreaks.sources.tables import read_table

# The fixed date of the single-day cross-rate jobs.
CROSS_DATE = dt.date(2026, 12, 1)


def _rates(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, EXCHANGE_RATES)


USABLE = DAILY + """,
usable AS (SELECT * FROM daily WHERE exchange_rate IS NOT NULL)"""


def rate_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Day-to-day moves larger than 20 percent."""
    return series.rate_outliers(_rates(spark, root))


RATE_OUTLIERS_SQL = "WITH " + FLAGS + """
SELECT * FROM (
  SELECT base_currency_symbol, currency_symbol, rate_date, previous_rate, exchange_rate,
         (exchange_rate - previous_rate) / previous_rate * 100 AS change_pct
  FROM flags WHERE exchange_rate IS NOT NULL AND previous_rate IS NOT NULL AND previous_rate <> 0
) AS m WHERE abs(change_pct) > 20 AND NOT isnan(change_pct)"""


def stale_rates(spark: SparkSession, root: str) -> DataFrame:
    """Stretches of five or more observed dates with an unchanged rate."""
    return series.stale_rates(_rates(spark, root))


STALE_RATES_SQL = "WITH " + USABLE + """,
marked AS (
  SELECT *, CASE WHEN lag(exchange_rate) OVER w = exchange_rate THEN 0 ELSE 1 END AS new_run
  FROM usable WINDOW w AS (PARTITION BY base_currency_symbol, currency_symbol ORDER BY rate_date)
),
runs AS (
  SELECT *, sum(new_run) OVER (PARTITION BY base_currency_symbol, currency_symbol ORDER BY rate_date
                               ROWS UNBOUNDED PRECEDING) AS run_id
  FROM marked
)
SELECT base_currency_symbol, currency_symbol, min(rate_date) AS run_start, max(rate_date) AS run_end,
       count(*) AS dates, min(exchange_rate) AS exchange_rate
FROM runs GROUP BY base_currency_symbol, currency_symbol, run_id HAVING count(*) >= 5"""


def latest_rates(spark: SparkSession, root: str) -> DataFrame:
    """Each pair's latest usable rate and its change since the previous usable date."""
    return series.latest_rates(_rates(spark, root))


LATEST_RATES_SQL = "WITH " + USABLE + """
SELECT base_currency_symbol, currency_symbol, rate_date, exchange_rate, previous_rate,
       CASE WHEN previous_rate = 0 THEN NULL ELSE (exchange_rate - previous_rate) / previous_rate * 100 END
         AS change_pct
FROM (
  SELECT *, lag(exchange_rate) OVER w AS previous_rate, lead(rate_date) OVER w AS next_date
  FROM usable WINDOW w AS (PARTITION BY base_currency_symbol, currency_symbol ORDER BY rate_date)
) AS l WHERE next_date IS NULL"""


def rate_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Holes of more than a week in each pair's usable rate history."""
    return series.rate_gaps(_rates(spark, root))


RATE_GAPS_SQL = "WITH " + USABLE + """
SELECT base_currency_symbol, currency_symbol, rate_date AS last_date, next_date,
       CAST(next_date - rate_date - 1 AS INTEGER) AS missing_days
FROM (
  SELECT *, lead(rate_date) OVER (PARTITION BY base_currency_symbol, currency_symbol ORDER BY rate_date)
           AS next_date
  FROM usable
) AS g WHERE next_date - rate_date > 7"""


def pair_drawdowns(spark: SparkSession, root: str) -> DataFrame:
    """Each pair's largest fall from an earlier peak, with its dates."""
    return series.pair_drawdowns(_rates(spark, root))


PAIR_DRAWDOWNS_SQL = "WITH " + USABLE + """,
positive AS (SELECT * FROM usable WHERE exchange_rate > 0),
peaks AS (
  SELECT *, max(exchange_rate) OVER (PARTITION BY base_currency_symbol, currency_symbol ORDER BY rate_date
                                     ROWS UNBOUNDED PRECEDING) AS peak_rate
  FROM positive
),
troughs AS (
  SELECT * FROM (
    SELECT *, (exchange_rate - peak_rate) / peak_rate * 100 AS drawdown_pct,
           row_number() OVER (PARTITION BY base_currency_symbol, currency_symbol
                              ORDER BY (exchange_rate - peak_rate) / peak_rate * 100, rate_date) AS pick
    FROM peaks
  ) AS d WHERE pick = 1 AND drawdown_pct < 0
)
SELECT t.base_currency_symbol, t.currency_symbol,
       (SELECT min(p.rate_date) FROM positive p
        WHERE p.base_currency_symbol = t.base_currency_symbol AND p.currency_symbol = t.currency_symbol
          AND p.rate_date <= t.rate_date AND p.exchange_rate = t.peak_rate) AS peak_date,
       t.peak_rate, t.rate_date AS trough_date, t.exchange_rate AS trough_rate, t.drawdown_pct
FROM troughs t"""


def fill_missing_dates(spark: SparkSession, root: str) -> DataFrame:
    """A dense daily series per pair with the last known rate carried forward."""
    return series.fill_missing_dates(_rates(spark, root))


FILL_MISSING_DATES_SQL = "WITH " + USABLE + """,
bounds AS (
  SELECT base_currency_symbol, currency_symbol, min(rate_date) AS lo, max(rate_date) AS hi
  FROM usable GROUP BY base_currency_symbol, currency_symbol
),
days AS (
  SELECT base_currency_symbol, currency_symbol, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE)
           AS rate_date
  FROM bounds
)
SELECT d.base_currency_symbol, d.currency_symbol, d.rate_date,
       last_value(u.exchange_rate IGNORE NULLS) OVER (
         PARTITION BY d.base_currency_symbol, d.currency_symbol ORDER BY d.rate_date
         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS exchange_rate,
       u.exchange_rate IS NULL AS filled
FROM days d LEFT JOIN usable u
  ON d.base_currency_symbol = u.base_currency_symbol AND d.currency_symbol = u.currency_symbol
 AND d.rate_date = u.rate_date"""


def monthly_ohlc(spark: SparkSession, root: str) -> DataFrame:
    """Open, high, low and close rate of each pair in each month."""
    return series.monthly_ohlc(_rates(spark, root))


MONTHLY_OHLC_SQL = "WITH " + USABLE + """
SELECT base_currency_symbol, currency_symbol, CAST(date_trunc('month', rate_date) AS DATE) AS month,
       arg_min(exchange_rate, rate_date) AS open_rate, max(exchange_rate) AS high_rate,
       min(exchange_rate) AS low_rate, arg_max(exchange_rate, rate_date) AS close_rate, count(*) AS days
FROM usable GROUP BY ALL"""


RETURNS = FLAGS + """,
returns AS (
  SELECT base_currency_symbol, currency_symbol, rate_date, ln(exchange_rate / previous_rate) AS log_return
  FROM flags WHERE exchange_rate > 0 AND previous_rate > 0
)"""


def pair_volatility(spark: SparkSession, root: str) -> DataFrame:
    """Monthly standard deviation of each pair's daily log returns."""
    return series.pair_volatility(_rates(spark, root))


PAIR_VOLATILITY_SQL = "WITH " + RETURNS + """
SELECT base_currency_symbol, currency_symbol, CAST(date_trunc('month', rate_date) AS DATE) AS month,
       count(*) AS returns, avg(log_return) AS mean_return, stddev_samp(log_return) AS volatility
FROM returns GROUP BY ALL"""


def currency_strength_index(spark: SparkSession, root: str) -> DataFrame:
    """A daily strength index of each base currency against everything quoted in it."""
    return series.currency_strength_index(_rates(spark, root))


CURRENCY_STRENGTH_INDEX_SQL = "WITH " + RETURNS + """,
base_days AS (
  SELECT base_currency_symbol, rate_date, count(*) AS pairs, avg(log_return) AS mean_return
  FROM returns WHERE isfinite(log_return) GROUP BY ALL
)
SELECT base_currency_symbol, rate_date, pairs,
       100 * exp(sum(mean_return) OVER (PARTITION BY base_currency_symbol ORDER BY rate_date)) AS index_value
FROM base_days"""


def return_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Correlation of daily log returns between currencies quoted against one base."""
    return series.return_correlation(_rates(spark, root))


RETURN_CORRELATION_SQL = "WITH " + RETURNS + """
SELECT base_currency_symbol, currency_a, currency_b, common_days,
       CASE WHEN sa > 0 AND sb > 0 THEN c END AS correlation
FROM (
  SELECT a.base_currency_symbol, a.currency_symbol AS currency_a, b.currency_symbol AS currency_b,
         count(*) AS common_days, corr(a.log_return, b.log_return) AS c,
         stddev_pop(a.log_return) AS sa, stddev_pop(b.log_return) AS sb
  FROM returns a JOIN returns b
    ON a.base_currency_symbol = b.base_currency_symbol AND a.rate_date = b.rate_date
   AND a.currency_symbol < b.currency_symbol
  GROUP BY ALL
) AS s WHERE common_days >= 30"""


def approx_move_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 95th percentile of each pair's absolute daily moves."""
    return series.approx_move_quantiles(_rates(spark, root))


def approx_quotes_per_base(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct quoted currencies per base and year."""
    return series.approx_quotes_per_base(_rates(spark, root))


def sample_rates(spark: SparkSession, root: str) -> DataFrame:
    """A reproducible one-percent sample of the stored rate rows."""
    return series.sample_rates(_rates(spark, root))


def filter_request(spark: SparkSession, root: str) -> DataFrame:
    """Dollar rates of the listed currencies from October to November 2026."""
    symbols = read_table(spark, root, CURRENCY_METADATA).select("currency_symbol")
    return series.filter_request(
        _rates(spark, root), "USD", symbols, dt.date(2026, 10, 1), dt.date(2026, 11, 30)
    )


FILTER_REQUEST_SQL = """
SELECT base_currency_symbol, currency_symbol, rate_date, exchange_rate FROM exchange_rates
WHERE base_currency_symbol = 'USD' AND rate_date BETWEEN DATE '2026-10-01' AND DATE '2026-11-30'
  AND currency_symbol IN (SELECT currency_symbol FROM currency_metadata WHERE currency_symbol IS NOT NULL)"""


def rate_panel(spark: SparkSession, root: str) -> DataFrame:
    """A wide daily panel of every dollar rate."""
    return series.rate_panel(_rates(spark, root))


RATE_PANEL_SQL = "WITH " + USABLE + """
SELECT rate_date, map_from_entries(list(struct_pack(k := currency_symbol, v := exchange_rate))) AS rates,
       CAST(count(*) AS INTEGER) AS currencies
FROM usable WHERE base_currency_symbol = 'USD' GROUP BY rate_date"""


POSITIVE = USABLE + """,
positive AS (SELECT * FROM usable WHERE exchange_rate > 0)"""


def usd_cross_rates(spark: SparkSession, root: str) -> DataFrame:
    """Implied dollar rate of each base through every shared quoted currency."""
    return cross.usd_cross_rates(_rates(spark, root))


USD_CROSS_RATES_SQL = "WITH " + POSITIVE + """
SELECT o.rate_date, o.base_currency_symbol, o.currency_symbol AS via_symbol,
       u.exchange_rate / o.exchange_rate AS implied_rate
FROM positive o JOIN positive u
  ON u.base_currency_symbol = 'USD' AND o.base_currency_symbol <> 'USD'
 AND o.rate_date = u.rate_date AND o.currency_symbol = u.currency_symbol"""


def cross_rate_fill(spark: SparkSession, root: str) -> DataFrame:
    """Estimates for the rates missing inside each pair's history, from other bases."""
    return cross.cross_rate_fill(_rates(spark, root))


CROSS_RATE_FILL_SQL = """
WITH daily AS (
  SELECT base_currency_symbol AS a, currency_symbol AS q, rate_date AS d, max(exchange_rate) AS rate
  FROM exchange_rates
  WHERE exchange_rate > 0 AND isfinite(exchange_rate)
    AND base_currency_symbol IS NOT NULL AND currency_symbol IS NOT NULL AND rate_date IS NOT NULL
  GROUP BY ALL
),
spans AS (SELECT a, q, unnest(generate_series(min(d), max(d), INTERVAL 1 DAY))::DATE AS d FROM daily GROUP BY a, q),
holes AS (SELECT * FROM spans ANTI JOIN daily USING (a, q, d)),
valued AS (
  SELECT x.d, x.a, y.a AS b, median(x.rate / y.rate) AS value
  FROM daily x JOIN daily y ON x.d = y.d AND x.q = y.q AND x.a <> y.a GROUP BY ALL
)
SELECT h.a AS base_currency_symbol, h.q AS currency_symbol, h.d AS rate_date,
       median(r.rate * v.value) AS estimated_rate, count(*) AS via_bases
FROM holes h JOIN daily r ON r.q = h.q AND r.d = h.d AND r.a <> h.a
JOIN valued v ON v.d = h.d AND v.a = h.a AND v.b = r.a
GROUP BY ALL"""


def cross_rate_consistency(spark: SparkSession, root: str) -> DataFrame:
    """Spread between the implied dollar rates per base and date."""
    return cross.cross_rate_consistency(_rates(spark, root))


CROSS_RATE_CONSISTENCY_SQL = "WITH " + POSITIVE + """,
implied AS (
  SELECT o.rate_date, o.base_currency_symbol, u.exchange_rate / o.exchange_rate AS implied_rate
  FROM positive o JOIN positive u
    ON u.base_currency_symbol = 'USD' AND o.base_currency_symbol <> 'USD'
   AND o.rate_date = u.rate_date AND o.currency_symbol = u.currency_symbol
)
SELECT rate_date, base_currency_symbol, count(*) AS via_count, min(implied_rate) AS min_implied,
       max(implied_rate) AS max_implied, (max(implied_rate) / min(implied_rate) - 1) * 100 AS spread_pct
FROM implied GROUP BY ALL HAVING count(*) >= 2"""


def arbitrage_loops(spark: SparkSession, root: str, on_date: dt.date = CROSS_DATE) -> DataFrame:
    """Four-currency loops on one date returning more than 0.2 percent."""
    return cross.arbitrage_loops(_rates(spark, root), on_date)


ARBITRAGE_LOOPS_SQL = "WITH " + POSITIVE + """,
d AS (SELECT * FROM positive WHERE rate_date = DATE '2026-12-01'),
loops AS (
  SELECT a1.base_currency_symbol AS base_a, b1.base_currency_symbol AS base_b,
         a1.currency_symbol AS quote_a, a2.currency_symbol AS quote_b,
         a1.exchange_rate * b2.exchange_rate / (b1.exchange_rate * a2.exchange_rate) AS p
  FROM d a1
  JOIN d b1 ON b1.currency_symbol = a1.currency_symbol AND a1.base_currency_symbol < b1.base_currency_symbol
  JOIN d a2 ON a2.base_currency_symbol = a1.base_currency_symbol AND a1.currency_symbol < a2.currency_symbol
  JOIN d b2 ON b2.base_currency_symbol = b1.base_currency_symbol AND b2.currency_symbol = a2.currency_symbol
)
SELECT base_a, base_b, quote_a, quote_b, (greatest(p, 1 / p) - 1) * 100 AS gain_pct
FROM loops WHERE (greatest(p, 1 / p) - 1) * 100 > 0.2"""


def best_conversion_path(spark: SparkSession, root: str, on_date: dt.date = CROSS_DATE) -> DataFrame:
    """Most one dollar can become in each currency within four conversions on one date."""
    return cross.best_conversion_path(_rates(spark, root), on_date, hops=4)


BEST_CONVERSION_PATH_SQL = "WITH " + POSITIVE + """,
d AS (SELECT * FROM positive WHERE rate_date = DATE '2026-12-01'),
e AS (
  SELECT base_currency_symbol AS src, currency_symbol AS dst, exchange_rate AS f FROM d
  UNION ALL SELECT currency_symbol, base_currency_symbol, 1 / exchange_rate FROM d
),
h1 AS (SELECT dst AS node, max(f) AS v FROM e WHERE src = 'USD' GROUP BY dst),
h2 AS (SELECT e.dst AS node, max(h.v * e.f) AS v FROM h1 h JOIN e ON h.node = e.src GROUP BY e.dst),
h3 AS (SELECT e.dst AS node, max(h.v * e.f) AS v FROM h2 h JOIN e ON h.node = e.src GROUP BY e.dst),
h4 AS (SELECT e.dst AS node, max(h.v * e.f) AS v FROM h3 h JOIN e ON h.node = e.src GROUP BY e.dst),
best AS (
  SELECT node, max(v) AS v FROM (SELECT * FROM h1 UNION ALL SELECT * FROM h2 UNION ALL SELECT * FROM h3
                                 UNION ALL SELECT * FROM h4) AS a GROUP BY node
)
SELECT b.node AS currency_symbol, b.v AS best_value, d.exchange_rate AS direct_value
FROM best b LEFT JOIN d ON d.base_currency_symbol = 'USD' AND d.currency_symbol = b.node
WHERE b.node <> 'USD'"""
