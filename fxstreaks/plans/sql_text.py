"""Shared fragments of the reference SQL kept beside the jobs.

The SQL is written for DuckDB over views named like the stored tables.  It
restates what a job returns in a different way than the Spark plan computes
it, so the tests can compare the two.
"""

# One rate per pair and date: the largest non-null, non-NaN rate, else null.
DAILY = """
daily AS (
  SELECT base_currency_symbol, currency_symbol, rate_date,
         max(CASE WHEN NOT isnan(exchange_rate) THEN exchange_rate END) AS exchange_rate
  FROM exchange_rates
  WHERE base_currency_symbol IS NOT NULL AND currency_symbol IS NOT NULL AND rate_date IS NOT NULL
  GROUP BY base_currency_symbol, currency_symbol, rate_date
)"""

# Previous observed rate and strict-rise flag per pair.
FLAGS = DAILY + """,
flags AS (
  SELECT *, CAST(CASE WHEN exchange_rate > previous_rate THEN 1 ELSE 0 END AS INTEGER) AS rate_change
  FROM (
    SELECT *, lag(exchange_rate) OVER (
             PARTITION BY base_currency_symbol, currency_symbol ORDER BY rate_date) AS previous_rate
    FROM daily
  ) AS lagged
)"""

# Streak ids: running count of non-rises per pair.
IDS = FLAGS + """,
ids AS (
  SELECT *, sum(1 - rate_change) OVER (
           PARTITION BY base_currency_symbol, currency_symbol ORDER BY rate_date
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS streak_id
  FROM flags
)"""

STREAKS_FROM = """
  SELECT base_currency_symbol, currency_symbol, streak_id,
         min(rate_date) AS start_date, max(rate_date) AS end_date, count(*) AS length,
         arg_min(previous_rate, rate_date) AS low_rate, arg_max(exchange_rate, rate_date) AS high_rate
  FROM ids WHERE rate_change = 1 {extra}
  GROUP BY base_currency_symbol, currency_symbol, streak_id
"""

# Every streak with its gain.
STREAKS = IDS + """,
streaks AS (
  SELECT *, CASE WHEN low_rate = 0 THEN NULL ELSE (high_rate - low_rate) / low_rate * 100 END AS gain_pct
  FROM (""" + STREAKS_FROM.format(extra="") + """) AS s
)"""


def ranked_from(streaks: str, min_length: int = 2, within: str = "") -> str:
    """SQL ranking pairs by mean streak length and gain, from a streaks relation."""
    part = f"PARTITION BY {within}" if within else ""
    return f"""
  SELECT *, CAST(rank() OVER ({part} ORDER BY avg_cons_pos_days DESC) AS BIGINT) AS avg_cons_pos_days_rank,
         CAST(rank() OVER ({part} ORDER BY avg_cons_perc_change DESC NULLS LAST) AS BIGINT)
           AS avg_cons_perc_change_rank
  FROM (
    SELECT base_currency_symbol, currency_symbol,
           round(avg(length), 6) AS avg_cons_pos_days, round(avg(gain_pct), 6) AS avg_cons_perc_change
    FROM {streaks} WHERE length >= {min_length}
    GROUP BY base_currency_symbol, currency_symbol
  ) AS averages
"""


REPORT_COLUMNS = (
    "base_currency_symbol, currency_symbol, avg_cons_pos_days, avg_cons_perc_change, "
    "avg_cons_pos_days_rank, avg_cons_perc_change_rank"
)
