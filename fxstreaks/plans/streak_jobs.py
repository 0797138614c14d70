"""Streak jobs over the stored rate history."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from fxstreaks.operators import rates as rate_ops
from fxstreaks.operators import report as report_ops
from fxstreaks.operators import streaks as streak_ops
from fxstreaks.plans.sql_text import FLAGS, IDS, REPORT_COLUMNS, STREAKS, STREAKS_FROM, ranked_from
from fxstreaks.schema import CURRENCY_METADATA, EXCHANGE_RATES
from fxstreaks.sources.tables import read_table

# The fixed run time used by the recent-days jobs.
RECENT_AS_OF = dt.datetime(2026, 12, 3, 12, 0, 0)


def _rates(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, EXCHANGE_RATES)


def rise_flag(spark: SparkSession, root: str) -> DataFrame:
    """Every pair and date with its previous observed rate and a strict-rise flag."""
    return rate_ops.rate_flags(_rates(spark, root))


RISE_FLAG_SQL = "WITH " + FLAGS + """
SELECT base_currency_symbol, currency_symbol, rate_date, exchange_rate, previous_rate, rate_change FROM flags"""


def lookback_filter(
    spark: SparkSession, root: str, as_of: dt.datetime = RECENT_AS_OF, lookback_days: int = 14
) -> DataFrame:
    """Rise flags of recent dates only, each compared with its true previous date."""
    flags = rate_ops.rate_flags(_rates(spark, root))
    return rate_ops.lookback_filter(flags, as_of, dt.timedelta(days=lookback_days))


LOOKBACK_FILTER_SQL = "WITH " + FLAGS + """
SELECT base_currency_symbol, currency_symbol, rate_date, exchange_rate, previous_rate, rate_change FROM flags
WHERE CAST(rate_date AS TIMESTAMP) > TIMESTAMP '2026-12-03 12:00:00' - INTERVAL 14 DAY"""


def rate_streaks(spark: SparkSession, root: str) -> DataFrame:
    """Every run of consecutive rises of every pair, with its dates, length and gain."""
    return streak_ops.rate_streaks(_rates(spark, root))


RATE_STREAKS_SQL = "WITH " + STREAKS + """
SELECT base_currency_symbol, currency_symbol, start_date, end_date, length, low_rate, high_rate, gain_pct
FROM streaks"""


def streak_positions(spark: SparkSession, root: str) -> DataFrame:
    """Every rise date with its streak's first date, its position and the streak length."""
    return streak_ops.streak_positions(_rates(spark, root))


STREAK_POSITIONS_SQL = "WITH " + IDS + """
SELECT base_currency_symbol, currency_symbol, rate_date, exchange_rate, previous_rate,
       min(rate_date) OVER w AS streak_start,
       CAST(row_number() OVER (w ORDER BY rate_date) AS INTEGER) AS position,
       CAST(count(*) OVER w AS INTEGER) AS streak_length
FROM ids WHERE rate_change = 1
WINDOW w AS (PARTITION BY base_currency_symbol, currency_symbol, streak_id)"""


def pair_streak_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per pair: count, mean and longest length, mean and best gain of its streaks of 2+."""
    return streak_ops.pair_streak_stats(_rates(spark, root))


PAIR_STREAK_STATS_SQL = "WITH " + STREAKS + """
SELECT base_currency_symbol, currency_symbol, count(*) AS streaks,
       round(avg(length), 6) AS avg_length, round(avg(gain_pct), 6) AS avg_gain,
       max(length) AS max_length, max(gain_pct) AS max_gain
FROM streaks WHERE length >= 2 GROUP BY base_currency_symbol, currency_symbol"""


def pair_rankings(spark: SparkSession, root: str) -> DataFrame:
    """Both leaderboard ranks for every pair with a qualifying streak."""
    return report_ops.pair_rankings(_rates(spark, root))


PAIR_RANKINGS_SQL = "WITH " + STREAKS + """,
ranked AS (""" + ranked_from("streaks") + f""")
SELECT {REPORT_COLUMNS} FROM ranked"""


def streak_report(spark: SparkSession, root: str) -> DataFrame:
    """The leaderboard: top five pairs by mean streak length or mean gain."""
    return report_ops.streak_report(_rates(spark, root))


STREAK_REPORT_SQL = "WITH " + STREAKS + """,
ranked AS (""" + ranked_from("streaks") + f""")
SELECT {REPORT_COLUMNS} FROM ranked
WHERE avg_cons_pos_days_rank <= 5 OR avg_cons_perc_change_rank <= 5
ORDER BY avg_cons_pos_days_rank, avg_cons_perc_change_rank, base_currency_symbol, currency_symbol"""


def recent_streak_report(
    spark: SparkSession, root: str, as_of: dt.datetime = RECENT_AS_OF, lookback_days: int = 30
) -> DataFrame:
    """The leaderboard counting only rises dated after ``as_of - lookback``."""
    return report_ops.streak_report(
        _rates(spark, root), as_of=as_of, lookback=dt.timedelta(days=lookback_days)
    )


RECENT_STREAK_REPORT_SQL = "WITH " + IDS + """,
streaks AS (
  SELECT *, CASE WHEN low_rate = 0 THEN NULL ELSE (high_rate - low_rate) / low_rate * 100 END AS gain_pct
  FROM (""" + STREAKS_FROM.format(
    extra="AND CAST(rate_date AS TIMESTAMP) > TIMESTAMP '2026-12-03 12:00:00' - INTERVAL 30 DAY"
) + """) AS s
),
ranked AS (""" + ranked_from("streaks") + f""")
SELECT {REPORT_COLUMNS} FROM ranked
WHERE avg_cons_pos_days_rank <= 5 OR avg_cons_perc_change_rank <= 5
ORDER BY avg_cons_pos_days_rank, avg_cons_perc_change_rank, base_currency_symbol, currency_symbol"""


def streak_report_by_base(spark: SparkSession, root: str) -> DataFrame:
    """The leaderboard computed within each base currency."""
    return report_ops.streak_report_by_base(_rates(spark, root))


STREAK_REPORT_BY_BASE_SQL = "WITH " + STREAKS + """,
ranked AS (""" + ranked_from("streaks", within="base_currency_symbol") + f""")
SELECT {REPORT_COLUMNS} FROM ranked
WHERE avg_cons_pos_days_rank <= 5 OR avg_cons_perc_change_rank <= 5"""


def named_streak_report(spark: SparkSession, root: str) -> DataFrame:
    """The leaderboard with each quoted currency's display name."""
    return report_ops.named_streak_report(
        _rates(spark, root), read_table(spark, root, CURRENCY_METADATA)
    )


NAMED_STREAK_REPORT_SQL = "WITH " + STREAKS + """,
ranked AS (""" + ranked_from("streaks") + """),
names AS (
  SELECT currency_symbol, min(currency_name) AS currency_name FROM currency_metadata
  WHERE currency_symbol IS NOT NULL GROUP BY currency_symbol
)
SELECT r.base_currency_symbol, r.currency_symbol, n.currency_name, r.avg_cons_pos_days,
       r.avg_cons_perc_change, r.avg_cons_pos_days_rank, r.avg_cons_perc_change_rank
FROM ranked r LEFT JOIN names n ON r.currency_symbol = n.currency_symbol
WHERE r.avg_cons_pos_days_rank <= 5 OR r.avg_cons_perc_change_rank <= 5
ORDER BY r.avg_cons_pos_days_rank, r.avg_cons_perc_change_rank, r.base_currency_symbol, r.currency_symbol"""


def longest_streaks(spark: SparkSession, root: str) -> DataFrame:
    """The ten longest streaks across all pairs, ties at the cut included."""
    return streak_ops.longest_streaks(_rates(spark, root))


LONGEST_STREAKS_SQL = "WITH " + STREAKS + """
SELECT * FROM (
  SELECT base_currency_symbol, currency_symbol, start_date, end_date, length, gain_pct,
         CAST(rank() OVER (ORDER BY length DESC) AS BIGINT) AS length_rank
  FROM streaks
) AS r WHERE length_rank <= 10"""


def current_streaks(spark: SparkSession, root: str) -> DataFrame:
    """Pairs rising right now, with the streak running up to their latest date."""
    return streak_ops.current_streaks(_rates(spark, root))


CURRENT_STREAKS_SQL = "WITH " + STREAKS + """,
latest AS (
  SELECT base_currency_symbol, currency_symbol, max(rate_date) AS last_date FROM daily
  GROUP BY base_currency_symbol, currency_symbol
)
SELECT s.base_currency_symbol, s.currency_symbol, s.end_date AS last_date, s.start_date AS since_date,
       s.length AS current_length, s.gain_pct
FROM streaks s JOIN latest l
  ON s.base_currency_symbol = l.base_currency_symbol AND s.currency_symbol = l.currency_symbol
 AND s.end_date = l.last_date"""


def streak_length_histogram(spark: SparkSession, root: str) -> DataFrame:
    """How many streaks of each length each base has, and from how many pairs."""
    return streak_ops.streak_length_histogram(_rates(spark, root))


STREAK_LENGTH_HISTOGRAM_SQL = "WITH " + STREAKS + """
SELECT base_currency_symbol, length, count(*) AS streaks, count(DISTINCT currency_symbol) AS pairs
FROM streaks GROUP BY base_currency_symbol, length"""


def streak_report_literal(spark: SparkSession, root: str) -> DataFrame:
    """The leaderboard read literally from its SQL definition, currencies mixed in streaks."""
    return report_ops.streak_report_literal(_rates(spark, root))
