"""Data-quality jobs over the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fxstreaks.operators import checks
from fxstreaks.schema import CURRENCY_METADATA, EXCHANGE_RATES
from fxstreaks.sources.tables import read_table


def _rates(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, EXCHANGE_RATES)


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    """Stored rate rows with a null column, naming the null columns."""
    return checks.check_not_null(_rates(spark, root))


CHECK_NOT_NULL_SQL = """
SELECT base_currency_symbol, currency_symbol, rate_date, exchange_rate,
       list_filter([
         CASE WHEN base_currency_symbol IS NULL THEN 'base_currency_symbol' END,
         CASE WHEN currency_symbol IS NULL THEN 'currency_symbol' END,
         CASE WHEN rate_date IS NULL THEN 'rate_date' END,
         CASE WHEN exchange_rate IS NULL THEN 'exchange_rate' END], lambda x: x IS NOT NULL) AS null_columns
FROM exchange_rates
WHERE base_currency_symbol IS NULL OR currency_symbol IS NULL OR rate_date IS NULL OR exchange_rate IS NULL"""


def check_unique(spark: SparkSession, root: str) -> DataFrame:
    """Stored rate rows whose pair and date occur more than once."""
    return checks.check_unique(_rates(spark, root))


CHECK_UNIQUE_SQL = """
SELECT * FROM (
  SELECT base_currency_symbol, currency_symbol, rate_date, exchange_rate,
         count(*) OVER (PARTITION BY base_currency_symbol, currency_symbol, rate_date) AS copies
  FROM exchange_rates
  WHERE base_currency_symbol IS NOT NULL AND currency_symbol IS NOT NULL AND rate_date IS NOT NULL
) AS c WHERE copies > 1"""


def check_types(spark: SparkSession, root: str) -> DataFrame:
    """Stored rate rows with over-long symbols or non-finite rates."""
    return checks.check_types(_rates(spark, root))


CHECK_TYPES_SQL = """
SELECT * FROM (
  SELECT base_currency_symbol, currency_symbol, rate_date, exchange_rate,
         list_filter([
           CASE WHEN isnan(exchange_rate) OR isinf(exchange_rate) THEN 'bad_rate' END,
           CASE WHEN length(base_currency_symbol) > 3 OR length(currency_symbol) > 3 THEN 'too_long' END],
           lambda x: x IS NOT NULL) AS reasons
  FROM exchange_rates
) AS c WHERE len(reasons) > 0"""


def metadata_checks(spark: SparkSession, root: str) -> DataFrame:
    """Currency rows breaking the declared rules, with reasons."""
    return checks.metadata_checks(read_table(spark, root, CURRENCY_METADATA))


METADATA_CHECKS_SQL = """
SELECT * FROM (
  SELECT currency_symbol, currency_name,
         list_filter([
           CASE WHEN currency_name IS NOT NULL
                 AND count(*) OVER (PARTITION BY currency_name) > 1 THEN 'duplicate_name' END,
           CASE WHEN currency_symbol IS NOT NULL
                 AND count(*) OVER (PARTITION BY currency_symbol) > 1 THEN 'duplicate_symbol' END,
           CASE WHEN currency_symbol IS NULL OR currency_name IS NULL THEN 'missing_value' END,
           CASE WHEN length(currency_symbol) > 3 OR length(currency_name) > 200 THEN 'too_long' END],
           lambda x: x IS NOT NULL) AS reasons
  FROM currency_metadata
) AS c WHERE len(reasons) > 0"""


def dedupe_rates(spark: SparkSession, root: str) -> DataFrame:
    """One copy of each distinct stored rate row."""
    return checks.dedupe_rates(_rates(spark, root))


DEDUPE_RATES_SQL = """
SELECT DISTINCT base_currency_symbol, currency_symbol, rate_date, exchange_rate FROM exchange_rates"""


def duplicate_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Pairs and dates stored with more than one different rate."""
    return checks.duplicate_conflicts(_rates(spark, root))


DUPLICATE_CONFLICTS_SQL = """
SELECT *, CASE WHEN min_rate = 0 THEN NULL ELSE (max_rate - min_rate) / min_rate * 100 END AS spread_pct
FROM (
  SELECT base_currency_symbol, currency_symbol, rate_date, count(*) AS rows,
         count(DISTINCT exchange_rate) + max(CASE WHEN exchange_rate IS NULL THEN 1 ELSE 0 END) AS distinct_rates,
         min(CASE WHEN NOT isnan(exchange_rate) THEN exchange_rate END) AS min_rate,
         max(CASE WHEN NOT isnan(exchange_rate) THEN exchange_rate END) AS max_rate
  FROM exchange_rates
  WHERE base_currency_symbol IS NOT NULL AND currency_symbol IS NOT NULL AND rate_date IS NOT NULL
  GROUP BY base_currency_symbol, currency_symbol, rate_date
) AS k WHERE distinct_rates >= 2"""


def currency_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Coverage of every stored pair: dates, usable days, rows and null rates."""
    return checks.currency_coverage(_rates(spark, root))


CURRENCY_COVERAGE_SQL = """
SELECT base_currency_symbol, currency_symbol, count(*) AS stored_rows,
       min(rate_date) AS first_date, max(rate_date) AS last_date,
       count(DISTINCT CASE WHEN exchange_rate IS NOT NULL AND NOT isnan(exchange_rate) THEN rate_date END)
         AS usable_days,
       count(*) FILTER (WHERE exchange_rate IS NULL OR isnan(exchange_rate)) AS null_rates
FROM exchange_rates
WHERE base_currency_symbol IS NOT NULL AND currency_symbol IS NOT NULL
GROUP BY base_currency_symbol, currency_symbol"""


def symbols_without_metadata(spark: SparkSession, root: str) -> DataFrame:
    """Symbols used in stored rates that the currency table does not list."""
    return checks.symbols_without_metadata(_rates(spark, root), read_table(spark, root, CURRENCY_METADATA))


SYMBOLS_WITHOUT_METADATA_SQL = """
SELECT currency_symbol, count(*) AS rows FROM (
  SELECT base_currency_symbol AS currency_symbol FROM exchange_rates WHERE base_currency_symbol IS NOT NULL
  UNION ALL
  SELECT currency_symbol FROM exchange_rates
  WHERE currency_symbol IS NOT NULL AND currency_symbol IS DISTINCT FROM base_currency_symbol
) AS u
WHERE currency_symbol NOT IN (SELECT currency_symbol FROM currency_metadata WHERE currency_symbol IS NOT NULL)
GROUP BY currency_symbol"""
