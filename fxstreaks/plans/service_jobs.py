"""Jobs over landed rate-service responses: classify, flatten, load and audit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxstreaks import sinks
from fxstreaks.functions.columns import all_not_null, is_finite, reasons, usable
from fxstreaks.schema import (
    BACKFILL_ORDERS,
    CURRENCY_METADATA,
    EXCHANGE_RATES,
    KEY,
    METADATA_SCHEMA,
    NAME_MAX_LENGTH,
    RATE,
    RATE_COLUMNS,
    RATE_RESPONSES,
    RATES_SCHEMA,
    SERVICE_RECORDINGS,
    SYMBOL_MAX_LENGTH,
    SYMBOL_RESPONSES,
)
from fxstreaks.session import work_path
from fxstreaks.sources import responses as rs
from fxstreaks.sources import service
from fxstreaks.sources.tables import read_table


def guard_responses(spark: SparkSession, root: str) -> DataFrame:
    """Outcome (accepted, http_error, no_data) of every rate and symbol response."""
    return rs.guard_responses(read_table(spark, root, RATE_RESPONSES), read_table(spark, root, SYMBOL_RESPONSES))


def flatten_symbols(spark: SparkSession, root: str) -> DataFrame:
    """One row per code and name of every accepted symbol list."""
    return rs.flatten_symbols(read_table(spark, root, SYMBOL_RESPONSES))


def flatten_rates(spark: SparkSession, root: str) -> DataFrame:
    """One row per date and symbol of every accepted time series."""
    return rs.flatten_rates(read_table(spark, root, RATE_RESPONSES))


def symbol_changes(spark: SparkSession, root: str) -> DataFrame:
    """How each currency's name changed across symbol lists."""
    return rs.symbol_changes(read_table(spark, root, SYMBOL_RESPONSES))


def response_audit(spark: SparkSession, root: str) -> DataFrame:
    """Daily count of rate responses per base and outcome, with entries carried."""
    return rs.response_audit(read_table(spark, root, RATE_RESPONSES))


def checked_symbol_entries(entries: DataFrame) -> DataFrame:
    """Entries of one symbol list with reasons: duplicate_name, missing_value, too_long."""
    names = (
        entries.where(F.col("currency_name").isNotNull())
        .groupBy("currency_name")
        .agg(F.count(F.lit(1)).alias("name_rows"))
    )
    joined = entries.join(names, on="currency_name", how="left")
    return joined.withColumn(
        "reasons",
        reasons(
            ("duplicate_name", F.col("name_rows") > 1),
            ("missing_value", F.col("currency_symbol").isNull() | F.col("currency_name").isNull()),
            (
                "too_long",
                (F.length("currency_symbol") > SYMBOL_MAX_LENGTH) | (F.length("currency_name") > NAME_MAX_LENGTH),
            ),
        ),
    )


def load_symbols(spark: SparkSession, symbol_responses: DataFrame, table: str, quarantine_table: str) -> DataFrame:
    """Replace the currency table with the latest accepted symbol list, validated.

    Returns the valid rows.  With no accepted response nothing is written and
    the result is empty.  Invalid entries go to the quarantine table.
    """
    latest = (
        rs.accepted(symbol_responses, rs.SYMBOLS_FIELD)
        .agg(F.max(F.struct("requested_at", "request_id")).alias("latest"))
        .first()["latest"]
    )
    if latest is None:
        return spark.createDataFrame([], METADATA_SCHEMA)
    entries = rs.symbol_entries(symbol_responses.where(F.col("request_id") == latest["request_id"]))
    checked = checked_symbol_entries(entries)
    sinks.checkpoint_root(spark)
    checked = checked.checkpoint(eager=True)
    sinks.replace_table(
        spark, checked.where(F.size("reasons") > 0).select("request_id", "currency_symbol", "currency_name", "reasons"),
        quarantine_table,
    )
    valid = checked.where(F.size("reasons") == 0).select("currency_symbol", "currency_name")
    return sinks.replace_table(spark, valid, table)


def ingest_symbols(spark: SparkSession, root: str) -> DataFrame:
    """Load the latest accepted currency list into a fresh currency table."""
    db = sinks.work_database(spark)
    return load_symbols(
        spark, read_table(spark, root, SYMBOL_RESPONSES), f"{db}.{CURRENCY_METADATA}", f"{db}.symbol_rejects"
    )


def merge_symbols(metadata: DataFrame, symbol_responses: DataFrame) -> DataFrame:
    """Currency rows not named by any usable entry, plus the latest entry per code."""
    entries = rs.symbol_entries(symbol_responses).where(
        F.col("currency_name").isNotNull()
        & (F.length("currency_symbol") <= SYMBOL_MAX_LENGTH)
        & (F.length("currency_name") <= NAME_MAX_LENGTH)
    )
    winners = entries.groupBy("currency_symbol").agg(
        F.max_by("currency_name", F.struct("requested_at", "request_id")).alias("currency_name")
    )
    kept = metadata.select("currency_symbol", "currency_name").join(
        winners.select("currency_symbol"), on="currency_symbol", how="left_anti"
    )
    return kept.unionByName(winners)


def upsert_symbols(spark: SparkSession, root: str) -> DataFrame:
    """Merge names from accepted symbol lists into a copy of the currency table."""
    db = sinks.work_database(spark)
    table = f"{db}.{CURRENCY_METADATA}"
    stored = sinks.copy_table(spark, read_table(spark, root, CURRENCY_METADATA), table)
    return sinks.replace_table(spark, merge_symbols(stored, read_table(spark, root, SYMBOL_RESPONSES)), table)


def checked_service_rates(rate_responses: DataFrame) -> DataFrame:
    """Latest requested rate per key with reasons: bad_rate, too_long."""
    winners = rs.service_rates(rate_responses)
    return winners.withColumn(
        "reasons",
        reasons(
            ("bad_rate", F.col(RATE).isNull() | ~is_finite(F.col(RATE))),
            (
                "too_long",
                (F.length("base_currency_symbol") > SYMBOL_MAX_LENGTH)
                | (F.length("currency_symbol") > SYMBOL_MAX_LENGTH),
            ),
        ),
    )


def load_timeseries(spark: SparkSession, rate_responses: DataFrame, table: str, quarantine_table: str) -> DataFrame:
    """Replace the rate table with the requested, validated rates of accepted responses.

    With no accepted response nothing is written and the result is empty.
    """
    if rs.accepted(rate_responses, rs.RATES_FIELD).limit(1).count() == 0:
        return rate_responses.sparkSession.createDataFrame([], RATES_SCHEMA)
    sinks.checkpoint_root(spark)
    checked = checked_service_rates(rate_responses).checkpoint(eager=True)
    sinks.replace_table(spark, checked.where(F.size("reasons") > 0).select(*RATE_COLUMNS, "reasons"), quarantine_table)
    return sinks.replace_table(spark, checked.where(F.size("reasons") == 0).select(*RATE_COLUMNS), table)


def ingest_timeseries(spark: SparkSession, root: str) -> DataFrame:
    """Load accepted rate-service responses into a fresh rate table."""
    db = sinks.work_database(spark)
    return load_timeseries(
        spark, read_table(spark, root, RATE_RESPONSES), f"{db}.{EXCHANGE_RATES}", f"{db}.service_rejects"
    )


def source_disagreements(spark: SparkSession, root: str, threshold_pct: float = 0.1) -> DataFrame:
    """Pair-days where the rate service and the stored table differ by more than 0.1 percent."""
    service = rs.service_rates(read_table(spark, root, RATE_RESPONSES)).where(F.col(RATE).isNotNull())
    stored = (
        read_table(spark, root, EXCHANGE_RATES)
        .where(all_not_null(*KEY))
        .groupBy(*KEY)
        .agg(F.max(usable(RATE)).alias("stored_rate"))
        .where(F.col("stored_rate") > 0)
    )
    joined = service.select(*KEY, F.col(RATE).alias("service_rate")).join(stored, on=KEY)
    diff = (F.col("service_rate") - F.col("stored_rate")) / F.col("stored_rate") * F.lit(100.0)
    return joined.select(*KEY, "stored_rate", "service_rate", diff.alias("diff_pct")).where(
        F.abs("diff_pct") > threshold_pct
    )


def timeseries_backfill(spark: SparkSession, root: str) -> DataFrame:
    """Send the requests that the stored orders need to the recorded service and land its replies."""
    recordings = read_table(spark, root, SERVICE_RECORDINGS)
    replies = service.backfill(
        read_table(spark, root, BACKFILL_ORDERS),
        lambda requests: service.recorded_replies(requests, recordings),
        work_path(spark, "backfill-replies"),
    )
    return replies.select(*service.REQUEST_KEY, "status_code", "outcome", "body")


TIMESERIES_BACKFILL_SQL = """
WITH wanted AS (
  SELECT DISTINCT base, symbols, CAST(unnest(generate_series(start_date, end_date, INTERVAL 1 DAY)) AS DATE) AS day
  FROM backfill_orders WHERE start_date <= end_date AND base IS NOT NULL AND symbols IS NOT NULL
),
runs AS (
  SELECT *, day - CAST(row_number() OVER (PARTITION BY base, symbols, date_trunc('month', day) ORDER BY day) AS INTEGER) AS run
  FROM wanted
),
requests AS (
  SELECT base, symbols, min(day) AS start_date, max(day) AS end_date
  FROM runs GROUP BY base, symbols, date_trunc('month', day), run
)
SELECT q.base, q.symbols, strftime(q.start_date, '%Y-%m-%d') AS start_date, strftime(q.end_date, '%Y-%m-%d') AS end_date,
       r.status_code,
       CASE WHEN r.status_code IS DISTINCT FROM 200 THEN 'http_error'
            WHEN json_valid(r.body) AND len(json_keys(CASE WHEN json_valid(r.body) THEN r.body END, '$.rates')) > 0 THEN 'accepted'
            ELSE 'no_data' END AS outcome,
       r.body
FROM requests q LEFT JOIN (SELECT DISTINCT * FROM service_recordings) r
  ON q.base = r.base AND q.symbols = r.symbols AND q.start_date = r.start_date AND q.end_date = r.end_date"""
