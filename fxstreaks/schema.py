"""The stored tables' fixed schemas and shared column names."""

from __future__ import annotations

from pyspark.sql.types import DateType, DoubleType, StringType, StructField, StructType

BASE = "base_currency_symbol"
CURRENCY = "currency_symbol"
DATE = "rate_date"
RATE = "exchange_rate"

# A pair is a base currency and a quoted currency; with the date it keys a rate.
PAIR = [BASE, CURRENCY]
KEY = [BASE, CURRENCY, DATE]
RATE_COLUMNS = [BASE, CURRENCY, DATE, RATE]

RATES_SCHEMA = StructType(
    [
        StructField(BASE, StringType()),
        StructField(CURRENCY, StringType()),
        StructField(DATE, DateType()),
        StructField(RATE, DoubleType()),
    ]
)

METADATA_SCHEMA = StructType(
    [
        StructField("currency_symbol", StringType()),
        StructField("currency_name", StringType()),
    ]
)

# Declared limits of the stored tables: symbols are VARCHAR(3), names VARCHAR(200).
SYMBOL_MAX_LENGTH = 3
NAME_MAX_LENGTH = 200

# Column names of the published leaderboard.
AVG_LENGTH = "avg_cons_pos_days"
AVG_GAIN = "avg_cons_perc_change"
LENGTH_RANK = "avg_cons_pos_days_rank"
GAIN_RANK = "avg_cons_perc_change_rank"
REPORT_COLUMNS = [BASE, CURRENCY, AVG_LENGTH, AVG_GAIN, LENGTH_RANK, GAIN_RANK]
REPORT_DDL = (
    f"{BASE} string, {CURRENCY} string, {AVG_LENGTH} double, {AVG_GAIN} double, "
    f"{LENGTH_RANK} bigint, {GAIN_RANK} bigint"
)

# Table names used by the jobs when reading a folder of Parquet tables.
EXCHANGE_RATES = "exchange_rates"
CURRENCY_METADATA = "currency_metadata"
RATE_FILE_LINES = "rate_file_lines"
RATE_RESPONSES = "rate_responses"
SYMBOL_RESPONSES = "symbol_responses"
BACKFILL_ORDERS = "backfill_orders"
SERVICE_RECORDINGS = "service_recordings"
