"""Set up a database from landed files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fxstreaks import sinks
from fxstreaks.operators.report import currency_names
from fxstreaks.plans.landing_jobs import load_rate_lines
from fxstreaks.plans.service_jobs import load_symbols
from fxstreaks.schema import CURRENCY, RATE_COLUMNS
from fxstreaks.sources.landed_csv import read_landed_lines
from fxstreaks.sources.responses import read_symbol_files


def setup_database(spark: SparkSession, rate_files: str, symbol_files: str, database: str) -> DataFrame:
    """Create both tables, load them from files and return the rates with currency names.

    Invalid rows go to ``rate_file_rejects`` and ``symbol_rejects`` in the same
    database, with their reasons.
    """
    metadata_table, rates_table = sinks.create_tables(spark, database)
    load_symbols(spark, read_symbol_files(spark, symbol_files), metadata_table, f"{database}.symbol_rejects")
    rates = load_rate_lines(spark, read_landed_lines(spark, rate_files), rates_table, f"{database}.rate_file_rejects")
    names = currency_names(spark.table(metadata_table))
    return rates.join(names, on=CURRENCY, how="left").select(*RATE_COLUMNS, "currency_name")
