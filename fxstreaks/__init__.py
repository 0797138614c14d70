"""Exchange-rate analytics on Spark.

Loads daily rates and currency lists from landed CSV files, rate-service JSON
responses and JDBC databases; validates them against a fixed schema; finds
runs of consecutive rises per currency pair; ranks the pairs by average run
length and gain; and publishes the leaders as dated CSV snapshots, in batch or
as new files arrive.  Everything is expressed with DataFrame, Spark SQL and
Structured Streaming operations.
"""

from fxstreaks.schema import METADATA_SCHEMA, RATES_SCHEMA, REPORT_COLUMNS

__all__ = ["METADATA_SCHEMA", "RATES_SCHEMA", "REPORT_COLUMNS"]
