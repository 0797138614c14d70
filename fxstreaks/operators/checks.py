"""Whole-table checks of the declared table rules.

The stored tables are declared with NOT NULL, UNIQUE and VARCHAR(n) rules,
but a load can store rows that break them.  Each check returns the offending
rows with the reasons they fail, instead of failing the load outright.

Uniqueness is found with an aggregate per key (map-side combined, so a key
repeated many times collapses before the shuffle) joined back to the rows.
A window partitioned by key would instead move every copy of a hot key to
one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxstreaks.functions.columns import all_not_null, reasons
from fxstreaks.schema import BASE, CURRENCY, KEY, NAME_MAX_LENGTH, RATE, RATE_COLUMNS, SYMBOL_MAX_LENGTH
from fxstreaks.session import tasks_for


def check_not_null(rates: DataFrame) -> DataFrame:
    """Rows with a null in any column, naming the null columns in table order."""
    any_null = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in RATE_COLUMNS])
    return rates.where(any_null).withColumn(
        "null_columns", reasons(*[(c, F.col(c).isNull()) for c in RATE_COLUMNS])
    )


def check_unique(rates: DataFrame) -> DataFrame:
    """Every stored row whose (pair, date) occurs more than once, with the copy count."""
    keyed = rates.where(all_not_null(*KEY))
    repeated = keyed.groupBy(*KEY).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)
    return keyed.join(repeated, on=KEY).select(*RATE_COLUMNS, "copies")


def check_types(rates: DataFrame) -> DataFrame:
    """Rows with an over-long symbol or a rate that is NaN or infinite."""
    too_long = (F.length(BASE) > SYMBOL_MAX_LENGTH) | (F.length(CURRENCY) > SYMBOL_MAX_LENGTH)
    bad_rate = F.isnan(RATE) | (F.abs(RATE) == F.lit(float("inf")))
    return (
        rates.withColumn("reasons", reasons(("bad_rate", bad_rate), ("too_long", too_long)))
        .where(F.size("reasons") > 0)
    )


def metadata_checks(metadata: DataFrame) -> DataFrame:
    """Currency rows breaking not-null, length or uniqueness rules, with reasons."""
    symbol_counts = (
        metadata.where(F.col("currency_symbol").isNotNull())
        .groupBy("currency_symbol")
        .agg(F.count(F.lit(1)).alias("symbol_rows"))
    )
    name_counts = (
        metadata.where(F.col("currency_name").isNotNull())
        .groupBy("currency_name")
        .agg(F.count(F.lit(1)).alias("name_rows"))
    )
    joined = metadata.join(symbol_counts, "currency_symbol", "left").join(name_counts, "currency_name", "left")
    checks = reasons(
        ("duplicate_name", F.col("name_rows") > 1),
        ("duplicate_symbol", F.col("symbol_rows") > 1),
        ("missing_value", F.col("currency_symbol").isNull() | F.col("currency_name").isNull()),
        (
            "too_long",
            (F.length("currency_symbol") > SYMBOL_MAX_LENGTH) | (F.length("currency_name") > NAME_MAX_LENGTH),
        ),
    )
    return (
        joined.select("currency_symbol", "currency_name", checks.alias("reasons"))
        .where(F.size("reasons") > 0)
    )


def dedupe_rates(rates: DataFrame) -> DataFrame:
    """One copy of each distinct row (null equals null, NaN equals NaN)."""
    return rates.select(*RATE_COLUMNS).distinct()


def duplicate_conflicts(rates: DataFrame) -> DataFrame:
    """Keys stored with two or more different rates (null and NaN count as values).

    Nearly every row has a key of its own, so combining rows before the shuffle would
    only hold a whole file split in memory. The rows are dealt out by key first.
    """
    keyed = rates.where(all_not_null(*KEY)).repartition(tasks_for(rates), *KEY)
    per_value = keyed.groupBy(*KEY, RATE).agg(F.count(F.lit(1)).alias("copies"))
    usable = F.when(~F.isnan(RATE), F.col(RATE))
    per_key = per_value.groupBy(*KEY).agg(
        F.sum("copies").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rates"),
        F.min(usable).alias("min_rate"),
        F.max(usable).alias("max_rate"),
    )
    return per_key.where(F.col("distinct_rates") >= 2).withColumn(
        "spread_pct", F.try_divide(F.col("max_rate") - F.col("min_rate"), F.col("min_rate")) * F.lit(100.0)
    )


def currency_coverage(rates: DataFrame) -> DataFrame:
    """Per stored pair: rows, first and last date, days with a usable rate, null rates.

    Rows are first reduced per (pair, date) with a map-side combine, so the
    per-pair step sees at most one row per calendar day.
    """
    keyed = rates.where(F.col(BASE).isNotNull() & F.col(CURRENCY).isNotNull())
    bad = F.col(RATE).isNull() | F.isnan(RATE)
    per_day = keyed.groupBy(BASE, CURRENCY, "rate_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.max(F.when(~bad, F.lit(1)).otherwise(F.lit(0))).alias("usable"),
        F.sum(F.when(bad, F.lit(1)).otherwise(F.lit(0))).alias("null_rates"),
    )
    return per_day.groupBy(BASE, CURRENCY).agg(
        F.sum("rows").alias("stored_rows"),
        F.min("rate_date").alias("first_date"),
        F.max("rate_date").alias("last_date"),
        F.sum(
            F.when(F.col("rate_date").isNotNull() & (F.col("usable") == 1), F.lit(1)).otherwise(F.lit(0))
        ).cast("bigint").alias("usable_days"),
        F.sum("null_rates").cast("bigint").alias("null_rates"),
    )


def symbols_without_metadata(rates: DataFrame, metadata: DataFrame) -> DataFrame:
    """Symbols used in either rate column with no currency row, and how many rows use them."""
    used = (
        rates.select(F.explode(F.array_distinct(F.array(BASE, CURRENCY))).alias("currency_symbol"))
        .where(F.col("currency_symbol").isNotNull())
        .groupBy("currency_symbol")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    known = metadata.select("currency_symbol").where(F.col("currency_symbol").isNotNull()).distinct()
    return used.join(known, on="currency_symbol", how="left_anti")
