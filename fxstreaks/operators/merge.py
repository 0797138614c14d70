"""Upserts by (pair, date): the latest version of each key wins.

Both steps are shuffle-friendly: the winner per key is one aggregate
(``max_by`` over an ordering struct, combined map-side), and stored rows
are kept with an anti join on the winners' keys, so repeated stored rows
whose key is untouched stay exactly as stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fxstreaks.functions.columns import all_not_null
from fxstreaks.operators.rates import usable_daily_rates
from fxstreaks.schema import KEY, RATE, RATE_COLUMNS


def latest_per_key(rows: DataFrame, order: list[str]) -> DataFrame:
    """One row per key: the rate of the row with the largest ``order`` tuple."""
    return rows.groupBy(*KEY).agg(F.max_by(RATE, F.struct(*order)).alias(RATE))


def upsert(stored: DataFrame, winners: DataFrame) -> DataFrame:
    """Stored rows whose key has no winner, plus every winner.

    Winners have all four values. Saying so here makes both uses of them the same to
    Spark, which then shuffles their versions once.
    """
    winners = winners.where(all_not_null(*RATE_COLUMNS))
    kept = stored.select(*RATE_COLUMNS).join(winners.select(*KEY), on=KEY, how="left_anti")
    return kept.unionByName(winners.select(*RATE_COLUMNS))


def rate_versions(stored: DataFrame, landed: DataFrame) -> DataFrame:
    """Every value that each key had, numbered, with the time from which and until which it held.

    The stored rate comes first, without a start.  Of the landed rows of one
    moment only the last in file and line order counts, and a row that repeats the
    current value starts no version.  Rows are combined per key and moment before
    the windows, so repeated landings of one key do not pile up in a task.
    """
    moments = landed.groupBy(*KEY, "landed_at").agg(F.max_by(RATE, F.struct("file_id", "line_no")).alias(RATE))
    first = usable_daily_rates(stored).withColumn("landed_at", F.lit(None).cast(landed.schema["landed_at"].dataType))
    values = first.withColumn("landed", F.lit(False)).unionByName(moments.withColumn("landed", F.lit(True)))
    in_time = Window.partitionBy(*KEY).orderBy("landed", "landed_at")
    changed = values.withColumn("previous", F.lag(RATE).over(in_time)).where(
        F.col("previous").isNull() | (F.col("previous") != F.col(RATE))
    )
    return changed.select(
        *KEY, F.row_number().over(in_time).cast("bigint").alias("version"), RATE,
        F.col("landed_at").alias("valid_from"), F.lead("landed_at").over(in_time).alias("valid_to"),
    )
