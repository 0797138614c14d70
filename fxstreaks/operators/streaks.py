"""Runs of consecutive rises ("streaks") per currency pair.

A streak id is the running count of non-rise dates within the pair
(gaps-and-islands), computed by a window that reuses the pair partitioning of
``rise_flags``.  Grouping by (pair, streak id) afterwards needs no new
exchange: hash partitioning on the pair already clusters each streak.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fxstreaks.functions.columns import percent_change
from fxstreaks.operators.rates import PREVIOUS, RISE, daily_rates, pair_order, rise_flags
from fxstreaks.schema import BASE, CURRENCY, DATE, PAIR, RATE

STREAK_ID = "streak_id"
STREAK_COLUMNS = [BASE, CURRENCY, "start_date", "end_date", "length", "low_rate", "high_rate", "gain_pct"]


def with_streak_ids(flags: DataFrame) -> DataFrame:
    """Number each pair's streaks: the count of non-rise dates so far."""
    running = pair_order().rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return flags.withColumn(STREAK_ID, F.sum(F.lit(1) - F.col(RISE)).over(running))


def flagged_streak_rows(rates: DataFrame, partitions: int | None = None) -> DataFrame:
    """Raw rows to daily rows with previous rate, rise flag and streak id, in so many partitions by pair if given."""
    daily = daily_rates(rates)
    return with_streak_ids(rise_flags(daily if partitions is None else daily.repartition(partitions, *PAIR)))


def streaks_from_ids(ids: DataFrame, counted: Column | None = None, extra_keys: list[str] = ()) -> DataFrame:
    """One row per maximal run of consecutive (counted) rises.

    ``counted`` restricts which rises count (a lookback); the kept rises of one
    streak id are still consecutive, so the id still identifies the run.  The
    low is the rate before the first counted rise, even if that date is not
    counted itself; the gain is (high - low) / low * 100, null when low is 0.
    """
    rises = ids.where(F.col(RISE) == 1)
    if counted is not None:
        rises = rises.where(counted)
    keys = [*extra_keys, *PAIR, STREAK_ID]
    return (
        rises.groupBy(*keys)
        .agg(
            F.min(DATE).alias("start_date"),
            F.max(DATE).alias("end_date"),
            F.count(F.lit(1)).alias("length"),
            F.min_by(PREVIOUS, DATE).alias("low_rate"),
            F.max_by(RATE, DATE).alias("high_rate"),
        )
        .withColumn("gain_pct", percent_change(F.col("high_rate"), F.col("low_rate")))
    )


def rate_streaks(rates: DataFrame, counted: Column | None = None) -> DataFrame:
    """Every run of consecutive rises of every pair, length 1 included."""
    return streaks_from_ids(flagged_streak_rows(rates), counted).select(*STREAK_COLUMNS)


def streak_positions(rates: DataFrame) -> DataFrame:
    """Each rise date with its streak's first date, its position and the streak length."""
    rises = flagged_streak_rows(rates).where(F.col(RISE) == 1)
    in_streak = Window.partitionBy(*PAIR, STREAK_ID)
    return rises.select(
        BASE,
        CURRENCY,
        DATE,
        RATE,
        PREVIOUS,
        F.min(DATE).over(in_streak).alias("streak_start"),
        F.row_number().over(in_streak.orderBy(DATE)).alias("position"),
        F.count(F.lit(1)).over(in_streak).cast("int").alias("streak_length"),
    )


def pair_streak_stats(rates: DataFrame, min_length: int = 2) -> DataFrame:
    """Per pair: number, mean and longest length, mean and best gain of its streaks."""
    streaks = streaks_from_ids(flagged_streak_rows(rates)).where(F.col("length") >= min_length)
    return streaks.groupBy(*PAIR).agg(
        F.count(F.lit(1)).alias("streaks"),
        F.round(F.avg("length"), 6).alias("avg_length"),
        F.round(F.avg("gain_pct"), 6).alias("avg_gain"),
        F.max("length").alias("max_length"),
        F.max("gain_pct").alias("max_gain"),
    )


def longest_streaks(rates: DataFrame, top: int = 10) -> DataFrame:
    """Streaks ranked by length across all pairs, ties at the cut included.

    The rank filter lets Spark keep only each partition's top rows before the
    single-partition ranking step, so only a few rows per partition move.
    """
    streaks = rate_streaks(rates)
    ranked = streaks.withColumn("length_rank", F.rank().over(Window.orderBy(F.desc("length"))))
    return ranked.where(F.col("length_rank") <= top).select(
        BASE, CURRENCY, "start_date", "end_date", "length", "gain_pct",
        F.col("length_rank").cast("bigint").alias("length_rank"),
    )


def current_streaks(rates: DataFrame) -> DataFrame:
    """Pairs whose latest date is a rise, with the streak running up to it."""
    ids = flagged_streak_rows(rates).withColumn(
        "is_latest", F.lead(DATE).over(pair_order()).isNull()
    )
    rises = ids.where(F.col(RISE) == 1)
    runs = rises.groupBy(*PAIR, STREAK_ID).agg(
        F.max("is_latest").alias("is_current"),
        F.max(DATE).alias("last_date"),
        F.min(DATE).alias("since_date"),
        F.count(F.lit(1)).alias("current_length"),
        F.min_by(PREVIOUS, DATE).alias("low_rate"),
        F.max_by(RATE, DATE).alias("high_rate"),
    )
    return runs.where("is_current").select(
        BASE, CURRENCY, "last_date", "since_date", "current_length",
        percent_change(F.col("high_rate"), F.col("low_rate")).alias("gain_pct"),
    )


def streak_length_histogram(rates: DataFrame) -> DataFrame:
    """How many streaks of each length each base has, and from how many pairs."""
    streaks = streaks_from_ids(flagged_streak_rows(rates))
    return streaks.groupBy(BASE, "length").agg(
        F.count(F.lit(1)).alias("streaks"),
        F.countDistinct(CURRENCY).alias("pairs"),
    )
