"""Keep the rate table and the leaderboard current as inputs land.

Landed rate files (one row per CSV line) and rate-service responses arrive
as Parquet files in a landing folder and are read with a file stream.  Each
micro-batch is handled by ``foreachBatch``:

1. its rows are parsed and validated. Valid rows go to a change log, split by
   month, and invalid ones to another. The stream checkpoint records which files
   were done, so a restart neither loses nor repeats files;
2. the current table is the stored table upserted with the latest logged version
   of every key.  Because winners are chosen by landing order, not by batch
   order, late files count like any other and replaying a file changes nothing;
3. the leaderboard and the alerts follow from monthly summaries of each pair. A
   batch reads the rates of the months that its rows fall in, for its own pairs
   only, renews those summaries and merges them with the pairs' other months.

A landing file must carry whole landed CSV files (header line included),
since headers are matched to data lines within the batch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxstreaks import sinks
from fxstreaks.functions.columns import is_finite
from fxstreaks.operators import merge, summaries
from fxstreaks.operators import report as report_ops
from fxstreaks.operators.rates import daily_rates
from fxstreaks.schema import BASE, CURRENCY, DATE, KEY, PAIR, RATE, RATE_COLUMNS, REPORT_DDL, SYMBOL_MAX_LENGTH
from fxstreaks.sources import landed_csv
from fxstreaks.sources import responses as rs
from fxstreaks.streaming.change_log import COMPACT_AFTER, ChangeLog

LINES_SCHEMA = "file_id bigint, file_name string, landed_at timestamp_ntz, line_no int, line string"
RESPONSES_SCHEMA = (
    "request_id bigint, requested_at timestamp_ntz, base string, symbols string, start_date string, "
    "end_date string, status_code int, body string"
)
LANDED_LOG_SCHEMA = (
    "base_currency_symbol string, currency_symbol string, rate_date date, exchange_rate double, "
    "landed_at timestamp_ntz, file_id bigint, line_no int, month date"
)
RESPONSE_LOG_SCHEMA = (
    "base_currency_symbol string, currency_symbol string, rate_date date, exchange_rate double, "
    "requested_at timestamp_ntz, request_id bigint"
)
ALERT_SCHEMA = (
    "base_currency_symbol string, currency_symbol string, last_date date, since_date date, "
    "current_length bigint, gain_pct double"
)
DAILY_SCHEMA = "base_currency_symbol string, currency_symbol string, rate_date date, exchange_rate double"
MONTHS_SCHEMA = f"base_currency_symbol string, currency_symbol string, month date, summary {summaries.SUMMARY_TYPE}"
PAIR_STATS_SCHEMA = "base_currency_symbol string, currency_symbol string, avg_cons_pos_days double, avg_cons_perc_change double"
# The batch number under which the stored table's own rows are logged, before any batch.
START = -1

LANDING_ORDER = ["landed_at", "file_id", "line_no"]
REQUEST_ORDER = ["requested_at", "request_id"]

BatchHook = Callable[[int, DataFrame, DataFrame], None]


def landed_log(spark: SparkSession, state_root: str) -> ChangeLog:
    """Valid landed rows, by the month of their date."""
    return ChangeLog(spark, f"{state_root.rstrip('/')}/landed", LANDED_LOG_SCHEMA, KEY, LANDING_ORDER, split_by="month")


def response_log(spark: SparkSession, state_root: str) -> ChangeLog:
    """Usable rows of rate-service responses."""
    return ChangeLog(spark, f"{state_root.rstrip('/')}/responses", RESPONSE_LOG_SCHEMA, KEY, REQUEST_ORDER)


def read_landing(spark: SparkSession, path: str, schema: str, files_per_batch: int = 1) -> DataFrame:
    """A file stream over a landing folder of Parquet files, oldest first."""
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(path)


def _run(stream: DataFrame, process, checkpoint: str, available_now: bool = True):
    writer = stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def current_rates(stored: DataFrame, log: ChangeLog) -> DataFrame:
    """The stored rows upserted with the latest logged value of every key."""
    return merge.upsert(stored, log.latest(log.read().select(*RATE_COLUMNS, *log.order)))


def apply_landed_lines(
    spark: SparkSession,
    lines_stream: DataFrame,
    stored: DataFrame,
    state_root: str,
    checkpoint: str,
    on_batch: BatchHook | None = None,
    available_now: bool = True,
    compact_after: int = COMPACT_AFTER,
):
    """Merge landed CSV lines into the rate table batch by batch.

    Returns the current table after the stream is drained (``available_now``),
    or the running query otherwise.  ``on_batch(batch_id, lines, landed)`` runs
    after each batch with its raw lines and its valid rows.
    """
    log = landed_log(spark, state_root)

    def process(batch: DataFrame, batch_id: int) -> None:
        log.compact(batch_id, compact_after)
        checked = landed_csv.check_rows(landed_csv.parse_lines(batch), duplicate_scope=None).persist()
        landed = checked.where("valid").select(
            BASE, CURRENCY, F.col("parsed_date").alias(DATE), F.col("parsed_rate").alias(RATE), *LANDING_ORDER
        )
        log.write(batch_id, landed.withColumn("month", F.trunc(DATE, "month")))
        checked.where(~F.col("valid")).select("file_id", "line_no", *landed_csv.WANTED, "reasons").write.mode(
            "overwrite"
        ).parquet(f"{state_root.rstrip('/')}/rejects/batch_id={batch_id}")
        checked.unpersist()
        if on_batch is not None:
            own = log.read().where(F.col("batch_id") == batch_id)
            on_batch(batch_id, batch, own)

    query = _run(lines_stream, process, checkpoint, available_now)
    return current_rates(stored, log) if available_now else query


class _PairHistories:
    """Summaries of every pair's history, kept current from the batches' rows.

    At the start the stored table is read once: its daily rates are written by
    month, beside the log of landed rows, and summarised.
    """

    def __init__(self, spark: SparkSession, stored: DataFrame, state_root: str, min_length: int, compact_after: int):
        root = state_root.rstrip("/")
        self.spark, self.landed, self.min_length, self.compact_after = spark, landed_log(spark, root), min_length, compact_after
        self.months = ChangeLog(spark, f"{root}/months", MONTHS_SCHEMA, [*PAIR, "month"], ["batch_id"])
        self.daily = ChangeLog(spark, f"{root}/daily", f"{DAILY_SCHEMA}, month date", KEY, ["batch_id"], split_by="month")
        if not self.daily.has_batch(START):
            self.daily.write(START, daily_rates(stored).withColumn("month", F.trunc(DATE, "month")))
        if not self.months.has_batch(START):
            self.months.write(START, summaries.summarise_months(self.daily.read(), min_length))

    def renew(self, batch_id: int, landed: DataFrame) -> DataFrame:
        """Renew the months that ``landed`` rows fall in; return the whole summary of every pair among them."""
        self.months.compact(batch_id, self.compact_after)
        touched = landed.select(*PAIR, "month").distinct()
        dates = [row["month"] for row in touched.select("month").distinct().collect()]  # calendar months, so few
        within = lambda log: log.read().where(F.col("month").isin(dates)).join(touched, [*PAIR, "month"], "left_semi")
        changed = merge.upsert(within(self.daily), self.landed.latest(within(self.landed)))
        self.months.write(batch_id, summaries.summarise_months(changed, self.min_length))
        history = self.months.read().join(touched.select(*PAIR).distinct(), PAIR, "left_semi")
        return summaries.summarise_pairs(self.months.latest(history), self.min_length)


def refresh_on_arrival(
    spark: SparkSession,
    lines_stream: DataFrame,
    stored: DataFrame,
    state_root: str,
    checkpoint: str,
    reports_root: str,
    min_length: int = 2,
    top_k: int = 5,
    compact_after: int = COMPACT_AFTER,
) -> DataFrame:
    """Merge each batch of landed files, then republish the leaderboard.

    A batch renews the averages of the pairs that it touched and logs them; a
    pair left without a qualifying streak is logged with null averages. The
    leaderboard ranks the latest averages, one row per pair.

    Each batch publishes a snapshot dated by the newest landing day of its lines,
    valid or not (a later batch of the same day replaces it).  Returns the leaderboard read
    back from the last snapshot.
    """
    histories = _PairHistories(spark, stored, state_root, min_length, compact_after)
    stats = ChangeLog(spark, f"{state_root.rstrip('/')}/pair_stats", PAIR_STATS_SCHEMA, PAIR, ["batch_id"])
    if not stats.has_batch(START):
        everything = summaries.summarise_pairs(histories.months.latest(), min_length)
        stats.write(START, summaries.averages(everything, min_length))
    published: list[str] = []

    def leaderboard() -> DataFrame:
        ranked = report_ops.rank_pairs(stats.latest().where(F.col(report_ops.AVG_LENGTH).isNotNull()))
        return report_ops.order_report(report_ops.top_either(ranked, top_k).select(*report_ops.REPORT_COLUMNS))

    def publish(batch_id: int, lines: DataFrame, landed: DataFrame) -> None:
        stats.compact(batch_id, compact_after)
        stats.write(batch_id, summaries.averages(histories.renew(batch_id, landed), min_length))
        day = lines.agg(F.max(F.to_date("landed_at"))).first()[0]
        if day is not None:
            published.append(sinks.publish_snapshot(leaderboard(), reports_root, day.isoformat()))

    apply_landed_lines(spark, lines_stream, stored, state_root, checkpoint, publish, compact_after=compact_after)
    if published:
        return sinks.read_csv(spark, published[-1], REPORT_DDL)
    return leaderboard()


def streak_alerts(
    spark: SparkSession,
    lines_stream: DataFrame,
    stored: DataFrame,
    state_root: str,
    checkpoint: str,
    min_length: int = 3,
) -> DataFrame:
    """Alert once per streak when a pair touched by a batch is rising ``min_length`` days in a row.

    An alert is keyed by pair and streak start, so a streak that keeps rising is
    not reported again.  Alerts are logged per batch, like the landed rows.
    """
    histories = _PairHistories(spark, stored, state_root, min_length, COMPACT_AFTER)
    alerts = ChangeLog(spark, f"{state_root.rstrip('/')}/alerts", ALERT_SCHEMA, [*PAIR, "since_date"], ["batch_id"])

    def alert(batch_id: int, lines: DataFrame, landed: DataFrame) -> None:
        rising = summaries.current_streaks(histories.renew(batch_id, landed)).where(F.col("current_length") >= min_length)
        earlier = alerts.read().where(F.col("batch_id") < batch_id).select(*PAIR, "since_date")
        alerts.write(batch_id, rising.join(earlier, on=[*PAIR, "since_date"], how="left_anti"))

    apply_landed_lines(spark, lines_stream, stored, state_root, checkpoint, on_batch=alert)
    return alerts.read()


def response_rows(responses: DataFrame) -> DataFrame:
    """Usable rows of each response: accepted, requested, finite rate, short symbols."""
    entries = rs.requested_only(rs.rate_entries(responses))
    usable = (
        F.col(RATE).isNotNull()
        & is_finite(F.col(RATE))
        & (F.length(BASE) <= SYMBOL_MAX_LENGTH)
        & (F.length(CURRENCY) <= SYMBOL_MAX_LENGTH)
        & F.col("rate_date").isNotNull()
    )
    return entries.where(usable).select(*RATE_COLUMNS, *REQUEST_ORDER)


def apply_responses(
    spark: SparkSession,
    responses_stream: DataFrame,
    stored: DataFrame,
    state_root: str,
    checkpoint: str,
    available_now: bool = True,
):
    """Apply rate-service responses to the rate table as they arrive, later requests winning."""

    log = response_log(spark, state_root)

    def process(batch: DataFrame, batch_id: int) -> None:
        log.compact(batch_id)
        log.write(batch_id, response_rows(batch))

    query = _run(responses_stream, process, checkpoint, available_now)
    return current_rates(stored, log) if available_now else query
