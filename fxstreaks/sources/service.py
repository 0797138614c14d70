"""Backfill from the rate service: plan few requests, fetch them in parallel, land the replies.

Orders name a base, a list of currencies and a range of days; they repeat and
overlap. The plan merges them, so each day is asked for once, and cuts the result
at month ends into requests that the service accepts. Requests stay in a
DataFrame from the plan to the landed reply, and tasks make the calls, so a
backfill of any length spreads over the executors.

The caller says how a request is answered: ``http_fetcher`` asks a live service,
``recorded_replies`` looks requests up in a table of recorded ones, for rehearsals
and repeatable loads. Landed replies have the columns of the stored response
table, so every response job (classification, flattening, loading) reads them.
A request that has an accepted reply is not sent again, so a backfill that broke
off is finished by running it again.
"""

from __future__ import annotations

import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxstreaks.schema import BASE, CURRENCY
from fxstreaks.session import path_exists
from fxstreaks.sources import responses

REQUEST_KEY = ["base", "symbols", "start_date", "end_date"]
RESPONSE_DDL = (
    "request_id bigint, requested_at timestamp_ntz, base string, symbols string, start_date string, "
    "end_date string, status_code int, body string"
)
# Statuses after which the same request may succeed: too many requests, and faults of the server.
RETRIED = {429, 500, 502, 503, 504}

# fetch(base, symbols, start_date, end_date) -> (status_code, body)
Fetch = Callable[[str, str, str, str], tuple[int, str | None]]
# Takes requests with their id and returns one reply row for each.
Answer = Callable[[DataFrame], DataFrame]


def coverage(rates: DataFrame) -> DataFrame:
    """Each base with the comma-separated list of currencies quoted against it."""
    return (
        rates.where(F.col(BASE).isNotNull() & F.col(CURRENCY).isNotNull())
        .groupBy(F.col(BASE).alias("base"))
        .agg(F.concat_ws(",", F.sort_array(F.collect_set(CURRENCY))).alias("symbols"))
    )


def plan_requests(orders: DataFrame) -> DataFrame:
    """The requests that cover ``orders`` (base, symbols, start_date, end_date), each day once.

    Orders for the same base and list of symbols are merged where their days
    overlap or touch, and a request never leaves a calendar month. The wanted days
    of a month are the bits of one number, so merging is a sum that is combined
    before the shuffle, however many orders ask for the same list. The list is
    sent as it was ordered. An order that ends before it starts, or lacks a value,
    asks for nothing.
    """
    wanted = orders.where("base IS NOT NULL AND symbols IS NOT NULL AND start_date <= end_date")
    months = F.sequence(F.trunc("start_date", "month"), F.trunc("end_date", "month"), F.expr("INTERVAL 1 MONTH"))
    by_month = wanted.select("base", "symbols", "start_date", "end_date", F.explode(months).alias("month"))
    first = F.dayofmonth(F.greatest("start_date", "month"))
    last = F.dayofmonth(F.least("end_date", F.last_day("month")))
    bit = lambda day: F.call_function("shiftleft", F.lit(1).cast("bigint"), day)
    days = by_month.groupBy("base", "symbols", "month").agg(F.bit_or(bit(last + 1) - bit(first)).alias("days"))

    asked = lambda day: F.getbit("days", day) == 1
    starts = F.filter(F.sequence(F.lit(1), F.lit(31)), lambda day: asked(day) & ~asked(day - 1))
    runs = days.select("*", F.explode(starts).alias("from_day"))
    to_day = F.array_min(F.filter(F.sequence("from_day", F.lit(31)), lambda day: ~asked(day + 1)))
    date_text = lambda day: F.date_format(F.date_add("month", day - 1), "yyyy-MM-dd")
    return runs.select(
        "base", "symbols", date_text(F.col("from_day")).alias("start_date"), date_text(to_day).alias("end_date")
    )


def fetch_responses(requests: DataFrame, fetch: Fetch, parallelism: int | None = None) -> DataFrame:
    """Call ``fetch`` for every planned request inside the tasks; one response row each.

    ``parallelism`` sets how many tasks share the requests (default: the
    session's default parallelism).  A call that raises is recorded with a
    null status and the error text as body, so one failure does not stop the
    backfill.
    """
    tasks = parallelism or requests.sparkSession.sparkContext.defaultParallelism

    def call(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for r in batch.itertuples(index=False):
                requested_at = pd.Timestamp.now(tz="UTC").tz_localize(None)
                try:
                    status, body = fetch(r.base, r.symbols, r.start_date, r.end_date)
                except Exception as exc:
                    status, body = None, f"fetch failed: {exc}"
                rows.append((r.request_id, requested_at, r.base, r.symbols, r.start_date, r.end_date, status, body))
            yield pd.DataFrame(
                rows,
                columns=["request_id", "requested_at", "base", "symbols", "start_date", "end_date", "status_code",
                         "body"],
            ).astype({"status_code": "Int32"})

    return _numbered(requests).repartition(tasks).mapInPandas(call, RESPONSE_DDL)


def recorded_replies(requests: DataFrame, recordings: DataFrame) -> DataFrame:
    """Answer requests from recorded ones; a request that was never recorded has no status and no body."""
    recorded = recordings.select(
        "base", "symbols", *[F.date_format(day, "yyyy-MM-dd").alias(day) for day in ("start_date", "end_date")], "status_code", "body"
    )
    replies = _numbered(requests).join(recorded, REQUEST_KEY, "left").dropDuplicates(REQUEST_KEY)
    return replies.select(
        "request_id", F.current_timestamp().cast("timestamp_ntz").alias("requested_at"), *REQUEST_KEY, "status_code", "body"
    )


def _numbered(requests: DataFrame) -> DataFrame:
    """Requests with an id that is the same in every run."""
    return requests.select(F.abs(F.xxhash64(*REQUEST_KEY)).alias("request_id"), *REQUEST_KEY)


def land_responses(replies: DataFrame, path: str) -> None:
    """Append replies to a landing folder, one subfolder per request day."""
    replies.withColumn("request_day", F.to_date("requested_at")).write.mode("append").partitionBy(
        "request_day"
    ).parquet(path)


def landed_responses(spark, path: str) -> DataFrame:
    """All replies in a landing folder; none if nothing landed yet."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], RESPONSE_DDL)
    return spark.read.schema(f"{RESPONSE_DDL}, request_day date").parquet(path).drop("request_day")


def backfill(orders: DataFrame, answer: Answer, path: str) -> DataFrame:
    """Send the requests for ``orders`` that have no accepted reply in ``path`` yet, and land the replies there.

    Returns the latest reply to each request of the orders, an accepted one first.
    """
    spark = orders.sparkSession
    planned = plan_requests(orders)
    done = responses.accepted(landed_responses(spark, path), responses.RATES_FIELD).select(*REQUEST_KEY)
    land_responses(answer(planned.join(done, REQUEST_KEY, "left_anti")), path)
    replies = responses.classify(landed_responses(spark, path).join(planned, REQUEST_KEY, "left_semi"), responses.RATES_FIELD)
    columns = [name.split()[0] for name in RESPONSE_DDL.split(", ")]
    accepted = F.col("outcome") == responses.ACCEPTED
    best = F.max_by(F.struct(*columns, "outcome"), F.struct(accepted, "requested_at"))
    return replies.groupBy(*REQUEST_KEY).agg(best.alias("reply")).select("reply.*")


def http_fetcher(base_url: str, access_key: str, timeout: float = 30.0, attempts: int = 4, wait: float = 2.0) -> Fetch:
    """A fetch function for a time-series endpoint taking base, symbols and a date range.

    A busy or failing service is asked again, after a wait that doubles each time.
    """

    def ask(url: str) -> tuple[int, str | None]:
        try:
            with urllib.request.urlopen(url, timeout=timeout) as reply:
                return reply.status, reply.read().decode("utf-8")
        except urllib.error.HTTPError as err:
            return err.code, err.read().decode("utf-8", "replace")

    def fetch(base: str, symbols: str, start: str, end: str) -> tuple[int, str | None]:
        query = urllib.parse.urlencode(
            {"access_key": access_key, "base": base, "symbols": symbols, "start_date": start, "end_date": end}
        )
        for attempt in range(1, attempts + 1):
            status, body = ask(f"{base_url}?{query}")
            if status not in RETRIED or attempt == attempts:
                return status, body
            time.sleep(wait * 2 ** (attempt - 1))
        raise ValueError("attempts must be at least 1")

    return fetch
