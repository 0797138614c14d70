"""Rate-service responses landed as rows: status, request and raw body.

Bodies are parsed with ``try_parse_json`` into a VARIANT, which is null for
anything that is not complete JSON, and payload fields are read with typed
``try_variant_get``.  So a truncated body, an HTML error page or a
``"success": false`` reply is classified rather than half-parsed, and no
Python runs per row.

Outcomes, checked in order: ``http_error`` (status other than 200),
``no_data`` (no complete JSON object, or the payload field is missing, null,
not an object or empty) and ``accepted``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ACCEPTED = "accepted"
HTTP_ERROR = "http_error"
NO_DATA = "no_data"

RATES_FIELD = "rates"
SYMBOLS_FIELD = "symbols"


def payload(body: Column, field: str) -> Column:
    """The payload object as map<string, variant>, or null when not a JSON object."""
    return F.try_variant_get(F.try_parse_json(body), f"$.{field}", "map<string,variant>")


def outcome(status: Column, entries: Column) -> Column:
    """The outcome of a response from its status and parsed payload map."""
    return (
        F.when(status.isNull() | (status != 200), F.lit(HTTP_ERROR))
        .when(entries.isNull() | (F.size(entries) == 0), F.lit(NO_DATA))
        .otherwise(F.lit(ACCEPTED))
    )


def classify(responses: DataFrame, field: str) -> DataFrame:
    """Add ``payload`` (the parsed payload map, parsed once) and ``outcome``."""
    with_payload = responses.withColumn("payload", payload(F.col("body"), field))
    return with_payload.withColumn("outcome", outcome(F.col("status_code"), F.col("payload")))


def accepted(responses: DataFrame, field: str) -> DataFrame:
    """Responses whose payload can be used, with the payload map as ``payload``."""
    return classify(responses, field).where(F.col("outcome") == ACCEPTED)


def accepted_entries(responses: DataFrame, field: str, keep: list[str]) -> DataFrame:
    """One row per top-level payload entry of every accepted response.

    Exploding ``when(status == 200, payload)`` yields nothing for a failed
    status, a null payload or an empty one, which is exactly the accepted
    set, without a filter that the optimizer would push below the parse (and
    so parse every body twice).
    """
    with_payload = responses.withColumn("payload", payload(F.col("body"), field))
    usable = F.when(F.col("status_code") == 200, F.col("payload"))
    return with_payload.select(*keep, F.explode(usable).alias("entry_key", "entry_value"))


def guard_responses(rate_responses: DataFrame, symbol_responses: DataFrame) -> DataFrame:
    """Outcome of every response of both services."""
    rates = classify(rate_responses, RATES_FIELD).select(F.lit("rates").alias("source"), "request_id", "outcome")
    symbols = classify(symbol_responses, SYMBOLS_FIELD).select(
        F.lit("symbols").alias("source"), "request_id", "outcome"
    )
    return rates.unionByName(symbols)


def symbol_entries(symbol_responses: DataFrame) -> DataFrame:
    """One row per code of every accepted symbol list: code and name as sent."""
    exploded = accepted_entries(symbol_responses, SYMBOLS_FIELD, ["request_id", "requested_at"])
    return exploded.select(
        "request_id",
        "requested_at",
        F.col("entry_key").alias("currency_symbol"),
        F.try_variant_get("entry_value", "$", "string").alias("currency_name"),
    )


def flatten_symbols(symbol_responses: DataFrame) -> DataFrame:
    return symbol_entries(symbol_responses).select("request_id", "currency_symbol", "currency_name")


def rate_entries(rate_responses: DataFrame) -> DataFrame:
    """One row per date and symbol of every accepted time series, before request filtering.

    Keeps what the request asked for (``wanted`` symbols in lower case, ``first_day``
    and ``last_day``) with its time and id, for the filters and merges that follow.
    These are read once per response, and each date once, not once per rate.
    """
    day = lambda name: F.try_to_date(name, "yyyy-MM-dd")
    asked = rate_responses.withColumns({
        "wanted": F.transform(F.split("symbols", ","), lambda s: F.lower(F.trim(s))),
        "first_day": day("start_date"), "last_day": day("end_date"),
    })
    request = ["request_id", "requested_at", "base", "wanted", "first_day", "last_day"]
    by_date = accepted_entries(asked, RATES_FIELD, request).select(*request, day("entry_key").alias("rate_date"), "entry_value")
    by_symbol = by_date.select(
        *request, "rate_date", F.explode(F.try_variant_get("entry_value", "$", "map<string,variant>")).alias("symbol", "value")
    )
    return by_symbol.select(
        "request_id",
        "requested_at",
        F.col("base").alias("base_currency_symbol"),
        F.col("symbol").alias("currency_symbol"),
        "rate_date",
        F.try_variant_get("value", "$", "double").alias("exchange_rate"),
        "wanted",
        "first_day",
        "last_day",
    )


def flatten_rates(rate_responses: DataFrame) -> DataFrame:
    return rate_entries(rate_responses).select(
        "request_id", "base_currency_symbol", "currency_symbol", "rate_date", "exchange_rate"
    )


def requested_only(entries: DataFrame) -> DataFrame:
    """Entries inside their request's dates and symbols (symbols trimmed, case ignored)."""
    return entries.where(
        F.col("rate_date").between(F.col("first_day"), F.col("last_day"))
        & F.array_contains("wanted", F.lower(F.col("currency_symbol")))
    )


def latest_per_key(entries: DataFrame) -> DataFrame:
    """Per pair and date, the rate from the latest request (time, then id).

    One aggregate per key: overlapping requests collapse map-side before the
    shuffle.
    """
    order = F.struct("requested_at", "request_id")
    return entries.groupBy("base_currency_symbol", "currency_symbol", "rate_date").agg(
        F.max_by("exchange_rate", order).alias("exchange_rate"),
        F.max(order).alias("winner"),
    )


def service_rates(rate_responses: DataFrame) -> DataFrame:
    """What a rate load derives before validation: requested entries, latest request winning."""
    return latest_per_key(requested_only(rate_entries(rate_responses)))


def rate_entry_count(rates_map: Column) -> Column:
    """Number of symbol entries over all dates of a rates payload (null values included)."""
    return F.aggregate(
        F.map_values(rates_map),
        F.lit(0).cast("bigint"),
        lambda acc, day: acc
        + F.coalesce(F.size(F.try_variant_get(day, "$", "map<string,variant>")), F.lit(0)).cast("bigint"),
    )


def response_audit(rate_responses: DataFrame) -> DataFrame:
    """Per request date, base and outcome: responses and rate entries carried."""
    classified = classify(rate_responses, RATES_FIELD).withColumn(
        "entries",
        F.when(F.col("outcome") == ACCEPTED, rate_entry_count(F.col("payload"))).otherwise(F.lit(0).cast("bigint")),
    )
    return classified.groupBy(F.to_date("requested_at").alias("request_date"), "base", "outcome").agg(
        F.count(F.lit(1)).alias("responses"),
        F.sum("entries").cast("bigint").alias("rate_entries"),
    )


def symbol_changes(symbol_responses: DataFrame) -> DataFrame:
    """Each code and distinct name with when it was first and last sent."""
    entries = symbol_entries(symbol_responses).where(F.col("currency_name").isNotNull())
    return entries.groupBy("currency_symbol", "currency_name").agg(
        F.min("requested_at").alias("first_seen"),
        F.max("requested_at").alias("last_seen"),
        F.count(F.lit(1)).alias("responses"),
    )


def read_response_files(spark, paths) -> DataFrame:
    """Landed rate-service reply files as response rows, one per file.

    Each file is read whole; the request id is a hash of its path, the
    request time its modification time and the status 200 (a landed reply).
    Base and dates come from the reply itself; symbols list the codes it
    carries.  The rows feed the same classification and loads as the stored
    response table.
    """
    files = spark.read.format("text").option("wholetext", True).load(paths)
    doc = F.try_parse_json(F.col("value"))
    carried = F.array_sort(
        F.array_distinct(
            F.flatten(
                F.transform(
                    F.map_values(F.try_variant_get(doc, "$.rates", "map<string,variant>")),
                    lambda day: F.map_keys(F.try_variant_get(day, "$", "map<string,variant>")),
                )
            )
        )
    )
    return files.select(
        F.abs(F.xxhash64(F.col("_metadata.file_path"))).alias("request_id"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("requested_at"),
        F.try_variant_get(doc, "$.base", "string").alias("base"),
        F.concat_ws(",", carried).alias("symbols"),
        F.try_variant_get(doc, "$.start_date", "string").alias("start_date"),
        F.try_variant_get(doc, "$.end_date", "string").alias("end_date"),
        F.lit(200).alias("status_code"),
        F.col("value").alias("body"),
    )


def read_symbol_files(spark, path: str) -> DataFrame:
    """Landed currency-list replies as response rows, one per file.

    The folders around each file carry ``request_id``, ``requested_at`` and
    ``status_code`` as ``name=value``.
    """
    files = spark.read.option("wholetext", True).text(path)
    return files.select(
        F.col("request_id").cast("long").alias("request_id"), F.col("requested_at").cast("timestamp_ntz").alias("requested_at"),
        F.col("status_code").cast("int").alias("status_code"), F.col("value").alias("body"),
    )
