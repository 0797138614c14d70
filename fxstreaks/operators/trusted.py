"""One clean rate per pair and date out of everything that is known about it.

Candidates come from the stored table, from landed CSV lines and from replies of
the rate service. All are brought to one form and judged by the same rules; of the
good ones for a pair and date the newest wins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxstreaks.functions.columns import is_finite, reasons
from fxstreaks.schema import BASE, CURRENCY, DATE, KEY, RATE
from fxstreaks.sources import landed_csv
from fxstreaks.sources import responses as rs

# Of equal times and rates the first source wins.
SOURCES = ("file", "service", "stored")
SYMBOL = r"^[A-Za-z]{3}\z"


def rate_candidates(stored: DataFrame, lines: DataFrame, rate_responses: DataFrame) -> DataFrame:
    """Every rate of the three sources with its ``source``, ``known_since`` and the ``reasons`` against it.

    ``known_since`` is the time of landing or request, and null for stored rows.
    Symbols lose outer spaces and are written in upper case.
    """
    parsed = landed_csv.parse_lines(lines).select(
        BASE, CURRENCY, landed_csv.parsed_date(F.col(DATE)).alias(DATE), landed_csv.parsed_rate(F.col(RATE)).alias(RATE),
        F.col("landed_at").alias("known_since"),
    )
    served = rs.requested_only(rs.rate_entries(rate_responses)).select(*KEY, RATE, F.col("requested_at").alias("known_since"))
    no_time = F.lit(None).cast(parsed.schema["known_since"].dataType)
    found = {"file": parsed, "service": served, "stored": stored.select(*KEY, RATE, no_time.alias("known_since"))}
    rows = None
    for source in SOURCES:
        tagged = found[source].withColumn("source", F.lit(source))
        rows = tagged if rows is None else rows.unionByName(tagged)
    symbol = lambda name: F.coalesce(F.trim(name).rlike(SYMBOL), F.lit(False))
    judged = rows.withColumn("reasons", reasons(
        ("bad_date", F.col(DATE).isNull()),
        ("bad_rate", ~F.coalesce(is_finite(F.col(RATE)) & (F.col(RATE) > 0), F.lit(False))),
        ("bad_symbol", ~(symbol(BASE) & symbol(CURRENCY))),
    ))
    return judged.withColumns({name: F.upper(F.trim(name)) for name in (BASE, CURRENCY)})


def newest_rates(candidates: DataFrame) -> DataFrame:
    """The newest good candidate of each pair and date; at equal times the larger rate, then the first source.

    The choice is one maximum per key, so repeated candidates are combined before
    the shuffle.
    """
    place = F.array_position(F.lit(list(SOURCES)), F.col("source"))
    best = F.max(F.struct("known_since", RATE, (-place).alias("place"), "source")).alias("best")
    return candidates.where(F.size("reasons") == 0).groupBy(*KEY).agg(best).select(
        *KEY, f"best.{RATE}", "best.source", "best.known_since"
    )
