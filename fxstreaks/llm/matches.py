"""Places of pattern matches in texts, with SQL functions only."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SPAN = "struct<start: int, end: int, value: string>"


def match_spans(text: Column, pattern: str) -> Column:
    """Leftmost non-overlapping matches as an array of start, end and value.

    Places count code points from 0, and ends are exclusive. The text between
    the matches comes from splitting at the same pattern, so the lengths of both
    add up to the places. The pattern must not match the empty string.
    """
    none = F.lit(None).cast(f"array<{SPAN}>")
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pieces = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), found.alias("value"))
    start = lambda state, piece: state["at"] + F.length(piece["gap"])
    walked = F.aggregate(
        F.slice(pieces, 1, F.size(found)),
        F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPAN}>").alias("spans")),
        lambda state, piece: F.struct(
            (start(state, piece) + F.length(piece["value"])).alias("at"),
            F.concat(
                state["spans"],
                F.array(F.struct(
                    start(state, piece).alias("start"),
                    (start(state, piece) + F.length(piece["value"])).alias("end"),
                    piece["value"].alias("value"),
                )),
            ).alias("spans"),
        ),
        lambda state: state["spans"],
    )
    return F.coalesce(F.when(text.rlike(pattern), walked).otherwise(none), F.array().cast(f"array<{SPAN}>"))
