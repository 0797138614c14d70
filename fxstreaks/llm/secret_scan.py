"""Find credentials in texts, by fixed patterns and by how random a string looks.

Three patterns find assigned passwords and keys, access key ids and long
hexadecimal strings. Other long strings are scored with two character Markov
models: one of random strings, trained on the values that the patterns find,
and one of ordinary words and identifiers, trained on the remaining text. A
string is a secret when the random model explains it better by a clear margin
of log-likelihood.

Everything runs as SQL functions. The models are counted by Spark over bounded
samples of documents and end as one array of log ratios, with an entry for each
pair of ASCII characters. Null texts are empty. Repeated rows are scanned one
by one.
"""

from __future__ import annotations

import json
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fxstreaks.llm.matches import match_spans

ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = "AKIA[A-Z0-9]+"
HEX = "(?<![0-9a-f])[0-9a-f]{32,}"
KINDS = ("assign", "access", "hex", "random")
MASK = "[SECRET]"

CANDIDATE = "(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}+"
WORD = "[A-Za-z0-9+/_=-]{4,}+"
CODES = 128
LEAST_RATIO = 1.0  # log-likelihood ratio for each pair of characters
RANDOM_SAMPLE = 50_000  # documents searched for random strings to learn from
WORD_SAMPLE = 2_000  # documents whose words are learned


def _sample(docs: DataFrame, rows: int) -> DataFrame:
    """About ``rows`` documents, chosen by a hash of their id, or all if there are fewer."""
    total = docs.select("doc_id").count()
    share = min(1.0, rows / max(1, total))
    return docs.where(F.pmod(F.xxhash64("doc_id", F.lit(7)), F.lit(1 << 20)) < math.ceil(share * (1 << 20)))


def _codes(value: Column) -> Column:
    """The character codes of an ASCII string, found in one pass over it."""
    return F.transform(F.filter(F.split(value, ""), lambda c: c != ""), F.ascii)


def _pairs(strings: DataFrame, label: str) -> DataFrame:
    """How often each pair of neighbouring ASCII characters occurs in ``value``."""
    part = lambda first: F.slice("codes", first, F.size("codes") - 1)
    return (
        strings.where(F.length("value") >= 2).select(_codes(F.col("value")).alias("codes"))
        .select(F.explode(F.zip_with(part(1), part(2), lambda a, b: a * CODES + b)).alias("pair"))
        .groupBy("pair").agg(F.count("*").alias("n")).withColumn("label", F.lit(label))
    )


def _pattern_values(text: Column) -> Column:
    """Secrets' own characters, as the three patterns find them."""
    return F.concat(
        F.filter(F.regexp_extract_all(text, F.lit(ASSIGN), F.lit(2)), lambda v: F.length(v) >= 8),
        F.filter(F.regexp_extract_all(text, F.lit(ACCESS), F.lit(0)), lambda v: F.length(v) >= 16),
        F.regexp_extract_all(text, F.lit(HEX), F.lit(0)),
    )


def train_ratios(docs: DataFrame, random_rows: int = RANDOM_SAMPLE, word_rows: int = WORD_SAMPLE) -> list[float]:
    """Log of P(next | character) in random strings over that in ordinary words, for each pair.

    At most ``CODES`` squared counts for each model reach the driver. Without
    examples a model is uniform.
    """
    docs = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    random = _sample(docs, random_rows).select(F.explode(_pattern_values(F.col("text"))).alias("value"))
    plain = F.regexp_replace(F.regexp_replace(F.regexp_replace("text", ASSIGN, " "), ACCESS, " "), HEX, " ")
    words = _sample(docs, word_rows).select(F.explode(F.regexp_extract_all(plain, F.lit(WORD), F.lit(0))).alias("value"))
    counts = {"random": [0] * CODES**2, "word": [0] * CODES**2}
    for row in _pairs(random, "random").unionByName(_pairs(words, "word")).collect():
        counts[row["label"]][row["pair"]] += row["n"]
    used = [c for c in range(CODES) if chr(c).isalnum() or chr(c) in "+/_=-"]
    ratios = [0.0] * CODES**2
    for a in used:
        sums = {label: sum(n[a * CODES + b] for b in used) for label, n in counts.items()}
        for b in used:
            chance = {label: (n[a * CODES + b] + 0.5) / (sums[label] + 0.5 * len(used)) for label, n in counts.items()}
            ratios[a * CODES + b] = round(math.log(chance["random"] / chance["word"]), 4)
    return ratios


def randomness(value: Column, ratios: list[float]) -> Column:
    """Mean log-likelihood ratio of a string of ASCII characters."""
    table = F.from_json(F.lit(json.dumps(ratios)), "array<double>")
    ratio = lambda before, code: F.coalesce(F.element_at(table, before * CODES + code + 1), F.lit(0.0))
    total = F.aggregate(
        _codes(value), F.struct(F.lit(0.0).alias("total"), F.lit(None).cast("int").alias("before")),
        lambda state, code: F.struct((state["total"] + ratio(state["before"], code)).alias("total"), code.alias("before")),
        lambda state: state["total"],
    )
    return total / (F.length(value) - 1)


def _of_kind(spans: Column, kind: str) -> Column:
    rank = F.lit(KINDS.index(kind))
    return F.transform(
        spans, lambda s: F.struct(s["start"].alias("start"), rank.alias("rank"), s["end"].alias("end"), F.lit(kind).alias("kind"))
    )


def secret_spans(text: Column, ratios: list[float]) -> Column:
    """Secrets in ``text`` as an array of start, rank, end and kind, in order.

    Spans of different patterns may overlap; ``random`` ones overlap no other.
    """
    assigned = F.filter(
        match_spans(text, ASSIGN), lambda s: F.length(F.regexp_extract(s["value"], ASSIGN, 2)) >= 8
    )
    access = F.filter(match_spans(text, ACCESS), lambda s: F.length(s["value"]) >= 16)
    found = F.concat(_of_kind(assigned, "assign"), _of_kind(access, "access"), _of_kind(match_spans(text, HEX), "hex"))
    likely = F.filter(match_spans(text, CANDIDATE), lambda s: randomness(s["value"], ratios) >= LEAST_RATIO)
    more = F.filter(
        _of_kind(likely, "random"),
        lambda s: ~F.exists(found, lambda f: (f["start"] < s["end"]) & (s["start"] < f["end"])),
    )
    return F.array_sort(F.concat(found, more))


def find_secrets(docs: DataFrame, ratios: list[float]) -> DataFrame:
    """``doc_id`` and ``spans`` for every row; places count code points, and ends are exclusive."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return docs.select("doc_id", secret_spans(text, ratios).alias("spans"))


def mask_secrets(docs: DataFrame, ratios: list[float]) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``[SECRET]``; other texts are unchanged."""
    text = F.col("row.text").cast("string")
    rows = docs.select(F.struct(*[F.col(f"`{name}`") for name in docs.columns]).alias("row"))
    spans = rows.withColumn("spans", secret_spans(F.coalesce(text, F.lit("")), ratios))
    masked = F.aggregate(
        "spans",
        F.struct(F.lit(0).alias("at"), F.lit("").alias("out")),
        lambda state, s: F.when(s["end"] <= state["at"], state).otherwise(F.struct(
            s["end"].alias("at"),
            F.when(s["start"] < state["at"], state["out"]).otherwise(
                F.concat(state["out"], F.substring(text, state["at"] + 1, s["start"] - state["at"]), F.lit(MASK))
            ).alias("out"),
        )),
        lambda state: F.concat(state["out"], F.substring(text, state["at"] + 1, F.length(text))),
    )
    new = F.when(F.size("spans") > 0, masked).otherwise(text).alias("text")
    return spans.select(*[new if name == "text" else F.col(f"row.`{name}`") for name in docs.columns])
