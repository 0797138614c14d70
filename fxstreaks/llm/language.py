"""Tell a text's language in two steps: its family, then the language within it.

One linear support vector machine separates each two families, and one each two
languages of a family. Texts are described by the shares of their hashed
three-byte strings, in lower case, so a decision is the mean weight of a text's
strings: one pass over the bytes serves all machines.

Training takes a bounded sample of labelled rows, ``TRAINING_ROWS`` for each
language at most on average. Spark deals the sample out by machine, and each task
fits its machines, so all of them are trained in one job. Null texts and texts without a letter are ``und``
with score 0, and so is every text when nothing was labelled. A family without
a second language needs no second step.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxstreaks.llm.components import stored
from fxstreaks.llm.text_arrays import chunks, texts_of

TRAINING_ROWS = 500
BUCKETS = 2048
PENALTY = 1e-4
STEPS = 300
UNKNOWN = "und"
# Families of languages that are easily confused; a language not listed is its own family.
FAMILIES = {
    "germanic": ("da", "de", "en", "nl", "no", "sv"),
    "romance": ("ca", "es", "fr", "it", "pt", "ro"),
    "slavic": ("bg", "cs", "pl", "ru", "sk", "uk"),
}
LOWER = np.arange(256, dtype=np.uint32)
LOWER[65:91] += 32


class Machine(NamedTuple):
    """A linear decision: positive for ``first``, negative for ``second``."""

    first: str
    second: str
    weights: np.ndarray
    intercept: float


class LanguageModel(NamedTuple):
    """Machines between families and, by family, between its languages."""

    families: dict[str, list[str]]
    between: list[Machine]
    within: dict[str, list[Machine]]


def family_of(lang: str) -> str:
    return next((family for family, members in FAMILIES.items() if lang in members), lang)


def _strings(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bucket of the three-byte string at each place, and each text's range of places."""
    texts = texts_of(column)
    data = np.concatenate((LOWER[texts.data], np.zeros(2, np.uint32)))
    code = (data[:-2] << np.uint32(16)) | (data[1:-1] << np.uint32(8)) | data[2:]
    bucket = (code * np.uint32(0x9E3779B1)) >> np.uint32(32 - BUCKETS.bit_length() + 1)
    low = texts.offsets[:-1]
    return bucket, low, np.maximum(low, texts.offsets[1:] - 2)


def _shares(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in chunks(batches, "text"):
        bucket, low, high = _strings(batch.column("text"))
        rows = [
            (np.bincount(bucket[a:b], minlength=BUCKETS) / max(1, b - a)).astype(np.float32) for a, b in zip(low.tolist(), high.tolist(), strict=True)
        ]
        yield pa.RecordBatch.from_arrays([batch.column("lang"), pa.array(rows, pa.list_(pa.float32()))], names=["lang", "shares"])


def _separate(shares: np.ndarray, side: np.ndarray) -> tuple[np.ndarray, float]:
    """Weights and intercept that part the two sides (1 and -1) with the least squared hinge loss.

    Strings are scaled to equal variance. The loss is smooth, so accelerated
    gradient steps of fixed length reach its minimum. Both sides weigh the same,
    whatever their numbers of rows.
    """
    mean, scale = shares.mean(0), shares.std(0) * np.sqrt(BUCKETS)
    scale[scale == 0] = 1
    rows = np.column_stack(((shares - mean) / scale, np.ones(len(shares)))).astype(np.float32)
    weigh = np.where(side > 0, 0.5 / max(1, (side > 0).sum()), 0.5 / max(1, (side < 0).sum()))
    longest = 2 * (weigh * (rows**2).sum(1)).sum() + PENALTY  # no direction of the loss is steeper
    at = before = np.zeros(rows.shape[1], np.float32)
    for step in range(STEPS):
        ahead = at + step / (step + 3) * (at - before)
        short = np.maximum(0, 1 - side * (rows @ ahead))
        slope = PENALTY * ahead - 2 * ((weigh * side * short).astype(np.float32) @ rows)
        before, at = at, (ahead - slope / longest).astype(np.float32)
    weights = at[:-1].astype(np.float64) / scale
    return weights, float(at[-1] - weights @ mean)


def _fit(rows: pa.Table) -> pa.Table:
    """One machine from its sample rows."""
    rows = rows.combine_chunks()
    shares = np.asarray(rows["shares"].combine_chunks().flatten()).reshape(-1, BUCKETS)
    weights, intercept = _separate(shares, rows["side"].to_numpy())
    return pa.table({
        "machine": rows["machine"][:1], "weights": pa.array([weights], pa.list_(pa.float64())), "intercept": [intercept],
    })


def _machines(rows: DataFrame, duels: list[tuple[str, str, str]]) -> list[Machine]:
    """A machine for each (column, first, second); the model is small whatever the corpus."""
    sides = [
        F.when(F.col(column).isin(first, second), F.struct(
            F.lit(k).alias("machine"), F.when(F.col(column) == first, 1.0).otherwise(-1.0).alias("side")
        ))
        for k, (column, first, second) in enumerate(duels)
    ]
    dealt = rows.select(F.explode(F.array_compact(F.array(*sides))).alias("at"), "shares").select("at.*", "shares")
    fitted = dealt.groupBy("machine").applyInArrow(_fit, "machine int, weights array<double>, intercept double")
    return [
        Machine(*duels[row["machine"]][1:], np.array(row["weights"]), row["intercept"])
        for row in fitted.orderBy("machine").collect()
    ]


def train(labelled: DataFrame, rows_per_language: int = TRAINING_ROWS) -> LanguageModel:
    """Learn from ``text`` and ``lang``; ``doc_id`` only chooses the sample.

    The sample is a share of each language's rows by a hash of ``doc_id``.
    """
    labelled = labelled.select("doc_id", F.col("text").cast("string").alias("text"), "lang").where(
        "lang IS NOT NULL AND text IS NOT NULL AND doc_id IS NOT NULL"
    )
    counts = {row["lang"]: row["n"] for row in labelled.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    families: dict[str, list[str]] = {}
    for lang in sorted(counts):
        families.setdefault(family_of(lang), []).append(lang)
    if len(counts) < 2:
        return LanguageModel(families, [], {})
    chance = F.pmod(F.xxhash64("doc_id", F.lit(11)), F.lit(1 << 20)) / (1 << 20)
    share = F.coalesce(*[F.when(F.col("lang") == lang, F.lit(rows_per_language / n)) for lang, n in counts.items()])
    sample = stored(labelled.where(chance < share).select("lang", "text").mapInArrow(_shares, "lang string, shares array<float>"), "shares")
    family = F.coalesce(*[F.when(F.col("lang").isin(langs), F.lit(name)) for name, langs in families.items()])
    between = [("family", a, b) for a, b in combinations(families, 2)]
    within = [("lang", a, b) for langs in families.values() for a, b in combinations(langs, 2)]
    machines = _machines(sample.withColumn("family", family), between + within)
    inner = machines[len(between) :]
    return LanguageModel(
        families, machines[: len(between)],
        {name: [m for m in inner if m.first in langs] for name, langs in families.items()},
    )


def _vote(names: list[str], machines: list[Machine], margins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The winner's number for each text, and its smallest margin over another."""
    if len(names) == 1:
        return np.zeros(len(margins), np.int64), np.full(len(margins), np.inf)
    wins = np.zeros((len(margins), len(names)))
    least = np.full((len(margins), len(names)), np.inf)
    for k, machine in enumerate(machines):
        for name, margin in ((machine.first, margins[:, k]), (machine.second, -margins[:, k])):
            i = names.index(name)
            wins[:, i] += (margin > 0) + np.tanh(margin) / (4 * len(names))
            least[:, i] = np.minimum(least[:, i], margin)
    best = wins.argmax(1)
    return best, least[np.arange(len(best)), best]


def _predict(model):
    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        families, between, within = model.value
        machines = between + [m for group in within.values() for m in group]
        langs = np.array([lang for group in families.values() for lang in group] or [UNKNOWN], object)
        for batch in chunks(batches, "text"):
            bucket, low, high = _strings(batch.column("text"))
            n = np.maximum(1, high - low)
            margins = np.zeros((batch.num_rows, len(machines)))
            for k, machine in enumerate(machines):
                sums = np.concatenate(([0.0], np.cumsum(machine.weights[bucket])))
                margins[:, k] = (sums[high] - sums[low]) / n + machine.intercept
            if not families:
                lang, margin = np.full(batch.num_rows, UNKNOWN, object), np.full(batch.num_rows, -np.inf)
            else:
                names = list(families)
                family, margin = _vote(names, between, margins)
                lang = np.full(batch.num_rows, langs[0], object)
                at = len(between)
                for i, name in enumerate(names):
                    group = within.get(name, [])
                    mine = family == i
                    best, inner = _vote(families[name], group, margins[mine, at : at + len(group)])
                    at += len(group)
                    lang[mine] = np.array(families[name], object)[best]
                    margin[mine] = np.minimum(margin[mine], inner)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(lang, pa.string()), pa.array(1 / (1 + np.exp(-np.clip(margin, -50, 50))))],
                names=["doc_id", "lang_pred", "score"],
            )

    return predict


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` for every row.

    ``score`` is the logistic function of the smallest margin by which the
    language won a decision.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    text = F.col("text").cast("string")
    lettered = F.coalesce(text.rlike(r"\p{L}"), F.lit(False))
    rows = docs.select(F.struct("doc_id", lettered.alias("lettered")).alias("doc_id"), text.alias("text"))
    found = rows.mapInArrow(
        _predict(shared), f"doc_id struct<doc_id: {docs.schema['doc_id'].dataType.simpleString()}, lettered: boolean>, lang_pred string, score double"
    )
    return found.select(
        "doc_id.doc_id",
        F.when(F.col("doc_id.lettered"), F.col("lang_pred")).otherwise(UNKNOWN).alias("lang_pred"),
        F.when(F.col("doc_id.lettered") & (F.col("lang_pred") != UNKNOWN), F.col("score")).otherwise(0.0).alias("score"),
    )
