"""Quality rules kept as a ledger of failure bits.

``rule_ledger`` reads each text once and stores its measurements and one bit
for every rule that it fails. Policies are named, versioned sets of rules;
applying one is a bitwise test on the ledger, so a new policy or a study of
what each rule removes never reads the texts again.

Null and empty texts have no words and fail ``few_words``. Repeated rows are
judged one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from fxstreaks.llm.text_arrays import (
    ByteHasher,
    Pieces,
    Texts,
    byte_table,
    chunks,
    count_in,
    lines,
    mix,
    runs,
    texts_of,
    windows,
    word_bounds,
)

SPACE = byte_table(b" \t\n\v\f\r")
SYMBOLS = byte_table(b"#*$%&|<>")
UPPER = byte_table(bytes(range(ord("A"), ord("Z") + 1)))
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_upper")


def _rules() -> dict[str, Column]:
    """Each rule's name and when a document fails it, in bit order (append only)."""
    c = F.col
    return {
        "few_words": c("n_words") < 50,
        "repeated_words": 100 * c("n_repeat_words") > 50 * c("n_words"),
        "many_symbols": 100 * c("n_symbols") > 20 * c("n_words"),
        "repeated_lines": (c("n_lines") >= 4) & (100 * c("n_dup_lines") > 50 * c("n_lines")),
        "odd_word_length": (c("word_chars") < 2 * c("n_words")) | (c("word_chars") > 15 * c("n_words")),
        "shouting": 100 * c("n_upper") > 50 * c("word_chars"),
    }


RULE_NAMES = ("few_words", "repeated_words", "many_symbols", "repeated_lines", "odd_word_length", "shouting")
# Published policies never change; a new set of rules gets a new version.
POLICIES = {
    "base": ("few_words", "repeated_words"),
    "prose-1": RULE_NAMES,
}


def policy_mask(policy: str) -> int:
    """The failure bits that reject a document under ``policy``."""
    return sum(1 << RULE_NAMES.index(name) for name in POLICIES[policy])


def _distinct_lines(texts: Texts, rows: Pieces, hashes: np.ndarray) -> np.ndarray:
    """How many different lines each text has. Lines with equal hashes are compared byte by byte."""
    keys = mix(hashes ^ mix(rows.text.astype(np.uint64) + np.uint64(1)))
    _, which, count = np.unique(keys, return_inverse=True, return_counts=True)
    alike = count[which] > 1
    data = memoryview(texts.data)
    spans = zip(rows.text[alike].tolist(), rows.start[alike].tolist(), rows.end[alike].tolist(), strict=True)
    distinct = {(text, bytes(data[start:end])) for text, start, end in spans}
    n = len(texts.offsets) - 1
    return np.bincount(rows.text[~alike], minlength=n) + np.bincount([text for text, _ in distinct] or np.zeros(0, np.int64), minlength=n)


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Append the measurements of ``text`` to the other columns."""
    for batch in chunks(batches, "text"):
        texts = texts_of(batch.column("text"))
        n = batch.num_rows
        space = SPACE[texts.data]
        words = runs(texts, ~space)
        bounds = word_bounds(words, n)
        hashes = ByteHasher(texts.data)

        rows = lines(texts)
        filled = np.searchsorted(words.start, rows.start) < np.searchsorted(words.start, rows.end)
        rows = Pieces(rows.start[filled], rows.end[filled], rows.text[filled])
        n_lines = np.bincount(rows.text, minlength=n)
        distinct = _distinct_lines(texts, rows, hashes(rows.start, rows.end))

        grams, at = windows(hashes(words.start, words.end), words.text, 3)
        keys = mix(grams ^ mix(words.text[at].astype(np.uint64) + np.uint64(1)))
        _, which, count = np.unique(keys, return_inverse=True, return_counts=True)
        again = at[count[which] > 1]
        repeated = np.zeros(len(words.start), bool)
        for k in range(3):
            repeated[again + k] = True

        columns = {
            "n_words": np.diff(bounds),
            "word_chars": count_in(~space & ((texts.data & 0xC0) != 0x80), texts.offsets),
            "n_symbols": count_in(SYMBOLS[texts.data], texts.offsets),
            "n_dup_lines": n_lines - distinct,
            "n_repeat_words": count_in(repeated, bounds),
            "n_lines": n_lines,
            "n_upper": count_in(UPPER[texts.data], texts.offsets),
        }
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc"), *[pa.array(columns[name], pa.int64()) for name in MEASURES]],
            names=["doc", *MEASURES],
        )


def _with_bits(docs: DataFrame, doc: Column) -> DataFrame:
    """``doc``, the measurements of ``text`` and ``fail_bits`` for every row."""
    rows = docs.select(doc.alias("doc"), F.col("text").cast("string").alias("text"))
    schema = StructType([rows.schema["doc"], *[StructField(name, LongType()) for name in MEASURES]])
    measured = rows.mapInArrow(_measure, schema)
    rules = _rules()
    total = F.lit(0)
    for i, name in enumerate(RULE_NAMES):
        total = total.bitwiseOR(F.when(rules[name], F.lit(1 << i)).otherwise(F.lit(0)))
    return measured.withColumn("fail_bits", total.cast("long"))


def rule_ledger(docs: DataFrame) -> DataFrame:
    """``doc_id``, the measurements and ``fail_bits``, one row per input row.

    Words are separated by ASCII white space. ``n_repeat_words`` counts words
    inside three-word windows that the text holds twice or more, and
    ``n_dup_lines`` counts lines with a word that equal an earlier line.
    """
    return _with_bits(docs, F.col("doc_id")).withColumnRenamed("doc", "doc_id")


def kept_by(policy: str, bits: str = "fail_bits") -> Column:
    """Whether a ledger row passes every rule of ``policy``."""
    return F.col(bits).bitwiseAND(F.lit(policy_mask(policy))) == 0


def apply_policy(ledger: DataFrame, policy: str) -> DataFrame:
    """The ledger with ``base_failed`` and the policy's verdict ``kept``."""
    return ledger.withColumns({"base_failed": ~kept_by("base"), "kept": kept_by("base") & kept_by(policy)})


def ablation(ledger: DataFrame, policy: str) -> DataFrame:
    """For each rule of a policy: documents that fail it, and documents that only it rejects.

    The ledger is first reduced to one count for each combination of bits.
    """
    counts = ledger.groupBy("fail_bits").agg(F.count("*").alias("n"))
    mask = policy_mask(policy)
    rules = F.explode(
        F.array(*[F.struct(F.lit(name).alias("rule"), F.lit(1 << RULE_NAMES.index(name)).alias("bit"))
                  for name in POLICIES[policy]])
    )
    failed = F.col("fail_bits").bitwiseAND(F.lit(mask))
    return (
        counts.select("fail_bits", "n", rules.alias("r"))
        .groupBy(F.col("r.rule").alias("rule"))
        .agg(
            F.sum(F.when(failed.bitwiseAND(F.col("r.bit")) != 0, F.col("n")).otherwise(0)).alias("n_failed"),
            F.sum(F.when(failed == F.col("r.bit"), F.col("n")).otherwise(0)).alias("n_only_this_rule"),
        )
    )


def keep_good(docs: DataFrame, policy: str = "prose-1") -> DataFrame:
    """The rows of ``docs`` whose text passes ``policy``, with all their columns.

    Whole rows travel through the measuring step, so nothing is shuffled.
    """
    judged = _with_bits(docs, F.struct(*[F.col(f"`{name}`") for name in docs.columns]))
    return judged.where(kept_by("base") & kept_by(policy)).select("doc.*")
