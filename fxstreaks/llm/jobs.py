"""Jobs on a folder of stored tables: ``documents``, ``benchmark`` and ``embeddings``.

Each job takes ``(spark, root)`` and returns one row per document, unless its
docstring says otherwise. Jobs that encode text read vocabulary files in the
folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os
import secrets
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fxstreaks.llm import (
    alignment,
    byte_pairs,
    decontamination,
    language,
    near_duplicates,
    packing,
    pseudonyms,
    quality,
    repeated_passages,
    secret_scan,
    token_counts,
    token_store,
    whitening,
)
from fxstreaks.session import work_path

VOCABULARY = "word_bpe_49k.json"
BYTE_VOCABULARY = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"
BYTE_RANKS = "byte_bpe_multi_50k.tiktoken"
END_ID = 2


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def read_vocabulary(folder: str | None = None, name: str = VOCABULARY) -> str:
    """The content of a vocabulary file; ``folder`` defaults to TOKENIZER_DIR."""
    return _read_file(name, folder).decode()


def _read_file(name: str, folder: str | None = None) -> bytes:
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_bytes()


def _digest(values: Column) -> Column:
    return F.sha2(F.array_join(values, ","), 256)


def remove_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document without 100-byte strings that occur earlier."""
    cut = repeated_passages.remove_repeats(_table(spark, root, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document lies in benchmark passages, and of how many items."""
    leaks = decontamination.find_leaks(_table(spark, root, "documents"), _table(spark, root, "benchmark"))
    n_hit = F.size("hit_words").cast("long")
    return leaks.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        _digest(F.col("items")).alias("items_sha256"), (n_hit > 0).alias("contaminated"),
    )


def pseudonymise_documents(spark: SparkSession, root: str, key: str | None = None) -> DataFrame:
    """Each document with pseudonyms for personal values, and how many it holds.

    Whoever knows ``key`` can undo the pseudonyms. Without one a new key is drawn, so
    values are linked within this run only.
    """
    docs = pseudonyms.pseudonymise(_table(spark, root, "documents"), key or secrets.token_hex(32))
    return docs.select("doc_id", F.size("found").cast("long").alias("n_values"), "found", "text")


def judge_quality(spark: SparkSession, root: str) -> DataFrame:
    """Each document's measurements, failed rules and verdict."""
    ledger = quality.apply_policy(quality.rule_ledger(_table(spark, root, "documents")), "prose-1")
    first = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return ledger.select(*first, "n_lines", "n_upper", "fail_bits")


def count_document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of every document, counted in flat files written from the table."""
    path = work_path(spark, "flat-tokens")
    token_counts.write_flat_tokens(_table(spark, root, "documents"), read_vocabulary(), path)
    return token_counts.count_tokens(spark, path)


def identify_languages(spark: SparkSession, root: str) -> DataFrame:
    """Each document's language, learned from two thirds of the labelled documents."""
    docs = _table(spark, root, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    model = language.train(docs.where(~held_out))
    return language.identify(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def scan_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in each document by kind, with their places."""
    docs = _table(spark, root, "documents")
    found = secret_scan.find_secrets(docs, secret_scan.train_ratios(docs))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    by_pattern = F.filter("spans", lambda s: s["kind"] != "random")
    return found.select(
        "doc_id", *[count(kind).alias(f"n_{kind}") for kind in ("assign", "access", "hex")],
        F.sha2(listed(by_pattern), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"),
        count("random").alias("n_random"),
    )


def pack_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Training sequences of several lengths that hold every document."""
    lengths = packing.token_lengths(_table(spark, root, "documents"), read_vocabulary())
    return packing.pack_documents(lengths)


def store_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents to a token store and read each one's place and checksum back."""
    path = work_path(spark, "token-store")
    token_store.write_tokens(_table(spark, root, "documents"), read_vocabulary(), path, END_ID)
    return token_store.stored_documents(token_store.read_segments(spark, path))


def group_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Each document's group of near-duplicates."""
    return near_duplicates.near_duplicates(_table(spark, root, "documents"))


def align_tokenizers(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of two tokenizers line up in each document, and how common its links are."""
    docs = _table(spark, root, "documents")
    return alignment.align_tokens(docs, read_vocabulary(name=BYTE_VOCABULARY), _read_file(PIECE_MODEL))


def whiten_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """One row for each vector and component: the vector's whitened value there."""
    vectors = _table(spark, root, "embeddings")
    fitted = whitening.fit_whitening(vectors)
    values = whitening.whiten(vectors, fitted).select(
        "vec_id", F.col("deviation").cast("long").alias("deviation"), F.posexplode("whitened").alias("place", "whitened")
    )
    if fitted is None:
        n, share, error = F.lit(0), F.lit(0.0), F.lit(0.0)
    else:
        shares = (fitted.variances / (fitted.total_variance or 1.0)).tolist()
        n, share, error = F.lit(fitted.n), F.element_at(F.lit(shares), F.col("place") + 1), F.lit(fitted.identity_error)
    return values.select(
        "vec_id", (F.col("place") + 1).alias("component"), n.cast("long").alias("n"), "deviation", "whitened",
        share.alias("explained"), error.alias("identity_error"),
    )


def encode_documents(spark: SparkSession, root: str) -> DataFrame:
    """Each document's number of tokens, with checksums of its ids and of the text decoded from them."""
    ranks = byte_pairs.parse_ranks(_read_file(BYTE_RANKS))
    encoded = byte_pairs.decode_ids(byte_pairs.encode_texts(_table(spark, root, "documents"), ranks), ranks)
    return encoded.select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"),
    )
