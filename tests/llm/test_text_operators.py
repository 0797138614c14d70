"""Each text operator against a plain version, an exact round trip or held-out accuracy.

All texts are made up for the tests, credentials and personal data included.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fxstreaks.llm import (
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
    tokens,
)
from fxstreaks.session import work_path

SPACES = re.compile("[\x20\x09-\x0d]+")
SCHEMA = "doc_id long, text string, fail_bits string, found int, spans int"


def small_texts() -> list[str | None]:
    """Copies, near copies, shared passages, short, odd and long texts."""
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdeéß", k=rng.randint(1, 7))) for _ in range(400)]
    base = [" ".join(rng.choices(words, k=rng.choice([3, 30, 90, 200]))) for _ in range(25)]
    passage = " ".join(rng.choices(words, k=60))
    texts: list[str | None] = [None, "", " \n ", "one", "One", "a b c", "a b c", "x\n\nx\nx y\nx y", "é" * 300, "long " * 5000]
    for text in base:
        parts = text.split()
        edited = parts[:]
        edited[len(edited) // 2] = "changed"
        texts += [text, text, " ".join(edited), f"{' '.join(parts[:9])} {passage} {' '.join(parts[9:14])}"]
    return texts


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, "x", 1, 2) for i, text in enumerate(small_texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def odd(spark):
    """Null and repeated ids, and repeated rows."""
    rows = [(None, "a b c d e f", "x", 1, 2), (None, None, None, None, None), (7, "a b c d e f", "x", 1, 2)]
    return spark.createDataFrame(rows + [rows[2], (7, "other words", None, 1, 2)], SCHEMA)


@pytest.fixture(scope="module")
def vocabulary() -> str:
    return Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text(encoding="utf-8")


def texts_by_id(docs) -> dict[int, str]:
    return {row.doc_id: row.text or "" for row in docs.collect()}


def test_repeated_passages(docs):
    seen, want = set(), {}
    for doc_id, text in sorted(texts_by_id(docs).items()):
        data = text.encode()
        gone = bytearray(len(data))
        for start in range(len(data) - 99):
            part = data[start : start + 100]
            if part in seen:
                gone[start : start + 100] = b"\1" * 100
            seen.add(part)
        kept = bytes(byte for byte, cut in zip(data, gone, strict=True) if not cut)
        want[doc_id] = (len(data), sum(gone), len(re.findall(b"\1+", gone)), kept)
    got = repeated_passages.remove_repeats(docs).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in got} == want


def test_ends_of_repeated_passages_are_stored_in_few_rows(spark, monkeypatch):
    letters = random.Random(4)
    noise = lambda n: "".join(letters.choices("abcdefgh ", k=n))
    passage = noise(300)
    docs = spark.createDataFrame([(i, noise(60) + passage + noise(60)) for i in range(60)], "doc_id long, text string")
    rows, stored = [], repeated_passages.stored

    def counted(df, name):
        rows.append((table := stored(df, name)).count())
        return table

    monkeypatch.setattr(repeated_passages, "stored", counted)
    compared_together = repeated_passages.remove_repeats(docs).collect()
    assert sum(rows) < 60 * 420 / 20
    assert all(row.n_removed >= 300 for row in compared_together if row.doc_id) and compared_together[0].n_bytes == 420
    monkeypatch.setattr(repeated_passages, "CROWD", 1)
    assert sorted(repeated_passages.remove_repeats(docs).collect()) == sorted(compared_together)


def test_texts_are_shuffled_once_to_remove_repeats(spark, tmp_path):
    passage = "".join(random.Random(5).choices("abcdefgh ", k=300))
    spark.createDataFrame([(i, f"{i} {passage} {i}") for i in range(9)], "doc_id long, text string").write.parquet(f"{tmp_path}/docs")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        kept = repeated_passages.remove_repeats(spark.read.parquet(f"{tmp_path}/docs"))
        assert sum(row.n_removed >= 300 for row in kept.collect()) == 8
        assert "ReusedExchange [doc_id" in kept._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


@pytest.mark.parametrize("block_bytes", [1 << 20, 400])
def test_benchmark_leaks(spark, docs, block_bytes):
    texts = texts_by_id(docs)
    items = [(1, texts[13]), (2, texts[13].upper()), (3, "a-b C"), (4, "--"), (None, "one"), (5, None)]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    split = lambda text: re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", text.lower())
    windows = defaultdict(set)
    for item, text in items:
        words = split(text or "")
        size = min(10, len(words))
        for i in range(len(words) - size + 1 if size else 0):
            windows[tuple(words[i : i + size])] |= {str(item)} if item else set()
    for row in decontamination.find_leaks(docs, benchmark, block_bytes=block_bytes).collect():
        words, hit, found = split(texts[row.doc_id]), set(), set()
        for window, names in windows.items():
            for i in range(len(words) - len(window) + 1):
                if tuple(words[i : i + len(window)]) == window:
                    hit |= set(range(i, i + len(window)))
                    found |= names
        assert (row.n_words, row.hit_words, row["items"]) == (len(words), sorted(hit), sorted(found))
    cleaned = decontamination.remove_leaks(docs, benchmark)
    assert cleaned.columns == docs.columns
    assert decontamination.find_leaks(cleaned, benchmark).where(F.size("hit_words") > 0).isEmpty()


def test_quality_ledger(docs):
    texts = texts_by_id(docs)
    ledger = quality.apply_policy(quality.rule_ledger(docs), "prose-1").cache()
    for row in ledger.collect():
        text = texts[row.doc_id]
        words = [word for word in SPACES.split(text) if word]
        grams = Counter(zip(words, words[1:], words[2:], strict=False))
        repeated = {i + k for i in range(len(words) - 2) if grams[tuple(words[i : i + 3])] > 1 for k in range(3)}
        lines = [line for line in text.split("\n") if SPACES.sub("", line)]
        want = (len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(repeated))
        assert (row.n_words, row.word_chars, row.n_dup_lines, row.n_repeat_words) == want
        assert row.base_failed == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))
    kept = quality.keep_good(docs)
    assert kept.columns == docs.columns
    assert kept.count() == ledger.where("kept").count()
    few = quality.ablation(ledger, "base").where("rule = 'few_words'").first()
    assert few.n_failed == ledger.where("n_words < 50").count()


@pytest.mark.parametrize("shard_shingles", [1 << 20, 100])
def test_near_duplicates(docs, monkeypatch, shard_shingles):
    monkeypatch.setattr(near_duplicates, "SHARD_SHINGLES", shard_shingles)
    sets = {}
    for doc_id, text in texts_by_id(docs).items():
        words = [word for word in SPACES.split(text.lower()) if word]
        sets[doc_id] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    group = {doc_id: doc_id for doc_id in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
        if all(group[group[a]] == group[a] for a in sets):
            break
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates.near_duplicates(docs).collect()}
    assert got == {i: (len(sets[i]), group[i], group[i] == i) for i in sets}


def test_blocks_of_a_mixed_list_stay_small(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "SHARD_SHINGLES", 100)
    lists = spark.range(200).select("id", F.lit(1).alias("list"), F.lit(10).alias("n_shingles"), F.lit(b"").alias("sketch"))
    labels = spark.createDataFrame([(i, 0) for i in range(20)], "id long, component long")
    members = spark.range(200).select("id", F.col("id").cast("string").alias("text"))
    blocks = defaultdict(lambda: ([], []))
    for row in near_duplicates._outsiders(lists, labels, members).collect():
        blocks[row.shard][row.outside].append(row.id)
    assert max(len(offers) + len(asks) for offers, asks in blocks.values()) < 60
    met = Counter((x, y) for offers, asks in blocks.values() for x in asks for y in offers)
    assert met == Counter((x, y) for x in range(20, 200) for y in range(200))


def test_token_store_and_flat_files(spark, docs, vocabulary):
    tokenizer = Tokenizer.from_str(vocabulary)
    path, start, want = work_path(spark, "store"), 0, {}
    token_store.write_tokens(docs, vocabulary, path, end_id=2)
    for doc_id, text in sorted(texts_by_id(docs).items()):
        ids = np.array([*tokenizer.encode(text, add_special_tokens=False).ids, 2], "<u4")
        want[doc_id] = (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    segments = token_store.read_segments(spark, path)
    got = {r.doc_id: (r.start, r.n_tokens, r.ids_crc32) for r in token_store.stored_documents(segments).collect()}
    assert got == want
    levels = [level.asDict() for level in segments.first()["levels"]]
    ids = token_store.decode_levels(levels)
    assert all(token_store.token_at(levels, i) == ids[i] for i in range(0, len(ids), 11))

    flat = work_path(spark, "flat")
    token_counts.write_flat_tokens(docs, vocabulary, flat, file_documents=20)
    counts = [r.n_tokens for r in token_counts.count_tokens(spark, flat).collect()]
    assert sorted(counts) == sorted(n - 1 for _, n, _ in want.values())

    lengths = packing.token_lengths(docs, vocabulary)
    packed = Counter()
    for row in packing.pack_documents(lengths, (64, 256, 1024)).collect():
        assert row.used == sum(row.lengths) <= row.capacity
        packed.update(dict.fromkeys(row.doc_ids, 0))
        for doc_id, n in zip(row.doc_ids, row.lengths, strict=True):
            packed[doc_id] += n
    assert packed == Counter({doc_id: n for doc_id, (_, n, _) in want.items()})


def test_secrets(spark):
    secret = hashlib.sha256(b"made up").hexdigest()
    texts = [f'é password = "hunter22hunter" and {secret} x', "token: abc", "AKIA" + "Z9" * 8, None, "plain words only"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    ratios = secret_scan.train_ratios(docs)
    got = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans] for r in secret_scan.find_secrets(docs, ratios).collect()}
    assert got == {0: [("assign", 2, 28), ("hex", 34, 98)], 1: [], 2: [("access", 0, 20)], 3: [], 4: []}
    masked = {r.doc_id: r.text for r in secret_scan.mask_secrets(docs, ratios).collect()}
    assert masked == {0: 'é [SECRET]" and [SECRET] x', 1: texts[1], 2: "[SECRET]", 3: None, 4: texts[4]}


def test_one_long_string_is_scanned_in_one_pass(spark):
    # A made-up embedded file: a single unbroken string of a megabyte.
    text = "".join(random.Random(2).choices("ABCDEFGHabcdefgh0123456789+/", k=1 << 20))
    ratios = [1.5] * secret_scan.CODES**2
    row = secret_scan.find_secrets(spark.createDataFrame([(1, text)], "doc_id long, text string"), ratios).first()
    assert [(s.kind, s.start, s.end) for s in row.spans] == [("random", 0, 1 << 20)]


def test_random_strings_are_told_from_names(spark):
    # Made-up credentials and identifiers.
    rng = random.Random(8)
    symbols = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    random_text = lambda: "".join(rng.choices(symbols, k=40))
    names = ["get", "user", "account", "balance", "from", "stored", "payment", "history", "table", "with", "filter"]
    plain = lambda: "_".join(rng.choices(names, k=6))
    learn = [f"token = {random_text()} in {plain()} and {plain()} of {' '.join(rng.choices(names, k=30))}" for _ in range(600)]
    ratios = secret_scan.train_ratios(spark.createDataFrame(list(enumerate(learn)), "doc_id long, text string"))
    texts = [f"see {random_text() if i % 2 else plain()} there" for i in range(200)]
    found = secret_scan.find_secrets(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), ratios)
    flagged = [row.doc_id % 2 for row in found.collect() if [s.kind for s in row.spans] == ["random"]]
    assert 0 not in flagged and len(flagged) >= 80  # no name, and most of the 100 random strings


def test_pattern_secrets_match_python(spark):
    rng = random.Random(4)
    parts = ["password", "API_key", "apikey", "Token", "AKIA", "AKIAAKIA", '"', "'", " ", "=", ":", "\n", "é", "0123456789abcdef" * 2, "deadbeef", "X9", "secret", "/-._"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 40))) for _ in range(800)]
    assign = re.compile("(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", re.IGNORECASE | re.ASCII)
    want = {}
    for i, text in enumerate(texts):
        spans = [(m.start(), 0, m.end()) for m in assign.finditer(text) if len(m[2]) >= 8]
        spans += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
        spans += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
        want[i] = sorted(spans)
    found = secret_scan.find_secrets(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), [0.0] * secret_scan.CODES**2)
    assert {r.doc_id: [(s.start, s.rank, s.end) for s in r.spans] for r in found.collect()} == want


def test_clashing_ids_and_repeated_rows_keep_every_text_once(spark):
    words = lambda seed: " ".join(random.Random(seed).choices("abcdefghijklmnop", k=40))
    rows = [(3, words(1)), (7, words(1)), (7, words(2)), (7, words(2)), (7, words(3)), (None, words(4)), (None, words(5)), (None, words(5)), (-1, words(6)), (1 << 40, words(7)), (8, None)]
    docs = spark.createDataFrame([(*row, "x") for row in rows], "doc_id long, text string, number string")
    kept = [(r.doc_id, r.text) for r in near_duplicates.keep_one_of_each(docs).collect()]
    assert sorted(kept, key=str) == sorted([(3, words(1)), *{row for row in rows if row[1] not in (words(1),)}], key=str)


def test_lines_with_equal_hashes_are_compared(spark):
    # Two lines that collide under every polynomial hash modulo 2**64.
    bits = [bin(i).count("1") % 2 for i in range(4096)]
    line, other = "".join("ab"[b] for b in bits), "".join("ba"[b] for b in bits)
    docs = spark.createDataFrame([(1, f"{line}\n{other}"), (2, f"{line}\n{other}\n{line}")], "doc_id long, text string")
    assert {r.doc_id: r.n_dup_lines for r in quality.rule_ledger(docs).collect()} == {1: 0, 2: 1}


def test_encoder_matches_the_tokenizer(vocabulary):
    library, fast = Tokenizer.from_str(vocabulary), tokens.WordEncoder(vocabulary)
    rng = random.Random(6)
    texts = [f"a{chr(c)}b {chr(c)}" for c in range(0x130)]
    texts += ["".join(chr(rng.randrange(0x130)) if rng.random() < 0.5 else rng.choice("aB1 '") for _ in range(rng.randint(0, 30))) for _ in range(5000)]
    for text in texts:
        assert np.frombuffer(fast.encode(text), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids


def test_pseudonyms_ignore_letter_case_and_list_replaced_values_only(spark):
    texts = ["Ann.Lee@mail.example", "ann.lee@mail.example", "on 2099-12-31"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r for r in pseudonyms.pseudonymise(docs, "key").collect()}
    assert got[0].text != got[1].text == got[0].text.lower() != texts[1]
    assert (got[2].text, got[2].found) == (texts[2], [])


def test_account_numbers_keep_country_and_check_digits(spark):
    # Account numbers from public format examples; the last two have a wrong check digit.
    values = [
        "GB82 WEST 1234 5698 7654 32", "GB82WEST12345698765432", "DE89370400440532013000", "FR14 2004 1010 0505 0001 3M02 606",
        "BE68 5390 0754 7034", "DE89370400440532013001", "BE68 5390 0754 7035",
    ]
    docs = spark.createDataFrame([(i, f"pay {v} EUR, {v}.") for i, v in enumerate(values)], "doc_id long, text string")
    got = {r.doc_id: r for r in pseudonyms.pseudonymise(docs, "key").collect()}
    new = []
    for i, value in enumerate(values):
        first, second = re.fullmatch(r"pay (.*) EUR, (.*)\.", got[i].text).groups()
        assert first == second and (first == value) == (i >= 5) and len(got[i].found) == (2 if i < 5 else 0)
        solid = first.replace(" ", "")
        if i < 5:
            assert int("".join(str(int(c, 36)) for c in solid[4:] + solid[:4])) % 97 == 1
        assert first[:2] == value[:2] and [c == " " for c in first] == [c == " " for c in value]
        new.append(solid)
    assert new[0] == new[1]


def test_pseudonyms_keep_format_and_links(spark):
    values = ["4111111111111111", "4111111111111112", "2001-02-29", "2004-02-29", "10.0.0.255", "10.0.0.256", "ann.lee@mail.example"]
    docs = spark.createDataFrame([(i, f"<{v}> and {v}") for i, v in enumerate(values)] + [(99, None)], "doc_id long, text string")
    got = {r.doc_id: r for r in pseudonyms.pseudonymise(docs, "key").collect()}
    assert got[99].text is None
    for i, value in enumerate(values):
        first, second = re.fullmatch(r"<(.*)> and (.*)", got[i].text).groups()
        assert first == second
        assert (first == value) == (i in (1, 2, 5))  # a wrong check digit, no such day, no such address
    days = spark.range(0, 72900, 9).select(F.date_add(F.lit("1900-01-01").cast("date"), F.col("id").cast("int")).cast("string").alias("d"))
    assert days.select(F.count_distinct(pseudonyms.permute_date(F.col("d"), "key"))).first()[0] == days.count()


def test_pseudonyms_of_other_spellings(spark):
    cards = ["4111 1111 1111 1111", "4111-1111-1111-1111", "4111111111111111", "3782 822463 10005"]
    phones = ["(017) 555-7713", "415-555-0100", "+33 1 23 45 67 89", "+44 20 7946 0958", "0044 20 7946 0958", "01 23 45 67 89", "0170 1234567"]
    dates = ["31.12.1980", "12/31/1980", "31/12/1980", "1980/12/31", "1/5/1980"]
    others = ["4111 1111 1111 1112", "31.02.1980", "13/13/1980", "1234567890"]
    values = cards + phones + dates + others
    texts = [f"<{value}>, {value} 123" for value in values]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r for r in pseudonyms.pseudonymise(docs, "key").collect()}
    new = {}
    for i, value in enumerate(values):
        first, second = re.fullmatch(r"<(.*)>, (.*) 123", got[i].text).groups()
        kind = "card" if value in cards else "phone" if value in phones else "date" if value in dates else None
        assert first == second
        assert [(f.kind, f.value) for f in got[i].found] == ([(kind, first)] * 2 if kind else [])
        assert (first == value) == (kind is None)
        if value != "1/5/1980":
            assert re.sub("[0-9]", "0", first) == re.sub("[0-9]", "0", value)
        new[value] = first
    assert len({re.sub("[^0-9]", "", new[card]) for card in cards[:3]}) == 1
    assert new["+33 1 23 45 67 89"].startswith("+33 ") and new["0044 20 7946 0958"].startswith("0044 ")


@pytest.mark.parametrize("order", ["MM/dd/yyyy", "dd.MM.yyyy"])
def test_dates_in_either_order_stay_apart(spark, order):
    day = F.date_add(F.lit("1900-01-01").cast("date"), F.col("id").cast("int"))
    other = {"MM/dd/yyyy": "dd/MM/yyyy", "dd.MM.yyyy": "MM.dd.yyyy"}[order]
    days = spark.range(0, 72900, 7)
    texts = days.select(F.date_format(day, order).alias("d")).union(days.select(F.date_format(day, other).alias("d"))).distinct()
    assert texts.select(F.count_distinct(pseudonyms.permute_date(F.col("d"), "key"))).first()[0] == texts.count()


def test_language_on_held_out_documents(spark):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet"))
    model = language.train(docs.where("doc_id % 3 = 0"))
    found = language.identify(docs.where("doc_id % 3 = 1"), model).join(docs.select("doc_id", "lang"), "doc_id")
    assert found.where("lang = lang_pred").count() >= 0.97 * found.count()


def test_odd_and_empty_tables(spark, odd, vocabulary):
    benchmark = spark.createDataFrame([(1, "a b c d e f")], "item_id long, text string")
    ratios = [0.0] * secret_scan.CODES**2
    none = language.LanguageModel({}, [], {})
    for docs in (odd, odd.limit(0)):
        n = docs.count()
        for out in (
            repeated_passages.remove_repeats(docs), decontamination.find_leaks(docs, benchmark), quality.rule_ledger(docs),
            near_duplicates.near_duplicates(docs), secret_scan.find_secrets(docs, ratios), pseudonyms.pseudonymise(docs, "k"),
            language.identify(docs, none), packing.token_lengths(docs, vocabulary),
        ):
            assert out.count() == n
        path = work_path(spark, "odd-store")
        token_store.write_tokens(docs, vocabulary, path, 2)
        assert token_store.stored_documents(token_store.read_segments(spark, path)).count() == n
        for out in (near_duplicates.keep_one_of_each(docs), secret_scan.mask_secrets(docs, ratios), quality.keep_good(docs)):
            assert out.columns == docs.columns
            out.collect()
