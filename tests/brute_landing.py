"""A plain-Python restatement of landed-CSV parsing and row checks.

It reads every line with the standard library's csv module, one file at a
time, and is only meant for comparing results on small table sets.
"""

from __future__ import annotations

import csv
import datetime as dt
import math
import re
from collections import Counter, defaultdict

import pandas as pd

ALIASES = {"currency": "currency_symbol", "base_currency": "base_currency_symbol", "date": "rate_date"}
WANTED = ["base_currency_symbol", "currency_symbol", "rate_date", "exchange_rate"]
NUMBER = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$")
DAY = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")


def _clean(line: str, line_no: int) -> str:
    if line.endswith("\r"):
        line = line[:-1]
    if line_no == 1 and line.startswith("﻿"):
        line = line[1:]
    return line


def _fields(text: str) -> list[str]:
    return next(csv.reader([text]))


def parse(lines: pd.DataFrame) -> list[dict]:
    rows = []
    for file_id, group in lines.groupby("file_id"):
        group = group.sort_values("line_no")
        first = group[group.line_no == 1]
        names = [ALIASES.get(n, n) for n in _fields(_clean(first.line.iloc[0], 1))] if len(first) else []
        for rec in group.itertuples():
            if rec.line_no == 1:
                continue
            text = _clean(rec.line, rec.line_no)
            if text == "":
                continue
            fields = _fields(text)
            row = {"file_id": file_id, "line_no": rec.line_no, "file_name": rec.file_name,
                   "landed_at": rec.landed_at}
            for name in WANTED:
                value = None
                if name in names:
                    i = names.index(name)
                    if i < len(fields) and fields[i] != "":
                        value = fields[i]
                row[name] = value
            rows.append(row)
    return rows


def parse_date(text):
    if text is None:
        return None
    t = text.strip(" ")
    if not DAY.match(t):
        return None
    try:
        return dt.date.fromisoformat(t)
    except ValueError:
        return None


def parse_rate(text):
    if text is None:
        return None
    t = text.strip(" ")
    if not NUMBER.match(t):
        return None
    v = float(t)
    return v if math.isfinite(v) else None


def check(rows: list[dict], scope: str | None = "all") -> list[dict]:
    for r in rows:
        r["parsed_date"] = parse_date(r["rate_date"])
        r["parsed_rate"] = parse_rate(r["exchange_rate"])
    counts = Counter()
    def key(r):
        k = (r["base_currency_symbol"], r["currency_symbol"], r["parsed_date"])
        if None in k:
            return None
        return (r["file_id"],) + k if scope == "file" else k
    if scope is not None:
        for r in rows:
            if key(r) is not None:
                counts[key(r)] += 1
    for r in rows:
        reasons = []
        if r["rate_date"] is not None and r["parsed_date"] is None:
            reasons.append("bad_date")
        if r["exchange_rate"] is not None and r["parsed_rate"] is None:
            reasons.append("bad_rate")
        if scope is not None and key(r) is not None and counts[key(r)] > 1:
            reasons.append("duplicate_key")
        if any(r[c] is None for c in WANTED):
            reasons.append("missing_value")
        if any(r[c] is not None and len(r[c]) > 3 for c in WANTED[:2]):
            reasons.append("too_long")
        r["reasons"] = reasons
    return rows


def landed_winners(rows: list[dict]) -> dict:
    best = {}
    for r in rows:
        if r["reasons"]:
            continue
        k = (r["base_currency_symbol"], r["currency_symbol"], r["parsed_date"])
        order = (r["landed_at"], r["file_id"], r["line_no"])
        if k not in best or order > best[k][0]:
            best[k] = (order, r["parsed_rate"])
    return {k: v[1] for k, v in best.items()}


def merged(stored: pd.DataFrame, rows: list[dict]) -> list[tuple]:
    winners = landed_winners(rows)
    out = []
    for rec in stored.itertuples(index=False):
        k = (rec.base_currency_symbol, rec.currency_symbol, rec.rate_date)
        if k in winners:
            continue
        out.append(tuple(rec))
    out.extend((k[0], k[1], k[2], v) for k, v in winners.items())
    return out


def by_file(rows):
    files = defaultdict(list)
    for r in rows:
        files[r["file_id"]].append(r)
    return files
