"""Replace personal numbers, dates and addresses by pseudonyms of the same format.

Values are found by pattern and validated: card and account numbers by their check digits,
network addresses by their range, dates by the calendar. A keyed Feistel network
then permutes each value within its format: digits become digits, letters
letters, and punctuation stays. A permutation never maps two values to one, so
equal values stay linked across documents and different values stay apart, and
no table of pseudonyms is kept.

* Bank account numbers (IBAN) keep their country and right check digits.
* Card numbers may be written in one piece or in groups with spaces or hyphens.
  They keep a right check digit, and every spelling gets the same new digits.
* Dates may start with the year, the day or the month, with hyphens, dots or
  slashes. Those from 1900-01-01 to 2099-08-04 become dates in this range.
* Network addresses stay in range, octet by octet.
* E-mail addresses keep their length and punctuation; the part after the last
  dot stays as it is. Spellings in other letter case get the same letters.
* Phone numbers keep their country code, or without one their first two digits.

Some values cannot be told from other numbers and stay: phone numbers without
``+`` and separators or without an area code, and a grouped card number right
behind another group of four digits that could begin a card number. Dates with a
named month or a year of two digits are not searched.

Everything runs as SQL functions. Null texts stay null. Repeated rows are
treated one by one and give equal results.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 6
DIGIT = r"(?:[ .-]?\(|\)[ .-]?|[ .-])?[0-9]"  # with what may stand before it in a phone number
PHONES = (
    # +1 415 555 0100, +33 1 23 45 67 89, 0044 20 7946 0958
    rf"(?:\+|(?<![0-9])(?<![0-9][.,])00(?=[1-9][0-9]{{0,2}}[ .(-]))(?:1(?:{DIGIT}){{10}}|[0-9]{{1,3}}(?:{DIGIT}){{7,11}})(?![0-9])",
    # (415) 555-0100, (020) 7946 0958, (11) 91234-5678
    r"\([0-9]{3}\)[ .-]?[0-9]{3}[ .-]?[0-9]{4}(?![0-9])",
    r"\(0[0-9]{1,4}\)(?:[ .-]?[0-9]){5,9}(?![0-9])",
    r"\([0-9]{2}\)[ .-]?[0-9]{4,5}[ .-][0-9]{4}(?![0-9])",
    # 415-555-0100
    r"(?<![0-9])(?<![0-9][.,])(?!00)[0-9]{3}(?<gap>[ .-])[0-9]{3}\k<gap>[0-9]{4}(?![0-9])",
    # 01 23 45 67 89
    r"(?<![0-9])(?<![0-9][.,])0[1-9](?<pair>[ .-])[0-9]{2}(?:\k<pair>[0-9]{2}){3}(?![0-9])",
    # 020 7946 0958, 0170 1234567, 030/123456
    r"(?<![0-9])(?<![0-9][.,])0[1-9][0-9]{1,3}[ /-][0-9]{3,4}[ -]?[0-9]{2,4}(?![0-9])",
)
PATTERNS = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
    # DE89370400440532013000, GB82 WEST 1234 5698 7654 32
    "iban": r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}| [A-Z0-9]{4}(?: [0-9][A-Z0-9]{3}){1,6}(?: [0-9]{1,3})?)(?![A-Za-z0-9])",
    "address": r"(?<![0-9.])[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?!\.?[0-9])",
    "date": r"(?<![0-9-])[0-9]{4}(?<ymd>[./-])[0-9]{2}\k<ymd>[0-9]{2}(?![0-9-])"
    r"|(?<![0-9])[0-9]{1,2}(?<dmy>[./-])[0-9]{1,2}\k<dmy>[0-9]{4}(?![0-9])",
    "phone": "|".join(PHONES),
    "card": r"(?<![0-9])(?:[0-9]{13,19}"
    r"|(?:2[2-7]|[3-6][0-9])[0-9]{2}(?<part>[ -])"
    r"(?:[0-9]{4}\k<part>[0-9]{4}\k<part>[0-9]{4}(?:\k<part>[0-9]{3}(?![ .-]?[0-9]))?|[0-9]{6}\k<part>[0-9]{4,5}))(?![0-9])",
}
ANY = "|".join(PATTERNS.values())
COUNTRY = r"(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[0-9]{3})"
DATE_SIDE = 270  # dates are numbered in a square of 270 by 270 days
DATE_TURNS = 40


def _noise(key: str, turn: Column, other: Column, place: Column | int, size: int) -> Column:
    return F.pmod(F.xxhash64(F.lit(key), turn, other, F.lit(place) if isinstance(place, int) else place), F.lit(size)).cast("int")


def _shift(text: Column, key: str, turn: Column, other: Column) -> Column:
    """Move each letter and digit within its alphabet by an amount that depends on ``other``."""

    def moved(char: Column, place: Column) -> Column:
        out = char
        for first, size, members in ((48, 10, "[0-9]"), (65, 26, "[A-Z]"), (97, 26, "[a-z]")):
            step = _noise(key, turn, other, place, size)
            out = F.when(char.rlike(members), F.char(F.pmod(F.ascii(char) - first + step, F.lit(size)) + first)).otherwise(out)
        return out

    return F.array_join(F.transform(F.filter(F.split(text, ""), lambda c: c != ""), moved), "")


def _feistel(left: Column, right: Column, step) -> Column:
    """Alternate ``step(half, turn, other half)`` between two halves."""
    return F.aggregate(
        F.sequence(F.lit(1), F.lit(ROUNDS)),
        F.struct(left.alias("left"), right.alias("right")),
        lambda state, turn: F.struct(
            state["right"].alias("left"), step(state["left"], turn, state["right"]).alias("right")
        ),
    )


def permute_text(text: Column, key: str) -> Column:
    """A keyed permutation of all strings with the same classes of characters."""
    half = F.floor(F.length(text) / 2).cast("int")
    halves = _feistel(
        F.substring(text, F.lit(1), half), F.substring(text, half + 1, F.length(text)),
        lambda part, turn, other: _shift(part, key, turn, other),
    )
    return F.concat(halves["left"], halves["right"])


def check_sum(digits: Column) -> Column:
    """The Luhn sum of a number modulo 10; 0 for a valid one."""
    doubled = lambda d, i: F.when(i % 2 == 1, F.when(d > 4, 2 * d - 9).otherwise(2 * d)).otherwise(d)
    values = F.transform(F.filter(F.split(F.reverse(digits), ""), lambda c: c != ""), lambda c: c.cast("int"))
    return F.aggregate(F.transform(values, doubled), F.lit(0), lambda total, d: total + d) % 10


def _bare(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _refill(text: Column, digits: Column, members: str = "[0-9]") -> Column:
    """``text`` with other digits (or other ``members``) between its separators."""
    pieces = F.zip_with(F.split(text, members, -1), F.split(digits, ""), lambda gap, d: F.concat(gap, F.coalesce(d, F.lit(""))))
    return F.array_join(pieces, "")


def permute_card(number: Column, key: str) -> Column:
    digits = _bare(number)
    body = permute_text(F.substring(digits, F.lit(1), F.length(digits) - 1), key)
    return _refill(number, F.concat(body, F.pmod(-check_sum(F.concat(body, F.lit("0"))), F.lit(10)).cast("string")))


def account_sum(number: Column) -> Column:
    """An account number modulo 97, its first four characters last and letters counted from 10; 1 for a valid one."""
    turned = F.concat(F.substring(number, F.lit(5), F.length(number)), F.substring(number, 1, 4))
    step = lambda total, c: F.when(c.rlike("[0-9]"), total * 10 + F.ascii(c) - 48).otherwise(total * 100 + F.ascii(c) - 55) % 97
    return F.aggregate(F.filter(F.split(turned, ""), lambda c: c != ""), F.lit(0), step)


def permute_iban(number: Column, key: str) -> Column:
    solid = F.replace(number, F.lit(" "), F.lit(""))
    country, body = F.substring(solid, 1, 2), permute_text(F.substring(solid, F.lit(5), F.length(solid)), key)
    check = F.lpad((98 - account_sum(F.concat(country, F.lit("00"), body))).cast("string"), 2, "0")
    return _refill(number, F.concat(country, check, body), "[A-Z0-9]")


def permute_phone(number: Column, key: str) -> Column:
    digits = _bare(number)
    kept = (
        F.when(number.startswith("+"), F.regexp_extract(digits, f"^{COUNTRY}", 0))
        .when(number.startswith("00"), F.regexp_extract(digits, f"^00{COUNTRY}", 0))
        .otherwise(F.substring(digits, 1, 2))
    )
    return _refill(number, F.concat(kept, permute_text(F.substring(digits, F.length(kept) + 1, F.length(digits)), key)))


def _permute_day(day: Column, key: str) -> Column:
    move = lambda part, turn, other: F.pmod(part + _noise(key, turn, other, 0, DATE_SIDE), F.lit(DATE_SIDE)).cast("int")
    parts = _feistel(F.floor(day / DATE_SIDE).cast("int"), (day % DATE_SIDE).cast("int"), move)
    return parts["left"] * DATE_SIDE + parts["right"]


def _date_of(text: Column) -> Column:
    """The ``day`` that a text names and the ``order`` of its parts; ``rare`` if only the less usual order gives a day.

    Slashed dates are read with the month first, and others with the day first.
    """
    dashed = F.translate(text, "./", "--")
    read = lambda order, rare: F.struct(
        F.try_to_date(dashed, order).alias("day"), F.lit(order).alias("order"), F.lit(rare).alias("rare")
    )
    first = lambda usual, other: F.when(F.try_to_date(dashed, usual).isNotNull(), read(usual, False)).otherwise(read(other, True))
    return (
        F.when(text.rlike("^[0-9]{4}"), read("yyyy-M-d", False))
        .when(text.contains("/"), first("M-d-yyyy", "d-M-yyyy"))
        .otherwise(first("d-M-yyyy", "M-d-yyyy"))
    )


def _is_numbered(day: Column) -> Column:
    return F.datediff(day, F.lit("1900-01-01").cast("date")).between(0, DATE_SIDE**2 - 1)


def permute_date(text: Column, key: str) -> Column:
    """Permute a valid date within the numbered days and keep its spelling; others stay.

    A date in the rarer order has a day after the 12th. It is permuted until this
    holds again, so that it never meets the pseudonym of a date in the usual order.
    """
    start = F.lit("1900-01-01").cast("date")

    def moved(found: Column) -> Column:
        first = _permute_day(F.datediff(found["day"], start), key)
        again = lambda day, turn: F.when(F.dayofmonth(F.date_add(start, day)) > 12, day).otherwise(_permute_day(day, key))
        day = F.when(found["rare"], F.aggregate(F.sequence(F.lit(1), F.lit(DATE_TURNS)), first, again)).otherwise(first)
        parts = F.split(F.date_format(F.date_add(start, day), "yyyy-MM-dd"), "-")
        ordered = (
            F.when(found["order"] == "yyyy-M-d", parts)
            .when(found["order"] == "d-M-yyyy", F.reverse(parts))
            .otherwise(F.array(parts[1], parts[2], parts[0]))
        )
        padded = F.replace(F.array_join(ordered, "-"), F.lit("-"), F.regexp_extract(text, "[./-]", 0))
        spelt = F.when(text.rlike(r"(?<![0-9])[0-9](?![0-9])"), F.regexp_replace(padded, r"(?<![0-9])0", "")).otherwise(padded)
        return F.when(_is_numbered(found["day"]), spelt).otherwise(text)

    return F.transform(F.array(_date_of(text)), moved)[0]


def permute_email(text: Column, key: str) -> Column:
    """Permute an address in lower case, and give each letter the case of the one it replaces."""
    ending = F.regexp_extract(text, r"\.[A-Za-z0-9-]+$", 0)
    body = F.substring(text, F.lit(1), F.length(text) - F.length(ending))
    letters = F.zip_with(
        F.split(body, ""), F.split(permute_text(F.lower(body), key), ""), lambda old, new: F.when(old.rlike("[A-Z]"), F.upper(new)).otherwise(new)
    )
    return F.concat(F.array_join(letters, ""), ending)


def permute_address(text: Column, key: str) -> Column:
    octets = F.transform(F.split(text, r"\."), lambda o: o.cast("int"))
    move = lambda part, turn, other: F.transform(
        part, lambda o, i: F.pmod(o + _noise(key, turn, F.array_join(other.cast("array<string>"), "."), i, 256), F.lit(256)).cast("int")
    )
    halves = _feistel(F.slice(octets, 1, 2), F.slice(octets, 3, 2), move)
    return F.array_join(F.concat(halves["left"], halves["right"]).cast("array<string>"), ".")


def value_kind(value: Column) -> Column:
    """What a match of ``ANY`` is once validated, or null."""
    whole = {kind: value.rlike(f"^(?:{pattern})$") for kind, pattern in PATTERNS.items()}
    octets = F.split(value, r"\.")
    return (
        F.when(whole["email"], "email")
        .when(whole["iban"], F.when(account_sum(F.replace(value, F.lit(" "), F.lit(""))) == 1, F.lit("iban")))
        .when(whole["address"], F.when(F.forall(octets, lambda o: o.cast("int") <= 255), F.lit("address")))
        .when(whole["date"], F.when(_is_numbered(_date_of(value)["day"]), F.lit("date")))
        .when(whole["phone"], "phone")
        .when(whole["card"], F.when(check_sum(_bare(value)) == 0, F.lit("card")))
    )


def _without_code(value: Column) -> Column:
    """A card number in groups without the three digits behind it, unless they belong to the number."""
    short = F.substring(value, 1, 19)
    behind = value.rlike("^[0-9]{4}(?:[ -][0-9]{4}){3}[ -][0-9]{3}$")
    return F.when(behind, F.when(check_sum(_bare(short)) == 0, short)).otherwise(value)


def pseudonym(value: Column, kind: Column, key: str) -> Column:
    """The value's pseudonym; a value without a kind stays."""
    return (
        F.when(kind == "email", permute_email(value, key))
        .when(kind == "iban", permute_iban(value, key))
        .when(kind == "address", permute_address(value, key))
        .when(kind == "phone", permute_phone(value, key))
        .when(kind == "date", permute_date(value, key))
        .when(kind == "card", permute_card(value, key))
        .otherwise(value)
    )


def pseudonymise(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with pseudonyms in ``text``, and ``found``: the kind and pseudonym of each value, in order.

    The same ``key`` gives the same pseudonyms in every run and table. A column
    that is already called ``found`` is replaced.
    """
    rows = docs.select(F.struct(*[F.col(f"`{name}`") for name in docs.columns]).alias("row"))
    text = F.col("row.text").cast("string")
    values = F.when(text.rlike(ANY), F.regexp_extract_all(text, F.lit(ANY), F.lit(0)))
    cut = F.transform(values, lambda v: F.struct(v.alias("whole"), F.coalesce(_without_code(v), v).alias("value")))
    kinds = rows.withColumn("values", cut).withColumn(
        "values",
        F.transform("values", lambda v: F.struct(
            value_kind(v["value"]).alias("kind"), v["value"], F.substring(v["whole"], F.length(v["value"]) + 1, F.length(v["whole"])).alias("rest"))),
    )
    new = kinds.withColumn(
        "values",
        F.transform("values", lambda v: F.struct(v["kind"].alias("kind"), pseudonym(v["value"], v["kind"], key).alias("value"), v["rest"])),
    )
    pieces = F.zip_with(F.split(text, ANY, -1), "values", lambda gap, v: F.concat(gap, F.coalesce(F.concat(v["value"], v["rest"]), F.lit(""))))
    changed = F.when(F.size("values") > 0, F.array_join(pieces, "")).otherwise(text).alias("text")
    found = F.coalesce(F.transform(F.filter("values", lambda v: v["kind"].isNotNull()), lambda v: F.struct(v["kind"], v["value"])), F.array().cast("array<struct<kind: string, value: string>>"))
    others = [name for name in docs.columns if name != "found"]
    return new.select(*[changed if name == "text" else F.col(f"row.`{name}`") for name in others], found.alias("found"))
