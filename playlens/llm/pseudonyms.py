"""Format-preserving pseudonyms for personal data, with DataFrame functions alone.

Identifiers are found by pattern, validated, and replaced by another value of the same
format from a keyed Feistel permutation. The permutation is one to one and depends on the
key and the value alone, so equal values stay linked across documents, two values never
share a pseudonym, and no table of values is kept or joined.

What is replaced, and how it is validated:

========== ==================================================== ==========================
kind       validated by                                         kept as it is
========== ==================================================== ==========================
card       13 to 19 digits and a Luhn check digit               first digit, separators
phone      international or bracketed North American format     separators
ssn        area, group and serial number in use                 separators
ip         four numbers up to 255                               dots
date       a real day from 1901 to 2096 (year first or last)    separators, order of parts
email      an address with a top-level domain                   separators, domain ending
key        the prefix of access keys                            prefix, letters' case
hex        16 digits or more after a quote, "=" or ":"          letters' case
password   six characters or more after "password =" or ":"     symbols, letters' case
========== ==================================================== ==========================

A card next to other numbers is found among them when it stands in one group of digits, or
begins as issuers' numbers do and stands in groups of four digits or more (the last may be
shorter). Of several at one place the longest counts.

Card numbers get a new check digit, addresses stay addresses, and dates move to another
real day of their 28-year calendar cycle. Anything else in a text is unchanged, and so is
a text without such data. A null text stays null and an empty one empty.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ROUNDS = 4
#: For trial runs only; a production run passes a secret of its own.
DEMO_KEY = "playlens"

OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
YEAR, PART = r"(?:19|20)\d\d", r"[0-3]?\d"
#: Kinds and their patterns. Where several match at one place, the first wins.
PATTERNS = {
    "email": r"[A-Za-z0-9._%+\-]{1,64}@(?:[A-Za-z0-9\-]{1,63}\.){1,8}[A-Za-z]{2,24}",
    "key": r"(?:AKIA|ASIA)[0-9A-Z]{16}|gh[pousr]_[0-9A-Za-z]{36}|[sp]k[_\-](?:live|test)[_\-][0-9A-Za-z]{16,64}",
    "hex": r"(?<=[\"'=:] {0,2})(?:[0-9a-f]{16,64}|[0-9A-F]{16,64})",
    "ip": rf"(?:{OCTET}\.){{3}}{OCTET}",
    "phone": r"\+\d{1,3}[ .\-]?(?:\(\d{1,4}\)[ .\-]?)?\d{2,4}(?:[ .\-]?\d{2,4}){1,4}|\(\d{3}\) ?\d{3}[ .\-]\d{4}"
    r"|\d{3}[ .\-]\d{3}[ .\-]\d{4}",
    "ssn": r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}",
    "date": "|".join(
        pattern.replace("~", separator)
        for separator in ("-", "/", r"\.")
        for pattern in (f"{YEAR}~{PART}~{PART}", f"{PART}~{PART}~{YEAR}")
    ),
    "card": r"\d(?:[ \-]?\d){12,18}",
    # The first condition is quick and rules out nearly every place.
    "password": r"(?<=[=:] {0,2}[\"']?)(?<=(?i:passw(?:or)?d|passphrase|pwd)[\"']? {0,2}[=:] {0,2}[\"']?)"
    r"[!-~&&[^\"'<>,;]]{5,63}[A-Za-z0-9]",
}
ANY = r"(?<![A-Za-z0-9])(?:" + "|".join(PATTERNS.values()) + r")(?![A-Za-z0-9])"

#: The card numbers of issuers, and how a card is written that stands next to other numbers.
ISSUED = r"4(?:\d{12}|\d{15}|\d{18})|(?:2[2-7]|5[1-5])\d{14}|3[47]\d{13}|(?:3[05689]|5[06-9]|6\d)\d{11,17}"
GROUPED = r"\d{4,}(?:[ \-]\d{4,})*(?:[ \-]\d{1,3})?"
#: ``ANY`` for a text with such cards, which stand for CARDS: no other run of digits goes on into one.
NO_CARD_NEXT = r"(?![ .\-](?:CARDS)(?![A-Za-z0-9]))"
ANY_AND_CARDS = (
    ANY.replace("(?:[ ", f"(?:{NO_CARD_NEXT}[ ")
    .replace(r"\+\d{1,3}[", rf"\+\d{{1,3}}{NO_CARD_NEXT}[")
    .replace(PATTERNS["date"], PATTERNS["date"] + "|CARDS")
)

#: The days a date may have, and the length of the calendar's cycle of 28 years: 21 times 487 days.
FIRST_DAY, LAST_DAY, CYCLE = "1901-01-01", "2096-12-31", (21, 487)


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def _prf(key: Column, *parts: Column) -> Column:
    """Keyed hash of the parts, as 128 hexadecimal digits."""
    return F.sha2(F.concat_ws("|", key, *[part.cast("string") for part in parts]), 512)


def _number(digest: Column, place: Column | int = 0, size: int = 12) -> Column:
    """Some hexadecimal digits of a digest as a number."""
    start = F.lit(place) * size + 1 if isinstance(place, int) else place * size + 1
    return F.conv(F.substring(digest, start.cast("int"), F.lit(size)), 16, 10).cast("bigint")


def permute_number(number: Column, left: int, right: int, key: Column, kind: str) -> Column:
    """A keyed permutation of the numbers from 0 to ``left * right - 1``.

    The number is a pair (n div right, n mod right); each round adds a keyed hash of one
    half to the other, modulo that half's size, which can always be undone.
    """
    halves = F.struct((number / right).cast("bigint").alias("l"), (number % right).alias("r"))

    def step(state: Column, i: Column) -> Column:
        turned = (state["l"] + _number(_prf(key, F.lit(kind), i, F.lit("l"), state["r"]))) % left
        return F.struct(
            turned.alias("l"),
            ((state["r"] + _number(_prf(key, F.lit(kind), i, F.lit("r"), turned))) % right).alias("r"),
        )

    mixed = F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), halves, step)
    return let(mixed, lambda halves: halves["l"] * right + halves["r"])


def permute_characters(value: Column, key: Column, kind: str, letters: int = 26) -> Column:
    """A keyed permutation of the texts with the same length and kinds of characters.

    Digits stay digits, and letters stay letters of their case, among the first ``letters``
    of the alphabet; all other characters stay what they are.
    The value is cut in two halves; each round shifts the characters of one half by a
    keyed hash of the other, each within its own alphabet.
    """

    def shifted(half: Column, digest: Column) -> Column:
        def turn(character: Column, i: Column, digest: Column) -> Column:
            code = F.ascii(character)
            first = F.when(code.between(48, 57), 48).when(code.between(65, 90), 65).when(code.between(97, 122), 97)
            size = F.when(code.between(48, 57), 10).otherwise(letters)
            by = _number(digest, i % 32, 4)
            return F.when(first.isNull(), character).otherwise(F.char(first + (code - first + by) % size))

        return let(digest, lambda known: F.array_join(F.transform(F.split(half, ""), lambda c, i: turn(c, i, known)), ""))

    middle = (F.length(value) / 2).cast("int")
    halves = F.struct(
        F.substring(value, F.lit(1), middle).alias("l"), F.substring(value, middle + 1, F.length(value)).alias("r")
    )

    def step(state: Column, i: Column) -> Column:
        return F.struct(state["r"].alias("l"), shifted(state["l"], _prf(key, F.lit(kind), i, state["r"])).alias("r"))

    mixed = F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), halves, step)
    return let(mixed, lambda halves: F.concat(halves["l"], halves["r"]))


def digits_of(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def fill_digits(template: Column, digits: Column) -> Column:
    """The template with its digits replaced, in order, by the given ones."""

    def fill(state: Column, character: Column, digits: Column) -> Column:
        digit = character.between("0", "9") & (F.length(character) == 1)
        return F.struct(
            F.concat(state["text"], F.when(digit, F.substring(digits, state["used"] + 1, F.lit(1))).otherwise(character)).alias("text"),
            (state["used"] + digit.cast("int")).alias("used"),
        )

    start = F.struct(F.lit("").alias("text"), F.lit(0).alias("used"))
    return let(digits, lambda known: F.aggregate(F.split(template, ""), start, lambda state, c: fill(state, c, known))["text"])


def luhn_sum(digits: Column, doubled: int) -> Column:
    """Luhn sum of digits; places count from the right, from 0, and every second is doubled from ``doubled`` on."""
    places = F.sequence(F.lit(0), F.length(digits) - 1)
    digit = lambda i: F.substring(digits, -i - 1, F.lit(1)).cast("int") * F.when(i % 2 == doubled, 2).otherwise(1)
    return F.aggregate(places, F.lit(0), lambda total, i: total + (digit(i) / 10).cast("int") + digit(i) % 10)


def cards_among_numbers(text: Column) -> Column:
    """The valid cards of a text, the longest first, also those within longer runs of digits."""

    def valid(value: Column) -> Column:
        card = lambda digits: (digits.rlike(f"^(?:{ISSUED})$") | (digits == value)) & (luhn_sum(digits, 1) % 10 == 0)
        return value.rlike(f"^{GROUPED}$") & let(digits_of(value), card)

    # Looking ahead finds runs that overlap.
    runs = [rf"(?<![A-Za-z0-9])(?=(\d(?:[ \-]?\d){{{size - 1}}})(?![A-Za-z0-9]))" for size in range(19, 12, -1)]
    found = F.concat(*[F.regexp_extract_all(text, F.lit(run), F.lit(1)) for run in runs])
    return F.filter(F.array_distinct(found), valid)


def card_pseudonym(value: Column, key: Column) -> Column:
    def replaced(digits: Column) -> Column:
        inner = F.substring(digits, F.lit(2), F.length(digits) - 2)
        payload = F.concat(F.substring(digits, 1, 1), permute_characters(inner, key, "card"))
        check = lambda payload: ((10 - luhn_sum(payload, 0) % 10) % 10).cast("string")
        changed = let(payload, lambda known: F.concat(known, check(known)))
        return F.when(luhn_sum(digits, 1) % 10 == 0, fill_digits(value, changed))

    return let(digits_of(value), replaced)


def phone_pseudonym(value: Column, key: Column) -> Column:
    """Permutes the last ten digits at most, so a number is the same with and without a country code."""
    digits = digits_of(value)
    own = F.least(F.length(digits) - F.when(value.startswith("+"), 1).otherwise(0), F.lit(10))
    code = F.substring(digits, F.lit(1), F.length(digits) - own)
    return fill_digits(value, F.concat(code, permute_characters(F.substring(digits, -own, own), key, "phone")))


def ssn_pseudonym(value: Column, key: Column) -> Column:
    """Numbers the 898 areas, 99 groups and 9,999 serial numbers in use, and permutes that number."""
    part = lambda start, size: F.substring(value, start, size).cast("bigint")
    area = part(1, 3) - F.when(part(1, 3) > 666, 2).otherwise(1)
    number = (area * 99 + part(5, 2) - 1) * 9999 + part(8, 4) - 1

    def written(number: Column) -> Column:
        area = (number / (99 * 9999)).cast("int")
        return F.format_string(
            "%03d-%02d-%04d",
            area + F.when(area >= 665, 2).otherwise(1),
            (number / 9999).cast("int") % 99 + 1,
            number % 9999 + 1,
        )

    return let(permute_number(number, 898 * 99, 9999, key, "ssn"), written)


def ip_pseudonym(value: Column, key: Column) -> Column:
    number = F.aggregate(F.split(value, r"\."), F.lit(0).cast("bigint"), lambda n, octet: n * 256 + octet.cast("bigint"))
    octets = lambda n: F.concat_ws(".", *[(F.shiftright(n, 8 * k) % 256).cast("string") for k in (3, 2, 1, 0)])
    return let(permute_number(number, 1 << 16, 1 << 16, key, "ip"), octets)


def date_pseudonym(value: Column, key: Column) -> Column:
    """Another day of the same 28 years; with slashes the month may come first."""
    parts = F.split(value, "[-/.]")
    separator = F.regexp_extract(value, "[-/.]", 0)
    pads = F.length(value) == 10
    year_first = F.length(parts[0]) == 4
    month_first = (separator == "/") & ~year_first & (parts[0].cast("int") <= 12)
    year = F.when(year_first, parts[0]).otherwise(parts[2])
    month = F.when(year_first | ~month_first, parts[1]).otherwise(parts[0])
    day = F.when(year_first, parts[2]).when(month_first, parts[1]).otherwise(parts[0])
    date = F.try_to_timestamp(F.concat_ws("-", year, month, day), F.lit("y-M-d")).cast("date")
    size = CYCLE[0] * CYCLE[1]
    passed = F.datediff(date, F.lit(FIRST_DAY).cast("date")).cast("bigint")
    place = permute_number(passed % size, *CYCLE, key, "date")

    def written(date: Column) -> Column:
        part = lambda n: F.when(pads, F.lpad(n.cast("string"), 2, "0")).otherwise(n.cast("string"))
        y, m, d = F.year(date).cast("string"), part(F.month(date)), part(F.day(date))
        return (
            F.when(year_first, F.concat(y, separator, m, separator, d))
            .when(month_first, F.concat(m, separator, d, separator, y))
            .otherwise(F.concat(d, separator, m, separator, y))
        )

    moved = F.date_add(F.lit(FIRST_DAY).cast("date"), ((passed / size).cast("int") * size + place).cast("int"))
    return F.when(date.between(FIRST_DAY, LAST_DAY), let(moved, written))


def pseudonym(value: Column, key: Column) -> Column:
    """The pseudonym of one matched value; the value itself when it is not valid."""
    name_end = F.length(value) - F.length(F.substring_index(value, ".", -1))
    kept = F.when(value.startswith("A"), 4).when(value.startswith("g"), 4).otherwise(8)
    by_kind = {
        "email": F.concat(
            permute_characters(F.lower(F.substring(value, F.lit(1), name_end)), key, "email"),
            F.substring_index(value, ".", -1),
        ),
        "key": F.concat(
            F.substring(value, F.lit(1), kept),
            permute_characters(F.substring(value, kept + 1, F.length(value)), key, "key"),
        ),
        "ip": ip_pseudonym(value, key),
        "phone": phone_pseudonym(value, key),
        "ssn": ssn_pseudonym(value, key),
        "date": date_pseudonym(value, key),
        "card": card_pseudonym(value, key),
        "hex": permute_characters(value, key, "hex", letters=6),
        "password": permute_characters(value, key, "password"),
    }
    chosen = F
    for kind, replaced in by_kind.items():
        # What stands before a hexadecimal key or a password is not part of the match.
        pattern = {"hex": "[0-9a-fA-F]{16,64}", "password": ".+"}.get(kind, PATTERNS[kind])
        chosen = chosen.when(value.rlike(f"^(?:{pattern})$"), replaced)
    return F.coalesce(chosen, value)


def pseudonymize(text: Column, key: str) -> Column:
    """The text with every valid identifier replaced by its pseudonym under ``key``."""
    secret = F.lit(key)

    def replaced(pattern: Column) -> Column:
        found = F.regexp_extract_all(text, pattern, F.lit(0))
        between = F.split(text, pattern, -1)
        return F.array_join(
            F.zip_with(between, found, lambda plain, value: F.concat(plain, F.coalesce(pseudonym(value, secret), F.lit("")))),
            "",
        )

    def pattern(cards: Column) -> Column:
        return F.when(F.size(cards) == 0, ANY).otherwise(F.replace(F.lit(ANY_AND_CARDS), F.lit("CARDS"), F.array_join(cards, "|")))

    cards = F.when(text.rlike(PATTERNS["card"]), cards_among_numbers(text)).otherwise(F.array().cast("array<string>"))
    return F.when(text.rlike(ANY), let(let(cards, pattern), replaced)).otherwise(text)


def pseudonymize_documents(documents: DataFrame, key: str) -> DataFrame:
    """The documents with identifiers in ``text`` replaced; all other columns are as they were."""
    return documents.withColumn("text", pseudonymize(F.col("text"), key))


def document_pseudonyms(spark: SparkSession, folder: str, key: str = DEMO_KEY) -> DataFrame:
    """Every stored document with pseudonyms for its personal data."""
    return pseudonymize_documents(spark.read.parquet(f"{folder}/documents.parquet"), key)
