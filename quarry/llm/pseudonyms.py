"""Format-preserving pseudonyms for personal data.

Numbers, dates and addresses are found by pattern and validated; then a keyed Feistel
network permutes each within its own format.  The same value gets the same pseudonym in
every document, so records stay linked, and a card number still passes its checksum.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from datetime import date
from hashlib import blake2b

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

PATTERNS = {kind: re.compile(pattern, re.VERBOSE) for kind, pattern in {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]+(?=@[A-Za-z0-9-]+\.[A-Za-z0-9.-]*[A-Za-z])",
    "secret": r"""\bAKIA[A-Z0-9]{16}\b | (?<=password=)[^\s"']{6,} | (?<=token\s=\s")[^\s"]{16,} | (?<=token=)[^\s"']{16,}""",
    "ip": r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?!\.?\d)",
    "date": r"""(?<![\d-])\d{4}-\d\d-\d\d(?![\d-])
        | (?<![\d./-])(?:\d\d?\.\d\d?\.|\d\d?/\d\d?/|\d\d?-\d\d?-)\d{4}(?![\d/-]|\.\d)""",
    "iban": r"\b[A-Z]{2}\d\d(?:\ ?[A-Z0-9]{4}){2,7}(?:\ ?[A-Z0-9]{1,3})?\b",
    "card": r"(?<![\d.])\d(?:[ -]?\d){12,18}(?!\.?\d)",
    "ssn": r"(?<![\d-])\d{3}-\d\d-\d{4}(?![\d-])",
    # numbers of +1, +33 and +34 have a fixed length; others end before a date or a card number
    "phone": r"""(?<!\d)\+(?:1(?:[ .()/-]{0,3}\d){10} | 3[34](?:\ ?\(0\))?(?:[ .()/-]{0,3}\d){9}
            | [1-9](?:(?!\ (?:\d{4}-\d\d-\d\d|\d\d?[./-]\d\d?[./-]\d{4}|\d{4}(?:[ -]\d{4}){3}(?![ -]?\d)|\d{13}))[ .()/-]{0,3}\d){7,14})(?!\d)
        | (?<![\d.])(?:\(\d{2,4}\)[ .-]?\d{3}[ .-]?|\d{3}[ .-]\d{3}[ .-]?|\d{6}[ .-])\d{4}(?!\d)
        | (?:(?<=[Tt]el[.: ])|(?<=[Tt]el[.:]\ )|(?<=[Pp]hone[: ])|(?<=[Pp]hone:\ ))\d{10}(?!\d)""",
}.items()}
ANY = re.compile("|".join(f"(?P<{kind}>{pattern.pattern})" for kind, pattern in PATTERNS.items()), re.VERBOSE)
KINDS = list(PATTERNS)
#: Nothing to replace without one of these; most texts are told apart by this alone.
POSSIBLE = re.compile("[0-9@]|AKIA|password=|token")

ALPHABETS = {c: alphabet for alphabet in ("0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ") for c in alphabet}
COUNTRY_CODE = re.compile(r"\+(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})")
#: Characters of an IBAN by country.
IBAN_LENGTHS = {country: length for length, countries in {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT ST",
    26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV", 29: "BR EG PS QA UA",
    30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
}.items() for country in countries.split()}
FIRST_DAY, DAYS = date(1900, 1, 1).toordinal(), 73_049  # to the end of 2099


def permuted(value: int, size: int, key: bytes, kind: str) -> int:
    """``value`` under a keyed permutation of the numbers below ``size``.

    Eight Feistel rounds permute the next even power of two; values that leave the range
    go through again until they come back.
    """
    half = max(1, ((size - 1).bit_length() + 1) // 2)
    mask = (1 << half) - 1
    while True:
        left, right = value >> half, value & mask
        for step in range(8):
            data = b"%s/%d/%d/%d" % (kind.encode(), size, step, right)
            mix = int.from_bytes(blake2b(data, key=key, digest_size=(half + 7) // 8).digest(), "big") & mask
            left, right = right, left ^ mix
        value = left << half | right
        if value < size:
            return value


def by_character(text: str, key: bytes, kind: str) -> str:
    """``text`` with digits, small and capital letters each replaced by their like."""
    value, size = 0, 1
    for c in text:
        if alphabet := ALPHABETS.get(c):
            value, size = value * len(alphabet) + alphabet.index(c), size * len(alphabet)
    value, out = permuted(value, size, key, kind) if size > 1 else 0, []
    for c in reversed(text):
        if alphabet := ALPHABETS.get(c):
            value, at = divmod(value, len(alphabet))
            c = alphabet[at]
        out.append(c)
    return "".join(reversed(out))


def luhn(digits: str) -> int:
    """The sum that is a multiple of ten for a valid card number."""
    return sum(int(d) if i % 2 == 0 else (2 * int(d)) % 10 + int(d) // 5 for i, d in enumerate(reversed(digits)))


def remainder97(iban: str) -> int:
    return int("".join(str(int(c, 36)) for c in iban[4:] + iban[:4])) % 97


def leading_iban(found: str) -> str:
    """The valid IBAN that ``found`` starts with, or "": a short code or an amount may follow it.

    It has its country's length.  Otherwise it may end with any word.
    """
    own = [m.end() for m in re.finditer("[A-Z0-9]", found)][IBAN_LENGTHS.get(found[:2], len(found) + 1) - 1:][:1]
    words = [m.end() for m in re.finditer("[A-Z0-9]+", found) if m.end() >= 12]
    return next((found[:end] for end in own + words[::-1] if remainder97(found[:end].replace(" ", "")) == 1), "")


def pseudonym(kind: str, found: str, key: bytes) -> str | None:
    """The pseudonym of a found value, or None where it isn't valid for its kind."""
    if kind == "ip":
        octets = [int(x) for x in found.split(".")]
        if max(octets) > 255:
            return None
        return ".".join(map(str, permuted(int.from_bytes(octets, "big"), 1 << 32, key, kind).to_bytes(4, "big")))
    if kind == "date":
        mark, parts = re.search(r"\D", found)[0], re.split(r"\D", found)
        order = "ymd" if len(parts[0]) == 4 else "mdy" if int(parts[1]) > 12 else "dmy"
        value = dict(zip(order, map(int, parts)))
        try:
            day = date(value["y"], value["m"], value["d"]).toordinal() - FIRST_DAY
        except ValueError:
            return None
        if not 0 <= day < DAYS:
            return None
        new = date.fromordinal(FIRST_DAY + permuted(day, DAYS, key, kind))
        value = {"y": new.year, "m": new.month, "d": new.day}
        return mark.join(f"{value[part]:0{min(map(len, parts))}}" for part in order)
    if kind == "card":
        digits = re.sub(r"\D", "", found)
        if luhn(digits) % 10:
            return None
        body = f"{permuted(int(digits[:-1]), 10 ** (len(digits) - 1), key, kind):0{len(digits) - 1}}"
        new = iter(body + str(-luhn(body + "0") % 10))
        return "".join(next(new) if c.isdigit() else c for c in found)
    if kind == "iban":
        plain = found.replace(" ", "")
        body = by_character(plain[4:], key, kind)
        new = iter(plain[:2] + f"{98 - remainder97(plain[:2] + '00' + body):02}" + body)
        return "".join(c if c == " " else next(new) for c in found)
    known = COUNTRY_CODE.match(found) if kind == "phone" else re.match("AKIA", found)
    fixed = known.end() if known else 0  # what only says which kind or country it is
    return found[:fixed] + by_character(found[fixed:], key, kind)


def replacement(text: str, at: int, first: str, key: bytes) -> tuple[str, str | None]:
    """The value at ``at`` and its pseudonym, by the kind ``first`` or the next that it is valid for."""
    for kind in KINDS[KINDS.index(first):]:
        if match := PATTERNS[kind].match(text, at):
            found = leading_iban(match.group()) if kind == "iban" else match.group()
            if found and (new := pseudonym(kind, found, key)) is not None:
                return found, new
    return "", None


def pseudonymised(text: str | None, key: bytes) -> tuple[str | None, int]:
    """``text`` with its personal data replaced, and how many values that were."""
    if not text or not POSSIBLE.search(text):
        return text, 0
    parts, done, at = [], 0, 0
    while match := ANY.search(text, at):
        at = match.start()
        found, new = replacement(text, at, match.lastgroup, key)
        if new is None:
            at += 1  # another value may start inside
            continue
        parts += text[done:at], new
        done = at = at + len(found)
    return "".join([*parts, text[done:]]), len(parts) // 2


def pseudonymise(text: Column, key: bytes) -> Column:
    """A struct of ``text`` with pseudonyms and ``replaced``, their number.

    Emails keep their domain, and formats keep their punctuation.  A null text stays null.
    Phone numbers are found with a plus sign and country code, or as three, three and four
    digits with a mark between them or "phone" or "tel" before; dates with a year of four digits,
    where 1/2/2000 counts as the first of February.  Other long numbers, such as times and order
    numbers, stay unless they pass the checksum of a card number.
    Whoever has ``key`` (16 to 64 bytes) can link pseudonyms across runs.
    """
    @F.pandas_udf("text string, replaced long")
    def replace(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([pseudonymised(t, key) for t in texts], columns=["text", "replaced"])

    return replace(text)
