"""Format-preserving pseudonyms for personal data in texts.

Values that prove valid (card numbers and IBANs by their check digits, dates by
the calendar, addresses by their ranges) are replaced by others of the same
format.  The replacement is a keyed permutation of the format's values, built
as a Feistel network, so a value gets the same pseudonym in every document,
different values never share one, and nobody without the key can go back.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from datetime import date, timedelta
from functools import lru_cache
from hashlib import shake_256

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_ROUNDS = 8
_FIRST_DAY, _LAST_DAY = date(1900, 1, 1), date(2099, 12, 31)


def permute(value: int, size: int, key: bytes, purpose: str) -> int:
    """Where a keyed permutation of 0 .. ``size`` - 1 puts ``value``.

    A Feistel network permutes the next larger range with an even number of
    bits; results outside ``size`` are permuted again until one falls inside.
    """
    half = max(1, ((size - 1).bit_length() + 1) // 2)
    mask, width = (1 << half) - 1, (half + 7) // 8
    tag = key + b"|" + purpose.encode() + b"|%d|" % size
    while True:
        left, right = value >> half, value & mask
        for turn in range(_ROUNDS):
            mixed = shake_256(tag + b"%d|%d" % (turn, right)).digest(width)
            left, right = right, left ^ (int.from_bytes(mixed, "big") & mask)
        value = left << half | right
        if value < size:
            return value


def _digits(text: str) -> str:
    return "".join(c for c in text if c.isdigit())


def _refill(text: str, digits: str) -> str:
    """``text`` with its digits replaced in order."""
    new = iter(digits)
    return "".join(next(new) if c.isdigit() else c for c in text)


def luhn_digit(payload: str) -> str:
    """Check digit of a payment card number without its last digit."""
    total = sum(sum(divmod(int(c) * (2 - k % 2), 10)) for k, c in enumerate(reversed(payload)))
    return str(-total % 10)


def _card(found: str, key: bytes) -> str | None:
    digits = _digits(found)
    payload = digits[:-1]
    if not 13 <= len(digits) <= 19 or luhn_digit(payload) != digits[-1] or not int(digits):
        return None
    new = str(permute(int(payload), 10 ** len(payload), key, "card")).zfill(len(payload))
    return _refill(found, new + luhn_digit(new))


# Countries by the length of their IBANs.
_IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV", 22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT ST", 26: "IS TR",
    27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HU LB NI PL SV", 29: "BR EG PS QA UA",
    30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
}


def _iban_pattern() -> re.Pattern:
    """An IBAN as long as its country's are, so that no word after it is taken for a part of it.

    It is looked for at every word, because something else may seem to begin before it.
    """
    forms = []
    for length, countries in _IBAN_LENGTHS.items():
        fours, rest = divmod(length - 4, 4)
        end = f" ?[A-Z0-9]{{{rest}}}" if rest else ""
        forms.append(rf"(?:{countries.replace(' ', '|')})\d{{2}}(?: ?[A-Z0-9]{{4}}){{{fours}}}{end}")
    forms.append(r"[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?")  # any other country
    return re.compile(rf"\b(?=[A-Z]{{2}}\d\d)(?=(?P<value>(?:{'|'.join(forms)})\b))")


def _iban_check(country: str, account: str) -> str:
    number = "".join(str(int(c, 36)) for c in account + country + "00")
    return str(98 - int(number) % 97).zfill(2)


def _iban(found: str, key: bytes) -> str | None:
    plain = found.replace(" ", "")
    country, check, account = plain[:2], plain[2:4], plain[4:]
    if not 15 <= len(plain) <= 34 or _iban_check(country, account) != check:
        return None
    digits = _digits(account)
    new = str(permute(int(digits or 0), 10 ** len(digits), key, "iban")).zfill(len(digits))
    account = _refill(account, new)
    letters = iter(country + _iban_check(country, account) + account)
    return "".join(c if c == " " else next(letters) for c in found)


def _social(found: str, key: bytes) -> str | None:
    area, group, serial = found.split("-")
    if area in ("000", "666") or area >= "900" or group == "00" or serial == "0000":
        return None
    # 898 areas, 99 groups and 9999 serials are valid.
    index = int(area) - 1 - (area > "666")
    value = permute((index * 99 + int(group) - 1) * 9999 + int(serial) - 1, 898 * 99 * 9999, key, "ssn")
    value, serial_index = divmod(value, 9999)
    index, group_index = divmod(value, 99)
    return f"{index + 1 + (index >= 665):03}-{group_index + 1:02}-{serial_index + 1:04}"


def _phone(found: str, key: bytes) -> str | None:
    digits = _digits(found)
    if not 8 <= len(digits) <= 15:
        return None
    # The country code is what follows + up to the first mark; it stays, as do a
    # leading 1 of national numbers and zeros.  The rest is the same in all forms.
    country = re.match(r"\+(\d{1,3})(?!\d)|\+?", found)[1] or ""
    if found[0] != "+" and len(digits) == 11 and digits[0] == "1":
        country = "1"
    own = digits[len(country):].lstrip("0")
    if not own:
        return None
    lead, least = digits[: len(digits) - len(own)], 10 ** (len(own) - 1)
    return _refill(found, lead + str(least + permute(int(own) - least, 9 * least, key, "phone")))


def _address(found: str, key: bytes) -> str | None:
    parts = [int(p) for p in found.split(".")]
    if max(parts) > 255:
        return None
    value = permute(int.from_bytes(bytes(parts), "big"), 1 << 32, key, "address")
    return ".".join(map(str, value.to_bytes(4, "big")))


def _date(found: str, key: bytes) -> str | None:
    a, b, c = (int(p) for p in re.split(r"\D", found))
    mark = "-" if found[4:5] == "-" else re.search(r"\D", found)[0]
    orders = [(a, b, c)] if mark == "-" else [(c, b, a), (c, a, b)]  # day first, else month first
    for n, (year, month, day) in enumerate(orders):
        try:
            known = date(year, month, day)
        except ValueError:
            continue
        if not _FIRST_DAY <= known <= _LAST_DAY:
            return None
        days = (_LAST_DAY - _FIRST_DAY).days + 1
        new = _FIRST_DAY + timedelta(permute((known - _FIRST_DAY).days, days, key, "date"))
        if mark == "-":
            return new.isoformat()
        first, second = (new.day, new.month) if n == 0 else (new.month, new.day)
        return f"{first:02}{mark}{second:02}{mark}{new.year}"
    return None


def _email(found: str, key: bytes) -> str | None:
    """Letters stay letters and digits digits; the mail host and upper case stay."""
    name, _, host = found.rpartition("@")
    value, size = 0, 1
    for c in name.lower():
        if c.isascii() and c.isalnum():
            base = 10 if c.isdigit() else 26
            value, size = value * base + (int(c) if c.isdigit() else ord(c) - 97), size * base
    value = permute(value, size, key, "email") if size > 1 else value
    new = []
    for c in reversed(name):
        if c.isascii() and c.isalnum():
            value, rest = divmod(value, 10 if c.isdigit() else 26)
            letter = str(rest) if c.isdigit() else chr(97 + rest)
            c = letter.upper() if c.isupper() else letter
        new.append(c)
    return "".join(reversed(new)) + "@" + host


_PHONE = re.compile(
    r"""(?<![\w.+-])(?:
        \+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d{2,4}(?:[ .-]?\d{2,4}){1,4}  # with a country code
        | (?:1[ .-]?)?(?:\(\d{3}\)[ ]?|\d{3}[ .-])\d{3}[ .-]\d{4}            # 3, 3 and 4 digits
        | (?!\d{1,2}([ ./-])\d{1,2}\1\d{4}(?!\d)|\d{3}-\d\d-\d{4}(?!\d)     # no date, no social
          |(?:\d{1,3}\.){3}\d{1,3}(?!\.?\d))                               # security number or address
          (?!(?<=\d{4}[ ])0\d{3}[ ]\d{4}(?!\d))                             # nor the rest of fours
          (?:\(0\d{1,4}\)|0\d{1,4})(?:[ .-]\d{2,4}){2,4}                    # with a leading zero
    )(?![\w-])""",
    re.VERBOSE,
)

# What each kind looks like; its function returns null for values that prove invalid.
KINDS: list[tuple[str, re.Pattern, Callable[[str, bytes], str | None]]] = [
    ("email", re.compile(r"[A-Za-z0-9][\w.%+-]{0,63}@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"), _email),
    ("iban", _iban_pattern(), _iban),
    ("card", re.compile(r"(?<![\w.+-])(?:\d{13,19}|\d{4}([ -])\d{4}\1\d{4}\1\d{4}|\d{4}([ -])\d{6}\2\d{5})(?![\w-])"), _card),
    ("phone", _PHONE, _phone),
    ("address", re.compile(r"(?<![\w.+-])(?:\d{1,3}\.){3}\d{1,3}(?!\.?[\w-])"), _address),
    ("social", re.compile(r"(?<![\w.+-])\d{3}-\d{2}-\d{4}(?![\w-])"), _social),
    ("date", re.compile(r"(?<![\w.+/-])(?:\d{4}-\d{2}-\d{2}|\d{1,2}([./])\d{1,2}\3\d{4})(?:(?=T\d\d)|(?![\w/-]))".replace(r"\3", r"\1")), _date),
]
_DIGIT = re.compile(r"\d")


def pseudonymise(text: str, key: bytes) -> tuple[str, int]:
    """``text`` with pseudonyms for the personal data found, and how many were put in."""
    if "@" not in text and not _DIGIT.search(text):
        return text, 0
    # Pseudonyms are put in at the end, so that no kind sees those of another.
    spans: list[tuple[int, int, str]] = []
    covered = bytearray(len(text))
    for _, pattern, replace in KINDS:
        for match in pattern.finditer(text):
            begin, end = match.span("value" if "value" in pattern.groupindex else 0)
            if covered.find(1, begin, end) < 0:
                new = replace(text[begin:end], key)
                if new is not None:
                    spans.append((begin, end, new))
                    covered[begin:end] = b"\1" * (end - begin)
    out, done = [], 0
    for begin, end, new in sorted(spans):
        out += [text[done:begin], new]
        done = end
    return "".join(out) + text[done:], len(spans)


def pseudonymise_documents(
    docs: DataFrame, key: str, text_col: str = "text", count_col: str = "pseudonyms"
) -> DataFrame:
    """``docs`` with pseudonyms in ``text_col`` and their number in ``count_col``.

    Null texts stay null with a count of 0, as do empty ones; a column that
    already has the name ``count_col`` is replaced.  Rows are independent of
    each other: repeated rows give repeated results, whatever their ids.
    """
    if not key:
        raise ValueError("a key is needed")
    secret = key.encode()

    @F.pandas_udf("text string, found int")
    def replaced(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            rows = [(None, 0) if t is None else pseudonymise(t, secret) for t in texts]
            yield pd.DataFrame(rows, columns=["text", "found"])

    new = "_pseudonymised"
    while new in docs.columns:
        new += "_"
    kept = [c for c in docs.columns if c.lower() != count_col.lower()]
    return docs.withColumn(new, replaced(F.col(f"`{text_col}`").cast("string"))).select(
        *[F.col(f"{new}.text").alias(c) if c == text_col else F.col(f"`{c}`") for c in kept],
        F.col(f"{new}.found").alias(count_col),
    )
