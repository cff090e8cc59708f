"""Format-preserving pseudonyms for personal data.

Numbers, dates and addresses that pass the checks of their format are replaced by others of the same format.  The
replacement is a keyed permutation (a Feistel network over the format's values), so equal values get equal pseudonyms in
every document, different ones stay different, and whoever holds the key can restore the text.

========  =======================================================================  ==========================
kind      recognised if                                                            what stays
========  =======================================================================  ==========================
email     name@domain                                                              length, signs, top domain
account   IBAN of right length and checksum                                        country, letters, validity
card      13 to 19 digits with a right Luhn digit                                  length, signs, validity
phone     + and 8 to 15 digits, or (ddd) ddd-dddd                                  length, signs
address   four numbers up to 255 joined by dots                                    validity
date      a real day of 1900 to 2099: yyyy-mm-dd, dd.mm.yyyy or dd/mm/yyyy         format, validity
========  =======================================================================  ==========================
"""

from __future__ import annotations

import datetime as dt
import re
import secrets
from collections.abc import Callable
from hashlib import blake2b
from math import isqrt

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

ROUNDS = 8
_ROWS = 500
_PAIR = pa.struct([("text", pa.string()), ("replaced", pa.int32())])
KEY_SETTING = "starloom.pseudonyms.secret"
_EMAIL_HERE = re.compile(r"(?P<email>[\w.+%-]+@[\w-]+(?:\.[\w-]+)*\.[A-Za-z]{2,})")
_EMAIL = re.compile(rf"(?<![\w.+%-]){_EMAIL_HERE.pattern}")
_ACCOUNT = re.compile(r"\b(?P<account>[A-Z]{2}\d{2}(?: ?[A-Z0-9]){11,30})\b")
_ADDRESS = r"\d{1,3}(?:\.\d{1,3}){3}(?!\.?\d)"
_DATE = r"(?:\d{4}-\d\d-\d\d|\d\d\.\d\d\.\d{4}|\d\d/\d\d/\d{4})(?!\d)"
_LOCAL = r"\(\d{3}\)\ ?\d{3}-\d{4}"
# A blank within a number, which ends where another value follows.
_BLANK = rf"\ (?!{_ADDRESS}|{_DATE})"
_PHONE_BLANK = rf"{_BLANK}(?!{_LOCAL}|\d{{13}}|\d{{4}}(?:[ -]\d{{4}}){{3}}|\d{{4}}[ -]\d{{6}}[ -]\d{{5}})"
# Phones in a usual grouping are complete: what follows after a blank is another number.
_NUMBER = re.compile(rf"""(?<![\w.])(?:
    (?P<address>{_ADDRESS})
  | (?P<date>{_DATE})
  | (?P<card>\d(?:(?:{_BLANK}|-)?\d){{12,18}})(?!\d)
  | (?P<phone>
        \+(?:\d{{1,3}}[ .-]?\(\d{{3}}\)[ ]?\d{{3}}[ .-]?\d{{4}} | \d{{1,3}}[ .-]\d{{3}}[ .-]\d{{3}}[ .-]\d{{4}} | \d\d[ .-]\d(?:[ .-]\d\d){{4}}
           | \d{{2,3}}[ .-]\d\d[ .-]\d{{4}}[ .-]\d{{4}} | \d{{8,15}})(?![./-]?\(?\d)
      | \+\d(?:(?:{_PHONE_BLANK}|[./-])?\(?\d\)?){{7,14}}
      | {_LOCAL})(?!\d)
)(?!\w)""", re.VERBOSE | re.ASCII)
_CARD_ENDS = re.compile(r"(?<=\d{3})(?=[ -])|\Z")
_ACCOUNT_ENDS = re.compile(r"(?= )|\Z")
#: Characters of an IBAN by country.
_ACCOUNT_LENGTHS = {country: length for length, countries in {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT ST",
    26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV", 29: "BR EG PS QA UA", 30: "JO KW MU YE",
    31: "MT SC", 32: "LC", 33: "RU"}.items() for country in countries.split()}
_FIRST_DAY, _DAYS = dt.date(1900, 1, 1), (dt.date(2100, 1, 1) - dt.date(1900, 1, 1)).days


def permute(value: int, size: int, key: bytes, restore: bool = False) -> int:
    """A keyed permutation of the numbers below ``size``; ``restore`` undoes it.

    The number is split into two digits of a base near its root, which take turns being shifted by a keyed hash of
    the other one.  Results that are not below ``size`` go through again.
    """
    if size < 2:
        return value
    left_size = isqrt(size - 1) + 1
    right_size = -(-size // left_size)
    while True:
        right, left = divmod(value, left_size)
        for i in reversed(range(ROUNDS)) if restore else range(ROUNDS):
            other = right if i % 2 == 0 else left
            digest = blake2b(b"%d:%d:%x" % (size, i, other), key=key, digest_size=64).digest()
            shift = int.from_bytes(digest, "big") * (-1 if restore else 1)
            if i % 2 == 0:
                left = (left + shift) % left_size
            else:
                right = (right + shift) % right_size
        value = right * left_size + left
        if value < size:
            return value


def _signs(text: str, key: bytes, restore: bool) -> str:
    """Permute a text's ASCII letters and digits, each within its kind; other signs stay."""
    value, size, bases = 0, 1, []
    for c in text:
        kind = next((k for k in ("09", "az", "AZ") if k[0] <= c <= k[1]), None)
        bases.append(kind)
        if kind:
            base = ord(kind[1]) - ord(kind[0]) + 1
            value, size = value * base + ord(c) - ord(kind[0]), size * base
    value, out = permute(value, size, key, restore), []
    for c, kind in zip(reversed(text), reversed(bases), strict=True):
        if kind:
            value, digit = divmod(value, ord(kind[1]) - ord(kind[0]) + 1)
            c = chr(ord(kind[0]) + digit)
        out.append(c)
    return "".join(reversed(out))


def _digits_into(text: str, digits: str) -> str:
    """The text with its digits replaced in order."""
    left = iter(digits)
    return "".join(next(left) if "0" <= c <= "9" else c for c in text)


def _luhn_digit(payload: str) -> str:
    doubled = [int(d) * (2 - i % 2) for i, d in enumerate(reversed(payload))]
    return str(-sum(d // 10 + d % 10 for d in doubled) % 10)


def _card_end(text: str) -> int:
    """Where the first group ends that completes a card, 0 if none does."""
    for end in (m.start() for m in _CARD_ENDS.finditer(text)):
        digits = re.sub(r"\D", "", text[:end])
        if len(digits) >= 13 and _luhn_digit(digits[:-1]) == digits[-1]:
            return end
    return 0


def _card(text: str, key: bytes, restore: bool) -> str:
    payload = _signs(re.sub(r"\D", "", text)[:-1], key, restore)
    return _digits_into(text, payload + _luhn_digit(payload))


def _remainder(account: str) -> int:
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97


def _account_end(text: str) -> int:
    """Where the first group ends that completes an account of the country's length, 0 if none does."""
    for end in (m.start() for m in _ACCOUNT_ENDS.finditer(text)):
        plain = text[:end].replace(" ", "")
        if (len(plain) == _ACCOUNT_LENGTHS.get(plain[:2], max(15, len(plain))) and "02" <= plain[2:4] <= "98"
                and _remainder(plain) == 1):
            return end
    return 0


def _account(text: str, key: bytes, restore: bool) -> str:
    plain = text.replace(" ", "")
    digits = _signs(re.sub(r"\D", "", plain[4:]), key, restore)
    body = _digits_into(plain[4:], digits)
    checked = plain[:2] + f"{98 - _remainder(plain[:2] + '00' + body):02d}" + body
    return _digits_into(text, re.sub(r"\D", "", checked))


def _address(text: str, key: bytes, restore: bool) -> str:
    parts = [int(p) for p in text.split(".")]
    if max(parts) > 255:
        return text
    value = permute(int.from_bytes(bytes(parts), "big"), 1 << 32, key, restore)
    return ".".join(str(b) for b in value.to_bytes(4, "big"))


def _date(text: str, key: bytes, restore: bool) -> str:
    form = "%Y-%m-%d" if text[4] == "-" else f"%d{text[2]}%m{text[2]}%Y"
    try:
        day = (dt.datetime.strptime(text, form).date() - _FIRST_DAY).days
    except ValueError:
        return text
    if not 0 <= day < _DAYS:
        return text
    return (_FIRST_DAY + dt.timedelta(days=permute(day, _DAYS, key, restore))).strftime(form)


def _phone(text: str, key: bytes, restore: bool) -> str:
    return _signs(text, key, restore)


def _email(text: str, key: bytes, restore: bool) -> str:
    name, dot, top = text.rpartition(".")
    return _signs(name, key, restore) + dot + top


_KINDS: dict[str, Callable[[str, bytes, bool], str]] = {
    "email": _email, "account": _account, "address": _address, "date": _date, "card": _card, "phone": _phone}
_ENDS: dict[str, Callable[[str], int]] = {"account": _account_end, "card": _card_end}


def _next(pattern: re.Pattern, text: str, at: int, stop: int) -> re.Match | None:
    """The next match from ``at`` on.

    An e-mail address begins where a run of its characters does, or right behind another one.  Looking for one at
    every character of a long run would take time with the square of its length.
    """
    here = _EMAIL_HERE.match(text, at, stop) if pattern is _EMAIL else None
    return here or pattern.search(text, at, stop)


def pseudonymize_text(text: str | None, key: bytes, restore: bool = False) -> tuple[str | None, int]:
    """The text with its personal data replaced, and how many values were; null stays null.

    Accounts and cards end with the first group that makes them valid.  A pseudonym that would end earlier is
    replaced again, so that restoring finds the same values.
    """
    if not text:
        return text, 0
    found: list[tuple[int, int, str]] = []
    gaps = [(0, len(text))]
    for pattern in (_EMAIL, _ACCOUNT, _NUMBER) if "@" in text else (_ACCOUNT, _NUMBER):
        left = []
        for begin, stop in gaps:
            at = begin
            while m := _next(pattern, text, at, stop):
                kind = str(m.lastgroup)
                end_of = _ENDS.get(kind, len)
                size = end_of(m[0])
                if not size:
                    at = m.start() + 4 if kind == "account" else m.end()  # another account may begin within
                    continue
                own_key = blake2b(kind.encode(), key=key, digest_size=32).digest()
                new = _KINDS[kind](m[0][:size], own_key, restore)
                while kind in _ENDS and end_of(new) != size:
                    new = _KINDS[kind](new, own_key, restore)
                at = m.start() + size
                found.append((m.start(), at, new))
                left.append((begin, m.start()))
                begin = at
            left.append((begin, stop))
        gaps = left
    out, at, replaced = [], 0, 0
    for start, end, new in sorted(found):
        out += [text[at:start], new]
        replaced += new != text[start:end]
        at = end
    return "".join([*out, text[at:]]), replaced


def session_key(spark: SparkSession) -> bytes:
    """The secret key in the session's setting ``KEY_SETTING``.  A session without one draws a key, which the setting then holds.

    Keep the key to restore values, or to give equal values in later texts the same pseudonyms.
    """
    if not spark.conf.get(KEY_SETTING, ""):
        spark.conf.set(KEY_SETTING, secrets.token_hex(32))
    return spark.conf.get(KEY_SETTING).encode()


def pseudonymize(text: str | Column, key: bytes, restore: bool = False) -> Column:
    """``pseudonymize_text`` of a text column: a struct ``text``, ``replaced``."""
    @F.arrow_udf("text string, replaced int")
    def of(texts: pa.Array) -> pa.Array:
        # In small parts, so that few texts at a time are Python strings.
        parts = [pa.array([pseudonymize_text(t, key, restore) for t in texts[at:at + _ROWS].to_pylist()], _PAIR)
                 for at in range(0, len(texts), _ROWS)]
        return pa.concat_arrays(parts) if parts else pa.array([], _PAIR)

    return of(text)
