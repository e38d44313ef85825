"""Personal data in texts: patterns propose, checksums confirm, nearby words adjust the score.

Mail addresses, IP addresses, card numbers and phone numbers are found
wherever their pattern and check hold.  Bank accounts (IBAN) must pass their
mod-97 check and national insurance numbers need a word nearby that says what
they are, since their pattern alone also fits harmless text.
"""

from __future__ import annotations

import re
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

KINDS = ("email", "ip", "card", "phone", "iban", "ssn")
BASE_KINDS = KINDS[:4]

# A mail address is found from its @ sign: the part before it is read backwards from there.
_AT_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_PATTERNS = {
    # A match that starts inside a run of digits could as well have started at its first digit.
    "ip": re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}"),
    "card": re.compile(r"[0-9](?:[ -]?[0-9])++"),
    "phone": re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
    "ssn": re.compile(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])"),
}
# Looked for at every place, since capitals and digits before or after an account number fit the pattern too.
_IBAN = re.compile(r"\b(?=([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b))")
_IBAN_LENGTHS = {country: int(length) for length, countries in {
    "15": "NO", "16": "BE", "18": "DK FI FK FO GL NL SD", "19": "MK SI", "20": "AT BA EE KZ LT LU MN XK", "21": "CH HR LI LV",
    "22": "BG BH CR DE GB GE IE ME RS VA", "23": "AE GI IL IQ OM SO TL", "24": "AD CZ ES MD PK RO SA SE SK TN VG", "25": "LY PT ST",
    "26": "IS TR", "27": "BI DJ FR GR IT MC MR SM", "28": "AL AZ BY CY DO GT HN HU LB NI PL SV", "29": "BR EG PS QA UA",
    "30": "JO KW MU YE", "31": "MT SC", "32": "LC", "33": "RU",
}.items() for country in countries.split()}
# What a confirmed match scores by itself, and words (start of a word, lower case) that speak for a kind.
_SCORE = {"email": 0.9, "ip": 0.6, "card": 0.8, "phone": 0.7, "iban": 0.8, "ssn": 0.3}
_CONTEXT = {
    "email": ("mail", "contact", "kontakt", "correo", "courriel"), "ip": ("ip", "host", "server", "address"),
    "card": ("card", "visa", "credit", "karte", "carte", "tarjeta"), "phone": ("phone", "call", "tel", "mobil", "fax"),
    "iban": ("iban", "account", "bank", "konto", "compte", "cuenta"), "ssn": ("ssn", "social", "insurance", "security"),
}
_NEAR = 40  # characters on either side
_WORD = re.compile(r"[^\W\d_]+")
REPORTED_FROM = 0.5


class Span(NamedTuple):
    """A find, in characters of its text, end exclusive."""

    kind: str
    start: int
    end: int
    score: float


def luhn(digits: str) -> bool:
    """Whether the digits pass the Luhn checksum."""
    total = 0
    for place, digit in enumerate(map(int, reversed(digits))):
        total += digit if place % 2 == 0 else digit * 2 - 9 * (digit > 4)
    return total % 10 == 0


def mod97(iban: str) -> bool:
    """Whether an account number without spaces passes the mod-97 checksum."""
    return int("".join(str(int(c, 36)) for c in iban[4:] + iban[:4])) % 97 == 1


def _confirmed(kind: str, found: str) -> bool:
    if kind == "ip":
        return all(len(p) <= 3 and int(p) <= 255 for p in (part.lstrip("0") or "0" for part in found.split(".")))
    if kind == "ssn":
        return found[:3] not in ("000", "666") and found[0] != "9" and found[4:6] != "00" and found[7:] != "0000"
    digits = re.sub("[^0-9]", "", found)
    return 13 <= len(digits) <= 19 and luhn(digits) if kind == "card" else 9 <= len(digits) <= 15


def _mails(text: str) -> list[tuple[int, int]]:
    found, free = [], 0
    for match in _AT_DOMAIN.finditer(text):
        start = at = match.start()
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        if start < at:
            found.append((start, match.end()))
            free = match.end()
    return found


def _ibans(text: str) -> list[tuple[int, int]]:
    """Account numbers end where their country's do; for an unknown country, at the last word end that passes the check."""
    found, free = [], 0
    for match in _IBAN.finditer(text):
        if match.start() < free:
            continue
        length = _IBAN_LENGTHS.get(match[1][:2])
        ends = [m.end() for m in re.finditer(r"[A-Z0-9]+", match[1])]
        for end in reversed(ends):
            number = match[1][:end].replace(" ", "")
            if (len(number) == length if length else len(number) > 12) and mod97(number):
                free = match.start() + end
                found.append((match.start(), free))
                break
    return found


def _score(text: str, kind: str, start: int, end: int) -> float:
    near = f"{text[max(start - _NEAR, 0):start]} {text[end:end + _NEAR]}".lower()
    known = any(word.startswith(_CONTEXT[kind]) for word in _WORD.findall(near))
    return min(1.0, _SCORE[kind] + 0.3 * known)


def find(text: str | None) -> list[Span]:
    """All personal data in a text, by kind and place.  Null and empty texts hold none.

    Within a kind matches are the leftmost ones and do not overlap; one that
    fails its check is dropped.  Finds of different kinds may overlap.  Base
    kinds are reported whatever their score, the others from REPORTED_FROM on.
    """
    if not text:
        return []
    found = [("email", a, b) for a, b in _mails(text)]
    for kind in KINDS[1:]:
        if kind == "iban":
            found += [(kind, a, b) for a, b in _ibans(text)]
        else:
            found += [(kind, *m.span()) for m in _PATTERNS[kind].finditer(text) if _confirmed(kind, m[0])]
    spans = [Span(kind, a, b, _score(text, kind, a, b)) for kind, a, b in found]
    return [s for s in spans if s.kind in BASE_KINDS or s.score >= REPORTED_FROM]


def redact(text: str | None) -> str | None:
    """The text with every find replaced by its kind in angle brackets; overlapping finds become one."""
    spans = sorted(find(text), key=lambda s: (s.start, -s.end))
    if not spans:
        return text
    out, done = [], 0
    for span in spans:
        if span.start >= done:
            out += [text[done:span.start], f"<{span.kind.upper()}>"]
        done = max(done, span.end)
    return "".join(out) + text[done:]


def personal_data(text: Column) -> Column:
    """``find`` as a column: an array of (kind, start, end, score)."""

    @arrow_udf("array<struct<kind:string,start:int,end:int,score:double>>")
    def spans(texts: pa.Array) -> pa.Array:
        kind = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())])
        return pa.array([[s._asdict() for s in find(t.as_py())] for t in texts], pa.list_(kind))

    return spans(text)


def redacted(text: Column) -> Column:
    """``redact`` as a column; null stays null."""

    @arrow_udf("string")
    def clean(texts: pa.Array) -> pa.Array:
        return pa.array([redact(t.as_py()) for t in texts], pa.string())

    return clean(text)


def find_personal_data(documents: DataFrame) -> DataFrame:
    """``doc_id`` and ``found`` (array of kind, start, end, score) of every document; reads no other column but ``text``."""
    return documents.select("doc_id", personal_data(F.col("text")).alias("found"))


def personal_data_summary(found: DataFrame) -> DataFrame:
    """Counts per base kind, and the finds as text ``kind:start:end``: a digest of the base kinds, and all of them."""
    written = lambda spans: F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id",
        *[count(kind).alias(f"n_{kind}") for kind in BASE_KINDS],
        F.sha2(written(F.filter("found", lambda s: s["kind"].isin(*BASE_KINDS))), 256).alias("base_sha256"),
        written(F.col("found")).alias("spans"),
    )
