"""Personal data in texts: patterns propose spans, checksums confirm them, context adjusts a score.

``find_personal_data`` returns every span of four plain kinds (email, ip, card, phone) that passes
its check, whatever its score, and spans of two riskier kinds (iban, national_id) only when
their score reaches ``min_score``.  Each pattern runs in time linear in the text's length.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone", "iban", "national_id")

SPANS = "array<struct<kind:string,start:int,end:int,score:double>>"

LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match always begins where its digit run begins, so later starts in a run are not tried.
ADDRESS = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
DIGIT_GROUPS = re.compile(r"[0-9]++(?:[ -][0-9]++)*+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
IBAN_START = re.compile(r"(?<![A-Za-z0-9])([A-Z]{2})[0-9]{2}")
IBAN_COUNTRIES = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
}
# What follows the check digits: groups of four up to the country's length, so that no later word is taken in.
IBAN_REST = {country: re.compile(rf"(?: ?[A-Z0-9]{{4}}){{{length // 4 - 1}}}" + (rf" ?[A-Z0-9]{{{length % 4}}}" if length % 4 else "") + "(?![A-Za-z0-9])")
             for length, countries in IBAN_COUNTRIES.items() for country in countries.split()}
NATIONAL_ID = re.compile(r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])")

# Score of a confirmed span without context, and words near a span that raise it.
BASE_SCORE = {"email": 0.9, "ip": 0.6, "card": 0.8, "phone": 0.7, "iban": 0.9, "national_id": 0.3}
CONTEXT_WORDS = {
    "email": ("mail", "contact", "write to"),
    "ip": ("ip", "address", "host", "server", "client"),
    "card": ("card", "visa", "mastercard", "credit", "debit", "payment"),
    "phone": ("phone", "tel", "call", "mobile", "fax"),
    "iban": ("iban", "account", "bank", "transfer"),
    "national_id": ("ssn", "social security", "taxpayer", "national id"),
}
CONTEXT = {kind: re.compile(r"\b(?:" + "|".join(words) + r")", re.I | re.A) for kind, words in CONTEXT_WORDS.items()}
CONTEXT_CHARS = 48
CONTEXT_BOOST = 0.35


def luhn_valid(digits: str) -> bool:
    total = 0
    for k, digit in enumerate(map(int, reversed(digits))):
        total += digit if k % 2 == 0 else (2 * digit - 9 if digit > 4 else 2 * digit)
    return total % 10 == 0


def mod97_valid(iban: str) -> bool:
    """ISO 13616: country and check digits go last, letters count from 10, the rest by 97 is 1."""
    compact = iban.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in compact[4:] + compact[:4])) % 97 == 1


def only_digits(span: str) -> str:
    return "".join(filter(str.isdigit, span))


def email_spans(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost, non-overlapping addresses, found from each ``@`` outwards."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in LOCAL_PART:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            free = domain.end()
            yield start, free
        at = text.find("@", at + 1)


def base_spans(text: str) -> Iterator[tuple[str, int, int]]:
    for start, end in email_spans(text):
        yield "email", start, end
    for m in ADDRESS.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split(".")):
            yield "ip", m.start(), m.end()
    for m in DIGIT_GROUPS.finditer(text):
        if m.end() - m.start() >= 12 and 12 <= len(digits := only_digits(m[0])) <= 19 and luhn_valid(digits):
            yield "card", m.start(), m.end()
    for m in PHONE.finditer(text):
        if 9 <= len(only_digits(m[0])) <= 15:
            yield "phone", m.start(), m.end()


def checked_spans(text: str) -> Iterator[tuple[str, int, int]]:
    for m in IBAN_START.finditer(text):
        rest = IBAN_REST[m[1]].match(text, m.end()) if m[1] in IBAN_REST else None
        if rest and mod97_valid(m[0] + rest[0]):
            yield "iban", m.start(), rest.end()
    for m in NATIONAL_ID.finditer(text):
        yield "national_id", m.start(), m.end()


def span_score(text: str, kind: str, start: int, end: int) -> float:
    near = text[max(0, start - CONTEXT_CHARS):start] + "\n" + text[end:end + CONTEXT_CHARS]
    return min(1.0, BASE_SCORE[kind] + CONTEXT_BOOST * bool(CONTEXT[kind].search(near)))


def spans_of(text: str, min_score: float) -> list[dict]:
    found = [(start, KINDS.index(kind), end, span_score(text, kind, start, end)) for kind, start, end in base_spans(text)]
    found += [(start, KINDS.index(kind), end, score) for kind, start, end in checked_spans(text)
              if (score := span_score(text, kind, start, end)) >= min_score]
    return [{"kind": KINDS[k], "start": start, "end": end, "score": score} for start, k, end, score in sorted(found)]


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       min_score: float = 0.6) -> DataFrame:
    """One row per input row: its id and ``spans`` (kind, start, end, score), by start and kind.

    Positions are code points, ends exclusive.  A null or empty text has no spans; repeated rows
    each get their own result.
    """
    span = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [spans_of(text.as_py() or "", min_score) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(span))], ["id", "spans"])

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(scan, f"id long, spans {SPANS}").withColumnRenamed("id", id_col)


