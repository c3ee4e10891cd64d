"""Personal data: the plain kinds equal direct regular expressions; riskier kinds need their checks."""

from __future__ import annotations

import re

from moodtide.llm import personal_data
from tests.llm.odd_rows import ODD, frame

# All values below are made up for the tests.
CASES = [
    "mail a.b@x.example.com, and c@d no; e@f.g.h@i.j",
    "from 10.0.0.1 and 300.1.1.1 or 1.2.3.4.5.6.7.8 and 1.2.3",
    "cards 4111 1111 1111 1111 and 4111111111111112 and 378282246310005",
    "call +1 (555) 010-0199 now, +12, +49 30 1234567 890 12 345 6789",
    "\U0001f600 é a@b.co +1 555 010 0199 4111-1111-1111-1111",
    "x" * 30_000 + "@" + "y." * 10 + "z",
]


def direct(text: str) -> list[tuple[int, int, int]]:
    found = []
    for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text):
        found.append((m.start(), 0, m.end()))
    for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text):
        if all(int(x) <= 255 for x in m[0].split(".")):
            found.append((m.start(), 1, m.end()))
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = re.sub("[^0-9]", "", m[0])
        checks = sum(sum(divmod(int(d) * (1 + k % 2), 10)) for k, d in enumerate(digits[::-1]))
        if 12 <= len(digits) <= 19 and checks % 10 == 0:
            found.append((m.start(), 2, m.end()))
    for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text):
        if 9 <= len(re.sub("[^0-9]", "", m[0])) <= 15:
            found.append((m.start(), 3, m.end()))
    return sorted(found)


def test_plain_kinds_equal_direct_patterns():
    for text in CASES:
        spans = [(s, personal_data.KINDS.index(kind), e) for kind, s, e in personal_data.base_spans(text)]
        assert sorted(spans) == direct(text), text[:60]


def test_checksums_and_context_decide_on_riskier_kinds():
    kinds = lambda text: [s["kind"] for s in personal_data.spans_of(text, 0.6)]
    assert kinds("account DE89 3704 0044 0532 0130 00 please") == ["iban"]
    assert kinds("account DE88 3704 0044 0532 0130 00 please") == []
    assert kinds("her SSN is 123-45-6789.") == ["national_id"]
    assert kinds("part no 123-45-6789.") == []


def test_iban_ends_at_its_country_length():
    # Published sample numbers, no real accounts.
    for iban in ("ES91 2100 0418 4502 0005 1332", "AT61 1904 3002 3457 3201", "BE68 5390 0754 7034", "PL61 1090 1014 0000 0712 1981 2874",
                 "DE89 3704 0044 0532 0130 00", "NO93 8601 1117 947", "GB29NWBK60161331926819", "FR14 2004 1010 0505 0001 3M02 606"):
        for after in ("", " BIC ABCD", " SWIFT", " A", ", NOW"):
            assert list(personal_data.checked_spans(f"DE12 {iban}{after}")) == [("iban", 5, 5 + len(iban))], (iban, after)


def test_odd_rows_and_empty_table(spark):
    docs = frame(spark, [*ODD, (9, "a@b.co")])
    rows = personal_data.find_personal_data(docs).collect()
    assert len(rows) == len(ODD) + 1
    assert {r.doc_id: len(r.spans) for r in rows if r.spans} == {9: 1}
    assert personal_data.find_personal_data(docs.limit(0)).collect() == []
