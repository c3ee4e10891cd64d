"""Quality rules: measures equal a plain count; lines that many documents share deplete them."""

from __future__ import annotations

import re

import pytest

from moodtide.llm import line_quality
from tests.llm.odd_rows import ODD, frame


def plain_measures(text: str) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[k:k + 3]) for k in range(len(words) - 2)]
    inside = {k + j for k, w in enumerate(windows) if windows.count(w) > 1 for j in range(3)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(inside))


def test_measures_equal_plain_counts(spark):
    texts = {1: "a b c d a b c # <x>\nsame\nsame\n \n \nx", 2: "a a a a a", 3: "é é b\vb\fb", 4: "", 5: "one two"}
    rows = line_quality.score_quality(frame(spark, texts)).collect()
    assert {r.doc_id: tuple(r[m] for m in line_quality.MEASURES) for r in rows} == {k: plain_measures(t) for k, t in texts.items()}


def body(k: int) -> str:
    return " ".join(f"w{k}x{chr(97 + j % 26)}{chr(97 + j // 26)}" for j in range(60))


@pytest.mark.parametrize("max_sent_lines", [0, 1000])
def test_common_lines_deplete_documents_but_copies_do_not(spark, max_sent_lines):
    notice = " ".join("notice" + chr(97 + k % 26) + chr(97 + k // 26) for k in range(200))
    shared = {k: notice + f"\nonly {body(k)[:12]}" for k in range(12)}
    copies = {k: body(1000) for k in range(100, 130)}
    own = {k: body(k) for k in range(200, 205)}
    long_enough = {300: notice + "\n" + "\n".join(body(k) for k in range(3000, 3010))}
    rows = line_quality.score_quality(frame(spark, {**shared, **copies, **own, **long_enough}), max_documents=10,
                                      max_sent_lines=max_sent_lines).collect()
    assert {r.doc_id for r in rows if not r.kept} == set(shared)
    assert {r.removed_words for r in rows if r.doc_id in long_enough} == {200}
    texts = {**shared, **copies, **own, **long_enough}
    assert {r.doc_id: r.clean_text for r in rows} == {k: t.removeprefix(notice + "\n") for k, t in texts.items()}


def test_odd_rows_and_empty_table(spark):
    docs = frame(spark, ODD, source=None)
    rows = line_quality.score_quality(docs).collect()
    assert len(rows) == len(ODD)
    assert not any(r.kept for r in rows)  # short, empty or one word over and over
    assert line_quality.score_quality(docs.limit(0)).collect() == []
