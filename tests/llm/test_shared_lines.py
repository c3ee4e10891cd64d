"""Line de-duplication: equal to looking up every line in every other document."""

from __future__ import annotations

import random
import re

from moodtide.llm import shared_lines
from tests.llm.odd_rows import ODD, frame

EDGE = re.compile(r"^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$")


def plain_key(line: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), EDGE.sub("", line))


def plain_result(texts: dict[int, str], min_chars: int, min_documents: int) -> dict[int, tuple]:
    holders: dict[str, set[int]] = {}
    for k, text in texts.items():
        for line in text.split("\n"):
            holders.setdefault(plain_key(line), set()).add(k)
    shared = {key: max(ids) for key, ids in holders.items() if len(key) >= min_chars and len(ids) >= min_documents}
    result = {}
    for k, text in texts.items():
        lines = text.split("\n")
        kept = [line for line in lines if shared.get(plain_key(line), k) == k]
        result[k] = len(lines), len(lines) - len(kept), "\n".join(kept)
    return result


def test_equals_plain_lookup(spark):
    rng = random.Random(8)
    pool = ["É" * 40, "é" * 40, "A" * 39, "x" * 39 + " ", "Same Line " * 5, "same line " * 5, "\tsame line " * 5 + "\x0b", "", " ",
            *(f"notice {k} " * 6 for k in range(20))]
    texts = {k: "\n".join(rng.choices(pool, k=rng.randint(0, 12))) for k in range(60)}
    rows = shared_lines.drop_shared_lines(frame(spark, texts)).collect()
    found = {r.doc_id: (r.n_lines, r.n_dropped, r.kept_text) for r in rows}
    assert found == plain_result(texts, 40, 5)
    assert sum(r.n_dropped for r in rows) > 100


def test_threshold_counts_documents_not_lines(spark):
    line = "a line that is long enough to be compared with others"
    texts = {1: f"{line}\n" * 9, 2: line, 3: line, 4: f"{line}\n{line}"}
    four = shared_lines.drop_shared_lines(frame(spark, texts))
    assert {r.n_dropped for r in four.collect()} == {0}
    five = shared_lines.drop_shared_lines(frame(spark, {**texts, 5: line.upper()}))
    assert {r.doc_id: r.n_dropped for r in five.collect()} == {1: 9, 2: 1, 3: 1, 4: 2, 5: 0}


def test_odd_rows_and_empty_table(spark):
    line = "another line that is long enough to be compared with others"
    repeated = [(k, line) for k in (20, 20, 20, 21, 22)]  # three documents, one of them three times
    docs = frame(spark, ODD + repeated + [(None, f"x\n{line}")])
    rows = shared_lines.drop_shared_lines(docs).collect()
    assert len(rows) == len(ODD) + 6
    assert {r.n_dropped for r in rows} == {0}
    assert {r.doc_id: (r.n_lines, r.kept_text) for r in rows if r.doc_id in (1, 2)} == {1: (1, ""), 2: (1, "")}
    more = shared_lines.drop_shared_lines(docs.union(frame(spark, {30: line, 31: line}))).collect()
    assert sorted((r.doc_id or 0, r.kept_text) for r in more if r.n_dropped) == [(0, "x"), *[(k, "") for k in (20, 20, 20, 21, 22, 30)]]
    assert shared_lines.drop_shared_lines(docs.limit(0)).collect() == []


def test_very_long_text_loses_lines_in_one_pass(spark):
    lines = [f"line number {k} of a text that has very many of them" for k in range(30_000)]
    texts = {k: "\n".join(lines[::2]) for k in range(5)} | {9: "\n".join(lines)}
    rows = {r.doc_id: r for r in shared_lines.drop_shared_lines(frame(spark, texts)).collect()}
    assert {k: r.n_dropped for k, r in rows.items()} == {**dict.fromkeys(range(5), 15_000), 9: 0}
