"""Fill-in-the-middle examples: cuts as by plain line counting, and an exact way back."""

from __future__ import annotations

import hashlib
import random
import re

from pyspark.sql import functions as F

from moodtide.llm import fill_in_middle
from tests.llm.odd_rows import ODD, frame


def plain_example(doc_id: int, text: str, seed: int = 7) -> tuple:
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()
    h = [int(digest[k:k + 8], 16) for k in range(0, 32, 8)]
    if not text or re.search("<[PSM]>", text):
        return len(lines), "plain", None, None, text
    a, b = sorted(x % (len(lines) + 1) for x in h[:2])
    prefix, middle, suffix = "".join(lines[:a]), "".join(lines[a:b]), "".join(lines[b:])
    if h[3] % 100 < 50:
        return len(lines), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(lines), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def random_text(rng: random.Random) -> str:
    return "".join(rng.choices(["word ", "é", "\U0001f600", "\n", "\n\n", "<", "P>", ">", "some more text, ", "<S"], k=rng.randint(0, 900)))


def test_equals_plain_cuts_and_restores(spark):
    rng = random.Random(6)
    texts = {k: random_text(rng) for k in range(200)} | {k: "one\ntwo <M> three" for k in (500, 501)} | {600: "\n", 601: "x", 602: "x\n"}
    texts |= {k: re.sub("P|S", "", random_text(rng)) for k in range(700, 900)}
    found = fill_in_middle.fill_in_middle(frame(spark, texts)).withColumn(
        "restored", fill_in_middle.restored_text(F.col("output"), F.col("form")))
    rows = {r.doc_id: r for r in found.collect()}
    assert {k: tuple(r)[1:6] for k, r in rows.items()} == {k: plain_example(k, text) for k, text in texts.items()}
    assert {k: r.restored for k, r in rows.items()} == texts
    assert {r.form for r in rows.values()} == {"plain", "psm", "spm"}


def test_a_share_of_the_texts_can_stay_plain(spark):
    rows = fill_in_middle.fill_in_middle(frame(spark, {k: "a\nb\nc" for k in range(300)}), percent=40, suffix_first=0).collect()
    assert 80 < sum(r.form == "psm" for r in rows) < 160
    assert {r.form for r in rows} == {"plain", "psm"}


def test_shared_passages_share_chunks(monkeypatch):
    rng = random.Random(2)
    passage = " ".join(f"w{rng.randint(0, 10**6)}" for _ in range(4000)).encode()

    def chunks(data: bytes) -> list[bytes]:
        ends = fill_in_middle.chunk_ends(data)
        assert ends[-1] == len(data)
        return [data[start:end] for start, end in zip([0, *ends], ends)]

    whole = chunks(passage)
    assert len(whole) > 10
    assert len(set(whole) & set(chunks(b"another beginning " + passage))) >= len(whole) - 2
    monkeypatch.setattr(fill_in_middle, "LONGEST_CHUNK", 4096)
    assert {len(chunk) for chunk in chunks(b"a" * 10_000)} == {4096, 1808}
    assert len(set(whole) & set(chunks(passage))) >= len(whole) - 3


def test_markers_across_chunks_are_seen(monkeypatch):
    monkeypatch.setattr(fill_in_middle, "chunk_ends", lambda data: list(range(1, len(data) + 1)))
    summaries = fill_in_middle.ChunkSummaries()
    assert fill_in_middle.LineIndex(b"a <S> b", summaries).marked
    assert not fill_in_middle.LineIndex(b"a <S > <P M> b", summaries).marked


def test_remembered_chunks_are_bounded(monkeypatch):
    monkeypatch.setattr(fill_in_middle, "CACHED_BYTES", 100)
    summaries = fill_in_middle.ChunkSummaries()
    for k in range(50):
        assert summaries[b"%030d" % k].chars == 30
        assert sum(map(len, summaries)) <= 100


def test_odd_rows_and_empty_table(spark):
    docs = frame(spark, ODD)
    rows = fill_in_middle.fill_in_middle(docs).collect()
    assert len(rows) == len(ODD)
    assert {r.doc_id: (r.n_lines, r.form, r.output) for r in rows if r.doc_id in (1, 2)} == {1: (0, "plain", ""), 2: (0, "plain", "")}
    assert fill_in_middle.fill_in_middle(docs.limit(0)).collect() == []
