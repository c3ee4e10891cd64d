"""Packing: pieces rebuild every document's ids, sequences are full, cuts cost the least."""

from __future__ import annotations

import os
import random

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from moodtide.llm import packing, word_tokens
from tests.llm.odd_rows import ODD, frame


def rebuilt(rows: list) -> tuple[dict, dict]:
    docs, sequences = {}, {}
    for r in rows:
        docs.setdefault(r.doc_id, []).append((r.start, r.length, r.ids, r.doc_tokens))
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    return docs, sequences


def test_pieces_rebuild_documents(spark):
    rng = random.Random(1)
    texts = {k: " ".join(rng.choice(["word", "Längere", "x.", "Ende!", "7,5"]) for _ in range(rng.choice([0, 1, 30, 900, 9000]))) for k in range(90)}
    rows = packing.pack_documents(frame(spark, texts)).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    docs, sequences = rebuilt(rows)
    assert set(docs) == set(texts)
    for k, text in texts.items():
        ids = np.array(tokenizer.encode(text, add_special_tokens=False).ids + [1], "<u4")
        pieces = sorted(docs[k])
        assert [p[0] for p in pieces] == np.cumsum([0] + [p[1] for p in pieces[:-1]]).tolist()
        assert b"".join(bytes(p[2]) for p in pieces) == ids.tobytes()
        assert {p[3] for p in pieces} == {len(ids)}
    padding = 0
    for pieces in sequences.values():
        pieces.sort()
        length = sum(n for _, n in pieces)
        assert [o for o, _ in pieces] == np.cumsum([0] + [n for _, n in pieces[:-1]]).tolist() and length <= 2048
        padding += 0 if length & (length - 1) == 0 else 2048 - length
    assert padding < 0.01 * sum(r.length for r in rows)


def test_cuts_cost_no_more_than_any_others():
    rng = random.Random(2)
    for _ in range(60):
        points = [0, *sorted(rng.sample(range(1, 60), 11))]
        points = [p for k, p in enumerate(points)]
        costs = [0] + [rng.choice([0, 2]) for _ in points[1:]]
        if max(b - a for a, b in zip(points, points[1:])) > 16:
            continue

        def least(i: int) -> float:
            """Least cost of what comes after point i; the rest that fits one sequence is free."""
            if points[-1] - points[i] <= 16:
                return 0
            return min(16 - (points[j] - points[i]) + costs[j] + least(j) for j in range(i + 1, len(points)) if points[j] - points[i] <= 16)

        cuts = packing.best_cuts(points, costs, 16)
        cost = sum(16 - (b - a) + costs[points.index(b)] for a, b in zip(cuts, cuts[1:]))
        assert points[-1] - cuts[-1] <= 16 and cost <= least(0)


def test_odd_rows_and_empty_table(spark):
    docs = frame(spark, ODD)
    rows = packing.pack_documents(docs).collect()
    assert {r.doc_id: r.doc_tokens for r in rows if r.doc_id in (1, 2, 3)} == {1: 1, 2: 1, 3: 1}
    assert sum(r.length for r in rows if r.doc_id == 5) == 40_001
    assert packing.pack_documents(docs.limit(0)).collect() == []


def test_batches_are_encoded_in_parts(monkeypatch):
    monkeypatch.setattr(word_tokens, "PART_BYTES", 100)
    texts = ["x" * n for n in (0, 30, 80, 500, 0, 10, 95)] + [None, "y"]
    batch = pa.RecordBatch.from_arrays([pa.array(texts)], ["text"])
    parts = [part.column(0).to_pylist() for part in word_tokens.in_parts(batch, 0)]
    assert sum(parts, []) == texts and len(parts) > 3
    assert list(word_tokens.in_parts(batch.slice(0, 0), 0)) == []
