"""Near-duplicates: components equal those of comparing every pair."""

from __future__ import annotations

import random

import numpy as np

from moodtide.llm import near_duplicates
from moodtide.llm.components import connected_components
from moodtide.llm.shingles import WordHashes, shingle_set
from tests.llm.odd_rows import ODD, frame


def plain_set(text: str | None) -> set:
    words = "".join(c.lower() if c.isascii() else c for c in text or "").split(" ")
    words = [w for w in words if w]
    return {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def expected(texts: dict[int, str]) -> dict[int, tuple[int, int]]:
    sets = {k: plain_set(t) for k, t in texts.items()}
    parent = {k: k for k in texts}

    def root(k: int) -> int:
        while parent[k] != k:
            k = parent[k]
        return k

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((root(a), root(b)))
                parent[high] = low
    return {k: (len(sets[k]), root(k)) for k in texts}


def edited_texts(seed: int, groups: int) -> dict[int, str]:
    """Texts of many lengths with copies that change, drop or add a few words."""
    rng, texts = random.Random(seed), {}
    for _ in range(groups):
        base = [f"w{rng.randrange(5000)}" for _ in range(rng.choice([1, 3, 5, 6, 8, 9, 10, 12, 15, 20, 30, 45, 70, 150, 400]))]
        for _ in range(rng.choice([1, 2, 4, 9])):
            words = list(base)
            for _ in range(rng.randrange(1 + len(words) // 25 + (len(words) > 8))):
                at = rng.randrange(len(words))
                words[at:at + 1] = rng.choice([[], ["new" + str(rng.randrange(99))], [words[at].upper(), "more"]])
            texts[rng.randrange(10**9)] = " ".join(words)
    return texts


def test_similar_sets_share_a_signature():
    hashes, texts = WordHashes(), list(edited_texts(3, 250).values())
    sets = [shingle_set(t, hashes) for t in texts]
    rng, keys = random.Random(4), []
    for s in sets:  # each set leaves out as many as it may
        bands = near_duplicates.signatures(s, 80) if len(s) else []
        keys.append({k for signed, room in bands for k in rng.sample(signed.tolist(), len(signed) - room)})
    similar = 0
    for i, a in enumerate(sets):
        for j in range(i):
            common = len(np.intersect1d(a, sets[j]))
            if common and 100 * common >= 80 * (len(a) + len(sets[j]) - common):
                similar += 1
                assert keys[i] & keys[j], (texts[i][:80], texts[j][:80])
    assert similar > 300


def test_components_equal_all_pairs(spark):
    texts = edited_texts(11, 120)
    rows = near_duplicates.near_duplicate_groups(frame(spark, texts)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == expected(texts)


def test_odd_rows_and_representatives(spark):
    docs = frame(spark, ODD)
    rows = near_duplicates.near_duplicate_groups(docs).collect()
    assert len(rows) == len(ODD)
    assert all(r.component_id == r.doc_id for r in rows)
    kept = near_duplicates.keep_representatives(frame(spark, {8: "one two three", 9: "One two three", 10: None}))
    assert sorted(r.doc_id for r in kept.collect()) == [8, 10]
    assert near_duplicates.near_duplicate_groups(docs.limit(0)).collect() == []


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(k, k + 1) for k in range(60)] + [(100, 200), (300, 200)], "a long, b long")
    found = {r.node: r.component for r in connected_components(edges).collect()}
    assert found == {k: 0 for k in range(61)} | {100: 100, 200: 100, 300: 100}


def test_large_family_of_edits(spark):
    """Edits of one text that are mostly unlike each other: few pairs are compared, no link is lost."""
    rng = random.Random(5)
    base, texts = [f"w{k}" for k in range(140)], {}
    for doc_id in range(260):
        words = list(base) if doc_id % 5 or not doc_id else texts[rng.randrange(doc_id)].split()
        for at in rng.sample(range(100), rng.choice([1, 3, 5, 7])):
            words[at] = f"e{rng.randrange(10**6)}"
        texts[doc_id] = " ".join(words)
    rows = near_duplicates.near_duplicate_groups(frame(spark, texts)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == expected(texts)
