"""Benchmark leaks: whole and lightly reworded passages are found, other texts are left alone."""

from __future__ import annotations

import random

from moodtide.llm import latent_leaks
from tests.llm.odd_rows import ODD, frame


def prose(rng: random.Random, words: int) -> list[str]:
    """Made-up words with a few very common ones."""
    return [rng.choice(["the", "of", "and"]) if rng.random() < 0.3 else "".join(rng.choices(["ka", "lo", "mi", "ren", "sto", "ve"], k=3)) for _ in range(words)]


def test_leaks_and_clean_texts(spark):
    rng = random.Random(8)
    items = {k: prose(rng, rng.randint(18, 60)) for k in range(30)}
    texts, expected = {k: " ".join(prose(rng, 400)) for k in range(200)}, set()
    for k in range(60):
        words, item = prose(rng, rng.choice([0, 40, 900])), list(items[k % 30])
        if k >= 30:  # reworded: one word in ten replaced
            for at in rng.sample(range(len(item)), len(item) // 10):
                item[at] = "other"
        at = rng.randint(0, len(words))
        texts[1000 + k] = " ".join([*words[:at], *item, *words[at:]]).upper()
        expected.add((1000 + k, k % 30))
    benchmark = spark.createDataFrame([(k, " ".join(w) + ".") for k, w in items.items()] + [(99, None), (98, "")], "item_id long, text string")
    docs = frame(spark, [*texts.items(), *ODD])
    found = {(r.doc_id, r.item_id) for r in latent_leaks.find_leaks(docs, benchmark).collect()}
    assert found == expected
    kept = latent_leaks.drop_leaks(docs, benchmark)
    assert kept.columns == docs.columns
    assert kept.count() == 200 + len(ODD)


def test_upper_case_copy_of_accented_words(spark):
    item = "Été où élève naïve Straße señor größe çà également État déjà créé Ñandú über forêt âgé"
    rng = random.Random(4)
    docs = frame(spark, {1: " ".join([*prose(rng, 60), item.upper(), *prose(rng, 60)]), 2: " ".join(prose(rng, 120))})
    benchmark = spark.createDataFrame([(7, item)], "item_id long, text string")
    assert [tuple(r) for r in latent_leaks.find_leaks(docs, benchmark).collect()] == [(1, 7, 1.0)]
    assert [r.doc_id for r in latent_leaks.drop_leaks(docs, benchmark).collect()] == [2]


def test_common_subsequence_equals_table():
    import numpy as np

    rng = random.Random(1)
    for _ in range(200):
        a, b = ([rng.randrange(5) for _ in range(rng.randint(1, 12))] for _ in range(2))
        table = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                table[i + 1][j + 1] = table[i][j] + 1 if x == y else max(table[i][j + 1], table[i + 1][j])
        assert latent_leaks.common_subsequence(np.array(a), np.array(b)) == table[-1][-1]


def test_empty_tables(spark):
    benchmark = spark.createDataFrame([(1, "one two three four five")], "item_id long, text string")
    docs = frame(spark, ODD)
    assert latent_leaks.find_leaks(docs.limit(0), benchmark).collect() == []
    assert latent_leaks.find_leaks(docs, benchmark.limit(0)).collect() == []
    assert latent_leaks.drop_leaks(docs, benchmark.limit(0)).count() == len(ODD)
