"""Language identification: accuracy on texts that training never saw, and rejection."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from moodtide.llm import language_id
from tests.llm.odd_rows import ODD, frame

SYLLABLES = {"xx": ("tion", "the", "ing", "an", "er"), "yy": ("que", "los", "ñar", "ado", "ie"), "zz": ("sch", "ein", "ung", "über", "ge")}


def sample(rng: random.Random, lang: str, words: int) -> str:
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3))) for _ in range(words))


def test_held_out_accuracy_and_rejection(spark):
    rng = random.Random(5)
    frames = [frame(spark, {1000 * k + j: sample(rng, lang, rng.randint(3, 80)) for j in range(100)}, lang)
              for k, lang in enumerate(SYLLABLES)]
    docs = frames[0].union(frames[1]).union(frames[2])
    model = language_id.train(docs.where("doc_id % 2 = 0"))
    assert model.languages == ("xx", "yy", "zz")
    found = {r.doc_id: r for r in language_id.predict(docs.where("doc_id % 2 = 1"), model).collect()}
    right = sum(r.lang_pred == list(SYLLABLES)[k // 1000] for k, r in found.items())
    assert right / len(found) > 0.97
    assert all(0 <= r.score <= 1 for r in found.values())
    kept = language_id.keep_recognised(docs.union(frame(spark, ODD, None)), model)
    assert kept.columns == docs.columns
    assert kept.where("lang is not null").count() > 290
    assert not {1, 2, 3, 6} & {r.doc_id for r in kept.where("lang is null").collect()}


def test_odd_rows_and_no_labels(spark):
    docs = frame(spark, ODD, None)
    rows = language_id.predict(docs, language_id.train(docs)).collect()
    assert len(rows) == len(ODD)
    assert {r.lang_pred for r in rows} == {"und"}


def test_long_texts_are_hashed_whole(monkeypatch):
    text = "abc déf " * 500
    whole = language_id.bucket_counts(text)
    monkeypatch.setattr(language_id, "BLOCK", 64)
    assert (language_id.bucket_counts(text) == whole).all()


def test_copies_of_one_text_do_not_crowd_out_the_others(spark):
    rng = random.Random(9)
    texts = {1000 * k + j: (sample(rng, lang, 30), lang) for k, lang in enumerate(SYLLABLES) for j in range(60)}
    rows = spark.createDataFrame([(k, t, lang) for k, (t, lang) in texts.items()], "doc_id long, text string, lang string")
    first = rows.orderBy(F.xxhash64("text")).first()  # the text that is chosen before all others
    copies = spark.range(5000).select((F.col("id") + 10_000).alias("doc_id"), F.lit(first.text).alias("text"), F.lit(first.lang).alias("lang"))
    plain, crowded = (language_id.train(docs, sample_rows=120) for docs in (rows, rows.union(copies)))
    assert crowded.languages == ("xx", "yy", "zz")
    assert (plain.weights == crowded.weights).all()
    found = {r.doc_id: r.lang_pred for r in language_id.predict(rows, crowded).collect()}
    assert sum(found[k] == lang for k, (_, lang) in texts.items()) > 0.97 * len(texts)
