"""Golden cases for text cleaning and lexicon scoring, on rows built here (including odd ones)."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from moodtide.functions import text as T
from moodtide.functions.lookup import drop_listed, replace_mapped
from moodtide.functions.times import parse_post_time
from moodtide.operators.sentiment import score_tokens

TOKEN_CASES = [
    ("RT @desk_1: Apple is GREAT! https://t.co/a1", ["apple", "is", "great"]),
    ("iPhone stock", ["iphone", "stock"]),
    ("see [link] here bit.ly/x9", ["see", "here"]),
    ("mail sam@example.com", ["mail", "sam", "com"]),
    ("@9to5mac says #5G beats #Apple", ["tomac", "says", "beats"]),
    ("START @bob now", ["sta", "now"]),
    ("VIDEO: b2b video: up", ["bb", "video", "up"]),
    ("Don't buy $AAPL", ["don", "buy", "aapl"]),
    ("Café supercalifragilistic", ["café"]),
    ("https://t.co/a1", []),
    ("tab\there nbsp  end ", ["tab", "here", "nbsp", "end"]),
    ("", []),
]


def test_token_cases(spark):
    df = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(TOKEN_CASES)], "id int, t string")
    got = {r.id: r.tokens for r in df.select("id", T.clean_text_steps("t").alias("tokens")).collect()}
    for i, (_, expected) in enumerate(TOKEN_CASES):
        assert got[i] == expected, TOKEN_CASES[i]


def test_char_trim_variant(spark):
    df = spark.createDataFrame([("iPhone stock",), ("link stock",), ("see [link] here",)], "t string")
    got = [r[0] for r in df.select(T.strip_links("t", trim_chars=True)).collect()]
    assert got == ["Phone stoc", " stoc", "see [link] here"]


def test_null_text_stays_null(spark):
    df = spark.createDataFrame([(None,)], "t string")
    assert df.select(T.clean_text_steps("t")).first()[0] is None


LEXICON = [("great", 0.75, 0.75, 1.0, False), ("good", 0.5, 0.5, 1.0, False), ("love", 0.5, 0.625, 1.0, False),
           ("bad", -0.5, 0.625, 1.0, False), ("awful", -1.0, 1.0, 1.0, False),
           ("extremely", 0.125, 1.0, 1.5, True)]

SENTIMENT_CASES = [
    ("good", 0.5, 0.5), ("not good", -0.25, 0.5), ("extremely good", 0.75, 0.75),
    ("extremely awful", -1.0, 1.0), ("not extremely great", -0.25, 0.5), ("awful good", -0.25, 0.75),
    ("flat", 0.0, 0.0), ("", 0.0, 0.0), ("extremely", 0.125, 1.0), ("never extremely bad", 1 / 6, 0.625 / 1.5),
]


@pytest.mark.parametrize("inline_limit", [256, 0])
def test_sentiment_cases(spark, inline_limit):
    lexicon = spark.createDataFrame(LEXICON, "word string, polarity double, subjectivity double, "
                                              "intensity double, is_modifier boolean")
    rows = [(i, t.split()) for i, (t, _, _) in enumerate(SENTIMENT_CASES)]
    df = spark.createDataFrame(rows, "line_id int, tokens array<string>")
    got = {r.line_id: (r.polarity, r.subjectivity)
           for r in score_tokens(df, lexicon, inline_limit=inline_limit).collect()}
    for i, (_, pol, subj) in enumerate(SENTIMENT_CASES):
        assert got[i][0] == pytest.approx(pol) and got[i][1] == pytest.approx(subj), SENTIMENT_CASES[i]


@pytest.mark.parametrize("inline_limit", [256, 0])
def test_stop_words_and_lemmas_keep_order_and_repeats(spark, inline_limit):
    df = spark.createDataFrame([(1, ["sold", "the", "selling", "sold", "the"]), (2, []), (3, ["the"])],
                               "line_id int, tokens array<string>")
    stop = spark.createDataFrame([("the",)], "word string")
    lemmas = spark.createDataFrame([("sold", "sell"), ("selling", "sell")], "form string, lemma string")
    out = replace_mapped(drop_listed(df, "line_id", "tokens", stop, "word", inline_limit),
                         "line_id", "tokens", lemmas, "form", "lemma", inline_limit)
    got = {r.line_id: r.tokens for r in out.collect()}
    assert got == {1: ["sell", "sell", "sell"], 2: [], 3: []}


def test_post_time_formats(spark):
    cases = [("2023-03-04 12:01:02+00:00", "2023-03-04 12:01:02"),
             ("2023-03-04T12:01:02.345Z", "2023-03-04 12:01:02.345"),
             ("  2023-03-04T12:01:02Z ", "2023-03-04 12:01:02"),
             ("2023-03-04 12:01:02-05:30", "2023-03-04 17:31:02"),
             ("2023-02-30 10:00:00+00:00", None), ("created_at", None), ("", None), (None, None),
             ("2023-3-4 12:01:02+00:00", None), ("2023-03-04T12:01:02.1234567Z", None)]
    df = spark.createDataFrame([(i, c) for i, (c, _) in enumerate(cases)], "id int, s string")
    got = {r.id: r.t for r in df.select("id", F.date_format(parse_post_time("s"), "yyyy-MM-dd HH:mm:ss.SSS").alias("t")).collect()}
    for i, (_, expected) in enumerate(cases):
        if expected is None:
            assert got[i] is None, cases[i]
        else:
            assert got[i].rstrip("0").rstrip(".") == expected.rstrip("0").rstrip("."), cases[i]
