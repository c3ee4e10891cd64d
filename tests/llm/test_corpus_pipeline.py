"""The corpus pipeline on a small made-up corpus with one case for each stage."""

from __future__ import annotations

import os
import random

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.test_language_id import sample


def test_each_stage_decides_its_case(spark, tmp_path):
    rng = random.Random(12)
    clean = {k: (sample(rng, lang, 120), lang) for k, lang in enumerate(["xx", "yy", "zz"] * 30)}
    item = sample(rng, "xx", 40)
    secret = "AKIA" + "Z9Q8W7E6R5T4Y3U2"  # made up for this test
    words = clean[0][0].split()
    planted = {
        1000: ("1234 5678 ... 99", None),                                       # no letter: no language
        1001: (" ".join(["changed", *words[1:]]), "xx"),                        # near copy of document 0
        1002: (f"{sample(rng, 'xx', 50)} {item} {sample(rng, 'xx', 50)}", "xx"),  # holds a benchmark item
        1003: (f"{sample(rng, 'yy', 60)} {secret} {sample(rng, 'yy', 60)}", "yy"),
        1004: (None, "xx"),
    }
    rows = [(k, text, lang, "host", len(text or "")) for k, (text, lang) in {**clean, **planted}.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    pieces = corpus_pipeline.run(spark, str(tmp_path)).orderBy("doc_id", "start").collect()
    tokens: dict[int, bytes] = {}
    for piece in pieces:
        tokens[piece.doc_id] = tokens.get(piece.doc_id, b"") + bytes(piece.ids)
    assert set(tokens) == {*clean, 1003}
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    for k, (text, _) in clean.items():
        assert np.frombuffer(tokens[k], "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids + [1]
    assert secret.lower() not in tokenizer.decode(np.frombuffer(tokens[1003], "<u4").tolist()).replace(" ", "")
