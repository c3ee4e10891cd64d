"""Stages that return all columns accept columns named like the ones they use for themselves."""

from __future__ import annotations

from pyspark.sql import functions as F

from moodtide.llm import near_duplicates, secret_ledger
from tests.llm.odd_rows import frame

NAMES = ("copy", "Copy_", "flagged", "blob_", "component_id", "__copy", "__flagged", "__blob")


def test_stages_keep_columns_that_clash(spark):
    text = "one two three four five six seven"
    secret = "AKIA" + "Z9Q8W7E6R5T4Y3U2"  # made up for this test
    docs = frame(spark, {1: text, 2: text, 3: f"the key is {secret} here", 4: None})
    for name in NAMES:
        docs = docs.withColumn(name, F.lit(f"own {name}"))
    kept = near_duplicates.keep_representatives(docs)
    masked = secret_ledger.mask_secrets(kept, secret_ledger.scan_unseen(kept))
    assert masked.columns == docs.columns
    rows = {r.doc_id: r for r in masked.collect()}
    assert {k: r.text for k, r in rows.items()} == {1: text, 3: "the key is [secret] here", 4: None}
    assert all(r[name] == f"own {name}" for r in rows.values() for name in NAMES)
