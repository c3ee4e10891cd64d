"""Language identification by averaged hashed subword embeddings and a linear softmax.

Subwords are the byte 2-, 3- and 4-grams of the lower-cased text, hashed into ``BUCKETS`` rows of an
embedding table.  A text's vector is the mean of its subwords' embeddings.  Training is stochastic
gradient descent on a bounded sample of labelled rows; the executors turn each sampled text into a
vector of bucket shares, so no text reaches the driver.  A temperature fitted on rows set aside
calibrates the scores, and the rejection threshold is a low quantile of those rows' scores.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 13
ORDERS = (2, 3, 4)
BLOCK = 1 << 20  # bytes hashed at a time
HASH_FACTOR = np.uint32(0x9E3779B1)


class LanguageModel(NamedTuple):
    languages: tuple[str, ...]
    weights: np.ndarray  # bucket by language: embeddings times softmax weights
    bias: np.ndarray
    temperature: float
    min_score: float


def subword_blocks(data: bytes) -> Iterator[np.ndarray]:
    """Bucket numbers of all subwords of a text, in blocks that overlap by the longest subword."""
    for start in range(0, len(data), BLOCK):
        chars = np.frombuffer(data, np.uint8, min(len(data) - start, BLOCK + ORDERS[-1] - 1), start).astype(np.uint32)
        for order in ORDERS:
            n = min(BLOCK, len(chars) - order + 1)
            if n > 0:
                key = np.full(n, order, np.uint32)
                for k in range(order):
                    key ^= chars[k:k + n]
                    key *= HASH_FACTOR
                yield (key >> np.uint32(16)) % np.uint32(BUCKETS)


def bucket_counts(text: str) -> np.ndarray:
    counts = np.zeros(BUCKETS, np.int64)
    for buckets in subword_blocks(f" {' '.join(text.lower().split())} ".encode("utf-8", "surrogatepass")):
        counts += np.bincount(buckets, minlength=BUCKETS)
    return counts


def has_letter(text: str) -> bool:
    return any(map(str.isalpha, text))


def labelled_shares(docs: DataFrame, text_col: str, label_col: str, sample_rows: int) -> tuple[np.ndarray, np.ndarray]:
    """Bucket shares (16-bit) and labels of at most ``sample_rows`` distinct labelled texts, those of the lowest hashes.

    The hashes alone give the limit below which texts are chosen.  The texts are then turned into shares
    where they are read, and only one copy of each text's shares is sent on.
    """
    known = docs.select(F.xxhash64(text_col).alias("key"), F.col(text_col).alias("text"), F.col(label_col).cast("string").alias("label")).dropna()
    limit = known.select("key").distinct().orderBy("key").limit(sample_rows).agg(F.max("key")).first()[0]
    if limit is None:
        return np.zeros((0, BUCKETS), np.float16), np.array([], dtype=object)

    def shares(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = set()  # (key, label) of chosen texts: at most sample_rows texts
        for batch in batches:
            rows = []
            for key, text, label in zip(*(column.to_pylist() for column in batch.columns)):
                if (key, label) not in seen:
                    seen.add((key, label))
                    counts = bucket_counts(text if has_letter(text) else "")
                    rows.append({"key": key, "label": label, "shares": (counts / max(1, counts.sum())).astype(np.float16).tobytes()})
            yield pa.RecordBatch.from_pylist(rows, pa.schema([("key", pa.int64()), ("label", pa.string()), ("shares", pa.binary())]))

    counted = known.where(F.col("key") <= limit).mapInArrow(shares, "key long, label string, shares binary")
    chosen = counted.groupBy("key").agg(F.min("label").alias("label"), F.first("shares").alias("shares"))
    table, keys, labels = np.zeros((sample_rows, BUCKETS), np.float16), [], []
    for row in chosen.toLocalIterator():
        table[len(keys)] = np.frombuffer(row["shares"], np.float16)
        keys.append(row["key"])
        labels.append(row["label"])
    order = np.argsort(np.array(keys))  # the same whatever order the rows came in
    for column in np.array_split(np.arange(BUCKETS), 16):  # in parts, to hold the table only once
        table[:len(order), column] = table[order[:, None], column]
    return table[:len(order)], np.array(labels, dtype=object)[order]


def softmax(logits: np.ndarray) -> np.ndarray:
    e = np.exp(logits - logits.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def train(docs: DataFrame, text_col: str = "text", label_col: str = "lang", sample_rows: int = 4000,
          width: int = 16, epochs: int = 12, rate: float = 0.5, false_rejects: float = 0.001,
          seed: int = 7) -> LanguageModel:
    """Fit on at most ``sample_rows`` distinct texts with a label; a tenth of them calibrates.

    Copies of a text count once, so that a popular one doesn't crowd out the others.  A text with several
    labels has the least of them.
    ``false_rejects`` is the share of rightly recognised texts that rejection may cost.  Without
    any labelled row the model knows no language and predicts ``und`` for all.
    """
    shares, labels = labelled_shares(docs, text_col, label_col, sample_rows)
    languages = tuple(sorted(set(labels)))
    if not languages:
        return LanguageModel((), np.zeros((BUCKETS, 0), np.float32), np.zeros(0, np.float32), 1.0, 0.0)
    target = np.searchsorted(np.array(languages, dtype=object), labels)
    rng = np.random.default_rng(seed)
    order = rng.permutation(len(labels))
    held, fit = (order[: len(order) // 10], order[len(order) // 10:]) if len(order) >= 100 else (order, order)
    scale = np.float32(BUCKETS ** 0.5)  # shares are small numbers; this brings gradients near 1
    embed = rng.normal(0, 0.1, (BUCKETS, width)).astype(np.float32)
    out = np.zeros((width, len(languages)), np.float32)
    bias = np.zeros(len(languages), np.float32)
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for at in range(0, len(fit), 16):
            rows = fit[at:at + 16] if epoch % 2 else fit[::-1][at:at + 16]
            x = shares[rows].astype(np.float32) * scale
            hidden = x @ embed
            error = softmax(hidden @ out + bias)
            error[np.arange(len(rows)), target[rows]] -= 1
            error /= len(rows)
            back = error @ out.T
            out -= step * hidden.T @ error
            bias -= step * error.sum(axis=0)
            embed -= step * x.T @ back
    weights = embed @ out * scale
    logits = shares[held].astype(np.float32) @ weights + bias
    loss = lambda t: -np.log(softmax(logits / t)[np.arange(len(held)), target[held]] + 1e-12).mean()
    temperature = min((2.0 ** k for k in np.arange(-3, 4.25, 0.25)), key=loss)
    scores = softmax(logits / temperature)
    right = scores.argmax(axis=1) == target[held]
    least = float(np.quantile(scores.max(axis=1)[right], false_rejects)) if right.any() else 0.0
    return LanguageModel(languages, weights, bias, float(temperature), min(0.5, least))


def classify(texts: pa.Array, m: LanguageModel) -> tuple[list[str], list[float], list[bool]]:
    """Language, calibrated score and rejection of each text."""
    names, scores = [], []
    for value in texts:
        text = value.as_py()
        if not m.languages or text is None or not has_letter(text):
            names.append("und")
            scores.append(0.0)
            continue
        counts = bucket_counts(text)
        chances = softmax(((counts / max(1, counts.sum())) @ m.weights + m.bias)[None] / m.temperature)[0]
        names.append(m.languages[int(chances.argmax())])
        scores.append(float(chances.max()))
    return names, scores, [name == "und" or score < m.min_score for name, score in zip(names, scores)]


def predict(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: id, ``lang_pred``, ``score`` (0 to 1) and ``rejected``.

    Texts that are null or hold no letter are ``und`` with score 0 and rejected, like those whose
    score is below the model's threshold; the latter keep their most likely language.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # a fixed table of BUCKETS rows

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, scores, rejected = classify(batch.column(1), shared.value)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(names, pa.string()), pa.array(scores, pa.float64()), pa.array(rejected, pa.bool_())],
                ["id", "lang_pred", "score", "rejected"])

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, "id long, lang_pred string, score double, rejected boolean").withColumnRenamed("id", id_col)


def keep_recognised(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """The rows, with all their columns, whose text isn't rejected."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    at = docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rejected = classify(batch.column(at), shared.value)[2]
            yield batch.filter(pa.array([not r for r in rejected], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)
