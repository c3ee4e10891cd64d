"""Benchmark passages inside documents, paraphrases included, by latent semantic retrieval.

A randomised singular value decomposition of the corpus's TF-IDF passages gives a small latent space.
Every stretch of every document is compared there with the benchmark items by cosine; candidates are
then checked by their longest common subsequence of words with the item, and loose ones also by the
item's answer, its last sentence.  Terms are the words of the benchmark, since no others can match.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PASSAGE = 48            # words of a passage for TF-IDF
RANK = 64               # dimensions of the latent space
BLOCK_WORDS = 1 << 17   # words handled at a time
TERMS_PER_ROW = 1024    # rows of the summed matrix that travel together
MAX_BENCHMARK_CHARS = 100_000_000

PUNCTUATION = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256))


def words_of(text: str | None) -> list[bytes]:
    """Words without case; folding also equates accented letters, and ß with SS."""
    return (text or "").casefold().encode("utf-8", "surrogatepass").translate(PUNCTUATION).split()


class Items(NamedTuple):
    """The benchmark, which is a table of bounded size."""

    ids: list
    words: list[np.ndarray]    # term numbers of each item
    answers: list[frozenset]   # term numbers of its last sentence
    terms: dict[bytes, int]


class Index(NamedTuple):
    items: Items
    table: np.ndarray          # latent vector of each term times its weight; the last row is for other words
    vectors: np.ndarray        # unit latent vectors of the items
    widths: np.ndarray         # window length used for each item
    min_cosine: float
    min_share: float
    loose_share: float


def read_items(benchmark: DataFrame, id_col: str, text_col: str) -> Items:
    rows = benchmark.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).where("text IS NOT NULL")
    chars = rows.agg(F.sum(F.length("text"))).first()[0] or 0
    if chars > MAX_BENCHMARK_CHARS:
        raise ValueError(f"the benchmark has {chars} characters; pass it in parts of at most {MAX_BENCHMARK_CHARS}")
    terms: dict[bytes, int] = {}
    ids, words, answers = [], [], []
    for row in rows.orderBy("id", "text").collect():
        numbers = [terms.setdefault(w, len(terms)) for w in words_of(row["text"])]
        if numbers:
            last = [part for part in re.split(r"[.!?\n]+", row["text"]) if words_of(part)][-1]
            ids.append(row["id"])
            words.append(np.array(numbers, np.int64))
            answers.append(frozenset(terms[w] for w in words_of(last)))
    return Items(ids, words, answers, terms)


def term_blocks(batches: Iterator[pa.RecordBatch], column: int, terms: dict[bytes, int]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(terms, text ends) of consecutive texts, many words at a time; other words have the number -1."""
    parts, size = [], 0
    for batch in batches:
        for text in batch.column(column):
            words = words_of(text.as_py())
            parts.append(np.fromiter(map(terms.get, words, repeat(-1)), np.int64, len(words)))
            size += len(words)
            if size >= BLOCK_WORDS:
                yield np.concatenate(parts), np.cumsum([len(p) for p in parts])
                parts, size = [], 0
    if parts:
        yield np.concatenate(parts), np.cumsum([len(p) for p in parts])


def summed(docs: DataFrame, text_col: str, rows: int, width: int, measure, terms: dict[bytes, int]) -> np.ndarray:
    """Sum over the corpus of the (rows, width) matrix that ``measure`` gives for a block of words."""
    shared = docs.sparkSession.sparkContext.broadcast(terms)

    def part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((rows, width), np.float64)
        for numbers, _ in term_blocks(batches, 0, shared.value):
            total += measure(numbers)
        cuts = range(0, rows, TERMS_PER_ROW)
        yield pa.RecordBatch.from_arrays([pa.array(cuts, pa.int64()), pa.array([total[k:k + TERMS_PER_ROW].tobytes() for k in cuts], pa.binary())],
                                         ["first", "matrix"])

    def add(table: pa.Table) -> pa.Table:
        matrix = sum(np.frombuffer(m.as_buffer(), np.float64) for m in table.column("matrix"))
        return pa.table({"first": table.column("first")[:1], "matrix": pa.array([matrix.tobytes()], pa.binary())})

    schema = "first long, matrix binary"
    found = docs.select(F.col(text_col).alias("text")).mapInArrow(part, schema).groupBy("first").applyInArrow(add, schema).collect()
    total = np.zeros((rows, width))
    for row in found:
        total[row["first"]:row["first"] + TERMS_PER_ROW] = np.frombuffer(row["matrix"], np.float64).reshape(-1, width)
    return total


def passage_terms(numbers: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Passage, term and frequency of the distinct known terms of each passage, by passage."""
    known = numbers >= 0
    keys, times = np.unique((np.arange(len(numbers)) // PASSAGE)[known] * count + numbers[known], return_counts=True)
    return keys // count, keys % count, times


def build_index(docs: DataFrame, items: Items, text_col: str, min_cosine: float, min_share: float, loose_share: float, seed: int = 3) -> Index:
    count = len(items.terms)

    def frequencies(numbers: np.ndarray) -> np.ndarray:
        _, term, _ = passage_terms(numbers, count)
        return np.append(np.bincount(term, minlength=count), -(-len(numbers) // PASSAGE))[:, None]

    counts = summed(docs, text_col, count + 1, 1, frequencies, items.terms)[:, 0]
    weight = np.log((1 + counts[-1]) / (1 + counts[:-1])) + 0.1
    random = np.random.default_rng(seed).normal(size=(count, min(RANK, count)))
    start = (random * weight[:, None]).astype(np.float32)

    def range_sketch(numbers: np.ndarray) -> np.ndarray:
        """Transposed passages times passages times a random matrix: its columns span the latent space."""
        passage, term, times = passage_terms(numbers, count)
        total = np.zeros((count, start.shape[1]))
        if len(term):
            tf = np.sqrt(times).astype(np.float32)[:, None]
            new = np.flatnonzero(np.diff(passage, prepend=-1))
            sketch = np.add.reduceat(start[term] * tf, new)
            order = np.argsort(term, kind="stable")
            rows = (sketch[np.searchsorted(passage[new], passage)] * tf)[order]
            first = np.flatnonzero(np.diff(term[order], prepend=-1))
            total[term[order][first]] = np.add.reduceat(rows, first)
        return total * weight[:, None]

    sketch = summed(docs, text_col, count, start.shape[1], range_sketch, items.terms)
    basis, rest = np.linalg.qr(sketch)
    squares = rest @ np.linalg.pinv(random.T @ sketch, rcond=1e-9) @ rest.T  # of the singular values, by Nystroem's method
    values, axes = np.linalg.eigh((squares + squares.T) / 2)
    # Strong directions, such as a language's common words, would make all passages alike.
    spread = np.sqrt(np.maximum(values, 0))
    latent = basis @ axes / (spread + 0.1 * spread.mean() + 1e-9)
    table = np.vstack([latent * weight[:, None], np.zeros((1, latent.shape[1]))]).astype(np.float32)
    vectors = np.stack([table[w].sum(axis=0) for w in items.words])
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True) + 1e-9
    widths = np.array([min(1 << 12, 1 << max(2, round(np.log2(len(w))))) for w in items.words])
    return Index(items, table, vectors, widths, min_cosine, min_share, loose_share)


def common_subsequence(item: np.ndarray, words: np.ndarray) -> int:
    """Length of the longest common subsequence, with one bit for each word of the item."""
    places: dict[int, int] = {}
    for k, word in enumerate(item.tolist()):
        places[word] = places.get(word, 0) | 1 << k
    full = (1 << len(item)) - 1
    free = full
    for word in words.tolist():
        if hit := places.get(word, 0) & free:
            free = ((free + hit) | (free - hit)) & full
    return len(item) - free.bit_count()


def leaks_in(numbers: np.ndarray, ends: np.ndarray, index: Index) -> dict[tuple[int, int], float]:
    """Best share of each item's words that a text has in order, by (text, item), for leaks only."""
    found: dict[tuple[int, int], float] = {}
    step = max(1, int(index.widths.min()) // 4)  # words are summed by so many, then by windows
    cells = np.append(numbers, np.full(-len(numbers) % step, -1))
    cells = index.table[cells].reshape(-1, step, index.table.shape[1]).sum(axis=1)
    sums = np.vstack([np.zeros((1, cells.shape[1])), np.cumsum(cells, axis=0, dtype=np.float64)])
    for width in np.unique(index.widths).tolist():
        chosen = np.flatnonzero(index.widths == width)
        at = np.arange(0, len(cells), max(1, width // 4 // step))
        windows = (sums[np.minimum(at + width // step, len(cells))] - sums[at]).astype(np.float32)
        at *= step
        windows /= np.linalg.norm(windows, axis=1, keepdims=True) + 1e-9
        near, which = np.nonzero(windows @ index.vectors[chosen].T >= index.min_cosine)
        text = np.searchsorted(ends, at[near], "right")
        for k, item, doc in zip(at[near].tolist(), chosen[which].tolist(), text.tolist()):
            # A window may begin in one text and lie mostly in the next.
            for own in {doc, int(np.searchsorted(ends, min(k + width // 2, len(numbers) - 1), "right"))}:
                if found.get((own, item), 0) == 1:
                    continue
                words = index.items.words[item]
                begin = max(k - width // 2, int(ends[own - 1]) if own else 0)
                part = numbers[begin:min(k + width + len(words) // 2, int(ends[own]))]
                share = common_subsequence(words, part) / len(words)
                answer = index.items.answers[item]
                if share >= index.min_share or share >= index.loose_share and len(answer.intersection(part.tolist())) >= 0.8 * len(answer):
                    found[own, item] = max(share, found.get((own, item), 0))
    return found


def prepared(docs: DataFrame, benchmark: DataFrame, text_col: str, min_cosine: float, min_share: float, loose_share: float) -> Index | None:
    items = read_items(benchmark, "item_id", "text")
    return build_index(docs, items, text_col, min_cosine, min_share, loose_share) if items.ids else None


def find_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_cosine: float = 0.65,
               min_share: float = 0.7, loose_share: float = 0.6) -> DataFrame:
    """(id, item_id, share) of every benchmark item that a row's text holds.

    ``share`` is the part of the item's words that stand in the text in the same order, close
    together.  Null and empty texts hold nothing; repeated rows are reported each.
    """
    schema = "id long, item_id long, share double"
    index = prepared(docs, benchmark, text_col, min_cosine, min_share, loose_share)
    if index is None:
        return docs.sparkSession.createDataFrame([], schema).withColumnRenamed("id", id_col)
    shared = docs.sparkSession.sparkContext.broadcast(index)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        for batch in batches:
            first, ids = 0, batch.column(0)
            for numbers, ends in term_blocks(iter([batch]), 1, own.items.terms):
                rows = [(ids[first + text].as_py(), own.items.ids[item], share) for (text, item), share in leaks_in(numbers, ends, own).items()]
                first += len(ends)
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.float64()))],
                                                     ["id", "item_id", "share"])

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(search, schema).withColumnRenamed("id", id_col)


def drop_leaks(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", min_cosine: float = 0.65, min_share: float = 0.7,
               loose_share: float = 0.6) -> DataFrame:
    """The rows, with all their columns, whose text holds no benchmark item."""
    index = prepared(docs, benchmark, text_col, min_cosine, min_share, loose_share)
    if index is None:
        return docs
    shared, at = docs.sparkSession.sparkContext.broadcast(index), docs.columns.index(text_col)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            clean, first = np.ones(batch.num_rows, bool), 0
            for numbers, ends in term_blocks(iter([batch]), at, shared.value.items.terms):
                clean[[first + text for text, _ in leaks_in(numbers, ends, shared.value)]] = False
                first += len(ends)
            yield batch.filter(pa.array(clean))

    return docs.mapInArrow(keep, docs.schema)
