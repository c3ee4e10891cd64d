"""Packing of token streams into fixed-length sequences, in order, cut where it hurts least.

The documents of a partition are one stream of ids.  A dynamic programme over document and sentence
ends chooses the cuts that minimise padding plus a penalty for every sequence that ends inside a
document; a monotone queue gives each step its best predecessor in constant time.  No shuffle is
needed: every partition packs its own rows, and what is left at its end goes into sequences whose
lengths are powers of two, which need no padding.
"""

from __future__ import annotations

import os
from collections import deque
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodtide.llm.word_tokens import in_parts, ship_vocabulary

SENTENCE_MARKS = frozenset(".!?…")
CUT_IN_DOCUMENT = 2   # tokens of padding that a cut at a sentence end is worth
CUT_IN_SENTENCE = 64  # used only where a sentence is longer than a sequence

SCHEMA = ("id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary")


def cut_points(ends: np.ndarray, sentence_ends: np.ndarray, size: int) -> tuple[list[int], list[int]]:
    """Positions where a sequence may end and the penalty of each; no gap is longer than ``size``."""
    points = np.unique(np.concatenate([[0], sentence_ends, ends]))
    costs = np.where(np.isin(points, ends, assume_unique=False), 0, CUT_IN_DOCUMENT)
    gaps = np.diff(points)
    if len(gaps) and gaps.max() > size:
        extra = np.concatenate([np.arange(points[k] + size, points[k + 1], size) for k in np.flatnonzero(gaps > size)])
        order = np.argsort(np.concatenate([points, extra]), kind="stable")
        points = np.concatenate([points, extra])[order]
        costs = np.concatenate([costs, np.full(len(extra), CUT_IN_SENTENCE)])[order]
    return points.tolist(), costs.tolist()


def best_cuts(points: list[int], costs: list[int], size: int) -> list[int]:
    """Cuts from the first point on; what follows the last cut fits into one sequence.

    With f(i) the least cost of sequences that end at point i, f(i) is the minimum of
    f(j) + padding of (j, i] + costs[i] over the points j at most ``size`` before i.
    """
    queue: deque[tuple[int, int]] = deque([(0, 0)])  # (f(j) + position of j, j), growing in both
    before = [0] * len(points)
    totals = [0] * len(points)
    for i in range(1, len(points)):
        at = points[i]
        while points[queue[0][1]] < at - size:
            queue.popleft()
        value, before[i] = queue[0]
        totals[i] = value + size - at + costs[i]
        value = totals[i] + at
        while queue and queue[-1][0] >= value:
            queue.pop()
        queue.append((value, i))
    least = points[-1] - size
    i = min((k for k in range(len(points) - 1, -1, -1) if points[k] >= least), key=totals.__getitem__) if points[-1] > size else 0
    cuts = []
    while i:
        cuts.append(points[i])
        i = before[i]
    return [0, *cuts[::-1]]


def power_of_two_cuts(length: int) -> list[int]:
    """Cuts of a rest into sequences with power-of-two lengths, the longest first."""
    cuts = [0]
    while length > cuts[-1]:
        cuts.append(cuts[-1] + (1 << ((length - cuts[-1]).bit_length() - 1)))
    return cuts


class Stream:
    """The part of a partition's token stream that isn't in a finished sequence yet."""

    def __init__(self, size: int, first_sequence: int) -> None:
        self.size, self.sequence = size, first_sequence
        self.tokens = np.zeros(0, np.uint32)
        self.ids, self.starts, self.lengths = [], np.zeros(0, np.int64), np.zeros(0, np.int64)  # of its documents

    def add(self, ids: list, tokens: np.ndarray, ends: np.ndarray) -> None:
        starts = np.concatenate([[0], ends[:-1]]) if len(ends) else ends
        self.starts = np.concatenate([self.starts, starts + len(self.tokens)])
        self.lengths = np.concatenate([self.lengths, ends - starts])
        self.tokens = np.concatenate([self.tokens, tokens])
        self.ids = self.ids + ids

    def emit(self, cuts: list[int]) -> pa.RecordBatch:
        """The pieces of all documents up to the last cut, which leave the stream."""
        cuts = np.array(cuts, np.int64)
        inner = self.starts[(self.starts > 0) & (self.starts < cuts[-1])]
        edges = np.union1d(cuts, inner)
        begin, length = edges[:-1], np.diff(edges)
        doc = np.searchsorted(self.starts, begin, "right") - 1
        place = np.searchsorted(cuts, begin, "right") - 1
        data = pa.Array.from_buffers(pa.large_binary(), len(begin), [None, pa.py_buffer(edges * 4), pa.py_buffer(self.tokens[:cuts[-1]].astype("<u4"))])
        rows = [pa.array([self.ids[k] for k in doc], pa.int64()), begin - self.starts[doc], length, self.lengths[doc],
                self.sequence + place, begin - cuts[place], data.cast(pa.binary())]
        batch = pa.RecordBatch.from_arrays([pa.array(r) for r in rows], [field.split()[0] for field in SCHEMA.split(", ")])
        self.sequence += len(cuts) - 1
        left = np.searchsorted(self.starts + self.lengths, cuts[-1], "right")
        self.tokens, self.ids = self.tokens[cuts[-1]:], self.ids[left:]
        self.starts, self.lengths = self.starts[left:] - cuts[-1], self.lengths[left:]
        return batch


def pack_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 2048,
                   vocabulary: str | None = None, end_id: int = 1) -> DataFrame:
    """One row per piece: id, ``start`` and ``length`` in its document, ``doc_tokens``, place and ids.

    Each text's ids are followed by ``end_id``, so null and empty texts are one token long.  Rows are
    packed in the order in which they come; sort ``docs`` first for another one.  ``ids`` holds
    little-endian unsigned 32-bit numbers.  Pieces of one ``sequence_id`` fill it from ``offset`` 0 on.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    shipped = ship_vocabulary(docs.sparkSession, path, False, end_id)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = shipped.open()
        marks = np.zeros(1 + max(words.tokenizer.get_vocab().values()), bool)
        marks[[i for token, i in words.tokenizer.get_vocab().items()
               if (text := token.removesuffix("</w>")) and SENTENCE_MARKS.issuperset(text)]] = True
        stream = Stream(size, TaskContext.get().partitionId() << 33)
        for batch in chain.from_iterable(in_parts(batch, 1) for batch in batches):
            tokens, ends = words.encode(batch.column(1))
            stream.add(batch.column(0).to_pylist(), tokens, ends)
            points = cut_points(stream.starts + stream.lengths, np.flatnonzero(marks[stream.tokens]) + 1, size)
            cuts = best_cuts(*points, size)
            if len(cuts) > 1:
                yield stream.emit(cuts)
        words.trim()
        if len(stream.tokens):
            yield stream.emit(power_of_two_cuts(len(stream.tokens)))

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(pack, SCHEMA).withColumnRenamed("id", id_col)
