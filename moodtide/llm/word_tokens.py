"""Token ids of many texts: every distinct word is tokenised once.

Both vocabularies split a text at spaces before they merge anything, so a text's ids are those of its
words in order.  Texts where a space stands between other white space are tokenised whole.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

REMEMBERED_WORDS = 600_000
KEPT_WORDS = 200_000
MIXED_SPACE = r"[\s\v\x{1c}-\x{1f}\x{85}\pZ] [\s\v\x{1c}-\x{1f}\x{85}\pZ]"
PART_BYTES = 4 << 20
END = 0  # number of the pseudo-word that ends each text


def in_parts(batch: pa.RecordBatch, text_at: int) -> Iterator[pa.RecordBatch]:
    """The batch in parts of about ``PART_BYTES`` of text: encoding takes some twenty times a text's size."""
    sizes = pc.fill_null(pc.binary_length(batch.column(text_at)), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(sizes, dtype=np.int64) // PART_BYTES
    starts = np.flatnonzero(np.diff(part, prepend=-1)).tolist()
    for start, end in zip(starts, [*starts[1:], len(batch)]):
        yield batch.slice(start, end - start)


class Vocabulary(NamedTuple):
    """A tokenizer file that Spark ships to the executors."""

    name: str
    keeps_spaces: bool  # whether a word's first token includes the space before it
    end_id: int

    def open(self) -> "WordTokenizer":
        return opened(SparkFiles.get(self.name), self.keeps_spaces, self.end_id)


def ship_vocabulary(spark: SparkSession, path: str, keeps_spaces: bool, end_id: int) -> Vocabulary:
    spark.sparkContext.addFile(path)
    return Vocabulary(os.path.basename(path), keeps_spaces, end_id)


class WordTokenizer:
    """Encodes texts and remembers the ids of the words seen so far, up to ``REMEMBERED_WORDS``."""

    def __init__(self, path: str, keeps_spaces: bool, end_id: int) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
        self.keeps_spaces = keeps_spaces
        self.numbers: dict[str, int] = {}
        self.ids = np.array([end_id], np.uint32)
        self.lengths = np.array([1], np.int64)

    def trim(self) -> None:
        """Keep the ids of the words that came first; frequent ones are among them."""
        self.numbers = dict(islice(self.numbers.items(), KEPT_WORDS))
        self.lengths = self.lengths[:len(self.numbers) + 1].copy()
        self.ids = self.ids[:self.lengths.sum()].copy()

    def numbered(self, words: list[str]) -> np.ndarray:
        """The number of each word; new ones are tokenised first."""
        new = [w for w in words if w not in self.numbers]
        if new:
            encoded = [e.ids for e in self.tokenizer.encode_batch_fast(new, add_special_tokens=False)]
            self.numbers.update(zip(new, range(len(self.lengths), len(self.lengths) + len(new))))
            self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(encoded), np.uint32)])
            self.lengths = np.concatenate([self.lengths, np.fromiter(map(len, encoded), np.int64, len(encoded))])
        return np.fromiter(map(self.numbers.__getitem__, words), np.int64, len(words))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids, each text's followed by the end id, and the position after each text's end id.

        A null text is encoded as an empty one.
        """
        if len(self.numbers) > REMEMBERED_WORDS:
            self.trim()
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        whole = pc.match_substring_regex(texts, MIXED_SPACE) if self.keeps_spaces else None
        apart = np.flatnonzero(whole.to_numpy(zero_copy_only=False)) if whole is not None else []
        if len(apart):
            pieces = [[t] if odd else t.split(" ") for t, odd in zip(texts.to_pylist(), whole.to_pylist())]
            split = pa.array(pieces, pa.large_list(pa.large_string()))
        else:
            split = pc.split_pattern(texts, " ")
        distinct = split.flatten().dictionary_encode()
        edges = split.offsets.to_numpy().astype(np.int64)
        words, at = distinct.dictionary.to_pylist(), distinct.indices.to_numpy()
        if self.keeps_spaces:
            number = self.numbered([" " + w for w in words])[at]
            first, place = np.unique(at[edges[:-1]], return_inverse=True)
            number[edges[:-1]] = self.numbered([words[k] for k in first])[place]
        else:
            number = self.numbered(words)[at]
        number = np.insert(number, edges[1:], END)
        size = self.lengths[number]
        ends = np.cumsum(size)
        starts = np.cumsum(self.lengths) - self.lengths
        where = np.repeat(starts[number] - ends + size, size)
        where += np.arange(len(where))
        return self.ids[where], ends[number == END]


@lru_cache(maxsize=2)
def opened(path: str, keeps_spaces: bool, end_id: int) -> WordTokenizer:
    """One tokenizer for all tasks of a Python worker."""
    return WordTokenizer(path, keeps_spaces, end_id)
