"""Fill-in-the-middle examples: a text cut at two line ends into prefix, middle and suffix, and reordered.

A model that reads ``<S>suffix<P>prefix<M>middle`` learns to write what is missing between two parts.  The
cuts fall at line ends that a hash of the document's id chooses, so every run gives the same examples.

To find the chosen lines, a text is divided into chunks where a rolling hash of its last bytes says so.
The same passage therefore falls into the same chunks wherever it stands, and each worker remembers what it
counted in a chunk: code points, line ends, and the chunk's edges, where a marker could begin or end.  Adding
up the chunks' counts leads to the one chunk that holds a cut, and only there single lines are looked for.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MARKERS = (b"<P>", b"<S>", b"<M>")
EDGE = len(MARKERS[0]) - 1
CONTINUATION_BYTES = bytes(range(0x80, 0xC0))

HASHED_BYTES = 16
CHUNK_MASK = np.uint32(0x3FF << 22)  # a chunk ends where these bits are 0: after 1,024 bytes on average
LONGEST_CHUNK = 1 << 16
BYTE_VALUES = (np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)).astype(np.uint32)
CACHED_BYTES = 1 << 25


class Summary(NamedTuple):
    """What joining chunks needs to know of each."""

    chars: int
    line_ends: int
    marked: bool
    head: bytes
    tail: bytes


class Pieces(NamedTuple):
    n_lines: int
    form: str
    prefix_chars: int | None
    middle_chars: int | None
    output: bytes


def count_chars(data: bytes) -> int:
    return len(data.translate(None, CONTINUATION_BYTES))


def has_marker(data: bytes) -> bool:
    return any(marker in data for marker in MARKERS)


class ChunkSummaries(dict):
    """Summary of each chunk by its content, remembered until the chunks take up too much memory."""

    held = 0

    def __missing__(self, chunk: bytes) -> Summary:
        if self.held + len(chunk) > CACHED_BYTES:
            self.clear()
            self.held = 0
        self.held += len(chunk)
        value = self[chunk] = Summary(count_chars(chunk), chunk.count(b"\n"), has_marker(chunk), chunk[:EDGE], chunk[-EDGE:])
        return value


def chunk_ends(data: bytes) -> list[int]:
    """Ends of the chunks: where the hash of the last ``HASHED_BYTES`` bytes says so, and before chunks get too long."""
    ends = []
    for start in range(0, len(data), LONGEST_CHUNK):
        # Each part begins with the bytes before it, so that its first hashes equal those of an undivided text.
        before = min(start, HASHED_BYTES - 1)
        rolling = BYTE_VALUES[np.frombuffer(data, np.uint8, min(len(data) - start, LONGEST_CHUNK) + before, start - before)]
        width = 1
        while width < HASHED_BYTES:
            rolling[width:] += rolling[:-width] << np.uint32(width)
            width *= 2
        ends += (np.flatnonzero((rolling[before:] & CHUNK_MASK) == 0) + start + 1).tolist()
    whole, last = [], 0
    for end in [*ends, len(data)]:
        while end - last > LONGEST_CHUNK:
            last += LONGEST_CHUNK
            whole.append(last)
        if end > last:
            whole.append(end)
            last = end
    return whole


class LineIndex:
    """A text's counts by chunk, from which the place of any line end follows."""

    def __init__(self, data: bytes, summaries: ChunkSummaries):
        self.data = data
        self.ends = chunk_ends(data)
        parts = [summaries[data[start:end]] for start, end in zip([0, *self.ends], self.ends)]
        self.chars = [0, *accumulate(part.chars for part in parts)]
        self.lines = [0, *accumulate(part.line_ends for part in parts)]
        self.n_lines = self.lines[-1] + (data != b"" and not data.endswith(b"\n"))
        self.marked, edge = False, b""
        for part in parts:
            self.marked = self.marked or part.marked or has_marker(edge + part.head)
            edge = (edge + part.tail)[-EDGE:]

    def after_lines(self, count: int) -> tuple[int, int]:
        """(bytes, code points) of the first ``count`` lines."""
        if count > self.lines[-1]:
            return len(self.data), self.chars[-1]
        if count == 0:
            return 0, 0
        chunk = bisect_left(self.lines, count) - 1
        start = at = self.ends[chunk - 1] if chunk else 0
        for _ in range(count - self.lines[chunk]):
            at = self.data.index(b"\n", at) + 1
        return at, self.chars[chunk] + count_chars(self.data[start:at])


def rearrange(doc_id: int | None, text: str, summaries: ChunkSummaries, seed: int, percent: int, suffix_first: int) -> Pieces:
    data = text.encode("utf-8", "surrogatepass")
    index = LineIndex(data, summaries)
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    one, other, chosen, order = (int(digest[k:k + 8], 16) for k in range(0, 32, 8))
    if not data or index.marked or chosen % 100 >= percent:
        return Pieces(index.n_lines, "plain", None, None, data)
    cuts = sorted((one % (index.n_lines + 1), other % (index.n_lines + 1)))
    (a, chars_a), (b, chars_b) = map(index.after_lines, cuts)
    prefix, suffix = b"<P>" + data[:a], b"<S>" + data[b:]
    form, parts = ("spm", (suffix, prefix)) if order % 100 < suffix_first else ("psm", (prefix, suffix))
    return Pieces(index.n_lines, form, chars_a, chars_b - chars_a, b"".join((*parts, b"<M>", data[a:b])))


def restored_text(output: Column, form: Column) -> Column:
    """The original text of an example; exact, because no rearranged text holds a marker itself."""
    part = F.split(output, "<[PSM]>")
    return (F.when(form == "psm", F.concat(part[1], part[3], part[2]))
            .when(form == "spm", F.concat(part[2], part[3], part[1])).otherwise(output))


def fill_in_middle(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", seed: int = 7, percent: int = 100,
                   suffix_first: int = 50) -> DataFrame:
    """One row per input row: its id, ``n_lines``, ``form``, ``prefix_chars``, ``middle_chars`` and ``output``.

    ``percent`` of the texts are rearranged, and ``suffix_first`` percent of those begin with the suffix
    (form ``spm``, the others ``psm``).  The rest stay as they are, with form ``plain`` and null counts, as do
    texts that are empty or hold a marker.  A null text counts as empty, a null id as the empty id; rows
    with the same id are cut by the same hash.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        summaries = ChunkSummaries()
        for batch in batches:
            done = [rearrange(i.as_py(), t.as_py() or "", summaries, seed, percent, suffix_first)
                    for i, t in zip(batch.column(0), batch.column(1))]
            n_lines, form, prefix, middle, output = zip(*done) if done else ((),) * 5
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n_lines, pa.int64()), pa.array(form, pa.string()), pa.array(prefix, pa.int64()),
                 pa.array(middle, pa.int64()), pa.array(output, pa.binary()).cast(pa.string())],
                ["id", "n_lines", "form", "prefix_chars", "middle_chars", "output"])

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    schema = "id long, n_lines long, form string, prefix_chars long, middle_chars long, output string"
    return rows.mapInArrow(run, schema).withColumnRenamed("id", id_col)
