"""Periodic runs: stretches of words that repeat themselves, such as a list pasted over and over.

A run is a stretch with smallest period ``q`` (words ``q`` apart are identical), at least ``2 * q``
words long, that neither neighbouring word extends.  All runs of a text are found in about
``n log n`` steps with string synchronising sets (Kempa and Kociumaka, 2019):

* At each scale t = 2, 4, 8, ... a hash selects about ``n / t`` positions.  Whether a position is
  selected depends only on the ``2 * t`` words from there on, so both copies in a run select the same
  places.  Two selected positions with equal words propose their distance as a period, if it lies
  between ``3 * t`` and ``6 * t``.
* Stretches with a period of at most ``t / 3`` select nothing at scale t.  They are known from the
  smaller scales, and where two of them meet, their own period gives the distances left out.

Each proposal is then extended to both sides as far as the words repeat.  Texts are processed
together in groups, separated by numbers that no word has.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SHORT_PERIODS = 5  # found by comparing the words directly; the first scale begins above them
GROUP_WORDS = 1 << 17
RUNS = "array<struct<start:long,length:long,period:long>>"

PRIME = np.uint64((1 << 31) - 1)
PRIME_BITS = np.uint64(31)
BASES = (np.uint64(1_103_515_245), np.uint64(377_003_613))
FACTOR = np.uint64(0x9E3779B97F4A7C15)
NONE = np.uint64(0xFFFFFFFFFFFFFFFF)


class Runs(NamedTuple):
    start: np.ndarray
    end: np.ndarray
    period: np.ndarray

    def where(self, chosen: np.ndarray) -> Runs:
        return Runs(*(column[chosen] for column in self))


class WordNumbers(dict):
    """Numbers words in the order in which they first appear."""

    def __missing__(self, word: bytes) -> int:
        value = self[word] = len(self)
        return value


def times(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``a * b`` modulo the prime, below it."""
    x = a * b
    x = (x & PRIME) + (x >> PRIME_BITS)
    x = (x & PRIME) + (x >> PRIME_BITS)
    return np.where(x == PRIME, np.uint64(0), x)


class Fingerprints:
    """Tells whether two stretches of a word sequence are equal, by polynomial hashes of 62 bits."""

    def __init__(self, words: np.ndarray):
        self.size = len(words)
        self.tables = []
        for base in BASES:
            powers = np.ones(self.size + 1, np.uint64)
            done, factor = 1, base
            while done < len(powers):
                more = min(done, len(powers) - done)
                powers[done:done + more] = times(powers[:more], factor)
                done, factor = done + more, times(factor, factor)
            sums = np.zeros(self.size + 1, np.uint64)
            np.cumsum(times(words.astype(np.uint64) + np.uint64(1), powers[:-1]), out=sums[1:])
            self.tables.append((powers.astype(np.uint32), (sums % PRIME).astype(np.uint32)))

    def equal(self, left: np.ndarray, right: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        """Whether the ``length`` words from ``left`` equal those from ``right``, which lies after ``left``."""
        same = np.ones(len(left), bool)
        for powers, sums in self.tables:
            a, b = (sums[at + length].astype(np.uint64) + PRIME - sums[at] for at in (left, right))
            same &= times(a % PRIME, powers[right - left].astype(np.uint64)) == b % PRIME
        return same

    def extend(self, at: np.ndarray, period: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The longest stretch around ``at`` that keeps ``period``, given that word ``at`` does."""
        start, end = at.copy(), at.copy()
        step = 1 << max(0, self.size.bit_length() - 1)
        while step:
            fits = np.flatnonzero(end + period + step <= self.size)
            fits = fits[self.equal(end[fits], end[fits] + period[fits], step)]
            end[fits] += step
            fits = np.flatnonzero(start >= step)
            fits = fits[self.equal(start[fits] - step, start[fits] - step + period[fits], step)]
            start[fits] -= step
            step //= 2
        return start, end + period


def direct_runs(words: np.ndarray, period: int) -> Runs:
    same = np.zeros(max(0, len(words) - period) + 2, np.int8)
    same[1:-1] = words[:-period] == words[period:]
    edges = np.flatnonzero(np.diff(same))
    start, end = edges[::2], edges[1::2] + period
    return Runs(start, end, np.full(len(start), period)).where(end - start >= 2 * period)


def covered(size: int, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Marks the positions inside at least one of the stretches."""
    depth = np.zeros(size + 1, np.int64)
    np.add.at(depth, start, 1)
    np.add.at(depth, end, -1)
    return np.cumsum(depth[:-1]) > 0


def selected_positions(keys: np.ndarray, scale: int, periodic: np.ndarray) -> np.ndarray:
    """The synchronising set: ``keys`` are hashes of the ``scale`` words from each position on.

    A position is selected if the least key among the next ``scale + 1`` positions is at their first or last.
    """
    keys = np.where(periodic, NONE, keys)
    least, width = keys, 1
    while width < scale:
        least, width = np.minimum(least[:-width], least[width:]), 2 * width
    least = np.minimum(least[:-1], least[1:])
    ends = (least == keys[:len(least)]) | (least == keys[scale:scale + len(least)])
    return np.flatnonzero(ends & (least != NONE))


def equal_context_pairs(at: np.ndarray, context: np.ndarray, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """Selected positions with equal context, ``3 * scale`` to ``6 * scale`` apart: (first, distance).

    Equal contexts lie more than a third of the scale apart, so each position has few partners.
    """
    order = np.argsort(context, kind="stable")
    at, context = at[order], context[order]
    first, distance, step = [], [], 1
    near = np.arange(len(at))
    while True:
        near = near[near + step < len(at)]
        gap = at[near + step] - at[near]
        close = (context[near + step] == context[near]) & (gap < 6 * scale)
        near, gap = near[close], gap[close]
        if not len(near):
            break
        far = gap >= 3 * scale
        first.append(at[near[far]])
        distance.append(gap[far])
        step += 1
    return np.concatenate([np.zeros(0, np.int64), *first]), np.concatenate([np.zeros(0, np.int64), *distance])


def meeting_regions(regions: Runs, prints: Fingerprints, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """Where two stretches of one short period meet out of step: (position, distance) of the runs across the seam."""
    regions = regions.where(np.argsort(regions.start, kind="stable"))
    at, distance = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    meet = (regions.start[1:] <= regions.end[:-1]) & (regions.period[1:] == regions.period[:-1])
    for k in np.flatnonzero(meet):
        period = regions.period[k]
        copies = regions.end[k] - period - np.arange(period)
        seam = np.full(period, regions.start[k + 1])
        copies = copies[prints.equal(copies, seam, period)]
        if len(copies):
            offset = (seam[0] - copies[0]) % period
            shifts = np.arange(3 * scale + (offset - 3 * scale) % period, 6 * scale, period)
            low = np.maximum(regions.start[k], regions.start[k + 1] - shifts)
            shared = low < np.minimum(regions.end[k], regions.end[k + 1] - shifts)
            at.append(low[shared])
            distance.append(shifts[shared])
    return np.concatenate(at), np.concatenate(distance)


def distinct_runs(found: Runs) -> Runs:
    """Each stretch once, with its smallest period."""
    order = np.lexsort(found[::-1])
    found = found.where(order)
    new = np.ones(len(order), bool)
    new[1:] = (found.start[1:] != found.start[:-1]) | (found.end[1:] != found.end[:-1])
    return found.where(new)


def joined(parts: list[Runs]) -> Runs:
    return distinct_runs(Runs(*(np.concatenate(columns) for columns in zip(*parts))))


def runs_of(words: np.ndarray, sizes: np.ndarray) -> Runs:
    """All runs of a sequence made of texts of the given ``sizes``, longest first, each followed by a separator."""
    found = joined([direct_runs(words, period) for period in range(1, SHORT_PERIODS + 1)])
    ends = np.cumsum(sizes + 1)
    prints = Fingerprints(words)
    keys, width, scale = (words.astype(np.uint64) + np.uint64(1)) * FACTOR, 1, 2
    while (texts := np.count_nonzero(sizes >= 6 * scale)):
        size = ends[texts - 1]
        keys = keys[:size]
        while width <= scale:  # hashes of twice as many words, from those of two halves
            context = (keys[:-width] ^ (keys[:-width] >> np.uint64(29))) * FACTOR + keys[width:]
            context ^= context >> np.uint64(32)
            if width < scale:
                keys = context
            width *= 2
        periodic = found.where((3 * found.period <= scale) & (found.end - found.start >= scale) & (found.end <= size))
        at = selected_positions(keys, scale, covered(len(keys), periodic.start, periodic.end - scale + 1))
        at = at[at < len(context)]
        pairs = equal_context_pairs(at, context[at], scale)
        seams = meeting_regions(periodic.where(periodic.end - periodic.start >= 3 * scale), prints, scale)
        at, distance = np.concatenate([pairs[0], seams[0]]), np.concatenate([pairs[1], seams[1]])
        start, end = prints.extend(at, distance)
        found = joined([found, Runs(start, end, distance).where(end - start >= 2 * distance)])
        keys, scale = context, 2 * scale
    return found


def find_in_group(texts: list[list[bytes]], min_length: int) -> Iterator[tuple[int, Runs]]:
    """(place in ``texts``, its runs) of each text of the group, longest first."""
    sizes = np.array([len(words) for words in texts])
    order = np.argsort(-sizes, kind="stable")
    numbers = WordNumbers()
    words = np.full(sizes.sum() + len(sizes), -1, np.int64)
    starts = np.cumsum(sizes[order] + 1) - sizes[order] - 1
    for k, start in zip(order, starts):
        words[start:start + sizes[k]] = np.fromiter(map(numbers.__getitem__, texts[k]), np.int64, sizes[k])
    words[starts + sizes[order]] = len(numbers) + np.arange(len(sizes))
    found = runs_of(words, sizes[order])
    found = found.where(found.end - found.start >= min_length)
    found = found.where(np.lexsort((found.period, found.start)))
    bounds = np.searchsorted(found.start, np.append(starts, len(words)))
    for k, start, low, high in zip(order, starts, bounds, bounds[1:]):
        yield k, Runs(found.start[low:high] - start, found.end[low:high] - start, found.period[low:high])


def groups_of(texts: Iterator[str | None]) -> Iterator[list[list[bytes]]]:
    """Words of consecutive texts, in groups of about ``GROUP_WORDS`` words."""
    group, size = [], 0
    for text in texts:
        group.append((text or "").encode("utf-8", "surrogatepass").split())
        size += len(group[-1]) + 1
        if size >= GROUP_WORDS:
            yield group
            group, size = [], 0
    if group:
        yield group


def collapse(words: list[bytes], runs: Runs) -> str:
    if len(runs.start):
        repeated = covered(len(words), runs.start + runs.period, runs.end)
        words = [word for word, again in zip(words, repeated.tolist()) if not again]
    return b" ".join(words).decode("utf-8", "surrogatepass")


def find_periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       min_length: int = 12) -> DataFrame:
    """One row per input row: its id, ``n_words``, ``runs`` by start and period, and ``collapsed_text``.

    Words are separated by ASCII white space and numbered from 0.  Runs of fewer than ``min_length``
    words are left out.  ``collapsed_text`` holds the words, joined by one space, without those that
    some run repeats (all after the run's first period).  A null or empty text has no words, no runs and
    an empty collapsed text; repeated rows each get their own result.
    """
    run = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for group in groups_of(value.as_py() for value in batch.column(1)):
                runs: list = [None] * len(group)
                for k, found in find_in_group(group, min_length):
                    runs[k] = found
                ends = np.cumsum([0, *(len(r.start) for r in runs)])
                start, end, period = (np.concatenate(column) for column in zip(*runs))
                values = pa.StructArray.from_arrays([pa.array(start), pa.array(end - start), pa.array(period)], fields=list(run))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(done, len(group)), pa.array(list(map(len, group)), pa.int64()),
                     pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values),
                     pa.array(list(map(collapse, group, runs)), pa.string())],
                    ["id", "n_words", "runs", "collapsed_text"])
                done += len(group)

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(scan, f"id long, n_words long, runs {RUNS}, collapsed_text string").withColumnRenamed("id", id_col)
