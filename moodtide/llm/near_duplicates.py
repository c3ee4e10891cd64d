"""Near-duplicate documents: an exact Jaccard join of word-shingle sets by PartEnum signatures.

Sets are banded by size.  Within a band two sets that are similar enough differ in at most ``k``
shingles, so if the hash range is cut into ``n1`` cells, some cell holds few of those differences.
That cell is cut again into ``n2`` parts, and one of the enumerated choices of parts must be equal in
both sets: it is their shared signature.  Candidates are then compared exactly.

Work is by distinct set, so copies cost nothing.  Each set is first compared with the most central
set it shares a signature with, which joins large groups with one comparison a member.  Sets that
still share signatures across components are cut once more, into single shingles, of which each keeps
only the rarest that a similar set can't all lack: what a large family has in common no longer pairs
its members.  Of the pairs left, those that their sizes or distances don't rule out are compared.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import combinations
from math import comb, exp
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moodtide.llm.components import connected_components
from moodtide.llm.shingles import WordHashes, mixed, set_key, shingle_set
from moodtide.llm.staging import free_name, stored

SIGNATURES_PER_BUCKET = 2_000_000
SIGNATURES_PER_BATCH = 500_000
RARE = 0.01
SPARE_SHARE = 0.15
POPULAR = 24


class Cells(NamedTuple):
    """``n1`` cells of ``n2`` parts, of which all choices that leave out ``k2`` are signatures."""

    n1: int
    n2: int
    k2: int
    spare: int  # cells beyond the pigeonhole's need, which make up for cells with an empty choice


def above(mean: float, count: int) -> float:
    """Chance that a Poisson variable of this mean is above ``count``."""
    term = total = exp(-mean)
    for k in range(1, count + 1):
        term *= mean / k
        total += term
    return 1 - total


@lru_cache(maxsize=None)
def cells_for(least: int, most: int, k: int) -> Cells:
    """The cheapest cut for sets of ``least`` to ``most`` shingles with up to ``k`` differences."""
    best = None
    for k2 in range(min(k, 4) + 1):
        for n2 in range(k2 + 1, k2 + 5):
            need = k // (k2 + 1) + 1
            least_spare = int(SPARE_SHARE * need) if k2 == 0 else 0
            for spare in range(least_spare, least_spare + max(3, need // 4)):
                n1 = need + spare
                empty = n1 * comb(n2, k2) * (1 - (n2 - k2) / (n1 * n2)) ** least
                cost = (above(empty, spare) > RARE, n1 * comb(n2, k2))
                if best is None or cost < best[0]:
                    best = cost, Cells(n1, n2, k2, spare)
    return best[1]


def band_of(size: int, percent: int) -> list[tuple[int, int, int]]:
    """(number, least, most) of the size's band and of the one below, with which pairs are shared."""
    least, number, below = 1, 0, None
    while (most := least * 100 // percent) < size:
        below = (number, least, most)
        least, number = most + 1, number + 1
    return [(number, least, most)] + ([below] if below else [])


def signatures(shingles: np.ndarray, percent: int) -> list[tuple[np.ndarray, int]]:
    """For each band of a sorted set its signatures, and how many of them it can do without.

    Any two sets with the given Jaccard percent share at least one signature, and still do when each
    leaves out as many as it can do without.
    """
    found, size = [], len(shingles)
    sums = np.concatenate([[np.uint64(0)], np.cumsum(mixed(shingles), dtype=np.uint64)])
    for number, least, most in band_of(size, percent):
        differences = lambda a, b: (100 - percent) * (a + b) // (100 + percent)
        cut = cells_for(least, most, differences(most, most * 100 // percent))
        parts = cut.n1 * cut.n2
        edges = np.arange(parts + 1, dtype=np.uint64) * np.uint64(((1 << 64) - 1) // parts)
        at = np.searchsorted(shingles, edges)
        at[-1] = size
        content = (sums[at[1:]] - sums[at[:-1]]).reshape(cut.n1, cut.n2)
        held = np.diff(at).reshape(cut.n1, cut.n2)
        place = np.arange(cut.n1, dtype=np.uint64) * np.uint64(1 << 20) + np.uint64(number << 44)
        keys, filled = [], []
        for no, chosen in enumerate(combinations(range(cut.n2), cut.n2 - cut.k2)):
            keys.append(mixed(content[:, chosen].sum(axis=1, dtype=np.uint64) + mixed(place + np.uint64(no + 1))))
            filled.append(held[:, chosen].sum(axis=1) > 0)
        keys, filled = np.stack(keys), np.stack(filled)
        # Differences to the largest partner that shares this band, each of which spoils one cell at most.
        partner = size * 100 // percent if size <= most else most
        room = cut.n1 - 1 - differences(size, partner) // (cut.k2 + 1) - int((~filled.all(axis=0)).sum())
        # Empty choices say little; they are needed only where more cells have one than can be spared.
        found.append((keys[filled], room if cut.k2 == 0 else 0) if room >= 0 else (keys.ravel(), 0))
    return found


def set_table(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(id, n_shingles, set) of every row."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            sets = [shingle_set(text.as_py(), hashes) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(map(len, sets), pa.int64()),
                                              pa.array(map(set_key, sets), pa.int64())], ["id", "n_shingles", "set"])

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(measure, "id long, n_shingles long, set long")


def shared_signatures(docs: DataFrame, text_col: str, sign_set: Callable, buckets: int) -> DataFrame:
    """(signature, set, band, room) of all signatures by ``sign_set`` that at least two different sets have.

    ``room`` is how many signatures the set can do without in that one of its two bands.

    Signatures travel as packed arrays, one for each bucket of their hash range and batch of texts.
    """
    entry = np.dtype([("signature", "<u4"), ("set", "<i8"), ("room", "<i2")])  # room is negative in the lower band

    def packed(keys: list[np.ndarray], sets: list[int], rooms: list[int]) -> pa.RecordBatch:
        key, sizes = np.concatenate(keys), [len(k) for k in keys]
        bucket = ((key >> np.uint64(32)) % np.uint64(buckets)).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        entries = np.empty(len(key), entry)
        entries["signature"] = key[order].astype(np.uint32)
        entries["set"] = np.repeat(np.array(sets, np.int64), sizes)[order]
        entries["room"] = np.repeat(np.array(rooms, np.int16), sizes)[order]
        ends = np.cumsum(np.bincount(bucket, minlength=buckets)).tolist()
        rows = [(b, entries[start:end].tobytes()) for b, (start, end) in enumerate(zip([0, *ends], ends)) if end > start]
        return pa.RecordBatch.from_arrays([pa.array([b for b, _ in rows], pa.int64()), pa.array([x for _, x in rows], pa.binary())],
                                          ["bucket", "entries"])

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, seen, size = WordHashes(), set(), 0
        keys, sets, rooms = [], [], []
        for batch in batches:
            for text in batch.column(0):
                shingles = shingle_set(text.as_py(), hashes)
                if not len(shingles) or (own := set_key(shingles)) in seen:
                    continue
                seen.add(own)
                for lower, (signed, room) in enumerate(sign_set(shingles)):
                    keys.append(signed)
                    sets.append(own)
                    rooms.append(-1 - min(room, 30_000) if lower else min(room, 30_000))
                    size += len(signed)
                if size >= SIGNATURES_PER_BATCH:
                    yield packed(keys, sets, rooms)
                    keys, sets, rooms, size = [], [], [], 0
        if size:
            yield packed(keys, sets, rooms)

    def match(table: pa.Table) -> pa.Table:
        entries = np.concatenate([np.frombuffer(x.as_buffer(), entry) for x in table.column("entries")])
        entries = entries[np.lexsort((entries["set"], entries["signature"]))]
        new = np.ones(len(entries), bool)
        new[1:] = entries[1:] != entries[:-1]
        entries = entries[new]
        same = entries["signature"][1:] == entries["signature"][:-1]
        shared = entries[np.concatenate([same, [False]]) | np.concatenate([[False], same])]
        key = shared["signature"].astype(np.int64) + (table.column("bucket")[0].as_py() << 32)
        room = shared["room"].astype(np.int32)
        return pa.table({"signature": key, "set": shared["set"].astype(np.int64), "band": (room < 0).astype(np.int32),
                         "room": np.where(room < 0, -1 - room, room)})

    signed = docs.select(F.col(text_col).alias("text")).mapInArrow(sign, "bucket long, entries binary")
    return signed.groupBy("bucket").applyInArrow(match, "signature long, set long, band int, room int")


def telling(shared: DataFrame) -> DataFrame:
    """(signature, set) without popular signatures wherever a set can do without all of its own.

    A passage that many documents quote gives them signatures in common though they aren't similar.
    Sets that consist mostly of such signatures, as in large groups of near copies, keep them.
    """
    popular = shared.groupBy("signature").count().where(F.col("count") > POPULAR).select("signature", F.lit(1).alias("popular"))
    marked = shared.join(popular, "signature", "left")
    enough = marked.groupBy("set", "band").agg((F.count("popular") <= F.first("room")).alias("spared"))
    return marked.join(enough, ["set", "band"]).where("popular IS NULL OR NOT spared").select("signature", "set")


def single_shingles(shingles: np.ndarray) -> list[tuple[np.ndarray, int]]:
    """The finest cut of a set: every shingle is a signature."""
    return [(shingles, 0)]


def rarest(shingles: DataFrame, sizes: DataFrame, percent: int) -> DataFrame:
    """(signature, set, rank): the rarest shingles of each set, one of which every similar set has too.

    A similar set has at least ``percent`` of the set's shingles.  Both rank shingles by the same
    frequencies, most frequent first, so the rarest one in common has as high a rank in both as they
    have shingles in common.  Ranks are one too high, in case two shingles of a set have the same hash.
    """
    counts = shingles.groupBy("signature").agg(F.count(F.lit(1)).alias("count"))
    frequent_first = Window.partitionBy("set").orderBy(F.desc("count"), "signature")
    ranked = shingles.join(counts, "signature").withColumn("rank", F.row_number().over(frequent_first) + 1)
    return ranked.join(sizes, "set").where(100 * F.col("rank") >= percent * F.col("n_shingles")).select("signature", "set", "rank")


def compared(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """``pairs`` (a, b) with ``common`` and ``joint``, the sizes of their sets' intersection and union."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, last, left = WordHashes(), None, None
        for batch in batches:
            a, b, text_a, text_b = batch.columns
            common, joint = [], []
            for k in range(batch.num_rows):
                if (key := a[k].as_py()) != last:
                    last, left = key, shingle_set(text_a[k].as_py(), hashes)
                right = shingle_set(text_b[k].as_py(), hashes)
                common.append(len(np.intersect1d(left, right, assume_unique=True)))
                joint.append(len(left) + len(right) - common[-1])
            yield pa.RecordBatch.from_arrays([a, b, pa.array(common, pa.int64()), pa.array(joint, pa.int64())], ["a", "b", "common", "joint"])

    both = (pairs.join(texts.select(F.col("set").alias("b"), F.col("text").alias("text_b")), "b")
            .join(texts.select(F.col("set").alias("a"), F.col("text").alias("text_a")), "a"))
    return both.select("a", "b", "text_a", "text_b").mapInArrow(compare, "a long, b long, common long, joint long")


def centres(shared: DataFrame) -> DataFrame:
    """(b, a): for each set the most central set that it shares a signature with, if that isn't itself.

    The more signatures a set shares, the more central it is: originals come before their edits.
    """
    rank = F.struct(F.col("degree"), F.col("set"))
    ranked = shared.join(shared.groupBy("set").agg(F.count(F.lit(1)).alias("degree")), "set").select("signature", "set", rank.alias("rank"))
    first = ranked.groupBy("signature").agg(F.max("rank").alias("centre"))
    return (ranked.join(first, "signature").groupBy(F.col("set").alias("b")).agg(F.max("centre").alias("centre"))
            .select("b", F.col("centre.set").alias("a")).where("a <> b"))


def split_signatures(placed: DataFrame) -> DataFrame:
    """The rows of those signatures whose sets are in more than one component (``label``)."""
    split = placed.groupBy("signature").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low < high")
    return placed.join(split.select("signature"), "signature")


def open_pairs(rare: DataFrame, sizes: DataFrame, tested: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """Pairs that share a rare shingle, are in different components and may still be similar.

    Two sets can't be if the rarest shingle in common ranks too low, if their sizes differ too much, or
    if their distances to the same centre do: Jaccard distance obeys the triangle inequality.
    """
    far = (100 - percent) / 100 + 1e-9
    known = (sizes.join(groups.withColumnRenamed("node", "set"), "set", "left")
             .join(tested.select(F.col("b").alias("set"), F.col("a").alias("centre"), (1 - F.col("common") / F.col("joint")).alias("distance")), "set", "left")
             .select("set", "n_shingles", F.coalesce("component", "set").alias("label"), F.coalesce("centre", "set").alias("centre"),
                     F.coalesce("distance", F.lit(0.0)).alias("distance")))
    placed = split_signatures(rare.join(known, "set"))
    left, right = (placed.select("signature", *[F.col(c).alias(f"{c}_{s}") for c in [*known.columns, "rank"]]) for s in "ab")
    return (left.join(right, "signature").where("label_a <> label_b AND set_a < set_b")
            .where((100 + percent) * F.least("rank_a", "rank_b") >= percent * (F.col("n_shingles_a") + F.col("n_shingles_b")))
            .where(100 * F.least("n_shingles_a", "n_shingles_b") >= percent * F.greatest("n_shingles_a", "n_shingles_b"))
            .where((F.col("centre_a") != F.col("centre_b")) | (F.abs(F.col("distance_a") - F.col("distance_b")) <= far))
            .select(F.col("set_a").alias("a"), F.col("set_b").alias("b")).distinct()
            .join(tested.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")), ["a", "b"], "left_anti"))


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 80) -> DataFrame:
    """One row per input row: id, ``n_shingles`` and ``component_id``.

    Two texts link when their sets of five-word shingles have a Jaccard similarity of ``percent`` or
    more; ``component_id`` is the smallest id that links reach, the row's own included.  Texts that
    are null or have no words link with nothing.  A null id doesn't count as smallest.
    """
    sets = stored(set_table(docs, id_col, text_col), "shingle-sets")
    total = sets.agg(F.sum("n_shingles")).first()[0] or 0
    parallel = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    buckets = max(2 * parallel, total // SIGNATURES_PER_BUCKET)
    shared = stored(shared_signatures(docs, text_col, lambda s: signatures(s, percent), buckets), "shared-signatures")
    shared = stored(telling(shared), "telling-signatures")

    chosen = sets.where("n_shingles > 0").groupBy("set").agg(F.min("id").alias("id")).join(shared.select("set").distinct(), "set")
    texts = stored(docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
                   .join(chosen, "id").select("set", "text"), "candidate-texts")
    similar = 100 * F.col("common") >= percent * F.col("joint")
    tested = stored(compared(centres(shared), texts), "tested-pairs")
    links = tested.where(similar).select("a", "b")
    groups = connected_components(links)
    sizes = sets.select("set", "n_shingles").distinct()
    placed = shared.join(groups.withColumnRenamed("node", "set"), "set", "left").withColumn("label", F.coalesce("component", "set"))
    unsettled = texts.join(split_signatures(placed).select("set").distinct(), "set")
    single = stored(shared_signatures(unsettled, "text", single_shingles, buckets).select("signature", "set"), "single-shingles")
    pairs = open_pairs(rarest(single, sizes, percent), sizes, tested, groups, percent)
    more = stored(compared(pairs, texts), "further-pairs").where(similar).select("a", "b")
    groups = connected_components(links.union(more)) if not more.isEmpty() else groups

    label = F.coalesce("component", "set")
    labelled = (sets.join(groups.withColumnRenamed("node", "set"), "set", "left")
                .select("id", "n_shingles", F.when(F.col("n_shingles") > 0, label).alias("label")))
    smallest = labelled.where("label IS NOT NULL").groupBy("label").agg(F.min("id").alias("component_id"))
    return labelled.join(smallest, "label", "left").select(
        F.col("id").alias(id_col), "n_shingles", F.coalesce("component_id", "id").alias("component_id"))


def keep_representatives(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 80) -> DataFrame:
    """The rows whose id is the smallest of their near-duplicate group, with all their columns.

    Null and empty texts are in no group and stay.  Rows that share that smallest id, and rows without an id, all stay.
    """
    groups = near_duplicate_groups(docs, id_col, text_col, percent)
    copy = free_name(docs, "copy")
    copies = groups.where(F.col(id_col) != F.col("component_id")).select(F.col(id_col).alias(copy))
    return docs.join(copies, F.col(id_col) == F.col(copy), "left_anti")
