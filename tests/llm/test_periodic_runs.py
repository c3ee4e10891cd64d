"""Periodic runs: equal to trying every period at every place, on texts of few words that repeat themselves a lot."""

from __future__ import annotations

import random

import pytest

from moodtide.llm import periodic_runs
from tests.llm.odd_rows import ODD, frame


def every_run(words: list[str], min_length: int) -> list[tuple[int, int, int]]:
    """(start, length, period) of all runs, by comparing all words with all later ones."""
    smallest: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end > start and end + period - start >= max(min_length, 2 * period):
                smallest.setdefault((start, end + period - start), period)
            start = end + 1
    return sorted((start, length, period) for (start, length), period in smallest.items())


def kept_words(words: list[str], runs: list[tuple[int, int, int]]) -> str:
    again = {k for start, length, period in runs for k in range(start + period, start + length)}
    return " ".join(word for k, word in enumerate(words) if k not in again)


def repetitive_text(rng: random.Random) -> str:
    """Up to 300 words: random ones, or pieces repeated whole, some of which repeat a few words themselves."""
    size, words = rng.randint(0, 300), []
    if rng.random() < 0.3:
        return " ".join(rng.choices("ab", k=size))
    while len(words) < size:
        piece = rng.choices("aabbc", k=rng.randint(1, 40))
        if rng.random() < 0.5:
            piece = (piece[:rng.randint(1, 4)] * 60)[:rng.randint(1, 60)]
        words += piece * rng.randint(1, 4)
    return "\n".join(words[:size])


def runs_by_id(rows) -> dict[int, list[tuple[int, int, int]]]:
    return {r.doc_id: [tuple(run) for run in r.runs] for r in rows}


def test_all_runs_of_repetitive_texts(spark):
    rng = random.Random(3)
    texts = {k: repetitive_text(rng) for k in range(400)}
    for min_length in (2, 12):
        rows = periodic_runs.find_periodic_runs(frame(spark, texts), min_length=min_length).collect()
        expected = {k: every_run(text.split(), min_length) for k, text in texts.items()}
        assert runs_by_id(rows) == expected
        assert {r.doc_id: r.collapsed_text for r in rows} == {k: kept_words(t.split(), expected[k]) for k, t in texts.items()}


@pytest.mark.parametrize("short", [1, 2, 3, 5])
def test_long_period_of_short_ones(short):
    """Two copies of one stretch that has a short period itself: the place where they meet gives the long period."""
    for size in range(6 * short + 1, 8 * short + 40):
        words = [str(k % short) for k in range(size)] * 2 + ["end"]
        (_, found), = periodic_runs.find_in_group([[w.encode() for w in words]], 2)
        runs = sorted(zip(found.start.tolist(), (found.end - found.start).tolist(), found.period.tolist()))
        assert runs == every_run(words, 2)


def test_groups_do_not_change_results(spark, monkeypatch):
    rng = random.Random(4)
    texts = [repetitive_text(rng) for _ in range(60)]
    whole = list(periodic_runs.groups_of(iter(texts)))
    monkeypatch.setattr(periodic_runs, "GROUP_WORDS", 100)
    parts = list(periodic_runs.groups_of(iter(texts)))
    assert len(whole) == 1 < len(parts)
    assert [words for group in parts for words in group] == whole[0]
    one = {k: [c.tolist() for c in runs] for k, runs in periodic_runs.find_in_group(whole[0], 2)}
    many = [dict(periodic_runs.find_in_group(group, 2)) for group in parts]
    assert [one[k] for k in range(60)] == [[c.tolist() for c in group[k]] for group in many for k in range(len(group))]


def test_odd_rows_and_empty_table(spark):
    docs = frame(spark, ODD)
    rows = periodic_runs.find_periodic_runs(docs).collect()
    assert len(rows) == len(ODD)
    assert {r.doc_id: (r.n_words, r.collapsed_text) for r in rows if r.doc_id in (1, 2, 3, 5)} == {
        1: (0, ""), 2: (0, ""), 3: (0, ""), 5: (40_000, "word")}
    assert runs_by_id(rows)[5] == [(0, 40_000, 1)]
    assert periodic_runs.find_periodic_runs(docs.limit(0)).collect() == []
