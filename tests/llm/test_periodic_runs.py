"""Periodic runs compared with a direct search over all periods, on small made-up texts."""

from __future__ import annotations

import random

import pytest

from lakeworks.llm.periodic_runs import collapsed_runs, run_digests, runs_of


def all_runs(words: list, least_words: int, least_repeats: int) -> list[tuple[int, int, int]]:
    """Every run, found by trying each period at each word."""
    found = []
    for period in range(1, len(words) // least_repeats + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end + period - start
            own = words[start:start + length]
            smallest = not any(own[q:] == own[:-q] for q in range(1, period))
            if end > start and length >= max(least_words, least_repeats * period) and smallest:
                found.append((start, length, period))
            start = max(end, start + 1)
    return sorted(found, key=lambda run: (run[0], run[2]))


@pytest.mark.parametrize("least_words, least_repeats", [(2, 2), (6, 3)])
def test_runs_equal_a_direct_search(least_words, least_repeats):
    draw = random.Random(5)
    for _ in range(1500):
        words = [draw.randrange(draw.randint(1, 4)) for _ in range(draw.randint(0, 40))]
        if draw.random() < 0.5 and words:
            start, period = draw.randrange(len(words)), draw.randint(1, 8)
            words = [w if i < start + period else words[start + (i - start) % period] for i, w in enumerate(words)]
        assert [tuple(run) for run in runs_of(words, least_words, least_repeats).tolist()] == all_runs(words, least_words, least_repeats)


@pytest.fixture(scope="module")
def collapsed(spark):
    """Made-up texts: plain, empty and looping ones; an extra column has the name of a result."""
    plain = " ".join(f"w{i}" for i in range(60))
    texts = [None, "", " \n\t", "one", plain, f"{plain} {plain}", f"{plain}\n" + "so it goes \t" * 9 + "so it end", "same " * 40,
             " ".join(["é 漢字"] * 12), f"{'a b ' * 12}{plain} {'x y z ' * 8}", "same " * 40]
    rows = [(i if i else None, text, i) for i, text in enumerate(texts)]
    found = collapsed_runs(spark.createDataFrame(rows, "doc_id long, text string, runs int"), ["doc_id", "runs", "text"])
    return texts, found


def test_texts_lose_all_but_the_first_period(collapsed):
    texts, found = collapsed
    rows = {row.row.runs: row for row in found.collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        words = (text or "").split()
        runs = all_runs(words, 24, 3)
        gone = {w for start, length, period in runs for w in range(start + period, start + length)}
        assert [tuple(run) for run in rows[i].runs] == runs
        assert (rows[i].n_words, rows[i].n_removed) == (len(words), len(gone))
        assert rows[i].kept == " ".join(w for j, w in enumerate(words) if j not in gone)
    assert rows[6].runs[0].period == 3 and rows[7].kept == "same" and len(rows[9].runs) == 2


def test_strongest_run_and_digest(collapsed):
    row = run_digests(collapsed[1].where("row.runs = 9")).first()
    assert (row.n_runs, row.start, row.length, row.period, row.exponent_milli) == (2, 0, 24, 2, 12000)
    empty = run_digests(collapsed[1].where("row.runs = 0")).first()
    assert (empty.n_runs, empty.start, empty.length, empty.period, empty.exponent_milli) == (0, None, None, None, None)
    assert empty.runs_sha256 == empty.collapsed_sha256


def test_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert collapsed_runs(docs, ["doc_id"]).count() == 0
