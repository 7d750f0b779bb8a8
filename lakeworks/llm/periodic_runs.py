"""Periodic runs: stretches of words that repeat themselves three times or more, such as looping output.

A run is a stretch of consecutive words in which words ``period`` apart are equal, ``period`` is the smallest such
distance, and no neighbouring word extends it. Runs follow from Lyndon roots: one period of every run is the
longest Lyndon word at its start, in the order of words or in the reverse order. So each position gives two
candidate roots. How far a root repeats to the right is the longest common extension of its start and its end, and
the same to the left in the reversed text. Both come in constant time from suffix trees (Ukkonen) of the text and of
its reversal: the extension is the depth of the lowest common ancestor of two leaves, a range minimum over the
depths where the tour of the tree turns from one leaf to the next.

A run of 24 words holds 16 words in a row that recur within it. Stretches without such a recurrence need no tree;
this is exact, and it leaves most texts out. Memory grows with the longest stretch that has one, by about 1 kB a word.

Defined results: null texts and texts without words have no runs and an empty collapsed text. Every row is judged
alone, so repeated rows and rows without an id get their own equal results.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeworks.llm.repeated_windows import _kept_words
from lakeworks.llm.word_arrays import _MULTIPLIERS, Words, mix, range_hashes, word_blocks

LEAST_WORDS, LEAST_REPEATS = 24, 3
RUNS_TYPE = "array<struct<start: long, length: long, period: long>>"


class SuffixTree:
    """The suffix tree of a sequence of positive integers that ends with 0, the only 0 in it."""

    def __init__(self, text: list[int]):
        n, width = len(text), max(text) + 1
        start, end, link, parent = [0], [0], [0], [0]
        child: dict[int, int] = {}  # node * width + first symbol of the edge -> node
        leaves = []
        node = edge = length = open_suffixes = 0
        for i, symbol in enumerate(text):
            open_suffixes += 1
            unlinked = 0
            while open_suffixes:
                if not length:
                    edge = i
                key = node * width + text[edge]
                below = child.get(key)
                if below is None:
                    child[key] = len(start)
                    branch = node
                else:
                    size = end[below] - start[below]
                    if length >= size:
                        node, edge, length = below, edge + size, length - size
                        continue
                    middle = start[below] + length
                    if text[middle] == symbol:
                        length += 1
                        if unlinked:
                            link[unlinked] = node
                        break
                    branch = len(start)
                    child[key] = branch
                    start.append(start[below])
                    end.append(middle)
                    link.append(0)
                    parent.append(node)
                    start[below] = middle
                    parent[below] = branch
                    child[branch * width + text[middle]] = below
                    child[branch * width + symbol] = len(start)
                leaves.append(len(start))
                start.append(i)
                end.append(n)
                link.append(0)
                parent.append(branch)
                if unlinked:
                    link[unlinked] = branch
                unlinked = branch
                open_suffixes -= 1
                if node:
                    node = link[node]
                elif length:
                    length -= 1
                    edge = i - open_suffixes + 1
        self.start, self.end, self.parent, self.leaves = start, end, parent, leaves
        edges = np.fromiter(child, np.int64, len(child))
        self._above, self._symbol = edges // width, edges % width
        self._below = np.fromiter(child.values(), np.int64, len(child))

    def tour(self, backwards: bool = False) -> tuple[np.ndarray, np.ndarray]:
        """The place of each suffix in sorted order, and the depth of the turn before each leaf.

        ``backwards`` sorts by the reverse order of symbols; a prefix comes first in both orders.
        """
        symbol = np.where(self._symbol > 0, -self._symbol, -len(self.start) * 2) if backwards else self._symbol
        order = np.lexsort((-symbol, self._above))
        below = self._below[order].tolist()
        first = np.searchsorted(self._above[order], np.arange(len(self.start) + 1)).tolist()
        start, end, parent = self.start, self.end, self.parent
        depth = [0] * len(start)
        visited, turns = [], []
        stack, turning = below[first[0]:first[1]], True
        while stack:
            node = stack.pop()
            above = depth[parent[node]]
            if turning:
                turns.append(above)
            if first[node] == first[node + 1]:
                visited.append(node)
                turning = True
            else:
                depth[node] = above + end[node] - start[node]
                stack += below[first[node]:first[node + 1]]
                turning = False
        place = np.empty(len(start), dtype=np.int64)
        place[visited] = np.arange(len(visited))
        return place[self.leaves], np.array(turns, dtype=np.int32)


class CommonExtensions:
    """The length of the longest common prefix of any two suffixes, from a table of range minima."""

    def __init__(self, place: np.ndarray, turns: np.ndarray):
        self.place, self.least = place, [turns]
        while 2 << (len(self.least) - 1) <= len(turns):
            half = 1 << (len(self.least) - 1)
            self.least.append(np.minimum(self.least[-1][:-half], self.least[-1][half:]))

    def __call__(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """For suffixes i and j, which differ."""
        a, b = self.place[i], self.place[j]
        low, high = np.minimum(a, b) + 1, np.maximum(a, b) + 1
        level = np.frexp((high - low).astype(np.float64))[1] - 1
        out = np.empty(len(a), dtype=np.int64)
        for k in np.unique(level).tolist():
            at = np.flatnonzero(level == k)
            out[at] = np.minimum(self.least[k][low[at]], self.least[k][high[at] - (1 << k)])
        return out


def _next_smaller(place: list[int]) -> list[int]:
    """For each suffix but the last, the next one that sorts before it: the end of the longest Lyndon word there."""
    after = [0] * len(place)
    for i in range(len(place) - 2, -1, -1):
        j, own = i + 1, place[i]
        while place[j] > own:
            j = after[j]
        after[i] = j
    return after[:-1]


def runs_of(words: list, least_words: int = LEAST_WORDS, least_repeats: int = LEAST_REPEATS) -> np.ndarray:
    """All runs of a sequence, as rows of start, length and period, sorted by start and period."""
    n = len(words)
    if n < 2:
        return np.zeros((0, 3), dtype=np.int64)
    codes: dict = {}
    text = [codes.setdefault(w, len(codes) + 1) for w in words]
    tree = SuffixTree([*text, 0])
    place, turns = tree.tour()
    right = CommonExtensions(place, turns)
    left = CommonExtensions(*SuffixTree([*reversed(text), 0]).tour())
    found = []
    for order in (place, tree.tour(backwards=True)[0]):
        i = np.arange(n)
        j = np.array(_next_smaller(order.tolist()))
        start, end = i - left(n - i, n - j), j + right(i, j)
        keep = end - start >= np.maximum(least_words, least_repeats * (j - i))
        found.append(np.stack([start, end - start, j - i], axis=1)[keep])
    found = np.unique(np.concatenate(found), axis=0)
    return found[np.lexsort((found[:, 2], found[:, 0]))]


def _recurring(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Stretches of words, as starts and ends, that are covered by runs of ``size`` words found twice within them."""
    at, stretch = words.windows(size)
    if not len(at):
        return at, at
    grams = range_hashes(words.hashes(), at, at + size, _MULTIPLIERS[1])
    while True:
        keys = mix(grams ^ mix(stretch.astype(np.uint64)))
        order = np.argsort(keys)
        same = keys[order[1:]] == keys[order[:-1]]
        twice = np.zeros(len(keys), dtype=bool)
        twice[order[1:]] = same
        twice[order[:-1]] |= same
        cut = len(at)
        at, grams, stretch = at[twice], grams[twice], stretch[twice]
        new = np.ones(len(at), dtype=bool)
        new[1:] = (at[1:] > at[:-1] + size) | (stretch[1:] != stretch[:-1])
        stretch = np.cumsum(new)
        if len(at) == cut or not len(at):
            first = np.flatnonzero(new)
            return at[first], at[np.append(first[1:], len(at)) - 1] + size if len(at) else at


def _block_runs(words: Words, least_words: int, least_repeats: int) -> tuple[np.ndarray, np.ndarray]:
    """The runs of all texts of a block and the text of each."""
    found, rows = [np.zeros((0, 3), dtype=np.int64)], [np.zeros(0, dtype=np.int64)]
    for start, end in zip(*(x.tolist() for x in _recurring(words, least_words * (least_repeats - 1) // least_repeats))):
        runs = runs_of(words.text(start, end).split(), least_words, least_repeats)
        row = int(np.searchsorted(words.first, start, side="right")) - 1
        found.append(runs + [start - words.first[row], 0, 0])
        rows.append(np.full(len(runs), row))
    return np.concatenate(found), np.concatenate(rows)


def _lists(sizes: np.ndarray, columns: dict[str, np.ndarray]) -> pa.Array:
    items = pa.StructArray.from_arrays([pa.array(v, pa.int64()) for v in columns.values()], names=list(columns))
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32()), items)


def collapsed_runs(docs: DataFrame, keep: list[str], least_words: int = LEAST_WORDS, least_repeats: int = LEAST_REPEATS) -> DataFrame:
    """Finds the runs of each ``text`` and cuts each of them down to its first period.

    Runs have at least ``least_words`` words and ``least_repeats`` (2 or more) periods. Returns ``row`` (a struct of
    the input columns named in ``keep``), n_words, n_removed, ``runs`` by start and period, with starts counted in
    words from 0, and ``kept``, the remaining words joined by one space.
    """
    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in word_blocks(batch.column("text")):
                runs, row = _block_runs(words, least_words, least_repeats)
                n = len(words.offsets) - 1
                sizes = np.bincount(row, minlength=n)
                start, length, period = runs.T
                spans = _lists(sizes, {"start": start + period, "end": start + length})
                own = pa.StructArray.from_arrays(
                    [batch.column("row").slice(words.rows.start, n), _lists(sizes, {"start": start, "length": length, "period": period})],
                    names=["row", "runs"])
                text = batch.column("text").slice(words.rows.start, n)
                for part in _kept_words([pa.RecordBatch.from_arrays([own, text, spans], names=["row", "text", "spans"])]):
                    row_part, runs_part = part.column("row").flatten()
                    yield pa.RecordBatch.from_arrays([row_part, part.column("n_words"), part.column("n_removed"), runs_part, part.column("kept")],
                                                     names=["row", "n_words", "n_removed", "runs", "kept"])

    rows = docs.select(F.struct(*[docs[c] for c in keep]).alias("row"), docs["text"].alias("text"))
    kind = rows.schema["row"].dataType.simpleString()
    return rows.mapInArrow(collapse, f"row {kind}, n_words long, n_removed long, runs {RUNS_TYPE}, kept string")


def _strongest(runs: Column) -> Column:
    """The run with most periods; of equal ones the first, then the one with the smallest period."""
    return F.array_max(F.transform(runs, lambda r: F.struct(
        (r["length"] / r["period"]).alias("exponent"), (-r["start"]).alias("before"), (-r["period"]).alias("shorter"), r["length"].alias("length"))))


def run_digests(collapsed: DataFrame) -> DataFrame:
    """Per row of ``collapsed_runs``: the number of runs, the strongest one, and digests of all runs and of the kept words."""
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    top = collapsed.withColumn("top", _strongest(F.col("runs")))
    return top.select(
        "row.*", F.size("runs").cast("long").alias("n_runs"), (-F.col("top.before")).alias("start"), "top.length",
        (-F.col("top.shorter")).alias("period"), F.expr("(1000 * top.length) div -top.shorter").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform(lines, lambda line: F.concat(line, F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2("kept", 256).alias("collapsed_sha256"))
