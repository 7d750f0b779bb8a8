"""Token sequences of a fixed size, packed from whole documents with as little room left over as possible.

Only the histogram of lengths decides how to pack, and it has at most ``size`` entries however large the corpus is.
Patterns are sets of two or three lengths that fill a sequence exactly. Non-negative least squares fits how often each
is used to the histogram. The counts are rounded as far as there are documents, and what is left over is packed best
fit first, longest documents first, many equal ones in one step. The plan is a table of intervals: documents number
so-and-so to so-and-so of one length go to the sequences from number x on, at one offset. Each document has a number
among those of its length, counted per block of rows and then over the blocks, so Spark places all rows at once.

Words between white space are tokenized once each and looked up after that. This gives the same ids as whole texts for
tokenizers that drop white space and split there.

Defined results: a null or empty text is a document of the end id alone. Repeated rows are packed as often as they
occur. No document shares a piece with another one, and nothing is cut that fits a sequence.
"""

from __future__ import annotations

import os
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeworks.llm.storage import stored
from lakeworks.llm.word_arrays import Words, word_blocks
from lakeworks.session import in_small_batches

SIZE, END_ID = 2048, 0
TOKENIZER = "word_bpe_49k.json"
BLOCK_BYTES = 1 << 21
#: The memory of words starts anew beyond this size; each word takes so many bytes besides its letters.
KNOWN_BYTES, WORD_BYTES, AT_ONCE = 1 << 27, 200, 64
#: Stands between words that are tokenized together; a control character that texts hardly ever hold.
MARK = "\x7f"
PIECES_TYPE = "doc_id long, piece int, start long, length long, ids binary"
#: Patterns enter the fit by groups, with so many gradient steps after each, while they still explain this share of a count.
FIT_GROUPS, FIT_GROUP, FIT_STEPS, LEAST_GAIN = 30, 256, 120, 0.1
#: Exact patterns can use up the short documents that one very frequent length needs; then less of the fit is used.
SHARES = [2.0**-k for k in range(8)]


class WordTokenizer:
    """Token ids of words, with a memory of the words seen so far."""

    def __init__(self, content: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(content)
        mark = self.encoded(MARK)
        self.mark = mark[0] if len(mark) == 1 else None
        self.forget()

    def forget(self) -> None:
        self.known: dict[bytes, int] = {}
        self.flat, self.bounds, self.bytes = np.zeros(0, dtype=np.uint32), np.zeros(1, dtype=np.int64), 0

    def encoded(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, dtype=np.uint32)

    def coded(self, words: list[bytes]) -> tuple[np.ndarray, list[int]]:
        """The ids of all words, one after another, and how many each word has.

        A call of the tokenizer takes longer than most words do, so one call gets them all, with marks between them.
        Where the ids hold more marks than were set, or fewer, the words are tokenized one by one.
        """
        if self.mark is not None:
            ids = self.encoded(f" {MARK} ".encode().join(words).decode())
            at = (ids == self.mark).nonzero()[0].tolist()
            if len(at) == len(words) - 1:
                return ids[ids != self.mark], [end - start - 1 for start, end in pairwise([-1, *at, len(ids)])]
        alone = [self.encoded(w.decode()) for w in words]
        return np.concatenate(alone), [len(ids) for ids in alone]

    def ids(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """An array of ids, and where those of each word start and end in it."""
        if self.bytes > KNOWN_BYTES:
            self.forget()
        new = [w for w in words if w not in self.known]
        flat, sizes = [self.flat], []
        for at in range(0, len(new), AT_ONCE):  # the tokenizer's own results take far more memory than the ids
            coded, own = self.coded(new[at:at + AT_ONCE])
            flat.append(coded)
            sizes += own
        self.known.update(zip(new, range(len(self.known), len(self.known) + len(new))))
        self.bytes += sum(map(len, new)) + WORD_BYTES * len(new)
        self.flat = np.concatenate(flat)
        self.bounds = np.append(self.bounds, self.bounds[-1] + np.cumsum(sizes, dtype=np.int64))
        at = np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))
        return self.flat, self.bounds[at], self.bounds[at + 1]


@lru_cache(maxsize=2)
def _word_tokenizer(content: str) -> WordTokenizer:
    return WordTokenizer(content)


def _document_ids(words: Words, tokenizer: WordTokenizer) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all texts of a block, each closed by the end id, and where each text starts."""
    # A word and the white space after it make one entry, so that entries lie side by side in the buffer.
    bounds = np.append(words.start, len(words.data)).astype(np.int64)
    entries = pa.Array.from_buffers(pa.large_binary(), len(words.start), [None, pa.py_buffer(bounds), pa.py_buffer(words.data)])
    coded = entries.dictionary_encode()
    distinct, letters = np.frombuffer(coded.dictionary.buffers()[1], np.int64, len(coded.dictionary) + 1).tolist(), coded.dictionary.buffers()[2]
    letters = letters.to_pybytes() if letters else b""
    ids, start, end = tokenizer.ids([letters[a:b] for a, b in pairwise(distinct)])
    index = coded.indices.to_numpy()
    own = (end - start)[index]
    after = np.concatenate([[0], np.cumsum(own)])
    tokens = ids[np.repeat(start[index] - after[:-1], own) + np.arange(after[-1])]
    starts = after[words.first]
    out = np.full(len(tokens) + len(starts) - 1, END_ID, dtype=np.uint32)
    out[np.arange(len(tokens)) + np.repeat(np.arange(len(starts) - 1), np.diff(starts))] = tokens
    return out, starts + np.arange(len(starts))


def token_pieces(docs: DataFrame, tokenizer: str, size: int = SIZE) -> DataFrame:
    """The token ids of each document, an end id last, cut into pieces of ``size`` if there are more.

    ``tokenizer`` is the content of a tokenizer file. ``ids`` holds 32-bit little-endian numbers.
    """
    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = _word_tokenizer(tokenizer)
        for batch in batches:
            for words in word_blocks(batch.column("text"), BLOCK_BYTES):
                ids, starts = _document_ids(words, own)
                count = -(-np.diff(starts) // size)
                row = np.repeat(np.arange(len(count)), count)
                piece = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
                start = starts[row] + piece * size
                bounds = np.append(start, len(ids))
                for at in range(0, len(row), 1024):
                    to = min(at + 1024, len(row))
                    offsets = ((bounds[at:to + 1] - bounds[at]) * 4).astype(np.int32)
                    packed = pa.py_buffer(ids[bounds[at]:bounds[to]].astype("<u4"))
                    yield pa.RecordBatch.from_arrays([
                        batch.column("doc_id").take(pa.array(row[at:to] + words.rows.start)), pa.array(piece[at:to], pa.int32()),
                        pa.array(piece[at:to] * size), pa.array(np.diff(bounds)[at:to]),
                        pa.Array.from_buffers(pa.binary(), to - at, [None, pa.py_buffer(offsets), packed]),
                    ], names=["doc_id", "piece", "start", "length", "ids"])

    return in_small_batches(docs.select(F.col("doc_id").cast("long"), "text")).mapInArrow(pieces, PIECES_TYPE)


def exact_patterns(lengths: np.ndarray, size: int) -> np.ndarray:
    """All sets of two or three of the given lengths with the sum ``size``; a 0 stands for no third document."""
    there = np.zeros(size + 1, dtype=bool)
    there[lengths] = True
    there[0] = True
    found = []
    for a in np.flatnonzero(there[:size // 3 + 1]).tolist():
        b = np.arange(max(a, 1), (size - a) // 2 + 1)
        b = b[there[b] & there[size - a - b]]
        found.append(np.stack([np.full(len(b), a), b, size - a - b], axis=1))
    return np.concatenate(found)


def fitted_counts(counts: np.ndarray, patterns: np.ndarray) -> dict[tuple[int, ...], float]:
    """How often to use each pattern so that together they come closest to ``counts``, by non-negative least squares.

    Errors count in proportion to the number of documents of a length.
    Patterns that lower the error most enter by groups in which no length occurs twice. After each group, accelerated
    gradient steps that stop at 0 fit the counts of all patterns so far, and those left at 0 leave.
    """
    size = len(counts) - 1
    weight = 1 / (1 + counts)

    def missing(times: np.ndarray) -> np.ndarray:
        left = counts - np.bincount(chosen.ravel(), np.repeat(times, 3), size + 1)
        left[0] = 0
        return left * weight

    chosen, times = np.zeros((0, 3), dtype=np.int64), np.zeros(0)
    for _ in range(FIT_GROUPS):
        gain = missing(times)[patterns].sum(axis=1)
        group, taken = [], np.zeros(size + 1, dtype=bool)
        best = np.argpartition(-gain, min(FIT_GROUP * 64, len(gain) - 1))[:FIT_GROUP * 64] if len(gain) else np.zeros(0, dtype=np.int64)
        best = best[np.argsort(-gain[best])]
        for pattern in patterns[best[gain[best] > LEAST_GAIN]].tolist():
            if not taken[pattern].any():
                taken[pattern] = True
                taken[0] = False
                group.append(pattern)
        if not group:
            break
        chosen, times = np.concatenate([chosen, np.array(group[:FIT_GROUP])]), np.append(times, np.zeros(min(len(group), FIT_GROUP)))
        # The largest step that is safe: no length is in more patterns than this, and no pattern has more than three.
        step = 1 / (3 * np.bincount(chosen.ravel(), minlength=size + 1)[1:].max())
        ahead, pace = times, 1.0
        for _ in range(FIT_STEPS):
            new = np.maximum(ahead + step * missing(ahead)[chosen].sum(axis=1), 0)
            faster = (1 + np.sqrt(1 + 4 * pace * pace)) / 2
            ahead, times, pace = new + (pace - 1) / faster * (new - times), new, faster
        chosen, times = chosen[times > 0], times[times > 0]
    return {tuple(p): t for p, t in zip(chosen.tolist(), times.tolist())}


def packing_plan(counts: np.ndarray) -> list[tuple[int, list[tuple[int, int]]]]:
    """How to pack ``counts[n]`` documents of each length n: numbers of sequences with the lengths and copies in each."""
    size = len(counts) - 1
    fitted = fitted_counts(counts, exact_patterns(np.flatnonzero(counts[1:size]) + 1, size))
    plans = [_rounded_plan(counts, fitted, share) for share in SHARES]
    return min(plans, key=lambda plan: sum(times for times, _ in plan))


def _rounded_plan(counts: np.ndarray, fitted: dict[tuple[int, ...], float], share: float) -> list[tuple[int, list[tuple[int, int]]]]:
    """Uses a share of the fitted patterns, in whole numbers, and packs all other documents best fit first."""
    size, left = len(counts) - 1, counts.copy()
    plan = []
    for pattern, times in sorted(fitted.items(), key=lambda item: -item[1]):
        uses = [(n, pattern.count(n)) for n in sorted(set(pattern) - {0}, reverse=True)]
        times = min(round(share * times), *(int(left[n]) // copies for n, copies in uses))
        if times > 0:
            plan.append((times, uses))
            for n, copies in uses:
                left[n] -= times * copies
    # Best fit: open sequences by the room left in them, as groups of equal ones.
    rooms: list[int] = []
    groups = defaultdict(list)

    def put(times: int, uses: list[tuple[int, int]], room: int) -> None:
        if times and not room:
            plan.append((times, uses))
        elif times:
            if not groups[room]:
                insort(rooms, room)
            groups[room].append((times, uses))

    for n in np.flatnonzero(left)[::-1].tolist():
        more = int(left[n])
        while more:
            at = bisect_left(rooms, n)
            if at < len(rooms):
                room = rooms[at]
                times, uses = groups[room].pop()
                if not groups[room]:
                    rooms.pop(at)
            else:
                room, uses = size, []
                times = -(-more // (size // n))
            copies = min(room // n, more)
            filled = min(times, more // copies)
            put(filled, [*uses, (n, copies)], room - n * copies)
            if uses or filled == times:
                put(times - filled, uses, room)
            more -= filled * copies
    return plan + [group for room in rooms for group in groups[room]]


def _intervals(plan: list[tuple[int, list[tuple[int, int]]]]) -> np.ndarray:
    """The plan by length: length, number of the first document, first sequence, offset there, copies in a sequence."""
    out, used, sequence = [], defaultdict(int), 0
    for times, uses in plan:
        offset = 0
        for n, copies in uses:
            out.append((n, used[n], sequence, offset, copies))
            used[n] += times * copies
            offset += n * copies
        sequence += times
    return np.array(sorted(out), dtype=np.int64).reshape(-1, 5)


def _numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Numbers the rows of each length within a task."""
    block, seen = TaskContext.get().partitionId(), np.zeros(1, dtype=np.int64)
    for batch in batches:
        length = batch.column("length").to_numpy()
        order = np.argsort(length, kind="stable")
        sizes = np.bincount(length, minlength=len(seen))
        seen = np.pad(seen, (0, len(sizes) - len(seen)))
        number = np.empty(len(length), dtype=np.int64)
        number[order] = np.arange(len(length)) - np.repeat(np.cumsum(sizes) - sizes - seen, sizes)
        seen += sizes
        yield pa.RecordBatch.from_arrays([batch.column("row"), batch.column("length"), pa.array(np.full(len(length), block)), pa.array(number)],
                                         names=["row", "length", "block", "number"])


def packed(pieces: DataFrame, size: int = SIZE) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to rows with a ``length`` from 1 to ``size``; columns of these names are replaced."""
    rows = pieces.select(F.struct(*[pieces[c] for c in pieces.columns if c not in ("sequence_id", "offset")]).alias("row"), pieces["length"].cast("long").alias("length"))
    kind = rows.schema["row"].dataType.simpleString()
    numbered = stored(rows.mapInArrow(_numbered, f"row {kind}, length long, block long, number long"), "numbered-pieces")
    counts = stored(numbered.groupBy("block", "length").count(), "piece-counts")
    histogram = np.zeros(size + 1, dtype=np.int64)
    for length, count in counts.groupBy("length").agg(F.sum("count")).collect():
        histogram[length] = count
    intervals = _intervals(packing_plan(histogram))
    keys = intervals[:, 0] << 48 | intervals[:, 1]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, number = batch.column("length").to_numpy(), batch.column("number").to_numpy()
            at = intervals[np.searchsorted(keys, length << 48 | number, side="right") - 1]
            sequence, copy = np.divmod(number - at[:, 1], at[:, 4])
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(at[:, 2] + sequence), pa.array(at[:, 3] + copy * length)],
                                             names=["row", "sequence_id", "offset"])

    before = F.sum("count").over(Window.partitionBy("length").orderBy("block").rowsBetween(Window.unboundedPreceding, -1))
    shifts = counts.select("block", "length", F.coalesce(before, F.lit(0)).alias("before"))
    placed = numbered.join(shifts, ["block", "length"]).select("row", "length", (F.col("number") + F.col("before")).alias("number"))
    return placed.mapInArrow(place, f"row {kind}, sequence_id long, offset long").select("row.*", "sequence_id", "offset")


def token_sequences(placed: DataFrame) -> DataFrame:
    """The packed sequences themselves: the ids of each and the length of each piece in it, in order."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "length", "ids")))
    joined = F.aggregate("parts", F.lit(b""), lambda ids, part: F.concat(ids, part["ids"]))
    return placed.groupBy("sequence_id").agg(parts.alias("parts")).select("sequence_id", joined.alias("ids"), F.col("parts.length").alias("lengths"))


def packed_documents(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Where each piece of every document lies when all are packed, with a checksum of its token ids.

    ``tokenizer`` is a tokenizer file; without it, the lower-case word tokenizer in TOKENIZER_DIR is taken.
    """
    content = Path(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)).read_text()
    pieces = token_pieces(spark.read.parquet(f"{folder}/documents.parquet"), content)
    return packed(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))
