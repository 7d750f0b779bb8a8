"""Removal of passages that an earlier document already holds, found by hashing every window of 13 words.

Each window gets a Rabin-Karp hash, computed for a whole batch from one running polynomial sum. Windows are
shuffled in short runs: every window has an anchor, the smallest hash of the 3-word grams in it, and runs of
neighbouring windows with the same anchor travel as one row of packed hashes. Equal windows have equal
anchors, so they meet in one partition. There, sorted by anchor and document, each window's first document is
found; windows that an earlier document holds are merged into maximal intervals of words to remove. Memory
holds one batch and the distinct windows of one anchor, however often a passage occurs.

Defined results: null texts have no words; texts of under 13 words lose nothing. Rows that share a ``doc_id``
do not remove words from each other. Rows without ``doc_id`` count as later than all others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeworks.llm.storage import with_versions
from lakeworks.llm.word_arrays import _MULTIPLIERS, anchored_runs, mix, range_hashes, spans_of, word_blocks

WINDOW, GRAM = 13, 3
HASH_BYTES = 6
LAST = (1 << 63) - 1


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each run of windows with the same anchor: its document, its first word and its window hashes."""
    for batch in batches:
        for words in word_blocks(batch.column("text")):
            starts, row = words.windows(WINDOW)
            if not len(starts):
                continue
            word = words.hashes()
            at = np.arange(len(word) - GRAM + 1)
            grams = mix(range_hashes(word, at, at + GRAM, _MULTIPLIERS[1]))
            first, count, anchor = anchored_runs(grams, starts, WINDOW - GRAM + 1)
            windows = mix(range_hashes(word, starts, starts + WINDOW, _MULTIPLIERS[0]))
            packed = np.ascontiguousarray(windows.view(np.uint8).reshape(-1, 8)[:, 8 - HASH_BYTES:])
            bounds = np.append(first, len(starts)).astype(np.int32) * HASH_BYTES
            own = row[first]
            take = pa.array(own + words.rows.start)
            yield pa.RecordBatch.from_arrays([
                pa.array(grams[anchor].view(np.int64)), batch.column("doc_id").take(take), batch.column("version").take(take),
                pa.array((starts[first] - words.first[own]).astype(np.int32)),
                pa.Array.from_buffers(pa.binary(), len(first), [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(packed)]),
            ], names=["anchor", "doc_id", "version", "start", "windows"])


def _earlier(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Intervals of words covered by windows of an earlier document. Reads runs sorted by anchor and document."""
    anchor_before, seen, seen_docs = None, np.zeros(0, np.uint64), np.zeros(0, np.int64)
    for batch in batches:
        if not batch.num_rows:
            continue
        anchor = batch.column("anchor").to_numpy()
        doc = batch.column("doc_id").to_numpy()
        packed = batch.column("windows")
        bounds = np.frombuffer(packed.buffers()[1], dtype=np.int32)[packed.offset:packed.offset + len(packed) + 1] // HASH_BYTES
        count = np.diff(bounds)
        wide = np.zeros((int(count.sum()), 8), dtype=np.uint8)
        wide[:, :HASH_BYTES] = np.frombuffer(packed.buffers()[2], dtype=np.uint8)[bounds[0] * HASH_BYTES:bounds[-1] * HASH_BYTES].reshape(-1, HASH_BYTES)
        row = np.repeat(np.arange(len(anchor)), count)
        key = mix(wide.view(np.uint64).ravel() ^ mix(anchor.view(np.uint64))[row])
        if anchor_before != anchor[0]:
            seen, seen_docs = seen[:0], seen_docs[:0]
        keys, docs = np.concatenate([seen, key]), np.concatenate([seen_docs, doc[row]])
        order = np.argsort(keys, kind="stable")
        new = np.ones(len(order), dtype=bool)
        new[1:] = keys[order[1:]] != keys[order[:-1]]
        first = order[np.flatnonzero(new)]
        earliest = np.empty(len(order), dtype=np.int64)
        earliest[order] = docs[first][np.cumsum(new) - 1]
        covered = (docs > earliest)[len(seen):]
        anchor_before = anchor[-1]
        last = len(seen) + int(np.searchsorted(row, np.searchsorted(anchor, anchor_before)))
        if anchor[0] == anchor_before:
            last = 0
        keep = first[first >= last]
        seen, seen_docs = keys[keep], docs[keep]
        # Neighbouring covered windows of a run make one interval.
        opens, closes = covered.copy(), covered.copy()
        opens[1:] &= ~(covered[:-1] & (row[1:] == row[:-1]))
        closes[:-1] &= ~(covered[1:] & (row[1:] == row[:-1]))
        opens, closes = np.flatnonzero(opens), np.flatnonzero(closes)
        own = row[opens]
        shift = batch.column("start").to_numpy()[own] - (bounds[:-1] - bounds[0])[own]
        take = pa.array(own)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id").take(take), batch.column("version").take(take),
             pa.array((opens + shift).astype(np.int32)), pa.array((closes + shift + WINDOW).astype(np.int32))],
            names=["doc_id", "version", "start", "end"])


def _kept_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Drops the words inside the spans and joins the others by one space."""
    for batch in batches:
        spans_first, span_start, span_end = spans_of(batch.column("spans"))
        for words in word_blocks(batch.column("text")):
            rows = words.rows
            size = np.diff(spans_first)[rows]
            inside = slice(spans_first[rows.start], spans_first[rows.stop])
            base = np.repeat(words.first[:-1], size)
            depth = np.zeros(len(words.start) + 1, dtype=np.int32)
            np.add.at(depth, base + span_start[inside], 1)
            np.add.at(depth, base + span_end[inside], -1)
            keep = np.cumsum(depth[:-1]) == 0
            own = np.repeat(np.arange(len(size)), words.counts())[keep]
            start, end = words.start[keep], words.end[keep]
            joined = np.zeros(len(own), dtype=np.int64)
            joined[:-1] = own[1:] == own[:-1]
            edge = np.zeros(len(words.data) + 2, dtype=np.int8)
            np.add.at(edge, start, 1)
            np.add.at(edge, end + joined, -1)
            chosen = np.cumsum(edge[:len(words.data)], dtype=np.int8) > 0
            data = words.data.copy()
            data[end[joined > 0]] = 0x20
            offsets = np.concatenate([[0], np.cumsum(chosen)])[words.offsets].astype(np.int64)
            text = pa.Array.from_buffers(pa.large_string(), len(size), [None, pa.py_buffer(offsets), pa.py_buffer(data[chosen])])
            n_words = words.counts().astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("row").slice(rows.start, len(size)), pa.array(n_words),
                 pa.array(n_words - np.bincount(own, minlength=len(size))), text.cast(pa.string())],
                names=["row", "n_words", "n_removed", "kept"])


def without_earlier_windows(docs: DataFrame, keep: list[str]) -> DataFrame:
    """Removes every word covered by a 13-word window that also starts in a document with a smaller ``doc_id``.

    Takes ``doc_id`` and ``text``; returns ``row`` (a struct of the input columns named in ``keep``), n_words,
    n_removed and ``kept``, the remaining words joined by one space.
    """
    texts = with_versions(docs.select(F.struct(*[docs[c] for c in keep]).alias("row"), docs["text"].alias("text"),
                                      F.coalesce(docs["doc_id"], F.lit(LAST)).alias("doc_id")))
    runs = texts.select("doc_id", "version", "text").mapInArrow(_runs, "anchor long, doc_id long, version int, start int, windows binary")
    spans = runs.repartition("anchor").sortWithinPartitions("anchor", "doc_id").mapInArrow(
        _earlier, "doc_id long, version int, start int, end int")
    spans = spans.groupBy("doc_id", "version").agg(F.collect_set(F.struct("start", "end")).alias("spans"))
    found = texts.join(spans, ["doc_id", "version"], "left").select("row", "text", "spans")
    return found.mapInArrow(_kept_words, f"row {found.schema['row'].dataType.simpleString()}, n_words long, n_removed long, kept string")


def earlier_windows_removed(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how many words an earlier document already holds in 13-word windows, and a digest of the rest."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return without_earlier_windows(docs, ["doc_id"]).select("row.doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
