"""Removal of long byte strings that occur more than once in a collection of documents.

The repeats are found by building the order of a whole collection column by column: every round inserts one
symbol of each document, re-sorts the documents stably by it and updates the length of the text that
neighbours in this order have in common (a Burrows-Wheeler transform with its common prefixes, read from the
other end). Where that length reaches 200 bytes, the string that ends in this column is repeated.

Spark prepares the collections. Every 200-byte string has an anchor, the smallest hash of the 24-byte grams
in it. Strings can only be equal if they have the same anchor at the same distance, so each document is cut
into segments around its anchors; segments whose anchor occurs once in the corpus are dropped, the others
are shuffled by anchor and aligned at it. Equal strings then end in the same column, and a collection takes
a fixed number of rounds however long the documents are. An anchor with more segments than fit one
collection (``most``) is counted by Spark instead, one row per string, which gives the same result.

Defined results: null texts are empty, texts of under 200 bytes lose nothing, and rows that repeat another
row entirely are documents of their own, so both lose all repeated bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeworks.llm.storage import stored, with_versions
from lakeworks.llm.word_arrays import _BYTE_VALUES, _MULTIPLIERS, anchored_runs, merged, mix, range_hashes, spans_of, text_buffers

LENGTH, GRAM = 200, 24
COLLECTION_SEGMENTS = 1 << 13
EMPTY = 255  # no byte of UTF-8 text has this value
SPAN = "start long, end long"
DOCUMENT = ["doc_id", "version"]


def _anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each run of strings with the same anchor: first string's start, strings, distance to the anchor."""
    for batch in batches:
        for rows, data, offsets in text_buffers(batch.column("text")):
            n = np.maximum(np.diff(offsets) - LENGTH + 1, 0)
            until = np.cumsum(n)
            if not n.any():
                continue
            starts = np.arange(until[-1]) + np.repeat(offsets[:-1] - until + n, n)
            grams = mix(range_hashes(_BYTE_VALUES[0][data], slice(len(data) - GRAM + 1), slice(GRAM, None), _MULTIPLIERS[0]))
            first, count, anchor = anchored_runs(grams, starts, LENGTH - GRAM + 1)
            own, start = np.searchsorted(until, first, side="right"), starts[first]
            take = pa.array(own + rows.start)
            yield pa.RecordBatch.from_arrays([
                pa.array(grams[anchor].view(np.int64)), batch.column("doc_id").take(take), batch.column("version").take(take),
                pa.array((start - offsets[own]).astype(np.int64)), pa.array(count.astype(np.int32)), pa.array((anchor - start).astype(np.int32)),
            ], names=["anchor", "doc_id", "version", "start", "strings", "distance"])


def _segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cuts the listed runs out of each text."""
    for batch in batches:
        for at in range(0, batch.num_rows, 64):
            part = batch.slice(at, 64)
            runs = part.column("runs")
            lengths = np.asarray(runs.value_lengths(), dtype=np.int64)
            own = np.repeat(np.arange(part.num_rows), lengths)
            fields = runs.flatten()
            start, strings = (np.asarray(fields.field(k), dtype=np.int64) for k in ("start", "strings"))
            texts = [t.as_buffer() for t in part.column("text").cast(pa.binary())]
            cut = [memoryview(texts[i])[s:s + n + LENGTH - 1] for i, s, n in zip(own.tolist(), start.tolist(), strings.tolist())]
            take = pa.array(own)
            yield pa.RecordBatch.from_arrays([
                fields.field("anchor"), part.column("doc_id").take(take), part.column("version").take(take), fields.field("start"),
                fields.field("distance"), pa.array([bytes(c) for c in cut], pa.binary())],
                names=["anchor", "doc_id", "version", "start", "distance", "segment"])


def repeated_columns(group: np.ndarray, symbols: np.ndarray, length: int) -> np.ndarray:
    """Marks where a string of ``length`` symbols ends that another document of the same group has in the same columns.

    ``group`` is ascending; ``symbols`` holds a row for each column and a column for each document, with
    ``EMPTY`` where a document has no symbol. Every round takes in one symbol of each document.
    """
    n = len(group)
    order = np.arange(n)
    group = (np.cumsum(np.append(True, group[1:] != group[:-1])) - 1).astype(np.uint32)
    narrow = group.astype(np.uint16) if n and group[-1] < 1 << 16 else group
    common = np.zeros(n + 1, dtype=np.int32)
    found = np.zeros(symbols.shape, dtype=bool)
    for k in range(len(symbols)):
        symbol = symbols[k][order]
        by_symbol = np.argsort(symbol, kind="stable")
        moved = by_symbol[np.argsort(narrow[by_symbol], kind="stable")]
        order, symbol = order[moved], symbol[moved]
        same = np.zeros(n, dtype=bool)
        same[1:] = (symbol[1:] == symbol[:-1]) & (group[1:] == group[:-1]) & (symbol[1:] != EMPTY)
        # Neighbours now have in common what all that stood between them had, and the new symbol.
        new = np.zeros(n + 1, dtype=np.int32)
        new[:n][same] = common[moved[same]]
        apart = np.flatnonzero(same)
        apart = apart[moved[apart] != moved[apart - 1] + 1]
        if len(apart):
            bounds = np.stack([moved[apart - 1] + 1, moved[apart] + 1], axis=1).ravel()
            new[apart] = np.minimum.reduceat(common, bounds)[::2]
        new[:n][same] += 1
        common = new
        long = common >= length
        found[k, order[long[:-1] | long[1:]]] = True
    return found


def _collection_spans(table: pa.Table) -> pa.RecordBatch:
    """Spans of repeated strings in the segments of whole anchor groups."""
    segment = table.column("segment").combine_chunks()
    distance = table.column("distance").to_numpy().astype(np.int64)
    size = np.asarray(pc.binary_length(segment), dtype=np.int64)
    n, before = len(size), LENGTH - GRAM
    symbols = np.full((before + LENGTH, n), EMPTY, dtype=np.uint8)
    # Positions take many times the memory of the symbols, so they are made for a part of the segments at a time.
    for at in range(0, n, COLLECTION_SEGMENTS // 8):
        part = slice(at, at + COLLECTION_SEGMENTS // 8)
        sizes = size[part]
        row = np.repeat(np.arange(at, at + len(sizes)), sizes)
        column = np.arange(len(row)) + np.repeat(before - distance[part] - np.cumsum(sizes) + sizes, sizes)
        symbols[column, row] = np.frombuffer(b"".join(segment[part].to_pylist()), dtype=np.uint8)
    found = repeated_columns(table.column("anchor").to_numpy(), symbols, LENGTH)
    edges = np.zeros((n, len(found) + 1), dtype=np.int8)
    edges[:, :-1] = found.T
    edges[:, 1:] -= found.T
    own, from_column = np.nonzero(edges == 1)
    _, to_column = np.nonzero(edges == -1)
    start = table.column("start").to_numpy()[own] + distance[own] - before
    take = pa.array(own)
    return pa.RecordBatch.from_arrays(
        [table.column(c).combine_chunks().take(take) for c in DOCUMENT] + [pa.array(start + from_column - LENGTH + 1), pa.array(start + to_column)],
        names=[*DOCUMENT, "start", "end"])


def _collections(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Reads segments sorted by anchor and handles as many whole groups at a time as one collection holds."""
    kept: list[pa.RecordBatch] = []
    rows = 0
    for batch in batches:
        kept.append(batch)
        rows += batch.num_rows
        if rows >= COLLECTION_SEGMENTS:
            table = pa.Table.from_batches(kept)
            anchor = table.column("anchor").to_numpy()
            whole = int(np.searchsorted(anchor, anchor[-1]))
            if whole:
                yield _collection_spans(table.slice(0, whole))
                kept, rows = table.slice(whole).to_batches(), rows - whole
    if rows:
        yield _collection_spans(pa.Table.from_batches(kept))


def _counted_spans(segments: DataFrame) -> DataFrame:
    """The same spans for segments of very frequent anchors: all strings as rows, counted by Spark."""
    strings = segments.select(*DOCUMENT, "start", "segment", F.explode(F.sequence(F.lit(1), F.length("segment") - LENGTH + 1)).alias("at")).select(
        *DOCUMENT, (F.col("start") + F.col("at") - 1).alias("start"), F.unhex(F.md5(F.substring("segment", F.col("at"), F.lit(LENGTH)))).alias("string"))
    repeated = strings.groupBy("string").agg(F.count("*").alias("n")).where("n > 1")
    return strings.join(repeated, "string").select(*DOCUMENT, "start", (F.col("start") + LENGTH).alias("end"))


def _segments_at(plain: DataFrame, anchors: DataFrame, shared: DataFrame) -> DataFrame:
    runs = anchors.join(shared, "anchor").groupBy(*DOCUMENT).agg(
        F.collect_set(F.struct("anchor", "start", "strings", "distance")).alias("runs"))
    cut = plain.join(runs, [plain.doc_id.eqNullSafe(runs.doc_id), plain.version == runs.version])
    return cut.select(plain.doc_id, plain.version, "text", "runs").mapInArrow(
        _segments, "anchor long, doc_id long, version int, start long, distance int, segment binary")


def repeated_spans(docs: DataFrame, most: int = 1 << 16) -> DataFrame:
    """Finds the bytes of each text covered by a 200-byte string that also starts anywhere else.

    Takes ``doc_id``, ``text`` and any other columns. Returns ``row`` (a struct of all input columns) and
    ``spans`` (start and end of each span, unordered and possibly overlapping; null if there are none).
    """
    others = [c for c in docs.columns if c not in ("doc_id", "text")]
    texts = with_versions(docs.select("doc_id", "text", *([F.struct(*[docs[c] for c in others]).alias("others")] if others else [])))
    # If there are no other columns, both joins below take the texts from one exchange.
    plain = texts.select("doc_id", "version", "text") if others else texts
    anchors = plain.mapInArrow(_anchors, "anchor long, doc_id long, version int, start long, strings int, distance int")
    shared = stored(anchors.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1"), "repeat-anchors")
    segments = _segments_at(plain, anchors, shared.where(F.col("n") <= most).select("anchor"))
    spans = segments.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(_collections, f"doc_id long, version int, {SPAN}")
    frequent = shared.where(F.col("n") > most).select("anchor")
    if not frequent.isEmpty():
        spans = spans.union(_counted_spans(_segments_at(plain, anchors, frequent)))
    spans = spans.groupBy(*DOCUMENT).agg(F.collect_set(F.struct("start", "end")).alias("spans"))
    found = texts.join(spans, [texts.doc_id.eqNullSafe(spans.doc_id), texts.version == spans.version], "left")
    part = lambda c: texts[c] if c in ("doc_id", "text") else texts["others"].getField(c)
    return found.select(F.struct(*[part(c).alias(c) for c in docs.columns]).alias("row"), "spans")


def _without(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    edges = [0, *(edge for span in spans for edge in span), len(text)]
    return b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2]))


def _rest_of_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The size of each text, of what was removed, the number of removed spans and the bytes that remain."""
    for batch in batches:
        first, start, end = spans_of(batch.column("spans"))
        sizes, kept, counts = [], [], []
        for i, text in enumerate(batch.column("text").cast(pa.binary())):
            text = text.as_py() or b""
            spans = merged(start[first[i]:first[i + 1]], end[first[i]:first[i + 1]])
            sizes.append(len(text)), kept.append(_without(text, spans)), counts.append(len(spans))
        yield pa.RecordBatch.from_arrays(
            [batch.column("row"), pa.array(sizes, pa.int64()), pa.array(counts, pa.int64()), pa.array(kept, pa.binary())],
            names=["row", "n_bytes", "n_spans", "kept"])


def _whole_characters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [kept.as_py().decode(errors="ignore") for kept in batch.column("kept")]
        yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(texts, pa.string())], names=["row", "text"])


def without_repeats(docs: DataFrame, keep: list[str]) -> DataFrame:
    """Removes all repeated 200-byte strings.

    Returns ``row`` (a struct of the input columns named in ``keep``), n_bytes, n_spans (maximal removed runs)
    and ``kept``, the remaining bytes. A cut may fall inside a character; ``texts_without_repeats`` drops what is left of it.
    """
    found = repeated_spans(docs)
    rows = found.select(F.struct(*[F.col("row").getField(c).alias(c) for c in keep]).alias("row"), F.col("row").getField("text").alias("text"), "spans")
    schema = f"row {rows.schema['row'].dataType.simpleString()}, n_bytes long, n_spans long, kept binary"
    return rows.mapInArrow(_rest_of_texts, schema)


def texts_without_repeats(docs: DataFrame, keep: list[str]) -> DataFrame:
    """The same as ``row`` and ``text``, without characters that were cut in half."""
    rows = without_repeats(docs, keep).select("row", "kept")
    return rows.mapInArrow(_whole_characters, f"row {rows.schema['row'].dataType.simpleString()}, text string")


def repeated_bytes_removed(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, what removing all repeated 200-byte strings takes away, and a digest of what remains."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return without_repeats(docs.select("doc_id", "text"), ["doc_id"]).select(
        "row.doc_id", "n_bytes", (F.col("n_bytes") - F.length("kept")).alias("n_removed"), "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
