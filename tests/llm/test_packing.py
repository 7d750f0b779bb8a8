"""Packing of token sequences: ids equal those of whole texts, every token has one place, and little room is left."""

from __future__ import annotations

import os
import zlib
from collections import defaultdict
from pathlib import Path

import numpy as np
import pytest

from lakeworks.llm.packing import TOKENIZER, WordTokenizer, packed, packed_documents, packing_plan, token_pieces, token_sequences


def best_fit(lengths: list[int], size: int) -> int:
    """The number of sequences when each document, longest first, goes where it leaves least room."""
    rooms = []
    for n in sorted(lengths, reverse=True):
        fits = [room for room in rooms if room >= n]
        if fits:
            rooms.remove(min(fits))
        rooms.append(min(fits, default=size) - n)
    return len(rooms)


@pytest.fixture(scope="module")
def content() -> str:
    return Path(os.environ["TOKENIZER_DIR"], TOKENIZER).read_text()


@pytest.fixture(scope="module")
def whole_ids(content):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(content)
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


def test_ids_are_those_of_whole_texts(spark, content, whole_ids):
    """Made-up texts with marks, foreign letters and white space of many kinds."""
    texts = [None, "", " \n ", "one", "It's 2024, isn't it?\n\nYES!", "é ́ 가 ſ İ ǅ", "a b　c\x1cd\x85e", "<|endoftext|> x<|startoftext|>y",
             "word " * 700, "漢字かな交じり文 " * 60, "x" * 3000, "  lead\ttab "]
    docs = spark.createDataFrame([(i if i else None, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, length int")
    pieces = defaultdict(list)
    for row in token_pieces(docs, content, 100).collect():
        pieces[row.doc_id or 0].append(row)
    assert len(pieces) == len(texts)
    for i, text in enumerate(texts):
        rows = sorted(pieces[i], key=lambda row: row.piece)
        assert [row.piece for row in rows] == list(range(len(rows)))
        assert [row.start for row in rows] == [100 * k for k in range(len(rows))]
        assert all(row.length == 100 for row in rows[:-1]) and all(len(row.ids) == 4 * row.length for row in rows)
        assert np.frombuffer(b"".join(row.ids for row in rows), "<u4").tolist() == whole_ids(text)


def test_words_share_calls_of_the_tokenizer(content, whole_ids):
    """The words are made up; some hold the mark that is set between words."""
    words = [f"{a}{b} ".encode() for a in ("Re", "don't", "é", "7", "<|endoftext|>") for b in range(60)]
    marked = [b"\x7f ", b"a\x7fb\n", b"\x7f\x7f", b"plain "]
    own, calls = WordTokenizer(content), []
    encoded = own.encoded
    own.encoded = lambda text: calls.append(text) or encoded(text)
    for some, most in ((words, len(words) // 50), (marked, len(marked) + 1)):
        calls.clear()
        ids, start, end = own.ids(some)
        assert [ids[a:b].tolist() for a, b in zip(start, end)] == [whole_ids(w.decode())[:-1] for w in some]
        assert len(calls) <= most


@pytest.mark.parametrize("lengths, most", [
    ([], 0), ([1] * 130, 3), ([64] * 5, 5), ([40] * 7, 7), ([32] * 9, 5), ([50, 14, 50, 14, 30, 34, 1], 4), (list(range(1, 65)) * 20, 651)])
def test_plans_use_each_document_once(lengths, most):
    """A sequence holds 64 tokens; ``most`` is the smallest number of sequences, or one more for the last case."""
    counts = np.bincount(lengths, minlength=65).astype(np.int64)
    plan = packing_plan(counts)
    used = np.zeros(65, dtype=np.int64)
    for times, uses in plan:
        assert times > 0 and sum(n * copies for n, copies in uses) <= 64
        for n, copies in uses:
            used[n] += times * copies
    assert (used == counts).all()
    assert sum(times for times, _ in plan) <= most


def test_places_have_no_gap_or_overlap(spark):
    """Made-up pieces over several blocks; a third of them has one length, and columns have names that the method uses."""
    draw = np.random.default_rng(3)
    lengths = np.where(draw.random(4000) < 0.33, 17, draw.integers(1, 65, 4000)).tolist()
    rows = [(n, i, n.to_bytes(4, "little") * n) for i, n in enumerate(lengths)]
    placed = packed(spark.createDataFrame(rows, "length int, number int, ids binary").repartition(7), 64)
    sequences = defaultdict(list)
    found = placed.collect()
    assert sorted(row.number for row in found) == list(range(4000))
    for row in found:
        sequences[row.sequence_id].append(row)
    for own in sequences.values():
        own.sort(key=lambda row: row.offset)
        assert [row.offset for row in own] == np.cumsum([0, *(row.length for row in own)])[:-1].tolist()
        assert sum(row.length for row in own) <= 64
    assert len(sequences) <= best_fit(lengths, 64) + 2
    for row in token_sequences(placed).collect():
        own = sequences[row.sequence_id]
        assert row.lengths == [piece.length for piece in own] and row.ids == b"".join(piece.ids for piece in own)


def test_no_rows(spark, content):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert packed(token_pieces(docs, content)).count() == 0


def test_all_documents(spark, odd, whole_ids):
    found = packed_documents(spark, odd).collect()
    expected = []
    for doc_id, text in spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text").collect():
        ids = whole_ids(text)
        expected += [(doc_id, at // 2048, at, len(ids[at:at + 2048]), zlib.crc32(np.array(ids[at:at + 2048], "<u4").tobytes())) for at in range(0, len(ids), 2048)]
    assert sorted(tuple(row)[:5] for row in found) == sorted(expected)
    assert len({row.sequence_id for row in found}) <= -(-sum(row[3] for row in expected) // 2048) + 2
