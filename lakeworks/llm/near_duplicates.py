"""Near-duplicate documents: MinHash banding, exact checks of the candidates, connected components.

A document is the set of its 5-word shingles, with A-Z lower-cased. Each set gets 128 minima of universal
hash functions; 32 bands of 4 minima are the buckets in which similar sets meet. A pair at the least
similarity of 0.8 misses every band with a probability of 5e-8, at 0.85 of 6e-11.

A bucket may hold a third of all documents, so its pairs are never all formed. Members of a large bucket
are compared with one hub, the document that shares most buckets in their neighbourhood; in a group of
copies that is the common original, or the copy closest to it. Two members that the hub does not link can
be similar only if they share a shingle that the hub lacks, or if one is smaller than the hub (see
``_second_look``). Only those meet again, in far smaller buckets, until none is left. Signatures therefore only
propose pairs; every link is confirmed on the full sets, and no bucket is capped.

Defined results: texts that are null or hold no word have no shingles, link with nothing and are kept. A
text of fewer than 5 words is one shingle. Rows that repeat a ``doc_id`` count as versions of one document.
Rows without ``doc_id`` are kept, with a null component, and link with nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeworks.llm.components import connected_components
from lakeworks.llm.storage import stored
from lakeworks.llm.word_arrays import Words, mix, range_hashes, word_blocks
from lakeworks.session import in_small_batches

SHINGLE_WORDS = 5
BANDS, BAND_ROWS = 32, 4
PAIRED_BUCKET = 8
_BASE = np.uint64(0x9E3779B97F4A7C15)
_A, _B = np.random.default_rng(7).integers(1, 2**63, size=(2, BANDS * BAND_ROWS), dtype=np.uint64)
_A = _A | np.uint64(1)


def shingle_sets(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of every text of a block, and where each text's set begins (and the last ends)."""
    n = words.counts()
    size = np.where(n >= SHINGLE_WORDS, n - SHINGLE_WORDS + 1, np.minimum(n, 1))
    first = np.concatenate([[0], np.cumsum(size)])
    row = np.repeat(np.arange(len(n)), size)
    start = words.first[row] + np.arange(len(row)) - first[row]
    end = np.minimum(start + SHINGLE_WORDS, words.first[row + 1])
    found = mix(range_hashes(words.hashes(lower=True), start, end, _BASE) + (end - start).astype(np.uint64))
    for i in np.flatnonzero(size > 1):
        found[first[i]:first[i + 1]].sort()
    new = np.ones(len(found), dtype=bool)
    new[1:] = (found[1:] != found[:-1]) | (row[1:] != row[:-1])
    return found[new], np.concatenate([[0], np.cumsum(np.bincount(row[new], minlength=len(n)))])


def _profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Set size, a digest of the set and the band keys of each document."""
    for batch in batches:
        for words in word_blocks(batch.column("text")):
            found, first = shingle_sets(words)
            size = np.diff(first)
            full = np.flatnonzero(size)
            digest = np.zeros((2, len(size)), dtype=np.uint64)
            bands = np.zeros((len(size), BANDS), dtype=np.uint64)
            if len(full):
                at = first[full]
                digest[0, full] = np.add.reduceat(mix(found + _A[0]), at)
                digest[1, full] = np.add.reduceat(mix(found ^ _B[0]), at)
                for band in range(BANDS):
                    key = np.full(len(full), band, dtype=np.uint64)
                    for k in range(band * BAND_ROWS, (band + 1) * BAND_ROWS):
                        key = mix(key * _BASE + np.minimum.reduceat(found * _A[k] + _B[k], at))
                    bands[full, band] = key
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id").slice(words.rows.start, len(size)), pa.array(size.astype(np.int64)),
                pa.array(digest[0].view(np.int64)), pa.array(digest[1].view(np.int64)),
                pa.ListArray.from_arrays(np.arange(0, bands.size + 1, BANDS, dtype=np.int32), bands.ravel().view(np.int64)),
            ], names=["doc_id", "n_shingles", "digest_a", "digest_b", "bands"])


def _comparer(percent: int):
    """A task function that compares the two texts of each pair on their full shingle sets."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a_sets = ((w, *shingle_sets(w)) for w in word_blocks(batch.column("a_text")))
            b_sets = ((w, *shingle_sets(w)) for w in word_blocks(batch.column("b_text")))
            b_at, b_to = 0, 0
            for words, found, first in a_sets:
                rows = range(words.rows.start, words.rows.stop)
                size, other, shared, rest = [], [], [], []
                for i in rows:
                    while i >= b_to:
                        b_words, b_found, b_first = next(b_sets)
                        b_at, b_to = b_words.rows.start, b_words.rows.stop
                    x = found[first[i - rows.start]:first[i - rows.start + 1]]
                    y = b_found[b_first[i - b_at]:b_first[i - b_at + 1]]
                    both = y[np.minimum(np.searchsorted(y, x), len(y) - 1)] == x
                    size.append(len(x)), other.append(len(y)), shared.append(int(both.sum()))
                    # A partner holds at least this share of x, hence one of any so many elements of x.
                    rest.append(x[~both][:len(x) - -(-percent * len(x) // 100) + 1].view(np.int64))
                pairs = batch.slice(rows.start, len(rows))
                yield pa.RecordBatch.from_arrays(
                    [pairs.column("a"), pairs.column("b"), pairs.column("star"), *(pa.array(v, pa.int64()) for v in (size, other, shared)),
                     pa.array([r if s else None for r, s in zip(rest, pairs.column("star").to_pylist())], pa.list_(pa.int64()))],
                    names=["a", "b", "star", "a_size", "b_size", "shared", "rest"])

    return compare


def _pairs(members: DataFrame, small_bucket: int) -> DataFrame:
    """Pairs to compare within buckets (key, node): all in small buckets, each member with a hub in large ones."""
    sizes = members.groupBy("key").agg(F.count("*").alias("size")).where("size > 1")
    members = stored(members.join(sizes, "key"), "near-buckets")
    small = members.where(F.col("size") <= small_bucket)
    paired = small.select("key", F.col("node").alias("a")).join(small.select("key", F.col("node").alias("b")), "key").where("a > b")
    large = members.where(F.col("size") > small_bucket)
    weight = large.groupBy("node").agg(F.sum("size").alias("weight"))
    hubs = large.join(weight, "node").groupBy("key").agg(F.max(F.struct("weight", (-F.col("node")).alias("hub"))).alias("top"))
    # A member may know a better hub from another bucket.
    known = large.join(hubs, "key").groupBy("node").agg(F.max("top").alias("top"))
    hubs = large.join(known, "node").groupBy("key").agg(F.max("top").alias("top"))
    star = large.join(hubs.select("key", (-F.col("top.hub")).alias("b")), "key").where("node != b")
    return (paired.select("a", "b", F.lit(False).alias("star")).union(star.select(F.col("node").alias("a"), "b", F.lit(True)))
            .groupBy("a", "b").agg(F.max("star").alias("star")))


def _second_look(compared: DataFrame, percent: int) -> tuple[DataFrame, DataFrame]:
    """Buckets and pairs in which members that their hub h does not link may still be similar.

    Let x be such a member and y another. If they share a shingle outside h, they meet in the bucket of one
    such shingle. If all they share lies in h, then x shares at least as much with h as with y. As x misses
    the needed share with h, y can only reach it by being smaller than h, and x must share with h what a
    link with y needs. Those pairs are joined directly.
    """
    near = compared.where("star").withColumn("linked", _linked(percent))
    keyed = near.select("b", "linked", F.col("a").alias("node"), F.explode("rest").alias("shingle"))
    open_keys = keyed.groupBy("b", "shingle").agg(F.count("*").alias("n"), F.min("linked").alias("all_linked")).where("n > 1 AND NOT all_linked")
    buckets = keyed.join(open_keys, ["b", "shingle"]).select(F.xxhash64("b", "shingle").alias("key"), "node").distinct()
    enough = lambda shared: F.col(shared) * (100 + percent) >= percent * (F.col("x_size") + F.col("y_size"))
    x = near.where(~F.col("linked") & (F.col("shared") * 100 >= percent * F.col("a_size")))
    y = near.where((F.col("a_size") < F.col("b_size")) & (F.col("shared") * 100 >= percent * F.col("a_size")))
    pairs = (x.select("b", F.col("a").alias("x"), F.col("a_size").alias("x_size"), F.col("shared").alias("x_shared"))
             .join(y.select("b", F.col("a").alias("y"), F.col("a_size").alias("y_size"), F.col("shared").alias("y_shared")), "b")
             .where((F.col("x") != F.col("y")) & enough("x_shared") & enough("y_shared")))
    return buckets, pairs.select(F.greatest("x", "y").alias("a"), F.least("x", "y").alias("b"), F.lit(False).alias("star")).distinct()


def _linked(percent: int) -> F.Column:
    return F.col("shared") * 100 >= percent * (F.col("a_size") + F.col("b_size") - F.col("shared"))


def similar_links(docs: DataFrame, members: DataFrame, percent: int) -> DataFrame:
    """All links (a, b) needed to connect similar documents that meet in the buckets ``members`` (key, node)."""
    pairs = stored(_pairs(members, PAIRED_BUCKET), "near-pairs")
    nodes = pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")).distinct()
    # Merged at every size, so that the shuffled volume follows the input.
    texts = stored(docs.select("doc_id", "text").join(nodes.hint("merge"), "doc_id").dropDuplicates(["doc_id", "text"]), "near-texts")
    links, small_bucket = None, PAIRED_BUCKET
    while not pairs.isEmpty():
        sides = pairs.join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("a_text")), "a").join(
            texts.select(F.col("doc_id").alias("b"), F.col("text").alias("b_text")), "b")
        compared = stored(sides.select("a", "b", "star", "a_text", "b_text").mapInArrow(
            _comparer(percent), "a long, b long, star boolean, a_size long, b_size long, shared long, rest array<long>"), "near-compared")
        found = compared.where(_linked(percent)).select("a", "b")
        links = found if links is None else links.union(found)
        buckets, more = _second_look(compared, percent)
        small_bucket *= PAIRED_BUCKET
        pairs = stored(_pairs(buckets, small_bucket).union(more).groupBy("a", "b").agg(F.max("star").alias("star")), "near-pairs")
    return pairs.select("a", "b") if links is None else links


def near_duplicates(docs: DataFrame, percent: int = 85) -> DataFrame:
    """Components of documents linked at a Jaccard similarity of ``percent`` (80 to 100) or more.

    Takes ``doc_id`` and ``text``; returns one row per input row: doc_id, n_shingles, component_id (the
    smallest doc_id of the component) and kept (true for that document).
    """
    if not 80 <= percent <= 100:
        raise ValueError("the bands are made for a similarity of 80 to 100 percent")
    profiles = stored(in_small_batches(docs.select("doc_id", "text")).mapInArrow(
        _profiles, "doc_id long, n_shingles long, digest_a long, digest_b long, bands array<long>"), "near-profiles")
    named = profiles.where("doc_id IS NOT NULL AND n_shingles > 0")
    classes = named.groupBy("digest_a", "digest_b").agg(F.min("doc_id").alias("first"))
    copies = named.select("doc_id", "digest_a", "digest_b").join(classes, ["digest_a", "digest_b"])
    copies = stored(copies.select("doc_id", "first"), "near-copies")
    firsts = copies.select(F.col("first").alias("doc_id")).distinct()
    members = named.join(firsts, "doc_id").select(F.explode("bands").alias("key"), F.col("doc_id").alias("node")).distinct()
    near = similar_links(docs, members, percent)
    parts = connected_components(copies.where("doc_id != first").select(F.col("doc_id").alias("a"), F.col("first").alias("b")).union(near))
    found = profiles.select("doc_id", "n_shingles").join(parts.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    return found.select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"),
                        F.coalesce(F.col("component") == F.col("doc_id"), F.lit(True)).alias("kept"))


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate components of the documents table at a similarity of 0.85."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
