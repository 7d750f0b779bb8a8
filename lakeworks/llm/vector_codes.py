"""Short codes for vectors: each is cut into four parts, and each part is replaced by the nearest of 256 entries.

The codebooks are fitted by rounds of assigning parts to entries and moving every entry to the mean of its parts, in
whole numbers, so results do not depend on the order of rows. The search for the nearest entry follows LAESA. The
distances of each part to a few fixed pivots are computed once and stored with the vectors. In every round, the
distances between pivots and entries follow, and the largest difference of the two is a lower bound of the distance
between part and entry. Entries are compared with a part in the order of these bounds, in whole numbers, until the
bound exceeds the nearest distance found. Tasks send sums per entry, and only these and the codebooks reach the driver.

Defined results: vectors that are null or hold a null or non-finite component are left out, and so are vectors with
another number of components than the one with the smallest ``vec_id``. Components beyond +-131,072 count as that bound, as
squared distances would not fit 64 bits. Rows that share a ``vec_id`` are vectors of their own; null ids come last.
With fewer than 256 vectors the codebooks have as many entries. Fewer components than parts give empty parts, all with entry 0.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeworks.llm.storage import stored

PARTS, ENTRIES, ROUNDS, PIVOTS = 4, 256, 4, 8
SCALE, LARGEST = 1024, 1 << 27
#: Entries compared with a part at a time, and vectors per block.
AT_ONCE, BLOCK = 16, 2048


def whole_numbers(vectors: np.ndarray) -> np.ndarray:
    """Components in steps of 1/1024, rounded down."""
    return np.clip(np.floor(vectors.astype(np.float64) * SCALE), -LARGEST, LARGEST).astype(np.int64)


def cut(matrix: np.ndarray) -> list[np.ndarray]:
    """The parts of each row, in order."""
    bounds = np.arange(PARTS + 1) * matrix.shape[1] // PARTS
    return [matrix[:, a:b] for a, b in zip(bounds[:-1], bounds[1:])]


def distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    """The distance of each of ``points`` to each of ``others``."""
    squares = np.zeros((len(points), len(others)))
    for i in range(points.shape[1]):
        squares += np.square(points[:, i, None].astype(np.float64) - others[:, i])
    return np.sqrt(squares)


def chosen_pivots(entries: np.ndarray) -> np.ndarray:
    """Pivots far apart: each next one has the largest sum of distances to those before."""
    chosen, total = [0], distances(entries, entries[:1])[:, 0]
    while len(chosen) < min(PIVOTS, len(entries)):
        total[chosen[-1]] = -1
        chosen.append(int(np.argmax(total)))
        total = np.where(total < 0, total, total + distances(entries, entries[chosen[-1:]])[:, 0])
    return entries[chosen]


def nearest(points: np.ndarray, to_pivots: np.ndarray, entries: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each point, the lower one of equals, and its exact squared distance."""
    from_pivots = distances(pivots, entries)
    bounds = np.zeros((len(points), len(entries)))
    for k in range(len(pivots)):
        np.maximum(bounds, np.abs(to_pivots[:, k, None] - from_pivots[k]), out=bounds)
    order = np.argsort(bounds, axis=1)
    bounds = np.take_along_axis(bounds, order, axis=1)
    best, least = np.zeros(len(points), dtype=np.int64), np.full(len(points), np.iinfo(np.int64).max)
    open_points = np.arange(len(points))
    for at in range(0, len(entries), AT_ONCE):
        # Rounding moves a bound by far less than a millionth.
        reach = np.sqrt(least[open_points].astype(np.float64)) * (1 + 1e-6) + 1e-6
        open_points = open_points[bounds[open_points, at] * (1 - 1e-6) <= reach]
        if not len(open_points):
            break
        tried = order[open_points, at:at + AT_ONCE]
        squares = np.zeros(tried.shape, dtype=np.int64)
        for i in range(points.shape[1]):
            squares += np.square(entries[tried, i] - points[open_points, i, None])
        found = squares.min(axis=1)
        entry = np.where(squares == found[:, None], tried, len(entries)).min(axis=1)
        better = (found < least[open_points]) | ((found == least[open_points]) & (entry < best[open_points]))
        best[open_points[better]], least[open_points[better]] = entry[better], found[better]
    return best, least


def _matrix(column: pa.Array, dtype: type) -> np.ndarray:
    """Equally long lists, or binaries of numbers, as the rows of a matrix."""
    return np.frombuffer(b"".join(column.to_pylist()), dtype=dtype).reshape(len(column), -1)


def _binary(matrix: np.ndarray) -> pa.Array:
    offsets = (np.arange(len(matrix) + 1) * matrix.shape[1] * matrix.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(matrix), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(matrix))])


class VectorCodes:
    """Codebooks fitted to all ``vectors``, a table with ``vec_id`` and ``embedding``.

    Other columns are kept, except those with the name of a result.
    """

    def __init__(self, vectors: DataFrame, rounds: int = ROUNDS):
        finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        sound = vectors.where(F.col("embedding").isNotNull() & finite)
        first = sound.select("vec_id", "embedding").orderBy(F.col("vec_id").asc_nulls_last(), "embedding")
        size = len(next(iter(first.take(1)), [0, []])[1])
        rows = sound.where(F.size("embedding") == size)
        start = first.where(F.size("embedding") == size).take(ENTRIES)
        self.codebooks = cut(whole_numbers(np.array([row.embedding for row in start], dtype=np.float64).reshape(len(start), size)))
        self.pivots = [chosen_pivots(book) if len(book) else book for book in self.codebooks]
        self.vectors = self._stored(rows)
        for _ in range(rounds):
            self._move_entries()

    def _stored(self, rows: DataFrame) -> DataFrame:
        """The vectors in whole numbers with the distances of their parts to the pivots."""
        pivots = self.pivots

        def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if batch.num_rows:
                    whole = whole_numbers(batch.column("embedding").flatten().to_numpy().reshape(batch.num_rows, -1))
                    far = np.concatenate([distances(part, own) for part, own in zip(cut(whole), pivots)], axis=1)
                    yield pa.RecordBatch.from_arrays([batch.column("row"), _binary(whole.astype(np.int32)), _binary(far)], names=["row", "whole", "far"])

        kept = rows.select(F.struct(*[rows[c] for c in rows.columns if c not in ("embedding", "code", "error")]).alias("row"), "embedding")
        return stored(kept.mapInArrow(convert, f"row {kept.schema['row'].dataType.simpleString()}, whole binary, far binary"), "whole-vectors")

    def _search(self):
        """A function that yields, by blocks of a batch, the rows, their parts, and the entry and squared distance of each part."""
        books, pivots = self.codebooks, self.pivots

        def search(batch: pa.RecordBatch):
            for at in range(0, batch.num_rows, BLOCK):
                block = batch.slice(at, BLOCK)
                parts = cut(_matrix(block.column("whole"), np.int32).astype(np.int64))
                far = np.split(_matrix(block.column("far"), np.float64), PARTS, axis=1)
                yield block, parts, [nearest(*own) for own in zip(parts, far, books, pivots)]

        return search

    def _move_entries(self) -> None:
        """One round: every entry moves to the mean of the parts nearest to it, rounded down; unused ones stay."""
        search, books = self._search(), self.codebooks
        width = max((book.shape[1] for book in books), default=0)

        def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            count = np.zeros((PARTS, ENTRIES), dtype=np.int64)
            total = np.zeros((PARTS, ENTRIES, width), dtype=np.int64)
            for batch in batches:
                for _, parts, found in search(batch):
                    for p, (part, (entry, _)) in enumerate(zip(parts, found)):
                        np.add.at(count[p], entry, 1)
                        np.add.at(total[p, :, :part.shape[1]], entry, part)
            part, entry = np.nonzero(count)
            yield pa.RecordBatch.from_arrays(
                [pa.array(part), pa.array(entry), pa.array(count[part, entry]), *(pa.array(total[part, entry, i]) for i in range(width))],
                names=["part", "entry", "n", *(f"x{i}" for i in range(width))])

        names = ["n", *(f"x{i}" for i in range(width))]
        moved = self.vectors.mapInArrow(sums, ", ".join(f"{name} long" for name in ["part", "entry", *names]))
        self.codebooks = [book.copy() for book in books]
        for part, entry, n, *total in moved.groupBy("part", "entry").agg(*[F.sum(name) for name in names]).collect():
            book = self.codebooks[part]
            book[entry] = [x // n for x in total[:book.shape[1]]]

    def codes(self) -> DataFrame:
        """Each vector's ``code``, the entry of each part in two hexadecimal digits, and ``error``, the squared distances summed."""
        search = self._search()

        def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for block, _, found in search(batch):
                    entries = np.stack([entry for entry, _ in found], axis=1).astype(np.uint8)
                    code = entries.tobytes().hex()
                    yield pa.RecordBatch.from_arrays([
                        block.column("row"), pa.array([code[i:i + 2 * PARTS] for i in range(0, len(code), 2 * PARTS)]),
                        pa.array(sum(squares for _, squares in found))], names=["row", "code", "error"])

        kind = self.vectors.schema["row"].dataType.simpleString()
        return self.vectors.mapInArrow(assign, f"row {kind}, code string, error long").select("row.*", "code", "error")

    def digest(self) -> str:
        """SHA-256 of all components of all entries in order."""
        return hashlib.sha256(",".join(str(x) for book in self.codebooks for x in book.ravel().tolist()).encode()).hexdigest()


def compressed_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The code of each vector of the embeddings table, and the errors summed over vectors with one label."""
    fitted = VectorCodes(spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", "label", "embedding"))
    codes = stored(fitted.codes(), "vector-codes")
    labels = stored(codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error")), "label-errors")
    return codes.join(labels, codes.label.eqNullSafe(labels.of)).select(
        "vec_id", "code", "error", "label_error", F.lit(fitted.digest()).alias("codebooks_sha256"))
