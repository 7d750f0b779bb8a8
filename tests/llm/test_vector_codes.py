"""Vector codes compared with a direct restatement in Python integers."""

from __future__ import annotations

import hashlib
import math
from collections import defaultdict

import numpy as np

from lakeworks.llm.vector_codes import VectorCodes, chosen_pivots, compressed_vectors, distances, nearest


def direct_codes(rows: list[tuple]) -> tuple[list[tuple], str]:
    """(vec_id, code, error, label_error) of all sound rows, and the digest of the codebooks, by full search."""
    sound = [(i, label, [math.floor(1024 * x) for x in v]) for i, v, label in rows if v is not None and all(x is not None and math.isfinite(x) for x in v)]
    sound.sort(key=lambda row: row[0])
    size = len(sound[0][2]) // 4
    points = np.array([v for _, _, v in sound], dtype=np.int64).reshape(len(sound), 4, size)
    books = points[:256].transpose(1, 0, 2).copy()

    def assign() -> tuple[np.ndarray, np.ndarray]:
        squares = np.stack([((points[:, p, None] - books[p]) ** 2).sum(axis=2) for p in range(4)], axis=1)
        return squares.argmin(axis=2), squares.min(axis=2)

    for _ in range(4):
        entry, _ = assign()
        for p in range(4):
            for e in set(entry[:, p].tolist()):
                own = points[entry[:, p] == e, p]
                books[p, e] = own.sum(axis=0) // len(own)
    entry, squares = assign()
    totals = defaultdict(int)
    for (_, label, _), error in zip(sound, squares.sum(axis=1).tolist()):
        totals[label] += error
    codes = [(i, "".join(f"{e:02x}" for e in own), error, totals[label]) for (i, label, _), own, error in zip(sound, entry.tolist(), squares.sum(axis=1).tolist())]
    return codes, hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()


def test_all_vectors_of_a_table(spark, odd, sf):
    for folder in (odd, sf):
        rows = [(r.vec_id, r.embedding, r.label) for r in spark.read.parquet(f"{folder}/embeddings.parquet").collect()]
        codes, digest = direct_codes(rows)
        found = compressed_vectors(spark, folder).collect()
        assert sorted(tuple(row)[:4] for row in found) == sorted(codes)
        assert {row.codebooks_sha256 for row in found} == {digest}


def test_nearest_takes_the_lower_of_equal_entries():
    draw = np.random.default_rng(1)
    for spread in (1, 3, 400):
        points, entries = draw.integers(-spread, spread + 1, (300, 4)), draw.integers(-spread, spread + 1, (256, 4))
        pivots = chosen_pivots(entries)
        entry, squares = nearest(points, distances(points, pivots), entries, pivots)
        full = ((points[:, None] - entries) ** 2).sum(axis=2)
        assert (entry == full.argmin(axis=1)).all() and (squares == full.min(axis=1)).all()


def test_odd_vectors(spark):
    """Made-up vectors: null, broken, of another size, huge and repeated ones, with columns named like results."""
    schema = "vec_id long, embedding array<double>, error string"
    good = [float(i) / 7 for i in range(8)]
    rows = [(2, good, "a"), (1, good, "b"), (1, good, "b"), (3, None, "c"), (4, [*good[:7], None], "d"), (5, [*good[:7], float("nan")], "e"),
            (6, [*good[:7], float("inf")], "f"), (7, [1.0] * 4, "g"), (8, [1e30] * 8, "h"), (None, [-x for x in good], None)]
    fitted = VectorCodes(spark.createDataFrame(rows, schema))
    found = {(row.vec_id, row.code, row.error) for row in fitted.codes().collect()}
    assert fitted.codes().columns == ["vec_id", "code", "error"] and fitted.codes().count() == 5
    assert found == {(1, "00000000", 0), (2, "00000000", 0), (8, "03030303", 0), (None, "04040404", 0)}
    assert VectorCodes(spark.createDataFrame([], schema)).codes().count() == 0
