"""Training by full passes over rows that Spark keeps in memory.

Rows are packed once into NumPy blocks of a few megabytes. A pass sends the weights to every task, which adds up a vector
(a loss and its gradient) over its blocks; Spark adds up the vectors of the tasks. The driver holds only weights and such
sums, so its memory does not grow with the rows, and a pass costs little beyond the arithmetic of its rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROWS_AT_ONCE = 1 << 9  # their activations stay in the processor's cache
#: Steps that shape the next direction, and steps over whose average loss the last one must still improve.
KEPT_STEPS, WATCHED_STEPS = 10, 20


def packed_rows(data: DataFrame, precision: type = np.float64) -> RDD:
    """Blocks (inputs, labels, whether these are test rows) of ``features`` (array<double>), ``label`` and ``split``.

    They are spread over all cores and persisted; unpersist them after training.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.column("label").null_count:
                raise ValueError("rows without a label cannot be learned from")
            if batch.num_rows:
                x = batch.column("features").flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)
                y, test = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("label", "test"))
                sides = [(side, np.column_stack([x, y])[test == side].astype(precision)) for side in (False, True)]
                yield pa.RecordBatch.from_arrays([pa.array([side for side, _ in sides]), pa.array([x.shape[1] + 1] * 2, pa.int32()),
                                                  pa.array([rows.tobytes() for _, rows in sides])], names=["test", "width", "rows"])

    def unpack(row) -> tuple[np.ndarray, np.ndarray, bool]:
        rows = np.frombuffer(row.rows, precision).reshape(-1, row.width)
        return np.ascontiguousarray(rows[:, :-1]), rows[:, -1].copy(), row.test

    rows = data.select("features", F.col("label").cast("double").alias("label"), (F.col("split") == "test").alias("test"))
    spread = rows.repartition(data.sparkSession.sparkContext.defaultParallelism)
    return spread.mapInArrow(pack, "test boolean, width int, rows binary").rdd.map(unpack).persist(StorageLevel.MEMORY_AND_DISK)


def total(blocks: RDD, value: Callable[[np.ndarray, np.ndarray, bool], np.ndarray | None], at_once: int = ROWS_AT_ONCE, depth: int = 1) -> np.ndarray:
    """The sum of ``value(inputs, labels, test)`` over all rows, ``at_once`` of them at a time; None adds nothing.

    Large sums should meet in tasks before they reach the driver: a ``depth`` of 2 adds a round for that.
    """
    def add(own: Iterator[tuple[np.ndarray, np.ndarray, bool]]) -> Iterator[np.ndarray]:
        found = np.zeros(1)
        for x, y, test in own:
            for i in range(0, len(x), at_once):
                part = value(x[i:i + at_once], y[i:i + at_once], test)
                if part is not None:
                    found = found + part
        yield found

    return blocks.mapPartitions(add).treeReduce(np.add, depth)


def minimised(loss: Callable[[np.ndarray], tuple[float, np.ndarray]], start: np.ndarray, tolerance: float, most_steps: int) -> tuple[np.ndarray, int]:
    """Weights at which ``loss`` (its value and gradient) is least, by L-BFGS, and the number of steps taken.

    Ends when the loss differs from its average over the last steps by no more than ``tolerance`` times the first loss,
    when the gradient is shorter than ``tolerance`` times the loss, or when no step lowers the loss any more.
    """
    at, (value, gradient) = start, loss(start)
    first, values, kept = abs(value), [value], []
    for step in range(most_steps):
        if np.linalg.norm(gradient) <= max(tolerance * abs(value), 1e-8):
            return at, step
        way, shares = -gradient, []
        for moved, turned in reversed(kept):
            shares.append(moved @ way / (moved @ turned))
            way = way - shares[-1] * turned
        if kept:
            way = way * (kept[-1][0] @ kept[-1][1] / (kept[-1][1] @ kept[-1][1]))
        for (moved, turned), share in zip(kept, reversed(shares)):
            way = way + (share - turned @ way / (moved @ turned)) * moved
        # The step must lower the loss and flatten the slope; its length is doubled or bisected until it does both.
        slope, low, high, length = gradient @ way, 0.0, np.inf, 1.0 if kept else min(1.0, 1 / np.linalg.norm(gradient))
        for _ in range(30):
            new_value, new_gradient = loss(at + length * way)
            if not new_value <= value + 1e-4 * length * slope:
                high = length
            elif new_gradient @ way < 0.9 * slope:
                low = length
            else:
                break
            length = 2 * low if high == np.inf else (low + high) / 2
        else:
            return at, step
        kept = [*kept, (length * way, new_gradient - gradient)][-KEPT_STEPS:]
        at, value, gradient = at + length * way, new_value, new_gradient
        values = [*values, value][-WATCHED_STEPS:]
        if abs(value - np.mean(values)) <= tolerance * first:
            return at, step + 1
    return at, most_steps
