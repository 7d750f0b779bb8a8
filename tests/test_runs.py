"""Numbers of runs agree with a plain loop, however the rows are spread over tasks."""

from __future__ import annotations

import random
from itertools import groupby

import pytest

from lakeworks.operators.ordering import number_runs


@pytest.mark.parametrize("partitions", [1, 3, 8])
def test_runs_match_a_loop(spark, partitions):
    rng = random.Random(5)
    rows = [(g, at, rng.choice(["a", "b", None])) for g, n in (("hot", 400), ("few", 5), (None, 30)) for at in range(n)]
    rng.shuffle(rows)
    got = number_runs(spark.createDataFrame(rows, "g string, at int, s string"), ["g"], ["at"], "s", partitions=partitions)
    want = set()
    for g in ("hot", "few", None):
        ordered = sorted((r for r in rows if r[0] == g), key=lambda r: r[1])
        for number, (_, run) in enumerate(groupby(ordered, key=lambda r: r[2]), 1):
            want |= {(*r, number) for r in run}
    assert {tuple(r) for r in got.collect()} == want and got.count() == len(rows)


def test_no_rows_and_one_long_run(spark):
    schema = "g string, at int, s string"
    assert number_runs(spark.createDataFrame([], schema), ["g"], ["at"], "s").collect() == []
    same = spark.createDataFrame([("a", i, "x") for i in range(100)], schema)
    assert {r.run for r in number_runs(same, ["g"], ["at"], "s", partitions=7).collect()} == {1}
