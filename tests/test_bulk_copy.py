"""Bulk copy: every text survives, and a bad record loads nothing."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.errors import PySparkException

from lakeworks.plans.songs import EVENT_COPY_FIELDS, copy_event_log
from lakeworks.sources.bulk_copy import copied_rows, copy_out, read_copy_text


def test_texts_survive(spark, tmp_path):
    """Made-up texts with every character that has a meaning in the format."""
    texts = [None, "", " ", ",", "\\", "\\\\", "\\N", "N", "a,b\\,c", "line\nbreak", "cr\r", "\r\n", "tab\t", '"quoted"', "'", "\\n", "\\\nx", "n\\",
             "é漢 \u0085", "x" * 30000 + ",", "\\," * 5000, "\b\f\v", "NULL", " padded "]
    rows = [(i, a, b) for i, (a, b) in enumerate((a, b) for a in texts for b in texts)]
    df = spark.createDataFrame(rows, "n int, a string, b string")
    back = read_copy_text(spark, copy_out(df, f"{tmp_path}/text"), [("n", "int"), ("a", "string"), ("b", "string")])
    assert sorted(map(tuple, back.collect())) == rows


def test_other_delimiter_and_line_ends(spark, tmp_path):
    (tmp_path / "t.txt").write_bytes(b"1|a,b\r\n\\N|\\|\r\n")
    back = read_copy_text(spark, f"{tmp_path}/t.txt", [("n", "int"), ("a", "string")], sep="|")
    assert [tuple(row) for row in back.collect()] == [(1, "a,b"), (None, "|")]


@pytest.mark.parametrize("bad", ["1,a,b,c", "1,a,b,c,d,e", "1.5,a,b,c,d", "x,a,b,c,d", ",a,b,c,d", "", "1,a,b,c,d\\"])
def test_a_bad_record_loads_nothing(spark, tmp_path, bad):
    table = f"{tmp_path}/table"
    good = tmp_path / "good.txt"
    good.write_text("1,Ann,\\N,,F\n\\N,Bo,x,y,M\n")
    first = copy_event_log(spark, str(good), table)
    (tmp_path / "bad.txt").write_text(f"3,a,b,c,d\n{bad}\n4,a,b,c,d\n")
    with pytest.raises(PySparkException, match="bulk copy"):
        copy_event_log(spark, f"{tmp_path}/bad.txt", table).count()
    expected = [(0, "Ann", None, "", "F", 1, None), (1, "Bo", "x", "y", "M", None, None)]
    assert sorted(map(tuple, copied_rows(spark, table, first.schema.simpleString()[7:-1].replace(":", " ")).collect())) == expected


def test_numbers_go_on_over_copies(spark, tmp_path, odd):
    events = spark.read.parquet(f"{odd}/play_events.parquet").select(*EVENT_COPY_FIELDS)
    log, table = copy_out(events.repartition(5), f"{tmp_path}/log"), f"{tmp_path}/table"
    copy_event_log(spark, log, table)
    (tmp_path / "none.txt").write_text("")
    copy_event_log(spark, f"{tmp_path}/none.txt", table)
    rows = copy_event_log(spark, log, table)
    assert sorted(row.event_it for row in rows.collect()) == list(range(2 * events.count()))
    twice = Counter({row: 2 * n for row, n in Counter(map(tuple, events.collect())).items()})
    assert Counter(map(tuple, rows.select(*EVENT_COPY_FIELDS).collect())) == twice
