"""Label files read whole, and arrivals with all codes spelled out."""

from __future__ import annotations

from collections import Counter

from lakeworks.plans.arrivals import CODED_FIELDS, INTEGER_COLUMNS, RAW_COLUMNS, arrivals, arrivals_decoded
from lakeworks.plans.labels import code_entries, country_table, port_table, read_label_files, read_label_texts


def test_code_tables_from_files_equal_those_from_the_table(spark, odd, tmp_path):
    texts = read_label_texts(spark, odd)
    for ends, name in (("\n", "unix"), ("\r\n", "windows")):
        folder = tmp_path / name
        folder.mkdir()
        for i, row in enumerate(texts.collect()):
            (folder / f"labels {i}.sas").write_bytes(row.content.replace("\r\n", "\n").replace("\n", ends).encode())
        files = read_label_files(spark, str(folder))
        assert files.count() == texts.count()
        for table in (country_table, port_table):
            assert Counter(table(files).collect()) == Counter(table(texts).collect())


def test_every_code_is_spelled_out(spark, odd, tmp_path):
    texts = read_label_texts(spark, odd)
    (tmp_path / "labels.sas").write_bytes(texts.first().content.encode())
    labels: dict = {}
    for row in code_entries(texts.limit(1)).orderBy("line_no").collect():
        for code in {row.code, int(row.code) if row.code.isdigit() else row.code}:
            labels.setdefault((row.section, code), row.label)
    found = arrivals_decoded(spark, odd, f"{tmp_path}/labels.sas", f"{tmp_path}/out", "lake.decoded_for_test")
    assert found.columns == [*RAW_COLUMNS, "citizenship", "residence", "port", "mode", "state", "visa"]
    rows = found.collect()
    assert Counter(tuple(r)[:28] for r in rows) == Counter(map(tuple, arrivals(spark, odd).collect()))
    for row in rows:
        for name, field, section in CODED_FIELDS:
            assert row[name] == labels.get((section, row[field])), (name, row[field])
            assert row[field] is None or isinstance(row[field], int) == (field in INTEGER_COLUMNS)
        assert row.visa == {1: "Business", 2: "Pleasure", 3: "Student"}.get(row.i94visa)
    assert any(row.port for row in rows) and any(row.state for row in rows) and any(row["mode"] for row in rows)
