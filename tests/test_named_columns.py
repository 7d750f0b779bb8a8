"""Files with other columns, orders and number formats make one table whose values go by name."""

from __future__ import annotations

from lakeworks.sources.named_columns import crawl_named_columns


def _write(folder, name, text):
    folder.mkdir(parents=True, exist_ok=True)
    (folder / name).write_text(text)


def test_columns_go_by_name_and_types_widen(spark, tmp_path):
    root, record, table = tmp_path / "files", str(tmp_path / "record"), "crawled.prices"
    for kind, name in (("VIEW", table), ("TABLE", f"{table}_files")):
        spark.sql(f"DROP {kind} IF EXISTS {name}")
    crawl = lambda: crawl_named_columns(spark, str(root), table, "shop", record)
    _write(root / "shop=a b", "1.csv", "day,n,price\nmon,1,2\ntue,,3\n")
    _write(root / "shop=c", "1.csv", "day,n,price\n")
    assert crawl() == 2
    assert dict(spark.table(table).dtypes) == {"day": "string", "n": "bigint", "price": "bigint", "shop": "string"}
    _write(root / "shop=a b", "2.csv", 'price,it\'s,n,day,more\n4.5,x,7.0,"wed, late",\n')
    assert crawl() == 1
    want = {("mon", 1.0, 2.0, None, None, "a b"), ("tue", None, 3.0, None, None, "a b"), ("wed, late", 7.0, 4.5, "x", None, "a b")}
    got = spark.table(table)
    assert got.columns == ["day", "n", "price", "it's", "more", "shop"] and dict(got.dtypes)["n"] == "double"
    assert {tuple(r) for r in got.collect()} == want
    assert crawl() == 0 and {tuple(r) for r in spark.table(table).collect()} == want


def test_no_files_yet(spark, tmp_path):
    (tmp_path / "files").mkdir()
    assert crawl_named_columns(spark, str(tmp_path / "files"), "crawled.nothing", "shop", str(tmp_path / "record")) == 0
