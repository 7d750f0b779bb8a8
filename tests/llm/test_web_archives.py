"""The archive reader on small archives written here, cut into ranges of every kind."""

from __future__ import annotations

import gzip

import pytest

from lakeworks.llm.web_archives import page_of, payload_digest, read_archives, records_in_range, write_archives


def made_record(number: int, payload: bytes) -> bytes:
    body = b"HTTP/1.1 200 OK\r\nX: y\r\n\r\n" + payload
    head = f"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:r:{number}>\r\nContent-Length: {len(body)}\r\n\r\n".encode()
    return gzip.compress(head + body + b"\r\n\r\n")


@pytest.fixture(scope="module")
def archive(tmp_path_factory):
    # Made-up payloads; one holds a stored gzip member, whose magic bytes must not pass for a record.
    payloads = [b"a" * 10, b"", gzip.compress(b"inner") * 3, bytes(range(256)) * 40, "é".encode()]
    folder = tmp_path_factory.mktemp("archives")
    data = b"".join(made_record(k, p) for k, p in enumerate(payloads))
    (folder / "one.warc.gz").write_bytes(data)
    (folder / "empty.warc.gz").write_bytes(b"")
    return folder, payloads, len(data)


@pytest.mark.parametrize("size", [1, 7, 100, 333, 10**6])
def test_every_record_is_read_once(archive, size):
    folder, payloads, length = archive
    found = [r for start in range(0, length, size) for r in records_in_range(str(folder / "one.warc.gz"), start, min(start + size, length))]
    assert [(r[0], r[4], r[6]) for r in found] == [(f"<urn:r:{k}>", p, payload_digest(p)) for k, p in enumerate(payloads)]


def test_folder(spark, archive):
    folder, payloads, _ = archive
    assert sorted(bytes(r.payload) for r in read_archives(spark, str(folder), 64).collect()) == sorted(payloads)


def test_damage_is_an_error(tmp_path):
    (tmp_path / "cut.warc.gz").write_bytes(made_record(1, bytes(range(256)) * 2000)[:-20])
    with pytest.raises(EOFError):
        list(records_in_range(str(tmp_path / "cut.warc.gz"), 0, 10))


def test_equal_pages_refer_to_the_first(spark, tmp_path):
    """Made-up pages, a null one and copies among them."""
    pages = [(5, "u5", "<p>a</p>"), (2, None, "<p>a</p>"), (9, "u\r\nX: y", ""), (4, "u4", None), (7, "u7", "<p>é</p>"), (8, "u8", "<p>a</p>")]
    write_archives(spark.createDataFrame(pages, "page_id long, url string, html string").repartition(3), f"{tmp_path}/archives")
    found = {r.page: r for r in read_archives(spark, f"{tmp_path}/archives", 100).select("*", page_of("record_id").alias("page"), page_of("refers_to").alias("of")).collect()}
    assert len(found) == len(pages)
    for page, _, html in pages:
        first = min(p for p, _, other in pages if (other or "") == (html or ""))
        row, payload = found[page], (html or "").encode()
        assert (row.record_type, row.of) == (("response", None) if page == first else ("revisit", first))
        assert (row.payload_bytes, row.payload_digest) == (len(payload), payload_digest(payload))


def test_no_pages(spark, tmp_path):
    write_archives(spark.createDataFrame([], "page_id long, url string, html string"), f"{tmp_path}/none")
    assert read_archives(spark, f"{tmp_path}/none").count() == 0
