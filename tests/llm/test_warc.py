"""Archives written and read back, against digests taken in plain Python."""

import base64
import gzip
import io
from hashlib import sha1

import pytest

from pricelens.llm.warc import archived_pages, list_archives, read_chunks, read_records, record_chunks, write_archives
from pricelens.session import fresh_path

SCHEMA = "page_id long, url string, html string, capture string"


def digest(data):
    return base64.b32encode(sha1(data).digest()).decode()


def expected(rows):
    largest = {}
    for i, _, html, *_ in rows:
        if i is not None:
            largest[html or ""] = max(largest.get(html or "", i), i)
    out = []
    for i, _, html, *_ in rows:
        data, keeper = (html or "").encode(), largest.get(html or "")
        revisit = keeper is not None and keeper != i
        out.append((i, len(data), digest(data), "revisit" if revisit else "response", keeper if revisit else None))
    return sorted(out, key=str)


def made_up_pages():
    """Pages with large, empty, missing and repeated payloads; some look like
    records themselves."""
    trap = "x\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 5\r\n\r\nabc\r\n\r\n"
    texts = ["", None, "é" * 5000, trap, "plain", "\r\n\r\n", "a" * 30_000]
    rows = [(i, f"http://example.org/ü {i}\r\nX: y", texts[i % 7], "clash") for i in range(50)]
    return [*rows, (None, None, "plain", ""), (None, None, "only without id", ""), (49, "u", texts[0], ""), (49, "u", texts[0], ""), (99, None, "own", "")]


@pytest.mark.parametrize("chunk", [1000, 256 << 10])
def test_records_survive_the_round_trip(spark, chunk):
    rows = made_up_pages()
    archives = write_archives(spark.createDataFrame(rows, SCHEMA).repartition(4), fresh_path(spark, "warc-test"),
                              "page_id", "url", "html", chunk_bytes=chunk)
    found = read_records(archives).collect()
    number = lambda v: None if v is None else int(v)
    assert sorted(((number(r.capture), r.payload_bytes, r.payload_digest, r.record_type, number(r.original)) for r in found), key=str) == expected(rows)

    payloads = {}
    for r in sorted(read_chunks(archives, chunk_bytes=700).collect(), key=lambda r: (r.archive, r.record_id, r.chunk)):
        if r.record_type == "response" and r.capture not in (None, "49"):
            before = payloads.get(r.capture, b"")
            assert len(r.data) <= 700 and r.payload_bytes == len(before) + len(r.data)
            payloads[r.capture] = before + r.data
            assert r.payload_digest == digest(payloads[r.capture])
    texts = {str(i): (html or "").encode() for i, _, html, _ in rows}
    assert payloads and all(texts[k] == v for k, v in payloads.items())


def test_small_payloads_can_be_kept_apart(spark):
    rows = [(1, "u", "ab", ""), (2, "u", "ab", ""), (3, "u", "abcd", ""), (4, "u", "abcd", "")]
    archives = write_archives(spark.createDataFrame(rows, SCHEMA), fresh_path(spark, "warc-test"), "page_id", "url", "html", min_revisit_bytes=3)
    assert sorted((r.capture, r.record_type, r.original) for r in read_records(archives).collect()) == [
        ("1", "response", None), ("2", "response", None), ("3", "revisit", "4"), ("4", "response", None)]


def test_empty_tables_write_nothing(spark):
    archives = write_archives(spark.createDataFrame([], SCHEMA), fresh_path(spark, "warc-test"), "page_id", "url", "html")
    assert archives.count() == 0 and read_records(archives).count() == 0


def other_archive():
    """A made-up archive of another writer: folded fields, bare payloads, a
    revisit of a record kept elsewhere."""
    info = b"WARC/1.0\r\nWARC-Type: warcinfo\r\nWARC-Record-ID: <urn:uuid:1>\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"
    page = (b"WARC/1.0\r\nwarc-type: resource\r\nWARC-Record-ID: <urn:uuid:2>\r\nWARC-Target-URI: http://a.example/\r\n x\r\n"
            b"Content-Type: text/html\r\nContent-Length: 7\r\n\r\n<p>\xff</p\r\n\r\n")
    again = (b"WARC/1.0\r\nWARC-Type: revisit\r\nWARC-Record-ID: <urn:uuid:3>\r\nWARC-Refers-To: <urn:uuid:99>\r\n"
             b"WARC-Payload-Digest: sha1:ABC\r\nContent-Length: 0\r\n\r\n\r\n\r\n")
    return [info, page.replace(b"Length: 7", b"Length: 7"), again]


def test_archives_of_other_writers(spark, tmp_path):
    records = other_archive()
    (tmp_path / "plain.warc").write_bytes(b"".join(records))
    (tmp_path / "packed.warc.gz").write_bytes(b"".join(map(gzip.compress, records)))
    found = read_records(list_archives(spark, str(tmp_path))).collect()
    assert sorted((r.record_id, r.record_type, r.payload_bytes, r.payload_digest) for r in found) == sorted(2 * [
        ("urn:uuid:1", "warcinfo", 5, digest(b"hello")), ("urn:uuid:2", "resource", 7, digest(b"<p>\xff</p")),
        ("urn:uuid:3", "revisit", None, "ABC")], key=lambda r: r[0])


def test_damaged_archives(spark, tmp_path):
    whole = b"".join(other_archive())
    with pytest.raises(EOFError):
        list(record_chunks(io.BytesIO(whole[:110])))
    (tmp_path / "cut.warc").write_bytes(whole[:len(whole) - 150 - 60])
    found = read_records(list_archives(spark, str(tmp_path)), damaged_ok=True).collect()
    assert [r.record_id for r in found][0] == "urn:uuid:1" and "urn:uuid:3" not in [r.record_id for r in found]


def test_all_pages(spark, odd):
    pages = [tuple(r)[:3] for r in spark.read.parquet(f"{odd}/pages.parquet").select("page_id", "url", "html").collect()]
    assert sorted(map(tuple, archived_pages(spark, odd).collect()), key=str) == expected(pages)
