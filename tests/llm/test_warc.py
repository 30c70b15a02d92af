"""Archived pages come back whole, and broken ones are told apart."""

from __future__ import annotations

from datetime import UTC, datetime

import pytest

from textlens.llm import files, warc
from textlens.llm.warc import chunked, read_archives, unchunked, write_archives
from textlens.session import new_table_path

SCHEMA = "page_id bigint, url string, html string"
LONG, SHORT = "<p>é</p>" * 9000, "short"


def test_pages_come_back(spark):
    rows = [(3, "u3", LONG), (1, "u1", LONG), (2, None, None), (5, "a\r\nb", SHORT), (4, "u4", SHORT),
            (None, "n", LONG), (1, "u1", LONG), (6, "u6", "x" * 100), (7, "u7", "x" * 100)]
    folder = new_table_path(spark, "test_warc")
    archives = write_archives(spark.createDataFrame(rows, SCHEMA), folder, segment_bytes=5000)
    found = [(r.page_id, r.record_type, r.refers_to, r.payload.decode())
             for r in read_archives(archives, folder).collect()]
    want = [(3, "revisit", 1, ""), (1, "response", None, LONG), (2, "response", None, ""),
            (5, "response", None, SHORT), (4, "response", None, SHORT), (None, "revisit", 1, ""),
            (1, "response", None, LONG), (6, "response", None, "x" * 100), (7, "revisit", 6, "")]
    assert sorted(found, key=str) == sorted(want, key=str)
    none = write_archives(spark.createDataFrame([], SCHEMA), folder)
    assert read_archives(none, folder).count() == 0


def test_a_missing_segment_is_noticed(spark):
    folder = new_table_path(spark, "test_warc")
    parts = [write_archives(spark.createDataFrame([(k, "u", LONG + str(k))], SCHEMA), folder, 5000)
             for k in range(2)]
    system, path = files.open_folder(folder)
    name = parts[0].first()["archive"]
    with system.open_input_file(f"{path}/{name}") as file:
        records = list(warc._members(file))
    with files.new_file(folder, ".warc.gz") as (cut, out):
        for record in records[:3] + records[4:]:
            out.write(warc.gzip.compress(record))
    rows = read_archives(parts[1].union(spark.createDataFrame([(cut,)], "archive string")), folder).collect()
    assert {r.page_id: r.complete for r in rows} == {0: False, 1: True}


def test_chunked_framing():
    for size in (0, 1, 8191, 8192, 30000):
        assert unchunked(chunked(b"z" * size)) == b"z" * size
    with pytest.raises(ValueError):
        unchunked(b"5\r\nabc")


def test_records_have_the_headers_that_the_standard_demands(spark):
    folder = new_table_path(spark, "test_warc")
    captured = datetime(2024, 5, 6, 7, 8, 9, tzinfo=UTC)
    names = write_archives(spark.createDataFrame([(1, "http://a/", LONG), (2, "http://b/", LONG)], SCHEMA),
                           folder, 50_000, captured).collect()
    system, path = files.open_folder(folder)
    seen = {}
    for (name,) in names:
        with system.open_input_file(f"{path}/{name}") as file:
            for record in warc._members(file):
                head, _, block = record.partition(b"\r\n\r\n")
                version, *lines = head.decode().split("\r\n")
                fields = dict(line.split(": ", 1) for line in lines)
                assert version == "WARC/1.1" and record.endswith(b"\r\n\r\n")
                assert fields["WARC-Date"] == "2024-05-06T07:08:09Z"
                assert fields["WARC-Record-ID"].startswith("<urn:uuid:")
                assert int(fields["Content-Length"]) == len(block) - 4
                seen[fields["WARC-Type"]] = fields
    assert seen.keys() == {"response", "continuation", "revisit"}
    assert "identical-payload-digest" in seen["revisit"]["WARC-Profile"]
    for kind in ("response", "revisit"):
        assert seen[kind]["Content-Type"] == "application/http;msgtype=response" and seen[kind]["WARC-Target-URI"]
    assert {"WARC-Segment-Number", "WARC-Segment-Origin-ID", "WARC-Segment-Total-Length"} <= seen["continuation"].keys()


def test_archives_made_elsewhere_can_be_read(spark):
    folder = new_table_path(spark, "test_warc")
    page = b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\n\r\n<p>made up</p>"
    info = b"WARC/1.0\r\nWARC-Type: warcinfo\r\nWARC-Record-ID: <urn:x:1>\r\nContent-Length: 3\r\n\r\na:b\r\n\r\n"
    head = (b"WARC/1.0\r\nwarc-type:response\r\nWarc-Record-Id:<urn:x:2>\r\nwarc-target-uri:  http://c/\r\n"
            b"X-Note: goes\r\n\ton\r\nCONTENT-LENGTH:%d\r\n\r\n" % len(page))
    with files.new_file(folder, ".warc.gz") as (name, out):
        out.write(warc.gzip.compress(info) + warc.gzip.compress(head + page + b"\r\n\r\n"))
    rows = read_archives(spark.createDataFrame([(name,)], "archive string"), folder).collect()
    assert [(r.page_id, r.url, r.record_type, r.payload) for r in rows] == [(None, "http://c/", "response", b"<p>made up</p>")]
