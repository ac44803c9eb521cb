import gzip
import hashlib
from pathlib import Path

import pytest

from retailkit.llm import queries, warc
from retailkit.sources.tables import read_table

LONG = "<html>é€" + "x" * 1000


def page_table(spark, rows):
    return spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3)


def test_pages_come_back_from_their_archive(spark, scratch):
    rows = [
        (1, "http://a.org/x?y#z", LONG), (5, None, LONG), (3, "no scheme", LONG),
        (7, "https://b.org", "short"), (8, "https://b.org/a b\r\nHost: c", "short"),
        # A payload that holds what looks like records, and ends like one.
        (9, "http://WARC/1.1\r\n", "WARC/1.1\r\nContent-Length: 3\r\n\r\nabcWARC/1.0\r\n\r\nWARC/1.\r\n\r\n\r\n"),
        (10, "", None), (11, "http://b.org/ ", ""), (None, "http://c.org", "none"),
    ]
    path = scratch + "/archive"
    warc.write_pages(page_table(spark, rows), path)
    records = warc.read_records(spark, path)
    assert records.count() == 3 * len(rows)
    captures = warc.assemble_captures(records).collect()
    found = {}
    for c in captures:
        assert c.request.payload is not None and len(c.metadata) == 1
        fields = dict(line.split(": ") for line in c.metadata[0].payload.decode().split("\r\n") if line)
        found[fields.get("id")] = c.response, fields.get("refers-to-id")
    assert len(captures) == len(found) == len(rows)
    ids = {r.record_id: key for key, (r, _) in found.items()}
    for page_id, _, html in rows:
        response, refers = found[None if page_id is None else str(page_id)]
        payload = (html or "").encode()
        assert response.payload_digest == hashlib.sha1(payload).hexdigest()
        assert response.payload_bytes == len(payload)
        if page_id in (1, 3):
            assert (response.record_type, response.payload, refers) == ("revisit", None, "5")
            assert ids[response.refers_to] == "5"
        else:
            assert (response.record_type, response.payload, refers) == ("response", payload, None)


def test_repeated_rows_and_empty_tables(spark, scratch):
    pages = page_table(spark, [(1, "u", LONG)] * 3 + [(0, "u", LONG)] * 2)
    warc.write_pages(pages, scratch + "/a")
    captures = warc.assemble_captures(warc.read_records(spark, scratch + "/a"))
    types = [r.record_type for r in captures.select("response.record_type").collect()]
    assert sorted(types) == ["response"] * 3 + ["revisit"] * 2
    warc.write_pages(pages.limit(0), scratch + "/b")
    assert warc.assemble_captures(warc.read_records(spark, scratch + "/b")).count() == 0


def record(kind, name, content, *fields):
    lines = ["WARC/1.0", f"WARC-Type: {kind}", f"WARC-Record-ID: <{name}>", *fields, f"Content-Length: {len(content)}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + content + b"\r\n\r\n"


def test_archives_of_other_crawlers(spark, scratch):
    """Made-up archives: a gzip member per record, links in either direction and across files."""
    http = b"HTTP/1.1 200 OK\r\nA: b\r\n\r\nbody"
    first = [
        record("warcinfo", "info", b"software: x\r\n"),
        record("request", "q1", b"GET / HTTP/1.1\r\n\r\n", "Content-Type: application/http; msgtype=request"),
        record("response", "r1", http, "WARC-Concurrent-To: <q1>", "WARC-Concurrent-To:\r\n  <m1>",
               "WARC-Payload-Digest: sha1:3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ", "Content-Type: application/http"),
        record("request", "q2", b"", "WARC-Concurrent-To: <lost>"),
    ]
    second = [record("metadata", "m1", b"one: 1"), record("metadata", "m2", b"", "WARC-Concurrent-To: <r1>")]
    for name, records in (("a", first), ("b", second)):
        Path(scratch, name + ".warc.gz").write_bytes(b"".join(map(gzip.compress, records)))
    rows = {c.capture_id: c for c in warc.assemble_captures(warc.read_records(spark, scratch)).collect()}
    assert set(rows) == {"<r1>", "<lost>"}
    whole = rows["<r1>"]
    assert (whole.response.payload, whole.response.payload_bytes, whole.request.record_id) == (b"body", 4, "<q1>")
    assert whole.response.payload_digest == "da39a3ee5e6b4b0d3255bfef95601890afd80709"
    assert {m.record_id for m in whole.metadata} == {"<m1>", "<m2>"}
    assert rows["<lost>"].response is None and rows["<lost>"].request.record_id == "<q2>"


def test_archive_that_ends_early(spark, scratch):
    Path(scratch, "cut.warc.gz").write_bytes(gzip.compress(record("response", "r", b"content")[:-9]))
    with pytest.raises(Exception, match="ends within a record"):
        warc.read_records(spark, scratch).collect()


def test_query_returns_every_page(spark, data_root):
    tables = data_root + "/odd"
    found = {r.page_id: r for r in queries.archived_pages(spark, tables).collect()}
    pages = read_table(spark, tables, "pages").collect()
    assert len(found) == len(pages)
    largest = {}
    for p in pages:
        largest[p.html or ""] = max(largest.get(p.html or "", p.page_id), p.page_id)
    for p in pages:
        payload, keep = (p.html or "").encode(), largest[p.html or ""]
        revisit = len(payload) >= 1000 and keep != p.page_id
        assert tuple(found[p.page_id])[1:5] == (
            len(payload), hashlib.sha1(payload).hexdigest(),
            "revisit" if revisit else "response", keep if revisit else None,
        )
