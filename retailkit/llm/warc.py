"""Web archives (WARC): writing pages as captures, reading archives back.

A capture is a transaction of several records: the request, the response (or a
``revisit``, which names an earlier response with the same payload) and metadata.
They can stand anywhere in an archive and find each other by identifiers: each
names the others in ``WARC-Concurrent-To``.  Reading joins them on these and
gives one nested row per capture.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retailkit.operators.joins import with_group

_VERSION = "WARC/1."  # starts each record; 1.0 and 1.1 are read
_END = "\r\n\r\n"  # ends a header, and a record
_BATCH_BYTES = 16 << 20

RECORD = (
    "record_id string, record_type string, concurrent_to array<string>, refers_to string, "
    "target_uri string, captured_at string, payload_digest string, payload_bytes long, payload binary"
)


def _lines(fields: dict[str, Column]) -> Column:
    """Header lines; fields that are null are left out."""
    return F.concat(*[
        F.coalesce(F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit("\r\n")), F.lit(""))
        for name, value in fields.items()
    ])


def _record(fields: dict[str, Column], head: Column, body: Column | None = None) -> Column:
    """One record whose content is ``head`` and ``body``, without the end that follows it."""
    size = F.octet_length(head) if body is None else F.octet_length(head) + F.octet_length(body)
    content = [head] if body is None else [head, body]
    return F.concat(F.lit(_VERSION + "1\r\n"), _lines(fields | {"Content-Length": size}), F.lit("\r\n"), *content)


def _record_id(kind: str, *parts: Column) -> Column:
    """A URN that depends on the parts alone, so that a task that runs again writes the same."""
    key = F.sha2(F.concat_ws("|", F.lit(kind), *[F.coalesce(p.cast("string"), F.lit("-")) for p in parts]), 256)
    shape = "^(.{8})(.{4})(.{3})(.{3})(.{12}).*"
    return F.regexp_replace(key, shape, "<urn:uuid:$1-$2-8$3-a$4-$5>")


def write_pages(
    pages: DataFrame,
    path: str,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
    revisit_bytes: int = 1000,
    captured_at: str | None = None,
) -> None:
    """Archive every row of ``pages`` in gzipped WARC files in the new folder ``path``.

    Each row gives a request, a response with its HTML in UTF-8 as payload (null
    counts as empty) and a metadata record with the row's id.  Of rows with
    equal payloads of ``revisit_bytes`` or more, the one with the largest id (then
    url) is the response and the others are revisits of it, without payload; rows
    that repeat the response's id and url are responses too.  A null id or url is
    left out of the record.  ``captured_at`` is the time in ISO form, now if not
    given.  Each file is one gzip stream.
    """
    rows = pages.select(
        F.col(f"`{id_col}`").cast("long").alias("id"),
        F.col(f"`{url_col}`").cast("string").alias("url"),
        F.coalesce(F.col(f"`{html_col}`").cast("string"), F.lit("")).alias("html"),
    ).withColumns({"sha1": F.unhex(F.sha1("html")), "size": F.octet_length("html")})
    copies = (
        rows.where(F.col("size") >= revisit_bytes)
        .groupBy("sha1")
        .agg(F.max(F.struct("id", "url")).alias("first"), F.count(F.lit(1)).alias("copies"))
        .where("copies > 1")
    )
    spread = F.xxhash64("id", "url")
    known = with_group(rows, copies, "sha1", "copies", pages.count(), spread)
    first, digest = F.col("group.first"), F.concat(F.lit("sha1:"), F.lower(F.hex("sha1")))
    revisits = first.isNotNull() & ~F.struct("id", "url").eqNullSafe(first)

    # Line breaks and blanks in a URL would end its header field.
    url = F.col("url")
    for char in "\r\n\t ":
        url = F.replace(url, F.lit(char), F.lit(f"%{ord(char):02X}"))
    target = F.regexp_extract(url, "^[^:]*://([^/?#]*)([^#]*)", 2)
    host = F.regexp_extract(url, "^[^:]*://([^/?#]*)", 1)

    own = _record_id("capture", F.col("id"), F.col("url"), F.hex("sha1"))
    common = {
        "WARC-Target-URI": url,
        "WARC-Date": F.lit(captured_at or datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")),
    }
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\n"),
        _lines({"Content-Type": F.lit("text/html; charset=utf-8"), "Content-Length": F.col("size")}),
        F.lit("\r\n"),
    )
    request = _record(
        {
            "WARC-Type": F.lit("request"),
            "WARC-Record-ID": _record_id("request", own),
            "WARC-Concurrent-To": own,
            **common,
            "Content-Type": F.lit("application/http;msgtype=request"),
        },
        F.concat(
            F.lit("GET "), F.coalesce(F.when(target != "", target), F.lit("/")), F.lit(" HTTP/1.1\r\n"),
            _lines({"Host": host}), F.lit("\r\n"),
        ),
    )
    response = _record(
        {
            "WARC-Type": F.when(revisits, "revisit").otherwise("response"),
            "WARC-Record-ID": own,
            **common,
            "WARC-Payload-Digest": digest,
            "WARC-Refers-To": F.when(revisits, _record_id("capture", first.id, first.url, F.hex("sha1"))),
            "WARC-Profile": F.when(
                revisits, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
            ),
            "Content-Type": F.lit("application/http;msgtype=response"),
        },
        http,
        F.when(revisits, "").otherwise(F.col("html")),
    )
    metadata = _record(
        {
            "WARC-Type": F.lit("metadata"),
            "WARC-Record-ID": _record_id("metadata", own),
            "WARC-Concurrent-To": own,
            **common,
            "Content-Type": F.lit("application/warc-fields"),
        },
        _lines({"id": F.col("id"), "refers-to-id": F.when(revisits, first.id)}),
    )
    # The writer ends each row with the blank lines that end a record.
    known.select(F.concat_ws(_END, request, response, metadata)).write.text(
        path, compression="gzip", lineSep=_END
    )


def _digest(value: str | None) -> str | None:
    """Bare lower-case hex of a labelled digest; SHA-1 in base 32, as most crawlers write it, too."""
    algorithm, _, digest = (value or "").partition(":")
    if algorithm.lower() == "sha1" and len(digest) == 32:
        return base64.b32decode(digest.upper()).hex()
    return digest.lower() or None


def _fields(header: bytes) -> dict[str, list[str]]:
    """Fields of a header by lower-case name, whose lines may go on after a line break and a blank."""
    fields: dict[str, list[str]] = {}
    last = None
    for line in re.split("\r?\n", header.decode("utf-8", "replace"))[1:]:
        if line[:1] in (" ", "\t") and last:
            last[-1] = f"{last[-1]} {line.strip()}".strip()
            continue
        name, _, value = line.partition(":")
        last = fields.setdefault(name.strip().lower(), [])
        last.append(value.strip())
    return fields


def parse_record(header: bytes, content: bytes) -> dict:
    """The columns of ``RECORD``.

    The payload of an HTTP message is its body, that of other records their
    content.  A revisit keeps its response's ``payload_bytes`` where the HTTP
    header tells them, and has no payload.
    """
    fields = _fields(header)

    def one(name: str) -> str | None:
        return fields.get(name, [None])[0]

    payload, kind, size = content, one("warc-type"), None
    if (one("content-type") or "").startswith("application/http"):
        http, _, payload = content.partition(_END.encode())
        if kind == "revisit":
            size = next((int(v) for v in _fields(http).get("content-length", []) if v.isdigit()), None)
    revisit = kind == "revisit"
    return {
        "record_id": one("warc-record-id"),
        "record_type": kind,
        "concurrent_to": fields.get("warc-concurrent-to", []),
        "refers_to": one("warc-refers-to"),
        "target_uri": one("warc-target-uri"),
        "captured_at": one("warc-date"),
        "payload_digest": _digest(one("warc-payload-digest")),
        "payload_bytes": size if revisit else len(payload),
        "payload": None if revisit else payload,
    }


def split_records(pieces: Iterator[tuple[str, int, bytes]]) -> Iterator[tuple[bytes, bytes]]:
    """(header, content) of the records in (file, offset, piece), files cut at each ``WARC/1.``.

    Contents may hold that text as well: a record ends only where its header
    says, so pieces are put together again until they reach that length.
    """
    mark, end = _VERSION.encode(), _END.encode()
    file, held, needed = None, None, None
    for name, offset, piece in pieces:
        if name != file and held is not None:
            break
        file = name
        if offset:
            raise ValueError(f"{name} is split between tasks; compress it with gzip")
        if held is None:
            if not piece.strip():
                continue  # what stands before the first record
            held, needed = bytearray(piece), None
        else:
            held += mark + piece
        if needed is None and (at := held.find(end)) >= 0:
            length = _fields(bytes(held[:at])).get("content-length")
            if not length:
                raise ValueError(f"{name} has a record without a length")
            needed = at + len(end) + int(length[0]), at
        if needed and len(held) >= needed[0]:
            yield bytes(held[: needed[1]]), bytes(held[needed[1] + len(end) : needed[0]])
            held = None
    if held is not None:
        raise ValueError(f"{file} ends within a record")


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """All records of the gzipped WARC files at ``path``, with the columns of ``RECORD``.

    A file is read as a stream, so its size doesn't matter; a record must fit in
    memory.  Files that end within a record raise an error.
    """
    schema = spark.createDataFrame([], RECORD).schema

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow = pa.schema([
            ("record_id", pa.string()), ("record_type", pa.string()), ("concurrent_to", pa.list_(pa.string())),
            ("refers_to", pa.string()), ("target_uri", pa.string()), ("captured_at", pa.string()),
            ("payload_digest", pa.string()), ("payload_bytes", pa.int64()), ("payload", pa.binary()),
        ])
        pieces = (
            (file.as_py(), offset.as_py(), piece.as_py())
            for batch in batches
            for file, offset, piece in zip(*batch.columns)
        )
        rows, size = [], 0
        for header, content in split_records(pieces):
            rows.append(parse_record(header, content))
            size += len(content)
            if size > _BATCH_BYTES or len(rows) >= 10_000:
                yield pa.RecordBatch.from_pylist(rows, arrow)
                rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, arrow)

    pieces = spark.read.text(path, lineSep=_VERSION).select(
        "_metadata.file_path", "_metadata.file_block_start", F.col("value").cast("binary")
    )
    return pieces.mapInArrow(parse, schema)


def assemble_captures(records: DataFrame) -> DataFrame:
    """One row per capture: ``capture_id, response, request, metadata``.

    ``records`` has at least ``record_id, record_type, concurrent_to``; all its
    columns come back in the structs, so drop payloads that aren't needed first.
    ``response`` is the response, revisit or resource that gives the capture its
    id, ``request`` its request and ``metadata`` an array of all others.  They
    belong together if either names the other as concurrent.  A record stored
    twice counts once, but for responses, which each give a row.  Requests and
    metadata whose response is missing come with a null response, under the id
    that they name; records without any link are left out.
    """
    whole, leads = F.struct(*records.columns), F.col("record_type").isin("response", "revisit", "resource")
    # Records without a type are no responses.
    leading, others = records.where(leads), records.where(~F.coalesce(leads, F.lit(False)))
    named = others.select(F.explode("concurrent_to").alias("capture_id"), "record_id", whole.alias("record"))
    naming = (
        leading.select(F.col("record_id").alias("capture_id"), F.explode("concurrent_to").alias("named"))
        .join(others.select("record_id", whole.alias("record")), F.col("named") == F.col("record_id"))
        .select("capture_id", "record_id", "record")
    )
    request = F.col("record.record_type") == "request"
    parts = (
        named.unionByName(naming)
        .dropDuplicates(["capture_id", "record_id"])
        .groupBy("capture_id")
        .agg(
            F.min_by("record", F.when(request, F.col("record_id"))).alias("request"),
            F.collect_list(F.when(~F.coalesce(request, F.lit(False)), F.col("record"))).alias("metadata"),
        )
    )
    responses = leading.select(F.col("record_id").alias("capture_id"), whole.alias("response"))
    return responses.join(parts, "capture_id", "full").select("capture_id", "response", "request", "metadata")
