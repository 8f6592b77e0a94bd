"""Derived records of web archives: metadata and plain text of every response.

A WARC response holds an HTTP answer as it came over the wire. From each one
come two records that refer to it: its metadata (the source's headers and what
was measured) and a conversion, the page's visible text. Their identifiers
follow from the source's, so a repeated run derives the same records.
"""

from __future__ import annotations

import base64
import hashlib
import json
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from seastate.llm.batches import slices
from seastate.llm.html_text import visible_text

_STRING = T.StringType()
DERIVED = T.StructType([
    T.StructField("record_id", _STRING), T.StructField("record_type", _STRING),
    T.StructField("refers_to", _STRING), T.StructField("target_uri", _STRING), T.StructField("date", _STRING),
    T.StructField("source_headers", T.MapType(_STRING, _STRING)), T.StructField("source_digest", _STRING),
    T.StructField("content_type", _STRING), T.StructField("content_length", T.LongType()),
    T.StructField("block_digest", _STRING), T.StructField("block", _STRING)])
_CHARSET = re.compile(r"charset\s*=\s*[\"']?([\w.:-]+)", re.I)


def digest(content: bytes) -> str:
    """A digest as WARC headers write it."""
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def headers(head: bytes) -> dict[str, str]:
    """Header fields by lower-case name; folded lines are joined, repeated fields listed."""
    found: dict[str, str] = {}
    unfolded = re.sub(rb"\r?\n[ \t]+", b" ", head)
    for line in unfolded.decode("utf-8", "replace").splitlines()[1:]:
        name, colon, value = line.partition(":")
        if colon:
            name = name.strip().lower()
            found[name] = f"{found[name]}, {value.strip()}" if name in found else value.strip()
    return found


def _split(block: bytes) -> tuple[bytes, bytes]:
    """Head and body, which an empty line separates."""
    end = re.search(rb"\r?\n\r?\n", block)
    return (block[:end.start()], block[end.end():]) if end else (block, b"")


def _inflated(body: bytes, window: int) -> bytes:
    """What can be read of a packed body, which may be cut off or hold several members."""
    parts = []
    while body:
        unpack = zlib.decompressobj(window)
        try:
            parts.append(unpack.decompress(body))
        except zlib.error:
            if not parts:
                raise
            break
        body = unpack.unused_data
    return b"".join(parts)


def _unpacked(body: bytes, answer: dict[str, str]) -> tuple[bytes, str | None]:
    """The body without its transfer and content encodings, and the encoding that can't be undone, if any.

    Archives often keep the header of an encoding that they have already undone:
    a body without the mark of a gzip file is taken as it is.
    """
    if answer.get("transfer-encoding", "").lower() == "chunked":
        parts, at = [], 0
        while size := re.compile(rb"\s*([0-9A-Fa-f]+)[^\n]*\n").match(body, at):
            parts.append(body[size.end():size.end() + int(size[1], 16)])
            at = size.end() + int(size[1], 16)
            if not parts[-1]:
                break
        body = b"".join(parts) or body
    for encoding in reversed(answer.get("content-encoding", "").lower().split(",")):
        encoding = encoding.strip()
        try:
            if encoding in ("gzip", "x-gzip"):
                body = _inflated(body, 31) if body.startswith(b"\x1f\x8b") else body
            elif encoding == "deflate":
                try:
                    body = _inflated(body, 15)
                except zlib.error:
                    body = _inflated(body, -15)  # many servers leave out the zlib header
            elif encoding not in ("", "identity"):
                return b"", encoding
        except zlib.error:
            return b"", encoding
    return body, None


def derive(record: bytes) -> list[tuple]:
    """The metadata and conversion records of one response; nothing for other records."""
    head, block = _split(record)
    source = headers(head)
    if source.get("warc-type") != "response" or not source.get("warc-record-id"):
        return []
    if source.get("content-length", "").isdigit():
        block = block[:int(source["content-length"])]
    answer_head, body = _split(block)
    answer = headers(answer_head)
    charset = _CHARSET.search(answer.get("content-type", ""))
    page, unread = _unpacked(body, answer)
    try:
        page = page.decode(charset[1] if charset else "utf-8", "replace")
    except LookupError:
        page = page.decode("utf-8", "replace")
    kind = answer.get("content-type", "text/html").split(";")[0].strip().lower()
    text = visible_text(page) if "html" in kind else page if kind.startswith("text/") else ""
    payload = source.get("warc-payload-digest") or digest(body)
    status = answer_head.split(b"\r\n", 1)[0].decode("utf-8", "replace")
    facts = {"status": status, "payload-digest": payload, "payload-length": len(body), "text-characters": len(text)}
    if unread:
        facts["undecoded-content-encoding"] = unread
    found = []
    for record_type, content_type, own in (
            ("metadata", "application/json", json.dumps(facts | {"http-headers": answer}, ensure_ascii=False)),
            ("conversion", "text/plain; charset=utf-8", text)):
        raw = own.encode("utf-8", "replace")
        name = uuid.uuid5(uuid.NAMESPACE_URL, f"{source['warc-record-id']} {record_type}")
        found.append((f"<urn:uuid:{name}>", record_type, source["warc-record-id"], source.get("warc-target-uri"),
                      source.get("warc-date"), list(source.items()), payload, content_type, len(raw), digest(raw), own))
    return found


def derived_records(responses: DataFrame, record: str = "record") -> DataFrame:
    """Metadata and conversion records (``DERIVED``) of WARC records in a binary column.

    NULL, empty and broken records and those of other types derive nothing. A
    repeated response derives the same records again. A body whose encoding can't be
    undone gives an empty text, and its metadata name the encoding.
    """
    schema = to_arrow_schema(DERIVED)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, 0):
            rows = [row for raw in part.column(0).to_pylist() for row in derive(raw)]
            columns = list(zip(*rows)) or [()] * len(schema)
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)

    return responses.select(record).where(responses[record].isNotNull()).mapInArrow(run, DERIVED)
