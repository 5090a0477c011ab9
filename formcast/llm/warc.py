"""WARC derivatives: a metadata and a plain-text conversion record for each response record.

Both new records refer to the response by its record id and keep its target,
date and payload digest. The metadata record also holds the response's HTTP
status and headers, and the page's title, language and links. Record ids derive
from the response's id, so a repeated run writes the same records.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import html
import io
import re
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import urljoin

import pandas as pd
from pyspark.sql import DataFrame

# Every pattern below ends at the page's end at the latest, as browsers read unclosed tags. So none is
# tried again from each later start, and the time taken stays proportional to the page's length.
_UNSEEN = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|template|noscript|title)\b.*?(?:</\1\s*>|\Z)", re.S | re.I)
_BREAK = re.compile(r"</?(?:p|div|br|li|ul|ol|h[1-6]|tr|table|article|section|header|footer|nav|blockquote|pre)\b[^>]*(?:>|\Z)", re.I)
_TAG = re.compile(r"</?[a-zA-Z!?][^>]*(?:>|\Z)")
_BLANKS = re.compile(r"[ \t\r\f\v\xa0]+")
_TITLE = re.compile(r"<title\b[^>]*(?:>|\Z)(.*?)(?:</title|\Z)", re.S | re.I)
_ROOT = re.compile(r"<html\b[^>]*", re.I)
_LANGUAGE = re.compile(r"(?<![\w-])lang\s*=\s*[\"']?([\w-]+)", re.I)
_ANCHOR = re.compile(r"<a\b(?:[^>\"']|\"[^\"]*\"|'[^']*')*+", re.I)
_LINK = re.compile(r"(?<![\w-])href\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_CHARSET = re.compile(r"charset\s*=\s*[\"']?([\w-]+)", re.I)
#: Numeric character references too long for any character, and for Python's int().
_NO_CHARACTER = re.compile(r"&#\d{1000,};?")
_CHUNK_SIZE = re.compile(rb"\s*([0-9a-fA-F]{1,15})\s*(?:;[^\r\n]*)?\r\n")


def _unescape(text: str) -> str:
    return html.unescape(_NO_CHARACTER.sub("\ufffd", text))


def _visible(page: str) -> str:
    """The page without scripts, styles, comments and title."""
    return _UNSEEN.sub(" ", page)


def _lines(visible: str) -> str:
    text = _TAG.sub("", _BREAK.sub("\n", visible))
    lines = (line.strip() for line in _BLANKS.sub(" ", _unescape(text)).split("\n"))
    return "\n".join(line for line in lines if line)


def plain_text(page: str) -> str:
    """The text a reader sees, one line per block."""
    return _lines(_visible(page))


def _join_chunks(body: bytes) -> bytes:
    """The payload of a chunked body, as far as its chunks can be read."""
    parts, size = [], _CHUNK_SIZE.match(body)
    if not size:
        return body
    while size and int(size[1], 16):
        end = size.end() + int(size[1], 16)
        parts.append(body[size.end() : end])
        size = _CHUNK_SIZE.match(body, end + 2)
    return b"".join(parts)


def _decompress(body: bytes, coding: str) -> bytes:
    """A gzip or deflate body as far as it can be read; as it is when it isn't compressed that way."""
    if coding in ("gzip", "x-gzip"):
        parts, stream = [], gzip.GzipFile(fileobj=io.BytesIO(body))
        try:
            while part := stream.read1(1 << 16):
                parts.append(part)
        except (EOFError, OSError, zlib.error):
            pass
        return b"".join(parts) or body
    for bits in (zlib.MAX_WBITS, -zlib.MAX_WBITS) if coding == "deflate" else ():
        try:
            return zlib.decompressobj(bits).decompress(body)
        except zlib.error:
            continue
    return body


def _digest(content: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def _fields(block: bytes) -> tuple[str, list[tuple[str, str]]]:
    first, *lines = re.sub(r"\r?\n[ \t]+", " ", block.decode("utf-8", "replace")).splitlines() or [""]
    return first, [(name.strip(), value.strip()) for name, colon, value in (line.partition(":") for line in lines) if colon]


def _one_line(text: str) -> str:
    return " ".join(text.split())


def _write(kind: str, fields: list[tuple[str, str]], content_type: str, content: bytes, digest: str) -> bytes:
    head = [("WARC-Type", kind), *fields, ("WARC-Block-Digest", digest), ("Content-Type", content_type), ("Content-Length", str(len(content)))]
    return "".join(["WARC/1.1\r\n", *(f"{n}: {v}\r\n" for n, v in head), "\r\n"]).encode() + content + b"\r\n\r\n"


def derive(record: bytes) -> list[dict]:
    """The metadata and the conversion record of one response record; nothing for any other input."""
    head, blank, block = record.partition(b"\r\n\r\n")
    version, fields = _fields(head)
    source = {name.lower(): value for name, value in fields}
    if not (blank and version.startswith("WARC/") and source.get("warc-type") == "response" and source.get("warc-record-id")):
        return []
    if re.fullmatch("[0-9]{1,18}", source.get("content-length", "")):
        block = block[: int(source["content-length"])]
    http, _, body = block.partition(b"\r\n\r\n")
    status, headers = _fields(http)
    values = lambda wanted: [v.strip().lower() for n, each in headers if n.lower() == wanted for v in each.split(",")]
    if "chunked" in values("transfer-encoding"):
        body = _join_chunks(body)
    payload = source.get("warc-payload-digest") or _digest(body)
    for coding in reversed(values("content-encoding")):
        body = _decompress(body, coding)
    charset = _CHARSET.search(" ".join(v for n, v in headers if n.lower() == "content-type")) or _CHARSET.search(body[:1024].decode("latin-1"))
    try:
        page = body.decode(charset[1] if charset else "utf-8", "replace")
    except LookupError:
        page = body.decode("utf-8", "replace")
    target = source.get("warc-target-uri", "")
    about = [("http-status", status), *((f"http-header-{n.lower()}", v) for n, v in headers)]
    root, visible = _ROOT.search(page), _visible(page)
    named = (("title", _TITLE.search(page)), ("language", root and _LANGUAGE.search(root[0])))
    about += [(name, _one_line(_unescape(m[1]))) for name, m in named if m]
    for found in filter(None, (_LINK.search(anchor[0]) for anchor in _ANCHOR.finditer(visible))):
        link = _one_line(_unescape(next(filter(None, found.groups()), "")))
        try:
            about.append(("outlink", urljoin(target, link)))
        except ValueError:
            about.append(("outlink", link))
    made = []
    for kind, content_type, content in (
        ("metadata", "application/warc-fields", "".join(f"{n}: {v}\r\n" for n, v in about).encode()),
        ("conversion", "text/plain; charset=utf-8", _lines(visible).encode()),
    ):
        name = f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, source['warc-record-id'] + ' ' + kind)}>"
        own = [("WARC-Record-ID", name), ("WARC-Refers-To", source["warc-record-id"]), ("WARC-Target-URI", target)]
        own += [("WARC-Date", source["warc-date"])] if "warc-date" in source else []
        own += [("WARC-Refers-To-Payload-Digest", payload)]
        digest = _digest(content)
        made.append(
            {
                "kind": kind, "record_id": name, "refers_to": source["warc-record-id"], "target_uri": target, "date": source.get("warc-date"),
                "payload_digest": payload, "block_digest": digest, "content": content.decode(), "record": _write(kind, own, content_type, content, digest),
            }
        )
    return made


COLUMNS = ("kind", "record_id", "refers_to", "target_uri", "date", "payload_digest", "block_digest", "content", "record")


def warc_derivatives(responses: DataFrame, key: str) -> DataFrame:
    """Two rows per response record: its metadata and its conversion to plain text.

    ``responses`` needs ``record``, a whole WARC response record as bytes, and the
    column ``key``, which is passed on; others are ignored. ``record`` in the
    result holds the new record, ready to be appended to a WARC file, ``content``
    its body. Chunked bodies are joined, and gzip and deflate bodies decompressed;
    bodies in another coding are read as they are. Input that is null, malformed or not a response gives one row whose
    other columns are null. Repeated records give repeated rows.
    """
    kind = responses.schema[key].dataType.simpleString()

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for name, record in zip(frame["key"], frame["record"], strict=True):
                rows += [{"key": name} | r for r in (derive(record) if record else []) or [dict.fromkeys(COLUMNS)]]
            yield pd.DataFrame(rows, columns=["key", *COLUMNS], dtype=object)

    schema = f"key {kind}, " + ", ".join(f"{c} {'binary' if c == 'record' else 'string'}" for c in COLUMNS)
    return responses.selectExpr(f"`{key}` AS key", "record").mapInPandas(run, schema).withColumnRenamed("key", key)
