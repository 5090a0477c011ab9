"""Text, links and bodies of web pages. All pages are made up."""

from __future__ import annotations

import gzip
import time
import zlib

import pytest

from formcast.llm.warc import derive, plain_text

PAGE = b"<html lang=en><head><title>T &amp; U</title></head><p>one <a href='/x?y=1'>two</a><p>three"


def response(body: bytes, *headers: str) -> bytes:
    http = "\r\n".join(["HTTP/1.1 200 OK", *headers, "\r\n"]).encode() + body
    return b"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:x:1>\r\nWARC-Target-URI: http://a.b/c\r\nContent-Length: %d\r\n\r\n" % len(http) + http


def chunked(body: bytes, size: int) -> bytes:
    parts = [body[i : i + size] for i in range(0, len(body), size)]
    return b"".join(b"%x;note=1\r\n%s\r\n" % (len(p), p) for p in parts) + b"0\r\n\r\n"


@pytest.mark.parametrize(
    ("body", "headers"),
    [
        (PAGE, []),
        (chunked(PAGE, 7), ["Transfer-Encoding: chunked"]),
        (gzip.compress(PAGE[:20]) + gzip.compress(PAGE[20:]), ["Content-Encoding: gzip"]),
        (chunked(gzip.compress(PAGE), 11), ["Transfer-Encoding: chunked", "content-encoding: GZIP"]),
        (zlib.compress(PAGE), ["Content-Encoding: deflate"]),
        (zlib.compress(PAGE)[2:-4], ["Content-Encoding: deflate"]),
        (PAGE, ["Content-Encoding: gzip", "Transfer-Encoding: chunked"]),
    ],
)
def test_bodies_are_decoded(body, headers):
    about, text = derive(response(body, *headers))
    assert text["content"] == "one two\nthree"
    assert about["content"].endswith("title: T & U\r\nlanguage: en\r\noutlink: http://a.b/x?y=1\r\n")


@pytest.mark.parametrize("unclosed", ["<script ", "<!--", "<a ", "<a href=\"", "<title>", "<title", "<html ", "</p ", "\u3000", "</script ", "&#1"])
def test_a_megabyte_of_unclosed_tags_takes_little_time(unclosed):
    start = time.process_time()
    assert len(derive(response((unclosed * (1_000_000 // len(unclosed))).encode()))) == 2
    assert time.process_time() - start < 5


def test_odd_markup():
    assert plain_text("a<script>b</SCRIPT >c<!-- d --><head><style>e</style></head>f<!-- g") == "a c f"
    assert plain_text("x &#" + "9" * 5000 + "; y &lt;p&gt;") == "x \ufffd y <p>"
    assert plain_text("1 < 2 <b") == "1 < 2"
