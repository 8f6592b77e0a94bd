"""Page text and archive records: layout, visibility, broken markup and packed bodies."""

import gzip
import json
import time
import zlib

import pytest

from seastate.llm import warc
from seastate.llm.html_text import visible_text


def test_spanning_cells_keep_columns_aligned():
    page = ("<table><tr><th rowspan=2>Site<th colspan=2>Height<th>Note<tr><td>low<td>high<td>x"
            "<tr><td>A<td>1<td>2<td>y</table>")
    assert visible_text(page) == "Site  Height     Note\n      low  high  x\nA     1    2     y"
    wide = "<table><tr><td colspan=2>a long heading<td>c<tr><td>1<td>2<td>3</table>"
    assert visible_text(wide) == "a long heading  c\n1  2            3"
    assert visible_text("<table><tr><td rowspan=0>a<td>b<tr><td>c<tr><td>d</table>") == "a  b\n   c\n   d"
    assert visible_text("<table><tr><td colspan=x rowspan=-1>a<td colspan=99999>b</table>") == "a  b"


@pytest.mark.parametrize("page, text", [
    ("<p style='backface-visibility: hidden'>seen", "seen"),
    ("<div style='visibility:hidden'>no <b style='visibility: visible'>yes</b> no</div>", "yes"),
    ("<ul style='visibility:hidden'><li>no</ul>end", "end"),
    ("<ol start=5><li>a<li>b<li value=9>c<li>d</ol>", "5. a\n6. b\n9. c\n10. d"),
    ("<details>no<summary>More</summary><p>no</p>no</details>end", "More\nend"),
    ("<details open><summary>More</summary>yes</details>", "More\nyes"),
    ("<dialog>no</dialog><dialog open>yes</dialog>", "yes"),
    ("<b>x<table><tr><td>a</b>b</table>", "x\n\nab"),
])
def test_only_what_a_reader_sees(page, text):
    assert visible_text(page) == text


def test_broken_pages_take_time_in_proportion_to_their_length():
    n, start = 100_000, time.process_time()
    assert visible_text("<div>" * n + "</b>" * n + "x") == "x"
    assert visible_text("<p><button>" + "<div>" * n + "x") == "x"
    assert visible_text("<b><table><tr><td>" + "<div>" * n + "</b>" * n + "x") == "x"
    assert time.process_time() - start < 60


PAGE = b"<p>Waves are high today</p>" * 50
RAW = zlib.compressobj(wbits=-15)


@pytest.mark.parametrize("encoding, body, readable", [
    ("gzip", gzip.compress(PAGE), True), ("x-gzip", gzip.compress(PAGE) + gzip.compress(PAGE), True),
    ("gzip", gzip.compress(PAGE)[:-9], True), ("gzip", PAGE, True), ("deflate", zlib.compress(PAGE), True),
    ("deflate", RAW.compress(PAGE) + RAW.flush(), True), ("deflate, gzip", gzip.compress(zlib.compress(PAGE)), True),
    ("br", b"\x8b\x02\x80abc", False), ("gzip", b"\x1f\x8bbroken bytes", False), ("identity", PAGE, True),
])
def test_packed_bodies_are_read_or_named(encoding, body, readable):
    answer = b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\nContent-Encoding: " + encoding.encode() + b"\r\n\r\n" + body
    metadata, conversion = warc.derive(b"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:a:1>\r\n\r\n" + answer)
    assert conversion[-1].startswith("Waves are high today") if readable else conversion[-1] == ""
    assert json.loads(metadata[-1]).get("undecoded-content-encoding") == (None if readable else encoding)
