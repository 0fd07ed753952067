"""Test text extraction from well-formed and malformed synthetic HTML."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from dealdesk.llm.html_text import extract_text, render_html
from dealdesk.operators.sizing import create_local_dataframe
from tests.llm.corpora import collect_sorted_rows, with_conflicting_columns

CASES = {
    "inline white space": ("<b>a</b>b <i> c\n\td </i> e", "ab c d e"),
    "entities": (
        "&lt;p&gt; &amp;amp; &copy &#x1F600; a&nbsp;&nbsp;b 1 < 2",
        "<p> &amp; © 😀 a  b 1 < 2",
    ),
    "block spacing": (
        "<h1>T</h1><div>a</div><div><div>b</div></div><p>c</p>d",
        "T\n\na\nb\n\nc\n\nd",
    ),
    "line breaks": ("<br>a<br>b<br/><br>c</br>d<br>", "a\nb\n\nc\nd"),
    "implied paragraph ends": ("<p>a<p><b>b<br><p>c<div>d</div>", "a\n\nb\n\nc\n\nd"),
    "stray end tags": ("a</div></b>b</p>c", "ab\n\nc"),
    "implied head and body": (
        "<!DOCTYPE html><head><title>T<b></title><meta x=1><p>a</html>b",
        "ab",
    ),
    "scripts and comments": (
        '<script>x="</p>"</SCRIPT >a<!-- <p>no --><style>p{}</style>b<?xml?><!-- open',
        "ab",
    ),
    "quoted brackets": (
        "<a title=\"1 > 0\" href='>'>a</a><svg/>b<svg><text>no</text></svg>",
        "ab",
    ),
    "hidden elements": (
        'a<div hidden><p>no</div><b style="DISPLAY: none">no</b><template><td>no</template>b',
        "ab",
    ),
    "hidden until an implied end": (
        "<p hidden>no<p>a<ul><li hidden>no<li>b</ul>",
        "a\n\n* b",
    ),
    "visibility comes back": (
        '<p style="visibility:hidden">no <b style="visibility: visible">a</b></p>',
        "a",
    ),
    "dialogs": ("<dialog>no</dialog><dialog open>a</dialog>", "a"),
    "preformatted": (
        "<p>a<pre>\n  x  y\n\n <b>z</b></pre>b  c",
        "a\n\n  x  y\n\n z\n\nb c",
    ),
    "nested lists": (
        "<ul><li>a<br>b<ol start=9><li>c<li>d<li value=3>e</ol><li>f</ul>",
        "* a\n  b\n  9. c\n  10. d\n  3. e\n* f",
    ),
    "quotes and definitions": (
        "<blockquote>a<br>b</blockquote><dl><dt>c<dd>d<dt>e</dl>",
        "  a\n  b\n\nc\n  d\ne",
    ),
    "implied rows and cells": (
        "<table><td>Name<th>n<tr><td>Ox<td>100</table>",
        "Name  n\nOx    100",
    ),
    "caption and stray text": (
        "<table><caption>C<tr><td>a</td></tr>x</table>y",
        "C\nx\na\n\ny",
    ),
    "cells of several lines": (
        "<table><tr><td>a<br>bbb<td>c<tr><td><td>d</table>",
        "a    c\nbbb\n     d",
    ),
    "spans": (
        "<table><tr><td rowspan=2>a<td colspan=2>wide one<tr><td>b<td>c<tr><td>d<td>ee<td>f</table>",
        "a  wide one\n   b   c\nd  ee  f",
    ),
    "wide characters": (
        "<table><tr><td>漢字<td>a<tr><td>x<td>b</table>",
        "漢字  a\nx     b",
    ),
    "nested tables": (
        "<table><tr><td><table><tr><td>a<td>b<tr><td>c</table><td>d</table>",
        "a  b  d\nc",
    ),
    "cells shield end tags": (
        "<div><table><tr><td>a</div>b<td>c</table></div>",
        "ab  c",
    ),
    "an unfinished tag": ('a<b class="x', "a"),
}


@pytest.mark.parametrize("case", CASES)
def test_renders_expected_layout(case):
    html, expected = CASES[case]
    assert render_html(html) == expected


TAGS = "p div b a ul ol li table tbody tr td th caption pre br h1 h2 dl dd blockquote select option body".split()
MARKUP = (
    [f"<{tag}>" for tag in TAGS]
    + [f"</{tag}>" for tag in TAGS]
    + ["<td colspan=99 rowspan=0>", "<td rowspan=3>"]
)


@settings(max_examples=500, deadline=None)
@given(st.lists(st.sampled_from(MARKUP), max_size=40))
def test_malformed_html_renders_each_visible_word_once(tags):
    html = "".join(f"{tag}w{index}x" for index, tag in enumerate(tags))
    assert sorted(map(int, re.findall("w([0-9]+)x", render_html(html)))) == list(
        range(len(tags))
    )


@pytest.mark.parametrize(
    "unit",
    [
        "<div>w",
        "<table><tr><td>w",
        "<ul><li>w",
        "<b>w</i>",
        "<td colspan=1000>w",
        "w < ",
    ],
)
def test_pathological_nesting_preserves_text(unit):
    assert render_html("<table>" + unit * 20_000).count("w") == 20_000


def test_omits_deeply_nested_hidden_elements():
    assert (
        render_html("<b>" * 5000 + "a<i hidden>no</i>b&#" + "9" * 5000 + ";")
        == "ab\ufffd"
    )


def test_handles_edge_case_pages(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, "<p>a"),
        (3, "<p>b"),
        (3, "<p>b"),
        (4, "<p>word " * 100_000),
    ]
    pages = with_conflicting_columns(
        create_local_dataframe(spark, rows, "page_id bigint, html string"), "text"
    )
    expected = [
        (1, ""),
        (2, ""),
        (3, "b"),
        (3, "b"),
        (4, "\n\n".join(["word"] * 100_000)),
        (None, "a"),
    ]
    assert (
        collect_sorted_rows(extract_text(pages).select("page_id", "text")) == expected
    )
    assert extract_text(pages.limit(0)).collect() == []
