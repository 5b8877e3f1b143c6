"""Tests for extracting visible text from HTML, using hand-written expected output."""

from __future__ import annotations

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import with_conflicting_columns
from tests.support import to_multiset, make_df
from tillstone.llm.extraction.pages import extract_text, pages_to_documents
from tillstone.llm.extraction.rendering import MAX_ALIGNED_DEPTH, render
from tillstone.llm.extraction.tree import parse

PAGE_SCHEMA = "page_id bigint, url string, html string"

WHITESPACE_CASES = {
    "  one \n two<b> three </b> <i>fo</i>ur ": "one two three four",
    "<h1>Top</h1><p>one</p><p></p><p>two</p><div>a</div><div>b</div>": "Top\n\none\n\ntwo\n\na\nb",
    "a<br>b<br><br>c<br><hr>d": "a\nb\n\nc\n\nd",
    "x<pre>\n a  b\n\n  c\n</pre>y": "x\n\n a  b\n\n  c\n\ny",
    '<span style="white-space: pre">a  b</span>': "a  b",
    "a&nbsp;&nbsp;b &amp;lt; &#233;&#x6771; &copy 1 < 2": "a  b &lt; é東 © 1 < 2",
    '<a style="display:block">a</a><div style="display:inline">b</div>c': "a\nbc",
    "<blockquote>said<p>more</blockquote>after": "  said\n\n  more\n\nafter",
}
MALFORMED_HTML_CASES = {
    "<p>one<p>two<div>three</div>": "one\n\ntwo\n\nthree",
    "<p hidden>gone<p>shown": "shown",
    "<head><title>T</title><meta charset=x>body text": "body text",
    "a</p>b</br>c</div></span>d": "a\n\nb\ncd",
    "<h1>one<h2>two</h1>three": "one\n\ntwo\n\nthree",
    "<b hidden><p>gone</b></p>shown": "shown",
    "<a title='a > b' href=x>link</a> <td>cell": "link cell",
    "text<!-- <p>gone --> more<!-- never closed": "text more",
    "kept<a href='never closed": "kept",
    "<svg><title>icon</title><defs/><text>drawn</text></svg></body></html> on": "drawn on",
}
VISIBILITY_CASES = {
    '<script>var t="</p>";</script><style>p{}</style><noscript><p>no</noscript>yes': "yes",
    "<template><p>a<table><td>b</template>c": "c",
    '<div style="color:red; DISPLAY : none"><p>a</div>b<i aria-hidden=true>c</i>': "bc",
    '<p style="visibility:hidden">a <b style="visibility:visible">b</b> c': "b",
    "<details><summary>s</summary>a</details><details open><summary>t</summary>b": "s\nt\nb",
    "<dialog>a</dialog><dialog open>b</dialog>": "b",
    "<input type=hidden value=a><input type=password value=b><input type=submit value=Go>": "Go",
    "<i class='x y'>a</i><i id=z>b</i><u class=y>c</u><style>i.y, #z {display:none}</style>": "c",
    "<style>.x{display:none} #y{display:inline}</style><i class=x id=y>a</i><i class=x>b": "a",
    "<style>.x{display:none!important}</style><i class=x style='display:inline'>a</i>b": "b",
    "<style>@media print{.x{display:none}} /* .x{display:none} */</style><i class=x>a": "a",
}
LIST_CASES = {
    "<ul><li>a<li>b<ol><li>c<li>d<br>e</ol><li>f</ul>g": (
        "- a\n- b\n  1. c\n  2. d\n     e\n- f\n\ng"
    ),
    "<ol start=9><li>a<li hidden>x<li>b<li value=20>c<li>d": "9. a\n10. b\n20. c\n21. d",
    "<ol reversed><li>a<li>b</ol>": "2. a\n1. b",
    "<ol type=a start=26><li>x<li>y<li type=A>z<li value=0>w": "z. x\naa. y\nAB. z\n0. w",
    "<ol type=I start=4><li>x<li value=1994>y<li value=4000>z": "IV. x\nMCMXCIV. y\n4000. z",
    "<ul><li><li><ul><li><p>a</ul></ul>b": "- - a\n\nb",
    "<dl><dt>term<dd>meaning<dt>next</dl>": "term\n  meaning\nnext",
}
TABLE_CASES = {
    "<table><tr><th>name<th>n<tr><td>kite string<td>12</table>": "name         n\nkite string  12",
    "<table><td colspan=2>wide cell<td>z<tr><td>a<td>b<td>c": "wide cell  z\na  b       c",
    "<table><td rowspan=2>tall<td>a<tr><td>b<tr><td>c<td>d": "tall  a\n      b\nc     d",
    "<table><td>a<br>bbb<td>c<tr><td><td>d": "a    c\nbbb\n     d",
    "<table><td>東京<td>a<tr><td>e\u0301<td>b": "東京  a\ne\u0301     b",
    "<table><tfoot><td>f<tbody><td>b<thead><td>h</thead><caption>c</table>": "c\nh\nb\nf",
    "<table>stray<tr hidden><td>x<tr><td hidden>y<td>a</table>": "stray\n\na",
    "<table><td><table><td>a<td>b<tr><td>cc<td>d</table><td>e</table>": "a   b  e\ncc  d",
}
CASES = (
    WHITESPACE_CASES
    | MALFORMED_HTML_CASES
    | VISIBILITY_CASES
    | LIST_CASES
    | TABLE_CASES
)
TAGS = "p div b a li ul ol dd table tr td tbody caption h1 pre br svg option button span".split()
NESTING_PATTERNS = [
    "<div>",
    "<ul><li>",
    "<b></i>",
    "<table><td colspan=999 rowspan=999>",
]
MARKUP_STRATEGY = st.sampled_from(
    [template.format(tag) for tag in TAGS for template in ("<{}>", "</{}>")]
)


@pytest.mark.parametrize(("html", "text"), CASES.items())
def test_renders_expected_text(html, text):
    assert render(parse(html)) == text


@settings(max_examples=1500)
@given(st.lists(MARKUP_STRATEGY | st.none(), max_size=40))
def test_arbitrary_markup_does_not_drop_or_duplicate_words(parts):
    html = "".join(part or f"w{i}" for i, part in enumerate(parts))
    assert sorted(re.findall(r"w\d+", render(parse(html)))) == sorted(
        re.findall(r"w\d+", html)
    )


@pytest.mark.parametrize("unit", [*NESTING_PATTERNS, "<td>", "&#" + "9" * 200])
def test_large_and_deeply_nested_pages_keep_all_words_with_bounded_output(unit):
    count = 20_000
    html = "<table><td>" + f"{unit} word " * count
    text = render(parse(html))
    assert text.count("word") == count
    assert len(text) < 10 * len(html)


def test_wide_cell_wraps_within_column():
    first_line = " ".join(["word"] * 12)
    text = render(parse(f"<table><td>{first_line} and more<td>x<tr><td>a<td>y"))
    assert text.split("\n") == [
        f"{first_line}  x",
        "and more",
        "a".ljust(len(first_line)) + "  y",
    ]


def test_row_continues_on_next_line_when_word_overflows_column():
    text = render(parse(f"<table><td>{'w' * 90}<td>x<tr><td>a<td>y"))
    assert text.split("\n") == ["w" * 90, " " * 62 + "x", "a".ljust(62) + "y"]


def test_wide_table_aligns_all_columns():
    text = render(parse("<table>" + "<td>aaa" * 100 + "<tr>" + "<td>b" * 100))
    assert text.split("\n") == ["  ".join(["aaa"] * 100), "    ".join("b" * 100)]


def test_tables_beyond_max_aligned_depth_render_one_cell_per_line():
    inner_table = "<table><td>a<td>b<tr><td hidden>x<td>c"
    assert (
        render(parse("<table><td>" * (MAX_ALIGNED_DEPTH - 1) + inner_table))
        == "a  b\nc"
    )
    assert render(parse("<table><td>" * MAX_ALIGNED_DEPTH + inner_table)) == "a\nb\nc"


def test_extraction_handles_duplicate_null_and_empty_pages(spark):
    page = (1, "http://Shop.Example.com/a", "<title> A &amp;\nB </title><p>hello")
    pages_df = with_conflicting_columns(
        make_df(spark, PAGE_SCHEMA, [page, page, (2, None, None), (None, "?", "")])
    )
    assert to_multiset(
        extract_text(pages_df).select("page_id", "rendered.*")
    ) == to_multiset(
        [(1, "A & B", "hello"), (1, "A & B", "hello"), (2, None, ""), (None, None, "")]
    )
    assert to_multiset(pages_to_documents(pages_df)) == to_multiset(
        [(1, "hello", "shop.example.com", 5)] * 2
    )
    assert extract_text(make_df(spark, PAGE_SCHEMA, [])).collect() == []
