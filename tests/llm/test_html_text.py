import re
from html import unescape

import pytest
from hypothesis import given
from hypothesis import strategies as st

from formbook.llm import queries
from formbook.llm.html_text import extract_text, render_html
from formbook.sources.tables import read_table
from tests.llm.corpus import documents, collect_sorted_tuples

CASES = {
    "paragraphs": (
        "<h1>T</h1><p>a  <b>b</b>\nc<p>d<br>e<div>f</div>g",
        "T\n\na b c\n\nd\ne\n\nf\ng",
    ),
    "references": ("a&nbsp;&amp;&#233; 1 < 2 &lt;p&gt;", "a &é 1 < 2 <p>"),
    "head": (
        "<title>t</title><style>p{}</style><script>a='</p>'</script><!-- <p>c -->x",
        "x",
    ),
    "quoted bracket": ("<a title='a>b' href=/x/>link</a>", "link"),
    "hidden": (
        "a<p hidden>b<p style='color:red; DISPLAY: none'>c<p>d<template>e",
        "a\n\nd",
    ),
    "visibility": (
        "<i style=visibility:hidden>a<b style=visibility:visible>b</b>c</i>",
        "b",
    ),
    "style sheet": (
        "<style>/* { */ .ad, #x { display: none } @media print { i { display: none } }</style>"
        "<b class='big ad'>a</b><b id=x>b</b><i>c</i><b class=ad style=display:inline>d</b>",
        "cd",
    ),
    "details": (
        "<details><summary>s</summary>a</details><details open>b</details>",
        "s\nb",
    ),
    "lists": (
        "<ol start=9><li>a<ul><li>b<li>c<br>d</ul><li hidden>x<li>e</ol>f",
        "9. a\n   - b\n   - c\n     d\n10. e\n\nf",
    ),
    "lettered list": (
        "<ol type=A start=26><li>a<li>b<li value=0>c",
        "Z. a\nAA. b\n0. c",
    ),
    "roman list": (
        "<ol type=i start=3><li>a<li>b<li value=1994>c",
        "iii. a\niv. b\nmcmxciv. c",
    ),
    "reversed list": ("<ol reversed><li>a<li>b</ol>", "2. a\n1. b"),
    "quotation": ("a <q>b</q>", "a “b”"),
    "form": (
        "a<input placeholder=b><input type=HIDDEN value=x><input type=submit value='c &amp; d'>",
        "a b c & d",
    ),
    "span of all rows": (
        "<table><td rowspan=0>a<td>b<tr><td>c</table>",
        "a | b\n  | c",
    ),
    "definitions": ("<dl><dt>a<dd>b<dt>c</dl>", "a\n  b\nc"),
    "preformatted": ("a<pre>\n  x  y\n\n z\n</pre>b", "a\n\n  x  y\n\n z\n\nb"),
    "table": (
        "<table><caption>c<tr><th>name<th>n<tr><td>漢<td>12<tr hidden><td>x</table>",
        "c\nname | n\n漢   | 12",
    ),
    "spans": (
        "<table><td rowspan=2>a<td>bb<td>c<tr><td>d<td>e<br>f<tr><td colspan=2>g<td>h</table>",
        "a | bb | c\n  | d  | e\n  |    | f\ng      | h",
    ),
    "stray table text": ("<table>x<tr><td>a</td>y</table>", "xy\na"),
    "unclosed inline": ("<p><b>a<br><p>b</p>", "a\n\nb"),
    "foreign": ("<svg><title/><path/><text>a</text></svg> b", "a b"),
    "cut short": ("a<div class='x", "a"),
    "end without a paragraph": ("a</p>b", "a\n\nb"),
    "inherited": (
        "<i style=visibility:hidden>a<b style=visibility:inherit>b</b></i>c",
        "c",
    ),
    "sheets by medium": (
        "<style media='print, screen'>b{display:none}</style><style media=print>i{display:none}"
        "</style><template><style>i{display:none}</style></template><b>a</b><i>b</i>",
        "b",
    ),
}
STYLED_PAGE = (
    "<body class=home><span id=top><b class='y x'>a</b><i><b class=x lang=en>b</b></i></span>"
    "<u class=x style=display:inline>c</u>"
)
VISIBLE_TEXT_BY_CSS = {
    "B.x { display: none }": "c",
    ".x.y { display: none }": "bc",
    ".X { display: none }": "abc",
    "i .x { display: none }": "ac",
    "#top>b { display: none }": "bc",
    "html > body.home > * b { display: none }": "c",
    "[lang='en'] { display: none }": "ac",
    ".x { display: none } .y { display: inline }": "ac",
    ".y { display: inline } .x { display: none }": "c",
    "#top b { display: inline } b.x.y { display: none }": "abc",
    ".x { display: none !important } #top .y { display: inline }": "",
    "@media screen { .y { display: none } } i { display: none }": "c",
    "@media screen and (max-width: 9em) { @media all { b { display: none } } }": "abc",
    "b:hover, b + i, b::after, > b, .y { display: none }": "bc",
}
TAGS = "a b div p li ul ol table tr td th tbody caption colgroup h1 pre dl dd option button".split()
TAG_SOUP_TOKENS = [f"<{slash}{tag}>" for tag in TAGS for slash in ("", "/")]


@pytest.mark.parametrize(("html", "text"), CASES.values(), ids=CASES)
def test_layout(html, text):
    assert render_html(html) == text


@pytest.mark.parametrize(("css", "text"), VISIBLE_TEXT_BY_CSS.items())
def test_css_cascade_determines_visibility(css, text):
    assert render_html(f"<style>{css}</style>{STYLED_PAGE}") == text


@given(
    st.lists(
        st.sampled_from([*"{}[]>*.#,;='b ", "@media", "{display:none}"]), max_size=20
    )
)
def test_malformed_stylesheet_adds_no_text(css_tokens):
    assert set(
        render_html(f"<style>{''.join(css_tokens)}</style>{STYLED_PAGE}")
    ) <= set("abc")


def test_long_selector_on_deeply_nested_page_does_not_backtrack():
    assert (
        render_html(f"<style>u {'b ' * 60}{{display:none}}</style>{'<b>' * 500}a")
        == "a"
    )


@given(st.lists(st.sampled_from(TAG_SOUP_TOKENS), max_size=60))
def test_tag_soup_does_not_drop_or_duplicate_words(tags):
    html = "".join(f"{tag} w{index} " for index, tag in enumerate(tags))
    assert sorted(map(int, re.findall(r"w(\d+)", render_html(html)))) == list(
        range(len(tags))
    )


@pytest.mark.parametrize(
    "opening", ["<div>", "<b>", "<ul><li>", "<table><td>", "<td>", "<p><i>"]
)
def test_handles_deep_nesting(opening):
    assert (
        render_html(f"<table>{f'{opening}w ' * 3000}&#{'9' * 5000};").count("w") == 3000
    )


def test_handles_edge_case_pages(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, "<p>a"),
        (3, "<p>a"),
        (4, "<i>b</i>" * 100_000),
        (None, "c"),
    ]
    result_df = extract_text(documents(spark, rows, "page_id", "html"))
    assert collect_sorted_tuples(result_df) == [
        (1, ""),
        (2, ""),
        (3, "a"),
        (3, "a"),
        (4, "b" * 100_000),
        (None, "c"),
    ]
    assert extract_text(documents(spark, [], "page_id", "html")).isEmpty()


def test_sample_extraction_preserves_body_words_in_order(spark, sample_dir):
    texts = dict(queries.html_extraction(spark, sample_dir).collect())
    for page in read_table(spark, sample_dir, "pages").collect():
        body = unescape(re.sub("<[^>]*>", " ", page.html.partition("<body>")[2]))
        assert [
            word for word in texts[page.page_id].split() if word != "-"
        ] == body.split()
