"""Tests for HTML main-text extraction. All sample pages are synthetic."""

import html
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.support import with_clashing_columns
from tests.support import collect_sorted
from trailmesh.llm import queries
from trailmesh.llm.html_extraction import extract_main_text, main_text

FIRST_PARAGRAPH = "The river rose all night, and by morning the lower road, the mill and two farms stood in water."
SECOND_PARAGRAPH = "Nobody was hurt, the mayor said, but the bridge, built in 1902, will stay closed until spring."
THIRD_PARAGRAPH = "Volunteers filled sandbags, cooked soup and, when the rain stopped, began to clear the mud."
ARTICLE_LINES = [
    "Flood in the valley",
    FIRST_PARAGRAPH,
    "What next",
    SECOND_PARAGRAPH,
    "Pumps",
    "Blankets",
    THIRD_PARAGRAPH,
]
ARTICLE_HTML = f"<h1>{ARTICLE_LINES[0]}</h1><p>{FIRST_PARAGRAPH}</p><h2>What next</h2><p>{SECOND_PARAGRAPH}<ul><li>Pumps<li>Blankets</ul><p>{THIRD_PARAGRAPH}</p>"
NAV_LINKS_HTML = "<ul><li><a href='/'>Home</a><li><a href='/a'>Local news</a><li><a href=/b>Sport</a></ul>"
COMMENT_HTML = "<p>I saw it myself, and I must say, it was far worse than this, believe me, far worse.</p>"
LAYOUTS = {
    "semantic": f"""<header><h1>The Courier</h1>{NAV_LINKS_HTML}</header><main><article>{ARTICLE_HTML}<aside>{COMMENT_HTML}</aside>
        <form><p>Tell us more, please.</p><button>Send</button></form><footer>Filed under weather.</footer></article>
        <section id="comments">{f"<article>{COMMENT_HTML}</article>" * 9}</section></main><footer>{COMMENT_HTML}</footer>""",
    "named boxes": f"""<div class="page has-sidebar"><div id="topNav">{NAV_LINKS_HTML}</div>
        <div class="cookie-bar">{COMMENT_HTML}</div>
        <div class="post">{ARTICLE_HTML}<div class="ad-slot">Buy now, pay later.</div></div>
        <div class="sidebar">{COMMENT_HTML * 5}</div><div class="comment-list">{COMMENT_HTML * 9}</div></div>""",
    "meaningless names": f"""<div class="x0"><div class="x1">{NAV_LINKS_HTML}</div><div class="x2">We use cookies.</div>
        <div class="x3">{ARTICLE_HTML}</div><div class="x4"><div class="x5">{COMMENT_HTML}</div><div class="x5">{COMMENT_HTML}</div></div>
        <div class="x6">All rights reserved.</div></div>""",
    "no names": f"<div>{NAV_LINKS_HTML}</div><div>{ARTICLE_HTML}</div><div><p>About us.</p></div><div>All rights reserved.</div>",
    "table": f"<table><tr><td>{NAV_LINKS_HTML}<td>{ARTICLE_HTML}<td><p>Sunny, 20 degrees.</table><center>Best viewed large.</center>",
    "page in a form": f"<form><div>{NAV_LINKS_HTML}</div><div>{ARTICLE_HTML}</div></form>",
    "sibling articles": f"<article>{ARTICLE_HTML}<article>{COMMENT_HTML}</article></article>{f'<article>{COMMENT_HTML}</article>' * 9}",
    "teasers": f"<div class='a'>{ARTICLE_HTML}</div><div class='b'><article>{COMMENT_HTML}</article></div>",
    "headline outside": ARTICLE_HTML.replace("</h1>", "</h1><div class='a'>")
    + "</div><div class='b'>Imprint.</div>",
    "bare": ARTICLE_HTML,
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    page = f"<!DOCTYPE html><html><head><title>News</title></head><body>{LAYOUTS[layout]}</body></html>"
    assert main_text(page).split("\n") == ARTICLE_LINES


def test_extracts_paragraphs_wrapped_in_separate_divs():
    divs = "".join(
        f"<div class='para'><p>{line}</p></div>" for line in ARTICLE_LINES[1:]
    )
    page = f"<div class='top'>{NAV_LINKS_HTML}</div><div class='story'><h1>{ARTICLE_LINES[0]}</h1><div class='text'>{divs}</div></div>"
    assert (
        main_text(page + "<div class='end'>Imprint.</div>").split("\n") == ARTICLE_LINES
    )


@pytest.mark.parametrize(
    "markup, text",
    [
        (
            "<P>a &amp;amp; b &lt;i&gt; &#233;&#xE9;&eacute; &nosuch;",
            "a &amp; b <i> ééé &nosuch;",
        ),
        ("<p> a \n\t b&nbsp;c<br>d</p><p> </p>", "a b c\nd"),
        ("<p>un<b>bro</b>ken, see <a href='/x'>this</a> too", "unbroken, see this too"),
        (
            "<p>a<script>var t='</p><p>x';</script><style>p{}</style><!-- <p>x -->b",
            "ab",
        ),
        (
            "<p title='a > b'>1 < 2 <span hidden>x<span>y</span>z</span>holds</div>",
            "1 < 2 holds",
        ),
        ("<p>kept<!-- never closed <p>x", "kept"),
        ("just text", "just text"),
        (f"<nav>{NAV_LINKS_HTML}</nav>", ""),
        ("<p>&#" + "9" * 5000 + ";", "\ufffd"),
    ],
)
def test_handles_markup_edge_cases(markup, text):
    assert main_text(markup) == text


HTML_FRAGMENTS = [
    *"<>/='\"&; x.",
    "<p>",
    "</p>",
    "<div",
    "</div>",
    "<a href",
    "<!--",
    "<li>",
    "<svg>",
    "<td>",
]


@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_malformed_html_yields_trimmed_non_empty_lines(fragments):
    assert all(
        line and line == line.strip()
        for line in main_text("".join(fragments)).splitlines()
    )


def test_long_and_deeply_nested_pages_are_not_truncated():
    assert main_text(f"<p>{FIRST_PARAGRAPH}" * 20_000) == "\n".join(
        [FIRST_PARAGRAPH] * 20_000
    )
    assert (
        main_text("<div>" * 30_000 + FIRST_PARAGRAPH + "</span>" * 30_000)
        == FIRST_PARAGRAPH
    )


def test_query_returns_article_text_for_each_page(spark, data_dir):
    def extract_article_text(page_html):
        blocks = re.split(
            "</?(?:p|h1|br)>",
            re.search("<article>(.*)</article>", page_html, re.DOTALL)[1],
        )
        lines = (
            " ".join(html.unescape(re.sub("<.*?>", "", block)).split())
            for block in blocks
        )
        return "\n".join(filter(None, lines))

    pages = queries.read(spark, data_dir, "pages").collect()
    expected = sorted(
        (
            page.page_id,
            page.url,
            extract_article_text(page.html),
            len(extract_article_text(page.html)),
        )
        for page in pages
    )
    assert collect_sorted(queries.page_articles(spark, data_dir)) == expected


def test_handles_nulls_duplicates_and_column_name_collisions(spark):
    pages = spark.createDataFrame(
        [(None, None), (1, ""), (2, "<p>😀 a"), (2, "<p>😀 a")],
        "page_id long, html string",
    )
    result_df = extract_main_text(with_clashing_columns(pages, "text", "n_chars")).drop(
        "html", "odd.name"
    )
    assert collect_sorted(result_df) == [
        (None, "", 0),
        (1, "", 0),
        (2, "😀 a", 3),
        (2, "😀 a", 3),
    ]
    assert extract_main_text(pages.limit(0)).collect() == []
