"""Tests for main text extraction. All pages are synthetic, and some are deliberately malformed."""

import html
import random
import re

import pyarrow.parquet as pq
import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.extraction import extract_main_text, main_text
from tests.support import assert_rows_equal, collect_rows

ARTICLE_PARAGRAPHS = [
    f"Part {n} of the story runs on, with a clause, and another, to its end."
    for n in "123"
]
ARTICLE_HTML = "".join(f"<p>{text}</p>" for text in ARTICLE_PARAGRAPHS)
ARTICLE_TEXT = "\n".join(ARTICLE_PARAGRAPHS)
LINKS_HTML = "".join(
    f'<li><a href="/{n}">Another page, worth a look, number {n}</a>' for n in range(30)
)
COMMENTS_HTML = (
    "<p>I read this, and I must say, at length, that I do not agree, not at all.</p>"
    * 9
)

PAGES = {
    "semantic tags": (
        f"<header><h1>Site</h1></header><nav><ul>{LINKS_HTML}</ul></nav><main><article><header>"
        f"<h1>Title</h1><span>by someone</span></header>{ARTICLE_HTML}<aside>See also</aside>"
        "<form><label>Email</label><input></form></article></main><footer>Imprint</footer>",
        f"Title\n{ARTICLE_TEXT}",
    ),
    "class names": (
        f'<div class="cookie-notice">We use cookies.</div><div id="content">{ARTICLE_HTML}'
        f'<div class="adBox">Buy now</div></div><div class="comments">{COMMENTS_HTML}</div>',
        ARTICLE_TEXT,
    ),
    "no hints at all": (
        f"<div><ul>{LINKS_HTML}</ul></div><div><div>{ARTICLE_HTML}</div></div><div>Imprint</div>",
        ARTICLE_TEXT,
    ),
    "table layout": (
        f"<table><tr><td><ul>{LINKS_HTML}</ul><td>{'<br><br>'.join(ARTICLE_PARAGRAPHS)}<tr><td>Imprint</table>",
        ARTICLE_TEXT,
    ),
    "siblings": (
        f'<h1>Title</h1><div class="a">{ARTICLE_HTML}</div><div>Buy now</div>'
        '<div class="a"><p>The end.</p></div>',
        f"Title\n{ARTICLE_TEXT}\nThe end.",
    ),
    "a declared main part has no siblings": (
        f"<p>We use cookies, like everyone else.</p><main>{ARTICLE_HTML}</main><div>{COMMENTS_HTML}</div>",
        ARTICLE_TEXT,
    ),
    "a short article beside long unmarked comments": (
        f"<article><h1>Title</h1><p>Short.</p></article><div>{COMMENTS_HTML * 3}</div>",
        "Title\nShort.",
    ),
    "sections and lists": (
        f"<article><section>{ARTICLE_HTML}</section><section><h2>More</h2><ul><li>one<li>two</ul>"
        '<p>See <a href="/x">this</a>.</section></article>',
        f"{ARTICLE_TEXT}\nMore\none\ntwo\nSee this.",
    ),
    "wrappers with bad names": (
        f'<body class="sidebar"><form><div class="has-sidebar"><h1>T</h1>{ARTICLE_HTML}</div></form>',
        f"T\n{ARTICLE_TEXT}",
    ),
    "anchors and coloured code": (
        f'<article><h2 id="related-work">Related work</h2>{ARTICLE_HTML}'
        '<h2><span id="Social_life">Social life</span></h2>'
        '<pre>x = 1 <span class="comment"># one</span></pre><div id="comments">First!</div>',
        f"Related work\n{ARTICLE_TEXT}\nSocial life\nx = 1 # one",
    ),
    "a post with a bad name beside longer comments": (
        f'<div class="layout-sidebar"><article class="post comments-open"><h1>T</h1>{ARTICLE_HTML}'
        f'</article></div><div class="comments">{COMMENTS_HTML}</div>',
        f"T\n{ARTICLE_TEXT}",
    ),
    "a titled advert before the article": (
        f'<div class="promo"><article><h1>Sale</h1><p>Buy now.</p></article></div>{ARTICLE_HTML}',
        ARTICLE_TEXT,
    ),
    "references and spaces": (
        "<article><p> a&amp;b\n\t&lt;p&gt;&nbsp;&#233;&#x1F600;"
        " in<b>li</b>ne 1 < 2 &amp;lt;<p> <p>x",
        "a&b <p> é😀 inline 1 < 2 &lt;\nx",
    ),
    "scripts and hidden text": (
        '<title>T</title><ARTICLE><p title="a>b">x<script>"</p><p>no"</SCRIPT >y<!-- <p>no --></p>'
        '<style>p{}</style><p hidden>no<p style="display: none">no</p></ARTICLE>',
        "xy",
    ),
    "plain text": ("just words", "just words"),
    "no article": (f"<nav><ul>{LINKS_HTML}</ul></nav><footer>Imprint</footer>", ""),
    "only comments": (
        f'<div id="comments"><article>{COMMENTS_HTML}</article></div>',
        "",
    ),
    "only links": (f"<div><ul>{LINKS_HTML}</ul></div>", ""),
}


@pytest.mark.parametrize("case", PAGES)
def test_extracts_article_text(case):
    markup, expected = PAGES[case]
    assert main_text(markup) == expected


def test_breaks_ties_between_non_sibling_containers_by_document_order():
    def make_container(word):
        return f"<div>Menu<div>{ARTICLE_HTML.replace('Part', word)}</div></div>"

    assert main_text(
        make_container("Left") + make_container("Next")
    ) == ARTICLE_TEXT.replace("Part", "Left")


def test_parses_long_deeply_nested_and_malformed_pages_without_truncation():
    assert main_text(f"<article>{ARTICLE_HTML * 10_000}") == "\n".join(
        ARTICLE_PARAGRAPHS * 10_000
    )
    assert main_text("<div>" * 50_000 + ARTICLE_HTML + "</b>" * 50_000) == ARTICLE_TEXT
    for suffix in (
        "<a " * 100_000,
        "<!--" * 100_000,
        '<a b="' * 100_001,
        "<script>" * 50_000,
    ):
        assert main_text(ARTICLE_HTML + suffix) == ARTICLE_TEXT
    assert main_text("&#" + "9" * 5000) == "\ufffd"


def test_handles_fuzzed_markup():
    rng = random.Random(1)
    fragments = [
        *re.findall("<[^>]*>", "".join(page for page, _ in PAGES.values())),
        *"<>&\"'= x,",
    ]
    for _ in range(2000):
        text = main_text(
            "".join(rng.choices(sorted(set(fragments)) + ["word"] * 20, k=30))
        )
        assert all(line == line.strip() != "" for line in text.splitlines())


def test_handles_nulls_duplicates_column_collisions_and_empty_input(frame):
    schema = "page_id bigint, html string, text int"
    pages_df = frame(schema, [(None, None, 1), (1, "", 1), *[(2, "<p>x", 1)] * 2])
    expected = [(None, None, ""), (1, "", ""), *[(2, "<p>x", "x")] * 2]
    assert collect_rows(extract_main_text(pages_df)) == expected
    assert extract_main_text(frame(schema, [])).isEmpty()


def test_page_main_text_query_extracts_sample_articles(spark, sample_dir):
    def build_expected_row(page_id, url, markup):
        blocks = re.split(
            "</?(?:p|h1|br)>", re.search("(?s)<article>(.*)</article>", markup)[1]
        )
        lines = (
            " ".join(html.unescape(re.sub("<[^>]*>", "", block)).split())
            for block in blocks
        )
        text = "\n".join(filter(None, lines))
        return page_id, url, text, len(text)

    pages = pq.read_table(sample_dir / "pages.parquet").to_pylist()
    result_df = queries.page_main_text(spark, str(sample_dir))
    assert_rows_equal(result_df, [build_expected_row(*page.values()) for page in pages])
