"""Tests for article extraction from HTML pages. All pages are synthetic."""

from casecast.llm.extraction import extract_articles
from casecast.sources.tables import create_literal_df
from tests.llm.corpus import prose
from tests.support import to_sorted_rows

PAGE_SCHEMA = "page_id long, url string, html string, text string"
FIRST = prose(1)
SECOND = prose(2)
LONG = prose(3, 50_000)
NAV_LINKS_HTML = "<div><a href='/'>Home</a> <a href='/a'>About</a></div>"
EXPECTED_TEXT_BY_HTML = {
    None: "",
    "": "",
    "<script>if (a < b) { write('<p>no</p>') }</script><style>p {}</style>": "",
    "<p>caf&eacute; &amp;amp;\n  <b>t</b>ea &#x1F600;<!-- <p>hidden --></p>": "café &amp; tea 😀",
    "<p>unclosed<p>paragraphs <i": "unclosed paragraphs",
    f"{NAV_LINKS_HTML}<div><div>Today</div></div><div><h1>Title</h1><p>{FIRST}</p><p>{SECOND}</p></div>"
    f"{NAV_LINKS_HTML}<div>Imprint</div>": f"Title {FIRST} {SECOND}",
    f"<nav>Menu</nav><article><p>{FIRST}</p><div class='ad'>Buy</div><p>End.</p></article>"
    f"<div id='comments'><p>{SECOND}</p></div><footer>Legal</footer>": f"{FIRST} End.",
    f"<p>{LONG}</p>": LONG,
}


def test_extracts_article_text_without_boilerplate(spark):
    pages = [
        (page_id, None, html, "extra")
        for page_id, html in enumerate(EXPECTED_TEXT_BY_HTML)
    ]
    pages += [(None, "u", "<p>twice</p>", None)] * 2
    expected = [
        (page_id, None, text, len(text))
        for page_id, text in enumerate(EXPECTED_TEXT_BY_HTML.values())
    ]
    expected += [(None, "u", "twice", 5)] * 2
    assert to_sorted_rows(
        extract_articles(create_literal_df(spark, pages, PAGE_SCHEMA))
    ) == to_sorted_rows(expected)


def test_empty_input_returns_no_articles(spark):
    assert extract_articles(create_literal_df(spark, [], PAGE_SCHEMA)).collect() == []
