"""Main texts of pages made up for the tests, and of whole tables whose articles are marked."""

from __future__ import annotations

import html
import re

from fidelis.llm.article_text import extract_pages, main_text, page_articles

LONG = "This paragraph tells at length what happened on that day in the harbour, and why nobody had seen it coming."
SHORT = "So it went."

# A page whose elements have no telling names: only the ratio of text to tags finds the article.
UNNAMED = f"""<html><body>
<div><a href=1>Home</a> <a href=2>News</a> <a href=3>Sport</a></div>
<div><div><a href=4>One</a></div><div><a href=5>Two</a></div><div><a href=6>Three</a></div></div>
<div><h1>The <i>harbour</i></h1><div>{LONG}</div><div>{SHORT}</div><div>{LONG}<br>{SHORT}</div></div>
<div><span>Imprint</span> <span>2024</span> <span>v1</span></div></body></html>"""

NAMED = f"""<!DOCTYPE html><html><head><title>Site</title><script>if (a < b) {{ x("<p>no</p>") }}</script><style>p {{}}</style></head>
<body class="has-sidebar"><header><h1>Site name</h1></header><div id="cookieConsent"><p>{LONG}</p></div>
<form action=x><nav><li>Menu</nav><div class="page-with-sidebar">
<article class="post"><header><h1>Title &amp; more</h1><p>By a writer</p></header><p>{LONG}<p>  {SHORT}&nbsp;&#8364;&copy
<div class="ad-slot">{LONG}</div><ul><li>one<li>two</ul><aside>{LONG}</aside><![if odd]><![odd x]><p>Last.</article>
<div class="sidebar">{LONG}</div><section id="comments"><article>{LONG}</article><p>{LONG}</section></div>
<input name=q><button>Go</button></form><footer>{LONG}</footer>"""


def test_text_ratios_find_an_article_without_names():
    assert main_text(UNNAMED) == f"The harbour\n\n{LONG}\n\n{SHORT}\n\n{LONG} {SHORT}"


def test_named_elements_around_and_inside_the_article_are_left_out():
    assert main_text(NAMED) == f"Title & more\n\n{LONG}\n\n{SHORT} €©\n\none\n\ntwo\n\nLast."


def test_odd_pages():
    assert [main_text(x) for x in (None, "", "<p>", "<!-- shut -->", "<script>open")] == [""] * 5
    assert main_text("no tags at all") == "no tags at all"
    assert main_text("<article>cut off in the mid") == "cut off in the mid"
    assert main_text("</p></div>" * 3 + "<p>text</i></b>") == "text"
    many = "<article>" + f"<p>{LONG}</p>" * 20_000 + "</article>"  # more than one chunk for the parser
    assert main_text(many) == "\n\n".join([LONG] * 20_000)


def test_rows_are_kept_and_other_columns_ignored(spark):
    rows = [(1, "u", NAMED, "x", 5), (1, "u", NAMED, "x", 5), (2, None, None, "y", 1), (None, "v", "", None, None)]
    got = extract_pages(spark.createDataFrame(rows, "page_id long, url string, html string, text string, n_chars int")).collect()
    text = main_text(NAMED)
    assert sorted(map(str, map(tuple, got))) == sorted(
        map(str, [(1, "u", text, len(text))] * 2 + [(2, None, "", 0), (None, "v", "", 0)])
    )
    assert extract_pages(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def marked_article(page: str | None) -> str:
    inside = re.search("<article>(.*?)</article>", page or "<article></article>", re.S)[1]
    blocks = [html.unescape(re.sub("<[^>]*>", " ", b)).split() for b in re.split("</?(?:p|h1)>", inside)]
    return "\n\n".join(" ".join(b) for b in blocks if b)


def test_whole_tables_equal_their_marked_articles(spark, sf001, odd_dir):
    for folder in (sf001, odd_dir):
        pages = spark.read.parquet(f"{folder}/pages.parquet").collect()
        got = page_articles(spark, folder).collect()
        assert sorted((str(r.page_id), r.text, r.n_chars) for r in got) == sorted(
            (str(r.page_id), marked_article(r.html), len(marked_article(r.html))) for r in pages
        )
