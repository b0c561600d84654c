"""Main texts of made-up pages."""

from __future__ import annotations

import time

import pytest

from feedback_analytics.llm.html_content import main_text, page_texts

PAGE = """<html><head><title>T</title><script>if (a<b) {}</script></head><body><nav><ul><li><a href=/>Home</a><li>News</ul></nav>
<%s><h1>Rain &amp; sun</h1><p>The first   paragraph has <b>bold</b> words&nbsp;in it.<p>Another one follows here.
<div class="ad">Buy this now</div><p>The end of the story.</%s><div class="comments"><p>I disagree with all of this</div><footer>Imprint</footer></body>"""
TEXT = "Rain & sun The first paragraph has bold words in it. Another one follows here. The end of the story."


def test_pages(spark):
    rows = [(1, "u", PAGE % ("article", "article")), (2, None, PAGE % ("div", "div")), (3, "u", None), (4, "u", ""), (5, "u", "<nav>only a menu</nav>")]
    pages = spark.createDataFrame([(*row, "x") for row in rows], "page_id long, url string, html string, text string")
    got = {r.page_id: (r.text, r.n_chars) for r in page_texts(pages).collect()}
    assert got == {1: (TEXT, len(TEXT)), 2: (TEXT, len(TEXT)), 3: ("", 0), 4: ("", 0), 5: ("", 0)}
    assert page_texts(pages.where("false")).count() == 0


@pytest.mark.parametrize("tag", ["article", "div"])
def test_names_of_wrappers(spark, tag):
    page = PAGE % (tag, tag)
    inside = lambda start, end: page.replace("<body>", f"<body>{start}").replace("</body>", f"{end}</body>")
    wrapped = page.replace(f"<{tag}>", f"<div class=widget><{tag}>").replace(f"</{tag}>", f"</{tag}></div>")
    pages = [page.replace("<body>", '<body class="has-sidebar">'), inside("<form id=form1>", "</form>"), inside('<div class="social page">', "</div>"), wrapped, PAGE % ("article", "article")]
    table = spark.createDataFrame([(i, "u", page) for i, page in enumerate(pages)], "page_id long, url string, html string")
    assert {r.page_id: r.text for r in page_texts(table).collect()} == dict.fromkeys(range(5), TEXT)


def test_comments_longer_than_the_article(spark):
    long = "I disagree with all of this" + " and more" * 200
    pages = [(i, "u", (PAGE % (tag, tag)).replace("I disagree with all of this", long)) for i, tag in enumerate(("article", "div"))]
    got = page_texts(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in got} == {0: TEXT, 1: TEXT}


LINKS = "<ul><li><a href=/x>Sun</a></li><li><a href=/y>Rain</a></li><li><a href=/z>Snow</a></li></ul>"
TABLE = "<table><tr><th>Day</th><td>1</td></tr><tr><th>Rain</th><td>2</td></tr></table>"
STORY = "<p>The first paragraph has quite a few words in it.</p><p>The second one has about as many words.</p>"


@pytest.mark.parametrize("tag", ["article", "div class=story"])
def test_short_parts_of_an_article(tag):
    head = "<h1>Rain</h1><p><span>By</span> <span><a href=/ann>Ann</a></span></p>"
    page = f"<body><nav>{LINKS}</nav><{tag}>{head}{STORY}{TABLE}{LINKS}</{tag.split()[0]}><div class=sidebar>{LINKS}</div></body>"
    want = "Rain By Ann The first paragraph has quite a few words in it. The second one has about as many words. Day 1 Rain 2 Sun Rain Snow"
    assert main_text(page, {}) == want


def test_attributes_as_browsers_read_them():
    assert main_text("<p><img alt='Bob's dog'>Dogs don't bark here.", {}) == "Dogs don't bark here."
    assert main_text('<p title="a > b">One <b title=">">two</b> three.', {}) == "One two three."


@pytest.mark.parametrize("part", ["<b ", "<a href='", "<!", '<p x="', "<b>x", "</p", "<"])
def test_a_megabyte_of_broken_tags(part):
    began = time.process_time()
    main_text(part * (1_000_000 // len(part)), {})
    assert time.process_time() - began < 60
