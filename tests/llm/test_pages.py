from __future__ import annotations

import re

import pytest

from attestlake.llm import url_filter, wrappers

PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style><script>var t="</p>";</script></head><body>
<nav><ul><li><a href="/">Home</a></li><li>More</li></ul></nav><div class="ad">Buy</div>{extra}
<article><h1>{title}</h1><p><b>One &amp; two.<br><p>T<i>hre</i>e\n four &lt;5</p><section class="comments"><p>First!</p></section></article>
<footer>&copy; me</footer></body></html>"""
PLAIN = "<div id=top class='site-header'>Logo</div><div><p>Some text<p>and more</div><aside>Links</aside><form>Name <input></form>"


@pytest.fixture()
def pages(spark):
    def build(rows):
        return spark.createDataFrame([(*r, "x", ["y"]) for r in rows], "page_id long, url string, html string, text string, slots array<string>")

    return build


def test_main_text(pages):
    rows = [(i, "http://a.example/x", PAGE.format(title=f"Title {i}", extra="<div><p>Stray</p></div>" * (i % 2))) for i in range(6)]
    rows += [(10, "http://b.example/", PLAIN), (11, "http://a.example/", PLAIN), (12, None, None), (13, "x", ""), (14, "http://c.example", "just text"), (14, "http://c.example", "just text")]
    found = {r.page_id: r.text for r in wrappers.main_texts(pages(rows)).collect()}
    assert all(found[i] == f"Title {i} One & two. Three four <5" for i in range(6))
    assert [found[i] for i in (10, 11, 12, 13, 14)] == ["Some text and more", "Some text and more", "", "", "just text"]
    assert wrappers.main_texts(pages(rows)).count() == len(rows)


def test_texts_repeated_on_every_page_are_no_main_text(pages):
    page = "<div>Home News</div><div class=content>Follow us</div><div>{0}</div><div><div>Buy now</div>{1}</div><div>All rights reserved</div>"
    rows = [(i, "http://d.example/", page.format(f"Title {i}", f"Words of {i}")) for i in range(5)]
    rows += [(7, "http://d.example/", "<section>Not found</section>"), (8, "http://d.example/", None)]
    rows += [(i, "http://copies.example/", page.format("Title", "Words")) for i in (20, 21)]
    found = {r.page_id: r.text for r in wrappers.main_texts(pages(rows).repartition(3)).collect()}
    assert [found[i] for i in range(5)] == [f"Title {i} Words of {i}" for i in range(5)]
    assert [found[i] for i in (7, 8)] == ["Not found", ""]
    # Copies of one page don't show what is template, so nothing is left out.
    assert {found[i] for i in (20, 21)} == {"Home News Follow us Title Buy now Words All rights reserved"}


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("<main class='content has-sidebar'>Words</main><div>More</div>", "Words"),
        ("<article class='post tag-social'>Words<div class=sidebar>Links</div></article>", "Words"),
        # A class that sounds like an article's holds only the author here.
        ("<div class='post-meta'>By Ann</div><div class='text'>The long article text.</div>", "By Ann The long article text."),
        ("<div class='has-sidebar'>Words<div class='site-footer'>Links</div><div id=cookie-banner>Agree</div></div>", "Words"),
    ],
)
def test_class_words_that_set_no_article_aside(pages, page, text):
    assert wrappers.main_texts(pages([(1, "http://e.example/", page)])).first().text == text


def test_wrapper_accepts_every_page():
    streams = [["nav", "h", "p", "p", "foot"], ["h", "p", "q", "p", "q", "foot"], ["nav", "h", "foot", "late"]]
    whole = wrappers.fold(streams[0])
    for stream in streams[1:]:
        whole = wrappers.align(whole, wrappers.fold(stream))
    for stream in streams:
        assert re.fullmatch(wrappers.written(whole), "".join(name + " " for name in stream))


URLS = {
    1: ("http://www.Example.org/es/5?x", "www.example.org", "/es/5", "example.org/es/", "block"),
    2: ("https://example.org/en/12", "example.org", "/en/12", "example.org/en/1", "block"),
    3: ("https://a.org/en/2#t", "a.org", "/en/2", "org/", "allow"),
    4: ("http://x.com/fr/1", "x.com", "/fr/1", "com/fr/", "allow"),
    5: ("http://bad.net/1", "bad.net", "/1", None, "block"),
    6: ("http://good.net", "good.net", "", None, "allow"),
    7: ("nothing", "", "", None, "allow"),
    8: (None, "", "", None, "allow"),
}


def test_verdicts(spark, pages):
    blocked = spark.createDataFrame([("bad.net",), ("elsewhere.net",)], "key string")
    found = url_filter.judge_urls(pages([(i, u[0], "") for i, u in URLS.items()]), blocked).collect()
    assert {r.page_id: tuple(r)[1:] for r in found} == {i: u[1:] for i, u in URLS.items()}


def test_cascade_is_exact_over_its_universe(spark):
    universe = spark.range(20000).selectExpr("concat('h', id) as key", "id")
    listed = universe.where("id % 3 = 0").select("key")
    cascade = url_filter.Cascade(listed, universe.select("key"))
    assert len(cascade.levels) > 1
    assert universe.withColumn("found", cascade.lists("key")).where("found <> (id % 3 = 0)").count() == 0
    assert universe.where(url_filter.Cascade(listed.limit(0), universe.select("key")).lists("key")).count() == 0
