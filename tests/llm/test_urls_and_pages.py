"""URL rules and main-text extraction on small cases worked out by hand."""

from __future__ import annotations

from shoplens.llm import html_text, url_filter
from shoplens.llm.url_filter import Rule

RULES = [
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/fr"),
]


def test_the_longest_rule_decides(spark):
    urls = {
        "http://example.com/en/1": ("example.com", "/en/1", "example.com/en/", "block"),
        "https://WWW.Example.com/en/1?x=/": ("www.example.com", "/en/1", "www.example.com/en/", "allow"),
        "http://example.com/english": ("example.com", "/english", "com/", "allow"),
        "http://example.com": ("example.com", "", None, "allow"),
        "http://a.net/french#top": ("a.net", "/french", "net/fr", "block"),
        "http://notnet/fr": ("notnet", "/fr", None, "allow"),
        "no scheme": ("", "", None, "allow"),
        "http://..com//": ("..com", "//", "com/", "allow"),
    }
    rows = [(i, u) for i, u in enumerate(urls)] + [(98, None), (99, "http://example.com/en/1"), (None, "http://example.com/en/1")]
    pages = spark.createDataFrame([(i, u, "old") for i, u in rows], "page_id long, url string, host string")
    got = {(r.page_id, r.url): (r.host, r.path, r.rule, r.verdict) for r in url_filter.filter_urls(pages, RULES).collect()}
    assert got == {(i, u): urls.get(u, ("", "", None, "allow")) for i, u in rows}


PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var a="</p><p>no";</script></head><body>
<nav><ul><li><a href="/">Home</a></li></ul></nav><div class="cookie-notice">We use cookies, really a lot of them</div>
<article><header><h1>Of  foxes &amp; owls</h1></header><p>First &lt;line&gt;<br>goes on.<p>Ti.</p><!-- <p>hidden</p> -->
<div class="ad">Buy now</div><p>Last <b>one</p></article>
<section id="comments"><p>I liked this very much and want to say so at length, thank you dear author</p></section>
<form>Your mail <input></form><footer>&copy; us</footer></body></html>"""


def test_only_the_article_stays(spark):
    pages = spark.createDataFrame([(1, PAGE), (2, None), (3, ""), (4, "<p"), (1, PAGE)], "page_id long, html string")
    got = [(r.page_id, r.text) for r in html_text.extract(pages).orderBy("page_id").collect()]
    text = "Of foxes & owls\nFirst <line> goes on.\nTi.\nLast one"
    assert got == [(1, text), (1, text), (2, ""), (3, ""), (4, "")]


def test_pages_without_an_article_element_go_by_words_and_links():
    prose = "word " * 60
    page = f"<div><a>One</a></div><div><a>Two</a></div><div>{prose}</div><div>{prose}</div><div><a>Three</a></div>"
    assert html_text.main_text(page, html_text.default_tree()) == "\n".join([prose.strip()] * 2)


def test_names_put_only_their_own_part_aside():
    tree = html_text.default_tree()
    for page in (
        '<body class="has-sidebar"><article class="post has-comments"><p>Foxes run.</p>{}</article></body>',
        '<html class="cookie"><body class="widget"><main id="share"><p>Foxes run.</p>{}</main></body></html>',
        '<div class="page sidebar"><p>Menu</p><article><p>Foxes run.</p>{}</article></div>',
        '<article><div class="content comments-open"><p>Foxes run.</p>{}</div></article>',
    ):
        aside = '<div class="related-posts"><article>More</article></div><div id="comments"><article>Nice</article></div><div class="ad-slot">Buy</div>'
        assert html_text.main_text(page.format(aside), tree) == "Foxes run."


def test_text_after_a_self_closed_drawing_stays():
    page = '<article><p>One <svg class="a>b" />two.</p><svg/><p>Three <svg><text>no</text><svg /></svg>four.</p></article>'
    assert html_text.main_text(page, html_text.default_tree()) == "One two.\nThree four."
