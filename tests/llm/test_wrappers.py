"""Page templates and main texts, on made-up pages and against a plain reading of the article element."""

import os
from html.parser import HTMLParser

import pytest

from citespark.llm import wrappers

PAGES = "page_id long, url string, html string, host string, text string"


def texts(spark, htmls, url="https://news.example.com/{}"):
    rows = [(i, url.format(i) if url else None, html, "-", "-") for i, html in enumerate(htmls)]
    return {r.page_id: r.text for r in wrappers.main_texts(spark.createDataFrame(rows, PAGES).repartition(3)).collect()}


def test_what_belongs_to_the_article(spark):
    page = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style></head><body class="no-sidebar">
      <header><h1>Site</h1></header><nav><ul><li>Home</ul></nav><div class="cookie-notice">We use cookies</div>
      <article id=post-1 data-x="hidden"><header><h2>A &lt;title&gt;</h2></header><p>One<b> two
        three</b>four<!-- no --> f<i>i</i>ve &amp; <span class="ad">buy</span>six<br>seven<img src=a>eight
      <p>Nine<script>var t = "</p>";</script>teen &eacute;<ul><li>a<li>b</ul><hr>5 < 6
      <form>Mail <input></form><div class="share-buttons">Share</div><div hidden>x</div><div style="display: none">x</div>
      <section id="comments"><article>Nice one</article></section></article>
      <aside>More</aside><div id=sidebar>Side</div><footer>&copy; us</footer></body></html>"""
    want = "A <title> One two threefour five & six seveneight Nineteen é a b 5 < 6"
    assert texts(spark, [page, page[:page.index("<section")], page.replace("article", "ARTICLE")]) == {0: want, 1: want, 2: want}


def test_pages_without_an_article_lose_what_their_site_repeats(spark):
    page = "<body><div class=top>Daily news</div><h1>Title {0}</h1><div><p>Text {0}</p><p>More {0}</p></div><div><a href=/>Older</a> {0}</div><p>Printed on paper</p></body>"
    assert texts(spark, [page.format(i) for i in range(5)]) == {i: f"Title {i} Text {i} More {i}" for i in range(5)}
    # Copies of one page don't tell template and text apart.
    assert set(texts(spark, ["<p>All</p><p>of it</p>"] * 5).values()) == {"All of it"}


def test_templates_of_very_many_sites_are_joined_by_site(spark, monkeypatch):
    page = "<body><p>Site {0}</p><p>Text {1}</p><div>Shared {0}</div></body>"
    rows = [(i, f"http://s{i % 5}.example.com/{i}" if i else None, page.format(i % 5, i), "-", "-") for i in range(40)]
    pages = spark.createDataFrame(rows, PAGES)
    want = {i: f"Site {i % 5} Text {i}" + " Shared 0" * (not i) for i in range(40)}
    for most in (10_000, -1):
        monkeypatch.setattr(wrappers, "MOST_SENT", most)
        assert {r.page_id: r.text for r in wrappers.main_texts(pages).collect()} == want


def test_template_as_an_expression(spark):
    pages = ["<body><h1>a</h1><p>b</p><ul><li>c</li></ul><p>d</p><div>same</div></body>", "<body><h1>e</h1><p>f</p><div>same</div><hr></body>",
             "<body><h1>g</h1><h2>x</h2><p>h</p><div>same</div><table></table><table></table></body>"]
    frame = spark.createDataFrame([("h", p) for p in pages] + [(None, "<p>"), ("h", None)], "host string, html string")
    row, = wrappers.site_templates(frame).collect()
    assert row.n_pages == 3
    assert wrappers.expression(row.template) == "body(h1(#) h2(#)? (p(#)? ul(li(#))?)+ div(text) table*)"


def test_odd_pages(spark):
    deep, long = "<div>" * 20_000 + "x" + "</i></div>" * 20_000, "<article>" + "<p>word " * 200_000
    odd = [None, "", "plain", "<", "<p", "a <b", "<p title='x>y", "<!-- x", "</>z", "<script>x", "<article></article>", "&#0;&#xD800;&bogus;", deep, long, '<p a="' * 20_000]
    got = texts(spark, odd, url=None)
    assert got == texts(spark, odd, url="x")
    assert [got[i] for i in (0, 1, 2, 3, 5, 8, 9, 10, 12)] == ["", "", "plain", "<", "a", "z", "", "", "x"] and got[13] == " ".join(["word"] * 200_000)
    assert texts(spark, []) == {}


class Article(HTMLParser):
    """Blocks of the article element, where nothing else lies in it but headings and paragraphs."""

    def __init__(self, html):
        super().__init__()
        self.inside, self.blocks = False, [""]
        self.feed(html)
        self.close()

    def handle_starttag(self, tag, attrs):
        self.inside |= tag == "article"
        self.blocks.append("") if tag in ("p", "h1") else None
        self.blocks[-1] += " " if tag == "br" else ""

    def handle_endtag(self, tag):
        self.inside &= tag != "article"
        self.blocks.append("") if tag in ("p", "h1") else None

    def handle_data(self, data):
        self.blocks[-1] += data if self.inside else ""


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_texts_of_the_page_table(spark, scale):
    pages = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], scale, "pages.parquet"))
    want = sorted((r.page_id, " ".join(" ".join(Article(r.html or "").blocks).split())) for r in pages.collect())
    assert sorted((r.page_id, r.text) for r in wrappers.main_texts(pages).collect()) == want
