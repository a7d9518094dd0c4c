"""Page, url and vector operators against plain Python.  All pages are made up."""

import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from roadgrid.llm import top_k, url_filter
from roadgrid.llm.html_text import main_text, page_texts

PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t="</p>";</script></head><body>
<header><h1>Site</h1></header><nav><ul><li><a href="/a">Menu</a></li></ul></nav><div class="cookie-notice">We use cookies, of course.</div>
<div id="page"><div class="content"><h2>Head &amp; line</h2><p>First,  paragraph <b>bold
text</b> here<br>and more, much more.<p>Second &lt;one&gt;, with a <a href="x">link</a>.</p><ul><li>One item<li>Another</ul></div>
<div class="sidebar"><p>Read, also, this, and, that.</p></div><div id="comments"><p>Nice, really, nice, article, thanks.</p></div></div>
<form><p>Your mail, please</p></form><footer>&copy; Us</footer></body></html>"""


def test_main_text():
    expected = "Head & line\n\nFirst, paragraph bold text here and more, much more.\n\nSecond <one>, with a link.\n\nOne item\n\nAnother"
    assert main_text(PAGE) == expected
    assert main_text(PAGE.replace('class="content"', 'class="content"><article').replace("</ul></div>\n", "</ul></article></div>\n")) == expected
    assert [main_text(x) for x in (None, "", "<html><body></body></html>", "<script>x")] == [""] * 4
    assert main_text("<article><p>Cut in the mid") == "Cut in the mid"
    assert main_text("<p>a &lt b</p><p") == "a < b"


def test_unclosed_asides_end_where_the_next_block_starts():
    assert main_text('<article><p class="ad">Buy<p>First paragraph</article>') == "First paragraph"
    assert main_text('<article><ul><li class="promo"><p>Buy<li>One<li>Two</ul><p>End</article>') == "One\n\nTwo\n\nEnd"
    assert main_text('<article><p><span class="ad">Buy<p>First</article>') == "First"
    assert main_text('<article><div><form>Mail<p>Send</div><p>First</article>') == "First"


def test_wrappers_named_like_asides_keep_the_article():
    side = '<div class="sidebar"><p>Read, also, this.</p></div>'
    assert main_text(f'<div class="layout has-sidebar"><article><p>Text</p></article>{side}</div>') == "Text"
    assert main_text(f'<p>Hello</p><div class="layout has-sidebar"><div><p>{"Long, text. " * 20}</p><p>And, more</p></div>{side}</div>').endswith("text.\n\nAnd, more")
    assert main_text('<div class="cookie-notice">We use cookies, of course.</div>') == ""
    assert main_text(f'<div><p>A short, good text.</p></div><div id="comments">{"<p>Nice, thanks.</p>" * 4}</div>') == "A short, good text."


def test_a_text_in_several_parts_stays_whole():
    first, second = "<p>One, two, three.</p><p>Four</p>", "<p>Five, six.</p>"
    links = '<article><p><a href="x">Other, texts, to, read</a></p></article>'
    assert main_text(f"<div><article>{first}</article><article>{second}</article>{links}<p>Imprint</p></div>") == "One, two, three.\n\nFour\n\nFive, six."
    assert main_text(f'<div><div>{first}</div><div>{second}</div><div><a href="x">More</a></div></div>') == "One, two, three.\n\nFour\n\nFive, six."


def test_comments_in_article_elements_are_no_part_of_the_text():
    comments = "".join(f'<article id="div-comment-{i}" class="comment-body"><p>Nice, long, kind, remark, number {i}, thanks.</p></article>' for i in range(9))
    for name in ("post comments-open", "post"):
        assert main_text(f'<div><article class="{name}"><p>One, two.</p><p>Three</p></article><article class="comment"><p>I, too, agree.</p></article></div>') == "One, two.\n\nThree"
        assert main_text(f'<article class="{name}"><p>One, two.</p>{comments}</article>') == "One, two."
    assert main_text(f"<div><article><p>Short, text.</p></article>{comments}</div>") == "Short, text."


def test_a_body_whose_container_is_named_like_an_aside_stays():
    body = "<p>First, the budget.</p><p>Then, the households.</p>"
    for name in ("social-policy", "related-work", "menu-costs"):
        assert main_text(f'<article><div class="{name}">{body}</div><p>Last line</p></article>') == "First, the budget.\n\nThen, the households.\n\nLast line"
    assert main_text(f'<article>{body}<div class="social-links"><p>Tell your friends</p></div></article>') == "First, the budget.\n\nThen, the households."
    assert main_text(f'<article><p>Brief</p><div class="comments">{body}</div></article>') == "Brief"


def test_deep_nesting_takes_linear_time():
    depth = 100_000
    start = time.process_time()
    assert main_text("<div>" * depth + "<p>Deep</p>" + "text</b></i></section>" * 1000 + "</div>" * depth).startswith("Deep")
    assert time.process_time() - start < 20


def test_page_texts(spark):
    pages = spark.createDataFrame([(1, "u", PAGE, "x"), (2, None, None, "x"), (2, None, None, "x")], "page_id BIGINT, url STRING, html STRING, text STRING")
    assert [(r["page_id"], r["n_chars"]) for r in page_texts(pages).orderBy("page_id").collect()] == [(1, len(main_text(PAGE))), (2, 0), (2, 0)]
    assert page_texts(pages.limit(0)).count() == 0


URLS = {
    "http://a.net/x": ("a.net", "/x", "net/", "block"),
    "https://M.Example.NET/en/1?q=/de/": ("m.example.net", "/en/1", "example.net/en/", "allow"),
    "http://example.net": ("example.net", "", None, "allow"),
    "http://example.com/de/x#y": ("example.com", "/de/x", "example.com/de/", "block"),
    "http://notexample.com/de/x": ("notexample.com", "/de/x", None, "allow"),
    "http://x.org/fr/": ("x.org", "/fr/", "org/fr/", "allow"),
    "no scheme.net/": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}


def test_urls(spark):
    rows = [(i, u, "x") for i, u in enumerate(URLS)] + [(100 + i, f"http://h{i}.net{i}.com/p{i}", "x") for i in range(3000)]
    pages = spark.createDataFrame(rows, "page_id BIGINT, url STRING, host STRING")
    found = {r["page_id"]: tuple(r)[1:] for r in url_filter.judge_urls(pages).collect()}
    assert [found[i] for i in range(len(URLS))] == list(URLS.values())
    assert len(found) == len(rows) and all(v[2] is None for i, v in found.items() if i >= 100)
    assert url_filter.judge_urls(pages.limit(0)).count() == 0


def test_cascade_is_exact_over_its_universe(spark):
    keys = np.random.default_rng(2).integers(-(2**62), 2**62, 30_000)
    universe = spark.createDataFrame([(int(k),) for k in keys], "hash BIGINT")
    cascade = url_filter.build_cascade(keys[:500], universe, len(keys))
    assert len(cascade.levels) > 1 and (cascade.has(keys) == (np.arange(len(keys)) < 500)).all()


@pytest.mark.parametrize("shard, queries", [(4096, 512), (50, 3)])
def test_top_inner_products(spark, monkeypatch, shard, queries):
    monkeypatch.setattr(top_k, "SHARD", shard)
    monkeypatch.setattr(top_k, "QUERIES", queries)
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(400, 16)).astype("f4") * (np.arange(16) < 4) + rng.normal(size=(400, 16)).astype("f4") * 0.05
    vectors[50:90] = vectors[10]  # Copies, so scores tie.
    rows = [(i, [float(x) for x in v], "s") for i, v in enumerate(vectors)]
    odd = [(1000, None, "s"), (1010, [None] + [1.0] * 15, "s"), (1020, [float("nan")] * 16, "s"), (1030, [float("inf")] * 16, "s")]
    table = spark.createDataFrame(rows + odd, "vec_id BIGINT, embedding ARRAY<FLOAT>, score STRING")
    units = np.floor(vectors.astype(float) * 1024).astype(int)
    expected = []
    for q in range(0, 400, 10):
        scores = units @ units[q]
        best = [i for i in np.lexsort((np.arange(400), -scores)) if i != q][:10]
        expected += [(q, rank, int(i), int(scores[i])) for rank, i in enumerate(best, 1)]
    found = top_k.top_inner_products(table, F.col("vec_id") % 10 == 0).collect()
    assert sorted(map(tuple, found)) == expected
    empty = spark.createDataFrame([(0, []), (1, [-1.0]), (2, [2.0]), (3, [])], "vec_id BIGINT, embedding ARRAY<FLOAT>")
    assert sorted(map(tuple, top_k.top_inner_products(empty, F.col("vec_id") % 2 == 0, k=2).collect())) == [(0, 1, 1, 0), (0, 2, 2, 0), (2, 1, 0, 0), (2, 2, 3, 0)]
    assert top_k.top_inner_products(table.limit(0), F.col("vec_id") % 10 == 0).count() == 0
    assert len(top_k.top_inner_products(table.where("vec_id < 3"), F.col("vec_id") == 0).collect()) == 2
