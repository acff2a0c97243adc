"""Main text of web pages; the pages are made up for the tests."""

import pytest

from gaugeflow.llm import webtext
from gaugeflow.llm.webtext import Weights, main_text

SCHEMA = "page_id LONG, url STRING, html STRING, text STRING"


def para(word, n):
    return " ".join([word] * n)


def page(body, chrome="article"):
    return (f"<!DOCTYPE html><html><head><title>Title</title><style>p{{}}</style></head><body><nav><ul><li><a href='/'>Home</a></ul></nav>"
            f"<div class='links'><a href='/a'>More</a></div><{chrome}>{body}</{chrome}>"
            f"<div class='links'><a href='/b'>Other</a></div><footer>Imprint</footer></body></html>")


@pytest.mark.parametrize("html, text", [
    ("", ""), ("<p></p>", ""), ("<nav>Home</nav>", ""),
    ("just text &lt;b&gt; &amp;amp; caf&eacute;&nbsp;&#x41;", "just text <b> &amp; café A"),
    ("<article><h1>Be.</h1></article>", "Be."),
    ("<article>in<b>li</b>ne<br>next<p>one<p>two\n\n three</article>", "inline next one two three"),
    ("<article>a<div class='ad'>buy <div>now</div></div>b<form>name<input></form>c<script>if (a</b) '</p>'</script>d</article>", "a b cd"),
    ("<article>story<section id=comments><article>first!</article></section></article><aside>x</aside>", "story"),
    ("<article>a <!-- hidden > --> b<!-->c</article>", "a bc"),
    ("<article>1 < 2 and a <img alt='>' src=x>picture</article>", "1 < 2 and a picture"),
    ("<article><p class=ad>buy<p>read</article>", "read"),
    ("<body class='has-sidebar'><header>Site</header><main><p>short words here</p></main>", "short words here"),
    ("<article>cut off in a tag <a href='x", "cut off in a tag"),
])
def test_main_text_of_small_pages(html, text):
    assert main_text(html, Weights()) == text


def test_long_and_broken_pages_take_linear_time():
    assert main_text("<a href='" * 300_000, Weights()) == ""
    assert main_text("<!-- " * 300_000, Weights()) == ""
    assert len(main_text("<article>" + "<p>word " * 300_000, Weights())) == 5 * 300_000 - 1


def test_learned_weights_find_articles_that_are_not_marked(spark):
    marked = [(i, None, page(f"<h1>{para('head', 3)}</h1><p>{para('word', 5 + i)}</p><ul><li>point</li></ul><p>{para('end', 4)}</p>"), "x")
              for i in range(30)]
    odd = [(None, None, None, None), (1, "u", "", None), (1, "u", "", None)]
    weights = webtext.learn(spark.createDataFrame(marked + odd, SCHEMA))
    assert weights.words["p"] > 0 > weights.tags["div.links"]
    body = f"<h1>Other head</h1><p>{para('text', 9)}</p><ul><li>point</li></ul><p>last words</p>"
    plain = page(body, "div")
    got = webtext.extract_text(spark.createDataFrame(odd + [(7, "v", plain, "old")], SCHEMA), weights)
    assert got.columns == ["page_id", "url", "html", "text", "n_chars"]
    rows = sorted((r.page_id or 0, r.text, r.n_chars) for r in got.collect())
    expected = f"Other head {para('text', 9)} point last words"
    assert rows == [(0, "", 0), (1, "", 0), (1, "", 0), (7, expected, len(expected))]


def test_without_marked_pages_and_without_rows(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert webtext.learn(empty) == Weights()
    assert webtext.extract_text(empty).collect() == []
