"""Reading blocks of broken markup, and finding articles in pages of known make-up."""

import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskloom.llm.html_blocks import read_blocks
from riskloom.llm.html_extraction import _backward, _forward, extract_articles
from riskloom.llm.queries import article_texts


def texts(html: str | None) -> list[str]:
    return [b.text for b in read_blocks(html)]


def test_blocks_of_broken_markup():
    assert texts(None) == texts("") == texts(" \n ") == []
    assert texts("a<b>b</b> c<br>d<p>e &amp; &lt;f&gt;\n\t g &nbsp; h") == ["ab c d", "e & <f> g h"]
    assert texts('<p title="a>b">x</p><script>var t="</p>";</script>y<!-- <p>no</p> -->z<STYLE>p{}</STYLE>') == ["x", "yz"]
    assert texts("1 < 2 and 3 > 2</div></b>, yes<a href='") == ["1 < 2 and 3 > 2", ", yes"]
    names = [b.names for b in read_blocks('<ul><li class="Top-menu">a<li>b</ul><p id=x2>c<div>d</div>')]
    assert names == [{"ul", "li", "top", "menu"}, {"ul", "li"}, {"p", "x"}, {"div"}]
    assert [b.linked for b in read_blocks("<p><a href=x>ab</a>cd</p><p>e</p>")] == [0.5, 0]


@pytest.mark.parametrize("part", ["<!--", "<a ", "<", "<a href='", '<a ">', "<div>", "</div>", "<b", "&amp", "<script>", "<title>", "<td><tr>"])
def test_long_broken_pages_take_little_time(part):
    start = time.time()
    read_blocks(part * 100_000)
    assert time.time() - start < 20


def test_lstm_gradients_match_differences():
    rng = np.random.default_rng(1)
    x, into, again = rng.normal(size=(4, 2, 5)), rng.normal(size=(5, 96)), rng.normal(size=(24, 96))
    error = rng.normal(size=(4, 2, 24))
    found = _backward(x, again, _forward(x, into, again)[1], error)
    for weights, gradient in zip((into, again), found, strict=True):
        for at in [(0, 3), (2, 30), (4, 60), (1, 90)]:
            loss = []
            for step in (1e-5, -1e-5):
                weights[at] += step
                loss.append((_forward(x, into, again)[0] * error).sum())
                weights[at] -= step
            assert gradient[at] == pytest.approx((loss[0] - loss[1]) / 2e-5, rel=1e-4, abs=1e-7)


def test_articles_of_other_layouts(spark, small_dir):
    """Pages made up for this test, beside the sample that the labeller learns from."""
    story = "It rained all night &amp; the river rose.\n The bridge held."
    article = ["Flood", "It rained all night & the river rose. The bridge held.", "An end"]
    body = f"<h1>Flood</h1><p>{story}<p>An <b>end</b>"
    menu, foot = "<nav><ul><li><a href=/>Home</a><li><a href=/x>News</a></ul></nav>", "<footer>&copy; 2020</footer>"
    made = {
        f"{menu}<article>{body}</article>{foot}": article,
        f'<div class="menu"><a href=/>Home</a></div><div class="content">{body}</div><div id="comments"><p>{story}</p></div>{foot}': article,
        f'<header>Daily</header><main>{body}<form><label>Mail</label><button>Go</button></form></main><aside>{story}</aside>': article,
        f"{menu}{foot}": [],
        f"{menu}<article>{body}<p>{'again ' * 300_000}</article>": [*article, ("again " * 300_000).strip()],
        "": [],
        None: [],
    }
    pages = spark.read.parquet(f"{small_dir}/pages.parquet")
    rows = [(-i - 1, None if i % 2 else "u", html, "x") for i, html in enumerate(made)]
    more = spark.createDataFrame([*rows, rows[0]], "page_id long, url string, html string, text string")
    got = extract_articles(pages.withColumn("text", F.lit("x")).unionByName(more)).where("page_id < 0").collect()
    wanted = [(-i - 1, "\n".join(lines)) for i, lines in enumerate(made.values())]
    assert sorted((r.page_id, r.text) for r in got) == sorted([*wanted, wanted[0]])


def test_pages_with_plain_names_are_labelled_by_them(spark, small_dir):
    got = {r.page_id: (r.text, r.n_chars) for r in article_texts(spark, small_dir).collect()}
    for row in spark.read.parquet(f"{small_dir}/pages.parquet").collect():
        text = "\n".join(b.text for b in read_blocks(row.html) if "article" in b.names)
        assert got.pop(row.page_id) == (text, len(text))
    assert not got


def test_no_pages(spark):
    assert extract_articles(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0
