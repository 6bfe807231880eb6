"""Main texts of made-up pages, and the cut against all labellings of small graphs."""

from __future__ import annotations

import itertools
import random

import pytest

from feedyard.llm.main_text import least_cut, main_text, main_texts

BLOG = """<!DOCTYPE html><html><head><title>Not this</title><style>p{}</style><script>var a="</p>";</script></head>
<body class="has-sidebar"><header><a href="/">My site</a><p>What this site is about</p></header>
<div id="mainMenu"><ul><li><a href="a">Home</a><li><a href="b">About</a></ul></div>
<div class="cookie-notice">We use cookies to improve your visit. By reading on you accept them all.</div>
<div class="post-content"><h1>A &amp; B</h1><p>The first paragraph has   some words,<br>and a line
break.<p>Short.<ul><li>One<li>Two</ul><!-- no --><p>See <a href="x">this page</a>.</p></div>
<div class="sidebar"><p>A teaser of another story, long enough to look like a paragraph of the text itself.</p></div>
<form><label>Mail</label><input><p>Get our letter every week, with news and more of this.</p></form>
<section id="comments"><article><p>I liked this very much, thank you for writing it all down for us.</p></article></section>
<footer>&copy; All rights reserved.</footer></body></html>"""


@pytest.mark.parametrize("html, text", [
    (None, ""),
    ("", ""),
    ("<nav>Home</nav>", ""),
    ("just text &lt;b&gt; and more", "just text <b> and more"),
    ("<article><h1>T</h1><p>A<b>b</b>c</p><div class=ad>Buy this, it is the best there is.</div><p>d", "T Abc d"),
    ("<article><header class=entry-header><h1>Title</h1></header><p>Text.</p><aside>More to read.</aside></article>", "Title Text."),
    ("<form id=page><main><p>Body of the text.</p></main></form>", "Body of the text."),
    ("</p></div><article><p>Broken <b>markup<br><p>all over</article></b>", "Broken markup all over"),
    (BLOG, "A & B The first paragraph has some words, and a line break. Short. One Two See this page."),
])
def test_pages(html, text):
    assert main_text(html) == text


def test_very_long_pages_keep_every_paragraph():
    words = [f"w{i}" for i in range(30000)]
    assert main_text("<article>" + "".join(f"<p>{w}" for w in words) + "</article><footer>end</footer>") == " ".join(words)


def test_the_cut_is_the_cheapest():
    rng = random.Random(2)
    for _ in range(400):
        scores = [rng.randrange(-9, 10) for _ in range(rng.randrange(1, 8))]
        edges = {pair: rng.randrange(8) for pair in itertools.combinations(range(len(scores)), 2) if rng.random() < 0.5}

        def cost(sides):
            return sum(abs(s) for s, side in zip(scores, sides) if s and (s > 0) != side) + sum(c for (a, b), c in edges.items() if sides[a] != sides[b])

        assert cost(least_cut(scores, edges)) == min(map(cost, itertools.product([False, True], repeat=len(scores))))


def test_as_a_column(spark):
    pages = spark.createDataFrame([(1, BLOG, "x"), (2, None, None)], "page_id long, html string, text string")
    assert [r[0] for r in pages.orderBy("page_id").select(main_texts("html")).collect()] == [main_text(BLOG), ""]
    assert pages.limit(0).select(main_texts("html")).count() == 0
