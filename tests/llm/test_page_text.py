"""Main text of web pages. All pages here are made up for the tests."""

from __future__ import annotations

import random
from functools import cache

import pytest
from pyspark.sql import functions as F

from torquebook.llm import page_text
from torquebook.llm.page_text import align, blocks, extract_text, read_page


def _text(html: str) -> list[str]:
    return [b.text for b in blocks(read_page(html))]


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("", []),
        ("plain &amp; simple", ["plain & simple"]),
        ("<p>one<p>two <b>bo</b>ld<br>three</p>four", ["one", "two bold three", "four"]),
        ("<nav>menu</nav><header>site</header><article><header><h1>Title</h1></header><p>a &lt;b&gt;\n c</p></article><footer>f</footer>", ["Title", "a <b> c"]),
        ("<ul><li>a<li>b<ul><li>c</ul><li>d</ul>", ["a", "b", "c", "d"]),
        ("<div class='post-body'>x</div><div class='ad'>buy</div><div id='comments'><article>me too</article></div>", ["x"]),
        ("<body class='has-sidebar'><main><p>x</p><aside>y</aside><form><input>z</form></main><p>out", ["x"]),
        ("<form id=page><div>login</div><article>story</article></form>", ["story"]),
        ("<article>a<div class='cookie-notice'>ok?</div>b <span class='share'>tell</span>c</article>", ["a", "b c"]),
        ("<p>see <a href=x>this</a></p><div><a href=y>home</a> <a href=z>news</a></div>", ["see this"]),
        ('<p title="a>b">x</p><!-- <p>no</p> --><script>var t="<p>no</p>";</script><style>p{}</style><p>5 < 6', ["x", "5 < 6"]),
        ("<article></article><p>teaser", []),
        ("<article><table><tr><td>1<td>2<tr><td>3</table></b></i>end", ["1", "2", "3", "end"]),
        ("<p hidden>no</p><p>caf&eacute;&nbsp;&#9731; &copy", ["café ☃ ©"]),
        ("<div>" * 3000 + "deep" + "<b>" * 3000 + "er", ["deeper"]),
    ],
)
def test_main_text(html, text):
    assert _text(html) == text


def test_alignment_finds_the_best_tree_matching():
    rng = random.Random(2)

    def tree(depth: int) -> list:
        return [[rng.choice("ab"), tree(depth - 1) if depth and rng.random() < 0.4 else rng.randint(0, 3)] for _ in range(rng.randint(0, 4))]

    def frozen(kids: list) -> tuple:
        return tuple((label, k if isinstance(k, int) else frozen(k)) for label, k in kids)

    @cache
    def best(a: tuple, b: tuple) -> int:
        if not a or not b:
            return 0
        score = max(best(a[1:], b), best(a, b[1:]))
        (label, x), (other, y) = a[0], b[0]
        if label == other and isinstance(x, int) == isinstance(y, int):
            here = (3 if x == y else 1) if isinstance(x, int) else 1 + best(x, y)
            score = max(score, here + best(a[1:], b[1:]))
        elif label == other:
            score = max(score, best(a[1:], b[1:]))
        return score

    for _ in range(300):
        a, b = tree(2), tree(2)
        score, pairs = align(a, b)
        assert score == best(frozen(a), frozen(b))
        assert len(pairs) <= score


@pytest.mark.parametrize("limit", [page_text.BROADCAST_BYTES, 0])
def test_text_that_all_pages_of_a_host_share_is_template(spark, monkeypatch, limit):
    monkeypatch.setattr(page_text, "BROADCAST_BYTES", limit)
    rows, want = [], {}
    for i in range(12):
        story = [f"story {i} part {k}" for k in range(1 + i % 4)]
        body = "".join(f"<p>{s}</p>" for s in story)
        rows.append((i, f"http://a.example/{i}", f"<div><div>Read us daily</div><div>{body}</div><p>All rights reserved</p></div>", "x"))
        want[i] = "\n\n".join(story)
    for i in range(20, 40):  # copies of one article, and one other page
        rows.append((i, "http://b.example/", "<article><p>same words</p><p>again</p></article>", "x"))
        want[i] = "same words\n\nagain"
    rows += [(50, None, "<p>Read us daily", "x"), (51, "no url", None, "x"), (None, "http://A.example/", "<div><div>Read us daily</div></div>", "x")]
    want |= {50: "Read us daily", 51: "", None: ""}
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, host string").repartition(3)
    got = extract_text(pages)
    assert got.columns == ["page_id", "url", "text"]
    assert {r.page_id: r.text for r in got.collect()} == want
    assert extract_text(pages.unionByName(pages.where("page_id = 20"))).where("page_id = 20").count() == 2
    assert extract_text(pages.where(F.lit(False))).count() == 0
