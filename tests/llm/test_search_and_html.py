"""Top-k search against all products; article text of pages written for the test."""

import numpy as np
from pyspark.sql import functions as F

from shelfwise.llm.html_text import extract_main_text, main_text
from shelfwise.llm.search import quantise, search_shard, top_k

PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var a="</p><p>no";</script></head>
<body><header><h2>Site name</h2></header><nav><ul><li><a href=/>Home</a><li><a href=/x>News</a></ul></nav>
<div class="cookie-notice">We use cookies, as everyone does, for a number of reasons, and so on.</div>
<article><h1>A   title &amp; more</h1><p>First <b>paragraph</b>,&nbsp;with a break<br>in it.<p>Second &lt;one&gt;, unclosed <i>tag
<ul><li>item one<li>item two</ul><div class="advert">Buy now!</div><blockquote>Quoted.</blockquote></article>
<section id="comments"><p>First comment, long enough to look like prose, with commas, and more.</p></section>
<aside>Related</aside><form><label>Mail</label></form><footer>&copy; 2020</footer></body></html>"""


def test_article_text(spark):
    expected = "A title & more\nFirst paragraph, with a break in it.\nSecond <one>, unclosed tag\nitem one\nitem two\nQuoted."
    assert main_text(PAGE) == expected
    prose = "<p>A sentence, of some length, that reads like prose. And another one.</p>" * 3
    assert main_text(f"<body><div><a>x</a></div><div>{prose}</div></body>").count("\n") == 2
    pages = spark.createDataFrame([(1, None), (2, ""), (3, PAGE), (4, "plain text"), (5, "<" * 50), (6, "<p>" * 3000 + "deep")], "i int, html string")
    got = {r.i: r.t for r in pages.select("i", extract_main_text(F.col("html")).alias("t")).collect()}
    assert got == {1: "", 2: "", 3: expected, 4: "plain text", 5: "<" * 50, 6: "deep"}


def test_article_in_a_plain_div_is_whole():
    prose = "<p>A sentence, of some length, that reads like prose. And another one.</p>" * 4
    table = "<table><tr><td>Size</td><td><b>12</b></td></tr></table>"
    page = f"<body><div><a>x</a></div><div><div><h2>Heading</h2></div>{prose}{table}{prose}</div><div><a>y</a></div></body>"
    assert main_text(page).split("\n")[0] == "Heading" and main_text(page).split("\n")[5:7] == ["Size", "12"]
    assert len(main_text(page).split("\n")) == 11


def brute(ids, vectors, queries, k):
    out = []
    for q in queries:
        scores = sorted((-int(vectors[q] @ v), int(i)) for i, v in zip(ids, vectors) if i != ids[q])
        out += [(int(ids[q]), rank + 1, i, -s) for rank, (s, i) in enumerate(scores[:k])]
    return sorted(out)


def test_top_k_matches_brute_force(spark):
    rng = np.random.default_rng(8)
    vectors = rng.normal(size=(3000, 6))
    vectors[100:130] = vectors[7]
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)]
    odd = [(4000, None), (4001, [1.0, None, 1.0, 1.0, 1.0, 1.0]), (4002, [float("nan")] * 6), (4003, [float("inf")] * 6), (None, [1.0] * 6)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>").select("vec_id", quantise(F.col("embedding")).alias("vector"), F.lit(1).alias("rank"))
    got = sorted(map(tuple, top_k(table, table.where("vec_id % 50 = 0"), 5).collect()))
    whole = np.floor(256 * vectors.astype(np.float32).astype(np.float64)).astype(np.int64)
    assert got == brute(np.arange(3000), whole, range(0, 3000, 50), 5)
    few = table.where("vec_id < 3")
    assert top_k(few, few, 5).count() == 6
    assert top_k(table.limit(0), table.limit(0), 5).count() == 0


def test_bounds_close_leaves_without_losing_any():
    rng = np.random.default_rng(9)
    centres = rng.integers(-500, 500, (20, 3))
    vectors = np.repeat(centres, 100, axis=0) + rng.integers(-5, 6, (2000, 3))
    ids = rng.permutation(2000)
    query, row, score = search_shard(ids, vectors, ids[:40], vectors[:40], 5)
    ranks = np.arange(len(query)) % 5 + 1
    assert sorted(zip(ids[query].tolist(), ranks.tolist(), row.tolist(), score.tolist())) == brute(ids, vectors, range(40), 5)
