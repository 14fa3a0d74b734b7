"""Main text of pages and vector search, on rows that the tests make up."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from helioframe.llm import page_text, vector_search


def texts_of(blocks):
    return [text for _, _, text in blocks]


def test_blocks_of_untidy_markup():
    page = ("<head><title>no</title></head><nav>menu</nav><p>Hello <b>wor</b>ld &amp;\n co<p>next<br>line"
            "</div><div class='box comments'>no</div><script>var a='</p>';</script><!-- no --> 1 < 2"
            "<form>no<input value='>'>no</form><ul><li>a<li>b</ul>")
    assert texts_of(page_text.text_blocks(page)) == ["Hello world & co", "next", "line", "1 < 2", "a", "b"]
    assert page_text.text_blocks("") == []
    assert texts_of(page_text.text_blocks("<p>" * 3000 + "x")) == ["x"]


def test_frame_of_a_site_is_removed(spark):
    """Blocks that say nothing of their role are told apart by how much they differ over the site."""
    rows = [(k, f"https://Host.example/{k}", f"<div class='top'>Our site</div><div><p>Story {k}</p></div>", "x")
            for k in range(20)]
    rows += [(20, "https://host.example/a", "<div class='top'>Our site</div><article>Told</article><p>More</p>", "x"),
             (21, "https://single.example/", "<div class='top'>Our site</div>", "x"),
             (22, None, None, "x"), (23, "no address", "", "x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, low_styles string")
    found = page_text.main_text(pages)
    assert found.columns == [*pages.columns, "text"]
    texts = {r.page_id: r.text for r in found.collect()}
    assert texts == {k: f"Story {k}" for k in range(20)} | {20: "Told", 21: "Our site", 22: "", 23: ""}
    assert page_text.main_text(pages.limit(0)).count() == 0


def test_copies_of_an_article_keep_their_text(spark):
    html = "<article><h1>Title</h1><p>Same text everywhere</p></article>"
    pages = spark.createDataFrame([(k, "http://a.example/", html) for k in range(30)],
                                  "page_id long, url string, html string")
    assert {r.text for r in page_text.main_text(pages).collect()} == {"Title Same text everywhere"}


def page_texts(spark, htmls):
    """Texts of pages of one site, in order."""
    pages = spark.createDataFrame([(k, "http://a.example/", html) for k, html in enumerate(htmls)],
                                  "page_id long, url string, html string")
    return [r.text for r in page_text.main_text(pages).orderBy("page_id").collect()]


def test_names_of_wrappers_do_not_remove_the_page(spark):
    story = "It was told at length, and in many more words than any menu has, on page {}"
    for page in ("<body class='no-sidebar'><nav>Menu {}</nav><p>STORY</p></body>",
                 "<nav>Menu {}</nav><div id='page' class='has-sidebar'><article>STORY</article></div>",
                 "<h1></h1><div class='has-sidebar'><p>STORY</p><div class='sidebar'>Links {}</div></div>",
                 "<article class='post comments-open'>STORY<div class='share'>Send {}</div></article>",
                 "<p>STORY</p><div class='comments'><article class='comment'>Nice {}</article></div>"):
        htmls = [page.replace("STORY", story).replace("{}", str(k)) for k in range(3)]
        assert page_texts(spark, htmls) == [story.format(k) for k in range(3)]


def test_copies_of_a_page_without_marks_keep_their_text(spark):
    for html, text in (("<div><p>One</p><p>Two</p><p>Three</p></div>", "One Two Three"), ("<p>One</p>", "One")):
        assert page_texts(spark, [html] * 50) == [text] * 50


def test_lines_repeated_inside_articles_are_removed(spark):
    story = "A story of its own that fills page {} with more words than the line below it"
    html = "<article><p>STORY</p><p class='hint'>Get our letter every week</p></article>".replace("STORY", story)
    assert page_texts(spark, [html.format(k) for k in range(10)]) == [story.format(k) for k in range(10)]
    # Versions of one article that differ in a line remain whole.
    html = f"<article><h1>Version {{}}</h1><p>{story}</p><p>The end</p></article>".replace("page {}", "a page")
    assert all(t.endswith("The end") and "A story" in t for t in page_texts(spark, [html.format(k) for k in range(30)]))


RECIPE = "First take {} spoons of the flour from shelf {} and stir it well for a while, as told on page {}."


@pytest.mark.parametrize("part,text", [
    ("<svg class='i'/><p>After the icon.</p>", "After the icon."),
    ("<h2>Ingredients</h2><p>Flour {}.</p><h2>Method</h2>", "Ingredients Flour {}. Method"),
    ("<div><h2>Ingredients</h2></div>", "Ingredients"),
    ("<table><tr><td>Waterproof:</td><td>Yes</td></tr></table>", "Waterproof: Yes"),
    ("<ul><li>One egg</li><li>Salt</li></ul>", "One egg Salt"),
    ("<h2 id='related-work'>Related work {}</h2>", "Related work {}"),
    ("<section id='search'><h2>Search</h2><p>How to look for shop {}.</p></section>",
     "Search How to look for shop {}."),
    ("<p>price <span class='share-price'>{}</span> dollars</p>", "price {} dollars")])
def test_parts_of_articles_stay(spark, part, text):
    html = f"<nav>Menu</nav><article><p>{RECIPE}</p>{part}</article><footer>End</footer>"
    htmls = [html.replace("{}", str(k)) for k in range(40)]
    assert page_texts(spark, htmls) == [f"{RECIPE} {text}".replace("{}", str(k)) for k in range(40)]


@pytest.mark.parametrize("part", [
    "<div class='x'><h3>Stay up to date</h3><p>Get our letter every week</p></div>",
    "<div class='share-buttons'>Send {} on</div>", "<ul class='related-posts'><li>Story {}</li></ul>",
    "<section id='comments'><h2>Replies</h2><p>Nice, says reader {}</p></section>",
    "<span class='ad'>Buy {}</span>", "<svg><title>icon</title></svg>"])
def test_notices_in_articles_go(spark, part):
    html = f"<article><p>{RECIPE}</p>{part}<p>{RECIPE}</p></article>"
    htmls = [html.replace("{}", str(k)) for k in range(20)]
    assert page_texts(spark, htmls) == [f"{RECIPE} {RECIPE}".replace("{}", str(k)) for k in range(20)]


def test_styles_too_many_to_send_to_all_tasks(spark, monkeypatch):
    monkeypatch.setattr(page_text, "BROADCAST_BYTES", 0)
    html = "<div class='top'>Our site</div><div><h2>Facts</h2><p>Story {}</p></div>"
    assert page_texts(spark, [html.format(k) for k in range(30)]) == [f"Facts Story {k}" for k in range(30)]


def test_neighbours_equal_comparing_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "BLOCK_ROWS", 40)
    monkeypatch.setattr(vector_search, "QUERY_ROWS", 3)
    rng = random.Random(1)
    rows = [(k, [rng.choice([-1.0, 0.5, 0.25, rng.random()]) for _ in range(20)]) for k in range(300)]
    rows += [(300 + k, rows[k][1]) for k in range(10)]  # ties
    usable = dict(rows)
    rows += [(400, None), (None, [1.0] * 20), (405, [None] * 20), (410, [float("nan")] * 20),
             (415, [float("inf")] * 20), (420, [])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = {}
    for r in vector_search.top_k(vectors, F.col("vec_id") % 20 == 0).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))
    whole = {k: np.floor(256 * np.array(v)).astype(int) for k, v in usable.items()}
    assert found.keys() == {k for k in whole if k % 20 == 0}
    for query, answers in found.items():
        best = sorted((-int(whole[query] @ v), k) for k, v in whole.items() if k != query)[:5]
        assert answers == [(n, k, -score) for n, (score, k) in enumerate(best, 1)]
    assert vector_search.top_k(vectors.limit(0), F.lit(True)).count() == 0


def test_large_components_take_part(spark):
    rows = [(0, [1.0, 2.0]), (1, [3.0, 1.0]), (2, [2.0 ** 20, 0.0]), (3, [2.0 ** 40, 1.0]), (4, [-2.0 ** 50, 0.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")

    def nearest(query, k):
        found = vector_search.top_k(vectors, F.col("vec_id") == query, k).orderBy("rank").collect()
        return [(r.vec_id, r.score) for r in found]

    assert nearest(0, 3) == [(3, 2 ** 56 + 2 ** 17), (2, 2 ** 36), (1, 5 * 2 ** 16)]
    with pytest.raises(Exception, match="exceeds 64 bits"):
        nearest(2, 1)
