"""Main text extraction on made-up pages and on the table's own."""

from __future__ import annotations

import html as html_module
import random
import re
import tracemalloc

from loginlens.llm import html_text


def _page(article, notice="Read our terms"):
    return (
        f"<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style></head><body><header>Top</header>"
        f"<nav><ul><li>One<li>Two</ul></nav><div class='cookie-notice'>We use</div>"
        f"<article>{article}<p>{notice}</p></article><aside>Side</aside>"
        f"<section id=comments><p>First!</p></section><footer>&copy; x</footer></body></html>"
    )


def test_markup_and_furniture_go():
    page = _page("<h1>A &amp; B</h1><p><b>bold\n text<br><p>next&nbsp;one<ul><li>x<li>y</ul><form><p>Mail?</form>")
    assert html_text.main_text(page) == "A & B\n\nbold text\n\nnext one\n\nx\n\ny\n\nRead our terms"
    assert html_text.main_text("<p>a<script>var t='</p>'</script>b<!-- c --></p>d") == "ab\n\nd"
    assert html_text.main_text("") == html_text.main_text("<nav>x") == ""
    assert html_text.main_text("just text, cut &am") == "just text, cut &am"


def test_wrappers_around_the_text_are_no_furniture():
    article = "<article><h1>A</h1><p>b</p></article>"
    for start in (
        "<div class='content-sidebar-wrap'>", "<div class='elementor-widget'>", "<div class=widget>", "<form>",
        "<main><div id=sidebar>", "<header>", "<div role=banner><div class='nav menu'>",
    ):
        assert html_text.main_text(f"<body>{start}{article}") == "A\n\nb"
    for start in ("<form>", "<div class='content-sidebar-wrap'>", "<div class='has-banner no-comments'>"):
        assert html_text.main_text(f"<body>{start}<h1>A</h1><p>b</p>") == "A\n\nb"
    assert html_text.main_text("<article class='post comments-open'>a<div class='x share_buttons'>b</div>") == "a"
    assert html_text.main_text(f"<aside class=related><article>c</article></aside>{article}") == "A\n\nb"
    assert html_text.main_text(f"{article}<div class=comments><article class=comment>c</article></div>") == "A\n\nb"


def test_text_around_an_article_element_stays():
    # Made-up pages: the text in a div beside a teaser, a title before the article, and a restaurant's menu.
    text = "The river rose again last night and the lower streets were closed until noon."
    teaser = "<article><h2>More</h2><p>Read on</p></article>"
    assert html_text.main_text(f"<nav>x</nav><div>{text}</div>{teaser}") == f"{text}\n\nMore\n\nRead on"
    assert html_text.main_text(f"<p>Home</p><h1>Flood</h1><article><p>{text}</article>") == f"Flood\n\n{text}"
    assert html_text.main_text(f"<h1>Daily News</h1><article><h1>Flood</h1><p>{text}</article>") == f"Flood\n\n{text}"
    assert html_text.main_text("<article>We serve<div class='menu'>Soup</div><nav>Top</nav></article>") == "We serve\n\nSoup"
    assert html_text.main_text(f"<h1>Flood<article><p>{text}</article>") == text
    assert html_text.main_text("<div class=menu>Home</div><article>a</article>") == "a"


def test_constant_texts_of_a_host_are_template(spark):
    # Made-up hosts: one with many pages that share a notice, one with too few pages to tell.
    rows = [(i, f"http://A.x/{i}", _page(f"<h1>Title {i}</h1><p>Text {i}</p>" * (1 + i % 3)), 1) for i in range(20)]
    rows += [(i, f"http://b.x/{i}", _page("<p>Same</p>"), 1) for i in range(20, 23)]
    rows += [(30, None, None, 1), (31, "no host", "<p>q", 1), (32, "http://a.x/", "", 1), (33, "http://a.x/", None, 1)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, n_chars int").repartition(3)
    found = {r.page_id: r.text for r in html_text.extract(pages).collect()}
    assert len(found) == len(rows)
    assert found[30] == found[32] == found[33] == "" and found[31] == "q"
    assert found[1] == "Title 1\n\nText 1\n\nTitle 1\n\nText 1"
    assert found[20] == "Same\n\nRead our terms"
    assert html_text.extract(pages.where("page_id > 99")).collect() == []


def test_constant_parts_of_articles_stay(spark):
    # Made-up hosts: one holds copies of one page, the other recipes with the same headings and labels.
    rows = [(i, f"http://copies.x/{i}", _page("<h1>Title</h1><p>Text</p>")) for i in range(12)]
    recipe = "<h1>Dish {0}</h1><h2>Ingredients</h2><ul><li>salt<li>{0} eggs</ul><p><b>Note:</b> serves <i>{0}</i></p>"
    rows += [(i, f"http://recipes.x/{i}", _page(recipe.format(i), "Read <a>our</a> terms")) for i in range(12, 24)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3)
    for r in html_text.extract(pages).collect():
        i = r.page_id
        dish = f"Dish {i}\n\nIngredients\n\nsalt\n\n{i} eggs\n\nNote: serves {i}"
        assert r.text == ("Title\n\nText\n\nRead our terms" if i < 12 else dish)


def test_deeply_nested_pages_keep_their_text():
    for tag in ("div", "font"):
        page = f"<{tag}>a " * 5000 + "<article><p>one<p>two " + f"<{tag}>x " * 3000
        wrapper = html_text.wrapper_of(html_text.read_page(page))
        text = html_text.main_text(page, html_text.align(wrapper, html_text.wrapper_of(html_text.read_page("<p>q"))))
        assert text.split() == ["one", "two"] + ["x"] * 3000


def test_long_sibling_lists_align_in_little_memory():
    # Made-up pages that share most paragraphs, each with a few of its own in between.
    def page(name):
        own = {i: f"{name} {i}" for i in (0, 700, 1500, 2999)}
        return "".join(f"<p>{own.get(i, f'text {i}')} <b>bold</b></p>" for i in range(3000)) + f"<p>{name}</p>"

    one, two = (html_text.wrapper_of(html_text.read_page(page(name))) for name in "ab")
    tracemalloc.start()
    shared = html_text.align(one, two)
    assert tracemalloc.get_traced_memory()[1] < 100 << 20
    tracemalloc.stop()
    assert len(shared[2]) == 3001 and sum(p[1] is None for p in shared[2]) == 5


def test_alignment_pairs_the_most_nodes():
    pick = random.Random(3)

    def tree(depth):
        children = [tree(depth - 1) for _ in range(pick.randint(0, 4))] if depth else []
        return [pick.choice("ab"), pick.choice(["", "x", "y", "z", None]), children]

    def most(a, b):
        if a[0] != b[0]:
            return 0
        table = [[0] * (len(b[2]) + 1) for _ in range(len(a[2]) + 1)]
        for i, x in enumerate(a[2]):
            for j, y in enumerate(b[2]):
                table[i + 1][j + 1] = max(table[i][j + 1], table[i + 1][j], table[i][j] + most(x, y))
        return 1 + bool(a[1] and a[1] == b[1]) + table[-1][-1]

    def size(wrapper):
        return 1 + bool(wrapper[1]) + sum(map(size, wrapper[2]))

    for _ in range(400):
        a, b = ["", "", [tree(3) for _ in range(3)]], ["", "", [tree(3) for _ in range(4)]]
        assert size(html_text.align(a, b)) == most(a, b)


def test_no_article_text_is_lost(spark, tables_dir):
    pages = {r.page_id: r.html for r in spark.read.parquet(f"{tables_dir}/pages.parquet").collect()}
    for r in html_text.text_of_pages(spark, tables_dir).collect():
        article = re.search(r"<article>(.*?)(</article>|$)", pages[r.page_id], re.DOTALL)[1]
        words = html_module.unescape(re.sub("<[^>]*>", " ", article)).split()
        assert r.text.split() == words
        assert r.n_chars == len(r.text)
