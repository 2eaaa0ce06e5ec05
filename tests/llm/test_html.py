"""Articles of made-up pages come out whole and alone."""

from __future__ import annotations

import tracemalloc

from pavelab.llm.html import extract_articles, read_blocks


def page(n: int, article: str, tag: str = "article") -> str:
    # all names and texts are invented
    return (
        f'<!DOCTYPE html><html><head><title>t{n}</title><style>p{{}}</style><script>if (a < b) x="</p>{n}"</script></head><body>'
        f'<nav><ul><li><a href="/{n}">menu {n}</a></ul></nav><div class="cookie-notice">Accept {n}</div><!-- <p>no</p> -->'
        f"<p>Welcome to our site</p><{tag}>{article}<p>Share this story</p></{tag}>"
        f'<div id="comments"><p>first! {n}</p></div><aside>more {n}</aside><form>name {n}</form><footer>&copy; {n}</footer></body></html>'
    )


def texts(spark, rows):
    found = extract_articles(spark.createDataFrame(rows, "page_id long, url string, html string, text string"))
    return sorted((r.page_id, r.text) for r in found.collect())


def test_slots_of_a_template(spark):
    for tag in ("article", "section"):
        rows = [(n, f"https://A.example/{n}", page(n, f"<h1>Title {n}</h1><p>Some <b>bold&nbsp;text\n {n}<br>&amp; more<p>End {n}", tag), "x") for n in range(12)]
        assert texts(spark, rows) == [(n, f"Title {n}\n\nSome bold text {n} & more\n\nEnd {n}") for n in range(12)]


def test_few_pages_of_a_host_keep_what_they_share(spark):
    rows = [(n, "//b.example", page(0, "<p>Same"), None) for n in range(3)]
    assert texts(spark, rows) == [(n, "Same\n\nShare this story") for n in range(3)]


def test_copies_of_a_page_are_no_template(spark):
    copies = [(n, f"//c.example/{n}", page(0, "<p>Same"), None) for n in range(12)]
    assert texts(spark, copies) == [(n, "Same\n\nShare this story") for n in range(12)]
    others = [(n, f"//c.example/{n}", page(n, f"<p>Own {n}"), None) for n in range(12, 24)]
    assert texts(spark, copies + others) == [(n, "Same" if n < 12 else f"Own {n}") for n in range(24)]


def test_odd_pages(spark):
    rows = [(1, None, None, None), (2, "", "", None), (3, "x", "plain < text", None), (3, "x", "plain < text", None),
            (4, "x", "<article><p>cut off <b", None), (5, "x", "<script>" + "a" * 100_000, None), (6, "x", "<p>" * 3000 + "deep", None)]
    assert texts(spark, rows) == [(1, ""), (2, ""), (3, "plain < text"), (3, "plain < text"), (4, "cut off"), (5, ""), (6, "deep")]
    assert texts(spark, []) == []


def test_markup_that_marks_other_things():
    html = '<main><p>a<span class="ad-slot">buy</span> b</p><header><h2>c</h2></header><ul><li>d<li>e</ul><table><tr><td>f<td>g</table></main>h'
    blocks, _ = read_blocks(html)
    assert [b.text for b in blocks if not b.skipped and not b.labelled and b.article] == ["a", "b", "c", "d", "e", "f", "g"]


def test_labelled_wrappers_keep_the_article(spark):
    # made-up pages
    body = '<div class="sidebar">more</div><article class="post"><header class="entry-header"><h1>Title</h1></header><p>Text</p></article>'
    comments = '<div id="comments"><article class="comment"><p>first!</p></article></div>'
    rows = [(1, "//d.example", f'<div class="layout has-sidebar">{body}{comments}</div>', None),
            (2, "//d.example", f'<main><div class="layout has-sidebar">{body}</div></main>', None)]
    assert texts(spark, rows) == [(1, "Title\n\nText"), (2, "Title\n\nText")]
    rows = [(n, "//e.example", f'<div class="has-sidebar"><p>Menu</p><p>Own {n}</p></div><p>Imprint</p>', None) for n in range(12)]
    assert texts(spark, rows) == [(n, f"Own {n}") for n in range(12)]


def test_headings_that_all_articles_share(spark):
    # made-up recipes
    def recipe(n: int) -> str:
        body = f"<h1>Dish {n}</h1><h2>Ingredients</h2><p>For all</p><ul><li>Flour {n}<li>Salt {n}</ul><p>Tap to print</p><h2>Steps</h2><h3>First</h3><p>Stir {n}</p><h2>More to read</h2><p>Soups</p><h2>Notes {n}</h2>"
        return f"<h2>All recipes</h2><article>{body}</article>"

    rows = [(n, f"//f.example/{n}", recipe(n), None) for n in range(12)]
    assert texts(spark, rows) == [(n, f"Dish {n}\n\nIngredients\n\nFlour {n}\n\nSalt {n}\n\nSteps\n\nFirst\n\nStir {n}\n\nNotes {n}") for n in range(12)]


def test_labels_inside_an_article_that_name_its_subject():
    html = (
        '<article><section class="related-work"><p>a</p></section><div id="menu_of_the_day">b</div><div class="related-posts">c</div>'
        '<div class="share">d</div><div class="ad-slot">e</div></article><div class="menu-of-the-day">f</div>'
    )
    assert [b.text for b in read_blocks(html)[0] if not b.labelled] == ["a", "b"]


def test_deep_pages_take_no_more_memory_than_flat_ones():
    deep = "<div>" * 50_000 + "deep" + "</div>" * 50_000 + "<p>after"
    tracemalloc.start()
    blocks, paths = read_blocks(deep)
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert [b.text for b in blocks] == ["deep", "after"] and len(paths) == 50_001
    assert most < 60_000_000
