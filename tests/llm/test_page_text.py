"""Main texts of pages. All pages here are made up for the tests."""

import pytest

from tessera.llm import page_text

ARTICLE = "<h1>Title</h1><p>First it's <a href=\"x>y\">linked</a>\n text &amp; more.<ul><li>one<li>two</ul><p>End."
TEXT = "Title\n\nFirst it's linked text & more.\n\none\n\ntwo\n\nEnd."
MENU = "<ul><li><a href=/>Home</a></li><li><a href=/n>News</a></li><li><a href=/m>More</a></li></ul>"
COMMENT = "I like this a lot, and so I write far more words than the short article itself has. " * 3

LAYOUTS = {
    "marked": f"<head><title>T</title></head><nav>{MENU}</nav><article>{ARTICLE}</article><footer>Imprint and more</footer>",
    "named": f'<div id="header">A site</div><div class="main-menu">{MENU}</div><div class="content sidebar-right">{ARTICLE}</div>'
    f'<div class="sidebar">Popular</div><div id="comments"><p>{COMMENT}</p></div><div class="cookie-notice">We use cookies</div>',
    "inner parts": f'<main><script>var a = "<p>no</p>"</script><!-- <p>no</p> --><div class="ad">Buy</div>{ARTICLE}<form>Mail <input></form></main>',
    "comments as articles": f'<article>{ARTICLE}</article><section class="comments"><article><p>{COMMENT}</p></article></section>',
    "unmarked menu": f"<div>{MENU}</div><div>{ARTICLE}</div>",
}


@pytest.fixture(scope="module")
def costs(spark):
    pages = [(i, f"<body><div>{MENU}</div><article><h1>A {i}</h1><p>Words of <b>page</b> {i}.<p>More.</article>") for i in range(20)]
    return page_text.tag_costs(spark.createDataFrame([*pages, (99, None)], "page_id long, html string"))


def test_tags_outside_the_content_cost_more(costs):
    assert costs["li a"] == page_text.OUTSIDE
    assert costs["p"] == pytest.approx(page_text.INSIDE)


@pytest.mark.parametrize("layout", LAYOUTS)
def test_finds_the_article_in_every_layout(costs, layout):
    assert page_text.page_text(LAYOUTS[layout], costs) == TEXT


def test_odd_pages(spark, costs):
    pages = {
        1: None, 2: "", 3: "<p> </p>", 4: "plain text", 5: "a < b &lt;i&gt;", 6: "<p>cut <b title=\"x", 7: "<p>a<br>b<i>c</i></p>",
        8: "<p>" + "long " * 200_000 + "</p>", 9: "<p>Größe&nbsp;日本</p>",
    }
    rows = [(i, h, "other") for i, h in [*pages.items(), (4, "plain text")]]
    found = page_text.extract(spark.createDataFrame(rows, "page_id long, html string, text string"), costs)
    assert found.columns == ["page_id", "text"]
    assert sorted(map(tuple, found.collect())) == [
        (1, ""), (2, ""), (3, ""), (4, "plain text"), (4, "plain text"), (5, "a < b <i>"), (6, "cut"), (7, "a bc"),
        (8, ("long " * 200_000).strip()), (9, "Größe 日本"),
    ]


def test_empty_table(spark):
    assert page_text.extract(spark.createDataFrame([], "page_id long, html string")).collect() == []
