"""Main text of web pages; all pages are made up for the tests."""

import pytest

from meridian.llm.markup import PageReader, article_pieces
from meridian.llm.pages import main_text


def blocks(page):
    return [p.text for p in article_pieces(PageReader("site").read(page).pieces)]


@pytest.mark.parametrize("page, expected", [
    ("", []),
    ("plain &lt;text&gt; &amp; a\xa0 b\n c", ["plain <text> & a b c"]),
    ("<article><header><h1>Title</h1></header><p>one<p>two <b>bold</B>er<br>line<ul><li>x<li>y</ul></article>tail",
     ["Title", "one", "two bolder line", "x", "y"]),
    ("<body><header>Site</header><nav><a>Home</a></nav><main><p>text</p><aside>more</aside></main><footer>f</footer>", ["text"]),
    ("<article>a<script>if (a</b/.test('</p>')) x</script>b<style>p{}</style><!-- <p>no</p> -->c</article>", ["abc"]),
    ("<div class='cookie-notice'>We use cookies</div><div id=content><h2 class=header>Head</h2>body</div>", ["Head", "body"]),
    ("<div class='page has-sidebar'><article>text<section id='comments'><article>first!</article></section></article></div>", ["text"]),
    ("<form><input value='a>b'><p>asked</p><article><p title=\"x > y\">kept</p><form>mail <button>Go</button></form></article></form>", ["kept"]),
    ("<ul><li><a href=/>Home</a><li><a href=/a>About</a></ul><p>See <a href=b>this</a> page", ["See this page"]),
    ("<article><table><tr><td>1<td>2<tr><td>3</table></p></div>4 < 5</article>", ["1", "2", "3", "4 < 5"]),
    ("<article>it's <a href=it's>fine</a> <i title=\"open>still here</i></article>", ["it's fine still here"]),
    ("<article>end<!-- never closed <p>gone</p>", ["end"]),
    ("<article>end<a href=", ["end"]),
    ("<article><div class=ad>Buy</div><p>news<span class=share>Tweet</span></p><div role=alert>!</div></article>", ["news"]),
])
def test_blocks_of_a_page(page, expected):
    assert blocks(page) == expected


def test_deep_and_long_pages_are_read_whole():
    deep = "<div>" * 3000 + "deep" + "</div>" * 3000
    assert blocks(deep) == ["deep"]
    assert blocks("<p>word" * 20000) == ["word"] * 20000
    assert blocks("<a" * 50000) == []


def table(spark, rows):
    return spark.createDataFrame([(i, u, h, 0, 0) for i, u, h in rows], "page_id long, url string, html string, node int, cut int")


def test_template_text_is_found_by_comparing_a_sites_pages(spark, prose):
    def page(i, body):
        return f"<body><div><p>Hello, reader.</p></div><section><h2>{prose(i, 4)}</h2><p>{body}</p><p>{prose(i, 20)}</p></section>"

    common = prose(0, 30)
    rows = [(i, f"https://a.example/{i}", page(i, common if i % 2 else prose(90 + i, 9))) for i in range(20)]
    rows += [(100 + i, f"http://b.example/{i}", page(50, "same")) for i in range(20)]  # Copies of one page show no template.
    rows += [(200, None, page(60, "x")), (201, "https://a.example/null", None), (3, *rows[3][1:])]
    found = {(r.page_id, r.url): r for r in main_text(table(spark, rows)).collect()}
    assert len(found) == 42 and main_text(table(spark, rows)).count() == 43
    for i, url, html in rows:
        text = found[i, url].text
        assert found[i, url].n_chars == len(text)
        if html is None:
            assert text == ""
        else:
            assert text.startswith("Hello, reader.") == (url is None or "//b." in url)
            assert text.count("\n") == 2 + text.startswith("Hello") and (i >= 20 or i % 2 == 0 or common in text)
    assert main_text(table(spark, [])).collect() == []
