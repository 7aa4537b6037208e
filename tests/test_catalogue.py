"""Product records from crawled listings, on made-up listings."""

from decimal import Decimal

from meridian.plans.catalogue import catalogue


def records(spark, rows):
    table = spark.createDataFrame(rows, "asin string, title string, price string, sales_rank string")
    return {r[0]: tuple(r)[1:] for r in catalogue(table).collect()}


def test_listings_of_one_code_count_together(spark):
    rows = [("A", "<b class='x'>Red &amp; blue</b> hat \n", "$5.99", '{"Hats": 20, "Caps": 7}'),
            ("A", "  ", "$1,299.00 - $1,400.50", '{"Bags": 7}'), ("A", "Zebra", "Currently unavailable", "20 in Hats"),
            ("", "No code", "$1.00", None), (None, "No code", "$1.00", None), ("a", None, None, None)]
    expected = {"A": ("Red & blue hat", Decimal("5.99"), Decimal("1400.50"), "Bags", 7), "a": (None, None, None, None, None)}
    assert records(spark, rows) == expected
    assert records(spark, rows[::-1] + rows) == expected
    assert records(spark, []) == {}


def test_titles(spark):
    titles = {"&amp;lt;b&amp;gt;": "&lt;b&gt;", "1 &lt; 2 &gt; 0": "1 < 2 > 0", "a < b <i>c</i>": "a c", "5 > 3": "5 > 3",
              " &nbsp;&quot;It&#39;s&quot;　": '"It\'s"', "<br>": None, "a" + " " * 50_000 + "b": "a" + " " * 50_000 + "b"}
    found = records(spark, [(str(i), t, None, None) for i, t in enumerate(titles)])
    assert [found[str(i)][0] for i in range(len(titles))] == list(titles.values())


def test_other_text_holds_no_price_or_rank(spark):
    prices = ["$5", "$5.9", "5.99", "$5.99 ", "$5.99\n", "$5.99-$6.99", "$1,29.00", "from $5.99", "$5.99 - $6.99 - $7.99"]
    ranks = ['{"a": "5"}', '{"a": 5, "b": 1.5}', "[1]", "{'a': 5}", '{"a": 5} x', '{"a": null}', '{"a": 5', "{}", ""]
    found = records(spark, [(str(i), None, p, r) for i, (p, r) in enumerate(zip(prices, ranks))])
    assert set(found.values()) == {(None,) * 5}
