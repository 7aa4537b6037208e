"""Clean product records from crawled listings, in which titles hold markup and fields hold stray page text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian.sources.tables import read_table

# Character references that occur in titles. The ampersand comes last, so that nothing is decoded twice.
REFERENCES = {"&lt;": "<", "&gt;": ">", "&quot;": '"', "&#39;": "'", "&nbsp;": " ", "&amp;": "&"}
AMOUNT = r"\$([0-9]{1,3}(?:,[0-9]{3})+|[0-9]+)\.[0-9]{2}"


def plain_text(text: str) -> Column:
    """``text`` without tags, character references and outer white space, or null where nothing is left."""
    plain = F.regexp_replace(text, "<[^>]*>", "")
    for reference, character in REFERENCES.items():
        plain = F.replace(plain, F.lit(reference), F.lit(character))
    return F.nullif(F.regexp_replace(plain, r"(?U)^\s+|(?<!\s)\s+\z", ""), F.lit(""))


def dollar_amounts(price: str) -> Column:
    """The one or two amounts of a price such as ``$5.99`` or ``$5.99 - $1,299.00``; null for other text."""
    found = F.regexp_extract_all(price, F.lit(r"\$([0-9,]+\.[0-9]{2})"), F.lit(1))
    amounts = F.transform(found, lambda a: F.replace(a, F.lit(","), F.lit("")).try_cast("decimal(12,2)"))
    return F.when(F.col(price).rlike(rf"^{AMOUNT}( - {AMOUNT})?\z"), amounts)


def best_sales_rank(sales_rank: str) -> Column:
    """(rank, category) of the lowest rank in a JSON object of whole-number ranks; null for other text."""
    ranks = F.from_json(sales_rank, "map<string,bigint>", {"allowSingleQuotes": "false"})
    entries = F.transform(F.map_entries(ranks), lambda e: F.struct(e["value"].alias("rank"), e["key"].alias("category")))
    # The parser stops at the end of the object, so text after it is looked for here.
    sound = F.forall(entries, lambda e: e["rank"].isNotNull()) & F.col(sales_rank).rlike(r"\}\s*\z")
    return F.when(sound, F.array_min(entries))


def catalogue(listings: DataFrame) -> DataFrame:
    """One record per product code: title, price range, and the sales category in which it ranks best.

    Each listing is reduced to a few short values before the shuffle. Repeated listings change nothing.
    """
    amounts = dollar_amounts("price")
    products = listings.where(F.col("asin") != "").groupBy(F.col("asin").alias("item")).agg(
        F.min(plain_text("title")).alias("title"), F.min(F.array_min(amounts)).alias("price_low"),
        F.max(F.array_max(amounts)).alias("price_high"), F.min(best_sales_rank("sales_rank")).alias("best"))
    return products.select("item", "title", "price_low", "price_high", "best.category", F.col("best.rank").alias("best_rank"))


def product_catalogue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every product of the crawled listings with readable title, price range, sales category and rank."""
    return catalogue(read_table(spark, tables_dir, "product_meta"))


_SPACE = r"[\s\x0b\x{85}\p{Z}]+"
PRODUCT_CATALOGUE_SQL = rf"""WITH listings AS (
  SELECT asin AS item, regexp_replace(title, '<[^>]*>', '', 'g') AS title, sales_rank,
         CASE WHEN regexp_full_match(price, '{AMOUNT}( - {AMOUNT})?') THEN
              list_transform(string_split(price, ' - '), lambda a: CAST(replace(a[2:], ',', '') AS DECIMAL(12,2))) END AS amounts
  FROM product_meta WHERE asin <> ''),
titles AS (SELECT item, min(t COLLATE "C") AS title FROM (
  SELECT item, regexp_replace(replace(replace(replace(replace(replace(replace(title, '&lt;', '<'), '&gt;', '>'), '&quot;', '"'),
    '&#39;', ''''), '&nbsp;', ' '), '&amp;', '&'), '^{_SPACE}|{_SPACE}$', '', 'g') AS t FROM listings) WHERE t <> '' GROUP BY item),
prices AS (SELECT item, min(list_min(amounts)) AS price_low, max(list_max(amounts)) AS price_high FROM listings GROUP BY item),
ranks AS (SELECT item, unnest(map_entries(TRY_CAST(TRY_CAST(sales_rank AS JSON) AS MAP(VARCHAR, BIGINT)))) AS e FROM listings),
best AS (SELECT item, e.key AS category, e.value AS best_rank FROM ranks
         QUALIFY row_number() OVER (PARTITION BY item ORDER BY e.value, e.key COLLATE "C") = 1)
SELECT item, title, price_low, price_high, category, best_rank FROM prices LEFT JOIN titles USING (item) LEFT JOIN best USING (item)"""
