"""Fashion product ratings: means, the lowest-rated titles export, and similar products.

Null ratings are ignored throughout. Product codes and titles compare exactly as stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian.operators.ranking import top_k
from meridian.operators.similarity import interaction_matrix, similar_to_target
from meridian.session import scratch_path
from meridian.sources.files import write_csv
from meridian.sources.tables import read_table

TARGET_PRODUCT = "B0002F8DFG"
LOW_RATING_BELOW = 3.0
K = 10


def product_mean_rating(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of non-null ratings and their mean, over every row."""
    pr = read_table(spark, tables_dir, "product_ratings")
    return pr.agg(F.count("rating").alias("n_ratings"), F.avg("rating").alias("mean_rating"))


def product_mean_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per product code: number of non-null ratings and their mean (null when none)."""
    pr = read_table(spark, tables_dir, "product_ratings")
    return pr.groupBy("item").agg(F.count("rating").alias("n_ratings"), F.avg("rating").alias("mean_rating"))


def lowest_rated_titles(ratings: DataFrame, meta: DataFrame, below: float = LOW_RATING_BELOW, k: int = K) -> DataFrame:
    """The k lowest distinct (rating, title) pairs among single ratings under ``below``.

    Ratings are filtered and made distinct before the join, so a much rated product costs a few rows, and catalogue rows with an empty code or title are
    dropped (null titles pass); null titles sort last.
    """
    low = ratings.where(F.col("rating") < below).select("item", "rating").distinct()
    titles = (meta.where((F.col("asin") != "") & ~F.col("title").eqNullSafe(""))
              .select(F.col("asin").alias("item"), "title"))
    distinct = low.join(titles, "item").select("rating", "title").distinct()
    return top_k(distinct, "rating", k, tie_break=["title"])


def fashion_lowest_rated_export(spark: SparkSession, tables_dir: str, output_path: str | None = None) -> DataFrame:
    """Mean rating and the ten lowest distinct (rating, title) pairs, saved as CSV ``rating,title``.

    The small result is first written as Parquet in the shared checkpoint folder, so the CSV and the
    returned table come from one computation. The CSV becomes the newest version under
    ``output_path`` (replacing earlier output as the current one), which defaults to a new folder
    in the checkpoint folder.
    """
    pr = read_table(spark, tables_dir, "product_ratings").where(F.col("rating").isNotNull())
    meta = read_table(spark, tables_dir, "product_meta")
    mean = pr.agg(F.avg("rating")).scalar()
    report = lowest_rated_titles(pr, meta).select("position", "rating", "title", mean.alias("mean_rating"))
    stored = scratch_path(spark, "lowest-rated")
    report.write.mode("errorifexists").parquet(stored)
    result = spark.read.parquet(stored)
    write_csv(result.orderBy("position").select("rating", "title"), output_path or f"{stored}-csv")
    return result


def similar_products(spark: SparkSession, tables_dir: str, target: str = TARGET_PRODUCT, k: int = K) -> DataFrame:
    """The k products most cosine-similar to ``target`` over reviewers' mean ratings."""
    pr = read_table(spark, tables_dir, "product_ratings")
    matrix = interaction_matrix(pr, "user", "item", "rating")
    sims = similar_to_target(matrix, "user", "item", "rating", target)
    return top_k(sims, "similarity", k, descending=True, tie_break=["item"]).select("position", "item", "similarity")


def lowest_rated_products_by_mean(spark: SparkSession, tables_dir: str, min_ratings: int = 10, k: int = K) -> DataFrame:
    """The k products with the lowest mean rating among those with ``min_ratings`` or more, titles attached.

    Catalogue rows with an empty code or title do not count; of several titles the first by code point is shown.
    """
    means = product_mean_ratings(spark, tables_dir).where(F.col("n_ratings") >= min_ratings)
    titles = (read_table(spark, tables_dir, "product_meta")
              .where((F.col("asin") != "") & ~F.col("title").eqNullSafe(""))
              .groupBy(F.col("asin").alias("item")).agg(F.min("title").alias("title")))
    return top_k(means.join(titles, "item"), "mean_rating", k, tie_break=["item"]).select(
        "position", "item", "title", "n_ratings", "mean_rating")


def better_rated_alternatives(spark: SparkSession, tables_dir: str, min_ratings: int = 10) -> DataFrame:
    """For each rated product, its best-rated linked product, if that has ``min_ratings`` and a higher mean.

    Linked products are those that any catalogue entry of the product lists as also bought or also viewed.
    """
    means = product_mean_ratings(spark, tables_dir).where(F.col("n_ratings") > 0)
    nothing = F.array().cast("array<string>")
    listed = F.array_union(F.coalesce("also_buy", nothing), F.coalesce("also_viewed", nothing))
    links = (read_table(spark, tables_dir, "product_meta").where(F.col("asin").isNotNull())
             .select(F.col("asin").alias("item"), F.explode(listed).alias("alternative_item")).distinct())
    others = means.where(F.col("n_ratings") >= min_ratings).select(
        F.col("item").alias("alternative_item"), F.col("mean_rating").alias("alternative_mean_rating"))
    better = (links.join(others, "alternative_item").join(means.select("item", "mean_rating"), "item")
              .where(F.col("alternative_mean_rating") > F.col("mean_rating")))
    best = F.min(F.struct((-F.col("alternative_mean_rating")).alias("order"), "alternative_item", "alternative_mean_rating"))
    return (better.groupBy("item", "mean_rating").agg(best.alias("best"))
            .select("item", "mean_rating", "best.alternative_item", "best.alternative_mean_rating"))


PRODUCT_MEAN_RATING_SQL = """SELECT count(rating) AS n_ratings, avg(rating) AS mean_rating FROM product_ratings"""

PRODUCT_MEAN_RATINGS_SQL = """SELECT item, count(rating) AS n_ratings, avg(rating) AS mean_rating
FROM product_ratings GROUP BY item"""

FASHION_LOWEST_RATED_EXPORT_SQL = """WITH low AS (
  SELECT DISTINCT r.rating, m.title FROM product_ratings r JOIN product_meta m ON r.item = m.asin
  WHERE r.rating < 3.0 AND m.asin <> '' AND (m.title IS NULL OR m.title <> '')),
top AS (SELECT rating, title FROM low ORDER BY rating, title COLLATE "C" NULLS LAST LIMIT 10)
SELECT CAST(row_number() OVER (ORDER BY rating, title COLLATE "C" NULLS LAST) AS INTEGER) AS position,
       rating, title, (SELECT avg(rating) FROM product_ratings) AS mean_rating
FROM top"""

LOWEST_RATED_PRODUCTS_BY_MEAN_SQL = """WITH m AS (
  SELECT item, count(rating) AS n_ratings, avg(rating) AS mean_rating FROM product_ratings GROUP BY item HAVING count(rating) >= 10),
t AS (SELECT asin AS item, min(title COLLATE "C") AS title FROM product_meta WHERE asin <> '' AND (title IS NULL OR title <> '') GROUP BY asin)
SELECT CAST(row_number() OVER (ORDER BY mean_rating, item) AS INTEGER) AS position, item, title, n_ratings, mean_rating
FROM m JOIN t USING (item) ORDER BY mean_rating, item LIMIT 10"""

BETTER_RATED_ALTERNATIVES_SQL = """WITH m AS (
  SELECT item, count(rating) AS n, avg(rating) AS mean FROM product_ratings GROUP BY item HAVING count(rating) > 0),
links AS (SELECT DISTINCT asin AS item, code FROM (
  SELECT asin, unnest(also_buy) AS code FROM product_meta UNION ALL SELECT asin, unnest(also_viewed) FROM product_meta)),
ranked AS (SELECT a.item, a.mean, b.item AS other, b.mean AS other_mean,
                  row_number() OVER (PARTITION BY a.item ORDER BY b.mean DESC, b.item) AS k
           FROM links JOIN m a ON a.item = links.item JOIN m b ON b.item = links.code WHERE b.n >= 10 AND b.mean > a.mean)
SELECT item, mean AS mean_rating, other AS alternative_item, other_mean AS alternative_mean_rating FROM ranked WHERE k = 1"""

SIMILAR_PRODUCTS_SQL = """WITH m AS (
  SELECT "user", item, avg(rating) AS r FROM product_ratings WHERE rating IS NOT NULL GROUP BY "user", item),
t AS (SELECT "user", r AS t FROM m WHERE item = 'B0002F8DFG'),
dots AS (SELECT m.item, sum(m.r * t.t) AS dot FROM m JOIN t USING ("user") WHERE m.item <> 'B0002F8DFG' GROUP BY m.item),
norms AS (SELECT item, sqrt(sum(r * r)) AS n FROM m GROUP BY item),
s AS (SELECT dots.item, round(dot / (norms.n * (SELECT sqrt(sum(t * t)) FROM t)), 12) AS similarity
      FROM dots JOIN norms USING (item))
SELECT CAST(row_number() OVER (ORDER BY similarity DESC, item) AS INTEGER) AS position, item, similarity
FROM s ORDER BY similarity DESC, item LIMIT 10"""
