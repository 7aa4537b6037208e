"""Film catalogue and rating analyses: per-film and per-genre statistics, leaderboards, similarity.

Genre tokens come from splitting ``movies.genres`` on ``|`` and are kept as stored. Ratings are
aggregated per film *before* they meet the catalogue, so the exploded genre rows join one row per
film instead of every rating; ratings of films missing from the catalogue drop out at that join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian.functions.tags import split_tokens
from meridian.operators.ranking import rank_in_group, top_k, top_n_per_group
from meridian.operators.similarity import interaction_matrix, similar_to_target
from meridian.session import materialize
from meridian.sources.tables import read_table

CHOSEN_GENRES = ("Animation", "Romance", "Documentary")
MIN_RATINGS_EXCLUSIVE = 10
TARGET_MOVIE = 589
K = 10


def genre_tags(movies: DataFrame) -> DataFrame:
    """One row per (movie_id, genre) token occurrence; a null genres value gives no row."""
    return movies.select("movie_id", F.explode(split_tokens("genres")).alias("genre"))


def movie_stats(ratings: DataFrame) -> DataFrame:
    """Per film: number of rating rows and their mean (a partial aggregation before the shuffle)."""
    return ratings.groupBy("movie_id").agg(F.count(F.lit(1)).alias("num_ratings"),
                                           F.avg("rating").alias("average_rating"))


def genre_movie_stats_of(movies: DataFrame, ratings: DataFrame, genres: Sequence[str] = CHOSEN_GENRES,
                         min_exclusive: int = MIN_RATINGS_EXCLUSIVE) -> DataFrame:
    # A film that lists a genre twice still stands once on its boards.
    tags = (movies.select("movie_id", "title", F.explode(F.array_distinct(split_tokens("genres"))).alias("genre"))
            .where(F.col("genre").isin(list(genres))))
    stats = movie_stats(ratings).where(F.col("num_ratings") > min_exclusive)
    return tags.join(stats, "movie_id").select("genre", "movie_id", "title", "num_ratings", "average_rating")


def _inputs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, tables_dir, "movies"), read_table(spark, tables_dir, "movie_ratings")


def movie_mean_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per film id in the ratings (catalogued or not): rating rows and mean rating."""
    ratings = read_table(spark, tables_dir, "movie_ratings")
    return ratings.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n_ratings"), F.avg("rating").alias("mean_rating"))


def movie_genre_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per genre token of each film."""
    return genre_tags(read_table(spark, tables_dir, "movies"))


def genre_movie_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Films per genre token (token occurrences), largest first."""
    tags = genre_tags(read_table(spark, tables_dir, "movies"))
    return tags.groupBy("genre").agg(F.count(F.lit(1)).alias("n_movies")).orderBy(F.col("n_movies").desc(), "genre")


def selected_genre_counts(spark: SparkSession, tables_dir: str, genres: Sequence[str] = CHOSEN_GENRES) -> DataFrame:
    """Films in each chosen genre; a genre without films gives no row."""
    tags = genre_tags(read_table(spark, tables_dir, "movies")).where(F.col("genre").isin(list(genres)))
    return tags.groupBy("genre").agg(F.count(F.lit(1)).alias("n_movies"))


def genre_movie_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rating count and mean per (chosen genre, film) for films with more than ten ratings."""
    return genre_movie_stats_of(*_inputs(spark, tables_dir))


def _board(spark, tables_dir, metric: str, descending: bool, out: str) -> DataFrame:
    stats = genre_movie_stats_of(*_inputs(spark, tables_dir))
    board = top_n_per_group(stats, ["genre"], metric, K, descending=descending, tie_break=["movie_id"])
    return board.select("genre", "position", "movie_id", "title", F.col(metric).alias(out))


def most_rated_by_genre(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per chosen genre, the ten films with the most ratings."""
    return _board(spark, tables_dir, "num_ratings", True, "num_ratings")


def least_rated_by_genre(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per chosen genre, the ten eligible films with the fewest ratings."""
    return _board(spark, tables_dir, "num_ratings", False, "num_ratings")


def best_rated_by_genre(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per chosen genre, the ten eligible films with the highest mean rating."""
    return _board(spark, tables_dir, "average_rating", True, "average_rating")


def worst_rated_by_genre(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per chosen genre, the ten eligible films with the lowest mean rating."""
    return _board(spark, tables_dir, "average_rating", False, "average_rating")


def genre_rating_ranks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank with gaps of every eligible film in its genre, by rating count and by mean rating."""
    stats = materialize(genre_movie_stats_of(*_inputs(spark, tables_dir)))
    ranked = rank_in_group(stats, ["genre"], "num_ratings", True, "rank_most")
    ranked = rank_in_group(ranked, ["genre"], "average_rating", True, "rank_best")
    return ranked.select("genre", "movie_id", "num_ratings", "average_rating", "rank_most", "rank_best")


def genre_mean_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rating rows and mean rating per genre over all films (a rating counts once per token)."""
    movies, ratings = _inputs(spark, tables_dir)
    per_movie = ratings.groupBy("movie_id").agg(F.count(F.lit(1)).alias("_n"), F.sum("rating").alias("_s"))
    joined = genre_tags(movies).join(per_movie, "movie_id")
    return joined.groupBy("genre").agg(F.sum("_n").alias("n_ratings"), (F.sum("_s") / F.sum("_n")).alias("mean_rating"))


def genre_leaderboard_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Films per genre, then most, least, best and worst rated boards for the chosen genres."""
    movies, ratings = _inputs(spark, tables_dir)
    counts = (genre_tags(movies).groupBy("genre").agg(F.count(F.lit(1)).cast("double").alias("value"))
              .select(F.lit("genre_count").alias("board"), "genre", F.lit(None).cast("int").alias("position"),
                      F.lit(None).cast("bigint").alias("movie_id"), F.lit(None).cast("string").alias("title"), "value"))
    stats = genre_movie_stats_of(movies, ratings)
    boards = [counts]
    for board, metric, descending in (("most_rated", "num_ratings", True), ("least_rated", "num_ratings", False),
                                      ("best_rated", "average_rating", True),
                                      ("worst_rated", "average_rating", False)):
        top = top_n_per_group(stats, ["genre"], metric, K, descending=descending, tie_break=["movie_id"])
        boards.append(top.select(F.lit(board).alias("board"), "genre", "position", "movie_id", "title",
                                 F.col(metric).cast("double").alias("value")))
    out = boards[0]
    for b in boards[1:]:
        out = out.unionByName(b)
    return out


def similar_movies(spark: SparkSession, tables_dir: str, target: int = TARGET_MOVIE, k: int = K) -> DataFrame:
    """The k catalogued films most cosine-similar to ``target`` over per-user mean ratings."""
    movies, ratings = _inputs(spark, tables_dir)
    matrix = interaction_matrix(ratings, "user_id", "movie_id", "rating")
    sims = similar_to_target(matrix, "user_id", "movie_id", "rating", target)
    sims = sims.join(movies.select("movie_id", "title"), "movie_id")
    return top_k(sims, "similarity", k, descending=True, tie_break=["movie_id"]).select(
        "position", "movie_id", "title", "similarity")


def movie_mean_similarity_report(spark: SparkSession, tables_dir: str, target: int = TARGET_MOVIE) -> DataFrame:
    """Cosine of each film's one-number mean-rating vector against one rating of ``target``.

    Both vectors have a single element, so the score is 1.0 whenever both numbers are positive.
    The target's number is its earliest rating row (by time, then user).
    """
    movies, ratings = _inputs(spark, tables_dir)
    means = ratings.groupBy("movie_id").agg(F.avg("rating").alias("_m"))
    probe = ratings.where(F.col("movie_id") == target).agg(
        F.min_by("rating", F.struct("unix_time", "user_id"))).scalar()
    sim = F.try_divide(F.col("_m") * probe, F.abs(F.col("_m")) * F.abs(probe))
    return (means.join(movies.select("movie_id", "title"), "movie_id").where(probe.isNotNull())
            .select("movie_id", "title", sim.alias("similarity")))


def movie_year_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Films, rating rows and mean rating per release year, the year read from a trailing "(yyyy)".

    Films without a year in the title form the null-year group. Ratings are aggregated per film
    before the join, and ratings of uncatalogued films are ignored.
    """
    movies, ratings = _inputs(spark, tables_dir)
    year = F.regexp_extract("title", r"\((\d{4})\)\s*$", 1)
    films = movies.select("movie_id", F.when(year != "", year.cast("int")).alias("year"))
    per_movie = ratings.groupBy("movie_id").agg(F.count(F.lit(1)).alias("_n"), F.sum("rating").alias("_s"))
    joined = films.join(per_movie, "movie_id", "left")
    return joined.groupBy("year").agg(
        F.count(F.lit(1)).alias("n_movies"),
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("n_ratings"),
        F.try_divide(F.sum("_s"), F.sum("_n")).alias("mean_rating"))


_STATS_SQL = """tags AS (SELECT movie_id, unnest(list_distinct(string_split(genres, '|'))) AS genre FROM movies),
stats AS (SELECT movie_id, count(*) AS num_ratings, avg(rating) AS average_rating FROM movie_ratings GROUP BY movie_id),
gs AS (SELECT t.genre, t.movie_id, m.title, s.num_ratings, s.average_rating
       FROM tags t JOIN stats s USING (movie_id) JOIN movies m USING (movie_id)
       WHERE t.genre IN ('Animation', 'Romance', 'Documentary') AND s.num_ratings > 10)"""


def _board_sql(metric: str, direction: str) -> str:
    return f"""WITH {_STATS_SQL},
b AS (SELECT genre, CAST(row_number() OVER (PARTITION BY genre ORDER BY {metric} {direction}, movie_id) AS INTEGER)
             AS position, movie_id, title, {metric} FROM gs)
SELECT genre, position, movie_id, title, {metric} FROM b WHERE position <= 10"""


MOVIE_MEAN_RATINGS_SQL = """SELECT movie_id, count(*) AS n_ratings, avg(rating) AS mean_rating
FROM movie_ratings GROUP BY movie_id"""

MOVIE_GENRE_TAGS_SQL = """SELECT movie_id, unnest(string_split(genres, '|')) AS genre FROM movies"""

GENRE_MOVIE_COUNTS_SQL = """SELECT genre, count(*) AS n_movies FROM
(SELECT unnest(string_split(genres, '|')) AS genre FROM movies) GROUP BY genre"""

SELECTED_GENRE_COUNTS_SQL = """SELECT genre, count(*) AS n_movies FROM
(SELECT unnest(string_split(genres, '|')) AS genre FROM movies)
WHERE genre IN ('Animation', 'Romance', 'Documentary') GROUP BY genre"""

GENRE_MOVIE_STATS_SQL = f"""WITH {_STATS_SQL} SELECT genre, movie_id, title, num_ratings, average_rating FROM gs"""

MOST_RATED_BY_GENRE_SQL = _board_sql("num_ratings", "DESC")
LEAST_RATED_BY_GENRE_SQL = _board_sql("num_ratings", "ASC")
BEST_RATED_BY_GENRE_SQL = _board_sql("average_rating", "DESC")
WORST_RATED_BY_GENRE_SQL = _board_sql("average_rating", "ASC")

GENRE_RATING_RANKS_SQL = f"""WITH {_STATS_SQL}
SELECT genre, movie_id, num_ratings, average_rating,
       CAST(rank() OVER (PARTITION BY genre ORDER BY num_ratings DESC) AS INTEGER) AS rank_most,
       CAST(rank() OVER (PARTITION BY genre ORDER BY average_rating DESC) AS INTEGER) AS rank_best
FROM gs"""

GENRE_MEAN_RATINGS_SQL = """WITH tags AS (SELECT movie_id, unnest(string_split(genres, '|')) AS genre FROM movies)
SELECT genre, count(*) AS n_ratings, avg(rating) AS mean_rating
FROM tags JOIN movie_ratings USING (movie_id) GROUP BY genre"""

GENRE_LEADERBOARD_REPORT_SQL = f"""WITH {_STATS_SQL},
counts AS (SELECT 'genre_count' AS board, genre, CAST(NULL AS INTEGER) AS position, CAST(NULL AS BIGINT) AS movie_id,
                  CAST(NULL AS VARCHAR) AS title, CAST(count(*) AS DOUBLE) AS value FROM tags GROUP BY genre),
boards AS (
  SELECT 'most_rated' AS board, genre, CAST(row_number() OVER (PARTITION BY genre ORDER BY num_ratings DESC, movie_id)
         AS INTEGER) AS position, movie_id, title, CAST(num_ratings AS DOUBLE) AS value FROM gs
  UNION ALL
  SELECT 'least_rated', genre, CAST(row_number() OVER (PARTITION BY genre ORDER BY num_ratings ASC, movie_id) AS INTEGER),
         movie_id, title, CAST(num_ratings AS DOUBLE) FROM gs
  UNION ALL
  SELECT 'best_rated', genre, CAST(row_number() OVER (PARTITION BY genre ORDER BY average_rating DESC, movie_id)
         AS INTEGER), movie_id, title, average_rating FROM gs
  UNION ALL
  SELECT 'worst_rated', genre, CAST(row_number() OVER (PARTITION BY genre ORDER BY average_rating ASC, movie_id)
         AS INTEGER), movie_id, title, average_rating FROM gs)
SELECT * FROM counts UNION ALL SELECT * FROM boards WHERE position <= 10"""

SIMILAR_MOVIES_SQL = """WITH m AS (SELECT user_id, movie_id, avg(rating) AS r FROM movie_ratings GROUP BY user_id, movie_id),
t AS (SELECT user_id, r AS t FROM m WHERE movie_id = 589),
dots AS (SELECT m.movie_id, sum(m.r * t.t) AS dot FROM m JOIN t USING (user_id) WHERE m.movie_id <> 589
         GROUP BY m.movie_id),
norms AS (SELECT movie_id, sqrt(sum(r * r)) AS n FROM m GROUP BY movie_id),
s AS (SELECT dots.movie_id, mv.title, round(dot / (norms.n * (SELECT sqrt(sum(t * t)) FROM t)), 12) AS similarity
      FROM dots JOIN norms USING (movie_id) JOIN movies mv ON mv.movie_id = dots.movie_id)
SELECT CAST(row_number() OVER (ORDER BY similarity DESC, movie_id) AS INTEGER) AS position, movie_id, title, similarity
FROM s ORDER BY similarity DESC, movie_id LIMIT 10"""

MOVIE_MEAN_SIMILARITY_REPORT_SQL = """WITH means AS (SELECT movie_id, avg(rating) AS m FROM movie_ratings GROUP BY movie_id),
t AS (SELECT rating AS t FROM movie_ratings WHERE movie_id = 589 ORDER BY unix_time, user_id LIMIT 1)
SELECT means.movie_id, mv.title, (m * t) / (abs(m) * abs(t)) AS similarity
FROM means JOIN movies mv USING (movie_id), t"""

MOVIE_YEAR_STATS_SQL = """WITH films AS (
  SELECT movie_id, CAST(nullif(regexp_extract(title, '\\((\\d{4})\\)\\s*$', 1), '') AS INTEGER) AS year FROM movies),
per_movie AS (SELECT movie_id, count(*) AS n, sum(rating) AS s FROM movie_ratings GROUP BY movie_id)
SELECT year, count(*) AS n_movies, CAST(coalesce(sum(n), 0) AS BIGINT) AS n_ratings, sum(s) / sum(n) AS mean_rating
FROM films LEFT JOIN per_movie USING (movie_id) GROUP BY year"""
