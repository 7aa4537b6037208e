"""Film boards, similar items and low ratings on small hand-made tables with known answers."""

from helpers import write_table

from meridian.plans import movies, products


def _films(spark, folder, films, ratings):
    write_table(spark, folder, "movies", films, "movie_id long, title string, genres string")
    rows = [(user, film, float(stars), 0) for film, given in ratings.items() for user, stars in enumerate(given)]
    write_table(spark, folder, "movie_ratings", rows, "user_id long, movie_id long, rating double, unix_time long")


def test_repeated_genre_ten_ratings_and_ties(spark, scratch):
    films = [(1, "Twice", "Romance|Romance|Drama"), (2, "Ten", "Romance"), (3, "Eleven", "Romance")]
    films += [(i, f"Tied {i}", "Animation") for i in range(20, 32)]
    _films(spark, scratch, films, {1: [5] * 12, 2: [1] * 10, 3: [2] * 11} | {i: [3] * 11 for i in range(20, 32)})
    stats = [(r.genre, r.movie_id, r.num_ratings, r.average_rating) for r in movies.genre_movie_stats(spark, scratch).collect()]
    assert sorted(r for r in stats if r[0] == "Romance") == [("Romance", 1, 12, 5.0), ("Romance", 3, 11, 2.0)]
    board = [r.movie_id for r in movies.best_rated_by_genre(spark, scratch).collect() if r.genre == "Animation"]
    assert sorted(board) == list(range(20, 30))
    assert {r.genre: r.n_movies for r in movies.genre_movie_counts(spark, scratch).collect()}["Romance"] == 4


def test_equal_scores_are_ordered_by_id(spark, scratch):
    # Films 1 to 9 have proportional ratings by the same users, so all are equally similar to the target.
    ratings = {i: [0.5 * i / 3, 0.7 * i / 3, 1.1 * i / 3] for i in range(1, 10)} | {589: [3, 1, 2]}
    _films(spark, scratch, [(i, str(i), "Drama") for i in ratings], ratings)
    assert [r.movie_id for r in movies.similar_movies(spark, scratch).orderBy("position").collect()] == list(range(1, 10))


def test_better_alternatives_and_lowest_means(spark, scratch):
    ratings = [("a", 2.0)] * 10 + [("b", 4.0)] * 10 + [("c", 5.0)] * 9 + [("d", 4.0)] * 10 + [("e", None)]
    write_table(spark, scratch, "product_ratings", ratings, "item string, rating double")
    meta = [("a", "A", ["c", "d", "a", None], ["b"]), ("b", "", ["a"], None), ("d", None, None, None), ("e", "E", ["b"], None), ("d", "D", None, None)]
    write_table(spark, scratch, "product_meta", meta, "asin string, title string, also_buy array<string>, also_viewed array<string>")
    assert [tuple(r) for r in products.better_rated_alternatives(spark, scratch).collect()] == [("a", 2.0, "b", 4.0)]
    found = products.lowest_rated_products_by_mean(spark, scratch).collect()
    assert [(r.item, r.title, r.mean_rating) for r in found] == [("a", "A", 2.0), ("d", "D", 4.0)]
