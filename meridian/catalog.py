"""Every analysis by name, with an equivalent SQL statement where SQL can state the result.

Each analysis is a function of ``(spark, tables_dir)`` returning a DataFrame. The equivalent SQL is
DuckDB SQL over the same tables registered as views under their names; tests compare the two.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from meridian.plans import catalogue, eateries, fleet, loading, movies, products, recommend, trips, zones
from meridian.streaming import queries as streams

_MODULES = {
    eateries: ["nearest_eateries", "eatery_pair_distances", "closest_eatery_pairs", "farthest_eatery_pairs",
               "eatery_proximity_report", "eatery_chain_counts", "eatery_clusters"],
    products: ["product_mean_rating", "product_mean_ratings", "similar_products", "fashion_lowest_rated_export",
               "lowest_rated_products_by_mean", "better_rated_alternatives"],
    movies: ["movie_mean_ratings", "similar_movies", "movie_genre_tags", "genre_movie_counts",
             "selected_genre_counts", "genre_movie_stats", "most_rated_by_genre", "least_rated_by_genre",
             "best_rated_by_genre", "worst_rated_by_genre", "genre_rating_ranks", "genre_mean_ratings",
             "genre_leaderboard_report", "movie_mean_similarity_report", "movie_year_stats"],
    recommend: ["rating_split", "user_movie_matrix", "user_mean_ratings", "mean_baseline_predictions",
                "user_cosine_similarity", "user_neighbours", "user_cf_predictions", "baseline_cf_evaluation", "als_predictions",
                "als_grid_scores", "als_tuning_evaluation", "recommender_comparison", "top_movie_recommendations",
                "recommendation_list_evaluation"],
    trips: ["station_trip_counts", "station_positions", "trip_distances", "trip_time_parts",
            "station_daily_means", "station_daypart_means", "station_weekday_profile", "heatmap_frames",
            "trip_distance_report", "trip_duration_by_user_type"],
    fleet: ["bike_relocation_flows", "station_rebalancing_report", "station_demand_forecast", "station_demand_groups"],
    loading: ["trip_table_load"],
    catalogue: ["product_catalogue"],
    zones: ["zone_features", "station_zone_assignment", "zone_side_counts", "zone_traffic_report",
            "zone_choropleth_data", "zone_pair_flows", "zone_hourly_flows", "zone_daypart_means", "zone_distance_stats"],
    streams: ["station_daily_counts_stream", "zone_traffic_stream", "movie_rating_stats_stream",
              "bike_locations_stream"],
}

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: getattr(module, name) for module, names in _MODULES.items() for name in names
}

EQUIVALENT_SQL: dict[str, str] = {
    name: getattr(module, f"{name.upper()}_SQL")
    for module, names in _MODULES.items() for name in names if hasattr(module, f"{name.upper()}_SQL")
}

TABLES = ("eateries", "product_ratings", "product_meta", "movies", "movie_ratings", "bike_trips", "taxi_zones")
