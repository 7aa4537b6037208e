"""Running counts, means and last places, kept up to date as rows arrive.

Each function reads its input table as a stream (files arriving in a folder, or one file), brings
the output table up to date with everything that has arrived, and returns the current table. A
second call with the same source resumes from the saved progress and reads only new files. If files
already read were replaced or removed, it starts again from the files present.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian.operators.polygons import ZoneIndex, zones_from_taxi_table
from meridian.plans.trips import trip_ends
from meridian.plans.zones import ZONE_TRAFFIC_REPORT_SQL, position_zones, with_zone
from meridian.sources.tables import read_table, stream_table, table_path
from meridian.streaming.running import running_table, state_folder


def movie_rating_stats_from(spark: SparkSession, ratings_source: str, folder: str | None = None,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    folder = folder or state_folder(spark, "movie_rating_stats", ratings_source)
    stream = stream_table(spark, ratings_source, max_files_per_trigger)
    return running_table(spark, ratings_source, stream, folder, [F.col("movie_id")],
                         [F.count(F.lit(1)).alias("n_ratings"), F.avg("rating").alias("mean_rating")])


def station_daily_counts_from(spark: SparkSession, trips_source: str, folder: str | None = None,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    folder = folder or state_folder(spark, "station_daily_counts", trips_source)
    stream = stream_table(spark, trips_source, max_files_per_trigger)
    return running_table(spark, trips_source, stream, folder,
                         [F.col("start_station_id").alias("station_id"), F.to_date("start_time").alias("day")],
                         [F.count(F.lit(1)).alias("starts")])


def zone_traffic_from(spark: SparkSession, trips_source: str, zones: DataFrame, folder: str | None = None,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Trips per (side, station position) run on; the few positions get their zone from the zones of today."""
    folder = folder or state_folder(spark, "zone_traffic", trips_source)
    ends = trip_ends(stream_table(spark, trips_source, max_files_per_trigger))
    positions = running_table(spark, trips_source, ends, folder,
                              [F.col(c) for c in ("side", "station_id", "latitude", "longitude")],
                              [F.count(F.lit(1)).alias("trips")])
    lookup = position_zones(positions, ZoneIndex(zones))
    return with_zone(positions, lookup, "station_id", "latitude", "longitude", "zone", None).groupBy("zone").agg(
        F.sum(F.when(F.col("side") == "start", F.col("trips")).otherwise(0)).alias("starts"),
        F.sum(F.when(F.col("side") == "end", F.col("trips")).otherwise(0)).alias("ends"),
    ).withColumn("total", F.col("starts") + F.col("ends"))


def bike_locations_from(spark: SparkSession, trips_source: str, folder: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    folder = folder or state_folder(spark, "bike_locations", trips_source)
    stream = stream_table(spark, trips_source, max_files_per_trigger)
    # Structs compare field by field, nulls lowest, so the greatest one is the trip that ended last.
    parked = F.struct(F.col("stop_time").alias("parked_since"), "start_time", F.col("end_station_id").alias("station_id"),
                      F.col("end_station_latitude").alias("latitude"), F.col("end_station_longitude").alias("longitude"))
    latest = running_table(spark, trips_source, stream, folder, [F.col("bike_id")], [F.max(parked).alias("parked")])
    return latest.select("bike_id", *[f"parked.{c}" for c in ("parked_since", "station_id", "latitude", "longitude")])


def movie_rating_stats_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rating count and mean per film, maintained as ratings arrive."""
    return movie_rating_stats_from(spark, table_path(tables_dir, "movie_ratings"))


def station_daily_counts_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running trip starts per station and calendar date; late rows still count."""
    return station_daily_counts_from(spark, table_path(tables_dir, "bike_trips"))


def bike_locations_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each bike was last parked; a late row of an older trip never replaces a newer place."""
    return bike_locations_from(spark, table_path(tables_dir, "bike_trips"))


def zone_traffic_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zone starts, ends and totals maintained as trips arrive; zones are a fixed table."""
    zones = zones_from_taxi_table(read_table(spark, tables_dir, "taxi_zones"))
    return zone_traffic_from(spark, table_path(tables_dir, "bike_trips"), zones)


MOVIE_RATING_STATS_STREAM_SQL = """SELECT movie_id, count(*) AS n_ratings, avg(rating) AS mean_rating
FROM movie_ratings GROUP BY movie_id"""

STATION_DAILY_COUNTS_STREAM_SQL = """SELECT start_station_id AS station_id, CAST(start_time AS DATE) AS day,
count(*) AS starts FROM bike_trips GROUP BY ALL"""

BIKE_LOCATIONS_STREAM_SQL = """SELECT bike_id, stop_time AS parked_since, end_station_id AS station_id,
end_station_latitude AS latitude, end_station_longitude AS longitude FROM bike_trips
QUALIFY row_number() OVER (PARTITION BY bike_id ORDER BY stop_time DESC, start_time DESC, end_station_id DESC NULLS LAST,
end_station_latitude DESC NULLS LAST, end_station_longitude DESC NULLS LAST) = 1"""

# The stream's final table equals the batch zone traffic report.
ZONE_TRAFFIC_STREAM_SQL = ZONE_TRAFFIC_REPORT_SQL
