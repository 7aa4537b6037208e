"""Bike trip analyses: station counts and positions, distances, time parts and demand means.

Each trip has two ends. Analyses that treat starts and ends alike scan the table once and explode
every row into its two sides, so both sides share one scan and one shuffle. Here a "day" is the day
of the month (so 28 February and 28 March are one day), and a mean per active day divides rows by
the distinct days that have rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian.functions.geo import haversine_m
from meridian.functions.time import day_part, day_part_index
from meridian.operators.aggregates import distance_summary, mean_per_active_period
from meridian.plans._sql import DAY_PART_SQL, haversine_sql
from meridian.session import materialize
from meridian.sources.tables import read_table

SIDE_COLUMNS = {
    "start": ("start_station_id", "start_station_latitude", "start_station_longitude", "start_time"),
    "end": ("end_station_id", "end_station_latitude", "end_station_longitude", "stop_time"),
}
WEEKDAYS = (("Wednesday", 4), ("Sunday", 1))  # Spark's dayofweek: 1 = Sunday ... 7 = Saturday.


def trip_ends(trips: DataFrame) -> DataFrame:
    """Two rows per trip: side, station_id, latitude, longitude and time of that end."""
    ends = [F.struct(F.lit(side).alias("side"), F.col(i).alias("station_id"), F.col(la).alias("latitude"),
                     F.col(lo).alias("longitude"), F.col(t).alias("time"))
            for side, (i, la, lo, t) in SIDE_COLUMNS.items()]
    return trips.select(F.explode(F.array(*ends)).alias("e")).select("e.*")


def station_trip_counts_of(trips: DataFrame) -> DataFrame:
    return (trip_ends(trips).groupBy("side", "station_id", "latitude", "longitude")
            .agg(F.count(F.lit(1)).alias("trips")))


def distances(trips: DataFrame) -> DataFrame:
    """Trips between two different, known stations with their haversine distance in metres."""
    between = trips.where(F.col("start_station_id") != F.col("end_station_id"))
    return between.withColumn("distance_m", haversine_m("start_station_latitude", "start_station_longitude",
                                                        "end_station_latitude", "end_station_longitude"))


def daypart_means_of(trips: DataFrame) -> DataFrame:
    # One scan: rows per (side, station, part, day, position), kept in the checkpoint folder. Its size
    # is bounded by stations x parts x days x positions, however many trips there are.
    ends = trip_ends(trips)
    cells = materialize(ends.groupBy("side", "station_id", day_part(F.hour("time")).alias("day_part"),
                                     F.dayofmonth("time").alias("day"), "latitude", "longitude")
                        .agg(F.count(F.lit(1)).alias("n")))
    per_day = cells.groupBy("side", "station_id", "day_part", "day").agg(F.sum("n").alias("n"))
    means = per_day.groupBy("side", "station_id", "day_part").agg(
        (F.sum("n") / F.count("day")).alias("mean_trips"))
    positions = (cells.where(F.col("station_id").isNotNull())
                 .select("side", "station_id", "latitude", "longitude").distinct())
    return (means.join(positions, ["side", "station_id"], "left")
            .select("side", "station_id", "day_part", "mean_trips", "latitude", "longitude"))


def station_trip_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips per (side, station id, latitude, longitude); nulls form their own group."""
    return station_trip_counts_of(read_table(spark, tables_dir, "bike_trips"))


def station_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct (station, latitude, longitude) over both trip ends, with how many ends show it."""
    ends = trip_ends(read_table(spark, tables_dir, "bike_trips")).where(F.col("station_id").isNotNull())
    return ends.groupBy("station_id", "latitude", "longitude").agg(F.count(F.lit(1)).alias("n_trip_ends"))


def trip_distances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Metres between the end stations of every trip whose stations differ."""
    d = distances(read_table(spark, tables_dir, "bike_trips"))
    return d.select("start_time", "bike_id", "start_station_id", "end_station_id", "distance_m")


def trip_time_parts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Day of month, hour, weekday (1 = Sunday) and day part of each trip's start and stop."""
    trips = read_table(spark, tables_dir, "bike_trips")
    st, sp = F.col("start_time"), F.col("stop_time")
    return trips.select(
        "start_time", "stop_time", "bike_id",
        F.dayofmonth(st).alias("start_day"), F.dayofmonth(sp).alias("stop_day"),
        F.hour(st).alias("start_hour"), F.hour(sp).alias("stop_hour"), F.dayofweek(st).alias("start_weekday"),
        day_part(F.hour(st)).alias("start_day_part"), day_part(F.hour(sp)).alias("stop_day_part"))


def station_daily_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean starts and mean ends per active day for stations with both."""
    ends = trip_ends(read_table(spark, tables_dir, "bike_trips")).where(F.col("station_id").isNotNull())
    means = mean_per_active_period(ends, ["side", "station_id"], F.dayofmonth("time"))
    starts = means.where(F.col("side") == "start").select("station_id", F.col("mean_trips").alias("mean_starts"))
    finish = means.where(F.col("side") == "end").select("station_id", F.col("mean_trips").alias("mean_ends"))
    return starts.join(finish, "station_id")


def station_daypart_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean trips per active day per (side, station, day part), repeated for each station position."""
    return daypart_means_of(read_table(spark, tables_dir, "bike_trips"))


def station_weekday_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean starts and ends per station and day part, on Wednesdays and on Sundays.

    Days are chosen by start time for both sides; ends are bucketed by stop time.
    """
    trips = read_table(spark, tables_dir, "bike_trips")
    dow = F.dayofweek("start_time")
    weekday = None
    for name, number in WEEKDAYS:
        weekday = F.when(dow == number, F.lit(name)) if weekday is None else weekday.when(dow == number, F.lit(name))
    kept = trips.withColumn("weekday", weekday).where(F.col("weekday").isNotNull())
    ends = kept.select("weekday", F.explode(F.array(
        F.struct(F.lit("start").alias("side"), F.col("start_station_id").alias("station_id"),
                 F.col("start_time").alias("time")),
        F.struct(F.lit("end").alias("side"), F.col("end_station_id").alias("station_id"),
                 F.col("stop_time").alias("time")))).alias("e")).select("weekday", "e.*")
    ends = ends.where(F.col("station_id").isNotNull()).withColumn("day_part", day_part(F.hour("time")))
    means = mean_per_active_period(ends, ["weekday", "side", "station_id", "day_part"], F.dayofmonth("time"))
    keys = ["weekday", "station_id", "day_part"]
    starts = means.where(F.col("side") == "start").select(*keys, F.col("mean_trips").alias("mean_starts"))
    finish = means.where(F.col("side") == "end").select(*keys, F.col("mean_trips").alias("mean_ends"))
    return starts.join(finish, keys)


def heatmap_frames(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One frame per day part of start positions weighted by mean starts, with the map centre."""
    means = daypart_means_of(read_table(spark, tables_dir, "bike_trips"))
    rows = means.where((F.col("side") == "start") & F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
                       & F.col("day_part").isNotNull())
    centre = rows.agg(F.struct(F.avg("latitude").alias("lat"), F.avg("longitude").alias("lon"))).scalar()
    return rows.select(
        day_part_index("day_part").cast("int").alias("frame_index"), "day_part", "latitude", "longitude",
        F.col("mean_trips").alias("weight"), centre.getField("lat").alias("centre_lat"),
        centre.getField("lon").alias("centre_lon"))


def trip_distance_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, maximum, mean, sample deviation and approximate median of trip distance in metres."""
    d = distances(read_table(spark, tables_dir, "bike_trips")).where(F.col("distance_m").isNotNull())
    return distance_summary(d, "distance_m").select("n_trips", "max_m", "mean_m", "stddev_m", "median_m")


def trip_duration_by_user_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips, mean and maximum duration in seconds, and share of round trips, per rider type."""
    trips = read_table(spark, tables_dir, "bike_trips")
    round_trip = (F.col("start_station_id") == F.col("end_station_id")).cast("int")
    return trips.groupBy("user_type").agg(
        F.count(F.lit(1)).alias("n_trips"), F.avg("trip_duration").alias("mean_duration_s"),
        F.max("trip_duration").alias("max_duration_s"),
        (F.sum(F.coalesce(round_trip, F.lit(0))) / F.count(F.lit(1))).alias("round_trip_share"))


_ENDS_SQL = """ends AS (
  SELECT 'start' AS side, start_station_id AS station_id, start_station_latitude AS latitude,
         start_station_longitude AS longitude, start_time AS t FROM bike_trips
  UNION ALL
  SELECT 'end', end_station_id, end_station_latitude, end_station_longitude, stop_time FROM bike_trips)"""

_DIST_SQL = f"""{haversine_sql('start_station_latitude', 'start_station_longitude', 'end_station_latitude',
                               'end_station_longitude')} * 1000.0"""

_DAYPART_SQL = f"""{_ENDS_SQL},
means AS (SELECT side, station_id, {DAY_PART_SQL.format(h='hour(t)')} AS day_part,
                 count(*) * 1.0 / count(DISTINCT dayofmonth(t)) AS mean_trips
          FROM ends GROUP BY ALL),
pos AS (SELECT DISTINCT side, station_id, latitude, longitude FROM ends WHERE station_id IS NOT NULL),
dp AS (SELECT m.side, m.station_id, m.day_part, m.mean_trips, p.latitude, p.longitude
       FROM means m LEFT JOIN pos p ON p.side = m.side AND p.station_id = m.station_id)"""

STATION_TRIP_COUNTS_SQL = f"""WITH {_ENDS_SQL}
SELECT side, station_id, latitude, longitude, count(*) AS trips FROM ends GROUP BY ALL"""

STATION_POSITIONS_SQL = f"""WITH {_ENDS_SQL}
SELECT station_id, latitude, longitude, count(*) AS n_trip_ends FROM ends WHERE station_id IS NOT NULL GROUP BY ALL"""

TRIP_DISTANCES_SQL = f"""SELECT start_time, bike_id, start_station_id, end_station_id, {_DIST_SQL} AS distance_m
FROM bike_trips WHERE start_station_id <> end_station_id"""

TRIP_TIME_PARTS_SQL = f"""SELECT start_time, stop_time, bike_id,
  CAST(dayofmonth(start_time) AS INTEGER) AS start_day, CAST(dayofmonth(stop_time) AS INTEGER) AS stop_day,
  CAST(hour(start_time) AS INTEGER) AS start_hour, CAST(hour(stop_time) AS INTEGER) AS stop_hour,
  CAST(dayofweek(start_time) + 1 AS INTEGER) AS start_weekday,
  {DAY_PART_SQL.format(h='hour(start_time)')} AS start_day_part, {DAY_PART_SQL.format(h='hour(stop_time)')} AS stop_day_part
FROM bike_trips"""

STATION_DAILY_MEANS_SQL = f"""WITH {_ENDS_SQL},
m AS (SELECT side, station_id, count(*) * 1.0 / count(DISTINCT dayofmonth(t)) AS mean_trips
      FROM ends WHERE station_id IS NOT NULL GROUP BY ALL)
SELECT s.station_id, s.mean_trips AS mean_starts, e.mean_trips AS mean_ends
FROM m s JOIN m e ON s.station_id = e.station_id AND s.side = 'start' AND e.side = 'end'"""

STATION_DAYPART_MEANS_SQL = f"""WITH {_DAYPART_SQL} SELECT * FROM dp"""

STATION_WEEKDAY_PROFILE_SQL = f"""WITH k AS (
  SELECT CASE dayofweek(start_time) WHEN 3 THEN 'Wednesday' WHEN 0 THEN 'Sunday' END AS weekday, *
  FROM bike_trips WHERE dayofweek(start_time) IN (0, 3)),
s AS (SELECT weekday, start_station_id AS station_id, {DAY_PART_SQL.format(h='hour(start_time)')} AS day_part,
             count(*) * 1.0 / count(DISTINCT dayofmonth(start_time)) AS mean_starts
      FROM k WHERE start_station_id IS NOT NULL GROUP BY ALL),
e AS (SELECT weekday, end_station_id AS station_id, {DAY_PART_SQL.format(h='hour(stop_time)')} AS day_part,
             count(*) * 1.0 / count(DISTINCT dayofmonth(stop_time)) AS mean_ends
      FROM k WHERE end_station_id IS NOT NULL GROUP BY ALL)
SELECT weekday, station_id, day_part, mean_starts, mean_ends FROM s JOIN e USING (weekday, station_id, day_part)"""

HEATMAP_FRAMES_SQL = f"""WITH {_DAYPART_SQL},
r AS (SELECT * FROM dp WHERE side = 'start' AND latitude IS NOT NULL AND longitude IS NOT NULL AND day_part IS NOT NULL)
SELECT CAST(CASE day_part WHEN 'morning' THEN 0 WHEN 'afternoon' THEN 1 WHEN 'evening' THEN 2 ELSE 3 END AS INTEGER)
       AS frame_index, day_part, latitude, longitude, mean_trips AS weight,
       (SELECT avg(latitude) FROM r) AS centre_lat, (SELECT avg(longitude) FROM r) AS centre_lon
FROM r"""

TRIP_DURATION_BY_USER_TYPE_SQL = """SELECT user_type, count(*) AS n_trips, avg(trip_duration) AS mean_duration_s,
  max(trip_duration) AS max_duration_s,
  sum(CASE WHEN start_station_id = end_station_id THEN 1 ELSE 0 END) * 1.0 / count(*) AS round_trip_share
FROM bike_trips GROUP BY user_type"""
