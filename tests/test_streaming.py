"""Streaming results equal the batch answer and survive restarts without double counting."""

import glob
import os
import shutil
from datetime import datetime

from pyspark.sql import functions as F

from meridian.operators.polygons import zones_from_taxi_table
from meridian.streaming.queries import (bike_locations_from, movie_rating_stats_from, station_daily_counts_from,
                                        zone_traffic_from)
from tests.conftest import data_dir
from tests.helpers import assert_same_rows


def _split_into_files(spark, table, scratch, parts):
    """Write the table as ``parts`` single-file chunks and return their paths."""
    df = spark.read.parquet(table).withColumn("_part", F.pmod(F.xxhash64(*[F.col(c) for c in
                                              spark.read.parquet(table).columns]), F.lit(parts)))
    files = []
    for p in range(parts):
        out = os.path.join(scratch, f"chunk{p}")
        df.where(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(out)
        files.append(glob.glob(os.path.join(out, "part-*.parquet"))[0])
    return files


def test_movie_stats_resume(spark, scratch):
    table = data_dir("odd") + "/movie_ratings.parquet"
    files = _split_into_files(spark, table, scratch, 4)
    source = os.path.join(scratch, "incoming")
    os.makedirs(source)
    state = os.path.join(scratch, "state")
    for f in files[:2]:
        shutil.copy(f, source)
    movie_rating_stats_from(spark, source, state, max_files_per_trigger=1)
    for f in files[2:]:
        shutil.copy(f, source)
    movie_rating_stats_from(spark, source, state, max_files_per_trigger=1)
    # A batch that wrote its output but never committed is replayed on restart: simulate that.
    commits = sorted(glob.glob(os.path.join(state, "start-000000", "checkpoint", "commits", "[0-9]*")), key=lambda p: int(os.path.basename(p)))
    last = commits[-1]
    os.remove(last)
    crc = os.path.join(os.path.dirname(last), f".{os.path.basename(last)}.crc")
    if os.path.exists(crc):
        os.remove(crc)
    result = movie_rating_stats_from(spark, source, state, max_files_per_trigger=1)
    expected = (spark.read.parquet(table).groupBy("movie_id")
                .agg(F.count(F.lit(1)).alias("n_ratings"), F.avg("rating").alias("mean_rating")))
    assert_same_rows(result.collect(), expected.collect())


def test_station_daily_counts(spark, scratch):
    table = data_dir("odd") + "/bike_trips.parquet"
    result = station_daily_counts_from(spark, table, os.path.join(scratch, "state"))
    expected = (spark.read.parquet(table).groupBy(F.col("start_station_id").alias("station_id"),
                                                  F.to_date("start_time").alias("day"))
                .agg(F.count(F.lit(1)).alias("starts")))
    assert_same_rows(result.collect(), expected.collect())


def test_zone_traffic_stream_equals_batch(spark, scratch):
    from meridian.plans.zones import zone_traffic_report
    folder = data_dir("odd")
    zones = zones_from_taxi_table(spark.read.parquet(folder + "/taxi_zones.parquet"))
    files = _split_into_files(spark, folder + "/bike_trips.parquet", scratch, 3)
    source = os.path.join(scratch, "incoming")
    os.makedirs(source)
    for f in files:
        shutil.copy(f, source)
    result = zone_traffic_from(spark, source, zones, os.path.join(scratch, "state"), max_files_per_trigger=1)
    expected = zone_traffic_report(spark, folder)
    assert_same_rows(result.select("zone", "starts", "ends", "total").collect(), expected.collect())


def test_old_versions_go_and_the_newest_complete_one_counts(spark, scratch, monkeypatch):
    from meridian.streaming import running

    monkeypatch.setattr(running, "KEPT_VERSIONS", 2)
    table = data_dir("odd") + "/movie_ratings.parquet"
    source, state = os.path.join(scratch, "incoming"), os.path.join(scratch, "state")
    os.makedirs(source)
    for f in _split_into_files(spark, table, scratch, 4):
        shutil.copy(f, source)
    movie_rating_stats_from(spark, source, state, max_files_per_trigger=1)
    versions = os.path.join(state, "start-000000", "table")
    assert len(os.listdir(versions)) == 2
    os.makedirs(os.path.join(versions, "999999999999-unfinished"))
    result = movie_rating_stats_from(spark, source, state)
    expected = (spark.read.parquet(table).groupBy("movie_id")
                .agg(F.count(F.lit(1)).alias("n_ratings"), F.avg("rating").alias("mean_rating")))
    assert_same_rows(result.collect(), expected.collect())


def test_late_trips_do_not_move_a_bike_back(spark, scratch):
    source, state = os.path.join(scratch, "trips.parquet"), os.path.join(scratch, "state")
    schema = ("bike_id long, start_time timestamp_ntz, stop_time timestamp_ntz, end_station_id long, "
              "end_station_latitude double, end_station_longitude double")
    at = [datetime(2024, 5, 1, hour) for hour in range(6)]
    batches = [[(1, at[2], at[3], 7, 1.0, 2.0), (2, at[0], at[4], 5, 3.0, 4.0)],
               [(1, at[0], at[1], 8, 9.0, 9.0), (2, at[0], at[5], None, None, None), (1, at[2], at[3], 7, None, 5.0)]]
    for rows in batches:
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(source)
        found = bike_locations_from(spark, source, state)
    assert sorted(map(tuple, found.collect())) == [(1, at[3], 7, 1.0, 2.0), (2, at[5], None, None, None)]


def test_changed_zones_count_at_once(spark, scratch):
    source, state = os.path.join(scratch, "trips.parquet"), os.path.join(scratch, "state")
    trips = spark.read.parquet(data_dir("odd") + "/bike_trips.parquet")
    trips.coalesce(1).write.parquet(source)
    table = spark.read.parquet(data_dir("odd") + "/taxi_zones.parquet")
    before = zone_traffic_from(spark, source, zones_from_taxi_table(table), state)
    assert before.where("zone IS NOT NULL").count() > 0
    after = zone_traffic_from(spark, source, zones_from_taxi_table(table.limit(0)), state)
    assert [(r["zone"], r["total"]) for r in after.collect()] == [(None, 2 * trips.count())]


def test_replaced_table_gives_the_new_answer(spark, scratch):
    source, state = os.path.join(scratch, "ratings.parquet"), os.path.join(scratch, "state")
    schema = "movie_id long, rating double"
    for rows in ([(1, 4.0), (1, 2.0), (2, 5.0)], [(1, 1.0), (3, 3.0)], [(3, 2.0)]):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(source)
        for _ in range(2):
            found = {r["movie_id"]: (r["n_ratings"], r["mean_rating"])
                     for r in movie_rating_stats_from(spark, source, state).collect()}
            ratings = {m: [r for n, r in rows if n == m] for m, _ in rows}
            assert found == {m: (len(r), sum(r) / len(r)) for m, r in ratings.items()}
    spark.createDataFrame([(3, 4.0)], schema).coalesce(1).write.mode("append").parquet(source)
    assert movie_rating_stats_from(spark, source, state).collect()[0]["n_ratings"] == 2
