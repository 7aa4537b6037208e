"""Loading raw trips: repeats, faults and the tables that are kept."""

import collections
import datetime as dt

from pyspark.sql import functions as F

from meridian.plans.loading import load_trips
from tests.conftest import data_dir


def test_kept_tables_hold_every_trip_once(spark, scratch):
    trips = spark.read.parquet(data_dir("odd") + "/bike_trips.parquet")
    report = load_trips(trips, f"{scratch}/loaded").collect()
    clean, faulty = (spark.read.parquet(f"{scratch}/loaded/{t}.parquet") for t in ("trips", "faulty_trips"))
    rows = [tuple(r) for r in clean.select(trips.columns).unionByName(faulty.select(trips.columns)).collect()]
    assert collections.Counter(rows) == collections.Counter({tuple(r) for r in trips.collect()})
    assert sum(r.clean_trips for r in report) == clean.count() and sum(r.set_aside for r in report) == faulty.count()
    assert all(r.rows_read == r.repeats + r.clean_trips + r.set_aside for r in report)
    assert clean.where("start_date != to_date(start_time)").isEmpty()


def test_faults(spark, scratch):
    day = dt.datetime(2024, 3, 31)  # In many places the clock skips an hour on this date.

    def trip(seconds, start, stop, station=1, latitude=1.0):
        return (seconds, day + dt.timedelta(seconds=start), day + dt.timedelta(seconds=stop), station, latitude)

    rows = [trip(60, 0, 60), trip(60, 0, 60), trip(60, 0.5, 61.4), trip(7200, 3600, 10800), trip(90000, 0, 90000),
            trip(61, 0, 60), trip(None, 0, 60), trip(-60, 60, 0), trip(0, 0.5, 0.2), trip(60, 0, 60, None), trip(5, 0, 60, 1, None)]
    table = (spark.createDataFrame(rows, "trip_duration int, start_time timestamp_ntz, stop_time timestamp_ntz, start_station_id long, "
                                         "start_station_latitude double")
             .withColumns({c: F.lit(1.0) for c in ("start_station_longitude", "end_station_id", "end_station_latitude", "end_station_longitude")}))
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
    try:
        found = load_trips(table, f"{scratch}/loaded").collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    # (60, 0.5 to 61.4) lasts 60.9 seconds, which is 60 when rounded down.
    assert [tuple(r) for r in found] == [(day.date(), 11, 1, 4, 6, 2, 5)]
    assert load_trips(table.limit(0), f"{scratch}/empty").collect() == []
