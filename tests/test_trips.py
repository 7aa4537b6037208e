"""Trip analyses on small built tables: day-of-month merging, midnight crossings, moved stations."""

import math
from datetime import datetime

from pyspark.sql import functions as F

from meridian.plans import trips as T
from meridian.plans import zones as Z
from tests.conftest import data_dir
from tests.helpers import write_table

SCHEMA = ("trip_duration int, start_time timestamp_ntz, stop_time timestamp_ntz, start_station_id long, "
          "start_station_name string, start_station_latitude double, start_station_longitude double, "
          "end_station_id long, end_station_name string, end_station_latitude double, end_station_longitude double, "
          "bike_id long, user_type string, birth_year int, gender int")


def _trip(start, stop, s, e, s_pos=(40.7, -74.0), e_pos=(40.71, -74.01), bike=1):
    return (60, start, stop, s, None if s is None else f"s{s}", *(s_pos if s is not None else (None, None)),
            e, None if e is None else f"s{e}", *(e_pos if e is not None else (None, None)), bike, "Subscriber", 1990, 1)


ROWS = [
    _trip(datetime(2024, 2, 28, 8, 0), datetime(2024, 2, 28, 8, 30), 1, 2),
    _trip(datetime(2024, 3, 28, 9, 0), datetime(2024, 3, 28, 9, 30), 1, 2),  # same day of month as above
    _trip(datetime(2024, 3, 28, 9, 0), datetime(2024, 3, 28, 9, 30), 1, 2),  # exact repeat
    _trip(datetime(2024, 3, 3, 23, 55), datetime(2024, 3, 4, 0, 5), 2, 1),    # Sunday to Monday
    _trip(datetime(2024, 3, 6, 12, 0), datetime(2024, 3, 6, 13, 0), 1, 1),    # Wednesday round trip
    _trip(datetime(2024, 3, 6, 18, 0), datetime(2024, 3, 6, 19, 0), 1, 2, s_pos=(40.7001, -74.0)),  # moved
    _trip(datetime(2024, 3, 7, 1, 0), datetime(2024, 3, 7, 2, 0), None, 2),
]


def test_daily_means_merge_day_of_month(spark, scratch):
    write_table(spark, scratch, "bike_trips", ROWS, SCHEMA)
    got = {r["station_id"]: (r["mean_starts"], r["mean_ends"]) for r in T.station_daily_means(spark, scratch).collect()}
    # Station 1 starts: 28th (3 rows) and 6th (2 rows) -> 5 / 2. Ends: 4th (1) and 6th (1) -> 1.
    assert got[1] == (2.5, 1.0)
    # Station 2 starts: 3rd (1) -> 1. Ends: 28th (3), 6th (1), 7th (1) -> 5 / 3.
    assert got[2][0] == 1.0 and math.isclose(got[2][1], 5 / 3)


def test_daypart_means_repeat_moved_station_and_keep_null(spark, scratch):
    write_table(spark, scratch, "bike_trips", ROWS, SCHEMA)
    rows = T.station_daypart_means(spark, scratch).collect()
    evening = [r for r in rows if r["side"] == "start" and r["station_id"] == 1 and r["day_part"] == "evening"]
    assert sorted((r["latitude"], r["mean_trips"]) for r in evening) == [(40.7, 1.0), (40.7001, 1.0)]
    null_rows = [r for r in rows if r["side"] == "start" and r["station_id"] is None]
    assert len(null_rows) == 1 and null_rows[0]["latitude"] is None and null_rows[0]["day_part"] == "night"


def test_weekday_profile_chooses_days_by_start(spark, scratch):
    write_table(spark, scratch, "bike_trips", ROWS, SCHEMA)
    rows = T.station_weekday_profile(spark, scratch).collect()
    got = {(r["weekday"], r["station_id"], r["day_part"]): (r["mean_starts"], r["mean_ends"]) for r in rows}
    # The Wednesday round trip starts and ends at station 1 in the afternoon.
    assert got[("Wednesday", 1, "afternoon")] == (1.0, 1.0)
    # The Sunday 23:55 trip ends on Monday at station 1 at night, but station 1 has no Sunday start: no row.
    assert ("Sunday", 1, "night") not in got and ("Sunday", 2, "evening") not in got


def test_distance_report_median_is_an_input_within_bound(spark):
    folder = data_dir("sf0.01")
    report = T.trip_distance_report(spark, folder).first()
    d = T.distances(spark.read.parquet(folder + "/bike_trips.parquet")).where(F.col("distance_m").isNotNull())
    values = sorted(r[0] for r in d.select("distance_m").collect())
    n = len(values)
    assert report["n_trips"] == n
    assert math.isclose(report["max_m"], values[-1]) and math.isclose(report["mean_m"], sum(values) / n)
    ranks = [i + 1 for i, v in enumerate(values) if v == report["median_m"]]
    assert ranks and min(abs(r - math.ceil(n / 2)) for r in ranks) <= math.ceil(n / 10000)


def test_distance_report_without_trips(spark, scratch):
    write_table(spark, scratch, "bike_trips", [ROWS[4]], SCHEMA)
    row = T.trip_distance_report(spark, scratch).first()
    assert row["n_trips"] == 0 and row["max_m"] is None and row["median_m"] is None


def test_zone_totals_conserve_trips(spark):
    folder = data_dir("odd")
    n = spark.read.parquet(folder + "/bike_trips.parquet").count()
    totals = Z.zone_traffic_report(spark, folder).agg(F.sum("starts"), F.sum("ends"), F.sum("total")).first()
    assert tuple(totals) == (n, n, 2 * n)
    flows = Z.zone_pair_flows(spark, folder).agg(F.sum("trips")).first()[0]
    assert flows == n


def test_zone_distance_stats_median_within_bound(spark):
    folder = data_dir("sf0.01")
    rows = {r["zone"]: r for r in Z.zone_distance_stats(spark, folder).collect()}
    assert sum(r["n_trips"] for r in rows.values()) == T.trip_distance_report(spark, folder).first()["n_trips"]
    # Brute force: every included trip's distance per start zone.
    trips = T.distances(spark.read.parquet(folder + "/bike_trips.parquet")).where(F.col("distance_m").isNotNull())
    keys = ["start_station_id", "start_station_latitude", "start_station_longitude"]
    lookup = Z.position_zones(trips.select(F.col("start_station_latitude").alias("latitude"),
                                           F.col("start_station_longitude").alias("longitude")),
                              Z.zones_from_taxi_table(spark.read.parquet(folder + "/taxi_zones.parquet")))
    zoned = Z.with_zone(trips.select(*keys, "distance_m"), lookup, *keys, "zone", None)
    per_zone = {}
    for r in zoned.select("zone", "distance_m").collect():
        per_zone.setdefault(r["zone"], []).append(r["distance_m"])
    assert set(per_zone) == set(rows)
    for zone, values in per_zone.items():
        values.sort()
        n, r = len(values), rows[zone]
        assert r["n_trips"] == n and math.isclose(r["max_m"], values[-1])
        assert math.isclose(r["mean_m"], sum(values) / n, rel_tol=1e-9)
        ranks = [i + 1 for i, v in enumerate(values) if v == r["median_m"]]
        assert ranks and min(abs(k - math.ceil(n / 2)) for k in ranks) <= math.ceil(n / 10000)
