"""Bike relocations, station balance and demand forecasts on small made-up trips."""

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from meridian.plans.fleet import demand_forecast, demand_groups, relocations, station_balance
from tests.conftest import data_dir

TRIPS = "bike_id long, start_time timestamp_ntz, stop_time timestamp_ntz, start_station_id long, end_station_id long"


def at(text):
    return dt.datetime.fromisoformat(f"2024-03-{text}")


@pytest.fixture()
def trips(spark):
    def make(rows):
        table = spark.createDataFrame([(b, at(s), at(e), i, j) for b, s, e, i, j in rows], TRIPS)
        places = [f"{side}_station_{c}" for side in ("start", "end") for c in ("latitude", "longitude")]
        return table.withColumns({name: F.lit(0.0) for name in places})

    return make


def test_relocations(trips):
    rows = [(1, "01 08:00", "01 08:10", 10, 11), (1, "01 08:00", "01 08:10", 10, 11),  # A repeated row is one trip.
            (1, "01 09:00", "01 09:10", 12, 10),                                      # Moved from 11 to 12.
            (1, "01 09:05", "01 09:20", 13, 14),                                      # Starts before the last one stopped.
            (1, "01 10:00", "01 10:10", None, 15), (1, "01 11:00", "01 11:10", 16, None), (1, "01 12:00", "01 12:10", 17, 11),
            (2, "01 08:00", "01 08:10", 10, 11), (2, "01 08:10", "01 08:20", 12, 12), (2, "01 09:00", "01 09:20", 12, 12)]
    assert sorted(map(tuple, relocations(trips(rows)).collect())) == [(11, 12, 2), (15, 16, 1)]
    assert relocations(trips([])).collect() == []


def test_station_balance(trips):
    rows = [(1, "01 08:00", "01 08:30", 10, 11), (2, "01 08:00", "01 09:00", 10, 11), (3, "01 07:00", "01 08:00", 11, 10),
            (4, "02 23:50", "03 00:10", 10, 11), (5, "02 23:55", "03 00:20", None, 11), (5, "02 23:55", "03 00:20", None, 11)]
    found = {r.station_id: tuple(r)[1:] for r in station_balance(trips(rows)).collect()}
    # At 08:00 two bikes leave station 10 and one arrives, so it is short of one, on both days.
    assert found == {10: (1.5, 1.0, 1, dt.date(2024, 3, 1)), 11: (1.0, 2.5, 1, dt.date(2024, 3, 1))}


def test_shortfall_carries_over_hours(trips):
    rows = [(i, f"01 {h:02}:30", "05 00:00", 10, None) for i, h in enumerate([3, 5, 5, 9])] + [(9, "01 01:00", "01 04:00", 12, 10)]
    assert {r.station_id: r.peak_shortfall for r in station_balance(trips(rows)).collect()} == {10: 3, 12: 1}


def test_forecast_beats_a_constant_and_ignores_the_test_week(spark):
    table = spark.read.parquet(data_dir("sf0.01") + "/bike_trips.parquet")
    found = demand_forecast(table).toPandas()
    assert found.forecast_starts.min() >= 0 and not found.isna().any().any() and not found.duplicated(["station_id", "date", "hour"]).any()
    assert len(found) == found.station_id.nunique() * 7 * 24
    first = found.date.min()
    past = table.where(F.to_date("start_time") < F.lit(first))
    n, days = past.where("start_station_id is not null").count(), past.select(F.to_date("start_time")).distinct().count()
    total = found.groupby(["date", "hour"])[["forecast_starts", "actual_starts"]].sum()
    assert ((total.forecast_starts - total.actual_starts) ** 2).mean() < 0.5 * ((n / days / 24 - total.actual_starts) ** 2).mean()
    busier = table.unionByName(table.where((F.to_date("start_time") >= F.lit(first)) & (F.hour("start_time") == 3)))
    again = demand_forecast(busier).toPandas()
    order = ["station_id", "date", "hour"]
    assert again.sort_values(order).forecast_starts.tolist() == pytest.approx(found.sort_values(order).forecast_starts.tolist(), rel=1e-12)
    assert again.actual_starts.sum() > found.actual_starts.sum()


def test_forecast_from_one_earlier_day(trips):
    chance = random.Random(1)
    early = [(i, f"01 {chance.randrange(24):02}:10", "01 23:59", i % 3, 1) for i in range(30)]
    found = demand_forecast(trips(early + [(9, "08 04:00", "08 05:00", 7, 1)])).toPandas()
    assert len(found) == 3 * 7 * 24 and found.forecast_starts.notna().all() and found.actual_starts.sum() == 0
    assert found.groupby("date").forecast_starts.sum().tolist() == pytest.approx([30] * 7)
    assert demand_forecast(trips([(9, "08 04:00", "08 05:00", 7, 1)])).collect() == []


def test_demand_groups_hold_the_nearest_stations(spark):
    table = spark.read.parquet(data_dir("sf0.01") + "/bike_trips.parquet")
    found = {r.station_id: r for r in demand_groups(table).collect()}
    profiles = {station: np.zeros(48) for station in found}
    rows = table.select("start_station_id", "start_time", "end_station_id", "stop_time").collect()
    for start, began, end, stopped in rows:
        for station, slot in ((start, began.hour), (end, 24 + stopped.hour)):
            if station is not None:
                profiles[station][slot] += 1
    assert all((p[:24].sum(), p[24:].sum()) == (found[s].n_starts, found[s].n_ends) for s, p in profiles.items())
    shares = np.array([p / p.sum() for p in profiles.values()])
    groups = np.array([found[s].demand_group for s in profiles])
    assert set(groups) == {1, 2, 3, 4, 5}
    centres = np.array([shares[groups == g].mean(axis=0) for g in range(1, 6)])
    distances = np.linalg.norm(shares[:, None] - centres, axis=2)
    own = distances[np.arange(len(groups)), groups - 1]
    assert (own <= distances.min(axis=1) + 1e-6).mean() >= 0.99


@pytest.mark.parametrize("hours", [0, 1, 3, 5])
def test_few_profiles_are_groups_of_their_own(trips, hours):
    rows = [(1, f"01 {h:02}:00", f"01 {h:02}:10", 10 * h + i, None) for h in range(hours) for i in range(3)]
    found = {(r.station_id // 10, r.demand_group) for r in demand_groups(trips(rows)).collect()}
    assert len(found) == hours == len({g for _, g in found})
