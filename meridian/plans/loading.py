"""Load raw bike trips: drop repeated rows and set faulty trips aside, with a report to judge each day's delivery."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian.session import scratch_path, store
from meridian.sources.tables import read_table, table_path

CLEAN, FAULTY = "trips", "faulty_trips"
PLACES = [f"{side}_station_{part}" for side in ("start", "end") for part in ("id", "latitude", "longitude")]


def _trip_seconds() -> Column:
    """Whole seconds from start to stop by the clock on the wall, whatever the session's time zone."""
    length = F.col("stop_time") - F.col("start_time")
    parts = {"DAY": 86400, "HOUR": 3600, "MINUTE": 60, "SECOND": 1}
    return F.floor(sum((F.extract(F.lit(part), length) * size for part, size in parts.items()), F.lit(0)))


def load_trips(trips: DataFrame, folder: str) -> DataFrame:
    """Write the tables ``trips`` and ``faulty_trips`` to ``folder`` and return the counts per start date.

    Rows equal in all columns are one trip. A trip without a station's id or position has the fault ``station``; one
    whose ``trip_duration`` is not the time between start and stop, or that stops before it starts, has ``duration``.
    Clean trips are divided by start date; a large date is written by several tasks. ``folder`` must not hold these tables yet.
    """
    spark = trips.sparkSession
    no_place = F.exists(F.array(*[F.isnull(c) for c in PLACES]), lambda missing: missing)
    wrong_time = ~F.col("trip_duration").eqNullSafe(_trip_seconds()) | (F.col("stop_time") < F.col("start_time"))
    faults = F.array_compact(F.array(F.when(no_place, "station"), F.when(wrong_time, "duration")))
    unique = store(trips.groupBy(*trips.columns).agg(F.count("*").alias("copies"))
                   .withColumns({"faults": faults, "start_date": F.to_date("start_time")}), "unique-trips")
    clean = F.size("faults") == 0
    (unique.where(clean).select(*trips.columns, "start_date").hint("rebalance", "start_date")
     .write.partitionBy("start_date").parquet(table_path(folder, CLEAN)))
    unique.where(~clean).select(*trips.columns, "faults").write.parquet(table_path(folder, FAULTY))
    return unique.groupBy("start_date").agg(
        F.sum("copies").alias("rows_read"), F.sum(F.col("copies") - 1).alias("repeats"),
        F.count_if(clean).alias("clean_trips"), F.count_if(~clean).alias("set_aside"),
        F.count_if(F.array_contains("faults", "station")).alias("station_faults"),
        F.count_if(F.array_contains("faults", "duration")).alias("duration_faults"))


def trip_table_load(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Load ``bike_trips`` into clean and faulty trips, by default in a new folder under the checkpoint folder."""
    return load_trips(read_table(spark, tables_dir, "bike_trips"), folder or scratch_path(spark, "trip-load"))


TRIP_TABLE_LOAD_SQL = f"""WITH unique_trips AS (SELECT *, count(*) AS copies FROM bike_trips GROUP BY ALL),
judged AS (SELECT CAST(start_time AS DATE) AS start_date, copies, {" OR ".join(f"{c} IS NULL" for c in PLACES)} AS s,
  trip_duration IS DISTINCT FROM floor(epoch(stop_time) - epoch(start_time)) OR stop_time < start_time AS d FROM unique_trips)
SELECT start_date, CAST(sum(copies) AS BIGINT) AS rows_read, CAST(sum(copies - 1) AS BIGINT) AS repeats,
  count(*) FILTER (NOT s AND NOT d) AS clean_trips, count(*) FILTER (s OR d) AS set_aside,
  count(*) FILTER (s) AS station_faults, count(*) FILTER (d) AS duration_faults
FROM judged GROUP BY start_date"""
