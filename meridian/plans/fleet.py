"""Running the bike fleet: bikes moved between stations, station balance over the day, and expected demand.

Times are local wall-clock times, and here a day is a calendar date.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meridian.operators.sequence import with_next
from meridian.plans.trips import trip_ends
from meridian.session import store
from meridian.sources.tables import read_table

FORECAST_DAYS = 7
#: Trips by which a station's share in one hour of the week leans on its share in all hours.
PRIOR_TRIPS = 50.0
DEMAND_GROUPS = 5


def relocations(trips: DataFrame) -> DataFrame:
    """Moves per (from_station_id, to_station_id): a bike's trip ends at one station, its next starts at another.

    Repeated rows are one trip. A next trip that starts before the last one stopped says nothing about a move.
    """
    order = ["start_time", "stop_time", "start_station_id", "end_station_id"]
    steps = with_next(trips.select("bike_id", *order).distinct(), "bike_id", order, ["start_station_id", "start_time"])
    moved = steps.where((F.col("end_station_id") != F.col("next.start_station_id")) & (F.col("next.start_time") >= F.col("stop_time")))
    return (moved.groupBy(F.col("end_station_id").alias("from_station_id"), F.col("next.start_station_id").alias("to_station_id"))
            .agg(F.count("*").alias("relocations")))


def bike_relocation_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often bikes were moved from one station to another without a trip."""
    return relocations(read_table(spark, tables_dir, "bike_trips"))


def station_balance(trips: DataFrame) -> DataFrame:
    """Mean starts and ends per active date, and the largest shortfall of bikes since a midnight, per station.

    Departures and arrivals at one instant count together. The running balance is taken within each hour and added
    to the sum of the hours before, so a busy station's day is spread over many small groups.
    """
    starts = F.when(F.col("side") == "start", 1).otherwise(0)
    day = ["station_id", "date"]
    events = (trip_ends(trips).where("station_id is not null and time is not null")
              .groupBy("station_id", "time").agg(F.sum(starts).alias("starts"), F.sum(1 - starts).alias("ends"))
              .withColumns({"date": F.to_date("time"), "hour": F.hour("time"), "taken": F.col("starts") - F.col("ends")}))
    running = F.sum("taken").over(Window.partitionBy(*day, "hour").orderBy("time"))
    hours = (events.withColumn("running", running).groupBy(*day, "hour")
             .agg(F.sum("starts").alias("starts"), F.sum("ends").alias("ends"), F.sum("taken").alias("taken"), F.max("running").alias("peak")))
    before = F.sum("taken").over(Window.partitionBy(*day).orderBy("hour")) - F.col("taken")
    days = (hours.withColumn("peak", F.col("peak") + before).groupBy(*day)
            .agg(F.sum("starts").alias("starts"), F.sum("ends").alias("ends"), F.greatest(F.max("peak"), F.lit(0)).alias("shortfall")))

    def mean(side):
        return F.coalesce(F.sum(side) / F.sum(F.when(F.col(side) > 0, 1)), F.lit(0.0))

    found = days.groupBy("station_id").agg(
        mean("starts").alias("mean_starts"), mean("ends").alias("mean_ends"), F.max("shortfall").alias("peak_shortfall"),
        F.min(F.struct((-F.col("shortfall")).alias("most"), "date")).alias("worst"))
    return found.select("station_id", "mean_starts", "mean_ends", "peak_shortfall",
                        F.when(F.col("peak_shortfall") > 0, F.col("worst.date")).alias("peak_date"))


def station_rebalancing_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily demand of every station, and the bikes it must hold at midnight so that it never runs empty."""
    return station_balance(read_table(spark, tables_dir, "bike_trips"))


def demand_forecast(trips: DataFrame, days: int = FORECAST_DAYS, prior_trips: float = PRIOR_TRIPS) -> DataFrame:
    """Expected and actual starts per station, date and hour over the last ``days`` dates, learned from the dates before.

    The day's total is the median of earlier days on the same weekday, or of all earlier days where that weekday has
    none, so stray dates with a few late rows do not count. It is dealt over the hours as that kind of day's trips were,
    and over the stations by their share in the same hour of the week, drawn towards their share overall.
    """
    starts = trips.select(F.col("start_station_id").alias("station_id"), F.to_date("start_time").alias("date"),
                          F.hour("start_time").alias("hour")).where("date is not null")
    last = starts.agg(F.max("date"))
    counts = starts.groupBy("station_id", "date", "hour").agg(F.count("*").alias("n"))
    past = counts.where((F.col("date") <= F.date_sub(last.scalar(), days)) & F.col("station_id").isNotNull()).withColumn("weekday", F.weekday("date"))
    cells = past.groupBy("station_id", "weekday", "hour").agg(F.sum("n").alias("n"))
    stations = cells.groupBy("station_id").agg(F.sum("n").alias("station_n"))
    totals = past.groupBy("date", "weekday").agg(F.sum("n").alias("n"))
    hours = cells.groupBy("weekday", "hour").agg(F.sum("n").alias("hour_n"))
    any_hour = cells.groupBy("hour").agg(F.sum("n").alias("any_hour_n"))
    total = stations.agg(F.sum("station_n")).scalar()

    ahead = (last.select(F.explode(F.sequence(F.date_sub("max(date)", days - 1), F.col("max(date)"))).alias("date"))
             .select("date", F.weekday("date").alias("weekday"), F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour"))
             .join(totals.groupBy("weekday").agg(F.median("n").alias("level"), F.sum("n").alias("weekday_n")), "weekday", "left")
             .join(hours, ["weekday", "hour"], "left").join(any_hour, "hour", "left").fillna(0, ["hour_n", "any_hour_n"])
             .withColumn("expected", F.coalesce(F.col("level") * F.col("hour_n") / F.col("weekday_n"),
                                                totals.agg(F.median("n")).scalar() * F.col("any_hour_n") / total)))
    slots = F.collect_list(F.struct("date", "weekday", "hour", "hour_n", "expected"))
    grid = stations.withColumn("slot", F.explode(ahead.agg(slots).scalar())).select("station_id", "station_n", "slot.*")
    share = (F.coalesce("n", F.lit(0)) + prior_trips * F.col("station_n") / total) / (F.col("hour_n") + prior_trips)
    actual = counts.select("station_id", "date", "hour", F.col("n").alias("actual_starts"))
    return (grid.join(cells, ["station_id", "weekday", "hour"], "left").withColumn("forecast_starts", F.col("expected") * share)
            .join(actual, ["station_id", "date", "hour"], "left").fillna(0, ["actual_starts"])
            .select("station_id", "date", "hour", "forecast_starts", "actual_starts"))


def station_demand_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly starts expected at every station in the last week of the data, beside the actual ones."""
    return demand_forecast(read_table(spark, tables_dir, "bike_trips"))


def demand_groups(trips: DataFrame, groups: int = DEMAND_GROUPS) -> DataFrame:
    """Stations grouped by the hours at which trips start and end there, whatever their number of trips.

    A station's profile holds its starts and then its ends per hour of the day, as shares of both. Equal profiles are
    clustered once, with their number as weight. Where the first choice of centres leaves a group empty, random
    different profiles are tried. Fewer profiles than ``groups`` give as many groups as there are profiles.
    """
    slot = F.hour("time") + F.when(F.col("side") == "end", 24).otherwise(0)
    counts = (trip_ends(trips).where("station_id is not null and time is not null")
              .groupBy("station_id", slot.alias("slot")).agg(F.count("*").alias("n")))
    by_slot = F.map_from_entries(F.collect_list(F.struct("slot", "n")))
    share = F.transform(F.sequence(F.lit(0), F.lit(47)),
                        lambda s: F.coalesce(F.try_element_at("by_slot", s), F.lit(0)) / (F.col("n_starts") + F.col("n_ends")))
    stations = store(counts.groupBy("station_id").agg(
        F.sum(F.when(F.col("slot") < 24, F.col("n")).otherwise(0)).alias("n_starts"),
        F.sum(F.when(F.col("slot") >= 24, F.col("n")).otherwise(0)).alias("n_ends"), by_slot.alias("by_slot"))
        .select("station_id", "n_starts", "n_ends", share.alias("profile")), "station-profiles")
    profiles = stations.groupBy("profile").agg(F.count("*").alias("stations")).withColumn("features", array_to_vector("profile"))
    k = min(groups, profiles.count())
    named = ["station_id", "n_starts", "n_ends"]
    if k < 2:
        return stations.select(*named, F.lit(1).alias("demand_group"))
    for seed, start in enumerate(["k-means||"] + 9 * ["random"]):
        model = KMeans(k=k, weightCol="stations", initMode=start, seed=seed, maxIter=300, tol=1e-7).fit(profiles)
        if sum(size > 0 for size in model.summary.clusterSizes) == k:
            break
    return (model.transform(stations.withColumn("features", array_to_vector("profile")))
            .select(*named, (F.col("prediction") + 1).alias("demand_group")))


def station_demand_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five kinds of stations by their hours of demand, such as morning sources and evening targets."""
    return demand_groups(read_table(spark, tables_dir, "bike_trips"))


BIKE_RELOCATION_FLOWS_SQL = """WITH trips AS (
  SELECT DISTINCT bike_id, start_time, stop_time, start_station_id, end_station_id FROM bike_trips),
steps AS (SELECT *, lead(start_station_id) OVER bike AS next_station, lead(start_time) OVER bike AS next_start FROM trips
  WINDOW bike AS (PARTITION BY bike_id ORDER BY start_time NULLS FIRST, stop_time NULLS FIRST, start_station_id NULLS FIRST,
                  end_station_id NULLS FIRST))
SELECT end_station_id AS from_station_id, next_station AS to_station_id, count(*) AS relocations FROM steps
WHERE end_station_id <> next_station AND next_start >= stop_time GROUP BY ALL"""

STATION_REBALANCING_REPORT_SQL = """WITH ends AS (
  SELECT start_station_id AS station_id, start_time AS t, 1 AS s, 0 AS e FROM bike_trips
  UNION ALL SELECT end_station_id, stop_time, 0, 1 FROM bike_trips),
moments AS (SELECT station_id, t, sum(s) AS s, sum(e) AS e FROM ends WHERE station_id IS NOT NULL GROUP BY ALL),
running AS (SELECT *, CAST(t AS DATE) AS d, sum(s - e) OVER (PARTITION BY station_id, CAST(t AS DATE) ORDER BY t) AS short FROM moments),
days AS (SELECT station_id, d, sum(s) AS s, sum(e) AS e, greatest(max(short), 0) AS short FROM running GROUP BY ALL)
SELECT station_id, coalesce(sum(s) / count(*) FILTER (s > 0), 0) AS mean_starts, coalesce(sum(e) / count(*) FILTER (e > 0), 0) AS mean_ends,
       CAST(max(short) AS BIGINT) AS peak_shortfall,
       CASE WHEN max(short) > 0 THEN min_by(d, (-short, d)) END AS peak_date
FROM days GROUP BY station_id"""
