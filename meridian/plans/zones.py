"""Taxi-zone analyses of bike trips: zone table, station-to-zone assignment and zone traffic.

Trips are first reduced to station positions (a partial aggregation before any shuffle); only
the distinct positions are located in zones, and the small position-to-zone table is joined back
to the aggregated counts. A null station id or coordinate gives a null zone, and features sharing a
zone name merge into one zone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meridian.functions.time import day_part
from meridian.operators.aggregates import distance_summary
from meridian.operators.polygons import locate_points, zone_polygons, zones_from_taxi_table
from meridian.plans._sql import DAY_PART_SQL
from meridian.plans.trips import distances, station_trip_counts_of
from meridian.session import materialize, scratch_path
from meridian.sources.tables import read_table


def _zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    return zones_from_taxi_table(read_table(spark, tables_dir, "taxi_zones"))


def position_zones(positions: DataFrame, zones) -> DataFrame:
    """Distinct (latitude, longitude) with the zone and feature_index holding each.

    ``zones`` is a zone table or a prebuilt ``ZoneIndex``.
    """
    pts = positions.select("latitude", "longitude").where(
        F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).distinct()
    return locate_points(pts, zones, "longitude", "latitude").select("latitude", "longitude", "zone", "feature_index")


def with_zone(df: DataFrame, lookup: DataFrame, id_col: str, lat_col: str, lon_col: str,
              zone_col: str = "zone", index_col: str | None = "feature_index") -> DataFrame:
    """Attach the zone of (lat_col, lon_col); a null id or coordinate gives null."""
    lk = lookup.select(F.col("latitude").alias("_lat"), F.col("longitude").alias("_lon"),
                       F.col("zone").alias("_zone"), F.col("feature_index").alias("_fi"))
    joined = df.join(lk, (F.col(lat_col) == F.col("_lat")) & (F.col(lon_col) == F.col("_lon")), "left")
    known = F.col(id_col).isNotNull()
    out = joined.withColumn(zone_col, F.when(known, F.col("_zone")))
    if index_col:
        out = out.withColumn(index_col, F.when(known, F.col("_fi")))
    return out.drop("_lat", "_lon", "_zone", "_fi")


def station_zones_of(trips: DataFrame, zones: DataFrame) -> DataFrame:
    counts = materialize(station_trip_counts_of(trips))
    lookup = position_zones(counts, zones)
    return with_zone(counts, lookup, "station_id", "latitude", "longitude")


def zone_side_counts_of(trips: DataFrame, zones: DataFrame) -> DataFrame:
    return station_zones_of(trips, zones).groupBy("side", "zone").agg(F.sum("trips").alias("trips"))


def zone_traffic_of(trips: DataFrame, zones: DataFrame) -> DataFrame:
    side = zone_side_counts_of(trips, zones)
    return side.groupBy("zone").agg(
        F.sum(F.when(F.col("side") == "start", F.col("trips")).otherwise(0)).alias("starts"),
        F.sum(F.when(F.col("side") == "end", F.col("trips")).otherwise(0)).alias("ends"),
    ).withColumn("total", F.col("starts") + F.col("ends"))


def zone_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The zone table: properties, geometry type, polygon and ring counts, and bounding box."""
    zones = zone_polygons(_zones(spark, tables_dir))
    polys = F.col("polygons")
    points = F.flatten(F.flatten(polys))
    xs = F.transform(points, lambda p: p[0])
    ys = F.transform(points, lambda p: p[1])
    return zones.select(
        "feature_index", "location_id", "zone", "borough", "geometry_type",
        F.coalesce(F.size(polys), F.lit(0)).cast("int").alias("n_polygons"),
        F.coalesce(F.aggregate(polys, F.lit(0), lambda acc, p: acc + F.size(p)), F.lit(0)).cast("int").alias("n_rings"),
        F.array_min(xs).alias("min_lon"), F.array_min(ys).alias("min_lat"),
        F.array_max(xs).alias("max_lon"), F.array_max(ys).alias("max_lat"))


def station_zone_assignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct station position per side with its trips, zone and winning feature."""
    trips = read_table(spark, tables_dir, "bike_trips")
    return station_zones_of(trips, _zones(spark, tables_dir)).select(
        "side", "station_id", "latitude", "longitude", "trips", "zone", F.col("feature_index").cast("int"))


def zone_side_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Departures and arrivals per zone name, one row per (side, zone), null zone included."""
    return zone_side_counts_of(read_table(spark, tables_dir, "bike_trips"), _zones(spark, tables_dir))


def choropleth_of(traffic: DataFrame, zones: DataFrame) -> DataFrame:
    """Every zone feature's geometry beside the total of its zone name."""
    named = traffic.where(F.col("zone").isNotNull()).select("zone", "total")
    return (zones.where(F.col("geometry_type").isNotNull()).join(named, "zone", "left")
            .select("feature_index", "zone", F.coalesce(F.col("total"), F.lit(0)).cast("bigint").alias("total"),
                    "geometry_type", "coordinates"))


def zone_traffic_report(spark: SparkSession, tables_dir: str, map_path: str | None = None) -> DataFrame:
    """Starts, ends and total per zone name, busiest first; totals sum to twice the trips.

    The data behind a choropleth map of the same totals is written as Parquet to ``map_path``, a new
    folder, which defaults to one in the checkpoint folder.
    """
    zones = _zones(spark, tables_dir)
    traffic = materialize(zone_traffic_of(read_table(spark, tables_dir, "bike_trips"), zones))
    choropleth_of(traffic, zones).write.mode("errorifexists").parquet(map_path or scratch_path(spark, "zone-map"))
    return traffic.select("zone", "starts", "ends", "total").orderBy(F.col("total").desc(), "zone")


def zone_choropleth_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each zone feature's geometry beside its zone name's total of trip starts plus ends."""
    zones = _zones(spark, tables_dir)
    return choropleth_of(zone_traffic_of(read_table(spark, tables_dir, "bike_trips"), zones), zones)


def _flows(spark: SparkSession, tables_dir: str, trips: DataFrame, *more: str) -> DataFrame:
    """Trips between zones; ``more`` columns part the counts further."""
    cols = ["start_station_id", "start_station_latitude", "start_station_longitude",
            "end_station_id", "end_station_latitude", "end_station_longitude"]
    flows = materialize(trips.groupBy(*cols, *more).agg(F.count(F.lit(1)).alias("trips")))
    positions = (flows.select(F.col("start_station_latitude").alias("latitude"),
                              F.col("start_station_longitude").alias("longitude"))
                 .unionByName(flows.select(F.col("end_station_latitude").alias("latitude"),
                                           F.col("end_station_longitude").alias("longitude"))))
    lookup = position_zones(positions, _zones(spark, tables_dir))
    flows = with_zone(flows, lookup, "start_station_id", "start_station_latitude", "start_station_longitude",
                      "start_zone", None)
    flows = with_zone(flows, lookup, "end_station_id", "end_station_latitude", "end_station_longitude",
                      "end_zone", None)
    return flows.groupBy("start_zone", "end_zone", *more).agg(F.sum("trips").alias("trips"))


def zone_pair_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips between each origin zone and destination zone, null zones included."""
    return _flows(spark, tables_dir, read_table(spark, tables_dir, "bike_trips"))


def zone_hourly_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips between each origin zone and destination zone for every hour of the day, null zones included."""
    trips = read_table(spark, tables_dir, "bike_trips").withColumn("hour", F.hour("start_time"))
    return _flows(spark, tables_dir, trips, "hour").select("start_zone", "end_zone", "hour", "trips")


def zone_daypart_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean trip starts per active day for each start zone and day part."""
    trips = read_table(spark, tables_dir, "bike_trips")
    keys = ["start_station_id", "start_station_latitude", "start_station_longitude"]
    per_day = materialize(trips.groupBy(*keys, day_part(F.hour("start_time")).alias("day_part"),
                                        F.dayofmonth("start_time").alias("day"))
                          .agg(F.count(F.lit(1)).alias("n")))
    lookup = position_zones(per_day.select(F.col("start_station_latitude").alias("latitude"),
                                           F.col("start_station_longitude").alias("longitude")),
                            _zones(spark, tables_dir))
    zoned = with_zone(per_day, lookup, *keys, "zone", None)
    zone_days = zoned.groupBy("zone", "day_part", "day").agg(F.sum("n").alias("n"))
    return zone_days.groupBy("zone", "day_part").agg((F.sum("n") / F.count("day")).alias("mean_starts"))


def zone_distance_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips, mean, maximum and median distance per start zone.

    Trips are counted per pair of station positions first, since the distance depends on nothing else.
    The median is the distance of the middle trip, the lower one of an even number.
    """
    keys = ["start_station_id", "start_station_latitude", "start_station_longitude"]
    trips = read_table(spark, tables_dir, "bike_trips")
    routes = materialize(trips.groupBy(*keys, "end_station_id", "end_station_latitude", "end_station_longitude")
                         .agg(F.count(F.lit(1)).alias("trips")))
    routes = distances(routes).where(F.col("distance_m").isNotNull())
    lookup = position_zones(routes.select(F.col("start_station_latitude").alias("latitude"),
                                          F.col("start_station_longitude").alias("longitude")),
                            _zones(spark, tables_dir))
    per_distance = (with_zone(routes, lookup, *keys, "zone", None)
                    .groupBy("zone", "distance_m").agg(F.sum("trips").alias("trips")))
    zone = Window.partitionBy("zone")
    ranked = per_distance.select("zone", "distance_m", "trips", F.sum("trips").over(zone.orderBy("distance_m")).alias("rank"),
                                 F.sum("trips").over(zone).alias("all"))
    return ranked.groupBy("zone").agg(
        F.sum("trips").alias("n_trips"), (F.sum(F.col("distance_m") * F.col("trips")) / F.sum("trips")).alias("mean_m"),
        F.max("distance_m").alias("max_m"),
        F.min(F.when(2 * F.col("rank") >= F.col("all"), F.col("distance_m"))).alias("median_m"))


# Equivalent SQL: ray casting over every edge, without the band index.
_LOCATE_SQL = """z AS (SELECT feature_index, properties.zone AS zone, geometry.type AS gt, geometry.coordinates AS c
      FROM taxi_zones WHERE geometry.type IS NOT NULL),
polys AS (SELECT feature_index, zone, CASE WHEN gt = 'Polygon' THEN [TRY_CAST(c AS DOUBLE[][][])]
                 ELSE TRY_CAST(c AS DOUBLE[][][][]) END AS ps FROM z),
p1 AS (SELECT feature_index, generate_subscripts(ps, 1) AS pi, ps FROM polys),
p2 AS (SELECT feature_index, pi, unnest(ps[pi]) AS ring FROM p1),
p3 AS (SELECT feature_index, pi, ring, unnest(range(1, len(ring))) AS k FROM p2),
edges AS (SELECT feature_index, pi, ring[k][1] AS x1, ring[k][2] AS y1, ring[k + 1][1] AS x2, ring[k + 1][2] AS y2
          FROM p3),
edges2 AS (SELECT * FROM edges WHERE NOT (x1 = x2 AND y1 = y2)),
per_poly AS (
  SELECT px, py, feature_index, pi,
    sum(CASE WHEN (y1 > py) <> (y2 > py) AND x1 + (py - y1) * (x2 - x1) / (y2 - y1) > px THEN 1 ELSE 0 END) AS n_cross,
    bool_or(abs((x2 - x1) * (py - y1) - (y2 - y1) * (px - x1)) <= 1e-12 * greatest(abs(x2 - x1), abs(y2 - y1))
            AND px BETWEEN least(x1, x2) AND greatest(x1, x2) AND py BETWEEN least(y1, y2) AND greatest(y1, y2))
      AS on_edge
  FROM pts JOIN edges2 ON py BETWEEN least(y1, y2) AND greatest(y1, y2)
  GROUP BY px, py, feature_index, pi),
win AS (SELECT px, py, min(feature_index) AS feature_index FROM per_poly WHERE n_cross % 2 = 1 AND NOT on_edge
        GROUP BY px, py),
located AS (SELECT win.px, win.py, win.feature_index, z.zone FROM win JOIN z USING (feature_index))"""

_COUNTS_SQL = """ends AS (
  SELECT 'start' AS side, start_station_id AS station_id, start_station_latitude AS latitude,
         start_station_longitude AS longitude, start_time AS t FROM bike_trips
  UNION ALL
  SELECT 'end', end_station_id, end_station_latitude, end_station_longitude, stop_time FROM bike_trips),
counts AS (SELECT side, station_id, latitude, longitude, count(*) AS trips FROM ends GROUP BY ALL),
pts AS (SELECT DISTINCT longitude AS px, latitude AS py FROM counts WHERE latitude IS NOT NULL AND longitude IS NOT NULL)"""

_ASSIGN_SQL = f"""{_COUNTS_SQL}, {_LOCATE_SQL},
assigned AS (SELECT c.side, c.station_id, c.latitude, c.longitude, c.trips,
                    CASE WHEN c.station_id IS NOT NULL THEN l.zone END AS zone,
                    CAST(CASE WHEN c.station_id IS NOT NULL THEN l.feature_index END AS INTEGER) AS feature_index
             FROM counts c LEFT JOIN located l ON l.px = c.longitude AND l.py = c.latitude),
side_counts AS (SELECT side, zone, sum(trips) AS trips FROM assigned GROUP BY ALL),
traffic AS (SELECT zone, sum(CASE WHEN side = 'start' THEN trips ELSE 0 END) AS starts,
                   sum(CASE WHEN side = 'end' THEN trips ELSE 0 END) AS ends FROM side_counts GROUP BY zone)"""

STATION_ZONE_ASSIGNMENT_SQL = f"""WITH {_ASSIGN_SQL} SELECT * FROM assigned"""

ZONE_SIDE_COUNTS_SQL = f"""WITH {_ASSIGN_SQL} SELECT side, zone, CAST(trips AS BIGINT) AS trips FROM side_counts"""

ZONE_TRAFFIC_REPORT_SQL = f"""WITH {_ASSIGN_SQL}
SELECT zone, CAST(starts AS BIGINT) AS starts, CAST(ends AS BIGINT) AS ends, CAST(starts + ends AS BIGINT) AS total
FROM traffic"""

ZONE_CHOROPLETH_DATA_SQL = f"""WITH {_ASSIGN_SQL}
SELECT t.feature_index, t.properties.zone AS zone, CAST(coalesce(tr.starts + tr.ends, 0) AS BIGINT) AS total,
       t.geometry.type AS geometry_type, t.geometry.coordinates AS coordinates
FROM taxi_zones t LEFT JOIN traffic tr ON tr.zone = t.properties.zone WHERE t.geometry.type IS NOT NULL"""

ZONE_PAIR_FLOWS_SQL = f"""WITH pts AS (
  SELECT DISTINCT start_station_longitude AS px, start_station_latitude AS py FROM bike_trips
  WHERE start_station_latitude IS NOT NULL AND start_station_longitude IS NOT NULL
  UNION SELECT DISTINCT end_station_longitude, end_station_latitude FROM bike_trips
  WHERE end_station_latitude IS NOT NULL AND end_station_longitude IS NOT NULL), {_LOCATE_SQL}
SELECT CASE WHEN b.start_station_id IS NOT NULL THEN ls.zone END AS start_zone,
       CASE WHEN b.end_station_id IS NOT NULL THEN le.zone END AS end_zone, count(*) AS trips
FROM bike_trips b
LEFT JOIN located ls ON ls.px = b.start_station_longitude AND ls.py = b.start_station_latitude
LEFT JOIN located le ON le.px = b.end_station_longitude AND le.py = b.end_station_latitude
GROUP BY ALL"""

ZONE_HOURLY_FLOWS_SQL = ZONE_PAIR_FLOWS_SQL.replace(
    "END AS end_zone, count(*)", "END AS end_zone, CAST(hour(b.start_time) AS INTEGER) AS hour, count(*)")

ZONE_DAYPART_MEANS_SQL = f"""WITH pts AS (
  SELECT DISTINCT start_station_longitude AS px, start_station_latitude AS py FROM bike_trips
  WHERE start_station_latitude IS NOT NULL AND start_station_longitude IS NOT NULL), {_LOCATE_SQL},
z2 AS (SELECT CASE WHEN b.start_station_id IS NOT NULL THEN l.zone END AS zone,
              {DAY_PART_SQL.format(h='hour(b.start_time)')} AS day_part, dayofmonth(b.start_time) AS d
       FROM bike_trips b LEFT JOIN located l ON l.px = b.start_station_longitude AND l.py = b.start_station_latitude)
SELECT zone, day_part, count(*) * 1.0 / count(DISTINCT d) AS mean_starts FROM z2 GROUP BY ALL"""

ZONE_FEATURES_SQL = """WITH z AS (
  SELECT feature_index, properties.location_id AS location_id, properties.zone AS zone,
         properties.borough AS borough, geometry.type AS geometry_type,
         CASE WHEN geometry.type = 'Polygon' THEN [TRY_CAST(geometry.coordinates AS DOUBLE[][][])]
              WHEN geometry.type = 'MultiPolygon' THEN TRY_CAST(geometry.coordinates AS DOUBLE[][][][]) END AS ps
  FROM taxi_zones),
pts AS (SELECT feature_index, unnest(flatten(flatten(ps))) AS p FROM z)
SELECT z.feature_index, location_id, zone, borough, geometry_type,
       CAST(coalesce(len(ps), 0) AS INTEGER) AS n_polygons,
       CAST(coalesce(list_sum([len(r) for r in ps]), 0) AS INTEGER) AS n_rings,
       b.min_lon, b.min_lat, b.max_lon, b.max_lat
FROM z LEFT JOIN (SELECT feature_index, min(p[1]) AS min_lon, min(p[2]) AS min_lat, max(p[1]) AS max_lon,
                         max(p[2]) AS max_lat FROM pts GROUP BY feature_index) b USING (feature_index)"""

