"""Point-in-polygon assignment of points to zones, as Spark joins.

A zone table has one row per feature: ``feature_index`` (its order; the lowest wins where zones
overlap), ``zone`` (name) and the GeoJSON ``geometry_type`` and ``coordinates`` text. Points are
(x = longitude, y = latitude) on a plane.

Method: every polygon ring is exploded into edges, and each edge is copied into the horizontal
bands of height h that its y-range touches. A point joins, by equality on its band, only the edges
that can cross the horizontal line through it. A ray cast towards +x then counts the edges it
crosses per polygon, over all rings at once, so holes cancel (odd = inside). A point lying exactly
on an edge or vertex of a polygon is not strictly inside it. The first feature by
``feature_index`` holding the point wins.

The zone table is small and fixed in size, so its edges are broadcast after a row-count check;
points are never broadcast and may be as many as the data holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_RINGS = "array<array<array<double>>>"
_POLYGONS = "array<array<array<array<double>>>>"

# Edges beyond this count are joined by shuffle rather than broadcast.
MAX_BROADCAST_EDGES = 2_000_000
# Relative tolerance for "on the edge": |cross product| <= eps * |edge|, in coordinate units.
ON_EDGE_EPS = 1e-12


def zone_polygons(zones: DataFrame) -> DataFrame:
    """Parse coordinates into ``polygons``: array of polygons, each an array of rings of [x, y]."""
    coords = F.col("coordinates")
    gtype = F.col("geometry_type")
    polygons = (F.when(gtype == "Polygon", F.array(F.from_json(coords, _RINGS)))
                .when(gtype == "MultiPolygon", F.from_json(coords, _POLYGONS)))
    return zones.withColumn("polygons", polygons)


def zone_edges(zones: DataFrame) -> DataFrame:
    """One row per polygon edge: feature_index, polygon index, x1, y1, x2, y2."""
    polys = zone_polygons(zones).where(F.col("polygons").isNotNull())
    rings = (polys.select("feature_index", F.posexplode("polygons").alias("poly", "rings"))
             .select("feature_index", "poly", F.explode("rings").alias("ring")))
    points = rings.select("feature_index", "poly", "ring", F.size("ring").alias("n")).where(F.col("n") >= 2)
    edges = points.select(
        "feature_index", "poly",
        F.explode(F.arrays_zip(F.slice("ring", 1, F.col("n") - 1).alias("p"),
                               F.slice("ring", 2, F.col("n") - 1).alias("q"))).alias("e"))
    return edges.select(
        "feature_index", "poly",
        F.col("e.p")[0].alias("x1"), F.col("e.p")[1].alias("y1"),
        F.col("e.q")[0].alias("x2"), F.col("e.q")[1].alias("y2"),
    ).where(~((F.col("x1") == F.col("x2")) & (F.col("y1") == F.col("y2"))))


def _band_height(edges: DataFrame, target_bands: int = 512) -> float:
    row = edges.agg(F.min(F.least("y1", "y2")).alias("lo"), F.max(F.greatest("y1", "y2")).alias("hi")).first()
    if row["lo"] is None or row["hi"] <= row["lo"]:
        return 1.0
    return (row["hi"] - row["lo"]) / target_bands


class ZoneIndex:
    """Zone edges copied into horizontal bands, built once and reused for any number of lookups."""

    def __init__(self, zones: DataFrame, target_bands: int = 512):
        edges = zone_edges(zones)
        self.band_height = _band_height(edges, target_bands)
        h = self.band_height
        band_lo = F.floor(F.least("y1", "y2") / h).cast("long")
        band_hi = F.floor(F.greatest("y1", "y2") / h).cast("long")
        banded = edges.withColumn("band", F.explode(F.sequence(band_lo, band_hi)))
        self.n_edges = banded.count()
        self.small = self.n_edges <= MAX_BROADCAST_EDGES
        self.edges = F.broadcast(banded) if self.small else banded
        names = zones.select("feature_index", F.col("zone"))
        self.names = F.broadcast(names) if self.small else names


def locate_points(points: DataFrame, zones: DataFrame | ZoneIndex, x_col: str, y_col: str,
                  target_bands: int = 512) -> DataFrame:
    """Add ``feature_index`` and ``zone`` of the first zone strictly containing each point, else null.

    ``points`` should hold distinct positions (reduce rows to positions first; that is what keeps
    the join small). Null coordinates give null. ``zones`` may be a prebuilt ``ZoneIndex``.
    """
    index = zones if isinstance(zones, ZoneIndex) else ZoneIndex(zones, target_bands)
    h = index.band_height
    pos = (points.select(F.col(x_col).alias("px"), F.col(y_col).alias("py"))
           .where(F.col("px").isNotNull() & F.col("py").isNotNull()).distinct()
           .withColumn("band", F.floor(F.col("py") / h).cast("long")))
    cand = pos.join(index.edges, "band")
    x1, y1, x2, y2, px, py = (F.col(c) for c in ("x1", "y1", "x2", "y2", "px", "py"))
    straddles = (y1 > py) != (y2 > py)
    x_cross = x1 + (py - y1) * (x2 - x1) / (y2 - y1)
    crosses = F.when(straddles & (F.when(straddles, x_cross) > px), F.lit(1)).otherwise(F.lit(0))
    cross = (x2 - x1) * (py - y1) - (y2 - y1) * (px - x1)
    length = F.greatest(F.abs(x2 - x1), F.abs(y2 - y1))
    on_edge = ((F.abs(cross) <= F.lit(ON_EDGE_EPS) * length)
               & px.between(F.least(x1, x2), F.greatest(x1, x2))
               & py.between(F.least(y1, y2), F.greatest(y1, y2)))
    per_poly = (cand.groupBy("px", "py", "feature_index", "poly")
                .agg(F.sum(crosses).alias("n_cross"), F.max(on_edge.cast("int")).alias("on_edge")))
    inside = per_poly.where((F.col("n_cross") % 2 == 1) & (F.col("on_edge") == 0))
    winner = inside.groupBy("px", "py").agg(F.min("feature_index").alias("feature_index"))
    located = winner.join(index.names, "feature_index", "left")
    return (points.join(located, (points[x_col].eqNullSafe(located["px"])) & (points[y_col].eqNullSafe(located["py"])),
                        "left")
            .drop("px", "py"))


def zones_from_taxi_table(taxi_zones: DataFrame, name_property: str = "zone") -> DataFrame:
    """Flatten a GeoJSON feature table into the zone table used by ``locate_points``.

    ``name_property`` names the property that holds the zone name.
    """
    return taxi_zones.select(
        F.col("feature_index").cast("int").alias("feature_index"),
        F.col("properties.location_id").alias("location_id"),
        F.col(f"properties.{name_property}").alias("zone"),
        F.col("properties.borough").alias("borough"),
        F.col("geometry.type").alias("geometry_type"),
        F.col("geometry.coordinates").alias("coordinates"),
    )


def last_geometry_per_name(zones: DataFrame) -> DataFrame:
    """One feature per zone name: the last feature's geometry at the first feature's position.

    This is the rule of a name-to-geometry dictionary filled in file order, where a repeated name
    replaces the geometry but keeps its original place. Unnamed features are kept as they are.
    """
    named = zones.where(F.col("zone").isNotNull())
    merged = named.groupBy("zone").agg(
        F.min("feature_index").alias("feature_index"),
        F.max_by(F.struct("geometry_type", "coordinates"), F.col("feature_index")).alias("_g"))
    merged = merged.select("feature_index", "zone", F.col("_g.geometry_type").alias("geometry_type"),
                           F.col("_g.coordinates").alias("coordinates"))
    unnamed = zones.where(F.col("zone").isNull()).select("feature_index", "zone", "geometry_type", "coordinates")
    return merged.unionByName(unnamed)
