"""Clusters of places joined by steps of limited length, without comparing all pairs.

Places fall into cubes so small that everything inside one is linked. Only the links between cubes are open then.
A few outlying places of each cube settle most of them; the places of two cubes are only compared in full where
that left the cubes in different clusters.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meridian.functions.geo import EARTH_RADIUS_KM, haversine_km, unit_vector
from meridian.operators.components import connected_components
from meridian.session import materialize, store

_AXES = ("x", "y", "z")
# A cube's diagonal is one step, so linked places lie at most two cubes apart on each axis. Each pair is listed once.
_REACH = [(i, j, k) for i in range(-2, 3) for j in range(-2, 3) for k in range(-2, 3) if (i, j, k) > (0, 0, 0)]


def _near(a: str, b: str, km: float) -> F.Column:
    return haversine_km(F.col(f"{a}.lat"), F.col(f"{a}.lon"), F.col(f"{b}.lat"), F.col(f"{b}.lon")) <= km


def _join(left: DataFrame, right: DataFrame, on: str, how: str = "inner") -> DataFrame:
    """Join by shuffle: Spark underrates tables with arrays or exploded rows and would collect them on the driver to broadcast them."""
    return left.join(right.hint("merge"), on, how)


def _labelled(cubes: DataFrame, links: DataFrame) -> DataFrame:
    """(cube, component) of every cube."""
    found = connected_components(links.select(F.col("cube").alias("u"), F.col("other").alias("v")))
    return _join(cubes.select("cube"), found.withColumnRenamed("node", "cube"), "cube", "left").select(
        "cube", F.coalesce("component", "cube").alias("component"))


def distance_clusters(places: DataFrame, id_col: str, lat: str, lon: str, max_km: float) -> DataFrame:
    """(id, cluster_id, cluster_size): places joined by chains of steps of at most ``max_km``.

    ``cluster_id`` is the lowest id in the cluster. Ids must be unique and coordinates known. Places at one point are
    compared once, and a cube, however many places it holds, is one node of the link graph.
    """
    side = 2 * math.sin(max_km / EARTH_RADIUS_KM / 2) / math.sqrt(3) * (1 - 1e-9)
    x, y, z = unit_vector(lat, lon)
    cell = F.struct(*[F.floor(v / side).alias(a) for v, a in zip((x, y, z), _AXES)])
    placed = store(places.select(F.col(id_col).alias("id"), F.struct(F.col(lat).alias("lat"), F.col(lon).alias("lon")).alias("at"), cell.alias("cell"))
                   .withColumns({a: v for v, a in zip(unit_vector("at.lat", "at.lon"), _AXES)}), "places")
    extremes = [pick("at", a) for a in _AXES for pick in (F.min_by, F.max_by)]
    cubes = materialize(placed.groupBy("cell").agg(F.min("id").alias("cube"), F.count("*").alias("n"), F.array_distinct(F.array(*extremes)).alias("edge")))
    offsets = F.array(*[F.struct(*[F.lit(v).alias(a) for v, a in zip(o, _AXES)]) for o in _REACH])
    reach = cubes.select("cube", F.col("cell").alias("own"), F.explode(offsets).alias("o")).select(
        "cube", "own", F.struct(*[(F.col(f"own.{a}") + F.col(f"o.{a}")).alias(a) for a in _AXES]).alias("cell"))
    touching = F.exists("edge", lambda p: F.exists("other_edge", lambda q: haversine_km(p["lat"], p["lon"], q["lat"], q["lon"]) <= max_km))
    met = _join(reach, cubes.select("cell", F.col("cube").alias("other"), F.col("edge").alias("other_edge")), "cell")
    pairs = materialize(_join(met, cubes.select("cube", "edge"), "cube").select("cube", "own", "other", F.col("cell").alias("far"), touching.alias("touching")))
    links = pairs.where("touching").select("cube", "other")
    first = materialize(_labelled(cubes, links))
    open_pairs = _join(_join(pairs.where("not touching"), first.withColumnRenamed("component", "c1"), "cube"),
                       first.select(F.col("cube").alias("other"), F.col("component").alias("c2")), "other").where("c1 != c2")
    points = placed.select("cell", "at").distinct()
    compared = _join(_join(open_pairs, points.select(F.col("cell").alias("own"), F.col("at").alias("a")), "own"),
                     points.select(F.col("cell").alias("far"), F.col("at").alias("b")), "far").where(_near("a", "b", max_km))
    second = _labelled(cubes, links.unionByName(compared.select("cube", "other").distinct()))
    clusters = _join(cubes.select("cell", "cube", "n"), second, "cube")
    sizes = clusters.groupBy("component").agg(F.min("cube").alias("cluster_id"), F.sum("n").alias("cluster_size"))
    return (_join(_join(placed.select("id", "cell"), clusters.select("cell", "component"), "cell"), sizes, "component")
            .select(F.col("id").alias(id_col), "cluster_id", "cluster_size"))
