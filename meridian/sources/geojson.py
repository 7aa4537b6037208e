"""GeoJSON zone features as a Spark table.

A zone table has one row per feature: ``feature_index`` (file order), ``properties`` and
``geometry`` with ``type`` and the raw ``coordinates`` JSON text. Coordinates stay text until an
operator parses them by geometry type, because Polygon and MultiPolygon nest to different depths.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_FEATURE_COLLECTION = (
    "features array<struct<type: string, "
    "properties: struct<location_id: bigint, zone: string, borough: string, shape_area: double>, "
    "geometry: struct<type: string, coordinates: string>>>"
)


def read_zones_geojson(spark: SparkSession, path: str, schema: str = _FEATURE_COLLECTION) -> DataFrame:
    """Read a GeoJSON FeatureCollection file into the zone table, numbering features in file order."""
    collection = spark.read.option("multiLine", "true").schema(schema).json(path)
    return zones_from_features(collection)


def zones_from_features(collection: DataFrame) -> DataFrame:
    return (collection.select(F.posexplode("features").alias("feature_index", "feature"))
            .select(F.col("feature_index").cast("int").alias("feature_index"),
                    F.col("feature.properties").alias("properties"),
                    F.col("feature.geometry").alias("geometry")))
