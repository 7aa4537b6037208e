"""Load the raw export files into the named tables that the analyses read.

Each table has one raw form: CSV with or without a header line, JSON Lines, or one GeoJSON FeatureCollection. Values
are loaded exactly as the files hold them. In CSV, a field with nothing in it is null and a quoted empty field is an
empty text.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructType

from meridian.sources.geojson import read_zones_geojson
from meridian.sources.tables import table_path


class RawTable(NamedTuple):
    form: str
    schema: str


#: Where the raw folder holds each table (``<name>.<form>``), and the types of its columns.
RAW_TABLES = {
    "eateries": RawTable("csv", "place_id bigint, name string, global_id bigint, is_net_object string, operating_company string, "
                                "type_object string, adm_area string, district string, address string, public_phone string, seats_count int, "
                                "social_privileges string, longitude_wgs84 double, latitude_wgs84 double, geo_data string"),
    "product_ratings": RawTable("csv", "item string, user string, rating double, unix_time bigint"),
    "product_meta": RawTable("json", "asin string, title string, feature string, description string, price string, image_url string, "
                                     "image_url_high_res string, also_buy array<string>, also_viewed array<string>, sales_rank string, "
                                     "brand string, tech1 string, tech2 string"),
    "movies": RawTable("header.csv", "movie_id bigint, title string, genres string"),
    "movie_ratings": RawTable("header.csv", "user_id bigint, movie_id bigint, rating double, unix_time bigint"),
    "bike_trips": RawTable("header.csv", "trip_duration int, start_time timestamp_ntz, stop_time timestamp_ntz, start_station_id bigint, "
                                         "start_station_name string, start_station_latitude double, start_station_longitude double, "
                                         "end_station_id bigint, end_station_name string, end_station_latitude double, "
                                         "end_station_longitude double, bike_id bigint, user_type string, birth_year int, gender int"),
    "taxi_zones": RawTable("geojson", ""),
}

#: The reader puts this mark where a field is missing, which tells it from an empty text; no text holds it.
_MISSING = "\x00missing-8c1f7b52e6d94a03\x00"


def raw_path(raw_dir: str, name: str) -> str:
    return f"{raw_dir.rstrip('/')}/{name}.{RAW_TABLES[name].form}"


def read_raw(spark: SparkSession, raw_dir: str, name: str) -> DataFrame:
    """One table from its raw file, or from a folder of such files.

    CSV whose columns hold text may have line breaks inside a field, so each file is read by one task; files of
    numbers are split. A value that does not fit its type becomes null.
    """
    form, columns = RAW_TABLES[name]
    path = raw_path(raw_dir, name)
    if form == "geojson":
        return read_zones_geojson(spark, path)
    schema = StructType.fromDDL(columns)
    if form == "json":
        return spark.read.schema(schema).json(path)
    has_text = any(isinstance(f.dataType, StringType) for f in schema)
    return (spark.read.schema(schema).option("header", form == "header.csv").option("multiLine", has_text).option("lineSep", "\n")
            .option("quote", '"').option("escape", '"').option("nullValue", _MISSING).option("emptyValue", "")
            .option("maxCharsPerColumn", "-1").csv(path))


def import_raw_tables(spark: SparkSession, raw_dir: str, tables_dir: str) -> None:
    """Write every raw table under its name in ``tables_dir``, ready for the analyses; existing tables are an error."""
    for name in RAW_TABLES:
        read_raw(spark, raw_dir, name).write.parquet(table_path(tables_dir, name))
