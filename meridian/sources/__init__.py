"""Readers and writers: Parquet tables, CSV, JSON Lines and GeoJSON zone files."""

from meridian.sources.tables import read_table, stream_table, table_path
from meridian.sources.files import (latest_version, read_csv_inferred, read_csv_strings, read_csv_typed,
                                    read_json_typed, write_csv)
from meridian.sources.geojson import read_zones_geojson, zones_from_features

__all__ = [
    "read_table", "stream_table", "table_path",
    "read_csv_typed", "read_csv_strings", "read_csv_inferred", "read_json_typed", "write_csv", "latest_version",
    "read_zones_geojson", "zones_from_features",
]
