"""Named Parquet tables in a folder, one ``<name>.parquet`` per table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Batch read of one table; Catalyst prunes columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(tables_dir, name))


def stream_table(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of a Parquet table: a folder that files arrive in, or a single file.

    The schema is taken from the files present now, as file streams need a fixed schema. A single
    file is addressed through a one-file glob, which the file source accepts as a path.
    """
    schema = spark.read.parquet(path).schema
    source = path
    if os.path.isfile(path) or (not path.endswith("/") and path.endswith(".parquet")):
        source = path[:-1] + "[" + path[-1] + "]"
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source)
