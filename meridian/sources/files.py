"""CSV and JSON Lines readers and the CSV writer.

CSV uses the RFC 4180 convention of doubling quotes inside quoted fields (``escape='"'``), so text
with commas, quotes or Cyrillic letters survives a write and read unchanged. Files are split between tasks;
``multi_line`` reads fields that hold line breaks, at the price of one task per file.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_CSV_OPTIONS = {"escape": '"', "quote": '"', "encoding": "UTF-8"}


def read_csv_typed(spark: SparkSession, path: str, schema: StructType | str, header: bool = False,
                   multi_line: bool = False) -> DataFrame:
    """Read CSV by position against a schema; fields that do not parse become null."""
    return (spark.read.options(**_CSV_OPTIONS).option("header", header).option("multiLine", multi_line)
            .option("mode", "PERMISSIVE").schema(schema).csv(path))


def read_csv_strings(spark: SparkSession, path: str, casts: dict[str, str] | None = None,
                     multi_line: bool = False) -> DataFrame:
    """Take names from the header with every column a string, then apply explicit ``try_cast``s."""
    df = spark.read.options(**_CSV_OPTIONS).option("header", "true").option("multiLine", multi_line).csv(path)
    for name, type_name in (casts or {}).items():
        df = df.withColumn(name, F.col(name).try_cast(type_name))
    return df


def read_csv_inferred(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """Take names from the header and infer types (one extra pass over the file)."""
    return (spark.read.options(**_CSV_OPTIONS).option("header", "true").option("multiLine", multi_line)
            .option("inferSchema", "true").csv(path))


def read_json_typed(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read JSON Lines against a schema. Missing keys are null; nested values declared string stay raw JSON."""
    return spark.read.schema(schema).json(path)


def write_csv(df: DataFrame, path: str, single_file: bool = True) -> str:
    """Write a header and rows with minimal quoting as a new version under ``path``; return its folder.

    Each call adds ``path/version=<UTC time>-<id>``. The newest version replaces the earlier ones
    as the current output (see ``latest_version``), and nothing already under ``path`` is deleted.
    ``single_file`` coalesces to one part file, which suits small reports; leave it off for large
    outputs so every task writes its own part.
    """
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    target = f"{path.rstrip('/')}/version={stamp}-{uuid.uuid4().hex[:8]}"
    out = df.coalesce(1) if single_file else df
    # Spark trims blanks around values on write by default; keep text exactly as stored.
    (out.write.mode("errorifexists").options(**_CSV_OPTIONS)
     .option("header", "true").option("nullValue", "")
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false").csv(target))
    return target


def latest_version(spark: SparkSession, path: str) -> str:
    """The newest ``version=`` folder under ``path`` written by ``write_csv``."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [s.getPath().getName() for s in fs.listStatus(root) if s.isDirectory()]
    versions = sorted(n for n in names if n.startswith("version="))
    if not versions:
        raise FileNotFoundError(f"no output version under {path}")
    return f"{path.rstrip('/')}/{versions[-1]}"
