"""Running aggregates over a stream, kept in an output table that survives restarts.

A streaming ``groupBy().agg()`` keeps the running aggregate per key in Spark's checkpointed state. Each
micro-batch writes the complete aggregate as a new version of the output table, and readers take the newest
complete one. No watermark is used, because late rows must still count; the state holds one entry per key.

Exactly-once: the checkpoint records which input files each batch read. After a stop or a lost executor, Spark
repeats the unfinished batch with the same files and state, and its version replaces the unfinished one.

Replaced input: if a file that the stream has read is changed or gone, the state counts rows that no longer
exist. ``running_table`` then begins afresh, with a new checkpoint and table beside the old ones.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian.session import checkpoint_root

#: Versions of its own that a running stream keeps, so that readers can finish with an older one.
KEPT_VERSIONS = 10


def state_folder(spark: SparkSession, name: str, source: str) -> str:
    """The folder under the shared checkpoint root holding one stream's checkpoints and tables."""
    digest = hashlib.sha1(source.encode("utf-8")).hexdigest()[:12]
    return f"{checkpoint_root(spark)}/streams/{name}-{digest}"


def _hadoop_path(spark: SparkSession, path: str):
    """A Hadoop path and the file system it lies on."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return path, path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _newest(spark: SparkSession, pattern: str) -> str | None:
    """The last path by name that matches ``pattern``."""
    path, files = _hadoop_path(spark, pattern)
    return max((status.getPath().toString() for status in files.globStatus(path) or ()), default=None)


def run_running_aggregate(stream: DataFrame, keys: Sequence[Column], aggs: Sequence[Column], folder: str,
                          available_now: bool = True, processing_time: str | None = None):
    """Start the running aggregate; with ``available_now`` it processes what has arrived and stops.

    ``folder`` gets the checkpoint and the table's versions. Only versions written by this call are removed again.
    """
    written: list[str] = []

    def write_version(table: DataFrame, batch_id: int) -> None:
        version = f"{folder}/table/{batch_id:012d}-{uuid.uuid4().hex}"
        table.write.parquet(version)
        written.append(version)
        if len(written) > KEPT_VERSIONS:
            path, files = _hadoop_path(table.sparkSession, written.pop(0))
            files.delete(path, True)

    writer = (stream.groupBy(*keys).agg(*aggs).writeStream.outputMode("complete")
              .option("checkpointLocation", f"{folder}/checkpoint").foreachBatch(write_version))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def current_table(spark: SparkSession, folder: str) -> DataFrame:
    """The newest complete version of the table that ``run_running_aggregate`` keeps in ``folder``."""
    done = _newest(spark, f"{folder}/table/*/_SUCCESS")
    if done is None:
        raise FileNotFoundError(f"no complete table under {folder}")
    return spark.read.parquet(done.rsplit("/", 1)[0])


def _input_replaced(spark: SparkSession, folder: str, source: str) -> bool:
    """Whether a file that the checkpoint in ``folder`` lists as read has changed or gone from ``source``."""
    log = f"{folder}/checkpoint/sources/0"
    if _newest(spark, f"{log}/*") is None:
        return False
    read = spark.read.schema("path string, timestamp long").json(log).where("path IS NOT NULL")
    present = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(source)
               .select(F.col("_metadata.file_path").alias("path"),
                       F.unix_millis("_metadata.file_modification_time").alias("timestamp")))
    return not read.join(present, ["path", "timestamp"], "left_anti").isEmpty()


def running_table(spark: SparkSession, source: str, stream: DataFrame, folder: str, keys: Sequence[Column],
                  aggs: Sequence[Column]) -> DataFrame:
    """Bring the running aggregate of ``stream`` up to date with the files of ``source`` and return it."""
    start = (_newest(spark, f"{folder}/start-*") or "start-000000").rsplit("-", 1)[1]
    state = f"{folder}/start-{start}"
    if _input_replaced(spark, state, source):
        state = f"{folder}/start-{int(start) + 1:06d}"
    run_running_aggregate(stream, keys, aggs, state)
    return current_table(spark, state)
