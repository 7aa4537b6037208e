"""Session helpers: a tuned local session for scripts and tests, and the shared checkpoint folder."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "meridian",
                  checkpoint_dir: str | None = None, extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with adaptive execution on and the web UI off.

    ``checkpoint_dir`` is only applied when the session does not already name one.
    """
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        # Python workers run NumPy kernels side by side; one BLAS thread each avoids oversubscription.
        .config("spark.executorEnv.OPENBLAS_NUM_THREADS", "1")
        .config("spark.executorEnv.OMP_NUM_THREADS", "1")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    if checkpoint_dir and not _configured_checkpoint_dir(spark):
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def _configured_checkpoint_dir(spark: SparkSession) -> str | None:
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value
    return spark.sparkContext.getCheckpointDir()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    It is read from the session (``spark.checkpoint.dir`` or the context's checkpoint folder).
    Only a local-mode session without one gets a fresh temporary folder, since local mode runs on
    one machine; a cluster session without a shared folder is an error.
    """
    value = _configured_checkpoint_dir(spark)
    if value:
        return value.rstrip("/")
    master = spark.sparkContext.master
    if master.startswith("local"):
        folder = tempfile.mkdtemp(prefix="meridian-checkpoints-")
        spark.sparkContext.setCheckpointDir(folder)
        return _configured_checkpoint_dir(spark).rstrip("/")
    raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique path under the checkpoint root for an intermediate table."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex}"


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """DataFrames made in this block delete their shuffle files as soon as they have run.

    Otherwise the files stay on the executors' disks until the driver happens to collect garbage.
    Running such a DataFrame a second time writes them again.
    """
    before = spark.conf.get(_SHUFFLE_CLEANUP, None)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(_SHUFFLE_CLEANUP)
        else:
            spark.conf.set(_SHUFFLE_CLEANUP, before)


def release_shuffles(spark: SparkSession) -> None:
    """Have Spark delete the shuffle files of models and tables that are no longer in use.

    It does so when the driver's JVM collects their objects as garbage. With a large heap that may not happen for a long
    time, while the files of many fits pile up on the executors' disks.
    """
    spark.sparkContext._jvm.System.gc()


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and keep it in the shared checkpoint folder, cutting its lineage.

    Used for tables that several branches of a plan read, so the large input behind them is scanned
    once, and a lost executor does not force recomputing it.
    """
    checkpoint_root(df.sparkSession)
    with short_lived_shuffles(df.sparkSession):
        return df.select("*").checkpoint(eager=True)


def store(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as a new Parquet table in the shared checkpoint folder and read it back.

    Unlike ``materialize`` it compresses the rows and forgets how they were made: Spark plans with the table's true
    size, so it broadcasts small ones by itself, and does not carry constraints from one step of a loop to the next.
    """
    path = scratch_path(df.sparkSession, name)
    with short_lived_shuffles(df.sparkSession):
        df.select("*").write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
