"""Session settings and the shared work folder used for snapshots and checkpoints."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# SQL settings every job relies on: UTC wall clock for timestamp literals and
# date partitioning, adaptive execution for runtime skew splitting and
# partition coalescing, bounded batches for Python functions over whole
# bodies, and streaming state on disk instead of in executor memory.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(16 << 20),
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime SQL settings the jobs assume."""
    for key, value in SESSION_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def work_dir(spark: SparkSession) -> str:
    """The shared folder for snapshots, streaming checkpoints and written tables.

    Taken from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    Only a local-mode session without one gets a fresh private folder, so a
    cluster job never writes to a machine-local path.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder shared by all executors"
        )
    folder = tempfile.mkdtemp(prefix="trawl-")
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def new_location(spark: SparkSession, name: str) -> str:
    """A fresh, unused location below the work folder for one written table."""
    return f"{work_dir(spark)}/{name}/{uuid.uuid4().hex}"


def kept_location(spark: SparkSession, name: str, state: str | None) -> str:
    """``name`` below the caller's folder ``state``, the same on every run; a fresh location without one."""
    return f"{state.rstrip('/')}/{name}" if state else new_location(spark, name)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the work folder and read it back, so that later steps start from files."""
    location = new_location(df.sparkSession, name)
    df.write.parquet(location)
    return df.sparkSession.read.schema(df.schema).parquet(location)
