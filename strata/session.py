"""Session helpers: recommended settings and the shared folders a job may use."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are designed for.  Adaptive execution re-plans joins from
# runtime sizes (broadcasting only what turned out small) and splits skewed join
# partitions; the session time zone pins timestamp and date arithmetic to UTC.
RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "strata",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or get) a session with the recommended settings plus `conf`."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def warehouse_dir(spark: SparkSession) -> str:
    """The cluster's shared table location (spark.sql.warehouse.dir)."""
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints, as the session names it.

    Uses the SparkContext's checkpoint folder or `spark.checkpoint.dir`; only when
    neither is set does it fall back to a folder under the warehouse location, and
    registers that with the SparkContext.  Sessions without a local SparkContext
    read the setting from the session configuration.
    """
    try:
        sc = spark.sparkContext
    except Exception:
        sc = None
    if sc is None:
        configured = spark.conf.get("spark.checkpoint.dir", None)
        return (configured or f"{warehouse_dir(spark)}/_checkpoints").rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    folder = configured or f"{warehouse_dir(spark)}/_checkpoints"
    sc.setCheckpointDir(folder)
    return (sc.getCheckpointDir() or folder).rstrip("/")


_written: set[str] = set()  # folders that write_once wrote in this process and nobody released


def write_once(df: DataFrame, name: str) -> DataFrame:
    """Write `df` to a new folder under the checkpoint folder; returns what reads the written rows."""
    path = f"{checkpoint_dir(df.sparkSession)}/{name}/{uuid.uuid4().hex}"
    df.write.parquet(path, compression="zstd")
    _written.add(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def release(df: DataFrame) -> None:
    """Delete the folders of `write_once` that `df` reads, once nothing needs its rows any more."""
    spark = df.sparkSession
    new_path = spark._jvm.org.apache.hadoop.fs.Path
    folders = {new_path(f).getParent().toUri().getPath() for f in df.inputFiles()}
    for path in [p for p in list(_written) if new_path(p).toUri().getPath() in folders]:
        new_path(path).getFileSystem(spark._jsc.hadoopConfiguration()).delete(new_path(path), True)
        _written.discard(path)
