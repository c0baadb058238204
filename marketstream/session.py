"""Spark session settings and the shared work folder used for written tables."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings the jobs rely on: UTC session time, adaptive execution (runtime
# broadcast decisions by measured size, partition coalescing, skew splitting),
# RocksDB for streaming state, with one store instead of four for each task of a
# join of streams (each takes some 4 MB of local disk, even if empty), and removal of checkpoint files whose
# DataFrames are gone.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.join.stateFormatVersion": "3",
}


def build_session(master: str | None = None, app_name: str = "marketstream",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings above plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def is_local_master(master: str) -> bool:
    """Whether driver and executors are one process."""
    return master.split("[")[0] == "local"


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs write checkpoints, intermediate tables and outputs below it, so that a
    lost executor never takes state with it.  A local session without the setting
    uses a folder below its table warehouse (``spark.sql.warehouse.dir``); a
    cluster must name the folder, as its machines may not share the warehouse.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        if not is_local_master(spark.sparkContext.master):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        path = f"{warehouse}/_marketstream"
        spark.conf.set("spark.checkpoint.dir", path)
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def reliable_checkpoint(df):
    """Write ``df`` to the shared checkpoint folder and read it from there.

    Cuts the lineage (a lost executor recomputes nothing upstream) and lets
    several consumers of an expensive intermediate read it instead of
    recomputing it.
    """
    spark = df.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_dir(spark))
    return df.checkpoint(eager=True)


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below the shared folder."""
    return f"{shared_dir(spark)}/{job}/{uuid.uuid4().hex}"
