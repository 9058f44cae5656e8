"""Session settings and the shared folder that jobs write to.

Jobs that write intermediate or final tables put them under the folder that
the cluster names in `spark.checkpoint.dir`, which must be shared by all
executors (HDFS, S3, a network file system). Nothing is written to a
machine-local temporary folder.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import SparkSession

# Settings that suit these jobs at any scale: adaptive execution re-plans
# joins and partition counts at run time and splits skewed join partitions;
# smaller Arrow batches bound the memory of the page-parsing Python workers;
# RocksDB keeps streaming state on local disk instead of the JVM heap.
RECOMMENDED_CONF = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "512",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "tarmac", master: str | None = None, conf: dict | None = None) -> SparkSession:
    """Create or get a session with the recommended settings plus `conf`."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by `spark.checkpoint.dir`; an error when the session has none."""
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder shared by all executors")
    return base.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job, under the shared folder."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{shared_dir(spark)}/tarmac/{job}/{stamp}-{uuid.uuid4().hex[:8]}"
