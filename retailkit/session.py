"""Session helpers: shared checkpoint folder and recommended settings."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are designed for; ``configure`` applies them to a builder.
# Adaptive execution coalesces small shuffle partitions, splits skewed join
# partitions and picks broadcasts from measured sizes; month and day labels
# are computed in UTC; slice rewrites replace only the partitions they touch;
# streaming state lives in RocksDB so that per-key state can exceed memory.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def configure(builder: SparkSession.Builder, **overrides: str) -> SparkSession.Builder:
    """``builder`` with the recommended settings, then ``overrides`` on top.

    Keys of ``overrides`` use underscores for dots
    (``spark_sql_shuffle_partitions="4000"``).  On a large cluster, set the
    shuffle partition count so that one partition of the largest shuffle is
    100-200 MB; adaptive execution merges the ones that come out smaller.
    """
    conf = dict(RECOMMENDED_CONF)
    conf.update({k.replace("_", "."): v for k, v in overrides.items()})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Uses the SparkContext's checkpoint folder, or ``spark.checkpoint.dir`` from
    the session configuration.  On a cluster the folder must be visible to
    every executor (HDFS, object store or a shared mount), so it must be
    configured; only a local-mode session gets a private temporary folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if not conf_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "No checkpoint folder: set spark.checkpoint.dir to a folder shared by all executors"
            )
        # Local mode: the driver is the only executor, so a private folder works.
        conf_dir = tempfile.mkdtemp(prefix="retailkit-checkpoints-")
    sc.setCheckpointDir(conf_dir)
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark).rstrip('/')}/retailkit/{purpose}-{uuid.uuid4().hex}"
