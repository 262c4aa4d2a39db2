"""Session settings and the shared work folder for written tables.

Jobs that write need a folder every executor can reach. It is read from the session:
``spark.checkpoint.dir`` (or the SparkContext checkpoint directory), which on a cluster
names shared storage. Nothing falls back to a machine-local temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings the jobs rely on: UTC timestamps and adaptive execution, which broadcasts small
# join sides by their measured size, splits skewed partitions and coalesces tiny ones.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    # A table stored in buckets of one key column is joined in place also where the join has
    # further keys; only the other side moves.
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
    # A date-partitioned write opens one file per task and date. With the default 1 MB
    # floor, adaptive execution folds a small write with many dates into one task that
    # opens every file in turn; a lower floor keeps such writes spread over the cores.
    # Stages with real data volume are unaffected.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply :data:`RECOMMENDED_CONF` to a running session."""
    for k, v in RECOMMENDED_CONF.items():
        spark.conf.set(k, v)
    return spark


def work_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` or the SparkContext."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "No shared work folder: set spark.checkpoint.dir (or SparkContext.setCheckpointDir) "
            "to storage that every executor can reach."
        )
    return root.rstrip("/")


def fresh_folder(spark: SparkSession, label: str) -> str:
    """A new, unique folder path under the work root for one run of one job."""
    return f"{work_root(spark)}/vaultline/{label}-{uuid.uuid4().hex[:12]}"

