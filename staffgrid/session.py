"""Spark session defaults and the shared folders jobs write to."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

# Settings every job relies on: UTC wall clock (all stored instants are UTC),
# adaptive execution for runtime re-planning, skew splitting and partition
# coalescing, and no web UI.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}

LAKE_ROOT_CONF = "spark.staffgrid.lakeRoot"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "staffgrid") -> SparkSession:
    """Create (or reuse) a session with the package defaults."""
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in SESSION_DEFAULTS.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the cluster.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint directory).
    Only a local-mode session without one gets a fresh private folder, so that
    tests and single-machine runs work; on a cluster the setting is required.
    """
    sc = spark.sparkContext
    found = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if found:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(found)
        return found.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs")
    local = tempfile.mkdtemp(prefix="staffgrid-ckpt-")
    sc.setCheckpointDir(local)
    return local


def lake_root(spark: SparkSession) -> str:
    """Root folder for snapshots, run outputs and stream checkpoints.

    ``spark.staffgrid.lakeRoot`` when set, otherwise a ``staffgrid`` folder
    inside the shared checkpoint folder.
    """
    root = spark.conf.get(LAKE_ROOT_CONF, None)
    if root:
        return root.rstrip("/")
    return checkpoint_dir(spark) + "/staffgrid"
