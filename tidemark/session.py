"""Spark session helpers and the shared storage root for stateful jobs."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Session settings every job relies on: UTC clock for text timestamps, adaptive execution
# for runtime join selection, partition coalescing and skew splitting. Landing folders and
# streams with thousands of files are listed by a bounded number of tasks, not one per path.
BASE_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "64",
    "spark.ui.enabled": "false",
}


def local_session(
    app_name: str = "tidemark", cores: str = "*", shuffle_partitions: int = 8, warehouse_dir: str | None = None
) -> SparkSession:
    """A local session for tests and single-machine runs."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app_name)
    for key, value in BASE_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    if warehouse_dir:
        builder = builder.config("spark.sql.warehouse.dir", warehouse_dir)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def apply_base_conf(spark: SparkSession) -> None:
    """Set the runtime SQL settings the jobs rely on (those changeable at runtime)."""
    for key, value in BASE_CONF.items():
        if key.startswith("spark.sql."):
            spark.conf.set(key, value)


def lake_root(spark: SparkSession) -> str:
    """The shared folder stateful jobs write under: the session's checkpoint directory.

    On a cluster this must be configured (``spark.checkpoint.dir``) to a shared file
    system. Only a local-mode session without one gets a fresh scratch folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir().rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    scratch = tempfile.mkdtemp(prefix="tidemark-")
    sc.setCheckpointDir(scratch)
    return sc.getCheckpointDir().rstrip("/")


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the lake root for one job run."""
    return f"{lake_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"
