"""Session settings and the shared scratch folder for written tables."""

from __future__ import annotations

import math
import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings that matter at any scale: adaptive execution re-plans joins and
# partition counts from runtime sizes and splits skewed join partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def scale_conf(input_bytes: int, partition_bytes: int = 256 * 1024 * 1024,
               min_partitions: int = 8) -> dict[str, str]:
    """Settings that size partitions for about ``input_bytes`` of table data.

    AQE merges small shuffle partitions at run time but cannot split an
    oversized one (outside skewed joins), so the initial shuffle partition
    count must be large enough for the biggest shuffle: one partition per
    ``partition_bytes`` of input, and no fewer than ``min_partitions``. Scan splits and
    AQE's merge target use the same size, so a task reads and reduces about
    ``partition_bytes`` either way.
    """
    n = max(min_partitions, math.ceil(input_bytes / partition_bytes))
    return {
        "spark.sql.shuffle.partitions": str(n),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes),
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
    }


def build_session(master: str | None = None, app_name: str = "cleanledger",
                  conf: dict[str, str] | None = None) -> SparkSession:
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Taken from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    Only a local session with neither set gets a fresh temporary folder; a
    cluster must name a shared one.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        root = tempfile.mkdtemp(prefix="cleanledger-")
        spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A folder that does not exist yet, under the shared scratch root."""
    return os.path.join(checkpoint_root(spark), f"{name}-{uuid.uuid4().hex[:12]}")


def table_dir(spark: SparkSession, name: str) -> str:
    """The lasting folder of a table that each run replaces, under the shared scratch root."""
    return os.path.join(checkpoint_root(spark), "tables", name)
