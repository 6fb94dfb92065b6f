"""Session settings and the shared folder that jobs write intermediate tables to."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings the jobs are designed for: adaptive execution re-plans joins by measured size,
# coalesces small shuffle partitions and splits skewed ones (one note can hold a large share
# of all scans). Timestamps carry no zone, so the session zone is pinned.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # Request bodies may repeat a key; the last value counts, as in common JSON readers.
    "spark.sql.variant.allowDuplicateKeys": "true",
}


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs cut lineage and keep state only there, so that a lost executor never takes an
    intermediate result with it.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if not configured:
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    spark.sparkContext.setCheckpointDir(configured)
    return configured.rstrip("/")


def new_location(spark: SparkSession, name: str) -> str:
    """A fresh, never reused path under the shared folder for one run's output."""
    return f"{shared_dir(spark)}/scanledger/{name}-{uuid.uuid4().hex}"
