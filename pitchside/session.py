"""Session settings and the shared work folder.

Jobs that must materialise a result (a written snapshot, a checkpoint that
cuts lineage, a streaming checkpoint) put it under the folder the cluster
names in ``spark.checkpoint.dir``. That folder must be shared storage on a
cluster; only a local session may fall back to a fresh temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every session of this library expects: UTC wall time for the
# zone-less timestamps, ANSI arithmetic, and adaptive execution so that
# shuffle partition counts and skewed joins are re-planned at run time.
SESSION_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the session settings the library's results depend on."""
    for key, value in SESSION_CONF.items():
        spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    A local session without the setting gets a new temporary folder, which is
    also registered as the checkpoint folder. A cluster session without it is
    an error: a machine-local folder would be lost with its executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir must name a shared folder on a cluster"
            )
        root = tempfile.mkdtemp(prefix="pitchside-")
        spark.sparkContext.setCheckpointDir(root)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, under the checkpoint root.

    Every run gets its own folder, so no run ever deletes or overwrites the
    output of another.
    """
    return f"{checkpoint_root(spark)}/pitchside/{name}/{uuid.uuid4().hex}"
