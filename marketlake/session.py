"""Session-level helpers: where jobs may write, and how to make fresh folders there.

Jobs that publish tables, land snapshots or keep streaming progress need a shared,
durable folder that every executor can reach. On a cluster that folder is the one
named by ``spark.checkpoint.dir``; it is read from the session and never replaced.
Only when the setting is absent (a laptop or a unit test) is a private folder made.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def workspace(spark: SparkSession) -> str:
    """Return the shared folder for checkpoints and job output.

    Uses ``spark.checkpoint.dir`` from the session. When it is unset, a fresh local
    folder is made and registered as the checkpoint folder, so ``checkpoint()``
    works the same way in tests as on a cluster.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        current = spark.sparkContext.getCheckpointDir()
        if not current:
            spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    local = tempfile.mkdtemp(prefix="marketlake-")
    spark.sparkContext.setCheckpointDir(local)
    return local


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder path under the workspace, for one job run."""
    return f"{workspace(spark)}/marketlake/{label}-{uuid.uuid4().hex[:12]}"
