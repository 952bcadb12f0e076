"""Where jobs keep the tables they write.

Jobs never invent a machine-local folder.  They write below the shared folder
the cluster names in ``spark.checkpoint.dir`` (or an explicit
``placecraft.work.dir``), so that every executor and every restarted job sees
the same files.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

WORK_DIR_CONF = "placecraft.work.dir"


def work_root(spark: SparkSession) -> str:
    """Shared folder for job outputs, read from the session's settings."""
    explicit = spark.conf.get(WORK_DIR_CONF, None)
    if explicit:
        return explicit.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/") + "/placecraft"
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/") + "/placecraft"
    raise RuntimeError(
        "No shared folder for job outputs: set spark.checkpoint.dir "
        f"or {WORK_DIR_CONF} on the session"
    )


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder below the work root for one run of one job."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` usable, reusing the configured folder."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if not configured:
            raise RuntimeError("spark.checkpoint.dir is not set on the session")
        sc.setCheckpointDir(configured)
