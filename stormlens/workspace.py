"""Where jobs keep their outputs, models, stream state and checkpoints.

All of it lives under the shared folder the cluster names in
``spark.checkpoint.dir``, so any executor can read it back after a
failure. Only a local-mode session without that setting gets a fresh
folder of its own.
"""

from __future__ import annotations

import tempfile
import time
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for job files, from ``spark.checkpoint.dir``."""
    configured = spark.conf.get(CHECKPOINT_DIR_CONF, None)
    sc = spark.sparkContext
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_CONF} to a folder every executor can reach before running jobs"
        )
    local = tempfile.mkdtemp(prefix="stormlens-")
    spark.conf.set(CHECKPOINT_DIR_CONF, local)
    sc.setCheckpointDir(local)
    return local


def job_dir(spark: SparkSession, job: str) -> str:
    """A stable folder for one job's state (stream checkpoints, tables)."""
    return f"{shared_dir(spark)}/stormlens/{job}"


def version_name() -> str:
    """A fresh version name that sorts by creation time (to the microsecond)."""
    now = time.time()
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime(now)) + f"{int(now * 1_000_000) % 1_000_000:06d}Z"
    return f"v{stamp}-{uuid.uuid4().hex[:12]}"


def new_version(spark: SparkSession, job: str) -> str:
    """A fresh, sortable version folder for one run of ``job``."""
    return f"{job_dir(spark, job)}/{version_name()}"
