"""Session helpers: a local session for command-line runs and the shared work folder.

Jobs that persist state (streaming progress, snapshots, ingested tables and
fitted models) write under the cluster's shared folder named by
``spark.checkpoint.dir``.  It is read from the session; a job never invents a
machine-local folder on its own.
"""

from __future__ import annotations

import hashlib
import tempfile
import time
import uuid

from pyspark.sql import SparkSession


def local_session(cores: int = 8, app: str = "marketlens") -> SparkSession:
    """A local session configured like the cluster defaults the jobs expect."""
    return (SparkSession.builder.master(f"local[{cores}]").appName(app)
            .config("spark.sql.shuffle.partitions", str(cores))
            .config("spark.sql.adaptive.enabled", "true")
            .config("spark.sql.adaptive.skewJoin.enabled", "true")
            .config("spark.sql.session.timeZone", "UTC")
            .config("spark.ui.enabled", "false")
            .getOrCreate())


def work_dir(spark: SparkSession, override: str | None = None) -> str:
    """The shared folder for job state: ``override``, the cluster's ``spark.checkpoint.dir``, or the context's own.

    A local session without one gets a new temporary folder, which all its
    tasks share.  A cluster without one is an error: a folder on the driver's
    machine would be lost to the executors.
    """
    if override:
        return override.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not configured:
        if not spark.sparkContext.master.startswith("local["):
            raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        configured = tempfile.mkdtemp(prefix="marketlens-work-")
        spark.sparkContext.setCheckpointDir(configured)
    return configured.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point ``DataFrame.checkpoint`` at the shared work folder when the context has no folder yet."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(f"{work_dir(spark)}/rdd-checkpoints")


def new_folder(spark: SparkSession, kind: str, tag: str) -> str:
    """A folder of the work folder that no other run uses; of one kind and tag, the newest sorts last."""
    return f"{work_dir(spark)}/{kind}/{tag}/{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def source_tag(*parts: str) -> str:
    """A short stable tag naming the input a piece of state belongs to."""
    return hashlib.sha1("|".join(parts).encode()).hexdigest()[:12]
