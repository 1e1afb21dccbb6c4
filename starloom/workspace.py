"""Where jobs write: a shared folder named by the cluster.

Written tables and lineage checkpoints live under the folder the session names
in ``spark.checkpoint.dir`` (or the one set with ``SparkContext.setCheckpointDir``).
On a cluster that is shared storage every executor can reach; nothing here
falls back to a machine-local temporary folder.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession


def workspace_root(spark: SparkSession) -> str:
    """Return the shared folder jobs write under, from the session settings."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: name a shared folder for written tables "
            "and checkpoints in the session configuration"
        )
    return root.rstrip("/")


def run_id() -> str:
    """A sortable, unique id for one run: UTC time to the microsecond plus a random suffix."""
    now = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{now}-{uuid.uuid4().hex[:8]}"


def job_root(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared workspace."""
    return f"{workspace_root(spark)}/starloom/{job}/{run_id()}"


def written(frame: DataFrame, job: str) -> DataFrame:
    """``frame`` written once to the shared workspace and read back, so that later steps neither repeat nor lose it."""
    path = job_root(frame.sparkSession, job)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
