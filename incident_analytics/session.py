"""Where jobs put the tables they write when the caller names no folder.

Output goes below the cluster's shared checkpoint folder
(``spark.checkpoint.dir``), never a machine-local temporary folder, so that
every executor and a restarted driver see the same files.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by the session's checkpoint setting."""
    found = spark.sparkContext.getCheckpointDir()
    if not found:
        found = spark.conf.get("spark.checkpoint.dir", None)
        if found:
            spark.sparkContext.setCheckpointDir(found)
    if not found:
        raise RuntimeError(
            "No shared folder: set spark.checkpoint.dir (or call setCheckpointDir) "
            "to a location every executor can reach"
        )
    return found.rstrip("/")


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A new, unused folder path below the shared folder for one run's output."""
    return f"{checkpoint_root(spark)}/incident_analytics/{name}-{uuid.uuid4().hex}"
