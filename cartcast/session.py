"""Where jobs put the tables they write for themselves.

Intermediate tables and streaming checkpoints go under the shared folder the
cluster names in ``spark.checkpoint.dir``, so they survive the loss of any
executor.  Each run takes a fresh sub-folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def work_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; fails when none is configured."""
    path = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        raise ValueError(
            "no shared work folder: set spark.checkpoint.dir (or SparkContext.setCheckpointDir) "
            "to a folder every executor can reach, or pass explicit output paths"
        )
    return path.rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the work folder for one run of one job."""
    return f"{work_dir(spark)}/cartcast/{name}-{uuid.uuid4().hex}"
