"""Where jobs keep their own files: model folders, stream checkpoints and sinks.

Jobs write under the folder the cluster names in `spark.checkpoint.dir`
(shared by every executor).  When a session has none, the session's warehouse
folder is used and registered as the checkpoint folder.  Every run takes a
new subfolder, so nothing is ever cleared or overwritten by accident.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_folder(spark: SparkSession) -> str:
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        base = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_flatcast"
        spark.sparkContext.setCheckpointDir(base)
    return base.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of `job` under the shared folder."""
    return f"{shared_folder(spark)}/flatcast/{job}-{uuid.uuid4().hex[:12]}"
