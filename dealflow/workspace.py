"""Where jobs keep checkpoints and intermediate tables.

Streaming checkpoints and the tables a job writes for itself live under the folder the
cluster names in `spark.checkpoint.dir`, which must be shared storage on a cluster.
Only a local session without that setting gets a fresh folder under the system
temporary directory.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set for a local session when unset."""
    configured = spark.conf.get(CHECKPOINT_DIR_KEY, None) or spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            f"{CHECKPOINT_DIR_KEY} is not set; point it at shared storage for checkpoints"
        )
    path = tempfile.mkdtemp(prefix="dealflow-")
    spark.conf.set(CHECKPOINT_DIR_KEY, path)
    spark.sparkContext.setCheckpointDir(path)
    return spark.sparkContext.getCheckpointDir() or path


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, under the shared checkpoint folder.

    Its full address is returned: a path without a scheme means a folder of the cluster's file
    system to Spark, but one of each machine's own disk to code that opens files in a task."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}")
    files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    files.mkdirs(folder)
    return files.makeQualified(folder).toString()
