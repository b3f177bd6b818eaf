"""Where jobs keep their working data.

Jobs that store tables (staging, marts, dimensions, stream checkpoints) write below the folder the
cluster names in ``spark.checkpoint.dir``: on a cluster that folder is shared storage that every
executor and a restarted driver can reach.  Each run takes a fresh sub-folder, so a run never
touches another run's files.  A run may free what it made itself and no longer needs; whatever an
earlier run left stays.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
_made: set[str] = set()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``, or else the session's checkpoint folder.

    When neither is set and Spark runs in local mode (a single machine), a private temporary folder
    becomes the checkpoint folder; on a cluster a missing setting is an error, because a
    machine-local folder would not survive the loss of that machine.
    """
    context = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_CONF, None) or context.getCheckpointDir()
    if not root:
        if not context.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_CONF} to a shared folder (for example on HDFS or object storage)"
            )
        root = tempfile.mkdtemp(prefix="emberstar-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(root)
        root = spark.conf.get(CHECKPOINT_CONF, None) or context.getCheckpointDir()
    return root.rstrip("/")


def new_dir(parent: str, name: str) -> str:
    """A new, unused folder path below ``parent``, which this run may remove again."""
    path = f"{parent}/{name}-{uuid.uuid4().hex[:12]}"
    _made.add(path)
    return path


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder path below the checkpoint root, for one run of the job ``name``."""
    return new_dir(f"{checkpoint_root(spark)}/emberstar", name)


def remove_dir(spark: SparkSession, path: str) -> bool:
    """Remove a folder that :func:`new_dir` named in this run, or a folder directly in one.

    Any other folder stays, and the answer is False.
    """
    if path not in _made and path.rpartition("/")[0] not in _made:
        return False
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
    return True
